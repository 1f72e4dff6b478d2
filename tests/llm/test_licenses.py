"""Licence recognition by sentences and ordered rules."""

from __future__ import annotations

import pytest

from almanac.llm.licenses import find_licenses, recognise, sentence_ids

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction,
including the rights to use and copy, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED."""

GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation{stop} either version {version} of the License, or
(at your option) any later version."""


@pytest.mark.parametrize(
    ("text", "licences"),
    [
        ("Rain today.\nReleased under the MIT License.", ["MIT"]),
        ("no full stop before\nLicensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
        ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
        ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        ("This project is licensed under the MIT License - see the LICENSE file.", ["MIT"]),
        ("This work is licensed under the Apache License, Version 2.0", ["Apache-2.0"]),
        (GPL.format(stop=",", version=3), ["GPL-3.0"]),
        (GPL.format(stop=";", version=2), ["GPL-2.0"]),
        ("// subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy", ["MPL-2.0"]),
        ("This is a Creative Commons text, licensed under CC BY-NC-SA 4.0.", []),
        ("It is not licensed under the MIT License.", []),
        (MIT, ["MIT"]),
        ("/*\n * Copyright (c) 2020 A. Name\n *\n" + "\n".join(f" * {line}" for line in MIT.split("\n")) + "\n */", ["MIT"]),
        ("\n\n".join(reversed(MIT.split("\n\n"))), []),
        ("The licence of the driver was valid.", []),
    ],
)
def test_texts(text, licences):
    assert recognise(sentence_ids(text)) == licences


def test_longer_rule_takes_its_sentences():
    two = ["redistribution-permitted", "retain-notice-in-source", "reproduce-notice-in-binary"]
    assert recognise([*two, "no-endorsement"]) == ["BSD-3-Clause"]
    assert recognise(two) == ["BSD-2-Clause"]


def test_table(spark):
    rows = [(1, "# SPDX-License-Identifier: ISC\nReleased under the MIT License."), (1, ""), (None, None)]
    documents = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, licenses int")
    got = sorted((r.doc_id or 0, r.licenses) for r in find_licenses(documents).collect())
    assert got == [(0, []), (1, []), (1, ["ISC", "MIT"])]
    assert find_licenses(documents.limit(0)).count() == 0
