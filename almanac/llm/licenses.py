"""Licences named or quoted in texts, recognised sentence by sentence.

Each sentence is normalised and looked up among known licence sentences.  A licence is reported
where the sentences' identifiers follow one another as one of its rules demands.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UNDER = (
    r"(?<!not )(?<!never )(?<!longer )(?<!previously )(?<!formerly )"
    r"(?:released|licensed|distributed|available|published|provided|offered|shared|covered|redistribute it|modify it|used) "
    r"under (?:the |an? )?(?:terms (?:and conditions )?of (?:the |an? )?)?"
)
_GPL = r"(?: l?gpl)?(?: as published by the free software foundation)?(?: either)? v(?:ersion)? ?"


def _creative_commons(short: str, long: str) -> tuple[str, str]:
    """The notice of a Creative Commons licence, and the sentence by which its full text binds."""
    name = rf"(?:(?:creative commons|cc) {short}|creative commons {long}) 4\.0(?: international)?"
    return rf"{_UNDER}{name}(?: licen[sc]e)?", rf"bound by the terms and conditions of this {name} public licen[sc]e"


_BY = _creative_commons("by", "attribution")
_BY_SA = _creative_commons("by sa", "attribution share ?alike")
_BY_NC = _creative_commons("by nc", "attribution non ?commercial")
#: Known sentences by identifier: regular expressions over normalised text (lower-case words).  Other
#: words may stand before and after them in a sentence.
SENTENCES = {
    "mit-name": rf"{_UNDER}(?:mit|expat)(?: licen[sc]e|(?=$| and | or ))",
    "apache-2-name": rf"{_UNDER}apache(?: software)?(?: licen[sc]e)?(?: version)? v?2(?:\.0)?(?: the licen[sc]e| licen[sc]e)?",
    "gpl-2-name": rf"{_UNDER}(?:(?:gnu )?general public licen[sc]e{_GPL}2(?:\.0)?|(?:gnu )?gpl ?(?:version |v ?)?2(?:\.0)?)",
    "gpl-3-name": rf"{_UNDER}(?:(?:gnu )?general public licen[sc]e{_GPL}3(?:\.0)?|(?:gnu )?gpl ?(?:version |v ?)?3(?:\.0)?)",
    "lgpl-3-name": rf"{_UNDER}(?:(?:gnu )?lesser general public licen[sc]e{_GPL}3(?:\.0)?|(?:gnu )?lgpl ?(?:version |v ?)?3(?:\.0)?)",
    "cc-by-name": _BY[0],
    "cc-by-sa-name": _BY_SA[0],
    "cc-by-nc-name": _BY_NC[0],
    "mpl-2-name": rf"(?:subject to the terms of the |{_UNDER})(?:mozilla public licen[sc]e|mpl) ?(?:version |v ?)?2(?:\.0)?",
    "isc-name": rf"{_UNDER}isc licen[sc]e",
    "bsd-3-name": rf"{_UNDER}(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)(?: licen[sc]e)?",
    "bsd-2-name": rf"{_UNDER}(?:bsd 2 clause|2 clause bsd|(?:simplified|freebsd) bsd)(?: licen[sc]e)?",
    "apache-2-text": r"apache licen[sc]e version 2\.0 january 2004",
    "gpl-2-text": r"gnu general public licen[sc]e version 2 june 1991",
    "gpl-3-text": r"gnu general public licen[sc]e version 3 29 june 2007",
    "lgpl-3-text": r"gnu lesser general public licen[sc]e version 3 29 june 2007",
    "mpl-2-text": r"covered software means source code form to which the initial contributor has attached the notice in exhibit a",
    "cc-by-text": _BY[1],
    "cc-by-sa-text": _BY_SA[1],
    "cc-by-nc-text": _BY_NC[1],
    "permission-free-of-charge": r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction .* subject to the following conditions",
    "notice-in-all-copies": r"the above copyright notice and this permission notice(?: including the next paragraph)? shall be included in all copies or substantial portions of the software",
    "as-is-without-warranty": r"the software is provided as is without warranty of any kind(?: .*)?",
    "no-liability": r"in no event shall the (?:authors|author|copyright holder|copyright holders) .* be liable(?: .*)?",
    "permission-any-purpose": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "redistribution-permitted": r"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "retain-notice-in-source": r"redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "reproduce-notice-in-binary": r"redistributions in binary form must reproduce the above copyright notice(?: .*)?",
    "no-endorsement": r"(?:neither the name .* may|the names? .* may not) be used to endorse or promote products(?: .*)?",
}
#: Ordered rules: the sentences that make up each licence, in their order; others may stand between.
RULES = (
    ("MIT", ("permission-free-of-charge", "notice-in-all-copies", "as-is-without-warranty")),
    ("MIT", ("mit-name",)),
    ("Apache-2.0", ("apache-2-name",)),
    ("Apache-2.0", ("apache-2-text",)),
    ("GPL-2.0", ("gpl-2-name",)),
    ("GPL-2.0", ("gpl-2-text",)),
    ("GPL-3.0", ("gpl-3-name",)),
    ("GPL-3.0", ("gpl-3-text",)),
    ("LGPL-3.0", ("lgpl-3-name",)),
    ("LGPL-3.0", ("lgpl-3-text",)),
    ("MPL-2.0", ("mpl-2-name",)),
    ("MPL-2.0", ("mpl-2-text",)),
    ("CC-BY-4.0", ("cc-by-name",)),
    ("CC-BY-4.0", ("cc-by-text",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-name",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-text",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-name",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-text",)),
    ("ISC", ("permission-any-purpose",)),
    ("ISC", ("isc-name",)),
    ("BSD-3-Clause", ("redistribution-permitted", "retain-notice-in-source", "reproduce-notice-in-binary", "no-endorsement")),
    ("BSD-3-Clause", ("bsd-3-name",)),
    ("BSD-2-Clause", ("redistribution-permitted", "retain-notice-in-source", "reproduce-notice-in-binary")),
    ("BSD-2-Clause", ("bsd-2-name",)),
)
#: Every known sentence has one of these words; passages without any need no closer look.
_TELLING = re.compile(
    r"licen[sc]e|copyright|permi(?:ssion|tted)|warranty|liable|endorse|redistribution|creative commons|covered software"
    r"|apache|(?-i:\b(?:MIT|Expat|L?GPL|MPL|BSD|CC)(?:\b|v))",
    re.IGNORECASE,
)
#: What stands before the words of a line in source comments, quotes and lists.
_LINE_MARKS = re.compile(r"^(?:[^\w\n]+|(?:dnl|rem|REM)\b)+", re.MULTILINE)
_BLOCK_END = re.compile(r"\n\s*\n")
_SENTENCE_END = re.compile(r"(?<=[.!?:;])(?<![\s,]v\.)(?!\s+either version)\s+")
_TOKEN = re.compile(r"\w+(?:\.\w+)*")
_SPDX = re.compile(r"SPDX-License-Identifier:\s*([A-Za-z0-9.+-]+)")
_KNOWN = re.compile(rf"(?<!\S)(?:{'|'.join(f'({form})' for form in SENTENCES.values())})(?!\S)")
_TITLE = re.compile(r"(?:the )?mit licen[sc]e(?: mit)?")
_NAMES = tuple(SENTENCES)


def normalise(sentence: str) -> str:
    """Lower-case words and version numbers, one space apart."""
    return " ".join(_TOKEN.findall(sentence.lower()))


def sentence_ids(text: str) -> list[str]:
    """Identifiers of the known licence sentences in a text, in order.

    A sentence may run over several lines, also of a source comment.  The title of the MIT licence
    counts where it has a line to itself.
    """
    if not _TELLING.search(text):
        return []
    found = []
    for block in _BLOCK_END.split(_LINE_MARKS.sub("", text)):
        if not _TELLING.search(block):
            continue
        for sentence in _SENTENCE_END.split(block):
            known = [_NAMES[match.lastindex - 1] for match in _KNOWN.finditer(normalise(sentence))]
            found += known or ["mit-title" for line in sentence.split("\n") if _TITLE.fullmatch(normalise(line))]
    return found


def recognise(ids: list[str]) -> list[str]:
    """Licences whose rule occurs in order; the sentences of a met rule serve no later rule."""
    found, left = [], list(ids)
    for licence, rule in RULES:
        while True:
            places, at = [], 0
            for wanted in rule:
                if wanted not in left[at:]:
                    break
                at = left.index(wanted, at) + 1
                places.append(at - 1)
            if len(places) < len(rule):
                break
            found.append(licence)
            left = [x for i, x in enumerate(left) if i not in places]
    return found


def find_licenses(documents: DataFrame) -> DataFrame:
    """doc_id, licenses (distinct, sorted) and sentences (identifiers, in order) of each row.

    Tags of the form ``SPDX-License-Identifier: ID`` count as well.  Null, empty and unlicensed
    texts have two empty lists; repeated rows each get their row.
    """
    words = pa.list_(pa.string())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x.as_py() or "" for x in batch.column(1)]
            ids = [sentence_ids(text) for text in texts]
            names = [sorted({*recognise(i), *_SPDX.findall(t)}) for i, t in zip(ids, texts, strict=True)]
            yield pa.record_batch(
                [batch.column(0), pa.array(names, words), pa.array(ids, words)], ["doc_id", "licenses", "sentences"]
            )

    schema = "doc_id long, licenses array<string>, sentences array<string>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)
