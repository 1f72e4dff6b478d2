"""Secrets in texts: known credential forms, and strings too random for a tokenizer.

A byte-pair vocabulary learnt from ordinary text covers words with few tokens.  Random strings need
a token for every one or two characters, which gives them away whatever their format.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.packing import load_encoding

#: Kinds of known forms, in the order in which spans with one start are listed.
KNOWN = (
    ("assign", re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII | re.IGNORECASE), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
RANDOM = "random"
#: Strings that may be random: letters and digits mixed, with the signs of base64 and of URLs.
#: Of shorter ones too many are names, such as krb5-rsh-server.
_CANDIDATE = re.compile(r"(?<![\w+/-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{16,}={0,2}")
#: Digests (MD5, SHA-1, SHA-2 in hexadecimal) and UUIDs.
_DIGEST = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})"
)
#: Digests, and runs of words or numbers joined by signs.
_IDENTIFIER = re.compile(rf"{_DIGEST.pattern}|(?:[A-Za-z]+|[0-9]+)(?:[+/_-]+(?:[A-Za-z]+|[0-9]+))*")
_PATH_PART = re.compile(r"[^/]+")

Span = tuple[int, int, str]


class SecretScanner:
    """Finds secret spans (start, end, kind) in a text; offsets are code points, end exclusive."""

    def __init__(self, ranks_path: str, min_ratio: float = 2.0) -> None:
        self.encode, self.min_ratio = load_encoding(ranks_path).encode_ordinary, min_ratio

    def is_dense(self, text: str) -> bool:
        """Fewer than ``min_ratio`` characters a token."""
        return len(text) < self.min_ratio * len(self.encode(text))

    def is_random(self, text: str) -> bool:
        """Whether a string of a random one's form is dense, and no known digest or identifier."""
        return bool(_CANDIDATE.fullmatch(text)) and not _IDENTIFIER.fullmatch(text) and self.is_dense(text)

    def random_parts(self, text: str, start: int, end: int) -> list[Span]:
        """The stretch from start to end if it is random, or else its random parts between slashes.

        Words of a path would hide a random string beside them, so they are set apart.  Neighbouring
        parts that are no words stay together, since random strings may contain slashes.
        """
        if self.is_random(text[start:end]):
            return [(start, end, RANDOM)]
        runs, joined = [], False
        for part in _PATH_PART.finditer(text, start, end):
            dense = self.is_dense(part[0]) and not _DIGEST.fullmatch(part[0])
            if dense and joined:
                runs[-1] = (runs[-1][0], part.end(), RANDOM)
            elif dense:
                runs.append((part.start(), part.end(), RANDOM))
            joined = dense
        return [run for run in runs if self.is_random(text[run[0] : run[1]])]

    def known(self, text: str) -> list[Span]:
        """Credentials of known forms, by start and then kind."""
        found = [
            (m.start(), k, m.end())
            for k, (_, form, group, least) in enumerate(KNOWN)
            for m in form.finditer(text)
            if m.end(group) - m.start(group) >= least
        ]
        return [(start, end, KNOWN[k][0]) for start, k, end in sorted(found)]

    def scan(self, text: str) -> list[Span]:
        """Known forms, and random strings outside them, by start."""
        known = self.known(text)
        more: list[Span] = []
        ahead = 0  # the first known span that may reach into the candidate or a later one
        for m in _CANDIDATE.finditer(text):
            at = m.start()
            while ahead < len(known) and known[ahead][1] <= at:
                ahead += 1
            for start, end, _ in islice(known, ahead, None):
                if start >= m.end():
                    break
                if start > at:
                    more += self.random_parts(text, at, start)
                at = max(at, end)
            if at < m.end():
                more += self.random_parts(text, at, m.end())
        return sorted(known + more, key=lambda x: x[0])

    def redact(self, text: str, mark: str = "[secret]") -> str:
        """The text with each run of overlapping spans replaced by ``mark``."""
        out, done = [], 0
        for start, end, _ in self.scan(text):
            if start >= done:
                out += [text[done:start], mark]
            done = max(done, end)
        return "".join(out) + text[done:]


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_secrets(documents: DataFrame, ranks_path: str, min_ratio: float = 2.0) -> DataFrame:
    """For each row its doc_id, the count of each known kind and of random strings, and all spans.

    known_spans and spans list kind:start:end, joined by commas.  A null text counts as empty.
    """
    schema = "doc_id long, n_assign long, n_access long, n_hex long, n_random long, known_sha256 string, spans string"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = SecretScanner(ranks_path, min_ratio)
        names = [x.split()[0] for x in schema.split(", ")]
        for batch in batches:
            rows = []
            for text in batch.column(1):
                spans = scanner.scan(text.as_py() or "")
                kinds = [kind for _, _, kind in spans]
                known = _listed([x for x in spans if x[2] != RANDOM])
                rows.append((*map(kinds.count, ("assign", "access", "hex", RANDOM)), sha256(known.encode()).hexdigest(), _listed(spans)))
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            kinds = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.record_batch([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))], names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)


def redact_secrets(documents: DataFrame, ranks_path: str, min_ratio: float = 2.0) -> DataFrame:
    """The documents with secrets replaced in text, and n_chars set anew where a text changed."""

    @F.pandas_udf("string")
    def redacted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        redact = SecretScanner(ranks_path, min_ratio).redact
        for texts in batches:
            yield texts.map(redact, na_action="ignore")

    text = redacted("text")
    size = F.when(text.eqNullSafe(F.col("text")), F.col("n_chars")).otherwise(F.length(text).cast("long"))
    return documents.withColumns({"n_chars": size, "text": text})
