"""Secrets in text: known forms, and strings that don't compress near sensitive words.

Besides keys and passwords of known form, a scan reports strings next to words
such as "token" that are new to a compressor which already knows the text
around them and common identifiers.  Names, paths and words shrink; random keys
keep most of their bytes.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veritable.llm.texts import slices

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "novel")

# Words after which a random string is likely a credential.
_NEAR = (
    r"(?:auth|bearer|credential|private|secret|token|passw|passphrase|apikey|api_key|api-key|access_key|signature|client_id|session)"
    r"[^\n]{0,24}?(?<![A-Za-z0-9+/_=-])"
)
SENSITIVE = re.compile(_NEAR + r"([A-Za-z0-9+/_-]{16,}={0,2})", re.ASCII | re.IGNORECASE)
# Signed tokens are several such strings joined by dots.
JOINED = re.compile(_NEAR + r"(?=(?:\.?[A-Za-z0-9+/_-]){16})([A-Za-z0-9+/_-]+(?:\.[A-Za-z0-9+/_-]+)+={0,2})", re.ASCII | re.IGNORECASE)
# Identifiers and keywords that source code and settings repeat.
IDENTIFIERS = (
    "abstract application argument array async attribute authorization await boolean buffer callback catch class client column component config "
    "configuration connection const constructor container content context controller count create database datetime debug default define delete "
    "description development directory document element encoding endpoint enum environment error event exception execute export extends factory "
    "false field file filter final finally float format function gateway global handler header height hostname identifier image implements import "
    "index information initialize input instance integer interface iterator key lambda language length library listener localhost location logger "
    "manager message metadata method model module name namespace network null number object offset operation option output package parameter parent "
    "password path pattern payload permission position prefix private process production project property protected protocol provider public query "
    "queue random readonly record reference register repository request require resource response result return schedule schema script secret select "
    "sequence server service session settings signature source static status storage stream string struct super switch table target template test "
    "thread throw timeout timestamp token transaction transform true type undefined update upload user username utils validate value variable vector "
    "version virtual warning while widget width window worker write"
)


class Novelty:
    """Measures how many bytes a string adds to text that was seen before it."""

    def __init__(self, least_share: float = 0.62):
        shape = zstandard.ZstdCompressionParameters.from_level(6, write_content_size=0, write_dict_id=0)
        words = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(compression_params=shape)
        self.packer = zstandard.ZstdCompressor(dict_data=words, compression_params=shape)
        self.least_share = least_share

    def share(self, around: str, candidate: str) -> float:
        """Compressed bytes that the candidate adds to its surroundings, for each of its own."""
        known = around.encode("utf-8", "replace")
        return (len(self.packer.compress(known + candidate.encode())) - len(self.packer.compress(known))) / len(candidate)

    def is_secret(self, around: str, candidate: str) -> bool:
        mixed = any(c.isdigit() for c in candidate) and any(c.isalpha() for c in candidate)
        return mixed and self.share(around, candidate) >= self.least_share


def _covers(spans: list[tuple[str, int, int]]):
    """A test whether one of ``spans`` holds a stretch, by binary search."""
    ordered = sorted((start, end) for _, start, end in spans)
    starts, furthest = [a for a, _ in ordered], list(accumulate((b for _, b in ordered), max))

    def covered(start: int, end: int) -> bool:
        before = bisect_right(starts, start)
        return before > 0 and furthest[before - 1] >= end

    return covered


def _surroundings(text: str, start: int, end: int, reach: int) -> str:
    """The text around a stretch, with other copies of the stretch blanked out:
    a key written twice is as new as one written once."""
    own, wide = text[start:end], reach + end - start
    blank = " " * len(own)
    return text[max(0, start - wide): start].replace(own, blank)[-reach:] + text[end: end + wide].replace(own, blank)[:reach]


def find_spans(text: str, novelty: Novelty, reach: int = 512) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all secrets in code points, by start, then kind.

    ``novel`` spans are those that no known form covers.  Strings joined by dots
    are measured as one first, then each for itself.  A secret that occurs more
    than once is reported each time, and the work grows with the length of the
    text."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    for form in (JOINED, SENSITIVE):
        covered = _covers(spans)
        candidates = [m.span(1) for m in form.finditer(text)]
        spans += [
            ("novel", start, end) for start, end in candidates
            if not covered(start, end) and novelty.is_secret(_surroundings(text, start, end, reach), text[start:end])
        ]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def masked(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    parts, done = [], 0
    for _, start, end in spans:
        if end > done:
            parts += [text[done:start], mask] if start >= done else []
            done = end
    return "".join([*parts, text[done:]])


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _scan(mask: str | None):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty()
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            found = [find_spans(t or "", novelty) for t in texts]
            columns = [*(batch.column(i) for i in range(batch.num_columns - 1))]
            if mask is not None:
                columns.append(pa.array([masked(t, s, mask) if s else t for t, s in zip(texts, found, strict=True)], pa.string()))
            spans = pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in one] for one in found], _SPANS)
            yield pa.RecordBatch.from_arrays([*columns, spans], [*batch.schema.names[:-1], *(["text"] if mask is not None else []), "spans"])

    return run


def scan(docs: DataFrame, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",), mask: str | None = None) -> DataFrame:
    """The columns ``keep`` and ``spans``, an array of (kind, start, end), of every row.

    With ``mask`` the text comes back too, each secret replaced by it and
    overlapping ones by one mask.  Whole texts are scanned; a null text has no
    secrets and stays null.
    """
    names = [f"c{i}" for i in range(len(keep))]
    rows = docs.select(*[F.col(c).alias(n) for c, n in zip(keep, names, strict=True)], F.col(text_column).cast("string").alias("text"))
    schema = [f"{n} {docs.schema[c].dataType.simpleString()}" for c, n in zip(keep, names, strict=True)]
    schema += (["text string"] if mask is not None else []) + ["spans array<struct<kind:string,start:bigint,end:bigint>>"]
    found = rows.mapInArrow(_scan(mask), ", ".join(schema))
    text = [F.col("text").alias(text_column)] if mask is not None else []
    return found.select(*[F.col(n).alias(c) for c, n in zip(keep, names, strict=True)], *text, "spans")
