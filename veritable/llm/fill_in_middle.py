"""Fill-in-the-middle training texts: a document cut twice and put together anew.

Cuts fall between units, a unit being a word with the white space before it, or
the white space that ends a text.  They are found eight bytes at a time: texts
are read as 64-bit words, arithmetic on a word marks the bytes that end a unit,
and a unit is looked up by counting marks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veritable.llm.bits import Bits
from veritable.llm.texts import U64, slices, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_ONES = U64(0x0101010101010101)
_HIGH, _LOW = _ONES * U64(0x80), _ONES * U64(0x7F)


def white_space(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is a space or one of the codes 9 to 13."""
    low = words & _LOW
    other = low ^ (_ONES * U64(0x20))
    blank = ~(other + _LOW)
    control = (low + _ONES * U64(0x80 - 9)) & ~(low + _ONES * U64(0x80 - 14))
    return (blank | control) & ~words & _HIGH


def unit_ends(words: np.ndarray, ends: np.ndarray) -> Bits:
    """Marks (high bits) of the bytes that end a unit: those before white space
    which are none themselves, and the last byte of every text (``ends``)."""
    space = white_space(words)
    following = space >> U64(8)
    following[:-1] |= space[1:] << U64(56)
    marks = following & ~space & _HIGH
    np.bitwise_or.at(marks, ends >> 3, U64(0x80) << (8 * (ends & 7)).astype(U64))
    return Bits(marks)


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, limit=1 << 22):
        raw, offsets = text_bytes(batch.column("text"))
        words = np.pad(raw, (0, -len(raw) % 8)).view(U64)
        starts, ends = offsets[:-1], offsets[1:]
        units = unit_ends(words, ends[ends > starts] - 1)
        # Bytes 10xxxxxx continue a code point, all others begin one.
        points = Bits(~(words & ~(words << U64(1))) & _HIGH)
        first = units.rank(8 * starts)
        n = units.rank(8 * ends) - first
        draws = [np.asarray(batch.column(c)) % (n + 1) for c in ("one", "two")]
        chars = []
        for nth in (np.minimum(*draws), np.maximum(*draws)):
            at = starts.copy()
            some = nth > 0
            at[some] = (units.select((first + nth)[some] - 1) >> 3) + 1
            chars.append(points.rank(8 * at) - points.rank(8 * starts))
        columns = [*(batch.column(c) for c in ("id", "text", "form")), n, chars[0], chars[1] - chars[0]]
        yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns], ["id", "text", "form", "n", "prefix", "middle"])


def rearrange(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Every document as a training text: ``id_column``, ``n`` (units), ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output``.

    Of 100 texts about ``rate`` are cut; of those, ``suffix_first`` take the form
    ``spm`` (suffix, prefix, middle) and the others ``psm``.  All draws follow
    from ``seed`` and the id, so a rerun gives the same texts.  The others, empty
    texts and texts that hold one of the three marks stay ``plain``; their parts
    have no lengths.  A null text counts as empty.  Rows that repeat are treated
    alike, and so are all rows without an id.  A text of any length is cut whole;
    it takes about six times its size in memory.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint")
    plain = (text == "") | text.rlike("|".join((PREFIX, SUFFIX, MIDDLE))) | (draw(2) % 100 >= rate)
    form = F.when(plain, "plain").when(draw(3) % 100 < suffix_first, "spm").otherwise("psm")
    drawn = docs.select(F.col(id_column).alias("id"), text.alias("text"), form.alias("form"), draw(0).alias("one"), draw(1).alias("two"))
    kept = ", ".join(f"{c} {drawn.schema[c].dataType.simpleString()}" for c in ("id", "text", "form"))
    cut = drawn.mapInArrow(_cut, f"{kept}, n long, prefix long, middle long")
    part = lambda start, length: F.substr("text", start.cast("int"), length.cast("int"))
    before, middle = part(F.lit(1), F.col("prefix")), part(F.col("prefix") + 1, F.col("middle"))
    after = part(F.col("prefix") + F.col("middle") + 1, F.length("text"))
    joined = F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), before, F.lit(SUFFIX), after, F.lit(MIDDLE), middle)).when(
        F.col("form") == "spm", F.concat(F.lit(SUFFIX), after, F.lit(PREFIX), before, F.lit(MIDDLE), middle)
    )
    length = lambda c: F.when(F.col("form") != "plain", F.col(c))
    return cut.select(
        F.col("id").alias(id_column), "n", "form", length("prefix").alias("prefix_chars"), length("middle").alias("middle_chars"),
        F.coalesce(joined, "text").alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The document that :func:`rearrange` made ``output`` from."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    return F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
