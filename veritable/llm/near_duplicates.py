"""Near-duplicate classes from weighted MinHash signatures made of hashed darts.

A document is a bag of word shingles; a shingle that occurs ``n`` times weighs
``n``.  Each unit of weight is a region at which darts are thrown one after the
other, at ranks and coordinates that only a hash of the region decides.  The
earliest dart of each coordinate forms the signature, so two documents agree in
a coordinate with the probability of their weighted Jaccard similarity.  The
number of darts follows from the signature's length, not from the text's.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veritable.llm.components import connected
from veritable.llm.tables import keep, likely_in
from veritable.llm.texts import U64, hash_words, mix, shingles, slices

BANDS, ROWS = 24, 5
# Texts of crowded buckets are compared in cells of about this many texts and bytes, by longer signatures first.
CELL_TEXTS, CELL_BYTES, MARKS = 2048, 1 << 25, 800
_NONE = U64(0xFFFFFFFFFFFFFFFF)


def _regions(marks: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One region for each unit of weight: the n-th occurrence of a shingle in
    a row has a region of its own, the same in every document."""
    order = np.lexsort((marks, rows))
    marks, rows = marks[order], rows[order]
    new = np.ones(len(marks), bool)
    new[1:] = (marks[1:] != marks[:-1]) | (rows[1:] != rows[:-1])
    first = np.flatnonzero(new)
    nth = np.arange(len(marks)) - np.repeat(first, np.diff(np.append(first, len(marks))))
    return mix(marks + nth.astype(U64) * U64(0xD6E8FEB86659FD93)), rows


def signatures(regions: np.ndarray, rows: np.ndarray, n: int, size: int) -> np.ndarray:
    """Weighted MinHash signatures of ``n`` documents, ``size`` values each.

    ``rows`` gives the document of each region.  Darts arrive at a region as a
    Poisson process, drawn anew for every unit of rank; a document follows it
    up to a rank at which about ``size * (ln size + 2)`` darts have come.  Where
    a coordinate stays empty, the rank doubles.  Documents without regions keep
    the value "none".
    """
    result = np.full((n, size), _NONE, U64)
    weights = np.bincount(rows, minlength=n)
    limit = size * (np.log(size) + 2) / np.maximum(weights, 1)
    todo = weights > 0
    while todo.any():
        take = todo[rows]
        units = np.ceil(limit[rows[take]]).astype(np.int64)
        where = np.repeat(rows[take], units)
        unit = np.arange(len(where)) - np.repeat(np.cumsum(units) - units, units)
        at = np.repeat(regions[take], units) + unit.astype(U64) * U64(0x8CB92BA72F3D8DD7)
        rank = unit.astype(np.float64)
        end = np.minimum(rank + 1, limit[where])
        packed = np.full(n * size, _NONE, U64)
        while len(at):
            at = mix(at + U64(0xA0761D6478BD642F))
            rank = rank - np.log(((at >> U64(11)).astype(np.float64) + 0.5) / 2**53)
            near = np.flatnonzero(rank < end)
            at, where, rank, end = at[near], where[near], rank[near], end[near]
            dart = (at ^ (at >> U64(31))) * U64(0xE7037ED1A0B428DB)
            column = ((dart >> U64(32)) * U64(size)) >> U64(32)
            value = (rank.astype(np.float32).view(np.uint32).astype(U64) << U64(32)) | (dart & U64(0xFFFFFFFF))
            np.minimum.at(packed, where * size + column.astype(np.int64), value)
        packed = packed.reshape(n, size)
        result[todo] = packed[todo]
        todo &= (packed == _NONE).any(axis=1)
        limit = limit * 2
    return result


def band_keys(found: np.ndarray, bands: int, rows: int) -> np.ndarray:
    parts = found.reshape(len(found), bands, rows)
    keys = np.broadcast_to(np.arange(bands, dtype=U64), (len(found), bands)).copy()
    for i in range(rows):
        keys = mix(keys * U64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return keys.view(np.int64)


def _sketch(shingle: int, bands: int, rows: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=(1 << 27) // (bands * rows)):
            regions, where = _regions(*shingles(*hash_words(batch.column("text")), shingle))
            some = np.bincount(where, minlength=batch.num_rows) > 0
            found = signatures(regions, where, batch.num_rows, bands * rows)[some]
            keys = band_keys(found, bands, rows)
            offsets = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * bands)
            yield pa.RecordBatch.from_arrays([batch.column("node").filter(pa.array(some)), pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))], ["node", "keys"])

    return run


def similarities(left: pa.Array, right: pa.Array, shingle: int) -> np.ndarray:
    """Exact weighted Jaccard similarity of the texts of two columns, row by row."""
    (a, at), (b, bt) = (_regions(*shingles(*hash_words(x), shingle)) for x in (left, right))
    return _bag_similarity(a, at, b, bt, len(left))


def _bag_similarity(a: np.ndarray, at: np.ndarray, b: np.ndarray, bt: np.ndarray, n: int) -> np.ndarray:
    """The same for regions ``a`` and ``b`` that belong to the rows ``at`` and ``bt``."""
    marks, rows = np.concatenate([a, b]), np.concatenate([at, bt])
    order = np.lexsort((marks, rows))
    marks, rows = marks[order], rows[order]
    both = np.bincount(rows[1:][(marks[1:] == marks[:-1]) & (rows[1:] == rows[:-1])], minlength=n)
    return both / np.maximum(np.bincount(rows, minlength=n) - both, 1)


def _verify(shingle: int, threshold: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = similarities(batch.column("text"), batch.column("lead_text"), shingle) >= threshold
            yield batch.select(["root", "lead_root"]).filter(pa.array(found))

    return run


def _close_pairs(marks: np.ndarray, roots: np.ndarray, sides: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of texts of different classes, one from each side (or both from the
    only one), whose signatures agree about as often as ``threshold`` asks; the
    closest come first.  A margin of six standard deviations passes all but one
    in a billion of the pairs that are alike.

    One bit of each value is compared first, 64 at a time: half of the values
    that differ agree in it.
    """
    count, margin = marks.shape[1], 6 * np.sqrt(threshold * (1 - threshold) / marks.shape[1])
    bits = np.packbits(marks & 1, axis=1)
    words = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8))).view(U64)
    even = (1 + threshold) / 2
    most = count * (1 - even + 6 * np.sqrt(even * (1 - even) / count))
    second, found = np.flatnonzero(sides == sides.max()), []
    for i in np.flatnonzero(sides == sides.min()):
        others = second[(roots[second] != roots[i]) & ((second > i) | (sides[second] != sides[i]))]
        others = others[np.bitwise_count(words[others] ^ words[i]).sum(axis=1) <= most]
        agree = (marks[others] == marks[i]).mean(axis=1)
        near = agree >= threshold - margin
        found.append((np.full(near.sum(), i), others[near], agree[near]))
    left, right, agree = (np.concatenate(part) for part in zip(*found))
    order = np.argsort(-agree, kind="stable")
    return left[order], right[order]


def _regions_of(regions: np.ndarray, sizes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The regions of ``texts`` one after the other, and the place of each one's text."""
    own, first = sizes[texts], (np.cumsum(sizes) - sizes)[texts]
    where = np.repeat(np.arange(len(texts)), own)
    return regions[np.repeat(first - np.cumsum(own) + own, own) + np.arange(len(where))], where


def _join_cells(shingle: int, threshold: float):
    """Links between the classes in two cells of texts: as many as it takes to
    join all classes that are linked, each proved by an exact comparison."""

    def run(table: pa.Table) -> pa.Table:
        found, sizes, marks = [], [], []
        for batch in slices(table.select(["text"]).to_batches(), limit=(1 << 27) // MARKS):
            regions, rows = _regions(*shingles(*hash_words(batch.column("text")), shingle))
            found.append(regions)
            sizes.append(np.bincount(rows, minlength=batch.num_rows))
            marks.append(signatures(regions, rows, batch.num_rows, MARKS).astype(np.uint8))
        regions, sizes = np.concatenate(found), np.concatenate(sizes)
        names = table.column("root").combine_chunks().dictionary_encode()
        roots = np.asarray(names.indices)
        left, right = _close_pairs(np.concatenate(marks), roots, np.asarray(table.column("side")), threshold)
        links, merged = [], np.arange(len(names.dictionary))
        while len(left):
            some = max(1, int(np.searchsorted(np.cumsum(sizes[left] + sizes[right]), 1 << 21)))
            a, b = left[:some], right[:some]
            (one, at), (two, bt) = _regions_of(regions, sizes, a), _regions_of(regions, sizes, b)
            alike = _bag_similarity(one, at, two, bt, len(a)) >= threshold
            for i, j in zip(roots[a[alike]].tolist(), roots[b[alike]].tolist()):
                if merged[i] != merged[j]:
                    links.append((i, j))
                    merged[merged == merged[j]] = merged[i]
            left, right = left[some:], right[some:]
            apart = merged[roots[left]] != merged[roots[right]]
            left, right = left[apart], right[apart]
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({c: names.dictionary.take(pa.array(ends[:, i])) for i, c in enumerate(("root", "lead_root"))})

    return run


def _pairs(members: DataFrame, leads: DataFrame) -> DataFrame:
    """Each member of a bucket with the bucket's leads of other classes, once
    for all buckets.  Both sides are (``key``, ``node``, ``root``)."""
    member, lead = F.struct("node", "root"), F.struct(F.col("lead").alias("node"), F.col("lead_root").alias("root"))
    sides = members.join(leads.toDF("key", "lead", "lead_root"), "key").where("root <> lead_root")
    both = sides.select(F.greatest(member, lead).alias("a"), F.least(member, lead).alias("b")).distinct()
    return both.select(F.col("a.node").alias("node"), F.col("a.root").alias("root"), F.col("b.node").alias("lead"), F.col("b.root").alias("lead_root"))


def _links(pairs: DataFrame, texts: DataFrame, shingle: int, threshold: float) -> DataFrame:
    """The classes (``root``, ``lead_root``) of those pairs whose texts are alike."""
    sides = pairs.join(texts, "node").join(texts.select(F.col("node").alias("lead"), F.col("text").alias("lead_text")), "lead")
    return sides.select("root", "lead_root", "text", "lead_text").mapInArrow(_verify(shingle, threshold), "root binary, lead_root binary")


def _merged(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` (``node``, ``root``) after classes that ``links`` joins became one."""
    joined = connected(links, "root", "lead_root").toDF("root", "to")
    return roots.join(joined, "root", "left").select("node", F.coalesce("to", "root").alias("root"))


def _unsettled(members: DataFrame) -> DataFrame:
    """The members of buckets that hold more than one class."""
    mixed = members.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    return members.join(mixed.select("key"), "key")


def _crowds(crowded: DataFrame, pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The ``crowd`` of each class (``root``) of ``crowded`` texts.  Texts of one
    bucket are of one crowd, since each was paired with the bucket's bounds."""
    ends = pairs.select("node", "lead").union(pairs.select("lead", "node")).join(crowded, "node").select("root", F.col("lead").alias("node"))
    edges = keep(ends.join(roots.toDF("node", "to"), "node").select("root", "to").where("root <> to").distinct(), "edges")
    return connected(edges, "root", "to").toDF("root", "crowd")


def _cells(crowded: DataFrame, shingle: int, threshold: float) -> DataFrame:
    """Deal the texts of each crowd to all pairs of cells that may hold a link:
    ``pair`` and ``side`` are added.

    A small crowd is one cell.  A large one is divided by length, in steps so
    wide that texts two steps apart can't be alike, and then by a hash, so no
    cell outgrows a task.
    """
    words = F.regexp_count("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"))
    step = F.floor(F.log(F.greatest(words - shingle + 1, F.lit(1))) / -F.log(F.lit(threshold)) * (1 - 1e-9))
    cells = F.ceil(F.greatest(F.count(F.lit(1)) / CELL_TEXTS, F.sum(F.octet_length("text")) / CELL_BYTES))
    sized = crowded.join(crowded.groupBy("crowd").agg(cells.alias("n")), "crowd").withColumn("step", F.when(F.col("n") > 1, step).otherwise(0)).drop("n")
    counts = keep(sized.groupBy("crowd", "step").agg(cells.alias("n")), "cells")
    for name, away in (("n", 0), ("above", 1), ("below", -1)):
        sized = sized.join(counts.select("crowd", (F.col("step") - away).alias("step"), F.col("n").alias(name)), ["crowd", "step"], "left")
    sized = sized.withColumn("cell", F.pmod(F.xxhash64("text"), "n"))
    numbers = lambda n: F.when(F.col(n) > 0, F.sequence(F.lit(0), F.col(n) - 1)).otherwise(F.array().cast("array<bigint>"))
    pair = lambda step, one, two, side: F.struct(F.concat_ws(" ", step, one, two).alias("pair"), side.cast("int").alias("side"))
    cell, step = F.col("cell"), F.col("step")
    pairs = F.concat(
        F.transform(numbers("n"), lambda i: pair(F.concat(step, F.lit("=")), F.least(cell, i), F.greatest(cell, i), cell > i)),
        F.transform(numbers("above"), lambda i: pair(step, cell, i, F.lit(0))),
        F.transform(numbers("below"), lambda i: pair(step - 1, i, cell, F.lit(1))),
    )
    return sized.select("crowd", "root", "text", F.explode(pairs).alias("at")).select("crowd", "root", "text", "at.pair", "at.side")


def near_duplicate_classes(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    shingle: int = 5, threshold: float = 0.8, bands: int = BANDS, rows: int = ROWS,
) -> DataFrame:
    """The near-duplicate class of every document.

    Returns ``id_column``, ``class_id`` (the smallest id of the class) and
    ``class_size``, one row per input row.  Documents belong to one class if a
    chain of texts leads from one to the other in which neighbours are equal
    or have a weighted Jaccard similarity of ``threshold`` or more.

    Equal texts collapse first, so thousands of copies are one text.  Texts
    that share a band are compared with the two texts that bound it (smallest
    and largest digest), which settles nearly all bands.  Where a band still
    holds several classes, its texts are dealt to cells of bounded size.  Cells
    of like text lengths are compared whole, by signatures first, and only the
    links that join classes leave a task.  Each link is proved by an exact
    comparison.  With the default bands, texts at the threshold share no band
    with a probability below 0.0002.  Comparing signatures takes time with the
    square of a crowd of texts a little less alike than the threshold: about a
    second for 10,000 texts.

    A null text counts as empty.  Texts without words are alike only if equal.
    Rows that repeat are rows of one class; an empty table gives no rows; null
    ids stay, and a class of null ids only has a null ``class_id``.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    base = docs.select(F.col(id_column).alias("id"), text.alias("text")).withColumn("node", F.unhex(F.md5("text")))
    sketches = keep(base.select("node", "text").mapInArrow(_sketch(shingle, bands, rows), "node binary, keys array<bigint>"), "sketches")
    own = sketches.select(F.explode("keys").alias("key"), "node", F.col("node").alias("root"))
    bounds = own.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high")
    bounds = bounds.select("key", F.explode(F.array("low", "high")).alias("node"))
    pairs = keep(_pairs(own, bounds.withColumn("root", F.col("node"))), "pairs")
    named = pairs.select("node").union(pairs.select("lead")).distinct()
    wanted = likely_in(base.select("node", "text"), "node", named)
    # An inner join, since Catalyst would move a semi join below the filter and shuffle every text.
    texts = keep(wanted.join(named, "node").groupBy("node").agg(F.max("text").alias("text")), "texts")
    links = keep(_links(pairs, texts, shingle, threshold), "links")
    roots = keep(_merged(texts.select("node", F.col("node").alias("root")), links), "roots")
    members = sketches.join(roots, "node").select(F.explode("keys").alias("key"), "node", "root")
    mixed = keep(_unsettled(members), "unsettled").join(bounds, ["key", "node"], "left_anti")
    crowded = keep(_unsettled(mixed).select("node", "root").distinct(), "crowded")
    dealt = crowded.join(_crowds(crowded, pairs, roots), "root").join(texts, "node").select("crowd", "root", "text")
    cells = _cells(keep(dealt, "crowds"), shingle, threshold)
    links = keep(cells.groupBy("crowd", "pair").applyInArrow(_join_cells(shingle, threshold), "root binary, lead_root binary"), "links")
    roots = keep(_merged(roots, links), "roots")
    placed = keep(base.select("id", "node").join(roots, "node", "left").select("id", F.coalesce("root", "node").alias("class")), "placed")
    classes = placed.groupBy("class").agg(F.min("id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return placed.join(classes, "class").select(F.col("id").alias(id_column), "class_id", "class_size")
