"""Mixing sources to target weights by entropy balancing.

Among all document rates that give every source its target number of words,
entropy balancing takes those closest to 1 in relative entropy.  They have the
form ``exp(a * size)`` with one multiplier ``a`` for each source, the solution
of a convex dual problem, which Newton steps solve for all sources at once.
Rates are then rounded to whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veritable.llm.tables import keep

BINS = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, cap: float) -> DataFrame:
    """Per source: ``sid``, ``source_size``, ``docs`` and ``target`` words.

    Sources take the weights in turn, in code point order with null last, and
    share ``share`` times all words by weight.  A target stops at ``cap`` times
    the source's words; what is left over is shared by weight among the rest.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    everything = Window.partitionBy()
    totals = totals.withColumn("sid", F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.col("sid") - 1, F.lit(len(weights))) + 1)
    )
    # Sources reach their cap in this order as the common level rises.
    filled = totals.withColumn("reach", cap * F.col("source_size") / F.col("weight"))
    order = Window.orderBy("reach", "sid")
    before = F.coalesce(F.sum(cap * F.col("source_size")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    filled = filled.withColumn("level", (share * F.sum("source_size").over(everything) - before) / open_weight)
    level = F.min(F.when(F.col("level") <= F.col("reach"), F.struct("reach", "sid", "level"))).over(everything)["level"]
    target = F.least(F.col("weight") * F.coalesce(level, F.lit(float("inf"))), cap * F.col("source_size"))
    return filled.select("source", "sid", "source_size", "docs", target.alias("target"))


def _rate(multiplier: Column, size: Column, cap: float) -> Column:
    return F.least(F.exp(F.least(multiplier * size, F.lit(30.0))), F.lit(cap))


def dual_multipliers(sizes: DataFrame, sources: DataFrame, cap: float, steps: int = 12) -> DataFrame:
    """``sid`` and ``multiplier`` (per mean document size) that meet the targets.

    Documents of equal size have equal rates, so each step sums over the
    distinct sizes of a source.  Newton steps are taken on the logarithm of the
    words and halve the bracket where they would leave it.
    """
    scale = F.greatest(F.col("source_size") / F.col("docs"), F.lit(1e-9))
    counts = sizes.where("size > 0").groupBy("sid", "size").agg(F.count(F.lit(1)).alias("n"))
    counts = keep(counts.join(sources.select("sid", scale.alias("scale"), "target"), "sid").withColumn("x", F.col("size") / F.col("scale")), "size_counts")
    state = counts.groupBy("sid").agg(F.lit(0.0).alias("a"), F.lit(-60.0).alias("low"), F.lit(60.0).alias("high"))
    for _ in range(steps):
        rate = _rate(F.col("a"), F.col("x"), cap)
        words = F.col("n") * F.col("size") * rate
        sums = counts.join(state, "sid").groupBy("sid", "a", "low", "high", "target").agg(
            F.sum(words).alias("f"), F.sum(F.when(rate < cap, words * F.col("x")).otherwise(0.0)).alias("g")
        )
        short = F.col("f") < F.col("target")
        low, high = F.when(short, F.col("a")).otherwise(F.col("low")), F.when(short, F.col("high")).otherwise(F.col("a"))
        step = F.col("a") + F.try_divide(F.ln(F.greatest("target", F.lit(1e-9)) / F.col("f")) * F.col("f"), F.col("g"))
        inside = (step > low) & (step < high)
        state = sums.select("sid", F.when(inside, step).otherwise((low + high) / 2).alias("a"), low.alias("low"), high.alias("high"))
    return state.select("sid", F.col("a").alias("multiplier"))


def mix_sources(
    docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
    weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, cap: int = 2,
) -> DataFrame:
    """How often the mix repeats each document, so that sources meet their targets.

    Returns ``id_column``, ``size`` (words between ASCII white space; null text:
    0), ``source_size``, ``target``, ``copies`` (whole copies, at most ``cap``),
    ``part`` (words of one more, cut copy) and ``taken`` (all words taken).

    A rate is rounded up for the documents whose hashed place is below its
    fraction; the place at which rounding changes is moved until a source's
    words equal its target, and the document at that place is cut.  So a source
    misses its target by less than a word, and a rerun takes the same copies.
    Documents without words take none.  Rows with equal ids are separate
    documents; an empty table gives no rows.
    """
    words = F.regexp_count(F.col(text_column).cast("string"), F.lit(r"[^\x20\x09-\x0D]+"))
    sizes = keep(
        docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), F.coalesce(words, F.lit(0)).cast("bigint").alias("size")), "sizes"
    )
    sources = keep(source_targets(sizes, weights, share, cap), "sources")
    known = sources.withColumnRenamed("source", "name")
    sizes = sizes.join(known, F.col("source").eqNullSafe(F.col("name"))).drop("name", "source")
    solved = keep(dual_multipliers(sizes, sources, cap), "multipliers")
    rate = _rate(F.col("multiplier"), F.col("size") * F.col("docs") / F.greatest("source_size", F.lit(1)), cap)
    rated = sizes.join(solved, "sid", "left").withColumn("rate", F.coalesce(rate, F.lit(0.0)))
    whole = F.floor("rate").cast("bigint")
    place = F.pmod(F.xxhash64("id", "size"), F.lit(1 << 40)) / float(1 << 40) - (F.col("rate") - F.floor("rate"))
    rated = rated.withColumns({"whole": whole, "place": place, "more": F.when(whole < cap, F.col("size")).otherwise(0)})
    rated = keep(rated.withColumn("bin", F.floor((F.col("place") + 1) * (BINS / 2)).cast("int")), "rates")
    # Words of all documents at earlier places: bins before, then rows within the bin.
    bins = rated.groupBy("sid", "bin").agg(F.sum("more").alias("more"), F.sum(F.col("whole") * F.col("size")).alias("sure"))
    source = Window.partitionBy("sid")
    ahead = F.sum("more").over(source.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1))
    bins = bins.select("sid", "bin", F.coalesce(ahead, F.lit(0)).alias("ahead"), F.sum("sure").over(source).alias("sure"))
    rows = Window.partitionBy("sid", "bin").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rated.withColumn("within", F.coalesce(F.sum("more").over(rows), F.lit(0))).join(bins, ["sid", "bin"])
    wanted = F.round(F.col("target")).cast("bigint") - F.col("sure") - F.col("ahead") - F.col("within")
    extra = F.greatest(F.lit(0), F.least(F.col("more"), wanted))
    full = (extra == F.col("size")) & (F.col("size") > 0)
    return placed.withColumn("extra", extra).select(
        F.col("id").alias(id_column), "size", "source_size", "target",
        (F.when(F.col("size") > 0, F.col("whole")).otherwise(0) + full.cast("bigint")).alias("copies"),
        F.when(full, 0).otherwise(F.col("extra")).alias("part"), (F.col("whole") * F.col("size") + F.col("extra")).alias("taken"),
    )
