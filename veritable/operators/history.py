"""Auditing, repairing and building histories of dated versions.

A version covers the days from its start to its end, both included.  Versions
collapse to distinct (key, start, end) lines before they are ordered, so a key
has no more lines to sort than it has pairs of days, however often rows repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veritable.operators.checks import expand_copies
from veritable.operators.columns import col
from veritable.operators.scd import CLOSE_SUFFIX, HISTORY_COLUMNS, OPEN_END, START_SUFFIX

LAST_DAY = "9999-12-31"


def _day(text: Column) -> Column:
    """The date a bound begins with; NULL if it is no real one."""
    first = F.substring(text, 1, 10)
    return F.when(first.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), first.try_cast("date"))


def audit_history(history: DataFrame) -> DataFrame:
    """One row per id and broken rule, with the number of ``versions`` that break it.

    ``no_open``: no version is open (flag false); ``several_open``: more than
    one is; ``flag``: flag and end contradict each other; ``dates``: a bound is
    no date, or the end precedes the start, and the version covers no day;
    ``overlap``: another version covers one of its days; ``gap``: no version
    covers the day before it, though an earlier one exists.  A missing flag
    counts as closed.
    """
    start, end = _day(F.col("start_date")), _day(F.col("end_date"))
    valid = F.coalesce(start <= end, F.lit(False))
    lines = history.select(
        "id", F.coalesce(~F.col("history_flag"), F.lit(False)).alias("open"), F.coalesce(F.substring("end_date", 1, 10) == LAST_DAY, F.lit(False)).alias("endless"),
        F.when(valid, F.unix_date(start)).alias("since"), F.when(valid, F.unix_date(end)).alias("until"),
    ).groupBy("id", "open", "endless", "since", "until").agg(F.count(F.lit(1)).alias("n"))
    ordered = Window.partitionBy("id").orderBy("since", "until", "open")
    before = F.max("until").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    # Only versions that start earlier can cover the day before.
    reach = F.max("until").over(Window.partitionBy("id").orderBy("since").rangeBetween(Window.unboundedPreceding, -1))
    covered = F.col("since").isNotNull()
    marked = lines.select(
        "*", (covered & ((F.col("n") > 1) | (before >= F.col("since")) | (F.lead("since").over(ordered) <= F.col("until")))).alias("overlap"),
        (covered & (reach < F.col("since") - 1)).alias("gap"),
    )
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    found = marked.groupBy("id").agg(
        F.sum("n").alias("all"), total(F.col("open")).alias("opened"), total(F.col("open") != F.col("endless")).alias("flag"), total(~covered).alias("dates"),
        total(F.col("overlap")).alias("overlap"), total(F.col("gap")).alias("gap"),
    )
    rules = {
        "no_open": F.when(F.col("opened") == 0, F.col("all")), "several_open": F.when(F.col("opened") > 1, F.col("opened")),
        **{name: F.col(name) for name in ("flag", "dates", "overlap", "gap")},
    }
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), n.cast("bigint").alias("versions")) for name, n in rules.items()]))
    return found.select("id", pairs.alias("r")).where(F.col("r.versions") > 0).select("id", "r.rule", "r.versions")


def close_versions(versions: DataFrame, key: str, day: str) -> DataFrame:
    """Bounds and flag of versions that each last until the key's next day:
    ``start_date``, ``end_date`` and ``history_flag`` replace ``day``."""
    days = versions.select(col(key), col(day)).distinct()
    following = days.withColumn("_next", F.lead(day).over(Window.partitionBy(col(key)).orderBy(day)))
    text = lambda d: F.date_format(d, "yyyy-MM-dd")
    return versions.join(following, [key, day]).select(
        *[col(c) for c in versions.columns if c != day],
        F.concat(text(F.col(day)), F.lit(START_SUFFIX)).alias("start_date"),
        F.when(F.col("_next").isNull(), F.lit(OPEN_END)).otherwise(F.concat(text(F.date_sub("_next", 1)), F.lit(CLOSE_SUFFIX))).alias("end_date"),
        F.col("_next").isNotNull().alias("history_flag"),
    )


def split_history(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A history in which each id has one unbroken line of versions, the last of
    them open, and the versions that found no place in it.

    Of several versions with one start day the first stays in this order: open
    before closed, then the greatest end, name and city (NULL least).  Versions
    without a real start date have no place.  The next start day ends a version.
    """
    lines = history.select(*HISTORY_COLUMNS).groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).withColumn("_day", _day(F.col("start_date")))
    order = [F.coalesce("history_flag", F.lit(True)), *[F.col(c).desc_nulls_last() for c in ("end_date", "name", "city", "start_date")]]
    ranked = lines.withColumn("_place", F.row_number().over(Window.partitionBy("id", "_day").orderBy(*order)))
    chosen = F.col("_day").isNotNull() & (F.col("_place") == 1)
    kept = close_versions(ranked.where(chosen).select("id", "name", "city", "_day"), "id", "_day")
    left_out = ranked.withColumn("copies", F.col("copies") - chosen.cast("int")).drop("_day", "_place")
    return kept, expand_copies(left_out)
