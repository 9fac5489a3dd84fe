"""Expected states of slowly changing dimensions.

Type 1: an upsert where every delta row replaces the rows of its key and keys
never received are kept.  Type 2: the history where arriving keys close their
open versions and every arriving row opens a new one.  All pieces are joins on
the key and unions; replays over many batches are computed in closed form
(one plan) instead of one merge per batch.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veritable.operators.checks import align_pair, expand_copies, row_counts
from veritable.operators.columns import col

# Text formats of version bounds.
OPEN_END = "9999-12-31T23:59:59.999Z"
START_SUFFIX = "T00:00:00.0000Z"
CLOSE_SUFFIX = "T23:59:59.0000Z"
HISTORY_COLUMNS = ["id", "name", "city", "start_date", "end_date", "history_flag"]


def _keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct key values.  Deduplicating before a semi or anti join lets a
    key repeated many times collapse in the map-side partial aggregate instead
    of landing whole in one join task."""
    return df.select(col(key)).distinct()


# ------------------------------------------------------------------ type 1


def scd1_updates(existing: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Delta rows whose key exists in the snapshot (each delta row once)."""
    return delta.join(_keys(existing, key), key, "left_semi")


def scd1_inserts(existing: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Delta rows with a key the snapshot lacks; NULL keys match nothing."""
    return delta.join(_keys(existing, key), key, "left_anti")


def scd1_not_received(existing: DataFrame, delta: DataFrame, key: str, null_safe: bool = False) -> DataFrame:
    """Snapshot rows whose key no delta row has; kept, never deleted.

    With ``null_safe`` a NULL key in the snapshot counts as received when the
    delta has NULL keys too (the snapshot's NULL-key rows are replaced).
    """
    if not null_safe:
        return existing.join(_keys(delta, key), key, "left_anti")
    keys = _keys(delta, key).select(col(key).alias("_delta_key"))
    return existing.join(keys, col(key).eqNullSafe(F.col("_delta_key")), "left_anti")


def scd1_merge(existing: DataFrame, delta: DataFrame, key: str, null_safe: bool = False) -> DataFrame:
    """Expected table after an upsert: every delta row plus untouched snapshot
    rows.  Updates and inserts together are the whole delta, so one anti join
    suffices.  No change detection, deletes or de-duplication.

    A NULL key matches nothing, so NULL-key rows add up when a delta is applied
    again.  With ``null_safe`` the delta's NULL-key rows replace the existing ones.
    """
    return delta.unionByName(scd1_not_received(existing, delta, key, null_safe))


def scd1_replay(existing: DataFrame, deltas: DataFrame, key: str, batch_col: str) -> DataFrame:
    """State after applying each batch of ``deltas`` in ascending order as a
    type 1 merge, computed in one plan.

    A key's final rows are all its rows from the latest batch that has it;
    keys never received keep their snapshot rows; rows with a NULL key match
    nothing and all accumulate.
    """
    columns = existing.columns
    keyed = deltas.where(col(key).isNotNull())
    latest = keyed.groupBy(col(key)).agg(F.max(col(batch_col)).alias("_latest"))
    winners = keyed.join(latest, [key]).where(col(batch_col) == F.col("_latest")).select(*[col(c) for c in columns])
    orphans = deltas.where(col(key).isNull()).select(*[col(c) for c in columns])
    untouched = existing.join(_keys(keyed, key), key, "left_anti")
    return winners.unionByName(orphans).unionByName(untouched)


def latest_batch_rows(rows: DataFrame, key: str, batch_col: str) -> DataFrame:
    """Of each key, the rows of its latest batch (no batch comes before all
    others); rows with a NULL key all stay."""
    latest = rows.where(col(key).isNotNull()).groupBy(col(key).alias("_key")).agg(F.max(col(batch_col)).alias("_latest"))
    joined = rows.join(latest, col(key) == F.col("_key"), "left")
    return joined.where(col(key).isNull() | col(batch_col).eqNullSafe(F.col("_latest"))).select(*[col(c) for c in rows.columns])


# ------------------------------------------------------------------ type 2


def start_text(as_of: date) -> str:
    """Start bound of a version opened on ``as_of``."""
    return as_of.isoformat() + START_SUFFIX


def close_text(as_of: date) -> str:
    """End bound of a version closed by a batch applied on ``as_of`` (the day before)."""
    return (as_of - timedelta(days=1)).isoformat() + CLOSE_SUFFIX


def scd2_open(rows: DataFrame, as_of: date) -> DataFrame:
    """Open a version for every row: start as_of, open end, flag false."""
    return rows.select(
        "id", "name", "city",
        F.lit(start_text(as_of)).alias("start_date"),
        F.lit(OPEN_END).alias("end_date"),
        F.lit(False).alias("history_flag"),
    )


def scd2_new_versions(history: DataFrame, incoming: DataFrame, as_of: date) -> DataFrame:
    """Incoming rows whose id already has history, opened as new versions."""
    return scd2_open(incoming.join(_keys(history, "id"), "id", "left_semi"), as_of)


def scd2_expire(history: DataFrame, incoming: DataFrame, as_of: date) -> DataFrame:
    """Open versions of arriving ids, closed the day before as_of."""
    opened = history.where(~F.col("history_flag"))
    hit = opened.join(_keys(incoming, "id"), "id", "left_semi")
    return hit.select(
        "id", "name", "city", "start_date",
        F.lit(close_text(as_of)).alias("end_date"),
        F.lit(True).alias("history_flag"),
    )


def scd2_merge(history: DataFrame, incoming: DataFrame, as_of: date) -> DataFrame:
    """Whole expected history after one incoming batch.

    Untouched rows stay; open versions of arriving ids close the day before
    as_of; every incoming row opens on as_of.  Versions of arriving ids that
    were opened on as_of itself are replaced rather than closed, so a same-day
    rerun gives the same rows.
    """
    ids = incoming.select("id").distinct().withColumn("_arrived", F.lit(True))
    marked = history.join(ids, "id", "left")
    arrived = F.coalesce(F.col("_arrived"), F.lit(False))
    is_open = ~F.col("history_flag")
    same_day = arrived & is_open & (F.col("start_date") == F.lit(start_text(as_of)))
    kept = marked.where(~F.coalesce(same_day, F.lit(False))).select(
        "id", "name", "city", "start_date",
        F.when(arrived & is_open, F.lit(close_text(as_of))).otherwise(F.col("end_date")).alias("end_date"),
        F.when(arrived & is_open, F.lit(True)).otherwise(F.col("history_flag")).alias("history_flag"),
    )
    return kept.unionByName(scd2_open(incoming, as_of))


def _fmt(day):
    return F.date_format(day, "yyyy-MM-dd")


def month_as_of(month):
    """First day of the month after a yyyyMM batch month."""
    return F.add_months(F.to_date(F.concat(month.cast("string"), F.lit("01")), "yyyyMMdd"), 1)


def scd2_replay(history: DataFrame, incoming: DataFrame, batch_col: str) -> DataFrame:
    """History after applying every batch in ascending order as a type 2
    merge, with as_of = the first day of the month after each batch.

    Closed form in one plan: each incoming row opens on its batch's as_of and,
    if its id arrives again later, closes the day before the next arrival's
    as_of; open history versions close at the id's first arrival (or are
    replaced when they opened on that very day).  The window runs over the
    distinct (id, batch) pairs only, so a hot id contributes a handful of rows
    to it however many deltas it has.
    """
    batches = incoming.select("id", col(batch_col).alias("_m")).distinct()
    nxt = Window.partitionBy("id").orderBy("_m")
    per_batch = batches.select(F.col("id").alias("_pid"), "_m", F.lead("_m").over(nxt).alias("_next"))
    opened = incoming.join(per_batch, (F.col("id") == F.col("_pid")) & (col(batch_col) == F.col("_m"))).select(
        "id", "name", "city",
        F.concat(_fmt(month_as_of(F.col("_m"))), F.lit(START_SUFFIX)).alias("start_date"),
        F.when(F.col("_next").isNull(), F.lit(OPEN_END))
        .otherwise(F.concat(_fmt(F.date_sub(month_as_of(F.col("_next")), 1)), F.lit(CLOSE_SUFFIX)))
        .alias("end_date"),
        F.col("_next").isNotNull().alias("history_flag"),
    )
    first = batches.groupBy("id").agg(F.min("_m").alias("_first"))
    marked = history.join(first, "id", "left")
    arrived = F.col("_first").isNotNull()
    is_open = ~F.col("history_flag")
    first_start = F.concat(_fmt(month_as_of(F.col("_first"))), F.lit(START_SUFFIX))
    same_day = arrived & is_open & (F.col("start_date") == first_start)
    kept = marked.where(~F.coalesce(same_day, F.lit(False))).select(
        "id", "name", "city", "start_date",
        F.when(arrived & is_open, F.concat(_fmt(F.date_sub(month_as_of(F.col("_first")), 1)), F.lit(CLOSE_SUFFIX)))
        .otherwise(F.col("end_date")).alias("end_date"),
        F.when(arrived & is_open, F.lit(True)).otherwise(F.col("history_flag")).alias("history_flag"),
    )
    return kept.unionByName(opened)


# ------------------------------------------------------------ change files


def change_feed(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """The rows that lead from one full load to the next, with their ``change``.

    All new rows of a key that is only in ``new`` (``insert``) or whose rows
    differ (``update``), and all old rows of one that is gone (``delete``), each
    as often as it occurs.  NULL equals NULL, in keys too.
    """
    rows = row_counts(*align_pair(old, new))
    had, has = F.sum("_s"), F.sum("_t")
    change = F.when(had == 0, "insert").when(has == 0, "delete").otherwise("update")
    changed = rows.groupBy(col(key).alias("_key")).agg(change.alias("change"), F.bool_or(F.col("_s") != F.col("_t")).alias("_differs"))
    found = rows.join(changed.where("_differs"), col(key).eqNullSafe(F.col("_key")))
    copies = F.when(F.col("change") == "delete", F.col("_s")).otherwise(F.col("_t"))
    return expand_copies(found.select(*[col(c) for c in old.columns], "change", copies.alias("copies")))
