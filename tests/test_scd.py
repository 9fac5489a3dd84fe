"""Slowly changing dimensions: pieces, merges, laws and closed-form replays
against a batch-by-batch loop."""

from collections import Counter
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import spark_bag
from veritable.operators import scd

DIM = "CUSTOMER_ID bigint, NAME string, CITY string"
SNAP = [(1, "a", "x"), (2, "b", "y"), (2, "b", "z"), (3, "c", None)]
DELTA = [(1, "a", "x2", 202401), (4, "d", "w", 202401), (None, "n", "q", 202401), (1, "a", "x3", 202402),
         (1, "a", "x4", 202402), (2, "b2", "y", 202402), (None, "n", "q", 202402)]


def test_scd1_pieces(spark):
    snap = spark.createDataFrame(SNAP, DIM)
    delta = spark.createDataFrame([d[:3] for d in DELTA], DIM)
    ups = spark_bag(scd.scd1_updates(snap, delta, "CUSTOMER_ID"))
    ins = spark_bag(scd.scd1_inserts(snap, delta, "CUSTOMER_ID"))
    nr = spark_bag(scd.scd1_not_received(snap, delta, "CUSTOMER_ID"))
    assert ups + ins == Counter(d[:3] for d in DELTA)
    assert nr == Counter([(3, "c", None)])
    merged = scd.scd1_merge(snap, delta, "CUSTOMER_ID")
    assert spark_bag(merged) == ups + ins + nr
    # applying the same delta again gives the same rows, but for those without an id, which match nothing
    unknown = Counter(d[:3] for d in DELTA if d[0] is None)
    assert spark_bag(scd.scd1_merge(merged, delta, "CUSTOMER_ID")) == spark_bag(merged) + unknown
    same = scd.scd1_merge(merged, delta, "CUSTOMER_ID", null_safe=True)
    assert spark_bag(same) == spark_bag(merged)


def _scd1_loop(spark, snap, deltas):
    state = snap
    for month in sorted({d[3] for d in deltas}):
        batch = spark.createDataFrame([d[:3] for d in deltas if d[3] == month], DIM)
        state = scd.scd1_merge(state, batch, "CUSTOMER_ID", null_safe=False)
    return state


def test_scd1_replay_equals_loop(spark):
    snap = spark.createDataFrame(SNAP, DIM)
    deltas = spark.createDataFrame(DELTA, DIM + ", batch_month int")
    closed = scd.scd1_replay(snap, deltas, "CUSTOMER_ID", "batch_month")
    assert spark_bag(closed) == spark_bag(_scd1_loop(spark, snap, DELTA))


HIST = "id bigint, name string, city string, start_date string, end_date string, history_flag boolean"
HISTORY = [
    (1, "a", "x0", "2022-01-01T00:00:00.0000Z", "2023-01-01T23:59:59.0000Z", True),
    (1, "a", "x", "2023-01-02T00:00:00.0000Z", scd.OPEN_END, False),
    (2, "b", "y", "2022-05-05T00:00:00.0000Z", scd.OPEN_END, False),
    (2, "b", "y2", "2022-06-05T00:00:00.0000Z", scd.OPEN_END, False),
    (3, "c", "z", "2022-05-05T00:00:00.0000Z", "2022-07-01T23:59:59.0000Z", True),
]
INCOMING = [(1, "a", "x5"), (1, "a", "x6"), (3, "c", "z2"), (9, "n", "new")]


def test_scd2_merge_laws(spark):
    hist = spark.createDataFrame(HISTORY, HIST)
    inc = spark.createDataFrame(INCOMING, "id bigint, name string, city string")
    as_of = date(2024, 7, 1)
    merged = scd.scd2_merge(hist, inc, as_of)
    rows = merged.collect()
    open_rows = Counter(r.id for r in rows if not r.history_flag)
    assert open_rows[1] == 2 and open_rows[3] == 1 and open_rows[9] == 1 and open_rows[2] == 2
    assert len(rows) == len(HISTORY) + len(INCOMING)
    closed = [r for r in rows if r.id == 1 and r.city == "x"][0]
    assert closed.end_date == "2024-06-30T23:59:59.0000Z" and closed.history_flag
    # a same-day rerun replaces the versions it opened
    assert spark_bag(scd.scd2_merge(merged, inc, as_of)) == spark_bag(merged)
    # the pieces agree with the merge
    expired = spark_bag(scd.scd2_expire(hist, inc, as_of))
    assert expired <= spark_bag(merged)
    assert spark_bag(scd.scd2_new_versions(hist, inc, as_of)) == Counter(
        (i, n, c, "2024-07-01T00:00:00.0000Z", scd.OPEN_END, False) for i, n, c in INCOMING if i in (1, 3)
    )


def test_scd2_replay_equals_loop(spark):
    hist = spark.createDataFrame(HISTORY, HIST)
    deltas = [(1, "a", "m1", 202401), (2, "b", "m1", 202401), (1, "a", "m2", 202402), (1, "a", "m2b", 202402),
              (7, "g", "m2", 202402), (2, "b", "m4", 202404), (7, "g", "m4", 202404)]
    df = spark.createDataFrame(deltas, "id bigint, name string, city string, batch_month int")
    state = hist
    for month, as_of in ((202401, date(2024, 2, 1)), (202402, date(2024, 3, 1)), (202404, date(2024, 5, 1))):
        batch = df.where(F.col("batch_month") == month).drop("batch_month")
        state = scd.scd2_merge(state, batch, as_of)
    assert spark_bag(scd.scd2_replay(hist, df, "batch_month")) == spark_bag(state)


_MONTHS = [202401, 202402, 202403]
_AS_OF = {202401: date(2024, 2, 1), 202402: date(2024, 3, 1), 202403: date(2024, 4, 1)}


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["p", "q"]), st.sampled_from(_MONTHS)), max_size=10))
def test_scd2_replay_property(spark, deltas):
    hist = spark.createDataFrame(HISTORY, HIST)
    rows = [(i, "n", c, m) for i, c, m in deltas]
    df = spark.createDataFrame(rows, "id bigint, name string, city string, batch_month int")
    state = hist
    for month in _MONTHS:
        batch = df.where(F.col("batch_month") == month).drop("batch_month")
        state = scd.scd2_merge(state, batch, _AS_OF[month])
    assert spark_bag(scd.scd2_replay(hist, df, "batch_month")) == spark_bag(state)


def test_versions_without_start_date_are_closed_not_lost(spark):
    history = spark.createDataFrame([(1, "a", "x", None, scd.OPEN_END, False)], "id long, name string, city string, start_date string, end_date string, history_flag boolean")
    incoming = spark.createDataFrame([(1, "a", "y", 202406)], "id long, name string, city string, month int")
    closed = (1, "a", "x", None, "2024-06-30T23:59:59.0000Z", True)
    opened = (1, "a", "y", "2024-07-01T00:00:00.0000Z", scd.OPEN_END, False)
    assert spark_bag(scd.scd2_merge(history, incoming.drop("month"), date(2024, 7, 1))) == Counter([closed, opened])
    assert spark_bag(scd.scd2_replay(history, incoming, "month")) == Counter([closed, opened])
