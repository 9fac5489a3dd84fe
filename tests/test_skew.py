"""A key holding a third of the rows: results stay exact and the keyed
aggregates combine map-side before the shuffle."""

from collections import Counter

from pyspark.sql import functions as F

from veritable.operators import checks, scd
from veritable.operators.checks import Labels


def _skewed(spark, n=3000, hot=7):
    return spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(hot)).otherwise(F.col("id")).cast("bigint").alias("k"),
        (F.col("id") % 5).cast("string").alias("v"),
    )


def test_hot_key_profile_exact(spark):
    s = _skewed(spark)
    t = _skewed(spark, n=2400)
    sk = Counter(r.k for r in s.collect())
    tk = Counter(r.k for r in t.collect())
    keys = set(sk) | set(tk)
    row = checks.key_profile(s, t, ["k"]).collect()[0]
    assert row.only_in_source_failed == sum(max(sk[k] - tk[k], 0) for k in keys)
    assert row.only_in_target_failed == sum(max(tk[k] - sk[k], 0) for k in keys)
    assert row.duplicate_failed == sum(1 for k in tk if tk[k] > 1)
    plan = checks.key_profile(s, t, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan


def test_hot_key_replay_exact(spark):
    snap = spark.createDataFrame([(7, "a", "x"), (1, "b", "y")], "CUSTOMER_ID bigint, NAME string, CITY string")
    deltas = _skewed(spark, n=900).select(
        F.col("k").alias("CUSTOMER_ID"), F.col("v").alias("NAME"), F.lit("c").alias("CITY"),
        (F.lit(202401) + F.col("k") % 2).cast("int").alias("batch_month"),
    )
    out = scd.scd1_replay(snap, deltas, "CUSTOMER_ID", "batch_month")
    hot_rows = deltas.where("CUSTOMER_ID = 7").count()
    assert out.where("CUSTOMER_ID = 7").count() == hot_rows
    assert out.where("CUSTOMER_ID = 1").count() == deltas.where("CUSTOMER_ID = 1").count()
    summary = checks.data_compare(deltas, deltas, Labels("a", "b"), "CUSTOMER_ID").summary.collect()[0]
    assert summary.number_of_failed_records == 0
