"""Plan shapes: built-in expressions only, filters and projections reach the
scan, and the per-cell difference plan does not grow with the column count."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import spark_bag
from veritable.operators import checks
from veritable.operators.checks import Labels
from veritable.plans import contacts, customers, documents, trips

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [contacts.check_data_compare, contacts.diff_columns, contacts.check_nulls, trips.trip_batch_reconcile,
     trips.approx_distinct_profile, customers.scd2_monthly_replay, documents.flatten_nested, contacts.sample_failures,
     customers.check_date_format],
)
def test_no_python_evaluation(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_batch_filter_reaches_scan(spark, sf0001):
    plan = _plan(trips.trip_batch_count_check(spark, sf0001))
    assert "EqualTo(batch_id,202403)" in plan and "EqualTo(BATCH_ID,202403)" in plan
    assert "ReadSchema: struct<batch_id:int>" in plan


def test_projection_reaches_scan(spark, sf0001):
    plan = _plan(contacts.check_name(spark, sf0001))
    assert "ReadSchema: struct<Surname:string>" in plan


def test_cell_diff_joins_do_not_grow_with_columns(spark):
    def joins(width):
        schema = ", ".join(["k bigint"] + [f"c{i} string" for i in range(width)])
        row = tuple([1] + ["x"] * width)
        df = spark.createDataFrame([row], schema)
        plan = _plan(checks.column_differences(df, df, "k"))
        return sum(plan.count(j) for j in ("SortMergeJoin", "BroadcastHashJoin", "ShuffledHashJoin", "BroadcastNestedLoopJoin"))

    assert joins(3) == joins(30)


def test_cell_diff_reads_and_moves_all_rows_once(spark, tmp_path):
    # made-up rows: every tenth key of the target has a changed value
    rows = spark.range(1000).selectExpr("id AS k", "id % 7 AS a", "CAST(id AS STRING) AS b")
    rows.write.parquet(f"{tmp_path}/s")
    rows.selectExpr("k", "IF(k % 10 = 0, -1, a) AS a", "b").write.parquet(f"{tmp_path}/t")
    source, target = spark.read.parquet(f"{tmp_path}/s"), spark.read.parquet(f"{tmp_path}/t")
    diffs = checks.column_differences(source, target, "k")
    assert len(diffs.collect()) == 100
    final = _plan(diffs).split("== Initial Plan ==")[0]
    # Each side is scanned once, and what the two sides of the join share is not moved again.
    assert final.count("FileScan parquet") == 2
    assert "ReusedExchange" in final


def test_cell_diff_with_null_keys_moves_all_rows_once(spark, tmp_path):
    # made-up trips: every fifth has no zone, one in a hundred another fare in the copy
    ridden = spark.range(1000).selectExpr("id AS vendor", "IF(id % 5 = 0, NULL, id % 9) AS zone", "id * 0.5D AS fare", "'N' AS flag")
    ridden.write.parquet(f"{tmp_path}/lake")
    ridden.selectExpr("vendor", "zone", "IF(vendor % 100 = 0, -1D, fare) AS fare", "flag").write.parquet(f"{tmp_path}/copy")
    lake, copy = spark.read.parquet(f"{tmp_path}/lake"), spark.read.parquet(f"{tmp_path}/copy")
    diffs = checks.column_differences(lake, copy, ["vendor", "zone"], "source", null_keys=True)
    assert spark_bag(diffs) == {(i, None, "fare", str(i * 0.5), "-1.0", True, True): 1 for i in range(0, 1000, 100)}
    final = _plan(diffs).split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 2
    assert "ReusedExchange" in final


rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.sampled_from(["a", "b", None])),
    max_size=12,
)


@settings(max_examples=8, deadline=None)
@given(rows, rows)
def test_signed_count_equals_except_all(spark, left, right):
    schema = "k int, v string"
    s, t = spark.createDataFrame(left, schema), spark.createDataFrame(right, schema)
    diffs = checks.expand_copies(checks.row_differences(s, t), "copies")
    got = spark_bag(diffs)
    want = spark_bag(s.exceptAll(t).selectExpr("k", "v", "'source' AS datafrom").unionByName(t.exceptAll(s).selectExpr("k", "v", "'target' AS datafrom")))
    assert got == want
    summary = checks.data_compare(s, t, Labels("s", "t"), "k").summary.collect()[0]
    assert summary.number_of_failed_records == sum(want.values())


def test_silver_reads_bronze_once(spark, sf0001):
    from veritable.context import DEFAULT_CONTEXT
    from veritable.operators import layers as layer_ops

    landing = spark.read.parquet(f"{sf0001}/contact_landing.parquet")
    bronze = layer_ops.layer_bronze(layer_ops.layer_raw(landing, DEFAULT_CONTEXT), DEFAULT_CONTEXT)
    plan = _plan(layer_ops.layer_silver(bronze, DEFAULT_CONTEXT))
    assert plan.count("FileScan") == 1
    assert "Generate inline" in plan
