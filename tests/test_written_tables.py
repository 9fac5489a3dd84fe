"""Tables that jobs leave behind: replaced, appended to, skipped or resumed."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.helpers import spark_bag
from veritable.context import table_dir
from veritable.functions import declared_cast
from veritable.operators import checks
from veritable.operators.checks import Labels
from veritable.plans import customers, loads, suite
from veritable.plans.publish import published
from veritable.streaming import jobs


@pytest.fixture()
def folder(sf0001):
    """The small tables under a new path, whose written tables don't exist yet."""
    path = os.path.join(tempfile.mkdtemp(prefix="tables-"), "input")
    os.symlink(sf0001, path)
    return path


def test_expected_dimension_is_replaced(spark, folder):
    first = customers.scd1_expected_build(spark, folder)
    rows = first.count()
    second = customers.scd1_merge(spark, folder)
    assert published(spark, "expected/scd1", folder).inputFiles() == second.inputFiles() != first.inputFiles()
    assert first.count() == second.count() == rows


def test_initial_loads_are_appended(spark, folder):
    opened = customers.scd2_initial_load(spark, folder).count()
    assert customers.scd2_initial_load(spark, folder).count() == opened
    assert spark.read.parquet(table_dir(spark, "expected/scd2_initial", folder)).count() == 2 * opened


def test_copy_is_skipped_when_present(spark, folder):
    first = customers.parquet_filter_copy(spark, folder)
    assert sorted(customers.parquet_filter_copy(spark, folder).inputFiles()) == sorted(first.inputFiles())


def test_monthly_load_skips_loaded_months(spark, folder):
    first = loads.trip_monthly_incremental_load(spark, folder)
    files = sorted(spark.read.parquet(table_dir(spark, "loads/trips", folder) + "/table").inputFiles())
    assert spark_bag(loads.trip_monthly_incremental_load(spark, folder)) == spark_bag(first)
    assert sorted(spark.read.parquet(table_dir(spark, "loads/trips", folder) + "/table").inputFiles()) == files


def test_changed_trips_are_loaded_anew(spark):
    root = tempfile.mkdtemp(prefix="trips-")
    path = f"{root}/trip_records.parquet"
    spark.createDataFrame([(1, 202401), (2, 202402), (3, 202403)], "trip long, batch_id int").write.parquet(path)
    assert spark_bag(loads.trip_monthly_incremental_load(spark, root)) == Counter([(202401, 1), (202402, 1), (202403, 1)])
    spark.createDataFrame([(4, 202401)], "trip long, batch_id int").write.mode("append").parquet(path)
    assert spark_bag(loads.trip_monthly_incremental_load(spark, root)) == Counter([(202401, 2), (202402, 1), (202403, 1)])


def test_suite_resumes_only_over_the_same_input(spark, sf0001, monkeypatch):
    root, folders = tempfile.mkdtemp(prefix="suite-"), []
    spark.read.parquet(f"{sf0001}/test_cases.parquet").write.parquet(f"{root}/test_cases.parquet")

    def run(spark, cases, resolver, run_dir, **_):
        folders.append(run_dir)
        return suite.SuiteRun(cases, {}, run_dir)

    monkeypatch.setattr(suite, "run_suite", run)
    suite.suite_resume_after_stop(spark, root)
    suite.suite_resume_after_stop(spark, root)
    spark.range(3).write.parquet(f"{root}/contact_landing.parquet")
    suite.suite_resume_after_stop(spark, root)
    assert len(set(folders[:4])) == 1 and folders[4] == folders[5] != folders[0]


def test_month_split_over_files_keeps_all_rows(spark):
    base = tempfile.mkdtemp(prefix="split-")
    schema = "CUSTOMER_ID long, NAME string, CITY string, batch_month int"
    for row in [(1, "a", "x", 202402), (1, "a", "y", 202402), (1, "a", "old", 202401)]:
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{base}/landing")
    snapshot = spark.createDataFrame([(1, "a", "w"), (2, "b", "v")], "CUSTOMER_ID long, NAME string, CITY string")
    result = jobs.scd1_stream_upsert(
        spark, snapshot, f"{base}/landing", spark.createDataFrame([], schema).schema, "CUSTOMER_ID", "batch_month",
        f"{base}/progress", f"{base}/state", ["CUSTOMER_ID", "NAME", "CITY"], files_per_trigger=1,
    )
    assert spark_bag(result) == Counter([(1, "a", "x"), (1, "a", "y"), (2, "b", "v")])


def test_number_with_final_newline_is_text(spark):
    row = spark.createDataFrame([("12\n", "12")], "a string, b string")
    assert tuple(row.select(declared_cast(F.col("a"), T.LongType()), declared_cast(F.col("b"), T.LongType())).first()) == (None, 12)


def test_instants_compare_as_utc_when_clocks_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        plain = spark.sql("SELECT 1 AS k, TIMESTAMP_NTZ '2024-03-10 02:30:00' AS ts")
        zoned = spark.sql("SELECT 1 AS k, TIMESTAMP '2024-03-10 02:30:00Z' AS ts")
        assert checks.data_compare(plain, zoned, Labels("a", "b"), "k").summary.first()["number_of_failed_records"] == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
