"""File round trips, inference, lake folders, streaming restarts and the
resumable monthly load, on small inputs written here."""

import json
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from tests.helpers import spark_bag
from veritable.operators.schema import schema_json
from veritable.plans.loads import incremental_load
from veritable.sources.declared import schema_from_json
from veritable.streaming import jobs


def _tmp(name):
    return os.path.join(tempfile.mkdtemp(prefix="src-"), name)


def test_schema_json_loads_back(spark, sf0001):
    for name in ("people_documents", "trip_records", "postal_records"):
        df = spark.read.parquet(f"{sf0001}/{name}.parquet")
        text = schema_json(df.schema)
        assert json.loads(text)["type"] == "struct"
        again = spark.read.schema(schema_from_json(text)).parquet(f"{sf0001}/{name}.parquet")
        assert again.schema == df.schema
        assert again.count() == df.count()


TRIPS = "tpep_pickup_datetime timestamp_ntz, fare_amount double, batch_id int"


def test_trip_stream_restart(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, ckpt, out = f"{base}/landing", f"{base}/ckpt", f"{base}/out"

    def land(rows):
        spark.createDataFrame(rows, "ts string, fare_amount double, batch_id int").select(
            F.to_timestamp_ntz("ts").alias("tpep_pickup_datetime"), "fare_amount", "batch_id"
        ).write.mode("append").parquet(landing)

    schema = spark.createDataFrame([], TRIPS).schema
    land([("2024-01-05 10:00:00", 10.0, 202401), ("2023-12-31 23:00:00", -5.0, 202401)])
    first = jobs.trip_batch_totals(spark, landing, schema, ckpt, out)
    assert {tuple(r) for r in first.collect()} == {(202401, 2, 5.0, 1)}
    land([("2024-02-01 00:00:00", 7.5, 202402), ("2024-01-20 00:00:00", 1.0, 202401)])
    second = jobs.trip_batch_totals(spark, landing, schema, ckpt, out)
    assert {tuple(r) for r in second.collect()} == {(202401, 3, 6.0, 1), (202402, 1, 7.5, 0)}
    # a restart with nothing new counts nothing twice
    third = jobs.trip_batch_totals(spark, landing, schema, ckpt, out)
    assert {tuple(r) for r in third.collect()} == {(202401, 3, 6.0, 1), (202402, 1, 7.5, 0)}


def test_incremental_load_resumes(spark):
    base = tempfile.mkdtemp(prefix="load-")
    df = spark.createDataFrame([(i, 202400 + i % 3 + 1) for i in range(30)], "x int, batch_id int")
    partial = incremental_load(spark, df, "batch_id", f"{base}/t", f"{base}/l", stop_after=1)
    assert {r.batch_id for r in partial.collect()} == {202401}
    # a partial write of the next batch is replaced on restart
    df.where("batch_id = 202402 and x < 5").write.mode("append").partitionBy("batch_id").parquet(f"{base}/t")
    final = incremental_load(spark, df, "batch_id", f"{base}/t", f"{base}/l")
    assert {(r.batch_id, r.rows_loaded) for r in final.collect()} == {(202401, 10), (202402, 10), (202403, 10)}
    assert spark_bag(spark.read.parquet(f"{base}/t").select("x", "batch_id")) == spark_bag(df)


def test_approx_distinct_within_bounds(spark, sf001):
    from veritable.operators.profile import approx_distinct

    df = spark.read.parquet(f"{sf001}/trip_records.parquet")
    got = {r.column_name: (r.rows, r.approx_distinct) for r in approx_distinct(df).collect()}
    total = df.count()
    for name in df.columns:
        exact = df.where(F.col(name).isNotNull()).select(name).distinct().count()
        rows, estimate = got[name]
        assert rows == total
        assert abs(estimate - exact) <= (5 if exact < 100 else 0.05 * exact), name


def test_quantiles_rank_bound(spark, sf001):
    from veritable.operators.profile import batch_quantiles

    df = spark.read.parquet(f"{sf001}/trip_records.parquet")
    for r in batch_quantiles(df, "fare_amount", "batch_id").collect():
        values = sorted(
            x.fare_amount for x in df.where((F.col("batch_id") == r.batch_id) & F.col("fare_amount").isNotNull() & ~F.isnan("fare_amount")).collect()
        )
        n = len(values)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_declared_csv_read(spark):
    from veritable.sources.declared import read_csv_declared

    path = _tmp("declared")
    # made-up contact-like cells: padded, signed, fractional and oversized numbers
    rows = [(" 12 ", "Ann", "5"), ("+7", "", "1.0"), ("12ab", " Bo ", "99999999999"), (None, None, None)]
    spark.createDataFrame(rows, "a string, b string, c string").write.option("header", True).option(
        "ignoreLeadingWhiteSpace", False
    ).option("ignoreTrailingWhiteSpace", False).csv(path)
    schema = schema_from_json(json.dumps({"type": "struct", "fields": [
        {"name": "id", "type": "bigint", "nullable": True, "metadata": {}},
        {"name": "name", "type": "string", "nullable": True, "metadata": {}},
        {"name": "n", "type": "int", "nullable": True, "metadata": {}},
    ]}))
    got = Counter(tuple(r) for r in read_csv_declared(spark, path, schema).collect())
    assert got == Counter([(12, "Ann", 5), (7, None, None), (None, " Bo ", None), (None, None, None)])


def test_delta_stream_upsert_restart(spark):
    base = tempfile.mkdtemp(prefix="upsert-")
    snapshot = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "CUSTOMER_ID bigint, NAME string, CITY string")
    schema = "CUSTOMER_ID bigint, NAME string, CITY string, batch_month int"

    def land(rows):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{base}/landing")

    def run():
        return jobs.scd1_stream_upsert(
            spark, snapshot, f"{base}/landing", spark.createDataFrame([], schema).schema, "CUSTOMER_ID",
            "batch_month", f"{base}/ckpt", f"{base}/state", ["CUSTOMER_ID", "NAME", "CITY"], files_per_trigger=1,
        )

    land([(1, "a", "x1", 202401), (None, "n", "z", 202401)])
    run()
    land([(1, "a", "x2", 202402), (3, "c", "w", 202402), (None, "n", "z", 202402)])
    final = run()
    again = run()
    expected = Counter([(1, "a", "x2"), (2, "b", "y"), (3, "c", "w"), (None, "n", "z"), (None, "n", "z")])
    assert spark_bag(final) == expected and spark_bag(again) == expected


def test_quarantine_stream_restart(spark):
    from veritable.sources.declared import CONTACT_COLUMNS

    base = tempfile.mkdtemp(prefix="quarantine-")
    schema = ", ".join(f"`{c}` string" for c in CONTACT_COLUMNS) + ", file_name string, line_no bigint"

    def land(rows):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{base}/landing")

    def contact(ident, file_name, line):
        return (ident, *(["v"] * 8), "12345", *(["v"] * 4), "12345", "e@x", "1", "5", file_name, line)

    def run():
        return jobs.contact_quarantine(
            spark, f"{base}/landing", spark.createDataFrame([], schema).schema, f"{base}/ckpt", f"{base}/raw", f"{base}/held"
        )

    land([contact("1000000001", "f1", 2), contact("bad", "f1", 3), contact(None, "f1", 4)])
    run()
    land([contact("1000000002", "f2", 2), contact("1000000002", "f2", 2)])
    run()
    counts = {tuple(r) for r in run().collect()}
    assert counts == {("f1", 3, 1, 2), ("f2", 2, 2, 0)}
    assert spark.read.parquet(f"{base}/held").select("file_name", "line_no").count() == 2


def test_incremental_load_single_job_mode(spark):
    base = tempfile.mkdtemp(prefix="load-")
    df = spark.createDataFrame([(i, 202400 + i % 4 + 1) for i in range(40)], "x int, batch_id int")
    incremental_load(spark, df, "batch_id", f"{base}/t", f"{base}/l", stop_after=1, per_batch=False)
    final = incremental_load(spark, df, "batch_id", f"{base}/t", f"{base}/l", per_batch=False)
    assert {(r.batch_id, r.rows_loaded) for r in final.collect()} == {(202401 + i, 10) for i in range(4)}
    assert spark_bag(spark.read.parquet(f"{base}/t").select("x", "batch_id")) == spark_bag(df)
