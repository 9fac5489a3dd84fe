"""Suites that build the expected side first and then check the load against it."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritable.context import shared_dir
from veritable.plans import customers, suite
from veritable.plans.publish import publish

PAIR_CHECKS = ("count_check", "duplicate", "records_present_only_target", "records_present_only_in_source", "data_compare")
SHEET_SCHEMA = ", ".join(f"{c} string" for c in ("test_case_id", "validation_Type", "execution_ind", *suite.SETTINGS) if c not in ("min_val", "max_val")) + ", min_val double, max_val double"


def control_sheet(spark: SparkSession, cases: Iterable[dict]) -> DataFrame:
    """Cases as a control sheet; settings that a case leaves out are unset."""
    names = [part.split()[0] for part in SHEET_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple({"execution_ind": "Y", **case}.get(n) for n in names) for case in cases], SHEET_SCHEMA)


def open_versions(spark: SparkSession, root: str) -> DataFrame:
    """The customers that a type 2 history holds after all deltas, from their
    open versions, written as an expected table."""
    history = customers.scd2_monthly_replay(spark, root)
    current = history.where(~F.col("history_flag")).select(F.col("id").alias("CUSTOMER_ID"), F.col("name").alias("NAME"), F.col("city").alias("CITY"))
    return publish(current, spark, "expected/scd2_open", root)


def dimension_builders(root: str) -> dict[str, Callable[[SparkSession], DataFrame]]:
    """What builds the expected customer dimension, by the path a case names."""
    return {"scd1.py": lambda spark: customers.scd1_merge(spark, root), "scd2.py": lambda spark: open_versions(spark, root)}


def dimension_suite(spark: SparkSession, root: str, paths: Iterable[str] = ("scd1.py", "scd2.py")) -> DataFrame:
    """Build the expected dimension by each of ``paths`` and run the five pair
    checks of the produced dimension against it.

    A builder runs once, before its cases.  A path without a builder, or one
    that fails, gives its own cases the status ERROR; the others go on.
    """
    cases = control_sheet(spark, [
        {
            "test_case_id": f"{path} {check}", "validation_Type": check, "source": "customer_master", "source_type": "table", "source_transformation_query_path": path,
            "target": "customer_dimension", "target_type": "table", "key_col_list": customers.KEY, "exclude_columns": "LOADED_AT",
        }
        for path in paths for check in PAIR_CHECKS
    ])
    resolver = suite.TableResolver(spark, root, builders=dimension_builders(root))
    run = suite.run_suite(spark, cases, resolver, shared_dir(spark, "suite/expected"))
    named = cases.select("test_case_id", F.col("source_transformation_query_path").alias("builder"))
    counts = ("number_of_source_records", "number_of_target_records", "number_of_failed_records")
    return run.results.join(named, "test_case_id").select("builder", "validation_type", *counts, "status")
