"""Suites with a built expected side, and results of cases with number-like ids."""

import os

from veritable.context import shared_dir
from veritable.plans import customers, expected, suite


def test_dimension_is_checked_against_built_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = {(r["builder"], r["validation_type"]): r for r in expected.dimension_suite(spark, folder, ("scd1.py", "scd2.py", "none.py")).collect()}
    whole = customers.scd1_expected_vs_dimension(spark, folder).first()
    for c in ("number_of_source_records", "number_of_target_records", "number_of_failed_records", "status"):
        assert got["scd1.py", "data_compare"][c] == whole[c]
    opened = customers.scd2_monthly_replay(spark, folder).where("not history_flag").count()
    assert got["scd2.py", "count_check"]["number_of_source_records"] == opened
    assert {s["status"] for (b, _), s in got.items() if b == "none.py"} == {"ERROR"} and len(got) == 15


def test_failing_builder_and_number_like_case_ids(spark, tmp_path):
    spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string").write.parquet(str(tmp_path / "t.parquet"))

    def broken(spark):
        raise RuntimeError("no such month")

    base = {"validation_Type": "duplicate", "source": "t", "source_type": "table", "target": "t", "target_type": "table", "key_col_list": "k"}
    cases = expected.control_sheet(spark, [
        {**base, "test_case_id": "0101"}, {**base, "test_case_id": "0102", "source_transformation_query_path": "broken.py"},
        {**base, "test_case_id": "0103", "source_transformation_query_path": "absent.py"},
    ])
    folder = shared_dir(spark, "suite/numbers")
    resolver = suite.TableResolver(spark, str(tmp_path), builders={"broken.py": broken})
    run = suite.run_suite(spark, cases, resolver, folder, details_path=f"{folder}/details")
    assert {r["test_case_id"]: r["status"] for r in run.results.collect()} == {"0101": "FAIL", "0102": "ERROR", "0103": "ERROR"}
    assert spark.read.parquet(f"{folder}/details/test_case_id=0101").collect()[0]["row_count"] == 2
