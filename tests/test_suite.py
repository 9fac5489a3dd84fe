"""The control-sheet runner on a small sheet and tables written here."""

import os
import tempfile

import pytest

from veritable.plans import suite

COLUMNS = [
    "test_case_id", "validation_Type", "source", "source_type", "source_json_multiline", "source_db_name",
    "source_transformation_query_path", "source_schema_path", "target", "target_type", "target_json_multiline",
    "target_db_name", "target_schema_path", "target_transformation_query_path", "key_col_list", "null_col_list",
    "unique_col_list", "exclude_columns", "execution_ind", "dq_column", "expected_values",
]
SCHEMA = ", ".join(f"{c} string" for c in COLUMNS) + ", min_val double, max_val double"


def case(cid, check, key="k", nulls=None, unique=None, exclude=None, run="Y", dq=None, lo=None, hi=None, target="b", query=None):
    values = dict.fromkeys(COLUMNS, "NOT APPL")
    values.update(test_case_id=cid, validation_Type=check, source="a", source_type="table", target=target,
                  target_type="table", key_col_list=key, null_col_list=nulls, unique_col_list=unique,
                  exclude_columns=exclude, execution_ind=run, dq_column=dq, source_transformation_query_path=query)
    return (*[values[c] for c in COLUMNS], lo, hi)


@pytest.fixture()
def tables(spark):
    root = tempfile.mkdtemp(prefix="suite-tables-")
    spark.createDataFrame([(1, "x", 5.0, "z"), (2, "y", 20.0, "z"), (2, "y", 20.0, "z"), (None, "NA", None, "z")],
                          "k bigint, name string, v double, drop_me string").write.parquet(os.path.join(root, "a.parquet"))
    spark.createDataFrame([(1, "x", 5.0), (2, "Y", 20.0), (3, " q", float("nan"))],
                          "K int, NAME string, V double").write.parquet(os.path.join(root, "b.parquet"))
    return root


def sheet(spark):
    return spark.createDataFrame(
        [
            case("C1", "count_check", exclude="drop_me"),
            case("C2", "duplicate"),
            case("C3", "records_present_only_target", exclude=" DROP_ME "),
            case("C4", "records_present_only_in_source"),
            case("C5", "data_compare", exclude="drop_me"),
            case("C6", "null_value_check", nulls="name, v"),
            case("C7", "uniqueness_check", unique="name"),
            case("C8", "name_check", dq="name"),
            case("C9", "check_range", dq="v", lo=0.0, hi=10.0),
            case("C10", "no_such_check"),
            case("C11", "duplicate", key=None),
            case("C12", "count_check", target="missing_table"),
            case("C13", "count_check", run="y"),
            case("C14", "schema_check", exclude="drop_me"),
            case("C15", "count_check", query="select * from a where k = 2"),
        ],
        SCHEMA,
    )


EXPECTED = {
    ("C1", "k"): (4, 3, 1, "FAIL"),
    ("C2", "k"): (None, 3, 0, "PASS"),
    ("C3", "k"): (4, 3, 1, "FAIL"),
    ("C4", "k"): (4, 3, 2, "FAIL"),
    ("C5", "k"): (4, 3, 5, "FAIL"),
    ("C6", "name"): (None, 3, 0, "PASS"),
    ("C6", "v"): (None, 3, 1, "FAIL"),
    ("C7", "name"): (None, 3, 0, "PASS"),
    ("C8", "name"): (None, 3, 1, "FAIL"),
    ("C9", "v"): (None, 3, 2, "FAIL"),
    ("C10", "k"): (None, None, None, "ERROR"),
    ("C11", None): (None, None, None, "ERROR"),
    ("C12", "k"): (None, None, None, "ERROR"),
    ("C14", "k"): (3, 3, 1, "FAIL"),
    ("C15", "k"): (2, 3, 1, "FAIL"),
}


def _results(df):
    return {(r.test_case_id, r.column): (r.number_of_source_records, r.number_of_target_records,
                                        r.number_of_failed_records, r.status) for r in df.collect()}


def test_suite_results(spark, tables):
    run = suite.run_suite(spark, sheet(spark), suite.TableResolver(spark, tables), tempfile.mkdtemp(prefix="suite-run-"))
    assert _results(run.results) == EXPECTED


def test_suite_resumes_without_duplicates(spark, tables):
    run_dir = tempfile.mkdtemp(prefix="suite-run-")
    cases = sheet(spark)
    seen = []

    class Stop(Exception):
        pass

    def stop(case_id):
        seen.append(case_id)
        if len(seen) == 3:
            raise Stop

    with pytest.raises(Stop):
        suite.run_suite(spark, cases, suite.TableResolver(spark, tables), run_dir, on_case_done=stop)
    final = suite.run_suite(spark, cases, suite.TableResolver(spark, tables), run_dir)
    rows = final.results.collect()
    assert len(rows) == len(EXPECTED)
    assert _results(final.results) == EXPECTED


def test_restart_runs_only_unwritten_pairs(spark, tables, monkeypatch):
    run_dir, build, built = tempfile.mkdtemp(prefix="suite-run-"), suite.build_group, []
    resolver = suite.TableResolver(spark, tables)

    def stop(case_id):
        raise RuntimeError(case_id)

    def stopped(spark, cases, *rest, **options):
        return stop("C15") if cases[0]["test_case_id"] == "C15" else build(spark, cases, *rest, **options)

    def recorded(spark, cases, *rest, **options):
        built.extend(c["test_case_id"] for c in cases)
        return build(spark, cases, *rest, **options)

    monkeypatch.setattr(suite, "build_group", stopped)
    with pytest.raises(RuntimeError):
        suite.run_suite(spark, sheet(spark), resolver, run_dir, on_case_done=stop)
    monkeypatch.setattr(suite, "build_group", recorded)
    assert _results(suite.run_suite(spark, sheet(spark), resolver, run_dir).results) == EXPECTED
    assert built == ["C15"]


def test_report_keeps_every_case(spark, tables):
    cases = sheet(spark)
    run = suite.run_suite(spark, cases, suite.TableResolver(spark, tables), tempfile.mkdtemp(prefix="suite-run-"))
    from veritable.context import DEFAULT_CONTEXT

    report = suite.suite_report(cases, run.results, DEFAULT_CONTEXT).collect()
    assert {r.test_case_id for r in report} == {f"C{i}" for i in range(1, 16)}
    inactive = [r for r in report if r.test_case_id == "C13"][0]
    assert inactive.status is None and inactive.batch_date == "20240702013000"
    assert len({r.hash_key for r in report}) == len(report)


def test_failing_cases_keep_details(spark, tables):
    run_dir = tempfile.mkdtemp(prefix="suite-run-")
    suite.run_suite(spark, sheet(spark), suite.TableResolver(spark, tables), run_dir, details_path=f"{run_dir}/details")
    dup = spark.read.parquet(f"{run_dir}/details/test_case_id=C4").collect()
    assert {(r.k, r.occurrences) for r in dup} == {(None, 1), ("2", 1)}
    assert spark.read.parquet(f"{run_dir}/details/test_case_id=C9").count() == 2
    assert not os.path.exists(f"{run_dir}/details/test_case_id=C2")


def test_keyed_checks_of_a_pair_read_it_once(spark, tables):
    sheet_of_keyed = spark.createDataFrame(
        [case("K1", "count_check"), case("K2", "duplicate"), case("K3", "records_present_only_target"),
         case("K4", "records_present_only_in_source"), case("K5", "duplicate")],
        SCHEMA,
    )
    cases = [r.asDict() for r in suite.active_cases(sheet_of_keyed).collect()]
    frame, _, _ = suite.build_group(spark, cases, suite.TableResolver(spark, tables), ["a", "b"])
    assert frame._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 2  # each side
    assert _results(frame) == {("K1", "k"): (4, 3, 1, "FAIL"), ("K2", "k"): (None, 3, 0, "PASS"), ("K3", "k"): (4, 3, 1, "FAIL"),
                               ("K4", "k"): (4, 3, 2, "FAIL"), ("K5", "k"): (None, 3, 0, "PASS")}


def test_keyed_checks_without_a_key_on_both_sides(spark, tables):
    cases = spark.createDataFrame(
        [case("K1", "count_check", key="drop_me"), case("K2", "duplicate", key="drop_me"), case("K3", "count_check", key=None),
         case("K4", "records_present_only_target", key="drop_me"), case("K5", "records_present_only_in_source", key=None)],
        SCHEMA,
    )
    run = suite.run_suite(spark, cases, suite.TableResolver(spark, tables), tempfile.mkdtemp(prefix="suite-run-"))
    error = (None, None, None, "ERROR")
    assert _results(run.results) == {("K1", "drop_me"): (4, 3, 1, "FAIL"), ("K2", "drop_me"): error, ("K3", None): (4, 3, 1, "FAIL"),
                                     ("K4", "drop_me"): error, ("K5", None): error}


def test_keyed_checks_use_the_compared_rows(spark, tables):
    cases = [r.asDict() for r in suite.active_cases(sheet(spark)).where("exclude_columns = 'drop_me'").collect()]
    _, _, pair = suite.build_group(spark, cases, suite.TableResolver(spark, tables), ["a", "b"], persist=True)
    counts, _ = pair.key_counts(("k",))
    try:
        assert "sum(_s" in counts._jdf.queryExecution().analyzed().toString()
        assert {tuple(r) for r in counts.collect()} == {("1", 1, 1), ("2", 2, 1), ("3", 0, 1), (None, 1, 0)}
    finally:
        pair.release()


def test_keys_summed_from_rows_equal_keys_read(spark):
    from veritable.operators import checks

    a = spark.createDataFrame([(1, -0.0, "x"), (1, 0.0, "x"), (1, 0.0, "x"), (None, None, None), (None, float("nan"), "")],
                              "id int, v double, w string")
    b = spark.createDataFrame([(1, 0.0, "x"), (1, 0.0, "y"), (None, None, None), (None, None, None)], "ID long, V double, W string")
    for target in (b, b.where("false"), b.select("V", "ID", "W")):
        rows = checks.row_counts(*checks.align_pair(a, target))
        for keys in (["ID"], ["id", "v"], ["w"]):
            read, summed = checks.key_counts(a, target, keys)[0], checks.key_counts(a, target, keys, rows)[0]
            assert sorted(map(str, read.collect())) == sorted(map(str, summed.collect()))


def test_file_sources_and_builders(spark, tables):
    from veritable.operators.schema import schema_json

    a = spark.read.parquet(os.path.join(tables, "a.parquet"))
    a.write.option("header", True).csv(os.path.join(tables, "a_csv"))
    a.write.json(os.path.join(tables, "a_json"))
    with open(os.path.join(tables, "a_schema.json"), "w") as handle:
        handle.write(schema_json(a.schema))
    with open(os.path.join(tables, "pick.sql"), "w") as handle:
        handle.write("select * from a where k = 1")

    def row(cid, kind, name, schema_path=None, query=None):
        values = list(case(cid, "data_compare", target="a"))
        values[COLUMNS.index("source")] = name
        values[COLUMNS.index("source_type")] = kind
        values[COLUMNS.index("source_schema_path")] = schema_path or "NOT APPL"
        values[COLUMNS.index("source_transformation_query_path")] = query or "NOT APPL"
        return tuple(values)

    cases = spark.createDataFrame(
        [
            row("F1", "csv", "a_csv", schema_path="a_schema.json"),
            row("F2", "json", "a_json"),
            row("F3", "parquet", "a.parquet"),
            row("F4", "table", "a", query="pick.sql"),
            row("F5", "derived", "x", query="same_as_a"),
            row("F6", "csv", "a_csv"),
        ],
        SCHEMA,
    )
    builders = {"same_as_a": lambda s: s.read.parquet(os.path.join(tables, "a.parquet"))}
    resolver = suite.TableResolver(spark, tables, builders=builders)
    got = _results(suite.run_suite(spark, cases, resolver, tempfile.mkdtemp(prefix="suite-run-")).results)
    assert got[("F1", "k")][2] == 0
    assert got[("F3", "k")][2] == 0
    assert got[("F4", "k")][:3] == (1, 4, 3)
    assert got[("F5", "k")][2] == 0
    # inferred CSV types differ from the table's, so cells compare as text and still match
    assert got[("F6", "k")][2] == 0
    # JSON inference orders columns by name; sides read from files pair by name, so nothing differs
    assert got[("F2", "k")][2:4] == (0, "PASS")


def test_summary_csv_and_report_written(spark, tables):
    from veritable.context import DEFAULT_CONTEXT
    from veritable.operators.checks import SUMMARY_COLUMNS

    cases = sheet(spark)
    run = suite.run_suite(spark, cases, suite.TableResolver(spark, tables), tempfile.mkdtemp(prefix="suite-run-"))
    for _ in range(2):
        suite.publish_outputs(spark, cases, run, DEFAULT_CONTEXT)
    csv = spark.read.option("header", True).csv(f"{run.run_dir}/summary_csv")
    assert csv.columns == SUMMARY_COLUMNS
    assert csv.count() == len(EXPECTED)
    # one row per case and checked column (C6 checks two), written twice but replaced
    assert spark.read.parquet(f"{run.run_dir}/report").count() == 16


def test_declared_binding_of_text_tables(spark, tables):
    from pyspark.sql import types as T

    text = spark.read.parquet(os.path.join(tables, "a.parquet")).selectExpr(
        "CAST(k AS STRING) AS k", "name", "CAST(v AS STRING) AS v", "drop_me"
    )
    text.write.parquet(os.path.join(tables, "a_text.parquet"))
    declared = {"a_text": T.StructType([T.StructField("k", T.LongType()), T.StructField("name", T.StringType()), T.StructField("v", T.DoubleType())])}
    values = list(case("D1", "schema_check", exclude="drop_me"))
    values[COLUMNS.index("source")] = "a_text"
    cases = spark.createDataFrame([tuple(values)], SCHEMA)
    plain = _results(suite.run_suite(spark, cases, suite.TableResolver(spark, tables), tempfile.mkdtemp()).results)
    typed = _results(suite.run_suite(spark, cases, suite.TableResolver(spark, tables, declared=declared), tempfile.mkdtemp()).results)
    assert plain[("D1", "k")][2] == 2 and typed[("D1", "k")][2] == 1
