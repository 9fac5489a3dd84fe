"""Metadata-driven validation suites.

A control sheet (one row per test case) names a source and a target table,
the check to run and its settings.  The runner binds each pair once per group
of cases that share it, builds every case's checks as lazy DataFrames (keyed
checks of a group share one key aggregate), and writes results per group so a
stopped run restarts where it left off.  Only the control sheet itself, a few
dozen rows, is collected to the driver.
"""

from __future__ import annotations

import hashlib
import math
import re
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veritable.context import DEFAULT_CONTEXT, RunContext, input_digest, path_exists, shared_dir, table_dir, write_marker
from veritable.functions import encoded_sha256, split_list
from veritable.operators import checks
from veritable.operators.checks import SUMMARY_COLUMNS, Labels
from veritable.operators.columns import col, exclude_columns
from veritable.plans.publish import publish
from veritable.sources.catalog import ParquetCatalog
from veritable.sources.declared import apply_declared_schema, read_csv_declared, schema_from_json
from veritable.sources.files import read_avro, read_csv_inferred, read_json, read_lake_folder, read_text

UNSET = "NOT APPL"

# Every control-sheet column except the case id, the check name and the
# run flag: cases that agree on all of them share one loaded pair.
SETTINGS = [
    "source", "source_type", "source_json_multiline", "source_db_name", "source_transformation_query_path",
    "source_schema_path", "target", "target_type", "target_json_multiline", "target_db_name",
    "target_schema_path", "target_transformation_query_path", "key_col_list", "null_col_list",
    "unique_col_list", "exclude_columns", "dq_column", "expected_values", "min_val", "max_val",
]
LISTED = ["source", "target", "key_col_list", "null_col_list", "unique_col_list", "exclude_columns", "dq_column", "min_val", "max_val"]

RESULT_COLUMNS = ["test_case_id", *SUMMARY_COLUMNS]
RESULT_SCHEMA = T.StructType([T.StructField("test_case_id", T.StringType()), *checks.SUMMARY_SCHEMA.fields])

KNOWN_CHECKS = {
    "count_check", "duplicate", "uniqueness_check", "null_value_check", "records_present_only_target",
    "records_present_only_in_source", "data_compare", "schema_check", "name_check", "check_range", "date_check",
}
KEYED_CHECKS = {"duplicate", "records_present_only_target", "records_present_only_in_source"}
RULE_CHECKS = {"name_check", "check_range", "date_check"}
FILE_KINDS = {"parquet", "csv", "json", "avro", "text", "adls"}


# ------------------------------------------------------------ control sheet


def normalize_cases(cases: DataFrame) -> DataFrame:
    """Read the sentinel ``NOT APPL`` and the empty string as NULL in text columns."""
    out = []
    for f in cases.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType) and f.name != "execution_ind":
            c = F.when(c.isin(UNSET, ""), F.lit(None).cast("string")).otherwise(c)
        out.append(c.alias(f.name))
    return cases.select(*out)


def active_cases(cases: DataFrame) -> DataFrame:
    """Cases whose run flag is exactly ``Y``, with sentinels read as NULL."""
    return normalize_cases(cases).where(F.col("execution_ind") == "Y")


def active_case_listing(cases: DataFrame) -> DataFrame:
    """Active cases with the columns a reviewer needs to see what will run."""
    act = active_cases(cases)
    return act.select("test_case_id", F.col("validation_Type").alias("validation_type"), *LISTED)


def group_cases(cases: DataFrame) -> DataFrame:
    """Active cases grouped on all 20 settings (NULL equal to NULL): the
    distinct check names in ascending order and the number of cases."""
    grouped = active_cases(cases).groupBy(*SETTINGS).agg(
        F.sort_array(F.collect_set("validation_Type")).alias("checks"),
        F.count(F.lit(1)).alias("case_count"),
    )
    return grouped.select(*LISTED, "checks", "case_count")


# ----------------------------------------------------------------- binding


class TableResolver:
    """Binds a case side to data.

    * SQL text in the query column runs over the catalog's tables (registered
      as temporary views); a query path ending in ``.sql`` is read and run the
      same way; a query naming a registered builder computes a derived table,
      and a ``.py`` path without a builder can't be bound.
    * ``table`` and ``snowflake`` sides (and any side without a file kind) read
      the catalog table of that name; a table listed in ``declared`` holds
      text and is typed by its declared schema, bound by position.
    * ``parquet``, ``csv``, ``json``, ``avro``, ``text`` and ``adls`` sides
      read a file or folder under ``files_root`` with the matching reader:
      CSV and JSON by their declared schema file when one is named, else with
      inferred types; JSON as lines or multi-line documents, flattened; lake
      folders as all-text CSV.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        files_root: str | None = None,
        builders: dict[str, Callable[[SparkSession], DataFrame]] | None = None,
        declared: dict[str, T.StructType] | None = None,
    ):
        self.spark = spark
        self.catalog = ParquetCatalog(spark, root)
        self.files_root = (files_root or root).rstrip("/")
        self.builders = builders or {}
        self.declared = declared or {}
        self._views: set[str] = set()

    def _view(self, name: str) -> None:
        if name not in self._views:
            self.catalog.register([name])
            self._views.add(name)

    def _sql(self, text: str, table_names: list[str]) -> DataFrame:
        for table in table_names:
            try:
                self._view(table)
            except AnalysisException:
                pass
        return self.spark.sql(text)

    def _path(self, name: str) -> str:
        return name if "://" in name or name.startswith("/") else f"{self.files_root}/{name}"

    def _built(self, name: str) -> DataFrame:
        """Run a builder; whatever stops it is the fault of its own cases alone."""
        try:
            return self.builders[name](self.spark)
        except Exception as cause:
            raise ValueError(f"builder {name!r} failed: {cause}") from cause

    def bind(
        self,
        name: str,
        kind: str | None,
        query: str | None,
        table_names: list[str],
        multiline: str | None = None,
        schema_path: str | None = None,
    ) -> DataFrame:
        if query:
            if query in self.builders:
                return self._built(query)
            if query.lower().endswith(".sql"):
                text = self.spark.read.text(self._path(query), wholetext=True).first()[0]
                return self._sql(text, table_names)
            if query.lower().endswith(".py"):
                raise ValueError(f"no builder is registered for {query!r}")
            return self._sql(query, table_names)
        kind = (kind or "table").lower()
        if kind in ("table", "snowflake"):
            table = self.catalog.table(name)
            if name in self.declared:
                schema = self.declared[name]
                extra = table.columns[len(schema.fields):]
                return apply_declared_schema(table, schema, keep=extra)
            return table
        path = self._path(name)
        if kind == "parquet":
            return self.spark.read.parquet(path)
        schema = schema_from_json(self.spark.read.text(self._path(schema_path), wholetext=True).first()[0]) if schema_path else None
        if kind == "csv":
            return read_csv_declared(self.spark, path, schema) if schema else read_csv_inferred(self.spark, path)[0]
        if kind == "json":
            return read_json(self.spark, path, multiline=str(multiline).strip().lower() in ("true", "y", "yes", "1"), schema=schema)
        if kind == "avro":
            return read_avro(self.spark, path)
        if kind == "text":
            return read_text(self.spark, path)
        if kind == "adls":
            return read_lake_folder(self.spark, path)
        raise ValueError(f"unknown source kind {kind!r}")


# --------------------------------------------------------------- one case


def _num(value) -> float | None:
    if value is None:
        return None
    value = float(value)
    return None if math.isnan(value) else value


@dataclass
class _Pair:
    source: DataFrame
    target: DataFrame
    persist: bool = False
    counts: dict = field(default_factory=dict)
    profiles: dict = field(default_factory=dict)
    cached: list = field(default_factory=list)
    rows: DataFrame | None = None  # kept by a whole-row comparison

    def key_counts(self, keys: tuple[str, ...]) -> tuple[DataFrame, list[str]]:
        if keys not in self.counts:
            counts, names = checks.key_counts(self.source, self.target, list(keys), self.rows)
            if self.persist:
                counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
                self.cached.append(counts)
            self.counts[keys] = (counts, names)
        return self.counts[keys]

    def release(self) -> None:
        for df in reversed(self.cached):  # key counts before the rows they come from
            df.unpersist()
        self.cached.clear()

    def profile(self, keys: tuple[str, ...]) -> DataFrame:
        if keys not in self.profiles:
            self.profiles[keys] = checks.profile_from_counts(self.key_counts(keys)[0])
        return self.profiles[keys]

    def keyed_details(self, vtype: str, keys: tuple[str, ...]) -> DataFrame:
        counts, names = self.key_counts(keys)
        if vtype == "duplicate":
            picked = counts.where(F.col("t") > 1).withColumn("row_count", F.col("t"))
            extra = "row_count"
        elif vtype == "records_present_only_target":
            picked = counts.where(F.col("t") > F.col("s")).withColumn("occurrences", F.col("t") - F.col("s"))
            extra = "occurrences"
        else:
            picked = counts.where(F.col("s") > F.col("t")).withColumn("occurrences", F.col("s") - F.col("t"))
            extra = "occurrences"
        return picked.select(*[F.col(n).alias(k) for n, k in zip(names, keys)], extra)


def _case_summary(case: dict, pair: _Pair, labels: Labels) -> checks.CheckResult:
    """Summary and details of a case that shares no aggregate with others (for
    those that do see :func:`_rule_items` and :func:`_profile_keys`)."""
    vtype = case["validation_Type"]
    key_text = case["key_col_list"]
    keys = split_list(key_text)
    s, t = pair.source, pair.target
    if vtype == "count_check":
        return checks.count_check(s, t, labels, key_text)
    if vtype in KEYED_CHECKS:
        if not keys:
            raise _CaseError("key list required")
        if vtype == "duplicate":
            return checks.duplicate_check(t, keys, labels, key_text)  # the source plays no part
        raise _CaseError("keys must be columns of both sides")
    if vtype == "uniqueness_check":
        cols = split_list(case["unique_col_list"])
        if not cols:
            raise _CaseError("unique column list required")
        result = checks.uniqueness_check(t, cols, labels, persist=pair.persist)
        pair.cached.extend(result.cached)
        return result
    if vtype == "data_compare":
        result = checks.data_compare(s, t, labels, key_text, persist=pair.persist)
        pair.cached.extend(result.cached)
        pair.rows = result.cached[0] if result.cached else None
        return result
    if vtype == "schema_check":
        return checks.schema_check(s, t, labels, key_text)
    raise _CaseError(f"unknown check {vtype!r}")


class _CaseError(Exception):
    pass


def _ordered_like(source: DataFrame, target: DataFrame) -> DataFrame:
    """``target`` with its columns in the order of ``source``, if both have the
    same names: file formats don't all keep the order of columns."""
    names = {c.lower(): c for c in target.columns}
    if len(names) != len(target.columns) or sorted(names) != sorted(c.lower() for c in source.columns):
        return target
    return target.select(*[col(names[c.lower()]) for c in source.columns])


def _has_columns(source: DataFrame, target: DataFrame, names: list[str]) -> bool:
    wanted = {n.lower() for n in names}
    return wanted <= {c.lower() for c in source.columns} and wanted <= {c.lower() for c in target.columns}


def _profile_keys(case: dict, pair: _Pair) -> tuple[str, ...]:
    """The keys by whose profile a case is answered; none if it needs no profile
    or a side lacks a key."""
    keys = split_list(case["key_col_list"])
    answered = case["validation_Type"] in checks.PROFILED and _has_columns(pair.source, pair.target, keys)
    return tuple(keys) if answered else ()


def _error_column(case: dict) -> str | None:
    if case["validation_Type"] in RULE_CHECKS:
        return case["dq_column"]
    return case["key_col_list"]


def _with_case_id(df: DataFrame, case_id: str) -> DataFrame:
    return df.selectExpr(f"{checks.sql_text(case_id)} AS test_case_id", *[f"`{c}`" for c in SUMMARY_COLUMNS])


def _rule_items(case: dict, target: DataFrame) -> list[tuple[str, str, str, F.Column]]:
    """Row-rule checks of a case as (case id, check, label, condition)."""
    vtype, case_id = case["validation_Type"], case["test_case_id"]
    if vtype == "null_value_check":
        cols = split_list(case["null_col_list"])
        if not cols:
            raise _CaseError("null column list required")
        return [(case_id, vtype, c, checks.rule_failing(target, vtype, c)) for c in cols]
    column = (case["dq_column"] or "").strip()
    if not column:
        raise _CaseError("rule column required")
    cond = checks.rule_failing(target, vtype, column, _num(case["min_val"]), _num(case["max_val"]))
    return [(case_id, vtype, case["dq_column"], cond)]


def bind_pair(case: dict, resolver: TableResolver, table_names: list[str]) -> tuple[DataFrame, DataFrame]:
    """Source and target of a case, without the columns it excludes."""
    source = resolver.bind(
        case["source"], case["source_type"], case["source_transformation_query_path"], table_names,
        case["source_json_multiline"], case["source_schema_path"],
    )
    target = resolver.bind(
        case["target"], case["target_type"], case["target_transformation_query_path"], table_names,
        case["target_json_multiline"], case["target_schema_path"],
    )
    source, target = (exclude_columns(side, case["exclude_columns"]) for side in (source, target))
    if {str(case["source_type"]).lower(), str(case["target_type"]).lower()} & FILE_KINDS:
        target = _ordered_like(source, target)
    return source, target


def build_group(
    spark: SparkSession, cases: list[dict], resolver: TableResolver, table_names: list[str], persist: bool = False
) -> tuple[DataFrame, dict, "_Pair | None"]:
    """All results of cases bound to one pair, as one DataFrame, plus each
    case's failing-row details.

    Row rules (null, name, range and date checks) of all cases share one scan
    of the target; keyed checks share one key aggregate per key list, summed
    from the rows that a whole-row comparison has counted where these are kept.
    """
    first = cases[0]
    parts, details, rules, keyed = [], {}, [], {}
    try:
        source, target = bind_pair(first, resolver, table_names)
        pair = _Pair(source, target, persist)
    except (AnalysisException, KeyError, ValueError):
        pair = None
    labels = Labels(first["source"], first["target"], first["source_type"], first["target_type"])
    for case in sorted(cases, key=lambda c: c["validation_Type"] != "data_compare"):
        vtype = case["validation_Type"]
        result = None
        if pair is not None and vtype in KNOWN_CHECKS:
            try:
                if vtype in RULE_CHECKS or vtype == "null_value_check":
                    items = _rule_items(case, pair.target)
                    rules.extend(items)
                    failing = F.lit(False)
                    for _, _, _, cond in items:
                        failing = failing | cond
                    details[case["test_case_id"]] = pair.target.where(failing)
                    continue
                if keys := _profile_keys(case, pair):
                    pair.profile(keys)
                    keyed.setdefault(keys, []).append((case["test_case_id"], vtype, case["key_col_list"]))
                    details[case["test_case_id"]] = pair.keyed_details(vtype, keys) if vtype in KEYED_CHECKS else None
                    continue
                result = _case_summary(case, pair, labels)
            except (_CaseError, AnalysisException, KeyError, ValueError):
                result = None
        if result is None:
            summary = checks.error_summary(spark, vtype, labels, _error_column(case))
        else:
            summary = result.summary
            details[case["test_case_id"]] = result.details
        parts.append(_with_case_id(summary, case["test_case_id"]))
    for keys, items in keyed.items():
        parts.append(checks.fused_keyed(pair.profile(keys), items, labels))
    if rules:
        parts.append(checks.fused_rules(pair.target, rules, labels))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out, details, pair


# -------------------------------------------------------------- the runner


@dataclass
class SuiteRun:
    """A finished run: its results, each case's failing rows, and its folder."""

    results: DataFrame
    details: dict[str, DataFrame]
    run_dir: str


# Settings that decide what a side is bound to; cases agreeing on them load
# the same pair and run in one job.
BINDING = [
    "source", "source_type", "source_json_multiline", "source_db_name", "source_transformation_query_path",
    "source_schema_path", "target", "target_type", "target_json_multiline", "target_db_name",
    "target_schema_path", "target_transformation_query_path", "exclude_columns",
]


def _binding_key(case: dict) -> tuple:
    return tuple(case[s] for s in BINDING)


def run_suite(
    spark: SparkSession,
    cases: DataFrame,
    resolver: TableResolver,
    run_dir: str,
    on_case_done: Callable[[str], None] | None = None,
    parallel_pairs: int = 8,
    details_path: str | None = None,
) -> SuiteRun:
    """Run every active case; results land in ``run_dir/results``.

    All cases bound to the same source and target run in one job whose
    results are written under that pair's own folder, partitioned by case id
    (dynamic overwrite replaces only those cases' partial output); then a
    marker per case records completion.  Pairs are independent, so up to
    ``parallel_pairs`` of their jobs run at once.  A rerun with the same
    ``run_dir`` skips cases whose marker exists, so any number of stops and
    restarts give the same rows, none twice.

    With ``details_path`` the failing rows of every case that did not pass
    are written there as one table per case before the case is marked done.
    """
    active = [r.asDict() for r in active_cases(cases).collect()]
    table_names = sorted({c["source"] for c in active} | {c["target"] for c in active})
    groups: dict[tuple, list[dict]] = {}
    for case in active:
        groups.setdefault(_binding_key(case), []).append(case)
    results_path = f"{run_dir}/results"
    all_details: dict[str, DataFrame] = {}

    def run_pair(key: tuple, group: list[dict]) -> None:
        todo = [c for c in group if not path_exists(spark, _marker(run_dir, c["test_case_id"]))]
        if not todo:
            return
        frame, details, pair = build_group(spark, todo, resolver, table_names, persist=details_path is not None)
        all_details.update(details)
        try:
            _write_pair(frame, details, key)
        finally:
            if pair is not None:
                pair.release()
        # All rows of the pair are complete by now, so a stop at one of its cases
        # must not leave the others to be computed again.
        for case in todo:
            write_marker(spark, _marker(run_dir, case["test_case_id"]))
        if on_case_done is not None:
            for case in todo:
                on_case_done(case["test_case_id"])

    def _write_pair(frame: DataFrame, details: dict, key: tuple) -> None:
        (
            frame.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("test_case_id")
            .parquet(f"{results_path}/pair={_pair_id(key)}")
        )
        if details_path is not None:
            # The schema keeps case ids text: a folder named 0101 would be read as a number.
            written = spark.read.schema(RESULT_SCHEMA).parquet(f"{results_path}/pair={_pair_id(key)}")
            failing = {r[0] for r in written.where(F.col("status") != "PASS").select("test_case_id").distinct().collect()}
            chosen = [c for c in sorted(failing & set(details)) if details[c] is not None]
            with ThreadPoolExecutor(max_workers=max(1, parallel_pairs)) as writers:
                jobs = [
                    writers.submit(details[c].write.mode("overwrite").parquet, f"{details_path}/test_case_id={c}")
                    for c in chosen
                ]
                for job in jobs:
                    job.result()

    with ThreadPoolExecutor(max_workers=max(1, parallel_pairs)) as pool:
        futures = [pool.submit(run_pair, key, group) for key, group in groups.items()]
        for future in futures:
            future.result()
    if active:
        stored = spark.read.schema(RESULT_SCHEMA).parquet(results_path).select(*RESULT_COLUMNS)
    else:
        stored = spark.createDataFrame([], RESULT_SCHEMA)
    return SuiteRun(stored, all_details, run_dir)


def _pair_id(key: tuple) -> str:
    return hashlib.sha1(repr(key).encode("utf-8")).hexdigest()[:16]


def _marker(run_dir: str, case_id: str) -> str:
    return f"{run_dir}/done/{case_id}"


def suite_report(cases: DataFrame, results: DataFrame, ctx: RunContext) -> DataFrame:
    """Every case, run or not, left-joined to its own results by case id, with
    a collision-safe row hash and the run's batch and user."""
    r = results.select(
        F.col("test_case_id").alias("_rid"), "column", "status", "number_of_failed_records"
    )
    joined = cases.join(r, cases["test_case_id"] == r["_rid"], "left")
    hashed = [F.col("test_case_id"), F.col("validation_Type"), F.col("source"), F.col("target"), F.col("column")]
    return joined.select(
        "test_case_id",
        F.col("validation_Type").alias("validation_type"),
        "source",
        "target",
        "column",
        "status",
        "number_of_failed_records",
        encoded_sha256(hashed).alias("hash_key"),
        F.lit(ctx.batch_id).alias("batch_date"),
        F.lit(ctx.user).alias("create_user"),
        F.lit(ctx.user).alias("update_user"),
    )


def publish_outputs(spark: SparkSession, cases: DataFrame, run: SuiteRun, ctx: RunContext) -> None:
    """Write the summary as a headered CSV and replace the report table."""
    run.results.drop("test_case_id").write.mode("overwrite").option("header", True).csv(f"{run.run_dir}/summary_csv")
    suite_report(cases, run.results, ctx).write.mode("overwrite").parquet(f"{run.run_dir}/report")


# ------------------------------------------------------------ table jobs


def _sheet(spark: SparkSession, root: str) -> DataFrame:
    return ParquetCatalog(spark, root).table("test_cases")


def suite_active_cases(spark: SparkSession, root: str) -> DataFrame:
    """Control-sheet cases marked to run, with sentinels read as NULL."""
    return active_case_listing(_sheet(spark, root))


def suite_group_cases(spark: SparkSession, root: str) -> DataFrame:
    """Active cases grouped by shared settings, so each pair loads once."""
    return group_cases(_sheet(spark, root))


def validation_suite_run(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Run the control sheet over the catalog's tables; write the summary CSV
    and the report; return the per-case results."""
    cases = _sheet(spark, root)
    folder = run_dir or shared_dir(spark, f"suite/{DEFAULT_CONTEXT.batch_id}")
    run = run_suite(spark, cases, TableResolver(spark, root), folder, details_path=f"{folder}/details")
    publish_outputs(spark, cases, run, DEFAULT_CONTEXT)
    return run.results


def suite_summary(spark: SparkSession, root: str) -> DataFrame:
    """The suite's results without case ids, as written to the summary CSV."""
    return validation_suite_run(spark, root).drop("test_case_id")


def suite_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Every case joined to its own results, stamped and hashed, as written to the report."""
    cases = _sheet(spark, root)
    run = run_suite(spark, cases, TableResolver(spark, root), shared_dir(spark, f"suite/{DEFAULT_CONTEXT.batch_id}"))
    publish_outputs(spark, cases, run, DEFAULT_CONTEXT)
    return publish(spark.read.parquet(f"{run.run_dir}/report"), spark, "suite/report", root)


CELL_SCHEMA = "test_case_id string, key_values array<string>, column_name string, source_value string, target_value string, in_source boolean, in_target boolean"


def cell_differences(spark: SparkSession, cases: DataFrame, resolver: TableResolver) -> DataFrame:
    """Every differing cell of the active whole-row comparisons that fail.

    Cases that can't be bound or compared have no cells; nor have those without
    a key, since their rows can't be paired.  Instants are written as UTC.
    """
    active = [r.asDict() for r in active_cases(cases).collect()]
    table_names = sorted({c["source"] for c in active} | {c["target"] for c in active})
    found = spark.createDataFrame([], CELL_SCHEMA)
    for case in active:
        keys = split_list(case["key_col_list"])
        if case["validation_Type"] != "data_compare" or not keys:
            continue
        try:
            source, target = (checks.in_utc(side) for side in bind_pair(case, resolver, table_names))
            cells = checks.column_differences(source, target, keys)
        except (AnalysisException, KeyError, ValueError):
            continue
        key = F.array(*[col(c).cast("string") for c in cells.columns[: len(keys)]])
        rest = ["column_name", "source_value", "target_value", "in_source", "in_target"]
        found = found.unionByName(cells.select(F.lit(case["test_case_id"]).alias("test_case_id"), key.alias("key_values"), *rest))
    return found


def suite_cell_differences(spark: SparkSession, root: str) -> DataFrame:
    """For every failed whole-row comparison of the control sheet, the differing
    cells with both values, to see what is wrong without another query."""
    return cell_differences(spark, _sheet(spark, root), TableResolver(spark, root))


class _Stop(Exception):
    pass


def suite_resume_after_stop(spark: SparkSession, root: str, stop_after: int = 5) -> DataFrame:
    """Run the suite, stop it after ``stop_after`` finished cases, restart it
    on the same run folder and return the final results.  The folder belongs to
    the batch and the state of its input files, the control sheet included, so a
    run that another process left unfinished over the same input goes on here."""
    cases = _sheet(spark, root)
    named = {case[s] for case in active_cases(cases).collect() for s in BINDING}
    outside = sorted(n for n in named if n and re.match(r"/|[\w.+-]+://", n))
    run_dir = table_dir(spark, f"suite/{DEFAULT_CONTEXT.batch_id}/{input_digest(spark, [root, *outside])}", root)
    finished = []

    def stop(case_id: str) -> None:
        finished.append(case_id)
        if len(finished) >= stop_after:
            raise _Stop(case_id)

    try:
        run_suite(spark, cases, TableResolver(spark, root), run_dir, on_case_done=stop)
    except _Stop:
        pass
    return run_suite(spark, cases, TableResolver(spark, root), run_dir).results


def file_suite_run(spark: SparkSession, cases: DataFrame, folder: str) -> DataFrame:
    """Run a control sheet whose sides are files under ``folder``, each read by
    the type its case names.  Results name a side by the last part of its path."""
    run = run_suite(spark, cases, TableResolver(spark, folder), shared_dir(spark, "suite/files"))
    name = lambda side: F.substring_index(side, "/", -1).alias(side)
    return run.results.select(*[name(c) if c in ("source", "target") else c for c in SUMMARY_COLUMNS])
