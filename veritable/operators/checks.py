"""Validation and reconciliation checks.

Every check returns a :class:`CheckResult`: a typed one-row-per-result summary
and, where the check has failing rows, a lazy detail DataFrame.  Counting uses
single aggregates so a check costs one scan (one shuffle for keyed checks), and
hot keys are absorbed by Spark's map-side partial aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veritable.functions import dmy_date_is_valid, null_like
from veritable.operators.columns import col, resolve

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("validation_type", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("number_of_source_records", T.LongType()),
        T.StructField("number_of_target_records", T.LongType()),
        T.StructField("number_of_failed_records", T.LongType()),
        T.StructField("column", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("target_type", T.StringType()),
    ]
)
SUMMARY_COLUMNS = [f.name for f in SUMMARY_SCHEMA.fields]


@dataclass(frozen=True)
class Labels:
    """Names and kinds of the two sides, as they appear in a summary."""

    source: str
    target: str
    source_type: str = "table"
    target_type: str = "table"


@dataclass
class CheckResult:
    """A check's summary rows and, where it has them, its failing rows."""

    summary: DataFrame
    details: DataFrame | None = None
    # Intermediate aggregates persisted for reuse by summary and details;
    # the caller releases them with ``unpersist()`` when done.
    cached: list[DataFrame] = field(default_factory=list)


def _status(failed: Column) -> Column:
    return F.when(failed > 0, F.lit("FAIL")).otherwise(F.lit("PASS"))


def sql_text(value: str | None) -> str:
    """A SQL string literal (or NULL) for ``value``."""
    if value is None:
        return "CAST(NULL AS STRING)"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def summarize(
    agg: DataFrame,
    validation_type: str,
    labels: Labels,
    column: Column | str | None,
    source_records: Column | str | None,
    target_records: Column | str | None,
    failed: Column | str,
) -> DataFrame:
    """Shape aggregate columns into the summary schema.

    Counts may be Columns or SQL expressions over ``agg``; a string ``column``
    is a literal label.  With expressions the projection is built in one call.
    """
    if all(not isinstance(x, Column) for x in (column, source_records, target_records, failed)):
        failed_sql = f"COALESCE(CAST({failed} AS BIGINT), 0)"
        return agg.selectExpr(
            f"{sql_text(validation_type)} AS validation_type",
            f"{sql_text(labels.source)} AS source",
            f"{sql_text(labels.target)} AS target",
            f"CAST({source_records or 'NULL'} AS BIGINT) AS number_of_source_records",
            f"CAST({target_records or 'NULL'} AS BIGINT) AS number_of_target_records",
            f"{failed_sql} AS number_of_failed_records",
            f"{sql_text(column)} AS `column`",
            f"CASE WHEN {failed_sql} > 0 THEN 'FAIL' ELSE 'PASS' END AS status",
            f"{sql_text(labels.source_type)} AS source_type",
            f"{sql_text(labels.target_type)} AS target_type",
        )
    failed = failed if isinstance(failed, Column) else F.expr(failed)
    failed = F.coalesce(failed.cast("bigint"), F.lit(0).cast("bigint"))
    column_expr = column if isinstance(column, Column) else F.lit(column).cast("string")

    def as_col(x):
        if x is None:
            return F.lit(None)
        return x if isinstance(x, Column) else F.expr(x)

    return agg.select(
        F.lit(validation_type).alias("validation_type"),
        F.lit(labels.source).alias("source"),
        F.lit(labels.target).alias("target"),
        as_col(source_records).cast("bigint").alias("number_of_source_records"),
        as_col(target_records).cast("bigint").alias("number_of_target_records"),
        failed.alias("number_of_failed_records"),
        column_expr.alias("column"),
        _status(failed).alias("status"),
        F.lit(labels.source_type).alias("source_type"),
        F.lit(labels.target_type).alias("target_type"),
    )


def error_summary(spark: SparkSession, validation_type: str | None, labels: Labels, column: str | None) -> DataFrame:
    """A result row for a case that could not run: status ERROR, no counts."""
    row = (validation_type, labels.source, labels.target, None, None, None, column, "ERROR", labels.source_type, labels.target_type)
    return spark.createDataFrame([row], SUMMARY_SCHEMA)


# ---------------------------------------------------------------- alignment


def align_pair(source: DataFrame, target: DataFrame, mode: str = "text") -> tuple[DataFrame, DataFrame]:
    """Pair columns by position and give both sides the source's names.

    ``mode='text'``: where the paired types differ, both cells become text
    (zoned timestamps as UTC wall time).  ``mode='source'``: target cells take
    the source's types (zoned timestamps become UTC wall time).  Map columns
    become their sorted entries so they can be grouped and compared.
    """
    if len(source.columns) != len(target.columns):
        raise ValueError(f"column counts differ: {len(source.columns)} vs {len(target.columns)}")
    s_cols, t_cols = [], []
    for s_field, t_field in zip(source.schema.fields, target.schema.fields):
        s_expr, t_expr = _comparable_sql(s_field), _comparable_sql(t_field)
        if s_field.dataType != t_field.dataType:
            if mode == "text":
                s_expr = _text_sql(s_expr, s_field.dataType)
                t_expr = _text_sql(t_expr, t_field.dataType)
            else:
                t_expr = _to_type_sql(t_expr, t_field.dataType, s_field.dataType)
        alias = _sql_name(s_field.name)
        s_cols.append(f"{s_expr} AS {alias}")
        t_cols.append(f"{t_expr} AS {alias}")
    return source.selectExpr(*s_cols), target.selectExpr(*t_cols)


def _sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _utc_ntz_sql(expr: str) -> str:
    """UTC wall time of an instant.  Counted in microseconds, since converting
    through the session's zone would skip or repeat an hour when clocks change."""
    return f"timestampadd(MICROSECOND, unix_micros({expr}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def _comparable_sql(field: T.StructField) -> str:
    """Maps cannot be grouped or compared; their sorted entries can."""
    name = _sql_name(field.name)
    if isinstance(field.dataType, T.MapType):
        return f"array_sort(map_entries({name}))"
    return name


def _text_sql(expr: str, dtype: T.DataType) -> str:
    """Text of a value for cross-type comparison; zoned timestamps as UTC wall time."""
    if isinstance(dtype, T.TimestampType):
        return f"CAST({_utc_ntz_sql(expr)} AS STRING)"
    if isinstance(dtype, T.StringType):
        return expr
    return f"CAST({expr} AS STRING)"


def _to_type_sql(expr: str, have: T.DataType, want: T.DataType) -> str:
    if isinstance(have, T.TimestampType) and isinstance(want, T.TimestampNTZType):
        return _utc_ntz_sql(expr)
    return f"TRY_CAST({expr} AS {want.simpleString()})"


def in_utc(df: DataFrame) -> DataFrame:
    """``df`` with its instants as UTC wall times, whatever the session's zone."""
    zoned = {f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)}
    return df.selectExpr(*[f"{_utc_ntz_sql(_sql_name(c))} AS {_sql_name(c)}" if c in zoned else _sql_name(c) for c in df.columns])


def align_keys(source: DataFrame, target: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame, list[str]]:
    """Project both sides to the key columns (resolved without regard to case).

    Keys whose types differ between sides are compared as text.
    """
    names = [f"k{i}" for i in range(len(keys))]
    s_cols, t_cols = [], []
    for alias, key in zip(names, keys):
        s_name, t_name = resolve(source, key), resolve(target, key)
        s_field, t_field = source.schema[s_name], target.schema[t_name]
        s_expr, t_expr = _comparable_sql(s_field), _comparable_sql(t_field)
        if s_field.dataType != t_field.dataType:
            s_expr, t_expr = _text_sql(s_expr, s_field.dataType), _text_sql(t_expr, t_field.dataType)
        s_cols.append(f"{s_expr} AS {alias}")
        t_cols.append(f"{t_expr} AS {alias}")
    return source.selectExpr(*s_cols), target.selectExpr(*t_cols), names


# ---------------------------------------------------------- keyed counting


def key_counts(
    source: DataFrame, target: DataFrame, keys: list[str], rows: DataFrame | None = None
) -> tuple[DataFrame, list[str]]:
    """Per key value (NULL equal to NULL): occurrences ``s`` in source and ``t`` in target.

    One shuffle on the key; duplicates of a hot key collapse in the map-side
    partial aggregate before they reach the network.  A caller that keeps the
    :func:`row_counts` of the pair, aligned as text, can give them as ``rows``:
    keys that stand at the same place on both sides are then summed from these,
    and neither side is read again.
    """
    s, t, names = align_keys(source, target, keys)
    places = [[side.columns.index(resolve(side, k)) for k in keys] for side in (source, target)]
    if rows is not None and places[0] == places[1]:
        kept = rows.groupBy(*[col(resolve(source, k)).alias(n) for n, k in zip(names, keys)])
        return kept.agg(F.sum("_s").alias("s"), F.sum("_t").alias("t")), names
    tagged = s.withColumn("_side", F.lit(0)).unionByName(t.withColumn("_side", F.lit(1)))
    counts = tagged.groupBy(*names).agg(
        F.count_if(F.col("_side") == 0).alias("s"),
        F.count_if(F.col("_side") == 1).alias("t"),
    )
    return counts, names


def _rename_keys(df: DataFrame, names: list[str], keys: list[str], extra: list[str]) -> DataFrame:
    return df.select(*[F.col(n).alias(k) for n, k in zip(names, keys)], *[F.col(e) for e in extra])


def key_profile(source: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Count, duplicate and only-in results of a pair in one pass.

    One row: source_rows, target_rows, count_failed, duplicate_failed,
    only_in_target_failed, only_in_source_failed.
    """
    counts, _ = key_counts(source, target, keys)
    return profile_from_counts(counts)


def profile_from_counts(counts: DataFrame) -> DataFrame:
    """The one-row key profile from per-key counts ``s`` and ``t``."""
    return counts.agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("target_rows"),
        F.abs(F.coalesce(F.sum("s"), F.lit(0)) - F.coalesce(F.sum("t"), F.lit(0))).cast("bigint").alias("count_failed"),
        F.count_if(F.col("t") > 1).cast("bigint").alias("duplicate_failed"),
        F.coalesce(F.sum(F.greatest(F.col("t") - F.col("s"), F.lit(0))), F.lit(0)).cast("bigint").alias("only_in_target_failed"),
        F.coalesce(F.sum(F.greatest(F.col("s") - F.col("t"), F.lit(0))), F.lit(0)).cast("bigint").alias("only_in_source_failed"),
    )


def _side_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    tagged = source.select(F.lit(0).alias("_side")).unionByName(target.select(F.lit(1).alias("_side")))
    return tagged.agg(
        F.count_if(F.col("_side") == 0).alias("source_rows"),
        F.count_if(F.col("_side") == 1).alias("target_rows"),
    )


def count_check(source: DataFrame, target: DataFrame, labels: Labels, column: str | None) -> CheckResult:
    """Row counts of both sides; failed = their absolute difference."""
    agg = _side_counts(source, target)
    summary = summarize(agg, "count_check", labels, column, "source_rows", "target_rows", "abs(source_rows - target_rows)")
    return CheckResult(summary)


def duplicate_check(target: DataFrame, keys: list[str], labels: Labels, column: str | None) -> CheckResult:
    """Key values occurring in two or more target rows; NULLs group together.

    Failed counts repeated keys, not surplus rows.  Details: each repeated key
    with its row count.
    """
    names = [resolve(target, k) for k in keys]
    per_key = target.groupBy(*[col(n) for n in names]).agg(F.count(F.lit(1)).alias("row_count"))
    agg = per_key.agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("rows"),
        F.count_if(F.col("row_count") > 1).alias("repeated"),
    )
    summary = summarize(agg, "duplicate", labels, column, None, "rows", "repeated")
    return CheckResult(summary, per_key.where(F.col("row_count") > 1))


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Every key tuple occurring in two or more rows, with its row count."""
    names = [resolve(df, k) for k in keys]
    return (
        df.groupBy(*[col(n) for n in names])
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def _only_in(source, target, keys, labels, column, which: str) -> CheckResult:
    counts, names = key_counts(source, target, keys)
    surplus = (F.col("t") - F.col("s")) if which == "target" else (F.col("s") - F.col("t"))
    per_key = counts.withColumn("occurrences", F.greatest(surplus, F.lit(0)))
    agg = per_key.agg(
        F.coalesce(F.sum("s"), F.lit(0)).alias("source_rows"),
        F.coalesce(F.sum("t"), F.lit(0)).alias("target_rows"),
        F.sum("occurrences").alias("failed"),
    )
    vtype = "records_present_only_target" if which == "target" else "records_present_only_in_source"
    summary = summarize(agg, vtype, labels, column, "source_rows", "target_rows", "failed")
    details = _rename_keys(per_key.where(F.col("occurrences") > 0), names, keys, ["occurrences"])
    return CheckResult(summary, details)


def only_in_target(source: DataFrame, target: DataFrame, keys: list[str], labels: Labels, column: str | None) -> CheckResult:
    """Bag surplus of target keys over source keys (a key loaded twice but
    landed once counts once).  Details: surplus occurrences per key."""
    return _only_in(source, target, keys, labels, column, "target")


def only_in_source(source: DataFrame, target: DataFrame, keys: list[str], labels: Labels, column: str | None) -> CheckResult:
    """Bag shortfall of target keys against source keys.  Details: missing
    occurrences per key."""
    return _only_in(source, target, keys, labels, column, "source")


# --------------------------------------------------------------- row diffs


def row_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Per distinct whole row: copies ``_s`` in source and ``_t`` in target.

    Both sides must already be aligned (same names and types).  Grouping treats
    NULL as equal to NULL, NaN as equal to NaN and -0.0 as equal to 0.0.
    """
    cols = [col(c) for c in source.columns]
    tagged = source.withColumn("_side", F.lit(0)).unionByName(target.withColumn("_side", F.lit(1)))
    return tagged.groupBy(*cols).agg(
        F.count_if(F.col("_side") == 0).alias("_s"),
        F.count_if(F.col("_side") == 1).alias("_t"),
    )


def row_differences(source: DataFrame, target: DataFrame) -> DataFrame:
    """Two-way bag difference of aligned sides in one shuffle.

    One row per distinct differing row with ``datafrom`` ('source' when the
    source holds more copies) and ``copies`` = the surplus.  Use
    :func:`expand_copies` when one output row per copy is needed.
    """
    counts = row_counts(source, target)
    return counts.where(F.col("_s") != F.col("_t")).select(
        *[col(c) for c in source.columns],
        F.when(F.col("_s") > F.col("_t"), F.lit("source")).otherwise(F.lit("target")).alias("datafrom"),
        F.abs(F.col("_s") - F.col("_t")).cast("bigint").alias("copies"),
    )


def data_compare(
    source: DataFrame, target: DataFrame, labels: Labels, column: str | None, mode: str = "text", persist: bool = False
) -> CheckResult:
    """Whole-row bag comparison, columns paired by position.

    Failed = sum of surplus copies on both sides, so a changed row counts
    twice.  Details: the differing rows with ``datafrom`` and ``copies``.
    With ``persist`` the per-row counts are kept (memory, then disk) so
    summary and details share one shuffle.
    """
    s, t = align_pair(source, target, mode)
    counts = row_counts(s, t)
    if persist:
        counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
    agg = counts.agg(
        F.coalesce(F.sum("_s"), F.lit(0)).alias("source_rows"),
        F.coalesce(F.sum("_t"), F.lit(0)).alias("target_rows"),
        F.sum(F.abs(F.col("_s") - F.col("_t"))).alias("failed"),
    )
    summary = summarize(agg, "data_compare", labels, column, "source_rows", "target_rows", "failed")
    details = counts.where(F.col("_s") != F.col("_t")).select(
        *[col(c) for c in s.columns],
        F.when(F.col("_s") > F.col("_t"), F.lit("source")).otherwise(F.lit("target")).alias("datafrom"),
        F.abs(F.col("_s") - F.col("_t")).cast("bigint").alias("copies"),
    )
    return CheckResult(summary, details, [counts] if persist else [])


def expand_copies(df: DataFrame, count_col: str = "copies", chunk: int = 65536) -> DataFrame:
    """One output row per copy, dropping the count column.

    Copies are generated in chunks, so no array exceeds ``chunk`` elements
    however often a row repeats.
    """
    n = F.col(count_col).cast("bigint")
    last = F.floor((n - 1) / F.lit(chunk)).cast("bigint")
    chunks = df.where(n > 0).withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
    size = F.least(n - F.col("_chunk") * F.lit(chunk), F.lit(chunk).cast("bigint"))
    return chunks.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), size))).drop(count_col, "_chunk", "_copy")


def _key_names(df: DataFrame, key: str | list[str]) -> list[str]:
    return [resolve(df, k) for k in ([key] if isinstance(key, str) else key)]


def _of_bad_keys(rows: DataFrame, bad: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose key (NULL equal to NULL) occurs in ``bad``."""
    named = bad.select(*[col(k).alias(f"_bad{i}") for i, k in enumerate(keys)]).distinct()
    same = [col(k).eqNullSafe(F.col(f"_bad{i}")) for i, k in enumerate(keys)]
    return rows.join(named, reduce(and_, same), "left_semi")


def mismatched_rows(source: DataFrame, target: DataFrame, key: str | list[str], mode: str = "text") -> DataFrame:
    """Every source and target row whose key (one column or several, NULL
    included) belongs to a differing row, tagged ``datafrom`` and kept as often
    as it occurs.

    The bad keys are distinct, so the narrowing is a semi join on the real key,
    null-safe, rather than a hash of the key.
    """
    s, t = align_pair(source, target, mode)
    keys = _key_names(s, key)
    bad = row_differences(s, t)
    sides = [_of_bad_keys(df, bad, keys).withColumn("datafrom", F.lit(side)) for df, side in ((s, "source"), (t, "target"))]
    return sides[0].unionByName(sides[1])


def column_differences(
    source: DataFrame, target: DataFrame, key: str | list[str], mode: str = "text", null_keys: bool = False
) -> DataFrame:
    """For each bad key (one column or several), every differing cell with both
    values.  Keys that hold a NULL take part only with ``null_keys``.

    Semantics are those of pairing every source row with every target row of
    the key (a key on one side only pairs with an absent row that differs in
    every column).  Rows that match are the bulk, so all rows are moved twice
    only: once to count the copies of each, once to bring the rows of a key
    together.  Only rows of bad keys go further.  Copies stay counted until the
    end: a pair of rows that occur ``a`` and ``b`` times stands for ``a * b``.
    Output: key columns, column_name, source_value, target_value, in_source,
    in_target.
    """
    s, t = align_pair(source, target, mode)
    keys = _key_names(s, key)
    others = [c for c in s.columns if c not in keys]
    if not others:
        # No value columns, so no cell can differ.
        return s.select(
            *[col(k) for k in keys], *[F.lit(None).cast(t).alias(n) for n, t in (
                ("column_name", "string"), ("source_value", "string"), ("target_value", "string"),
                ("in_source", "boolean"), ("in_target", "boolean"),
            )]
        ).where(F.lit(False))
    rows = row_counts(s, t)
    if not null_keys:
        rows = rows.where(reduce(and_, [col(k).isNotNull() for k in keys]))
    of_key = Window.partitionBy(*[col(k) for k in keys])
    bad = rows.select(
        "*",
        F.bool_or(F.col("_s") != F.col("_t")).over(of_key).alias("_bad"),
        (F.max("_s").over(of_key) > 0).alias("_ours"),
        (F.max("_t").over(of_key) > 0).alias("_theirs"),
    ).where("_bad")

    def texts(side: str) -> list[Column]:
        return [
            *[col(k).alias(f"_{side}k{i}") for i, k in enumerate(keys)],
            *[col(c).cast("string").alias(f"_{side}v{i}") for i, c in enumerate(others)],
        ]

    # Target rows without a source row of their key stand on the left too: they
    # find no partner, and the join needn't be a full one, whose large keys
    # Spark can't split.
    left = bad.where((F.col("_s") > 0) | ~F.col("_ours")).select(*texts("a"), "_s", "_t", "_ours", "_theirs")
    right = bad.where((F.col("_t") > 0) & F.col("_ours")).select(*texts("b"), F.col("_t").alias("_copies"))
    same = [F.col(f"_ak{i}").eqNullSafe(F.col(f"_bk{i}")) for i in range(len(keys))]
    cells = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.when(F.col("_ours"), F.col(f"_av{i}")).alias("source_value"),
            F.when(F.col("_ours"), F.col(f"_bv{i}")).otherwise(F.col(f"_av{i}")).alias("target_value"),
        )
        for i, c in enumerate(others)
    ]
    both = F.col("_ours") & F.col("_theirs")
    pairs = left.join(right, reduce(and_, same), "left").select(
        *[F.col(f"_ak{i}").alias(k) for i, k in enumerate(keys)],
        F.inline(F.array(*cells)),
        F.col("_ours").alias("in_source"),
        F.col("_theirs").alias("in_target"),
        F.when(both, F.col("_s") * F.col("_copies")).when(F.col("_ours"), F.col("_s")).otherwise(F.col("_t")).alias("_n"),
    )
    differs = ~F.col("in_source") | ~F.col("in_target") | ~F.col("source_value").eqNullSafe(F.col("target_value"))
    return expand_copies(pairs.where(differs), "_n")


def first_differences(source: DataFrame, target: DataFrame, n: int = 20, mode: str = "text") -> DataFrame:
    """The first ``n`` differing rows (one per copy) sorted by every column,
    NULL first; a repeatable evidence sample.

    No row can contribute more than ``n`` copies to the first ``n``, so copies
    are expanded only up to ``n`` before a distributed top-n sort.
    """
    s, t = align_pair(source, target, mode)
    diffs = row_differences(s, t).withColumn("copies", F.least(F.col("copies"), F.lit(n)))
    rows = expand_copies(diffs, "copies")
    order = [col(c).asc_nulls_first() for c in rows.columns]
    return rows.orderBy(*order).limit(n)


# ------------------------------------------------------------- one-sided


def rule_failing(target: DataFrame, validation_type: str, column: str, low: float | None = None, high: float | None = None) -> Column:
    """The failing-row condition of a one-sided row rule on one column:
    ``null_value_check``, ``name_check``, ``check_range`` or ``date_check``."""
    name = resolve(target, column)
    value, dtype = col(name), target.schema[name].dataType
    if validation_type == "null_value_check":
        return null_like(value, dtype)
    if validation_type == "name_check":
        text = value.cast("string")
        return text.isNotNull() & ~text.rlike("^[A-Za-z]")
    if validation_type == "check_range":
        return range_failing(value, dtype, low, high)
    if validation_type == "date_check":
        text = value.cast("string")
        return text.isNotNull() & ~dmy_date_is_valid(text)
    raise ValueError(f"not a row rule: {validation_type}")


def fused_rules(target: DataFrame, items: list[tuple[str, str, str, Column]], labels: Labels) -> DataFrame:
    """Many one-sided row rules in one scan of the target.

    ``items`` holds (case id, check name, column label, failing condition).
    Returns summary rows with a leading ``test_case_id`` column.
    """
    agg = target.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(cond).alias(f"f{i}") for i, (_, _, _, cond) in enumerate(items)],
    )
    return _stacked(agg, [(*item[:3], None, "rows", f"f{i}") for i, item in enumerate(items)], labels)


#: Of each check that a key profile answers: the source rows and the failed count.
PROFILED = {
    "count_check": ("source_rows", "count_failed"),
    "duplicate": (None, "duplicate_failed"),
    "records_present_only_target": ("source_rows", "only_in_target_failed"),
    "records_present_only_in_source": ("source_rows", "only_in_source_failed"),
}


def fused_keyed(profile: DataFrame, items: list[tuple[str, str, str]], labels: Labels) -> DataFrame:
    """Many keyed checks from one key profile (see :func:`key_profile`).

    Read check by check, the profile would lose the columns each doesn't need,
    and Spark would count the keys again for every such variant.  ``items`` holds
    (case id, check name, column label).  Returns summary rows with a leading
    ``test_case_id`` column.
    """
    rows = []
    for case_id, vtype, label in items:
        source_rows, failed = PROFILED[vtype]
        rows.append((case_id, vtype, label, source_rows, "target_rows", failed))
    return _stacked(profile, rows, labels)


def _stacked(agg: DataFrame, items: list[tuple], labels: Labels) -> DataFrame:
    """A summary row per item from an aggregate of one row.  ``items`` holds (case
    id, check name, column label) and the columns of ``agg`` with the source's
    rows (or None), the target's and the failed ones."""

    def count(name: str | None) -> Column:
        return (F.lit(None) if name is None else F.col(name)).cast("bigint")

    rows = [
        F.struct(
            F.lit(case_id).alias("test_case_id"),
            F.lit(vtype).alias("validation_type"),
            count(source_rows).alias("number_of_source_records"),
            count(target_rows).alias("number_of_target_records"),
            count(failed).alias("number_of_failed_records"),
            F.lit(label).cast("string").alias("column"),
        )
        for case_id, vtype, label, source_rows, target_rows, failed in items
    ]
    return agg.select(F.inline(F.array(*rows))).select(
        "test_case_id",
        "validation_type",
        F.lit(labels.source).alias("source"),
        F.lit(labels.target).alias("target"),
        "number_of_source_records",
        "number_of_target_records",
        "number_of_failed_records",
        "column",
        _status(F.col("number_of_failed_records")).alias("status"),
        F.lit(labels.source_type).alias("source_type"),
        F.lit(labels.target_type).alias("target_type"),
    )


def _one_sided(target: DataFrame, validation_type: str, labels: Labels, column: str, failing: Column) -> CheckResult:
    agg = target.agg(F.count(F.lit(1)).alias("rows"), F.count_if(failing).alias("failed"))
    summary = summarize(agg, validation_type, labels, column, None, "rows", "failed")
    return CheckResult(summary, target.where(failing))


def name_check(target: DataFrame, column: str, labels: Labels, label: str | None = None, pattern: str = "^[A-Za-z]") -> CheckResult:
    """Values must start with an ASCII letter; NULL passes, empty fails."""
    name = resolve(target, column)
    value = col(name).cast("string")
    failing = value.isNotNull() & ~value.rlike(pattern)
    return _one_sided(target, "name_check", labels, label or column, failing)


def range_failing(value: Column, dtype: T.DataType, low: float | None, high: float | None) -> Column:
    """A non-NULL value outside ``[low, high]``; NaN and non-numeric text fail.
    An unset (None or NaN) bound is open."""
    if isinstance(dtype, T.StringType):
        # Only numeric-looking text is parsed; anything else is non-numeric.
        numeric = value.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$|(?i)^\s*[+-]?(nan|inf|infinity)\s*$")
        number = F.when(numeric, value.try_cast("double"))
    else:
        number = value.cast("double")
    bad = number.isNull() | F.isnan(number)
    if low is not None and low == low:
        bad = bad | (number < F.lit(float(low)))
    if high is not None and high == high:
        bad = bad | (number > F.lit(float(high)))
    return value.isNotNull() & bad


def range_check(target: DataFrame, column: str, low: float | None, high: float | None, labels: Labels, label: str | None = None) -> CheckResult:
    """Values must lie in ``[low, high]``, both inclusive; NULL passes."""
    name = resolve(target, column)
    failing = range_failing(col(name), target.schema[name].dataType, low, high)
    return _one_sided(target, "check_range", labels, label or column, failing)


def date_check(target: DataFrame, column: str, labels: Labels, label: str | None = None) -> CheckResult:
    """Text must be a real day-month-year date (D-M-YYYY); NULL passes."""
    name = resolve(target, column)
    value = col(name).cast("string")
    failing = value.isNotNull() & ~dmy_date_is_valid(value)
    return _one_sided(target, "date_check", labels, label or column, failing)


def null_value_check(target: DataFrame, columns: list[str], labels: Labels) -> CheckResult:
    """Per column, rows holding a missing or null-like value.  One scan for all
    columns; the per-column counts are unpivoted into summary rows."""
    names = [resolve(target, c) for c in columns]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, name in enumerate(names):
        aggs.append(F.count_if(null_like(col(name), target.schema[name].dataType)).alias(f"f{i}"))
    agg = target.agg(*aggs)
    stacked = agg.select(
        "rows",
        F.inline(F.array(*[F.struct(F.lit(label).alias("label"), F.col(f"f{i}").alias("failed")) for i, label in enumerate(columns)])),
    )
    summary = summarize(stacked, "null_value_check", labels, F.col("label"), None, F.col("rows"), F.col("failed"))
    failing = F.lit(False)
    for name in names:
        failing = failing | null_like(col(name), target.schema[name].dataType)
    return CheckResult(summary, target.where(failing))


def uniqueness_check(target: DataFrame, columns: list[str], labels: Labels, persist: bool = False) -> CheckResult:
    """Per column on its own, values occurring in two or more rows; NULL is a
    value.  All columns share one grouping-sets aggregate (one shuffle).  Details:
    column, repeated value and its row count."""
    names = [resolve(target, c) for c in columns]
    aliases = [f"u{i}" for i in range(len(names))]
    projected = target.select(*[col(n).alias(a) for n, a in zip(names, aliases)])
    sets = [[F.col(a)] for a in aliases]
    grouped = projected.groupingSets(sets, *[F.col(a) for a in aliases]).agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id(*[F.col(a) for a in aliases]).alias("gid")
    )
    if persist:
        grouped = grouped.persist(StorageLevel.MEMORY_AND_DISK)
    full = (1 << len(aliases)) - 1
    gids = [full ^ (1 << (len(aliases) - 1 - i)) for i in range(len(aliases))]
    per_col = grouped.agg(
        F.coalesce(F.sum(F.when(F.col("gid") == gids[0], F.col("n"))), F.lit(0)).alias("rows"),
        *[F.count_if((F.col("gid") == g) & (F.col("n") > 1)).alias(f"r{i}") for i, g in enumerate(gids)],
    )
    stacked = per_col.select(
        "rows",
        F.inline(F.array(*[F.struct(F.lit(label).alias("label"), F.col(f"r{i}").alias("failed")) for i, label in enumerate(columns)])),
    )
    summary = summarize(stacked, "uniqueness_check", labels, F.col("label"), None, F.col("rows"), F.col("failed"))
    which = [F.when(F.col("gid") == g, F.struct(F.lit(n).alias("col_name"), F.col(a).cast("string").alias("value"))) for g, n, a in zip(gids, names, aliases)]
    repeated = grouped.where(F.col("n") > 1).select(F.coalesce(*which).alias("c"), "n").select("c.col_name", "c.value", F.col("n").alias("row_count"))
    return CheckResult(summary, repeated, [grouped] if persist else [])


# --------------------------------------------------------------- schemas


def describe(df: DataFrame) -> DataFrame:
    """A table's columns as rows: ordinal, col_name, data_type (lower-case SQL
    type names, as a table description shows them).  Reads no data rows."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "ordinal int, col_name string, data_type string")


def schema_differences(source: DataFrame, target: DataFrame) -> DataFrame:
    """Columns missing, extra or retyped between two schemas.

    Columns match by lower-cased name; order and nullability are ignored.
    """
    s = describe(source).select(F.lower("col_name").alias("source_col_name"), F.col("data_type").alias("source_data_type"))
    t = describe(target).select(F.lower("col_name").alias("target_col_name"), F.col("data_type").alias("target_data_type"))
    joined = s.join(t, s["source_col_name"] == t["target_col_name"], "full_outer")
    differs = ~F.col("source_data_type").eqNullSafe(F.col("target_data_type"))
    return joined.where(differs).select("source_col_name", "target_col_name", "source_data_type", "target_data_type")


def schema_check(source: DataFrame, target: DataFrame, labels: Labels, column: str | None) -> CheckResult:
    """Schema comparison; record counts are each side's own column count and
    failed counts columns missing, extra or retyped (a rename counts twice)."""
    diffs = schema_differences(source, target)
    agg = diffs.agg(F.count(F.lit(1)).alias("failed"))
    summary = summarize(agg, "schema_check", labels, column, str(len(source.columns)), str(len(target.columns)), "failed")
    return CheckResult(summary, diffs)
