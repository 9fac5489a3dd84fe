"""Checks of a contact file against the raw table loaded from it.

The source side is the landed file typed by its declared schema; the target
is the loaded table without its audit columns.  Both then hold the same 18
columns in the same order and types, paired by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritable.operators import checks, profile
from veritable.operators.checks import Labels
from veritable.operators.columns import exclude_columns
from veritable.operators.history import close_versions
from veritable.plans.publish import publish
from veritable.sources.catalog import ParquetCatalog
from veritable.sources.declared import AUDIT_COLUMNS, contact_declared

LANDING = "contact_landing"
LOADED = "contact_warehouse"
KEY = "Identifier"
PAIR = Labels(LANDING, LOADED)


def landing_declared(spark: SparkSession, root: str) -> DataFrame:
    """The landed contact rows read by their declared types, lineage kept."""
    return contact_declared(ParquetCatalog(spark, root).table(LANDING))


def contact_pair(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(declared landing rows without lineage, loaded rows without audit columns)."""
    cat = ParquetCatalog(spark, root)
    source = contact_declared(cat.table(LANDING), keep_lineage=False)
    target = exclude_columns(cat.table(LOADED), AUDIT_COLUMNS)
    return source, target


def check_count(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the landed file and the loaded table; failed is their absolute difference."""
    s, t = contact_pair(spark, root)
    return checks.count_check(s, t, PAIR, KEY).summary


def check_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Identifiers occurring in two or more loaded rows (NULL forms one group); failed counts keys, not surplus rows."""
    _, t = contact_pair(spark, root)
    return checks.duplicate_check(t, [KEY], PAIR, KEY).summary


def check_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Per column (Identifier, Email) of the loaded table, values occurring in two or more rows."""
    _, t = contact_pair(spark, root)
    return checks.uniqueness_check(t, ["Identifier", "Email"], PAIR).summary


def check_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Per text column of the landed file, rows that are missing or hold a null-like token."""
    landed = ParquetCatalog(spark, root).table(LANDING)
    return checks.null_value_check(landed, ["Surname", "middle_initial", "Email", "Phone"], Labels(LANDING, LANDING)).summary


def check_only_in_target(spark: SparkSession, root: str) -> DataFrame:
    """Identifier occurrences loaded beyond those landed, counted as bags."""
    s, t = contact_pair(spark, root)
    return checks.only_in_target(s, t, [KEY], PAIR, KEY).summary


def check_only_in_source(spark: SparkSession, root: str) -> DataFrame:
    """Identifier occurrences landed but missing from the loaded table, counted as bags."""
    s, t = contact_pair(spark, root)
    return checks.only_in_source(s, t, [KEY], PAIR, KEY).summary


def check_data_compare(spark: SparkSession, root: str) -> DataFrame:
    """Whole-row bag difference of file and table; a changed row counts once per side."""
    s, t = contact_pair(spark, root)
    return checks.data_compare(s, t, PAIR, KEY).summary


def data_compare_details(spark: SparkSession, root: str) -> DataFrame:
    """The differing rows behind :func:`check_data_compare`, one per copy."""
    s, t = contact_pair(spark, root)
    return checks.expand_copies(checks.data_compare(s, t, PAIR, KEY).details, "copies")


def diff_mismatched_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every file and table row whose identifier (NULL included) has a differing row, tagged by side."""
    s, t = contact_pair(spark, root)
    return checks.mismatched_rows(s, t, KEY)


def diff_columns(spark: SparkSession, root: str) -> DataFrame:
    """For each non-NULL identifier with differences, every differing cell with both values."""
    s, t = contact_pair(spark, root)
    return checks.column_differences(s, t, KEY)


def diff_column_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per column, how many cells differ between file and table and for how
    many identifiers: a triage view of :func:`diff_columns`."""
    cells = diff_columns(spark, root)
    return cells.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("differing_cells"),
        F.countDistinct(KEY).cast("bigint").alias("keys"),
    )


def raw_layer_vs_loaded(spark: SparkSession, root: str) -> DataFrame:
    """Whole-row comparison of the raw layer built from the landed file
    (declared types, rows with an identifier) with the table the load
    produced, audit columns left out: where the load went wrong once rows
    it was right to drop are set aside."""
    s, t = contact_pair(spark, root)
    expected = s.where(F.col(KEY).isNotNull())
    return checks.data_compare(expected, t, Labels("layer_raw", LOADED, "derived", "table"), KEY).summary


def repeated_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines present more than once (same file and line number), with
    their copies: re-landed data, as opposed to identifiers repeated across
    different lines."""
    landed = ParquetCatalog(spark, root).table(LANDING)
    return checks.repeated_keys(landed, ["file_name", "line_no"]).withColumnRenamed("row_count", "copies")


def _blank(c: F.Column) -> F.Column:
    return c.isNull() | (F.trim(c) == F.lit(""))


def contact_field_rules(landed: DataFrame) -> dict[str, F.Column]:
    """Failing conditions of each landed contact field's valid-value rule.

    Required fields fail when missing; the middle initial, suffix and the
    previous address may be empty.  Phones are judged on their digits once an
    extension and a leading country code 1 are set aside.
    """
    c = {name: F.col(name) for name in landed.columns}
    phone = F.regexp_replace(F.regexp_replace(c["Phone"], r"\s*(x|ext\.?)\s*[0-9]+$", ""), "[^0-9]", "")
    rules = {
        "Identifier": _blank(c["Identifier"]) | ~c["Identifier"].rlike(r"^[1-9][0-9]{9}\z"),
        "Surname": _blank(c["Surname"]) | (F.length(c["Surname"]) > 50),
        "given_name": _blank(c["given_name"]) | (F.length(c["given_name"]) > 50),
        "middle_initial": ~_blank(c["middle_initial"]) & ~c["middle_initial"].rlike(r"^[A-Za-z]\z"),
        "suffix": ~_blank(c["suffix"]) & ~c["suffix"].rlike(r"^[A-Za-z]{1,5}\z"),
        "Primary_street_number": _blank(c["Primary_street_number"]) | ~c["Primary_street_number"].rlike(r"^[0-9]{1,5}\z"),
        "primary_street_name": _blank(c["primary_street_name"]),
        "city": _blank(c["city"]) | (F.length(c["city"]) > 50),
        "state": _blank(c["state"]) | ~c["state"].rlike(r"^[A-Z]{2}\z"),
        "zipcode": _blank(c["zipcode"]) | ~c["zipcode"].rlike(r"^[0-9]{5}\z"),
        "Primary_street_number_prev": ~_blank(c["Primary_street_number_prev"]) & ~c["Primary_street_number_prev"].rlike(r"^[0-9]{1,5}\z"),
        "primary_street_name_prev": F.lit(False),
        "city_prev": ~_blank(c["city_prev"]) & (F.length(c["city_prev"]) > 50),
        "state_prev": ~_blank(c["state_prev"]) & ~c["state_prev"].rlike(r"^[A-Z]{2}\z"),
        "zipcode_prev": ~_blank(c["zipcode_prev"]) & ~c["zipcode_prev"].rlike(r"^[0-9]{5}\z"),
        "Email": _blank(c["Email"]) | ~c["Email"].rlike(r"^[^@]+@[^@]+\z"),
        "Phone": _blank(c["Phone"]) | ~(phone.rlike(r"^[0-9]{10}\z") | phone.rlike(r"^1[0-9]{10}\z")),
        "birthmonth": _blank(c["birthmonth"]) | ~c["birthmonth"].rlike(r"^(0?[1-9]|1[0-2])\z"),
    }
    return rules


def contact_field_rule_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per contact field, landed rows breaking the field's valid-value rule:
    how much of a file is invalid before it is loaded."""
    landed = ParquetCatalog(spark, root).table(LANDING)
    return profile.rule_profile(landed, contact_field_rules(landed))


def check_name(spark: SparkSession, root: str) -> DataFrame:
    """Loaded surnames that do not start with an ASCII letter (NULL passes)."""
    loaded = ParquetCatalog(spark, root).table(LOADED)
    return checks.name_check(loaded, "Surname", Labels(LOADED, LOADED)).summary


def check_range(spark: SparkSession, root: str) -> DataFrame:
    """Loaded birth months outside 1 to 12 (NULL passes)."""
    loaded = ParquetCatalog(spark, root).table(LOADED)
    return checks.range_check(loaded, "birthmonth", 1, 12, Labels(LOADED, LOADED)).summary


def key_reconcile_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, duplicate and only-in results of the contact pair from one key aggregate."""
    s, t = contact_pair(spark, root)
    return checks.key_profile(s, t, [KEY])


def sample_failures(spark: SparkSession, root: str) -> DataFrame:
    """The first 20 differing rows in a fixed order, as repeatable evidence."""
    s, t = contact_pair(spark, root)
    return checks.first_differences(s, t, 20)


def scan_csv_schema(spark: SparkSession, root: str) -> DataFrame:
    """The landed file typed by its declared schema; unparsable cells become NULL."""
    return landing_declared(spark, root)


def filter_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines that carry an identifier at all (blank text is kept)."""
    landed = ParquetCatalog(spark, root).table(LANDING)
    return landed.where(F.col(KEY).isNotNull())


def exclude_audit_columns(spark: SparkSession, root: str) -> DataFrame:
    """The loaded table with its audit columns dropped by a free-text list."""
    loaded = ParquetCatalog(spark, root).table(LOADED)
    return exclude_columns(loaded, " batch_date, create_date,update_date,create_user , update_user, no_such_col")


def contact_golden_suite(spark: SparkSession, root: str) -> DataFrame:
    """The nine classic results of the contact pair in one plan.

    Keyed checks share one key aggregate and the null checks share one scan
    of the table.
    """
    s, t = contact_pair(spark, root)
    profile = checks.key_profile(s, t, [KEY])
    keyed = [
        ("count_check", "source_rows", "count_failed"),
        ("duplicate", None, "duplicate_failed"),
        ("records_present_only_in_source", "source_rows", "only_in_source_failed"),
        ("records_present_only_target", "source_rows", "only_in_target_failed"),
    ]
    parts = [checks.summarize(profile, vtype, PAIR, KEY, src, "target_rows", failed) for vtype, src, failed in keyed]
    parts.append(checks.data_compare(s, t, PAIR, KEY).summary)
    parts.append(checks.uniqueness_check(t, [KEY], PAIR).summary)
    rules = [("", "null_value_check", c, checks.rule_failing(t, "null_value_check", c)) for c in ("Surname", "middle_initial")]
    parts.append(checks.fused_rules(t, rules, PAIR).drop("test_case_id"))
    parts.append(checks.schema_check(s, t, PAIR, KEY).summary)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


ADDRESS = ["Primary_street_number", "primary_street_name", "city", "state", "zipcode"]


def contact_versions(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The address history that dated contact files tell, and the rows of files
    whose name holds no real date (ddMMyyyy between underscores).

    Each address a contact has on a day is a version, which lasts until the
    contact's next day.  Repeated lines and the order of files don't matter.
    """
    day = F.try_to_timestamp(F.nullif(F.regexp_extract("file_name", "_([0-9]{8})_", 1), F.lit("")), F.lit("ddMMyyyy")).cast("date")
    known = landed.where(F.col(KEY).isNotNull()).withColumn("_day", day)
    versions = known.where("_day IS NOT NULL").select(KEY, *ADDRESS, "_day").distinct()
    return close_versions(versions, KEY, "_day"), known.where("_day IS NULL").drop("_day")


def contact_history_build(spark: SparkSession, root: str) -> DataFrame:
    """The address history of every contact, written as a table; rows without a
    file date are written beside it."""
    history, undated = contact_versions(landing_declared(spark, root))
    publish(undated, spark, "history/contacts_undated", root)
    return publish(history, spark, "history/contacts", root)


def load_drift(landed: DataFrame, loaded: DataFrame, key: str = KEY, file: str = "file_name") -> DataFrame:
    """Per landed file: rows ``landed``, those with a key (``typed``), those whose
    key was ``loaded``, and of these the ``changed`` ones, which no loaded row
    equals in all columns.

    The loaded table names no files, so rows are traced by value.  Equal rows of
    a file collapse before they are joined.
    """
    columns = loaded.columns
    lines = landed.groupBy(*columns, file).agg(F.count(F.lit(1)).alias("_n"))
    rows = loaded.select(F.struct(*columns).alias("_row")).distinct().withColumn("_same", F.lit(True))
    keys = loaded.select(key).distinct().withColumn("_known", F.lit(True))
    traced = lines.withColumn("_row", F.struct(*columns)).join(rows, "_row", "left").join(keys, key, "left")
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0)).cast("bigint")
    known = F.col("_known").isNotNull()
    return traced.groupBy(file).agg(
        count(F.lit(True)).alias("landed"), count(F.col(key).isNotNull()).alias("typed"), count(known).alias("loaded"), count(known & F.col("_same").isNull()).alias("changed")
    )


def contact_load_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per contact file, how many rows the load lost or altered."""
    _, loaded = contact_pair(spark, root)
    return load_drift(landing_declared(spark, root), loaded)
