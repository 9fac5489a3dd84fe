"""Control sheets and column mappings drafted from the stored tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from veritable.operators.drafts import Rule, kept_rules, match_columns
from veritable.plans.contacts import landing_declared
from veritable.plans.publish import publish
from veritable.plans.suite import SETTINGS
from veritable.sources.catalog import ParquetCatalog

DRAFTED_TABLES = ["contact_warehouse", "trip_warehouse", "customer_dimension", "postal_records"]
# The headings that contact files arrive with, where they differ from the declared names.
FILE_HEADINGS = {
    "Identifier": "sno", "given_name": "give nname", "middle_initial": "middle initial", "Primary_street_number": "Primary street number",
}
SHEET_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("test_case_id", "validation_Type", "execution_ind")]
    + [T.StructField(c, T.DoubleType() if c in ("min_val", "max_val") else T.StringType()) for c in SETTINGS]
)
_COLUMN_SETTING = {"null_value_check": "null_col_list", "uniqueness_check": "unique_col_list"}


def control_sheet(spark: SparkSession, rules: list[tuple[str, Rule]]) -> DataFrame:
    """Test cases, all set to run, that check each (table, rule) again."""
    cases = []
    for number, (table, rule) in enumerate(rules, 1):
        case = dict.fromkeys(SHEET_SCHEMA.names) | {
            "test_case_id": f"DRAFT_{number:04d}", "validation_Type": rule.validation_type, "execution_ind": "Y",
            "source": table, "source_type": "table", "target": table, "target_type": "table", "min_val": rule.min_val, "max_val": rule.max_val,
        }
        case[_COLUMN_SETTING.get(rule.validation_type, "dq_column")] = rule.column_name
        cases.append(tuple(case[c] for c in SHEET_SCHEMA.names))
    return spark.createDataFrame(cases, SHEET_SCHEMA)


def control_sheet_draft(spark: SparkSession, root: str) -> DataFrame:
    """Every rule that the columns of known good tables keep, with its bounds.

    The rules are also written as a control sheet that a suite can run, so that
    later loads are held to what earlier ones kept.
    """
    catalog = ParquetCatalog(spark, root)
    with ThreadPoolExecutor(len(DRAFTED_TABLES)) as pool:
        kept = pool.map(kept_rules, [catalog.table(name) for name in DRAFTED_TABLES])
        rules = [(name, rule) for name, found in zip(DRAFTED_TABLES, kept) for rule in found]
    publish(control_sheet(spark, rules), spark, "drafts/control_sheet", root)
    return spark.createDataFrame([(name, *rule) for name, rule in rules], "target string, validation_type string, column_name string, min_val double, max_val double")


def column_mapping_draft(spark: SparkSession, root: str) -> DataFrame:
    """The columns of contact files and of the customer snapshot, each with its
    counterpart in the loaded table; renamed ones are known by their values."""
    catalog = ParquetCatalog(spark, root)
    pairs = {
        "contacts": (landing_declared(spark, root).withColumnsRenamed(FILE_HEADINGS), catalog.table("contact_warehouse")),
        "customers": (catalog.table("customer_master"), catalog.table("customer_history")),
    }
    rows = [(name, *match) for name, (source, target) in pairs.items() for match in match_columns(source, target)]
    return spark.createDataFrame(rows, "pair string, source_column string, target_column string, matched_by string, share double")
