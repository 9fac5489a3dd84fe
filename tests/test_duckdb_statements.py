"""Every job that has a DuckDB statement of its result returns the same bag
of rows, on the regular tables and on the copy with nulls and repeats."""

import os

import pytest

from tests.helpers import assert_same_bag
from veritable.plans import contacts, contacts_sql, customers, customers_sql, suite, suite_sql, trips, trips_sql

PAIRS = [
    (contacts.check_count, contacts_sql.CHECK_COUNT_SQL),
    (contacts.check_duplicates, contacts_sql.CHECK_DUPLICATES_SQL),
    (contacts.check_uniqueness, contacts_sql.CHECK_UNIQUENESS_SQL),
    (contacts.check_nulls, contacts_sql.CHECK_NULLS_SQL),
    (contacts.check_only_in_target, contacts_sql.CHECK_ONLY_IN_TARGET_SQL),
    (contacts.check_only_in_source, contacts_sql.CHECK_ONLY_IN_SOURCE_SQL),
    (contacts.check_data_compare, contacts_sql.CHECK_DATA_COMPARE_SQL),
    (contacts.diff_mismatched_rows, contacts_sql.DIFF_MISMATCHED_ROWS_SQL),
    (contacts.diff_columns, contacts_sql.DIFF_COLUMNS_SQL),
    (contacts.diff_column_counts, contacts_sql.DIFF_COLUMN_COUNTS_SQL),
    (contacts.raw_layer_vs_loaded, contacts_sql.RAW_LAYER_VS_LOADED_SQL),
    (contacts.repeated_landed_lines, contacts_sql.REPEATED_LANDED_LINES_SQL),
    (contacts.contact_field_rule_profile, contacts_sql.CONTACT_FIELD_RULE_PROFILE_SQL),
    (contacts.check_name, contacts_sql.CHECK_NAME_SQL),
    (contacts.check_range, contacts_sql.CHECK_RANGE_SQL),
    (contacts.key_reconcile_profile, contacts_sql.KEY_RECONCILE_PROFILE_SQL),
    (contacts.sample_failures, contacts_sql.SAMPLE_FAILURES_SQL),
    (contacts.filter_not_null, contacts_sql.FILTER_NOT_NULL_SQL),
    (contacts.scan_csv_schema, contacts_sql.SCAN_CSV_SCHEMA_SQL),
    (contacts.exclude_audit_columns, contacts_sql.EXCLUDE_COLUMNS_SQL),
    (contacts.contact_golden_suite, contacts_sql.CONTACT_GOLDEN_SUITE_SQL),
    (trips.check_schema, trips_sql.CHECK_SCHEMA_SQL),
    (trips.duplicate_keys_detail, trips_sql.DUPLICATE_KEYS_DETAIL_SQL),
    (trips.trip_duplicate_check, trips_sql.TRIP_DUPLICATE_CHECK_SQL),
    (trips.trip_fare_range_check, trips_sql.TRIP_FARE_RANGE_CHECK_SQL),
    (trips.trip_null_check, trips_sql.TRIP_NULL_CHECK_SQL),
    (trips.trip_batch_count_check, trips_sql.TRIP_BATCH_COUNT_CHECK_SQL),
    (trips.trip_batch_reconcile, trips_sql.TRIP_BATCH_RECONCILE_SQL),
    (trips.trip_batch_key_reconcile, trips_sql.TRIP_BATCH_KEY_RECONCILE_SQL),
    (trips.trip_batch_late_arrivals, trips_sql.TRIP_BATCH_LATE_ARRIVALS_SQL),
    (trips.trip_zone_skew_profile, trips_sql.TRIP_ZONE_SKEW_PROFILE_SQL),
    (customers.check_date_format, customers_sql.CHECK_DATE_FORMAT_SQL),
    (customers.scd1_updates, customers_sql.SCD1_UPDATES_SQL),
    (customers.scd1_inserts, customers_sql.SCD1_INSERTS_SQL),
    (customers.scd1_not_received, customers_sql.SCD1_NOT_RECEIVED_SQL),
    (customers.scd1_merge, customers_sql.SCD1_MERGE_SQL),
    (customers.scd1_monthly_replay, customers_sql.SCD1_MONTHLY_REPLAY_SQL),
    (customers.scd1_expected_vs_dimension, customers_sql.SCD1_EXPECTED_VS_DIMENSION_SQL),
    (customers.scd2_initial_load, customers_sql.SCD2_INITIAL_LOAD_SQL),
    (customers.scd2_new_versions, customers_sql.SCD2_NEW_VERSIONS_SQL),
    (customers.scd2_expire, customers_sql.SCD2_EXPIRE_SQL),
    (customers.scd2_merge, customers_sql.SCD2_MERGE_SQL),
    (customers.add_audit_columns, customers_sql.ADD_AUDIT_COLUMNS_SQL),
    (customers.parquet_filter_copy, customers_sql.PARQUET_FILTER_COPY_SQL),
    (suite.suite_active_cases, suite_sql.SUITE_ACTIVE_CASES_SQL),
    (suite.suite_group_cases, suite_sql.SUITE_GROUP_CASES_SQL),
]


def _folders(root):
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_duckdb_statement(spark, data_root, job, sql):
    for folder in _folders(data_root):
        assert_same_bag(job(spark, folder), folder, sql)
