"""DuckDB statements of the control-sheet listings in :mod:`veritable.plans.suite`."""

_TEXT = [
    "source", "source_type", "source_json_multiline", "source_db_name", "source_transformation_query_path",
    "source_schema_path", "target", "target_type", "target_json_multiline", "target_db_name", "target_schema_path",
    "target_transformation_query_path", "key_col_list", "null_col_list", "unique_col_list", "exclude_columns",
    "dq_column", "expected_values",
]

_ACTIVE = (
    "SELECT test_case_id, validation_Type, "
    + ", ".join(f"CASE WHEN {c} IN ('NOT APPL', '') THEN NULL ELSE {c} END AS {c}" for c in _TEXT)
    + ", min_val, max_val FROM test_cases WHERE execution_ind = 'Y'"
)

SUITE_ACTIVE_CASES_SQL = (
    "SELECT test_case_id, validation_Type AS validation_type, source, target, key_col_list, null_col_list, "
    f"unique_col_list, exclude_columns, dq_column, min_val, max_val FROM ({_ACTIVE})"
)

SUITE_GROUP_CASES_SQL = (
    "SELECT source, target, key_col_list, null_col_list, unique_col_list, exclude_columns, dq_column, min_val, max_val, "
    "list_sort(list_distinct(list(validation_Type))) AS checks, CAST(count(*) AS BIGINT) AS case_count "
    f"FROM ({_ACTIVE}) GROUP BY " + ", ".join([*_TEXT, "min_val", "max_val"])
)
