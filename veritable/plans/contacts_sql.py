"""DuckDB statements of what the contact checks return, over views named as
the tables.  Tests compare the Spark jobs in :mod:`veritable.plans.contacts`
with them."""

from veritable.sources.declared import CONTACT_SCHEMA

_TYPES = {"LongType": "BIGINT", "IntegerType": "INTEGER"}


def _declared(column: str, spark_type: str) -> str:
    if spark_type == "StringType":
        return f"NULLIF({column}, '') AS {column}"
    sql_type = _TYPES[spark_type]
    trimmed = f"trim({column}, ' ')"
    return (
        f"CASE WHEN regexp_full_match({trimmed}, '[+-]?[0-9]+') "
        f"THEN TRY_CAST({trimmed} AS {sql_type}) END AS {column}"
    )


_COLUMNS = [f.name for f in CONTACT_SCHEMA.fields]
_COLUMN_LIST = ", ".join(_COLUMNS)

# The landed contact file typed by its declared schema, and the loaded table
# without audit columns.
DECLARED_PAIR = (
    "WITH s AS (SELECT "
    + ", ".join(_declared(f.name, type(f.dataType).__name__) for f in CONTACT_SCHEMA.fields)
    + " FROM contact_landing), t AS (SELECT "
    + _COLUMN_LIST
    + " FROM contact_warehouse)"
)

_KEY_COUNTS = (
    ", k AS (SELECT Identifier, count(*) FILTER (WHERE side = 0) AS s, count(*) FILTER (WHERE side = 1) AS t "
    "FROM (SELECT Identifier, 0 AS side FROM s UNION ALL SELECT Identifier, 1 AS side FROM t) GROUP BY Identifier)"
)


def _summary(vtype: str, src: str, tgt: str, failed: str, column: str = "'Identifier'",
             source: str = "contact_landing", target: str = "contact_warehouse") -> str:
    return (
        f"SELECT '{vtype}' AS validation_type, '{source}' AS source, '{target}' AS target, "
        f"CAST({src} AS BIGINT) AS number_of_source_records, CAST({tgt} AS BIGINT) AS number_of_target_records, "
        f"CAST({failed} AS BIGINT) AS number_of_failed_records, {column} AS \"column\", "
        f"CASE WHEN {failed} > 0 THEN 'FAIL' ELSE 'PASS' END AS status, 'table' AS source_type, 'table' AS target_type"
    )


CHECK_COUNT_SQL = (
    DECLARED_PAIR + ", c AS (SELECT (SELECT count(*) FROM s) AS ns, (SELECT count(*) FROM t) AS nt) "
    + _summary("count_check", "ns", "nt", "abs(ns - nt)") + " FROM c"
)

CHECK_DUPLICATES_SQL = (
    DECLARED_PAIR + ", d AS (SELECT (SELECT count(*) FROM t) AS nt, "
    "(SELECT count(*) FROM (SELECT Identifier FROM t GROUP BY Identifier HAVING count(*) > 1)) AS rep) "
    + _summary("duplicate", "NULL", "nt", "rep") + " FROM d"
)

CHECK_ONLY_IN_TARGET_SQL = (
    DECLARED_PAIR + _KEY_COUNTS + ", a AS (SELECT sum(s) AS ns, sum(t) AS nt, sum(greatest(t - s, 0)) AS f FROM k) "
    + _summary("records_present_only_target", "ns", "nt", "f") + " FROM a"
)

CHECK_ONLY_IN_SOURCE_SQL = (
    DECLARED_PAIR + _KEY_COUNTS + ", a AS (SELECT sum(s) AS ns, sum(t) AS nt, sum(greatest(s - t, 0)) AS f FROM k) "
    + _summary("records_present_only_in_source", "ns", "nt", "f") + " FROM a"
)

_DIFFS = ", diffs AS (SELECT *, 'source' AS datafrom FROM (SELECT * FROM s EXCEPT ALL SELECT * FROM t) " \
         "UNION ALL SELECT *, 'target' AS datafrom FROM (SELECT * FROM t EXCEPT ALL SELECT * FROM s))"

CHECK_DATA_COMPARE_SQL = (
    DECLARED_PAIR + _DIFFS
    + ", a AS (SELECT (SELECT count(*) FROM s) AS ns, (SELECT count(*) FROM t) AS nt, (SELECT count(*) FROM diffs) AS f) "
    + _summary("data_compare", "ns", "nt", "f") + " FROM a"
)

KEY_RECONCILE_PROFILE_SQL = (
    DECLARED_PAIR + _KEY_COUNTS
    + " SELECT CAST(sum(s) AS BIGINT) AS source_rows, CAST(sum(t) AS BIGINT) AS target_rows, "
    "CAST(abs(sum(s) - sum(t)) AS BIGINT) AS count_failed, CAST(count(*) FILTER (WHERE t > 1) AS BIGINT) AS duplicate_failed, "
    "CAST(sum(greatest(t - s, 0)) AS BIGINT) AS only_in_target_failed, CAST(sum(greatest(s - t, 0)) AS BIGINT) AS only_in_source_failed FROM k"
)

CHECK_UNIQUENESS_SQL = (
    DECLARED_PAIR + " "
    + " UNION ALL ".join(
        _summary("uniqueness_check", "NULL", "(SELECT count(*) FROM t)",
                 f"(SELECT count(*) FROM (SELECT {c} FROM t GROUP BY {c} HAVING count(*) > 1))", f"'{c}'")
        for c in ["Identifier", "Email"]
    )
)


def _null_like(column: str) -> str:
    return (
        f"({column} IS NULL OR trim({column}, ' ') = '' OR upper({column}) IN ('NONE', 'NULL', 'NA') "
        f"OR upper(trim({column})) = 'NAN')"
    )


CHECK_NULLS_SQL = " UNION ALL ".join(
    _summary("null_value_check", "NULL", "count(*)", f"count(*) FILTER (WHERE {_null_like(c)})", f"'{c}'",
             "contact_landing", "contact_landing") + " FROM contact_landing"
    for c in ["Surname", "middle_initial", "Email", "Phone"]
)

CHECK_NAME_SQL = (
    _summary("name_check", "NULL", "count(*)",
             "count(*) FILTER (WHERE Surname IS NOT NULL AND NOT regexp_matches(Surname, '^[A-Za-z]'))",
             "'Surname'", "contact_warehouse", "contact_warehouse") + " FROM contact_warehouse"
)

CHECK_RANGE_SQL = (
    _summary("check_range", "NULL", "count(*)",
             "count(*) FILTER (WHERE birthmonth IS NOT NULL AND (birthmonth < 1 OR birthmonth > 12))",
             "'birthmonth'", "contact_warehouse", "contact_warehouse") + " FROM contact_warehouse"
)

DIFF_MISMATCHED_ROWS_SQL = (
    DECLARED_PAIR + _DIFFS + ", bad AS (SELECT DISTINCT Identifier FROM diffs) "
    "SELECT *, 'source' AS datafrom FROM s WHERE EXISTS (SELECT 1 FROM bad WHERE bad.Identifier IS NOT DISTINCT FROM s.Identifier) "
    "UNION ALL SELECT *, 'target' AS datafrom FROM t WHERE EXISTS (SELECT 1 FROM bad WHERE bad.Identifier IS NOT DISTINCT FROM t.Identifier)"
)

_OTHERS = _COLUMNS[1:]

DIFF_COLUMNS_SQL = (
    DECLARED_PAIR + _DIFFS
    + ", bad AS (SELECT DISTINCT Identifier FROM diffs WHERE Identifier IS NOT NULL)"
    ", sb AS (SELECT * FROM s WHERE Identifier IN (SELECT Identifier FROM bad))"
    ", tb AS (SELECT * FROM t WHERE Identifier IN (SELECT Identifier FROM bad))"
    ", pairs AS (SELECT coalesce(sb.Identifier, tb.Identifier) AS Identifier, sb.Identifier IS NOT NULL AS in_source, "
    "tb.Identifier IS NOT NULL AS in_target, unnest(["
    + ", ".join(
        f"{{'column_name': '{c}', 'source_value': CAST(sb.{c} AS VARCHAR), 'target_value': CAST(tb.{c} AS VARCHAR)}}"
        for c in _OTHERS
    )
    + "]) AS cell FROM sb FULL OUTER JOIN tb ON sb.Identifier = tb.Identifier) "
    "SELECT Identifier, cell.column_name AS column_name, cell.source_value AS source_value, cell.target_value AS target_value, "
    "in_source, in_target FROM pairs "
    "WHERE NOT (in_source AND in_target) OR cell.source_value IS DISTINCT FROM cell.target_value"
)

SAMPLE_FAILURES_SQL = (
    DECLARED_PAIR + _DIFFS + " SELECT * FROM diffs ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in [*_COLUMNS, "datafrom"])
    + " LIMIT 20"
)

FILTER_NOT_NULL_SQL = "SELECT * FROM contact_landing WHERE Identifier IS NOT NULL"

SCAN_CSV_SCHEMA_SQL = DECLARED_PAIR.replace(" FROM contact_landing)", ", file_name, line_no FROM contact_landing)") + " SELECT * FROM s"

EXCLUDE_COLUMNS_SQL = f"SELECT {_COLUMN_LIST} FROM contact_warehouse"

CONTACT_GOLDEN_SUITE_SQL = " UNION ALL ".join(
    [
        f"SELECT * FROM ({CHECK_DATA_COMPARE_SQL})",
        f"SELECT * FROM ({CHECK_COUNT_SQL})",
        f"SELECT * FROM ({CHECK_DUPLICATES_SQL})",
        f"SELECT * FROM ({CHECK_ONLY_IN_SOURCE_SQL})",
        f"SELECT * FROM ({CHECK_ONLY_IN_TARGET_SQL})",
        f"SELECT * FROM ({CHECK_UNIQUENESS_SQL}) WHERE \"column\" = 'Identifier'",
        "SELECT * FROM (" + " UNION ALL ".join(
            _summary("null_value_check", "NULL", "count(*)", f"count(*) FILTER (WHERE {_null_like(c)})", f"'{c}'")
            + " FROM contact_warehouse"
            for c in ["Surname", "middle_initial"]
        ) + ")",
        _summary("schema_check", "18", "18", "0"),
    ]
)

DIFF_COLUMN_COUNTS_SQL = (
    "SELECT column_name, CAST(count(*) AS BIGINT) AS differing_cells, CAST(count(DISTINCT Identifier) AS BIGINT) AS keys "
    f"FROM ({DIFF_COLUMNS_SQL}) GROUP BY column_name"
)

RAW_LAYER_VS_LOADED_SQL = (
    DECLARED_PAIR
    + ", r AS (SELECT * FROM s WHERE Identifier IS NOT NULL)"
    ", d AS (SELECT * FROM r EXCEPT ALL SELECT * FROM t UNION ALL (SELECT * FROM t EXCEPT ALL SELECT * FROM r))"
    ", a AS (SELECT (SELECT count(*) FROM r) AS ns, (SELECT count(*) FROM t) AS nt, (SELECT count(*) FROM d) AS f) "
    "SELECT 'data_compare' AS validation_type, 'layer_raw' AS source, 'contact_warehouse' AS target, "
    "CAST(ns AS BIGINT) AS number_of_source_records, CAST(nt AS BIGINT) AS number_of_target_records, "
    "CAST(f AS BIGINT) AS number_of_failed_records, 'Identifier' AS \"column\", "
    "CASE WHEN f > 0 THEN 'FAIL' ELSE 'PASS' END AS status, 'derived' AS source_type, 'table' AS target_type FROM a"
)

REPEATED_LANDED_LINES_SQL = (
    "SELECT file_name, line_no, CAST(count(*) AS BIGINT) AS copies FROM contact_landing "
    "GROUP BY file_name, line_no HAVING count(*) > 1"
)


def _blank_sql(c: str) -> str:
    return f"({c} IS NULL OR trim({c}, ' ') = '')"


def _re(c: str, pattern: str) -> str:
    return f"regexp_matches({c}, '{pattern}')"


_PHONE_DIGITS = "regexp_replace(regexp_replace(Phone, '\\s*(x|ext\\.?)\\s*[0-9]+$', ''), '[^0-9]', '', 'g')"

_FIELD_RULES = [
    ("Identifier", f"{_blank_sql('Identifier')} OR NOT {_re('Identifier', '^[1-9][0-9]{9}$')}"),
    ("Surname", f"{_blank_sql('Surname')} OR length(Surname) > 50"),
    ("given_name", f"{_blank_sql('given_name')} OR length(given_name) > 50"),
    ("middle_initial", f"NOT {_blank_sql('middle_initial')} AND NOT {_re('middle_initial', '^[A-Za-z]$')}"),
    ("suffix", f"NOT {_blank_sql('suffix')} AND NOT {_re('suffix', '^[A-Za-z]{1,5}$')}"),
    ("Primary_street_number", f"{_blank_sql('Primary_street_number')} OR NOT {_re('Primary_street_number', '^[0-9]{1,5}$')}"),
    ("primary_street_name", _blank_sql("primary_street_name")),
    ("city", f"{_blank_sql('city')} OR length(city) > 50"),
    ("state", f"{_blank_sql('state')} OR NOT {_re('state', '^[A-Z]{2}$')}"),
    ("zipcode", f"{_blank_sql('zipcode')} OR NOT {_re('zipcode', '^[0-9]{5}$')}"),
    ("Primary_street_number_prev", f"NOT {_blank_sql('Primary_street_number_prev')} AND NOT {_re('Primary_street_number_prev', '^[0-9]{1,5}$')}"),
    ("primary_street_name_prev", "false"),
    ("city_prev", f"NOT {_blank_sql('city_prev')} AND length(city_prev) > 50"),
    ("state_prev", f"NOT {_blank_sql('state_prev')} AND NOT {_re('state_prev', '^[A-Z]{2}$')}"),
    ("zipcode_prev", f"NOT {_blank_sql('zipcode_prev')} AND NOT {_re('zipcode_prev', '^[0-9]{5}$')}"),
    ("Email", f"{_blank_sql('Email')} OR NOT {_re('Email', '^[^@]+@[^@]+$')}"),
    ("Phone", f"{_blank_sql('Phone')} OR NOT ({_re(_PHONE_DIGITS, '^[0-9]{10}$')} OR {_re(_PHONE_DIGITS, '^1[0-9]{10}$')})"),
    ("birthmonth", f"{_blank_sql('birthmonth')} OR NOT {_re('birthmonth', '^(0?[1-9]|1[0-2])$')}"),
]

CONTACT_FIELD_RULE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE coalesce({cond}, true)) AS BIGINT) AS failed, "
    f"CASE WHEN count(*) FILTER (WHERE coalesce({cond}, true)) > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM contact_landing"
    for name, cond in _FIELD_RULES
)
