"""DuckDB statements of what the customer-dimension jobs in
:mod:`veritable.plans.customers` return, over views named as the tables."""

_DELTA = "SELECT CUSTOMER_ID, NAME, CITY FROM customer_delta"

SCD1_UPDATES_SQL = (
    f"SELECT * FROM ({_DELTA}) d WHERE EXISTS (SELECT 1 FROM customer_master m WHERE m.CUSTOMER_ID = d.CUSTOMER_ID)"
)
SCD1_INSERTS_SQL = (
    f"SELECT * FROM ({_DELTA}) d WHERE NOT EXISTS (SELECT 1 FROM customer_master m WHERE m.CUSTOMER_ID = d.CUSTOMER_ID)"
)
SCD1_NOT_RECEIVED_SQL = (
    "SELECT CUSTOMER_ID, NAME, CITY FROM customer_master m "
    "WHERE NOT EXISTS (SELECT 1 FROM customer_delta d WHERE d.CUSTOMER_ID = m.CUSTOMER_ID)"
)
SCD1_MERGE_SQL = f"{_DELTA} UNION ALL {SCD1_NOT_RECEIVED_SQL}"

SCD1_MONTHLY_REPLAY_SQL = (
    "WITH latest AS (SELECT CUSTOMER_ID, max(batch_month) AS m FROM customer_delta WHERE CUSTOMER_ID IS NOT NULL GROUP BY CUSTOMER_ID) "
    "SELECT d.CUSTOMER_ID, d.NAME, d.CITY FROM customer_delta d JOIN latest l ON d.CUSTOMER_ID = l.CUSTOMER_ID AND d.batch_month = l.m "
    "UNION ALL SELECT CUSTOMER_ID, NAME, CITY FROM customer_delta WHERE CUSTOMER_ID IS NULL "
    f"UNION ALL {SCD1_NOT_RECEIVED_SQL}"
)

_INCOMING = (
    "SELECT CUSTOMER_ID AS id, NAME AS name, CITY AS city FROM customer_delta "
    "WHERE batch_month = 202406 AND CUSTOMER_ID IS NOT NULL"
)
_OPEN = "'2024-07-01T00:00:00.0000Z' AS start_date, '9999-12-31T23:59:59.999Z' AS end_date, false AS history_flag"

SCD2_INITIAL_LOAD_SQL = f"SELECT CUSTOMER_ID AS id, NAME AS name, CITY AS city, {_OPEN} FROM customer_master"

SCD2_NEW_VERSIONS_SQL = (
    f"SELECT id, name, city, {_OPEN} FROM ({_INCOMING}) i "
    "WHERE EXISTS (SELECT 1 FROM customer_history h WHERE h.id = i.id)"
)

SCD2_EXPIRE_SQL = (
    "SELECT id, name, city, start_date, '2024-06-30T23:59:59.0000Z' AS end_date, true AS history_flag "
    f"FROM customer_history h WHERE NOT history_flag AND EXISTS (SELECT 1 FROM ({_INCOMING}) i WHERE i.id = h.id)"
)

SCD2_MERGE_SQL = (
    f"WITH i AS ({_INCOMING}), h AS (SELECT h.*, EXISTS (SELECT 1 FROM i WHERE i.id = h.id) AS arrived FROM customer_history h) "
    "SELECT id, name, city, start_date, "
    "CASE WHEN arrived AND NOT history_flag THEN '2024-06-30T23:59:59.0000Z' ELSE end_date END AS end_date, "
    "CASE WHEN arrived AND NOT history_flag THEN true ELSE history_flag END AS history_flag FROM h "
    "WHERE NOT (arrived AND NOT history_flag AND start_date = '2024-07-01T00:00:00.0000Z') "
    f"UNION ALL SELECT id, name, city, {_OPEN} FROM i"
)

CHECK_DATE_FORMAT_SQL = (
    "WITH v AS (SELECT UPDATED_ON AS u FROM customer_delta), f AS (SELECT count(*) AS n, count(*) FILTER (WHERE u IS NOT NULL AND NOT ("
    "regexp_full_match(u, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') AND split_part(u, '-', 3) <> '0000' AND "
    "TRY_CAST(split_part(u, '-', 3) || '-' || lpad(split_part(u, '-', 2), 2, '0') || '-' || lpad(split_part(u, '-', 1), 2, '0') AS DATE) IS NOT NULL"
    ")) AS bad FROM v) "
    "SELECT 'date_check' AS validation_type, 'customer_delta' AS source, 'customer_delta' AS target, "
    "CAST(NULL AS BIGINT) AS number_of_source_records, CAST(n AS BIGINT) AS number_of_target_records, "
    "CAST(bad AS BIGINT) AS number_of_failed_records, 'UPDATED_ON' AS \"column\", "
    "CASE WHEN bad > 0 THEN 'FAIL' ELSE 'PASS' END AS status, 'table' AS source_type, 'table' AS target_type FROM f"
)

SCD1_EXPECTED_VS_DIMENSION_SQL = (
    f"WITH s AS ({SCD1_MERGE_SQL}), t AS (SELECT CUSTOMER_ID, NAME, CITY FROM customer_dimension), "
    "d AS (SELECT * FROM s EXCEPT ALL SELECT * FROM t UNION ALL (SELECT * FROM t EXCEPT ALL SELECT * FROM s)), "
    "c AS (SELECT (SELECT count(*) FROM s) AS ns, (SELECT count(*) FROM t) AS nt, (SELECT count(*) FROM d) AS f) "
    "SELECT 'data_compare' AS validation_type, 'customer_master' AS source, 'customer_dimension' AS target, "
    "CAST(ns AS BIGINT) AS number_of_source_records, CAST(nt AS BIGINT) AS number_of_target_records, "
    "CAST(f AS BIGINT) AS number_of_failed_records, 'CUSTOMER_ID' AS \"column\", "
    "CASE WHEN f > 0 THEN 'FAIL' ELSE 'PASS' END AS status, 'derived' AS source_type, 'table' AS target_type FROM c"
)

ADD_AUDIT_COLUMNS_SQL = (
    "SELECT CUSTOMER_ID, NAME, CITY, '20240702013000' AS batch_date, TIMESTAMPTZ '2024-07-02 01:30:00+00' AS create_date, "
    "TIMESTAMPTZ '2024-07-02 01:30:00+00' AS update_date, 'etl_tester' AS create_user, 'etl_tester' AS update_user FROM customer_master"
)

PARQUET_FILTER_COPY_SQL = "SELECT * FROM customer_history WHERE id < 2000000"
