"""DuckDB statements of what the trip checks in :mod:`veritable.plans.trips`
return, over views named as the tables."""

_KEY = "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID"
_WKEY = "VENDORID, TPEP_PICKUP_DATETIME, TPEP_DROPOFF_DATETIME, PULOCATIONID, DOLOCATIONID"

TRIP_DUPLICATE_CHECK_SQL = (
    f"WITH g AS (SELECT batch_id, count(*) AS n FROM trip_records GROUP BY batch_id, {_KEY}) "
    "SELECT batch_id, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys, "
    "CAST(sum(n) - count(*) AS BIGINT) AS surplus_rows, "
    "CASE WHEN count(*) FILTER (WHERE n > 1) > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM g GROUP BY batch_id"
)

TRIP_FARE_RANGE_CHECK_SQL = (
    "WITH g AS (SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE fare_amount IS NOT NULL AND "
    "(isnan(fare_amount) OR fare_amount < 0 OR fare_amount > 500)) AS failed FROM trip_records GROUP BY batch_id) "
    "SELECT batch_id, CAST(rows AS BIGINT) AS rows, CAST(failed AS BIGINT) AS failed, "
    "CASE WHEN failed > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM g"
)


def _missing(column: str, kind: str) -> str:
    if kind == "double":
        return f"({column} IS NULL OR isnan({column}))"
    if kind == "text":
        return f"({column} IS NULL OR trim({column}, ' ') = '' OR upper({column}) IN ('NONE', 'NULL', 'NA') OR upper(trim({column})) = 'NAN')"
    return f"({column} IS NULL)"


_NULL_COLUMNS = [
    ("passenger_count", "int"), ("RatecodeID", "int"), ("store_and_fwd_flag", "text"),
    ("congestion_surcharge", "double"), ("Airport_fee", "double"), ("total_amount", "double"),
]

TRIP_NULL_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE {_missing(c, k)}) AS BIGINT) AS null_count, "
    f"CASE WHEN count(*) FILTER (WHERE {_missing(c, k)}) > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM trip_records"
    for c, k in _NULL_COLUMNS
)

DUPLICATE_KEYS_DETAIL_SQL = (
    f"SELECT {_WKEY}, CAST(count(*) AS BIGINT) AS row_count FROM trip_warehouse GROUP BY {_WKEY} HAVING count(*) > 1"
)

TRIP_BATCH_COUNT_CHECK_SQL = (
    "WITH c AS (SELECT (SELECT count(*) FROM trip_records WHERE batch_id = 202403) AS ns, "
    "(SELECT count(*) FROM trip_warehouse WHERE BATCH_ID = 202403) AS nt) "
    "SELECT 'count_check' AS validation_type, 'trip_records' AS source, 'trip_warehouse' AS target, "
    "CAST(ns AS BIGINT) AS number_of_source_records, CAST(nt AS BIGINT) AS number_of_target_records, "
    "CAST(abs(ns - nt) AS BIGINT) AS number_of_failed_records, 'VendorID' AS \"column\", "
    "CASE WHEN ns <> nt THEN 'FAIL' ELSE 'PASS' END AS status, 'adls' AS source_type, 'snowflake' AS target_type FROM c"
)

_LAKE_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance", "RatecodeID",
    "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee",
    "batch_id",
]
_DOUBLES = {"trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
            "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee"}


def _lake(c: str) -> str:
    # -0.0 and 0.0 are one value; NaN equals NaN.
    return f"CASE WHEN {c} = 0 THEN 0.0 ELSE {c} END AS {c}" if c in _DOUBLES else c


def _warehouse(c: str) -> str:
    w = c.upper()
    if c in ("VendorID", "PULocationID", "DOLocationID", "batch_id"):
        return f"CAST({w} AS INTEGER) AS {c}"
    if c.startswith("tpep_"):
        return f"timezone('UTC', {w}) AS {c}"
    if c in _DOUBLES:
        return f"CASE WHEN {w} = 0 THEN 0.0 ELSE {w} END AS {c}"
    return f"{w} AS {c}"


TRIP_BATCH_RECONCILE_SQL = (
    "WITH u AS (SELECT " + ", ".join(_lake(c) for c in _LAKE_COLUMNS) + ", 0 AS side FROM trip_records "
    "UNION ALL SELECT " + ", ".join(_warehouse(c) for c in _LAKE_COLUMNS) + ", 1 AS side FROM trip_warehouse), "
    "g AS (SELECT batch_id, count(*) FILTER (WHERE side = 0) AS s, count(*) FILTER (WHERE side = 1) AS t FROM u GROUP BY ALL_COLUMNS), "
    "b AS (SELECT batch_id, sum(s) AS sr, sum(t) AS tr, sum(greatest(s - t, 0)) AS ois, sum(greatest(t - s, 0)) AS oit FROM g GROUP BY batch_id) "
    "SELECT batch_id, CAST(sr AS BIGINT) AS source_rows, CAST(tr AS BIGINT) AS target_rows, CAST(ois AS BIGINT) AS only_in_source, "
    "CAST(oit AS BIGINT) AS only_in_target, CAST(ois + oit AS BIGINT) AS failed, "
    "CASE WHEN ois + oit > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM b"
).replace("GROUP BY ALL_COLUMNS", "GROUP BY " + ", ".join(_LAKE_COLUMNS))

CHECK_SCHEMA_SQL = (
    "SELECT * FROM (VALUES "
    "('vendorid', 'vendorid', 'int', 'bigint'), "
    "('tpep_pickup_datetime', 'tpep_pickup_datetime', 'timestamp_ntz', 'timestamp'), "
    "('tpep_dropoff_datetime', 'tpep_dropoff_datetime', 'timestamp_ntz', 'timestamp'), "
    "('pulocationid', 'pulocationid', 'int', 'bigint'), "
    "('dolocationid', 'dolocationid', 'int', 'bigint'), "
    "('batch_id', 'batch_id', 'int', 'bigint'), "
    "(NULL, 'load_ts', NULL, 'timestamp')) "
    "AS v(source_col_name, target_col_name, source_data_type, target_data_type)"
)

_TEXT_KEY = ["batch_id", "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]


def _key_text(c: str, warehouse: bool) -> str:
    name = c.upper() if warehouse else c
    if c.startswith("tpep_"):
        value = f"timezone('UTC', {name})" if warehouse else name
        return f"strftime({value}, '%Y-%m-%d %H:%M:%S')"
    return f"CAST({name} AS VARCHAR)"


TRIP_BATCH_KEY_RECONCILE_SQL = (
    "WITH u AS (SELECT " + ", ".join(f"{_key_text(c, False)} AS k{i}" for i, c in enumerate(_TEXT_KEY)) + ", 0 AS side FROM trip_records "
    "UNION ALL SELECT " + ", ".join(f"{_key_text(c, True)} AS k{i}" for i, c in enumerate(_TEXT_KEY)) + ", 1 AS side FROM trip_warehouse), "
    "g AS (SELECT k0, count(*) FILTER (WHERE side = 0) AS s, count(*) FILTER (WHERE side = 1) AS t FROM u GROUP BY k0, k1, k2, k3, k4, k5), "
    "b AS (SELECT CAST(k0 AS INTEGER) AS batch_id, sum(s) AS sr, sum(t) AS tr, sum(greatest(s - t, 0)) AS mis, "
    "sum(greatest(t - s, 0)) AS ext, count(*) FILTER (WHERE t > 1) AS rep FROM g GROUP BY k0) "
    "SELECT batch_id, CAST(sr AS BIGINT) AS source_rows, CAST(tr AS BIGINT) AS target_rows, CAST(mis AS BIGINT) AS missing_in_target, "
    "CAST(ext AS BIGINT) AS extra_in_target, CAST(rep AS BIGINT) AS repeated_target_keys, "
    "CASE WHEN mis + ext > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM b"
)

TRIP_BATCH_LATE_ARRIVALS_SQL = (
    "WITH l AS (SELECT batch_id, tpep_pickup_datetime AS p, "
    "tpep_pickup_datetime < strptime(CAST(batch_id AS VARCHAR) || '01', '%Y%m%d') AS late FROM trip_records) "
    "SELECT batch_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_rows, "
    "min(p) FILTER (WHERE late) AS earliest_late_pickup, max(p) FILTER (WHERE late) AS latest_late_pickup FROM l GROUP BY batch_id"
)

TRIP_ZONE_SKEW_PROFILE_SQL = (
    "WITH c AS (SELECT batch_id, PULocationID, count(*) AS rows FROM trip_records GROUP BY batch_id, PULocationID), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY rows DESC, PULocationID) AS rank, "
    "rows / sum(rows) OVER (PARTITION BY batch_id) AS share FROM c) "
    "SELECT batch_id, CAST(rank AS INTEGER) AS rank, PULocationID, CAST(rows AS BIGINT) AS rows, share FROM r WHERE rank <= 5"
)
