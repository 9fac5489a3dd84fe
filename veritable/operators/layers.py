"""Layered contact loads: raw, bronze and silver, plus audit stamping and
row hashing.  Each layer is a DataFrame -> DataFrame function; writing is
left to the caller (see :mod:`veritable.plans.layers`)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veritable.context import RunContext
from veritable.functions import encoded_sha256
from veritable.operators.columns import col, resolve
from veritable.sources.declared import AUDIT_COLUMNS, contact_declared


def add_audit_columns(df: DataFrame, ctx: RunContext) -> DataFrame:
    """Append batch_date, create_date, update_date, create_user, update_user
    from the run context (never the clock), replacing earlier audit columns."""
    base = df.drop(*[c for c in df.columns if c.lower() in AUDIT_COLUMNS])
    return base.withColumns(
        {
            "batch_date": F.lit(ctx.batch_id),
            "create_date": _utc_instant(ctx),
            "update_date": _utc_instant(ctx),
            "create_user": F.lit(ctx.user),
            "update_user": F.lit(ctx.user),
        }
    )


def _utc_instant(ctx: RunContext):
    """The context's moment as a zoned TIMESTAMP, independent of session zone."""
    micros = int(ctx.run_date.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def add_hash_key(df: DataFrame, columns: list[str], name: str = "row_hash") -> DataFrame:
    """Append a collision-safe SHA-256 of the chosen columns."""
    names = [resolve(df, c) for c in columns]
    return df.withColumn(name, encoded_sha256([col(n) for n in names], [df.schema[n].dataType for n in names]))


def layer_raw(landing: DataFrame, ctx: RunContext) -> DataFrame:
    """Declared-typed landed rows whose identifier parsed, with audit columns.
    Every repeat is kept; text is neither trimmed nor recased."""
    typed = contact_declared(landing, keep_lineage=False)
    return add_audit_columns(typed.where(F.col("Identifier").isNotNull()), ctx)


# Bronze output column order (lower-case names).
BRONZE_COLUMNS = [
    "identifier", "surname", "given_name", "middle_initial", "suffix", "primary_street_number",
    "primary_street_name", "city", "state", "zipcode", "primary_street_number_prev",
    "primary_street_name_prev", "city_prev", "state_prev", "zipcode_prev", "email", "phone", "birthmonth",
]


def layer_bronze(raw: DataFrame, ctx: RunContext) -> DataFrame:
    """Standardise raw rows: identifier as DECIMAL(10,0) (NULL past 10 digits),
    names and city upper-cased, '+' and '-' removed from phone, birth month
    right-padded with '0' to 8 characters (cut when longer)."""
    r = {c.lower(): col(c) for c in raw.columns}
    special = {
        "identifier": r["identifier"].try_cast("decimal(10,0)"),
        "surname": F.upper(r["surname"]),
        "given_name": F.upper(r["given_name"]),
        "city": F.upper(r["city"]),
        "phone": F.translate(r["phone"], "+-", ""),
        "birthmonth": F.rpad(r["birthmonth"].cast("string"), 8, "0"),
    }
    out = raw.select(*[special.get(c, r[c]).alias(c) for c in BRONZE_COLUMNS])
    return add_audit_columns(out, ctx)


SILVER_COLUMNS = [
    "identifier", "surname", "given_name", "middle_initial", "primary_street_number", "primary_street_name",
    "city", "state", "zipcode", "email", "phone", "birthmonth", "current_ind",
]
_ADDRESS = ["primary_street_number", "primary_street_name", "city", "state", "zipcode"]


def layer_silver(bronze: DataFrame, ctx: RunContext) -> DataFrame:
    """One current-address and one previous-address row per bronze row (the
    previous row is kept even when its address is all NULL), suffix dropped,
    duplicates removed, then audit columns.

    Both rows come from one scan through a generator, and the distinct is a
    single aggregate with map-side combining.
    """
    b = {c.lower(): col(c) for c in bronze.columns}

    def address_row(prev: bool, flag: str):
        fields = []
        for name in SILVER_COLUMNS[:-1]:
            source = f"{name}_prev" if prev and name in _ADDRESS else name
            fields.append(b[source].alias(name))
        return F.struct(*fields, F.lit(flag).alias("current_ind"))

    rows = bronze.select(F.inline(F.array(address_row(False, "Y"), address_row(True, "N"))))
    return add_audit_columns(rows.distinct(), ctx)
