"""Declared-schema reads of text data.

A landed CSV keeps every cell as text.  The declared read binds a schema by
position and types each cell with :func:`veritable.functions.declared_cast`,
so an unparsable cell becomes NULL instead of failing the job.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veritable.functions import declared_cast

# Declared layout of a contact file: 18 columns, in file order.
CONTACT_SCHEMA = T.StructType(
    [
        T.StructField("Identifier", T.LongType()),
        T.StructField("Surname", T.StringType()),
        T.StructField("given_name", T.StringType()),
        T.StructField("middle_initial", T.StringType()),
        T.StructField("suffix", T.StringType()),
        T.StructField("Primary_street_number", T.StringType()),
        T.StructField("primary_street_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zipcode", T.IntegerType()),
        T.StructField("Primary_street_number_prev", T.StringType()),
        T.StructField("primary_street_name_prev", T.StringType()),
        T.StructField("city_prev", T.StringType()),
        T.StructField("state_prev", T.StringType()),
        T.StructField("zipcode_prev", T.IntegerType()),
        T.StructField("Email", T.StringType()),
        T.StructField("Phone", T.StringType()),
        T.StructField("birthmonth", T.IntegerType()),
    ]
)

CONTACT_COLUMNS = [f.name for f in CONTACT_SCHEMA.fields]

# Columns a landing table carries besides the file's own data.
LANDING_LINEAGE = ["file_name", "line_no"]

# Audit columns stamped by a load.
AUDIT_COLUMNS = ["batch_date", "create_date", "update_date", "create_user", "update_user"]


def apply_declared_schema(text_df: DataFrame, schema: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """Type the first ``len(schema)`` text columns of ``text_df`` by position.

    Columns named in ``keep`` are carried through unchanged after the typed ones.
    """
    data_cols = [c for c in text_df.columns if c not in (keep or [])]
    if len(data_cols) < len(schema.fields):
        raise ValueError(f"declared schema has {len(schema.fields)} columns, data has {len(data_cols)}")
    typed = [
        declared_cast(F.col(_q(src)), field.dataType).alias(field.name)
        for src, field in zip(data_cols, schema.fields)
    ]
    return text_df.select(*typed, *[F.col(_q(k)) for k in (keep or [])])


def read_csv_declared(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Read CSV as text and type it by a declared schema bound by position."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.option("header", header).option("mode", "PERMISSIVE").schema(text_schema).csv(path)
    return apply_declared_schema(raw, schema)


def schema_from_json(text: str) -> T.StructType:
    """Load a schema saved as JSON.

    Accepts Spark's own type names and SQL names (``int``, ``bigint``, ...), so
    the files written by :func:`veritable.operators.schema.schema_json` load back.
    """
    return T.StructType.fromJson(_sql_names_to_spark(json.loads(text)))


# SQL type names that differ from Spark's JSON type names.
_SQL_TO_JSON_NAMES = {"int": "integer", "bigint": "long", "smallint": "short", "tinyint": "byte", "real": "float"}


def _sql_names_to_spark(node):
    if isinstance(node, str):
        return _SQL_TO_JSON_NAMES.get(node.lower(), node.lower())
    if isinstance(node, list):
        return [_sql_names_to_spark(n) for n in node]
    if isinstance(node, dict):
        out = {}
        for key, value in node.items():
            if key in ("type", "elementType", "keyType", "valueType"):
                out[key] = _sql_names_to_spark(value)
            elif key == "fields":
                out[key] = [_sql_names_to_spark(v) for v in value]
            else:
                out[key] = value
        return out
    return node


def _q(name: str) -> str:
    return f"`{name}`"


def contact_declared(landing: DataFrame, keep_lineage: bool = True) -> DataFrame:
    """The declared read of a contact landing table (text columns plus lineage)."""
    keep = [c for c in LANDING_LINEAGE if c in landing.columns] if keep_lineage else []
    df = landing if keep_lineage else landing.drop(*LANDING_LINEAGE)
    return apply_declared_schema(df, CONTACT_SCHEMA, keep=keep)
