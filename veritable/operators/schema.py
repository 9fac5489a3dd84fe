"""Schemas as data: column listings and schema JSON a declared read loads back."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def column_listing(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per top-level column of each table: table_name, ordinal,
    col_name and data_type (lower-case SQL names).  Only schemas are read."""
    rows = []
    for table_name, df in tables.items():
        for i, field in enumerate(df.schema.fields):
            rows.append((table_name, i + 1, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, ordinal int, col_name string, data_type string")


def _type_json(dtype: T.DataType):
    if isinstance(dtype, T.StructType):
        return _struct_json(dtype)
    if isinstance(dtype, T.ArrayType):
        return {"type": "array", "elementType": _type_json(dtype.elementType), "containsNull": dtype.containsNull}
    if isinstance(dtype, T.MapType):
        return {
            "type": "map",
            "keyType": _type_json(dtype.keyType),
            "valueType": _type_json(dtype.valueType),
            "valueContainsNull": dtype.valueContainsNull,
        }
    return dtype.simpleString()


def _struct_json(schema: T.StructType) -> dict:
    return {
        "type": "struct",
        "fields": [
            {"name": f.name, "type": _type_json(f.dataType), "nullable": f.nullable, "metadata": {}}
            for f in schema.fields
        ],
    }


def schema_json(schema: T.StructType) -> str:
    """Schema JSON with lower-case SQL type names; nested types as objects."""
    return json.dumps(_struct_json(schema), separators=(",", ":"))


def schema_export(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name and its schema JSON."""
    rows = [(name, schema_json(df.schema)) for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, schema_json string")
