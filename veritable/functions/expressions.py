"""Scalar column expressions.

Everything here compiles to built-in Spark expressions, so it stays inside
whole-stage code generation and never round-trips through Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that counts as a missing value when it is the whole cell, in any case.
NULL_TOKENS = ("NONE", "NULL", "NA")

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType)


def split_list(text: str | None) -> list[str]:
    """Split a comma-separated column list, trimming spaces.

    Blank, NaN and the sentinel ``NOT APPL`` mean "not set" and give ``[]``.
    """
    if text is None:
        return []
    if isinstance(text, float):
        return []
    stripped = str(text).strip()
    if stripped == "" or stripped.upper() == "NOT APPL":
        return []
    return [part.strip() for part in stripped.split(",") if part.strip()]


def declared_cast(text: Column, dtype: T.DataType) -> Column:
    """Type one text cell by a declared type, the way a declared CSV read does.

    The empty string is NULL for every type.  Text types keep the text exactly.
    Integral types accept an optional sign and digits after leading and trailing
    spaces are removed, within the type's range; anything else is NULL.
    """
    blank_to_null = F.when(text == F.lit(""), F.lit(None)).otherwise(text)
    if isinstance(dtype, T.StringType):
        return blank_to_null
    stripped = F.trim(text)
    if isinstance(dtype, _INTEGRAL):
        ok = stripped.rlike(r"^[+-]?[0-9]+\z")
        return F.when(ok, stripped.try_cast(dtype)).otherwise(F.lit(None).cast(dtype))
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        ok = stripped.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z")
        return F.when(ok, stripped.try_cast(dtype)).otherwise(F.lit(None).cast(dtype))
    if isinstance(dtype, T.BooleanType):
        low = F.lower(stripped)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    return F.when(stripped == F.lit(""), F.lit(None).cast(dtype)).otherwise(stripped.try_cast(dtype))


def null_like(col: Column, dtype: T.DataType) -> Column:
    """True when a cell is missing or holds a stand-in for a missing value.

    NULL always counts.  For doubles NaN counts.  For text: empty or only spaces
    (tabs are not spaces), ``NONE`` / ``NULL`` / ``NA`` in any case with nothing
    around them, or text that reads as NaN.  ``' NA '`` and ``N/A`` are values.
    """
    missing = col.isNull()
    if isinstance(dtype, _FRACTIONAL):
        return missing | F.isnan(col)
    if isinstance(dtype, T.StringType):
        tokens = F.upper(col).isin(*NULL_TOKENS)
        blank = F.trim(col) == F.lit("")
        return missing | blank | tokens | reads_as_nan(col)
    return missing


def reads_as_nan(col: Column) -> Column:
    """True when text parses as a floating-point NaN the way a cast to double
    does: surrounding whitespace and control characters are ignored, ``nan``
    matches in any letter case, and a sign is accepted only on ``NaN``.

    A string test, so ordinary text never goes through a failing numeric
    parse; the exact check only runs on cells that contain ``nan`` at all.
    """
    stripped = F.regexp_replace(col, r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    exact = (F.lower(stripped) == F.lit("nan")) | stripped.isin("+NaN", "-NaN")
    return F.when(F.lower(col).contains("nan"), exact).otherwise(F.lit(False))


def dmy_date_is_valid(col: Column) -> Column:
    """True when text is exactly D-M-YYYY (one or two digit day and month)
    and names a real calendar date; year 0000 is rejected."""
    shaped = col.rlike(r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z") & ~col.rlike(r"-0000\z")
    parsed = F.try_to_date(col, "d-M-yyyy")
    return shaped & parsed.isNotNull()


def _hash_text(col: Column, dtype: T.DataType | None) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, T.StringType):
        return col
    return col.cast("string")


def encoded_sha256(cols: Iterable[Column], dtypes: Iterable[T.DataType | None] | None = None) -> Column:
    """Lower-case hex SHA-256 of values encoded without collisions.

    Each value is written as its character length, ``:`` and its text; NULL is
    ``-``.  So ``(1, 23)`` and ``(12, 3)`` hash differently and a NULL does not
    null out the whole hash.
    """
    cols = list(cols)
    types = list(dtypes) if dtypes is not None else [None] * len(cols)
    parts = []
    for col, dtype in zip(cols, types):
        text = _hash_text(col, dtype)
        parts.append(F.when(text.isNull(), F.lit("-")).otherwise(F.concat(F.length(text).cast("string"), F.lit(":"), text)))
    return F.sha2(F.concat(*parts), 256)
