"""Column-name resolution and projection helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veritable.functions import split_list


def quote(name: str) -> str:
    """A column name quoted for use in expressions (dots, spaces, backticks)."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column by its exact stored name, whatever characters it holds."""
    return F.col(quote(name))


def resolve(df: DataFrame, name: str) -> str:
    """The stored name of a column, matched without regard to case."""
    if name in df.columns:
        return name
    low = name.lower()
    for candidate in df.columns:
        if candidate.lower() == low:
            return candidate
    raise KeyError(f"column {name!r} not found among {df.columns}")


def exclude_columns(df: DataFrame, spec: str | list[str] | None) -> DataFrame:
    """Drop listed columns (comma-separated text or a list).

    Names are trimmed and matched without regard to case; names that are not
    present are ignored.
    """
    names = split_list(spec) if not isinstance(spec, list) else spec
    lowered = {n.lower() for n in names}
    return df.select(*[col(c) for c in df.columns if c.lower() not in lowered])
