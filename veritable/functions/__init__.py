"""Column expressions shared by the operators; all are built-in Spark functions."""

from veritable.functions.expressions import (
    declared_cast,
    dmy_date_is_valid,
    encoded_sha256,
    null_like,
    split_list,
)

__all__ = [
    "declared_cast",
    "dmy_date_is_valid",
    "encoded_sha256",
    "null_like",
    "split_list",
]
