"""Column expressions: number reading, hash splits and missing-value tests."""

from riskframe.functions.columns import all_present, as_column, floating_columns, is_missing, stack_columns, unpivot_row
from riskframe.functions.numbers import (
    is_decimal_text,
    is_finite,
    is_integer_text,
    read_number,
    read_truncated_int,
    truncate_to_int,
)
from riskframe.functions.split import hash_bucket, row_text, train_flag

__all__ = [
    "all_present",
    "as_column",
    "floating_columns",
    "hash_bucket",
    "is_decimal_text",
    "is_finite",
    "is_integer_text",
    "is_missing",
    "read_number",
    "read_truncated_int",
    "row_text",
    "stack_columns",
    "train_flag",
    "truncate_to_int",
    "unpivot_row",
]
