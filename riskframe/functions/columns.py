"""Small column helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def as_column(c: Column | str) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def floating_columns(df: DataFrame) -> list[str]:
    """Names of the float and double columns of a DataFrame, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]


def is_missing(df: DataFrame, name: str) -> Column:
    """True when a value is null, or NaN in a floating column."""
    c = F.col(name)
    if name in floating_columns(df):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def all_present(df: DataFrame, names: Iterable[str]) -> Column:
    """True when none of the named columns is null or NaN."""
    cond = F.lit(True)
    for name in names:
        cond = cond & ~is_missing(df, name)
    return cond


def unpivot_row(key_name: str, entries: list[tuple[str, list[Column]]], value_names: list[str]) -> Column:
    """Generator turning one wide row into one row per entry.

    Each entry is (key, [value columns]); the result is an `inline` of an array
    of structs with the key under `key_name` and the values under
    `value_names`, so the rows come out in entry order.
    """
    structs = [
        F.struct(F.lit(key).alias(key_name), *[v.alias(n) for v, n in zip(values, value_names)])
        for key, values in entries
    ]
    return F.inline(F.array(*structs))


def stack_columns(names: list[str], key_name: str = "column_name", value_name: str = "value") -> Column:
    """Generator emitting (column name, value) for each named column of a row."""
    return unpivot_row(key_name, [(n, [F.col(n)]) for n in names], [value_name])
