"""Column expressions that read numbers stored as text.

Raw extracts often carry numbers as strings mixed with missing-value tokens
('NA', 'na', '', 'NaN', 'N/A') and the odd shifted CSV line.  These helpers
turn such text into typed values with built-in Spark expressions only, so the
work stays inside whole-stage code generation and never raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.functions.columns import as_column

# A finite number in plain decimal or exponent form, e.g. '27', '-27.43',
# '.5', '1e2', '2.5E-3'.  Surrounding white space is allowed and ignored.
NUMBER_TEXT = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# The same form with no white space allowed, used to classify stored text.
STRICT_NUMBER_TEXT = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

# An optional minus sign followed by digits only.
INTEGER_TEXT = r"^-?[0-9]+\z"

POSITIVE_INFINITY = float("inf")


def is_finite(value: Column) -> Column:
    """True when a double is neither NaN nor infinite (null stays null)."""
    return ~F.isnan(value) & (F.abs(value) != F.lit(POSITIVE_INFINITY))


def read_number(text: Column | str) -> Column:
    """Text as a double when it reads as a finite number, else null.

    Java-style suffixes ('1d'), hexadecimal forms and the words NaN or
    Infinity are not numbers here, although Spark's own cast accepts them.
    """
    digits = F.regexp_extract(as_column(text), NUMBER_TEXT, 1)
    value = digits.try_cast("double")
    return F.when(is_finite(value), value)


def truncate_to_int(value: Column | str) -> Column:
    """A double truncated toward zero as int; null when it does not fit."""
    return as_column(value).try_cast("int")


def read_truncated_int(text: Column | str) -> Column:
    """Text to int: read as a finite number, then truncate toward zero.

    '27.43' gives 27, '-27.43' gives -27, '1e2' gives 100 and ' 7 ' gives 7;
    'NA', '', 'NaN' and junk give null.
    """
    # Infinity, from an exponent too large, fits no int and so needs no test of its own.
    return truncate_to_int(F.regexp_extract(as_column(text), NUMBER_TEXT, 1).try_cast("double"))


def read_truncated(text: Column | str) -> Column:
    """Text to a double truncated toward zero, of any size; null when it isn't a finite number."""
    value = read_number(text)
    return value - value % 1


def truncated_int_sql(name: str) -> str:
    """`read_truncated_int` of a column as SQL text, for transformers that are saved with a model."""
    return f"try_cast(try_cast(regexp_extract(`{name}`, r'{NUMBER_TEXT}', 1) AS DOUBLE) AS INT)"


def is_integer_text(text: Column | str) -> Column:
    """Stored text that is an optional minus sign and digits fitting 32 bits."""
    t = as_column(text)
    return t.rlike(INTEGER_TEXT) & t.try_cast("int").isNotNull()


def is_decimal_text(text: Column | str) -> Column:
    """Stored text that is a finite number without white space but not an int."""
    t = as_column(text)
    value = t.try_cast("double")
    return t.rlike(STRICT_NUMBER_TEXT) & F.coalesce(is_finite(value), F.lit(False)) & ~is_integer_text(t)
