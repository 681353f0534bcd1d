"""Cleaning operators: missing values, text numbers, duplicates and variants.

All row-level work is expressed with built-in column expressions, so cleaning
fuses into the scan's generated code and needs no shuffle.  Only duplicate
removal and variant discovery group rows; the latter pre-aggregates before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskframe.operators.training import training_partitions
from riskframe.sources.storage import run_folder
from riskframe.functions.columns import all_present, floating_columns, stack_columns
from riskframe.functions.numbers import read_number, read_truncated_int


def string_columns(df: DataFrame) -> list[str]:
    """Names of the string columns of a DataFrame, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove the listed columns; names not present are ignored."""
    return df.drop(*columns)


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the listed columns, in the listed order."""
    return df.select(*columns)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns in one projection, e.g. to the `features` and `label` an estimator expects."""
    return df.withColumnsRenamed(mapping)


def sentinel_to_null(df: DataFrame, sentinel: str = "NA", subset: Sequence[str] | None = None) -> DataFrame:
    """Exact, case-sensitive `sentinel` becomes null in string columns."""
    names = list(subset) if subset is not None else string_columns(df)
    return df.withColumns({n: F.when(F.col(n) != F.lit(sentinel), F.col(n)) for n in names})


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with no null, and no NaN in floating columns, among `subset`.

    Text such as 'NA' is a value here; turn sentinels into nulls first to
    treat them as gaps.
    """
    names = list(subset) if subset is not None else df.columns
    return df.where(all_present(df, names))


def filter_missing(df: DataFrame, column: str, sentinel: str | None = "NA") -> DataFrame:
    """Rows whose `column` is null, NaN (floating) or exactly the sentinel."""
    c = F.col(column)
    cond = c.isNull()
    if column in floating_columns(df):
        cond = cond | F.isnan(c)
    if sentinel is not None and column in string_columns(df):
        cond = cond | (c == F.lit(sentinel))
    return df.where(cond)


def cast_strings(df: DataFrame, subset: Sequence[str] | None = None, target: str = "int") -> DataFrame:
    """Convert text columns to numbers.

    Text that reads as a finite number (white space around it ignored) becomes
    a double and, for an int target, is truncated toward zero; anything else
    becomes null.  No error is raised and no row is removed.
    """
    names = list(subset) if subset is not None else string_columns(df)
    if target == "int":
        return df.withColumns({n: read_truncated_int(n) for n in names})
    if target == "double":
        return df.withColumns({n: read_number(n) for n in names})
    raise ValueError(f"target must be 'int' or 'double', got {target!r}")


def clean_typed(
    df: DataFrame, text_columns: Sequence[str], required: Sequence[str], target: str = "int"
) -> DataFrame:
    """Read text numbers, then keep rows with every `required` column present.

    This is the cohort cleaning step: sentinels, other missing tokens and junk
    become null through number reading, and a row goes when any required
    column is null or NaN afterwards.
    """
    typed = cast_strings(df, [c for c in text_columns if c in df.columns], target)
    return typed.where(all_present(typed, required))


def drop_copies(df: DataFrame) -> DataFrame:
    """One row for each group of rows that are equal in all columns.

    Rows are placed by their content first, in partitions that follow their
    number: most have no copy, so dropping copies before the shuffle would fill
    each task's memory with whole rows and spill them.
    """
    return df.repartition(training_partitions(df), *df.columns).distinct()


def unreadable_cells(df: DataFrame, key: str, columns: Sequence[str], sentinel: str = "NA") -> DataFrame:
    """Text cells that are neither null, the sentinel, nor a readable number.

    One row per such cell: key, column name and the value as stored.
    """
    cells = df.select(F.col(key), stack_columns(list(columns), "column_name", "value"))
    v = F.col("value")
    return cells.where(v.isNotNull() & (v != F.lit(sentinel)) & read_number(v).isNull())


def has_unreadable_cell(columns: Sequence[str], sentinel: str = "NA") -> Column:
    """A row predicate: True when any listed text cell is unreadable."""
    cond = F.lit(False)
    for name in columns:
        v = F.col(name)
        cond = cond | (v.isNotNull() & (v != F.lit(sentinel)) & read_number(v).isNull())
    return cond


def impute_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill null and NaN in numeric columns with each column's mean.

    Columns become double first, so an integer column receives the exact mean
    rather than a truncated one.  The means come from one aggregate; a column
    without any value stays null.
    """
    present = {n: F.nanvl(F.col(n).cast("double"), F.lit(None).cast("double")) for n in columns}
    means = df.agg(*[F.avg(value).alias(n) for n, value in present.items()]).first()
    return df.withColumns({n: F.coalesce(value, F.lit(means[n]).cast("double")) for n, value in present.items()})


def fold_key(value: Column) -> Column:
    """Grouping key of spelling variants: surrounding white space trimmed, case folded."""
    return F.lower(F.trim(value, F.lit(" \t\n\x0b\f\r")))


def category_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every exact spelling of every listed column with its group's canonical spelling.

    Spellings are variants when equal after trimming and case folding; the
    canonical one is the most frequent, ties to the smallest in binary order.
    Columns: column_name, value, n, canonical, n_canonical.  The result has one
    row per distinct spelling, so its size is bounded by the vocabulary, not
    by the rows; the window runs per (column, folded key) group.
    """
    cells = df.select(stack_columns(list(columns), "column_name", "value")).where(F.col("value").isNotNull())
    counts = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("column_name", fold_key(F.col("value")))
    ranked = Window.partitionBy("column_name", fold_key(F.col("value"))).orderBy(F.desc("n"), F.asc("value"))
    return counts.withColumn("canonical", F.first("value").over(ranked)).withColumn(
        "n_canonical", F.max(F.when(F.col("value") == F.col("canonical"), F.col("n"))).over(group)
    )


# Up to this many spellings the join broadcasts the spelling table; above it
# the join shuffles (and adaptive execution splits a hot value's partition).
BROADCAST_MAP_LIMIT = 2_000_000


def normalize_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rewrite each non-null value of the listed columns to its canonical spelling.

    The spelling table, one row per distinct spelling, is written once.  Each
    column is rewritten through a left join with its part of it, broadcast
    when the table's row count is within `BROADCAST_MAP_LIMIT`, so a hot
    category never gathers its rows in one join task.
    """
    names = list(columns)
    spark = df.sparkSession
    path = f"{run_folder(spark, 'spellings', None)}/variants"
    found = category_variants(df, names).where(F.col("value") != F.col("canonical"))
    found.select("column_name", "value", "canonical").write.parquet(path)
    variants = spark.read.parquet(path)
    small = variants.count() <= BROADCAST_MAP_LIMIT
    out = df
    for i, n in enumerate(names):
        m = variants.where(F.col("column_name") == F.lit(n)).select(
            F.col("value").alias(f"__v{i}"), F.col("canonical").alias(f"__c{i}")
        )
        if small:
            m = F.broadcast(m)
        out = (
            out.join(m, out[n] == m[f"__v{i}"], "left")
            .withColumn(n, F.coalesce(F.col(f"__c{i}"), F.col(n)))
            .drop(f"__v{i}", f"__c{i}")
        )
    return out.select(*df.columns)
