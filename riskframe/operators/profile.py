"""Profiling operators: schema, missing values, summaries and counts.

Each operator computes every statistic it needs in one aggregate, which Spark
runs as a partial aggregation in each task and a small final merge, and only
then reshapes the single wide result row into one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from riskframe.functions.columns import floating_columns, stack_columns, unpivot_row
from riskframe.functions.numbers import is_decimal_text, is_integer_text

SCHEMA_REPORT_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("position", IntegerType(), False),
        StructField("column_name", StringType(), False),
        StructField("data_type", StringType(), False),
        StructField("nullable", BooleanType(), False),
    ]
)


def schema_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: position, Spark type and nullability."""
    rows = [
        (name, position, field.name, field.dataType.simpleString(), field.nullable)
        for name, df in tables.items()
        for position, field in enumerate(df.schema.fields, start=1)
    ]
    return spark.createDataFrame(rows, SCHEMA_REPORT_SCHEMA)


def missing_counts(df: DataFrame, sentinel: str = "NA") -> DataFrame:
    """Null, NaN and sentinel counts of every column in one pass.

    NaN is tested only on floating columns and the sentinel only on string
    columns, so the operator works on every column type without an ANSI error.
    """
    floats = set(floating_columns(df))
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    aggs: list[Column] = []
    entries = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        n_null = F.count_if(c.isNull()).alias(f"null_{i}")
        n_nan = (F.count_if(F.isnan(c)) if field.name in floats else F.lit(0).cast("bigint")).alias(f"nan_{i}")
        n_sent = (F.count_if(c == F.lit(sentinel)) if field.name in strings else F.lit(0).cast("bigint")).alias(
            f"sent_{i}"
        )
        aggs += [n_null, n_nan, n_sent]
        entries.append((field.name, [F.col(f"null_{i}"), F.col(f"nan_{i}"), F.col(f"sent_{i}")]))
    wide = df.agg(*aggs)
    return wide.select(unpivot_row("column_name", entries, ["n_null", "n_nan", "n_sentinel"]))


def _present(df: DataFrame, name: str) -> Column:
    """A column as double, with NaN turned into null so aggregates skip it."""
    c = F.col(name).cast("double")
    if name in floating_columns(df):
        return F.when(~F.isnan(F.col(name)), c)
    return c


def _summary_aggs(df: DataFrame, names: Sequence[str]) -> tuple[list[Column], list[tuple[str, list[Column]]]]:
    aggs: list[Column] = []
    entries = []
    for i, name in enumerate(names):
        v = _present(df, name)
        aggs += [
            F.count(v).alias(f"n_{i}"),
            F.avg(v).alias(f"mean_{i}"),
            F.stddev_samp(v).alias(f"sd_{i}"),
            F.min(v).alias(f"min_{i}"),
            F.max(v).alias(f"max_{i}"),
        ]
        entries.append(
            (name, [F.col(f"n_{i}"), F.col(f"mean_{i}"), F.col(f"sd_{i}"), F.col(f"min_{i}"), F.col(f"max_{i}")])
        )
    return aggs, entries


SUMMARY_FIELDS = ["n", "mean", "stddev", "min", "max"]


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column, as doubles.

    Null and NaN values are skipped; the standard deviation is null below two
    values.  Unlike `DataFrame.describe`, the statistics stay numeric.
    """
    aggs, entries = _summary_aggs(df, columns)
    return df.agg(*aggs).select(unpivot_row("column_name", entries, SUMMARY_FIELDS))


def numeric_by_class(df: DataFrame, label: str, columns: Sequence[str], classes: Sequence[str]) -> DataFrame:
    """`describe_numeric` separately for each listed label value."""
    aggs, entries = _summary_aggs(df, columns)
    grouped = df.where(F.col(label).isin(list(classes))).groupBy(F.col(label).alias("label")).agg(*aggs)
    return grouped.select("label", unpivot_row("column_name", entries, SUMMARY_FIELDS))


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """Rows per exact label value, null included as its own value."""
    return df.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))


def category_counts(
    df: DataFrame, columns: Sequence[str], label: str, positive: str = "Yes", negative: str = "No"
) -> DataFrame:
    """Rows, positive and negative labels and positive share per column value.

    All columns are counted in one pass: each row is unpivoted into
    (column, value) pairs inside the scan stage, and the partial aggregation
    collapses them to one row per distinct pair before the shuffle, so a hot
    value costs no more than a rare one.
    """
    pairs = df.select(
        F.col(label).alias("_label"),
        stack_columns(list(columns), "column_name", "category"),
    )
    counts = pairs.groupBy("column_name", "category").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_label") == F.lit(positive)).alias("n_yes"),
        F.count_if(F.col("_label") == F.lit(negative)).alias("n_no"),
    )
    return counts.withColumn("yes_share", F.try_divide(F.col("n_yes"), F.col("n_yes") + F.col("n_no")).cast("double"))


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of several columns in one pass.

    `percentile_approx` keeps a bounded Greenwald-Khanna summary per task and
    merges summaries, so memory does not grow with the data.  The rank error is
    at most n / accuracy.  Null and NaN values are skipped.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    aggs = []
    entries = []
    for i, name in enumerate(columns):
        v = _present(df, name)
        aggs.append(F.percentile_approx(v, probs, accuracy).alias(f"q_{i}"))
        entries.append((name, [F.col(f"q_{i}")]))
    wide = df.agg(*aggs)
    per_column = wide.select(unpivot_row("column_name", entries, ["values"]))
    exploded = per_column.select("column_name", F.posexplode("values").alias("_i", "value"))
    return exploded.select(
        "column_name",
        F.element_at(probs, F.col("_i") + 1).alias("probability"),
        F.col("value").cast("double").alias("value"),
    )


def approx_distinct(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column, one pass.

    Each value is reduced to a 64-bit hash and unpivoted to (column, hash), so
    one sketch definition serves every column whatever its type; a wide
    aggregate with a sketch per column would instead generate code for
    thousands of buffer fields per column.  Partial aggregation keeps one
    sketch per column per task before the shuffle.
    """
    names = list(columns) if columns is not None else df.columns
    entries = [(n, [F.when(F.col(n).isNotNull(), F.xxhash64(F.col(n)))]) for n in names]
    hashed = df.select(unpivot_row("column_name", entries, ["h"]))
    return hashed.groupBy("column_name").agg(F.approx_count_distinct("h", rsd).alias("approx_distinct"))


def text_column_types(df: DataFrame, columns: Sequence[str], sentinel: str = "NA") -> DataFrame:
    """Classify the stored text of each column and infer the narrowest type.

    Each non-null value is exactly one of: the sentinel, an integer fitting 32
    bits, another finite number without white space, or other text.  The
    inferred type is int when only integers occur, double when only numbers
    occur, else string; `inferred_na_null` ignores the sentinel.
    """
    aggs = []
    entries = []
    for i, name in enumerate(columns):
        c = F.col(name)
        is_na = c == F.lit(sentinel)
        is_int = ~is_na & is_integer_text(c)
        is_dec = ~is_na & ~is_int & is_decimal_text(c)
        aggs += [
            F.count(c).alias(f"v_{i}"),
            F.count_if(is_na).alias(f"na_{i}"),
            F.count_if(is_int).alias(f"int_{i}"),
            F.count_if(is_dec).alias(f"dec_{i}"),
        ]
        other = F.col(f"v_{i}") - F.col(f"na_{i}") - F.col(f"int_{i}") - F.col(f"dec_{i}")
        entries.append(
            (name, [F.col(f"v_{i}"), F.col(f"na_{i}"), F.col(f"int_{i}"), F.col(f"dec_{i}"), other])
        )
    counts = df.agg(*aggs).select(
        unpivot_row("column_name", entries, ["n_values", "n_na", "n_integer", "n_decimal", "n_other"])
    )

    def infer(n_na: Column) -> Column:
        return (
            F.when(F.col("n_values") == 0, F.lit("string"))
            .when((n_na == 0) & (F.col("n_decimal") == 0) & (F.col("n_other") == 0), F.lit("int"))
            .when((n_na == 0) & (F.col("n_other") == 0), F.lit("double"))
            .otherwise(F.lit("string"))
        )

    return counts.withColumn("inferred", infer(F.col("n_na"))).withColumn("inferred_na_null", infer(F.lit(0)))


def rate_by_group(df: DataFrame, group: Column | str, positive: Column, name: str = "n_positive") -> DataFrame:
    """Rows, positives and positive share per group value."""
    g = F.col(group) if isinstance(group, str) else group
    out = df.groupBy(g).agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(positive).alias(name))
    return out.withColumn("positive_share", (F.col(name) / F.col("n_rows")).cast("double"))


__all__ = [
    "approx_distinct",
    "approx_quantiles",
    "category_counts",
    "class_counts",
    "describe_numeric",
    "missing_counts",
    "numeric_by_class",
    "rate_by_group",
    "schema_report",
    "text_column_types",
]
