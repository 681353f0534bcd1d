"""Feature preparation: roles, category indexing, one-hot encoding, scaling.

Everything that learns from data is a `pyspark.ml` estimator, fitted once and
reused for every model and every split.  Only model-sized values (category
lists, minima and maxima) reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import MinMaxScaler, OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from riskframe.functions.columns import stack_columns
from riskframe.functions.numbers import truncated_int_sql

NUMERIC_TYPES = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType)

ROLES_SCHEMA = StructType(
    [
        StructField("position", IntegerType(), False),
        StructField("column_name", StringType(), False),
        StructField("role", StringType(), False),
    ]
)


def column_roles(df: DataFrame, label: str, excluded: Sequence[str] = ()) -> list[tuple[int, str, str]]:
    """(position, column, role) in schema order.

    The label is 'label', listed columns are 'excluded', strings are
    'categorical' and numbers 'numeric'.  Any other type (timestamps, for
    instance) cannot be a feature and is 'excluded'.
    """
    out = []
    for position, field in enumerate(df.schema.fields, start=1):
        if field.name == label:
            role = "label"
        elif field.name in excluded:
            role = "excluded"
        elif isinstance(field.dataType, StringType):
            role = "categorical"
        elif isinstance(field.dataType, NUMERIC_TYPES):
            role = "numeric"
        else:
            role = "excluded"
        out.append((position, field.name, role))
    return out


def column_roles_table(spark: SparkSession, df: DataFrame, label: str, excluded: Sequence[str] = ()) -> DataFrame:
    """`column_roles` as a DataFrame of (position, column_name, role)."""
    return spark.createDataFrame(column_roles(df, label, excluded), ROLES_SCHEMA)


def binary_label(label: Column | str, positive: str, negative: str) -> Column:
    """Fixed label coding: 1.0 for `positive`, 0.0 for `negative`, else null.

    Unlike a frequency-ordered indexer, the coding never depends on which
    class happens to be more common.
    """
    c = F.col(label) if isinstance(label, str) else label
    return F.when(c == F.lit(positive), F.lit(1.0)).when(c == F.lit(negative), F.lit(0.0))


def category_frequencies(df: DataFrame, columns: Sequence[str], times: Column | None = None) -> DataFrame:
    """Count of each exact value of each column and its frequency rank.

    With `times`, a whole number, a row counts as that many copies.  idx counts from 0 by count descending, ties by value ascending; this is
    the order `StringIndexer` uses with `frequencyDesc`.  One aggregate pass;
    the rank window runs per column over its distinct values only.
    """
    copies = F.lit(1) if times is None else times
    cells = df.select(copies.cast("long").alias("copies"), stack_columns(list(columns), "column_name", "category"))
    counts = cells.where(F.col("category").isNotNull()).groupBy("column_name", "category").agg(F.sum("copies").alias("n"))
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("category"))
    return counts.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))


def categories_by_label(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Rows of each value of each column, apart for every label; the label's own values are counted too."""
    cells = df.select(F.col(label).alias("label"), stack_columns([label, *columns], "column_name", "category"))
    return cells.where(F.col("category").isNotNull()).groupBy("label", "column_name", "category").agg(F.count("*").alias("n"))


@dataclass
class CategoryEncoding:
    """A fitted preparation: category indexers, one-hot blocks and assembler."""

    model: PipelineModel
    categorical: list[str]
    numeric: list[str]
    labels: dict[str, list[str]]
    features_col: str
    keeps_unseen: bool = False

    @property
    def encoded(self) -> list[str]:
        """Categorical columns that receive a one-hot block (two or more values)."""
        return [c for c in self.categorical if len(self.labels[c]) >= 2]

    def feature_names(self) -> list[str]:
        """Name of every slot of the feature vector, 'column=value' for one-hot slots."""
        names = [f"{c}={v}" for c in self.encoded for v in (self.labels[c] if self.keeps_unseen else self.labels[c][:-1])]
        return names + list(self.numeric)

    def transform(self, df: DataFrame) -> DataFrame:
        """Index, one-hot encode and assemble; rows with unseen categories are left out."""
        return self.model.transform(df)


def fit_category_encoding(
    df: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
    features_col: str = "features",
    handle_invalid: str = "skip",
    times: Column | None = None,
) -> CategoryEncoding:
    """Fit category indexers, one-hot encoders and a vector assembler.

    Indices follow training frequency (most frequent first, ties by value);
    each column with m values gets m - 1 indicator slots and its last value is
    all zeros.  With `handle_invalid='skip'`, rows holding a value unseen in
    training are left out when transforming; with `'keep'` they are the last
    value, all zeros, and each known value has its own slot.  A column with a single value
    carries no information and gets no block.  Blocks come in column order,
    then the numeric columns.  With `times`, a row counts as that many copies,
    so the order is that of replicated rows without making them.
    """
    labels: dict[str, list[str]] = {c: [] for c in categorical}
    for row in sorted(category_frequencies(df, list(labels), times).collect(), key=lambda row: row.idx) if labels else ():
        labels[row.column_name].append(row.category)
    return category_encoding(df, labels, numeric, features_col, handle_invalid)


def category_encoding(
    df: DataFrame,
    labels: dict[str, list[str]],
    numeric: Sequence[str],
    features_col: str = "features",
    handle_invalid: str = "skip",
) -> CategoryEncoding:
    """`fit_category_encoding` for known values of each categorical column, most frequent first."""
    cats = list(labels)
    indexer = PipelineModel(
        stages=[
            StringIndexerModel.from_labels(labels[c], inputCol=c, outputCol=f"{c}__idx", handleInvalid=handle_invalid)
            for c in cats
        ]
    )
    encoded = [c for c in cats if len(labels[c]) >= 2]
    stages: list = [indexer]
    vec_cols = [f"{c}__vec" for c in encoded]
    if encoded:
        stages.append(
            OneHotEncoder(
                inputCols=[f"{c}__idx" for c in encoded], outputCols=vec_cols, dropLast=True, handleInvalid="error"
            )
        )
    stages.append(VectorAssembler(inputCols=vec_cols + list(numeric), outputCol=features_col, handleInvalid="error"))
    model = Pipeline(stages=stages).fit(df)
    return CategoryEncoding(model, cats, list(numeric), labels, features_col, handle_invalid == "keep")


def fit_minmax(df: DataFrame, columns: Sequence[str], features_col: str = "features") -> PipelineModel:
    """Assemble numeric columns and scale each to (x - min) / (max - min).

    A constant column scales to 0.5.  Minima and maxima come from one
    distributed summary pass.
    """
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(columns), outputCol=f"{features_col}__raw", handleInvalid="error"),
            MinMaxScaler(inputCol=f"{features_col}__raw", outputCol=features_col),
        ]
    ).fit(df)


def number_reader(df: DataFrame, columns: Sequence[str]) -> SQLTransformer:
    """A transformer that adds `<column>__number`: each column as a double, null where it holds no number.

    Text columns are read as numbers truncated toward zero; NaN is null too.
    """
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    numbers = [
        f"CAST({truncated_int_sql(c)} AS DOUBLE)" if c in text else f"nanvl(CAST(`{c}` AS DOUBLE), NULL)" for c in columns
    ]
    named = ", ".join(f"{number} AS `{c}__number`" for c, number in zip(columns, numbers, strict=True))
    return SQLTransformer(statement=f"SELECT *, {named} FROM __THIS__")


def column_ranges(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Aggregates for the smallest and largest value of each column, as `clipped_minmax` takes them."""
    return [F.struct(F.min(c).alias("low"), F.max(c).alias("high")).alias(c) for c in columns]


def clipped_minmax(ranges: Mapping[str, tuple[float, float]], features_col: str = "features") -> PipelineModel:
    """Scale each column by a known range to [0, 1]; values outside it become 0 or 1.

    For ranges learned on training rows alone, which other rows may leave.  A
    range of one value scales all to 0.5.  Rows with a null are left out.
    """
    scaled = []
    for name, (low, high) in ranges.items():
        inside = f"(`{name}` - {low!r}D) / {high - low!r}D"
        clipped = f"CASE WHEN `{name}` < {low!r}D THEN 0D WHEN `{name}` > {high!r}D THEN 1D ELSE {inside} END"
        scaled.append(f"CASE WHEN `{name}` IS NOT NULL THEN {clipped if high > low else '0.5D'} END AS `{name}__scaled`")
    return PipelineModel(
        stages=[
            SQLTransformer(statement=f"SELECT *, {', '.join(scaled)} FROM __THIS__"),
            VectorAssembler(inputCols=[f"{name}__scaled" for name in ranges], outputCol=features_col, handleInvalid="skip"),
        ]
    )


def scale_features(df: DataFrame, model: PipelineModel, features_col: str = "features") -> DataFrame:
    """Apply a fitted min-max pipeline and drop its unscaled vector."""
    return model.transform(df).drop(f"{features_col}__raw")


def features_as_array(features_col: str = "features") -> Column:
    """The feature vector as array<double>, for tables and comparisons."""
    return vector_to_array(F.col(features_col)).alias(features_col)
