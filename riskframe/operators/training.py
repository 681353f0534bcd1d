"""Layout of tables that iterative training reads many times.

The number of partitions is the session's `spark.sql.shuffle.partitions`, or more
for many rows, never the number of cores, so a model does not depend on the
machines that fit it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: A table for training gets more partitions rather than more rows in each than this.
ROWS_PER_PARTITION = 500_000


def training_partitions(df: DataFrame, rows: int | None = None) -> int:
    """How many partitions a table for training gets; `rows` is its size, counted here if not given."""
    rows = df.count() if rows is None else rows
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_PARTITION))


def spread_rows(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal rows out evenly, for work whose result does not depend on their places."""
    return df.repartition(partitions or training_partitions(df))


def repeatable_layout(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Place each row by its content alone, however the input was divided.

    A forest draws its bootstrap samples by partition and position, so the same
    rows in other places give another forest.  Equal rows are counted first and
    dealt out in at most `partitions` shares, so many copies of one record do
    not meet in one task.
    """
    n = partitions or training_partitions(df)
    columns = df.columns
    # Placed before they are counted, so that no task counts more than its part.
    counted = df.repartition(n, *columns).groupBy(*columns).agg(F.count("*").alias("__copies"))
    shares = F.expr(f"transform(sequence(1, least(__copies, {n})), i -> (__copies - i) div {n} + 1)")
    dealt = counted.select(*columns, F.posexplode(shares).alias("__share", "__times"))
    placed = dealt.repartition(n, *columns, "__share").sortWithinPartitions(*columns, "__share")
    return placed.withColumn("__copy", F.explode(F.expr("array_repeat(true, int(__times))"))).select(*columns)


def counted_layout(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each different row once with its number of copies in `__copies`, placed by its content alone, however the input was divided.

    For models that take a weight of k as k copies.  It moves rows once, where `repeatable_layout`
    moves them twice to deal the copies out.
    """
    columns = df.columns
    placed = df.repartition(partitions or training_partitions(df), *columns)
    return placed.groupBy(*columns).agg(F.count("*").alias("__copies")).sortWithinPartitions(*columns)
