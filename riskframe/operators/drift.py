"""How far the values of a table have moved from those of its first period."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskframe.functions.columns import unpivot_row

#: Distinct values that one task puts in order.
RANGE_VALUES = 1_000_000


def value_counts(df: DataFrame, period: Column, columns: Sequence[str]) -> DataFrame:
    """Rows per period, column and distinct value: `period, column_name, text, number, n`.

    Text stands in `text`, any other value as a double in `number`; null and NaN are null in both.
    """
    is_text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    text, number = F.lit(None).cast("string"), F.lit(None).cast("double")
    cells = [
        (name, [F.col(name), number] if name in is_text else [text, F.nanvl(F.col(name).cast("double"), number)])
        for name in columns
    ]
    spread = df.select(period.alias("period"), unpivot_row("column_name", cells, ["text", "number"]))
    return spread.groupBy("period", "column_name", "text", "number").agg(F.count("*").alias("n"))


def beside_baseline(counts: DataFrame, sizes: DataFrame, value: str) -> DataFrame:
    """Rows per period, column and value that either the period or the first one has: `here`, `there`."""
    periods = sizes.agg(F.sort_array(F.collect_set("period"))).first()[0]
    first = counts.where(F.col("period") == F.lit(periods[0]).cast(counts.schema["period"].dataType))
    every = F.explode(F.lit(periods).cast(f"array<{counts.schema['period'].dataType.simpleString()}>"))
    keys = ["column_name", value]
    own = counts.select("period", *keys, F.col("n").alias("here"), F.lit(0).cast("long").alias("there"))
    both = own.union(first.select(every, *keys, F.lit(0).cast("long"), "n"))
    return both.groupBy("period", *keys).agg(F.sum("here").alias("here"), F.sum("there").alias("there"))


def running_counts(pairs: DataFrame, range_values: int) -> DataFrame:
    """`here` and `there` summed over all numbers up to each one, within its period and column.

    The numbers are cut into ranges that a task can hold; each range is summed by itself and starts from the sums of the
    ranges before it.
    """
    ranges = -(-pairs.count() // range_values)
    shares = [at / ranges for at in range(1, ranges)]
    cuts = pairs.agg(F.percentile_approx("number", shares, max(10_000, 10 * ranges))).first()[0] if shares else []
    splits = [-math.inf, *sorted({cut for cut in cuts if math.isfinite(cut)}), math.inf]
    part = pairs.withColumn("part", F.lit(0.0))
    if len(splits) > 2:
        part = Bucketizer(splits=splits, inputCol="number", outputCol="part").transform(pairs)
    keys = ["period", "column_name", "part"]
    sums = part.groupBy(*keys).agg(F.sum("here").alias("here"), F.sum("there").alias("there"))
    earlier = Window.partitionBy("period", "column_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*keys, *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("here", "there")))
    up_to = Window.partitionBy(*keys).orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = part.withColumns({c: F.sum(c).over(up_to) for c in ("here", "there")})
    return within.join(before, keys).select(
        "period", "column_name", *((F.col(c) + F.col(f"{c}_before")).alias(c) for c in ("here", "there"))
    )


def distances(counts: DataFrame, range_values: int = RANGE_VALUES) -> DataFrame:
    """Distance of each period's values from the first period's: `period, column_name, n, missing_share, distance`.

    `counts` comes from `value_counts`, and is read several times.  For text the distance is half the sum of the
    differences between each value's shares; for numbers it is the largest difference between the shares of values up to
    any number.  Both lie between 0 and 1.  Without values in either period it is null.
    """
    present = F.coalesce(F.col("text").isNotNull() | F.col("number").isNotNull(), F.lit(False))
    sizes = counts.groupBy("period", "column_name").agg(
        F.coalesce(F.sum(F.when(present, F.col("n"))), F.lit(0)).alias("n"), F.sum("n").alias("rows")
    )
    if sizes.isEmpty():
        return sizes.select("period", "column_name", "n", *(F.lit(0.0).alias(c) for c in ("missing_share", "distance")))
    start = sizes.groupBy("column_name").agg(F.min_by("n", "period").alias("n_first"))
    sizes = sizes.join(start, "column_name")

    # Shares are compared as whole numbers, over both periods' sizes multiplied, so equal ones differ by exactly 0.
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    apart = F.abs(wide("here") * wide("n_first") - wide("there") * wide("n"))
    text = beside_baseline(counts.where("text IS NOT NULL"), sizes, "text").join(sizes, ["period", "column_name"])
    text = text.groupBy("period", "column_name").agg((F.sum(apart).cast("double") / 2).alias("apart"))
    numbers = beside_baseline(counts.where("number IS NOT NULL"), sizes, "number")
    numbers = running_counts(numbers, range_values).join(sizes, ["period", "column_name"])
    numbers = numbers.groupBy("period", "column_name").agg(F.max(apart).cast("double").alias("apart"))
    return sizes.join(text.union(numbers), ["period", "column_name"], "left").select(
        "period",
        "column_name",
        "n",
        ((F.col("rows") - F.col("n")) / F.col("rows")).alias("missing_share"),
        F.try_divide("apart", F.col("n").cast("double") * F.col("n_first")).alias("distance"),
    )
