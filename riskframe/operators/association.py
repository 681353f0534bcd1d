"""How strongly columns go together: odds ratios of conditions with an outcome, and correlations."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import unpivot_row

#: Standard errors on each side of an estimate that make a 95 % interval.
NORMAL_95 = 1.96


def odds_ratios(df: DataFrame, factors: Mapping[str, Column], outcome: Column, strata: Sequence[Column]) -> DataFrame:
    """Crude and stratified odds ratios of boolean `factors` with a boolean `outcome`.

    One row per factor: `a` rows with both, `b` with the factor alone, `c` with the outcome alone and `d` with neither;
    `crude_or`; and the Mantel-Haenszel ratio over the strata, `adjusted_or`, with its 95 % limits.  Rows with a null in
    the factor, the outcome or a stratum don't count.  What would need a division by zero is null.

    Rows with the same answers are counted first.  Only these counts are dealt to the factors, and all else is worked out
    from them.
    """
    names = [f"stratum_{at}" for at in range(len(strata))]
    answers = {f"factor_{at}": value for at, value in enumerate(factors.values())}
    rows = df.select(
        outcome.alias("outcome"),
        *(stratum.alias(name) for stratum, name in zip(strata, names, strict=True)),
        *(value.alias(name) for name, value in answers.items()),
    ).dropna(subset=["outcome", *names])
    alike = rows.groupBy("outcome", *names, *answers).agg(F.count("*").alias("rows"))
    exposures = [(factor, [F.col(name)]) for factor, name in zip(factors, answers, strict=True)]
    exposed = alike.select("outcome", *names, "rows", unpivot_row("factor", exposures, ["exposed"])).dropna()
    cells = [("a", F.col("exposed") & F.col("outcome")), ("b", F.col("exposed") & ~F.col("outcome"))]
    cells += [("c", ~F.col("exposed") & F.col("outcome")), ("d", ~F.col("exposed") & ~F.col("outcome"))]
    counts = exposed.groupBy("factor", *names).agg(*(F.sum(F.when(cell, F.col("rows")).otherwise(0)).alias(name) for name, cell in cells))

    # Robins, Breslow and Greenland's variance of the logarithm of the ratio.
    a, b, c, d = (F.col(name).cast("double") for name in "abcd")
    n = a + b + c + d
    r, s, p, q = a * d / n, b * c / n, (a + d) / n, (b + c) / n
    sums = {"r": r, "s": s, "pr": p * r, "ps_qr": p * s + q * r, "qs": q * s}
    found = counts.groupBy("factor").agg(
        *(F.sum(name).alias(name) for name in "abcd"), *(F.sum(value).alias(f"sum_{name}") for name, value in sums.items())
    )
    listed = df.sparkSession.createDataFrame([(name,) for name in factors], "factor string")
    found = listed.join(found, "factor", "left").fillna(0)

    R, S = F.col("sum_r"), F.col("sum_s")
    ratio = F.try_divide(R, S)
    variance = F.try_divide("sum_pr", 2 * R * R) + F.try_divide("sum_ps_qr", 2 * R * S) + F.try_divide("sum_qs", 2 * S * S)
    width = NORMAL_95 * F.sqrt(variance)
    return found.select(
        "factor",
        *"abcd",
        F.try_divide(a * d, b * c).alias("crude_or"),
        ratio.alias("adjusted_or"),
        (ratio * F.exp(-width)).alias("ci_low"),
        (ratio * F.exp(width)).alias("ci_high"),
    )


#: Of the rows of a batch that have both columns of a pair: number, means, sums of products around the means, ranges.
MOMENTS = "i int, j int, n long, mean_x double, mean_y double, xx double, xy double, yy double, low_x double, high_x double, low_y double, high_y double"


def pair_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """`MOMENTS` of each pair of columns in each batch, for pairs that share a row there."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.column_stack([column.to_numpy(zero_copy_only=False).astype(float) for column in batch.columns])
        known = ~np.isnan(values)
        has = known.astype(float)
        centre = np.where(known, values, 0).sum(axis=0) / np.maximum(has.sum(axis=0), 1)
        near = np.where(known, values - centre, 0)
        # Row i, column j: column i over the rows that have column j too.
        n, sums, squares, products = has.T @ has, near.T @ has, (near * near).T @ has, near.T @ near
        low = np.array([np.where(known & known[:, [i]], values[:, [i]], np.inf).min(axis=0) for i in range(values.shape[1])])
        high = np.array([np.where(known & known[:, [i]], values[:, [i]], -np.inf).max(axis=0) for i in range(values.shape[1])])
        i, j = np.nonzero(np.triu(n, 1))
        count, x, y = n[i, j], sums[i, j], sums[j, i]
        found = [i.astype("int32"), j.astype("int32"), count.astype("int64"), centre[i] + x / count, centre[j] + y / count]
        found += [squares[i, j] - x * x / count, products[i, j] - x * y / count, squares[j, i] - y * y / count]
        found += [low[i, j], high[i, j], low[j, i], high[j, i]]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in found], [part.split()[0] for part in MOMENTS.split(", ")])


def correlations(df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Pearson's correlation of every pair of numeric columns: `column_a, column_b, n, correlation`.

    Each pair uses the `n` rows that have both values, so a gap costs no other pair anything.  The correlation is null
    below two rows and where either column has a single value.  A null is a gap; NaN must be made null before.

    Each batch of rows gives the moments of all pairs, around its own means; these few rows are then put together.  Pairs
    without any row are listed too.
    """
    names = list(values)
    numbers = df.select(*(values[name].cast("double").alias(f"value_{at}") for at, name in enumerate(names)))
    batches = numbers.mapInArrow(pair_moments, MOMENTS)
    pair = Window.partitionBy("i", "j")
    away = {c: F.col(f"mean_{c}") - F.sum(F.col("n") * F.col(f"mean_{c}")).over(pair) / F.sum("n").over(pair) for c in "xy"}
    moved = batches.withColumns({f"away_{c}": value for c, value in away.items()})
    total = lambda c, d: F.sum(F.col(c + d) + F.col("n") * F.col(f"away_{c}") * F.col(f"away_{d}"))
    varies = (F.min("low_x") < F.max("high_x")) & (F.min("low_y") < F.max("high_y"))
    correlation = F.try_divide(total("x", "y"), F.sqrt(total("x", "x")) * F.sqrt(total("y", "y")))
    # Rounding may lead just beyond 1.
    inside = F.when(F.abs(correlation) > 1, F.signum(correlation)).otherwise(correlation)
    found = moved.groupBy("i", "j").agg(F.sum("n").alias("n"), F.when(varies, inside).alias("correlation"))
    listed = df.sparkSession.createDataFrame(
        [(i, j, names[i], names[j]) for i, j in combinations(range(len(names)), 2)], "i int, j int, column_a string, column_b string"
    )
    return listed.join(found, ["i", "j"], "left").select("column_a", "column_b", F.coalesce("n", F.lit(0)).alias("n"), "correlation")
