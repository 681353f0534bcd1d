"""Evaluation: confusion counts, accuracy, sensitivity, ROC areas, model choice.

Every metric is an aggregate over scored rows, grouped by model, split or any
other low-cardinality key, so many models and splits are evaluated in one job
and only the small metrics table ever leaves the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def confusion_counts(
    df: DataFrame, actual: Column | str, predicted: Column | str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """tn, fp, fn, tp of 0/1 `actual` against 0/1 `predicted`, per group.

    Four conditional counts in one aggregate; groups with no rows of a cell
    report 0 for it rather than leaving it out.
    """
    a = F.col(actual) if isinstance(actual, str) else actual
    p = F.col(predicted) if isinstance(predicted, str) else predicted
    return df.groupBy(*group_cols).agg(
        F.count_if((a == 0) & (p == 0)).alias("tn"),
        F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"),
        F.count_if((a == 1) & (p == 1)).alias("tp"),
    )


def confusion_counts_for(
    df: DataFrame, actual: Column | str, predicted: Column | str, keys: Sequence[str], values: Sequence[tuple]
) -> DataFrame:
    """tn, fp, fn, tp for each listed tuple of `keys` values, one row per tuple even without rows.

    All counts come from one global aggregate of conditional counts, so every
    listed model or split gets its row, with zeros, and the scan is shared.
    """
    a = F.col(actual) if isinstance(actual, str) else actual
    p = F.col(predicted) if isinstance(predicted, str) else predicted
    cells = [("tn", 0, 0), ("fp", 0, 1), ("fn", 1, 0), ("tp", 1, 1)]
    aggs = []
    rows = []
    for i, combo in enumerate(values):
        match = F.lit(True)
        for k, v in zip(keys, combo):
            match = match & (F.col(k) == F.lit(v))
        aggs += [F.count_if(match & (a == av) & (p == pv)).alias(f"{name}_{i}") for name, av, pv in cells]
        rows.append(
            F.struct(
                *[F.lit(v).alias(k) for k, v in zip(keys, combo)],
                *[F.col(f"{name}_{i}").alias(name) for name, _, _ in cells],
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def accuracy_from_counts(counts: DataFrame) -> DataFrame:
    """rows, correct and accuracy from confusion-count columns."""
    total = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    return counts.withColumns(
        {"rows": total, "correct": F.col("tn") + F.col("tp"), "accuracy": accuracy_expr()}
    )


def accuracy_expr() -> Column:
    """(tp + tn) / all from confusion-count columns; null without rows."""
    total = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    return _ratio(F.col("tp") + F.col("tn"), total)


def sensitivity_expr() -> Column:
    """tp / (tp + fn): the share of actual positives found; null without positives."""
    return _ratio(F.col("tp"), F.col("tp") + F.col("fn"))


def specificity_expr() -> Column:
    """tn / (tn + fp): the share of actual negatives kept; null without negatives."""
    return _ratio(F.col("tn"), F.col("tn") + F.col("fp"))


def hard_auc_expr() -> Column:
    """ROC area of hard 0/1 predictions: the mean of the two class recalls."""
    return (sensitivity_expr() + specificity_expr()) / F.lit(2.0)


def with_rates(counts: DataFrame) -> DataFrame:
    """Add accuracy, sensitivity and hard-label AUC to confusion counts."""
    return counts.withColumns(
        {"accuracy": accuracy_expr(), "sensitivity": sensitivity_expr(), "auc_hard": hard_auc_expr()}
    )


def confusion_cells(counts: DataFrame) -> DataFrame:
    """The four confusion cells as rows (actual, predicted, n), zeros included."""
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(name).alias("n"))
            for a, p, name in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
        ]
    )
    return counts.select(F.inline(cells))


def accuracy_table(
    df: DataFrame, label: Column | str, prediction: Column | str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """rows, correct (prediction equals label) and accuracy per group."""
    y = F.col(label) if isinstance(label, str) else label
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    out = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(y.cast("double") == p.cast("double")).alias("correct")
    )
    return out.withColumn("accuracy", _ratio(F.col("correct"), F.col("rows")))


def mark_best(df: DataFrame, within: str, metric: str, order_col: str, flag: str = "is_best") -> DataFrame:
    """Flag the row with the highest `metric` within each `within` group.

    Ties go to the smallest `order_col`, i.e. the earlier candidate.  The
    window sees one row per candidate per group.
    """
    w = Window.partitionBy(within).orderBy(F.desc_nulls_last(metric), F.asc(order_col))
    return df.withColumn(flag, F.row_number().over(w) == 1)


def baseline_accuracy(df: DataFrame, label: Column | str, negative: str) -> DataFrame:
    """n_test, n_no and the accuracy of always predicting `negative`."""
    y = F.col(label) if isinstance(label, str) else label
    out = df.agg(F.count(F.lit(1)).alias("n_test"), F.count_if(y == F.lit(negative)).alias("n_no"))
    return out.withColumn("baseline_accuracy", _ratio(F.col("n_no"), F.col("n_test")))


# The range offsets of rank_auc are broadcast only up to this many rows
# (groups times ranges); above it they are joined with a shuffle.
OFFSETS_BROADCAST_LIMIT = 1_000_000


def _range_bounds(df: DataFrame, col: str, group_cols: Sequence[str], rows_per_range: int) -> tuple[list[float], int]:
    """Cut points that split the rows of `df` into ranges of `col` of about `rows_per_range` rows.

    The number of ranges follows the number of rows; small input has one range
    and no cut points.  Also returns an estimate of the number of groups.
    """
    groups = F.approx_count_distinct(F.struct(*group_cols)) if group_cols else F.lit(1)
    row = df.agg(F.count(F.lit(1)).alias("n"), groups.alias("g")).first()
    ranges = -(-row["n"] // rows_per_range)
    if ranges <= 1:
        return [], row["g"]
    shares = [i / ranges for i in range(1, ranges)]
    cuts = df.agg(F.percentile_approx(col, shares, max(10_000, 10 * ranges))).first()[0]
    return sorted({float(cut) for cut in cuts if math.isfinite(cut)}), row["g"]


def rank_auc(
    df: DataFrame,
    score: str,
    label: str,
    group_cols: Sequence[str] = (),
    rows_per_bucket: int = 1_000_000,
) -> DataFrame:
    """Exact ROC area of a continuous score, per group: P(score+ > score-), ties half.

    Distributed rank-sum: rows collapse to (group, distinct score) counts of
    positives and negatives; the distinct scores are cut into ranges at
    approximate quantiles, about `rows_per_bucket` distinct scores each; a window inside each range and a prefix over
    the range totals give, for each score, the negatives ranked below it.
    No task ever holds more than one range of distinct scores, and the only
    data moved to every task is the table of range offsets, whose size is
    bounded by the number of ranges times the number of groups (checked
    against `OFFSETS_BROADCAST_LIMIT`, else joined with a shuffle).  The
    result is exact: the ranges only split the work.

    `label` is 1 for positives and 0 for negatives; rows with a null label or
    a null or NaN score are ignored.  Returns group columns, n_pos, n_neg and
    auc_score (null when a class is empty).
    """
    g = list(group_cols)
    s = F.col(score)
    y = F.col(label)
    usable = df.where(y.isNotNull() & s.isNotNull() & ~F.isnan(s.cast("double")))
    per_score = usable.groupBy(*g, s.cast("double").alias("_s")).agg(
        F.count_if(y == 1).alias("_npos"), F.count_if(y == 0).alias("_nneg")
    )
    bounds, n_groups = _range_bounds(per_score, "_s", g, rows_per_bucket)
    if bounds:
        cut = Bucketizer(splits=[-math.inf, *bounds, math.inf], inputCol="_s", outputCol="_b")
        keyed = cut.transform(per_score)
    else:
        keyed = per_score.withColumn("_b", F.lit(0.0))
    totals = keyed.groupBy(*g, "_b").agg(F.sum("_nneg").alias("_bneg"))
    before = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*g, "_b", F.coalesce(F.sum("_bneg").over(before), F.lit(0)).alias("_neg_before"))
    within = Window.partitionBy(*g, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = keyed.withColumn("_neg_below", F.coalesce(F.sum("_nneg").over(within), F.lit(0)))
    if n_groups * (len(bounds) + 1) <= OFFSETS_BROADCAST_LIMIT:
        offsets = F.broadcast(offsets)
    joined = ranked.join(offsets, on=[*g, "_b"], how="inner")
    credit = F.col("_npos").cast("double") * (
        F.col("_neg_before") + F.col("_neg_below") + F.lit(0.5) * F.col("_nneg")
    ).cast("double")
    out = joined.groupBy(*g).agg(
        F.sum("_npos").cast("bigint").alias("n_pos"),
        F.sum("_nneg").cast("bigint").alias("n_neg"),
        F.sum(credit).alias("_u"),
    )
    auc = F.when(
        (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
        F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")),
    )
    return out.withColumn("auc_score", auc).drop("_u")


def threshold_counts(df: DataFrame, score: str = "p_positive", label: str = "label") -> DataFrame:
    """Confusion counts at each whole-percent threshold from 1 to 99, for scores above it: `threshold_pct, tn, fp, fn, tp`.

    Rows are first counted by the highest threshold that their score exceeds, so the rows are read once and all thresholds
    follow from at most a hundred counts per class.  Rows with a null score or label don't count.
    """
    p = F.col(score)
    percent = F.ceil(p * 100).cast("int") - 1
    # Rounding in p * 100 can miss by one; the comparison with the threshold itself decides.
    exceeded = percent + F.when(p > (percent + 1) / F.lit(100.0), 1).when(p <= percent / F.lit(100.0), -1).otherwise(0)
    rows = df.where(p.isNotNull() & F.col(label).isNotNull())
    levels = rows.groupBy(exceeded.alias("exceeded")).agg(
        F.count_if(F.col(label) == 1).alias("positives"), F.count_if(F.col(label) == 0).alias("negatives")
    )
    cells = levels.withColumn("threshold_pct", F.explode(F.sequence(F.lit(1), F.lit(99))))
    above = F.col("exceeded") >= F.col("threshold_pct")
    total = lambda cell, counted: F.sum(F.when(counted, F.col(cell)).otherwise(0))
    return cells.groupBy("threshold_pct").agg(
        total("negatives", ~above).alias("tn"),
        total("negatives", above).alias("fp"),
        total("positives", ~above).alias("fn"),
        total("positives", above).alias("tp"),
    )


def precision_expr() -> Column:
    """tp / (tp + fp): the share of predicted positives that are right; null without predictions."""
    return _ratio(F.col("tp"), F.col("tp") + F.col("fp"))


def undo_rebalancing(p: Column, negative_copies: int, positive_copies: int) -> Column:
    """The probability of class 1 among the original rows, from a model that learned from copies of one class."""
    return p * negative_copies / (p * negative_copies + (1 - p) * positive_copies)


def calibration(df: DataFrame, risk: str, label: str = "label", bands: int = 10) -> DataFrame:
    """Predicted beside observed share of class 1 per band of equal width: `band, n, mean_risk, observed_share`."""
    band = F.least(F.floor(F.col(risk) * bands), F.lit(bands - 1)).cast("int")
    return df.groupBy(band.alias("band")).agg(
        F.count("*").alias("n"), F.avg(risk).alias("mean_risk"), F.avg((F.col(label) == 1).cast("double")).alias("observed_share")
    )
