"""Evaluation of a fixed stand-in prediction on the survey.

A rule that calls a respondent positive when general health is 'Fair' or
'Poor' gives the evaluation operators predictions that SQL can reproduce
exactly, so confusion counts, accuracy, sensitivity and hard-label AUC can be
checked without a fitted model.  Rows used: labels exactly 'Yes' or 'No'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import metrics
from riskframe.sources import SURVEY_KEY, SURVEY_LABEL, read_survey_responses

POSITIVE = "Yes"
NEGATIVE = "No"
# Answers to the general-health question that the stand-in rule flags.
FLAGGED_HEALTH = ["Fair", "Poor"]


def rule_predictions(raw: DataFrame) -> DataFrame:
    """Rows with a Yes/No label plus int `actual` and `predicted`."""
    used = raw.where(F.col(SURVEY_LABEL).isin(POSITIVE, NEGATIVE))
    return used.withColumns(
        {
            "actual": F.when(F.col(SURVEY_LABEL) == F.lit(POSITIVE), F.lit(1)).otherwise(F.lit(0)),
            "predicted": F.when(F.col("GenHealth").isin(*FLAGGED_HEALTH), F.lit(1)).otherwise(F.lit(0)),
        }
    )


def _predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rule_predictions(read_survey_responses(spark, sf_dir))


def survey_rule_confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Always four cells (actual, predicted, n), zeros included."""
    counts = metrics.confusion_counts(_predictions(spark, sf_dir), "actual", "predicted")
    return metrics.confusion_cells(counts)


def survey_rule_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows used, correct rows and accuracy of the stand-in rule."""
    return metrics.accuracy_table(_predictions(spark, sf_dir), "actual", "predicted").select(
        F.col("rows").alias("n"), "correct", "accuracy"
    )


def survey_rule_auc_hard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """True-positive rate, true-negative rate and their mean for the stand-in rule."""
    counts = metrics.confusion_counts(_predictions(spark, sf_dir), "actual", "predicted")
    return counts.select(
        metrics.sensitivity_expr().alias("tpr"),
        metrics.specificity_expr().alias("tnr"),
        metrics.hard_auc_expr().alias("auc_hard"),
    )


def survey_rule_sensitivity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """True positives, false negatives and sensitivity of the stand-in rule."""
    counts = metrics.confusion_counts(_predictions(spark, sf_dir), "actual", "predicted")
    return counts.select("tp", "fn", metrics.sensitivity_expr().alias("sensitivity"))


def survey_rule_correct_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows where the stand-in rule's prediction equals the label."""
    p = _predictions(spark, sf_dir)
    return p.where(F.col("actual") == F.col("predicted")).select(SURVEY_KEY, "actual", "predicted")


def survey_rule_sorted_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(prediction, label) as floats, ordered by prediction then response id.

    Copies of a record share their sort key, and a range-partitioned sort
    sends equal keys to one task; a row-level tiebreak lets a large group of
    copies spread over several tasks.  Copies are identical, so their order
    among themselves does not matter.
    """
    p = _predictions(spark, sf_dir).withColumn("_tie", F.monotonically_increasing_id())
    ordered = p.select(
        SURVEY_KEY,
        F.col("predicted").cast("float").alias("prediction"),
        F.col("actual").cast("float").alias("label"),
        "_tie",
    ).orderBy("prediction", SURVEY_KEY, "_tie")
    return ordered.drop("_tie")


def survey_rule_metrics_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Confusion counts and rates per area; partial aggregation absorbs the hot area."""
    counts = metrics.confusion_counts(_predictions(spark, sf_dir), "actual", "predicted", ["state_code"])
    return metrics.with_rates(counts).select(
        "state_code", "tn", "fp", "fn", "tp", "accuracy", "sensitivity", "auc_hard"
    )
