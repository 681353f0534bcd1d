"""Workflows that start from a CSV file, their row split, and cross-validation."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from riskframe.functions import read_truncated_int, row_text, train_flag
from riskframe.operators import features, sampling
from riskframe.plans import cross_validation
from riskframe.plans.survey import complete_responses
from riskframe.sources import  read_cohort_exams, read_survey_responses

MODELS = ["logistic_regression", "random_forest", "naive_bayes"]
KEEP_SPACES = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def test_row_text_tells_rows_apart(spark):
    rows = [("a", "b"), ("ab", ""), ("ab", None), (None, "ab"), ("", "ab"), ("a,1:b", "c"), ("a", "1:b,c"), ("-", None), (None, "-"), (None, None)]
    df = spark.createDataFrame(rows * 2, "x string, y string")
    counts = df.groupBy(row_text(["x", "y"])).count().collect()
    assert len(counts) == len(rows) and {row["count"] for row in counts} == {2}
    sides = lambda table: Counter(map(tuple, table.select("x", "y", train_flag(row_text(["x", "y"])).alias("t")).collect()))
    assert sides(df) == sides(df.orderBy(F.desc("x"), "y").repartition(5))


def test_number_reader_equals_column_expressions(spark):
    texts = ["27.43", "-27.43", "1e2", " 7 ", "NA", "", "NaN", "1d", "9999999999", None]
    df = spark.createDataFrame([(t, float("nan") if t == "NA" else 2.5) for t in texts], "t string, d double")
    rows = features.number_reader(df, ["t", "d"]).transform(df).select("t__number", read_truncated_int("t"), "d__number").collect()
    assert [row[0] for row in rows] == [row[1] for row in rows] == [27, -27, 100, 7] + [None] * 6
    assert [row[2] for row in rows] == [2.5] * 4 + [None] + [2.5] * 5


def test_scaling_by_known_ranges(spark, scratch):
    df = spark.createDataFrame([(-9.0, 3.0), (0.0, 3.0), (1.0, 4.0), (99.0, 3.0), (None, 3.0)], "x double, same double")
    features.clipped_minmax({"x": (-1.0, 3.0), "same": (3.0, 3.0)}).write().save(f"{scratch}/scaler")
    rows = PipelineModel.load(f"{scratch}/scaler").transform(df).select(features.features_as_array()).collect()
    assert [row.features for row in rows] == [[0.0, 0.5], [0.25, 0.5], [0.5, 0.5], [1.0, 0.5]]


def test_weighted_categories_equal_those_of_copies(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 3), ("c", 2), (None, 9)], "cat string, times int")
    weighted = features.category_frequencies(df, ["cat"], F.col("times")).collect()
    copied = features.category_frequencies(sampling.replicate_rows(df, F.col("times")), ["cat"]).collect()
    assert sorted(map(tuple, weighted)) == sorted(map(tuple, copied)) == [("cat", "a", 2, 1), ("cat", "b", 3, 0), ("cat", "c", 2, 2)]


def test_a_fold_does_not_set_its_own_range():
    folds = [{"fold": 0, "x": (-9.0, 99.0)}, {"fold": 1, "x": (1.0, 5.0)}, {"fold": 2, "x": (2.0, 7.0)}]
    assert cross_validation.other_folds_range(folds, 0, "x") == (1.0, 7.0)
    assert cross_validation.other_folds_range(folds, 1, "x") == (-9.0, 99.0)
