"""Jobs without reference SQL: laws, exact ranks, round trips and hold-out bounds."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskframe.functions import read_number
from riskframe.plans import cohort, survey, workflows
from riskframe.sources import SURVEY_NUMERIC


def test_numeric_session_workflow_laws(spark, sf01, scratch):
    rows = workflows.numeric_session_workflow(spark, sf01, out_dir=scratch).collect()
    assert {(r.model, r.split) for r in rows} == {
        (m, s) for m in ["logistic_regression", "random_forest", "naive_bayes"] for s in ["train", "test"]
    }
    cleaned = cohort.cleaned_exams(cohort.read_cohort_exams(spark, sf01)).count()
    for model in ["logistic_regression", "random_forest", "naive_bayes"]:
        assert sum(r.rows for r in rows if r.model == model) == cleaned
    for split in ["train", "test"]:
        part = [r for r in rows if r.split == split]
        assert [r.is_best for r in part].count(True) == 1
        assert max(part, key=lambda r: (r.accuracy, -["logistic_regression", "random_forest", "naive_bayes"].index(r.model))).is_best


def test_mixed_session_report_bounds(spark, sf01, scratch):
    rows = workflows.mixed_session_report(spark, sf01, out_dir=scratch).collect()
    base = survey.survey_baseline_accuracy(spark, sf01, train_percent=70).first().baseline_accuracy
    assert len(rows) == 3
    for r in rows:
        assert r.auc_hard >= 0.6
        assert r.baseline_accuracy == pytest.approx(base)


def test_batch_score_holdout_bound(spark, sf01, scratch):
    scored = workflows.survey_batch_score(spark, sf01, out_dir=scratch)
    raw = survey.read_survey_responses(spark, sf01)
    labels = survey.complete_responses(raw).select("response_id", "HeartDisease").dropDuplicates(["response_id"])
    test = scored.where(~F.col("is_train")).join(labels, "response_id")
    c = test.agg(
        F.count_if((F.col("HeartDisease") == "Yes") & (F.col("prediction") == 1.0)).alias("tp"),
        F.count_if((F.col("HeartDisease") == "Yes") & (F.col("prediction") == 0.0)).alias("fn"),
        F.count_if((F.col("HeartDisease") == "No") & (F.col("prediction") == 0.0)).alias("tn"),
        F.count_if((F.col("HeartDisease") == "No") & (F.col("prediction") == 1.0)).alias("fp"),
    ).first()
    assert (c.tp / (c.tp + c.fn) + c.tn / (c.tn + c.fp)) / 2 >= 0.6
    train_rows = survey.complete_responses(raw).where(survey.train_flag("response_id")).count()
    assert scored.where("is_train").count() == train_rows
    assert scored.where((F.col("p_yes") > 0.5) != (F.col("prediction") == 1.0)).count() == 0


def _check_ranks(got, values_by_column, probs):
    for name, values in values_by_column.items():
        v = np.sort(np.asarray(values, dtype=float))
        n = len(v)
        for p in probs:
            q = got[(name, p)]
            target = math.ceil(p * n)
            lo = np.searchsorted(v, q, side="left") + 1
            hi = np.searchsorted(v, q, side="right")
            assert lo <= hi, f"{name} {p}: {q} is not an observed value"
            assert lo - 0.001 * n <= target <= hi + 0.001 * n, f"{name} {p}: ranks {lo}-{hi}, target {target}"


def test_survey_approx_quantiles_rank_error(spark, sf01):
    got = {(r.column_name, r.probability): r.value for r in survey.survey_approx_quantiles(spark, sf01).collect()}
    table = pq.read_table(f"{sf01}/survey_responses.parquet", columns=SURVEY_NUMERIC).to_pandas()
    values = {c: table[c].dropna().to_numpy() for c in SURVEY_NUMERIC}
    _check_ranks(got, values, survey.QUANTILE_PROBABILITIES)
    for c in SURVEY_NUMERIC:
        series = [got[(c, p)] for p in survey.QUANTILE_PROBABILITIES]
        assert series == sorted(series)


def test_cohort_approx_quantiles_rank_error(spark, sf01):
    got = {(r.column_name, r.probability): r.value for r in cohort.cohort_approx_quantiles(spark, sf01).collect()}
    raw = cohort.read_cohort_exams(spark, sf01)
    parsed = raw.select(
        *[
            (read_number(c) if c in cohort.COHORT_TEXT_COLUMNS else F.col(c)).alias(c)
            for c in cohort.COHORT_MEASUREMENTS
        ]
    ).toPandas()
    values = {c: parsed[c].dropna().to_numpy() for c in cohort.COHORT_MEASUREMENTS}
    _check_ranks(got, values, cohort.QUANTILE_PROBABILITIES)


def test_csv_round_trip_types(spark, sf001, scratch):
    got = {r.column_name: (r.inferred, r.inferred_na_null) for r in cohort.cohort_csv_inferred_types(spark, sf001, scratch).collect()}
    assert len(got) == 17
    assert got["sysBP"] == ("double", "double")
    assert got["age"][0] == "int"
    assert got["glucose"] == ("string", "string")
    assert got["TenYearCHD"][0] == "int"


def test_model_metrics_by_state_sum_to_overall(spark, sf01, scratch):
    per_state = workflows.survey_model_metrics_by_state(spark, sf01).collect()
    overall = [r for r in workflows.mixed_workflow(spark, sf01, out_dir=scratch).collect() if r.model == "logistic_regression"][0]
    for cell in ["tn", "fp", "fn", "tp"]:
        assert sum(getattr(r, cell) for r in per_state) == getattr(overall, cell)
    assert any(r.state_code is None for r in per_state) or all(r.state_code for r in per_state)
