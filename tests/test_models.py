"""Fitted models against independent solutions and quality bounds, at sf0.01."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from riskframe.operators import models
from riskframe.plans import cohort, workflows
from riskframe.sources import COHORT_FEATURES, read_cohort_exams, read_survey_responses
from tests.conftest import data_root


def newton_logistic(x: np.ndarray, y: np.ndarray, w: np.ndarray | None = None, ridge: float = 0.0, steps: int = 100):
    """Weighted logistic regression with intercept by Newton's method."""
    w = np.ones(len(y)) if w is None else w
    design = np.hstack([np.ones((len(y), 1)), x])
    beta = np.zeros(design.shape[1])
    for _ in range(steps):
        p = 1.0 / (1.0 + np.exp(-design @ beta))
        grad = design.T @ (w * (y - p)) - ridge * beta
        hess = (design * (w * p * (1 - p))[:, None]).T @ design + ridge * np.eye(len(beta))
        step = np.linalg.solve(hess, grad)
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def test_cohort_logistic_regression_is_the_maximiser(spark, sf01):
    got = {r.term: r.coefficient for r in cohort.cohort_logistic_regression(spark, sf01).collect()}
    prepared = cohort.cohort_model_table(read_cohort_exams(spark, sf01), COHORT_FEATURES)
    rows = prepared.train().select(vector_to_array("features").alias("f"), "label").collect()
    prepared.release()
    x = np.array([r.f for r in rows])
    y = np.array([r.label for r in rows])
    beta = newton_logistic(x, y)
    for term, b in zip(["intercept"] + COHORT_FEATURES, beta):
        assert got[term] == pytest.approx(b, rel=1e-3, abs=1e-6)


def test_survey_logistic_measurements_match_weighted_maximiser(spark, sf01):
    got = {r.term: r.coefficient for r in workflows.survey_logistic_regression(spark, sf01).collect()}
    m = workflows.fit_mixed(read_survey_responses(spark, sf01), ["logistic_regression"])
    names = m.encoding.feature_names()
    rows = m.train.select(vector_to_array("features").alias("f"), "label", "weight").collect()
    m.release()
    assert set(got) == {"intercept", *names}
    x = np.array([r.f for r in rows])
    y = np.array([r.label for r in rows])
    w = np.array([r.weight for r in rows])
    # A vanishing ridge keeps Newton finite on the separable rare-variant slots.
    beta = newton_logistic(x, y, w, ridge=1e-6, steps=200)
    for name in ["BMI", "PhysicalHealth", "MentalHealth", "SleepTime"]:
        assert got[name] == pytest.approx(beta[1 + names.index(name)], rel=1e-2)


def test_weights_equal_replication_for_logistic_regression(spark, sf01):
    from riskframe.operators import models, sampling

    m = workflows.fit_mixed(read_survey_responses(spark, sf01), ["logistic_regression"])
    replicated = sampling.replicate_rows(m.train, F.col("weight").cast("int"))
    by_copies = models.logistic_regression(max_iter=500, tol=1e-12).fit(replicated)
    by_weight = models.logistic_regression(max_iter=500, tol=1e-12, weight_col="weight").fit(m.train)
    m.release()
    a = by_copies.coefficients.toArray()
    b = by_weight.coefficients.toArray()
    names = m.encoding.feature_names()
    for name in ["BMI", "PhysicalHealth", "MentalHealth", "SleepTime"]:
        i = names.index(name)
        assert a[i] == pytest.approx(b[i], rel=1e-4)


def test_survey_naive_bayes_laws(spark, sf01):
    rows = workflows.survey_naive_bayes(spark, sf01).collect()
    priors = [r.probability for r in rows if r.term == "prior"]
    assert sum(priors) == pytest.approx(1.0)
    for label in ["No", "Yes"]:
        thetas = [r.probability for r in rows if r.label == label and r.term != "prior"]
        assert sum(thetas) == pytest.approx(1.0)


def test_cohort_random_forest_bounds(spark, sf01):
    got = {r.split: r for r in cohort.cohort_random_forest(spark, sf01).collect()}
    raw = read_cohort_exams(spark, sf01)
    prepared = cohort.cohort_model_table(raw, COHORT_FEATURES)
    share0 = prepared.test().agg(F.avg((F.col("label") == 0).cast("double"))).first()[0]
    prepared.release()
    assert got["test"].auc_score >= 0.6
    assert got["test"].accuracy >= share0 - 0.02


def test_cohort_decision_tree_bound(spark, sf01):
    got = {r.split: r for r in cohort.cohort_decision_tree(spark, sf01).collect()}
    assert got["test"].auc_score >= 0.55
    assert got["train"].rows + got["test"].rows > 0


def test_cohort_decision_tree_bound_where_every_leaf_predicts_no(spark):
    # At this size every depth-3 leaf predicts class 0, so a classification
    # tree folds into one leaf; the score must still rank rows.
    got = {r.split: r for r in cohort.cohort_decision_tree(spark, f"{data_root()}/sf0.1").collect()}
    assert got["test"].auc_score >= 0.55


def test_probability_tree_predicts_the_classification_tree_class(spark, sf01):
    prepared = cohort.cohort_model_table(read_cohort_exams(spark, sf01), COHORT_FEATURES)
    try:
        train = prepared.train()
        kept = models.probability_tree(max_depth=3).fit(train)
        merged = models.decision_tree(max_depth=3).fit(train)
        both = merged.transform(kept.transform(prepared.table).withColumnRenamed("prediction", "share"))
        p1 = vector_to_array("probability").getItem(1)
        assert both.where((F.col("share") > 0.5) != (F.col("prediction") == 1.0)).count() == 0
        assert both.where((F.col("share") < 0) | (F.col("share") > 1)).count() == 0
        # Merging only pools leaves, so the kept tree has at least as many distinct scores.
        distinct = both.agg(F.count_distinct("share").alias("kept"), F.count_distinct(p1).alias("merged")).first()
        assert distinct.kept >= distinct.merged
    finally:
        prepared.release()


def test_survey_random_forest_bounds(spark, sf01):
    r = workflows.survey_random_forest(spark, sf01).first()
    assert r.auc_hard >= 0.6 and r.auc_score >= 0.7


def test_mixed_workflow_bounds_and_rates(spark, sf01, scratch):
    rows = {r.model: r for r in workflows.mixed_workflow(spark, sf01, out_dir=scratch).collect()}
    assert set(rows) == {"logistic_regression", "random_forest", "naive_bayes"}
    for r in rows.values():
        total = r.tn + r.fp + r.fn + r.tp
        assert r.accuracy == pytest.approx((r.tp + r.tn) / total)
        assert r.sensitivity == pytest.approx(r.tp / (r.tp + r.fn))
        assert r.auc_hard >= 0.6


def test_model_auc_score_bounds(spark, sf01):
    rows = {r.model: r for r in workflows.survey_model_auc_score(spark, sf01).collect()}
    assert rows["logistic_regression"].auc_score >= 0.75
    assert rows["random_forest"].auc_score >= 0.65 and rows["naive_bayes"].auc_score >= 0.65


def test_forest_does_not_depend_on_partitions(spark, sf001):
    raw = read_cohort_exams(spark, sf001)

    def trees(table):
        prepared = cohort.cohort_model_table(table, COHORT_FEATURES)
        try:
            return models.random_forest(num_trees=5).fit(prepared.train()).toDebugString.split("\n", 1)[1]
        finally:
            prepared.release()

    assert trees(raw) == trees(raw.repartition(5))


def test_numeric_workflow_choice(spark, sf01, scratch):
    rows = workflows.numeric_workflow(spark, sf01, out_dir=scratch).collect()
    best = next(r for r in rows if r.is_best and r.split == "test")
    usable = cohort.cohort_model_table(read_cohort_exams(spark, sf01), COHORT_FEATURES, persist=False).rows
    scored = PipelineModel.load(f"{scratch}/best_model").transform(usable.where("not is_train"))
    assert scored.where("label = prediction").count() == best.correct and scored.count() == best.rows
    assert len(rows) == 6
    for split in ["train", "test"]:
        part = [r for r in rows if r.split == split]
        best = [r for r in part if r.is_best]
        assert len(best) == 1
        assert best[0].accuracy == max(r.accuracy for r in part)
        for r in part:
            assert r.accuracy == pytest.approx(r.correct / r.rows)
    raw = read_cohort_exams(spark, sf01)
    prepared = cohort.cohort_model_table(raw, COHORT_FEATURES)
    share0 = prepared.test().agg(F.avg((F.col("label") == 0).cast("double"))).first()[0]
    prepared.release()
    lr_test = [r for r in rows if r.model == "logistic_regression" and r.split == "test"][0]
    assert lr_test.accuracy >= share0 - 0.01


def test_significant_columns_match_wald(spark, sf01):
    from riskframe.sources import COHORT_ALL_FEATURES

    got = {r.feature: r for r in cohort.cohort_significant_columns(spark, sf01).collect()}
    cleaned = cohort.cleaned_exams(read_cohort_exams(spark, sf01))
    rows = cleaned.select(*COHORT_ALL_FEATURES, "TenYearCHD").collect()
    x = np.array([[float(r[c]) for c in COHORT_ALL_FEATURES] for r in rows])
    y = np.array([float(r.TenYearCHD) for r in rows])
    beta = newton_logistic(x, y)
    design = np.hstack([np.ones((len(y), 1)), x])
    p = 1.0 / (1.0 + np.exp(-design @ beta))
    cov = np.linalg.inv((design * (p * (1 - p))[:, None]).T @ design)
    se = np.sqrt(np.diag(cov))
    for i, name in enumerate(COHORT_ALL_FEATURES, start=1):
        assert got[name].coefficient == pytest.approx(beta[i], rel=1e-4, abs=1e-8)
        assert got[name].std_error == pytest.approx(se[i], rel=1e-3)
        pval = math.erfc(abs(beta[i] / se[i]) / math.sqrt(2))
        if not 0.04 <= pval <= 0.06:
            assert got[name].keep == (pval < 0.05)


def test_metrics_equal_mllib_evaluators(spark, sf01):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator

    from riskframe.operators import metrics, models

    m = workflows.fit_mixed(read_survey_responses(spark, sf01), ["naive_bayes"])
    try:
        scored = models.score(m.fitted["naive_bayes"], m.test, ["label"]).persist()
        counts = metrics.with_rates(metrics.confusion_counts(scored, "label", "prediction")).first()
        auc = metrics.rank_auc(scored, "p_positive", "label").first().auc_score
        accuracy = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored)
        hard = BinaryClassificationEvaluator(rawPredictionCol="prediction", numBins=0).evaluate(scored)
        soft = BinaryClassificationEvaluator(rawPredictionCol="p_positive", numBins=0).evaluate(scored)
        scored.unpersist()
    finally:
        m.release()
    assert counts.accuracy == pytest.approx(accuracy, rel=1e-12)
    assert counts.auc_hard == pytest.approx(hard, rel=1e-9)
    assert auc == pytest.approx(soft, rel=1e-9)


def test_survey_decision_tree_beats_chance(spark, sf01):
    r = workflows.survey_decision_tree(spark, sf01).first()
    assert r.tn + r.fp + r.fn + r.tp > 0
    assert r.auc_hard > 0.55 and r.auc_score > 0.55
