"""Classifiers, batch scoring and fitted-model reports.

Training is MLlib's: every estimator aggregates gradients, counts or split
statistics across the cluster and returns a model the size of its parameters.
Scoring is a projection with the model shipped to the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 42

# The three candidates compared by the workflows, in their order of preference.
CANDIDATE_MODELS = ["logistic_regression", "random_forest", "naive_bayes"]


def logistic_regression(
    features_col: str = "features",
    label_col: str = "label",
    max_iter: int = 100,
    tol: float = 1e-6,
    weight_col: str | None = None,
) -> LogisticRegression:
    """Unpenalised logistic regression with an intercept, threshold 0.5.

    A row weight of k gives the same objective as k copies of the row.
    """
    extra = {"weightCol": weight_col} if weight_col else {}
    return LogisticRegression(
        **extra,
        featuresCol=features_col,
        labelCol=label_col,
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        threshold=0.5,
        maxIter=max_iter,
        tol=tol,
    )


def random_forest(
    features_col: str = "features",
    label_col: str = "label",
    num_trees: int = 100,
    max_depth: int = 5,
    seed: int = DEFAULT_SEED,
) -> RandomForestClassifier:
    """Random forest with Gini impurity, 32 bins and bootstrap samples."""
    return RandomForestClassifier(
        featuresCol=features_col, labelCol=label_col, numTrees=num_trees, maxDepth=max_depth, seed=seed
    )


def naive_bayes(
    features_col: str = "features", label_col: str = "label", smoothing: float = 1.0, weight_col: str | None = None
) -> NaiveBayes:
    """Multinomial naive Bayes; features must be non-negative.

    A row weight of k adds to the class counts and feature sums exactly as k
    copies of the row would.
    """
    extra = {"weightCol": weight_col} if weight_col else {}
    return NaiveBayes(
        **extra, featuresCol=features_col, labelCol=label_col, smoothing=smoothing, modelType="multinomial"
    )


def decision_tree(
    features_col: str = "features", label_col: str = "label", max_depth: int = 3, seed: int = DEFAULT_SEED
) -> DecisionTreeClassifier:
    """A single classification tree, depth 3 by default, with a fixed seed."""
    return DecisionTreeClassifier(featuresCol=features_col, labelCol=label_col, maxDepth=max_depth, seed=seed)


def probability_tree(
    features_col: str = "features", label_col: str = "label", max_depth: int = 3, seed: int = DEFAULT_SEED
) -> DecisionTreeRegressor:
    """A classification tree on a 0/1 label that keeps every leaf's probability of 1.

    Grown as a regression tree with variance impurity: for a 0/1 label a
    node's variance is exactly half its Gini impurity, so every split is the
    one the classification tree picks, and each leaf's mean is its share of
    1s.  MLlib's classification tree merges sibling leaves that predict the
    same class, which on a rare class can fold the whole tree into one leaf
    with a single probability; the regression tree keeps the leaves apart.
    Score it with `score_probability_tree`.
    """
    return DecisionTreeRegressor(
        featuresCol=features_col, labelCol=label_col, maxDepth=max_depth, seed=seed, impurity="variance"
    )


def score_probability_tree(model: Model, df: DataFrame, keep: Sequence[str], name: str | None = None) -> DataFrame:
    """Like `score`, for a `probability_tree`: p_positive is the leaf's share of 1s.

    The predicted class is 1 when that share is above one half, as the
    classification tree decides (an even leaf goes to class 0).
    """
    share = F.col("prediction").cast("double")
    out = model.transform(df).select(
        *keep,
        share.alias("p_positive"),
        (share > F.lit(0.5)).cast("double").alias("prediction"),
    )
    return out.withColumn("model", F.lit(name)) if name is not None else out


# Candidates whose fit treats a row weight of k exactly as k copies of the row.
WEIGHT_EXACT = {"logistic_regression", "naive_bayes"}


def candidate(
    name: str,
    features_col: str = "features",
    label_col: str = "label",
    seed: int = DEFAULT_SEED,
    weight_col: str | None = None,
):
    """The estimator behind a candidate name; `weight_col` only for weight-exact ones."""
    if weight_col and name not in WEIGHT_EXACT:
        raise ValueError(f"{name} does not treat weights as copies")
    if name == "logistic_regression":
        return logistic_regression(features_col, label_col, weight_col=weight_col)
    if name == "random_forest":
        return random_forest(features_col, label_col, seed=seed)
    if name == "naive_bayes":
        return naive_bayes(features_col, label_col, weight_col=weight_col)
    if name == "decision_tree":
        return decision_tree(features_col, label_col, seed=seed)
    raise ValueError(f"unknown model {name!r}")


def fit_all(jobs: dict[str, tuple[object, DataFrame]], parallelism: int | None = None) -> dict[str, Model]:
    """Fit several estimators, each on its own table, as concurrent Spark jobs.

    Like the `parallelism` setting of MLlib's model-selection tools, this
    submits independent fits from a small thread pool, so a fit that is
    bound by per-iteration latency (logistic regression) overlaps with one
    that is bound by computation (a forest).  Results keep the input order.
    """
    workers = max(1, min(parallelism or len(jobs), len(jobs)))
    if workers == 1:
        return {name: est.fit(df) for name, (est, df) in jobs.items()}
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(est.fit, df) for name, (est, df) in jobs.items()}
        return {name: futures[name].result() for name in jobs}


def positive_probability(probability_col: str = "probability") -> Column:
    """Probability of class 1 from MLlib's probability vector."""
    return vector_to_array(F.col(probability_col)).getItem(1)


def score(model: Model, df: DataFrame, keep: Sequence[str], name: str | None = None) -> DataFrame:
    """Apply a fitted classifier: kept columns, p_positive and prediction.

    The scored rows carry only what evaluation needs, so no feature vector is
    carried into later shuffles.
    """
    out = model.transform(df).select(
        *keep,
        positive_probability().alias("p_positive"),
        F.col("prediction").cast("double").alias("prediction"),
    )
    return out.withColumn("model", F.lit(name)) if name is not None else out


def logistic_terms(model, names: Sequence[str]) -> list[tuple[str, float]]:
    """('intercept', b0), then one (feature, coefficient) per vector slot."""
    coefs = model.coefficients.toArray().tolist()
    if len(coefs) != len(names):
        raise ValueError(f"{len(coefs)} coefficients for {len(names)} feature names")
    return [("intercept", float(model.intercept))] + [(n, float(c)) for n, c in zip(names, coefs)]


def class_weights(df: DataFrame, weight_col: str | None = None, label_col: str = "label") -> list[float]:
    """Total weight of the rows with label 0 and of those with label 1; rows weigh 1 without a weight column."""
    weight = F.col(weight_col) if weight_col else F.lit(1.0)
    sums = [F.coalesce(F.sum(F.when(F.col(label_col) == c, weight)), F.lit(0.0)) for c in (0, 1)]
    return [float(total) for total in df.agg(*[s.alias(f"c{i}") for i, s in enumerate(sums)]).first()]


def naive_bayes_terms(
    model, names: Sequence[str], class_names: Sequence, weights: Sequence[float], smoothing: float = 1.0
) -> list[tuple[object, str, float]]:
    """(class, 'prior', prior) and (class, feature, theta) as probabilities.

    `weights` are the classes' total row weights in training.  The model knows
    only classes that occurred there; one that did not has smoothed values.

    MLlib stores log-probabilities; priors are (n_c + s) / (n + k s) and thetas
    (sum of f in c + s) / (sum of all features in c + F s) for smoothing s.
    """
    fitted = iter(model.theta.toArray().tolist())
    total = sum(weights) + smoothing * len(class_names)
    rows = []
    for cls, weight in zip(class_names, weights, strict=True):
        theta = [math.exp(t) for t in next(fitted)] if weight > 0 else [1 / len(names)] * len(names)
        rows.append((cls, "prior", (weight + smoothing) / total))
        rows += [(cls, n, t) for n, t in zip(names, theta, strict=True)]
    return rows


def significance(
    df: DataFrame, features_col: str, label_col: str, names: Sequence[str], alpha: float = 0.05
) -> list[tuple[str, float, float, float, float, bool]]:
    """Wald test of each coefficient of an unpenalised binomial model.

    Fitted by iteratively reweighted least squares; standard errors come from
    the inverse information matrix and p-values from the normal distribution.
    Returns (feature, coefficient, std_error, z, p_value, p_value < alpha).
    """
    glm = GeneralizedLinearRegression(
        family="binomial", link="logit", featuresCol=features_col, labelCol=label_col, fitIntercept=True, regParam=0.0
    ).fit(df)
    summary = glm.summary
    se = summary.coefficientStandardErrors
    z = summary.tValues
    p = summary.pValues
    coefs = glm.coefficients.toArray().tolist()
    return [
        (n, float(coefs[i]), float(se[i]), float(z[i]), float(p[i]), bool(p[i] < alpha)) for i, n in enumerate(names)
    ]
