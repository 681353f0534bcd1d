"""End-to-end model comparison on the cohort and survey tables.

numeric workflow: raw cohort exams -> drop unused columns -> read text numbers
-> drop incomplete rows -> min-max scale -> hash split -> fit logistic
regression, random forest and naive Bayes -> accuracy per model and split,
with the best model flagged.

mixed workflow: raw survey responses -> complete rows -> hash split ->
oversample the rare label in training -> index and one-hot categories ->
fit the three models -> confusion counts, accuracy, hard-label AUC and
sensitivity on the test rows.

The model tables are persisted once and shared by every candidate; all
candidates are scored and evaluated in a single aggregation job, and only the
metrics table is written and returned.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from riskframe.functions.split import train_flag
from riskframe.operators import clean, features, metrics, models, profile, sampling
from riskframe.operators.forest import ForestByCounts
from riskframe.operators.training import counted_layout, spread_rows, training_partitions
from riskframe.plans.cohort import COEFFICIENT_SCHEMA, cohort_model_table
from riskframe.plans.survey import NEGATIVE, POSITIVE, complete_responses
from riskframe.sources import (
    COHORT_ALL_FEATURES,
    COHORT_FEATURES,
    COHORT_UNUSED_COLUMNS,
    SURVEY_CATEGORICAL,
    SURVEY_KEY,
    SURVEY_LABEL,
    SURVEY_NUMERIC,
    read_cohort_exams,
    read_survey_responses,
    run_folder,
    write_and_read,
    write_table,
)


def _split_name() -> F.Column:
    return F.when(F.col("is_train"), F.lit("train")).otherwise(F.lit("test"))


# ------------------------------------------------------------------ numeric


def compare_candidates(
    spark: SparkSession, table: DataFrame, out: str, candidates: list[str] | None = None
) -> tuple[DataFrame, Model | None]:
    """Fit each candidate on the training rows of `is_train, label, features`; accuracy per model and split.

    Writes the accuracy table to `<out>/model_accuracy`, and also returns the
    model that is most accurate on the test rows.
    """
    names = candidates or models.CANDIDATE_MODELS
    train = table.where(F.col("is_train"))
    fitted = models.fit_all({name: (models.candidate(name), train) for name in names})
    scored = [models.score(fitted[name], table, ["is_train", "label"], name) for name in names]
    combos = [(name, split) for name in names for split in ("train", "test")]
    counts = metrics.confusion_counts_for(
        sampling.union_all(*scored).withColumn("split", _split_name()), "label", "prediction", ["model", "split"], combos
    )
    order = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("model")) - 1
    acc = metrics.accuracy_from_counts(counts).withColumn("model_order", order)
    best = metrics.mark_best(acc, "split", "accuracy", "model_order")
    report = best.select("model", "split", "rows", "correct", "accuracy", "is_best")
    written = write_and_read(spark, report, f"{out}/model_accuracy")
    winner = written.where("is_best").orderBy(F.col("split") == "train").first()
    return written, fitted[winner["model"]] if winner else None


def compare_on_cohort(
    spark: SparkSession, raw: DataFrame, feature_names: list[str], out: str, candidates: list[str] | None = None
) -> DataFrame:
    """Fit each candidate on training rows; accuracy per model and split.

    The most accurate one on the test rows is saved with its scaler, as one
    pipeline over the cleaned columns, under `<out>/best_model`.
    """
    prepared = cohort_model_table(raw, feature_names)
    try:
        written, winner = compare_candidates(spark, prepared.table, out, candidates)
        if winner:
            PipelineModel(stages=[*prepared.scaler.stages, winner]).write().overwrite().save(f"{out}/best_model")
        return written
    finally:
        prepared.release()


def numeric_workflow(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw cohort exams to the most accurate of three classifiers.

    The nine unused columns go before any row is dropped, so gaps in them cost
    no rows.  The missing-value report of the kept columns is written beside
    the accuracy table.
    """
    out = run_folder(spark, "numeric_workflow", out_dir)
    kept = clean.drop_columns(read_cohort_exams(spark, sf_dir), COHORT_UNUSED_COLUMNS)
    write_table(profile.missing_counts(kept), f"{out}/missing_counts")
    return compare_on_cohort(spark, kept, COHORT_FEATURES, out)


def numeric_session_workflow(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """The numeric workflow with all fifteen exam columns as features."""
    out = run_folder(spark, "numeric_session_workflow", out_dir)
    return compare_on_cohort(spark, read_cohort_exams(spark, sf_dir), COHORT_ALL_FEATURES, out)


# -------------------------------------------------------------------- mixed


@dataclass
class MixedModels:
    """Weighted training features, test features and fitted candidates."""

    encoding: features.CategoryEncoding
    train: DataFrame
    test: DataFrame
    fitted: dict[str, Model]
    balance: sampling.ClassBalance

    def release(self) -> None:
        self.train.unpersist()
        self.test.unpersist()


def fit_mixed(
    raw: DataFrame,
    candidates: list[str] | None = None,
    train_percent: int = 75,
    lr_max_iter: int = 100,
    lr_tol: float = 1e-6,
) -> MixedModels:
    """`fit_rebalanced` on the complete survey responses, split by response id."""
    train, test = sampling.train_test_split(complete_responses(raw), SURVEY_KEY, train_percent)
    return fit_rebalanced(train, test, SURVEY_CATEGORICAL, SURVEY_NUMERIC, [SURVEY_KEY], candidates, lr_max_iter, lr_tol)


def fit_rebalanced(
    train: DataFrame,
    test: DataFrame,
    categorical: list[str],
    numeric: list[str],
    keep: list[str],
    candidates: list[str] | None = None,
    lr_max_iter: int = 100,
    lr_tol: float = 1e-6,
) -> MixedModels:
    """Rebalance the training rows, fit one feature preparation and every candidate; with an empty list, only prepare.

    The preparation counts categories as the rebalanced rows would; test rows holding a
    category unseen in training are left out by the indexers.  Labels are
    coded 'Yes' 1.0, 'No' 0.0.  Logistic regression and naive Bayes train on
    each different row once, weighted by its copies times the replication factor, which
    gives them exactly the fit of the replicated rows without the extra rows.
    The forest does too: its bootstrap draws a row of weight k like k copies.
    A single tree trains on the replicated rows themselves.
    """
    counts = features.categories_by_label(train, categorical, SURVEY_LABEL).collect()
    of_label = {row.category: row.n for row in counts if row.column_name == SURVEY_LABEL}
    balance = sampling.ClassBalance(NEGATIVE, POSITIVE, of_label.get(NEGATIVE, 0), of_label.get(POSITIVE, 0))
    values = {name: Counter() for name in categorical}
    for row in counts:
        if row.column_name != SURVEY_LABEL:
            values[row.column_name][row.category] += row.n * balance.factor(row.label)
    ranked = {name: sorted(found, key=lambda value: (-found[value], value)) for name, found in values.items()}
    enc = features.category_encoding(train, ranked, numeric)
    label = features.binary_label(SURVEY_LABEL, POSITIVE, NEGATIVE).alias("label")
    weight = (sampling.rebalance_weight(SURVEY_LABEL, balance) * F.col("__copies")).alias("weight")
    partitions = training_partitions(train, balance.n_negative + balance.n_positive)
    placed = counted_layout(train.select(*keep, *enc.categorical, *enc.numeric, SURVEY_LABEL), partitions)
    train = enc.transform(placed).select(*keep, label, enc.features_col, weight).persist()
    test = enc.transform(test).select(*keep, label, enc.features_col)
    test = spread_rows(test, partitions).persist()
    replicated = sampling.replicate_rows(train, F.col("weight").cast("int")).select("label", enc.features_col)
    jobs = {}
    for name in models.CANDIDATE_MODELS if candidates is None else candidates:
        if name == "logistic_regression":
            jobs[name] = (models.logistic_regression(max_iter=lr_max_iter, tol=lr_tol, weight_col="weight"), train)
        elif name == "random_forest":
            jobs[name] = (ForestByCounts(weight_col="weight"), train)
        elif name in models.WEIGHT_EXACT:
            jobs[name] = (models.candidate(name, weight_col="weight"), train)
        else:
            jobs[name] = (models.candidate(name), replicated)
    fitted = models.fit_all(jobs)
    return MixedModels(enc, train, test, fitted, balance)


def _scored_test(m: MixedModels) -> DataFrame:
    frames = [models.score(model, m.test, ["label"], name) for name, model in m.fitted.items()]
    return sampling.union_all(*frames)


def test_metrics(m: MixedModels, scored: DataFrame | None = None) -> DataFrame:
    """Confusion counts and rates of every fitted candidate on the test rows, in candidate order.

    `scored` is the candidates' scored test rows when they are already at
    hand; otherwise the test rows are scored here.
    """
    names = list(m.fitted)
    scored = _scored_test(m) if scored is None else scored
    counts = metrics.confusion_counts_for(scored, "label", "prediction", ["model"], [(n,) for n in names])
    order = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("model")) - 1
    return metrics.with_rates(counts).withColumn("model_order", order.cast("int"))


def _publish(spark: SparkSession, df: DataFrame, job: str, out_dir: str | None) -> DataFrame:
    """Write a result table under the run folder and read it back, so caches can go."""
    return write_and_read(spark, df, f"{run_folder(spark, job, out_dir)}/result")


def _score_report(spark: SparkSession, m: MixedModels, job: str, out_dir: str | None) -> tuple[DataFrame, str]:
    """Confusion counts, rates and score ROC area per candidate, from one scoring pass.

    The test rows are scored once and written beside the result; the counts
    and the ranked ROC area, which reads its input several times, both read
    that table instead of running every model again.  Returns the report and
    the run folder.
    """
    out = run_folder(spark, job, out_dir)
    scored = write_and_read(spark, _scored_test(m), f"{out}/scored_test")
    auc = metrics.rank_auc(scored, "p_positive", "label", ["model"])
    return test_metrics(m, scored).join(auc, "model", "left"), out


def mixed_workflow(spark: SparkSession, sf_dir: str, out_dir: str | None = None, train_percent: int = 75) -> DataFrame:
    """Hold-out quality of three classifiers trained on rebalanced survey rows."""
    out = run_folder(spark, "mixed_workflow", out_dir)
    m = fit_mixed(read_survey_responses(spark, sf_dir), train_percent=train_percent)
    try:
        table = test_metrics(m).orderBy("model_order").select(
            "model", "tn", "fp", "fn", "tp", "accuracy", "auc_hard", "sensitivity"
        )
        return write_and_read(spark, table, f"{out}/model_metrics")
    finally:
        m.release()


def mixed_session_report(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """The mixed workflow with a 70/30 split, side summaries and the all-'No' baseline.

    The numeric summary and the label counts of the complete rows are written
    beside the metrics table.
    """
    out = run_folder(spark, "mixed_session_report", out_dir)
    raw = read_survey_responses(spark, sf_dir)
    complete = complete_responses(raw)
    write_table(profile.describe_numeric(complete, SURVEY_NUMERIC), f"{out}/numeric_summary")
    write_table(profile.class_counts(complete, SURVEY_LABEL), f"{out}/class_counts")
    m = fit_mixed(raw, train_percent=70)
    try:
        test_rows = complete.where(~train_flag(SURVEY_KEY, 70))
        baseline = metrics.baseline_accuracy(test_rows, SURVEY_LABEL, NEGATIVE).first()["baseline_accuracy"]
        table = (
            test_metrics(m)
            .withColumn("baseline_accuracy", F.lit(baseline).cast("double"))
            .orderBy("model_order")
            .select("model", "accuracy", "auc_hard", "sensitivity", "baseline_accuracy")
        )
        return write_and_read(spark, table, f"{out}/model_metrics")
    finally:
        m.release()


def survey_logistic_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Coefficients of the mixed workflow's logistic regression, fitted to convergence."""
    m = fit_mixed(read_survey_responses(spark, sf_dir), ["logistic_regression"], lr_max_iter=1000, lr_tol=1e-12)
    try:
        rows = models.logistic_terms(m.fitted["logistic_regression"], m.encoding.feature_names())
    finally:
        m.release()
    return spark.createDataFrame(rows, COEFFICIENT_SCHEMA)


NB_SURVEY_SCHEMA = StructType(
    [
        StructField("label", StringType(), False),
        StructField("term", StringType(), False),
        StructField("probability", DoubleType(), False),
    ]
)


def survey_naive_bayes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Naive Bayes priors and per-feature probabilities on rebalanced rows."""
    m = fit_mixed(read_survey_responses(spark, sf_dir), ["naive_bayes"])
    try:
        weights = models.class_weights(m.train, "weight")
        rows = models.naive_bayes_terms(m.fitted["naive_bayes"], m.encoding.feature_names(), [NEGATIVE, POSITIVE], weights)
    finally:
        m.release()
    return spark.createDataFrame(rows, NB_SURVEY_SCHEMA)


def survey_random_forest(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test confusion counts, hard-label AUC and score AUC of a 100-tree forest."""
    m = fit_mixed(read_survey_responses(spark, sf_dir), ["random_forest"])
    try:
        report, out = _score_report(spark, m, "survey_random_forest", out_dir)
        table = report.select("tn", "fp", "fn", "tp", "auc_hard", "auc_score")
        return write_and_read(spark, table, f"{out}/result")
    finally:
        m.release()


def survey_decision_tree(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """A single depth-3 tree on the rebalanced survey features: test confusion counts and AUCs.

    A shallow tree is the readable counterpart of the forest: its few splits
    show which answers drive the prediction, and its scores are comparable
    with the other candidates'.
    """
    m = fit_mixed(read_survey_responses(spark, sf_dir), ["decision_tree"])
    try:
        report, out = _score_report(spark, m, "survey_decision_tree", out_dir)
        table = report.select("tn", "fp", "fn", "tp", "auc_hard", "auc_score")
        return write_and_read(spark, table, f"{out}/result")
    finally:
        m.release()


def survey_model_auc_score(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Probability-based and hard-label ROC areas of the three models on test rows."""
    m = fit_mixed(read_survey_responses(spark, sf_dir))
    try:
        report, out = _score_report(spark, m, "survey_model_auc_score", out_dir)
        table = report.orderBy("model_order").select("model", "auc_score", "auc_hard")
        return write_and_read(spark, table, f"{out}/result")
    finally:
        m.release()


def survey_batch_score(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every complete row with the mixed workflow's logistic regression.

    Test rows holding a category unseen in training are left out; the scored
    table is written and returned.
    """
    out = run_folder(spark, "survey_batch_score", out_dir)
    raw = read_survey_responses(spark, sf_dir)
    m = fit_mixed(raw, ["logistic_regression"])
    try:
        complete = complete_responses(raw).withColumn("is_train", train_flag(SURVEY_KEY))
        prepared = m.encoding.transform(complete)
        scored = models.score(m.fitted["logistic_regression"], prepared, [SURVEY_KEY, "is_train"]).select(
            SURVEY_KEY, "is_train", F.col("p_positive").alias("p_yes"), "prediction"
        )
        return write_and_read(spark, scored, f"{out}/survey_scored")
    finally:
        m.release()


def survey_model_metrics_by_state(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """The mixed workflow's logistic regression, evaluated per survey area.

    Shows whether the model finds positives equally well everywhere.  Scores
    are aggregated per area with partial aggregation, so the hot area costs
    no more than the others; test rows keep their area through the split.
    """
    raw = read_survey_responses(spark, sf_dir)
    m = fit_mixed(raw, ["logistic_regression"])
    try:
        test = complete_responses(raw).where(~train_flag(SURVEY_KEY)).select(
            SURVEY_KEY, "state_code", *m.encoding.categorical, *m.encoding.numeric, SURVEY_LABEL
        )
        prepared = m.encoding.transform(test).withColumn(
            "label", features.binary_label(SURVEY_LABEL, POSITIVE, NEGATIVE)
        )
        scored = models.score(m.fitted["logistic_regression"], prepared, ["state_code", "label"])
        counts = metrics.confusion_counts(scored, "label", "prediction", ["state_code"])
        table = metrics.with_rates(counts).select(
            "state_code", "tn", "fp", "fn", "tp", "accuracy", "sensitivity", "auc_hard"
        )
        return _publish(spark, table, "survey_model_metrics_by_state", out_dir)
    finally:
        m.release()


def survey_threshold_report(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each cut-off of the mixed workflow's logistic regression finds and falsely reports on test rows."""
    m = fit_mixed(read_survey_responses(spark, sf_dir), ["logistic_regression"])
    try:
        scored = models.score(m.fitted["logistic_regression"], m.test, ["label"])
        rates = {
            "sensitivity": metrics.sensitivity_expr(),
            "specificity": metrics.specificity_expr(),
            "precision": metrics.precision_expr(),
        }
        return _publish(spark, metrics.threshold_counts(scored).withColumns(rates), "survey_threshold_report", out_dir)
    finally:
        m.release()


def survey_risk_calibration(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predicted against observed share of positives per band of risk, on test rows.

    The model learned from copies of the rarer label, which its probabilities
    reflect; the risk is what they mean for respondents as they are.  The test
    rows are written with their risk in `scored_test`.
    """
    out = run_folder(spark, "survey_risk_calibration", out_dir)
    m = fit_mixed(read_survey_responses(spark, sf_dir), ["logistic_regression"])
    try:
        scored = models.score(m.fitted["logistic_regression"], m.test, [SURVEY_KEY, "label"])
        copies = m.balance.factor(NEGATIVE), m.balance.factor(POSITIVE)
        risk = metrics.undo_rebalancing(F.col("p_positive"), *copies).alias("risk")
        scored = write_and_read(spark, scored.select(SURVEY_KEY, "label", "p_positive", risk), f"{out}/scored_test")
        return write_and_read(spark, metrics.calibration(scored, "risk"), f"{out}/result")
    finally:
        m.release()
