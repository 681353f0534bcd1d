"""Jobs over the cohort exam table.

The cohort extract carries several numbers as text mixed with missing-value
tokens and junk.  These jobs profile it, clean it into typed rows, split it
repeatably and fit the numeric workflow's models on min-max scaled features.
Every job takes the folder holding `cohort_exams.parquet` and returns a
DataFrame; jobs that publish a table write it under the shared folder first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from riskframe.functions.columns import all_present
from riskframe.functions.numbers import read_number
from riskframe.functions.split import train_flag
from riskframe.operators import clean, features, metrics, models, profile, sampling
from riskframe.operators.training import repeatable_layout, spread_rows
from riskframe.sources import (
    COHORT_ALL_FEATURES,
    COHORT_FEATURES,
    COHORT_KEY,
    COHORT_LABEL,
    COHORT_SOURCE_COLUMNS,
    COHORT_TEXT_COLUMNS,
    COHORT_UNUSED_COLUMNS,
    read_cohort_exams,
    read_csv,
    run_folder,
    write_and_read,
)

QUANTILE_PROBABILITIES = [0.01, 0.25, 0.5, 0.75, 0.99]
COHORT_MEASUREMENTS = ["sysBP", "diaBP", "totChol", "BMI", "heartRate", "glucose", "cigsPerDay"]


def cleaned_exams(raw: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Text numbers truncated to int, rows missing any `required` column dropped."""
    need = required if required is not None else COHORT_SOURCE_COLUMNS
    return clean.clean_typed(raw, COHORT_TEXT_COLUMNS, need, target="int")


def cohort_clean(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean raw exams into typed complete rows and write the cleaned table."""
    out = run_folder(spark, "cohort_clean", out_dir)
    return write_and_read(spark, cleaned_exams(read_cohort_exams(spark, sf_dir)), f"{out}/cohort_clean")


def cohort_text_column_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify the stored text of each string column and infer its type."""
    return profile.text_column_types(read_cohort_exams(spark, sf_dir), COHORT_TEXT_COLUMNS)


def cohort_missing_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Null, NaN and 'NA' counts of every column in one pass."""
    return profile.missing_counts(read_cohort_exams(spark, sf_dir))


def cohort_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows at each stage of the numeric workflow: raw, usable, train and test.

    All four counts come from one aggregate over the raw table.
    """
    raw = read_cohort_exams(spark, sf_dir)
    typed = clean.cast_strings(raw, [c for c in COHORT_TEXT_COLUMNS if c in COHORT_FEATURES])
    usable = all_present(typed, COHORT_FEATURES + [COHORT_LABEL])
    train = train_flag(COHORT_KEY)
    counts = typed.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(usable).alias("usable"),
        F.count_if(usable & train).alias("train"),
        F.count_if(usable & ~train).alias("test"),
    )
    return counts.select(F.expr("stack(4, 'raw', raw, 'usable', usable, 'train', train, 'test', test) AS (stage, rows)"))


def cohort_describe_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summary statistics of every cleaned source column."""
    cleaned = cleaned_exams(read_cohort_exams(spark, sf_dir))
    return profile.describe_numeric(cleaned, COHORT_SOURCE_COLUMNS)


def cohort_class_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per outcome value of the raw exams, null included as its own value."""
    return profile.class_counts(read_cohort_exams(spark, sf_dir), COHORT_LABEL)


def cohort_prevalence_by_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten-year outcome rate per age at exam, over rows with a known label."""
    raw = read_cohort_exams(spark, sf_dir).where(F.col("age").isNotNull() & F.col(COHORT_LABEL).isNotNull())
    return profile.rate_by_group(raw, "age", F.col(COHORT_LABEL) == 1)


def cohort_drop_columns(spark: SparkSession, sf_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Remove the columns the numeric workflow never uses."""
    return clean.drop_columns(read_cohort_exams(spark, sf_dir), columns or COHORT_UNUSED_COLUMNS)


def cohort_sentinel_to_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact 'NA' becomes null in every text column; nothing else changes."""
    return clean.sentinel_to_null(read_cohort_exams(spark, sf_dir), "NA")


def cohort_drop_incomplete(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows with no null and no NaN anywhere, text left as it is."""
    return clean.drop_incomplete(read_cohort_exams(spark, sf_dir))


def cohort_cast_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every text column as int: readable numbers truncated toward zero, the rest null."""
    return clean.cast_strings(read_cohort_exams(spark, sf_dir), target="int")


def cohort_filter_null(spark: SparkSession, sf_dir: str, column: str = "glucose") -> DataFrame:
    """Rows whose `column` is null or exactly 'NA'."""
    return clean.filter_missing(read_cohort_exams(spark, sf_dir), column, sentinel="NA")


def cohort_impute_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The six model features as doubles with gaps filled by column means."""
    raw = read_cohort_exams(spark, sf_dir)
    numeric = clean.cast_strings(raw, [c for c in COHORT_TEXT_COLUMNS if c in COHORT_FEATURES], target="double")
    filled = clean.impute_mean(numeric.select(COHORT_KEY, *COHORT_FEATURES, COHORT_LABEL), COHORT_FEATURES)
    return filled.select(COHORT_KEY, *COHORT_FEATURES, COHORT_LABEL)


def cohort_dedup_exams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per participant id; repeated exam rows are identical copies."""
    return clean.drop_copies(read_cohort_exams(spark, sf_dir))


def cohort_train_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each exam row with its repeatable training-side flag."""
    raw = read_cohort_exams(spark, sf_dir)
    return sampling.with_split(raw.select(COHORT_KEY), COHORT_KEY)


def cohort_quarantine_unreadable(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """List unreadable text cells and set aside the rows that hold them.

    Rows with an unreadable cell are written to a quarantine table; the
    returned DataFrame lists the cells themselves.
    """
    raw = read_cohort_exams(spark, sf_dir)
    out = run_folder(spark, "cohort_quarantine", out_dir)
    quarantined = raw.where(clean.has_unreadable_cell(COHORT_TEXT_COLUMNS))
    write_and_read(spark, quarantined, f"{out}/quarantined_rows")
    cells = clean.unreadable_cells(raw, COHORT_KEY, COHORT_TEXT_COLUMNS)
    return write_and_read(spark, cells, f"{out}/unreadable_cells")


def cohort_approx_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate quantiles of the measurements, text numbers read untruncated."""
    raw = read_cohort_exams(spark, sf_dir)
    numbers = raw.select(
        *[(read_number(c) if c in COHORT_TEXT_COLUMNS else F.col(c).cast("double")).alias(c) for c in COHORT_MEASUREMENTS]
    )
    return profile.approx_quantiles(numbers, COHORT_MEASUREMENTS, QUANTILE_PROBABILITIES)


def cohort_score_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """ROC area of systolic pressure as a risk score for the ten-year outcome."""
    raw = read_cohort_exams(spark, sf_dir)
    usable = raw.where(F.col(COHORT_LABEL).isNotNull() & F.col("sysBP").isNotNull() & ~F.isnan("sysBP"))
    return metrics.rank_auc(usable, "sysBP", COHORT_LABEL).select("n_pos", "n_neg", "auc_score")


# ---------------------------------------------------------------- modelling


@dataclass
class CohortModelTable:
    """Cleaned, split and scaled cohort rows; `rows` are those before scaling, persisted for repeated fitting."""

    rows: DataFrame
    table: DataFrame
    scaler: PipelineModel
    feature_names: list[str]

    def train(self) -> DataFrame:
        return self.table.where(F.col("is_train"))

    def test(self) -> DataFrame:
        return self.table.where(~F.col("is_train"))

    def release(self) -> None:
        self.rows.unpersist()


def cohort_model_table(
    raw: DataFrame, feature_names: list[str], train_percent: int = 75, persist: bool = True
) -> CohortModelTable:
    """Usable rows with is_train, label (double) and min-max scaled features.

    The scaler is fitted on all usable rows, both splits, as the numeric
    workflow does.  For training, the parsed rows get a repeatable layout and
    are persisted, because the scaler and every model read them.
    """
    text_needed = [c for c in COHORT_TEXT_COLUMNS if c in feature_names]
    typed = clean.cast_strings(raw, text_needed, target="int")
    usable = typed.where(all_present(typed, feature_names + [COHORT_LABEL])).select(
        COHORT_KEY,
        train_flag(COHORT_KEY, train_percent).alias("is_train"),
        F.col(COHORT_LABEL).cast("double").alias("label"),
        *feature_names,
    )
    if persist:
        usable = repeatable_layout(usable).persist()
    scaler = features.fit_minmax(usable, feature_names)
    table = features.scale_features(usable, scaler).select(COHORT_KEY, "is_train", "label", "features")
    return CohortModelTable(usable, table, scaler, list(feature_names))


def cohort_scaled_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The numeric workflow's model table: scaled six-feature vectors and labels."""
    prepared = cohort_model_table(read_cohort_exams(spark, sf_dir), COHORT_FEATURES, persist=False)
    return prepared.table.select(
        COHORT_KEY, features.features_as_array("features"), F.col("label").cast("int").alias("label")
    )


COEFFICIENT_SCHEMA = StructType([StructField("term", StringType(), False), StructField("coefficient", DoubleType(), False)])


def cohort_logistic_regression(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Logistic regression coefficients on scaled training rows, fitted to convergence."""
    prepared = cohort_model_table(read_cohort_exams(spark, sf_dir), COHORT_FEATURES)
    try:
        lr = models.logistic_regression(max_iter=1000, tol=1e-12).fit(prepared.train())
        rows = models.logistic_terms(lr, COHORT_FEATURES)
    finally:
        prepared.release()
    return spark.createDataFrame(rows, COEFFICIENT_SCHEMA)


NB_COHORT_SCHEMA = StructType(
    [
        StructField("label", IntegerType(), False),
        StructField("term", StringType(), False),
        StructField("probability", DoubleType(), False),
    ]
)


def cohort_naive_bayes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Multinomial naive Bayes priors and per-feature probabilities."""
    prepared = cohort_model_table(read_cohort_exams(spark, sf_dir), COHORT_FEATURES)
    try:
        nb = models.naive_bayes().fit(prepared.train())
        rows = models.naive_bayes_terms(nb, COHORT_FEATURES, [0, 1], models.class_weights(prepared.train()))
    finally:
        prepared.release()
    return spark.createDataFrame(rows, NB_COHORT_SCHEMA)


def _tree_report(
    spark: SparkSession, sf_dir: str, estimator, job: str, out_dir: str | None, scorer=models.score
) -> DataFrame:
    """Accuracy and score ROC area per split of a tree model.

    Rows are scored once and written under the run folder; the counts and
    the ranked ROC area, which reads its input several times, read that
    table instead of running every tree again.
    """
    out = run_folder(spark, job, out_dir)
    prepared = cohort_model_table(read_cohort_exams(spark, sf_dir), COHORT_FEATURES)
    try:
        model = estimator.fit(prepared.train())
        scored = scorer(model, prepared.table, ["is_train", "label"]).withColumn(
            "split", F.when(F.col("is_train"), F.lit("train")).otherwise(F.lit("test"))
        )
        scored = write_and_read(spark, scored, f"{out}/scored")
        counts = metrics.confusion_counts_for(scored, "label", "prediction", ["split"], [("train",), ("test",)])
        acc = metrics.accuracy_from_counts(counts)
        auc = metrics.rank_auc(scored, "p_positive", "label", ["split"])
        report = acc.join(auc, "split", "left").select("split", "rows", "accuracy", "auc_score")
        return write_and_read(spark, report, f"{out}/result")
    finally:
        prepared.release()


def cohort_random_forest(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """100-tree forest of depth 5: accuracy and score AUC per split."""
    return _tree_report(spark, sf_dir, models.random_forest(), "cohort_random_forest", out_dir)


def cohort_decision_tree(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """One tree of depth 3: accuracy and score AUC per split.

    The tree keeps each leaf's probability of a ten-year outcome even where
    neighbouring leaves all predict 'no outcome', so the score ranks rows by
    risk instead of giving every row the same probability.
    """
    return _tree_report(
        spark,
        sf_dir,
        models.probability_tree(max_depth=3),
        "cohort_decision_tree",
        out_dir,
        scorer=models.score_probability_tree,
    )


SIGNIFICANCE_SCHEMA = StructType(
    [
        StructField("feature", StringType(), False),
        StructField("coefficient", DoubleType(), False),
        StructField("std_error", DoubleType(), False),
        StructField("z", DoubleType(), False),
        StructField("p_value", DoubleType(), False),
        StructField("keep", BooleanType(), False),
    ]
)


def cohort_significant_columns(spark: SparkSession, sf_dir: str, alpha: float = 0.05) -> DataFrame:
    """Wald test of each of the fifteen cleaned columns in a binomial model."""
    cleaned = cleaned_exams(read_cohort_exams(spark, sf_dir))
    assembled = VectorAssembler(inputCols=COHORT_ALL_FEATURES, outputCol="features").transform(
        cleaned.select(F.col(COHORT_LABEL).cast("double").alias("label"), *COHORT_ALL_FEATURES)
    )
    # Each IRLS iteration is a pass over the rows, so they are read and parsed once.
    prepared = spread_rows(assembled).persist()
    try:
        rows = models.significance(prepared, "features", "label", COHORT_ALL_FEATURES, alpha)
    finally:
        prepared.unpersist()
    return spark.createDataFrame(rows, SIGNIFICANCE_SCHEMA)


def cohort_numeric_by_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summary statistics of every cleaned feature, separately per ten-year outcome."""
    cleaned = cleaned_exams(read_cohort_exams(spark, sf_dir))
    return profile.numeric_by_class(cleaned, COHORT_LABEL, COHORT_ALL_FEATURES, [0, 1])


CSV_TYPES_SCHEMA = StructType(
    [
        StructField("position", IntegerType(), False),
        StructField("column_name", StringType(), False),
        StructField("inferred", StringType(), False),
        StructField("inferred_na_null", StringType(), False),
    ]
)


def cohort_csv_inferred_types(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Types Spark infers when the exams arrive as a headed CSV file.

    The exams are exported as CSV, the extract's original format, and read
    back twice with type inference: once as they are, and once with 'NA'
    read as null.  Text columns holding 'NA' or other tokens infer as string,
    which is why the cleaning step must read numbers from text.
    """
    out = run_folder(spark, "cohort_csv", out_dir)
    path = f"{out}/cohort_exams_csv"
    keep_spaces = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    read_cohort_exams(spark, sf_dir).write.options(header=True, **keep_spaces).csv(path)
    plain = read_csv(spark, path)
    na_null = read_csv(spark, path, null_value="NA")
    rows = [
        (i, f.name, f.dataType.simpleString(), g.dataType.simpleString())
        for i, (f, g) in enumerate(zip(plain.schema.fields, na_null.schema.fields), start=1)
    ]
    return spark.createDataFrame(rows, CSV_TYPES_SCHEMA)
