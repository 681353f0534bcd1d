"""Jobs over the survey response table.

The survey arrives with re-delivered copies, a few case and white-space
variants of categories, nulls and NaN.  These jobs profile it, keep complete
rows, split repeatably by response id, rebalance the rare positive label and
prepare one-hot features as the mixed workflow does.  Every job takes the
folder holding the survey tables and returns a DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from riskframe.functions.columns import all_present, unpivot_row
from riskframe.functions.split import train_flag
from riskframe.sources.tables import read_as_found
from riskframe.operators import clean, features, metrics, profile, sampling
from riskframe.sources import (
    SURVEY_CATEGORICAL,
    SURVEY_EXCLUDED,
    SURVEY_KEY,
    SURVEY_LABEL,
    SURVEY_NUMERIC,
    SURVEY_SOURCE_COLUMNS,
    read_survey_responses,
    read_survey_states,
    run_folder,
    write_and_read,
    write_table,
)

POSITIVE = "Yes"
NEGATIVE = "No"
QUANTILE_PROBABILITIES = [0.01, 0.25, 0.5, 0.75, 0.99]


def complete_responses(raw: DataFrame) -> DataFrame:
    """Rows with no null in the survey's own columns and no NaN in its doubles."""
    return raw.where(all_present(raw, SURVEY_SOURCE_COLUMNS))


def survey_ingest(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep complete responses and write the clean table, counting rows in and out.

    Both counts read only Parquet row-group metadata, of the raw table and of
    the written one, so counting adds no data scan; they are written beside
    the clean table.
    """
    out = run_folder(spark, "survey_ingest", out_dir)
    raw = read_survey_responses(spark, sf_dir)
    clean_path = f"{out}/survey_clean"
    write_table(complete_responses(raw), clean_path)
    written = spark.read.schema(raw.schema).parquet(clean_path)
    counts = [("before", raw.count()), ("after", written.count())]
    write_table(
        spark.createDataFrame(
            counts, StructType([StructField("stage", StringType()), StructField("rows", LongType())])
        ),
        f"{out}/survey_clean_counts",
    )
    return written


def survey_missing_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Null, NaN and 'NA' counts of every survey column in one pass."""
    return profile.missing_counts(read_survey_responses(spark, sf_dir))


def survey_row_counts(spark: SparkSession, sf_dir: str, train_percent: int = 75) -> DataFrame:
    """Rows at each stage of the mixed workflow, from one aggregate."""
    raw = read_survey_responses(spark, sf_dir)
    complete = all_present(raw, SURVEY_SOURCE_COLUMNS)
    train = train_flag(SURVEY_KEY, train_percent)
    counts = raw.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(complete).alias("complete"),
        F.count_if(complete & train).alias("train"),
        F.count_if(complete & ~train).alias("test"),
    )
    return counts.select(
        F.expr("stack(4, 'raw', raw, 'complete', complete, 'train', train, 'test', test) AS (stage, rows)")
    )


def survey_describe_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, mean, sample spread, min and max of the four measurements."""
    return profile.describe_numeric(read_survey_responses(spark, sf_dir), SURVEY_NUMERIC)


def survey_class_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per exact label value of the raw survey, null included."""
    return profile.class_counts(read_survey_responses(spark, sf_dir), SURVEY_LABEL)


def survey_preview(spark: SparkSession, sf_dir: str, n: int = 20) -> DataFrame:
    """The first `n` rows by response id: a top-n, not a full sort."""
    return read_survey_responses(spark, sf_dir).orderBy(SURVEY_KEY).limit(n)


def survey_category_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows, positive and negative labels and positive share per category value."""
    raw = read_survey_responses(spark, sf_dir)
    return profile.category_counts(raw, SURVEY_CATEGORICAL, SURVEY_LABEL, POSITIVE, NEGATIVE)


# The area lookup is a fixed list of areas; above this many rows it is joined
# with a shuffle instead of being broadcast.
STATE_BROADCAST_LIMIT = 100000


def survey_prevalence_by_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Responses and positive share per area, with the area's name, region and size.

    Responses are aggregated per area first (partial aggregation absorbs the
    hot area), so the join only meets one row per area.  The area lookup is
    broadcast after its row count is checked.
    """
    raw = read_survey_responses(spark, sf_dir)
    per_state = raw.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(SURVEY_LABEL) == F.lit(POSITIVE)).alias("n_yes"),
        F.count_if(F.col(SURVEY_LABEL) == F.lit(NEGATIVE)).alias("n_no"),
    )
    states = read_survey_states(spark, sf_dir)
    if states.count() <= STATE_BROADCAST_LIMIT:
        states = F.broadcast(states)
    joined = per_state.join(states, per_state["state_code"] == states["state_code"], "left")
    return joined.select(
        per_state["state_code"],
        states["state_name"],
        states["region"],
        states["adult_population"],
        "n_rows",
        "n_yes",
        "n_no",
        F.try_divide(F.col("n_yes").cast("double"), (F.col("n_yes") + F.col("n_no")).cast("double")).alias(
            "yes_share"
        ),
        F.try_divide(F.col("n_rows") * F.lit(100000.0), states["adult_population"].cast("double")).alias("per_100k"),
    )


def lower_age(band: Column) -> Column:
    """The leading number of an age band: 18 for '18-24', 80 for '80 or older'."""
    return F.regexp_extract(band, r"^\s*([0-9]+)", 1).try_cast("int")


def survey_prevalence_by_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows, positives and positive share per age band, with the band's lower age.

    Bands are kept exactly as recorded (null is its own band); lower_age is
    the leading number of the band ('18-24' gives 18, '80 or older' gives 80),
    so the bands sort by age rather than by text.
    """
    raw = read_survey_responses(spark, sf_dir)
    per_band = raw.groupBy(F.col("AgeCategory").alias("age_band")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(SURVEY_LABEL) == F.lit(POSITIVE)).alias("n_yes"),
        F.count_if(F.col(SURVEY_LABEL) == F.lit(NEGATIVE)).alias("n_no"),
    )
    return per_band.select(
        "age_band",
        lower_age(F.col("age_band")).alias("lower_age"),
        "n_rows",
        "n_yes",
        "n_no",
        F.try_divide(F.col("n_yes").cast("double"), (F.col("n_yes") + F.col("n_no")).cast("double")).alias(
            "yes_share"
        ),
    )


def survey_numeric_by_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurement summaries separately for 'Yes' and 'No' respondents."""
    raw = read_survey_responses(spark, sf_dir)
    return profile.numeric_by_class(raw, SURVEY_LABEL, SURVEY_NUMERIC, [POSITIVE, NEGATIVE])


def survey_column_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Modelling role of every survey column: label, categorical, numeric or excluded."""
    raw = read_as_found(spark, sf_dir, "survey_responses")
    return features.column_roles_table(spark, raw, SURVEY_LABEL, SURVEY_EXCLUDED)


def survey_filter_class(spark: SparkSession, sf_dir: str, value: str = POSITIVE) -> DataFrame:
    """Raw survey rows whose label equals `value` exactly."""
    raw = read_survey_responses(spark, sf_dir)
    return raw.where(F.col(SURVEY_LABEL) == F.lit(value))


def survey_dedup_responses(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per response id, written as the de-duplicated response table."""
    out = run_folder(spark, "survey_dedup", out_dir)
    deduped = clean.drop_copies(read_survey_responses(spark, sf_dir))
    return write_and_read(spark, deduped, f"{out}/survey_responses_dedup")


def survey_train_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each survey row with its repeatable training-side flag."""
    raw = read_survey_responses(spark, sf_dir)
    return sampling.with_split(raw.select(SURVEY_KEY), SURVEY_KEY)


def survey_approx_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate percentiles of the four measurements within a 0.0001 rank error."""
    raw = read_survey_responses(spark, sf_dir)
    return profile.approx_quantiles(raw, SURVEY_NUMERIC, QUANTILE_PROBABILITIES)


def survey_approx_distinct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct non-null values of every survey column."""
    return profile.approx_distinct(read_survey_responses(spark, sf_dir))


VARIANT_COLUMNS = SURVEY_CATEGORICAL + [SURVEY_LABEL]


def survey_category_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Non-canonical spellings of each category with their canonical spelling."""
    raw = read_survey_responses(spark, sf_dir)
    table = clean.category_variants(raw, VARIANT_COLUMNS)
    return table.where(F.col("value") != F.col("canonical")).select(
        "column_name", "value", "canonical", "n", "n_canonical"
    )


def survey_normalize_categories(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite category variants to their canonical spelling and write the table."""
    out = run_folder(spark, "survey_normalize", out_dir)
    normalized = clean.normalize_categories(read_survey_responses(spark, sf_dir), VARIANT_COLUMNS)
    return write_and_read(spark, normalized, f"{out}/survey_responses_normalized")


def survey_baseline_accuracy(spark: SparkSession, sf_dir: str, train_percent: int = 75) -> DataFrame:
    """Accuracy of always answering 'No' on the complete test rows."""
    raw = read_survey_responses(spark, sf_dir)
    test = complete_responses(raw).where(~train_flag(SURVEY_KEY, train_percent))
    return metrics.baseline_accuracy(test, SURVEY_LABEL, NEGATIVE)


# ------------------------------------------------------------ rebalancing


@dataclass
class SurveyTraining:
    """Complete rows split by hash, with the training side rebalanced."""

    complete: DataFrame
    train: DataFrame
    test: DataFrame
    balance: sampling.ClassBalance
    rebalanced: DataFrame

    @property
    def copies(self) -> Column:
        """How often a training row occurs in the rebalanced rows."""
        return sampling.rebalance_weight(SURVEY_LABEL, self.balance)


def survey_training(raw: DataFrame, train_percent: int = 75) -> SurveyTraining:
    """Split complete rows and oversample the rarer label of the training side."""
    complete = complete_responses(raw)
    train, test = sampling.train_test_split(complete, SURVEY_KEY, train_percent)
    balance = sampling.class_balance(train, SURVEY_LABEL, POSITIVE, NEGATIVE)
    return SurveyTraining(complete, train, test, balance, sampling.oversample(train, SURVEY_LABEL, balance))


IMBALANCE_SCHEMA = StructType(
    [
        StructField("n_no", LongType(), False),
        StructField("n_yes", LongType(), False),
        StructField("minority", StringType(), True),
        StructField("ratio", LongType(), True),
    ]
)


def survey_imbalance_ratio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training rows per label, the minority label and the replication factor."""
    b = survey_training(read_survey_responses(spark, sf_dir)).balance
    return spark.createDataFrame([(b.n_negative, b.n_positive, b.minority, b.ratio)], IMBALANCE_SCHEMA)


def survey_replicate_minority(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each minority training row, repeated by the floored class ratio."""
    t = survey_training(read_survey_responses(spark, sf_dir))
    return sampling.replicate_minority(t.train, SURVEY_LABEL, t.balance)


def survey_oversample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebalanced training rows: majority once, minority by the floored ratio."""
    return survey_training(read_survey_responses(spark, sf_dir)).rebalanced


OVERSAMPLE_COUNTS_SCHEMA = StructType(
    [
        StructField("label", StringType(), False),
        StructField("rows_before", LongType(), False),
        StructField("k", LongType(), False),
        StructField("rows_after", LongType(), False),
    ]
)


def survey_oversample_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training rows per label before and after rebalancing."""
    b = survey_training(read_survey_responses(spark, sf_dir)).balance
    rows = []
    for label, n in [(NEGATIVE, b.n_negative), (POSITIVE, b.n_positive)]:
        if n > 0:
            k = b.factor(label)
            rows.append((label, n, k, n * k))
    return spark.createDataFrame(rows, OVERSAMPLE_COUNTS_SCHEMA)


def survey_index_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Category counts and frequency indices learned from rebalanced training rows."""
    t = survey_training(read_survey_responses(spark, sf_dir))
    return features.category_frequencies(t.train, SURVEY_CATEGORICAL, t.copies)


def survey_index_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fixed label coding: 'Yes' 1.0, 'No' 0.0; other labels left out."""
    raw = read_survey_responses(spark, sf_dir)
    coded = raw.select(SURVEY_KEY, features.binary_label(SURVEY_LABEL, POSITIVE, NEGATIVE).alias("label"))
    return coded.where(F.col("label").isNotNull())


def fit_survey_encoding(t: SurveyTraining) -> features.CategoryEncoding:
    """The mixed workflow's feature preparation, fitted as on rebalanced rows."""
    return features.fit_category_encoding(t.train, SURVEY_CATEGORICAL, SURVEY_NUMERIC, times=t.copies)


def survey_one_hot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Slot of each test row's category per column; the last index has none."""
    t = survey_training(read_survey_responses(spark, sf_dir))
    enc = fit_survey_encoding(t)
    indexed = enc.model.stages[0].transform(t.test)
    entries = []
    for c in SURVEY_CATEGORICAL:
        idx = F.col(f"{c}__idx")
        last = len(enc.labels[c]) - 1
        entries.append((c, [F.when(idx < F.lit(float(last)), idx.cast("int"))]))
    return indexed.select(SURVEY_KEY, unpivot_row("column_name", entries, ["slot"]))


def survey_assemble_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flat feature vectors of test rows: one-hot blocks, then the measurements."""
    t = survey_training(read_survey_responses(spark, sf_dir))
    enc = fit_survey_encoding(t)
    return enc.transform(t.test).select(SURVEY_KEY, features.features_as_array(enc.features_col))
