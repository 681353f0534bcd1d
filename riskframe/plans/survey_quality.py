"""Jobs that keep the survey fit for modelling: curation, drift, and the conditions that go with the label.

Re-delivered responses count once in all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import all_present, is_missing
from riskframe.operators import association, clean, drift
from riskframe.plans.survey import VARIANT_COLUMNS
from riskframe.sources import (
    SURVEY_KEY,
    SURVEY_LABEL,
    SURVEY_SOURCE_COLUMNS,
    read_survey_responses,
    run_folder,
    write_and_read,
    write_table,
)

#: Conditions and habits that respondents answer with yes or no.
YES_NO_FACTORS = [
    "Smoking",
    "AlcoholDrinking",
    "Stroke",
    "DiffWalking",
    "PhysicalActivity",
    "Asthma",
    "KidneyDisease",
    "SkinCancer",
]


def survey_curated_responses(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """One table ready for modelling: each response once, one spelling per category, complete answers only.

    Written under the run folder: the `curated` responses; in `quarantine`, the
    id of each rejected one with the names of its missing columns; and in
    `counts`, the rows delivered, repeated, rejected and kept.
    """
    out = run_folder(spark, "survey_curated_responses", out_dir)
    raw = read_survey_responses(spark, sf_dir)
    once = write_and_read(spark, clean.drop_copies(raw), f"{out}/once")
    uniform = clean.normalize_categories(once, VARIANT_COLUMNS)
    curated = write_and_read(spark, uniform.where(all_present(uniform, SURVEY_SOURCE_COLUMNS)), f"{out}/curated")

    missing = F.array_compact(F.array(*[F.when(is_missing(once, c), F.lit(c)) for c in SURVEY_SOURCE_COLUMNS]))
    rejected = once.select(SURVEY_KEY, missing.alias("missing_columns")).where(F.size("missing_columns") > 0)
    rejected = write_and_read(spark, rejected, f"{out}/quarantine")
    delivered, distinct = raw.count(), once.count()
    counts = [("delivered", delivered), ("repeated", delivered - distinct), ("rejected", rejected.count()), ("kept", curated.count())]
    write_table(spark.createDataFrame(counts, "stage string, rows long"), f"{out}/counts")
    return curated


def survey_monthly_drift(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """How far each month's answers are from the first month's, per column."""
    out = run_folder(spark, "survey_monthly_drift", out_dir)
    responses = clean.drop_copies(read_survey_responses(spark, sf_dir).select(SURVEY_KEY, "interview_ts", *SURVEY_SOURCE_COLUMNS))
    # Months are those of universal time, whatever the session's time zone.
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds("interview_ts") / 86400).cast("int")), "month")
    counts = write_and_read(spark, drift.value_counts(responses, month, SURVEY_SOURCE_COLUMNS), f"{out}/value_counts")
    return drift.distances(counts).withColumnRenamed("period", "month")


def said_yes(answer: Column) -> Column:
    """Whether an answer is yes, in any case and with any white space around; null if it is neither yes nor no."""
    folded = clean.fold_key(answer)
    return F.when(folded == "yes", True).when(folded == "no", False)


def survey_risk_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Odds ratios of the yes/no conditions with the label, crude and with age and sex accounted for."""
    strata = ["AgeCategory", "Sex"]
    # Answers are read before copies are dropped, so that flags are shuffled and not texts.
    answers = {name: said_yes(F.col(name)).alias(name) for name in [*YES_NO_FACTORS, SURVEY_LABEL]}
    people = [clean.fold_key(F.col(name)).alias(name) for name in strata]
    responses = clean.drop_copies(read_survey_responses(spark, sf_dir).select(SURVEY_KEY, *answers.values(), *people))
    factors = {name: F.col(name) for name in YES_NO_FACTORS}
    return association.odds_ratios(responses, factors, F.col(SURVEY_LABEL), [F.col(name) for name in strata])
