"""Jobs about people rather than models: correlated measurements, regional burden, matched controls.

Re-delivered rows count once in all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.numbers import read_truncated
from riskframe.operators import association, clean, matching
from riskframe.operators.association import NORMAL_95
from riskframe.plans.survey import NEGATIVE, POSITIVE
from riskframe.plans.survey_quality import said_yes
from riskframe.sources import (
    COHORT_KEY,
    COHORT_SOURCE_COLUMNS,
    COHORT_TEXT_COLUMNS,
    SURVEY_KEY,
    SURVEY_LABEL,
    read_cohort_exams,
    read_survey_responses,
    read_survey_states,
    run_folder,
    write_and_read,
)


def cohort_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correlation of every pair of exam columns, the outcome included."""
    number = lambda name: read_truncated(name) if name in COHORT_TEXT_COLUMNS else F.nanvl(F.col(name).cast("double"), F.lit(None))
    numbers = [number(name).cast("double").alias(name) for name in COHORT_SOURCE_COLUMNS]
    exams = clean.drop_copies(read_cohort_exams(spark, sf_dir).select(COHORT_KEY, *numbers))
    return association.correlations(exams, {name: F.col(name) for name in COHORT_SOURCE_COLUMNS})


def survey_regional_burden(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Adults with heart disease per region and, with a null region, overall.

    Each area's share of positives stands for its adult population, so areas
    that answered more often don't weigh more.  The 95 % limits are those of a
    stratified sample; they are null if an area has a single response.
    """
    answers = clean.drop_copies(read_survey_responses(spark, sf_dir).select(SURVEY_KEY, "state_code", SURVEY_LABEL))
    answers = answers.where(F.col(SURVEY_LABEL).isin(POSITIVE, NEGATIVE))
    areas = answers.groupBy("state_code").agg(
        F.count("*").alias("n"), F.avg((F.col(SURVEY_LABEL) == POSITIVE).cast("double")).alias("p")
    )
    areas = areas.join(read_survey_states(spark, sf_dir), "state_code")
    population, p = F.col("adult_population").cast("double"), F.col("p")
    variance = F.try_divide(population * population * p * (1 - p), F.col("n") - 1)
    sums = areas.rollup("region").agg(
        F.sum("n").alias("n_responses"),
        F.sum("adult_population").alias("adults"),
        F.sum(population * p).alias("affected_adults"),
        F.when(F.min("n") > 1, F.sum(variance)).alias("variance"),
    )
    prevalence = F.try_divide("affected_adults", "adults")
    width = NORMAL_95 * F.try_divide(F.sqrt("variance"), F.col("adults"))
    return sums.select(
        "region",
        "n_responses",
        "adults",
        "affected_adults",
        prevalence.alias("prevalence"),
        (prevalence - width).alias("ci_low"),
        (prevalence + width).alias("ci_high"),
    )


def survey_matched_controls(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each respondent with heart disease beside up to four without it, of the same area, age band and sex."""
    out = run_folder(spark, "survey_matched_controls", out_dir)
    strata = ["state_code", "AgeCategory", "Sex"]
    people = read_survey_responses(spark, sf_dir).select(
        SURVEY_KEY, said_yes(F.col(SURVEY_LABEL)).alias("is_case"), *(clean.fold_key(F.col(name)).alias(name) for name in strata)
    )
    people = write_and_read(spark, clean.drop_copies(people), f"{out}/people")
    return write_and_read(spark, matching.match_controls(people, SURVEY_KEY, "is_case", strata), f"{out}/matched")
