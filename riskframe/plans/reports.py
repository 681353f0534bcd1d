"""Reports that span both health tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import profile
from riskframe.sources.tables import read_as_found


def schema_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every column of the survey and cohort tables as read: position, type, nullability."""
    names = ("survey_responses", "cohort_exams")
    return profile.schema_report(spark, {name: read_as_found(spark, sf_dir, name) for name in names})
