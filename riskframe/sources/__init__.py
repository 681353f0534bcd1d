"""Readers, declared schemas and writers for the health tables."""

from riskframe.sources.storage import has_table, run_folder, shared_folder, write_and_read, write_table
from riskframe.sources.tables import (
    COHORT_ALL_FEATURES,
    COHORT_EXAMS_SCHEMA,
    COHORT_FEATURES,
    COHORT_KEY,
    COHORT_LABEL,
    COHORT_SOURCE_COLUMNS,
    COHORT_TEXT_COLUMNS,
    COHORT_UNUSED_COLUMNS,
    SURVEY_CATEGORICAL,
    SURVEY_EXCLUDED,
    SURVEY_KEY,
    SURVEY_LABEL,
    SURVEY_NUMERIC,
    SURVEY_RESPONSES_SCHEMA,
    SURVEY_SOURCE_COLUMNS,
    SURVEY_STATES_SCHEMA,
    read_cohort_exams,
    read_csv,
    read_survey_responses,
    read_survey_states,
    read_table,
    table_path,
)

__all__ = [
    "COHORT_ALL_FEATURES",
    "COHORT_EXAMS_SCHEMA",
    "COHORT_FEATURES",
    "COHORT_KEY",
    "COHORT_LABEL",
    "COHORT_SOURCE_COLUMNS",
    "COHORT_TEXT_COLUMNS",
    "COHORT_UNUSED_COLUMNS",
    "SURVEY_CATEGORICAL",
    "SURVEY_EXCLUDED",
    "SURVEY_KEY",
    "SURVEY_LABEL",
    "SURVEY_NUMERIC",
    "SURVEY_RESPONSES_SCHEMA",
    "SURVEY_SOURCE_COLUMNS",
    "SURVEY_STATES_SCHEMA",
    "has_table",
    "read_cohort_exams",
    "read_csv",
    "read_survey_responses",
    "read_survey_states",
    "read_table",
    "run_folder",
    "shared_folder",
    "table_path",
    "write_and_read",
    "write_table",
]
