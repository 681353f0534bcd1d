"""Structured Streaming intake of survey deliveries."""

from riskframe.streaming.intake import (
    StreamRun,
    interview_date,
    read_appended,
    read_ingested,
    read_latest,
    read_survey_stream,
    run_to_end,
    start_class_counts,
    start_daily_intake,
    start_dedup,
    start_ingest,
    start_missing_counts,
    start_scoring,
    stream_glob,
    stream_run,
)

__all__ = [
    "StreamRun",
    "interview_date",
    "read_appended",
    "read_ingested",
    "read_latest",
    "read_survey_stream",
    "run_to_end",
    "start_class_counts",
    "start_daily_intake",
    "start_dedup",
    "start_ingest",
    "start_missing_counts",
    "start_scoring",
    "stream_glob",
    "stream_run",
]
