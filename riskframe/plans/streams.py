"""Streaming jobs over a folder of survey deliveries.

Each job reads `survey_responses.parquet` under the given folder as a stream,
runs until everything delivered so far is processed, and returns the table
it publishes.  Run again with the same `out_dir`, a job resumes from its
checkpoint and processes only files delivered since.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from riskframe.plans.workflows import fit_mixed
from riskframe.sources import SURVEY_RESPONSES_SCHEMA, has_table, read_survey_responses, run_folder, table_path, write_table
from riskframe.streaming.intake import (
    StreamRun,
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
    stream_run,
)


def survey_stream_ingest(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest every delivered survey row, keeping complete ones."""
    run = stream_run(spark, "survey_stream_ingest", out_dir)
    run_to_end(start_ingest(read_survey_stream(spark, table_path(sf_dir, "survey_responses")), run))
    return read_ingested(spark, run)


def survey_stream_dedup(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream deliveries into a table holding the first delivery of each response id."""
    run = stream_run(spark, "survey_stream_dedup", out_dir)
    run_to_end(start_dedup(read_survey_stream(spark, table_path(sf_dir, "survey_responses")), run))
    return read_appended(spark, run, SURVEY_RESPONSES_SCHEMA)


def survey_stream_class_counts(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running deliveries per exact label value while responses stream in."""
    run = stream_run(spark, "survey_stream_class_counts", out_dir)
    run_to_end(start_class_counts(read_survey_stream(spark, table_path(sf_dir, "survey_responses")), run))
    return read_latest(spark, run)


def survey_stream_daily_intake(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct responses, positives and late arrivals per UTC interview date, kept current."""
    run = stream_run(spark, "survey_stream_daily_intake", out_dir)
    run_to_end(start_daily_intake(read_survey_stream(spark, table_path(sf_dir, "survey_responses")), run))
    return read_latest(spark, run)


def survey_stream_missing_counts(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running null and NaN counts per column while responses stream in."""
    run = stream_run(spark, "survey_stream_missing_counts", out_dir)
    run_to_end(start_missing_counts(read_survey_stream(spark, table_path(sf_dir, "survey_responses")), run))
    return read_latest(spark, run)


def survey_stream_score(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the stream with the mixed workflow's logistic regression.

    The first run fits the pipeline (feature preparation plus classifier) and
    saves it; a resumed one loads it, so all rows are scored by one model.
    """
    base = run_folder(spark, "survey_stream_score", out_dir)
    # Written after the model: a run that stopped while saving it leaves no such table.
    if not has_table(spark, f"{base}/model_saved"):
        m = fit_mixed(read_survey_responses(spark, sf_dir), ["logistic_regression"])
        try:
            pipeline = PipelineModel(stages=[*m.encoding.model.stages, m.fitted["logistic_regression"]])
            pipeline.write().overwrite().save(f"{base}/model")
        finally:
            m.release()
        write_table(spark.range(1), f"{base}/model_saved")
    model = PipelineModel.load(f"{base}/model")
    run = StreamRun(f"{base}/table", f"{base}/checkpoint")
    run_to_end(start_scoring(read_survey_stream(spark, table_path(sf_dir, "survey_responses")), model, run))
    return spark.read.parquet(run.output)
