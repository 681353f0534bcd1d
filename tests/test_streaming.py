"""Streaming intake: results after a stop and restart equal the batch results."""

from __future__ import annotations

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from riskframe.plans import survey
from riskframe.sources import SURVEY_RESPONSES_SCHEMA, read_survey_responses
from riskframe.streaming import (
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
    stream_glob,
)
from tests.helpers import same_bag


@pytest.fixture()
def deliveries(spark, sf001, scratch):
    """The sf0.001 survey cut into four deliveries, plus re-delivered copies.

    Copies of early rows arrive in the last delivery, so de-duplication must
    remember ids across micro-batches and across a restart.
    """
    rows = read_survey_responses(spark, sf001).collect()
    chunks = [rows[i::4] for i in range(4)]
    chunks[3] = chunks[3] + chunks[0][:25]
    landing = os.path.join(scratch, "landing")
    all_rows = spark.createDataFrame([r for c in chunks for r in c], SURVEY_RESPONSES_SCHEMA)
    return landing, chunks, all_rows


def deliver(spark, landing, chunks, which):
    for i in which:
        spark.createDataFrame(chunks[i], SURVEY_RESPONSES_SCHEMA).coalesce(1).write.parquet(
            os.path.join(landing, f"part-{i}")
        )


def run_twice(spark, landing, chunks, run, start):
    """Run on the first two deliveries, stop, then resume after two more arrive."""
    deliver(spark, landing, chunks, [0, 1])
    stream = read_survey_stream(spark, os.path.join(landing, "*"), max_files_per_trigger=1)
    run_to_end(start(stream, run))
    deliver(spark, landing, chunks, [2, 3])
    stream = read_survey_stream(spark, os.path.join(landing, "*"), max_files_per_trigger=1)
    run_to_end(start(stream, run))


def test_stream_glob_matches_only_the_path():
    assert stream_glob("/data/survey_responses.parquet") == "/data/survey_responses.parque[t]"
    assert stream_glob("/data/in/*") == "/data/in/*"


def test_ingest_restart(spark, deliveries, scratch):
    landing, chunks, all_rows = deliveries
    run = StreamRun(os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    run_twice(spark, landing, chunks, run, start_ingest)
    got = [tuple(r) for r in read_ingested(spark, run).collect()]
    expected = [tuple(r) for r in survey.complete_responses(all_rows).collect()]
    ok, why = same_bag(got, expected)
    assert ok, why
    counts = spark.read.parquet(os.path.join(run.output, "intake_counts")).agg(
        F.sum("rows_kept").alias("kept"), F.sum("rows_dropped").alias("dropped")
    ).first()
    assert counts.kept + counts.dropped == all_rows.count()


def test_dedup_restart(spark, deliveries, scratch):
    landing, chunks, all_rows = deliveries
    run = StreamRun(os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    run_twice(spark, landing, chunks, run, start_dedup)
    got = read_appended(spark, run, SURVEY_RESPONSES_SCHEMA)
    assert got.count() == got.select("response_id").distinct().count()
    assert got.count() == all_rows.select("response_id").distinct().count()


def test_dedup_hot_id_restart(spark, sf001, scratch):
    """One record's copies are a third of all deliveries, spread over files and batches."""
    rows = read_survey_responses(spark, sf001).collect()
    hot = rows[0]
    base = rows[1:]
    copies = [hot] * (len(base) // 2)
    chunks = [base[i::4] + copies[i::4] for i in range(4)]
    landing = os.path.join(scratch, "landing")
    run = StreamRun(os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    for wave in ([0, 1], [2, 3]):
        for i in wave:
            spark.createDataFrame(chunks[i], SURVEY_RESPONSES_SCHEMA).repartition(3).write.parquet(
                os.path.join(landing, f"part-{i}")
            )
        stream = read_survey_stream(spark, os.path.join(landing, "*"), max_files_per_trigger=2)
        run_to_end(start_dedup(stream, run))
    got = read_appended(spark, run, SURVEY_RESPONSES_SCHEMA)
    expected = spark.createDataFrame([hot, *base], SURVEY_RESPONSES_SCHEMA).dropDuplicates(["response_id"])
    assert got.where(F.col("response_id") == hot["response_id"]).count() == 1
    assert got.count() == got.select("response_id").distinct().count()
    assert got.count() == expected.count()


def test_class_counts_restart(spark, deliveries, scratch):
    landing, chunks, all_rows = deliveries
    run = StreamRun(os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    run_twice(spark, landing, chunks, run, start_class_counts)
    got = {r.label: r.n for r in read_latest(spark, run).collect()}
    expected = {r.HeartDisease: r["count"] for r in all_rows.groupBy("HeartDisease").count().collect()}
    assert got == expected


def test_daily_intake_restart(spark, deliveries, scratch):
    landing, chunks, all_rows = deliveries
    run = StreamRun(os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    run_twice(spark, landing, chunks, run, start_daily_intake)
    got = read_latest(spark, run)
    distinct = all_rows.dropDuplicates(["response_id"])
    assert got.agg(F.sum("n_responses")).first()[0] == distinct.count()
    late = distinct.where(
        F.unix_micros("received_ts") - F.unix_micros("interview_ts") >= 7 * 86_400_000_000
    ).count()
    assert got.agg(F.sum("n_late")).first()[0] == late


def test_missing_counts_restart(spark, deliveries, scratch):
    landing, chunks, all_rows = deliveries
    run = StreamRun(os.path.join(scratch, "out"), os.path.join(scratch, "ck"))
    run_twice(spark, landing, chunks, run, start_missing_counts)
    got = {r.column_name: (r.n_null, r.n_nan) for r in read_latest(spark, run).collect()}
    for name in ["HeartDisease", "BMI", "state_code"]:
        n_null = all_rows.where(F.col(name).isNull()).count()
        assert got[name][0] == n_null
    assert got["BMI"][1] == all_rows.where(F.isnan("BMI")).count()


def test_stream_jobs_equal_batch_jobs(spark, sf01):
    from riskframe.plans import streams

    def bag(df):
        return [tuple(r) for r in df.collect()]

    ok, why = same_bag(bag(streams.survey_stream_class_counts(spark, sf01)), bag(survey.survey_class_counts(spark, sf01)))
    assert ok, why
    ok, why = same_bag(bag(streams.survey_stream_ingest(spark, sf01)), bag(survey.survey_ingest(spark, sf01)))
    assert ok, why
    deduped = streams.survey_stream_dedup(spark, sf01)
    ok, why = same_bag(bag(deduped), bag(survey.survey_dedup_responses(spark, sf01)))
    assert ok, why
    batch_missing = survey.survey_missing_counts(spark, sf01).select("column_name", "n_null", "n_nan")
    ok, why = same_bag(bag(streams.survey_stream_missing_counts(spark, sf01)), bag(batch_missing))
    assert ok, why


def test_stream_score_matches_batch_score(spark, sf01, scratch):
    from riskframe.plans import streams, workflows

    streamed = {r.response_id: r.p_yes for r in streams.survey_stream_score(spark, sf01, scratch).collect()}
    saved = PipelineModel.load(f"{scratch}/model").uid
    resumed = {r.response_id: r.p_yes for r in streams.survey_stream_score(spark, sf01, scratch).collect()}
    assert resumed == streamed and PipelineModel.load(f"{scratch}/model").uid == saved
    batch = {r.response_id: r.p_yes for r in workflows.survey_batch_score(spark, sf01).collect()}
    assert set(streamed) == set(batch)
    assert streamed == pytest.approx(batch, rel=1e-9)
