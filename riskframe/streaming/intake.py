"""Continuous intake of survey deliveries with Structured Streaming.

Deliveries land as Parquet files; each job reads them as a stream in arrival
order, keeps its progress and state in a checkpoint folder, and publishes
its result as a table.  A stopped job restarts from its checkpoint without
losing or repeating rows:

* append-only results (clean rows, first deliveries, scores) use the Parquet
  file sink, whose commit log makes each micro-batch land exactly once;
* running aggregates are kept in the state store, and each micro-batch writes
  the whole result as a new version of its own, which a replayed batch writes
  again.  Readers take the newest complete version; older ones may be deleted.

A backlog is worked off in micro-batches of a bounded number of files, so
results appear as it goes.

Re-delivered copies carry the same timestamps as the original but may arrive
at any later point, so de-duplication keeps every seen response id in state
rather than expiring ids behind an event-time watermark, which would let a
late copy through twice.  On a large cluster, run these jobs with the RocksDB
state store provider so that state lives off the JVM heap.  Streaming
de-duplication has no map-side step, so it runs in two stages: first per
(id, source partition), which spreads the copies of a hot id over as many
tasks as the micro-batch has input partitions and leaves at most one copy
per id and input partition, then per id.  Only the second stage has to
remember; ids of the first expire some time after they arrived.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from riskframe.functions.columns import all_present, floating_columns, unpivot_row
from riskframe.operators import models
from riskframe.sources import SURVEY_KEY, SURVEY_LABEL, SURVEY_RESPONSES_SCHEMA, SURVEY_SOURCE_COLUMNS, run_folder

MICROS_PER_DAY = 86_400_000_000
#: Files that one micro-batch takes unless a job says otherwise.
FILES_PER_BATCH = 100
#: How long the first de-duplication stage remembers an id after its arrival.
FIRST_STAGE_MEMORY = "10 minutes"


def stream_glob(path: str) -> str:
    """A glob matching exactly `path`, file or folder.

    The streaming file source takes a folder or a glob; turning the last
    character into a one-character class makes a single delivered file a
    valid source as well, and still matches a folder of files.
    """
    p = path.rstrip("/")
    if re.search(r"[*?\[\]{}]", p):
        return p
    return f"{p[:-1]}[{p[-1]}]"


def read_survey_stream(spark: SparkSession, source: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Survey deliveries under `source` as a stream, with the declared schema."""
    reader = spark.readStream.schema(SURVEY_RESPONSES_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(source))


@dataclass
class StreamRun:
    """Where a streaming job keeps its output table and its checkpoint."""

    output: str
    checkpoint: str


def stream_run(spark: SparkSession, job: str, out_dir: str | None = None) -> StreamRun:
    """Output and checkpoint folders of one run of a streaming job."""
    base = run_folder(spark, job, out_dir)
    return StreamRun(f"{base}/table", f"{base}/checkpoint")


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _write_version(path: str):
    """foreachBatch sink that writes the full result as a version named by the batch.

    The results have a row for each label, date or column.  Each version is one
    file, so it appears as a whole or not at all.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.repartition(1).write.mode("overwrite").parquet(f"{path}/version={batch_id}")

    return write


def read_latest(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The newest complete version of a running aggregate."""
    versions = spark.read.parquet(run.output)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == F.lit(newest)).drop("version")


# ------------------------------------------------------------------- ingest


def start_ingest(stream: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Append complete deliveries to the clean table; count the dropped ones.

    Each micro-batch writes its complete rows and a one-row count of kept and
    dropped rows into folders named by batch id, so a replayed batch
    overwrites its own output and nothing is appended twice.
    """
    complete = all_present(stream, SURVEY_SOURCE_COLUMNS)
    marked = stream.withColumn("__complete", complete)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.where("__complete").drop("__complete").write.mode("overwrite").parquet(
                f"{run.output}/clean/batch={batch_id}"
            )
            batch.agg(
                F.count_if(F.col("__complete")).alias("rows_kept"),
                F.count_if(~F.col("__complete")).alias("rows_dropped"),
            ).withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(
                f"{run.output}/intake_counts/batch={batch_id}"
            )
        finally:
            batch.unpersist()

    writer = marked.writeStream.foreachBatch(write).option("checkpointLocation", run.checkpoint)
    return _start(writer, available_now)


def read_ingested(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The clean rows an ingest stream has committed, without its batch column."""
    schema = StructType([*SURVEY_RESPONSES_SCHEMA.fields, StructField("batch", LongType())])
    return spark.read.schema(schema).parquet(f"{run.output}/clean").drop("batch")


# -------------------------------------------------------------------- dedup


def drop_copies(stream: DataFrame, key: str = SURVEY_KEY) -> DataFrame:
    """One row per `key` over the whole stream, in two de-duplication stages.

    The first stage keys on (key, input partition), so copies of one id are
    collapsed where they were read, spread over the tasks of the micro-batch;
    the second stage, keyed on the id alone, meets at most one copy per input
    partition.  The second stage keeps its keys in the state store for good, so
    a copy arriving at any later time is still dropped.
    """
    spread = stream.withColumns({"_source_part": F.spark_partition_id(), "_arrived": F.current_timestamp()})
    firsts = spread.withWatermark("_arrived", FIRST_STAGE_MEMORY).dropDuplicatesWithinWatermark([key, "_source_part"])
    return firsts.drop("_source_part", "_arrived").dropDuplicates([key])


def start_dedup(stream: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Append the first delivery of each response id to the clean table."""
    firsts = drop_copies(stream)
    writer = (
        firsts.writeStream.format("parquet")
        .outputMode("append")
        .option("path", run.output)
        .option("checkpointLocation", run.checkpoint)
    )
    return _start(writer, available_now)


def read_appended(spark: SparkSession, run: StreamRun, schema: StructType) -> DataFrame:
    """Rows committed by a file sink (its commit log hides partial batches)."""
    return spark.read.schema(schema).parquet(run.output)


# --------------------------------------------------------------- aggregates


def start_class_counts(stream: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Running deliveries per exact label value, null included."""
    counts = stream.groupBy(F.col(SURVEY_LABEL).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_write_version(run.output))
        .option("checkpointLocation", run.checkpoint)
    )
    return _start(writer, available_now)


def interview_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def start_daily_intake(
    stream: DataFrame, run: StreamRun, late_days: int = 7, positive: str = "Yes", available_now: bool = True
) -> StreamingQuery:
    """Per interview date: distinct responses, positives and late arrivals.

    Copies are dropped first (state keyed by response id), then counts per
    date are kept in state, so a delivery arriving weeks late updates the
    count of its own interview date.
    """
    late = (F.unix_micros("received_ts") - F.unix_micros("interview_ts")) >= F.lit(late_days * MICROS_PER_DAY)
    daily = (
        drop_copies(stream)
        .groupBy(interview_date(F.col("interview_ts")).alias("interview_date"))
        .agg(
            F.count(F.lit(1)).alias("n_responses"),
            F.count_if(F.col(SURVEY_LABEL) == F.lit(positive)).alias("n_yes"),
            F.count_if(late).alias("n_late"),
        )
    )
    writer = (
        daily.writeStream.outputMode("complete")
        .foreachBatch(_write_version(run.output))
        .option("checkpointLocation", run.checkpoint)
    )
    return _start(writer, available_now)


def start_missing_counts(stream: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Running null and NaN counts of every column."""
    floats = set(floating_columns(stream))
    aggs = []
    entries = []
    for i, name in enumerate(stream.columns):
        c = F.col(name)
        aggs.append(F.count_if(c.isNull()).alias(f"null_{i}"))
        aggs.append((F.count_if(F.isnan(c)) if name in floats else F.lit(0).cast("bigint")).alias(f"nan_{i}"))
        entries.append((name, [F.col(f"null_{i}"), F.col(f"nan_{i}")]))
    wide = stream.agg(*aggs)

    publish = _write_version(run.output)

    def write(batch: DataFrame, batch_id: int) -> None:
        publish(batch.select(unpivot_row("column_name", entries, ["n_null", "n_nan"])), batch_id)

    writer = wide.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", run.checkpoint)
    return _start(writer, available_now)


# ------------------------------------------------------------------ scoring


def start_scoring(
    stream: DataFrame, model: PipelineModel, run: StreamRun, available_now: bool = True
) -> StreamingQuery:
    """Score complete deliveries with a fitted preparation-plus-classifier model.

    The model is applied as a projection on each micro-batch; rows holding a
    category the model never saw are left out by its indexers.
    """
    complete = stream.where(all_present(stream, SURVEY_SOURCE_COLUMNS))
    scored = models.score(model, complete, [SURVEY_KEY, "received_ts"]).withColumnRenamed("p_positive", "p_yes")
    writer = (
        scored.writeStream.format("parquet")
        .outputMode("append")
        .option("path", run.output)
        .option("checkpointLocation", run.checkpoint)
    )
    return _start(writer, available_now)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything delivered so far."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
