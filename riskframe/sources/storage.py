"""Where jobs write their tables, and how they write them.

Outputs go under the shared folder the cluster names in `spark.checkpoint.dir`,
so that written tables and streaming checkpoints survive the loss of any
executor.  Each run gets a fresh sub-folder; nothing is ever deleted here.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by `spark.checkpoint.dir`."""
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """`out_dir` when given, else a fresh folder for this run of `job`."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{shared_folder(spark)}/riskframe/{job}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write a DataFrame as Parquet and return the path."""
    df.write.mode(mode).parquet(path)
    return path


def has_table(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written to `path`."""
    try:
        spark.read.parquet(path)
    except AnalysisException:
        return False
    return True


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a result table, then hand back a DataFrame over the written files.

    Reading the written table cuts the lineage: later actions read the small
    materialised result instead of re-running the job that produced it.
    """
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)
