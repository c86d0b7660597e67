"""Tables in a folder, and the shared work folder of a run.

A folder of tables holds one Parquet dataset per table, named ``<table>.parquet``.
Jobs write side outputs (collections, dead letters, checkpoints) under the
session's ``spark.checkpoint.dir``, the folder the cluster shares between
executors; each run takes a fresh sub-folder so runs never collide.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Without one, a session on a ``local`` master gets a temporary folder; on a
    cluster each executor would write to its own disk, so that is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="shelfsearch-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared folder."""
    return os.path.join(shared_dir(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def collection_dir(spark: SparkSession, job: str) -> str:
    """A new folder for the collection of a job that was given none."""
    return os.path.join(run_dir(spark, job), "collection")


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write a table to a new folder of this run and read it back.

    The rows are computed once, later steps start from the files, and a lost
    executor costs no recomputation of what came before.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Repartition a scan that yields fewer partitions than the cluster can run at once.

    A large archive already scans as many partitions and is left alone (no
    extra shuffle); a few big files, each one row group, would otherwise put
    all the per-row parsing of the job on a handful of tasks.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
