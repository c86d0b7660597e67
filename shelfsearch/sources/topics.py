"""Reading topics: a Kafka topic, or an archive of one in Parquet with the envelope schema.

Archives keep the columns of Spark's Kafka source, so the same transforms run
on a live topic and on its archive. Reads never infer a schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsearch.spec import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA


def read_topic_batch(spark: SparkSession, source: str, fmt: str = "parquet",
                     options: dict | None = None) -> DataFrame:
    """Bounded read of everything in a topic, from the earliest retained offset.

    ``fmt="kafka"`` reads a live topic (``source`` is the topic name, the
    bootstrap servers go in ``options``); otherwise ``source`` is an archive path.
    The Kafka branch needs Spark's Kafka connector and is not covered by this
    repository's tests.
    """
    if fmt == "kafka":
        reader = (spark.read.format("kafka").option("subscribe", source)
                  .option("startingOffsets", "earliest").option("endingOffsets", "latest"))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select(*ENVELOPE_COLUMNS)
    reader = spark.read.schema(ENVELOPE_SCHEMA).format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(source).select(*ENVELOPE_COLUMNS)


def read_topic_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                      max_rows_per_batch: int | None = None, max_files_per_batch: int | None = None, max_bytes_per_batch: int | None = None,
                      options: dict | None = None) -> DataFrame:
    """Unbounded read of a topic from its earliest offset.

    On Kafka, ``max_rows_per_batch`` becomes ``maxOffsetsPerTrigger``. An archive
    folder is read file by file: ``max_files_per_batch`` bounds each micro-batch,
    and an archive written by ``sinks.files.spool_topic`` holds at most its
    ``rows_per_file`` rows per file, which turns the file bound into a row bound.
    ``max_bytes_per_batch`` takes as many files as fit instead, at least one, so that
    an archive in many small files needs few micro-batches.
    The Kafka branch is not covered by this repository's tests.
    """
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka").option("subscribe", source)
                  .option("startingOffsets", "earliest"))
        if max_rows_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", str(max_rows_per_batch))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select(*ENVELOPE_COLUMNS)
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).format(fmt)
    source, name_filter = stream_location(spark, source)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_batch))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(source).select(*ENVELOPE_COLUMNS)


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream reads folders: a single file becomes its folder plus a name filter."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return p.getParent().toString(), p.getName()
    return path, None
