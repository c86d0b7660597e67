"""The ingest chain as reusable transforms, shared by batch jobs and streams.

messages -> product topic -> parse -> render -> embed -> documents
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsearch.functions.text import render_sentence
from shelfsearch.operators.embedding import HashingEmbedder, embed_column
from shelfsearch.operators.records import only_topic, parse_records
from shelfsearch.sinks.files import append_collection, exists
from shelfsearch.spec import PRODUCT_FIELDS, PRODUCT_TOPIC

#: Columns of a stored document that name its message, and the message's own columns.
SOURCE_POSITION = {"source_topic": "topic", "source_partition": "partition", "source_offset": "offset"}
DOCUMENT_COLUMNS = ["topic", "partition", "offset", *PRODUCT_FIELDS, "content", "vector"]


def parsed_events(messages: DataFrame, topic: str | None = PRODUCT_TOPIC, text: Column | None = None,
                  keep: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Messages of ``topic`` parsed into the record fields, one row per message."""
    df = only_topic(messages, topic) if topic else messages
    return parse_records(df, text=text, keep=keep)


def rendered(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("content", render_sentence())


def documents(parsed: DataFrame, embedder=None, content: Column | None = None) -> DataFrame:
    """Add ``content`` (rendered, unless given) and its ``vector``."""
    embedder = embedder or HashingEmbedder()
    df = parsed.withColumn("content", render_sentence() if content is None else content)
    return df.withColumn("vector", embed_column(F.col("content"), embedder))


def ingest_documents(messages: DataFrame, embedder=None, topic: str | None = PRODUCT_TOPIC) -> DataFrame:
    """Embedded documents of every message of ``topic``; no validation, nothing dropped."""
    return documents(parsed_events(messages, topic), embedder).select(*DOCUMENT_COLUMNS)


def stored_layout(docs: DataFrame, model_id: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Embedded documents with ``doc_id`` and message position in the columns of a searchable collection."""
    return docs.select("doc_id", *PRODUCT_FIELDS, "content", "vector", F.lit(model_id).alias("model_id"),
                       *[F.col(old).alias(new) for new, old in SOURCE_POSITION.items()], F.current_timestamp().alias("ingested_at"), *extra)


def store_documents(docs: DataFrame, target: str, model_id: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Append embedded documents to the collection at ``target``; returns those that this call added.

    Nothing is merged. Ids are unique over all calls, as each goes on above the
    greatest stored one; two calls at the same time need a target each.
    """
    spark = docs.sparkSession
    start = 0
    if exists(spark, target):
        greatest = spark.read.schema("doc_id long").parquet(target).agg(F.max("doc_id")).first()[0]
        start = 0 if greatest is None else greatest + 1
    made = stored_layout(docs.withColumn("doc_id", F.lit(start) + F.monotonically_increasing_id()), model_id, extra)
    append_collection(made, target)
    return spark.read.schema(made.schema).parquet(target).where(F.col("doc_id") >= start)


def ingest_messages(messages: DataFrame, target: str, embedder=None, topic: str | None = PRODUCT_TOPIC) -> DataFrame:
    """Parse, render and embed every message of ``topic`` into the collection at ``target``; returns what was added."""
    embedder = embedder or HashingEmbedder()
    return store_documents(documents(parsed_events(messages, topic), embedder), target, embedder.model_id)


def streamed_documents(messages: DataFrame, embedder=None, topic: str = PRODUCT_TOPIC) -> DataFrame:
    """Documents of every message of ``topic`` in the stored layout, row by row, so that it also runs on a stream.

    ``doc_id`` is made of the partition and the offset; redelivered copies share it.
    """
    embedder = embedder or HashingEmbedder()
    return stored_layout(documents(parsed_events(messages, topic), embedder).withColumn("doc_id", log_place("partition", "offset")),
                         embedder.model_id)


def log_place(partition: str = "source_partition", offset: str = "source_offset") -> Column:
    """Partition and offset as one number that rises with them."""
    return F.shiftleft(F.col(partition).cast("long"), 48).bitwiseOR(F.col(offset))


def by_message(stored: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Stored documents under the names of their messages' positions."""
    columns = [*DOCUMENT_COLUMNS[:3], *extra, *DOCUMENT_COLUMNS[3:]]
    return stored.withColumnsRenamed(SOURCE_POSITION).select(*columns)
