"""One current catalogue of all products, merged from every JSON topic and the repaired dead letters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsearch.functions import json as J
from shelfsearch.operators import quality, records
from shelfsearch.operators.collection import latest_per_key
from shelfsearch.operators.embedding import HashingEmbedder
from shelfsearch.operators.search import semantic_search
from shelfsearch.plans.ingest import documents, stored_layout
from shelfsearch.plans.search_jobs import request_vectors
from shelfsearch.plans.topic_jobs import FRAMED_TOPIC_TABLE, messages
from shelfsearch.sinks.files import append_collection
from shelfsearch.sources.collection import read_collection
from shelfsearch.sources.tables import materialize, read_table, run_dir
from shelfsearch.spec import DEFAULT_MODEL_ID, POSITION, PRODUCT_FIELDS, PRODUCT_TOPIC, UPDATES_TOPIC

PRODUCT = ["store_id", "product_id"]


def _checked(df: DataFrame, text: Column) -> DataFrame:
    return quality.validate_records(df.withColumn("_text", text), text=F.col("_text"))


def current_catalogue(spark: SparkSession, tables_dir: str, target: str, dead_letters: str) -> DataFrame:
    """The newest valid record of every store and product, stored as a searchable collection at ``target``.

    Records come from the product topic, the unwrapped updates, framed bodies and repaired
    dead letters; an archived message beats a letter of the same position. What no
    source can use is written to ``dead_letters`` with its reasons.
    """
    archive, framed = messages(spark, tables_dir), records.split_frames(messages(spark, tables_dir, FRAMED_TOPIC_TABLE))
    updates = records.only_topic(archive, UPDATES_TOPIC)
    sources = [_checked(records.only_topic(archive, PRODUCT_TOPIC), J.as_text("value")),
               _checked(updates, J.unwrap_payload(updates, J.as_text("value"))),
               _checked(framed, F.col("body")).drop("framed", "schema_id", "body")]
    checked = materialize(sources[0].unionByName(sources[1]).unionByName(sources[2]), "checked")
    replayed = materialize(quality.replay_dead_letters(read_table(spark, tables_dir, "dead_letters")), "replayed")
    quality.dead_letters(checked).unionByName(quality.still_dead_letters(replayed)).write.parquet(dead_letters)

    columns = [*POSITION, "timestamp", *PRODUCT_FIELDS]
    archived = records.parse_records(checked.where("valid"), text=F.col("_text"), keep=(*POSITION, "timestamp"))
    both = (archived.select(*columns, F.lit(1).alias("_archived"))
            .unionByName(replayed.where("status = 'recovered'").select(*columns, F.lit(0).alias("_archived"))))
    newest = latest_per_key(both, PRODUCT, ["timestamp", *POSITION, "_archived"], [c for c in columns if c not in PRODUCT])
    # Both parts of the key are 32 bits wide, so the id is the product's own and rises with it.
    doc_id = F.shiftleft(F.col("store_id").cast("long"), 32).bitwiseOR(F.col("product_id").cast("long"))
    docs = documents(newest, HashingEmbedder()).withColumn("doc_id", doc_id)
    append_collection(stored_layout(docs, DEFAULT_MODEL_ID, ("timestamp",)), target)
    return read_collection(spark, target)


def search_current_catalogue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every search request answered from the current catalogue of all topics; no product appears twice."""
    out = run_dir(spark, "current-catalogue")
    catalogue = current_catalogue(spark, tables_dir, os.path.join(out, "collection"), os.path.join(out, "dead_letters"))
    shown = ["store_id", "product_id", "source_topic", "source_partition", "source_offset", "price", "content"]
    hits = semantic_search(catalogue, request_vectors(spark, tables_dir), payload=shown, decimals=6)
    return hits.select("query_id", "rank", *PRODUCT, F.col("source_topic").alias("topic"), F.col("source_partition").alias("partition"),
                       F.col("source_offset").alias("offset"), "score", "price", "content")
