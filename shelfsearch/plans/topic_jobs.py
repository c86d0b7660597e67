"""Batch jobs over a topic archive, one per report or transform.

Each job takes ``(spark, tables_dir)``: ``tables_dir`` holds one Parquet
dataset per table (``product_messages.parquet``, ...). Jobs that must leave
side outputs write them under a fresh folder of the session's shared
checkpoint directory and return what they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsearch.functions import json as J
from shelfsearch.operators import archive, quality, records
from shelfsearch.operators.embedding import HashingEmbedder
from shelfsearch.operators.history import value_periods
from shelfsearch.plans.ingest import by_message, documents, ingest_messages, parsed_events, rendered, store_documents
from shelfsearch.plans.topic_sql import PARSED_SQL, VALIDATION_SQL
from shelfsearch.sinks.files import publish_topic
from shelfsearch.sources.tables import collection_dir, materialize, read_table, run_dir, spread, table_path
from shelfsearch.sources.topics import read_topic_batch
from shelfsearch.spec import DEFAULT_MODEL_ID, PRODUCT_TOPIC, UPDATES_TOPIC

FRAMED_TOPIC_TABLE = "framed_messages"
AVRO_TOPIC_TABLE = "avro_messages"
REGISTRY_TABLE = "registry_schemas"
MESSAGES_TABLE = "product_messages"
CHECKPOINT_NAME = "ingest-product-events"


def messages(spark: SparkSession, tables_dir: str, table: str = MESSAGES_TABLE) -> DataFrame:
    """The topic archive, read with the fixed envelope schema."""
    return spread(read_topic_batch(spark, table_path(tables_dir, table)))


def product_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.only_topic(messages(spark, tables_dir), PRODUCT_TOPIC)


# ---------------------------------------------------------------- reads and records

def read_topic_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything in the archived topics, envelope columns unchanged."""
    return messages(spark, tables_dir)


def decode_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and value bytes of every message as UTF-8 text."""
    return records.decode_messages(messages(spark, tables_dir)).select(
        "topic", "partition", "offset", "key_text", "value_text")


def parse_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product_events message parsed into the 12 typed fields."""
    return parsed_events(messages(spark, tables_dir))


def parse_records_corrupt_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed fields plus ``corrupt``: the value does not fit the reader schema."""
    return records.parse_records(product_messages(spark, tables_dir), with_corrupt=True)


def flatten_records_keyed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed fields with the message key kept as text."""
    return records.flatten_records(product_messages(spark, tables_dir))


def serialize_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed event written back as one compact JSON object."""
    parsed = parsed_events(messages(spark, tables_dir))
    return records.serialize_records(parsed).select("topic", "partition", "offset", "json")


def cast_price_double_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price parsed as the nearest double instead of a 32-bit float."""
    parsed = records.parse_records(product_messages(spark, tables_dir), price_type="double")
    return parsed.select("topic", "partition", "offset", "price")


def render_content_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The title-cased sentence of every product event."""
    return rendered(parsed_events(messages(spark, tables_dir))).select("topic", "partition", "offset", "content")


def embed_content_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hashing embedding of every rendered product sentence."""
    docs = documents(parsed_events(messages(spark, tables_dir)), HashingEmbedder())
    return docs.select("topic", "partition", "offset", "vector")


def unwrap_payloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of the mixed topic normalised to plain record text."""
    upd = records.only_topic(messages(spark, tables_dir), UPDATES_TOPIC)
    return records.unwrap_payloads(upd).select("topic", "partition", "offset", "payload")


def decode_framed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry-framed messages split into magic byte check, schema id, body and fields."""
    return records.decode_framed(messages(spark, tables_dir, FRAMED_TOPIC_TABLE))


def decode_framed_avro_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Avro messages as product fields, each read under its own registry schema.

    The registry holds a few schemas per topic, so its table goes to every task.
    """
    registry = read_table(spark, tables_dir, REGISTRY_TABLE).select("schema_id", "schema").dropna()
    return records.decode_framed_avro(messages(spark, tables_dir, AVRO_TOPIC_TABLE),
                                      {r["schema_id"]: r["schema"] for r in registry.collect()})


def preview_rows_job(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first 20 distinct product_events messages in log order, parsed.

    Only a head of the log is read in order (a top-k per task, no shuffle of
    the archive); it widens only when redelivered copies leave fewer than
    ``n`` distinct messages in it.
    """
    head = records.distinct_head(product_messages(spark, tables_dir), n, ["partition", "offset"],
                                 ["topic", "partition", "offset"], run_dir(spark, "preview"))
    return records.preview_rows(records.parse_records(head), n, ["partition", "offset"])


# ---------------------------------------------------------------- ingest

def ingest_batch_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Embed every product_events message and append the documents to the collection at ``target`` (else a new one)."""
    return by_message(ingest_messages(messages(spark, tables_dir), target or collection_dir(spark, "ingest-batch")))


def unwrapped_updates(archive: DataFrame) -> DataFrame:
    """Records of the mixed topic, whose values may be double-encoded or wrapped."""
    updates = records.only_topic(archive, UPDATES_TOPIC)
    return records.parse_records(updates, text=J.unwrap_payload(updates, J.as_text("value")))


def ingest_mixed_topic_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Embed the mixed topic after unwrapping double-encoded and wrapped values; append to the collection at ``target``."""
    docs = documents(unwrapped_updates(messages(spark, tables_dir)), HashingEmbedder())
    return by_message(store_documents(docs, target or collection_dir(spark, "ingest-mixed"), DEFAULT_MODEL_ID))


def ingest_framed_topic_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Strip frames, embed JSON bodies into the collection at ``target``, and set bad frames aside with their bytes."""
    out = run_dir(spark, "ingest-framed")
    framed = records.split_frames(messages(spark, tables_dir, FRAMED_TOPIC_TABLE))
    accepted = F.col("framed") & records.body_is_object(framed, F.col("body"))
    staged = framed.withColumn("accepted", accepted)
    staged.where(~F.col("accepted")).select("topic", "partition", "offset", "key", "value", "timestamp") \
        .write.mode("append").parquet(os.path.join(out, "dead_letters"))
    good = staged.where(F.col("accepted"))
    parsed = records.parse_records(good, text=F.col("body"), keep=("topic", "partition", "offset", "schema_id"))
    stored = store_documents(documents(parsed, HashingEmbedder()), target or os.path.join(out, "collection"), DEFAULT_MODEL_ID, ("schema_id",))
    return by_message(stored, ("schema_id",))


# ---------------------------------------------------------------- validation

def validated_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_records(product_messages(spark, tables_dir))


def validate_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product_events message with ``valid`` and all its reasons."""
    return validated_messages(spark, tables_dir).select("topic", "partition", "offset", "valid", "reasons")


def error_policy_skip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only valid product_events messages, parsed; the rest leave no trace."""
    kept = quality.apply_error_policy(validated_messages(spark, tables_dir), "skip")
    return records.parse_records(kept)


def error_policy_fail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All product_events messages parsed, or an error naming an invalid one before any row is returned."""
    checked = quality.apply_error_policy(validated_messages(spark, tables_dir), "fail")
    return records.parse_records(checked)


def route_dead_letters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write valid parsed rows and dead letters to two outputs; return the dead letters.

    Validation runs once: the validated rows are written to a staging table that
    is partitioned by ``valid``, so each output reads only its own part.
    """
    out = run_dir(spark, "route-dead-letters")
    staging = os.path.join(out, "_validated")
    checked = validated_messages(spark, tables_dir)
    checked.write.partitionBy("valid").parquet(staging)
    validated = spark.read.schema(checked.schema).parquet(staging)
    valid, dead = quality.route_dead_letters(validated)
    records.parse_records(valid).write.parquet(os.path.join(out, "valid"))
    dead.write.parquet(os.path.join(out, "dead_letters"))
    return spark.read.parquet(os.path.join(out, "dead_letters")).select(
        "topic", "partition", "offset", "key", "value", "timestamp", "reasons")


def publish_dead_letters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead letters as messages of the dead-letter topic, reasons in headers."""
    out = os.path.join(run_dir(spark, "publish-dead-letters"), "topic")
    dead = quality.dead_letters(validated_messages(spark, tables_dir))
    msgs = quality.dead_letter_headers(dead, topic=f"{PRODUCT_TOPIC}{quality.DEAD_LETTER_TOPIC_SUFFIX}")
    publish_topic(msgs, out)
    return spark.read.parquet(out)


def validation_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product_events partition: rows, messages, redeliveries, valid and invalid.

    Validation is a narrow projection, so it runs before any shuffle; only the
    position and the verdict move when copies are collapsed, never the payload.
    """
    verdicts = validated_messages(spark, tables_dir).select("topic", "partition", "offset", "valid")
    copies = verdicts.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"), F.any_value("valid").alias("valid"))
    return archive.validation_summary(copies)


def _distinct_valid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = quality.apply_error_policy(validated_messages(spark, tables_dir), "skip")
    parsed = records.parse_records(valid, keep=("topic", "partition", "offset", "timestamp"))
    slim = parsed.select("store_id", "product_id", "count", "price", "partition", "offset", "timestamp")
    return slim.dropDuplicates(["partition", "offset"])


def product_price_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods for which each price of a product held in a store, by valid events."""
    events = materialize(_distinct_valid_events(spark, tables_dir), "valid-events")
    return value_periods(events, ["store_id", "product_id"], "price", ["timestamp", "partition", "offset"])


def latest_product_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (store_id, product_id): the newest valid event and how many valid events it has.

    Messages are validated and parsed where they are read; only the few columns
    of the answer are shuffled, first to collapse redelivered copies and then
    per product (partially aggregated, so a hot product is reduced per task).
    """
    from shelfsearch.operators.collection import latest_per_key
    return latest_per_key(_distinct_valid_events(spark, tables_dir), ["store_id", "product_id"], ["timestamp", "partition", "offset"],
                          ["count", "price", "partition", "offset", "timestamp"], count_as="n_events")


# ---------------------------------------------------------------- archive health

def dedupe_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive with redelivered copies removed."""
    return archive.dedupe_messages(messages(spark, tables_dir))


def offset_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offset bounds, gaps, redeliveries and late messages."""
    return archive.offset_gaps(messages(spark, tables_dir))


def checkpoint_lag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product_events partition: last committed offset and messages still pending."""
    checkpoints = read_table(spark, tables_dir, "stream_checkpoints")
    return archive.checkpoint_lag(messages(spark, tables_dir), checkpoints, PRODUCT_TOPIC, CHECKPOINT_NAME)



# ---------------------------------------------------------------- SQL statements of the same results
# DuckDB SQL over the tables registered as views under their names; tests run
# them beside the Spark jobs and compare the rows.

ARCHIVE_ROWS_SQL = """
select key, value, topic, "partition", "offset", "timestamp", timestampType from product_messages
"""

DECODED_MESSAGES_SQL = """
select topic, "partition", "offset", decode(key) as key_text, decode(value) as value_text from product_messages
"""

DISTINCT_MESSAGES_SQL = """
select distinct key, value, topic, "partition", "offset", "timestamp", timestampType from product_messages
"""

OFFSET_GAPS_SQL = """
with d as (
  select topic, "partition", "offset", min("timestamp") as ts, count(*) as c
  from product_messages group by all),
w as (
  select *, max(ts) over (partition by topic, "partition" order by "offset"
                          rows between unbounded preceding and 1 preceding) as prior
  from d)
select topic, "partition", min("offset") as min_offset, max("offset") as max_offset,
       count(*) as n_distinct, max("offset") - min("offset") + 1 - count(*) as missing,
       sum(c - 1)::bigint as n_repeated, count(*) filter (where ts < prior) as n_late
from w group by all
"""

PRICE_PERIODS_SQL = f"""
with v as (select distinct "partition", "offset" from ({VALIDATION_SQL}) where valid),
t as (select distinct "partition", "offset", "timestamp" from product_messages where topic = 'product_events'),
e as (select distinct p.store_id, p.product_id, p.price, t."timestamp" as ts, p."partition" as pt, p."offset" as o
      from ({PARSED_SQL}) p join v using ("partition", "offset") join t using ("partition", "offset")),
c as (select *, lag(price) over k is distinct from price or row_number() over k = 1 as starts from e
      window k as (partition by store_id, product_id order by ts, pt, o)),
n as (select *, sum(starts::int) over (partition by store_id, product_id order by ts, pt, o) as period from c),
g as (select store_id, product_id, period::int as period, min(price) as price, min(ts) as valid_from, count(*) as n_events
      from n group by all)
select store_id, product_id, period, price, valid_from,
       lead(valid_from) over (partition by store_id, product_id order by period) as valid_to, n_events
from g
"""

CHECKPOINT_LAG_SQL = """
with c as (
  select "partition", arg_max(next_offset, batch_id) as resume_offset, max(batch_id) as last_batch_id
  from stream_checkpoints where checkpoint = 'ingest-product-events' and topic = 'product_events' group by all),
m as (select distinct "partition", "offset" from product_messages where topic = 'product_events')
select m."partition", c.resume_offset, c.last_batch_id, max(m."offset") as max_offset,
       count(*) filter (where c.resume_offset is null or m."offset" >= c.resume_offset) as pending
from m left join c on m."partition" = c."partition"
group by m."partition", c.resume_offset, c.last_batch_id
"""
