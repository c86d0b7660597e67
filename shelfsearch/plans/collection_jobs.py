"""Collection jobs: audits, duplicates, compaction, re-embedding, upserts, publishing."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsearch.functions import json as J
from shelfsearch.functions.text import normalise_tag, render_sentence
from shelfsearch.operators import collection as coll_ops
from shelfsearch.operators import quality, records
from shelfsearch.operators.embedding import HashingEmbedder, embed_column, embed_text
from shelfsearch.operators.enrich import TAGS_LABEL, enrich_content, product_keywords
from shelfsearch.plans import topic_jobs
from shelfsearch.plans.ingest import by_message, documents, ingest_documents, store_documents, stored_layout
from shelfsearch.sinks.files import append_collection, latest_version, publish_topic, write_version
from shelfsearch.sinks.merged import merge, read_merged
from shelfsearch.sources.tables import collection_dir, materialize, read_table, run_dir, spread
from shelfsearch.plans import topic_sql
from shelfsearch.plans.topic_sql import VALID_RECORDS_SQL, hash_vector_expr
from shelfsearch.spec import DEFAULT_MODEL_ID, PRODUCT_FIELDS, PRODUCT_SPEC

KEYS = ["store_id", "product_id"]
COLLECTION_COLUMNS = ["doc_id", *PRODUCT_FIELDS, "content", "vector", "model_id",
                      "source_topic", "source_partition", "source_offset"]


def collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_collection")


def collection_vector_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored documents whose vector cannot be searched or looks wrong, with every problem."""
    return coll_ops.collection_vector_audit(collection(spark, tables_dir))


def collection_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source messages stored in the collection more than once."""
    return coll_ops.collection_duplicates(collection(spark, tables_dir))


def compact_collection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collection rewritten as a new version with one document per source message."""
    compacted = coll_ops.compact_collection(collection(spark, tables_dir))
    path = write_version(compacted, os.path.join(run_dir(spark, "compact"), "collection"), 1)
    return spark.read.parquet(path)


def reembed_collection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored text embedded again with the hashing model, written as a new version."""
    emb = HashingEmbedder()
    coll = spread(collection(spark, tables_dir).select("doc_id", "content"))
    out = embed_text(coll, emb, input="content").withColumn("model_id", F.lit(emb.model_id))
    path = write_version(out.select("doc_id", "model_id", "vector"),
                         os.path.join(run_dir(spark, "reembed"), "collection"), 2)
    return spark.read.parquet(path)


def append_collection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existing documents untouched plus one new document per product_events message.

    New doc ids start above the greatest existing id, so they never collide.
    """
    target = os.path.join(run_dir(spark, "append-collection"), "collection")
    existing = collection(spark, tables_dir).select(*COLLECTION_COLUMNS)
    append_collection(existing, target)
    start = spark.read.parquet(target).agg(F.max("doc_id")).first()[0] or 0
    docs = ingest_documents(topic_jobs.messages(spark, tables_dir), HashingEmbedder())
    new = docs.select(
        (F.lit(start + 1) + F.monotonically_increasing_id()).alias("doc_id"), *PRODUCT_FIELDS, "content", "vector",
        F.lit(DEFAULT_MODEL_ID).alias("model_id"), F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))
    append_collection(new, target)
    return spark.read.parquet(target).select(*COLLECTION_COLUMNS)


def newest_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest valid event of each store and product, with its position and time."""
    valid = quality.apply_error_policy(topic_jobs.validated_messages(spark, tables_dir), "skip")
    parsed = records.parse_records(valid, keep=("topic", "partition", "offset", "timestamp"))
    return coll_ops.latest_per_key(parsed, KEYS, ["timestamp", "partition", "offset"], [c for c in parsed.columns if c not in KEYS])


#: What orders the rows of a product: time, changes before stored rows of the same time, then position or id.
_ORDER = {"_time": "as_of", "_prio": "(origin = 'change')::int", "_tb1": "case when origin = 'change' then source_partition else doc_id end",
          "_tb2": "case when origin = 'change' then source_offset else 0 end"}


def _ordered(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: F.expr(rule) for name, rule in _ORDER.items()})


def upsert_documents(changes: DataFrame, root: str, embedder=None) -> list[int]:
    """Merge documents into the collection at ``root`` so that each store and product keeps its newest one.

    ``changes`` has the stored columns, ``origin`` and ``as_of`` (its time). Those that
    aren't newer than what is stored are left out, so repeated changes write nothing.
    Only documents that win and have no vector yet are embedded. New documents get ids
    above all others. Returns the rewritten buckets.
    """
    spark, embedder = changes.sparkSession, embedder or HashingEmbedder()
    stored = read_merged(spark, root)
    if stored is not None:
        newest = _ordered(stored).select(*KEYS, F.struct(*_ORDER).alias("_stored"))
        changes = (_ordered(changes).join(newest, KEYS, "left").where(F.col("_stored").isNull() | (F.struct(*_ORDER) > F.col("_stored")))
                   .select(changes.columns))
    greatest = (changes if stored is None else stored).agg(F.max("doc_id")).first()[0] or 0

    def resolve(before: DataFrame | None, new: DataFrame) -> DataFrame:
        columns = new.columns
        before = new.limit(0) if before is None else before
        won = coll_ops.upsert_latest(_ordered(before.select(columns)), _ordered(new), KEYS).select(columns)
        lacking = F.col("vector").isNull() & (F.col("origin") == "change")
        made = won.withColumn("_made", embed_column(F.when(lacking, F.col("content")), embedder))
        return made.withColumns({"vector": F.coalesce("vector", "_made"), "doc_id": F.coalesce(
            "doc_id", F.lit(greatest + 1) + F.monotonically_increasing_id())}).drop("_made")
    return merge(changes, root, KEYS, resolve)


def upsert_collection_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge valid events into the collection at ``target`` so each store and product keeps its newest document.

    A new target starts from the stored product collection. Running the job again changes nothing.
    """
    root = target or collection_dir(spark, "upsert")
    events = newest_events(spark, tables_dir).withColumns(
        {"content": render_sentence(), "vector": F.lit(None).cast("array<float>"), "doc_id": F.lit(None).cast("long")})
    changes = stored_layout(events, DEFAULT_MODEL_ID, ("timestamp",)).withColumnRenamed("timestamp", "as_of").withColumn("origin", F.lit("change"))
    if read_merged(spark, root) is None:
        changes = changes.unionByName(collection(spark, tables_dir).withColumns({"as_of": F.col("ingested_at"), "origin": F.lit("current")}))
    upsert_documents(changes, root)
    return read_merged(spark, root).select("store_id", "product_id", "origin", F.when(F.col("origin") == "current", F.col("doc_id")).alias("doc_id"),
                                           "source_partition", "source_offset")


def publish_topic_job(spark: SparkSession, tables_dir: str, topic: str = "product_events_replay") -> DataFrame:
    """Stored documents published back as keyed JSON messages."""
    docs = collection(spark, tables_dir)
    msgs = docs.select(F.encode(F.col("doc_id").cast("string"), "UTF-8").alias("key"),
                       F.encode(J.record_json(), "UTF-8").alias("value"), F.lit(topic).alias("topic"))
    out = os.path.join(run_dir(spark, "publish-topic"), "topic")
    publish_topic(msgs, out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- enrichment

def product_keywords_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normalised, sorted set of tags of every product."""
    return product_keywords(read_table(spark, tables_dir, "product_tags"))


def enrich_content_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rendered product sentence with the product's keywords appended."""
    parsed = topic_jobs.parse_records_job(spark, tables_dir)
    keywords = product_keywords(read_table(spark, tables_dir, "product_tags"))
    return enrich_content(parsed, keywords).select("topic", "partition", "offset", "content", "enriched")


def stale_documents(docs: DataFrame, tags: DataFrame) -> DataFrame:
    """Stored documents whose product has a usable tag that is newer than the document, with the tags as ``keywords`` and the newest tag's time."""
    usable = tags.where(F.length(normalise_tag(F.col("tag"))) > 0)
    newest = usable.groupBy("store_id", "product_id").agg(F.max("updated_at").alias("_tagged_at"))
    tagged = newest.join(product_keywords(tags), ["store_id", "product_id"])
    return docs.join(tagged, ["store_id", "product_id"]).where("_tagged_at > ingested_at").drop("n_keywords")


def refresh_enriched_documents_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Render, enrich and embed anew the documents whose product got tags since; the other documents stay as they are.

    The collection is written as a new version under ``root``; if that holds one, the newest is refreshed.
    """
    root = root or os.path.join(run_dir(spark, "refresh-enriched"), "collection")
    path = latest_version(spark, root)
    docs = spark.read.parquet(path) if path else collection(spark, tables_dir)
    tags = read_table(spark, tables_dir, "product_tags")
    stale = stale_documents(docs, tags)
    sentence = F.concat(render_sentence(), F.lit(TAGS_LABEL), F.array_join("keywords", ", "))
    model = HashingEmbedder()
    made = embed_text(stale.withColumn("content", sentence), model).withColumns(
        {"model_id": F.lit(model.model_id), "ingested_at": F.greatest(F.current_timestamp(), F.col("_tagged_at"))})
    fresh = materialize(made.select(docs.columns), "refreshed")
    kept = docs.join(fresh.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    write_version(kept.unionByName(fresh), root, int(path.split("version=")[1].split("/")[0]) + 1 if path else 1)
    return fresh.select("doc_id", "content", "vector", "model_id")


def ingest_enriched_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Ingest with each sentence enriched by keywords before embedding; appended to the collection at ``target``."""
    parsed = topic_jobs.parse_records_job(spark, tables_dir)
    keywords = product_keywords(read_table(spark, tables_dir, "product_tags"))
    enriched = enrich_content(parsed, keywords).drop("content")
    docs = documents(enriched, HashingEmbedder(), content=F.col("enriched"))
    return by_message(store_documents(docs, target or collection_dir(spark, "ingest-enriched"), DEFAULT_MODEL_ID))


# ---------------------------------------------------------------- SQL statements of the same results
# DuckDB SQL over the tables registered as views under their names.

REPEATED_SOURCES_SQL = """
select source_topic, source_partition, source_offset, count(*) as n_docs, list_sort(list(doc_id)) as doc_ids,
       min(ingested_at) as first_ingested_at, max(ingested_at) as last_ingested_at
from product_collection group by all having count(*) >= 2
"""

COMPACTED_COLLECTION_SQL = """
select * exclude (rn) from (
  select *, row_number() over (partition by source_topic, source_partition, source_offset
                               order by ingested_at, doc_id) as rn
  from product_collection) where rn = 1
"""

VECTOR_PROBLEMS_SQL = """
with p as (
  select doc_id, list_sort(list_filter([
    case when vector is null then 'null_vector' end,
    case when vector is not null and len(vector) = 0 then 'empty_vector' end,
    case when vector is not null and len(vector) > 0 and len(vector) <> 64 then 'wrong_width' end,
    case when model_id is distinct from 'hash-embed-64' then 'model_mismatch' end,
    case when vector is not null and len(list_filter(vector, lambda x: x is null or isnan(x))) > 0 then 'nan_element' end,
    case when vector is not null and len(vector) = 64
              and len(list_filter(vector, lambda x: x is null or isnan(x) or isinf(x))) = 0
              and abs(sqrt(list_sum(list_transform(vector, lambda x: x::double * x::double))) - 1) > 0.001
         then 'not_unit' end], lambda c: c is not null)) as problems
  from product_collection)
select doc_id, problems from p where len(problems) > 0
"""

_SPACE = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

PRODUCT_KEYWORDS_SQL = f"""
with t as (
  select distinct store_id, product_id, lower(regexp_replace(tag, '^{_SPACE}+|{_SPACE}+$', '', 'g')) as tag
  from product_tags)
select store_id, product_id, list_sort(list(tag)) as keywords, count(*)::int as n_keywords
from t where tag is not null and length(tag) > 0 group by all
"""


REEMBEDDED_SQL = f"""
select doc_id, 'hash-embed-64' as model_id, {hash_vector_expr('content')} as vector from product_collection
"""


def _json_part(name: str, kind: str) -> str:
    if kind == "string":
        return f"""case when "{name}" is not null then '"{name}":' || to_json("{name}") end"""
    return f"""case when "{name}" is not null then '"{name}":' || "{name}"::varchar end"""


PUBLISHED_SQL = f"""
select encode(doc_id::varchar) as key,
       encode('{{' || array_to_string(list_filter([{', '.join(_json_part(f.name, f.kind) for f in PRODUCT_SPEC.fields)}],
                                                  lambda x: x is not null), ',') || '}}') as value,
       'product_events_replay' as topic
from product_collection
"""

_KEYWORDS = PRODUCT_KEYWORDS_SQL

ENRICHED_SQL = f"""
with p as (select * from ({topic_sql.PARSED_SQL})),
c as (select *, {topic_sql.sentence_expr()} as content from p),
k as ({_KEYWORDS})
select c.topic, c."partition", c."offset", c.content,
       case when k.keywords is not null and len(k.keywords) > 0
            then c.content || ' , Tags: ' || array_to_string(k.keywords, ', ') else c.content end as enriched
from c left join k on c.store_id = k.store_id and c.product_id = k.product_id
"""

_VALID_TIMED = VALID_RECORDS_SQL.replace('select topic, "partition", "offset",',
                                         'select topic, "partition", "offset", "timestamp",', 1)

UPSERTED_SQL = f"""
with cur as (select store_id, product_id, 'current' as origin, doc_id, source_partition, source_offset,
                    ingested_at as t, 0 as prio, doc_id as tb1, 0::bigint as tb2 from product_collection),
ch as (select store_id, product_id, 'change' as origin, null::bigint as doc_id, "partition" as source_partition,
              "offset" as source_offset, "timestamp" as t, 1 as prio, "partition"::bigint as tb1, "offset" as tb2
       from ({_VALID_TIMED})),
u as (select * from cur union all select * from ch),
r as (select *, row_number() over (partition by store_id, product_id order by t desc, prio desc, tb1 desc, tb2 desc)
             as rn from u where store_id is not null and product_id is not null)
select store_id, product_id, origin, doc_id, source_partition, source_offset from r where rn = 1
union all
select store_id, product_id, origin, doc_id, source_partition, source_offset from cur
where store_id is null or product_id is null
"""

ENRICHED_DOCUMENTS_SQL = f"""
with p as (select * from ({topic_sql.PARSED_SQL})),
c as (select *, {topic_sql.sentence_expr()} as content from p),
k as ({_KEYWORDS}),
e as (select c.*, case when k.keywords is not null and len(k.keywords) > 0
                       then c.content || ' , Tags: ' || array_to_string(k.keywords, ', ') else c.content end as enriched
      from c left join k on c.store_id = k.store_id and c.product_id = k.product_id)
select topic, "partition", "offset", {topic_sql.FIELDS}, enriched as content,
       {hash_vector_expr('enriched')} as vector from e
"""
