"""Dead-letter jobs (monitoring, alerts, replay) and event generation jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsearch.functions.json import record_json
from shelfsearch.operators import quality
from shelfsearch.operators.drift import THRESHOLD, day_summaries, field_drift
from shelfsearch.operators.embedding import HashingEmbedder
from shelfsearch.operators.records import parse_records
from shelfsearch.operators.spelling import misspelt_fields, with_repairs
from shelfsearch.plans.ingest import documents, store_documents
from shelfsearch.plans.topic_jobs import validated_messages
from shelfsearch.sources.generate import derive_product_events, generate_records
from shelfsearch.sources.tables import materialize, read_table, run_dir
from shelfsearch.spec import DEFAULT_MODEL_ID, POSITION, PRODUCT_FIELDS

ALERT_THRESHOLD = 100


def dead_letter_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dead_letters")


def monitor_dead_letters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per topic and reason, with first and last failure time."""
    return quality.monitor_dead_letters(dead_letter_table(spark, tables_dir))


def dead_letter_backlog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead letters per topic and reason that still wait for a replay or failed it."""
    return quality.dead_letter_backlog(dead_letter_table(spark, tables_dir), read_table(spark, tables_dir, "replay_results"))


def dead_letter_alerts_job(spark: SparkSession, tables_dir: str, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Per topic, reason and UTC day: letters, and an alert when over the threshold.

    Flagged groups are also written as alert records to an alerts folder.
    """
    alerts = quality.dead_letter_alerts(dead_letter_table(spark, tables_dir), threshold)
    path = os.path.join(run_dir(spark, "dead-letter-alerts"), "alerts")
    alerts.write.parquet(path)
    stored = spark.read.parquet(path)
    stored.where(F.col("alert")).write.parquet(os.path.join(os.path.dirname(path), "flagged"))
    return stored


def replay_dead_letters_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Repair and revalidate rejected messages; recovered ones go on to ingest.

    Recovered records are embedded and appended to the collection at ``target``; those
    still dead are written back as dead letters with their attempt raised by one.
    """
    out = run_dir(spark, "replay-dead-letters")
    replayed_path = os.path.join(out, "replayed")
    quality.replay_dead_letters(dead_letter_table(spark, tables_dir)).write.parquet(replayed_path)
    replayed = spark.read.parquet(replayed_path)
    recovered = replayed.where(F.col("status") == "recovered").select("topic", "partition", "offset", *PRODUCT_FIELDS)
    store_documents(documents(recovered, HashingEmbedder()), target or os.path.join(out, "collection"), DEFAULT_MODEL_ID)
    quality.still_dead_letters(replayed).write.parquet(os.path.join(out, "dead_letters"))
    return replayed.select("topic", "partition", "offset", "status", "reasons", *PRODUCT_FIELDS)


def repair_misspelt_events_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Every misspelt value of rejected product events, with the allowed value that repairs it, if one is near enough.

    Events that the repairs make valid are appended to the collection at ``target``; the
    others go to the dead letters with their bytes and reasons.
    """
    out = run_dir(spark, "repair-misspelt")
    rejected = materialize(validated_messages(spark, tables_dir).where("not valid").dropDuplicates(POSITION), "rejected")
    repairs = materialize(misspelt_fields(rejected), "repairs")
    repaired = materialize(with_repairs(parse_records(rejected, keep=POSITION), repairs), "repaired")
    checked = quality.validate_records(repaired, text=record_json()).where("valid").drop("reasons", "valid")
    store_documents(documents(checked, HashingEmbedder()), target or os.path.join(out, "collection"), DEFAULT_MODEL_ID)
    recovered = checked.select(*POSITION, F.lit("recovered").alias("status"))
    tried = repairs.join(recovered, POSITION, "left").withColumn("status", F.coalesce("status", F.lit("dead")))
    dead = rejected.join(tried.where("status = 'dead'").select(POSITION).distinct(), POSITION, "left_semi")
    quality.dead_letters(dead).write.parquet(os.path.join(out, "dead_letters"))
    return tried.select("partition", "offset", "field", "original", "repaired", "distance", "status")


def monitor_field_drift_job(spark: SparkSession, tables_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Per day and field: how far the values of valid product events are from those of all earlier days."""
    valid = quality.apply_error_policy(validated_messages(spark, tables_dir), "skip")
    events = parse_records(valid, keep=(*POSITION, "timestamp")).dropDuplicates(POSITION)
    return field_drift(materialize(day_summaries(events), "day-summaries"), threshold)


def derive_product_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in product events and their envelope, derived from the shared events table."""
    return derive_product_events(read_table(spark, tables_dir, "events"))


def generate_product_events_job(spark: SparkSession, tables_dir: str, seed: int = 42,
                                profile: str = "contract") -> DataFrame:
    """Synthetic product events, one per events row, from the record spec."""
    ids = read_table(spark, tables_dir, "events").select("event_id")
    return generate_records(ids, seed=seed, profile=profile)


# DuckDB SQL of the same results, over the tables registered as views.
LETTER_REASONS_SQL = """
with r as (
  select topic, "partition", "offset", failed_at,
         list_distinct(list_transform(list_filter(coalesce(reasons, []), lambda x: x is not null),
                                      lambda x: lower(trim(x)))) as rs
  from dead_letters)
select topic, case when len(rs) = 0 then ['unrecorded'] else rs end as rs, "partition", "offset", failed_at from r
"""

DEAD_LETTER_COUNTS_SQL = f"""
with r as ({LETTER_REASONS_SQL}), e as (select topic, unnest(rs) as reason, "partition", "offset", failed_at from r)
select topic, reason, count(*) as n_letters, count(distinct ("partition", "offset")) as n_messages,
       min(failed_at) as first_failed_at, max(failed_at) as last_failed_at
from e group by all
"""

DEAD_LETTER_ALERTS_SQL = f"""
with r as ({LETTER_REASONS_SQL}), e as (select topic, unnest(rs) as reason, failed_at from r)
select topic, reason, (failed_at at time zone 'UTC')::date as day, count(*) as n_letters,
       count(*) > {ALERT_THRESHOLD} as alert
from e group by all
"""

DERIVED_EVENTS_SQL = """
with b as (
  select event_id, (user_id % 50 + 1)::int as store_id,
         (140764 + ('0x' || substr(md5('product_id:' || event_id), 1, 8))::bigint % 2000)::int as product_id,
         (('0x' || substr(md5('count:' || event_id), 1, 8))::bigint % 25 + 1)::int as count,
         value::float as price, ts, row_number() over () as rid
  from events),
h as (select *, ('0x' || substr(md5(f || ':' || product_id), 1, 8))::bigint as x from b,
      (select unnest(['size','ageGroup','gender','season','fashionType','brandName','baseColor','articleType']) as f))
select event_id, store_id, product_id, count, price,
  max(case when f = 'size' then ['petite','small','medium','large','extra large'][x % 5 + 1] end) as size,
  max(case when f = 'ageGroup' then ['adult','child','infant'][x % 3 + 1] end) as ageGroup,
  max(case when f = 'gender' then ['male','female'][x % 2 + 1] end) as gender,
  max(case when f = 'season' then ['spring','summer','fall','winter'][x % 4 + 1] end) as season,
  max(case when f = 'fashionType' then ['core','casual','business casual','fashion','formal'][x % 5 + 1] end) as fashionType,
  max(case when f = 'brandName' then ['Norvale','Quillfen','Brastow','Ostrava Line','Kelmira','Vantrel','Duskmoor',
      'Pellago','Sarnwick','Ilvento','Carrow & Finch','Tesselby'][x % 12 + 1] end) as brandName,
  max(case when f = 'baseColor' then ['black','white','pink','red','green','blue','purple'][x % 7 + 1] end) as baseColor,
  max(case when f = 'articleType' then ['shorts','pants','shirt','socks','shoes','belt','jacket','sweater','gloves',
      'sandals','boots','hat'][x % 12 + 1] end) as articleType,
  event_id::varchar as key, event_id as "offset", 0 as "partition", 'product_events' as topic,
  (ts at time zone 'UTC') as "timestamp"
from h group by rid, event_id, store_id, product_id, count, price, ts
"""


def _draw_sql(seed: int, name: str) -> str:
    return f"('0x' || substr(md5('{seed}:{name}:' || event_id), 1, 8))::bigint"


def generated_sql(seed: int = 42, profile: str = "contract") -> str:
    """The generator's rule in SQL: each field from md5('seed:field:event_id')."""
    from shelfsearch.spec import PRODUCT_SPEC
    cols = ["event_id"]
    for f in PRODUCT_SPEC.fields:
        lo, hi = (PRODUCT_SPEC.loose.get(f.name, (f.low, f.high)) if profile == "loose" else (f.low, f.high))
        h = _draw_sql(seed, f.name)
        if f.kind == "int":
            cols.append(f"({int(lo)} + {h} % {int(hi) - int(lo) + 1})::int as {f.name}")
        elif f.kind == "price":
            a, b = int(round(lo * 100)), int(round(hi * 100))
            cols.append(f"(({a} + {h} % {b - a + 1}) / 100.0)::float as {f.name}")
        else:
            vals = ", ".join("'" + v.replace("'", "''") + "'" for v in f.values)
            cols.append(f"[{vals}][{h} % {len(f.values)} + 1] as \"{f.name}\"")
    return f"select {', '.join(cols)} from events"


GENERATED_SQL = generated_sql()
