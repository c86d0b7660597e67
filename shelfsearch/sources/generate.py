"""Synthetic product events, from a record spec or derived from another table.

Values come from MD5 hashes of (seed, field, id), so a record depends only on
its id and never on partitioning or task order: any cluster layout produces
the same table, and a retried task rewrites identical rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsearch.functions.hashing import md5_prefix_int, pick
from shelfsearch.spec import PRODUCT_SPEC, PRODUCT_TOPIC, RecordSpec


def _draw(seed: int, name: str, ident: Column) -> Column:
    return md5_prefix_int(F.concat(F.lit(f"{seed}:{name}:"), ident.cast("string")))


def generate_records(ids: DataFrame, id_col: str = "event_id", spec: RecordSpec = PRODUCT_SPEC,
                     seed: int = 0, profile: str = "contract") -> DataFrame:
    """One record per id: every field drawn uniformly from its range or value list.

    ``profile="contract"`` keeps all fields inside the contract; ``"loose"``
    uses the looser producer's numeric ranges (prices in cents).
    """
    ident = F.col(id_col)
    cols = [ident.alias(id_col)]
    for f in spec.fields:
        lo, hi = (spec.loose.get(f.name, (f.low, f.high)) if profile == "loose" else (f.low, f.high))
        h = _draw(seed, f.name, ident)
        if f.kind == "int":
            c = (F.lit(int(lo)) + F.pmod(h, F.lit(int(hi) - int(lo) + 1))).cast("int")
        elif f.kind == "price":
            cents_lo, cents_hi = int(round(lo * 100)), int(round(hi * 100))
            c = ((F.lit(cents_lo) + F.pmod(h, F.lit(cents_hi - cents_lo + 1))) / F.lit(100.0)).cast("float")
        else:
            c = pick(f.values, h)
        cols.append(c.alias(f.name))
    return ids.select(*cols)


def derive_product_events(events: DataFrame, spec: RecordSpec = PRODUCT_SPEC) -> DataFrame:
    """Stand-in product events and their message envelope, one per ``events`` row.

    store_id = user_id % 50 + 1; product_id = 140764 + h('product_id:' + event_id) % 2000;
    count = h('count:' + event_id) % 25 + 1; price = value as float; each string
    field F is item h(F + ':' + product_id) % n of its value list. The envelope
    has key = event_id as text, offset = event_id, partition 0, and the event time
    read as UTC.
    """
    eid = F.col("event_id")
    product = (F.lit(140764) + F.pmod(md5_prefix_int(F.concat(F.lit("product_id:"), eid.cast("string"))),
                                      F.lit(2000))).cast("int")
    base = events.select(
        eid.alias("event_id"),
        (F.pmod(F.col("user_id"), F.lit(50)) + 1).cast("int").alias("store_id"),
        product.alias("product_id"),
        (F.pmod(md5_prefix_int(F.concat(F.lit("count:"), eid.cast("string"))), F.lit(25)) + 1).cast("int").alias("count"),
        F.col("value").cast("float").alias("price"),
        F.col("ts"))
    strings = {}
    for f in spec.fields:
        if f.kind == "string":
            h = md5_prefix_int(F.concat(F.lit(f"{f.name}:"), F.col("product_id").cast("string")))
            strings[f.name] = pick(f.values, h)
    # Put together from day and time of day, so that no time zone of the session takes part.
    ts = F.col("ts").cast("timestamp_ntz")
    seconds = F.unix_date(ts.cast("date")) * F.lit(86_400) + F.hour(ts) * 3600 + F.minute(ts) * 60
    utc = F.timestamp_micros(((seconds + F.date_part(F.lit("SECOND"), ts)) * 1_000_000).cast("long"))
    return base.withColumns(strings).select(
        "event_id", *spec.names,
        F.col("event_id").cast("string").alias("key"), F.col("event_id").alias("offset"),
        F.lit(0).alias("partition"), F.lit(PRODUCT_TOPIC).alias("topic"), utc.alias("timestamp"))


def as_messages(records: DataFrame, spec: RecordSpec = PRODUCT_SPEC) -> DataFrame:
    """Records with an envelope as topic messages: JSON value, text key, timestampType 0."""
    from shelfsearch.functions.json import record_json
    return records.select(
        F.encode(F.col("key"), "UTF-8").alias("key"), F.encode(record_json(spec), "UTF-8").alias("value"),
        "topic", "partition", "offset", "timestamp", F.lit(0).alias("timestampType"))
