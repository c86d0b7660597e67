"""Message-to-record operators: decode, parse, flatten, serialise, unwrap, unframe.

The record operators are narrow projections: no shuffle, one output row per
input row, and the same code serves a batch DataFrame and a stream. Only the
preview helpers order rows.
"""

from __future__ import annotations

from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from shelfsearch.functions import json as J
from shelfsearch.functions.avro import body_reader
from shelfsearch.spec import PRODUCT_SPEC, RecordSpec

PARSED = "_record"


def only_topic(df: DataFrame, topic: str) -> DataFrame:
    """Messages of one topic (pushed to the scan as a filter)."""
    return df.where(F.col("topic") == topic)


def decode_messages(df: DataFrame) -> DataFrame:
    """Add ``key_text`` and ``value_text``: key and value bytes read as UTF-8 text."""
    return df.withColumns({"key_text": J.as_text("key"), "value_text": J.as_text("value")})


def parse_records(df: DataFrame, text: Column | None = None, spec: RecordSpec = PRODUCT_SPEC,
                  keep: list[str] | tuple[str, ...] = ("topic", "partition", "offset"),
                  with_corrupt: bool = False, price_type: str = "float") -> DataFrame:
    """Parse message values into the record fields, one row per message.

    The reader is permissive: malformed text gives an all-null row, a field of
    the wrong JSON type is null on its own, unknown keys are ignored and names
    match case-sensitively. ``with_corrupt`` adds ``corrupt``: the value is
    non-empty and either not a JSON object or holds a field its type cannot take.
    """
    text = J.as_text("value") if text is None else text
    ptype = T.DoubleType() if price_type == "double" else None
    parsed = df.withColumn(PARSED, J.parse_struct(text, spec, ptype, with_corrupt))
    cols = [F.col(c) for c in keep] + J.record_columns(PARSED, spec, price_type)
    if with_corrupt:
        present = text.isNotNull() & (F.length(text) > 0)
        corrupt = present & (F.col(f"{PARSED}.{J.CORRUPT}").isNotNull() | J.price_is_text(df, text) | ~J.is_json_object(text))
        cols.append(corrupt.alias("corrupt"))
    return parsed.select(*cols)


def flatten_records(df: DataFrame, spec: RecordSpec = PRODUCT_SPEC,
                    keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Parse values into columns, keeping the message key as text before the fields."""
    with_key = df.withColumn("key_text", J.as_text("key"))
    parsed = parse_records(with_key, spec=spec, keep=("key_text",) + tuple(keep))
    return parsed.select("key_text", *keep, *spec.names)


def serialize_records(df: DataFrame, spec: RecordSpec = PRODUCT_SPEC, output: str = "json") -> DataFrame:
    """Add one compact JSON object per row: reader order, null fields left out."""
    return df.withColumn(output, J.record_json(spec))


def cast_fields(df: DataFrame, casts: dict[str, str]) -> DataFrame:
    """Cast the named fields and leave the rest."""
    return df.withColumns({name: F.col(name).cast(t) for name, t in casts.items()})


def unwrap_payloads(df: DataFrame, text: Column | None = None, output: str = "payload") -> DataFrame:
    """Normalise plain, double-encoded and ``{schema, payload}`` values to plain record text."""
    text = J.as_text("value") if text is None else text
    return df.withColumn(output, J.unwrap_payload(df, text))


def split_frames(df: DataFrame, value: str = "value") -> DataFrame:
    """Split registry framing: zero magic byte, 4-byte big-endian schema id, body.

    Adds ``framed`` (non-null, at least 5 bytes, zero first byte), ``schema_id``
    and ``body`` (the rest as UTF-8 text with invalid sequences replaced).
    """
    v = F.col(value)
    framed = F.coalesce(v.isNotNull() & (F.octet_length(v) >= 5) & (F.substring(v, 1, 1) == F.unhex(F.lit("00"))),
                        F.lit(False))
    schema_id = F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("bigint")
    body = J.as_text(F.substring(v, 6, 2147483647))
    return df.withColumns({
        "framed": framed,
        "schema_id": F.when(framed, schema_id),
        "body": F.when(framed, body),
    })


def decode_framed(df: DataFrame, spec: RecordSpec = PRODUCT_SPEC) -> DataFrame:
    """Unframe every message and parse JSON bodies into the record fields."""
    framed = split_frames(df)
    parsed = parse_records(framed, text=F.col("body"), spec=spec,
                           keep=("topic", "partition", "offset", "framed", "schema_id", "body"))
    return parsed


def decode_framed_avro(df: DataFrame, schemas: dict[int, str], spec: RecordSpec = PRODUCT_SPEC) -> DataFrame:
    """Unframe every message and read its Avro body under the schema that the frame names.

    ``schemas`` maps registry ids to schema texts. ``status`` is ``decoded``,
    ``unframed``, ``unknown schema`` or ``broken body`` (not exactly one record
    of the schema). Fields that the writer's schema lacks, or whose value the
    record's type can't hold, are null; other fields of the writer are ignored.
    """
    types = T.StructType([T.StructField("status", T.StringType()), *spec.schema().fields])
    arrow_type = to_arrow_type(types)

    def fitting(kind: str, value):
        if kind == "string":
            return value if isinstance(value, str) else None
        if isinstance(value, bool) or not isinstance(value, (int, float, Decimal)):
            return None
        if kind == "price":
            return float(value)
        return value if isinstance(value, int) and -(1 << 31) <= value < 1 << 31 else None

    @F.arrow_udf(types)
    def read(ids: pa.Array, bodies: pa.Array) -> pa.Array:
        readers, rows = {}, []
        for schema_id, body in zip(ids.to_pylist(), bodies.to_pylist()):
            if schema_id is None:
                rows.append({"status": "unframed"})
                continue
            if schema_id not in schemas:
                rows.append({"status": "unknown schema"})
                continue
            if schema_id not in readers:
                readers[schema_id] = body_reader(schemas[schema_id])
            try:
                record = readers[schema_id](body)
            except ValueError:
                rows.append({"status": "broken body"})
                continue
            rows.append({"status": "decoded"} | {f.name: fitting(f.kind, record.get(f.name)) for f in spec.fields})
        return pa.array(rows, arrow_type)

    decoded = split_frames(df).withColumn(PARSED, read("schema_id", F.substring("value", 6, 2147483647)))
    return decoded.select("topic", "partition", "offset", "schema_id", f"{PARSED}.*")


def body_is_object(df: DataFrame, text: Column) -> Column:
    """True for rows of ``df`` whose text is a strict JSON object."""
    return F.coalesce(J.is_object(J.strict_variant(df, text)), F.lit(False))


def preview_rows(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """First ``n`` rows, in a repeatable order when ``order_by`` is given."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def distinct_head(df: DataFrame, n: int, order_by: list[str], key: list[str], scratch: str) -> DataFrame:
    """The first ``n`` rows by ``order_by`` that are distinct on ``key``.

    Takes the first ``m`` rows in order (Spark's per-task top-k, merged in one
    small task), drops copies, and widens ``m`` until ``n`` distinct rows are
    found or the input is exhausted. Each head is written to ``scratch`` once.
    """
    import os

    spark = df.sparkSession
    m = 2 * n
    attempt = 0
    while True:
        path = os.path.join(scratch, f"head-{attempt}")
        df.orderBy(*order_by).limit(m).write.parquet(path)
        head = spark.read.parquet(path)
        total = head.count()
        distinct = head.dropDuplicates(key)
        if total < m or distinct.count() >= n:
            return distinct.orderBy(*order_by).limit(n)
        m *= 4
        attempt += 1
