"""JSON column expressions: permissive parsing, strict type checks, serialisation.

Two readers are used on purpose:

* ``from_json`` is the permissive reader. It accepts single quotes, ignores
  unknown keys, and nulls a single field whose JSON value does not fit its type.
  Passing ``columnNameOfCorruptRecord`` explicitly keeps the corrupt flag exact
  even when Catalyst prunes the parsed struct.
* ``try_parse_json`` builds a VARIANT with strict RFC 8259 rules, and
  ``schema_of_variant`` exposes each field's JSON type. Validation uses it to
  tell an integer literal from a fraction, an exponent or a quoted number.

Both run inside the JVM, so the parse never leaves Spark's row format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsearch.spec import PRODUCT_SPEC, RecordSpec

CORRUPT = "_corrupt_record"
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def as_text(col: Column | str) -> Column:
    """Bytes to UTF-8 text; invalid sequences become U+FFFD so the text is always valid."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def reader_schema(spec: RecordSpec = PRODUCT_SPEC, price_type: T.DataType | None = None,
                  with_corrupt: bool = False) -> T.StructType:
    schema = spec.schema(price_type)
    if with_corrupt:
        schema = schema.add(T.StructField(CORRUPT, T.StringType(), True))
    return schema


def parse_struct(text: Column, spec: RecordSpec = PRODUCT_SPEC, price_type: T.DataType | None = None,
                 with_corrupt: bool = False) -> Column:
    """Permissive parse of JSON text into the record struct (never drops a row)."""
    schema = reader_schema(spec, price_type, with_corrupt)
    opts = {"mode": "PERMISSIVE"}
    if with_corrupt:
        opts["columnNameOfCorruptRecord"] = CORRUPT
    return F.from_json(text, schema, opts)


def clean_number(c: Column, dtype: str) -> Column:
    """A parsed price that is NaN or infinite came from a non-number token; make it null."""
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None).cast(dtype)).otherwise(c)


def record_columns(struct_col: str, spec: RecordSpec = PRODUCT_SPEC, price_type: str = "float") -> list[Column]:
    """Flatten a parsed struct to the record columns, in reader order."""
    out = []
    for f in spec.fields:
        c = F.col(f"{struct_col}.{f.name}")
        if f.kind == "price":
            c = clean_number(c, price_type)
        out.append(c.alias(f.name))
    return out


# ---------------------------------------------------------------- strict checks

def _end_mark(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _marked_value(df: DataFrame, text: Column) -> Column:
    """The text as the first of two JSON elements, parsed strictly.

    The parser stops at the end of the first value, so text after it would go
    unseen. Parsed as the first of two elements, a value must end where the text
    ends. The second is a hash of the text, which no text can hold in advance.

    An object may repeat a key (the last one counts). Spark's parser takes that
    from a setting of the session, so it is switched on for the session of ``df``.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), _end_mark(text), F.lit('"]')))


def _is_whole(marked: Column, text: Column) -> Column:
    return (F.coalesce(F.try_variant_get(marked, "$[1]", "string") == _end_mark(text), F.lit(False))
            & F.variant_get(marked, "$[2]", "variant").isNull())


def strict_variant(df: DataFrame, text: Column) -> Column:
    """Strict JSON parse to VARIANT for rows of ``df``; null when the text is not exactly one RFC 8259 value."""
    def first(marked: Column) -> Column:
        return F.when(_is_whole(marked, text), F.variant_get(marked, "$[0]", "variant"))
    return F.get(F.transform(F.array(_marked_value(df, text)), first), F.lit(0))


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object and nothing else; single quotes are allowed, NaN is not."""
    last = F.xxhash64(text).cast("string")
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(",'"), last, F.lit("']")), "array<string>", {"allowNonNumericNumbers": "false"})
    return F.coalesce((F.size(pair) == 2) & (F.get(pair, F.lit(1)) == last) & F.ltrim(text).startswith("{"), F.lit(False))


def variant_type(v: Column, name: str) -> Column:
    """JSON type of member ``name`` (e.g. 'BIGINT', 'STRING', 'VOID'), null when absent."""
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def json_kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return json_kind(v).startswith("OBJECT")


def _is_numeric_type(t: Column) -> Column:
    return (t == "BIGINT") | t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT")


VARIANT_COL = "_json"
TYPES_COL = "_json_types"


def with_json_types(df: DataFrame, text: Column, spec: RecordSpec = PRODUCT_SPEC) -> DataFrame:
    """Parse the text strictly once, and take each field's JSON type once.

    The parse is produced by a one-element ``explode`` (a Generate node), which
    filters cannot be pushed below. A plain projection would be inlined into
    a later filter on the reasons, re-parsing the text once per reference.
    """
    parsed = df.withColumn(VARIANT_COL, F.explode(F.array(_marked_value(df, text))))
    v = F.col(VARIANT_COL)
    kind = F.when(_is_whole(v, text), json_kind(F.variant_get(v, "$[0]", "variant")))
    types = [F.schema_of_variant(F.variant_get(v, f"$[0].{f.name}", "variant")).alias(f.name) for f in spec.fields]
    return parsed.withColumn(TYPES_COL, F.struct(kind.alias("_kind"), *types))


def member(name: str, dtype: str) -> Column:
    """A member of the object that ``with_json_types`` parsed; null if it has another type."""
    return F.try_variant_get(F.col(VARIANT_COL), f"$[0].{name}", dtype)


def _type(name: str) -> Column:
    return F.col(f"{TYPES_COL}.{name}")


def field_type_ok(f) -> Column:
    """True when member f is absent, JSON null, or of the JSON type its reader type needs."""
    t = _type(f.name)
    absent = t.isNull() | (t == "VOID")
    if f.kind == "int":
        val = member(f.name, "bigint")
        ok = (t == "BIGINT") & val.between(INT32_MIN, INT32_MAX)
    elif f.kind == "price":
        ok = _is_numeric_type(t)
    else:
        ok = t == "STRING"
    return absent | F.coalesce(ok, F.lit(False))


def well_typed_object(spec: RecordSpec = PRODUCT_SPEC) -> Column:
    ok = F.coalesce(_type("_kind").startswith("OBJECT"), F.lit(False))
    for f in spec.fields:
        ok = ok & field_type_ok(f)
    return ok


def field_reason(f, string_value: Column | None = None) -> Column:
    """The first contract violation of one field of a well-typed object, as a 0- or 1-element array."""
    t = _type(f.name)
    missing = t.isNull() | (t == "VOID")
    if f.kind == "int":
        val = member(f.name, "bigint")
        bad = ~val.between(int(f.low), int(f.high))
        tag = "range"
    elif f.kind == "price":
        # Compare the exact decimal value written in the message, not a rounded float.
        val = member(f.name, "decimal(38,28)")
        bad = val.isNull() | ~val.between(F.lit(f.low).cast("decimal(38,28)"), F.lit(f.high).cast("decimal(38,28)"))
        tag = "range"
    else:
        val = member(f.name, "string") if string_value is None else string_value
        bad = ~val.isin(*f.values)
        tag = "enum"
    return (F.when(missing, F.array(F.lit(f"required:{f.name}")))
            .when(bad, F.array(F.lit(f"{tag}:{f.name}")))
            .otherwise(empty_reasons()))


def empty_reasons() -> Column:
    return F.array().cast("array<string>")


def reasons_from_types(is_empty: Column, spec: RecordSpec = PRODUCT_SPEC,
                       string_values: dict[str, Column] | None = None) -> Column:
    """Validation reasons over the columns added by ``with_json_types``."""
    string_values = string_values or {}
    # concat of per-field arrays (no lambda) keeps the projection in whole-stage codegen
    field_reasons = F.concat(*[field_reason(f, string_values.get(f.name)) for f in spec.fields])
    return (F.when(is_empty, F.array(F.lit("empty")))
            .when(well_typed_object(spec), field_reasons)
            .otherwise(F.array(F.lit("malformed"))))


def with_validation(df: DataFrame, value_bytes: Column | None = None, text: Column | None = None,
                    spec: RecordSpec = PRODUCT_SPEC, output: str = "reasons") -> DataFrame:
    """Add ``reasons``: every way a message breaks the record contract.

    ``['empty']`` for a null or zero-byte value (or null/empty text); ``['malformed']``
    when the text is not a strict JSON object or a present field has the wrong
    JSON type; otherwise one ``required:F`` / ``range:F`` / ``enum:F`` per failing
    field, in field order.
    """
    if text is None:
        value_bytes = F.col("value") if value_bytes is None else value_bytes
        text = as_text(value_bytes)
        is_empty = value_bytes.isNull() | (F.octet_length(value_bytes) == 0)
    else:
        is_empty = text.isNull() | (F.length(text) == 0)
    typed = with_json_types(df, text, spec)
    return typed.withColumn(output, reasons_from_types(is_empty, spec)).drop(VARIANT_COL, TYPES_COL)


def price_is_text(df: DataFrame, text: Column) -> Column:
    """True when a strict-JSON object carries price as a JSON string."""
    return F.coalesce(variant_type(strict_variant(df, text), "price") == "STRING", F.lit(False))


# ---------------------------------------------------------------- unwrapping

def unwrap_payload(df: DataFrame, text: Column) -> Column:
    """For rows of ``df``: plain record text from a plain, double-encoded or ``{schema, payload}`` value.

    A value that is a JSON string yields the decoded string; an object whose
    ``payload`` member is a string yields that member; anything else is unchanged.
    """
    v = strict_variant(df, text)
    kind = json_kind(v)
    payload_t = variant_type(v, "payload")
    return (F.when(kind == "STRING", F.variant_get(v, "$", "string"))
            .when(kind.startswith("OBJECT") & (payload_t == "STRING"), F.variant_get(v, "$.payload", "string"))
            .otherwise(text))


# ---------------------------------------------------------------- serialisation

def record_json(spec: RecordSpec = PRODUCT_SPEC) -> Column:
    """Compact JSON object of the record fields, reader order, null fields left out."""
    return F.to_json(F.struct(*[F.col(n) for n in spec.names]))
