"""Repair of misspelt values: the nearest allowed value by edit distance, if it is near enough and the only one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsearch.functions import json as J
from shelfsearch.functions.text import normalise_text
from shelfsearch.spec import POSITION, PRODUCT_SPEC, RecordSpec

#: A repair may change at most this share of the allowed value's letters.
GREATEST_CHANGE = 0.25


def nearest_allowed(df: DataFrame, field: str, value: str, spec: RecordSpec = PRODUCT_SPEC) -> DataFrame:
    """Adds ``distance`` to the nearest allowed value of the row's field, and that value as ``repaired``.

    Case and white space don't count. ``repaired`` is null if two values are equally near, or the
    nearest is further than a quarter of its length.
    """
    allowed = F.create_map(*[part for f in spec.fields if f.kind == "string" for part in
                             (F.lit(f.name), F.array(*[F.lit(v) for v in f.values]))])
    # Exploded once, so that later steps don't compute the comparison again for every use.
    compared = df.withColumn("_text", normalise_text(F.col(value))).withColumn("_near", F.explode(F.array(F.array_sort(F.transform(
        allowed[F.col(field)], lambda v: F.struct(F.levenshtein(F.col("_text"), F.lower(v)).alias("distance"), v.alias("value")))))))
    first, second = F.get("_near", F.lit(0)), F.get("_near", F.lit(1))
    clear = second.isNull() | (second["distance"] > first["distance"])
    near = first["distance"] <= F.char_length(first["value"]) * GREATEST_CHANGE
    return compared.withColumns({"distance": first["distance"], "repaired": F.when(clear & near, first["value"])}).drop("_text", "_near")


def misspelt_fields(validated: DataFrame, spec: RecordSpec = PRODUCT_SPEC) -> DataFrame:
    """One row for each bad value of messages that fail only by values that aren't allowed.

    Returns ``topic, partition, offset, field, original, distance, repaired``.
    """
    only_values = (F.size("reasons") > 0) & F.forall("reasons", lambda r: r.startswith("enum:"))
    typed = J.with_json_types(validated.where(only_values), J.as_text("value"), spec)
    sent = F.create_map(*[part for f in spec.fields if f.kind == "string" for part in (F.lit(f.name), J.member(f.name, "string"))])
    fields = (typed.select(*POSITION, sent.alias("_sent"), F.explode("reasons").alias("_reason"))
              .withColumn("field", F.substring_index("_reason", ":", -1)))
    return nearest_allowed(fields.select(*POSITION, "field", F.col("_sent")[F.col("field")].alias("original")), "field", "original", spec)


def with_repairs(parsed: DataFrame, repairs: DataFrame, spec: RecordSpec = PRODUCT_SPEC) -> DataFrame:
    """Parsed records whose every bad value has a repair, with the repaired values; their other fields stay as they are."""
    whole = (repairs.groupBy(*POSITION).agg(F.bool_and(F.col("repaired").isNotNull()).alias("_whole"), F.map_from_entries(
        F.collect_list(F.struct("field", F.coalesce("repaired", F.lit(""))))).alias("_repairs")).where("_whole"))

    def fixed(name: str) -> Column:
        return F.coalesce(F.col("_repairs")[F.lit(name)], F.col(name))
    return (parsed.join(whole, POSITION).withColumns({f.name: fixed(f.name) for f in spec.fields if f.kind == "string"})
            .select(parsed.columns))
