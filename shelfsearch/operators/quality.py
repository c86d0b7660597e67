"""Bad records: validation, error policies, dead letters, their monitoring and replay.

Validation is a projection (no shuffle): a strict VARIANT parse checks JSON
types, then each field is checked against the record spec. Dead letters keep
the message's original bytes and position so they can be repaired and replayed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsearch.functions import json as J
from shelfsearch.functions.text import trim_unicode
from shelfsearch.spec import POSITION, PRODUCT_SPEC, RecordSpec

DEAD_LETTER_TOPIC_SUFFIX = "-dlq"


def validate_records(df: DataFrame, spec: RecordSpec = PRODUCT_SPEC, text: Column | None = None) -> DataFrame:
    """Add ``reasons`` (every contract violation, in field order) and ``valid``."""
    return J.with_validation(df, text=text, spec=spec).withColumn("valid", F.size("reasons") == 0)


def invalid_message(position: list[str] = POSITION) -> Column:
    parts = [F.lit("invalid record at")]
    for p in position:
        parts += [F.lit(f" {p}="), F.coalesce(F.col(p).cast("string"), F.lit("null"))]
    parts += [F.lit(": "), F.array_join(F.col("reasons"), ",")]
    return F.concat(*parts)


class InvalidRecord(ValueError):
    """A record breaks the contract where none may; the message names its position."""


def apply_error_policy(df: DataFrame, policy: str = "skip") -> DataFrame:
    """``skip`` drops invalid rows; ``fail`` raises if any row is invalid.

    A table is checked as a whole before any of it is returned, so not even a
    preview shows rows of a bad table. A stream has no whole: its query fails at
    the first invalid row, and the micro-batch with it is not committed.
    """
    if policy == "skip":
        return df.where(F.col("valid"))
    if policy == "fail":
        if df.isStreaming:
            return df.where(F.when(F.col("valid"), F.lit(True)).otherwise(F.raise_error(invalid_message())))
        first = df.where(~F.col("valid")).select(invalid_message().alias("message")).first()
        if first:
            raise InvalidRecord(first["message"])
        return df
    raise ValueError(f"unknown error policy {policy!r}")


def dead_id() -> Column:
    """The id of a dead letter: the same for the same message and attempt, so a repeated write is recognised."""
    return F.xxhash64(*POSITION, "attempt")


def dead_letters(validated: DataFrame, failed_at: Column | None = None) -> DataFrame:
    """Invalid messages as first-attempt dead letters: original bytes, position, timestamp and reasons.

    They can be monitored and replayed as they are.
    """
    return (validated.where(~F.col("valid"))
            .select(*POSITION, "key", "value", "timestamp", "reasons",
                    (F.current_timestamp() if failed_at is None else failed_at).alias("failed_at"), F.lit(1).alias("attempt"))
            .withColumn("dead_id", dead_id()))


def route_dead_letters(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validated messages into (valid, dead); the two filters are complementary."""
    return validated.where(F.col("valid")), dead_letters(validated)


def dead_letter_headers(dead: DataFrame, topic: str | None = None) -> DataFrame:
    """Dead letters as messages for a dead-letter topic, reasons carried in headers.

    Headers: ``source.topic``, ``source.partition``, ``source.offset`` (decimal
    text), then one ``reason`` header per reason in validation order.
    """
    def header(key: str, value: Column) -> Column:
        return F.struct(F.lit(key).alias("key"), F.encode(value, "UTF-8").alias("value"))

    position = F.array(
        header("source.topic", F.col("topic")),
        header("source.partition", F.col("partition").cast("string")),
        header("source.offset", F.col("offset").cast("string")),
    )
    reasons = F.transform(F.coalesce(F.col("reasons"), F.array().cast("array<string>")),
                          lambda r: header("reason", r))
    out_topic = F.lit(topic) if topic else F.concat(F.col("topic"), F.lit(DEAD_LETTER_TOPIC_SUFFIX))
    return dead.select("key", "value", out_topic.alias("topic"),
                       F.concat(position, reasons).alias("headers"))


# ---------------------------------------------------------------- monitoring

def letter_reasons(reasons: Column | None = None) -> Column:
    """A dead letter's distinct reasons, trimmed and lower-cased; 'unrecorded' when none."""
    reasons = F.col("reasons") if reasons is None else reasons
    cleaned = F.array_distinct(F.filter(F.transform(reasons, lambda r: F.lower(trim_unicode(r))),
                                        lambda r: r.isNotNull()))
    return F.when(F.coalesce(F.size(cleaned), F.lit(0)) <= 0, F.array(F.lit("unrecorded"))).otherwise(cleaned)


def explode_reasons(dead: DataFrame) -> DataFrame:
    return dead.withColumn("reason", F.explode(letter_reasons(F.col("reasons"))))


def monitor_dead_letters(dead: DataFrame) -> DataFrame:
    """Counts of rejected messages per (topic, reason), with first and last failure time."""
    return (explode_reasons(dead)
            .groupBy("topic", "reason")
            .agg(F.count(F.lit(1)).alias("n_letters"),
                 F.count_distinct("partition", "offset").alias("n_messages"),
                 F.min("failed_at").alias("first_failed_at"),
                 F.max("failed_at").alias("last_failed_at")))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def dead_letter_alerts(dead: DataFrame, threshold: int = 100) -> DataFrame:
    """Per (topic, reason, UTC day): letter count and whether it exceeds ``threshold``."""
    return (explode_reasons(dead)
            .withColumn("day", utc_date(F.col("failed_at")))
            .groupBy("topic", "reason", "day")
            .agg(F.count(F.lit(1)).alias("n_letters"))
            .withColumn("alert", F.col("n_letters") > F.lit(threshold)))


# ---------------------------------------------------------------- replay

def latest_attempts(dead: DataFrame) -> DataFrame:
    """Per message position, the dead letter with the greatest attempt, then dead_id."""
    cols = dead.columns
    best = F.max_by(F.struct(*cols), F.struct("attempt", "dead_id"))
    return dead.groupBy(*POSITION).agg(best.alias("_best")).select("_best.*")


def repair_strings(name: str, c: Column) -> Column:
    """Trim Unicode white space around a string field; lower-case all but the brand."""
    fixed = trim_unicode(c)
    return fixed if name == "brandName" else F.lower(fixed)


def replay_dead_letters(dead: DataFrame, spec: RecordSpec = PRODUCT_SPEC,
                        repair: Callable[[str, Column], Column] = repair_strings) -> DataFrame:
    """Repair the latest attempt of each rejected message and validate it again.

    The value is unwrapped (double-encoded or ``{schema, payload}``) and string
    fields are repaired; repairs keep JSON types, so type checks run on the text
    as written and enum checks on the repaired strings. ``status`` is
    'recovered' when no reason is left; the fields are parsed from the repaired text.
    """
    latest = latest_attempts(dead)
    staged = latest.withColumn("_text", J.unwrap_payload(latest, J.as_text("value")))
    typed = J.with_json_types(staged, F.col("_text"), spec)
    fixed_strings = {f.name: repair(f.name, J.member(f.name, "string"))
                     for f in spec.fields if f.kind == "string"}
    is_empty = F.col("_text").isNull() | (F.length("_text") == 0)
    checked = typed.withColumn("reasons", J.reasons_from_types(is_empty, spec, fixed_strings))
    parsed = checked.withColumn("_rec", J.parse_struct(F.col("_text"), spec))
    fields = []
    for f in spec.fields:
        c = F.col(f"_rec.{f.name}")
        if f.kind == "string":
            c = repair(f.name, c)
        elif f.kind == "price":
            c = J.clean_number(c, "float")
        fields.append(c.alias(f.name))
    out = parsed.select(*POSITION, "reasons", "attempt", "key", "value", "timestamp", *fields)
    return out.withColumn("status", F.when(F.size("reasons") == 0, F.lit("recovered")).otherwise(F.lit("dead")))


def still_dead_letters(replayed: DataFrame, failed_at: Column | None = None) -> DataFrame:
    """Still-dead messages in the dead-letter layout, attempt increased by one."""
    failed_at = F.current_timestamp() if failed_at is None else failed_at
    return replayed.where(F.col("status") == "dead").select(
        *POSITION, "key", "value", "timestamp", "reasons",
        failed_at.alias("failed_at"), (F.col("attempt") + 1).cast(T.IntegerType()).alias("attempt")).withColumn("dead_id", dead_id())


def dead_letter_backlog(dead: DataFrame, results: DataFrame) -> DataFrame:
    """Per topic and reason, the latest dead letters that no replay has recovered since.

    ``n_failed`` were replayed and stayed dead, ``n_waiting`` were not replayed.
    Only letters of messages that were ever replayed take part in the join.
    """
    latest = latest_attempts(dead)
    outcomes = results.where("status is not null").select(*POSITION, "replayed_at", (F.lower("status") == "recovered").alias("_recovered"))
    outcome = (latest.select(*POSITION, "failed_at").join(outcomes, POSITION).where("replayed_at >= failed_at")
               .groupBy(*POSITION).agg(F.bool_or("_recovered").alias("_recovered")))
    still = latest.join(outcome, POSITION, "left").where("_recovered is null or not _recovered")
    return (explode_reasons(still).groupBy("topic", "reason")
            .agg(F.count_if(F.col("_recovered").isNull()).alias("n_waiting"), F.count("_recovered").alias("n_failed"),
                 F.min("failed_at").alias("oldest_failed_at")))
