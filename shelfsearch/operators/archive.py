"""Health of a topic archive: redeliveries, offset gaps, late messages, commit lag.

A topic partition may hold a large share of all messages, so nothing here puts
a whole partition into one task. Counts use partial aggregation; the
late-message check is a two-level prefix maximum (per block of offsets, then
across blocks) instead of a window over the whole partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsearch.sources.tables import materialize
from shelfsearch.spec import ENVELOPE_COLUMNS, POSITION

OFFSET_BLOCK = 1 << 16


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); redelivered copies are identical."""
    rest = [c for c in ENVELOPE_COLUMNS if c not in POSITION]
    return (messages.groupBy(*POSITION)
            .agg(*[F.any_value(c).alias(c) for c in rest])
            .select(*ENVELOPE_COLUMNS))


def late_offsets(positions: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Distinct positions with their time ``ts``, flagged ``late`` if it is before that of some smaller offset.

    Offsets are cut into blocks of ``block``; the maximum timestamp per block,
    carried forward across blocks, plus a running maximum inside the block,
    gives the greatest earlier timestamp of every offset.
    """
    distinct = positions.select(*POSITION, "ts", F.floor(F.col("offset") / F.lit(block)).alias("blk"))
    part = ["topic", "partition"]
    per_block = distinct.groupBy(*part, "blk").agg(F.max("ts").alias("blk_max"))
    before = Window.partitionBy(*part).orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.withColumn("prior_blocks_max", F.max("blk_max").over(before)).drop("blk_max")
    inside = Window.partitionBy(*part, "blk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    with_prior = (distinct.join(carried, [*part, "blk"], "left")
                  .withColumn("prior_in_block", F.max("ts").over(inside)))
    prior = F.greatest(F.col("prior_in_block"), F.col("prior_blocks_max"))
    return with_prior.select(*POSITION, "ts", F.coalesce(F.col("ts") < prior, F.lit(False)).alias("late"))


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): offset bounds, distinct count, missing, repeated and late.

    The archive is read once, into a stored table of positions.
    """
    positions = materialize(messages.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("ts")), "positions")
    base = positions.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum(F.col("copies") - 1).alias("n_repeated"))
    late = (late_offsets(positions).groupBy("topic", "partition")
            .agg(F.sum(F.col("late").cast("long")).alias("n_late")))
    return (base.join(late, ["topic", "partition"], "left")
            .select("topic", "partition", "min_offset", "max_offset", "n_distinct",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_distinct")).alias("missing"),
                    F.col("n_repeated").cast("long").alias("n_repeated"),
                    F.coalesce(F.col("n_late"), F.lit(0)).cast("long").alias("n_late")))


def latest_commits(checkpoints: DataFrame, checkpoint: str | None = None, topic: str | None = None) -> DataFrame:
    """Per (topic, partition), the committed next offset of the greatest batch id."""
    df = checkpoints
    if checkpoint:
        df = df.where(F.col("checkpoint") == checkpoint)
    if topic:
        df = df.where(F.col("topic") == topic)
    best = F.max_by(F.struct("next_offset", "batch_id"), F.struct("batch_id", "commit_id"))
    return (df.groupBy("topic", "partition").agg(best.alias("_c"))
            .select("topic", "partition", F.col("_c.next_offset").alias("resume_offset"),
                    F.col("_c.batch_id").alias("last_batch_id")))


def checkpoint_lag(messages: DataFrame, checkpoints: DataFrame, topic: str,
                   checkpoint: str | None = None) -> DataFrame:
    """Per partition of ``topic``: last commit, greatest offset and messages still pending."""
    msgs = messages.where(F.col("topic") == topic).select("topic", "partition", "offset").distinct()
    commits = latest_commits(checkpoints, checkpoint, topic).drop("topic")
    joined = msgs.join(commits, "partition", "left")
    pending = F.when(F.col("resume_offset").isNull() | (F.col("offset") >= F.col("resume_offset")), 1).otherwise(0)
    return (joined.groupBy("partition")
            .agg(F.first("resume_offset").alias("resume_offset"), F.first("last_batch_id").alias("last_batch_id"),
                 F.max("offset").alias("max_offset"), F.sum(pending).cast("long").alias("pending")))


def resume_from_commits(messages: DataFrame, checkpoints: DataFrame, topic: str,
                        checkpoint: str | None = None) -> DataFrame:
    """Messages of ``topic`` at or beyond their partition's committed offset.

    The commits (one per partition of the topic) become a filter that Parquet
    understands, so what was processed before isn't read again. Partitions without a
    commit keep every message.
    """
    commits = latest_commits(checkpoints, checkpoint, topic).select("partition", "resume_offset").collect()
    wanted = [(F.col("partition") == r["partition"]) & (F.col("offset") >= r["resume_offset"]) for r in commits]
    wanted.append(~F.col("partition").isin([r["partition"] for r in commits]))
    while len(wanted) > 1:  # joined in pairs, so that many partitions make no deep expression
        wanted = [a | b for a, b in zip(wanted[::2], wanted[1::2])] + wanted[len(wanted) & ~1:]
    return messages.where(F.col("topic") == topic).where(wanted[0])


def validation_summary(copies: DataFrame) -> DataFrame:
    """Per partition: rows, distinct messages, redeliveries, valid and invalid messages.

    ``copies`` has one row per message position with ``copies`` and ``valid``.
    """
    return (copies.groupBy("topic", "partition")
            .agg(F.sum("copies").cast("long").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_messages"),
                 F.sum(F.col("valid").cast("long")).alias("n_valid"),
                 F.sum((~F.col("valid")).cast("long")).alias("n_invalid"),
                 F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"))
            .select("topic", "partition", "n_rows", "n_messages",
                    (F.col("n_rows") - F.col("n_messages")).alias("n_redelivered"),
                    "n_valid", "n_invalid", "min_offset", "max_offset"))
