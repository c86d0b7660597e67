"""Mixing sources to target weights along a curriculum.

Every source gets a share of the training words by its weight and a schedule
that says how its share changes during training. A source's documents stand in
a fixed random order; the word count before a document, set against the
integral of the schedule, gives the time in training at which it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsearch.llm.words import WORD_PATTERN
from shelfsearch.sources.tables import materialize, read_table

#: A source is repeated at most so many times.
MAX_EPOCHS = 3
#: Steps at which the cumulative words of each source are known exactly.
STEPS = 1024
#: Columns that a plan adds.
PLANNED = ["size", "source_size", "target", "positions"]
#: Sources up to which their table (8 KB each) is broadcast; beyond, Spark picks the join.
BROADCAST_SOURCES = 2000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating, by source name in code point order, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", ((rank - 1) % 3 + 1).cast("double"))


def targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Adds ``target``: each source's part of all words by weight, at most ``max_epochs`` times its size.

    What a full source can't take is shared by weight among the others, until
    none is above its limit. In order of limit by weight the full sources come
    first. The level, words for each unit of weight if all sources before are
    full, rises along them and falls after the last, so its maximum is the answer.
    """
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    return (sources.withColumn("cap", F.col("source_size") * float(max_epochs)).withColumn("level", level)
            .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
            .drop("cap", "level"))


def _time(done: Column, tilt: Column) -> Column:
    """The training time (0 to 1) by which a source has given the part ``done`` of its words.

    The source's rate runs linearly from 1 - tilt to 1 + tilt; its integral is
    quadratic in time and is inverted in closed form.
    """
    start = 1 - tilt
    return 2 * done / (start + F.sqrt(F.greatest(F.lit(0.0), start * start + 4 * tilt * done)))


def _planned(docs: DataFrame, weigh, max_epochs: int) -> DataFrame:
    """``_doc`` (all columns of a document) with ``size, source_size, target, positions``."""
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11).cast("double") / float(1 << 53)
    sized = docs.select(F.struct(*docs.columns).alias("_doc"), F.col("source"), word_count(F.col("text")).alias("size"), place.alias("_place"))
    step = F.least(F.floor(F.col("_place") * STEPS), F.lit(STEPS - 1)).cast("int")
    steps = materialize(sized.groupBy("source", step.alias("step")).agg(F.sum("size").alias("words")), "source-steps")
    by_step = steps.groupBy(F.col("source").alias("_source")).agg(F.map_from_entries(F.collect_list(F.struct("step", "words"))).alias("at"))
    counts = F.transform(F.sequence(F.lit(0), F.lit(STEPS - 1)), lambda i: F.coalesce(F.col("at")[i], F.lit(0)))
    # Running sums: the state keeps all sums so far; 1024 steps bound it.
    running = F.aggregate(counts, F.array(F.lit(0).cast("long")),
                          lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)))
    # Shares are worked out over names and sizes alone, a few bytes for each source.
    shares = targets(weigh(steps.groupBy("source").agg(F.sum("words").alias("source_size"))), max_epochs)
    if "tilt" not in shares.columns:
        mean = F.avg("weight").over(Window.partitionBy(F.lit(1)))
        shares = shares.withColumn("tilt", (F.col("weight") - mean) / (F.col("weight") + mean))
    sources = materialize(shares.join(by_step, F.col("source").eqNullSafe(F.col("_source")))
                          .select("_source", "source_size", "target", "tilt", running.alias("before")), "sources")
    if sources.count() <= BROADCAST_SOURCES:
        sources = F.broadcast(sources)
    at = F.floor(F.least(F.col("_place") * STEPS, F.lit(STEPS - 0.5))).cast("int")
    low, high = F.col("before")[at], F.col("before")[at + 1]
    # A step that holds one document has its middle as the mark, so a small source is cut at the nearest document.
    inside = F.when(high - low <= F.col("size"), F.lit(0.5)).otherwise(F.col("_place") * STEPS - at)
    marks = F.transform(F.sequence(F.lit(0), F.lit(max_epochs - 1)),
                        lambda n: n * F.col("source_size") + F.col("_mark"))
    taken = F.filter(marks, lambda m: m < F.col("target"))
    return (sized.join(sources, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_mark", low + inside * (high - low))
            .withColumn("positions", F.transform(taken, lambda m: _time(m / F.col("target"), F.col("tilt"))))
            .select("_doc", *PLANNED))


def plan_mix(docs: DataFrame, weigh=cyclic_weights, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Adds ``size, source_size, target, positions`` to every document; columns of these names are replaced.

    positions holds a training time for each copy that the mix takes (none, if
    it leaves the document out), at most ``max_epochs``. ``weigh`` adds
    ``weight`` to a table of sources, and optionally ``tilt`` (-1 to 1: the
    source's share falls or rises during training; by default light sources
    come early and heavy ones late).

    A document's place in its source comes from a hash of its id and text, so
    reruns agree and equal rows are treated alike. The words before it are
    exact at 1024 steps of that hash and interpolated between. This needs one
    aggregate of sources and steps, no sort and no group in one task. Null is a
    source of its own; texts without words take no place; no rows give no rows.
    """
    return _planned(docs, weigh, max_epochs).select(*[F.col("_doc")[c].alias(c) for c in docs.columns if c not in PLANNED], *PLANNED)


def mix(docs: DataFrame, weigh=cyclic_weights, max_epochs: int = MAX_EPOCHS, time: str | None = None) -> DataFrame:
    """The training stream: the documents that the mix takes, a row for each copy, range-sorted by training time.

    All columns of ``docs`` stay as they are. ``time`` names a column to add with that time.
    """
    read = (_planned(docs, weigh, max_epochs).select("_doc", F.explode("positions").alias("_at")).sort("_at", F.col("_doc")["doc_id"]))
    return read.select("_doc.*", *([F.col("_at").alias(time)] if time else []))


def mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document the mix takes, in order of the first time it is read."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    planned = plan_mix(docs).select("doc_id", "size", "source_size", "target",
                                    (F.size("positions") * F.col("size")).alias("taken"), "positions")
    return materialize(planned, "mix").sort(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def mix_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mixed documents in training order, with ``training_time``; a document read twice is there twice."""
    return mix(docs, time="training_time")
