"""Exact copies of texts, found by merging sorted runs of digests along a tree.

Each partition of the input first becomes a run: its distinct digests, each
with the row to keep and the number of copies. In every round the runs of
neighbours are merged into one, so equal digests of more and more partitions
meet. A text that a third of all rows share is one entry of each run, and the
answer goes back the same way: from the last run to the first runs' entries,
then to their rows. No join key has more rows than one partition holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsearch.sources.tables import materialize, read_table

#: Runs merged into one by a round: three rounds of a binomial tree at once.
FAN_IN = 8
#: Texts are equal if all three agree: SHA-256, a hash of another family, and the length.
TEXT = ["digest", "hash", "n_bytes"]


def digest_runs(rows: DataFrame, run: F.Column, copies: F.Column, best) -> DataFrame:
    """Sorted runs: one entry for each text of a run, with its number of copies and the row to keep."""
    return (rows.groupBy(run.cast("long").alias("run"), *TEXT).agg(F.sum(copies).alias("copies"), best("kept").alias("kept"))
            .sortWithinPartitions("run", *TEXT))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """``id, keep_id, group_size, kept, text_sha256`` for every row.

    Of rows with equal texts, the one with the ``smallest`` or ``largest`` id is
    kept. Null texts are empty texts. A null id is kept only if its group has no
    other; of rows that share the kept id exactly one is kept. Every row of the
    input is returned, repeated ones too; no rows give no rows.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    text = F.coalesce(F.col(text_col), F.lit(""))
    # A row's number holds its partition above the lowest 33 bits.
    rows = materialize(docs.select(F.col(id_col).alias("_id"), F.monotonically_increasing_id().alias("_row"),
                                   F.unhex(F.sha2(text, 256)).alias("digest"), F.xxhash64(text).alias("hash"),
                                   F.octet_length(text).alias("n_bytes")), "digests")
    rows = rows.withColumn("run", F.shiftright("_row", 33))
    known = F.col("_id").isNull() if keep == "smallest" else F.col("_id").isNotNull()
    marked = rows.withColumn("kept", F.struct(known.alias("known"), F.col("_id").alias("id"), F.col("_row").alias("row")))
    first = materialize(digest_runs(marked, F.col("run"), F.lit(1), best), "runs")
    runs, number = first, first.agg(F.max("run")).first()[0] or 0
    while number:
        runs = materialize(digest_runs(runs, F.floor(F.col("run") / FAN_IN), F.col("copies"), best), "runs")
        number //= FAN_IN
    found = first.select("run", *TEXT).join(runs.select(*TEXT, "copies", "kept"), TEXT)
    return rows.join(found, ["run", *TEXT]).select(
        F.col("_id").alias(id_col), F.col("kept.id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("_row") == F.col("kept.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def exact_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of equal texts, of which the greatest id stays."""
    return exact_copies(read_table(spark, tables_dir, "documents"), keep="largest")


#: The same result in DuckDB SQL, over the tables registered as views under their names.
EXACT_COPIES_SQL = """
select doc_id, max(doc_id) over same as keep_id, count(*) over same as group_size,
       doc_id = max(doc_id) over same as kept, sha256(coalesce(text, '')) as text_sha256
from documents window same as (partition by coalesce(text, ''))
"""
