"""Near copies by SimHash: documents whose 64-bit fingerprints differ in few bits."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsearch.llm.components import connected_components
from shelfsearch.llm.words import ascii_words
from shelfsearch.sources.tables import materialize, read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
#: Shingles whose bits are unpacked at once, which bounds memory on very long texts.
_CHUNK = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash: a bit is set if it is set in over half of the shingles' hashes.

    Shingles are runs of words joined by a space, repeats included; a shorter
    text is one shingle, a text without words has fingerprint 0.
    """
    words = ascii_words(text)
    if not words:
        return 0
    k = min(shingle_words, len(words))
    joined = memoryview(b" ".join(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - k + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in zip(starts, ends[k - 1:].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        part = hashes[at:at + _CHUNK]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text column as a long."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")
    return of(text)


def _ball(radius: int) -> list[int]:
    """Signed 64-bit masks with up to ``radius`` bits set."""
    masks = [sum(1 << i for i in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``fingerprint, leader``: links that connect all distinct fingerprints within ``max_distance`` bits.

    Meet in the middle: every fingerprint is sent to all values within half the
    distance, so two fingerprints within the distance meet at a value halfway.
    At most as many distinct fingerprints as one ball holds can meet at a value
    (65 for distance 2), and any two of them are within the whole distance, so
    linking each to the least one there loses no connection. ``max_distance``
    must be even for that; 0, 2 and 4 are practical.
    """
    if max_distance % 2 or not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be 0, 2 or 4")
    fp = F.col("fingerprint")
    variants = F.explode(F.array(*[fp.bitwiseXOR(F.lit(m).cast("long")) for m in _ball(max_distance // 2)]))
    met = (fingerprints.select("fingerprint").distinct().select("fingerprint", variants.alias("variant"))
           .withColumn("leader", F.min("fingerprint").over(Window.partitionBy("variant"))))
    return (met.where("leader <> fingerprint").select("fingerprint", "leader").distinct()
            .where(F.bit_count(fp.bitwiseXOR(F.col("leader"))) <= max_distance))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``id, fingerprint (long), component_id, group``: groups of documents chained by near-equal fingerprints.

    component_id is the least id that a document reaches over links. Equal
    fingerprints are one node, so a group of copies of any size costs one node.
    Rows with a null id are kept and take part; a group of such rows alone has
    a null component_id. ``group`` is the group's least fingerprint, which tells
    groups apart even if ids repeat. Repeated rows stay repeated; no rows give no rows.
    """
    marked = materialize(docs.select(F.col(id_col).alias("_id"), fingerprint(F.col(text_col), shingle_words)
                                     .alias("fingerprint")), "fingerprints")
    nodes = marked.groupBy("fingerprint").agg(F.min("_id").alias("least"))
    joined = connected_components(links(nodes, max_distance), "fingerprint", "leader")
    grouped = nodes.join(joined, nodes["fingerprint"] == joined["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    members = materialize(grouped.join(least, "component").select("fingerprint", "component_id", F.col("component").alias("group")), "groups")
    return marked.join(members, "fingerprint").select(F.col("_id").alias(id_col), "fingerprint", "component_id", "group")


def near_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and near-copy group of every document."""
    found = near_copies(read_table(spark, tables_dir, "documents"))
    return found.drop("group").withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without near copies: of each group, the row with the least id stays, once.

    Rows whose id is null or repeated are told apart by their fingerprints, so
    different texts under one id all stay. A null id counts as the greatest.
    """
    found = materialize(near_copies(docs), "near-copies")
    repeated = found.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    first = found.where("doc_id <=> component_id")
    plain = docs.join(first.join(repeated, "doc_id", "left_anti").select("doc_id"), "doc_id", "left_semi")
    unclear = docs.where("doc_id is null").unionByName(docs.join(repeated, "doc_id", "left_semi").select(docs.columns))
    # Stored first, so that only these few rows are fingerprinted again.
    unclear = materialize(unclear, "unclear-ids")
    groups = first.select(F.col("fingerprint").alias("_found"), F.col("group").alias("_group"), F.col("doc_id").alias("_id")).distinct()
    marked = unclear.select(F.struct(*docs.columns).alias("_doc"), "doc_id", fingerprint(F.col("text")).alias("_fingerprint"))
    same = (F.col("_fingerprint") == F.col("_found")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    once = marked.join(groups, same).dropDuplicates(["_group"])
    return plain.select(docs.columns).unionByName(once.select("_doc.*"))
