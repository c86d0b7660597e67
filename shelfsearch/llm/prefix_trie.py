"""The trie of conversation prefixes: which openings are shared, by whom, and what sharing them saves.

Conversations are sorted by the digests of their turns, so all that start with
the same turns lie side by side. How many turns each shares with the one
before is kept in a sparse table of range minima. Every prefix then finds the
first and last conversation that start with it by two binary searches of that
table, independent of all other prefixes. What a node reports about its subtree
is a difference of running sums over that interval.

Sorted conversations are cut into blocks. A prefix that reaches a block's edge
is reported by each of its blocks under its digest, and these parts are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsearch.sources.tables import materialize

#: Bytes of a turn's digest, and of all digests in one block of conversations.
DIGEST_BYTES = 16
BLOCK_BYTES = 8 << 20

DISTINCT = "block int, path binary, chars array<long>, conv_id long, n_convs long, ends_sha256 string"
PARTS = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, shared_chars long, chars_before long, ends_sha256 string")
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
NO_ENDS = hashlib.sha256().hexdigest()


class RangeMinima:
    """Minima of all ranges of an array whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            below, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(below[:-half], below[half:]))

    def last(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The last position that can be reached from ``at`` over values of at least ``least``."""
        at = at.copy()
        for k in reversed(range(len(self.levels))):
            level, width = self.levels[k], 1 << k
            at[level[np.minimum(at + 1, len(level) - 1)] >= np.where(at + 1 < len(level), least, np.inf)] += width
        return at

    def first(self, at: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The first position from which ``at`` can be reached over values of at least ``least``."""
        at = at.copy()
        for k in reversed(range(len(self.levels))):
            level, width = self.levels[k], 1 << k
            at[level[np.maximum(at - width + 1, 0)] >= np.where(at >= width, least, np.inf)] -= width
        return at

    def minimum(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value from ``first`` to ``last``, both included."""
        power = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(power):
            rows = power == k
            out[rows] = np.minimum(self.levels[k][first[rows]], self.levels[k][last[rows] - (1 << int(k)) + 1])
        return out


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common from the start."""
    n = min(len(a), len(b)) // DIGEST_BYTES
    if a[:n * DIGEST_BYTES] == b[:n * DIGEST_BYTES]:
        return n
    differ = np.frombuffer(a, "<u8", 2 * n) != np.frombuffer(b, "<u8", 2 * n)
    return int(differ.argmax()) // 2


def prefix_keys(path: bytes) -> list[bytes]:
    """A digest of every prefix of a path, from the empty one."""
    state = hashlib.md5()
    keys = [state.digest()]
    for at in range(0, len(path), DIGEST_BYTES):
        state.update(path[at:at + DIGEST_BYTES])
        keys.append(state.copy().digest())
    return keys


def block_nodes(rows: pd.DataFrame, before: bytes | None) -> pd.DataFrame:
    """The trie nodes of one block of distinct, sorted conversations; ``before`` is the last path of the block before."""
    paths = list(rows["path"])
    n = len(paths)
    length = np.array([len(p) // DIGEST_BYTES for p in paths])
    shared = np.array([-1 if before is None else shared_turns(before, paths[0]), *map(shared_turns, paths, paths[1:])])
    turns_before = np.r_[-1 if before is None else len(before) // DIGEST_BYTES, length[:-1]]
    # Code points up to each turn of each conversation, one conversation after the other.
    place = np.r_[0, np.cumsum(length + 1)]
    chars = np.concatenate([np.r_[0, np.cumsum(np.asarray(c, np.int64))] for c in rows["chars"]]).astype(np.int64)
    copies = rows["n_convs"].to_numpy(np.int64)

    # Each prefix is met at the first conversation that has it; the block's first one stands for all before it.
    lowest = np.r_[0, shared[1:] + 1]
    start = np.r_[0, np.cumsum(length - lowest + 1)]
    at = np.repeat(np.arange(n), length - lowest + 1)
    depth = np.arange(start[-1]) - start[at] + lowest[at]
    table = RangeMinima(shared)
    last = table.last(at, depth)
    went_on = (at == 0) & (depth <= shared[0])

    parent_at = table.first(at, depth - 1)
    parent = np.where(depth > 0, start[parent_at] + depth - 1 - lowest[parent_at], 0)
    least = RangeMinima(rows["conv_id"].to_numpy(np.int64)).minimum(at, last)

    def total(values: np.ndarray, first: np.ndarray) -> np.ndarray:
        sums = np.r_[0, np.cumsum(values)]
        return sums[last + 1] - sums[first]
    # Links to the conversation before lie inside the interval from its second conversation on.
    linked = np.where(went_on, 0, at + 1)
    repeated = total((copies - 1) * chars[place[1:] - 1], at) + total(chars[place[:-1] + np.maximum(shared, 0)], linked)

    is_open = went_on | (last == n - 1)
    keys = np.full(len(at), None, object)
    for row, of_row in ((0, went_on), (n - 1, last == n - 1)):
        keys[of_row] = np.array([*prefix_keys(paths[row]), None], object)[depth[of_row]]
    ends = np.where(depth == length[at], rows["ends_sha256"].to_numpy(object)[at], NO_ENDS)
    has_parent = depth > 0
    return pd.DataFrame({
        "key": keys, "parent_key": np.where(has_parent & is_open[parent], keys[parent], None),
        "conv_id": least, "depth": depth,
        "parent_conv_id": pd.Series(least[parent], dtype="Int64").where(has_parent),
        "n_convs": total(copies, at), "n_children": np.bincount(parent[has_parent & ~went_on], minlength=len(at)),
        "n_leaves": last + 1 - at - total(shared == turns_before, linked),
        "shared_chars": repeated, "chars_before": chars[place[at] + np.maximum(depth - 1, 0)],
        "ends_sha256": np.where(went_on, None, ends)})


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, chars``: each conversation's turn digests joined in order, and the code points of each turn.

    A digest covers role and text. A conversation takes 24 bytes a turn here, whatever its texts.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn"), F.md5(F.concat(F.hex(F.encode(role, "UTF-8")), F.lit(" "), text)).alias("digest"),
                    F.char_length(text).cast("long").alias("chars"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("said"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(ids.withColumn("said", F.lit(None).cast(rows.schema["said"].dataType)))
    said = F.col("said")
    return (rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
            .select("conv_id", F.unhex(F.array_join(F.transform(said, lambda t: t["digest"]), "")).alias("path"),
                    F.transform(said, lambda t: t["chars"]).alias("chars")))


def _distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for equal neighbours, with their number, least id and a digest of all ids; rows stream through."""
    now, state = None, None

    def closed() -> tuple:
        block, path, chars, least, count, ids = state
        return block, path, chars, least, count, ids.hexdigest()
    columns = ["block", "path", "chars", "conv_id", "n_convs", "ends_sha256"]
    for batch in batches:
        done = []
        for block, path, chars, conv_id in zip(batch["block"], batch["path"], batch["chars"], batch["conv_id"]):
            if path != now:
                if state is not None:
                    done.append(closed())
                now, state = path, [block, path, chars, conv_id, 1, hashlib.sha256(b"%d" % conv_id)]
            else:
                state[4] += 1
                state[5].update(b",%d" % conv_id)
        if done:
            yield pd.DataFrame(done, columns=columns)
    if state is not None:
        yield pd.DataFrame([closed()], columns=columns)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one (the root).

    ``turns`` has ``conv_id, turn, role, text``; other columns don't matter. ``conversations``
    (``conv_id``) adds conversations that may have no turn. A node is named by its
    least member ``conv_id`` and its ``depth``; ``parent_conv_id`` is null for the root.
    ``n_convs`` counts members, ``n_children`` the next turns, ``n_leaves`` the childless
    nodes of the subtree. ``saved_tokens`` adds up, over the subtree, the code points
    that needn't be read again if each node's text is read once. ``ends_sha256`` is the
    SHA-256 of the ascending, comma-joined ids of members that end here.

    A null turn comes first; turns of equal number are ordered by digest; repeated rows
    are repeated turns; null roles and texts are empty. Turns without a conv_id belong to no
    conversation and are left out. No conversation gives no rows. Equal conversations
    are counted by one task, as a hash over their ids in order can't be split; they stream through it.
    """
    paths = materialize(conversation_paths(turns, conversations), "conversation-paths")
    size = paths.agg(F.sum(F.length("path") + DIGEST_BYTES)).first()[0] or 0
    ordered = (paths.repartitionByRange(max(1, -(-size // block_bytes)), "path").sortWithinPartitions("path", "conv_id")
               .select(F.spark_partition_id().alias("block"), "path", "chars", "conv_id"))
    stored = materialize(ordered.mapInPandas(_distinct, DISTINCT), "distinct-conversations")
    # One row a block: the path that comes before it.
    before = stored.groupBy("block").agg(F.max("path").alias("path")).select(
        "block", F.lag("path").over(Window.orderBy("block")).alias("before"))

    def nodes_of(rows: pd.DataFrame, edge: pd.DataFrame) -> pd.DataFrame:
        return block_nodes(rows.sort_values("path", ignore_index=True), edge["before"].iloc[0])
    parts = materialize(stored.groupBy("block").cogroup(before.groupBy("block")).applyInPandas(nodes_of, PARTS), "trie-parts")

    whole = parts.where("key is null")
    merged = parts.where("key is not null").groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "shared_chars")],
        F.max("chars_before").alias("chars_before"), F.max("ends_sha256").alias("ends_sha256"))
    nodes = whole.unionByName(merged)
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    below = nodes.where("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("_parent"))
    saved = F.col("shared_chars") - (F.col("n_convs") - 1) * F.col("chars_before")
    return (nodes.where("parent_key is null").select(whole.columns).unionByName(below.select(whole.columns))
            .withColumn("saved_tokens", saved).select(NODE))
