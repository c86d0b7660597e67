"""Balanced label propagation: linked documents into the same shard, shards equal in rows."""

from __future__ import annotations

import json
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfsearch.llm.numbering import number_rows
from shelfsearch.sources.tables import materialize, read_table

log = logging.getLogger(__name__)

SHARDS = 40
#: Bytes that a row takes beside its text.
ROW_BYTES = 16
MAX_ROUNDS = 10


def _quota(shards: int, n_rows: int) -> list[int]:
    return [n_rows // shards + (s < n_rows % shards) for s in range(shards)]


def _pick(values: list[int], index) -> F.Column:
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), index.cast("int") + 1)


def propagate(links: DataFrame, quota: list[int], n_linked: int, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``_row, shard`` for every row of ``links`` (``_row, link``), moved towards the shards of its neighbours.

    Rows with the same link are neighbours. They start evenly spread. In each
    round every link counts its rows by shard and calls them to the shard that
    holds most (ties by a hash, so that links spread); a row follows the call with the most
    rows behind it. A shard admits no more rows than its quota leaves room
    for; the others stay and ask again, until nobody moves. Counts are combined
    before each shuffle, so a link with very many rows is 40 rows.
    """
    shards = len(quota)
    rows = materialize(links.select("_row").distinct().withColumn("_all", F.lit(0)), "linked-rows")
    placed = number_rows(rows, ["_all"], ["_row"], n_linked).select(
        "_row", (F.col("number") % shards).cast("int").alias("shard"))
    placed = materialize(placed, "shards")
    for _ in range(max_rounds):
        counts = links.join(placed, "_row").groupBy("link", "shard").count()
        calls = counts.groupBy("link").agg(F.max(F.struct("count", F.xxhash64("link", "shard").alias("tie"), "shard")).alias("call"))
        wish = links.join(calls, "link").groupBy("_row").agg(F.max("call")["shard"].alias("wish"))
        wishes = materialize(placed.join(wish, "_row"), "wishes")
        movers = wishes.where("wish <> shard")
        staying = {r["shard"]: r["count"] for r in wishes.where("wish = shard").groupBy("shard").count().collect()}
        asking = {(r["wish"], r["shard"]): r["count"] for r in movers.groupBy("wish", "shard").count().collect()}
        # Room counts rows that ask to leave as present, since they may have to stay.
        leaving = [sum(n for (_, at), n in asking.items() if at == s) for s in range(shards)]
        room = [quota[s] - staying.get(s, 0) - leaving[s] for s in range(shards)]
        # Two shards can also swap any number of rows without a change in size.
        admitted = {}
        for (to, at), n in asking.items():
            admitted[to, at] = min(n, asking.get((at, to), 0))
        for to, at in sorted(asking):
            more = min(asking[to, at] - admitted[to, at], room[to])
            if more > 0:
                admitted[to, at] += more
                room[to] -= more
        if not any(admitted.values()):
            return placed
        numbered = number_rows(movers, ["wish", "shard"], ["_row"], sum(asking.values()))
        allowed = [admitted.get((to, at), 0) for to in range(shards) for at in range(shards)]
        moved = numbered.select("_row", F.when(F.col("number") < _pick(allowed, F.col("wish") * shards + F.col("shard")),
                                               F.col("wish")).otherwise(F.col("shard")).cast("int").alias("shard"))
        placed = materialize(moved.unionByName(wishes.where("wish = shard").select("_row", "shard")), "shards")
    log.warning("rows still moved between shards after %d rounds", max_rounds)
    return placed


def whole_places(sizes: dict[int, int], room: list[int]) -> dict[int, list[int]]:
    """How many groups of each size every shard takes whole: the largest first, each where least room is left.

    ``sizes`` counts groups by size. Groups that fit in no shard are left out. If
    the shards have room for all rows, these are fewer than the shards.
    """
    room, places = list(room), {}
    for size, n in sorted(sizes.items(), reverse=True):
        places[size] = [0] * len(room)
        for s in sorted(range(len(room)), key=room.__getitem__):
            fit = min(n, room[s] // size)
            places[size][s] = fit
            room[s] -= fit * size
            n -= fit
    return places


def gather(links: DataFrame, placed: DataFrame, quota: list[int]) -> tuple[DataFrame, dict[str, int]]:
    """``placed`` with its torn groups made whole, and the sizes of groups that no shard can take whole.

    Calls can stop while groups are torn, if the shards that they call to are
    full. Those groups are then placed as wholes where the others leave room. Only if that
    can't hold them all are groups that aren't larger placed anew with them. Rows of groups that fit
    nowhere are left out. Every row has one link here. Only counts by size come to the driver.
    """
    groups = materialize(links.join(placed, "_row").groupBy("link", "shard").count().groupBy("link").agg(
        F.sum("count").alias("size"), F.count("shard").alias("n_shards"), F.max("shard").alias("shard")), "group-shards")
    largest = groups.where("n_shards > 1").agg(F.max("size")).first()[0]
    if largest is None:
        return placed, {}
    for moves in (F.col("n_shards") > 1, F.col("size") <= largest):
        staying, moving = groups.where(~moves), groups.where(moves).select("link", "size")
        taken = {r["shard"]: r["n"] for r in staying.groupBy("shard").agg(F.sum("size").alias("n")).collect()}
        sizes = {r["size"]: r["count"] for r in moving.groupBy("size").count().collect()}
        places = whole_places(sizes, [q - taken.get(s, 0) for s, q in enumerate(quota)])
        if all(sum(places[size]) == n for size, n in sizes.items()):
            break
    # A group's number among those of its size tells its shard: the first whose running count is above it.
    ends = json.dumps([{"size": size, "ends": [sum(n[:s + 1]) for s in range(len(n))]} for size, n in places.items()])
    table = links.sparkSession.range(1).select(F.inline(F.from_json(F.lit(ends), "array<struct<size: bigint, ends: array<bigint>>>")))
    moved = (number_rows(moving, ["size"], ["link"], sum(sizes.values())).join(F.broadcast(table), "size")
             .withColumn("shard", F.size(F.filter("ends", lambda end: end <= F.col("number")))))
    moved = materialize(moved.select("link", "size", "shard").unionByName(staying.select("link", "size", "shard")), "whole-groups")
    left = moved.where(F.col("shard") == len(quota)).select(F.col("link").cast("string"), "size").collect()
    whole = links.join(moved.where(F.col("shard") < len(quota)), "link").select("_row", "shard")
    return materialize(whole, "gathered"), {r["link"]: r["size"] for r in left}


def shard_documents(docs: DataFrame, link: str = "link", shards: int = SHARDS) -> DataFrame:
    """Adds ``shard, slot``: shards 0 to n-1 whose row counts differ by one at most, slots gapless from 0.

    ``link`` holds one value or an array of them. Rows that share a value are drawn into
    one shard as far as its quota allows; with arrays, which link rows across groups, few links are cut.
    What is free is then filled, emptiest shards first, with groups
    that no shard can take whole, and with rows without neighbours or
    with a null link. Null ids and
    repeated rows are rows like others; no rows give no rows. Columns of ``docs`` may
    have any name; those called ``shard`` and ``slot`` are replaced.
    """
    rows = materialize(docs.select(F.struct(*docs.columns).alias("_doc"), F.col(link).alias("_link"), F.monotonically_increasing_id().alias("_row")), "rows")
    n_rows = rows.count()
    quota = _quota(shards, n_rows)
    several = isinstance(docs.schema[link].dataType, ArrayType)
    each = rows.select("_row", (F.explode(F.array_distinct("_link")) if several else F.col("_link")).alias("link"))
    shared = materialize(each.where("link is not null").groupBy("link").count().where("count > 1"), "groups")
    # At most as many groups as shards are larger than a shard. Rows with several links can be drawn apart from such a group.
    large = {} if several else {str(r[0]): r["count"] for r in shared.where(F.col("count") > quota[0]).collect()}
    drawn = shared if several else shared.where(F.col("count") <= quota[0])
    links = materialize(each.join(drawn, "link").select("_row", "link"), "links")
    n_linked = links.select("_row").distinct().count()
    placed = propagate(links, quota, n_linked)
    if not several:
        placed, left = gather(links, placed, quota)
        large |= left
    taken_by = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}
    taken = [taken_by.get(s, 0) for s in range(shards)]
    linked = number_rows(placed, ["shard"], ["_row"], n_linked, "slot")
    group = F.col("_link").cast("string")
    free = materialize(rows.join(placed, "_row", "left_anti")
                       .select("_row", F.when(group.isin(*large), group).otherwise("").alias("_group")), "free")
    start, at_group = F.lit(sum(large.values())), 0
    for name, n in sorted(large.items(), key=lambda x: (-x[1], x[0])):
        start = F.when(F.col("_group") == name, at_group).otherwise(start)
        at_group += n
    free = number_rows(free, ["_group"], ["_row"], n_rows).withColumn("number", F.col("number") + start)
    order = sorted(range(shards), key=lambda s: taken[s] - quota[s])
    first = [sum(quota[s] - taken[s] for s in order[:i]) for i in range(shards)]
    at = reduce(lambda a, b: a + b, [(F.col("number") >= n).cast("int") for n in first]) - 1
    filled = free.withColumn("_at", at).select(
        "_row", _pick(order, F.col("_at")).cast("int").alias("shard"),
        (F.col("number") - _pick(first, F.col("_at")) + _pick([taken[s] for s in order], F.col("_at"))).alias("slot"))
    kept = [F.col("_doc")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return rows.join(linked.unionByName(filled), "_row").select(*kept, "shard", "slot")


def sharding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of equal row counts, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("link"))
    return shard_documents(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                        F.lit(None).cast("int").alias("grown_shard"))
