"""Best-fit packing: documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsearch.llm.numbering import number_rows
from shelfsearch.sources.tables import materialize, read_table

SEQUENCE_TOKENS = 2048
#: Parts of the training time whose documents are packed together. Copies of a document in a mix of up to three
#: epochs are a sixth of the time apart at least, so they are never in the same part.
SPANS = 16
PIECES = "_row long, span int, piece int, start long, length long, ids_crc32 long, ids binary"


def byte_bpe(folder: str | None = None) -> Callable[[], Callable[[str], np.ndarray]]:
    """A loader of the encoder in ``byte_bpe_50k.json`` of a tokenizer folder (default: $TOKENIZER_DIR).

    Strings of special tokens in a text are ordinary text. Tasks load it for themselves.
    """
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def load():
        import json

        import tiktoken
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]["vocab"]
        # The file writes each byte as a printable character; these are the bytes in its order.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in printable}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in model.items() if all(c in byte_of for c in token)}
        ranks.pop(b"<|endoftext|>", None)
        pattern = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
        encoding = tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        return encoding.encode_to_numpy if hasattr(encoding, "encode_to_numpy") else encoding.encode_ordinary
    return load


def cut(docs: DataFrame, encoder: Callable, capacity: int = SEQUENCE_TOKENS, end_id: int = 0,
        keep_ids: bool = False) -> DataFrame:
    """The pieces of each row of ``_row long, span int, text``: its token ids and an end id, cut only if too long.

    The first piece takes what is left over from whole sequences. Null and
    empty texts are the end id alone. ``ids`` holds the ids (32-bit, little
    endian) if asked for.
    """
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder()
        for batch in batches:
            out = []
            for row, span, text in zip(batch["_row"], batch["span"], batch["text"]):
                ids = np.append(np.asarray(encode(text or ""), "<u4"), np.uint32(end_id)).astype("<u4")
                at, end = 0, len(ids) % capacity or capacity
                piece = 0
                while at < len(ids):
                    part = ids[at:end].tobytes()
                    out.append((row, span, piece, at, end - at, zlib.crc32(part), part if keep_ids else None))
                    at, end, piece = end, end + capacity, piece + 1
            yield pd.DataFrame(out, columns=["_row", "span", "piece", "start", "length", "ids_crc32", "ids"])
    return docs.select("_row", "span", "text").mapInPandas(of, PIECES)


def _best_pattern(price: np.ndarray, capacity: int) -> np.ndarray:
    """Counts of each length (index) that fit one sequence and have the highest total price: a knapsack."""
    lengths = np.flatnonzero(price > 0)
    value, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        fit = lengths[:np.searchsorted(lengths, room, "right")]
        value[room] = value[room - 1]
        if len(fit):
            worth = value[room - fit] + price[fit]
            best = int(np.argmax(worth))
            if worth[best] > value[room]:
                value[room], choice[room] = worth[best], fit[best]
    counts, room = np.zeros(capacity + 1, np.int64), capacity
    while room > 0:
        if choice[room]:
            counts[choice[room]] += 1
            room -= choice[room]
        else:
            room -= 1
    return counts


def _demand(histogram: dict[int, int], capacity: int) -> np.ndarray:
    demand = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        demand[length] = n
    return demand


def layouts(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS, rounds: int = 300) -> list[tuple[float, np.ndarray]]:
    """``(share of the sequences, counts by length)``: the layouts that pack pieces of these lengths best.

    The configuration linear program (fewest sequences whose layouts cover
    every length's count) is solved by multiplicative weights: each round a
    knapsack finds the layout worth most at the current prices, and prices of
    lengths that the layouts so far cover too little rise. The work depends
    on the number of lengths, not of pieces.
    """
    demand = _demand(histogram, capacity)
    demand[capacity] = 0
    if not demand.any():
        return []
    sizes = np.arange(capacity + 1)
    fewest = demand @ sizes / capacity
    log_price = np.zeros(capacity + 1)
    chosen: dict[bytes, int] = {}
    for _ in range(rounds):
        pattern = _best_pattern(np.where(demand > 0, sizes * np.exp(log_price), 0.0), capacity)
        chosen[pattern.tobytes()] = chosen.get(pattern.tobytes(), 0) + 1
        cover = np.minimum(fewest * pattern / np.maximum(demand, 1), 10.0)
        log_price += 0.03 * (1 - cover) * (demand > 0)
    return [(n / rounds, np.frombuffer(key, np.int64)) for key, n in sorted(chosen.items(), key=lambda x: (-x[1], x[0]))]


def configurations(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS, rounds: int = 300,
                   shares: list[tuple[float, np.ndarray]] | None = None) -> list[tuple[int, np.ndarray]]:
    """``(times, counts by length)``: sequence layouts that hold exactly the given pieces.

    Each layout's share (by default, of the best ones for these pieces), rounded
    down, is its number of sequences; the few pieces
    left are put in from the longest, each where it fits best.
    """
    shares = layouts(histogram, capacity, rounds) if shares is None else shares
    demand = _demand(histogram, capacity)
    plan: list[tuple[int, np.ndarray]] = []

    def take(pattern: np.ndarray, times: int) -> None:
        if times > 0:
            plan.append((times, pattern))
            demand[:] -= times * pattern

    full = np.zeros(capacity + 1, np.int64)
    full[capacity] = 1
    take(full, int(demand[capacity]))
    fewest = demand @ np.arange(capacity + 1) / capacity
    for share, pattern in shares:
        used = pattern > 0
        take(pattern, min(int(fewest * share), int((demand[used] // pattern[used]).min())))
    while demand.any():
        pattern, room = np.zeros(capacity + 1, np.int64), capacity
        while room and (fit := np.flatnonzero(demand[:room + 1] > pattern[:room + 1])).size:
            longest = int(fit[-1])
            n = min(room // longest, int(demand[longest] - pattern[longest]))
            pattern[longest] += n
            room -= n * longest
        used = pattern > 0
        take(pattern, int((demand[used] // pattern[used]).min()))
    return plan


def _places(plan: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Rows ``length, first number, count in the layout, first sequence, offset``, by length and number."""
    rows, numbered, sequence = [], {}, 0
    for times, pattern in plan:
        offset = 0
        for length in np.flatnonzero(pattern)[::-1].tolist():
            n = int(pattern[length])
            first = numbered.get(length, 0)
            rows.append((length, first, n, sequence, offset))
            numbered[length] = first + times * n
            offset += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id, offset`` to stored pieces; offsets of a sequence have no gaps.

    Each span of training time is packed by its own histogram of lengths, and
    its sequences follow those of the span before. Only the histograms (at most
    ``capacity`` rows each) come to the driver; the layouts are found once, for
    all spans. Pieces of a span and length are interchangeable: they are
    numbered, and the number decides the place.
    """
    counts = pieces.groupBy("span", "length").count().collect()
    by_span = np.zeros((max((r["span"] for r in counts), default=0) + 1, capacity + 1), np.int64)
    for r in counts:
        by_span[r["span"], r["length"]] = r["count"]
    histograms = [{int(n): int(h[n]) for n in np.flatnonzero(h)} for h in (by_span.sum(axis=0), *by_span)]
    shares = layouts(histograms[0], capacity)
    places = _places([part for h in histograms[1:] for part in configurations(h, capacity, shares=shares)])
    before = by_span.cumsum(axis=0) - by_span
    numbered = number_rows(pieces, ["span", "length"], ["_row", "piece", "ids_crc32"], int(by_span.sum()), "_number")
    keys = places[:, 0] << 44 | places[:, 1] if len(places) else places[:, 0]

    @F.pandas_udf("sequence_id long, offset long")
    def place(span: pd.Series, length: pd.Series, number: pd.Series) -> pd.DataFrame:
        lengths = length.to_numpy(np.int64)
        numbers = number.to_numpy(np.int64) + before[span.to_numpy(np.int64), lengths]
        _, start, n, sequence, offset = places[np.searchsorted(keys, lengths << 44 | numbers, "right") - 1].T
        return pd.DataFrame({"sequence_id": sequence + (numbers - start) // n,
                             "offset": offset + (numbers - start) % n * lengths})

    return (numbered.withColumn("_place", place("span", "length", "_number"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def pack_documents(docs: DataFrame, encoder: Callable | None = None, capacity: int = SEQUENCE_TOKENS,
                   keep_ids: bool = False, time: str | None = None) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, ids, sequence_id, offset`` for every row of documents.

    ``time`` names a column with the training time (0 to 1) of each row; sequence
    ids then rise with it, in steps of a sixteenth.
    Repeated rows and rows with a null id are packed each for itself; other
    columns take no part. No rows give no pieces.
    """
    span = F.least(F.floor(F.col(time) * SPANS), F.lit(SPANS - 1)) if time else F.lit(0)
    pieces = cut(docs.select(F.col("doc_id").cast("long").alias("_row"), span.cast("int").alias("span"), "text"), encoder or byte_bpe(), capacity,
                 keep_ids=keep_ids)
    return pack(materialize(pieces, "pieces"), capacity).withColumnRenamed("_row", "doc_id").drop("span")


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents")).drop("ids")


def packing_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The packed pieces of the mixed documents, with their token ids; sequences follow the training time."""
    return pack_documents(docs, keep_ids=True, time="training_time")
