"""Text likelihood under a subword lattice: every way to write a word in vocabulary pieces counts.

The pieces are those of an existing tokenizer; their probabilities are learned
here from the corpus. A text is its words and one end mark, and a word's
probability is the sum over all its segmentations. Since pieces never cross
words, the forward recursion runs once for each distinct word, not each place.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsearch.llm.words import ascii_words
from shelfsearch.sources.tables import materialize, read_table

#: Stands for the end of a text among words, which never hold a space.
END = b" "
#: Words with at least this part of all tokens are looked up in memory, so there are never more of them.
FREQUENT_WORDS = 300_000
#: Distinct words that a task counts before it hands its counts on.
_COUNTED = 500_000
_BATCH = 4096
#: Passes of expectation-maximisation over the word counts.
PASSES = 3
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def word_pieces(folder: str | None = None) -> list[tuple[bytes, bool]]:
    """The pieces of ``word_bpe_49k.json`` in a tokenizer folder (default: $TOKENIZER_DIR), and whether each ends a word."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    # The file writes each byte as a printable character; these are the bytes in its order.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    pieces = [(token.removesuffix("</w>"), token.endswith("</w>")) for token in sorted(vocabulary, key=vocabulary.get)
              if not token.startswith("<|")]
    return [(bytes(byte_of[c] for c in text), ends) for text, ends in pieces if text]


class Lattice:
    """Log-space forward and backward recursion over batches of words."""

    def __init__(self, pieces: list[tuple[bytes, bool]], log_p: np.ndarray):
        self.log_p = np.append(log_p, -np.inf)
        self.by_length: dict[int, list] = {}
        for length in sorted({len(p) for p, _ in pieces}):
            self.by_length[length] = []
            for ends in (False, True):
                of = [i for i, (p, e) in enumerate(pieces) if len(p) == length and e == ends]
                text = np.frombuffer(b"".join(pieces[i][0] for i in of), np.uint8).reshape(-1, length)
                keys = np.zeros(len(of), np.uint64)
                for column in text.T:
                    keys = keys * _PRIME + column + np.uint64(1)
                order = np.argsort(keys)
                self.by_length[length].append((keys[order], np.array(of, np.int64)[order]))

    def _find(self, length: int, ends: bool, keys: np.ndarray) -> np.ndarray:
        """Piece numbers of hashed substrings; the number after the last where there is none."""
        known, numbers = self.by_length[length][ends]
        if not len(known):
            return np.full(keys.shape, len(self.log_p) - 1)
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return np.where(known[at] == keys, numbers[at], len(self.log_p) - 1)

    def score(self, words: list[bytes], weights: np.ndarray | None = None, expected: np.ndarray | None = None) -> np.ndarray:
        """Natural log probability of each word; adds the pieces' expected counts to ``expected`` if given."""
        out = np.empty(len(words))
        order = np.argsort([len(w) for w in words], kind="stable")
        at = 0
        while at < len(order):
            # Long words are few; smaller batches keep the table of positions small.
            rows = order[at:at + max(1, min(_BATCH, (1 << 18) // (len(words[order[at]]) + 1)))]
            at += len(rows)
            out[rows] = self._batch([words[i] for i in rows], None if weights is None else weights[rows], expected)
        return out

    def _batch(self, words: list[bytes], weights: np.ndarray | None, expected: np.ndarray | None) -> np.ndarray:
        sizes = np.array([len(w) for w in words])
        n, width = len(words), int(sizes.max())
        text = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(n, width)
        row = np.arange(n)
        inner, last, keys = {}, {}, np.zeros((n, width), np.uint64)
        for length in range(1, min(width, max(self.by_length)) + 1):
            keys = keys[:, :width - length + 1] * _PRIME + text[:, length - 1:] + np.uint64(1)
            if length in self.by_length:
                inner[length] = self._find(length, False, keys)
                start = sizes - length
                last[length] = np.where(start >= 0, self._find(length, True, keys[row, np.maximum(start, 0)]), len(self.log_p) - 1)
        forward = np.full((n, width + 1), -np.inf)
        forward[:, 0] = 0
        with np.errstate(invalid="ignore"):
            for end in range(1, width):
                for length, piece in inner.items():
                    if length <= end:
                        forward[:, end] = np.logaddexp(forward[:, end], forward[:, end - length] + self.log_p[piece[:, end - length]])
            total = np.full(n, -np.inf)
            for length, piece in last.items():
                total = np.logaddexp(total, forward[row, np.maximum(sizes - length, 0)] + self.log_p[piece])
            if expected is None:
                return total
            backward = np.full((n, width + 1), -np.inf)
            scale = np.where(np.isfinite(total), total, 0.0)
            found, shares = [], []

            def share(piece: np.ndarray, log_share: np.ndarray) -> None:
                some = np.flatnonzero(log_share > -np.inf)
                found.append(piece[some])
                shares.append(weights[some] * np.exp(log_share[some] - scale[some]))

            for length, piece in last.items():
                start = np.maximum(sizes - length, 0)
                backward[row, start] = np.logaddexp(backward[row, start], self.log_p[piece])
                share(piece, forward[row, start] + self.log_p[piece])
            for start in range(width - 1, -1, -1):
                for length, piece in inner.items():
                    if start + length < width:
                        worth = self.log_p[piece[:, start]] + backward[:, start + length]
                        share(piece[:, start], forward[:, start] + worth)
                        backward[:, start] = np.logaddexp(backward[:, start], worth)
            expected += np.bincount(np.concatenate(found), np.concatenate(shares), len(expected))
        return total


def count_words(docs: DataFrame) -> DataFrame:
    """``word, train, everywhere``: how often each word and the end mark occur; docs have ``text, held_out``."""
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: tuple[Counter, Counter] = Counter(), Counter()

        def handed() -> pd.DataFrame:
            words = list(seen[0].keys() | seen[1].keys())
            train = [seen[0][w] for w in words]
            out = pd.DataFrame({"word": words, "train": train, "everywhere": [n + seen[1][w] for n, w in zip(train, words)]})
            seen[0].clear(), seen[1].clear()
            return out

        for batch in batches:
            for text, held_out in zip(batch["text"], batch["held_out"]):
                words = ascii_words(text)
                words.append(END)
                seen[held_out].update(words)
                if len(seen[0]) + len(seen[1]) > _COUNTED:
                    yield handed()
        yield handed()

    return (docs.select("text", "held_out").mapInPandas(of, "word binary, train long, everywhere long")
            .groupBy("word").agg(F.sum("train").alias("train"), F.sum("everywhere").alias("everywhere")))


def learn_pieces(words: DataFrame, pieces: list[tuple[bytes, bool]], passes: int = PASSES) -> np.ndarray:
    """Natural log probabilities of the pieces, learned from all distinct training words.

    Each word counts once, since the pieces have to spell words not seen
    before, and frequent words say little about those. The start is a Zipf law over the vocabulary's order, most useful piece
    first. Each pass shares every word among its segmentations by their probability. The
    driver only sees one number for each piece.
    """
    log_p = -np.log(np.arange(len(pieces)) + 10.0)
    log_p -= np.log(np.exp(log_p).sum())
    training = words.where((F.col("train") > 0) & (F.col("word") != F.lit(END))).select("word")
    for _ in range(passes):
        shared = words.sparkSession.sparkContext.broadcast((pieces, log_p))

        def of(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            lattice = Lattice(*shared.value)
            expected = np.zeros(len(lattice.log_p))
            for batch in batches:
                lattice.score(batch["word"].tolist(), np.ones(len(batch)), expected)
            used = np.flatnonzero(expected[:-1] > 0)
            yield pd.DataFrame({"piece": used, "n": expected[used]})

        found = training.mapInPandas(of, "piece int, n double").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
        shared.destroy()
        counts = np.full(len(pieces), 0.1)
        counts[found["piece"].to_numpy(int)] += found["n"].to_numpy(float)
        log_p = np.log(counts / counts.sum())
    return log_p


def score_words(words: DataFrame, pieces: list[tuple[bytes, bool]], log_p: np.ndarray) -> DataFrame:
    """Adds ``score``: log10 of each word's probability over all its segmentations.

    A word of the training corpus is also a piece by itself: its count, less a
    discount, is the weight of that segmentation, and what the discounts
    free (Ney et al. 1994) is the weight of all segmentations into vocabulary
    pieces. The probabilities of all words and the end mark add up to 1.
    """
    once, twice, known, tokens = words.agg(F.count_if(F.col("train") == 1), F.count_if(F.col("train") == 2),
                                           F.count_if(F.col("train") > 0), F.sum("train")).first()
    discount = (once + 0.5) / (once + 2 * twice + 1)
    left = discount * (known or 0) + 1
    total = (tokens or 0) + 1
    shared = words.sparkSession.sparkContext.broadcast((pieces, log_p))

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = Lattice(*shared.value)
        for batch in batches:
            whole = np.maximum(batch["train"].to_numpy(float) - discount, 0)
            with np.errstate(divide="ignore"):
                score = np.logaddexp(np.log(whole), np.log(left) + lattice.score(batch["word"].tolist()))
            yield batch.assign(score=(score - np.log(total)) / np.log(10))
    return words.mapInPandas(of, "word binary, train long, everywhere long, score double")


def score_documents(docs: DataFrame, held_out: Column, folder: str | None = None) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of documents.

    The model learns from rows where ``held_out`` isn't true. ``score`` is the
    log10 probability of the text under the lattice, ``base_score`` that of its
    words with add-one smoothing. Null and empty texts are the end mark alone.
    Repeated rows and null ids are rows like others.

    Frequent words are looked up in memory; a bound on their share of all tokens
    bounds their number. The others are joined to the table of words.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counted = materialize(count_words(rows), "word-counts")
    tokens, known, everywhere = counted.agg(F.sum("train"), F.count_if(F.col("train") > 0), F.sum("everywhere")).first()
    tokens = tokens or 0
    pieces = word_pieces(folder)
    base = F.log10((F.col("train") + 1) / F.lit(float(tokens + known + 1)))
    words = materialize(score_words(counted, pieces, learn_pieces(counted, pieces)).withColumn("base", base), "word-scores")
    frequent = words.where(F.col("everywhere") * FREQUENT_WORDS >= F.lit(everywhere or 0)).toPandas()
    numbers = {w: i for i, w in enumerate(frequent["word"])}
    table = np.vstack([frequent[["base", "score"]].to_numpy(float), [[0.0, 0.0]]])
    shared = spark.sparkContext.broadcast((numbers, table, np.append(frequent["train"].to_numpy() > 0, False)))

    schema = pa.schema([("row", pa.int64()), ("word", pa.binary()), ("n", pa.int64()), ("doc_id", pa.int64()),
                        ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                        ("base", pa.float64()), ("score", pa.float64())])

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, table, seen = shared.value
        for batch in batches:
            out = []
            for row, doc_id, text, held in zip(*(column.to_pylist() for column in batch.columns)):
                tokens = ascii_words(text)
                tokens.append(END)
                at = np.fromiter(map(numbers.get, tokens, repeat(-1)), np.int64, len(tokens))
                # The key holds a space, so it never meets a word.
                out.append((row, b"row %d" % row, 1, doc_id, held, len(tokens), int(seen[at].sum()), *table[at].sum(axis=0)))
                out += [(row, w, n, *[None] * 6) for w, n in Counter(tokens[i] for i in np.flatnonzero(at < 0)).items()]
                if len(out) > _COUNTED:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
                    out = []
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    parts = (rows.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text", "held_out")
             .mapInArrow(of, "row long, word binary, n long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double"))
    looked_up = words.where(F.col("everywhere") * FREQUENT_WORDS < F.lit(everywhere or 0)).select(
        "word", F.col("base").alias("word_base"), F.col("score").alias("word_score"), (F.col("train") > 0).alias("word_known"))

    def total(name: str, word: Column) -> Column:
        return F.sum(F.coalesce(name, F.lit(0)) + F.coalesce(F.col("n") * word, F.lit(0)))

    return (parts.join(looked_up, "word", "left").groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.sum("n_tokens").alias("n_tokens"),
                 total("n_known", F.col("word_known").cast("long")).alias("n_known"),
                 F.lit(tokens).cast("long").alias("train_tokens"),
                 total("base", F.col("word_base")).alias("base_score"), total("score", F.col("word_score")).alias("score"))
            .drop("row"))


def lattice_lm_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likelihood, with a seventh of them, by a checksum of the id, held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_table(spark, tables_dir, "documents"), held_out)
