"""Text embedding: pluggable models behind one Arrow-batched UDF.

An embedder is a small picklable spec (``model_id``, ``dim``, ``batch_size``)
whose ``open()`` builds the model once per task; ``embed`` maps a batch of
texts to vectors. Spark ships the spec to executors and the model is never
shared with the driver.

The default model is feature hashing (Weinberger et al., 2009): lower-case,
split into tokens, count each token into bucket ``h(token) % dim`` with ``h``
the first 8 hex digits of its MD5, and scale to unit length. It matches words,
not meaning, and needs no weights, so corpus and queries embed identically on
every executor. A pretrained model plugs in behind the same interface.
"""

from __future__ import annotations

import hashlib
import logging
import re
import time
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

#: Calls to a model with the same texts before they are split or given up, and the first wait between them.
ATTEMPTS = 3
WAIT_SECONDS = 0.05
VECTOR_TYPE = T.ArrayType(T.FloatType())


def md5_bucket(token: str, dim: int) -> int:
    return int(hashlib.md5(token.encode("utf-8")).hexdigest()[:8], 16) % dim


class _HashingModel:
    """The per-task state of a hashing embedder: compiled pattern and a bucket cache."""

    cache_limit = 1_000_000

    def __init__(self, pattern: str, dim: int, unicode: bool):
        if unicode:
            import regex
            self._find = regex.compile(pattern).findall
        else:
            self._find = re.compile(pattern).findall
        self.dim = dim
        self._cache: dict[str, int] = {}

    def _bucket(self, token: str) -> int:
        b = self._cache.get(token)
        if b is None:
            if len(self._cache) >= self.cache_limit:
                self._cache.clear()
            b = md5_bucket(token, self.dim)
            self._cache[token] = b
        return b

    def vector(self, text: str | None) -> np.ndarray | None:
        if text is None:
            return None
        buckets = [self._bucket(t) for t in self._find(text.lower())]
        counts = np.bincount(np.asarray(buckets, dtype=np.int64), minlength=self.dim).astype(np.float64)
        n = np.sqrt(np.dot(counts, counts))
        if n > 0:
            counts /= n
        return counts.astype(np.float32)

    def embed(self, texts: pd.Series) -> list:
        return [self.vector(t) for t in texts]


@dataclass(frozen=True)
class HashingEmbedder:
    """Feature-hashing text embedder over ASCII letters and digits."""

    model_id: str = "hash-embed-64"
    dim: int = 64
    batch_size: int = 4096
    pattern: str = r"[a-z0-9]+"
    unicode: bool = False

    def open(self) -> _HashingModel:
        return _HashingModel(self.pattern, self.dim, self.unicode)


@dataclass(frozen=True)
class UnicodeHashingEmbedder(HashingEmbedder):
    """Hashing embedder whose tokens are runs of Unicode letters (L*) and decimal digits (Nd)."""

    model_id: str = "hash-embed-unicode-64"
    pattern: str = r"[\p{L}\p{Nd}]+"
    unicode: bool = True


@dataclass(frozen=True)
class OnnxSentenceEmbedder:
    """A pretrained sentence encoder in ONNX format, run with onnxruntime per task.

    ``model_path`` and ``tokenizer_path`` must be readable on every executor
    (a shared folder). Output vectors are mean-pooled token states; a text longer
    than the model takes is read in pieces of ``max_tokens``. No model
    ships with this repository, so this class is not covered by its tests.
    """

    model_path: str
    tokenizer_path: str
    model_id: str = "onnx-sentence"
    dim: int = 1536
    batch_size: int = 64
    max_tokens: int = 512

    def open(self):
        import onnxruntime as ort
        from tokenizers import Tokenizer

        spec = self

        class _Model:
            def __init__(self):
                self.session = ort.InferenceSession(spec.model_path, providers=["CPUExecutionProvider"])
                self.tok = Tokenizer.from_file(spec.tokenizer_path)
                self.tok.enable_truncation(spec.max_tokens)
                self.inputs = {i.name for i in self.session.get_inputs()}

            def embed(self, texts: pd.Series) -> list:
                known = [i for i, t in enumerate(texts) if t is not None]
                pieces = [(i, p.ids) for i, whole in zip(known, self.tok.encode_batch([texts.iloc[i] for i in known]))
                          for p in (whole, *whole.overflowing)]
                sums: dict[int, np.ndarray] = {}
                counts = np.zeros(len(texts))
                for at in range(0, len(pieces), spec.batch_size):
                    part = pieces[at:at + spec.batch_size]
                    lengths = np.array([len(ids) for _, ids in part])
                    mask = (np.arange(max(1, lengths.max())) < lengths[:, None]).astype(np.int64)
                    tokens = np.zeros_like(mask)
                    tokens[mask == 1] = np.concatenate([ids for _, ids in part])
                    feeds = {"input_ids": tokens, "attention_mask": mask, "token_type_ids": np.zeros_like(mask)}
                    states = self.session.run(None, {k: v for k, v in feeds.items() if k in self.inputs})[0]
                    for (i, ids), total in zip(part, (states * mask[..., None]).sum(axis=1)):
                        sums[i] = sums.get(i, 0) + total
                        counts[i] += len(ids)
                return [(sums[i] / max(counts[i], 1)).astype(np.float32) if i in sums else None for i in range(len(texts))]

        return _Model()


def call_model(model, texts: pd.Series, embedder, attempts: int = ATTEMPTS, wait: float = WAIT_SECONDS) -> tuple[list, list]:
    """The vector and the error (``refused``, ``wrong_width`` or null) of each text.

    A call holds at most ``embedder.batch_size`` texts. One that fails or
    returns too few vectors is repeated after a wait that doubles each time;
    then its halves are tried, so a text that the model refuses ends up alone
    and costs no other text its vector.
    """
    vectors: list = [None] * len(texts)
    errors: list = [None] * len(texts)
    waiting = [range(i, min(i + embedder.batch_size, len(texts))) for i in range(0, len(texts), embedder.batch_size)]
    while waiting:
        rows = waiting.pop()
        found = None
        for attempt in range(attempts):
            if attempt:
                time.sleep(wait * 2 ** (attempt - 1))
            try:
                found = model.embed(texts.iloc[rows.start:rows.stop])
            except Exception as failure:
                log.info("model call with %d texts failed: %s", len(rows), failure)
                continue
            if len(found) == len(rows):
                break
            found = None
        if found is None and len(rows) > 1:
            middle = (rows.start + rows.stop) // 2
            waiting += [range(rows.start, middle), range(middle, rows.stop)]
        elif found is None:
            errors[rows.start] = "refused"
        else:
            for i, vector in zip(rows, found):
                if vector is None or len(vector) == embedder.dim:
                    vectors[i] = vector
                else:
                    errors[i] = "wrong_width"
    return vectors, errors


def embed_or_error(text: Column, embedder, attempts: int = ATTEMPTS, wait: float = WAIT_SECONDS) -> Column:
    """``vector, error`` of a text column: exactly one of them is set, but for null texts, which have neither."""
    def _embed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = embedder.open()
        for texts in batches:
            vectors, errors = call_model(model, texts, embedder, attempts, wait)
            yield pd.DataFrame({"vector": pd.Series(vectors, dtype=object), "error": pd.Series(errors, dtype=object)})
    return F.pandas_udf(_embed, "vector array<float>, error string").asNondeterministic()(text)


def embedding_udf(embedder):
    """An iterator pandas UDF: one model per task, Arrow batches in, vectors out; a text without a vector is an error."""

    def _embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = embedder.open()
        for texts in batches:
            vectors, errors = call_model(model, texts, embedder)
            failed = [i for i, error in enumerate(errors) if error]
            if failed:
                raise RuntimeError(f"{len(failed)} texts have no vector, the first one: {errors[failed[0]]}")
            yield pd.Series(vectors, dtype=object)

    return F.pandas_udf(_embed, VECTOR_TYPE).asNondeterministic()


def embed_column(text: Column, embedder) -> Column:
    return embedding_udf(embedder)(text)


def embed_text(df: DataFrame, embedder=None, input: str = "content", output: str = "vector") -> DataFrame:
    """Add one dense float vector per row; null text gives a null vector.

    The UDF is marked non-deterministic so a filter on its output cannot make
    Spark evaluate it twice; filter rows before embedding instead.
    """
    embedder = embedder or HashingEmbedder()
    return df.withColumn(output, embed_column(F.col(input), embedder))


def embed_queries(queries: DataFrame, embedder=None, text: str = "text", output: str = "vector",
                  collection_model: str | None = None, collection_dim: int | None = None) -> DataFrame:
    """Embed query text as typed, with the collection's model; reject a model or width mismatch."""
    embedder = embedder or HashingEmbedder()
    if collection_model is not None and collection_model != embedder.model_id:
        raise ValueError(f"query model {embedder.model_id!r} does not match collection model {collection_model!r}")
    if collection_dim is not None and collection_dim != embedder.dim:
        raise ValueError(f"query width {embedder.dim} does not match collection width {collection_dim}")
    return (queries.withColumn(output, embed_column(F.col(text), embedder))
            .withColumn("model_id", F.lit(embedder.model_id)))
