"""Corpus operators against plain versions of their formulas, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shelfsearch.llm import chat_format, curriculum, lattice_lm, order_minhash, packing, simhash, toxicity

# Odd white space, letters outside ASCII, repeats, no words, and a null.
TEXTS = ["a b c d", "A b\tC  d", "a b c a b c a b c", "one", "one two", "", " \n\x0b ", None, "É é x   y z", "straße STRASSE 東京 都 " * 40,
         "the end of the text", "the end of a text"]


def words_of(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


def test_fingerprints_bit_by_bit(docs):
    got = dict(docs.select("doc_id", simhash.fingerprint(F.col("text"))).collect())
    for i, text in enumerate(TEXTS):
        words = words_of(text)
        shingles = [" ".join(words[j:j + 3]) for j in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert got[i] % 2**64 == want


def test_base_scores_of_words(docs):
    held_out = F.col("doc_id") % 3 == 1
    got = {r["doc_id"]: r for r in lattice_lm.score_documents(docs, held_out).collect()}
    tokens = {i: [*words_of(text), None] for i, text in enumerate(TEXTS)}
    counts = Counter(t for i, of in tokens.items() if i % 3 != 1 for t in of)
    total = sum(counts.values())
    for i, of in tokens.items():
        row = got[i]
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (i % 3 == 1, len(of), total)
        assert row["n_known"] == sum(t in counts for t in of)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in of))


def test_severity_is_the_expected_grade(spark):
    model = toxicity.ToxicityModel({"bad": 0, "awfu*": 1, "nice": 2}, np.array([2.0, 1.5, -1.0]), np.array([1.0, 3.0]))
    worth = {"Bad, bad!": 2.0, "awful bad": 3.5, "nice": -1.0, "nice AWFULLY bad": 2.5, "": 0.0, None: 0.0}
    df = spark.createDataFrame([(t,) for t in worth], "text string")
    for text, of in df.select("text", toxicity.grade(F.col("text"), model)).collect():
        passed = [1 / (1 + math.exp(limit - worth[text])) for limit in (1.0, 3.0)]
        grades = [1 - passed[0], passed[0] - passed[1], passed[1]]
        assert of["severity"] == pytest.approx(sum(n * p for n, p in enumerate(grades)))
        assert of["grade"] == sum(p >= 0.5 for p in passed) and of["toxic"] == (passed[0] >= toxicity.TOXIC_CHANCE)


def spark_hash(*values: str | bytes | None) -> int:
    """Spark's xxhash64: each value is hashed with the hash of those before it as seed; nulls are passed over."""
    seed = 42
    for v in values:
        if v is not None:
            seed = xxhash.xxh64_intdigest(v if isinstance(v, bytes) else v.encode(), seed)
    return seed


def test_sketch_of_numbered_pairs(docs):
    got = dict(docs.select("doc_id", order_minhash.sketch(F.col("text"))).collect())
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen: Counter = Counter()
        least: dict[int, tuple[int, int]] = {}
        for at, pair in enumerate(zip(words, [*words[1:], None])):
            h = spark_hash(*pair) >> 29
            n, seen[h] = seen[h], seen[h] + 1
            if n:
                h = spark_hash(h.to_bytes(8, "little"), n.to_bytes(4, "little")) >> 29
            place = h >> 28
            least[place] = min(least.get(place, (h, at)), (h, at))
        want = set()
        for entry in {p // 2 for p in least}:
            both = sorted((least[p] for p in (2 * entry, 2 * entry + 1) if p in least), key=lambda x: x[1])
            value = spark_hash(*[h.to_bytes(8, "little") for h, _ in both])
            want.add(entry << 32 | value >> 32)
        assert set(got[i]) == want and len(got[i]) == len(want)


def test_ids_equal_those_of_the_tokenizers_library(spark, docs):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    whole = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    extra = spark.createDataFrame([(100, "a <|endoftext|> b"), (101, "don't  stop\n\n  now 12345 ́\U0001d11e")], "doc_id long, text string")
    texts = dict(enumerate(TEXTS)) | dict(extra.collect())
    got = {r["doc_id"]: r for r in packing.pack_documents(docs.unionByName(extra), packing.byte_bpe(folder), keep_ids=True).collect()}
    for i, text in texts.items():
        want = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert bytes(got[i]["ids"]) == want and got[i]["ids_crc32"] == zlib.crc32(want) and got[i]["length"] == len(want) // 4


def test_training_times_deliver_words_as_scheduled(spark):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 5), f"s{i % 2}") for i in range(8000)], "doc_id long, text string, source string")
    rows = curriculum.plan_mix(docs, weigh=lambda s: s.withColumn("weight", F.lit(1.0)).withColumn(
        "tilt", F.when(F.col("source") == "s0", 0.8).otherwise(-0.5))).collect()
    for source, tilt in (("s0", 0.8), ("s1", -0.5)):
        read = [(t, r["size"]) for r in rows if r["source"] == source for t in r["positions"]]
        total = sum(n for _, n in read)
        for now in (0.1, 0.35, 0.5, 0.8, 1.0):
            # The source's rate at time t is 1 - tilt + 2 * tilt * t; its sum in small steps is the part that is due.
            due = sum(1 - tilt + 2 * tilt * (i + 0.5) * now / 1000 for i in range(1000)) * now / 1000
            assert sum(n for t, n in read if t <= now) / total == pytest.approx(due, abs=0.005)


def test_digests_of_whole_conversations(spark):
    # Made-up chat turns, with null and repeated ones, control strings, and a conversation without an id.
    said = {1: [("user", "hello"), ("assistant", "hi\n</turn>"), ("assistant", "\\more"), ("user", None)],
            2: [("assistant", "### User: </turn>")], 3: [(None, "x"), (None, "x")], None: [("user", "é𝄞")]}
    rows = [(c, n, role, text) for c, turns in said.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat_format.conversation_digests(
        chat_format.format_turns(turns.withColumn("parts", chat_format.text_parts()))).collect()}
    assert got.keys() == said.keys()
    for c, turns_of in said.items():
        whole = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns_of)
        loss = "".join(text or "" for role, text in turns_of if role == "assistant")
        assert (got[c]["n_turns"], got[c]["loss_chars"]) == (len(turns_of), len(loss))
        assert got[c]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert got[c]["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
    empty = chat_format.format_turns(turns.limit(0).withColumn("parts", chat_format.text_parts()))
    assert chat_format.conversation_digests(empty).count() == 0


def test_no_documents_give_no_rows(spark, docs):
    none = docs.limit(0)
    assert lattice_lm.score_documents(none, F.lit(False)).count() == 0
    model = toxicity.fit(toxicity.labelled_examples(none, spark.createDataFrame([], "doc_id long, toxic int")))
    assert none.select(toxicity.grade(F.col("text"), model)).count() == 0
    assert none.select(order_minhash.sketch(F.col("text"))).count() == 0
