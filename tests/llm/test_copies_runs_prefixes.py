"""Exact copies, periodic runs and the prefix trie against brute-force versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfsearch.llm import exact_copies, periodic_runs, prefix_trie
from tests.conftest import data_root, duckdb_rows, rows_of

DOCS = "doc_id long, text string, kept string, run string"
# Null ids, null and empty texts, repeated rows, a long text, and columns that are named like helpers.
ODD = [(1, "a b", "x", "r"), (1, "a b", "x", "r"), (7, "a b", None, None), (2, None, None, None), (3, "", "x", "r"), (None, "a b", "y", "r"),
       (None, "c", "y", "r"), (4, "  \t ", "y", "r"), (6, "x " * 50000, "y", "r")]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
@pytest.mark.parametrize("parts", [1, 20])
def test_copies_match_brute_force(spark, keep, parts):
    rng = random.Random(parts)
    rows = [*ODD, *[(i, "hot" if i % 3 == 0 else f"t{rng.randrange(150)}", None, None) for i in range(100, 500)]]
    got = exact_copies.exact_copies(spark.createDataFrame(rows, DOCS).repartition(parts), keep=keep).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[hashlib.sha256((r[1] or "").encode()).hexdigest()].append(r[0])
    assert sorted(str((r["doc_id"], r["text_sha256"])) for r in got) == sorted(str((i, t)) for t, ids in groups.items() for i in ids)
    for text, ids in groups.items():
        mine = [r for r in got if r["text_sha256"] == text]
        known = [i for i in ids if i is not None]
        best = (min if keep == "smallest" else max)(known) if known else None
        assert {(r["keep_id"], r["group_size"]) for r in mine} == {(best, len(ids))}
        assert [r["doc_id"] for r in mine if r["kept"]] == [best]


def test_no_copies_without_rows(spark):
    assert exact_copies.exact_copies(spark.createDataFrame([], DOCS)).count() == 0


def test_copies_of_all_documents(spark):
    folder = os.path.join(data_root(), "sf0.01")
    assert rows_of(exact_copies.exact_copies_job(spark, folder)) == duckdb_rows(folder, exact_copies.EXACT_COPIES_SQL)


def brute_runs(words):
    """Every maximal stretch of the least period with at least six words and four periods."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for end in range(q, len(words) + 1):
            if end == len(words) or words[end] != words[end - q]:
                if end - start >= max(6, 4 * q):
                    found.setdefault((start, end - start), q)
                start = end - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def test_runs_match_brute_force():
    rng = np.random.default_rng(1)
    seen = 0
    for trial in range(600):
        words = [b"%d" % w for w in rng.integers(0, 1 + trial % 5, rng.integers(0, 90))]
        for _ in range(trial % 3):
            p, at = int(rng.integers(1, 9)), int(rng.integers(0, len(words) + 1))
            words[at:at] = ([b"%d" % w for w in rng.integers(0, 6, p)] * 12)[:int(rng.integers(4 * p, 12 * p))]
        runs = brute_runs(words)
        seen += len(runs)
        assert periodic_runs.runs_of_words(words) == runs
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert periodic_runs.collapse(words, runs) == b" ".join(w for i, w in enumerate(words) if i not in dropped)
    assert seen > 600


def test_runs_of_very_long_texts():
    assert periodic_runs.runs_of_words([b"a"] * 300_000) == [(0, 300_000, 1)]
    words = [b"%d" % (i % 1000) for i in range(200_000)]
    assert periodic_runs.runs_of_words([b"x", *words, b"x"]) == [(1, 200_000, 1000)]


def test_report_of_runs(spark):
    rows = [(1, "so " + "a b " * 4 + "c c c c c c", "x", "r"), (2, None, None, None), (3, "", None, None), (None, "a b c", None, None), (1, "d e \n" * 6, None, None)]
    got = periodic_runs.report_runs(spark.createDataFrame(rows, DOCS)).collect()
    def sha(s):
        return hashlib.sha256(s.encode()).hexdigest()
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, [
        (1, 2, 9, 6, 1, 6000, sha("1,8,2\n9,6,1\n"), sha("so a b c")), (2, 0, None, None, None, None, sha(""), sha("")),
        (3, 0, None, None, None, None, sha(""), sha("")), (None, 0, None, None, None, None, sha(""), sha("a b c")),
        (1, 1, 0, 6, 1, 6000, sha("0,6,1\n"), sha("d e"))]))
    assert periodic_runs.report_runs(spark.createDataFrame([], DOCS)).count() == 0


def brute_trie(conversations):
    """Every node of the trie of ``{conv_id: [(role, text), ...]}``, as the operator returns it."""
    members = defaultdict(list)
    for c, said in sorted(conversations.items()):
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
    out = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        out.append((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids),
                    sum(len(n) == len(node) + 1 for n in below),
                    sum(not any(m[:-1] == n and m for m in below) for n in below),
                    sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                    hashlib.sha256(",".join(str(c) for c in ids if len(conversations[c]) == len(node)).encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("block_bytes", [1, 300, 1 << 20])
@pytest.mark.parametrize("seed", [1, 2])
def test_trie_matches_brute_force(spark, block_bytes, seed):
    rng = random.Random(seed)
    texts = ["", "yes", "no é𝄞", "a longer text"]
    conversations = {c * 7: [("user" if d % 2 else "", rng.choice(texts[:1 + seed * 2])) for d in range(rng.choice([0, 1, 2, 3, 6]))] for c in range(90)}
    conversations |= {c: conversations[7] for c in range(1001, 1040)}  # a large group of copies
    conversations[2000] = [("", "yes")] * 300
    # Null turns come first, null roles and texts are empty, and turns without an id belong nowhere.
    rows = [(c, None if d == 0 else d, role or None, text or None, "x") for c, said in conversations.items() for d, (role, text) in enumerate(said)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn int, role string, text string, path string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie.prefix_trie(turns, ids, block_bytes)
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute_trie(conversations)


def test_trie_of_nothing(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.prefix_trie(turns).count() == 0
    alone = prefix_trie.prefix_trie(turns, spark.createDataFrame([(5,)], "conv_id long")).collect()
    assert [tuple(r) for r in alone] == [(5, 0, None, 1, 0, 1, 0, hashlib.sha256(b"5").hexdigest())]


def test_range_minima():
    rng = np.random.default_rng(3)
    for n in (1, 2, 3, 17, 64):
        values = rng.integers(0, 5, n)
        table = prefix_trie.RangeMinima(values)
        first, last = np.array([(i, j) for i in range(n) for j in range(i, n)]).T
        assert (table.minimum(first, last) == [values[i:j + 1].min() for i, j in zip(first, last)]).all()
        at, least = np.repeat(np.arange(n), 6), np.tile(np.arange(6), n)
        for i, d, right, left in zip(at, least, table.last(at, least), table.first(at, least)):
            assert right == max(j for j in range(i, n) if (values[i + 1:j + 1] >= d).all())
            assert left == min(j for j in range(i + 1) if (values[j + 1:i + 1] >= d).all())
