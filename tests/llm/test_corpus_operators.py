"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfsearch.llm import (chat_format, curriculum, kmeans_tree, lattice_lm, main_text, order_minhash, packing, sharding,
                             simhash, toxicity)

DOCS = "doc_id long, text string, source string, _row string"
# Null ids, null and empty texts, repeated rows, and a column that is named like a helper.
ODD = [(1, "a b c d e f", "x", "r"), (1, "a b c d e f", "x", "r"), (2, None, None, None), (3, "", "x", "r"), (None, "a b c d e f", "y", "r"),
       (4, "  \t ", "y", "r"), (5, "word", "y", "r"), (6, "x " * 5000, "y", "r")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_simhash_groups_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = [int(x) for x in rng.integers(-2**62, 2**62, 40)]
    values = base + [b ^ (1 << int(i)) ^ (1 << int(j)) for b in base[:20] for i, j in [rng.integers(0, 63, 2)]] + base[:5]
    values += [0, 3, 15, 63]  # a chain of steps of two bits
    found = simhash.links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    from shelfsearch.llm.components import connected_components
    got = {r["node"]: r["component"] for r in connected_components(found, "fingerprint", "leader").collect()}
    for a in set(values):
        reach, todo = {a}, [a]
        while todo:
            x = todo.pop()
            new = {v for v in values if bin((x ^ v) & (2**64 - 1)).count("1") <= 2} - reach
            reach |= new
            todo += new
        assert got.get(a, a) == min(reach)


def test_near_copies_of_odd_rows(odd, none):
    got = simhash.near_copies(odd).collect()
    assert len(got) == len(ODD)
    assert {r["component_id"] for r in got if r["doc_id"] in (1, None)} == {1}
    assert {r["component_id"] for r in got if r["doc_id"] in (2, 3, 4)} == {2}
    assert simhash.near_copies(none).count() == 0
    kept = simhash.keep_one_per_group(odd.sparkSession, odd, "")
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "2", "5", "6"]
    # Made-up rows: one id with two different texts, and null ids whose text nothing else holds.
    rows = [(1, "a b c d", "", ""), (1, "w x y z", "", ""), (1, "w x y z", "", ""), (None, "k l m n", "", ""), (None, "k l m n", "", ""), (2, "a b c d", "", "")]
    kept = simhash.keep_one_per_group(odd.sparkSession, odd.sparkSession.createDataFrame(rows, DOCS), "")
    assert sorted((str(r["doc_id"]), r["text"]) for r in kept.collect()) == [("1", "a b c d"), ("1", "w x y z"), ("None", "k l m n")]


def test_chain_is_one_component(spark):
    from shelfsearch.llm.components import connected_components
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(chain, "a", "b").collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_mix_reaches_targets(spark, odd, none):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 7), f"s{i % 3}", None) for i in range(6000)], DOCS)
    rows = curriculum.plan_mix(docs).groupBy("source").agg(
        F.sum(F.size("positions") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.max(F.size("positions")).alias("n")).collect()
    total = sum(1 + i % 7 for i in range(6000))
    for r in rows:
        assert r["target"] == pytest.approx(total * (int(r["source"][1]) + 1) / 6)
        assert r["taken"] == pytest.approx(r["target"], rel=0.01) and r["n"] <= 3
    assert curriculum.plan_mix(odd).count() == len(ODD) and curriculum.plan_mix(none).count() == 0
    assert curriculum.mix(docs).columns == docs.columns


def test_full_sources_pass_their_share_on(spark):
    sources = spark.createDataFrame([("a", 10, 1.0), ("b", 10, 1.0), ("c", 980, 1.0), ("d", 0, 5.0)], "source string, source_size long, weight double")
    got = {r["source"]: r["target"] for r in curriculum.targets(sources).collect()}
    assert got == {"a": 30.0, "b": 30.0, "c": 940.0, "d": 0.0}


def test_packing_places_every_piece(odd, none):
    def encoder():
        return lambda text: list(text.encode())
    rows = packing.pack_documents(odd, encoder, capacity=64, keep_ids=True).collect()
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in rows)
    for (s, o, n), (s2, o2, _) in zip(places, places[1:]):
        assert (s2 == s and o2 == o + n) or (s2 > s and o2 == 0 and o + n <= 64)
    text = b"".join(np.frombuffer(r["ids"], "<u4").astype(np.uint8).tobytes()
                    for r in sorted((r for r in rows if r["doc_id"] == 6), key=lambda r: r["piece"]))
    assert text == b"x " * 5000 + b"\0"
    assert all(r["ids_crc32"] == zlib.crc32(r["ids"]) for r in rows)
    assert packing.pack_documents(none, encoder).count() == 0


def test_sequences_follow_the_mix(spark):
    docs = spark.createDataFrame([(i, f"word{i} " * 150, f"s{i % 2}", None) for i in range(400)], DOCS)
    mixed = curriculum.mix_stage(spark, docs, "").localCheckpoint()
    rows = packing.packing_stage(spark, mixed, "").collect()
    at = {}
    for r in rows:
        at.setdefault(r["doc_id"], []).append(r["sequence_id"])
    copies = [sorted(s) for s in at.values() if len(s) > 1]
    assert len(rows) == mixed.count() and copies and all(b - a > 1 for s in copies for a, b in zip(s, s[1:]))
    # Documents read once, in order of training time: the first quarter is in earlier sequences than the last.
    once = [at[r["doc_id"]][0] for r in curriculum.mix(docs).collect() if len(at[r["doc_id"]]) == 1]
    assert max(once[:len(once) // 4]) < min(once[-len(once) // 4:])
    assert all(zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"] for r in rows)


def test_configurations_hold_exactly_the_pieces():
    lengths = np.minimum(512, np.random.default_rng(0).lognormal(4, 1, 5000).astype(int) + 1)
    plan = packing.configurations(dict(Counter(lengths.tolist())), 512, rounds=60)
    assert (sum(n * p for n, p in plan)[1:] == np.bincount(lengths, minlength=513)[1:]).all()
    assert sum(n for n, _ in plan) <= 1.01 * lengths.sum() / 512 + 1


def test_shards_are_even_and_keep_groups(spark, odd, none):
    docs = spark.createDataFrame([(i, i % 50 if i < 400 else 1000 if i < 700 else i) for i in range(1003)], "doc_id long, link long")
    rows = sharding.shard_documents(docs, shards=8).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert len(rows) == 1003 and len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1
    for s in sizes:
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(sizes[s]))
    split = [g for g in range(50) if len({r["shard"] for r in rows if r["link"] == g}) > 1]
    assert not split
    assert len({r["shard"] for r in rows if r["link"] == 1000}) <= 5  # 300 rows, where each shard has about 75 left
    assert sharding.shard_documents(odd.withColumn("link", F.xxhash64("text")), shards=3).count() == len(ODD)
    assert sharding.shard_documents(none.withColumn("link", F.lit(1))).count() == 0


@pytest.mark.parametrize("groups, size", [(6, 70), (7, 60), (8, 90)])
def test_groups_of_most_of_a_shard_stay_whole(spark, groups, size):
    docs = spark.createDataFrame([(i, i % groups if i < groups * size else 1000 + i) for i in range(800)], "doc_id long, link long")
    rows = sharding.shard_documents(docs, shards=8).collect()
    assert sorted((r["shard"], r["slot"]) for r in rows) == [(s, n) for s in range(8) for n in range(100)]
    assert all(len({r["shard"] for r in rows if r["link"] == g}) == 1 for g in range(groups))


def test_groups_that_fit_nowhere_take_few_shards(spark):
    docs = spark.createDataFrame([(i, i % 5) for i in range(300)], "doc_id long, link long")
    rows = sharding.shard_documents(docs, shards=4).collect()
    assert sorted((r["shard"], r["slot"]) for r in rows) == [(s, n) for s in range(4) for n in range(75)]
    assert sorted(len({r["shard"] for r in rows if r["link"] == g}) for g in range(5)) == [1, 1, 1, 1, 4]


def test_torn_groups_move_and_whole_ones_stay(spark):
    # Made-up shards: group 0 is torn, groups 1 to 4 are whole and of its size or smaller.
    places = {0: [0, 1], 1: [0, 0], 2: [1, 1], 3: [2], 4: [3]}
    rows = [(10 * g + i, g, s) for g, at in places.items() for i, s in enumerate(at)]
    links, placed = spark.createDataFrame([r[:2] for r in rows], "_row long, link long"), spark.createDataFrame([(r[0], r[2]) for r in rows], "_row long, shard int")
    whole, left = sharding.gather(links, placed, [3, 3, 3, 3])
    got = dict(whole.collect())
    assert not left and got[0] == got[1] and all(got[row] == shard for row, g, shard in rows if g)


def test_linked_rows_of_a_graph_meet(spark):
    # Made-up graph: 24 circles of 50 rows; each row shares four links with its circle, one row in ten a link with another circle.
    rng = np.random.default_rng(6)
    rows = [(i, [f"{i % 24}/{n}" for n in rng.choice(6, 4, replace=False)] + ([f"x{i // 20}"] if i % 10 == 0 else [])) for i in range(1200)] + [(-1, None), (-2, [])]
    got = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, link array<string>"), shards=6).collect()
    sizes, at = Counter(r["shard"] for r in got), {r["doc_id"]: r["shard"] for r in got}
    assert len(at) == len(got) == 1202 and max(sizes.values()) - min(sizes.values()) <= 1
    pairs = [(a, b) for a, b in rng.integers(0, 1200, (60_000, 2)).tolist() if a != b and a % 24 == b % 24]
    assert sum(at[a] != at[b] for a, b in pairs) / len(pairs) < 0.4  # evenly dealt: 0.83


def test_order_minhash_follows_order_and_edits(spark):
    words = [f"w{i}" for i in range(400)]
    texts = {"same": words, "edited": words[:380] + ["new"] * 20, "reversed": words[::-1], "other": [f"v{i}" for i in range(400)]}
    df = spark.createDataFrame([(k, " ".join(v), " ".join(words)) for k, v in texts.items()] + [("none", None, ""), ("one", "a", "a")], "k string, a string, b string")
    got = {r["k"]: r["n"] for r in df.select("k", order_minhash.likeness(order_minhash.sketch(F.col("a")), order_minhash.sketch(F.col("b"))).alias("n")).collect()}
    assert got["same"] == got["none"] == got["one"] == 1 and got["other"] == 0 and got["edited"] > 0.7 > 0.1 > got["reversed"]


def test_lattice_sums_all_segmentations(spark, odd):
    pieces = [(b"a", False), (b"a", True), (b"b", False), (b"b", True), (b"ab", False), (b"ab", True), (b"ba", False)]
    log_p = np.log([.1, .2, .15, .05, .2, .1, .2])

    def brute(word):
        return sum(np.exp(p) * (not rest if ends else brute(rest) if rest else 0)
                   for (piece, ends), p in zip(pieces, log_p) if word.startswith(piece) for rest in [word[len(piece):]])
    words = [b"a", b"ab", b"abab", b"bbaab", b"ab" * 9]
    expected = np.zeros(8)
    assert np.exp(lattice_lm.Lattice(pieces, log_p).score(words, np.ones(5), expected)) == pytest.approx([brute(w) for w in words])
    assert sum(expected[i] * len(p) for i, (p, _) in enumerate(pieces)) == pytest.approx(sum(map(len, words)))
    rows = lattice_lm.score_documents(odd, F.col("doc_id") == 5).collect()
    assert len(rows) == len(ODD) and all(np.isfinite(r["score"]) and r["n_known"] <= r["n_tokens"] for r in rows)


def test_toxicity_on_held_out_texts(spark, odd):
    rng = np.random.default_rng(2)
    def text(toxic):
        words = rng.choice([f"w{i}" + "xyzab"[i % 5] * 3 for i in range(200)], 30).tolist()
        return " ".join(words + (["badword"] * 1 if toxic else []))
    rows = [(text(i % 5 == 0), int(i % 5 == 0)) for i in range(1500)]
    model = toxicity.fit(spark.createDataFrame(rows[:1000], "text string, grade int"))
    held_out = spark.createDataFrame(rows[1000:], "text string, grade int").select("grade", toxicity.grade(F.col("text"), model).alias("of")).collect()
    assert sum(r["of"]["toxic"] == bool(r["grade"]) for r in held_out) >= 495
    assert not any(r["of"]["toxic"] for r in odd.select(toxicity.grade(F.col("text"), model).alias("of")).collect())
    nothing = toxicity.fit(spark.createDataFrame([], "text string, grade int"))
    assert nothing.chances("badword")[0] < 1e-9


def test_ordinal_thresholds_share_weights():
    rng = np.random.default_rng(3)
    rows = [np.flatnonzero(rng.random(6) < 0.5) for _ in range(2000)]
    worth = np.array([r.sum() for r in rows]) + rng.logistic(size=2000)
    weights, thresholds = toxicity.fit_ordinal(rows, np.digitize(worth, [4, 8, 12]), 6)
    assert weights == pytest.approx(range(6), abs=0.7) and thresholds == pytest.approx([4, 8, 12], abs=1.2)


def test_minimum_cut_is_least():
    rng = np.random.default_rng(4)
    for _ in range(60):
        n = 8
        lean = rng.normal(size=n).tolist()
        borders = [(int(a), int(b), float(c)) for a, b, c in zip(rng.integers(0, n, 12), rng.integers(0, n, 12), rng.random(12)) if a != b]
        def cost(labels):
            return sum(max(v, 0) if not x else max(-v, 0) for v, x in zip(lean, labels)) + sum(c for a, b, c in borders if labels[a] != labels[b])
        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert cost(main_text.minimum_cut(lean, borders)) == pytest.approx(best)


def test_main_text_of_a_made_up_page():
    page = """<html><head><title>No</title></head><body><header><a href=/>Home</a></header><nav><ul><li><a>Menu</a></ul></nav>
    <div class="cookie-notice">We use cookies, a lot of them, on every page of this site.</div>
    <article><h1>A title</h1><p>First &amp;  best <b>bo</b>ld text, long enough.<p>Short.<script>var x = "<p>";</script>
    <aside>Read this other story, it is about something else entirely.</aside><p>The end of it.</p></article>
    <div id="comments"><p>I liked this article very much, thank you.</p></div><footer>&copy; us</footer>"""
    assert main_text.main_text(page) == "A title First & best bold text, long enough. Short. The end of it."
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<nav>x</nav>") == ""


@pytest.mark.parametrize("wrapper", ["form id=form1", 'div class="layout has-sidebar"', 'div class="page with-comments"', 'div class="sidebar-right"'])
def test_main_text_inside_a_wrapper_of_the_page(wrapper):
    # A made-up page.
    page = f"""<body><{wrapper}><nav><a href=/>Home</a></nav><article><h1>A title</h1><p>The text of it, long enough to be read.</p></article>
    <div id="comments"><article class="comment"><p>I liked this article very much, thank you.</p></article></div>
    <aside><article><h3>Other</h3><p>Read this other story, it is about something else.</p></article></aside></{wrapper.split()[0]}>"""
    assert main_text.main_text(page) == "A title The text of it, long enough to be read."
    assert main_text.main_text(page.replace("<article><h1>", "<main><h1>").replace("</p></article>", "</p></main>", 1)) == main_text.main_text(page)


@pytest.mark.parametrize("text", ["", "\\", "\\### User: </turn>", "a</turn>\n### Assistant: b\\", "<image:1> \\\\<image:2>", "\n"])
def test_turns_read_back(text):
    for role in ("user", "assistant", "Tool x: y", ""):
        written, start, end, _, _ = chat_format.format_turn(role, [{"type": "text", "text": text}])
        assert chat_format.read_turn(written) == (role, text)
        assert chat_format.unescape(written[start:end]) == (text if role == "assistant" else "")


def test_attachments_become_ordered_placeholders():
    parts = [{"type": "text", "text": "see "}, {"type": "image", "ref": "a.png"}, {"type": "audio", "ref": "b.wav", "tokens": 7}, None]
    written, _, _, attachments, n = chat_format.format_turn("user", parts)
    assert written == "### User: see <image:1><audio:2></turn>\n" and attachments == ["a.png", "b.wav"] and n == 1 + 256 + 7


def test_tree_search_reaches_recall(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 8)) + 3 * rng.normal(size=(12, 8))[rng.integers(0, 12, 3000)]
    vectors[500:900] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9020, [0.0] * 8), (9040, [float("nan")] * 8), (9060, [1.0])]
    got = kmeans_tree.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 10).collect()
    hit = 0
    for q in range(0, 3000, 20):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(3000), -np.round(scores, 9))) if i != q][:10]
        mine = sorted((r["rank"], r["vec_id"]) for r in got if r["query_id"] == q)
        assert [n for n, _ in mine] == list(range(1, 11))
        hit += len(set(best) & {v for _, v in mine})
    assert hit / 1500 >= 0.9
