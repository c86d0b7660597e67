"""What any ingest stores can be searched, ids stay unique over runs, and texts are embedded once."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from shelfsearch.operators.embedding import HashingEmbedder, embed_queries, embed_text
from shelfsearch.operators.embedding_store import embed_once, read_store
from shelfsearch.operators.search import semantic_search
from shelfsearch.plans import collection_jobs, quality_jobs, topic_jobs
from shelfsearch.plans.throughput_jobs import CountingEmbedder
from shelfsearch.sources.collection import open_for_search, read_collection
from shelfsearch.spec import ENVELOPE_SCHEMA
from tests.conftest import rows_of

AT = dt.datetime(2026, 3, 2)


def made_up_event(**changes) -> str:
    record = {"store_id": 9, "product_id": 200001, "count": 2, "price": 12.5, "size": "small", "ageGroup": "adult", "gender": "female",
              "season": "fall", "fashionType": "casual", "brandName": "Pellago", "baseColor": "blue", "articleType": "hat"}
    return json.dumps({**record, **changes})


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up tables: a purple hat among blue ones in every topic, one message twice."""
    root = str(tmp_path_factory.mktemp("tables"))
    events = [made_up_event(product_id=200000 + i, baseColor="purple" if i == 5 else "blue") for i in range(12)]
    def messages(topic, values):
        rows = [(None, v, topic, i % 2, i, AT + dt.timedelta(minutes=i), 0) for i, v in enumerate(values)]
        return spark.createDataFrame([*rows, rows[5]], ENVELOPE_SCHEMA)
    plain = [e.encode() for e in events]
    messages("product_events", plain).unionByName(messages("product-updates", [json.dumps(e).encode() for e in events])) \
        .write.parquet(f"{root}/product_messages.parquet")
    messages("product-framed", [b"\0\0\0\0\7" + v for v in plain]).write.parquet(f"{root}/framed_messages.parquet")
    letters = [("product_events", 0, i, None, json.dumps(e).encode(), AT, ["malformed"], AT, 1, i) for i, e in enumerate(events)]
    spark.createDataFrame(letters, "topic string, partition int, offset long, key binary, value binary, timestamp timestamp, "
                          "reasons array<string>, failed_at timestamp, attempt int, dead_id long").write.parquet(f"{root}/dead_letters.parquet")
    spark.createDataFrame([(1, 9, 200005, "velvet", "merch", AT)], "tag_id long, store_id int, product_id int, tag string, source string, "
                          "updated_at timestamp").write.parquet(f"{root}/product_tags.parquet")
    return root


def found(spark, collection, text="purple hat") -> list[int]:
    """The product ids found by a made-up request, best first."""
    queries = embed_queries(spark.createDataFrame([(1, text)], "query_id long, text string"))
    return [r["product_id"] for r in semantic_search(open_for_search(collection), queries, payload=["product_id"]).orderBy("rank").collect()]


@pytest.mark.parametrize("job", [topic_jobs.ingest_batch_job, topic_jobs.ingest_mixed_topic_job, topic_jobs.ingest_framed_topic_job,
                                 collection_jobs.ingest_enriched_job, quality_jobs.replay_dead_letters_job])
def test_batches_can_be_searched_and_repeated(spark, tables, tmp_path, job):
    target = str(tmp_path / "collection")
    first = job(spark, tables, target).count()
    assert job(spark, tables, target).count() == first
    stored = read_collection(spark, target)
    assert stored.count() == stored.select("doc_id").distinct().count() == 2 * first
    assert found(spark, stored)[0] == 200005


def test_other_models_and_widths_are_rejected(spark):
    rows = [(1, [1.0] * 32, "mini-embed-32"), (2, [1.0] * 32, "hash-embed-64"), (3, None, "hash-embed-64")]
    stored = spark.createDataFrame(rows, "doc_id long, vector array<float>, model_id string")
    with pytest.raises(ValueError, match="32 wide"):
        open_for_search(stored)
    assert open_for_search(stored.where("doc_id = 3")).count() == 0


def test_each_text_is_embedded_once(spark, tmp_path):
    store, calls = str(tmp_path / "store"), spark.sparkContext.accumulator(0)
    model = CountingEmbedder(HashingEmbedder(batch_size=1), calls)
    # Made-up texts that differ in case and white space only, repeated ones and a null.
    texts = ["red hat", "Red hat", "red hat ", "red hat", None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, content string")
    got, n_embedded = embed_once(df, model, store)
    assert n_embedded == calls.value == 4
    assert rows_of(got.select("n", "content", "vector")) == rows_of(embed_text(df))
    more = df.unionByName(spark.createDataFrame([(9, "new")], df.schema))
    assert embed_once(more, model, store)[1] == 1 and calls.value == 5
    assert embed_once(more, CountingEmbedder(HashingEmbedder(model_id="other"), calls), store)[1] == 5
    assert read_store(spark, store).count() == 10


def test_catalogue_holds_each_product_once(spark, tables, tmp_path):
    from shelfsearch.plans.catalogue_jobs import current_catalogue
    docs = current_catalogue(spark, tables, str(tmp_path / "catalogue"), str(tmp_path / "dead"))
    rows = docs.collect()
    # Made-up events of all topics have the same times, so the topic decides, and a message beats a letter of its position.
    assert sorted(r["product_id"] for r in rows) == list(range(200000, 200012)) and {r["source_topic"] for r in rows} == {"product_events"}
    assert found(spark, docs)[0] == 200005 and spark.read.parquet(str(tmp_path / "dead")).count() == 0
