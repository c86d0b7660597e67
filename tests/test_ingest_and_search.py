"""What an ingest stores can be found by text, nearest first, ties in log order."""

from __future__ import annotations

import datetime as dt
import json

from shelfsearch.plans.search_jobs import ingest_and_search_job


def test_stored_events_are_found(spark, tmp_path):
    # Made-up events for the test; the second position was delivered twice.
    def event(color):
        return json.dumps({"store_id": 9, "product_id": 200001, "count": 2, "price": 12.5, "size": "small", "ageGroup": "adult",
                           "gender": "female", "season": "fall", "fashionType": "casual", "brandName": "Pellago",
                           "baseColor": color, "articleType": "hat"}).encode()
    at = dt.datetime(2026, 3, 2)
    rows = [(None, event(c), "product_events", p, o, at, 0) for c, p, o in [("red", 1, 5), ("blue", 0, 7), ("blue", 0, 7), ("green", 0, 3)]]
    spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int") \
        .write.parquet(str(tmp_path / "product_messages.parquet"))
    spark.createDataFrame([(1, "blue", "u", at), (2, None, "u", at), (3, "", "u", at)],
                          "query_id long, text string, user_ref string, submitted_at timestamp").write.parquet(str(tmp_path / "search_requests.parquet"))
    hits = ingest_and_search_job(spark, str(tmp_path)).orderBy("query_id", "rank").collect()
    found = [(r["partition"], r["offset"]) for r in hits if r["query_id"] == 1]
    assert found[:2] == [(0, 7), (0, 7)] and len(found) == 4
    assert [(r["partition"], r["offset"], r["score"]) for r in hits if r["query_id"] == 3] == [(0, 3, 0.0), (0, 7, 0.0), (0, 7, 0.0), (1, 5, 0.0)]
    assert not [r for r in hits if r["query_id"] == 2]
