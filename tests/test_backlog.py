"""The dead-letter backlog counts letters that no later replay has recovered."""

from __future__ import annotations

import datetime as dt

from shelfsearch.operators.quality import dead_letter_backlog


def test_backlog_by_hand(spark):
    day = lambda n: dt.datetime(2026, 3, n)
    # Made-up letters: 1 recovered, 2 failed, 3 never replayed, 4 recovered before its second failure.
    letters = [(1, "t", 0, 1, ["schema"], day(2), 1), (2, "t", 0, 2, ["schema", "unknown"], day(2), 1), (3, "t", 0, 3, None, day(3), 1),
               (4, "t", 0, 4, ["schema"], day(1), 1), (5, "t", 0, 4, ["SCHEMA"], day(5), 2)]
    results = [("t", 0, 1, "Recovered", day(3)), ("t", 0, 1, "dead", day(4)), ("t", 0, 2, "dead", day(3)), ("t", 0, 2, "dead", day(3)),
               ("t", 0, 3, None, day(4)), ("t", 0, 4, "recovered", day(4)), ("t", 0, 9, "recovered", day(4))]
    got = dead_letter_backlog(
        spark.createDataFrame(letters, "dead_id long, topic string, partition int, offset long, reasons array<string>, failed_at timestamp, attempt int"),
        spark.createDataFrame(results, "topic string, partition int, offset long, status string, replayed_at timestamp"))
    assert sorted(map(tuple, got.collect())) == [("t", "schema", 1, 1, day(2)), ("t", "unknown", 0, 1, day(2)), ("t", "unrecorded", 1, 0, day(3))]
