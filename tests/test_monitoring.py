"""Repairs by the nearest value, drift between days, and summaries, against brute-force versions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np

from shelfsearch.operators import quality
from shelfsearch.operators.records import parse_records
from shelfsearch.operators.spelling import nearest_allowed
from shelfsearch.plans.quality_jobs import monitor_field_drift_job, repair_misspelt_events_job
from shelfsearch.plans.topic_jobs import validated_messages
from shelfsearch.sources.collection import read_collection
from shelfsearch.spec import PRODUCT_SPEC


def test_only_one_near_value_repairs(spark):
    # Made-up misspellings.
    rows = [("size", " Smal ", "small", 1), ("size", "extra  LARGE", "extra large", 0), ("size", "mall", "small", 1), ("size", "xx", None, 5),
            ("brandName", "carow & finch", "Carrow & Finch", 1), ("baseColor", "rex", None, 1), ("season", "fal", "fall", 1), ("gender", "", None, 4)]
    got = nearest_allowed(spark.createDataFrame([(f, v) for f, v, _, _ in rows], "field string, value string"), "field", "value").collect()
    assert [(r["field"], r["value"], r["repaired"], r["distance"]) for r in got] == rows


def test_repaired_events_are_valid_and_stored(spark, sf001, tmp_path):
    target = str(tmp_path / "collection")
    got = repair_misspelt_events_job(spark, sf001, target).collect()
    rejected = {(r["partition"], r["offset"]): r["reasons"] for r in validated_messages(spark, sf001).where("not valid").collect()}
    wanted = {(*k, reason[5:]) for k, reasons in rejected.items() if all(r.startswith("enum:") for r in reasons) for reason in reasons}
    assert {(r["partition"], r["offset"], r["field"]) for r in got} == wanted and len(got) == len(wanted) > 0
    whole = defaultdict(lambda: True)
    for r in got:
        whole[r["partition"], r["offset"]] &= r["repaired"] is not None
        assert r["repaired"] is None or r["repaired"] in PRODUCT_SPEC.field(r["field"]).values
    assert all((r["status"] == "recovered") == whole[r["partition"], r["offset"]] for r in got)
    stored = read_collection(spark, target).collect()
    assert {(r["source_partition"], r["source_offset"]) for r in stored} == {k for k, ok in whole.items() if ok}


def test_drift_matches_exact_shares(spark, sf001):
    valid = quality.apply_error_policy(validated_messages(spark, sf001), "skip")
    events = {(r["partition"], r["offset"]): r for r in parse_records(valid, keep=("partition", "offset", "timestamp")).collect()}.values()
    days = defaultdict(list)
    for r in events:
        days[r["timestamp"].date()].append(r)
    got = {(r["day"], r["field"]): r for r in monitor_field_drift_job(spark, sf001).collect()}
    assert len(got) == 12 * (len(days) - 1)
    for i, day in enumerate(sorted(days)):
        before = [r for d in sorted(days)[:i] for r in days[d]]
        for f in PRODUCT_SPEC.fields if before else ():
            a, b = ([r[f.name] for r in rows] for rows in (days[day], before))
            if f.kind == "string":
                a, b = Counter(a), Counter(b)
                want = sum(abs(a[v] / a.total() - b[v] / b.total()) for v in a | b) / 2
            else:
                at = np.array(a + b)
                want = np.abs(np.searchsorted(np.sort(a), at, "right") / len(a) - np.searchsorted(np.sort(b), at, "right") / len(b)).max()
            r = got[day, f.name]
            assert abs(r["distance"] - want) < 0.01 and (r["n_messages"], r["n_before"]) == (len(days[day]), len(before))
            assert r["drifted"] == (r["distance"] > 0.1)
