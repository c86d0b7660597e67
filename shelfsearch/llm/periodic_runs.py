"""Runs of words that repeat with a fixed period, as generated or broken texts have them.

A run holds at least four periods, so each of its words occurs at least four
times in it. Words that are rarer than that in a stretch of text split the
stretch; what is left is split again until nothing changes. Few stretches
survive, and only these are compared with themselves at every lag.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run has at least so many periods, and at least so many words.
MIN_PERIODS = 4
MIN_WORDS = 6

FOUND = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def surviving_stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of all stretches in which every word occurs often enough to be in a run."""
    done, waiting = [], [(0, len(words))]
    while waiting:
        start, end = waiting.pop()
        if end - start < MIN_WORDS:
            continue
        _, word, count = np.unique(words[start:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(count[word] < MIN_PERIODS)
        if not len(rare):
            done.append((start, end))
            continue
        edges = np.r_[-1, rare, end - start]
        wide = np.flatnonzero(np.diff(edges) > MIN_WORDS)
        waiting += [(start + int(edges[i]) + 1, start + int(edges[i + 1])) for i in wide]
    return done


def _equal_from_start(a: np.ndarray, b: np.ndarray) -> int:
    n, at, size = min(len(a), len(b)), 0, 64
    while at < n:
        differ = a[at:min(at + size, n)] != b[at:min(at + size, n)]
        if differ.any():
            return at + int(differ.argmax())
        at, size = at + size, 2 * size
    return n


def runs_of_stretch(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run.

    At lag q only every q-th word is compared with the next such word: a run
    of four periods holds four of these marks, so three equal steps in a row show
    it. All lags together take n log n steps. Lags rise, so a stretch
    that already lies in a run has a smaller period and is passed over.
    """
    n = len(words)
    found, run_end = [], np.zeros(n, np.int64)
    for lag in range(1, n // MIN_PERIODS + 1):
        marks = words[::lag]
        same = marks[1:] == marks[:-1]
        hits = lag * np.flatnonzero(same[:-2] & same[1:-1] & same[2:])
        hits = hits[run_end[hits] <= hits + 3 * lag]
        i = 0
        while i < len(hits):
            at = int(hits[i])
            end = at + lag + _equal_from_start(words[at:], words[at + lag:])
            start = at - _equal_from_start(words[:at][::-1], words[lag:at + lag][::-1])
            if end - start >= max(MIN_WORDS, MIN_PERIODS * lag) and run_end[start] < end:
                found.append((start, end - start, lag))
                run_end[start:end] = np.maximum(run_end[start:end], end)
            i = max(i + 1, int(np.searchsorted(hits, end - 3 * lag)))
    return found


def runs_of_words(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by start, then period."""
    if len(words) < MIN_WORDS:
        return []
    numbers: dict[bytes, int] = {}
    coded = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    return sorted((start + s, length, period) for start, end in surviving_stretches(coded)
                  for s, length, period in runs_of_stretch(coded[start:end]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without those that repeat a run's first period."""
    if not runs:
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return b" ".join([w for w, repeats in zip(words, np.cumsum(edges)) if not repeats])


def find_runs(text: Column) -> Column:
    """``runs`` (start, length and period in words) and the ``collapsed`` text of a text column.

    Words are parted by ASCII white space and compared exactly. A null or empty
    text has no runs and an empty collapsed text. A run can't be made longer at either
    end and has its smallest period.
    """
    @F.pandas_udf(FOUND)
    def of(texts: pd.Series) -> pd.DataFrame:
        out = []
        for t in texts:
            words = t.encode().split() if t else []
            runs = runs_of_words(words)
            out.append(([dict(zip(("start", "length", "period"), r)) for r in runs], collapse(words, runs).decode()))
        return pd.DataFrame(out, columns=["runs", "collapsed"])
    return of(text)


def report_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: its number of runs, the run with the most periods, and digests of all runs and of the collapsed text.

    Ties go to the smaller start, then the smaller period. Without runs ``start, length, period`` and
    ``exponent_milli`` (periods times 1000, rounded down) are null. Only these columns are returned.
    """
    found = docs.select(F.col(id_col), find_runs(F.col(text_col)).alias("found")).select(id_col, "found.runs", "found.collapsed")
    # Lengths over periods are compared exactly, as products.
    longest = F.reduce("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(
        b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"),
                                                               r["period"].cast("string")), F.lit("\n")))
    best = found.withColumn("best", longest)
    return best.select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
