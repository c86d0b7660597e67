"""Shifts in the values of valid records from day to day, found from small summaries of each day.

A summary holds a quantile sketch of each number field and the counts of each
text field's values. Summaries of days merge into one of a longer time,
so messages are read once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfsearch.operators.quality import utc_date
from shelfsearch.spec import PRODUCT_SPEC, RecordSpec

#: Size of a sketch: ranks are off by about 0.001. Its quantiles are read at this many ranks.
SKETCH_K = 4_000
RANKS = 1_000
THRESHOLD = 0.1


def day_summaries(records: DataFrame, spec: RecordSpec = PRODUCT_SPEC) -> DataFrame:
    """``day, field, n, sketch, counts`` of records with ``timestamp``: a sketch for numbers, counts for texts."""
    daily = records.withColumn("day", utc_date(F.col("timestamp")))
    numbers = [f.name for f in spec.fields if f.kind != "string"]
    texts = [f.name for f in spec.fields if f.kind == "string"]
    sketches = daily.groupBy("day").agg(F.count("*").alias("n"), *[
        F.kll_sketch_agg_double(F.col(name).cast("double"), SKETCH_K).alias(name) for name in numbers])
    none = F.lit(None).cast("map<string,long>")
    of_numbers = sketches.select("day", "n", F.explode(F.create_map(*[p for name in numbers for p in (F.lit(name), F.col(name))]))
                                 .alias("field", "sketch")).select("day", "field", "n", "sketch", none.alias("counts"))
    counted = (daily.select("day", F.explode(F.create_map(*[p for name in texts for p in (F.lit(name), F.col(name))])).alias("field", "value"))
               .groupBy("day", "field", "value").count())
    of_texts = counted.groupBy("day", "field").agg(F.sum("count").alias("n"), F.map_from_entries(
        F.collect_list(F.struct(F.coalesce("value", F.lit("")), "count"))).alias("counts"))
    return of_numbers.unionByName(of_texts.select("day", "field", "n", F.lit(None).cast("binary").alias("sketch"), "counts"))


@F.pandas_udf(T.DoubleType())
def _greatest_gap(a: pd.Series, b: pd.Series) -> pd.Series:
    """The greatest difference between two distributions that are given by their quantiles at equal ranks."""
    out = []
    for x, y in zip(a, b):
        x, y = np.sort(np.asarray(x, np.float64)), np.sort(np.asarray(y, np.float64))
        at = np.concatenate([x, y])
        out.append(float(np.abs(np.searchsorted(x, at, "right") / len(x) - np.searchsorted(y, at, "right") / len(y)).max()))
    return pd.Series(out)


def field_drift(summaries: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Each day but the first against all days before it: ``day, field, n_messages, n_before, distance, drifted``.

    ``distance`` is 0 for equal and 1 for disjoint distributions: the greatest gap between
    cumulative shares of numbers, half the summed gaps between shares of texts.
    """
    earlier = summaries.select(F.col("day").alias("_day"), "field", F.col("n").alias("_n"), F.col("sketch").alias("_sketch"), F.col("counts").alias("_counts"))
    pairs = summaries.select("day", "field").join(earlier, "field").where("_day < day")
    ranks = F.array(*[F.lit((i + 0.5) / RANKS) for i in range(RANKS)])

    numbers = pairs.where("_sketch is not null").groupBy("day", "field").agg(
        F.sum("_n").alias("n_before"), F.kll_merge_agg_double("_sketch", SKETCH_K).alias("_before"))
    of_numbers = summaries.where("sketch is not null").join(numbers, ["day", "field"]).withColumn("distance", _greatest_gap(
        F.kll_sketch_get_quantile_double("sketch", ranks), F.kll_sketch_get_quantile_double("_before", ranks)))

    now = summaries.where("counts is not null").select("day", "field", F.explode("counts").alias("value", "c"), F.lit(0).alias("b"))
    before = pairs.where("_counts is not null").select("day", "field", F.explode("_counts").alias("value", "b"), F.lit(0).alias("c"))
    totals = pairs.where("_counts is not null").groupBy("day", "field").agg(F.sum("_n").alias("n_before"))
    values = now.unionByName(before).groupBy("day", "field", "value").agg(F.sum("c").alias("c"), F.sum("b").alias("b"))
    of_texts = (values.join(totals, ["day", "field"]).join(summaries.select("day", "field", "n"), ["day", "field"])
                .groupBy("day", "field", "n", "n_before").agg((F.sum(F.abs(F.col("c") / F.col("n") - F.col("b") / F.col("n_before"))) / 2).alias("distance")))
    columns = ["day", "field", F.col("n").alias("n_messages"), "n_before", "distance"]
    return of_numbers.select(columns).unionByName(of_texts.select(columns)).withColumn("drifted", F.col("distance") > threshold)
