"""From raw documents to packed training sequences.

Toxic documents go, one of each group of near copies stays, sources are mixed
to their target weights in training order, and the result is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsearch.llm.curriculum import mix_stage
from shelfsearch.llm.packing import packing_stage
from shelfsearch.llm.simhash import keep_one_per_group
from shelfsearch.llm.toxicity import drop_toxic
from shelfsearch.sources.tables import materialize, read_table

STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_per_group),
    ("source mixing", mix_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the folder's documents; each stage is written and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
