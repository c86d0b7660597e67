"""Context for embedding: product keywords from tags, appended to rendered sentences.

The keyword table has one row per product; the join to events is a plain
equi-join. Spark's adaptive execution broadcasts the keyword side when its
measured size is small, and splits the partition of a hot product otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsearch.functions.text import normalise_tag, render_sentence

TAGS_LABEL = " , Tags: "
KEYS = ["store_id", "product_id"]


def product_keywords(tags: DataFrame) -> DataFrame:
    """Per product, the sorted (by code point) distinct set of normalised tags."""
    normed = (tags.select(*KEYS, normalise_tag(F.col("tag")).alias("tag"))
              .where(F.col("tag").isNotNull() & (F.length("tag") > 0))
              .distinct())
    return (normed.groupBy(*KEYS).agg(F.array_sort(F.collect_list("tag")).alias("keywords"))
            .withColumn("n_keywords", F.size("keywords").cast("int")))


def enrich_content(parsed: DataFrame, keywords: DataFrame, content: str = "content") -> DataFrame:
    """Add ``content`` (rendered) and ``enriched``: content plus the product's keywords."""
    df = parsed if content in parsed.columns else parsed.withColumn(content, render_sentence())
    joined = df.join(keywords.select(*KEYS, "keywords"), KEYS, "left")
    enriched = F.when(F.col("keywords").isNotNull() & (F.size("keywords") > 0),
                      F.concat(F.col(content), F.lit(TAGS_LABEL), F.array_join("keywords", ", "))
                      ).otherwise(F.col(content))
    return joined.withColumn("enriched", enriched).drop("keywords")
