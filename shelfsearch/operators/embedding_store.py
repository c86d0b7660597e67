"""A lasting store of embeddings, so that a model that costs money gets each text only once.

Vectors are kept under a digest of model and text. A run looks up its distinct
texts, sends only the missing ones to the model and adds their vectors to the
store. The store outgrows any single run, so before the join a Bloom filter over
the run's digests lets only the stored rows pass that can be wanted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsearch.operators.embedding import embed_text
from shelfsearch.sinks.files import attempt_path, committed

STORE_SCHEMA = "key binary, model_id string, vector array<float>"
#: Bits of one row of the filter, and its greatest number of rows: 16 MB in all, however many texts a run has.
FILTER_BITS = 32_768
FILTER_ROWS = 4_096


def text_key(text: Column, model_id: str) -> Column:
    """A digest of model and text; texts have the same one only if every character is the same."""
    return F.unhex(F.sha2(F.concat(F.lit(f"{len(model_id)}:{model_id}"), text), 256))


def _bit(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BITS * FILTER_ROWS))


def key_filter(keys: DataFrame) -> DataFrame:
    """A Bloom filter over ``key``: rows of 32,768 bits, 4,096 rows at most."""
    return (keys.groupBy(F.floor(_bit("key") / FILTER_BITS).alias("_row"))
            .agg(F.bitmap_construct_agg(F.pmod(_bit("key"), F.lit(FILTER_BITS))).alias("_bits")))


def possibly_wanted(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Stored rows whose key passes the filter over ``keys``; a few others pass as well."""
    place = F.pmod(_bit("key"), F.lit(FILTER_BITS)).cast("int")
    byte = F.conv(F.hex(F.substring(F.col("_bits"), F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return (stored.withColumn("_row", F.floor(_bit("key") / FILTER_BITS)).join(F.broadcast(key_filter(keys)), "_row")
            .where(F.getbit(byte, place % 8) == 1).select(stored.columns))


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """Everything that finished runs have stored; a store that doesn't exist yet is empty."""
    paths = [path for _, path in committed(spark, store, "run")]
    return spark.read.schema(STORE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], STORE_SCHEMA)


def embed_once(df: DataFrame, embedder, store: str, text: str = "content", output: str = "vector") -> tuple[DataFrame, int]:
    """The table with the vector of each text, and the number of texts that the model had to embed.

    ``df`` is read twice, so it should be a stored table. Null texts get a null
    vector. What the model returns is stored before anything else is done with it:
    a run that breaks off later has paid for its texts and finds them next time.
    Vectors of another model never count.
    """
    spark = df.sparkSession
    keyed = df.withColumn("_key", text_key(F.col(text), embedder.model_id))
    texts = keyed.where("_key is not null").groupBy(F.col("_key").alias("key")).agg(F.any_value(text).alias("_text"))
    # Two runs at the same time may both have stored a text.
    known = possibly_wanted(read_store(spark, store), texts).join(texts.select("key"), "key", "left_semi").dropDuplicates(["key"])
    missing = embed_text(texts.join(known.select("key"), "key", "left_anti"), embedder, input="_text")
    runs = committed(spark, store, "run")
    added = attempt_path(store, "run", runs[-1][0] + 1 if runs else 1)
    missing.select("key", F.lit(embedder.model_id).alias("model_id"), "vector").write.parquet(added)
    new = spark.read.schema(STORE_SCHEMA).parquet(added)
    vectors = known.unionByName(new).select(F.col("key").alias("_key"), F.col("vector").alias(output))
    return keyed.drop(output).join(vectors, "_key", "left").drop("_key"), new.count()
