"""shelfsearch: turn product-event topics into searchable vector collections on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators plus batch and
Structured Streaming jobs built from them:

* ``sources``    read topic archives (batch or stream), collections, generated events
* ``functions``  column expressions: JSON parsing, validation, rendering, hashing, vectors
* ``operators``  records, quality (validation and dead letters), text, embedding,
                 exact and approximate vector search, collection maintenance
* ``sinks``      Parquet/JSON appends, versioned rewrites, topic publishing
* ``plans``      whole batch jobs over a folder of tables
* ``streaming``  the same jobs as checkpointed streaming queries
"""

from shelfsearch.spec import ENVELOPE_SCHEMA, PRODUCT_FIELDS, PRODUCT_SPEC

__all__ = ["ENVELOPE_SCHEMA", "PRODUCT_FIELDS", "PRODUCT_SPEC"]
