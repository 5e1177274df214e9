"""rillet: batch and streaming table pipelines on Spark DataFrames.

The package is a set of ``DataFrame -> DataFrame`` and ``Column -> Column``
functions plus ready-made jobs built from them:

* ``sources``   - typed CSV / JSON-lines / topic readers and writers, named
                  tables, seeded synthetic tables and streams.
* ``functions`` - column expressions: exact integer widening, decimal text,
                  JSON payload validation and attribute extraction, print
                  rendering, and helpers to run users' Python functions.
* ``operators`` - ranking and top-k (skew-aware), grouped counts, ordered
                  string aggregation, dictionary resolution and lookup,
                  approximate distinct counts and frequent items.
* ``streaming`` - Structured Streaming jobs with checkpointed, idempotent
                  sinks: running counts, per-key top-k lists, topic ingest
                  with dead letters, de-duplicating relays.
* ``plans``     - the named queries, each a function of
                  ``(spark, tables_dir)`` returning a DataFrame.

The caller owns the SparkSession; nothing here collects a table to the
driver.
"""

__version__ = "0.1.0"
