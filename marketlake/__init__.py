"""marketlake: a Spark-native warehouse for an online marketplace.

The package turns the marketplace's raw change logs and snapshot feeds into
landing tables, models them as a star schema (staging views, intermediate
models, dimensions and facts), checks their quality and answers business
questions about revenue, delivery, payments, reviews and leads.

Everything is expressed as DataFrame plans so that Catalyst can prune,
push down and pick join strategies, and so that the same code runs on a
laptop and on a large cluster.

Layout:

- ``schemas``    declared column types and the key / dedup spec of each table
- ``session``    session settings and the shared work folder
- ``sources``    readers: parquet tables, JDBC, dated JSON extracts, CSV snapshots
- ``sinks``      writers: replaced tables, partitioned facts, versioned landing tables
- ``functions``  column expressions shared by the models
- ``operators``  reusable DataFrame operators: current rows, merges, windows, checks
- ``plans``      the models, reports and analytics built from the operators
- ``streaming``  Structured Streaming jobs over arriving extract files
- ``jobs``       one function per named job, taking ``(spark, source_dir)``
"""

__version__ = "0.1.0"
