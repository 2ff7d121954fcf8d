"""orderlens: PySpark jobs for restaurant-loyalty and food-delivery analytics.

The library cleans messy operational tables (placeholder nulls, numbers with
unit suffixes, timestamps stored as text) and answers the questions a
restaurant or delivery business asks of them.  Every job is a composition of
Spark DataFrame operations, so the same code runs on a laptop or a cluster.

Layout:

* ``sources``   -- declared schemas, typed loads, idempotent table writes.
* ``functions`` -- column expressions (missing-value spellings, unit parsing,
  elapsed time, week buckets, exact rounding).
* ``operators`` -- reusable DataFrame operators (cleaning, latest report per
  order, ranks computed by counting, null-safe joins).
* ``plans``     -- the analytics jobs, one module per workload; each query is a
  function ``(spark, data_dir) -> DataFrame``.
* ``streaming`` -- Structured Streaming versions of the ingest and running
  aggregates, with checkpointed, restart-safe sinks.
"""

__version__ = "0.1.0"
