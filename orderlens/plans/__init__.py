"""Analytics jobs.  Each query is a function ``(spark, data_dir) -> DataFrame``."""
