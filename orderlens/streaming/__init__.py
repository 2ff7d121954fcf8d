"""Structured Streaming jobs: ingest, late-arrival split and running aggregates.

Sources are folders where Parquet files land (a file per arrival slice); every
job keeps its progress in a checkpoint folder so it can stop and restart
without loss or double counting.
"""
