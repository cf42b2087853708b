"""Pipeline jobs that combine operators with reads, writes, data quality checks and watermarks.

Functions that take a `PipelineRun` operate on the caller's warehouse. Functions that take `(spark, data_dir)` run
a job on the raw tables in that directory and return its result, using a scratch warehouse for any writes.
"""
