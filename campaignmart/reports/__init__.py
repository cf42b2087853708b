"""Reports on gifts, campaigns and donors.

Each report has two entry points: a DataFrame transformation, which also works on the published gift table, and a job
that takes `(spark, data_dir)` and selects the relevant gifts from the raw tables.
"""
