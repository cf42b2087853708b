"""Structured Streaming jobs that incrementally update stored tables as gift files arrive.

Corrections can arrive years late, so no job drops late data. Spark may reprocess a micro-batch after a
failure, so every sink here is idempotent.
"""
