"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a ``TableStore`` and returns the started query. Checkpoints
are kept in the store, so restarting a job with the same store resumes it.

Late records are never dropped, so the jobs have no watermarks and streaming state could never be
evicted. The output table holds the state instead: each micro-batch is aggregated independently
and merged into it.
"""
