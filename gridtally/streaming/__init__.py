"""Structured Streaming jobs that incrementally update result tables.

Corrections can arrive years after their event time, so no job sets a watermark, and results do not
depend on input order or batching. Without a watermark Spark never evicts state, so the state store
holds at most one row per result row. State that grows with the message count is stored in Parquet.

Each job's query function runs it until all available input is processed. Calling it again with the
same `output_dir` resumes from the checkpoint and processes the files that have arrived since.
"""
