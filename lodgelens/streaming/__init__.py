"""Structured Streaming jobs over review and scoring-request files.

Each job reads a landing folder as a file stream with a declared schema and keeps
its progress (offsets, commits and any aggregation state) in a checkpoint folder,
so a stopped job resumes exactly where it left off. Row-wise jobs append through
Spark's Parquet file sink, which writes each micro-batch once. Summaries append the
rows that a micro-batch changed, and readers take the newest row of each key.
"""
