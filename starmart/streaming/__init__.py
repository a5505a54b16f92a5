"""Structured Streaming jobs over landed feed files and search responses.

Sources are file streams over a landing folder; progress lives in a
checkpoint below the shared work folder, so a stopped query resumes where
it left off. Sinks are the Parquet file sink (exactly-once through its
commit log) or idempotent per-batch writes.
"""
