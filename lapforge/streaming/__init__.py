"""Structured Streaming jobs that keep saved tables up to date.

Rows can arrive months late in this domain and must not be dropped, so no job uses a watermark. State for large
inputs is kept in Parquet tables rather than in the state store, and each micro-batch reads back only the races
that it affects.
"""
