"""Structured Streaming versions of the jobs, for extracts that arrive incrementally as files.

Rows can arrive months late and must not be dropped, so no job uses a watermark. State that grows
with the data is therefore kept in tables rather than in Spark's state store. Each micro-batch reuses
the batch operators, including their handling of skewed keys.
"""
