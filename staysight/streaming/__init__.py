"""Structured Streaming jobs: per-patient latest lab result and continuous mention extraction.

Both jobs write through ``foreachBatch`` with an idempotent batch write keyed
on the micro-batch id: when a query restarts from its checkpoint and replays a
batch, the replay overwrites what the interrupted attempt wrote, so no row is
lost or written twice.
"""
from staysight.streaming.mentions import mention_stream, read_mention_table

__all__ = [
    "mention_stream",
    "read_mention_table",
]
