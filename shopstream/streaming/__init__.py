"""Structured Streaming queries over the transaction topic.

Each query keeps its progress (and state, where it has any) in its own
checkpoint folder and writes through ``foreachBatch`` with idempotent
writes: upserts of absolute values, or a dynamic overwrite of the batch's
own partition, so a micro-batch delivered twice changes nothing.
"""
