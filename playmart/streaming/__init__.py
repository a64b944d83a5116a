"""Streaming queries that update tables as files arrive.

Events can arrive arbitrarily late, so no watermarks are used. Micro-batches are idempotent, which
together with checkpointing gives exactly-once results across restarts.
"""
