"""Structured Streaming jobs that incrementally update stored tables as statements arrive.

Statements can arrive weeks late and must never be dropped, so a watermark cannot be used to bound the state
store. State is kept in partitioned tables instead. Each micro-batch reads the state for its keys and writes
it back idempotently, so replaying a batch after a failure is safe.
"""
