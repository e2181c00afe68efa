"""Structured Streaming jobs that incrementally update stored tables.

No watermark is set, because late events must never be dropped. Each job stores its checkpoint
next to its output and resumes from it. Writes are idempotent, so a micro-batch replayed after
a restart adds no duplicates.
"""
