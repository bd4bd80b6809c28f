"""Structured Streaming jobs that incrementally update tables as files arrive.

No job sets a watermark, because late inspections must never be dropped. Each job stores its checkpoint next to its
output tables, and writes are idempotent, so replaying a micro-batch has the same effect as running it once.
"""
