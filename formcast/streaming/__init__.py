"""Structured Streaming jobs that incrementally update tables as files arrive.

None of the jobs use a watermark: box scores and shot charts can arrive weeks late, and the
resulting table is the same regardless of input order or batching.
"""
