"""Structured Streaming jobs that incrementally update tables as files arrive.

Rows can arrive weeks late and must not be dropped, so these jobs use no watermarks. Their results
are independent of arrival order and micro-batch boundaries.
"""
