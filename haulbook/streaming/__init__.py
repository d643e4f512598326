"""Structured Streaming jobs that incrementally update stored tables.

Rows can arrive weeks late and must not be dropped, so no watermarks are used. Results do not depend
on batch size or arrival order, and a stream restarted on the same store counts each row exactly once.
"""
