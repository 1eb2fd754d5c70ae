"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job provides a function that returns a writer for any input stream, and a ``stream_`` function that
replays an export through it. Both resume from their checkpoint when restarted with the same location.
"""
