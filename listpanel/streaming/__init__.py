"""Structured Streaming jobs that incrementally update tables as feed rows arrive.

Each ``start`` function takes raw feed streams and a store, and returns the running query. When
restarted with the same store, a job resumes where it stopped.
"""
