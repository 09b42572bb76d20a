"""Structured Streaming jobs that update tables incrementally as shards and loads arrive.

Each job owns a folder with its tables and checkpoints. ``run`` processes all available input and
returns. The next call, from any process and after any shutdown or failure, resumes from the
checkpoint without losing or duplicating rows.
"""
