"""Structured Streaming jobs.

Each job takes a streaming DataFrame and an output directory and returns a ``DataStreamWriter``; the caller sets
the trigger and starts the query. A job restarted with the same directory resumes from its checkpoint.
"""
