"""Structured Streaming jobs.

Each job stores its output and checkpoints under one folder. Its ``start`` method takes streaming
DataFrames from any source and returns the running queries. When restarted on the same folder, a job
resumes with exactly-once semantics. By default it stops after processing all available data; pass
``every`` as a trigger interval to keep it running.
"""
