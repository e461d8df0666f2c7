"""Structured Streaming jobs that incrementally update a table as files arrive.

Each job has a ``start_...`` function, which returns the running query, and a ``read_...`` function for
its table. The table and the stream's checkpoint share one ``output`` directory, and restarting a job
with the same directory resumes it. No job uses a watermark, so late data is never dropped.
"""
