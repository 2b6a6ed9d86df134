"""Structured Streaming versions of the jobs.

Each ``start_*`` function takes a streaming DataFrame and a warehouse and returns the running query.
Calling it again with the same warehouse resumes from the checkpoint. Functions that take
``(spark, data_dir)`` process all available data and return the stored result.

No job sets a watermark, because watermarks drop late rows and every row must be processed. Instead,
Spark's state store holds only aggregates per time interval, and any state that grows with the
number of trips is stored in tables.
"""
