"""Filter out documents whose text statistics are outliers for their language and source.

This package uses only built-in Spark functions, so no Python runs on the executors.
"""
