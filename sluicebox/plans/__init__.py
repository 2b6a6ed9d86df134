"""Batch jobs and reports.

Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame; other parameters have
defaults. Jobs that write tables accept a ``warehouse`` and default to a new scratch warehouse. The
``.sql`` file of the same name next to each job is an independent reference query for the tests.
"""
