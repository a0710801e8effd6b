"""The housing-market jobs.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
input tables stored under ``data_dir`` and returns its result lazily; jobs
that publish a table write it first and return the stored copy.
"""
