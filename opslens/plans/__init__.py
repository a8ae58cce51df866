"""Named queries that run each job and report to completion on a directory of Parquet tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. A streaming job
processes its input table as a backlog, writes to a new scratch directory, and returns its output.
Where a query can be expressed in SQL, ``sql/<name>.sql`` provides an independent reference
implementation, and the tests compare the two results.
"""
