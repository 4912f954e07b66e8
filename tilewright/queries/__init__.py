"""Entry points for all jobs and reports. Each takes ``(spark, data_dir)`` and reads that directory's Parquet tables.

Queries that write output use a new directory under ``spark.checkpoint.dir``; call the job directly to set the output
directory or parameters. Where a query can be expressed in SQL, an adjacent ``*_SQL`` constant holds the equivalent
DuckDB query, and the tests compare the two results.
"""
