"""Jobs and reports, grouped by domain.

Every module has up to three layers: transformations that take and return DataFrames, jobs that
take input and output directories and publish tables, and queries of the form ``query(spark, data_dir)``.
A query that depends on a job runs it in a scratch directory and returns the job's output.
"""
