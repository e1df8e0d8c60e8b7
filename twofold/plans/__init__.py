"""Prebuilt churn jobs for a telecom dataset.

Each job takes a SparkSession and the directory containing the tables, and returns a DataFrame.
Jobs only specify tables and columns, delegating the processing to the rest of the library. Jobs
that write output take a ``work_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Where a job can be expressed in plain SQL, an adjacent ``..._SQL`` constant holds the equivalent
DuckDB query. The tests compare the job's output against this reference query.
"""
