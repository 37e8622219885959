"""Batch jobs composed from the operators, with one module per subject area.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that also write tables, reports or
models take an `output_dir` and save their result there as well. Each module's `__all__` lists its jobs.

Each module has a companion `<subject>_sql` with DuckDB reference queries for its deterministic jobs. The tests compare
the job output against these queries.
"""
