"""Named queries and jobs. Each takes a SparkSession and the input data directory and returns a DataFrame.

Jobs also take an ``output_dir`` for their tables, streaming checkpoints and reports. Reusing it resumes streams
and loads where they stopped. If it is omitted, the job uses a temporary directory.

Each module has a companion ``<module>_sql`` with equivalent DuckDB queries that the tests use as a reference.
"""
