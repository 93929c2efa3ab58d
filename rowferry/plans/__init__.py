"""Built-in jobs for an order platform's tables.

Each job takes a SparkSession and the directory containing the input tables. It writes only to a new directory in the
shared workspace, and returns its result as a DataFrame. A `<JOB>_SQL` constant next to a job defines the equivalent
DuckDB query, which the tests use to verify the job's output.
"""
