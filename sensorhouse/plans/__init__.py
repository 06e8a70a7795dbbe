"""Jobs: each takes a SparkSession and a warehouse folder and returns a DataFrame.

Reference SQL beside a job states its answer over the same tables in a
different engine (DuckDB dialect) and is used by the test-suite.
"""
