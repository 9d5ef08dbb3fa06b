"""Job definitions. Each job takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write tables also take `output_dir`, which defaults to scratch space. Each module has a
matching `_sql` module with DuckDB reference queries, used to test the jobs that have exact results.
"""
