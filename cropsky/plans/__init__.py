"""Jobs and reports that take a SparkSession and an input directory and return a DataFrame.

Each ``*_sql`` module holds the DuckDB reference queries used to test the corresponding module.
"""
