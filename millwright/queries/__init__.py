"""Built-in queries: each takes a SparkSession and a snapshot folder and returns a DataFrame.

The queries run operators and jobs against the tables of a `Snapshot`. Those that maintain tables
write to a temporary lake and return the stored rows. `sql/` contains independent DuckDB reference
implementations used by the tests.
"""
