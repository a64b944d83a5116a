"""Built-in jobs over a dataset directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write use a sandbox, a temporary copy of the dataset's warehouse snapshot, and return the
data read back from it. This lets a load be tested on real data without modifying the original.
The ``*_sql`` modules define equivalent DuckDB reference queries, and the tests compare the results.
"""
