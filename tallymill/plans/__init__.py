"""Named queries that apply operators and jobs to the tables of one data folder.

A query is a function of (spark, data_dir) in the `queries` module of one of these packages.
Queries never modify the data folder. Those that write use a new folder under the shared
checkpoint directory, copy any table they need to modify, and return the output they read back.

The `.sql` files next to the queries are equivalent DuckDB implementations, and the tests compare
the results of the two.
"""
