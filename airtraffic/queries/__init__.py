"""Entry points that expose every job and report as a function of `(spark, data_dir)`.

Queries that write tables use a new namespace under the shared checkpoint directory and never modify the data
directory. Where a result can be expressed in SQL, a `..._SQL` constant next to the query provides a DuckDB reference
implementation, written for clarity rather than scale. The tests compare the two results.
"""
