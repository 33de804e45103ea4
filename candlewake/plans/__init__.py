"""Preconfigured entry points for every job and report, as functions of `(spark, data_dir)`.

A plan reads the tables in `data_dir` (see `MarketTables`), runs with fixed dates and parameters, and returns
a DataFrame. Plans that write use a new scratch directory and return the data read back from it, so the
input is never modified. `sql/` contains a DuckDB reference query for each plan with an exact result.
"""
