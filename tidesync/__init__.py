"""tidesync: change-data-capture and table synchronisation on Spark DataFrames.

The library keeps a Parquet snapshot in step with a change feed (phased or
commit-order merges, batch or streaming), stages and cleans change tables,
audits, migrates and reconciles tables, and turns host termination notices into
directory clean-ups.  Every operator is a function from DataFrames to
DataFrames; jobs in :mod:`tidesync.plans` bind them to concrete tables and
storage paths.
"""

__version__ = "0.1.0"
