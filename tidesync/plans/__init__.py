"""Jobs: operators bound to the cafe tables and to storage paths.

Every job takes a Spark session and the folder holding the input tables (one
``<name>.parquet`` per table) and returns a DataFrame.  Jobs that write
(snapshots, staging folders, rejects, logs) do so in a fresh folder below the
shared work folder named by ``spark.checkpoint.dir``.
"""
