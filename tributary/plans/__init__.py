"""The jobs, one sub-package per subject area.

Each job function takes the Spark session plus paths (input folders, output
folders) and returns a DataFrame of its result.  Functions taking
``(spark, data_dir)`` read their inputs as ``<data_dir>/<table>.parquet`` and keep
their own output below the session's shared work folder.
"""
