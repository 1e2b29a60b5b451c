"""Batch and streaming table pipelines on Spark.

The package loads CSV, JSON, Parquet and JDBC data, maintains partitioned
tables through overwrite, append and keyed merge, joins a star schema into
reporting marts, and runs checkpointed streams that refine raw events into
cleaned tables, running totals and watermarked hourly counts.

Layout:

* ``functions``  column expressions (strict text parsing, time conversion, keys)
* ``sources``    readers and writers for files, catalog tables and JDBC
* ``operators``  reusable DataFrame operators (merge, star join, top-k, ordering)
* ``streaming``  helpers that run, track and snapshot structured streams
* ``plans``      the jobs themselves, one sub-package per subject area
"""

__version__ = "0.1.0"
