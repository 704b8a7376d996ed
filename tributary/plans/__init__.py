"""Whole pipelines and ready-made jobs.

Each job takes a ``SparkSession`` and the folder holding the input tables (one Parquet file per table,
``{folder}/{table}.parquet``) and returns a DataFrame. Jobs that write (topics, archives, keyed or
relational tables) write below the cluster's shared folder, ``spark.checkpoint.dir``, and return what
they wrote, read back.
"""
