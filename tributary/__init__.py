"""Tributary: batch and streaming data pipelines on the Spark DataFrame, SQL and Structured Streaming APIs.

The package decodes and validates JSON event streams, flattens nested records into keyed tables, keeps a
replayable raw archive, builds an order star schema with revenue and user reports, tracks the latest
position of every vehicle in a fleet, and migrates nested warehouse tables into relational tables.

Layout:

* ``functions``  - column expressions (JSON field typing, ids, time parsing, address lines).
* ``sources``    - readers: message topics, archives, JSON and CSV files, warehouse and relational tables.
* ``sinks``      - writers: topics, archives, partitioned files, keyed tables, relational tables, CSV.
* ``operators``  - DataFrame -> DataFrame transforms for orders, users, fleet, migration and quotes.
* ``streaming``  - checkpointed stream runners, fan-out and bounded ingest.
* ``plans``      - whole pipelines and ready-made jobs over a folder of input tables.

``python -m tributary MODULE.JOB TABLES_DIR OUTPUT`` runs one ready-made job and writes its result.
"""

__version__ = "0.1.0"
