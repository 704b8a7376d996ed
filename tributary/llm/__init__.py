"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operation on a table of documents (``doc_id``, ``text`` and any other columns);
``jobs`` applies them to the tables of a folder. Columns beyond those an operation names are never
read, so they may have any name.
"""
