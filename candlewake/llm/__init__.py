"""Prepare text corpora for training language models: filter, deduplicate, scan, mix and pack.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. `queries` applies
each operator to a folder of tables. Nothing else in the library depends on this package.
"""
