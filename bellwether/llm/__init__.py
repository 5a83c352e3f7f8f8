"""Prepare text corpora for language-model training: clean, deduplicate, scan, mix, pack and shard.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Any value may be null, and
duplicate ids and rows are allowed. Operators that return the input columns also pass through any extra columns,
except that result columns overwrite input columns of the same name.
"""
