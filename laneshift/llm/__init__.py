"""Operators for preparing language-model training data.

Each module holds one operator with a general interface and a ``*_job``
function that applies it to ``<folder>/documents.parquet`` or another table.
"""
