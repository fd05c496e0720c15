"""Operators that prepare text corpora for language-model training.

Each module is one operator with a DataFrame in and a DataFrame (or column) out; ``queries``
holds the report functions that apply them to a folder of tables.
"""
