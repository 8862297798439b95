"""Prepare text corpora for language-model training: read, filter, deduplicate, encode and pack.

Operators take and return DataFrames; ``queries`` applies each to a directory of corpus tables. The
rest of the library does not depend on this package.
"""
