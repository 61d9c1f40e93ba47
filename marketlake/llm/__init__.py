"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame (or to files), and next
to it a `run_<name>(spark, tables_dir)` function that applies the operator to the `documents`
table of a folder. Nothing outside this subpackage imports it.
"""
