"""Operators that prepare text corpora for training language models.

Input DataFrames have an integer `doc_id` column and a `text` column. Unless documented otherwise,
null text is treated as empty, text is never truncated, and empty input produces an empty result.
Operators that add columns overwrite input columns of the same name and preserve all others.

The rest of the library does not depend on this package.
"""
