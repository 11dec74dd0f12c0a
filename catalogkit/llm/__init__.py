"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames with its own interface, and a
report function of (spark, sf_dir) that applies it to the stored tables.
"""
