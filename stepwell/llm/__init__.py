"""Corpus preprocessing for language model training: filtering, deduplication, tokenization and packing.

Unless documented otherwise, an operator returns one output row per input row, including duplicates and rows
without an id, and returns no rows for empty input. Input columns are preserved, except that an output column
overwrites an input column of the same name. Nothing else in stepwell imports this package.
"""
