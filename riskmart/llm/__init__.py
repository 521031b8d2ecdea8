"""Corpus preprocessing for language-model training: filtering, deduplication, tokenization, chat templates, sharding.

Operators take DataFrames and the names of the columns to process. Unless documented otherwise, an operator preserves
all input rows and columns and appends its output columns, replacing any input column of the same name. Empty input
produces an empty result with the same output schema.
"""
