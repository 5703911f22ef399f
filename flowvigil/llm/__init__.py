"""Preparation of training data for language models: extraction, filtering,
deduplication, decontamination, tokens, mixing and vector search.

Every operator is a function from DataFrames to DataFrames.  ``jobs`` applies
them to the corpus tables.
"""
