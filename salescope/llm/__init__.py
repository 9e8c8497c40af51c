"""Preparation of text corpora for training language models, as Spark jobs over a documents table.

Every operator takes and returns DataFrames, reads whole texts, and treats a null text as empty.
Nothing outside this package imports it.
"""
