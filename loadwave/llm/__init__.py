"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface and, at its end, the
runnable query ``(spark, data_dir) -> DataFrame`` that applies it to a folder's
tables.
"""
