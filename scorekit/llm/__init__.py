"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator: near and exact deduplication, search over
vectors, licence notices, toxicity, main text of web pages, token files,
repeated lines, sampled subword pieces and source mixing.  ``queries`` applies
them to a folder of tables.
"""
