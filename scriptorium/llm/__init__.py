"""Operators for preparing language-model training data.

Each module holds one operator that takes and returns DataFrames:
near-duplicate and line deduplication, toxicity and quality scores, URL
rules, source mixing, chat logs, byte-pair encoding and vector search.
``queries`` applies them to a folder of Parquet tables.
"""
