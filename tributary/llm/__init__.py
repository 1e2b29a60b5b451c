"""Preparing text corpora for language-model training: extraction, cleaning, deduplication,
tokenisation, packing and sharding.

Nothing outside this package imports it.  Each module holds one operation with a general
interface (DataFrame in, DataFrame out); ``queries`` applies them to the tables of a data folder.
"""
