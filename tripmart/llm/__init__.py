"""Preparing text for training language models: quality scoring, deduplication, benchmark
decontamination, chat formatting, packing, sharding, archives and vector search.

Each module holds one operator that works on DataFrames; `queries` applies them to a folder
of tables. Nothing else in the library imports this package.
"""
