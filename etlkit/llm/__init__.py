"""Operators for preparing text corpora that language models train on.

Each module holds one operator over DataFrames of documents; jobs holds the
jobs that apply them to a folder of tables.
"""
