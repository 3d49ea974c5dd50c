"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents (or vectors): it takes
and returns DataFrames, runs on the executors and keeps columns it does not
know.  :mod:`basketry.llm.queries` applies the operators to the tables of a
data folder with production settings.
"""
