"""Operators that prepare text, web pages and vectors for language-model training.

Each module is one operator: a function (or a few) from DataFrames to a
DataFrame, plus the job that applies it to a data folder.  Rows whose id is
null take part as one document with an id below every other; extra columns of
the inputs are ignored unless an operator says that it keeps them.
"""
