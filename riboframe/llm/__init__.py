"""Operators that prepare text, page and vector corpora for language-model training.

Each module holds one operator that takes DataFrames and parameters;
``queries`` applies them to the tables of a data folder.
"""
