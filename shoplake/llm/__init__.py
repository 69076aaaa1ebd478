"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface: it takes DataFrames and
parameters and returns a DataFrame. ``queries`` applies the operators to a folder
of tables (documents, pages, labels).
"""
