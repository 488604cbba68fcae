"""Preparation of text corpora for language-model training, as Spark jobs over documents and web pages.

Input tables may have any further columns; only names that begin with two
underscores are reserved for the jobs' working columns.
"""
