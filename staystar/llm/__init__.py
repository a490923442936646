"""Operators that prepare text, vectors and crawled pages as training data.

Every operator takes DataFrames and returns DataFrames.  ``queries`` applies
them to the corpus tables of a folder.
"""
