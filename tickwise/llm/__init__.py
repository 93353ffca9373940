"""Operators that prepare text, vectors and chat logs for training language models.

Every operator takes and returns DataFrames, reads only the columns it is
told to, and ignores any others, whatever their names.
"""
