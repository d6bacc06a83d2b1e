"""Operators that turn a document table into training data for language models.

Every operator takes a DataFrame and the names of the columns it needs, and
ignores all others, so tables may carry extra columns under any name. Nothing
else in the library imports this subpackage.
"""
