"""Operators that prepare a text corpus for language-model training.

Every operator takes DataFrames and column names and returns a DataFrame;
`queries` applies each one to the tables of a folder.
"""
