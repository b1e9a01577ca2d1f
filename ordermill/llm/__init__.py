"""Text corpus preparation for language model training.

Every operator takes and returns DataFrames; ``jobs`` applies them to the tables in a data
directory. Nothing else in ordermill depends on this package.
"""
