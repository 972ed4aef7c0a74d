"""Preparation of text corpora for language-model training.

Every operator takes and returns Spark DataFrames; `queries` applies them to the tables of a folder.
Nothing else in the package imports this subpackage.
"""
