"""Preparation of text corpora for language-model training.

Each module holds one operator that takes DataFrames and parameters. `queries` applies the
operators to the tables of a folder with production parameters. Nothing else in the library
imports this subpackage.
"""
