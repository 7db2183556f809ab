"""Operators for preparing language-model training data.

Each module holds one operator that works on DataFrames; ``queries`` applies them with
production settings to the tables of a data folder.
"""
