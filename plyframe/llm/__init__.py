"""Operators that turn a raw document corpus into training data for language models.

Each module holds one operator on plain DataFrames; ``corpus`` reads the tables and
applies the operators with production parameters.
"""
