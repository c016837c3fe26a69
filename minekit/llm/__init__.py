"""Preparation of language-model training data as Spark jobs.

Each module holds one operator: a function from DataFrames to a DataFrame.
``jobs`` applies the operators to a folder of Parquet tables.
"""
