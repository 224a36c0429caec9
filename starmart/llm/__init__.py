"""Operators for preparing text corpora: each takes DataFrames and returns DataFrames."""
