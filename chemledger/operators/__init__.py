"""Transformations of campaign data. Each takes one or more DataFrames and returns a DataFrame."""
