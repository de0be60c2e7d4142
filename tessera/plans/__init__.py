"""The jobs of each domain as functions from DataFrames to DataFrames."""
