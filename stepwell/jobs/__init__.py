"""Batch jobs that take DataFrames and an output directory, compose operators and write the results."""
