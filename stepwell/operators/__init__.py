"""Storage-agnostic operators that take and return DataFrames.

Most are lazy. Those that rank rows, check a size, or reuse an aggregate evaluate that part of the plan eagerly.
"""
