"""Operators over DataFrames: row checks, sequence checks, reports, synthesis."""
