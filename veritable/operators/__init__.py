"""Operators over DataFrames: reconciliation and quality checks, schema
inspection, nested data, layered loads, slowly changing dimensions, profiling
and test-data generation."""
