"""Reusable DataFrame operators.

Each operator takes and returns DataFrames and is written with built-in
Spark expressions, so that Catalyst can push filters and prune columns into
the scans and whole-stage code generation covers the arithmetic.
"""
