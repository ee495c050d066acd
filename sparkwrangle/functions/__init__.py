"""Column expressions shared by the operators: text, dates and JSON helpers.

All of them are built from Spark SQL functions, so they stay inside whole-stage
codegen and never move rows into Python.
"""
