"""Batch reports and jobs, grouped by domain.

Each comes in two forms: a function on DataFrames or stores, for use in your own pipeline, and a
*named query* taking ``(spark, data_dir)`` that runs it on the tables of a capture. A named query
never modifies the capture; any output is written to a new workspace in the shared directory.
"""
