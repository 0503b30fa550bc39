"""Batch jobs and reports over flows, heart exams, images and weight uploads.

Functions with the signature ``(spark, data_dir)`` read the standard tables from a data directory and return a
DataFrame. The underlying jobs take DataFrames and paths, so they also run on CSV files or any other source. Each
``*_sql`` module is an independent DuckDB SQL reference implementation of its sibling module, which the tests use to
verify results.
"""
