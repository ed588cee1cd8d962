"""Warehouse transformations, written as functions from DataFrames to DataFrames.

Each subpackage has a ``queries`` module, whose functions each run one plan on a data directory, and
an ``sql`` directory with independent reference implementations in DuckDB SQL.
"""
