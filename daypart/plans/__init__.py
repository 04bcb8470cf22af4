"""Batch jobs and reports, one package per subject area.

Each package contains functions over DataFrames and stored tables, a ``queries`` module that runs them on a
directory of input tables, and an equivalent ``.sql`` file for each query that can be expressed in SQL.
"""
