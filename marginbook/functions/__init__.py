"""Expressions shared across jobs.

Row-level expressions are Spark SQL strings, so they can be used unchanged in ``where``, ``selectExpr`` and
pricing rule formulas. Aggregates are ``Column`` objects.
"""
