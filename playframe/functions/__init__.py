"""Scalar and aggregate expressions composed entirely of Spark's built-in functions.

Each function takes SQL expression strings and returns one for use in ``selectExpr``, ``where`` or
``expr``. Strings compose inside SQL lambdas, and a projection over a hundred slot columns takes one
JVM call instead of several thousand.
"""
