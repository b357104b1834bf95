"""Predefined jobs over a directory of tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Jobs that persist data also accept a `work_dir`. If it is set, they write their output there and reuse any
models it contains; otherwise they use a scratch directory that is removed when the application exits.
"""
