"""Row-level and window expressions, built as Spark SQL strings.

SQL strings are used for anything with more than a few terms: they read like the formula, and Spark parses
them in one JVM call, whereas a tree of ``Column`` objects needs several calls per node.
"""
