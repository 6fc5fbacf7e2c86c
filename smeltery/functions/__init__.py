"""Native Spark expressions, none of which depends on the session time zone.

Each takes and returns SQL strings, so they can be composed and passed to ``selectExpr``.
"""
