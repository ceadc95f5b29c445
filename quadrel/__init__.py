"""quadrel: relational analytics and bulk table maintenance on Spark.

Composable DataFrame operators (joins, anti joins, zero-filled counts,
tie-preserving maxima, relational division, set-based insert, update and
delete) and, built on them, parameterized reports and maintenance jobs over a
registrar's six university tables.
"""

__version__ = "0.1.0"
