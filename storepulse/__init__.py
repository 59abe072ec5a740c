"""storepulse: retail sales analytics as composable Spark DataFrame operators.

Operators are plain functions ``DataFrame -> DataFrame`` built from Spark SQL
expressions, so Catalyst can prune columns, push filters into Parquet scans
and fuse projections into whole-stage code generation.  Jobs in
:mod:`storepulse.jobs` wire the operators to table folders.
"""

__all__ = ["session", "schemas", "jobs"]
