"""One-row statistics used inside row-level expressions.

A statistic such as a table mean becomes a scalar subquery: Spark computes it
once as its own small aggregate stage and embeds the value in the consuming
projection.  Nothing is collected into Python, no join is planned, and
several statistics over the same input are merged into one subquery by the
optimizer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def scalar_of(df: DataFrame, aggregate: Column) -> Column:
    """The value of a global aggregate over ``df``, usable as a column."""
    return df.agg(aggregate.alias("value")).scalar()
