"""Joining order lines to their reference data.

Joins carry no hints: adaptive execution broadcasts a side whose measured
size is small, and otherwise splits skewed keys (hot stores and staple
products) across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def least_attributes(df: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """One row per non-null ``key``: each attribute's least non-null value.

    Used when an id has several rows: the choice is deterministic and does
    not depend on row order.  Strings compare by code point.
    """
    return (df.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(*[F.min(a).alias(a) for a in attributes]))
