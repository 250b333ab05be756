"""Operational sources: where the daily load takes its snapshots from.

A source hands out whole tables as DataFrames.  ``ParquetSource`` serves
snapshots exported as one Parquet table per name; ``JdbcSource`` (in
``jdbc.py``) reads a live database, large tables in disjoint key ranges so that
many tasks fetch them at once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from shelfline.config import spec
from shelfline.session import table_path


def range_predicates(column: str, cuts: Iterable[int]) -> list[str]:
    """SQL predicates splitting ``column`` at ``cuts`` into disjoint ranges.

    The first range is open below and the last open above, so every value is
    covered; one extra predicate reads null keys.
    """
    if not column.isidentifier():
        raise ValueError(f"not a plain column name: {column!r}")
    bounds = [None, *sorted(set(cuts)), None]
    preds = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        parts = ([f"{column} >= {lo}"] if lo is not None else []) + ([f"{column} < {hi}"] if hi is not None else [])
        preds.append(" AND ".join(parts) or f"{column} IS NOT NULL")
    return [*preds, f"{column} IS NULL"]


class ParquetSource:
    """Source tables stored as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(spec(name).schema).parquet(table_path(self.root, name))

    def read_ranges(self, name: str, column: str, ranges: int) -> DataFrame:
        """The whole table: Spark already reads Parquet files in parallel pieces."""
        return self.read(name)
