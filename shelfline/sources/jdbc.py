"""JDBC source and warehouse: snapshots from a database, publishing to one.

Credentials travel only in the ``properties`` mapping handed to Spark's
JDBC reader and writer; they are never logged, put in a column or embedded
in a URL that appears in a plan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from shelfline.config import spec
from shelfline.sources.tables import range_predicates

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def check_identifier(name: str) -> str:
    """Reject table names that could inject SQL into a generated statement."""
    if not _IDENTIFIER.match(name):
        raise ValueError(f"not a plain table identifier: {name!r}")
    return name


class JdbcSource:
    """A live database reached over JDBC.

    ``fetchsize`` streams rows instead of buffering the whole result, and
    split reads issue one query per key range, each in its own task.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str],
                 fetchsize: int = 10_000, splits: dict[str, tuple[str, int]] | None = None):
        """``splits`` names the tables to read in parallel: ``{table: (key column, ranges)}``."""
        self.spark = spark
        self.url = url
        self.properties = {**properties, "fetchsize": str(fetchsize)}
        self.splits = splits or {}

    def read(self, name: str) -> DataFrame:
        if name in self.splits:
            return self.read_ranges(name, *self.splits[name])
        df = self.spark.read.jdbc(self.url, check_identifier(name), properties=self.properties)
        return df.select([df[c].cast(t) for c, t in _types(name)])

    @staticmethod
    def cuts_query(name: str, column: str, ranges: int) -> str:
        """The first key of each of ``ranges`` parts of equally many rows."""
        key = check_identifier(column)
        return (f"(SELECT MIN({key}) AS cut FROM (SELECT {key}, NTILE({int(ranges)}) OVER (ORDER BY {key}) AS part "
                f"FROM {check_identifier(name)} WHERE {key} IS NOT NULL) k GROUP BY part) c")

    def read_ranges(self, name: str, column: str, ranges: int) -> DataFrame:
        """Read in parallel: one query per range of about equally many rows, plus null keys."""
        cuts = self.spark.read.jdbc(self.url, self.cuts_query(name, column, ranges), properties=self.properties)
        preds = range_predicates(column, sorted(int(r[0]) for r in cuts.collect())[1:])
        df = self.spark.read.jdbc(self.url, check_identifier(name), predicates=preds,
                                  properties=self.properties)
        return df.select([df[c].cast(t) for c, t in _types(name)])


def _types(name: str):
    return [(f.name, f.dataType) for f in spec(name).schema.fields]


class JdbcWarehouse:
    """Warehouse tables in a database, written over JDBC in batches."""

    def __init__(self, url: str, properties: dict[str, str], batchsize: int = 10_000,
                 max_connections: int = 16):
        self.url = url
        self.properties = dict(properties)
        self.batchsize = batchsize
        self.max_connections = max_connections

    def write(self, df: DataFrame, table: str, mode: str = "errorifexists") -> None:
        """Create and fill ``table``; ``overwrite`` truncates instead of dropping."""
        (df.write.mode(mode)
           .option("batchsize", self.batchsize)
           .option("numPartitions", self.max_connections)
           .option("truncate", "true")
           .jdbc(self.url, check_identifier(table), properties=self.properties))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.jdbc(self.url, check_identifier(table), properties=self.properties)


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              split: tuple[str, int] | None = None) -> DataFrame:
    """Read a whole database table; ``split=(column, ranges)`` reads it in parallel key ranges.

    A single query sees one consistent snapshot; split reads run one query
    per range, each in its own transaction, so splitting is opt-in.
    """
    source = JdbcSource(spark, url, properties)
    return source.read(table) if split is None else source.read_ranges(table, *split)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
               mode: str = "errorifexists") -> None:
    """Create and fill a warehouse table; by default it is an error if the table exists."""
    JdbcWarehouse(url, properties).write(df, table, mode)
