"""Warehouse targets that silver tables are published to.

``ParquetWarehouse`` keeps each warehouse table as a Parquet directory,
optionally registered in the session catalog as an external table;
``JdbcWarehouse`` (in ``jdbc.py``) loads a database.  Both replace a table's
contents on ``overwrite`` and never append unless asked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.sources.jdbc import check_identifier


class ParquetWarehouse:
    def __init__(self, root: str, database: str | None = None):
        self.root = root.rstrip("/")
        self.database = database

    def path(self, table: str) -> str:
        return f"{self.root}/{check_identifier(table)}"

    def write(self, df: DataFrame, table: str, mode: str = "errorifexists") -> None:
        if self.database is None:
            df.write.mode(mode).parquet(self.path(table))
            return
        spark = df.sparkSession
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {check_identifier(self.database)}")
        (df.write.mode(mode).format("parquet").option("path", self.path(table))
           .saveAsTable(f"{self.database}.{table}"))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self.path(table))
