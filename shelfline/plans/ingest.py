"""Landing stage: snapshot the operational tables into dated bronze CSV."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.config import DATABASE_TABLES, PURCHASES, spec
from shelfline.plans.reconcile import hash_sums, row_hashes
from shelfline.plans.runs import RowCounter, counted, observed_rows, run_all
from shelfline.session import scratch_dir
from shelfline.sources import lake
from shelfline.sources.tables import ParquetSource

REPORT_SCHEMA = "table_name string, load_date date, row_count bigint"


def land_table(df: DataFrame, lake_root: str, table: str, load_date) -> int:
    """Land one snapshot under its load date, replacing only that date; return its row count."""
    df, obs = counted(df, f"land_{table}")
    lake.replace_load_date(df, lake_root, table, load_date, fmt="csv")
    return observed_rows(obs)


class SharedSnapshots:
    """Lands snapshots under many load dates and stores equal contents once.

    Every date reads its source whole.  If the rows are those of the snapshot
    this run stored last, in any order, the date shares it; otherwise a new one
    is stored.
    """

    def __init__(self, lake_root: str):
        self.lake_root = lake_root
        self.stored: dict[str, tuple[str, dict]] = {}

    def land(self, df: DataFrame, table: str, load_date) -> int:
        """Land one snapshot under its load date, replacing only that date; return its row count."""
        counter = RowCounter(df, f"land_{table}", *hash_sums(*row_hashes(df)))
        if table not in self.stored or counter.read() != self.stored[table][1]:
            name = lake.write_shared(counter.df, self.lake_root, table)
            self.stored[table] = name, counter.measured
        name, measured = self.stored[table]
        lake.land_shared(df.sparkSession, self.lake_root, table, load_date, name)
        return measured["rows"]


def ingest_tables(spark: SparkSession, source, lake_root: str,
                  tables: Iterable[str] = tuple(t.name for t in DATABASE_TABLES),
                  load_date="2024-03-31", parallelism: int = 4) -> DataFrame:
    """Snapshot each listed table, whole and uncleaned, as headed CSV under ``load_date``.

    Every table is attempted; if any failed, ``StageError`` is raised after the
    others have landed.  Returns one row per table with the landed row count.
    """
    tables = list(tables)
    counts = run_all("ingest_tables", tables,
                     lambda t: land_table(source.read(t), lake_root, t, load_date),
                     parallelism=parallelism)
    date = lake.format_load_date(load_date)
    rows = [(t, date, counts[t]) for t in tables]
    return (spark.createDataFrame(rows, "table_name string, load_date string, row_count bigint")
                 .withColumn("load_date", F.to_date("load_date")))


def read_landed(spark: SparkSession, lake_root: str, table: str, load_date) -> DataFrame:
    """Read one landed date of a database table back with the table's own schema."""
    return lake.scan_load_date(spark, lake_root, table, load_date, schema=spec(table).schema)


def ingest_split(spark: SparkSession, source, lake_root: str, table: str, column: str,
                 load_date, ranges: int = 64) -> DataFrame:
    """Land ``table`` read in ``ranges`` disjoint ``column`` ranges plus null keys.

    Returns the landed date read back with the table's schema.
    """
    land_table(source.read_ranges(table, column, ranges), lake_root, table, load_date)
    return read_landed(spark, lake_root, table, load_date)


def ingest_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the eight database tables of ``tables_dir`` under 2024-03-31 in a fresh lake."""
    root = scratch_dir(spark, "lake")
    report = ingest_tables(spark, ParquetSource(spark, tables_dir), root)
    return report


def ingest_purchases_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land purchases read in 64 order_id ranges and return the landed snapshot."""
    root = scratch_dir(spark, "lake")
    return ingest_split(spark, ParquetSource(spark, tables_dir), root, PURCHASES.name,
                        "order_id", "2024-03-31", ranges=64)


def csv_round_trip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as bronze CSV at ``path`` and read it back with its own schema."""
    lake.write_csv(df, path, mode="overwrite")
    return lake.scan_csv(spark, path, df.schema)


def csv_round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-trip the text-heavy products table through bronze CSV."""
    products = ParquetSource(spark, tables_dir).read("products")
    return csv_round_trip(spark, products, scratch_dir(spark, "csv") + "/products")


# The landed purchases snapshot is the source table, row for row.
INGEST_PURCHASES_SPLIT_SQL = "SELECT * FROM purchases"
# The round-tripped products are the source table, row for row.
CSV_ROUND_TRIP_SQL = "SELECT * FROM products"


# One row per database table: its whole source row count, landed under 2024-03-31.
INGEST_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t.name}' AS table_name, DATE '2024-03-31' AS load_date, count(*) AS row_count FROM {t.name}"
    for t in DATABASE_TABLES)
