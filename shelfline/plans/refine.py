"""Refining stage: clean one landed date of each table into silver Parquet."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfline.config import FEED_TABLE, REQUIRED_IF_PRESENT, SILVER_TABLES, spec
from shelfline.operators.cleaning import clean_table
from shelfline.plans.ingest import land_table
from shelfline.plans.runs import counted, observed_rows, run_all
from shelfline.session import scratch_dir
from shelfline.sources import lake
from shelfline.sources.tables import ParquetSource

DEFAULT_LOAD_DATE = "2024-03-31"


def read_bronze(spark: SparkSession, lake_root: str, table: str, load_date) -> DataFrame:
    """One landed date of a table, read with its schema (feed records as JSON lines)."""
    s = spec(table)
    if s.bronze_format == "csv":
        return lake.scan_load_date(spark, lake_root, table, load_date, schema=s.schema)
    # A JSON number may be quoted, so values are read as text and then converted.
    text = StructType([StructField(f.name, StringType()) for f in s.schema])
    raw = lake.scan_load_date(spark, lake_root, table, load_date, schema=text, fmt="json")
    return raw.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in s.schema])


def refine_table(spark: SparkSession, lake_root: str, table: str, load_date) -> tuple[int, int]:
    """Clean one landed date of ``table`` and replace its silver table; return rows in and out."""
    raw, obs_in = counted(read_bronze(spark, lake_root, table, load_date), f"in_{table}")
    cleaned, obs_out = counted(clean_table(raw), f"out_{table}")
    lake.write_parquet(cleaned, lake.silver_path(lake_root, table))
    return observed_rows(obs_in), observed_rows(obs_out)


def refine_tables(spark: SparkSession, lake_root: str,
                  tables: Iterable[str] = tuple(t.name for t in SILVER_TABLES),
                  load_date=DEFAULT_LOAD_DATE, parallelism: int = 4) -> DataFrame:
    """Clean one load date of every listed table into silver.

    A missing load date fails that table; every table is attempted first.
    Returns one row per table: rows landed and rows kept.
    """
    tables = list(tables)
    counts = run_all("refine_tables", tables,
                     lambda t: refine_table(spark, lake_root, t, load_date),
                     parallelism=parallelism)
    rows = [(t, *counts[t]) for t in tables]
    return spark.createDataFrame(rows, "table_name string, rows_in bigint, rows_out bigint")


def read_silver(spark: SparkSession, lake_root: str, table: str) -> DataFrame:
    return lake.scan_parquet(spark, lake.silver_path(lake_root, table)).select(spec(table).columns)


def refine_one_job(spark: SparkSession, tables_dir: str, table: str,
                   load_date=DEFAULT_LOAD_DATE) -> DataFrame:
    """Land one database table, refine that date and return the silver read-back."""
    if table == FEED_TABLE:
        raise ValueError("the feed is landed by ingest_feed")
    root = scratch_dir(spark, "lake")
    land_table(ParquetSource(spark, tables_dir).read(table), root, table, load_date)
    refine_table(spark, root, table, load_date)
    return read_silver(spark, root, table)


def refine_departments_job(spark, tables_dir):
    """Silver departments: a department name is required."""
    return refine_one_job(spark, tables_dir, "departments")


def refine_aisles_job(spark, tables_dir):
    """Silver aisles: aisle_id is required."""
    return refine_one_job(spark, tables_dir, "aisles")


def refine_location_areas_job(spark, tables_dir):
    """Silver location areas: the area name is required."""
    return refine_one_job(spark, tables_dir, "location_areas")


def refine_store_types_job(spark, tables_dir):
    """Silver store types: no column is required."""
    return refine_one_job(spark, tables_dir, "store_types")


def refine_stores_job(spark, tables_dir):
    """Silver stores: area_id is kept even when null or dangling."""
    return refine_one_job(spark, tables_dir, "stores")


def refine_products_job(spark, tables_dir):
    """Silver products: product_name and aisle_id are required."""
    return refine_one_job(spark, tables_dir, "products")


def refine_shoppers_job(spark, tables_dir):
    """Silver shopper accounts: no column is required."""
    return refine_one_job(spark, tables_dir, "shoppers")


def refine_purchases_job(spark, tables_dir):
    """Silver order lines: repeats and empty rows dropped, corrections kept."""
    return refine_one_job(spark, tables_dir, "purchases")



def refine_sql(table: str) -> str:
    """SQL stating a refined table: distinct rows, minus the empty row and rows missing a required column."""
    cols = spec(table).columns
    conds = ["NOT (" + " AND ".join(f"{c} IS NULL" for c in cols) + ")"]
    conds += [f"{c} IS NOT NULL" for c in cols if c in REQUIRED_IF_PRESENT]
    return f"SELECT DISTINCT * FROM {table} WHERE " + " AND ".join(conds)


REFINE_DEPARTMENTS_SQL = refine_sql("departments")
REFINE_AISLES_SQL = refine_sql("aisles")
REFINE_LOCATION_AREAS_SQL = refine_sql("location_areas")
REFINE_STORE_TYPES_SQL = refine_sql("store_types")
REFINE_STORES_SQL = refine_sql("stores")
REFINE_PRODUCTS_SQL = refine_sql("products")
REFINE_SHOPPERS_SQL = refine_sql("shoppers")
REFINE_PURCHASES_SQL = refine_sql("purchases")
