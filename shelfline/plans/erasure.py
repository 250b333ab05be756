"""Erase the names of shoppers who stopped buying from everything that was loaded."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.config import SHOPPERS
from shelfline.plans.pipelines import publish_table
from shelfline.plans.refine import refine_table
from shelfline.session import scratch_dir, table_path
from shelfline.sources import lake
from shelfline.sources.rewrite import rewrite_files
from shelfline.sources.warehouse import ParquetWarehouse

log = logging.getLogger("shelfline")


def active_shoppers(purchases: DataFrame, cutoff: dt.date) -> DataFrame:
    """Ids of shoppers with an order line on or after ``cutoff``."""
    return purchases.where(F.col("order_date") >= F.lit(cutoff)).where("client_id IS NOT NULL").select("client_id").distinct()


def erase_names(spark: SparkSession, lake_root: str, warehouse, active: DataFrame) -> dict[str, int]:
    """Remove the name of every shopper not in ``active`` from all landed dates, silver and the warehouse.

    Rows stay, with their other columns; a row without ``client_id`` belongs to
    no active shopper.  Files are replaced one by one, so every date is whole
    whenever the job stops, and running it again does the rest.  Returns the
    number of files replaced for each landed date, each snapshot that dates
    share, and silver.
    """
    # One list for all dates, even if orders come in while the job runs.
    active = active.withColumn("_active", F.lit(True)).checkpoint()

    def mark(rows: DataFrame) -> DataFrame:
        named = F.col("client_name").isNotNull() & F.col("_active").isNull()
        return rows.join(active, "client_id", "left").withColumn("_marked", named)

    name = SHOPPERS.name
    folders = {d: (path, "csv") for d, path in lake.snapshot_folders(spark, lake_root, name).items()}
    silver = lake.silver_path(lake_root, name)
    if lake.path_exists(spark, silver):
        folders["silver"] = (silver, "parquet")
    replaced = {}
    for where, (path, fmt) in folders.items():
        replaced[where] = rewrite_files(spark, path, SHOPPERS.schema, fmt, mark, {"client_name": F.lit(None).cast("string")})
        log.info("erased names in %s file(s) of %s", replaced[where], where)
    if "silver" in folders:
        publish_table(spark, lake_root, warehouse, name)
    return replaced


def erase_inactive_shoppers_job(spark: SparkSession, tables_dir: str, cutoff: dt.date = dt.date(2024, 3, 1)) -> DataFrame:
    """The landed history of shopper accounts after the names of inactive shoppers were erased."""
    read = lambda table: spark.read.parquet(table_path(tables_dir, table))
    root = scratch_dir(spark, "lake")
    (read("shopper_snapshots").write.partitionBy("load_date").options(**lake.CSV_OPTIONS)
     .csv(lake.bronze_path(root, SHOPPERS.name)))
    warehouse = ParquetWarehouse(lake.warehouse_path(root, ""))
    if dates := lake.landed_dates(spark, root, SHOPPERS.name):
        refine_table(spark, root, SHOPPERS.name, dates[-1])
        publish_table(spark, root, warehouse, SHOPPERS.name)
    erase_names(spark, root, warehouse, active_shoppers(read("purchases"), cutoff))
    return lake.read_all_dates(spark, root, SHOPPERS.name, SHOPPERS.schema).select("load_date", *SHOPPERS.columns)


ERASE_INACTIVE_SHOPPERS_SQL = """
SELECT load_date, client_id,
       CASE WHEN client_id IN (SELECT client_id FROM purchases WHERE order_date >= DATE '2024-03-01' AND client_id IS NOT NULL)
            THEN client_name END AS client_name, area_id
FROM shopper_snapshots
"""
