"""What the landed history tells: one feed table, restated sales and column profiles."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.config import DATABASE_TABLES, FEED_TABLE, SILVER_TABLES
from shelfline.plans.feed import read_responses, winning_elements
from shelfline.plans.history import schema_drift, version_history
from shelfline.plans.reports import lines_of, units
from shelfline.session import scratch_dir, table_path
from shelfline.sources import lake
from shelfline.sources.tables import ParquetSource

# -- one table of all landed feed files --------------------------------------

FEED_FIELDS = ("product_id", "date", "store_id", "reason", "supplier", "restock_days")
NUMBERS = ("restock_days",)


def _fields(element: str) -> Column:
    """Every field of a JSON object with its value as text."""
    return F.from_json(element, "map<string,string>")


def feed_history(files: DataFrame) -> DataFrame:
    """Each distinct record of each load date, with every field that any file has.

    Fields come and go between dates and change type, so values are read as
    text; only fields known to be numbers are converted.  Fields that are not
    known yet follow the known ones, by name.
    """
    feed = files.where(F.col("table_name") == FEED_TABLE).dropDuplicates(["file_id"])
    records = (feed.select("load_date", F.explode(F.split("content", "\n")).alias("line"))
                   .select("load_date", _fields("line").alias("record")))
    names = {r[0] for r in records.select(F.explode(F.map_keys("record"))).distinct().collect()}
    columns = [*FEED_FIELDS, *sorted(names - set(FEED_FIELDS))]
    value = lambda c: F.col("record")[c].try_cast("double") if c in NUMBERS else F.col("record")[c]
    rows = records.select("load_date", *[value(c).alias(c) for c in columns])
    return rows.where(F.coalesce(*[F.col(c).cast("string") for c in columns]).isNotNull()).distinct()


def feed_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All out-of-stock records ever landed, whatever the layout of their files."""
    return feed_history(spark.read.parquet(table_path(tables_dir, "landed_files")))


# -- attribute history -------------------------------------------------------

def product_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of product and shopper attributes over the landed dates, with their validity."""
    parts = [version_history(spark.read.parquet(table_path(tables_dir, f"{one}_snapshots")), key)
             .select(F.lit(f"{one}s").alias("table_name"), "*")
             for one, key in (("product", "product_id"), ("shopper", "client_id"))]
    return reduce(DataFrame.unionByName, parts)


def unpack_files(spark: SparkSession, files: DataFrame, lake_root: str, tables: Iterable[str]) -> None:
    """Put raw files kept as rows back into the raw layer, each as a file of its load date."""
    once = files.dropDuplicates(["file_id"])
    for table in tables:
        (once.where(F.col("table_name") == table).select("load_date", "content")
             .write.option("maxRecordsPerFile", 1).partitionBy("load_date").text(lake.bronze_path(lake_root, table)))


def schema_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns that came, went or changed type between the landed dates of each raw table."""
    root = scratch_dir(spark, "lake")
    tables = [t.name for t in SILVER_TABLES]
    unpack_files(spark, spark.read.parquet(table_path(tables_dir, "landed_files")), root, tables)
    return schema_drift(spark, root, tables)


# -- restated sales ----------------------------------------------------------

def restated_department_sales(lines: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Monthly units per department: as products were filed when sold, and as they are now.

    The catalogue of a day is the latest one landed by then.  If it has a
    product more than once, the least department counts.  Lines are summed per
    day and product before they meet the catalogue.
    """
    dates = snapshots.select(F.sort_array(F.collect_set("load_date"))).scalar()
    filed = (snapshots.where(F.col("product_id").isNotNull()).groupBy("load_date", "product_id")
                      .agg(F.min("department_id").alias("department_id")))
    sold = (lines.where(F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
                 .groupBy("order_date", "product_id").agg(units().alias("units"))
                 .withColumn("landed", dates))
    sold = sold.select("product_id", "units", F.trunc("order_date", "month").alias("month"),
                       F.array_max(F.filter("landed", lambda d: d <= F.col("order_date"))).alias("then"),
                       F.array_max("landed").alias("now"))

    def classified(when: str, name: str) -> DataFrame:
        per_product = sold.groupBy("month", "product_id", F.col(when).alias("load_date")).agg(F.sum("units").alias(name))
        return (per_product.join(filed, ["load_date", "product_id"], "left")
                           .groupBy("month", "department_id").agg(F.sum(name).alias(name)))

    both = classified("then", "units_then").unionByName(classified("now", "units_now"), allowMissingColumns=True)
    return both.groupBy("month", "department_id").agg(units("units_then").alias("units_then"),
                                                      units("units_now").alias("units_now"))


def restated_department_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department sales per month that reclassified products do not distort."""
    return restated_department_sales(lines_of(spark, tables_dir),
                                     spark.read.parquet(table_path(tables_dir, "product_snapshots")))


RESTATED_DEPARTMENT_SALES_SQL = """
WITH l AS (SELECT DISTINCT * FROM purchases WHERE product_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT load_date, product_id, min(department_id) AS department_id FROM product_snapshots
      WHERE product_id IS NOT NULL GROUP BY 1, 2),
c AS (SELECT l.*, (SELECT max(load_date) FROM product_snapshots s WHERE s.load_date <= l.order_date) AS d_then,
             (SELECT max(load_date) FROM product_snapshots) AS d_now FROM l),
b AS (SELECT order_date, f.department_id, quantity AS units_then, 0 AS units_now
      FROM c LEFT JOIN f ON f.load_date = d_then AND f.product_id = c.product_id
      UNION ALL
      SELECT order_date, f.department_id, 0, quantity
      FROM c LEFT JOIN f ON f.load_date = d_now AND f.product_id = c.product_id)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, department_id,
       CAST(coalesce(sum(units_then), 0) AS BIGINT) AS units_then, CAST(coalesce(sum(units_now), 0) AS BIGINT) AS units_now
FROM b GROUP BY 1, 2
"""


# -- column profiles ---------------------------------------------------------


def profile_table(df: DataFrame, name: str) -> DataFrame:
    """Rows, nulls and exact distinct values of every column.

    Each column is read and counted by itself, so that a task holds the values
    of one column only.
    """
    def profile(column: str) -> DataFrame:
        values = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        rows = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
        return values.agg(rows(F.lit(True)).alias("row_count"), rows(F.col("value").isNull()).alias("nulls"),
                          F.count("value").alias("distinct_values")).select(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "row_count", "nulls", "distinct_values")

    return reduce(DataFrame.unionByName, map(profile, df.columns))


def profile_records(records: DataFrame, name: str) -> DataFrame:
    """The same for JSON records (column ``element``): every field that any of them has."""
    total = records.select(F.count(F.lit(1))).scalar()
    fields = records.select(F.explode(_fields("element")).alias("column_name", "value"))
    # Counting per value first keeps a field with few values from gathering in one task.
    values = fields.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    held = F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0))
    return (values.groupBy("column_name").agg(held.alias("held"), F.count("value").alias("distinct_values"))
                  .select(F.lit(name).alias("table_name"), "column_name", total.alias("row_count"),
                          (total - F.col("held")).alias("nulls"), "distinct_values"))


def profile_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the raw tables and the feed records, to judge a load before it is cleaned."""
    source = ParquetSource(spark, tables_dir)
    parts = [profile_table(source.read(t.name), t.name) for t in DATABASE_TABLES]
    parts.append(profile_records(winning_elements(read_responses(spark, tables_dir)), FEED_TABLE))
    return reduce(DataFrame.unionByName, parts)
