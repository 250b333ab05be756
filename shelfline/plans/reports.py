"""Reports over the cleaned order lines.

Every report reads the silver lines (distinct rows of purchases without the
all-null row) and, where needed, the silver reference tables.  Aggregations
are pre-aggregated on the order lines before any join, so joins to
reference data run on a few thousand rows instead of the fact table, and
partial aggregation absorbs hot stores, staple products and the shared
guest account before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.config import spec
from shelfline.operators.cleaning import silver_filter, silver_lines
from shelfline.operators.joins import least_attributes
from shelfline.session import table_path

LINE_COLUMNS = spec("purchases").columns


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.schema(spec(name).schema).parquet(table_path(tables_dir, name))


def lines_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver order lines computed from the raw purchases table."""
    return silver_lines(_read(spark, tables_dir, "purchases"))


def units(col: str = "quantity"):
    """Sum of non-null quantities, 0 when there are none."""
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def utc_date(ts_col: str):
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts_col)) / F.lit(86_400_000_000)).cast("int"))


# -- reference data --------------------------------------------------------
# Lookups take the least value per id, which repeated rows cannot change, so
# the silver row filters apply without the de-duplication shuffle.

def product_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per silver product id: least department_id and aisle_id."""
    products = silver_filter(_read(spark, tables_dir, "products"))
    return least_attributes(products, "product_id", ["department_id", "aisle_id"])


def store_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per silver store id: least area_id and store_type_id."""
    stores = silver_filter(_read(spark, tables_dir, "stores"))
    return least_attributes(stores, "store_id", ["area_id", "store_type_id"])


def names_of(spark: SparkSession, tables_dir: str, table: str, key: str, name: str) -> DataFrame:
    """Per id of a silver reference table: its least name."""
    return least_attributes(silver_filter(_read(spark, tables_dir, table)), key, [name])


def named_product_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    pdim = product_dim(spark, tables_dir)
    depts = names_of(spark, tables_dir, "departments", "department_id", "department")
    aisles = names_of(spark, tables_dir, "aisles", "aisle_id", "aisle")
    return pdim.join(depts, "department_id", "left").join(aisles, "aisle_id", "left")


def named_store_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    sdim = store_dim(spark, tables_dir)
    areas = names_of(spark, tables_dir, "location_areas", "area_id", "area")
    types = names_of(spark, tables_dir, "store_types", "store_type_id", "store_type")
    return sdim.join(areas, "area_id", "left").join(types, "store_type_id", "left")


# -- enrich_purchases -------------------------------------------------------

def enrich_purchases(lines: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Each line with its product's and store's ids and names; unresolved lines stay."""
    out = (lines.join(products, "product_id", "left")
                .join(stores, "store_id", "left"))
    return out.select(*LINE_COLUMNS, "department_id", "aisle_id", "area_id", "store_type_id",
                      "department", "aisle", "area", "store_type")


def enrich_purchases_job(spark, tables_dir):
    """Denormalised order lines for warehouse reporting."""
    return enrich_purchases(lines_of(spark, tables_dir), named_product_dim(spark, tables_dir),
                            named_store_dim(spark, tables_dir))


SILVER_LINES_SQL = """
silver_lines AS (
  SELECT DISTINCT * FROM purchases
  WHERE NOT (order_id IS NULL AND product_id IS NULL AND client_id IS NULL AND store_id IS NULL
             AND quantity IS NULL AND order_date IS NULL AND recorded_at IS NULL)
),
pdim AS (
  SELECT product_id, min(department_id) AS department_id, min(aisle_id) AS aisle_id
  FROM products WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND aisle_id IS NOT NULL
  GROUP BY product_id
),
sdim AS (
  SELECT store_id, min(area_id) AS area_id, min(store_type_id) AS store_type_id
  FROM stores WHERE store_id IS NOT NULL GROUP BY store_id
)"""

ENRICH_PURCHASES_SQL = f"""
WITH {SILVER_LINES_SQL},
dn AS (SELECT department_id, min(department) AS department FROM departments
       WHERE department_id IS NOT NULL AND department IS NOT NULL GROUP BY 1),
an AS (SELECT aisle_id, min(aisle) AS aisle FROM aisles WHERE aisle_id IS NOT NULL GROUP BY 1),
arn AS (SELECT area_id, min(area) AS area FROM location_areas
        WHERE area_id IS NOT NULL AND area IS NOT NULL GROUP BY 1),
tn AS (SELECT store_type_id, min(store_type) AS store_type FROM store_types
       WHERE store_type_id IS NOT NULL GROUP BY 1)
SELECT l.*, p.department_id, p.aisle_id, s.area_id, s.store_type_id,
       dn.department, an.aisle, arn.area, tn.store_type
FROM silver_lines l
LEFT JOIN pdim p USING (product_id)
LEFT JOIN sdim s USING (store_id)
LEFT JOIN dn ON dn.department_id = p.department_id
LEFT JOIN an ON an.aisle_id = p.aisle_id
LEFT JOIN arn ON arn.area_id = s.area_id
LEFT JOIN tn ON tn.store_type_id = s.store_type_id
"""


# -- daily_units_by_department ---------------------------------------------

def daily_units_by_department(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, units and distinct orders per (order_date, department_id)."""
    dept = products.select("product_id", "department_id")
    return (lines.join(dept, "product_id", "left")
                 .groupBy("order_date", "department_id")
                 .agg(F.count(F.lit(1)).alias("lines"), units().alias("units"),
                      F.countDistinct("order_id").alias("orders")))


def daily_units_by_department_job(spark, tables_dir):
    return daily_units_by_department(lines_of(spark, tables_dir), product_dim(spark, tables_dir))


DAILY_UNITS_BY_DEPARTMENT_SQL = f"""
WITH {SILVER_LINES_SQL}
SELECT l.order_date, p.department_id, count(*) AS lines,
       coalesce(sum(l.quantity), 0) AS units, count(DISTINCT l.order_id) AS orders
FROM silver_lines l LEFT JOIN pdim p USING (product_id)
GROUP BY 1, 2
"""


# -- units_rollup_area_store_type ------------------------------------------

def units_rollup_area_store_type(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Units and lines per (area, store type), per area and overall.

    Lines are first reduced to one row per store, so the join and the
    rollup run on the store count, not the line count.
    """
    per_store = lines.groupBy("store_id").agg(F.count(F.lit(1)).alias("lines"),
                                              F.sum("quantity").alias("units"))
    dims = stores.select("store_id", "area_id", "store_type_id")
    joined = per_store.join(dims, "store_id", "left").select("area_id", "store_type_id", "lines", "units")
    # An empty row, so that there is a grand total even without lines; it makes no other group.
    none = lines.sparkSession.range(1).select(*[F.lit(None).cast(t).alias(c) for c, t in joined.dtypes])
    rolled = (joined.unionByName(none).rollup("area_id", "store_type_id")
                    .agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"),
                         F.grouping_id().alias("_gid")).where("lines > 0 OR _gid = 3"))
    level = (F.when(F.col("_gid") == 0, "area_type").when(F.col("_gid") == 1, "area")
              .otherwise("all"))
    return rolled.select(level.alias("level"), "area_id", "store_type_id",
                         F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                         F.coalesce("units", F.lit(0)).cast("bigint").alias("units"))


def units_rollup_area_store_type_job(spark, tables_dir):
    return units_rollup_area_store_type(lines_of(spark, tables_dir), store_dim(spark, tables_dir))


UNITS_ROLLUP_AREA_STORE_TYPE_SQL = f"""
WITH {SILVER_LINES_SQL},
j AS (SELECT s.area_id, s.store_type_id, l.quantity FROM silver_lines l LEFT JOIN sdim s USING (store_id))
SELECT 'area_type' AS level, area_id, store_type_id, count(*) AS lines, coalesce(sum(quantity), 0) AS units
FROM j GROUP BY 2, 3
UNION ALL
SELECT 'area', area_id, NULL, count(*), coalesce(sum(quantity), 0) FROM j GROUP BY 2
UNION ALL
SELECT 'all', NULL, NULL, count(*), coalesce(sum(quantity), 0) FROM j
"""


# -- top_products_per_department -------------------------------------------

def top_products_per_department(lines: DataFrame, products: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products by units (then lines, then id) in each department."""
    per_product = (lines.where(F.col("product_id").isNotNull())
                        .groupBy("product_id")
                        .agg(units().alias("units"), F.count(F.lit(1)).alias("lines")))
    ranked = per_product.join(products.select("product_id", "department_id"), "product_id", "inner")
    ranked = ranked.where(F.col("department_id").isNotNull())
    w = Window.partitionBy("department_id").orderBy(F.desc("units"), F.desc("lines"), F.asc("product_id"))
    return (ranked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
                  .select("department_id", F.col("rank").cast("int"), "product_id", "units", "lines"))


def top_products_per_department_job(spark, tables_dir):
    return top_products_per_department(lines_of(spark, tables_dir), product_dim(spark, tables_dir))


TOP_PRODUCTS_PER_DEPARTMENT_SQL = f"""
WITH {SILVER_LINES_SQL},
pp AS (SELECT product_id, coalesce(sum(quantity), 0) AS units, count(*) AS lines
       FROM silver_lines WHERE product_id IS NOT NULL GROUP BY 1),
r AS (SELECT p.department_id, pp.product_id, pp.units, pp.lines,
             row_number() OVER (PARTITION BY p.department_id
                                ORDER BY pp.units DESC, pp.lines DESC, pp.product_id ASC) AS rank
      FROM pp JOIN pdim p USING (product_id) WHERE p.department_id IS NOT NULL)
SELECT department_id, CAST(rank AS INTEGER) AS rank, product_id, units, lines FROM r WHERE rank <= 10
"""


# -- shopper_summary --------------------------------------------------------

def shopper_summary(lines: DataFrame) -> DataFrame:
    """Per shopper: orders, lines, units, first and last order day, stores visited.

    Lines are first reduced to one row per (shopper, order, store), about one
    row per order; the two distinct counts then run over that instead of
    expanding every line twice.
    """
    per_order = (lines.where(F.col("client_id").isNotNull())
                      .groupBy("client_id", "order_id", "store_id")
                      .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
                           F.min("order_date").alias("first"), F.max("order_date").alias("last")))
    return (per_order.groupBy("client_id")
                     .agg(F.countDistinct("order_id").alias("orders"),
                          F.sum("lines").alias("lines"), units("units").alias("units"),
                          F.min("first").alias("first_order_date"),
                          F.max("last").alias("last_order_date"),
                          F.countDistinct("store_id").alias("stores")))


def shopper_summary_job(spark, tables_dir):
    return shopper_summary(lines_of(spark, tables_dir))


SHOPPER_SUMMARY_SQL = f"""
WITH {SILVER_LINES_SQL}
SELECT client_id, count(DISTINCT order_id) AS orders, count(*) AS lines,
       coalesce(sum(quantity), 0) AS units, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date, count(DISTINCT store_id) AS stores
FROM silver_lines WHERE client_id IS NOT NULL GROUP BY client_id
"""


# -- basket_sizes -----------------------------------------------------------

def basket_sizes(lines: DataFrame) -> DataFrame:
    """Per order: lines, units and distinct products."""
    return (lines.where(F.col("order_id").isNotNull())
                 .groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("lines"), units().alias("units"),
                      F.countDistinct("product_id").alias("products")))


def basket_sizes_job(spark, tables_dir):
    return basket_sizes(lines_of(spark, tables_dir))


BASKET_SIZES_SQL = f"""
WITH {SILVER_LINES_SQL}
SELECT order_id, count(*) AS lines, coalesce(sum(quantity), 0) AS units,
       count(DISTINCT product_id) AS products
FROM silver_lines WHERE order_id IS NOT NULL GROUP BY order_id
"""


# -- store_daily_rolling ----------------------------------------------------

def store_daily_rolling(lines: DataFrame, window_days: int = 7) -> DataFrame:
    """Daily units per store over every calendar day, with a trailing mean.

    The calendar is generated per store from the global first and last
    order day (scalar subqueries), so no cross join is planned; the window
    is partitioned by store and holds one row per day.
    """
    dated = lines.where(F.col("order_date").isNotNull())
    first_day = dated.select(F.min("order_date")).scalar()
    last_day = dated.select(F.max("order_date")).scalar()
    stores = lines.where(F.col("store_id").isNotNull()).select("store_id").distinct()
    grid = stores.select("store_id", F.explode(F.sequence(first_day, last_day)).alias("day"))
    daily = (dated.where(F.col("store_id").isNotNull())
                  .groupBy("store_id", F.col("order_date").alias("day"))
                  .agg(F.sum("quantity").alias("units")))
    filled = grid.join(daily, ["store_id", "day"], "left").withColumn(
        "units", F.coalesce("units", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("store_id").orderBy("day").rowsBetween(-(window_days - 1), 0)
    return filled.select("store_id", "day", "units", F.avg("units").over(w).alias("avg_7d"))


def store_daily_rolling_job(spark, tables_dir):
    return store_daily_rolling(lines_of(spark, tables_dir))


STORE_DAILY_ROLLING_SQL = f"""
WITH {SILVER_LINES_SQL},
days AS (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day
         FROM silver_lines),
st AS (SELECT DISTINCT store_id FROM silver_lines WHERE store_id IS NOT NULL),
d AS (SELECT store_id, order_date AS day, sum(quantity) AS units FROM silver_lines
      WHERE store_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2),
g AS (SELECT st.store_id, days.day, coalesce(d.units, 0) AS units
      FROM st CROSS JOIN days LEFT JOIN d ON d.store_id = st.store_id AND d.day = days.day)
SELECT store_id, day, units,
       avg(units) OVER (PARTITION BY store_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM g
"""


# -- new_vs_returning_daily -------------------------------------------------

def new_vs_returning_daily(lines: DataFrame) -> DataFrame:
    """Per order day: shoppers, first-time shoppers and returning shoppers.

    Works on distinct (shopper, day) pairs, so the window per shopper holds
    at most one row per business day, even for the shared guest account.
    """
    visits = (lines.where(F.col("client_id").isNotNull() & F.col("order_date").isNotNull())
                   .select("client_id", "order_date").distinct())
    w = Window.partitionBy("client_id")
    flagged = visits.withColumn("first_day", F.min("order_date").over(w))
    return (flagged.groupBy("order_date")
                   .agg(F.count(F.lit(1)).alias("shoppers"),
                        F.count_if(F.col("order_date") == F.col("first_day")).alias("new_shoppers"))
                   .withColumn("returning_shoppers", F.col("shoppers") - F.col("new_shoppers")))


def new_vs_returning_daily_job(spark, tables_dir):
    return new_vs_returning_daily(lines_of(spark, tables_dir))


NEW_VS_RETURNING_DAILY_SQL = f"""
WITH {SILVER_LINES_SQL},
v AS (SELECT DISTINCT client_id, order_date FROM silver_lines
      WHERE client_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT client_id, min(order_date) AS first_day FROM v GROUP BY 1)
SELECT order_date, count(*) AS shoppers, count(*) FILTER (WHERE order_date = first_day) AS new_shoppers,
       count(*) - count(*) FILTER (WHERE order_date = first_day) AS returning_shoppers
FROM v JOIN f USING (client_id) GROUP BY order_date
"""


# -- store_sales_summary ----------------------------------------------------

def store_sales_summary(lines: DataFrame) -> DataFrame:
    """Per store (null is a group): lines, units, orders, shoppers, share of all lines.

    Lines are first reduced to one row per (store, order, shopper), so the
    two distinct counts run over orders rather than lines.
    """
    per_order = (lines.groupBy("store_id", "order_id", "client_id")
                      .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units")))
    per_store = (per_order.groupBy("store_id")
                          .agg(F.sum("lines").alias("lines"), units("units").alias("units"),
                               F.countDistinct("order_id").alias("orders"),
                               F.countDistinct("client_id").alias("shoppers")))
    total = per_store.select(F.sum("lines")).scalar()
    return per_store.withColumn("share", F.col("lines") / total)


def store_sales_summary_job(spark, tables_dir):
    return store_sales_summary(lines_of(spark, tables_dir))


STORE_SALES_SUMMARY_SQL = f"""
WITH {SILVER_LINES_SQL}
SELECT store_id, count(*) AS lines, coalesce(sum(quantity), 0) AS units,
       count(DISTINCT order_id) AS orders, count(DISTINCT client_id) AS shoppers,
       count(*) / (SELECT count(*) FROM silver_lines) AS share
FROM silver_lines GROUP BY store_id
"""


# -- late_arrivals ----------------------------------------------------------

def late_arrivals(lines: DataFrame) -> DataFrame:
    """Per order day: lines, lines recorded on a later UTC day, and the greatest delay."""
    dated = lines.where(F.col("order_date").isNotNull() & F.col("recorded_at").isNotNull())
    late = F.datediff(utc_date("recorded_at"), F.col("order_date"))
    return (dated.withColumn("days_late", late)
                 .groupBy("order_date")
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.count_if(F.col("days_late") > 0).alias("late_lines"),
                      F.max("days_late").cast("int").alias("max_days_late")))


def late_arrivals_job(spark, tables_dir):
    return late_arrivals(lines_of(spark, tables_dir))


LATE_ARRIVALS_SQL = f"""
WITH {SILVER_LINES_SQL},
d AS (SELECT order_date,
             CAST(CAST(timezone('UTC', recorded_at) AS DATE) - order_date AS INTEGER) AS days_late
      FROM silver_lines WHERE order_date IS NOT NULL AND recorded_at IS NOT NULL)
SELECT order_date, count(*) AS lines, count(*) FILTER (WHERE days_late > 0) AS late_lines,
       max(days_late) AS max_days_late
FROM d GROUP BY order_date
"""


# Every raw line recorded on a later UTC day than its order day, repeats included.
LATE_LINES_SQL = """
SELECT *, CAST(CAST(timezone('UTC', recorded_at) AS DATE) - order_date AS INTEGER) AS days_late
FROM purchases
WHERE order_date IS NOT NULL AND recorded_at IS NOT NULL
  AND CAST(timezone('UTC', recorded_at) AS DATE) - order_date > 0
"""

# Lines and units per (order_date, store_id) over every non-empty raw line, repeats included.
DAILY_STORE_UNITS_SQL = """
SELECT order_date, store_id, count(*) AS lines, coalesce(sum(quantity), 0) AS units
FROM purchases
WHERE NOT (order_id IS NULL AND product_id IS NULL AND client_id IS NULL AND store_id IS NULL
           AND quantity IS NULL AND order_date IS NULL AND recorded_at IS NULL)
GROUP BY order_date, store_id
"""
