"""Data-quality jobs over the raw database tables.

They explain what the cleaning step does to each table and where the
source system's integrity breaks: repeated rows, empty rows, missing
required values, ids with conflicting versions and dangling references.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.config import DATABASE_TABLES, REQUIRED_IF_PRESENT, spec
from shelfline.operators.cleaning import (
    classify_rejections, clean_table, cleaning_counts, drop_empty_rows, dedup_rows, require_columns)
from shelfline.operators.keyed import key_versions, keep_last_by_key
from shelfline.session import scratch_dir, table_path
from shelfline.sources import lake


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.schema(spec(name).schema).parquet(table_path(tables_dir, name))


def dedup_rows_job(spark, tables_dir):
    """Distinct order lines: exact repeats removed, corrections kept."""
    return dedup_rows(_read(spark, tables_dir, "purchases"))


DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM purchases"


def drop_empty_rows_job(spark, tables_dir):
    """Order lines without the rows that are null in every column."""
    return drop_empty_rows(_read(spark, tables_dir, "purchases"))


DROP_EMPTY_ROWS_SQL = """
SELECT * FROM purchases
WHERE NOT (order_id IS NULL AND product_id IS NULL AND client_id IS NULL AND store_id IS NULL
           AND quantity IS NULL AND order_date IS NULL AND recorded_at IS NULL)
"""

# Required names for the require_columns job: two are product columns, two
# are not and are ignored.
PRODUCT_REQUIRED_NAMES = ["product_name", "aisle_id", "Area", "department"]


def require_columns_job(spark, tables_dir):
    """Products rows holding every applicable required column."""
    return require_columns(_read(spark, tables_dir, "products"), PRODUCT_REQUIRED_NAMES)


REQUIRE_COLUMNS_SQL = "SELECT * FROM products WHERE product_name IS NOT NULL AND aisle_id IS NOT NULL"


def keep_last_by_key_job(spark, tables_dir):
    """Latest version of each order line by (order_id, product_id)."""
    return keep_last_lines(_read(spark, tables_dir, "purchases"))


def keep_last_lines(purchases: DataFrame) -> DataFrame:
    """Corrections supersede earlier lines: latest recorded_at, then greatest quantity."""
    return keep_last_by_key(purchases, ["order_id", "product_id"], ["recorded_at", "quantity"])


KEEP_LAST_BY_KEY_SQL = """
SELECT order_id, product_id, client_id, store_id, quantity, order_date, recorded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, product_id
      ORDER BY recorded_at DESC NULLS LAST, quantity DESC NULLS LAST, client_id DESC NULLS LAST,
               store_id DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
  FROM purchases WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
WHERE rn = 1
"""


def cleaning_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows in, rows removed by each cleaning rule, rows out."""
    parts = [cleaning_counts(df, REQUIRED_IF_PRESENT).select(F.lit(name).alias("table_name"), "*")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def cleaning_report_job(spark, tables_dir):
    return cleaning_report({t.name: _read(spark, tables_dir, t.name) for t in DATABASE_TABLES})


def quarantine(df: DataFrame, required=REQUIRED_IF_PRESENT) -> DataFrame:
    """Every rejected row occurrence with the first rule that rejects it."""
    tagged = classify_rejections(df, required)
    return tagged.where(F.col("reason").isNotNull())


def quarantine_products(spark: SparkSession, products: DataFrame, lake_root: str) -> DataFrame:
    """Write silver products and, beside it, the quarantine of rejected rows."""
    lake.write_parquet(clean_table(products), lake.silver_path(lake_root, "products"))
    qpath = lake.silver_path(lake_root, "products_quarantine")
    lake.write_parquet(quarantine(products), qpath)
    return lake.scan_parquet(spark, qpath)


def quarantine_products_job(spark, tables_dir):
    return quarantine_products(spark, _read(spark, tables_dir, "products"),
                               scratch_dir(spark, "lake"))


QUARANTINE_PRODUCTS_SQL = """
WITH c AS (
  SELECT product_id, product_name, aisle_id, department_id,
         row_number() OVER (PARTITION BY product_id, product_name, aisle_id, department_id) AS copy
  FROM products)
SELECT product_id, product_name, aisle_id, department_id,
       CASE WHEN copy > 1 THEN 'repeat'
            WHEN product_id IS NULL AND product_name IS NULL AND aisle_id IS NULL
                 AND department_id IS NULL THEN 'empty'
            WHEN product_name IS NULL THEN 'missing_product_name'
            ELSE 'missing_aisle_id' END AS reason
FROM c
WHERE copy > 1 OR product_name IS NULL OR aisle_id IS NULL
"""

# Tables whose first column identifies a row, checked for conflicting versions.
VERSIONED_TABLES = ("departments", "aisles", "location_areas", "store_types", "stores",
                    "products", "shoppers")


def key_conflicts(tables: dict[str, DataFrame]) -> DataFrame:
    """Ids with more than one distinct row, per table."""
    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        parts.append(key_versions(df, key).select(F.lit(name).alias("table_name"),
                                                  F.col(key).alias("id"), "versions"))
    return reduce(DataFrame.unionByName, parts)


def key_conflicts_job(spark, tables_dir):
    return key_conflicts({t: _read(spark, tables_dir, t) for t in VERSIONED_TABLES})


KEY_CONFLICTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {k} AS id, count(*) AS versions "
    f"FROM (SELECT DISTINCT * FROM {t}) WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
    for t, k in [("departments", "department_id"), ("aisles", "aisle_id"),
                 ("location_areas", "area_id"), ("store_types", "store_type_id"),
                 ("stores", "store_id"), ("products", "product_id"), ("shoppers", "client_id")])

# References checked for dangling ids: (referring table, column, target table, target column).
REFERENCES = (
    ("purchases", "product_id", "products", "product_id"),
    ("purchases", "client_id", "shoppers", "client_id"),
    ("purchases", "store_id", "stores", "store_id"),
    ("products", "aisle_id", "aisles", "aisle_id"),
    ("products", "department_id", "departments", "department_id"),
    ("stores", "area_id", "location_areas", "area_id"),
    ("shoppers", "area_id", "location_areas", "area_id"),
    ("stores", "store_type_id", "store_types", "store_type_id"),
)


def orphan_references(tables: dict[str, DataFrame], references=REFERENCES) -> DataFrame:
    """Dangling id values per reference, with the number of distinct referring rows.

    Each referring table is read and de-duplicated once, whatever its number of
    references: a row is turned into one (reference, id) pair for each.  Pairs
    are counted before the anti join, so the join sees distinct values rather
    than the fact table.
    """
    def pairs(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
        ids = F.array(*[F.struct(F.lit(name).alias("reference"), F.col(c).cast("long").alias("id")) for name, c in columns])
        return df.select(F.inline(ids)).where(F.col("id").isNotNull())

    referring, targets = {}, {}
    for src, col, dst, dcol in references:
        referring.setdefault(src, []).append((f"{src}.{col}", col))
        targets.setdefault(dst, []).append((f"{src}.{col}", dcol))
    counts = [pairs(dedup_rows(tables[src]), columns).groupBy("reference", "id").agg(F.count(F.lit(1)).alias("row_count"))
              for src, columns in referring.items()]
    known = [pairs(tables[dst], columns) for dst, columns in targets.items()]
    return reduce(DataFrame.unionByName, counts).join(
        reduce(DataFrame.unionByName, known), ["reference", "id"], "left_anti")


def orphan_references_job(spark, tables_dir):
    names = {r[0] for r in REFERENCES} | {r[2] for r in REFERENCES}
    return orphan_references({n: _read(spark, tables_dir, n) for n in names})


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s}.{c}' AS reference, {c} AS id, count(*) AS row_count "
    f"FROM (SELECT DISTINCT * FROM {s}) r WHERE {c} IS NOT NULL "
    f"AND {c} NOT IN (SELECT {dc} FROM {d} WHERE {dc} IS NOT NULL) GROUP BY {c}"
    for s, c, d, dc in REFERENCES)


CLEANING_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t.name}' AS table_name, sum(n) AS rows_in, sum(n - 1) AS repeats_removed,
       count(*) FILTER (WHERE {' AND '.join(f'{c} IS NULL' for c in t.columns)}) AS empty_removed,
       count(*) FILTER (WHERE NOT ({' AND '.join(f'{c} IS NULL' for c in t.columns)})
                        AND ({' OR '.join([f'{c} IS NULL' for c in t.columns if c in REQUIRED_IF_PRESENT] or ['FALSE'])}))
         AS missing_required_removed,
       count(*) FILTER (WHERE NOT ({' AND '.join(f'{c} IS NULL' for c in t.columns)})
                        AND NOT ({' OR '.join([f'{c} IS NULL' for c in t.columns if c in REQUIRED_IF_PRESENT] or ['FALSE'])}))
         AS rows_out
FROM (SELECT {', '.join(t.columns)}, count(*) AS n FROM {t.name} GROUP BY ALL)"""
    for t in DATABASE_TABLES)

# Each distinct non-empty order line once: the silver order lines.
DEDUP_NONEMPTY_SQL = """
SELECT DISTINCT * FROM purchases
WHERE NOT (order_id IS NULL AND product_id IS NULL AND client_id IS NULL AND store_id IS NULL
           AND quantity IS NULL AND order_date IS NULL AND recorded_at IS NULL)
"""
