"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["departments", "aisles", "location_areas", "store_types", "stores", "products",
          "shoppers", "purchases", "past_purchases", "stock_responses", "product_snapshots", "shopper_snapshots",
          "landed_files", "documents", "labels", "pages"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_sql(tables_dir: str, sql: str, columns: list[str]):
    con = duck(tables_dir)
    rel = con.sql(sql)
    got = rel.columns
    assert got == columns, f"oracle columns {got} != {columns}"
    return [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_matches_sql(df, tables_dir: str, sql: str):
    spark_rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    duck_rows = rows_of_sql(tables_dir, sql, df.columns)
    a, b = Counter(spark_rows), Counter(duck_rows)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_duck = list((b - a).elements())[:5]
        raise AssertionError(f"{len(spark_rows)} spark rows vs {len(duck_rows)} oracle rows; "
                             f"only in spark: {only_spark}; only in oracle: {only_duck}")
