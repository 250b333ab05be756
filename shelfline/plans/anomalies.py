"""Judge every daily load against earlier loads of the same weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.plans.reports import utc_date
from shelfline.session import table_path

WEEKS, LEAST = 8, 3


def load_anomalies(rows: DataFrame, arrived: str = "recorded_at") -> DataFrame:
    """``load_date, measure, value, expected, unusual`` of every day from the first load to the last.

    Measures are the number of rows and each other column's share of nulls.
    ``expected`` is the median on the same weekday in the eight weeks before,
    which neither a weekend nor a single bad load distorts.  Unusual are fewer
    than half or more than twice the expected rows, and shares of nulls over
    five points above the expected one.
    """
    columns = [c for c in rows.columns if c != arrived]
    loads = (rows.where(F.col(arrived).isNotNull()).groupBy(utc_date(arrived).alias("load_date"))
                 .agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]))
    # One row for each day from here on.
    span = loads.select(F.explode(F.sequence(F.min("load_date"), F.max("load_date"))).alias("load_date"))
    days = span.join(loads, "load_date", "left").fillna(0, ["_rows"])
    share = lambda c: F.when(F.col("_rows") > 0, F.col(c) / F.col("_rows"))
    measures = F.array(F.struct(F.lit("rows").alias("measure"), F.col("_rows").cast("double").alias("value")),
                       *[F.struct(F.lit(c).alias("measure"), share(c).alias("value")) for c in columns])
    before = Window.partitionBy("measure", F.dayofweek("load_date")).orderBy("load_date").rowsBetween(-WEEKS, -1)
    seen = F.sort_array(F.collect_list("value").over(before))
    n = F.size("_seen")
    middle = (F.get("_seen", F.floor((n - 1) / 2).cast("int")) + F.get("_seen", F.floor(n / 2).cast("int"))) / 2
    judged = (days.select("load_date", F.explode(measures).alias("m")).select("load_date", "m.*").withColumn("_seen", seen)
                  .withColumn("expected", F.when(n >= LEAST, middle)))
    odd = F.when(F.col("measure") == "rows", (F.col("value") < F.col("expected") / 2) | (F.col("value") > F.col("expected") * 2)
                 ).otherwise(F.col("value") > F.col("expected") + 0.05)
    return judged.select("load_date", "measure", "value", "expected", F.coalesce(odd, F.lit(False)).alias("unusual"))


def load_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing rows and bursts of nulls in the daily loads of order lines."""
    return load_anomalies(spark.read.parquet(table_path(tables_dir, "purchases")))


LOAD_ANOMALIES_SQL = """
WITH lines AS (SELECT *, CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) AS day FROM purchases WHERE recorded_at IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM lines),
loads AS (SELECT d.day, count(l.day) AS n,
                 count(l.day) - count(order_id) AS order_id, count(l.day) - count(product_id) AS product_id,
                 count(l.day) - count(client_id) AS client_id, count(l.day) - count(store_id) AS store_id,
                 count(l.day) - count(quantity) AS quantity, count(l.day) - count(order_date) AS order_date
          FROM days d LEFT JOIN lines l USING (day) GROUP BY d.day),
measures AS (SELECT day, 'rows' AS measure, CAST(n AS DOUBLE) AS value FROM loads
             UNION ALL SELECT day, measure, nulls / nullif(n, 0) FROM (
                 UNPIVOT loads ON order_id, product_id, client_id, store_id, quantity, order_date INTO NAME measure VALUE nulls)),
judged AS (SELECT m.day, m.measure, any_value(m.value) AS value, CASE WHEN count(e.value) >= 3 THEN median(e.value) END AS expected
           FROM measures m LEFT JOIN measures e ON e.measure = m.measure AND m.day - e.day BETWEEN 1 AND 56 AND (m.day - e.day) % 7 = 0
           GROUP BY m.day, m.measure)
SELECT day AS load_date, measure, value, expected,
       coalesce(CASE WHEN measure = 'rows' THEN value < expected / 2 OR value > expected * 2 ELSE value > expected + 0.05 END, false) AS unusual
FROM judged
"""
