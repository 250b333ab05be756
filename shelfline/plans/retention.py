"""How many shoppers of each first month still buy in later months."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.session import table_path


def shopper_retention(*histories: DataFrame) -> DataFrame:
    """``cohort_month, month, shoppers, active, share`` over all order lines of the given tables.

    Lines are reduced to one row per shopper and month before anything is
    joined, so a shopper with very many lines weighs no more than others.
    """
    months = reduce(DataFrame.unionByName, (
        h.where("client_id IS NOT NULL AND order_date IS NOT NULL").select("client_id", F.trunc("order_date", "month").alias("month"))
        for h in histories)).groupBy("client_id", "month").agg(F.lit(1).alias("_one")).drop("_one")
    shoppers = months.groupBy("client_id").agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
    active = (shoppers.select("cohort_month", F.explode("months").alias("month"))
                      .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active")))
    # From here on there is one row for each pair of months.
    sizes = active.where("month = cohort_month").select("cohort_month", F.col("active").alias("shoppers"))
    last = active.agg(F.max("month")).scalar()
    every = sizes.select("*", F.explode(F.sequence("cohort_month", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    found = every.join(active, ["cohort_month", "month"], "left").withColumn("active", F.coalesce("active", F.lit(0)))
    return found.select("cohort_month", "month", "shoppers", "active", (F.col("active") / F.col("shoppers")).alias("share"))


def shopper_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention by first month, over the archive and the current orders."""
    return shopper_retention(*(spark.read.parquet(table_path(tables_dir, t)) for t in ("past_purchases", "purchases")))


SHOPPER_RETENTION_SQL = """
WITH lines AS (SELECT client_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM (
                   SELECT client_id, order_date FROM past_purchases UNION ALL SELECT client_id, order_date FROM purchases)
               WHERE client_id IS NOT NULL AND order_date IS NOT NULL),
cohorts AS (SELECT client_id, min(month) AS cohort_month FROM lines GROUP BY client_id),
sizes AS (SELECT cohort_month, count(*) AS shoppers FROM cohorts GROUP BY cohort_month),
months AS (SELECT cohort_month, shoppers, CAST(unnest(generate_series(cohort_month, (SELECT max(month) FROM lines), INTERVAL 1 MONTH)) AS DATE) AS month FROM sizes),
active AS (SELECT cohort_month, month, count(DISTINCT client_id) AS active FROM lines JOIN cohorts USING (client_id) GROUP BY ALL)
SELECT cohort_month, month, shoppers, coalesce(active, 0) AS active, coalesce(active, 0) / shoppers AS share
FROM months LEFT JOIN active USING (cohort_month, month)
"""
