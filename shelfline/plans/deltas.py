"""Store dated snapshots as changes from date to date, with a full copy now and then.

Layout under a folder: ``changes/load_date=<date>`` holds each distinct row whose
number of copies differs from the date before, and ``full/load_date=<date>`` the
number of copies of every row.  A date is the latest full copy up to it plus the
changes since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.session import scratch_dir, table_path
from shelfline.sources import lake


def daily_changes(snapshots: DataFrame) -> DataFrame:
    """``load_date``, the row and ``change``: how many more copies of it this date has than the one before.

    Every date's rows count for it and against the next date, so a single
    aggregation compares all dates; repeats are counted before the shuffle.
    """
    columns = [c for c in snapshots.columns if c != "load_date"]
    # One row for each landed date.
    following = snapshots.select("load_date").distinct().withColumn("_next", F.lead("load_date").over(Window.orderBy("load_date")))
    counted = snapshots.groupBy("load_date", *columns).agg(F.count(F.lit(1)).alias("n"))
    sides = F.explode(F.array(F.struct(F.col("load_date").alias("on"), F.col("n").alias("by")),
                              F.struct(F.col("_next").alias("on"), (-F.col("n")).alias("by")))).alias("s")
    return (counted.join(following, "load_date").select(*columns, sides).where("s.on IS NOT NULL")
                   .groupBy(F.col("s.on").alias("load_date"), *columns).agg(F.sum("s.by").alias("change")).where("change != 0"))


def store_history(snapshots: DataFrame, path: str, full_every: int = 30) -> None:
    """Store all dates of a table; the first date and every ``full_every``-th after it also as a full copy."""
    (daily_changes(snapshots).hint("rebalance", F.col("load_date")).write.partitionBy("load_date").parquet(f"{path}/changes"))
    dates = sorted(r[0] for r in snapshots.select("load_date").distinct().collect())
    rows = [c for c in snapshots.columns if c != "load_date"]
    for date in dates[::full_every]:
        store_full(snapshots.where(F.col("load_date") == date).groupBy(*rows).agg(F.count(F.lit(1)).alias("change")), path, date)


def store_full(copies: DataFrame, path: str, date) -> None:
    copies.write.mode("overwrite").parquet(f"{path}/full/load_date={lake.format_load_date(date)}")


def stored_dates(spark: SparkSession, path: str, kind: str) -> list[str]:
    return sorted(n.removeprefix("load_date=") for n in lake.file_names(spark, f"{path}/{kind}"))


def copies_on(spark: SparkSession, path: str, date) -> DataFrame:
    """Each distinct row of a date's snapshot with its number of copies in ``change``.

    Only the latest full copy and the changes after it are read.
    """
    date = lake.format_load_date(date)
    full = max(d for d in stored_dates(spark, path, "full") if d <= date)
    base = spark.read.parquet(f"{path}/full/load_date={full}")
    since = [f"{path}/changes/load_date={d}" for d in stored_dates(spark, path, "changes") if full < d <= date]
    if since:
        base = base.unionByName(spark.read.parquet(*since))
    return base.groupBy(*[c for c in base.columns if c != "change"]).agg(F.sum("change").alias("change")).where("change != 0")


def rebuild(spark: SparkSession, path: str, date) -> DataFrame:
    """A date's snapshot as it was landed, repeats included."""
    copies = copies_on(spark, path, date)
    return copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), "change"))).drop("_copy", "change")


def add_date(spark: SparkSession, snapshot: DataFrame, path: str, date, full_every: int = 30) -> None:
    """Store the snapshot of a new latest date; storing it again replaces it."""
    date = lake.format_load_date(date)
    earlier = [d for d in stored_dates(spark, path, "changes") if d < date]
    now = snapshot.groupBy(*snapshot.columns).agg(F.count(F.lit(1)).alias("change"))
    both = now
    if earlier:
        both = both.unionByName(copies_on(spark, path, earlier[-1]).withColumn("change", -F.col("change")))
    changed = both.groupBy(*snapshot.columns).agg(F.sum("change").alias("change")).where("change != 0")
    if len(earlier) % full_every == 0:
        store_full(now, path, date)
    changed.write.mode("overwrite").parquet(f"{path}/changes/load_date={date}")


def snapshot_deltas_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the landed history of products and shoppers as changes; return those of the shoppers."""
    root = scratch_dir(spark, "deltas")
    for table in ("product_snapshots", "shopper_snapshots"):
        store_history(spark.read.parquet(table_path(tables_dir, table)), f"{root}/{table}")
    columns = ["load_date", "client_id", "client_name", "area_id", "change"]
    stored = spark.read.schema("client_id bigint, client_name string, area_id bigint, change bigint, load_date date")
    return stored.parquet(f"{root}/shopper_snapshots/changes").select(columns)


SNAPSHOT_DELTAS_SQL = """
WITH dates AS (SELECT load_date, lag(load_date) OVER (ORDER BY load_date) AS before FROM (SELECT DISTINCT load_date FROM shopper_snapshots)),
counted AS (SELECT load_date, client_id, client_name, area_id, count(*) AS n FROM shopper_snapshots GROUP BY ALL),
sides AS (SELECT load_date, client_id, client_name, area_id, n FROM counted
          UNION ALL SELECT d.load_date, client_id, client_name, area_id, -n FROM counted c JOIN dates d ON d.before = c.load_date)
SELECT load_date, client_id, client_name, area_id, CAST(sum(n) AS BIGINT) AS change FROM sides GROUP BY ALL HAVING sum(n) != 0
"""
