"""Lay out order lines so that files cover few stores, days and products each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.config import PURCHASES
from shelfline.plans.refine import refine_purchases_job
from shelfline.session import scratch_dir
from shelfline.sources import lake

BITS = 5


def ranks(table: DataFrame, columns: list[str]) -> list[Column]:
    """The place of each value among 2**BITS parts of its column with about as many rows each; null comes first."""
    number = lambda c: F.unix_date(c) if dict(table.dtypes)[c] == "date" else F.col(c)
    shares = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    cuts = table.select(*[F.percentile_approx(number(c), shares, 10_000).alias(c) for c in columns]).first()
    return [F.coalesce(F.size(F.filter(F.array(*map(F.lit, cuts[c] or [])), lambda cut: cut < number(c))), F.lit(0)) for c in columns]


def curve_position(places: dict[str, Column], turns: list[str]) -> Column:
    """Position on a Z-order curve: the bits of all places, highest first, taken in the order of ``turns``."""
    left, bits = dict.fromkeys(places, BITS), []
    while any(left.values()):
        for column in turns:
            if left[column]:
                left[column] -= 1
                bits.append(F.shiftright(places[column], left[column]).bitwiseAND(1))
    return sum((F.shiftleft(bit, len(bits) - 1 - i) for i, bit in enumerate(bits[1:], 1)), F.shiftleft(bits[0], len(bits) - 1))


def write_clustered(table: DataFrame, path: str, turns: list[str], file_rows: int = 1_000_000, least_files: int = 64) -> None:
    """Write a table in files that follow the curve through the columns in ``turns``.

    The order is halved by one column after the other; a column that has more
    turns is cut more finely.  Neighbours on the curve are alike in all columns,
    so each file covers a small range of every one, and a reader skips most
    files by their statistics.

    Rows at one position, such as those of a dominant store, are spread evenly
    over as many files as they need.
    """
    files = max(least_files, -(-table.count() // file_rows))
    columns = list(dict.fromkeys(turns))
    placed = table.withColumn("_at", curve_position(dict(zip(columns, ranks(table, columns))), turns))
    placed.repartitionByRange(files, "_at", F.xxhash64(*table.columns)).drop("_at").write.options(**lake.PARQUET_OPTIONS).parquet(path)


def clustered_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver order lines in their new layout, with the file that holds each."""
    path = f"{scratch_dir(spark, 'clustered')}/purchases"
    write_clustered(refine_purchases_job(spark, tables_dir), path, ["product_id", "store_id", "order_date", "store_id"])
    return spark.read.parquet(path).select(*PURCHASES.columns, F.col("_metadata.file_name").alias("file"))
