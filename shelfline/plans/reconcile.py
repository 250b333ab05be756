"""Find the rows in which two copies of a table differ, reading only key ranges that do.

Each copy has a hash tree: a table with, for every range of keys, the number of
rows and sums of row hashes.  Sums don't depend on row order, and the sums of a
range are those of the smaller ranges within it.  Two trees are compared from
the widest ranges down; rows are read only where the narrowest ranges differ.

The key is a number or a timestamp, taken in seconds.  Choose one along which
faults lie together: what a load got wrong has its own time of arrival, while
the ids of its rows may be spread over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Ranges of one level hold 2**FAN_BITS ranges of the next; the narrowest ones hold 2**LEAF_BITS keys.
LEAF_BITS, FAN_BITS, LEVELS = 8, 6, 5
SUMS = ["rows", "low", "high", "other"]


def range_of(key: str, level: int) -> Column:
    """The number of the key range at a level, 0 being the narrowest; null keys have a range of their own."""
    return F.shiftright(F.col(key).cast("long"), LEAF_BITS + level * FAN_BITS)


def row_hashes(table: DataFrame) -> tuple[Column, Column]:
    """Two independent hashes of a whole row."""
    # Columns are hashed with their place and nulls marked: plain hashing skips nulls.
    parts = [x for c in sorted(table.columns) for x in (F.col(c).isNull(), F.col(c))]
    return F.xxhash64(*parts), F.hash(F.lit(7), *parts).cast("long")


def hash_sums(h: Column, other: Column) -> list[Column]:
    """Sums of row hashes, the same for equal rows in any order."""
    return [F.sum(h.bitwiseAND(0xFFFFFFFF)).alias("low"), F.sum(F.shiftright(h, 32)).alias("high"), F.sum(other).alias("other")]


def hash_tree(table: DataFrame, key: str) -> DataFrame:
    """``level, range`` and the sums of every key range of a table, about one row for 2**LEAF_BITS keys.

    Store it beside the table when the table is written.
    """
    h, other = row_hashes(table)
    hashed = table.select(range_of(key, 0).alias("range"), h.alias("h"), other.alias("other"))
    sums = hashed.groupBy("range").agg(F.count(F.lit(1)).alias("rows"), *hash_sums(F.col("h"), F.col("other")))
    level = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level")
    wider = F.expr(f"shiftright(range, level * {FAN_BITS})").alias("range")
    return sums.select("*", level).groupBy("level", wider).agg(*[F.sum(c).alias(c) for c in SUMS])


def differing_ranges(one: DataFrame, other: DataFrame) -> DataFrame:
    """The narrowest ranges, as ``range``, whose sums are not the same in both trees."""
    found = None
    for level in reversed(range(LEVELS)):
        a, b = (t.where(F.col("level") == level).select("range", F.struct(*SUMS).alias(name)) for t, name in ((one, "a"), (other, "b")))
        if found is not None:  # only within wider ranges that differ
            inside = F.shiftright("range", FAN_BITS).eqNullSafe(F.col("wider"))
            a, b = (t.join(found.withColumnRenamed("range", "wider"), inside, "left_semi") for t in (a, b))
        both = a.withColumnRenamed("range", "ra").join(b.withColumnRenamed("range", "rb"), F.col("ra").eqNullSafe(F.col("rb")), "full")
        found = both.where(~F.col("a").eqNullSafe(F.col("b"))).select(F.when(F.col("a").isNotNull(), F.col("ra")).otherwise(F.col("rb")).alias("range"))
    return found


def key_spans(ranges: DataFrame, most: int = 200) -> list[tuple[int, int]]:
    """At most about ``most`` spans of keys that cover the ranges, for a filter that reaches the scan."""
    width = F.greatest(F.lit(1), F.ceil((F.max("range") - F.min("range") + 1) / most)).cast("long")
    size = ranges.agg(width).first()[0]
    if size is None:
        return []
    spans = ranges.where("range IS NOT NULL").groupBy(F.floor(F.col("range") / size)).agg(F.min("range"), F.max("range")).collect()
    return sorted((low << LEAF_BITS, ((high + 1) << LEAF_BITS) - 1) for _, low, high in spans)


def in_span(table: DataFrame, key: str, low: int, high: int) -> Column:
    """Whether the key lies in a span, as a range on the column itself."""
    if dict(table.dtypes)[key] != "timestamp":
        return F.col(key).between(low, high)
    return (F.col(key) >= F.timestamp_seconds(F.lit(low))) & (F.col(key) < F.timestamp_seconds(F.lit(high + 1)))


def reconcile(one: DataFrame, other: DataFrame, key: str, one_tree: DataFrame, other_tree: DataFrame,
              names: tuple[str, str] = ("silver_copies", "warehouse_copies")) -> DataFrame:
    """Every distinct row that the tables hold a different number of times, with both numbers.

    Rows are equal when all columns are equal or null in both.
    """
    ranges = differing_ranges(one_tree, other_tree).checkpoint()
    wanted = F.col(key).isNull() if ranges.where("range IS NULL").count() else F.lit(False)
    for low, high in key_spans(ranges):
        wanted = wanted | in_span(one, key, low, high)

    def rows(table: DataFrame, side: int) -> DataFrame:
        near = table.select(one.columns).where(wanted)
        exact = near.join(ranges, range_of(key, 0).eqNullSafe(F.col("range")), "left_semi")
        return exact.select("*", *[F.lit(int(i == side)).alias(n) for i, n in enumerate(names)])

    counted = rows(one, 0).unionByName(rows(other, 1)).groupBy(*one.columns).agg(*[F.sum(n).alias(n) for n in names])
    return counted.where(F.col(names[0]) != F.col(names[1]))


def write_hash_tree(spark: SparkSession, table: DataFrame, key: str, path: str) -> DataFrame:
    hash_tree(table, key).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
