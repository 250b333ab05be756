"""Summaries of the order lines: distinct counts, quantiles, heavy hitters
and stratified samples.

All of them aggregate map-side first, so a dominant store or a staple
product never concentrates rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_CELL = 10_000


def approx_distinct(df: DataFrame, group: str, value: str, rsd: float = 0.01,
                    name: str = "approx") -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ``value`` per non-null ``group``."""
    return (df.where(F.col(group).isNotNull())
              .groupBy(group)
              .agg(F.approx_count_distinct(value, rsd=rsd).cast("double").alias(name)))


def approx_quantiles(df: DataFrame, group: str, value: str, probs: Sequence[float],
                     names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantiles of non-null ``value`` per ``group`` (rank error 1/accuracy)."""
    q = F.percentile_approx(value, list(probs), accuracy).alias("_q")
    out = df.where(F.col(value).isNotNull()).groupBy(group).agg(q)
    return out.select(group, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding at least ``share`` of the non-null-key rows, with their row counts.

    One aggregation pass: counts are combined map-side, so the shuffle
    carries at most one row per key per task; the total is a scalar
    subquery over the same counts.
    """
    counts = (df.where(F.col(key).isNotNull()).groupBy(key)
                .agg(F.count(F.lit(1)).alias("_n")))
    total = counts.select(F.sum("_n")).scalar()
    return counts.where(F.col("_n") >= F.lit(share) * total).select(
        key, F.col("_n").cast("double").alias("est_lines"))


def _uniform(seed: int, columns: Sequence[str]):
    """A per-row pseudo-random number in [0, 1) derived from the row's values and the seed.

    Hashing the row instead of drawing from a generator makes the sample
    independent of partitioning and task retries.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])
    return (h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53)))


def stratified_sample(df: DataFrame, stratum: str, fraction: float, seed: int) -> DataFrame:
    """``fraction`` of the rows of each stratum, rounded, and at least one row.

    Every row has a number derived from its values; a stratum's rows with the
    smallest numbers are drawn.  The numbers are cut into cells of about
    ``ROWS_PER_CELL`` rows.  Counting the cells shows which of them are needed,
    and only those rows are ranked, cell by cell, so a stratum of any size is
    never sorted as a whole.  Null is a stratum of its own.  Rows are assumed
    distinct (as silver rows are).
    """
    cols = df.columns
    sizes = df.groupBy(F.col(stratum).alias("_stratum")).agg(F.count(F.lit(1)).alias("_n")).select(
        "_stratum", F.ceil(F.col("_n") / ROWS_PER_CELL).alias("_cells"),
        F.greatest(F.lit(1), F.round(F.col("_n") * fraction)).cast("long").alias("_wanted"))
    placed = (df.withColumn("_u", _uniform(seed, cols))
                .join(sizes, F.col(stratum).eqNullSafe(F.col("_stratum")))
                .withColumn("_cell", F.floor(F.col("_u") * F.col("_cells"))))
    counted = placed.groupBy("_stratum", "_cell", "_wanted").agg(F.count(F.lit(1)).alias("_held"))
    up_to = F.sum("_held").over(Window.partitionBy("_stratum").orderBy("_cell"))
    needed = counted.withColumn("_left", F.col("_wanted") - up_to + F.col("_held")).where("_left > 0").select(
        F.col("_stratum").alias("_s"), F.col("_cell").alias("_c"), "_left")
    rank = F.row_number().over(Window.partitionBy("_stratum", "_cell").orderBy("_u", *cols))
    return (placed.join(needed, F.col("_stratum").eqNullSafe(F.col("_s")) & (F.col("_cell") == F.col("_c")))
                  .withColumn("_rank", rank).where("_rank <= _left").select(*cols))
