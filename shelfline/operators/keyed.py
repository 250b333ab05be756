"""Keyed operators: latest version per key, upserts and snapshot comparison."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_last_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per non-null key: the row greatest by ``order`` (nulls lowest).

    Remaining ties go to the greatest row by the other columns, so the
    result never depends on input order.  Planned as ``max`` over a struct
    led by the ordering columns: partial aggregation keeps one row per key
    in every map task, so a hot key costs one row per task in the shuffle.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    out = df.where(present).groupBy(*keys).agg(best)
    return out.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns])


def upsert_by_key(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every ``new`` row plus every ``old`` row whose key is not in ``new``.

    Keys absent from ``new`` are kept, never deleted.
    """
    keys = list(keys)
    kept = old.join(new.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(new.select(*old.columns))


def rows_differ(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """True when any of ``columns`` differs between the two sides (nulls equal)."""
    return reduce(lambda a, b: a | b, [~left[c].eqNullSafe(right[c]) for c in columns])


def snapshot_diff(old: DataFrame, new: DataFrame, keys: Sequence[str],
                  value: str) -> DataFrame:
    """Keys inserted, updated or deleted between two states keyed by ``keys``.

    ``old_<value>`` and ``new_<value>`` carry the value column from each state,
    null where the key is absent.  Keys equal in both states are left out.
    """
    keys = list(keys)
    others = [c for c in old.columns if c not in keys]
    o = old.select(*keys, *[F.col(c).alias(f"_o_{c}") for c in others], F.lit(True).alias("_in_old"))
    n = new.select(*keys, *[F.col(c).alias(f"_n_{c}") for c in others], F.lit(True).alias("_in_new"))
    j = o.join(n, keys, "full_outer")
    changed = reduce(lambda a, b: a | b,
                     [~F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}")) for c in others])
    change = (F.when(F.col("_in_old").isNull(), "insert")
               .when(F.col("_in_new").isNull(), "delete")
               .when(changed, "update"))
    return (j.withColumn("change", change).where(F.col("change").isNotNull())
             .select(*keys, "change", F.col(f"_o_{value}").alias(f"old_{value}"),
                     F.col(f"_n_{value}").alias(f"new_{value}")))


def key_versions(df: DataFrame, key: str) -> DataFrame:
    """Per non-null ``key``: the number of distinct rows carrying it, where above one."""
    return (df.dropDuplicates().where(F.col(key).isNotNull())
              .groupBy(key).agg(F.count(F.lit(1)).alias("versions"))
              .where(F.col("versions") > 1))
