"""Frequent product sets, pairs and association rules over order baskets.

Sets are counted level by level: only products that are frequent are paired,
and only frequent pairs that share a product are joined to triples, since no
frequent set holds an infrequent one.  Each level joins on the basket, so its
cost follows the size of single baskets, and adaptive execution can split an
outsized one.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def basket_items(lines: DataFrame, basket: str = "order_id", item: str = "product_id") -> DataFrame:
    """Distinct (basket, item) pairs with both non-null."""
    return (lines.where(F.col(basket).isNotNull() & F.col(item).isNotNull())
                 .select(basket, item).distinct())


def min_count(baskets: int, share: float, floor: int = 5) -> int:
    """Support threshold: at least ``floor`` baskets and ``share`` of all baskets."""
    return max(floor, math.ceil(share * baskets - 1e-9))


def frequent_itemsets(lines: DataFrame, share: float, max_size: int = 3,
                      basket: str = "order_id", item: str = "product_id") -> tuple[DataFrame, int]:
    """Sets of up to ``max_size`` items in at least ``min_count`` baskets.

    Returns ``(itemsets, B)``: ``items`` ascending and ``freq`` per set, and
    the number of baskets (non-null basket ids).
    """
    n_baskets = lines.where(F.col(basket).isNotNull()).select(basket).distinct().count()
    least = min_count(n_baskets, share)

    def frequent(held, names):
        return held.groupBy(*names).agg(F.count(F.lit(1)).alias("freq")).where(F.col("freq") >= least)

    names = ["item_1"]
    held = basket_items(lines, basket, item).select(F.col(basket).alias("basket"), F.col(item).alias("item_1"))
    levels = [frequent(held, names)]
    for size in range(2, max_size + 1):
        # Sets of a basket that differ only in their last item make one larger set.
        held = held.join(levels[-1].select(*names), names, "left_semi")
        last, new = names[-1], f"item_{size}"
        held = (held.join(held.withColumnRenamed(last, new), ["basket", *names[:-1]])
                    .where(F.col(last) < F.col(new)))
        names = [*names, new]
        levels.append(frequent(held, names))
    sets = [level.select(F.array(*[c for c in level.columns if c != "freq"]).alias("items"), "freq") for level in levels]
    return reduce(DataFrame.unionByName, sets), n_baskets


def association_rules(itemsets: DataFrame, n_baskets: int, min_confidence: float) -> DataFrame:
    """Rules A -> c from sets S of two or three items, with support, confidence and lift."""
    multi = itemsets.where(F.size("items").between(2, 3))
    split = multi.select("items", "freq", F.explode("items").alias("consequent"))
    split = split.select(F.array_remove("items", F.col("consequent")).alias("antecedent"),
                         "consequent", F.col("freq").alias("freq_s"))
    ante = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("freq_a"))
    single = itemsets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("freq").alias("freq_c"))
    rules = split.join(ante, "antecedent").join(single, "consequent")
    conf = F.col("freq_s") / F.col("freq_a")
    return (rules.select("antecedent", "consequent",
                         (F.col("freq_s") / F.lit(n_baskets)).alias("support"),
                         conf.alias("confidence"),
                         (conf / (F.col("freq_c") / F.lit(n_baskets))).alias("lift"))
                 .where(F.col("confidence") >= min_confidence))
