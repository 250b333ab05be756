"""Basket analysis, co-purchase graph and sketches over the cleaned order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.graph import connected_components, weighted_pagerank
from shelfline.operators.itemsets import association_rules, frequent_itemsets
from shelfline.operators.sketches import (
    approx_distinct, approx_quantiles, heavy_hitters, stratified_sample)
from shelfline.plans.reports import lines_of, product_dim
from shelfline.session import checkpoint_root

PAIR_SHARE = 0.001
ITEMSET_SHARE = 0.002
RULE_MIN_CONFIDENCE = 0.1


def product_pairs(lines: DataFrame, share: float = PAIR_SHARE) -> DataFrame:
    """Unordered product pairs bought together in at least ``share`` of orders."""
    sets, _ = frequent_itemsets(lines, share, max_size=2)
    return sets.where(F.size("items") == 2).select(
        F.col("items")[0].alias("product_a"), F.col("items")[1].alias("product_b"),
        F.col("freq").alias("orders"))


def product_pairs_job(spark, tables_dir):
    return product_pairs(lines_of(spark, tables_dir))


def frequent_itemsets_job(spark, tables_dir):
    """Sets of up to three products bought together in at least 0.2% of orders."""
    sets, _ = frequent_itemsets(lines_of(spark, tables_dir), ITEMSET_SHARE, max_size=3)
    return sets


def association_rules_job(spark, tables_dir):
    """Rules with support, confidence and lift from the frequent product sets."""
    sets, n = frequent_itemsets(lines_of(spark, tables_dir), ITEMSET_SHARE, max_size=3)
    checkpoint_root(spark)
    # The rules read the sets three times, so they are counted once and written.
    return association_rules(sets.checkpoint(), n, RULE_MIN_CONFIDENCE)


def product_components_job(spark, tables_dir):
    """Connected clusters of the co-purchase graph."""
    pairs = product_pairs(lines_of(spark, tables_dir))
    return connected_components(pairs, "product_a", "product_b", vertex="product_id")


def product_rank_job(spark, tables_dir):
    """Damped random-walk centrality in the weighted co-purchase graph."""
    pairs = product_pairs(lines_of(spark, tables_dir))
    ranks = weighted_pagerank(pairs, "product_a", "product_b", "orders")
    return ranks.select(F.col("v").alias("product_id"), "rank")


def approx_distinct_shoppers_job(spark, tables_dir):
    """Estimated distinct shoppers per store, within about 1% standard error."""
    return approx_distinct(lines_of(spark, tables_dir), "store_id", "client_id",
                           rsd=0.01, name="approx_shoppers")


def approx_quantity_quantiles_job(spark, tables_dir):
    """Median and 90th percentile of line quantity per department."""
    dept = product_dim(spark, tables_dir).select("product_id", "department_id")
    lines = lines_of(spark, tables_dir).join(dept, "product_id", "left")
    return approx_quantiles(lines, "department_id", "quantity", [0.5, 0.9], ["p50", "p90"])


HEAVY_HITTER_SHARE = 0.01


def heavy_hitter_products_job(spark, tables_dir):
    """Products accounting for at least 1% of order lines."""
    return heavy_hitters(lines_of(spark, tables_dir), "product_id", HEAVY_HITTER_SHARE)


SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101


def sample_lines_by_store_job(spark, tables_dir):
    """A 1% sample of order lines per store, at least one line per store."""
    return stratified_sample(lines_of(spark, tables_dir), "store_id", SAMPLE_FRACTION, SAMPLE_SEED)


_BASKETS_SQL = """
silver_lines AS (
  SELECT DISTINCT * FROM purchases
  WHERE NOT (order_id IS NULL AND product_id IS NULL AND client_id IS NULL AND store_id IS NULL
             AND quantity IS NULL AND order_date IS NULL AND recorded_at IS NULL)
),
bi AS (SELECT DISTINCT order_id, product_id FROM silver_lines
       WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
nb AS (SELECT count(DISTINCT order_id) AS b FROM silver_lines WHERE order_id IS NOT NULL)"""

# Pairs counted by joining each basket with itself (a statement of the result, not the plan).
PRODUCT_PAIRS_SQL = f"""
WITH {_BASKETS_SQL}
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
FROM bi x JOIN bi y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2
HAVING count(*) >= greatest(5, ceil(0.001 * (SELECT b FROM nb)))
"""

# Components as reachability over the pair edges, labelled by their least product id.
PRODUCT_COMPONENTS_SQL = f"""
WITH RECURSIVE p AS ({PRODUCT_PAIRS_SQL}),
e AS (SELECT product_a AS a, product_b AS b FROM p UNION ALL SELECT product_b, product_a FROM p),
reach(v, c) AS (SELECT DISTINCT a, a FROM e
                UNION SELECT e.b, reach.c FROM reach JOIN e ON e.a = reach.v)
SELECT v AS product_id, min(c) AS component FROM reach GROUP BY v
"""

FREQUENT_ITEMSETS_SQL = f"""
WITH {_BASKETS_SQL},
m AS (SELECT greatest(5, ceil(0.002 * b)) AS m FROM nb),
s1 AS (SELECT product_id AS a, count(*) AS freq FROM bi GROUP BY 1
       HAVING count(*) >= (SELECT m FROM m)),
b1 AS (SELECT bi.* FROM bi JOIN s1 ON bi.product_id = s1.a),
s2 AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS freq
       FROM b1 x JOIN b1 y ON x.order_id = y.order_id AND x.product_id < y.product_id
       GROUP BY 1, 2 HAVING count(*) >= (SELECT m FROM m)),
s3 AS (SELECT x.product_id AS a, y.product_id AS b, z.product_id AS c, count(*) AS freq
       FROM b1 x JOIN b1 y ON x.order_id = y.order_id AND x.product_id < y.product_id
       JOIN b1 z ON z.order_id = x.order_id AND y.product_id < z.product_id
       GROUP BY 1, 2, 3 HAVING count(*) >= (SELECT m FROM m))
SELECT [a] AS items, freq FROM s1
UNION ALL SELECT [a, b], freq FROM s2
UNION ALL SELECT [a, b, c], freq FROM s3
"""

ASSOCIATION_RULES_SQL = f"""
WITH fi AS ({FREQUENT_ITEMSETS_SQL}),
{_BASKETS_SQL},
r AS (SELECT list_filter(s.items, lambda x: x <> c.c) AS antecedent, c.c AS consequent, s.freq AS freq_s
      FROM fi s, (SELECT unnest(items) AS c, items FROM fi WHERE len(items) BETWEEN 2 AND 3) c
      WHERE c.items = s.items)
SELECT r.antecedent, r.consequent, r.freq_s / (SELECT b FROM nb) AS support,
       r.freq_s / a.freq AS confidence,
       (r.freq_s / a.freq) / (one.freq / (SELECT b FROM nb)) AS lift
FROM r JOIN fi a ON a.items = r.antecedent JOIN fi one ON one.items = [r.consequent]
WHERE r.freq_s / a.freq >= 0.1
"""

# Exact line counts of products holding at least 1% of the silver lines with a product.
HEAVY_HITTER_PRODUCTS_SQL = f"""
WITH {_BASKETS_SQL},
c AS (SELECT product_id, count(*) AS n FROM silver_lines WHERE product_id IS NOT NULL GROUP BY 1)
SELECT product_id, CAST(n AS DOUBLE) AS est_lines FROM c
WHERE n >= 0.01 * (SELECT sum(n) FROM c)
"""
