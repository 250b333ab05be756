from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfline.operators.graph import connected_components, weighted_pagerank
from shelfline.operators import sketches
from shelfline.operators.sketches import stratified_sample
from shelfline.plans import baskets, reports
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["product_pairs", "frequent_itemsets", "association_rules",
                                  "heavy_hitter_products", "product_components"])
def test_itemsets_match_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    df = getattr(baskets, f"{name}_job")(spark, tables_dir)
    assert_matches_sql(df, tables_dir, getattr(baskets, f"{name.upper()}_SQL"))


def test_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (4, 5), (6, 7), (7, 8), (8, 6), (10, 9)]
    df = spark.createDataFrame(edges, "a bigint, b bigint")
    got = {r.vertex: r.component for r in connected_components(df, "a", "b").collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 6, 8: 6, 9: 9, 10: 9}


def test_pagerank_matches_power_iteration(spark):
    edges = [(1, 2, 3.0), (2, 3, 1.0), (3, 1, 2.0), (3, 4, 5.0), (5, 6, 1.0)]
    df = spark.createDataFrame(edges, "a bigint, b bigint, w double")
    got = {r.v: r.rank for r in weighted_pagerank(df, "a", "b", "w").collect()}
    ids = sorted({x for e in edges for x in e[:2]})
    idx = {v: i for i, v in enumerate(ids)}
    m = np.zeros((len(ids), len(ids)))
    for a, b, w in edges:
        m[idx[a], idx[b]] += w
        m[idx[b], idx[a]] += w
    p = m / m.sum(axis=1, keepdims=True)
    r = np.full(len(ids), 1 / len(ids))
    for _ in range(1000):
        r = 0.15 / len(ids) + 0.85 * p.T @ r
    for v in ids:
        assert abs(got[v] - r[idx[v]]) / r[idx[v]] < 1e-4
    assert abs(sum(got.values()) - 1) < 1e-6


def test_sketches_within_bounds(spark, sf001):
    lines = reports.lines_of(spark, sf001)
    exact = {r.store_id: r.n for r in lines.where("store_id IS NOT NULL").groupBy("store_id")
             .agg(F.countDistinct("client_id").alias("n")).collect()}
    for r in baskets.approx_distinct_shoppers_job(spark, sf001).collect():
        assert abs(r.approx_shoppers - exact[r.store_id]) <= 0.05 * exact[r.store_id]
    counts = {r.product_id: r["count"] for r in lines.where("product_id IS NOT NULL").groupBy("product_id").count().collect()}
    n = sum(counts.values())
    hh = {r.product_id: r.est_lines for r in baskets.heavy_hitter_products_job(spark, sf001).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(hh)
    assert all(counts[p] >= 0.008 * n and abs(e - counts[p]) <= 0.001 * n for p, e in hh.items())


def test_quantiles_rank_error(spark, sf001):
    dept = reports.product_dim(spark, sf001).select("product_id", "department_id")
    lines = reports.lines_of(spark, sf001).join(dept, "product_id", "left").where("quantity IS NOT NULL")
    groups = defaultdict(list)
    for r in lines.select("department_id", "quantity").collect():
        groups[r.department_id].append(r.quantity)
    for r in baskets.approx_quantity_quantiles_job(spark, sf001).collect():
        vals = np.array(groups[r.department_id])
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in vals
            assert (vals <= v).sum() >= (q - 0.01) * len(vals)
            assert (vals >= v).sum() >= (1 - q - 0.01) * len(vals)


def test_stratified_sample_bounds_and_determinism(spark, sf001):
    lines = reports.lines_of(spark, sf001)
    sizes = {r.store_id: r["count"] for r in lines.groupBy("store_id").count().collect()}
    a = stratified_sample(lines, "store_id", 0.01, 7)
    drawn = defaultdict(int)
    rows = a.collect()
    assert len(rows) == len(set(rows))
    for r in rows:
        drawn[r.store_id] += 1
    for s, n in sizes.items():
        k = drawn[s]
        assert k >= 1 and abs(k - 0.01 * n) <= 4 * (0.01 * n) ** 0.5 + 1
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, stratified_sample(lines, "store_id", 0.01, 7).collect()), key=str)


def test_stratified_sample_draws_exact_shares(spark, monkeypatch):
    """Also for many small strata, and for strata of many cells."""
    monkeypatch.setattr(sketches, "ROWS_PER_CELL", 50)
    rows = spark.range(60_000).select(
        "id", F.when(F.col("id") >= 40_000, F.lit(None)).otherwise(F.floor(F.sqrt("id"))).alias("store"))
    sizes = {r.store: r["count"] for r in rows.groupBy("store").count().collect()}
    drawn = stratified_sample(rows, "store", 0.05, 3)
    got = {r.store: (r["count"], r.different) for r in drawn.groupBy("store").agg(
        F.count("*").alias("count"), F.countDistinct("id").alias("different")).collect()}
    assert got.keys() == sizes.keys()
    for store, n in sizes.items():
        k, different = got[store]
        assert k == different and k >= 1 and abs(k - 0.05 * n) <= 1
    ids = np.array([r.id for r in drawn.where("store IS NULL").collect()])
    assert abs(ids.mean() - 50_000) < 1000
