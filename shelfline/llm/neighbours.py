"""Approximate nearest neighbours by stable projections in kd-trees.

Vectors are dealt into shards.  In each shard they are projected to a few
dimensions and put into a kd-tree.  A query walks through the tree's leaves in
order of their distance in the projection and verifies their vectors with the
true inner product.  The ratio of a projected to a true distance follows a
chi-square law.  A vector is therefore left out, and the walk ends at a leaf, as
soon as anything nearer than the neighbours found so far would very unlikely be
projected that far away: of all true neighbours about the share ``CONFIDENCE``
or more is found.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.session import table_path

PROJECTED = 16
CONFIDENCE = 0.9
LEAF = 256
SHARD_ROWS = 16_384
QUERY_ROWS = 1024


def chi_square_bound(confidence: float, degrees: int) -> float:
    """The value that a chi-square variable of an even number of degrees stays below with ``confidence``."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (x, high) if above > 1 - confidence else (low, x)
    return high


def kd_leaves(points: np.ndarray, size: int = LEAF) -> list[np.ndarray]:
    """Cut points at the median of their widest dimension until at most ``size`` are left in each part."""
    waiting, leaves = [np.arange(len(points))], []
    while waiting:
        part = waiting.pop()
        if len(part) <= size:
            leaves.append(part)
            continue
        widest = np.ptp(points[part], axis=0).argmax()
        order = part[np.argsort(points[part, widest], kind="stable")]
        waiting += [order[: len(order) // 2], order[len(order) // 2:]]
    return leaves


def search(queries: np.ndarray, vectors: np.ndarray, k: int, confidence: float = CONFIDENCE,
           seed: int = 7) -> tuple[np.ndarray, np.ndarray, int]:
    """Positions and inner products of the ``k`` best vectors found for each query, in no order; -1 where there are fewer.

    The last value is the number of inner products computed.

    One more component turns the largest inner product into the least
    distance: it gives all vectors the same length and is zero for queries.
    """
    norms = np.einsum("ij,ij->i", vectors, vectors)
    lifted = np.column_stack([vectors, np.sqrt(np.maximum(0, norms.max() - norms))])
    # A query's length does not change its order, so all are given the vectors' length.
    lengths = np.linalg.norm(queries, axis=1)
    scale = math.sqrt(norms.max()) / lengths
    directions = np.random.default_rng(seed).standard_normal((lifted.shape[1], PROJECTED))
    points = lifted @ directions
    places = (queries * scale[:, None]) @ directions[:-1]
    leaves = kd_leaves(points)
    low, high = (np.stack([f(points[leaf], axis=0) for leaf in leaves]) for f in (np.min, np.max))
    away = np.stack([(np.maximum(0, np.maximum(a - places, places - b)) ** 2).sum(axis=1) for a, b in zip(low, high)], axis=1)
    order = np.argsort(away, axis=1, kind="stable")
    bound = chi_square_bound(confidence, PROJECTED)
    best = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), -1)
    live, verified = np.arange(len(queries)), 0
    lengths_of = lambda rows: np.einsum("ij,ij->i", rows, rows)
    for step in range(len(leaves)):
        visited = order[live, step]
        # Squared distance to the k-th best so far, from its inner product.
        reach = 2 * norms.max() - 2 * best[live].min(axis=1) * scale[live]
        going = ~(away[live, visited] > bound * reach)
        live, visited, reach = live[going], visited[going], reach[going]
        for number in np.unique(visited):
            who, leaf = live[visited == number], leaves[number]
            apart = lengths_of(places[who])[:, None] + lengths_of(points[leaf]) - 2 * places[who] @ points[leaf].T
            asked, near = np.nonzero(apart <= bound * reach[visited == number][:, None])
            verified += len(asked)
            products = np.full(apart.shape, -np.inf)
            products[asked, near] = np.einsum("ij,ij->i", queries[who[asked]], vectors[leaf[near]])
            scores = np.concatenate([best[who], products], axis=1)
            names = np.concatenate([found[who], np.where(products > -np.inf, leaf, -1)], axis=1)
            top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
            best[who], found[who] = np.take_along_axis(scores, top, 1), np.take_along_axis(names, top, 1)
    return found, best, verified


def _search_group(k: int, confidence: float):
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def run(group: pa.Table) -> pa.Table:
        rows = group.sort_by("id")
        asks = rows["asks"].to_numpy()
        ids = rows["id"].to_numpy()
        values = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        queries, query_ids, vectors, ids = values[asks], ids[asks], values[~asks], ids[~asks]
        if not len(queries) or not len(vectors):
            return schema.empty_table()
        # Copies of a vector are searched for once; their rows are told apart by id at the end.
        distinct, copy_of = np.unique(vectors, axis=0, return_inverse=True)
        by_copy = np.argsort(copy_of.ravel(), kind="stable")
        starts = np.searchsorted(copy_of.ravel()[by_copy], np.arange(len(distinct) + 1))
        found, *_ = search(queries, distinct, min(k + 1, len(distinct)), confidence)
        asked, hit = np.nonzero(found >= 0)
        hit = found[asked, hit]
        # Equal vectors get equal scores here, whatever shard they are in.
        scores = np.einsum("ij,ij->i", queries[asked], distinct[hit])
        # Of many copies only those with the least ids can be among the k nearest, and one may be the query itself.
        count = np.minimum(starts[hit + 1] - starts[hit], k + 1)
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        row = by_copy[np.repeat(starts[hit], count) + within]
        out = query_ids[np.repeat(asked, count)], ids[row], np.repeat(scores, count)
        order = np.lexsort((out[1], -out[2], out[0]))
        out = [x[order] for x in out]
        keep = out[0] != out[1]
        out = [x[keep] for x in out]
        first = np.searchsorted(out[0], out[0])
        keep = np.arange(len(first)) - first < k
        return pa.Table.from_arrays([pa.array(x[keep]) for x in out], schema=schema)

    return run


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not all zero, every component finite."""
    wide = vector.cast("array<double>")
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(wide, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, confidence: float = CONFIDENCE,
            shard_rows: int = SHARD_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, by ``vec_id, embedding`` of both tables.

    Columns: ``query_id, rank, vec_id, score``, rank 1 being the nearest and
    ties going to the smaller id.  A row never finds its own id.  Only vectors
    of equal length meet.  Rows without id or with an unusable vector take no
    part; a repeated id counts once.  Shards and blocks of queries are of
    bounded size, and every query is searched for in every shard.
    """
    chosen = [frame.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
              .where(F.col("id").isNotNull() & usable(F.col("vector"))).groupBy("id").agg(F.max("vector").alias("vector"))
              for frame in (vectors, queries)]
    shards, blocks = (max(1, math.ceil(frame.count() / most)) for frame, most in zip(chosen, (shard_rows, query_rows)))

    def deal(frame: DataFrame, asks: bool) -> DataFrame:
        own = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
        every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
        frame = frame.select("id", "vector", F.lit(asks).alias("asks"), F.size("vector").alias("length"))
        return (frame.withColumn("shard", every(shards) if asks else own(shards))
                .withColumn("block", own(blocks) if asks else every(blocks)))

    found = (deal(chosen[0], False).unionByName(deal(chosen[1], True)).groupBy("length", "shard", "block")
             .applyInArrow(_search_group(k, confidence), "query_id long, vec_id long, score double"))
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    embeddings = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return nearest(embeddings, embeddings.where("vec_id % 20 = 0"))
