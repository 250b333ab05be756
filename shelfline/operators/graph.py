"""Iterative graph computations over an edge DataFrame.

Both algorithms iterate joins and aggregations over vertex and edge
DataFrames; lineage is cut with reliable checkpoints in the session's
checkpoint folder, so a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_directions(edges: DataFrame, src: str, dst: str) -> DataFrame:
    fwd = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    back = edges.select(F.col(dst).alias("src"), F.col(src).alias("dst"))
    return fwd.unionByName(back)


def connected_components(edges: DataFrame, src: str, dst: str, vertex: str = "vertex") -> DataFrame:
    """Label every vertex with the least vertex id in its connected component.

    Min-label propagation: each round a vertex takes the least label among
    itself and its neighbours; it stops when no label changes.  Labels only
    decrease, so it stops after at most the largest component diameter plus
    one rounds; every round's labels are checkpointed to cut the lineage.
    """
    links = _both_directions(edges, src, dst).checkpoint()
    labels = links.select(F.col("src").alias("v")).distinct().withColumn("label", F.col("v")).checkpoint()
    while True:
        offered = links.join(labels, links.src == labels.v).select(F.col("dst").alias("v"), "label")
        new = (labels.unionByName(offered).groupBy("v").agg(F.min("label").alias("label"))
                     .checkpoint())
        changed = new.join(labels.withColumnRenamed("label", "old"), "v").where(
            F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    return labels.select(F.col("v").alias(vertex), F.col("label").alias("component"))


def weighted_pagerank(edges: DataFrame, src: str, dst: str, weight: str, damping: float = 0.85,
                      tol: float = 1e-7, max_rounds: int = 1000, rounds_per_check: int = 5) -> DataFrame:
    """Damped random-walk score on an undirected weighted graph, summing to 1.

    r(v) = (1 - d)/N + d * sum over neighbours u of r(u) * w(u, v) / W(u),
    iterated until the largest relative change over ``rounds_per_check``
    rounds falls below ``tol``.  Every vertex has an edge, so every vertex
    receives a contribution each round.  The transition table is
    partitioned by source once and checkpointed; each round joins it with
    the current scores and sums contributions per target.
    """
    fwd = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).cast("double").alias("w"))
    back = edges.select(F.col(dst).alias("src"), F.col(src).alias("dst"), F.col(weight).cast("double").alias("w"))
    w = fwd.unionByName(back)
    out_weight = w.groupBy("src").agg(F.sum("w").alias("total"))
    trans = (w.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("total")).alias("p"))
              .repartition("src").checkpoint())
    n = out_weight.count()
    if n == 0:
        return out_weight.select(F.col("src").alias("v"), F.lit(0.0).alias("rank"))
    # Start from the undamped stationary distribution (weighted degree share),
    # blended with the teleport term; it is close to the fixed point, which
    # saves most rounds.
    grand = out_weight.select(F.sum("total")).scalar()
    rank = out_weight.select(
        F.col("src").alias("v"),
        (F.lit((1.0 - damping) / n) + F.lit(damping) * F.col("total") / grand).alias("r")).checkpoint()
    base = (1.0 - damping) / n
    rounds = 0
    while rounds < max_rounds:
        prev = rank
        for _ in range(rounds_per_check):
            rank = (trans.join(rank, trans.src == rank.v)
                         .groupBy(F.col("dst").alias("v"))
                         .agg((F.lit(base) + F.lit(damping) * F.sum(F.col("r") * F.col("p"))).alias("r")))
            rounds += 1
        rank = rank.checkpoint()
        delta = (rank.join(prev.withColumnRenamed("r", "old"), "v")
                     .agg(F.max(F.abs(F.col("r") - F.col("old")) / F.col("r")).alias("d")).first()["d"])
        if delta is not None and delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by more than {tol} after {rounds} rounds")
    return rank.select(F.col("v"), F.col("r").alias("rank"))
