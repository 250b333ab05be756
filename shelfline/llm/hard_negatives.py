"""Hard-negative mining with cover trees over norm-augmented vectors.

For an anchor, the most similar rows of its own label are its positives; the
hard negatives of a positive are the rows of other labels whose similarity lies
in a window just below it.  Similarity is the inner product.  One more
coordinate brings all vectors to the same length, so that a large inner product
with an anchor means a small distance to it.  Distances obey the triangle
inequality: a node of a cover tree, with its centre and the radius that covers
everything below it, bounds the inner products of all its vectors at once.

* Vectors are dealt to the nearest of a few centres and then into slices of
  bounded size; each slice gets a tree.  Centres are chosen from a bounded
  sample, but every vector is dealt out and counts in its centre's radius.
* A search visits its most promising centre first.  What it finds there rules
  out most of the others, so the second visit goes only where something better,
  inside the window, can still be.
* Within a tree, nodes are opened from the best bound down, those outside the
  window are skipped, and leaves are scored exactly in whole numbers.  Many
  anchors go down a tree together, each with all its windows, so that a leaf is
  scored by one matrix product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.tables import written

SEARCH = "anchor_id long, item long, label long, low long, high long, vector array<long>"
FOUND = "anchor_id long, item long, vec_id long, score long"
NO_LIMIT = 1 << 62
ANCHORS_AT_ONCE = 1000


def augment(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more coordinate, so that the square of every length is ``longest``."""
    rest = longest - np.einsum("ij,ij->i", vectors, vectors)
    return np.c_[vectors, np.sqrt(np.maximum(rest, 0))]


def distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    apart = points - centre
    return np.sqrt(np.einsum("ij,ij->i", apart, apart))


def product_bounds(anchor: np.ndarray, centres: np.ndarray, radii: np.ndarray, longest: float) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of an anchor, or of each of many, with any vector within ``radii`` of the centres."""
    both = np.einsum("...i,...i->...", anchor, anchor)[..., None] + longest
    apart = np.sqrt(np.maximum(both - 2 * (anchor @ centres[:, :-1].T), 0))
    slack = 0.5 + 1e-12 * both  # products are whole numbers, so rounding never hides one
    return (both - (apart + radii) ** 2) / 2 - slack, (both - np.maximum(apart - radii, 0) ** 2) / 2 + slack


class Best:
    """The first ``count`` scores of every window of every anchor, greatest first, equal ones by smaller id.

    ``low`` and ``high`` have a row for each anchor and a column for each of its
    windows; once a window has ``count`` scores, ``low`` rises to the last.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, count: int):
        self.low, self.high, self.count = low.astype(np.int64), high.astype(np.int64), count
        self.least, self.most = self.low.min(axis=1), self.high.max(axis=1)
        self.scores = np.full((low.size, count), -NO_LIMIT - 1)
        self.ids = np.zeros((low.size, count), dtype=np.int64)

    def add(self, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        inside = (scores[:, None] >= self.low[anchors]) & (scores[:, None] <= self.high[anchors])
        row, window = np.nonzero(inside)
        if not len(row):
            return
        slot = anchors[row] * self.low.shape[1] + window
        touched = np.unique(slot)
        slots = np.r_[slot, np.repeat(touched, self.count)]
        scores, ids = np.r_[scores[row], self.scores[touched].ravel()], np.r_[ids[row], self.ids[touched].ravel()]
        order = np.lexsort((ids, -scores, slots))
        slots = slots[order]
        kept = order[np.arange(len(order)) - np.searchsorted(slots, slots) < self.count]
        self.scores[touched], self.ids[touched] = scores[kept].reshape(-1, self.count), ids[kept].reshape(-1, self.count)
        self.low.ravel()[touched] = np.maximum(self.low.ravel()[touched], self.scores[touched, -1])
        changed = touched // self.low.shape[1]
        self.least[changed] = self.low[changed].min(axis=1)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, window, id and score of everything found, in order."""
        slot, place = np.nonzero(self.scores >= -NO_LIMIT)
        return slot // self.low.shape[1], slot % self.low.shape[1], self.ids[slot, place], self.scores[slot, place]


class CoverTree:
    """Nodes with a centre and a covering radius; each level at most halves it or splits a node ``fanout`` ways."""

    def __init__(self, vectors: np.ndarray, longest: float, leaf: int = 128, fanout: int = 12):
        points = augment(vectors.astype(np.float64), longest)
        self.longest, self.scored = longest, 0
        centres, radii, self.children, self.spans, order = [], [], [], [], []
        open_, placed = [], 0

        def add(members: np.ndarray, centre: int, away: np.ndarray) -> int:
            centres.append(centre)
            radii.append(away.max())
            self.children.append(None)
            self.spans.append(None)
            open_.append((len(centres) - 1, members, centre, away))
            return len(centres) - 1

        if len(points):
            add(np.arange(len(points)), 0, distances(points, points[0]))
        while open_:
            node, members, centre, away = open_.pop()
            if len(members) <= leaf or not radii[node]:
                order.append(members)
                self.spans[node] = (placed, placed + len(members))
                placed += len(members)
                continue
            own, chosen = np.zeros(len(members), dtype=np.int64), [centre]
            while len(chosen) < fanout and away.max() > radii[node] / 2:
                chosen.append(members[np.argmax(away)])
                nearer = distances(points[members], points[chosen[-1]])
                own[nearer < away] = len(chosen) - 1
                away = np.minimum(away, nearer)
            self.children[node] = np.array([add(members[own == i], c, away[own == i]) for i, c in enumerate(chosen) if (own == i).any()])
        self.order = np.concatenate(order) if order else np.zeros(0, dtype=np.int64)
        self.centres, self.radii = points[centres], np.array(radii)

    def search(self, anchor: np.ndarray, low: int, high: int, count: int, score) -> list[tuple[int, int]]:
        """The first ``count`` (score, id) from ``high`` down to ``low``, equal scores by smaller id.

        ``score(start, end)`` gives scores and ids of the eligible vectors in a span of ``order``.
        """
        def one(start, end, _):
            scores, ids = score(start, end)
            return np.zeros(len(ids), dtype=np.int64), scores, ids

        best = Best(np.array([[low]]), np.array([[high]]), count)
        self.search_all(anchor[None], best, one)
        return [(int(s), int(i)) for _, _, i, s in zip(*best.found())]

    def search_all(self, anchors: np.ndarray, best: Best, score) -> None:
        """Fill ``best`` for many anchors, which go down the tree together: a node is visited once, by those it may matter to.

        ``score(start, end, who)`` gives anchor, score and id of pairs of the
        anchors ``who`` and the eligible vectors in a span of ``order``; it may
        leave out scores below ``best.least`` or above ``best.most``.
        """
        points = anchors.astype(np.float64)
        queue = [(-np.inf, 0, np.arange(len(points)), np.full(len(points), np.inf))] if len(self.order) else []
        while queue:
            _, node, who, top = heapq.heappop(queue)
            who = who[top >= best.least[who]]
            if not len(who):
                continue
            if self.children[node] is None:
                start, end = self.spans[node]
                self.scored += (end - start) * len(who)
                best.add(*score(start, end, who))
                continue
            below = self.children[node]
            least, most = product_bounds(points[who], self.centres[below], self.radii[below], self.longest)
            fit = (most >= best.least[who, None]) & (least <= best.most[who, None])
            for i, child in enumerate(below):
                if (asks := fit[:, i]).any():
                    heapq.heappush(queue, (-most[asks, i].max(), child, who[asks], most[asks, i]))


def _matrix(lists: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    flat = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


@dataclass
class Centres:
    """Where candidates are dealt to: centres and covering radii, and the number of slices of each."""

    points: np.ndarray
    radii: np.ndarray
    slices: np.ndarray
    longest: float

    def promising(self, anchor: np.ndarray, high: int) -> int:
        """The centre whose own product with the anchor comes nearest to the upper end of the window."""
        products = self.points[:, :-1] @ anchor
        return int(np.argmin(np.abs(products - min(high, np.abs(products).max()))))


def choose_centres(sample: np.ndarray, longest: float, most: int) -> np.ndarray:
    """Spread-out rows of a sample, each the farthest from those before it."""
    points = augment(sample, longest)
    chosen, away = [0], distances(points, points[0])
    while len(chosen) < most and away.max() > 0:
        chosen.append(int(np.argmax(away)))
        away = np.minimum(away, distances(points, points[chosen[-1]]))
    return points[chosen]


def deal(vectors: DataFrame, width: int, slice_rows: int, sample_rows: int, most: int) -> tuple[DataFrame, Centres]:
    """Deal ``vec_id, label, vector`` to centres; returns the rows with ``centre`` and the centres."""
    longest = float(vectors.select(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).first()[0])
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toArrow()
    points = choose_centres(_matrix(sample["vector"], width).astype(np.float64), longest, most)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = augment(_matrix(batch["vector"], width).astype(np.float64), longest)
            away = np.stack([distances(rows, p) for p in points])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(away.argmin(axis=0).astype(np.int32)), pa.array(away.min(axis=0))],
                                             names=[*batch.schema.names, "centre", "away"])

    dealt = written(vectors.mapInArrow(assign, "vec_id long, label long, vector array<long>, centre int, away double"), "dealt")
    radii, slices = np.zeros(len(points)), np.ones(len(points), dtype=np.int64)
    for centre, radius, n in dealt.groupBy("centre").agg(F.max("away"), F.count("*")).collect():  # one row for each centre
        radii[centre], slices[centre] = radius, -(-n // slice_rows)
    return dealt, Centres(points, radii, slices, longest)


def nearest_in_windows(dealt: DataFrame, centres: Centres, searches: DataFrame, width: int, count: int, same_label: bool,
                       block_rows: int) -> DataFrame:
    """The first ``count`` candidates of every search: ``anchor_id, item, vec_id, score``.

    ``searches`` holds ``anchor_id, item, label, low, high, vector``; candidates
    have the same label or another one, and a score from ``high`` down to ``low``.
    """

    def route(first: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, to = [], []
                for i, anchor in enumerate(_matrix(batch["vector"], width).astype(np.float64)):
                    low, high = batch["low"][i].as_py(), batch["high"][i].as_py()
                    best = centres.promising(anchor, high)
                    least, most = product_bounds(anchor, centres.points, centres.radii, centres.longest)
                    ask = [best] if first else [c for c in np.flatnonzero((most >= low) & (least <= high)) if c != best]
                    rows.extend([i] * len(ask))
                    to.extend(ask)
                sent = batch.take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(to, pa.int32())], names=[*sent.schema.names, "centre"])

        return run

    def look(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        found = [np.zeros((4, 0), dtype=np.int64)]
        if candidates.num_rows and asked.num_rows:
            vectors = _matrix(candidates["vector"], width)
            tree = CoverTree(vectors, centres.longest)
            ids, labels = (candidates[c].to_numpy()[tree.order] for c in ("vec_id", "label"))
            # No sum of products exceeds the longest square, and below 2**53 floating point adds whole numbers exactly.
            number = np.float64 if centres.longest < 2 ** 53 else np.int64
            vectors = vectors[tree.order].astype(number)
            asked = asked.sort_by("anchor_id")
            me, items, low, high = (asked[c].to_numpy() for c in ("anchor_id", "item", "low", "high"))
            anchor_ids, first, of, windows = np.unique(me, return_index=True, return_inverse=True, return_counts=True)
            anchors = _matrix(asked["vector"].take(pa.array(first)), width).astype(number)
            own = asked["label"].to_numpy()[first]
            shape, place = (len(first), windows.max()), (of, np.arange(len(me)) - first[of])
            lows, highs, names = np.full(shape, NO_LIMIT), np.full(shape, -NO_LIMIT), np.zeros(shape, dtype=np.int64)
            lows[place], highs[place], names[place] = low, high, items
            for begin in range(0, len(first), ANCHORS_AT_ONCE):
                part = slice(begin, begin + ANCHORS_AT_ONCE)
                best = Best(lows[part], highs[part], count)

                def score(start, end, who):
                    scores = anchors[part][who] @ vectors[start:end].T
                    row, column = np.nonzero((scores >= best.least[who, None]) & (scores <= best.most[who, None]))
                    anchor, vector = who[row], start + column
                    fit = ((labels[vector] == own[part][anchor]) == same_label) & (ids[vector] != anchor_ids[part][anchor])
                    return anchor[fit], scores[row, column][fit].astype(np.int64), ids[vector[fit]]

                tree.search_all(anchors[part], best, score)
                anchor, window, vec_id, scores = best.found()
                found.append(np.stack([anchor_ids[part][anchor], names[part][anchor, window], vec_id, scores]))
        return pa.table(list(np.concatenate(found, axis=1)), names=["anchor_id", "item", "vec_id", "score"])

    def visit(asked: DataFrame, first: bool) -> DataFrame:
        # Large sides are cut into slices of candidates and blocks of searches; each pair of them is one task's work.
        routed = written(asked.select("anchor_id", "item", "label", "low", "high", "vector")
                         .mapInArrow(route(first), f"{SEARCH}, centre int"), "routed")
        blocks = [0] * len(centres.radii)
        for centre, n in routed.groupBy("centre").count().collect():  # one row for each centre
            blocks[centre] = -(-n // block_rows)
        of = lambda numbers: F.get(F.array(*[F.lit(int(n)) for n in numbers]), F.col("centre"))
        upto = lambda n: F.explode(F.when(n > 0, F.sequence(F.lit(0), n - 1)))
        place = lambda key, n: F.pmod(F.xxhash64(*key), n).cast("int")
        left = dealt.select("vec_id", "label", "vector", "centre", place(["vec_id"], of(centres.slices)).alias("slice"), upto(of(blocks)).alias("block"))
        right = routed.select("*", place(["anchor_id"], of(blocks)).alias("block"), upto(of(centres.slices)).alias("slice"))
        keys = ["centre", "slice", "block"]
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(look, FOUND)

    near = written(visit(searches, True), "near")
    least = (near.groupBy("anchor_id", "item").agg(F.slice(F.sort_array(F.collect_list("score"), asc=False), 1, count).alias("s"))
             .select("anchor_id", "item", F.when(F.size("s") == count, F.element_at("s", -1)).alias("least")))
    rest = searches.join(least, ["anchor_id", "item"], "left").withColumn("low", F.greatest("low", "least"))
    return near.unionByName(visit(rest, False))


def ranked(found: DataFrame, count: int) -> DataFrame:
    """The best ``count`` rows of each search with their ``rank``; each slice visited adds at most ``count`` rows."""
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "vec_id"))), 1, count)
    return (found.groupBy("anchor_id", "item").agg(best.alias("best")).select("anchor_id", "item", F.posexplode("best").alias("rank", "b"))
            .select("anchor_id", "item", (F.col("rank") + 1).alias("rank"), F.col("b.vec_id").alias("vec_id"), (-F.col("b.less")).alias("score")))


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` of usable rows, with components as whole 256ths; of rows with one id the least counts."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad)
    return (usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), parts.alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
                        slice_rows: int = 20_000, block_rows: int = 20_000, sample_rows: int = 10_000, centres: int = 64) -> DataFrame:
    """Hard negatives of every anchor and positive: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` holds ``vec_id, embedding, label``; ``anchors`` says which rows
    are anchors.  A negative's score is between the two percentages of
    ``window`` of the positive's, both included.  Higher scores come first,
    equal ones by smaller id.

    Rows without id, label or vector, or with a null or non-finite component,
    take no part.  Of rows that share an id, the one with the least label and
    then vector counts.  Shorter vectors are filled up with zeros.  An empty
    table gives no rows.
    """
    usable = written(whole_vectors(vectors), "vectors")
    width = usable.select(F.max(F.size("vector"))).first()[0]
    if not width:  # no usable row, or only vectors without components
        return usable.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    filled = usable.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))))
    dealt, where = deal(filled, width, slice_rows, sample_rows, centres)
    asked = dealt.where(anchors).select(F.col("vec_id").alias("anchor_id"), "label", "vector")

    own = asked.withColumns({"item": F.lit(0).cast("long"), "low": F.lit(-NO_LIMIT), "high": F.lit(NO_LIMIT)})
    near = written(ranked(nearest_in_windows(dealt, where, own, width, positives, True, block_rows), positives)
                   .select("anchor_id", F.col("vec_id").alias("item"), F.col("score").alias("positive_score")), "positives")
    least, most = window
    score = F.col("positive_score")
    below = asked.join(near, "anchor_id").withColumns({"low": F.ceil(score * least / F.lit(100).cast("decimal(3,0)")).cast("long"),
                                                       "high": F.floor(score * most / F.lit(100).cast("decimal(3,0)")).cast("long")}).where("low <= high")
    hard = ranked(nearest_in_windows(dealt, where, below, width, negatives, False, block_rows), negatives)
    return hard.join(near, ["anchor_id", "item"]).select("anchor_id", F.col("item").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
                                                         "positive_score", F.col("score").alias("negative_score"))
