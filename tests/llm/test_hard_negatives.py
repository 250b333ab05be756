"""Cover trees against scoring every pair."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfline.llm import hard_negatives as hn


def by_hand(rows, is_anchor, positives=5, negatives=3):
    rows = {r.vec_id: r for r in rows if r.vec_id is not None and r.label is not None and r.embedding is not None
            and all(x is not None and np.isfinite(x) for x in r.embedding)}
    ids = np.array(sorted(rows))
    vectors = np.stack([np.floor(256 * np.array(rows[i].embedding, dtype=np.float64)).astype(np.int64) for i in ids])
    labels = np.array([rows[i].label for i in ids])
    found = set()
    for a in np.flatnonzero([is_anchor(i) for i in ids]):
        scores = vectors @ vectors[a]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if j != a and labels[j] == labels[a]][:positives]:
            fit = [j for j in order if labels[j] != labels[a] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]][:negatives]
            found |= {(int(ids[a]), int(ids[p]), r, int(ids[n]), int(scores[p]), int(scores[n])) for r, n in enumerate(fit, 1)}
    return found


@pytest.mark.parametrize("folder, options", [("sf0.1", {}), ("odd", {"slice_rows": 50, "block_rows": 7, "centres": 5, "sample_rows": 100})])
def test_mining_matches_all_pairs(spark, folder, options):
    vectors = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "embeddings.parquet"))
    got = [tuple(r) for r in hn.mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0, **options).collect()]
    assert len(got) == len(set(got)) and set(got) == by_hand(vectors.collect(), lambda i: i % 50 == 0) and got


def test_odd_rows(spark):
    draw = np.random.default_rng(3)
    rows = [(i, draw.standard_normal(4).tolist(), int(i % 3), "x") for i in range(60)] + [(i, [1.0, 2.0, 0.5, 0.0], int(i % 2), "x") for i in range(60, 160)]
    bad = [(200, None, 1, "x"), (201, [None, 1.0], 1, "x"), (202, [float("nan")] * 4, 1, "x"), (203, [float("inf")] * 4, 1, "x"),
           (204, [1.0] * 4, None, "x"), (None, [1.0] * 4, 1, "x")]
    frame = spark.createDataFrame(rows + bad + rows[:80], "vec_id long, embedding array<double>, label int, vector string")
    got = [tuple(r) for r in hn.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0, slice_rows=30, centres=3).collect()]
    assert len(got) == len(set(got)) and set(got) == by_hand(frame.collect(), lambda i: i % 10 == 0) and got
    assert hn.mine_hard_negatives(frame.limit(0), F.lit(True)).count() == 0


def test_most_vectors_are_never_scored():
    draw = np.random.default_rng(4)
    vectors = (draw.standard_normal((60, 16))[draw.integers(0, 60, 12_000)] * 256 + draw.standard_normal((12_000, 16)) * 20).astype(np.int64)
    tree = hn.CoverTree(vectors, float((vectors ** 2).sum(axis=1).max()))
    ordered = vectors[tree.order]
    for anchor in vectors[:50]:
        scores = vectors @ anchor
        high = int(scores.max() * 0.9)
        got = tree.search(anchor, 0, high, 3, lambda a, b: (ordered[a:b] @ anchor, tree.order[a:b]))
        want = [(int(scores[i]), int(i)) for i in np.lexsort((np.arange(12_000), -scores)) if scores[i] <= high][:3]
        assert got == want
    assert tree.scored < 0.5 * 50 * len(vectors)


def test_many_anchors_share_each_visit_of_a_leaf():
    draw = np.random.default_rng(5)
    vectors = draw.integers(-300, 300, (3_000, 8))
    tree = hn.CoverTree(vectors, float((vectors ** 2).sum(axis=1).max()))
    ordered, anchors, visits = vectors[tree.order], vectors[:40], []
    high = np.stack([(vectors @ anchors.T).max(axis=0) * share // 10 for share in (9, 5)], axis=1)
    best = hn.Best(np.zeros_like(high), high, 3)

    def score(start, end, who):
        visits.append(start)
        who, at = np.repeat(who, end - start), np.tile(np.arange(start, end), len(who))
        return who, (anchors[who] * ordered[at]).sum(axis=1), tree.order[at]

    tree.search_all(anchors, best, score)
    want = []
    for a, anchor in enumerate(anchors):
        scores = vectors @ anchor
        for w in range(2):
            want += [(a, w, int(i), int(scores[i])) for i in np.lexsort((np.arange(3_000), -scores)) if 0 <= scores[i] <= high[a, w]][:3]
    assert [tuple(map(int, f)) for f in zip(*best.found())] == want
    assert len(visits) == len(set(visits))
