import random
from collections import Counter

from shelfline.plans import reconcile as rec

SCHEMA = "k long, a int, b string"


def test_differences_match_counting_all_rows(spark):
    draw = random.Random(6)
    rows = [(draw.choice([None, draw.randint(-5000, 60_000)]) if i % 50 == 0 else i * 7, draw.choice([None, 1, 2]), draw.choice([None, "x"])) for i in range(8000)]
    other = [r for r in rows if r[0] is None or not 900 < r[0] < 1000] + rows[:3] + [(None, 5, None), (10**12, None, None)]
    other[5000] = (*other[5000][:2], "changed")
    draw.shuffle(other)
    one, two = (spark.createDataFrame(r, SCHEMA) for r in (rows, other))
    trees = [rec.hash_tree(t, "k").checkpoint() for t in (one, two)]
    a, b = Counter(rows), Counter(other)
    want = {(*r, a[r], b[r]) for r in a.keys() | b.keys() if a[r] != b[r]}
    assert {tuple(r) for r in rec.reconcile(one, two, "k", *trees).collect()} == want
    assert {tuple(r) for r in rec.reconcile(two, one, "k", *trees[::-1]).collect()} == {(*r[:3], r[4], r[3]) for r in want}
    assert rec.reconcile(one, one, "k", trees[0], trees[0]).count() == 0
    # Few of the ranges differ, and only those are read.
    assert rec.differing_ranges(*trees).count() < 0.2 * trees[0].where("level = 0").count()


def test_empty_tables(spark):
    empty, one = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(None, None, None)], SCHEMA)
    trees = [rec.hash_tree(t, "k") for t in (empty, one)]
    assert rec.reconcile(empty, empty, "k", trees[0], trees[0]).count() == 0
    assert [tuple(r) for r in rec.reconcile(empty, one, "k", *trees).collect()] == [(None, None, None, 0, 1)]


def test_a_fault_of_one_day_is_found_by_time_of_arrival(spark):
    # Ids are spread over all days, so every range of ids holds rows of the faulty day.
    lines = spark.range(20_000).selectExpr(
        "id * 7919 % 20000 AS id", "if(id % 500 = 0, null, timestamp_micros(1704067200000000 + id * 432000001)) AS at", "id % 5 AS n")
    faulty = lines.selectExpr("id", "at", "if(at >= '2024-02-10' AND at < '2024-02-11' OR at IS NULL AND id < 5000, null, n) AS n")
    trees = [rec.hash_tree(t, "at").checkpoint() for t in (lines, faulty)]
    a, b = (Counter(map(tuple, t.collect())) for t in (lines, faulty))
    want = {(*r, a[r], b[r]) for r in a.keys() | b.keys() if a[r] != b[r]}
    assert want and {tuple(r) for r in rec.reconcile(lines, faulty, "at", *trees).collect()} == want
    assert rec.differing_ranges(*trees).count() < 0.05 * trees[0].where("level = 0").count()
