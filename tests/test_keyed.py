import datetime as dt

import pytest

from shelfline.operators.keyed import keep_last_by_key, snapshot_diff, upsert_by_key
from shelfline.operators.updates import add_run, current_rows
from shelfline.plans.quality import keep_last_lines
from shelfline.session import scratch_dir
from shelfline.sources import lake
from shelfline.sources.tables import ParquetSource

SCHEMA = "k bigint, j bigint, v int, t timestamp"
T = dt.datetime(2024, 1, 1)


def test_keep_last_prefers_time_then_value_nulls_lowest(spark):
    rows = [(1, 1, 5, T), (1, 1, 9, None), (1, 1, 3, T + dt.timedelta(1)), (2, 1, None, T), (2, 1, 4, T),
            (3, 1, 1, T), (3, 1, 1, T), (None, 1, 7, T)]
    got = {(r.k, r.j): r.v for r in keep_last_by_key(spark.createDataFrame(rows, SCHEMA), ["k", "j"], ["t", "v"]).collect()}
    assert got == {(1, 1): 3, (2, 1): 4, (3, 1): 1}


def test_keep_last_is_order_independent(spark, odd):
    p = ParquetSource(spark, odd).read("purchases")
    a = sorted(map(tuple, keep_last_lines(p).collect()), key=str)
    b = sorted(map(tuple, keep_last_lines(p.repartition(5).orderBy("quantity")).collect()), key=str)
    assert a == b


def test_upsert_replaces_adds_and_keeps(spark):
    old = spark.createDataFrame([(1, 1, 1, T), (2, 1, 1, T)], SCHEMA)
    new = spark.createDataFrame([(2, 1, 2, T), (3, 1, 3, T)], SCHEMA)
    got = sorted((r.k, r.v) for r in upsert_by_key(old, new, ["k", "j"]).collect())
    assert got == [(1, 1), (2, 2), (3, 3)]


def test_snapshot_diff_kinds(spark):
    old = spark.createDataFrame([(1, 1, 1, T), (2, 1, 1, T), (4, 1, 1, T)], SCHEMA)
    new = spark.createDataFrame([(2, 1, 2, T), (3, 1, 3, T), (4, 1, 1, T)], SCHEMA)
    got = sorted((r.k, r.change, r.old_v, r.new_v) for r in snapshot_diff(old, new, ["k", "j"], "v").collect())
    assert got == [(1, "delete", 1, None), (2, "update", 1, 2), (3, "insert", None, 3)]


def test_runs_match_keep_last_whatever_the_batches(spark):
    rows = [(k % 7, k % 3, k, T + dt.timedelta(hours=k % 11)) for k in range(60)]
    df = spark.createDataFrame(rows, SCHEMA)
    expected = sorted(map(tuple, keep_last_by_key(df, ["k", "j"], ["t", "v"]).collect()), key=str)
    target = scratch_dir(spark, "test") + "/t"
    for run in (3, 1, 0, 2, 1):
        add_run(df.where(f"v >= {17 * run} AND v < {17 * run + 17}"), target, run)
    got = sorted(map(tuple, current_rows(spark, target, ["k", "j"], ["t", "v"]).select("k", "j", "v", "t").collect()), key=str)
    assert got == expected


def test_a_run_replaces_its_keys_in_one_step(spark, monkeypatch):
    target = scratch_dir(spark, "test") + "/t"
    rows = lambda v, ks: spark.createDataFrame([(k, 1, v, T) for k in ks], SCHEMA)
    state = lambda: {r.k: r.v for r in current_rows(spark, target, ["k", "j"]).collect()}
    add_run(rows(1, [None, *range(20)]), target, 0)

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as m:
        m.setattr(lake, "move", stop)
        with pytest.raises(OSError):
            add_run(rows(2, [None, *range(5, 30)]), target, 1)
    assert state() == {k: 1 for k in (None, *range(20))}
    add_run(rows(2, [None, *range(5, 30)]), target, 1)
    add_run(rows(9, range(40)), target, 1)  # added before
    add_run(rows(3, [0]), target, 10)
    assert state() == {0: 3, None: 2} | {k: 1 for k in range(1, 5)} | {k: 2 for k in range(5, 30)}
