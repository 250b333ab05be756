import datetime as dt
import json
from collections import Counter

import pytest

from shelfline.plans import landed
from tests.oracle import assert_matches_sql, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_restated_sales_match_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    out = landed.restated_department_sales_job(spark, tables_dir)
    assert_matches_sql(out, tables_dir, landed.RESTATED_DEPARTMENT_SALES_SQL)
    for month in out.groupBy("month").sum("units_then", "units_now").collect():
        assert month[1] == month[2]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_feed_history_holds_every_record_once(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    files = duck(tables_dir).sql("SELECT DISTINCT file_id, load_date, content FROM landed_files WHERE table_name = 'out_of_stock_api'")
    text = lambda v: v if v is None or isinstance(v, str) else json.dumps(v)
    expected = set()
    for _, day, content in files.fetchall():
        for record in filter(None, map(str.strip, content.split("\n"))):
            r = json.loads(record)
            days = r.get("restock_days")
            row = (*[text(r.get(c)) for c in landed.FEED_FIELDS[:-1]], None if days is None else float(days))
            if any(v is not None for v in row):
                expected.add((day, *row))
    got = landed.feed_history_job(spark, tables_dir)
    assert got.columns == ["load_date", *landed.FEED_FIELDS]
    assert Counter(map(tuple, got.collect())) == Counter(expected)


def test_history_follows_snapshots(spark, odd):
    history = landed.product_history_job(spark, odd)
    last = duck(odd).sql("SELECT count(*) FROM (SELECT DISTINCT * FROM product_snapshots WHERE product_id IS NOT NULL "
                         "AND load_date = (SELECT max(load_date) FROM product_snapshots))").fetchall()[0][0]
    assert history.where("table_name = 'products' AND is_current").count() == last


def test_drift_is_found_in_landed_files(spark, odd):
    drift = landed.schema_drift_job(spark, odd).collect()
    assert {"added", "removed", "type_changed"} >= {r.change for r in drift} != set()
    first = {r[0]: r[1] for r in duck(odd).sql("SELECT table_name, min(load_date) FROM landed_files GROUP BY 1").fetchall()}
    assert all(r.previous_date >= first[r.table_name] for r in drift)


def test_profiles_count_each_column_by_itself(spark):
    table = spark.createDataFrame([(1, "a"), (1, None), (2, "")], "x long, y string")
    found = landed.profile_table(table, "t")
    assert {tuple(r) for r in found.collect()} == {("t", "x", 3, 0, 2), ("t", "y", 3, 1, 2)}
    assert {tuple(r) for r in landed.profile_table(table.limit(0), "t").collect()} == {("t", "x", 0, 0, 0), ("t", "y", 0, 0, 0)}
    # Counting all columns at once would hold the values of every one in the same task.
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
