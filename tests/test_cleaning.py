import math

import pytest
from hypothesis import given, settings, strategies as st

from shelfline.operators import cleaning
from shelfline.operators.cleaning import (
    classify_rejections, clean_table, cleaning_counts, dedup_rows, drop_empty_rows, require_columns)
from shelfline.plans import refine
from tests.oracle import assert_matches_sql

SCHEMA = "product_name string, aisle_id double, note string"
REQ = ["product_name", "aisle_id"]

# (input rows, rows kept by the full cleaning)
CASES = [
    ([("a", 1.0, "x"), ("a", 1.0, "x")], 1),
    ([("a", 1.0, None), ("a", 1.0, None)], 1),
    ([("a", 1.0, "x"), ("A", 1.0, "x"), ("a ", 1.0, "x")], 3),
    ([("a", 0.0, "x"), ("a", -0.0, "x")], 1),
    ([(None, None, None)], 0),
    ([(None, 1.0, "x"), ("a", None, "x")], 0),
    ([("a", float("nan"), "x")], 0),
    ([("", 1.0, "x")], 1),
    ([("\\N", 1.0, "x")], 1),
]


@pytest.mark.parametrize("rows,kept", CASES)
def test_cleaning_edge_cases(spark, rows, kept):
    df = spark.createDataFrame(rows, SCHEMA)
    assert clean_table(df, REQ).count() == kept


def test_require_columns_ignores_absent_and_case(spark):
    df = spark.createDataFrame([("a", None, "x"), (None, 1.0, "y")], SCHEMA)
    assert require_columns(df, ["Area", "department", "area_id"]).count() == 2
    assert require_columns(df, []).count() == 2
    assert require_columns(df, ["aisle_id", "product_name"]).count() == 0


def test_drop_empty_keeps_repeats(spark):
    df = spark.createDataFrame([("a", 1.0, None), ("a", 1.0, None), (None, None, None)], SCHEMA)
    assert drop_empty_rows(df).count() == 2


def test_rejections_account_for_every_row(spark):
    rows = [("a", 1.0, "x")] * 3 + [(None, None, None)] * 2 + [(None, 2.0, "y"), ("b", None, "z"), ("c", 3.0, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    tagged = classify_rejections(df, REQ).collect()
    reasons = sorted((r.reason or "kept") for r in tagged)
    assert reasons == sorted(["kept", "repeat", "repeat", "empty", "repeat", "missing_product_name",
                              "missing_aisle_id", "kept"])
    counts = cleaning_counts(df, REQ).first().asDict()
    assert counts == {"rows_in": 8, "repeats_removed": 3, "empty_removed": 1,
                      "missing_required_removed": 2, "rows_out": 2}


@pytest.mark.parametrize("copies", [1, 2, 5, 6, 7, 11, 23])
def test_every_copy_of_a_frequent_row_is_tagged(spark, monkeypatch, copies):
    monkeypatch.setattr(cleaning, "COPIES_PER_CHUNK", 5)
    df = spark.createDataFrame([("a", 1.0, None)] * copies + [("b", None, "z")], SCHEMA)
    tagged = sorted((r.product_name, r.reason or "kept") for r in classify_rejections(df, REQ).collect())
    assert tagged == sorted([("a", "kept")] + [("a", "repeat")] * (copies - 1) + [("b", "missing_aisle_id")])


row = st.tuples(st.sampled_from(["a", "A", "a ", "", None]),
                st.sampled_from([1.0, 0.0, -0.0, None, math.nan]),
                st.sampled_from(["x", None]))


@settings(max_examples=15, deadline=None)
@given(st.lists(row, max_size=12), st.integers(min_value=1, max_value=4))
def test_cleaning_idempotent_and_partition_independent(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA)
    once = clean_table(df, REQ)
    twice = clean_table(once, REQ)
    split = clean_table(df.repartition(parts), REQ)
    def key(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)
    assert sorted(map(key, once.collect()), key=str) == sorted(map(key, twice.collect()), key=str)
    assert sorted(map(key, once.collect()), key=str) == sorted(map(key, split.collect()), key=str)
    assert dedup_rows(once).count() == once.count()


@pytest.mark.parametrize("table", ["departments", "aisles", "location_areas", "store_types", "stores",
                                   "products", "shoppers", "purchases"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_refine_matches_sql(spark, request, table, folder):
    tables_dir = request.getfixturevalue(folder)
    df = refine.refine_one_job(spark, tables_dir, table)
    assert_matches_sql(df, tables_dir, refine.refine_sql(table))
