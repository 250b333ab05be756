"""Sorted rule intervals against testing every rule on every address."""

import os
import random

import pytest

from shelfline.llm import url_filters
from tests.oracle import assert_matches_sql

RULE = "host string, path string, verdict string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pages_match_sql(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(url_filters.url_filters_job(spark, tables), tables, url_filters.URL_FILTERS_SQL)


def test_many_nested_rules_match_all_pairs(spark):
    draw = random.Random(8)
    host = lambda n: ".".join(draw.choice(["a", "b", "ab", "a-b"]) for _ in range(n))
    path = lambda n: "/" + "".join(draw.choice("ab/é") for _ in range(n))
    rules = {(host(draw.randint(1, 3)), path(draw.randint(0, 3))): draw.choice(["allow", "block"]) for _ in range(150)}
    urls = [f"http://{host(draw.randint(1, 4))}{path(draw.randint(0, 6))}" for _ in range(600)] + [
        "HTTP://A.B", "http://a.b?x=/a", "no address", "", None, "http://", "http:///a", "http://a." + "b." * 3000 + "a/a"]
    urls += ["http://a.a/a"] * 300
    listed = spark.createDataFrame([(*k, v) for k, v in rules.items()] + [("A", "/", "allow"), ("a", "/", "block"), (None, "/", "block"),
                                                                           ("a", None, "block"), ("a", "/", None)], RULE)
    rules[("a", "/")] = "block"
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.page_id: r for r in url_filters.filter_urls(pages, listed).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        host_, path_ = got[i].host, got[i].path
        fits = [(len(h), len(p), h + p, v) for (h, p), v in rules.items()
                if (host_ == h or host_.endswith("." + h)) and path_.startswith(p)]
        want = max(fits)[2:] if fits else (None, "allow")
        assert (got[i].rule, got[i].verdict) == want, url
    assert (got[600].host, got[600].path, got[601].path, got[602].host) == ("a.b", "", "", "")


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a/b")], "page_id long, url string")
    rules = spark.createDataFrame([("a", "/", "block")], RULE)
    assert url_filters.filter_urls(pages, rules.limit(0)).first().verdict == "allow"
    assert url_filters.filter_urls(pages.limit(0), rules).count() == 0
