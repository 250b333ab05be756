import pytest

from shelfline.plans import quality, reports
from tests.oracle import assert_matches_sql

REPORTS = ["enrich_purchases", "daily_units_by_department", "units_rollup_area_store_type",
           "top_products_per_department", "shopper_summary", "basket_sizes", "store_daily_rolling",
           "new_vs_returning_daily", "store_sales_summary", "late_arrivals"]
QUALITY = ["dedup_rows", "drop_empty_rows", "require_columns", "keep_last_by_key", "cleaning_report",
           "quarantine_products", "key_conflicts", "orphan_references"]


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    df = getattr(reports, f"{name}_job")(spark, tables_dir)
    assert_matches_sql(df, tables_dir, getattr(reports, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", QUALITY)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quality_matches_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    df = getattr(quality, f"{name}_job")(spark, tables_dir)
    assert_matches_sql(df, tables_dir, getattr(quality, f"{name.upper()}_SQL"))


def test_cleaning_report_law(spark, odd):
    for r in quality.cleaning_report_job(spark, odd).collect():
        assert r.rows_in == r.repeats_removed + r.empty_removed + r.missing_required_removed + r.rows_out


def test_enrichment_keeps_every_line_once(spark, odd):
    lines = reports.lines_of(spark, odd).count()
    assert reports.enrich_purchases_job(spark, odd).count() == lines


def test_plans_push_filters_and_avoid_fact_broadcast(spark, sf001):
    plan = reports.daily_units_by_department_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    lines_plan = quality.require_columns_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(product_name)" in lines_plan
