"""Plan checks: jobs stay in the JVM and never funnel SKU-sized data into one task."""

from __future__ import annotations

import inspect
import re

import pytest

from pricetide import jobs

# Jobs that write stored layers or publish feeds are covered by the storage tests.
WRITING = {
    "write_daily_partitions",
    "write_summary_csv",
    "write_json_records",
    "load_monthly_table",
    "warehouse_load_run",
    "basket_index_run",
    "sales_weighted_index_run",
    "layer_counts",
    "dashboard_feeds_run",
}

JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == jobs.__name__ and name not in WRITING
)

# Operators whose single-partition exchange sits above data with one row per
# day, week or daily file (series windows, small feeds) or a top-k, which are bounded.
DAY_SIZED = {
    "overall_index", "daily_report", "index_long", "index_trend", "monthly_index_summary",
    "promo_day_summary", "index_range", "index_comparison", "chained_overall_index",
    "overall_index_forecast", "overview", "category_overview", "top_sku_days",
    "category_ranking", "category_top_skus", "quote_totals", "sku_coverage", "audit_quotes",
    "basket_index_change", "quote_calendar", "category_price_elasticity",
    "basket_contributions", "basket_file_audit", "weekly_multilateral_index",
    "all_indices", "overall_index_drivers",
}


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_and_no_unbounded_single_partition(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)
    if name not in DAY_SIZED:
        assert "SinglePartition" not in plan, name
