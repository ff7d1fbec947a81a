"""Each job equals its DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from pricetide import jobs
from pricetide.operators import reference_sql as sql
from tests.conftest import assert_same_rows, duckdb_rows

ONLY_SF001: set[str] = set()

CASES = {
    "clean_quotes": (jobs.clean_quotes, sql.CLEAN_QUOTES),
    "drop_price_spikes": (jobs.drop_price_spikes, sql.DROP_PRICE_SPIKES),
    "drop_price_spikes_pooled": (jobs.drop_price_spikes_pooled, sql.DROP_PRICE_SPIKES_POOLED),
    "dedupe_quotes": (jobs.dedupe_quotes, sql.DEDUPE_QUOTES),
    "sku_daily": (jobs.sku_daily, sql.SKU_DAILY),
    "category_daily": (jobs.category_daily, sql.CATEGORY_DAILY),
    "overall_daily": (jobs.overall_daily, sql.OVERALL_DAILY),
    "sku_index": (jobs.sku_index, sql.SKU_INDEX),
    "category_index": (jobs.category_index, sql.CATEGORY_INDEX),
    "overall_index": (jobs.overall_index, sql.OVERALL_INDEX),
    "top_movers": (jobs.top_movers, sql.TOP_MOVERS),
    "daily_report": (jobs.daily_report, sql.DAILY_REPORT),
    "quote_totals": (jobs.quote_totals, sql.QUOTE_TOTALS),
    "index_long": (jobs.index_long, sql.INDEX_LONG),
    "all_indices": (jobs.all_indices, sql.ALL_INDICES),
    "category_daily_report": (jobs.category_daily_report, sql.CATEGORY_DAILY_REPORT),
    "index_range": (jobs.index_range, sql.INDEX_RANGE),
    "overview": (jobs.overview, sql.OVERVIEW),
    "category_overview": (jobs.category_overview, sql.CATEGORY_OVERVIEW),
    "top_sku_days": (jobs.top_sku_days, sql.TOP_SKU_DAYS),
    "monthly_index_summary": (jobs.monthly_index_summary, sql.MONTHLY_INDEX_SUMMARY),
    "sales_share": (jobs.sales_share, sql.SALES_SHARE),
    "category_index_matched_only": (jobs.category_index_matched_only, sql.CATEGORY_INDEX_MATCHED_ONLY),
    "category_top_movers": (jobs.category_top_movers, sql.CATEGORY_TOP_MOVERS),
    "index_trend": (jobs.index_trend, sql.INDEX_TREND),
    "category_ranking": (jobs.category_ranking, sql.CATEGORY_RANKING),
    "category_top_skus": (jobs.category_top_skus, sql.CATEGORY_TOP_SKUS),
    "sku_index_trend": (jobs.sku_index_trend, sql.SKU_INDEX_TREND),
    "promo_day_summary": (jobs.promo_day_summary, sql.PROMO_DAY_SUMMARY),
    "chained_overall_index": (jobs.chained_overall_index, sql.CHAINED_OVERALL_INDEX),
    "audit_quotes": (jobs.audit_quotes, sql.AUDIT_QUOTES),
    "duplicate_quote_groups": (jobs.duplicate_quote_groups, sql.DUPLICATE_QUOTE_GROUPS),
    "late_quote_report": (jobs.late_quote_report, sql.LATE_QUOTE_REPORT),
    "skus_without_base": (jobs.skus_without_base, sql.SKUS_WITHOUT_BASE),
    "sku_coverage_gaps": (jobs.sku_coverage_gaps, sql.SKU_COVERAGE_GAPS),
    "sku_price_carry_forward": (jobs.sku_price_carry_forward, sql.SKU_PRICE_CARRY_FORWARD),
    "sku_coverage": (jobs.sku_coverage, sql.SKU_COVERAGE),
    "leaf_categories": (jobs.leaf_categories, sql.LEAF_CATEGORIES),
    "latest_per_key": (jobs.latest_per_key, sql.LATEST_PER_KEY),
    "basket_members": (jobs.basket_members, sql.BASKET_MEMBERS),
    "basket_base_prices": (jobs.basket_base_prices, sql.BASKET_BASE_PRICES),
    "basket_relatives": (jobs.basket_relatives, sql.BASKET_RELATIVES),
    "basket_category_index": (jobs.basket_category_index, sql.BASKET_CATEGORY_INDEX),
    "read_dated_price_files": (jobs.read_dated_price_files, sql.READ_DATED_PRICE_FILES),
    "index_comparison": (jobs.index_comparison, sql.INDEX_COMPARISON),
    "category_ancestry": (jobs.category_ancestry, sql.CATEGORY_ANCESTRY),
    "category_price_elasticity": (jobs.category_price_elasticity, sql.CATEGORY_PRICE_ELASTICITY),
    "conform_quotes": (jobs.conform_quotes, sql.CONFORM_QUOTES),
    "clean_quotes_basic": (jobs.clean_quotes_basic, sql.CLEAN_QUOTES_BASIC),
    "sku_daily_basic": (jobs.sku_daily_basic, sql.SKU_DAILY_BASIC),
    "select_date_range": (jobs.select_date_range, sql.SELECT_DATE_RANGE),
    "normalize_dates": (jobs.normalize_dates, sql.NORMALIZE_DATES),
    "basket_index": (jobs.basket_overall_index, sql.BASKET_INDEX),
    "quarantine_rejected_quotes": (jobs.quarantine_rejected_quotes, sql.QUARANTINE_REJECTED_QUOTES),
    "sku_price_dispersion": (jobs.sku_price_dispersion, sql.SKU_PRICE_DISPERSION),
    "platform_price_gap": (jobs.platform_price_gap, sql.PLATFORM_PRICE_GAP),
    "write_daily_partitions": (jobs.write_daily_partitions, sql.WRITE_DAILY_PARTITIONS),
    "write_summary_csv": (jobs.write_summary_csv, sql.WRITE_SUMMARY_CSV),
    "write_json_records": (jobs.write_json_records, sql.SKU_INDEX),
    "load_monthly_table": (jobs.load_monthly_table, sql.LOAD_MONTHLY_TABLE),
    "warehouse_load_run": (jobs.warehouse_load_run, sql.WAREHOUSE_LOAD_RUN),
    "layer_counts": (jobs.layer_counts, sql.LAYER_COUNTS),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder_name):
    if name in ONLY_SF001 and folder_name != "sf0.01":
        pytest.skip("checked on the regular tables")
    from tests.conftest import table_folder

    folder = table_folder(folder_name)
    job, statement = CASES[name]
    actual = job(spark, folder).collect()
    expected = duckdb_rows(folder, statement)
    assert_same_rows(actual, expected)
