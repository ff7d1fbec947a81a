"""Streams whose rows come without a collection time, after their day has closed, or twice."""

from __future__ import annotations

import datetime as dt

import pytest

from pricetide import schemas
from pricetide.operators import cleaning, quality, summaries
from pricetide.streaming import quotes as streaming
from tests.conftest import assert_same_rows


def quote(number, day, shop="SHOP_XH_00001", collected=None, price=10.0, sku="SKU000000001"):
    time = collected and dt.datetime.fromisoformat(f"{collected}T08:00:00")
    return (number, day, sku, "P1", "a name", "c", "c/1", "b", "p", shop, price, 1, 0, time)


@pytest.fixture
def batches(spark):
    """Made-up arrivals: the third holds late rows without time, one new and one repeated."""
    arrivals = [
        [quote(1, "2024-03-01", collected="2024-03-01"), quote(2, "2024-3-1", "SHOP_XH_00002", "2024-03-02", 12.0)],
        [quote(3, "2024-03-05", collected="2024-03-05"), quote(4, "2024-03-01", "SHOP_XH_00003", "2024-03-05")],
        [quote(5, "2024-03-01", price=11.0), quote(6, "2024-03-01", "SHOP_XH_00004", price=20.0),
         quote(7, "", collected="2024-03-06"), quote(8, "2024-03-05", "SHOP_XH_00002", price=float("nan"))],
    ]
    return [spark.createDataFrame(rows, schemas.PRICE_QUOTES) for rows in arrivals]


def on_time_rows(batches):
    return batches[0].union(batches[1]).union(batches[2]).filter(streaming.on_time())


def test_clean_stream_reopens_days_and_survives_replays(spark, batches, tmp_path):
    handler = streaming.DayClosingCleaner(str(tmp_path))
    for number in (0, 1, 1, 2, 2):
        handler(batches[number], number)
        if number == 1:
            first_day = streaming.clean_stream_output(spark, str(tmp_path)).collect()
            assert sorted(row.quote_id for row in first_day) == [1, 2]
    streaming.DayClosingCleaner(str(tmp_path)).close_days(spark)
    expected = cleaning.clean_quotes(on_time_rows(batches))
    assert sorted(row.quote_id for row in expected.collect()) == [1, 2, 3, 6]
    assert_same_rows(streaming.clean_stream_output(spark, str(tmp_path)).collect(), expected.collect())
    summary = streaming.sku_daily_stream_output(spark, str(tmp_path))
    assert_same_rows(summary.collect(), summaries.sku_daily(expected).collect())


def test_dedupe_stream_knows_listings_of_closed_days(spark, batches, tmp_path):
    handler = streaming.ListingDeduper(str(tmp_path))
    for number in (0, 1, 1, 2, 2):
        handler(batches[number], number)
    found = streaming.dedupe_stream_output(spark, str(tmp_path)).collect()
    assert_same_rows(found, cleaning.dedupe_quotes(on_time_rows(batches)).collect())
    assert sorted(row.quote_id for row in found) == [1, 2, 3, 6, 8]


def test_audit_counts_columns_that_the_table_lacks(batches):
    found = quality.audit_quotes(batches[2].drop("brand", "sales"), "2024-03-01", "2024-03-31", ["c"], ["p"])
    counts = {row.rule: row.violations for row in found.collect()}
    assert (counts["required_columns"], counts["sales_missing"], counts["price_missing"]) == (2, 4, 1)
