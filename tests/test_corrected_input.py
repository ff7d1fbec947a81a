"""Corrected input: values stay as stored, and days that became empty leave the layers."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from pricetide.operators import cleaning, summaries
from pricetide.plans import incremental, sales_weighted
from pricetide.sinks.files import write_daily_partitions
from tests.quotes import quotes

FIRST, SECOND = "2024-03-01", "2024-03-02"


def test_day_text_with_a_line_break_is_no_day(spark):
    rows = cleaning.normalize_dates(quotes(spark, [{"date": FIRST + "\n"}, {"date": FIRST}]))
    assert [r.valid for r in rows.orderBy("quote_id").collect()] == [False, True]


def test_nan_prices_stay_as_stored(spark):
    raw = quotes(spark, [{}]).withColumn("price", F.lit(float("nan")))
    for kept in (cleaning.quarantine_rejected_quotes(raw), cleaning.dedupe_quotes(raw)):
        assert math.isnan(kept.first().price)
    assert cleaning.clean_quotes(raw).count() == 0


def test_rerun_removes_a_day_whose_quotes_became_invalid(spark, tmp_path):
    raw = quotes(spark, [{"date": FIRST}, {"date": SECOND}])
    root = str(tmp_path)
    sales_weighted.run_sales_weighted(spark, raw, root, FIRST)
    corrected = raw.withColumn("price", F.when(F.col("date") == FIRST, F.col("price")))
    again = sales_weighted.rerun_selected_days(spark, corrected, root, SECOND, SECOND, FIRST)
    assert [str(r.date) for r in again.report.collect()] == [FIRST]


def test_merge_removes_a_day_that_became_empty(spark, tmp_path):
    late = dt.datetime(2024, 3, 5)
    raw = quotes(spark, [{"date": FIRST}, {"date": SECOND, "collect_time": late}])
    root = str(tmp_path / "store")
    write_daily_partitions(
        summaries.sku_daily(cleaning.clean_quotes(raw)), f"{root}/sku_daily", fmt="parquet"
    )
    corrected = raw.withColumn("sales", F.when(F.col("date") == FIRST, F.col("sales")))
    merged = incremental.merge_late_quotes(spark, corrected, root, str(tmp_path / "scratch"))
    assert [str(r.date) for r in merged.collect()] == [FIRST]
