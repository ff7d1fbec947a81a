"""Incremental maintenance of the stored daily summaries.

Each summary row depends only on quotes of its own quote day (and SKU), so new
days can be appended and late quotes merged by rewriting just the affected
day partitions.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.dates import parse_quote_day
from pricetide.operators import cleaning, summaries
from pricetide.plans.layers import layer_path, read_layer, read_summary, stored_days
from pricetide.schemas import SKU_DAILY
from pricetide.sinks.files import clear_days, write_daily_partitions
from pricetide.storage import stored


def write_summaries(sku: DataFrame, cat: DataFrame, ovr: DataFrame, root: str) -> None:
    """Replace the days present in each summary's day-partitioned history."""
    for name, df in (("sku_daily", sku), ("category_daily", cat), ("overall_daily", ovr)):
        write_daily_partitions(df, layer_path(root, name), fmt="parquet")


def append_new_days(
    spark: SparkSession, raw: DataFrame, root: str, cutoff: str | dt.date
) -> DataFrame:
    """Summarise quote days on or after ``cutoff`` and add them to the history.

    Days already stored before the cutoff are not rewritten; a day that is
    already stored on or after it is replaced rather than added twice.
    Returns the SKU history.
    """
    new = raw.filter(parse_quote_day("date") >= F.lit(cutoff).cast("date"))
    sku = stored(summaries.sku_daily(cleaning.clean_quotes(new)), "new_days")
    write_summaries(sku, summaries.category_daily(sku), summaries.overall_daily(sku), root)
    return read_summary(spark, root, "sku_daily")


def is_late() -> Column:
    """Whether a quote was collected on a calendar day after its quote day; never null."""
    day = parse_quote_day("date")
    return day.isNotNull() & F.col("collect_time").isNotNull() & (F.to_date("collect_time") > day)


def late_rows(raw: DataFrame) -> DataFrame:
    """Quotes collected on a calendar day after their quote day."""
    return raw.filter(is_late())


def merge_late_quotes(
    spark: SparkSession, raw: DataFrame, root: str, scratch: str
) -> DataFrame:
    """Upsert late-arriving quotes into the stored SKU-day summary.

    For every (quote day, SKU) with a late quote, the stored rows are replaced
    by rows recomputed from all of that SKU-day's quotes (cleaning is local to
    a SKU-day, so the recompute is exact); rows whose key no longer arises are
    dropped and every other row stays. Only affected day partitions are
    rewritten, staged under ``scratch`` first because a table cannot be read
    and overwritten by the same job. Merging the same rows again changes
    nothing. Returns the merged SKU summary.
    """
    affected = late_rows(raw).select(parse_quote_day("date").alias("date"), "sku_id").distinct()
    quotes = raw.withColumn("_day", parse_quote_day("date")).join(
        affected.withColumnRenamed("date", "_day"), ["_day", "sku_id"], "left_semi"
    ).drop("_day")
    recomputed = summaries.sku_daily(cleaning.clean_quotes(quotes))
    days = {row[0] for row in affected.select("date").distinct().collect()}
    stored = read_layer(spark, root, "sku_daily", SKU_DAILY, "parquet", keep_dt=True)
    kept = stored.where(F.col("dt").isin(days)).drop("dt").join(affected, ["date", "sku_id"], "left_anti")
    merged_days = kept.unionByName(recomputed)
    staging = posixpath.join(scratch, "sku_daily_merge")
    write_daily_partitions(merged_days, staging, fmt="parquet")
    staged = read_layer(spark, scratch, "sku_daily_merge", SKU_DAILY, "parquet")
    write_daily_partitions(staged, layer_path(root, "sku_daily"), fmt="parquet")
    emptied = (days & stored_days(spark, root, "sku_daily")) - stored_days(spark, scratch, "sku_daily_merge")
    clear_days(spark, layer_path(root, "sku_daily"), emptied, SKU_DAILY, fmt="parquet")
    return read_summary(spark, root, "sku_daily")

