"""A restartable day-by-day load.

Every quote day that has been fully stored is recorded in a commit log under
the run folder. A restart processes every day without a commit record in one
batch: dynamic partition overwrite replaces whatever partial output an
interrupted day left behind, and commit records are written only after the
layers of those days are stored. Indices are published only once every day
of the input is committed, so a restart after completion changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pricetide.functions.dates import parse_quote_day
from pricetide.plans.layers import layer_path, read_clean_layer, read_raw_layer, read_summary
from pricetide.plans.sales_weighted import publish_indices, write_layers

COMMITS = "_committed_days"


def committed_days(spark: SparkSession, root: str) -> DataFrame:
    """Quote days recorded as fully stored."""
    try:
        df = spark.read.schema("day date, committed_at timestamp").parquet(layer_path(root, COMMITS))
        df.schema
        return df.select("day")
    except AnalysisException:
        return spark.createDataFrame([], "day date")


def pending_days(spark: SparkSession, raw: DataFrame, root: str) -> list[dt.date]:
    """Quote days of the input without a commit record (a calendar-sized list)."""
    days = raw.select(parse_quote_day("date").alias("day")).filter(F.col("day").isNotNull()).distinct()
    todo = days.join(committed_days(spark, root), "day", "left_anti")
    return sorted(r.day for r in todo.collect())


def commit_days(spark: SparkSession, root: str, days: list[dt.date]) -> None:
    marks = spark.createDataFrame([(d,) for d in days], "day date").withColumn(
        "committed_at", F.current_timestamp()
    )
    marks.write.mode("append").parquet(layer_path(root, COMMITS))


def load_days(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    base_date: str | dt.date,
    *,
    days: list[dt.date] | None = None,
    publish: bool = True,
) -> list[dt.date]:
    """Store the given (default: all pending) quote days, commit them, then publish.

    Returns the days processed by this call. Indices are published only when
    no day of the input remains uncommitted.
    """
    todo = pending_days(spark, raw, root) if days is None else sorted(days)
    if todo:
        selected = F.col("_day").isin([F.lit(d) for d in todo])
        write_layers(spark, raw, root, selected)
        commit_days(spark, root, todo)
    if publish and not pending_days(spark, raw, root):
        publish_indices(spark, root, base_date)
    return todo


def stored_day_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per quote day: rows stored in the raw, clean and SKU-summary layers."""
    raw = read_raw_layer(spark, root).filter(F.col("dt").isNotNull())
    raw_rows = raw.groupBy(F.col("dt").alias("date")).agg(F.count(F.lit(1)).alias("raw_rows"))
    clean_rows = read_clean_layer(spark, root).groupBy("date").agg(F.count(F.lit(1)).alias("clean_rows"))
    sku_days = read_summary(spark, root, "sku_daily").groupBy("date").agg(F.count(F.lit(1)).alias("sku_days"))
    return (
        raw_rows.join(clean_rows, "date", "full")
        .join(sku_days, "date", "full")
        .select(
            "date",
            F.coalesce("raw_rows", F.lit(0)).alias("raw_rows"),
            F.coalesce("clean_rows", F.lit(0)).alias("clean_rows"),
            F.coalesce("sku_days", F.lit(0)).alias("sku_days"),
        )
    )
