"""Daily summaries of the clean quote layer.

The SKU-day summary is computed from quotes; the category and market
summaries are computed from the SKU summary, as means of SKU means, so a SKU
with many shops weighs the same as one with a single shop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.numeric import exact_mean, r2, r2_exact_mean
from pricetide.schemas import SKU_DAY_KEYS


def sku_daily(clean: DataFrame) -> DataFrame:
    """One row per SKU-day and exact name, brand and categories.

    Rows with a null in any key are left out (names compare exactly, so a
    trailing space gives another row). Prices are rounded half-even to cents.
    """
    keyed = clean.dropna(subset=SKU_DAY_KEYS)
    return keyed.groupBy(*SKU_DAY_KEYS).agg(
        r2_exact_mean("price").alias("avg_price"),
        F.sum("sales").alias("total_sales"),
        F.countDistinct("shop_id").alias("shop_count"),
        F.count(F.lit(1)).alias("record_count"),
        r2(F.min("price")).alias("min_price"),
        r2(F.max("price")).alias("max_price"),
    )


def category_daily(sku: DataFrame) -> DataFrame:
    """One row per date and top category, from the SKU-day summary."""
    return (
        sku.groupBy("date", F.col("category_l1").alias("category"))
        .agg(
            r2_exact_mean("avg_price").alias("avg_price"),
            F.sum("total_sales").alias("total_sales"),
            F.countDistinct("sku_id").alias("sku_count"),
            F.sum("record_count").alias("record_count"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
        )
    )


def overall_daily(sku: DataFrame) -> DataFrame:
    """One row per date over all SKUs, from the SKU-day summary."""
    return sku.groupBy("date").agg(
        r2_exact_mean("avg_price").alias("avg_price"),
        F.sum("total_sales").alias("total_sales"),
        F.countDistinct("sku_id").alias("total_skus"),
        F.sum("record_count").alias("total_records"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )


def summarize(clean: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(sku_daily, category_daily, overall_daily)`` sharing one SKU summary."""
    sku = sku_daily(clean)
    return sku, category_daily(sku), overall_daily(sku)


def sku_daily_basic(basic_clean: DataFrame) -> DataFrame:
    """Warehouse SKU-day summary: unrounded mean price, sales and row count."""
    return basic_clean.groupBy(*SKU_DAY_KEYS).agg(
        exact_mean("price").alias("avg_price"),
        F.sum("sales").alias("total_sales"),
        F.count(F.lit(1)).alias("record_count"),
    )


def quote_totals(clean: DataFrame) -> DataFrame:
    """Reconciliation totals of a quote layer: rows, mean price, total sales."""
    return clean.agg(
        F.count(F.lit(1)).alias("rows"),
        exact_mean("price").alias("avg_price"),
        F.sum("sales").alias("total_sales"),
    )
