"""Price differences across shops and marketplaces for the same SKU and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.dates import parse_quote_day
from pricetide.functions.numeric import exact_mean, r2, r2_exact_mean


def sku_price_dispersion(clean: DataFrame) -> DataFrame:
    """Per SKU-day: how far shop prices spread.

    ``quotes`` and ``shops`` count the clean quotes and distinct shops;
    ``spread_ratio`` is the highest over the lowest price and ``cv`` the
    population standard deviation over the mean (0 for a single quote). All
    are partial aggregates, so the busiest SKU costs one small buffer per task.
    """
    return clean.groupBy("date", "sku_id").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.countDistinct("shop_id").alias("shops"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.try_divide(F.max("price"), F.min("price")).alias("spread_ratio"),
        F.try_divide(F.stddev_pop("price"), F.avg("price")).alias("cv"),
    )


def platform_price_gap(clean: DataFrame) -> DataFrame:
    """Per SKU-day and platform: the platform's mean price against the market.

    ``platform_price`` is the exact mean of the platform's clean quotes,
    ``market_price`` the unweighted mean of the platform means of that SKU-day,
    and ``gap_pct = r2((platform_price / market_price - 1) × 100)``. The window
    runs over the aggregated rows, at most one per platform.
    """
    per_platform = clean.groupBy("date", "sku_id", "platform").agg(
        exact_mean("price").alias("platform_price"), F.count(F.lit(1)).alias("quotes")
    )
    market = F.avg("platform_price").over(Window.partitionBy("date", "sku_id"))
    return per_platform.withColumn("market_price", market).withColumn(
        "gap_pct", r2((F.try_divide(F.col("platform_price"), F.col("market_price")) - 1) * 100)
    )


def promo_discount_check(clean: DataFrame, days: int = 30) -> DataFrame:
    """Each SKU's promotion days: the day's price against the lowest of the ``days`` before.

    The price is the exact mean of the SKU's clean quotes that day, and a day counts as promotion
    if any of them is marked so. ``genuine`` tells whether the price is below ``prior_low``;
    without a quote in the days before, both and ``discount_pct`` are null. The window runs over
    one row per SKU and day.
    """
    daily = clean.groupBy("sku_id", "date").agg(
        r2_exact_mean("price").alias("price"),
        F.coalesce(F.max(F.col("is_promo") == 1), F.lit(False)).alias("_promo"),
    )
    before = Window.partitionBy("sku_id").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    return (
        daily.withColumn("prior_low", F.min("price").over(before))
        .filter("_promo")
        .select(
            "sku_id",
            "date",
            "price",
            "prior_low",
            ((1 - F.try_divide("price", "prior_low")) * 100).alias("discount_pct"),
            (F.col("price") < F.col("prior_low")).alias("genuine"),
        )
    )


def sku_master(raw: DataFrame) -> DataFrame:
    """One master record per SKU from all raw quotes, re-delivered copies counted once.

    Each attribute is the SKU's most frequent value on its own, ties to the first in code point
    order. Names are compared without white space at their ends; ``name_variants`` counts them as
    stored. Aggregates hold one count per distinct value, so a SKU with very many quotes is cheap.
    """
    name = F.regexp_replace("product_name", r"(?U)^\s+|\s+\z", "")
    once = raw.dropDuplicates(["quote_id"]).withColumns(
        {
            "_name": F.when(name != "", name),
            "_stored": F.when(F.col("product_name") != "", F.col("product_name")),
            "_day": parse_quote_day("date"),
        }
    )
    return once.groupBy("sku_id").agg(
        F.mode("product_id", True).alias("product_id"),
        F.mode("_name", True).alias("product_name"),
        *[F.mode(c, True).alias(c) for c in ("category_l1", "category_l2", "brand")],
        F.countDistinct("_stored").alias("name_variants"),
        F.min("_day").alias("first_date"),
        F.max("_day").alias("last_date"),
        F.count("*").alias("quotes"),
    )
