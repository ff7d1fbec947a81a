"""Approximate aggregates with bounded per-group memory.

Each uses a mergeable sketch (Greenwald-Khanna quantiles, HyperLogLog++)
that Spark combines map-side, so a hot group costs one sketch, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.operators.cleaning import valid_quotes

# Quantile sketch accuracy: rank error at most rows / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_sku_median_price(raw: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median price per SKU-day over rows passing cleaning rules 1-4."""
    return valid_quotes(raw).groupBy("date", "sku_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("price", 0.5, accuracy).alias("approx_median"),
    )


def approx_distinct_shops(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Quotes and approximate distinct shops per day and platform."""
    return clean.groupBy("date", "platform").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.approx_count_distinct("shop_id", rsd).alias("approx_shops"),
    )


def approx_price_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile prices per top category and day."""
    q = F.percentile_approx("price", [0.1, 0.5, 0.9], accuracy)
    return (
        clean.groupBy("date", "category_l1")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "date",
            "category_l1",
            "rows",
            F.col("_q")[0].alias("p10"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p90"),
        )
    )
