"""Published reports and dashboard views over the summaries and indices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.dates import day_type, month_key


def daily_report(oi: DataFrame, ovr: DataFrame) -> DataFrame:
    """Overall index and change beside the day's SKU count, sales and mean price.

    One row per index date; the totals are null when the day has no summary.
    Field names are camelCase, as the report feed publishes them.
    """
    totals = ovr.select("date", "total_skus", "total_sales", "avg_price")
    return oi.join(totals, "date", "left").select(
        "date",
        F.col("index").alias("overallIndex"),
        F.col("change_pct").alias("changePct"),
        F.col("total_skus").alias("totalSkus"),
        F.col("total_sales").alias("totalSales"),
        F.col("avg_price").alias("avgPrice"),
    )


def category_daily_report(ci: DataFrame, cat: DataFrame) -> DataFrame:
    """Per category and day: index and change beside SKU count, sales and mean price."""
    totals = cat.select("date", "category", "sku_count", "total_sales", "avg_price")
    return ci.join(totals, ["date", "category"], "left").select(
        "date", "category", "index", "change_pct", "sku_count", "total_sales", "avg_price"
    )


def index_long(oi: DataFrame, ci: DataFrame, si: DataFrame) -> DataFrame:
    """All three index levels in one long table keyed by level and member."""
    overall = oi.select(
        "date",
        F.lit("overall").alias("index_type"),
        F.lit("ALL").alias("dimension_value"),
        F.col("index").alias("index_value"),
        "change_pct",
        F.lit(100.0).alias("base_value"),
    )
    category = ci.select(
        "date",
        F.lit("category").alias("index_type"),
        F.col("category").alias("dimension_value"),
        F.col("index").alias("index_value"),
        "change_pct",
        F.lit(100.0).alias("base_value"),
    )
    sku = si.select(
        "date",
        F.lit("sku").alias("index_type"),
        F.col("sku_id").alias("dimension_value"),
        F.col("index").alias("index_value"),
        "change_pct",
        F.col("base_price").alias("base_value"),
    )
    return overall.unionByName(category).unionByName(sku)


def index_range(series: DataFrame, value: str = "index") -> DataFrame:
    """Days, lowest and highest value of an index series."""
    return series.agg(
        F.count(F.lit(1)).alias("days"),
        F.min(value).alias("min_index"),
        F.max(value).alias("max_index"),
    )


def overview(ovr: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` earliest days of the market summary."""
    return ovr.orderBy("date").limit(n).select(
        "date", "avg_price", "total_sales", "total_skus", "total_records"
    )


def category_overview(cat: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` category-days in order of date, then category."""
    return cat.orderBy("date", "category").limit(n).select(
        "date", "category", "avg_price", "total_sales"
    )


def top_sku_days(sku: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` SKU-days with the highest sales."""
    return sku.orderBy(
        F.col("total_sales").desc(), "date", "sku_id", "product_name"
    ).limit(n).select("date", "sku_id", "product_name", "avg_price", "total_sales")


def index_trend(long: DataFrame) -> DataFrame:
    """The overall series in date order, as charted."""
    return (
        long.filter(F.col("index_type") == "overall")
        .select("date", "index_value", "change_pct")
        .orderBy("date")
    )


def category_ranking(long: DataFrame, day: str | dt.date, n: int = 10) -> DataFrame:
    """One day's ``n`` categories with the largest index change."""
    return (
        long.filter((F.col("index_type") == "category") & (F.col("date") == F.lit(day).cast("date")))
        .orderBy(F.col("change_pct").desc(), "dimension_value")
        .limit(n)
        .select("dimension_value", "index_value", "change_pct")
    )


def category_top_skus(sku: DataFrame, category: str, day: str | dt.date, n: int = 20) -> DataFrame:
    """One category-day's ``n`` best-selling SKU rows."""
    return (
        sku.filter((F.col("category_l1") == category) & (F.col("date") == F.lit(day).cast("date")))
        .orderBy(F.col("total_sales").desc(), "sku_id", "product_name")
        .limit(n)
        .select("date", "sku_id", "product_name", "avg_price", "total_sales")
    )


def sku_index_trend(long: DataFrame, sku_id: str) -> DataFrame:
    """One SKU's rows of the long index table."""
    return long.filter(
        (F.col("index_type") == "sku") & (F.col("dimension_value") == sku_id)
    ).select("date", "index_value", "change_pct", "base_value")


def monthly_index_summary(oi: DataFrame) -> DataFrame:
    """Per month: days, first, last, lowest and highest index."""
    by_month = oi.withColumn("month", month_key("date"))
    return by_month.groupBy("month").agg(
        F.count(F.lit(1)).alias("days"),
        F.min_by("index", "date").alias("first_index"),
        F.max_by("index", "date").alias("last_index"),
        F.min("index").alias("min_index"),
        F.max("index").alias("max_index"),
    )


def promo_day_summary(ovr: DataFrame, oi: DataFrame) -> DataFrame:
    """Promotion days, weekends and ordinary days compared."""
    days = ovr.select("date", "total_sales", "avg_price").join(
        oi.select("date", "index"), "date", "left"
    )
    return (
        days.withColumn("day_type", day_type("date"))
        .groupBy("day_type")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.avg("index").alias("mean_index"),
            F.avg(F.col("total_sales").cast("double")).alias("mean_sales"),
            F.avg("avg_price").alias("mean_price"),
        )
    )


def calendar_of(df: DataFrame, day: str = "date") -> DataFrame:
    """Date dimension spanning the days of ``df``: every calendar day from its
    first to its last day, with ISO text, day number and weekday flags."""
    bounds = df.agg(F.min(day).alias("_s"), F.max(day).alias("_e"))
    days = bounds.filter(F.col("_s").isNotNull()).select(
        "_s", F.explode(F.sequence("_s", "_e")).alias("date")
    )
    return days.select(
        "date",
        F.date_format("date", "yyyy-MM-dd").alias("iso"),
        F.datediff("date", "_s").alias("day_number"),
        F.weekday("date").isin(5, 6).alias("is_weekend"),
        F.weekday("date").isin(2, 4).alias("is_promo_day"),
    )


def summaries_long(sku: DataFrame, cat: DataFrame, ovr: DataFrame) -> DataFrame:
    """The three daily summaries stacked under a level column."""
    cols = ["avg_price", "total_sales", "min_price", "max_price"]
    return (
        sku.select("date", F.lit("sku").alias("level"), F.col("sku_id").alias("member"), "product_name", *cols)
        .unionByName(
            cat.select("date", F.lit("category").alias("level"), F.col("category").alias("member"),
                       F.lit(None).cast("string").alias("product_name"), *cols)
        )
        .unionByName(
            ovr.select("date", F.lit("overall").alias("level"), F.lit("ALL").alias("member"),
                       F.lit(None).cast("string").alias("product_name"), *cols)
        )
    )


def calendar(start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Inclusive date dimension; empty when ``start > end``.

    Built from a one-row frame, so it needs an active session.
    """
    from pyspark.sql import SparkSession

    spark = SparkSession.active()
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    days = spark.range(1).select(
        F.explode(F.when(s <= e, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))).alias("date")
    )
    return days.select(
        "date",
        F.date_format("date", "yyyy-MM-dd").alias("iso"),
        F.datediff("date", s).alias("day_number"),
        F.weekday("date").isin(5, 6).alias("is_weekend"),
        F.weekday("date").isin(2, 4).alias("is_promo_day"),
    )
