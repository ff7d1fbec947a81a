"""Data-quality jobs: rule violation counts, coverage, duplicates, lateness and gaps."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.dates import parse_quote_day
from pricetide.functions.numeric import r2_exact_mean
from pricetide.schemas import LISTING_KEYS

# Columns every raw quote table must have.
REQUIRED_COLUMNS = (
    "date",
    "sku_id",
    "product_name",
    "category_l1",
    "category_l2",
    "brand",
    "platform",
    "price",
    "sales",
)

# Audit rules in report order.
AUDIT_RULES = (
    "date_format",
    "date_range",
    "price_missing",
    "price_not_positive",
    "sales_missing",
    "sales_negative",
    "name_empty",
    "required_columns",
    "null_keys",
    "unknown_category",
    "unknown_platform",
)


def _col_or_null(df: DataFrame, name: str, dtype: str) -> F.Column:
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


def audit_quotes(
    raw: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    known_categories: Sequence[str],
    known_platforms: Sequence[str],
) -> DataFrame:
    """Violations of each data-format rule, one row per rule, in one scan.

    Every row counts, copies included. A column that ``raw`` lacks counts under
    ``required_columns``, and its values as missing.
    """
    date_text = _col_or_null(raw, "date", "string")
    day = parse_quote_day(date_text)
    price = _col_or_null(raw, "price", "double")
    sales = _col_or_null(raw, "sales", "bigint")
    name = _col_or_null(raw, "product_name", "string")
    sku = _col_or_null(raw, "sku_id", "string")
    platform = _col_or_null(raw, "platform", "string")
    category = _col_or_null(raw, "category_l1", "string")
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    missing_columns = sum(1 for c in REQUIRED_COLUMNS if c not in raw.columns)
    checks = {
        "date_format": day.isNull(),
        "date_range": day.isNotNull() & ((day < s) | (day > e)),
        "price_missing": price.isNull() | F.isnan(price),
        "price_not_positive": price <= 0,
        "sales_missing": sales.isNull(),
        "sales_negative": sales < 0,
        "name_empty": name.isNull() | (name == ""),
        "null_keys": date_text.isNull() | sku.isNull() | platform.isNull(),
        "unknown_category": category.isNotNull() & ~category.isin(*known_categories),
        "unknown_platform": platform.isNotNull() & ~platform.isin(*known_platforms),
    }
    counts = raw.agg(
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(rule) for rule, cond in checks.items()]
    ).withColumn("required_columns", F.lit(missing_columns).cast("bigint"))
    stacked = ", ".join(f"'{rule}', `{rule}`" for rule in AUDIT_RULES)
    return counts.selectExpr(f"stack({len(AUDIT_RULES)}, {stacked}) AS (rule, violations)")


def sku_coverage(raw: DataFrame, clean: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Distinct SKUs after cleaning over distinct SKUs before, against a threshold.

    Both counts come from one aggregate over the tagged union of SKU ids.
    """
    tagged = raw.select("sku_id", F.lit(0).alias("_clean")).unionByName(
        clean.select("sku_id", F.lit(1).alias("_clean"))
    )
    counts = tagged.agg(
        F.countDistinct(F.when(F.col("_clean") == 0, F.col("sku_id"))).alias("skus_raw"),
        F.countDistinct(F.when(F.col("_clean") == 1, F.col("sku_id"))).alias("skus_clean"),
    )
    ratio = F.try_divide(F.col("skus_clean").cast("double"), F.col("skus_raw").cast("double"))
    return counts.select(
        "skus_raw", "skus_clean", ratio.alias("ratio"), (ratio >= threshold).alias("passed")
    )


def duplicate_quote_groups(raw: DataFrame) -> DataFrame:
    """Shop listings quoted more than once on a quote day, and the quote kept."""
    parsed = raw.withColumn("date", parse_quote_day("date")).filter(F.col("date").isNotNull())
    return (
        parsed.groupBy(*LISTING_KEYS)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("quote_id").alias("quote_ids"),
            F.min("quote_id").alias("kept_quote_id"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .filter(F.col("rows") > 1)
    )


def late_quote_report(raw: DataFrame) -> DataFrame:
    """Quotes collected on a later calendar day than their quote day, by delay."""
    parsed = raw.withColumn("date", parse_quote_day("date")).filter(F.col("date").isNotNull())
    lag = F.datediff(F.to_date("collect_time"), F.col("date"))
    return (
        parsed.filter(F.col("collect_time").isNotNull())
        .withColumn("lag_days", lag.cast("int"))
        .filter(F.col("lag_days") > 0)
        .groupBy("date", "lag_days")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def skus_without_base(sku: DataFrame, base_date: str | dt.date) -> DataFrame:
    """SKUs with no summary row on the base date: their index is null."""
    on_base = (F.col("date") == F.lit(base_date).cast("date")).cast("int")
    return (
        sku.groupBy("sku_id")
        .agg(
            F.max(on_base).alias("_has_base"),
            F.min("date").alias("first_date"),
            F.countDistinct("date").alias("days"),
            F.sum("total_sales").alias("total_sales"),
        )
        .filter(F.col("_has_base") == 0)
        .drop("_has_base")
    )


def _sku_day_span(sku_days: DataFrame) -> DataFrame:
    return sku_days.groupBy("sku_id").agg(
        F.min("date").alias("_first"), F.max("date").alias("_last")
    )


def sku_coverage_gaps(sku: DataFrame) -> DataFrame:
    """Calendar days strictly inside a SKU's observed span with no summary row."""
    days = sku.select("sku_id", "date").distinct()
    span = _sku_day_span(days)
    inside = span.filter(F.datediff("_last", "_first") > 1).select(
        "sku_id",
        F.explode(F.sequence(F.date_add("_first", 1), F.date_sub("_last", 1))).alias("missing_date"),
    )
    return inside.join(
        days.withColumnRenamed("date", "missing_date"), ["sku_id", "missing_date"], "left_anti"
    )


def sku_price_carry_forward(clean: DataFrame) -> DataFrame:
    """Daily price panel per SKU, carrying the last observed price over gaps.

    The observed price of a SKU-day is the cent-rounded exact mean of its
    clean quotes, all names together. Each SKU's window holds one row per day
    of its span.
    """
    observed = clean.groupBy("sku_id", "date").agg(r2_exact_mean("price").alias("_price"))
    span = _sku_day_span(observed)
    panel = span.select(
        "sku_id", F.explode(F.sequence("_first", "_last")).alias("date")
    ).join(observed, ["sku_id", "date"], "left")
    w = Window.partitionBy("sku_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return panel.select(
        "sku_id",
        "date",
        F.last("_price", ignorenulls=True).over(w).alias("price"),
        F.col("_price").isNull().alias("imputed"),
    )
