"""Least-squares models and scores fitted with Spark aggregates.

Every fit reduces its rows to a handful of sums per group (a partial
aggregate, combined map-side) and solves the normal equations in column
expressions, so no group is ever gathered in one place.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.dates import is_promo_day, is_weekend, parse_quote_day
from pricetide.operators.cleaning import group_statistics, price_ok, valid_quotes

MIN_FIT_ROWS = 3


def category_price_elasticity(sku: DataFrame) -> DataFrame:
    """Per top category: OLS of ln(total_sales) on ln(avg_price).

    ``slope`` is the price elasticity of sales; slope, intercept and fit_r2
    are null with fewer than three rows or no price variation.
    """
    rows = sku.filter((F.col("total_sales") > 0) & (F.col("avg_price") > 0)).select(
        "category_l1",
        F.ln("avg_price").alias("x"),
        F.ln(F.col("total_sales").cast("double")).alias("y"),
    )
    fit = rows.groupBy("category_l1").agg(
        F.count(F.lit(1)).alias("rows"),
        F.regr_slope("y", "x").alias("_slope"),
        F.regr_intercept("y", "x").alias("_intercept"),
        F.regr_r2("y", "x").alias("_r2"),
        F.var_pop("x").alias("_vx"),
    )
    ok = (F.col("rows") >= MIN_FIT_ROWS) & (F.col("_vx") > 0)
    return fit.select(
        "category_l1",
        "rows",
        F.when(ok, F.col("_slope")).alias("slope"),
        F.when(ok, F.col("_intercept")).alias("intercept"),
        F.when(ok, F.col("_r2")).alias("fit_r2"),
    )


def _det3(a, b, c, d, e, f, g, h, i):
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def promo_uplift_model(sku: DataFrame) -> DataFrame:
    """Per top category: OLS ln(total_sales) = b0 + b_promo·promo + b_weekend·weekend.

    The 3×3 normal equations are built from nine sums and solved by Cramer's
    rule; coefficients are null when the design is singular.
    """
    rows = sku.filter(F.col("total_sales") > 0).select(
        "category_l1",
        F.ln(F.col("total_sales").cast("double")).alias("y"),
        is_promo_day("date").cast("double").alias("p"),
        is_weekend("date").cast("double").alias("w"),
    )
    s = rows.groupBy("category_l1").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("p").alias("sp"),
        F.sum("w").alias("sw"),
        F.sum(F.col("p") * F.col("p")).alias("spp"),
        F.sum(F.col("w") * F.col("w")).alias("sww"),
        F.sum(F.col("p") * F.col("w")).alias("spw"),
        F.sum("y").alias("sy"),
        F.sum(F.col("p") * F.col("y")).alias("spy"),
        F.sum(F.col("w") * F.col("y")).alias("swy"),
    )
    n = F.col("rows").cast("double")
    sp, sw, spp, sww, spw = (F.col(c) for c in ("sp", "sw", "spp", "sww", "spw"))
    sy, spy, swy = F.col("sy"), F.col("spy"), F.col("swy")
    det = _det3(n, sp, sw, sp, spp, spw, sw, spw, sww)
    singular = F.abs(det) <= F.lit(1e-9) * F.greatest(n * n * n, F.lit(1.0))
    b0 = _det3(sy, sp, sw, spy, spp, spw, swy, spw, sww) / det
    bp = _det3(n, sy, sw, sp, spy, spw, sw, swy, sww) / det
    bw = _det3(n, sp, sy, sp, spp, spy, sw, spw, swy) / det
    return s.select(
        "category_l1",
        "rows",
        F.when(~singular, b0).alias("b0"),
        F.when(~singular, bp).alias("b_promo"),
        F.when(~singular, bw).alias("b_weekend"),
        F.when(~singular, F.exp(bp) - 1).alias("uplift_promo"),
    )


def overall_index_forecast(oi: DataFrame, horizon: int = 7) -> DataFrame:
    """Forecast the overall index ``horizon`` days past its last date.

    Model: a linear trend in the day number fitted by least squares, plus the
    mean residual of the day's type (promotion day, weekend, ordinary day).
    The band is ± 1.96 × the residual standard deviation of that type. The
    series has one row per day, so the fit is a single small aggregate.
    """
    from pricetide.functions.dates import day_type

    whole = Window.partitionBy()
    first = F.min("date").over(whole)
    hist = oi.filter(F.col("index").isNotNull()).select(
        "date", "index", day_type("date").alias("day_type")
    ).withColumn("t", F.datediff("date", first).cast("double"))
    fitted = hist.select(
        "date",
        "index",
        "day_type",
        "t",
        F.coalesce(F.regr_slope("index", "t").over(whole), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept("index", "t").over(whole), F.avg("index").over(whole)).alias("intercept"),
        F.min("date").over(whole).alias("first_date"),
        F.max("date").over(whole).alias("last_date"),
    ).withColumn("r", F.col("index") - (F.col("intercept") + F.col("slope") * F.col("t")))
    offsets = fitted.groupBy("day_type").agg(
        F.avg("r").alias("offset"), F.coalesce(F.stddev_samp("r"), F.lit(0.0)).alias("sd")
    )
    last = fitted.filter(F.col("date") == F.col("last_date")).limit(1)
    future = last.select(
        "slope",
        "intercept",
        "first_date",
        F.explode(F.sequence(F.date_add("last_date", 1), F.date_add("last_date", horizon))).alias("date"),
    ).withColumn("day_type", day_type("date"))
    t = F.datediff("date", "first_date").cast("double")
    point = F.col("intercept") + F.col("slope") * t + F.coalesce("offset", F.lit(0.0))
    return future.join(F.broadcast(offsets), "day_type", "left").select(
        "date",
        "day_type",
        point.alias("forecast"),
        (point - 1.96 * F.coalesce("sd", F.lit(0.0))).alias("lower"),
        (point + 1.96 * F.coalesce("sd", F.lit(0.0))).alias("upper"),
    )


ANOMALY_THRESHOLD = 3.5
# Quantile sketch accuracy for medians used in scoring.
SCORE_ACCURACY = 1_000
# Smallest spread used as a unit, on the log scale (about 5 % in price).
MIN_SPREAD = 0.05
# A shop's own median counts as its habit once it has this many quotes of the SKU.
MIN_HABIT_QUOTES = 3


def quote_anomaly_scores(raw: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Robust price-anomaly score of every raw quote.

    Two reference prices on the log scale: the SKU-day median (today's market
    for the SKU) and the shop's own median for the SKU over all days (its
    habit, once the shop has ``MIN_HABIT_QUOTES`` quotes of it). A quote is
    unusual only when it departs from both, so the score is the smaller
    absolute log deviation, in units of the SKU's typical spread across shops
    (1.4826 × the median absolute deviation of the shops' prices from the
    SKU-day median, at least ``MIN_SPREAD`` and at most ``ln(10) / threshold``,
    so a quote ten times today's market is always flagged). Unlike the fixed
    ten-times rule, a shop that always prices high or a market-wide promotion
    does not score, while a quote far from both does.

    References come from quotes that pass cleaning rules 1-4. A quote without
    a positive price, a valid day or a SKU-day reference has a null score and
    is no anomaly. Medians and spreads come from quantile sketches.
    """

    def med(c):
        return F.percentile_approx(c, 0.5, SCORE_ACCURACY)

    valid = valid_quotes(raw).withColumn("_lp", F.ln("price"))
    market = ["date", "sku_id"]
    habit = ["sku_id", "platform", "shop_id"]
    day_medians = group_statistics(valid, market, _day_med=med("_lp"))
    spread = group_statistics(
        valid.join(day_medians, market), ["sku_id"], _mad=med(F.abs(F.col("_lp") - F.col("_day_med")))
    )
    # One row per SKU-day, so the join on the SKU alone meets at most a calendar of rows per SKU.
    days = day_medians.join(spread, "sku_id")
    shops = group_statistics(
        valid, habit, _shop_med=F.when(F.count("*") >= MIN_HABIT_QUOTES, med("_lp"))
    )
    priced = raw.withColumns({"date": parse_quote_day("date"), "_lp": F.when(price_ok(), F.ln("price"))})
    scored = priced.join(days, market, "left").join(shops, habit, "left")
    # Anything ten times today's market always scores above the threshold.
    most = F.lit(math.log(10.0) / threshold)
    scale = F.least(F.greatest(F.col("_mad") * 1.4826, F.lit(MIN_SPREAD)), most)
    dev_day, dev_shop = (F.abs(F.col("_lp") - F.col(c)) for c in ("_day_med", "_shop_med"))
    score = F.when(dev_day.isNotNull(), F.least(dev_day, dev_shop) / scale)
    return scored.select(
        "quote_id",
        "date",
        "sku_id",
        "platform",
        "shop_id",
        "price",
        F.exp("_day_med").alias("day_median"),
        F.exp("_shop_med").alias("shop_median"),
        score.alias("score"),
        F.coalesce(score > threshold, F.lit(False)).alias("is_anomaly"),
    )
