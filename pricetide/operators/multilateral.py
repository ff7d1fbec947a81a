"""A price index free of chain drift, from all pairs of weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weekly_multilateral_index(clean: DataFrame) -> DataFrame:
    """Per week (its Monday): ``skus`` sold and the ``index`` against the first week, 100.

    Any two weeks are compared over the SKUs that both sold, each weighted by the mean of its
    turnover shares in them (a Törnqvist comparison). The index goes from the first week to another by
    way of every week in turn and takes the geometric mean, so it doesn't depend on a chain of
    neighbouring weeks, and a SKU counts in all weeks that have it. Weeks without sales are absent. If
    two weeks share no SKU, all indices are null.

    A SKU is paired only with itself in other weeks, and a pair of weeks adds up to four sums.
    """
    week = F.date_trunc("week", "date").cast("date").alias("week")
    turnover = F.sum(F.col("price") * F.col("sales")).alias("turnover")
    sold = clean.groupBy(week, "sku_id").agg(F.sum("sales").alias("units"), turnover).where("units > 0")
    sold = sold.withColumn("log_price", F.ln(F.col("turnover") / F.col("units"))).drop("units").checkpoint()
    later = sold.select("sku_id", *[F.col(c).alias(f"later_{c}") for c in ("week", "turnover", "log_price")])
    change = F.col("later_log_price") - F.col("log_price")

    def share_weighted(value: str) -> F.Column:
        return F.sum(F.col(value) * change) / F.sum(value)

    pairs = (
        sold.join(later, "sku_id")
        .where("week < later_week")
        .groupBy("week", "later_week")
        .agg(((share_weighted("turnover") + share_weighted("later_turnover")) / 2).alias("step"))
    )
    # From here on there is one row per pair of weeks, whatever the number of quotes.
    steps = pairs.select(F.col("later_week").alias("week"), "step").unionAll(pairs.select("week", -F.col("step")))
    reached = steps.groupBy("week").agg(F.sum("step").alias("total"), F.count("*").alias("others"))
    weeks = sold.groupBy("week").agg(F.count("*").alias("skus")).join(reached, "week", "left")
    first = F.min_by(F.coalesce("total", F.lit(0.0)), "week").alias("first")
    whole = weeks.agg(F.count("*").alias("weeks"), F.coalesce(F.sum("others"), F.lit(0)).alias("compared"), first)
    mean = (F.coalesce("total", F.lit(0.0)) - F.col("first")) / F.col("weeks")
    index = F.when(F.col("compared") == F.col("weeks") * (F.col("weeks") - 1), 100 * F.exp(mean))
    return weeks.join(F.broadcast(whole)).select("week", "skus", index.alias("index"))
