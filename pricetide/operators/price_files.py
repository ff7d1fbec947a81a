"""Checks of the daily basket price files before an index run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.operators.basket import basket_members

COUNTS = ["rows", "products", "repeated_products", "missing_prices", "bad_prices", "unknown_products"]


def audit_price_files(prices: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per price file, and one for each calendar day between the first and last without a file.

    ``date`` is the day in the file's name, null if the name has no valid one. ``missing_prices`` are
    null, ``bad_prices`` zero or less; ``unknown_products`` are not in the product master;
    ``absent_products`` belong to the basket but have no row in the file.
    """
    known = products.select("product_id").distinct().withColumn("known", F.lit(1))
    members = basket_members(products, categories).select("product_id").distinct().withColumn("member", F.lit(1))
    listed = known.join(members, "product_id", "left")
    of_product = prices.groupBy("file_name", "product_id").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("price").isNull() | F.isnan("price")).alias("missing"),
        F.count_if((F.col("price") <= 0) & ~F.isnan("price")).alias("bad"),
    )
    files = (
        of_product.join(listed, "product_id", "left")
        .groupBy("file_name")
        .agg(
            F.sum("rows").alias("rows"),
            F.count("product_id").alias("products"),
            F.count_if(F.col("rows") > 1).alias("repeated_products"),
            F.sum("missing").alias("missing_prices"),
            F.sum("bad").alias("bad_prices"),
            F.count_if(F.col("known").isNull()).alias("unknown_products"),
            F.count("member").alias("present"),
        )
        .withColumn("date", F.try_to_date(F.regexp_extract("file_name", r"^daily_prices_([0-9]{8})\.csv$", 1), "yyyyMMdd"))
        .checkpoint()
    )
    days = files.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first is not null")
    missing = (
        days.select(F.explode(F.sequence("first", "last")).alias("date"))
        .join(files.select("date"), "date", "left_anti")
        .select(
            F.concat(F.lit("daily_prices_"), F.date_format("date", "yyyyMMdd"), F.lit(".csv")).alias("file_name"),
            *[F.lit(0).cast("bigint").alias(c) for c in [*COUNTS, "present"]],
            "date",
        )
    )
    basket = members.agg(F.count("*").alias("basket"))
    every = files.unionByName(missing).join(F.broadcast(basket))
    return every.select("file_name", "date", *COUNTS, (F.col("basket") - F.col("present")).alias("absent_products"))
