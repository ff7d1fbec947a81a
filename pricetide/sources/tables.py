"""Parquet readers with explicit schemas.

Columns are bound by name through the declared schema (no inference), NaN
prices become null on entry, and the scan stays lazy so Catalyst can prune
columns and push filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide import schemas
from pricetide.functions.numeric import nan_to_null


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema when known."""
    reader = spark.read
    schema = schemas.TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_price_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Raw quotes as delivered; ``price`` NaN is turned into null."""
    df = read_table(spark, folder, "price_quotes")
    return df.withColumn("price", nan_to_null("price"))


def read_basket_categories(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "basket_categories").withColumn(
        "weight", nan_to_null("weight")
    )


def read_basket_products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "basket_products").withColumn(
        "weight", nan_to_null("weight")
    )


def read_basket_prices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "basket_prices").withColumn(
        "price", nan_to_null(F.col("price"))
    )
