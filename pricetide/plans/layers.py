"""Folder layout and schemas of the layers a daily run stores."""

from __future__ import annotations

import datetime as dt
import posixpath
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from pricetide import schemas
from pricetide.sinks.files import read_daily_partitions

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.DateType() if f.name == "date" else f.dataType)
        for f in schemas.PRICE_QUOTES.fields
    ]
)
CATEGORY_DAILY_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("category", T.StringType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("total_sales", T.LongType()),
        T.StructField("sku_count", T.LongType()),
        T.StructField("record_count", T.LongType()),
        T.StructField("min_price", T.DoubleType()),
        T.StructField("max_price", T.DoubleType()),
    ]
)
OVERALL_DAILY_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("total_sales", T.LongType()),
        T.StructField("total_skus", T.LongType()),
        T.StructField("total_records", T.LongType()),
        T.StructField("min_price", T.DoubleType()),
        T.StructField("max_price", T.DoubleType()),
    ]
)

SUMMARY_SCHEMAS = {
    "sku_daily": schemas.SKU_DAILY,
    "category_daily": CATEGORY_DAILY_SCHEMA,
    "overall_daily": OVERALL_DAILY_SCHEMA,
}


def layer_path(root: str, *parts: str) -> str:
    return posixpath.join(root, *parts)


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_layer(
    spark: SparkSession,
    root: str,
    name: str,
    schema: T.StructType,
    fmt: str,
    *,
    keep_dt: bool = False,
) -> DataFrame:
    """A stored day-partitioned layer, or an empty frame before its first write.

    With ``keep_dt`` the partition column stays, so filters on it prune folders.
    """
    try:
        df = read_daily_partitions(spark, layer_path(root, name), schema, fmt=fmt)
        df.schema  # resolves the path now, so a missing layer is caught here
        return df if keep_dt else df.drop("dt")
    except AnalysisException:
        empty = _empty(spark, schema)
        return empty.withColumn("dt", F.lit(None).cast("date")) if keep_dt else empty


def stored_days(spark: SparkSession, root: str, name: str) -> set[dt.date]:
    """The quote days that a stored layer has folders for; none of their files is opened."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(layer_path(root, name))
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return set()
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return {dt.date.fromisoformat(n[3:]) for n in names if re.fullmatch(r"dt=\d{4}-\d\d-\d\d", n)}


def read_raw_layer(spark: SparkSession, root: str) -> DataFrame:
    """The stored raw layer with its quote day (``dt``), null for unparsable text."""
    full = T.StructType(list(schemas.PRICE_QUOTES.fields) + [T.StructField("dt", T.DateType())])
    try:
        df = read_daily_partitions(spark, layer_path(root, "raw"), schemas.PRICE_QUOTES)
        df.schema
        return df
    except AnalysisException:
        return _empty(spark, full)


def read_clean_layer(spark: SparkSession, root: str, *, keep_dt: bool = False) -> DataFrame:
    return read_layer(spark, root, "clean", CLEAN_SCHEMA, "csv", keep_dt=keep_dt)


def read_summary(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_layer(spark, root, name, SUMMARY_SCHEMAS[name], "parquet")


def nan_safe(df: DataFrame) -> DataFrame:
    """CSV stores NaN as text; turn it back into null when reading raw rows."""
    return df.withColumn("price", F.when(~F.isnan("price"), F.col("price")))
