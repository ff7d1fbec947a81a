"""Publishing the dashboard's feeds and confirming what was published."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.plans.layers import layer_path
from pricetide.plans.sales_weighted import run_together
from pricetide.sinks.files import write_json_records


def publish_feeds(spark: SparkSession, feeds: dict[str, DataFrame], root: str) -> DataFrame:
    """Write every feed as gzipped JSON records below ``root``, replacing earlier ones, and read them back.

    Returns one row per feed: its number of ``records``, the names of their ``fields`` and the first
    and last date. The feeds are written as concurrent jobs; none is confirmed unless all succeed.
    """
    write = partial(write_json_records, compression="gzip")
    run_together(*[partial(write, df, layer_path(root, name)) for name, df in feeds.items()])
    return reduce(DataFrame.unionAll, [confirm_feed(spark, name, layer_path(root, name)) for name in feeds])


def confirm_feed(spark: SparkSession, name: str, path: str) -> DataFrame:
    """What a published feed holds, from its text alone."""
    record = F.col("value")
    day = F.get_json_object(record, "$.date").cast("date")
    fields = F.array_distinct(F.flatten(F.collect_set(F.json_object_keys(record))))
    return spark.read.text(path).agg(
        F.lit(name).alias("feed"),
        F.count("*").alias("records"),
        F.array_join(F.array_sort(fields), ",").alias("fields"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
    )
