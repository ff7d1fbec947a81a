"""File sinks: day-partitioned CSV layers, summary exports and JSON feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV dialect of stored layers: headered, doubled quotes inside quoted fields,
# and text kept exactly (Spark trims surrounding white space by default, which
# would merge names that differ only by a trailing space).
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_daily_partitions(
    df: DataFrame,
    path: str,
    *,
    fmt: str = "csv",
    day: str = "date",
    observation: Observation | None = None,
) -> None:
    """Store ``df`` under ``dt=YYYY-MM-DD`` folders, replacing only the days present.

    ``dt`` is a copy of the quote day column ``day`` (dropped when it is a
    helper column). Dynamic partition overwrite leaves other days untouched
    and an empty input writes no day. Rows are rebalanced by day first: the
    shuffle sends each day to its own tasks, and adaptive execution splits a
    large day over several tasks and merges small ones, from the shuffle's
    own statistics (no sampling pass over the input). CSV files are compressed,
    as text takes many times the space of its input tables. ``observation``,
    when given, counts the rows written as part of the write itself.
    """
    staged = df.withColumn("dt", F.col(day))
    if day != "date":
        staged = staged.drop(day)
    staged = staged.hint("rebalance", "dt")
    if observation is not None:
        staged = staged.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = (
        staged.write.partitionBy("dt")
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    if fmt == "csv":
        writer.options(**CSV_OPTIONS, compression="gzip").csv(path)
    else:
        writer.format(fmt).save(path)


def read_daily_partitions(
    spark: SparkSession, path: str, schema: T.StructType, *, fmt: str = "csv"
) -> DataFrame:
    """Read a day-partitioned layer back; ``dt`` comes from the folder names."""
    full = T.StructType(list(schema.fields) + [T.StructField("dt", T.DateType())])
    reader = spark.read.schema(full)
    if fmt == "csv":
        return reader.options(**CSV_OPTIONS).csv(path)
    return reader.format(fmt).load(path)


def clear_days(spark: SparkSession, path: str, days, schema: T.StructType, *, fmt: str = "csv") -> None:
    """Replace the stored days ``days`` with nothing.

    Dynamic partition overwrite leaves a day alone when no new row falls on it, so days that became
    empty are overwritten here, one partition each.
    """
    for day in sorted(days):
        empty = spark.createDataFrame([], schema).coalesce(1)
        empty.write.mode("overwrite").options(**(CSV_OPTIONS if fmt == "csv" else {})).format(fmt).save(
            f"{path}/dt={day}"
        )


def write_summary_csv(df: DataFrame, path: str) -> None:
    """Export a summary as one headered CSV output (a folder of part files)."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_json_records(df: DataFrame, path: str, *, compression: str = "none") -> None:
    """JSON Lines with every key present (nulls written as null), dates as
    ``YYYY-MM-DD`` and non-ASCII text unescaped.

    Feeds with a row per SKU-day repeat their keys in every line; with ``compression="gzip"`` they
    take about a tenth of the space.
    """
    (
        df.write.mode("overwrite")
        .option("compression", compression)
        .option("ignoreNullFields", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .json(path)
    )


def write_json_array(df: DataFrame, path: str, order_by: str = "date") -> None:
    """Publish a feed with a few rows per day as one JSON array sorted by ``order_by``.

    The feed is small by construction (bounded by its number of days), so it
    is gathered into a single record; use :func:`write_json_records` for
    SKU-sized outputs.
    """
    cols = [order_by] + [c for c in df.columns if c != order_by]
    records = F.array_sort(F.collect_list(F.struct(*cols)))
    doc = df.agg(
        F.to_json(
            F.coalesce(records, F.array().cast(T.ArrayType(df.select(F.struct(*cols)).schema[0].dataType))),
            {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"},
        ).alias("value")
    )
    doc.write.mode("overwrite").text(path)


def read_json_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a feed written by :func:`write_json_array` back into rows."""
    text = spark.read.text(path)
    return text.select(F.explode(F.from_json("value", T.ArrayType(schema))).alias("r")).select("r.*")
