"""Streaming cleaning, summaries, dedupe, audit and late-row diversion.

Quotes arrive in ``quote_id`` order, which follows ``collect_time``. A quote is
*too late* when it was collected ``lateness_days`` or more calendar days after
its quote day; such rows are diverted, never silently dropped. The event-time
watermark is the calendar day of the latest ``collect_time`` seen: once it
reaches ``day + lateness_days`` no on-time row of ``day`` can still arrive, so
the day is *closed*.

State lives in tables under a shared run folder, not in executor memory:

* On-time rows are staged by quote day and micro-batch. When a day closes, the
  batch cleaning runs over all its staged rows (the median and the first-quote
  choice cover every arrival batch) and replaces its day partition. A row
  without ``collect_time`` is always on time; if its day has closed already,
  that day is cleaned again.
* The deduper keeps the first arrival of each shop listing and compares new
  rows with what it has kept of the same quote days.
* Each micro-batch stores a small snapshot of its progress and starts from the
  one before, and it opens only the days it needs, so a stream doesn't slow
  down with age. A replayed micro-batch replaces its own output.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from pricetide import schemas
from pricetide.functions.dates import parse_quote_day
from pricetide.operators import cleaning, quality, summaries
from pricetide.plans.layers import read_clean_layer, read_summary
from pricetide.sinks.files import write_daily_partitions

LATENESS_DAYS = 3


def quote_stream(
    spark: SparkSession, folder: str, *, files_per_batch: int = 1, schema: StructType = schemas.PRICE_QUOTES
) -> DataFrame:
    """A stream of raw quote files (Parquet) in arrival order."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def lag_days() -> Column:
    return F.datediff(F.to_date("collect_time"), parse_quote_day("date"))


def on_time(lateness_days: int = LATENESS_DAYS) -> Column:
    return F.col("collect_time").isNull() | (lag_days() < lateness_days) | parse_quote_day("date").isNull()


def too_late(lateness_days: int = LATENESS_DAYS) -> Column:
    return (
        parse_quote_day("date").isNotNull()
        & F.col("collect_time").isNotNull()
        & (lag_days() >= lateness_days)
    )


def _path(root: str, *parts: str) -> str:
    return posixpath.join(root, *parts)


def _read_or_none(spark: SparkSession, path: str, **options: str) -> DataFrame | None:
    try:
        df = spark.read.options(**options).parquet(path)
        df.schema
        return df
    except AnalysisException:
        return None


def _write_days(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store a micro-batch's rows below ``day=.../batch=...``; a replay replaces them."""
    (
        rows.withColumn("batch", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "batch")
        .parquet(path)
    )


def _read_days(spark: SparkSession, path: str, days: Iterable[dt.date]) -> DataFrame | None:
    """The stored rows of some quote days; the folders of other days aren't even listed."""
    names = ",".join(str(day) for day in days)
    return _read_or_none(spark, f"{path}/day={{{names}}}", basePath=path)


class DayClosingCleaner:
    """``foreachBatch`` handler writing the clean layer and SKU summaries by closed day."""

    def __init__(self, root: str, lateness_days: int = LATENESS_DAYS):
        self.root = root
        self.lateness_days = lateness_days
        self.staging = _path(root, "staging")
        self.progress = _path(root, "progress")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("day", parse_quote_day("date"))
        staged = rows.filter(F.col("day").isNotNull() & on_time(self.lateness_days))
        _write_days(staged, self.staging, batch_id)
        seen = rows.agg(
            F.to_date(F.max("collect_time")).alias("latest"),
            F.collect_set(F.when(on_time(self.lateness_days), F.col("day"))).alias("days"),
        ).first()
        latest, waiting = self._load(spark, batch_id - 1)
        latest = max((day for day in (latest, seen.latest) if day), default=None)
        waiting |= set(seen.days)
        past = {
            day
            for day in waiting
            if latest and day + dt.timedelta(days=self.lateness_days) <= latest
        }
        self._clean(spark, past)
        self._store(spark, batch_id, latest, waiting - past)

    def _load(self, spark: SparkSession, batch_id: int) -> tuple[dt.date | None, set[dt.date]]:
        """The latest collection day after a micro-batch, and the days waiting to be cleaned."""
        stored = _read_or_none(spark, f"{self.progress}/batch={batch_id}")
        row = stored.first() if stored is not None else None
        return (row.latest, set(row.waiting)) if row else (None, set())

    def _store(self, spark: SparkSession, batch_id: int, latest, waiting: set[dt.date]) -> None:
        row = spark.createDataFrame([(latest, sorted(waiting))], "latest date, waiting array<date>")
        row.coalesce(1).write.mode("overwrite").parquet(f"{self.progress}/batch={batch_id}")

    def close_days(self, spark: SparkSession) -> None:
        """Clean the days that are still open, once the stream has ended."""
        stored = _read_or_none(spark, self.progress)
        if stored is not None:
            last = stored.agg(F.max("batch")).first()[0]
            latest, waiting = self._load(spark, last)
            self._clean(spark, waiting)
            self._store(spark, last, latest, set())

    def _clean(self, spark: SparkSession, days: set[dt.date]) -> None:
        """Clean and summarise all staged rows of some days, replacing what is stored of them."""
        if not days:
            return
        rows = _read_days(spark, self.staging, days).drop("day", "batch")
        write_daily_partitions(cleaning.clean_quotes(rows), _path(self.root, "clean"))
        stored = read_clean_layer(spark, self.root, keep_dt=True).filter(F.col("dt").isin(days))
        summary = summaries.sku_daily(stored.drop("dt"))
        write_daily_partitions(summary, _path(self.root, "sku_daily"), fmt="parquet")


def start_clean_stream(
    stream: DataFrame, root: str, checkpoint: str, *, lateness_days: int = LATENESS_DAYS, **trigger
) -> tuple[StreamingQuery, DayClosingCleaner]:
    """Start the cleaning stream; returns the query and its day-closing handler."""
    handler = DayClosingCleaner(root, lateness_days)
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    return query, handler


def clean_stream_output(spark: SparkSession, root: str) -> DataFrame:
    return read_clean_layer(spark, root)


def sku_daily_stream_output(spark: SparkSession, root: str) -> DataFrame:
    return read_summary(spark, root, "sku_daily")


class ListingDeduper:
    """``foreachBatch`` handler keeping the first arrival of each shop listing and day."""

    def __init__(self, root: str, lateness_days: int = LATENESS_DAYS):
        self.out = _path(root, "deduped")
        self.lateness_days = lateness_days

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        on_time_rows = batch.filter(on_time(self.lateness_days))
        first = cleaning.dedupe_quotes(on_time_rows).withColumnRenamed("date", "day")
        days = [row.day for row in first.select("day").distinct().collect()]
        earlier = _read_days(batch.sparkSession, self.out, days) if days else None
        if earlier is not None:
            listing = F.struct("day", "sku_id", "platform", "shop_id")
            kept = earlier.filter(F.col("batch") < batch_id).select(listing.alias("kept"))
            first = first.join(kept, listing == F.col("kept"), "left_anti")
        _write_days(first, self.out, batch_id)


def start_dedupe_stream(
    stream: DataFrame, root: str, checkpoint: str, *, lateness_days: int = LATENESS_DAYS, **trigger
) -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(ListingDeduper(root, lateness_days))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def dedupe_stream_output(spark: SparkSession, root: str) -> DataFrame:
    out = spark.read.parquet(_path(root, "deduped"))
    return out.withColumn("date", F.col("day")).select(*schemas.CLEAN_QUOTE_COLUMNS)


def start_audit_stream(
    stream: DataFrame,
    root: str,
    checkpoint: str,
    start: str,
    end: str,
    known_categories,
    known_platforms,
    **trigger,
) -> StreamingQuery:
    """Running violation counts per rule, updated after every micro-batch.

    Each micro-batch adds its own counts to the totals after the one before and stores them under
    its own number, so a replay counts nothing twice. The published table is the latest totals.
    """
    totals = _path(root, "audit_totals")

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = quality.audit_quotes(batch, start, end, known_categories, known_platforms)
        before = _read_or_none(spark, f"{totals}/batch={batch_id - 1}")
        if before is not None:
            # Missing columns are a property of the table, not a count of rows.
            counts = counts.unionByName(before.filter("rule != 'required_columns'"))
            counts = counts.groupBy("rule").agg(F.sum("violations").alias("violations"))
        counts.coalesce(1).write.mode("overwrite").parquet(f"{totals}/batch={batch_id}")
        latest = spark.read.parquet(f"{totals}/batch={batch_id}")
        latest.write.mode("overwrite").parquet(_path(root, "audit"))

    return (
        stream.writeStream.foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_late_rows_stream(
    stream: DataFrame, root: str, checkpoint: str, *, lateness_days: int = LATENESS_DAYS, **trigger
) -> StreamingQuery:
    """Divert too-late quotes, as delivered, to a side table with their delay."""
    late = stream.filter(too_late(lateness_days)).withColumn("lag_days", lag_days().cast("int"))
    return (
        late.writeStream.format("parquet")
        .option("path", _path(root, "late_rows"))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def late_rows_output(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(_path(root, "late_rows"))


def audit_output(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(_path(root, "audit"))

