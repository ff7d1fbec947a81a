"""The daily sales-weighted index run and its partial reruns.

A run stores the raw and clean quote layers by quote day, appends the three
daily summaries to a day-partitioned history, then recomputes all indices
from the whole stored SKU history and publishes them. Only the selected days'
partitions are replaced, so running a range and then the rest gives the same
result as one full run, and base prices always come from the stored history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.dates import parse_quote_day
from pricetide.operators import cleaning, indices, reports, summaries
from pricetide.plans.layers import (
    CLEAN_SCHEMA,
    SUMMARY_SCHEMAS,
    layer_path,
    nan_safe,
    read_clean_layer,
    read_layer,
    read_summary,
    stored_days,
)
from pricetide.schemas import PRICE_QUOTES
from pricetide.sinks.files import (
    clear_days,
    write_daily_partitions,
    write_json_array,
    write_json_records,
)
from pricetide.storage import shuffles_released


def run_together(*actions: Callable[[], None]) -> None:
    """Run independent Spark actions as concurrent jobs; re-raise the first error.

    Spark schedules jobs submitted from several threads side by side, so
    writes that do not depend on each other share the cluster instead of
    queueing one after another.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        for future in [pool.submit(a) for a in actions]:
            future.result()


class MissingBaseDateError(ValueError):
    """The stored history has rows but none on the base date."""


@dataclass
class RunResult:
    report: DataFrame
    counts: dict[str, int] = field(default_factory=dict)
    root: str = ""


def _observed(obs: Observation) -> int:
    return int(obs.get.get("rows", 0) or 0)


def day_filter(
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    day: str | dt.date | None = None,
) -> Column | None:
    """Predicate on the parsed quote day ``_day``; None selects every row."""
    if day is not None:
        start = end = day
    cond = None
    if start is not None:
        cond = F.col("_day") >= F.lit(start).cast("date")
    if end is not None:
        upper = F.col("_day") <= F.lit(end).cast("date")
        cond = upper if cond is None else cond & upper
    return cond


def write_layers(
    spark: SparkSession, raw: DataFrame, root: str, selected: Column | None
) -> dict[str, int]:
    """Replace the selected days in the raw, clean and summary layers.

    ``selected`` filters on ``_day``, the parsed quote day; with no filter the
    raw layer also keeps rows whose day text does not parse (under a null
    day). Returns the row counts observed during the writes.
    """
    parsed = raw.withColumn("_day", parse_quote_day("date"))
    if selected is not None:
        parsed = parsed.filter(selected)
    layers = {"raw": (PRICE_QUOTES, "csv"), "clean": (CLEAN_SCHEMA, "csv")} | {
        name: (schema, "parquet") for name, schema in SUMMARY_SCHEMAS.items()
    }
    _clear_emptied_days(spark, parsed, root, selected, layers)
    obs = {name: Observation(name) for name in ("raw", "clean", "sku_daily", "category_daily", "overall_daily")}

    clean = cleaning.clean_quotes(parsed.drop("_day"))
    # One after the other, so that only one of them has its shuffle files on disk.
    with shuffles_released(spark):
        write_daily_partitions(parsed, layer_path(root, "raw"), day="_day", observation=obs["raw"])
        write_daily_partitions(clean, layer_path(root, "clean"), observation=obs["clean"])

    # Summaries come from the stored clean layer, read back for the written
    # days only (partition pruning), so cleaning is not computed twice.
    stored = read_clean_layer(spark, root, keep_dt=True)
    if selected is not None:
        stored = stored.withColumn("_day", F.col("dt")).filter(selected).drop("_day")
    # Clean SKU-days have one row per shop listing, so one shuffle serves the distinct shops as well.
    stored = stored.drop("dt").repartition("date", "sku_id")
    sku = summaries.sku_daily(stored)
    with shuffles_released(spark):
        write_daily_partitions(sku, layer_path(root, "sku_daily"), fmt="parquet", observation=obs["sku_daily"])
    # Category and market summaries derive from the stored SKU summary of the
    # written days, which is far smaller than the clean quotes.
    sku = read_layer(spark, root, "sku_daily", SUMMARY_SCHEMAS["sku_daily"], "parquet", keep_dt=True)
    if selected is not None:
        sku = sku.withColumn("_day", F.col("dt")).filter(selected).drop("_day")
    sku = sku.drop("dt")
    run_together(
        *[
            (lambda name=name, df=df: write_daily_partitions(df, layer_path(root, name), fmt="parquet", observation=obs[name]))
            for name, df in (("category_daily", summaries.category_daily(sku)), ("overall_daily", summaries.overall_daily(sku)))
        ]
    )

    counts = {name: _observed(o) for name, o in obs.items()}
    counts["removed"] = counts["raw"] - counts["clean"]
    return counts


def _clear_emptied_days(
    spark: SparkSession, parsed: DataFrame, root: str, selected: Column | None, layers: dict
) -> None:
    """Clear the selected days that are stored but that the new input leaves empty.

    A day has clean quotes exactly when a quote passes the rules on single quotes: prices at the
    median or below are no spikes, and one quote of each listing stays.
    """
    stored = {name: stored_days(spark, root, name) for name in layers}
    every = sorted(set().union(*stored.values()))
    if not every:
        return
    if selected is not None:
        every = spark.createDataFrame([(day,) for day in every], "_day date").where(selected)
        every = [row[0] for row in every.collect()]
    arriving = {row[0] for row in parsed.select("_day").distinct().collect()}
    valid = cleaning.valid_quotes(parsed.drop("_day")).select("date").distinct()
    usable = {row[0] for row in valid.collect()}
    for name, (schema, fmt) in layers.items():
        gone = (stored[name] & set(every)) - (arriving if name == "raw" else usable)
        clear_days(spark, layer_path(root, name), gone, schema, fmt=fmt)


def publish_indices(
    spark: SparkSession, root: str, base_date: str | dt.date, *, movers: int = 50
) -> DataFrame:
    """Recompute every index from the whole stored history and publish the feeds.

    Raises :class:`MissingBaseDateError` when the history is non-empty but has
    no base-date row. Returns the daily report.
    """
    sku = read_summary(spark, root, "sku_daily")
    ovr = read_summary(spark, root, "overall_daily")
    if not sku.limit(1).isEmpty() and sku.filter(
        F.col("date") == F.lit(base_date).cast("date")
    ).limit(1).isEmpty():
        raise MissingBaseDateError(
            f"the stored SKU history has no rows on the base date {base_date}"
        )
    si_path = layer_path(root, "sku_index")
    index_rows = indices.sku_index_rows(sku, base_date)
    with shuffles_released(spark):
        index_rows.write.mode("overwrite").parquet(si_path)
    rows = spark.read.parquet(si_path)
    si = rows.drop(indices.PRIMARY)
    ci_weighted = indices.category_index(rows)
    ci = ci_weighted.drop("_weight_sales")
    oi = indices.overall_index(ci_weighted)
    top = indices.top_movers(si, base_date, n=movers)
    report = reports.daily_report(oi, ovr)

    feeds = layer_path(root, "feeds")
    run_together(
        lambda: write_json_array(oi, layer_path(feeds, "overall_index")),
        lambda: write_json_records(ci, layer_path(feeds, "category_index")),
        lambda: write_json_records(si, layer_path(feeds, "sku_index"), compression="gzip"),
        lambda: write_json_records(top, layer_path(feeds, "top_movers")),
        lambda: write_json_array(report, layer_path(feeds, "daily_report")),
    )
    return report


def run_sales_weighted(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    base_date: str | dt.date,
    *,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    day: str | dt.date | None = None,
    movers: int = 50,
) -> RunResult:
    """Run the whole daily chain for the selected quote days (all by default).

    Stores raw and clean quotes by quote day and the three summaries in the
    history under ``root``, then rebuilds indices from the whole history and
    publishes the overall, category, SKU and top-mover feeds and the daily
    report. Returns the report and the observed layer row counts. The report
    reads the index table stored under ``root``, so read it before another
    run replaces that table.
    """
    counts = write_layers(spark, raw, root, day_filter(start, end, day))
    report = publish_indices(spark, root, base_date, movers=movers)
    return RunResult(report=report, counts=counts, root=root)


def rerun_selected_days(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    start: str | dt.date,
    end: str | dt.date,
    base_date: str | dt.date,
    *,
    movers: int = 50,
) -> RunResult:
    """Recompute quote days ``[start, end]`` from corrected input and republish.

    Only those days' partitions are replaced in the stored layers; indices are
    rebuilt from the whole stored history. Running it twice equals running it
    once, and an empty range changes no stored day.
    """
    return run_sales_weighted(spark, raw, root, base_date, start=start, end=end, movers=movers)


def layer_counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """The row counts a run observed, one row per layer."""
    order = ("raw", "clean", "removed", "sku_daily", "category_daily", "overall_daily")
    return spark.createDataFrame([(k, int(counts[k])) for k in order], "layer string, rows bigint")


def read_raw_for_layers(spark: SparkSession, path: str) -> DataFrame:
    """Raw quotes as stored in a raw layer, NaN prices back to null."""
    from pricetide.plans.layers import read_raw_layer

    return nan_safe(read_raw_layer(spark, path).drop("dt"))
