"""Repair of warehouse tables whose months don't hold what their source quotes yield."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.dates import month_key
from pricetide.plans.layers import layer_path
from pricetide.plans.warehouse_run import warehouse_layers
from pricetide.sinks.warehouse import clear_months, load_monthly_table, read_monthly_table

#: The only computed fraction in the tables; all other columns must be equal.
COMPUTED = "avg_price"


def _checksums(rows: DataFrame) -> DataFrame:
    """Per month: its rows, and the sums of both halves of their 64-bit hashes, in any order."""
    columns = [c for c in rows.columns if c != "month"]
    # A hash passes over nulls, so it also gets which columns are null.
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    return rows.groupBy("month").agg(
        F.count("*").alias("rows"),
        F.sum(F.shiftright(row, 32)).alias("high"),
        F.sum(row.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"),
    )


def compare_months(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """``(month, rows_before, rows_expected, wrong)`` for every month that either side has.

    A month is right if both sides hold the same rows equally often, in any order. Tables of quotes
    are compared by checksums of their months, so no quote is shuffled. Computed means may differ by
    one part in 10⁹, which no checksum allows for: tables with them are compared row by row.
    """
    if COMPUTED not in expected.columns:
        before = _checksums(stored.select("month", *expected.columns)).alias("before")
        after = _checksums(expected.withColumn("month", month_key("date"))).alias("after")
        same = [F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")) for c in ("rows", "high", "low")]
        return before.join(after, F.col("before.month").eqNullSafe(F.col("after.month")), "full").select(
            F.coalesce("before.month", "after.month").alias("month"),
            F.coalesce("before.rows", F.lit(0)).alias("rows_before"),
            F.coalesce("after.rows", F.lit(0)).alias("rows_expected"),
            (~(same[0] & same[1] & same[2])).alias("wrong"),
        )
    exact = [c for c in expected.columns if c != COMPUTED]
    sides = [
        df.select("month", *exact, F.col(COMPUTED).alias("_value"), F.lit(side).alias("_side"))
        for side, df in (("stored", stored), ("expected", expected.withColumn("month", month_key("date"))))
    ]

    def rows(side: str):
        return F.count_if(F.col("_side") == side).alias(side)

    def values(side: str):
        return F.sort_array(F.collect_list(F.when(F.col("_side") == side, F.col("_value"))))

    close = F.zip_with("_stored", "_expected", lambda a, b: F.abs(a - b) <= F.abs(b) * 1e-9)
    differs = (F.col("stored") != F.col("expected")) | ~F.coalesce(F.forall(close, lambda same: same), F.lit(False))
    return (
        sides[0]
        .unionByName(sides[1])
        .groupBy("month", *exact)
        .agg(rows("stored"), rows("expected"), values("stored").alias("_stored"), values("expected").alias("_expected"))
        .groupBy("month")
        .agg(
            F.sum("stored").alias("rows_before"),
            F.sum("expected").alias("rows_expected"),
            F.max(differs).alias("wrong"),
        )
    )


def repair_warehouse(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Replace the months of the three warehouse tables under ``root`` that don't match ``raw``.

    Wrong months are replaced as a whole, the files of right ones stay untouched. Returns one row
    per table and month with the rows before and after; a second repair replaces nothing.
    """
    reports = []
    for name, expected in warehouse_layers(raw).items():
        path = layer_path(root, name)
        # Stored before anything is replaced; one row per month.
        found = compare_months(read_monthly_table(spark, path), expected).checkpoint()
        wrong = found.where("wrong")
        months = wrong.where("rows_expected > 0").select("month")
        if not months.isEmpty():
            month = month_key("date")
            rows = expected.join(F.broadcast(months), month.eqNullSafe(months["month"]), "left_semi")
            load_monthly_table(rows, path, mode="overwrite")
        clear_months(expected, path, [r.month for r in wrong.where("rows_expected = 0").collect()])
        after = read_monthly_table(spark, path).groupBy(F.col("month").alias("_month")).agg(F.count("*").alias("rows"))
        reports.append(
            found.join(after, F.col("month").eqNullSafe(F.col("_month")), "left").select(
                F.lit(name).alias("layer"),
                "month",
                "rows_before",
                F.coalesce("rows", F.lit(0)).alias("rows_after"),
                F.col("wrong").alias("replaced"),
            )
        )
    return reduce(DataFrame.unionByName, reports)
