"""Fixed-base, sales-weighted price indices.

* SKU index: ``r2(avg_price / base-date avg_price × 100)``.
* Category index: same-day sales-weighted mean of SKU indices. A SKU with no
  base price keeps its sales in the divisor (it pulls the index down) unless
  ``matched_only`` renormalises over SKUs that have one.
* Overall index: same-day sales-weighted mean of category indices, weighted
  by the category summary's sales.

Every level is rounded half-even to cents before it feeds the next, and each
series gets ``prev`` and ``change_pct`` against its previous observed row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.numeric import r2, r2_from_parts, weighted_parts
from pricetide.functions.series import period_change

SKU_SERIES_ORDER = ["date", "product_name", "category_l1", "category_l2", "brand", "base_price"]


def _day(value: str | dt.date) -> F.Column:
    return F.lit(value).cast("date")


PRIMARY = "_primary"


def attach_base_price(sku: DataFrame, base_date: str | dt.date) -> DataFrame:
    """Pair each SKU-day with every base-date ``avg_price`` of its SKU.

    A SKU with two names on the base date has two base rows and therefore
    doubles its rows; a SKU without a base-date row gets null. The base
    prices are gathered with a window over the SKU's own summary rows (one
    per day and name, so the window stays small even for the busiest SKU),
    which avoids a self-join that would recompute the summary. ``_primary``
    marks one copy of every summary row, so totals can still be taken once.
    """
    bases = F.array_sort(
        F.collect_list(
            F.when(F.col("date") == _day(base_date), F.col("avg_price"))
        ).over(Window.partitionBy("sku_id"))
    )
    return (
        sku.withColumn("_bases", bases)
        .select(*sku.columns, F.posexplode_outer("_bases").alias("_pos", "base_price"))
        .withColumn(PRIMARY, F.coalesce(F.col("_pos") == 0, F.lit(True)))
        .drop("_pos")
    )


def sku_index_rows(sku: DataFrame, base_date: str | dt.date) -> DataFrame:
    """SKU index rows with the ``_primary`` copy flag kept for later totals."""
    based = attach_base_price(sku, base_date).withColumn(
        "index", r2(F.try_divide(F.col("avg_price"), F.col("base_price")) * 100)
    )
    return period_change(based, ["sku_id"], SKU_SERIES_ORDER).select(
        *sku.columns, "base_price", "index", "prev", "change_pct", PRIMARY
    )


def sku_index(sku: DataFrame, base_date: str | dt.date) -> DataFrame:
    """SKU-day index against the base date, with change from the previous row."""
    return sku_index_rows(sku, base_date).drop(PRIMARY)


def category_index(si: DataFrame, *, matched_only: bool = False) -> DataFrame:
    """Daily sales-weighted index per top category, named ``category``.

    When ``si`` carries the ``_primary`` flag, the category's own sales (each
    summary row once) come along as ``_weight_sales`` for the overall index.
    """
    if matched_only:
        num, _ = weighted_parts("index", "total_sales")
        den = F.sum(F.when(F.col("index").isNotNull(), F.col("total_sales")).cast("decimal(18,0)"))
    else:
        num, den = weighted_parts("index", "total_sales")
    aggs = [r2_from_parts(num, den).alias("index")]
    if PRIMARY in si.columns:
        aggs.append(F.sum(F.when(F.col(PRIMARY), F.col("total_sales"))).alias("_weight_sales"))
    ci = si.groupBy("date", F.col("category_l1").alias("category")).agg(*aggs)
    return period_change(ci, ["category"], ["date"])


def overall_index(ci: DataFrame, cat: DataFrame | None = None) -> DataFrame:
    """Daily index over categories, weighted by each category's own sales.

    The weights are the category summary's ``total_sales``: taken from ``cat``
    when given, else from the ``_weight_sales`` that :func:`category_index`
    carries when built from :func:`sku_index_rows`.
    """
    if cat is not None:
        weighted = ci.select("date", "category", "index").join(
            cat.select("date", "category", "total_sales"), ["date", "category"], "left"
        )
    else:
        weighted = ci.select("date", "category", "index", F.col("_weight_sales").alias("total_sales"))
    num, den = weighted_parts("index", "total_sales")
    oi = weighted.groupBy("date").agg(r2_from_parts(num, den).alias("index"))
    # One row per day: the series window runs in a single, small partition.
    return period_change(oi, [], ["date"])


def compute_indices(
    sku: DataFrame, base_date: str | dt.date, *, movers: int = 50
) -> dict[str, DataFrame]:
    """The four index tables as one linear plan over the SKU summary."""
    rows = sku_index_rows(sku, base_date)
    ci = category_index(rows)
    return {
        "sku": rows.drop(PRIMARY),
        "category": ci.drop("_weight_sales"),
        "overall": overall_index(ci),
        "top": top_movers(rows.drop(PRIMARY), base_date, n=movers),
    }


MOVER_TIES = ["sku_id", "product_name", "category_l1", "category_l2", "brand", "base_price"]


def top_movers(si: DataFrame, base_date: str | dt.date, *, n: int = 50) -> DataFrame:
    """Per date except the base date: the ``n // 2`` largest rises and falls.

    A union that keeps repeats, so a day with fewer than ``2 × (n // 2)`` rows
    returns some rows twice. Ties go to the smaller ``sku_id``, then name.
    Spark applies the per-day limit before the shuffle (group-limit pushdown),
    so only the candidates of each partition move.
    """
    k = n // 2
    rest = si.filter(F.col("date") != _day(base_date))
    up = Window.partitionBy("date").orderBy(F.col("change_pct").desc(), *MOVER_TIES)
    down = Window.partitionBy("date").orderBy(F.col("change_pct").asc(), *MOVER_TIES)
    rises = rest.withColumn("_r", F.row_number().over(up)).filter(F.col("_r") <= k)
    falls = rest.withColumn("_r", F.row_number().over(down)).filter(F.col("_r") <= k)
    return rises.drop("_r").unionByName(falls.drop("_r"))


def category_top_movers(si: DataFrame, base_date: str | dt.date, *, k: int = 5) -> DataFrame:
    """Per date and top category: the ``k`` largest rises and falls, ranked."""
    rest = si.filter(F.col("date") != _day(base_date))
    ties = ["sku_id", "product_name", "base_price"]
    out = []
    for direction, order in (("up", F.col("change_pct").desc()), ("down", F.col("change_pct").asc())):
        w = Window.partitionBy("date", "category_l1").orderBy(order, *ties)
        out.append(
            rest.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .withColumn("direction", F.lit(direction))
        )
    return out[0].unionByName(out[1]).select(
        "date", "category_l1", "direction", "rank", "sku_id", "product_name", "index", "change_pct"
    )


def sales_share(sku: DataFrame, cat: DataFrame) -> DataFrame:
    """Each SKU row's share of its category-day sales and each category's share of the day."""
    sku_level = sku.groupBy("date", "category_l1").agg(F.sum("total_sales").alias("_den"))
    sku_rows = sku.join(sku_level, ["date", "category_l1"]).select(
        "date",
        F.lit("sku").alias("level"),
        F.col("category_l1").alias("parent"),
        F.col("sku_id").alias("member"),
        "product_name",
        F.try_divide(F.col("total_sales").cast("double"), F.col("_den").cast("double")).alias("share"),
    )
    day_level = cat.groupBy("date").agg(F.sum("total_sales").alias("_den"))
    cat_rows = cat.join(day_level, "date").select(
        "date",
        F.lit("category").alias("level"),
        F.lit("ALL").alias("parent"),
        F.col("category").alias("member"),
        F.lit(None).cast("string").alias("product_name"),
        F.try_divide(F.col("total_sales").cast("double"), F.col("_den").cast("double")).alias("share"),
    )
    return sku_rows.unionByName(cat_rows)


def chained_overall_index(clean: DataFrame) -> DataFrame:
    """Chain-linked index: day-to-day sales-weighted price ratios over matched SKUs.

    A SKU's day price is the exact mean of its clean quotes and its weight
    that day's sales. ``link(t) = Σ s_t p_t / p_(t-1) / Σ s_t`` over SKUs quoted
    on both consecutive observed days (1 when none match or sales are 0), and
    the index multiplies the links up from 100 on the first observed day.
    """
    from pricetide.functions.numeric import exact_mean

    sku_day = clean.groupBy("sku_id", "date").agg(
        exact_mean("price").alias("p"), F.sum("sales").alias("s")
    )
    # Days are counted from the SKU summary, and each SKU's earlier price sits in its own series.
    days = sku_day.select("date").distinct()
    day_pairs = days.withColumn("prev_date", F.lag("date").over(Window.orderBy("date")))
    series = Window.partitionBy("sku_id").orderBy("date")
    matched = (
        sku_day.withColumns({"p_prev": F.lag("p").over(series), "_seen": F.lag("date").over(series)})
        .join(F.broadcast(day_pairs), "date")
        .filter(F.col("_seen") == F.col("prev_date"))
        .groupBy("date")
        .agg(
            F.sum(F.col("s") * F.col("p") / F.col("p_prev")).alias("_num"),
            F.sum("s").alias("_den"),
        )
    )
    links = day_pairs.join(matched, "date", "left").select(
        "date",
        F.when(F.col("prev_date").isNull(), F.lit(None).cast("double"))
        .otherwise(F.coalesce(F.try_divide(F.col("_num"), F.col("_den").cast("double")), F.lit(1.0)))
        .alias("link"),
    )
    # The series has one row per observed day, so the running product is a
    # small single-partition window over day rows.
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    product = F.aggregate(
        F.collect_list(F.coalesce(F.col("link"), F.lit(1.0))).over(running),
        F.lit(100.0),
        lambda acc, x: acc * x,
    )
    return links.select("date", product.alias("index"), "link")


def rebase_category_index(ci: DataFrame, new_base: str | dt.date) -> DataFrame:
    """Category indices with 100 on ``new_base``, from the indices alone.

    A category without a row on that day has a null index. Changes stay as they are, because
    another base doesn't alter them.
    """
    on_base = F.when(F.col("date") == _day(new_base), F.col("index"))
    based = ci.withColumn("base_index", F.max(on_base).over(Window.partitionBy("category")))
    index = r2(F.try_divide("index", "base_index") * 100)
    return based.select("date", "category", "base_index", index.alias("index"), "change_pct")
