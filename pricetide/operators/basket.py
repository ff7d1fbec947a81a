"""Fixed-basket (CPI-style) index.

Products belong to leaf categories of a small, fixed category tree and carry
fixed weights. Each dated price row is turned into a relative against the
product's base-date price; leaf categories average relatives by product
weight, and the basket averages leaf categories by category weight. Unlike the
sales-weighted index, nothing is cleaned: every price row of a basket product
counts, and a null price keeps its weight in the divisor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.numeric import r2

LEAF_LEVEL = 3
DEFAULT_PRODUCT_WEIGHT = 0.0001
DEFAULT_CATEGORY_WEIGHT = 0.001
# The date of a price file is the eight digits after this prefix in its name.
PRICE_FILE_DATE = r"daily_prices_([0-9]{8})"


def leaf_categories(categories: DataFrame, leaf_level: int = LEAF_LEVEL) -> DataFrame:
    return categories.filter(F.col("hierarchy") == leaf_level)


def latest_per_key(df: DataFrame, key: str = "product_id", order: str = "line_no") -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` (the last line wins)."""
    cols = df.columns
    latest = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_row"))
    return latest.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def basket_members(
    products: DataFrame, categories: DataFrame, leaf_level: int = LEAF_LEVEL
) -> DataFrame:
    """Basket products: each product's latest master line among lines in a leaf.

    The category tree is a small fixed dimension, so its leaves are broadcast.
    """
    leaves = F.broadcast(leaf_categories(categories, leaf_level).select("category_id"))
    in_leaf = products.join(leaves, "category_id", "left_semi")
    return latest_per_key(in_leaf.select("product_id", "category_id", "weight", "line_no"))


def dated_prices(prices: DataFrame) -> DataFrame:
    """Price rows with their date taken from the file name; undated rows drop."""
    digits = F.regexp_extract("file_name", PRICE_FILE_DATE, 1)
    day = F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))
    return prices.withColumn("date", day).filter(F.col("date").isNotNull()).select(
        "date", "line_no", "product_id", "price"
    )


def basket_base_prices(
    members: DataFrame, dated: DataFrame, base_date: str | dt.date
) -> DataFrame:
    """Base-date price of each basket product: its last base-date line."""
    base_rows = dated.filter(F.col("date") == F.lit(base_date).cast("date")).join(
        members.select("product_id"), "product_id", "left_semi"
    )
    latest = base_rows.groupBy("product_id").agg(
        F.max_by("price", "line_no").alias("base_price")
    )
    return latest


def basket_relatives(
    members: DataFrame,
    dated: DataFrame,
    base_date: str | dt.date,
    default_weight: float = DEFAULT_PRODUCT_WEIGHT,
) -> DataFrame:
    """Every price row of a basket product with a base row, as a relative × 100."""
    base = basket_base_prices(members, dated, base_date)
    product = members.select(
        "product_id",
        "category_id",
        F.coalesce(F.col("weight"), F.lit(default_weight)).alias("weight"),
    ).join(base, "product_id")
    return dated.join(product, "product_id").select(
        "date",
        "line_no",
        "product_id",
        "category_id",
        "price",
        "base_price",
        (F.try_divide(F.col("price"), F.col("base_price")) * 100).alias("relative"),
        "weight",
    )


def basket_category_index(
    relatives: DataFrame,
    categories: DataFrame,
    default_weight: float = DEFAULT_CATEGORY_WEIGHT,
) -> DataFrame:
    """Per date and leaf: Σ(relative × weight) / Σ weight, with the category weight.

    A null relative adds its weight to the divisor only.
    """
    cat_weights = F.broadcast(
        categories.select(
            "category_id",
            F.coalesce(F.col("weight"), F.lit(default_weight)).alias("cat_weight"),
        )
    )
    per_leaf = relatives.groupBy("date", "category_id").agg(
        F.coalesce(
            F.sum(F.when(F.col("relative").isNotNull(), F.col("relative") * F.col("weight"))),
            F.lit(0.0),
        ).alias("_num"),
        F.sum("weight").alias("_den"),
    )
    return per_leaf.join(cat_weights, "category_id", "left").select(
        "date",
        "category_id",
        F.try_divide(F.col("_num"), F.col("_den")).alias("cat_index"),
        F.coalesce(F.col("cat_weight"), F.lit(default_weight)).alias("cat_weight"),
    )


def basket_index(cat_index: DataFrame) -> DataFrame:
    """Daily basket index: r2(Σ cat_index × cat_weight / Σ cat_weight)."""
    return cat_index.groupBy("date").agg(
        r2(
            F.try_divide(
                F.sum(F.col("cat_index") * F.col("cat_weight")), F.sum("cat_weight")
            )
        ).alias("index")
    )


def compute_basket(
    categories: DataFrame,
    products: DataFrame,
    prices: DataFrame,
    base_date: str | dt.date,
    *,
    leaf_level: int = LEAF_LEVEL,
    product_weight: float = DEFAULT_PRODUCT_WEIGHT,
    category_weight: float = DEFAULT_CATEGORY_WEIGHT,
) -> dict[str, DataFrame]:
    """The basket chain: members, relatives, leaf indices and the daily index."""
    members = basket_members(products, categories, leaf_level)
    dated = dated_prices(prices)
    relatives = basket_relatives(members, dated, base_date, product_weight)
    cat_index = basket_category_index(relatives, categories, category_weight)
    return {
        "members": members,
        "relatives": relatives,
        "category": cat_index,
        "index": basket_index(cat_index),
    }


def basket_index_by_level(
    cat_index: DataFrame,
    categories: DataFrame,
    *,
    leaf_level: int = LEAF_LEVEL,
    default_weight: float = DEFAULT_CATEGORY_WEIGHT,
) -> DataFrame:
    """Roll leaf indices up the tree: a parent is the weighted mean of its
    children that have an index that day; the root ``ALL`` averages level 1.

    The loop runs once per tree level, a fixed small number, not per row.
    """
    tree = F.broadcast(
        categories.select(
            "category_id",
            "parent_id",
            "hierarchy",
            F.coalesce(F.col("weight"), F.lit(default_weight)).alias("_w"),
        )
    )
    levels = [
        cat_index.select("date", "category_id", F.lit(leaf_level).alias("level"), F.col("cat_index").alias("index"))
    ]
    current = levels[0]
    for level in range(leaf_level - 1, 0, -1):
        parents = (
            current.join(tree, "category_id")
            .groupBy("date", F.col("parent_id").alias("category_id"))
            .agg(
                F.try_divide(F.sum(F.col("index") * F.col("_w")), F.sum("_w")).alias("index")
            )
            .join(tree.select("category_id", "hierarchy"), "category_id")
            .filter(F.col("hierarchy") == level)
            .select("date", "category_id", F.lit(level).alias("level"), "index")
        )
        levels.append(parents)
        current = parents
    root = (
        current.join(tree, "category_id")
        .groupBy("date")
        .agg(F.try_divide(F.sum(F.col("index") * F.col("_w")), F.sum("_w")).alias("index"))
        .select("date", F.lit("ALL").alias("category_id"), F.lit(0).alias("level"), "index")
    )
    out = levels[0]
    for part in levels[1:] + [root]:
        out = out.unionByName(part)
    return out.withColumn("level", F.col("level").cast("int"))


def category_ancestry(categories: DataFrame, *, max_depth: int | None = None) -> DataFrame:
    """Every (category, ancestor, depth) reached by following parent links.

    Walks one level per round with a join on the edge table and stops when a
    round finds no new pair, so a cycle ends after visiting each pair once,
    at its shortest depth. A parent id naming no category ends the walk.
    """
    ids = categories.select("category_id")
    edges = F.broadcast(
        categories.select(F.col("category_id").alias("child"), F.col("parent_id").alias("parent"))
        .filter(F.col("parent").isNotNull())
        .join(ids.withColumnRenamed("category_id", "parent"), "parent", "left_semi")
    )
    frontier = edges.select(
        F.col("child").alias("category_id"), F.col("parent").alias("ancestor_id"), F.lit(1).alias("depth")
    )
    found = frontier
    limit = max_depth if max_depth is not None else 1 << 30
    depth = 1
    while depth < limit and not frontier.isEmpty():
        depth += 1
        step = (
            frontier.join(edges, frontier["ancestor_id"] == edges["child"])
            .select("category_id", F.col("parent").alias("ancestor_id"), F.lit(depth).alias("depth"))
            .join(found, ["category_id", "ancestor_id"], "left_anti")
            .dropDuplicates(["category_id", "ancestor_id"])
        )
        if depth % 8 == 0:
            # Long walks cut their lineage in the session's checkpoint folder.
            step = step.checkpoint(eager=True)
        frontier = step
        found = found.unionByName(step)
    return found.withColumn("depth", F.col("depth").cast("int"))


def basket_contributions(cat_index: DataFrame) -> DataFrame:
    """What each leaf category adds to the change of the basket index since the day before.

    A category contributes its share of the day's weight times its distance from the previous
    day's basket index, less the same of the previous day, so that a day's contributions add up to
    the change of the index. A category present on only one of the two days has share 0 on the other.
    """
    of_day = Window.partitionBy("date")
    shares = (
        cat_index.filter("cat_index is not null")
        .withColumn("share", F.try_divide("cat_weight", F.sum("cat_weight").over(of_day)))
        .filter("share is not null")
    )
    # One row per day: the series window runs in a single, small partition.
    in_order = Window.orderBy("date")
    days = (
        shares.groupBy("date")
        .agg(F.sum(F.col("share") * F.col("cat_index")).alias("_basket"))
        .withColumns({"_next": F.lead("date").over(in_order), "_before": F.lag("_basket").over(in_order)})
    )
    now = shares.select("date", "category_id", "cat_index", "share")
    before = shares.join(days.select("date", "_next"), "date").select(
        F.col("_next").alias("date"),
        "category_id",
        F.col("cat_index").alias("prev_cat_index"),
        F.col("share").alias("prev_share"),
    )
    both = now.join(before, ["date", "category_id"], "full").fillna(0.0, ["share", "prev_share"])
    basket = F.col("_before")
    gained = F.coalesce(F.col("share") * (F.col("cat_index") - basket), F.lit(0.0))
    lost = F.coalesce(F.col("prev_share") * (F.col("prev_cat_index") - basket), F.lit(0.0))
    return both.join(days.filter("_before is not null").select("date", "_before"), "date").select(
        "date",
        "category_id",
        "cat_index",
        "prev_cat_index",
        "share",
        "prev_share",
        F.bround(gained - lost, 6).alias("contribution"),
    )
