"""Fixed-basket weighting, tree roll-up and ancestry on made-up masters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pricetide.operators import basket

CATS = "category_id string, parent_id string, hierarchy int, category_name string, weight double"
PRODS = "product_id bigint, category_id string, product_name string, weight double, line_no bigint"
PRICES = "file_name string, line_no bigint, product_id bigint, price double"


def _tree(spark):
    return spark.createDataFrame(
        [
            ("C01", None, 1, "root", 1.0),
            ("C0101", "C01", 2, "mid", 1.0),
            ("C010101", "C0101", 3, "X", 0.6),
            ("C010102", "C0101", 3, "Y", 0.4),
        ],
        CATS,
    )


def test_basket_weights_and_absent_categories(spark):
    cats = _tree(spark)
    prods = spark.createDataFrame(
        [
            (1, "C010101", "a", 3.0, 0),
            (2, "C010101", "b", 1.0, 1),
            (3, "C010102", "c", 1.0, 2),
        ],
        PRODS,
    )
    prices = spark.createDataFrame(
        [
            ("daily_prices_20240301.csv", 0, 1, 100.0),
            ("daily_prices_20240301.csv", 1, 2, 100.0),
            ("daily_prices_20240301.csv", 2, 3, 100.0),
            ("daily_prices_20240302.csv", 0, 1, 110.0),
            ("daily_prices_20240302.csv", 1, 2, 90.0),
            ("daily_prices_20240302.csv", 2, 3, 120.0),
            ("daily_prices_20240303.csv", 0, 1, 110.0),
            ("daily_prices_20240303.csv", 1, 2, 90.0),
        ],
        PRICES,
    )
    out = basket.compute_basket(cats, prods, prices, "2024-03-01")
    series = {r.date: r["index"] for r in out["index"].collect()}
    assert series == {dt.date(2024, 3, 1): 100.0, dt.date(2024, 3, 2): 111.0, dt.date(2024, 3, 3): 105.0}
    levels = basket.basket_index_by_level(out["category"], cats)
    mid = {r.date: r["index"] for r in levels.filter(F.col("category_id") == "C0101").collect()}
    root = {r.date: r["index"] for r in levels.filter(F.col("category_id") == "ALL").collect()}
    top = {r.date: r["index"] for r in levels.filter(F.col("category_id") == "C01").collect()}
    # A parent with one child that day has that child's index.
    assert abs(mid[dt.date(2024, 3, 3)] - 105.0) < 1e-9
    assert top == root == mid


def test_null_relatives_keep_weight_and_last_line_wins(spark):
    cats = _tree(spark)
    prods = spark.createDataFrame(
        [
            (1, "C010101", "a", 1.0, 0),
            (2, "C010101", "b", 1.0, 1),
            (2, "C0101", "b", 5.0, 2),  # a later line moving it to a non-leaf is ignored
        ],
        PRODS,
    )
    prices = spark.createDataFrame(
        [
            ("daily_prices_20240301.csv", 0, 1, 100.0),
            ("daily_prices_20240301.csv", 1, 2, 100.0),
            ("daily_prices_20240302.csv", 0, 1, 120.0),
            ("daily_prices_20240302.csv", 1, 2, None),
            ("not_a_price_file.csv", 0, 1, 1.0),
        ],
        PRICES,
    )
    out = basket.compute_basket(cats, prods, prices, "2024-03-01")
    members = {r.product_id: r.weight for r in out["members"].collect()}
    assert members == {1: 1.0, 2: 1.0}
    day2 = out["category"].filter(F.col("date") == dt.date(2024, 3, 2)).first()
    assert abs(day2.cat_index - 60.0) < 1e-9


def test_latest_per_key_keeps_one_row_per_product(spark):
    prods = spark.createDataFrame(
        [(1, "C1", "a", None, 0), (1, "C2", "a2", 2.0, 5), (2, "C3", "b", 1.0, 1)], PRODS
    )
    got = {r.product_id: (r.category_id, r.line_no) for r in basket.latest_per_key(prods).collect()}
    assert got == {1: ("C2", 5), 2: ("C3", 1)}


def test_ancestry_depths_and_cycles(spark):
    cats = _tree(spark)
    anc = {(r.category_id, r.ancestor_id): r.depth for r in basket.category_ancestry(cats).collect()}
    assert anc == {
        ("C0101", "C01"): 1,
        ("C010101", "C0101"): 1,
        ("C010101", "C01"): 2,
        ("C010102", "C0101"): 1,
        ("C010102", "C01"): 2,
    }
    cyclic = spark.createDataFrame(
        [("A", "B", 1, "a", None), ("B", "A", 1, "b", None), ("C", "Z", 1, "c", None)], CATS
    )
    anc = {(r.category_id, r.ancestor_id): r.depth for r in basket.category_ancestry(cyclic).collect()}
    assert anc == {("A", "B"): 1, ("A", "A"): 2, ("B", "A"): 1, ("B", "B"): 2}


def test_ancestry_law_on_tables(spark, sf001):
    from pricetide.sources import read_basket_categories

    cats = read_basket_categories(spark, sf001)
    anc = basket.category_ancestry(cats)
    leaves = cats.filter(F.col("hierarchy") == 3).select("category_id")
    counts = anc.join(leaves, "category_id").groupBy("category_id").count()
    assert counts.filter(F.col("count") != 2).count() == 0
