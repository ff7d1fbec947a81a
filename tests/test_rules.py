"""Hand-worked cases of the cleaning, summary and index rules on made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pricetide.functions.numeric import r2
from pricetide.operators import cleaning, indices, summaries
from tests.quotes import quotes

D1, D2, D3 = "2024-03-01", "2024-03-02", "2024-03-03"


def _vals(df, col):
    return [r[col] for r in df.collect()]


def test_r2_rounds_half_to_even(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.675,), (-0.001,)], "x double")
    assert _vals(df.select(r2("x").alias("y")), "y") == [0.12, 1.01, 2.68, 0.0]


def test_exact_mean_rounds_half_cent_to_even(spark):
    raw = quotes(
        spark,
        [
            {"price": 10.00, "shop_id": "a"},
            {"price": 10.01, "shop_id": "b"},
            {"price": 10.01, "shop_id": "a", "sku_id": "S2"},
            {"price": 10.02, "shop_id": "b", "sku_id": "S2"},
        ],
    )
    sku = summaries.sku_daily(cleaning.clean_quotes(raw))
    got = {r.sku_id: r.avg_price for r in sku.collect()}
    assert got == {"SKU000000001": 10.00, "S2": 10.02}


def test_missing_zero_and_nan_prices_are_dropped(spark):
    raw = quotes(
        spark,
        [
            {"price": float("nan"), "shop_id": "a"},
            {"price": None, "shop_id": "b"},
            {"price": 0.0, "shop_id": "c"},
            {"price": 5.0, "shop_id": "d", "sales": 0},
            {"price": 5.0, "shop_id": "e", "product_name": " "},
            {"price": 5.0, "shop_id": "f", "product_name": ""},
            {"price": 5.0, "shop_id": "g", "sales": -1},
            {"price": 5.0, "shop_id": "h", "date": "2024/03/01"},
        ],
    )
    assert sorted(_vals(cleaning.clean_quotes(raw), "shop_id")) == ["d", "e"]


def test_spike_filter_boundaries(spark):
    def kept(prices):
        raw = quotes(spark, [{"price": p, "shop_id": f"s{i}"} for i, p in enumerate(prices)])
        return sorted(_vals(cleaning.clean_quotes(raw), "price"))

    assert kept([100.0, 100.0, 1000.0]) == [100.0, 100.0, 1000.0]
    assert kept([100.0, 100.0, 1000.01]) == [100.0, 100.0]
    assert kept([100.0, 2000.0]) == [100.0, 2000.0]


def test_dedupe_keeps_first_surviving_quote(spark):
    raw = quotes(spark, [{"price": -5.0}, {"price": 10.0}, {"price": 12.0}])
    assert _vals(cleaning.clean_quotes(raw), "price") == [10.0]


def test_null_shops_match_in_dedupe(spark):
    raw = quotes(spark, [{"shop_id": None, "price": 1.0}, {"shop_id": None, "price": 2.0}])
    assert _vals(cleaning.dedupe_quotes(raw), "price") == [1.0]


def test_category_mean_is_mean_of_sku_means(spark):
    raw = quotes(
        spark,
        [
            {"sku_id": "A", "price": 10.0, "shop_id": "1"},
            {"sku_id": "A", "price": 20.0, "shop_id": "2"},
            {"sku_id": "A", "price": 30.0, "shop_id": "3"},
            {"sku_id": "B", "price": 100.0, "shop_id": "1"},
        ],
    )
    _, cat, ovr = summaries.summarize(cleaning.clean_quotes(raw))
    assert _vals(cat, "avg_price") == [60.0]
    assert _vals(ovr, "avg_price") == [60.0]


def test_null_brand_is_clean_but_not_summarised(spark):
    raw = quotes(spark, [{"brand": None}, {"sku_id": "B"}])
    clean = cleaning.clean_quotes(raw)
    assert clean.count() == 2
    assert _vals(summaries.sku_daily(clean), "sku_id") == ["B"]


def _sku_rows(spark, rows):
    cols = "date date, sku_id string, product_name string, category_l1 string, category_l2 string, brand string, avg_price double, total_sales bigint, shop_count bigint, record_count bigint, min_price double, max_price double"
    data = [
        (dt.date.fromisoformat(d), s, s, c, c, "b", p, n, 1, 1, p, p) for d, s, c, p, n in rows
    ]
    return spark.createDataFrame(data, cols)


def test_sales_weighted_category_index(spark):
    sku = _sku_rows(
        spark,
        [(D1, "A", "c", 100.0, 300), (D1, "B", "c", 100.0, 100), (D2, "A", "c", 110.0, 300), (D2, "B", "c", 90.0, 100)],
    )
    ci = indices.category_index(indices.sku_index(sku, D1)).filter(F.col("date") == D2)
    assert _vals(ci, "index") == [105.0]


def test_missing_base_pulls_index_down_unless_matched_only(spark):
    sku = _sku_rows(
        spark,
        [(D1, "A", "c", 100.0, 300), (D2, "A", "c", 110.0, 300), (D2, "B", "c", 90.0, 100)],
    )
    si = indices.sku_index(sku, D1)
    day2 = F.col("date") == D2
    assert _vals(indices.category_index(si).filter(day2), "index") == [82.5]
    assert _vals(indices.category_index(si, matched_only=True).filter(day2), "index") == [110.0]


def test_zero_sales_category_gets_zero(spark):
    sku = _sku_rows(spark, [(D1, "A", "c", 100.0, 0)])
    assert _vals(indices.category_index(indices.sku_index(sku, D1)), "index") == [0.0]


def test_change_is_against_previous_observed_row(spark):
    sku = _sku_rows(spark, [(D1, "A", "c", 100.0, 1), (D3, "A", "c", 120.0, 1)])
    si = indices.sku_index(sku, D1).orderBy("date").collect()
    assert [r.change_pct for r in si] == [0.0, 20.0]
    assert si[0].prev is None


def test_change_after_zero_index_is_zero(spark):
    sku = _sku_rows(
        spark, [(D1, "A", "c", 100.0, 1), (D2, "A", "c", 0.001, 1), (D3, "A", "c", 100.0, 1)]
    )
    si = indices.sku_index(sku, D1).orderBy("date").collect()
    assert [r["index"] for r in si] == [100.0, 0.0, 100.0]
    assert [r.change_pct for r in si] == [0.0, -100.0, 0.0]


def test_two_base_names_double_rows_but_weights_count_once(spark):
    cols = "date date, sku_id string, product_name string, category_l1 string, category_l2 string, brand string, avg_price double, total_sales bigint, shop_count bigint, record_count bigint, min_price double, max_price double"
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    sku = spark.createDataFrame(
        [
            (d1, "A", "n1", "c", "c", "b", 100.0, 10, 1, 1, 100.0, 100.0),
            (d1, "A", "n2", "c", "c", "b", 200.0, 10, 1, 1, 200.0, 200.0),
            (d2, "A", "n1", "c", "c", "b", 100.0, 10, 1, 1, 100.0, 100.0),
        ],
        cols,
    )
    si = indices.sku_index(sku, d1)
    assert si.count() == 6
    idx = indices.compute_indices(sku, d1)
    joined = indices.overall_index(idx["category"], summaries.category_daily(sku))
    assert idx["overall"].orderBy("date").collect() == joined.orderBy("date").collect()


def test_top_movers_repeat_rows_on_small_days(spark):
    sku = _sku_rows(
        spark,
        [(D1, s, "c", 100.0, 1) for s in "ABC"] + [(D2, s, "c", p, 1) for s, p in zip("ABC", (90.0, 100.0, 120.0))],
    )
    top = indices.top_movers(indices.sku_index(sku, D1), D1, n=50)
    assert top.count() == 6
    assert top.filter(F.col("date") == D1).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from pricetide import jobs

    base = jobs.overall_index(spark, sf0001).orderBy("date").collect()
    from pricetide.sources import read_price_quotes

    raw = read_price_quotes(spark, sf0001).repartition(7, "quote_id")
    sku, _, _ = summaries.summarize(cleaning.clean_quotes(raw))
    again = indices.compute_indices(sku, jobs.BASE_DATE)["overall"].orderBy("date").collect()
    assert base == again


def test_a_dominant_sku_day_is_spread_over_tasks(spark):
    # Made-up quotes: nine in ten are of one SKU on one day.
    size = 25_000
    starts = quotes(spark, [{"quote_id": k * size} for k in range(8)]).repartition(8)
    raw = starts.withColumn("quote_id", F.explode(F.sequence("quote_id", F.col("quote_id") + size - 1)))
    number = F.col("quote_id").cast("string")
    raw = raw.withColumns({"shop_id": number, "sku_id": F.when(F.col("quote_id") % 10 == 0, number).otherwise("hot")})
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        clean = cleaning.clean_quotes(raw)
        assert len(clean.collect()) == 200_000
        plan = clean._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert "skew=true" in plan


def test_quotes_are_shuffled_once_up_to_the_sku_summary(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sku = summaries.sku_daily(cleaning.clean_quotes(quotes(spark, [{}])))
        plan = sku._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The quotes, their distinct prices and the medians.
    assert plan.count("Exchange hashpartitioning") == 3


def test_quarantine_and_clean_partition_the_raw_rows(spark, odd):
    from pricetide.sources import read_price_quotes

    raw = read_price_quotes(spark, odd)
    clean = cleaning.clean_quotes(raw)
    rejected = cleaning.quarantine_rejected_quotes(raw)
    assert clean.count() + rejected.count() == raw.count()
    reasons = {r.reason for r in rejected.select("reason").distinct().collect()}
    assert reasons <= set(cleaning.REJECT_REASONS)


def test_pile_of_identical_copies(spark):
    # Made-up re-delivery: one quote repeated 300 times beside ordinary quotes.
    rows = [{"quote_id": 5, "price": 100.0, "shop_id": "dup"}] * 300
    rows += [{"quote_id": 10 + i, "price": 100.0 + i, "shop_id": f"s{i % 7}"} for i in range(40)]
    rows += [{"quote_id": 99, "price": 5000.0, "shop_id": "s1"}]
    raw = quotes(spark, rows)
    clean = cleaning.clean_quotes(raw)
    assert clean.filter(F.col("shop_id") == "dup").count() == 1
    assert cleaning.drop_price_spikes(raw).count() == 340
    rejected = cleaning.quarantine_rejected_quotes(raw)
    # 299 extra copies of the pile, plus 40 ordinary quotes over 7 shop listings.
    assert rejected.filter(F.col("reason") == "duplicate").count() == 299 + (40 - 7)
    assert rejected.filter(F.col("reason") == "spike").count() == 1
    assert rejected.count() + clean.count() == raw.count()
