"""Index methods, file checks and publications on hand-worked rows and against separate runs."""

from __future__ import annotations

import math
from collections import defaultdict
from pathlib import Path

from pyspark.sql import functions as F

from pricetide import jobs
from pricetide.operators import cleaning, indices, multilateral, price_files
from pricetide.plans import feeds
from pricetide.streaming import alerts
from tests.quotes import quotes

BASE = "2024-03-01"


def test_multilateral_index_by_hand(spark):
    # Two SKUs over three weeks; the second is missing in the middle one, and prices return.
    days = ["2024-03-04", "2024-03-13", "2024-03-24"]
    rows = [{"date": d, "sku_id": "A", "price": p, "sales": 10} for d, p in zip(days, (10.0, 20.0, 10.0), strict=True)]
    rows += [{"date": d, "sku_id": "B", "price": p, "sales": 10} for d, p in ((days[0], 10.0), (days[2], 40.0))]
    found = multilateral.weekly_multilateral_index(cleaning.clean_quotes(quotes(spark, rows))).orderBy("week").collect()
    assert [(str(r.week), r.skus) for r in found] == [("2024-03-04", 2), ("2024-03-11", 1), ("2024-03-18", 2)]
    direct = (0.5 + 0.8) / 2 * math.log(4)  # first to third week: only B changed
    two = math.log(2)  # first to second, and back to the third
    expected = [0, (two + two + direct + two) / 3, (direct + two - two + direct) / 3]
    assert all(math.isclose(r["index"], 100 * math.exp(x)) for r, x in zip(found, expected, strict=True))


def test_multilateral_index_equals_all_pairs_of_weeks(spark, sf0001):
    clean = jobs.clean_quotes(spark, sf0001)
    sold = defaultdict(lambda: defaultdict(lambda: [0, 0.0]))
    for r in clean.select(F.date_trunc("week", "date").cast("date").alias("week"), "sku_id", "price", "sales").collect():
        entry = sold[r.week][r.sku_id]
        entry[0] += r.sales
        entry[1] += r.price * r.sales
    weeks = {w: {s: (v / q, v) for s, (q, v) in skus.items() if q} for w, skus in sorted(sold.items())}

    def step(a, b):
        shared = weeks[a].keys() & weeks[b].keys()
        totals = [sum(weeks[w][s][1] for s in shared) for w in (a, b)]
        return sum(
            sum(weeks[w][s][1] / t for w, t in zip((a, b), totals, strict=True)) / 2 * math.log(weeks[b][s][0] / weeks[a][s][0])
            for s in shared
        )

    first = min(weeks)
    for r in multilateral.weekly_multilateral_index(clean).collect():
        mean = sum(step(first, k) + step(k, r.week) for k in weeks) / len(weeks)
        assert r.skus == len(weeks[r.week]) and math.isclose(r["index"], 100 * math.exp(mean), rel_tol=1e-9)


def test_multilateral_index_needs_shared_skus(spark):
    rows = [{"date": "2024-03-04", "sku_id": "A"}, {"date": "2024-03-13", "sku_id": "B"}]
    apart = multilateral.weekly_multilateral_index(cleaning.clean_quotes(quotes(spark, rows))).collect()
    assert [r["index"] for r in apart] == [None, None]
    one = multilateral.weekly_multilateral_index(cleaning.clean_quotes(quotes(spark, rows[:1]))).collect()
    assert [r["index"] for r in one] == [100.0]


def test_price_file_audit(spark):
    categories = spark.createDataFrame([("C1", None, 3, "x", 1.0)], "category_id string, parent_id string, hierarchy int, category_name string, weight double")
    products = spark.createDataFrame([(1, "C1", "a", 1.0, 1), (2, "C1", "b", 1.0, 2), (3, "C9", "c", 1.0, 3)], "product_id bigint, category_id string, product_name string, weight double, line_no bigint")
    name = "daily_prices_2024030{}.csv"
    rows = [(name.format(1), 1, 1, 5.0), (name.format(1), 2, 1, None), (name.format(1), 3, 9, 0.0), (name.format(3), 1, 3, float("nan")), ("other.csv", 1, 2, 1.0)]
    prices = spark.createDataFrame(rows, "file_name string, line_no bigint, product_id bigint, price double")
    found = {r.file_name: tuple(r)[1:] for r in price_files.audit_price_files(prices, products, categories).collect()}
    assert {k: v[1:] for k, v in found.items()} == {
        name.format(1): (3, 2, 1, 1, 1, 1, 1), name.format(2): (0, 0, 0, 0, 0, 0, 2),
        name.format(3): (1, 1, 0, 1, 0, 0, 2), "other.csv": (1, 1, 0, 0, 0, 0, 1),
    }
    assert found["other.csv"][0] is None and str(found[name.format(2)][0]) == "2024-03-02"
    assert price_files.audit_price_files(prices.limit(0), products, categories).count() == 0


def test_feeds_are_replaced(spark, tmp_path):
    table = spark.createDataFrame([("2024-03-01", None, "数码"), ("2024-03-02", 1.0, "x")], "date string, index double, b string")
    feed = {"one": table.withColumn("date", F.to_date("date")), "none": table.limit(0)}
    for _ in range(2):
        found = {r.feed: tuple(r)[1:] for r in feeds.publish_feeds(spark, feed, str(tmp_path)).collect()}
        assert found["one"][:2] == (2, "b,date,index") and str(found["one"][2]) == "2024-03-01"
        assert found["none"][0] == 0
    assert any('"index":null' in r.value and "数码" in r.value for r in spark.read.text(f"{tmp_path}/one").collect())


def test_price_alerts_for_any_cut_into_batches(spark, tmp_path):
    prices = [10.0, 10.0, 5.0, 5.0, 7.49, 11.24, 0.0, 0.3, 0.15]
    ids = [1, 2, 3, 3, 4, 5, 6, 7, 8]
    rows = quotes(spark, [{"quote_id": k, "price": p, "date": "2024-03-01"} for k, p in zip(ids, prices, strict=True)])
    found = []
    for cuts in ([0, 9], [0, 1, 3, 9]):
        root = str(tmp_path / str(len(cuts)))
        for start, end in zip(cuts, cuts[1:], strict=False):
            batch = spark.createDataFrame(rows.collect()[start:end], rows.schema)
            batch.coalesce(1).write.mode("append").parquet(f"{root}/in")
            stream = spark.readStream.schema(rows.schema).parquet(f"{root}/in")
            alerts.start_price_alert_stream(stream, root, f"{root}/ckpt").awaitTermination()
        found.append(sorted((r.quote_id, r.prev_price, r.price) for r in alerts.price_alerts_output(spark, root).collect()))
    assert found[0] == found[1] == [(3, 10.0, 5.0), (5, 7.49, 11.24), (7, 11.24, 0.3), (8, 0.3, 0.15)]


def test_a_replayed_batch_repeats_no_alert(spark, tmp_path):
    follower = alerts.ListingFollower(str(tmp_path), "0.5")
    first, second = (quotes(spark, [{"quote_id": k, "price": p}]) for k, p in ((1, 10.0), (2, 5.0)))
    for number, batch in ((0, first), (1, second), (1, second), (2, second)):
        follower(batch, number)
    found = alerts.price_alerts_output(spark, str(tmp_path)).collect()
    assert [(r.quote_id, r.prev_price, r.price, r.change_pct) for r in found] == [(2, 10.0, 5.0, -50.0)]
