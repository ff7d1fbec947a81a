"""Cross-shop and cross-platform price jobs against pandas on the same rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from pricetide import jobs
from pricetide.operators import basket, cleaning, markets
from tests.quotes import quotes


def test_dispersion_matches_pandas(spark, sf0001):
    clean = jobs.clean_quotes(spark, sf0001)
    got = {(r.date, r.sku_id): r for r in markets.sku_price_dispersion(clean).collect()}
    pdf = clean.select("date", "sku_id", "shop_id", "price").toPandas()
    for (d, s), g in pdf.groupby(["date", "sku_id"]):
        r = got[(d, s)]
        p = g.price.to_numpy()
        assert r.quotes == len(p) and r.shops == g.shop_id.dropna().nunique()
        assert math.isclose(r.spread_ratio, p.max() / p.min(), rel_tol=1e-12)
        assert math.isclose(r.cv, p.std() / p.mean(), rel_tol=1e-9, abs_tol=1e-12)


def test_platform_gap_matches_pandas(spark, sf0001):
    clean = jobs.clean_quotes(spark, sf0001)
    got = {(r.date, r.sku_id, r.platform): r for r in markets.platform_price_gap(clean).collect()}
    pdf = clean.select("date", "sku_id", "platform", "price").toPandas()
    means = pdf.groupby(["date", "sku_id", "platform"]).price.mean().reset_index()
    for (d, s), g in means.groupby(["date", "sku_id"]):
        market = g.price.mean()
        for _, row in g.iterrows():
            r = got[(d, s, row.platform)]
            assert math.isclose(r.market_price, market, rel_tol=1e-9)
            expected = np.rint((row.price / market - 1) * 100 * 100) / 100
            assert abs(r.gap_pct - expected) <= 0.010001


def test_promotions_are_compared_with_the_days_before(spark):
    raw = quotes(
        spark,
        [
            {"date": "2024-03-01", "price": 50.0, "is_promo": 1},
            {"date": "2024-03-31", "price": 40.0, "is_promo": 1},
            {"date": "2024-04-01", "price": 45.0, "is_promo": None},
            {"date": "2024-04-05", "price": 44.0, "is_promo": 1},
        ],
    )
    rows = markets.promo_discount_check(cleaning.clean_quotes(raw)).orderBy("date").collect()
    assert [(r.price, r.prior_low, r.genuine) for r in rows] == [
        (50.0, None, None), (40.0, 50.0, True), (44.0, 40.0, False)
    ]
    assert math.isclose(rows[1].discount_pct, 20.0) and math.isclose(rows[2].discount_pct, -10.0)


def test_master_ignores_blanks_around_names(spark):
    names = ["phone", "phone\u3000", " phone", "a  b", "a  b", "", None, " "]
    rows = [{"product_name": n, "brand": "x" if k % 2 else "w", "date": f"2024-3-{k + 1}"} for k, n in enumerate(names)]
    raw = quotes(spark, [*rows, {**rows[0], "quote_id": 0}, {"sku_id": "other", "brand": None, "date": "bad"}])
    master = {r.sku_id: r for r in markets.sku_master(raw).collect()}
    found = master["SKU000000001"]
    assert (found.product_name, found.brand, found.name_variants, found.quotes) == ("phone", "w", 5, 8)
    assert (str(found.first_date), str(found.last_date)) == ("2024-03-01", "2024-03-08")
    assert (master["other"].brand, master["other"].first_date) == (None, None)


def test_rebased_index_is_100_on_its_base(spark, sf0001):
    before = {(r.date, r.category): r for r in jobs.category_index(spark, sf0001).collect()}
    rows = jobs.category_index_rebased(spark, sf0001).collect()
    assert len(rows) == len(before)
    for r in rows:
        base = before.get((dt.date(2024, 4, 15), r.category))
        assert r.base_index == (base and base["index"])
        if r.base_index:
            assert abs(r["index"] - before[r.date, r.category]["index"] / r.base_index * 100) <= 0.0050001
        assert r.change_pct == before[r.date, r.category].change_pct


def test_contributions_add_up_to_the_change(spark):
    days = [dt.date(2024, 3, d) for d in (1, 2, 4)]
    rows = [
        (days[0], "a", 100.0, 1.0), (days[0], "b", 100.0, 3.0),
        (days[1], "a", 110.0, 1.0), (days[1], "b", 100.0, 3.0), (days[1], "c", None, 3.0),
        (days[2], "b", 104.0, 3.0), (days[2], "c", 100.0, 1.0),
    ]
    table = spark.createDataFrame(rows, "date date, category_id string, cat_index double, cat_weight double")
    found = {(r.date, r.category_id): r.contribution for r in basket.basket_contributions(table).collect()}
    assert found[days[1], "a"] == 2.5 and found[days[1], "b"] == 0.0 and len(found) == 5
    assert math.isclose(sum(v for (day, _), v in found.items() if day == days[2]), 103.0 - 102.5)
