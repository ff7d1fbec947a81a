"""Models and sketches against brute-force results on the same rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from pricetide import jobs
from pricetide.operators import approx, cleaning, models


def test_elasticity_matches_numpy(spark, sf001):
    sku = jobs.sku_daily(spark, sf001)
    got = {r.category_l1: r for r in models.category_price_elasticity(sku).collect()}
    pdf = sku.filter("total_sales > 0 AND avg_price > 0").select(
        "category_l1", "avg_price", "total_sales"
    ).toPandas()
    for cat, g in pdf.groupby("category_l1"):
        x, y = np.log(g.avg_price.to_numpy()), np.log(g.total_sales.to_numpy().astype(float))
        slope, intercept = np.polyfit(x, y, 1)
        r2 = np.corrcoef(x, y)[0, 1] ** 2
        assert math.isclose(got[cat].slope, slope, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(got[cat].intercept, intercept, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(got[cat].fit_r2, r2, rel_tol=1e-6, abs_tol=1e-9)


def test_promo_uplift_matches_least_squares(spark, sf001):
    sku = jobs.sku_daily(spark, sf001)
    got = {r.category_l1: r for r in models.promo_uplift_model(sku).collect()}
    pdf = sku.filter("total_sales > 0").select("category_l1", "date", "total_sales").toPandas()
    for cat, g in pdf.groupby("category_l1"):
        wd = np.array([d.weekday() for d in g.date])
        X = np.column_stack([np.ones(len(g)), np.isin(wd, [2, 4]), np.isin(wd, [5, 6])]).astype(float)
        beta = np.linalg.lstsq(X, np.log(g.total_sales.to_numpy().astype(float)), rcond=None)[0]
        assert np.allclose([got[cat].b0, got[cat].b_promo, got[cat].b_weekend], beta, rtol=1e-6, atol=1e-9)
        assert math.isclose(got[cat].uplift_promo, math.exp(beta[1]) - 1, rel_tol=1e-6, abs_tol=1e-9)


def test_forecast_recovers_trend_and_promo_offset(spark):
    start = dt.date(2024, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(60)]

    def truth(d):
        t = (d - start).days
        return 100.0 + 0.5 * t + (2.0 if d.weekday() in (2, 4) else 0.0)

    oi = spark.createDataFrame([(d, truth(d)) for d in days], "date date, index double")
    fc = models.overall_index_forecast(oi, horizon=7).orderBy("date").collect()
    assert [r.date for r in fc] == [days[-1] + dt.timedelta(days=i) for i in range(1, 8)]
    # Held-out accuracy on the known generating rule.
    errors = [abs(r.forecast - truth(r.date)) for r in fc]
    assert max(errors) < 0.6


def test_anomaly_scores_flag_planted_spikes(spark, sf001):
    from pricetide.sources import read_price_quotes

    raw = read_price_quotes(spark, sf001)
    scores = models.quote_anomaly_scores(raw)
    valid = cleaning.valid_quotes(raw)
    assert scores.count() == raw.count()
    assert scores.filter("score is not null").count() >= valid.count()
    assert scores.filter("score is not null and not price > 0").count() == 0
    spikes = valid.join(
        cleaning.quarantine_rejected_quotes(raw).filter("reason = 'spike'").select("quote_id"),
        "quote_id",
        "left_semi",
    )
    flagged = scores.join(spikes.select("quote_id"), "quote_id", "left_semi")
    assert flagged.count() > 0
    assert flagged.filter(~F.col("is_anomaly")).count() == 0
    assert scores.filter("is_anomaly").count() < 0.1 * scores.count()


def test_approx_median_rank_error_within_bound(spark, sf001):
    from pricetide.sources import read_price_quotes

    raw = read_price_quotes(spark, sf001)
    got = {(r.date, r.sku_id): (r.rows, r.approx_median) for r in approx.approx_sku_median_price(raw).collect()}
    pdf = cleaning.valid_quotes(raw).select("date", "sku_id", "price").toPandas()
    for (d, s), g in pdf.groupby(["date", "sku_id"]):
        prices = np.sort(g.price.to_numpy())
        n, m = got[(d, s)]
        assert n == len(prices)
        target = math.ceil(n / 2)
        tol = max(1, 0.01 * n)
        ranks = [i + 1 for i, p in enumerate(prices) if p == m]
        assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_approx_distinct_shops_within_five_percent(spark, sf001):
    clean = jobs.clean_quotes(spark, sf001)
    got = approx.approx_distinct_shops(clean).collect()
    exact = {
        (r.date, r.platform): r.n
        for r in clean.groupBy("date", "platform").agg(F.countDistinct("shop_id").alias("n")).collect()
    }
    for r in got:
        assert abs(r.approx_shops - exact[(r.date, r.platform)]) <= 0.05 * exact[(r.date, r.platform)]


def test_approx_quantiles_ordered(spark, sf001):
    q = jobs.approx_price_quantiles(spark, sf001)
    assert q.filter("p10 > p50 OR p50 > p90").count() == 0


def test_chained_index_starts_at_100(spark, sf001):
    ch = jobs.chained_overall_index(spark, sf001).orderBy("date").collect()
    assert ch[0]["index"] == 100.0 and ch[0].link is None
    for prev, cur in zip(ch, ch[1:]):
        assert math.isclose(cur["index"], prev["index"] * cur.link, rel_tol=1e-9)
