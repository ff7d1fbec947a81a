"""Causes and firmness of the overall index against plain Python on the same index rows."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from pricetide import jobs
from pricetide.operators import indices
from tests.conftest import table_folder
from tests.quotes import quotes


def index_rows(spark, folder):
    """Per day, the index rows sold: category, SKU, index, sales, and sales without copies."""
    days = defaultdict(list)
    for r in indices.sku_index_rows(jobs.sku_daily(spark, folder), jobs.BASE_DATE).collect():
        days[r.date].append((r.category_l1, r.sku_id, r["index"] or 0.0, r.total_sales, r.total_sales * r._primary))
    return days


def overall(rows):
    """The overall index of a day, unrounded; None if nothing was sold."""
    sums = defaultdict(lambda: [0.0, 0, 0])
    for category, _, index, sales, own in rows:
        for k, x in enumerate((index * sales, sales, own)):
            sums[category][k] += x
    total = sum(own for _, _, own in sums.values())
    return sum(points / sales * own for points, sales, own in sums.values() if sales) / total if total else None


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_standard_error_equals_leaving_out_each_sku(spark, name):
    days = index_rows(spark, table_folder(name))
    found = {r.date: r for r in jobs.overall_index_std_error(spark, table_folder(name)).collect()}
    assert found.keys() == days.keys()
    for day, rows in days.items():
        skus = {sku for _, sku, _, sales, _ in rows if sales}
        assert found[day].skus == len(skus)
        whole = overall(rows)
        assert found[day]["index"] == (whole if whole is None else pytest.approx(whole))
        if len(skus) < 2:
            assert found[day].std_error is None
            continue
        left = [overall([r for r in rows if r[1] != sku]) for sku in skus]
        mean = sum(left) / len(left)
        expected = math.sqrt((len(left) - 1) / len(left) * sum((x - mean) ** 2 for x in left))
        assert found[day].std_error == pytest.approx(expected, abs=2e-6)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_effects_add_up_to_the_change(spark, name):
    levels = {day: overall(rows) for day, rows in index_rows(spark, table_folder(name)).items()}
    days = sorted(day for day, level in levels.items() if level is not None)
    sums = defaultdict(float)
    for r in jobs.overall_index_drivers(spark, table_folder(name)).collect():
        sums[r.date] += r.price_effect + r.mix_effect + r.no_base_effect
    assert sorted(sums) == days[1:]
    for before, day in zip(days, days[1:]):
        assert sums[day] == pytest.approx(levels[day] - levels[before], abs=1e-4)
