"""The fixed-basket index run: masters and dated price files to a published series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from pricetide.operators import basket
from pricetide.sinks.files import write_json_array


def basket_index_run(
    categories: DataFrame,
    products: DataFrame,
    prices: DataFrame,
    base_date: str | dt.date,
    feed_path: str,
    **weights,
) -> DataFrame:
    """Compute the daily basket index and publish it as one JSON array of
    ``{date, index}`` records sorted by date. Returns the series."""
    series = basket.compute_basket(categories, products, prices, base_date, **weights)["index"]
    write_json_array(series, feed_path)
    return series
