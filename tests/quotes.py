"""Builders for small made-up quote frames used by the rule tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pricetide import schemas
from pricetide.functions.numeric import nan_to_null

_DEFAULTS = {
    "date": "2024-03-01",
    "sku_id": "SKU000000001",
    "product_id": "P000000001",
    "product_name": "Brand phone SKU000000001",
    "category_l1": "cat-a",
    "category_l2": "cat-a/x",
    "brand": "Brand",
    "platform": "p1",
    "shop_id": "SHOP_P1_00001",
    "price": 100.0,
    "sales": 10,
    "is_promo": 0,
    "collect_time": dt.datetime(2024, 3, 1, 12, 0, 0),
}


def quotes(spark, rows):
    """Raw quotes from partial dicts; quote_id follows the list order."""
    full = []
    for i, r in enumerate(rows):
        d = dict(_DEFAULTS)
        d.update(r)
        d.setdefault("quote_id", i)
        if "quote_id" not in r:
            d["quote_id"] = i
        full.append(tuple(d[f.name] for f in schemas.PRICE_QUOTES.fields))
    df = spark.createDataFrame(full, schemas.PRICE_QUOTES)
    return df.withColumn("price", nan_to_null(F.col("price")))
