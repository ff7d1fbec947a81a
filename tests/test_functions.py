"""Column helpers: quote-day parsing, calendar flags and month keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pricetide.functions.dates import day_type, month_key, parse_quote_day


def test_quote_day_parsing(spark):
    cases = [
        ("2024-03-05", dt.date(2024, 3, 5)),
        ("2024-3-5", dt.date(2024, 3, 5)),
        ("2024-03-5", dt.date(2024, 3, 5)),
        ("2024/03/05", None),
        ("", None),
        (None, None),
        (" 2024-03-05", None),
        ("2024-03-05 ", None),
        ("2024-03-05T10:00", None),
        ("2024-02-30", None),
        ("2024-13-01", None),
        ("24-03-05", None),
        ("2024-003-05", None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r.d for r in df.select(parse_quote_day("t").alias("d")).collect()]
    assert got == [d for _, d in cases]


def test_day_types_and_months(spark):
    days = [dt.date(2024, 3, 4) + dt.timedelta(days=i) for i in range(7)]  # Monday to Sunday
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select(day_type("d").alias("t"), month_key("d").alias("m")).collect()
    assert [r.t for r in rows] == [
        "ordinary", "ordinary", "promo", "ordinary", "promo", "weekend", "weekend"
    ]
    assert {r.m for r in rows} == {"202403"}
    assert df.select(F.min(month_key("d"))).first()[0] == "202403"
