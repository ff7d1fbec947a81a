"""Quote-day parsing and calendar flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted quote-day text: four-digit year, one- or two-digit month and day.
QUOTE_DAY_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_quote_day(text: Column | str) -> Column:
    """Text like ``2024-03-05`` or ``2024-3-5`` to a date; null otherwise.

    Slashes, blanks, surrounding white space and impossible days such as
    ``2024-02-30`` give null.
    """
    text = _col(text)
    # Behind the pattern, Spark's string-to-date cast reads exactly this form
    # (one- or two-digit month and day) and yields null for impossible days.
    return F.when(text.rlike(QUOTE_DAY_PATTERN), text.try_cast("date"))


def month_key(day: Column | str) -> Column:
    """``yyyyMM`` text of a date, the warehouse partition key."""
    return F.date_format(_col(day), "yyyyMM")


def is_promo_day(day: Column | str) -> Column:
    """Wednesday or Friday (``weekday`` counts Monday as 0)."""
    return F.weekday(_col(day)).isin(2, 4)


def is_weekend(day: Column | str) -> Column:
    return F.weekday(_col(day)).isin(5, 6)


def day_type(day: Column | str) -> Column:
    """'promo', 'weekend' or 'ordinary'."""
    return (
        F.when(is_promo_day(day), F.lit("promo"))
        .when(is_weekend(day), F.lit("weekend"))
        .otherwise(F.lit("ordinary"))
    )
