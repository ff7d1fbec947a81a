"""Rounding and exact means.

Prices carry two decimals and indices are rounded at every level, so a mean
that lands on half a cent must round the same way whatever order Spark sums
the rows in. Sums therefore run over decimals, and the only floating-point
step is one division just before rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Scale used to sum prices exactly; six places keep any realistic price whole.
PRICE_DECIMAL = T.DecimalType(18, 6)
# Indices are already rounded to cents when they are weighted.
INDEX_DECIMAL = T.DecimalType(18, 2)
# Sales counts as exact integers inside weighted sums.
SALES_DECIMAL = T.DecimalType(18, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r2(c: Column | str) -> Column:
    """Round half to even to two decimals; ``+ 0.0`` turns ``-0.0`` into ``0.0``."""
    return F.rint(_col(c) * 100) / 100 + 0.0


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so it neither passes ``> 0`` nor poisons a sum."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den``, null when the divisor is zero or null."""
    return F.try_divide(_col(num), _col(den))


def r2_exact_mean(c: Column | str) -> Column:
    """Aggregate: the mean of ``c`` rounded half-even to cents.

    The sum is exact (decimal) so the result does not depend on partitioning;
    null when the group has no non-null value.
    """
    c = _col(c)
    total = F.sum(c.cast(PRICE_DECIMAL))
    cents = F.try_divide((total * 100).cast("double"), F.count(c).cast("double"))
    return F.rint(cents) / 100 + 0.0


def exact_mean(c: Column | str) -> Column:
    """Aggregate: unrounded mean computed from an exact decimal sum."""
    c = _col(c)
    total = F.sum(c.cast(PRICE_DECIMAL))
    return F.try_divide(total.cast("double"), F.count(c).cast("double"))


def weighted_parts(value: Column | str, weight: Column | str) -> tuple[Column, Column]:
    """Aggregates ``(Σ value × weight over non-null values, Σ weight over all rows)``.

    ``value`` holds cent-rounded indices and ``weight`` integer sales, so both
    sums are exact.
    """
    value, weight = _col(value), _col(weight)
    num = F.sum(
        F.when(value.isNotNull(), value.cast(INDEX_DECIMAL) * weight.cast(SALES_DECIMAL))
    )
    den = F.sum(weight.cast(SALES_DECIMAL))
    return num, den


def r2_from_parts(num: Column | str, den: Column | str) -> Column:
    """r2(num / den) from exact decimal parts; 0.0 when undefined."""
    num, den = _col(num), _col(den)
    ratio = F.try_divide((num * 100).cast("double"), den.cast("double"))
    return F.coalesce(F.rint(ratio) / 100 + 0.0, F.lit(0.0))


def r2_weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Aggregate: r2(Σ value × weight / Σ weight), 0.0 when undefined.

    Rows with a null value keep their weight in the divisor, so an unmatched
    member pulls the mean towards zero.
    """
    num, den = weighted_parts(value, weight)
    return r2_from_parts(num, den)
