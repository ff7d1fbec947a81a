"""Column-level helpers shared by the operators."""

from pricetide.functions.dates import (
    day_type,
    is_promo_day,
    is_weekend,
    month_key,
    parse_quote_day,
)
from pricetide.functions.numeric import (
    nan_to_null,
    r2,
    r2_exact_mean,
    r2_weighted_mean,
    safe_ratio,
)
from pricetide.functions.series import period_change

__all__ = [
    "day_type",
    "is_promo_day",
    "is_weekend",
    "month_key",
    "nan_to_null",
    "parse_quote_day",
    "period_change",
    "r2",
    "r2_exact_mean",
    "r2_weighted_mean",
    "safe_ratio",
]
