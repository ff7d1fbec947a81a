"""Period-on-period change of an index series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.numeric import r2


def period_change(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    value: str = "index",
) -> DataFrame:
    """Add ``prev`` (the value on the series' previous row) and ``change_pct``.

    The previous row is the previous observed row, not the previous calendar
    day. ``change_pct = r2((value / prev - 1) * 100)`` and is 0 on a first row,
    beside a null value, or after a zero.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    prev = F.lag(value).over(w)
    change = r2((F.try_divide(F.col(value), F.col("prev")) - 1) * 100)
    return df.withColumn("prev", prev).withColumn("change_pct", F.coalesce(change, F.lit(0.0)))
