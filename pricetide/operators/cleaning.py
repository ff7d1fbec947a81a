"""Quote cleaning: validity filters, price-spike removal and dedupe.

The rules run in a fixed order, because later rules depend on which rows the
earlier ones left: (1) the quote day parses, (2) the price is positive,
(3) sales are non-negative, (4) the name is non-empty, (5) the price is at
most ``spike_factor`` times the exact median price of its SKU-day among rows
passing 1-4, (6) one quote per shop listing and day, the earliest arrival
(smallest ``quote_id``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.dates import parse_quote_day
from pricetide.schemas import CLEAN_QUOTE_COLUMNS, LISTING_KEYS

SPIKE_FACTOR = 10.0
DAILY_SPIKE_KEYS = ("date", "sku_id")
POOLED_SPIKE_KEYS = ("sku_id",)

# Cleaning rules, in the order they are applied; a rejected row carries the
# name of the first rule it fails.
REJECT_REASONS = ("date", "price", "sales", "name", "spike", "duplicate")


def with_quote_day(raw: DataFrame) -> DataFrame:
    """Replace the date text with the parsed quote day; unparsable rows drop."""
    return raw.withColumn("date", parse_quote_day("date")).filter(F.col("date").isNotNull())


def price_ok() -> F.Column:
    # Spark orders NaN above every number.
    return F.col("price").isNotNull() & ~F.isnan("price") & (F.col("price") > 0)


def sales_ok() -> F.Column:
    return F.col("sales").isNotNull() & (F.col("sales") >= 0)


def name_ok() -> F.Column:
    return F.col("product_name").isNotNull() & (F.col("product_name") != "")


def filter_positive_price(df: DataFrame) -> DataFrame:
    return df.filter(price_ok())


def filter_nonnegative_sales(df: DataFrame) -> DataFrame:
    return df.filter(sales_ok())


def filter_named(df: DataFrame) -> DataFrame:
    return df.filter(name_ok())


def valid_quotes(raw: DataFrame) -> DataFrame:
    """Rules 1-4: parsable day, positive price, non-negative sales, a name."""
    return (
        with_quote_day(raw)
        .transform(filter_positive_price)
        .transform(filter_nonnegative_sales)
        .transform(filter_named)
    )


def group_statistics(rows: DataFrame, keys: Sequence[str], **statistics: F.Column) -> DataFrame:
    """One row per group of ``keys`` with the given aggregates, ready to join back onto rows.

    Grouping by a struct of the keys makes that join shuffle both sides itself. Only then can
    adaptive execution split the partitions of groups with very many rows over several tasks.
    """
    grouped = rows.groupBy(F.struct(*keys).alias("_group"))
    aggregates = [column.alias(name) for name, column in statistics.items()]
    return grouped.agg(*aggregates).select("_group.*", *statistics)


def _with_group_median(rows: DataFrame, valid: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach ``_median``, the exact, interpolated median price of each group's ``valid`` rows.

    The aggregate holds one count per distinct price and is combined before the shuffle, so a
    SKU-day costs its number of distinct prices, not its number of quotes.
    """
    medians = group_statistics(valid, keys, _median=F.median("price"))
    return rows.join(medians, list(keys), "left")


def _kept_by_spike_rule(valid: DataFrame, keys: Sequence[str], factor: float) -> DataFrame:
    joined = _with_group_median(valid, valid, keys)
    return joined.filter(F.col("price") <= F.col("_median") * factor).select(*CLEAN_QUOTE_COLUMNS)


def drop_price_spikes(
    raw: DataFrame, *, keys: Sequence[str] = DAILY_SPIKE_KEYS, factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Rules 1-5: keep rows priced at most ``factor`` × their group median.

    ``keys`` is the SKU-day by default; ``POOLED_SPIKE_KEYS`` pools each SKU
    over all days. Exactly ``factor`` × is kept; copies count in the median.
    """
    return _kept_by_spike_rule(valid_quotes(raw), keys, factor)


def dedupe_quotes(df: DataFrame) -> DataFrame:
    """Keep the earliest-arrived quote of each shop listing and quote day.

    Rows whose date text does not parse are dropped; nulls in the listing
    key match each other. Identical re-delivered copies collapse to one row.

    Rows that already lie together by SKU-day stay where they are. Otherwise they are shuffled by
    listing, and each task passes on only one row per listing.
    """
    if dict(df.dtypes)["date"] == "string":
        df = with_quote_day(df)
    w = Window.partitionBy(*LISTING_KEYS).orderBy("quote_id")
    return (
        df.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def clean_quotes(raw: DataFrame, *, factor: float = SPIKE_FACTOR) -> DataFrame:
    """The clean quote layer: rules 1-6 in order; ``date`` becomes a date.

    Quotes are shuffled once, by SKU-day, for the median, the listings and any summary by SKU-day.
    For SKU-days that are too large for one task this sets ``forceOptimizeSkewedJoin`` in the session:
    adaptive execution then splits them and shuffles once more, which it otherwise wouldn't.
    """
    raw.sparkSession.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    return dedupe_quotes(_kept_by_spike_rule(valid_quotes(raw), DAILY_SPIKE_KEYS, factor))


# Largest number of identical copies that one task writes from one counted row.
COPY_CHUNK = 100_000


def quarantine_rejected_quotes(raw: DataFrame, *, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Every raw row the cleaning drops, as stored, with the first rule it failed.

    Kept rows plus quarantined rows equal the raw rows; of identical copies
    one is kept and the others are duplicates. Copies travel as one counted
    row, so a pile of them costs no more than a single quote until it is
    written out again, in chunks that are spread over tasks.
    """
    day = parse_quote_day("date")
    early_reason = (
        F.when(day.isNull(), F.lit("date"))
        .when(~price_ok(), F.lit("price"))
        .when(~sales_ok(), F.lit("sales"))
        .when(~name_ok(), F.lit("name"))
    )
    dated = raw.withColumns({"_reason": early_reason, "_text": F.col("date"), "date": day})
    judged = _with_group_median(dated, valid_quotes(raw), DAILY_SPIKE_KEYS).withColumn(
        "_reason",
        F.coalesce("_reason", F.when(F.col("price") > F.col("_median") * factor, F.lit("spike"))),
    )
    copies = judged.groupBy(*CLEAN_QUOTE_COLUMNS, "_text", "_reason").agg(F.count("*").alias("_n"))
    listing = Window.partitionBy(F.struct(*LISTING_KEYS, "_reason")).orderBy("quote_id")
    is_kept = F.col("_reason").isNull() & (F.row_number().over(listing) == 1)
    rejected = copies.withColumn("_n", F.col("_n") - is_kept.cast("long")).filter("_n > 0")
    chunks = rejected.withColumn(
        "_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(COPY_CHUNK).cast("long")))
    ).repartition("quote_id", "_from")
    size = F.least(F.lit(COPY_CHUNK), F.col("_n") - F.col("_from")).cast("int")
    return (
        chunks.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), size)))
        .withColumns({"date": F.col("_text"), "reason": F.coalesce("_reason", F.lit("duplicate"))})
        .select(*CLEAN_QUOTE_COLUMNS, "reason")
    )


def select_date_range(
    raw: DataFrame,
    start: str | None = None,
    end: str | None = None,
    day: str | None = None,
) -> DataFrame:
    """Rows whose quote day lies in ``[start, end]``; ``day`` overrides both.

    Unparsable days drop; a reversed range returns no rows. Open ends are
    unbounded.
    """
    if day is not None:
        start = end = day
    parsed = with_quote_day(raw)
    if start is not None:
        parsed = parsed.filter(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        parsed = parsed.filter(F.col("date") <= F.lit(end).cast("date"))
    return parsed


def normalize_dates(raw: DataFrame) -> DataFrame:
    """Every row with its date text, the parsed day (or null) and a validity flag."""
    day = parse_quote_day("date")
    return raw.select(
        "quote_id",
        F.col("date").alias("date_text"),
        day.alias("date"),
        day.isNotNull().alias("valid"),
    )
