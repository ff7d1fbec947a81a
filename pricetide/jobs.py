"""Ready-to-run jobs over a folder of the four raw tables.

Each function takes ``(spark, folder)``, where ``folder`` holds
``price_quotes``, ``basket_categories``, ``basket_products`` and
``basket_prices`` as Parquet, and returns the job's result DataFrame.
Parameters default to the tables' calendar: quotes and basket prices cover
2024-03-01 to 2024-05-29 and the base date is 2024-03-01.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide import storage
from pricetide.operators import (
    approx,
    basket,
    cleaning,
    drivers,
    indices,
    markets,
    models,
    multilateral,
    price_files,
    quality,
    reports,
    revisions,
    summaries,
    warehouse,
)
from pricetide.plans import basket_run, feeds, sales_weighted, warehouse_run
from pricetide.plans.layers import CLEAN_SCHEMA, layer_path
from pricetide.sinks import files as sinks
from pricetide.sinks.warehouse import load_monthly_table as _load_monthly
from pricetide.sources import (
    read_basket_categories,
    read_basket_prices,
    read_basket_products,
    read_price_quotes,
)
from pricetide.sources.tables import read_table, table_path

BASE_DATE = "2024-03-01"
LAST_DATE = "2024-05-29"


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_quotes(read_price_quotes(spark, folder))


def _summaries(spark: SparkSession, folder: str, *, shared: bool = False):
    """The three summaries; with ``shared`` the SKU summary is stored.

    Jobs that use the SKU summary along several branches (each pruned to
    different columns, so Spark cannot reuse one branch's shuffle for another)
    store it in the session's checkpoint folder, so quotes are cleaned once
    rather than once per branch.
    """
    sku = summaries.sku_daily(_clean(spark, folder))
    if shared:
        sku = storage.stored(sku, "sku_daily")
    return sku, summaries.category_daily(sku), summaries.overall_daily(sku)


def _indices(spark: SparkSession, folder: str, *, shared: bool = False) -> dict[str, DataFrame]:
    return indices.compute_indices(_summaries(spark, folder, shared=shared)[0], BASE_DATE)


# Cleaning -------------------------------------------------------------------


def clean_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """The clean quote layer: the six cleaning rules in order."""
    return _clean(spark, folder)


def drop_price_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes passing rules 1-4 and priced at most ten times their SKU-day median."""
    return cleaning.drop_price_spikes(read_price_quotes(spark, folder))


def drop_price_spikes_pooled(spark: SparkSession, folder: str) -> DataFrame:
    """The same spike rule against each SKU's median over all quote days."""
    return cleaning.drop_price_spikes(
        read_price_quotes(spark, folder), keys=cleaning.POOLED_SPIKE_KEYS
    )


def dedupe_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest quote of each shop listing and quote day."""
    return cleaning.dedupe_quotes(read_table(spark, folder, "price_quotes"))


def quarantine_rejected_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Store every rejected raw quote with the first cleaning rule it failed, and read them back."""
    path = layer_path(storage.new_run_folder(spark, "quarantine"), "quotes")
    raw = read_table(spark, folder, "price_quotes")
    cleaning.quarantine_rejected_quotes(raw).write.parquet(path)
    return spark.read.parquet(path)


# Summaries ------------------------------------------------------------------


def sku_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily SKU summary of the clean quotes."""
    return _summaries(spark, folder)[0]


def category_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily top-category summary, means of SKU means."""
    return _summaries(spark, folder)[1]


def overall_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily market summary over all SKUs."""
    return _summaries(spark, folder)[2]


def quote_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, mean price and total sales of the clean quotes."""
    return summaries.quote_totals(_clean(spark, folder))


# Indices --------------------------------------------------------------------


def sku_index(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed-base SKU index with change from the previous observed day."""
    sku, _, _ = _summaries(spark, folder)
    return indices.sku_index(sku, BASE_DATE)


def category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales-weighted category index with its change."""
    return _indices(spark, folder)["category"]


def category_index_matched_only(spark: SparkSession, folder: str) -> DataFrame:
    """Category index renormalised over SKUs with a base price."""
    sku, _, _ = _summaries(spark, folder)
    return indices.category_index(indices.sku_index(sku, BASE_DATE), matched_only=True)


def overall_index(spark: SparkSession, folder: str) -> DataFrame:
    """Daily overall index, the sales-weighted mean of category indices."""
    return _indices(spark, folder)["overall"]


def top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Per day except the base date, the largest SKU rises and falls."""
    return _indices(spark, folder)["top"]


def category_top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and top category, the five largest rises and falls, ranked."""
    sku, _, _ = _summaries(spark, folder)
    return indices.category_top_movers(indices.sku_index(sku, BASE_DATE), BASE_DATE)


def sales_share(spark: SparkSession, folder: str) -> DataFrame:
    """SKU shares of category-day sales and category shares of the day."""
    sku, cat, _ = _summaries(spark, folder, shared=True)
    return indices.sales_share(sku, cat)


def chained_overall_index(spark: SparkSession, folder: str) -> DataFrame:
    """Chain-linked overall index over SKUs seen on consecutive days."""
    return indices.chained_overall_index(_clean(spark, folder))


# Reports --------------------------------------------------------------------


def daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Overall index and change beside the day's totals, camelCase fields."""
    sku, _, ovr = _summaries(spark, folder, shared=True)
    return reports.daily_report(indices.compute_indices(sku, BASE_DATE)["overall"], ovr)


def category_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Category index and change beside the category's totals."""
    sku, cat, _ = _summaries(spark, folder, shared=True)
    return reports.category_daily_report(indices.compute_indices(sku, BASE_DATE)["category"], cat)


def _index_long(spark: SparkSession, folder: str) -> DataFrame:
    idx = _indices(spark, folder, shared=True)
    return reports.index_long(idx["overall"], idx["category"], idx["sku"])


def index_long(spark: SparkSession, folder: str) -> DataFrame:
    """All index levels in one long table."""
    return _index_long(spark, folder)


def all_indices(spark: SparkSession, folder: str) -> DataFrame:
    """All index levels and the top movers (``index_type`` ``top_mover``) in one long table."""
    found = _indices(spark, folder, shared=True)
    movers = found["top"].select(
        "date",
        F.lit("top_mover").alias("index_type"),
        F.col("sku_id").alias("dimension_value"),
        F.col("index").alias("index_value"),
        "change_pct",
        F.col("base_price").alias("base_value"),
    )
    return reports.index_long(found["overall"], found["category"], found["sku"]).unionByName(movers)


def index_range(spark: SparkSession, folder: str) -> DataFrame:
    """Days, lowest and highest value of the overall index."""
    return reports.index_range(_indices(spark, folder)["overall"])


def overview(spark: SparkSession, folder: str) -> DataFrame:
    """The ten earliest days of the market summary."""
    return reports.overview(_summaries(spark, folder)[2])


def category_overview(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten category-days by date and category."""
    return reports.category_overview(_summaries(spark, folder)[1])


def top_sku_days(spark: SparkSession, folder: str) -> DataFrame:
    """The ten SKU-days with the highest sales."""
    return reports.top_sku_days(_summaries(spark, folder)[0])


def index_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The overall index series in date order."""
    return reports.index_trend(_index_long(spark, folder))


def category_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The last day's ten categories with the largest index change."""
    return reports.category_ranking(_index_long(spark, folder), LAST_DATE)


def category_top_skus(spark: SparkSession, folder: str) -> DataFrame:
    """One category-day's twenty best-selling SKU rows."""
    # The default view is the digital-communications category on the last day.
    return reports.category_top_skus(_summaries(spark, folder)[0], "数码通讯", LAST_DATE)


def sku_index_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship SKU's rows of the long index table."""
    # The default view follows the flagship phone, the most-quoted SKU.
    return reports.sku_index_trend(_index_long(spark, folder), "SKU000000007")


def monthly_index_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: days, first, last, lowest and highest overall index."""
    return reports.monthly_index_summary(_indices(spark, folder)["overall"])


def promo_day_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Promotion days, weekends and ordinary days compared."""
    sku, _, ovr = _summaries(spark, folder, shared=True)
    return reports.promo_day_summary(ovr, indices.compute_indices(sku, BASE_DATE)["overall"])


# Fixed basket ---------------------------------------------------------------

def _basket(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return basket.compute_basket(
        read_basket_categories(spark, folder),
        read_basket_products(spark, folder),
        read_basket_prices(spark, folder),
        BASE_DATE,
    )


def leaf_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The leaf level of the basket category tree."""
    return basket.leaf_categories(read_basket_categories(spark, folder))


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The product master reduced to each product's last line."""
    return basket.latest_per_key(read_basket_products(spark, folder))


def basket_members(spark: SparkSession, folder: str) -> DataFrame:
    """Basket products: each product's latest line in a leaf category."""
    return _basket(spark, folder)["members"]


def basket_base_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Base-date price of every basket product that has one."""
    b = _basket(spark, folder)
    return basket.basket_base_prices(
        b["members"], basket.dated_prices(read_basket_prices(spark, folder)), BASE_DATE
    )


def basket_relatives(spark: SparkSession, folder: str) -> DataFrame:
    """Every price row of a basket product as a relative to its base price."""
    return _basket(spark, folder)["relatives"]


def basket_category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Daily weighted index of each basket leaf category with its weight."""
    return _basket(spark, folder)["category"]


def basket_index_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Basket index at every level of the category tree and the root."""
    return basket.basket_index_by_level(
        _basket(spark, folder)["category"], read_basket_categories(spark, folder)
    )


def category_ancestry(spark: SparkSession, folder: str) -> DataFrame:
    """Every ancestor of every basket category with its distance."""
    return basket.category_ancestry(read_basket_categories(spark, folder))


def read_dated_price_files(spark: SparkSession, folder: str) -> DataFrame:
    """Basket price rows dated from their file names."""
    return basket.dated_prices(read_basket_prices(spark, folder))


def index_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Sales-weighted and fixed-basket indices side by side per day."""
    sales_weighted = _indices(spark, folder, shared=True)["overall"].select(
        "date", F.col("index").alias("sales_weighted")
    )
    fixed = _basket(spark, folder)["index"].select("date", F.col("index").alias("basket"))
    return sales_weighted.join(fixed, "date", "full").select(
        "date", "sales_weighted", "basket", (F.col("basket") - F.col("sales_weighted")).alias("gap")
    )


# Data quality ---------------------------------------------------------------

# Top categories and marketplaces the quote feed is expected to carry.
KNOWN_CATEGORIES = (
    "休闲零食",
    "办公设备",
    "厨卫电器",
    "宠物生活",
    "家居清洁",
    "户外装备",
    "护肤彩妆",
    "数码通讯",
    "母婴用品",
    "男女服饰",
)
KNOWN_PLATFORMS = ("星河商城", "橙子拼团", "青禾优选")


def audit_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of each raw-quote data rule, one row per rule."""
    # Read with the file's own schema: a declared one would hide missing columns.
    raw = spark.read.parquet(table_path(folder, "price_quotes"))
    return quality.audit_quotes(raw, BASE_DATE, LAST_DATE, KNOWN_CATEGORIES, KNOWN_PLATFORMS)


def sku_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of raw SKUs that survive cleaning, against 80 percent."""
    raw = read_price_quotes(spark, folder)
    return quality.sku_coverage(raw, cleaning.clean_quotes(raw))


def duplicate_quote_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Shop listings quoted more than once on a day, and the kept quote."""
    return quality.duplicate_quote_groups(read_price_quotes(spark, folder))


def late_quote_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes collected after their quote day, by day and delay."""
    return quality.late_quote_report(read_price_quotes(spark, folder))


def skus_without_base(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs with no base-date summary row."""
    return quality.skus_without_base(_summaries(spark, folder)[0], BASE_DATE)


def sku_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days inside a SKU's observed span with no summary row."""
    return quality.sku_coverage_gaps(_summaries(spark, folder)[0])


def sku_price_carry_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Daily SKU price panel with gaps carried forward."""
    return quality.sku_price_carry_forward(_clean(spark, folder))


# Approximate aggregates -------------------------------------------------------


def approx_sku_median_price(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median price per SKU-day with a rank bound."""
    return approx.approx_sku_median_price(read_price_quotes(spark, folder))


def approx_distinct_shops(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes and approximate distinct shops per day and platform."""
    return approx.approx_distinct_shops(_clean(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile prices per category-day."""
    return approx.approx_price_quantiles(_clean(spark, folder))


# Models ---------------------------------------------------------------------


def category_price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Per category, least-squares slope of log sales on log price."""
    return models.category_price_elasticity(_summaries(spark, folder)[0])


def promo_uplift_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per category, least-squares effect of promotion days and weekends."""
    return models.promo_uplift_model(_summaries(spark, folder)[0])


def overall_index_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The overall index forecast for the next seven days."""
    return models.overall_index_forecast(_indices(spark, folder)["overall"])


def quote_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Robust price-anomaly score of every valid quote."""
    return models.quote_anomaly_scores(read_price_quotes(spark, folder))


# Warehouse layers, sinks and runs -------------------------------------------


def conform_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Raw quotes projected to the eight narrow warehouse columns."""
    return warehouse.conform_quotes(read_price_quotes(spark, folder))


def clean_quotes_basic(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse cleaning of the narrow quotes."""
    return warehouse.clean_quotes_basic(warehouse.conform_quotes(read_price_quotes(spark, folder)))


def sku_daily_basic(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse SKU-day summary: unrounded mean, sales and rows."""
    return summaries.sku_daily_basic(
        warehouse.clean_quotes_basic(warehouse.conform_quotes(read_price_quotes(spark, folder)))
    )


def select_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes of every day of the quote calendar, day parsed."""
    # The default run covers the whole quote calendar.
    return cleaning.select_date_range(
        read_table(spark, folder, "price_quotes"), BASE_DATE, LAST_DATE
    )


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every quote's date text, parsed day and validity flag."""
    return cleaning.normalize_dates(read_price_quotes(spark, folder))


def write_daily_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Store the clean layer by quote day and read back rows and sales per day."""
    path = layer_path(storage.new_run_folder(spark, "write_daily_partitions"), "clean")
    sinks.write_daily_partitions(_clean(spark, folder), path)
    stored = sinks.read_daily_partitions(spark, path, CLEAN_SCHEMA)
    return stored.groupBy("dt").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("sales").alias("sales")
    )


def write_summary_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the three summaries as CSV and read back rows and total sales."""
    from pricetide.plans.layers import SUMMARY_SCHEMAS

    root = storage.new_run_folder(spark, "write_summary_csv")
    sku, cat, ovr = _summaries(spark, folder, shared=True)
    parts = []
    for name, df, schema in (
        ("sku", sku, SUMMARY_SCHEMAS["sku_daily"]),
        ("category", cat, SUMMARY_SCHEMAS["category_daily"]),
        ("overall", ovr, SUMMARY_SCHEMAS["overall_daily"]),
    ):
        path = layer_path(root, name)
        sinks.write_summary_csv(df, path)
        back = spark.read.schema(schema).options(**sinks.CSV_OPTIONS).csv(path)
        parts.append(
            back.agg(F.count(F.lit(1)).alias("rows"), F.sum("total_sales").alias("total_sales"))
            .select(F.lit(name).alias("name"), "rows", "total_sales")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def write_json_records(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the SKU index as JSON Lines and parse it back.

    The overall index, the daily report and the basket index are published beside it, each as one
    JSON array.
    """
    root = storage.new_run_folder(spark, "write_json_records")
    sku, _, ovr = _summaries(spark, folder, shared=True)
    found = indices.compute_indices(sku, BASE_DATE)
    for name, feed in (
        ("overall_index", found["overall"]),
        ("daily_report", reports.daily_report(found["overall"], ovr)),
        ("basket_index", basket_overall_index(spark, folder)),
    ):
        sinks.write_json_array(feed, layer_path(root, name))
    si = found["sku"]
    path = layer_path(root, "sku_index")
    sinks.write_json_records(si, path, compression="gzip")
    return spark.read.schema(si.schema).json(path)


def load_monthly_table(spark: SparkSession, folder: str) -> DataFrame:
    """Append basic-clean quotes to an empty month-partitioned table; per-month totals."""
    path = layer_path(storage.new_run_folder(spark, "load_monthly_table"), "clean")
    _load_monthly(clean_quotes_basic(spark, folder), path)
    return warehouse_run.monthly_table_summary(spark, path)


def warehouse_load_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load the three warehouse layers; rows stored per layer and month."""
    root = storage.new_run_folder(spark, "warehouse_load_run")
    return warehouse_run.warehouse_load_run(spark, read_price_quotes(spark, folder), root)


def basket_index_run(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed-basket index series, also published as one JSON array."""
    feed = layer_path(storage.new_run_folder(spark, "basket_index_run"), "basket_index")
    return basket_run.basket_index_run(
        read_basket_categories(spark, folder),
        read_basket_products(spark, folder),
        read_basket_prices(spark, folder),
        BASE_DATE,
        feed,
    )


def _run(spark: SparkSession, folder: str, job: str) -> sales_weighted.RunResult:
    root = storage.new_run_folder(spark, job)
    return sales_weighted.run_sales_weighted(spark, read_price_quotes(spark, folder), root, BASE_DATE)


def sales_weighted_index_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole daily run over every quote day; returns the daily report."""
    return _run(spark, folder, "sales_weighted_index_run").report


def layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of each layer, observed during the run's own writes."""
    return sales_weighted.layer_counts(spark, _run(spark, folder, "layer_counts").counts)



# Building blocks of the runs, one job each ------------------------------------


def filter_positive_price(spark: SparkSession, folder: str) -> DataFrame:
    """Raw quotes with a positive, non-missing price."""
    return cleaning.filter_positive_price(read_price_quotes(spark, folder))


def filter_nonnegative_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Raw quotes with non-missing, non-negative sales (zero kept)."""
    return cleaning.filter_nonnegative_sales(read_price_quotes(spark, folder))


def filter_named(spark: SparkSession, folder: str) -> DataFrame:
    """Raw quotes whose name is neither null nor empty (not trimmed)."""
    return cleaning.filter_named(read_price_quotes(spark, folder))


def attach_base_price(spark: SparkSession, folder: str) -> DataFrame:
    """SKU summary rows paired with every base-date average price of their SKU."""
    return indices.attach_base_price(_summaries(spark, folder)[0], BASE_DATE).drop(indices.PRIMARY)


def attach_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Category index rows with the category summary's sales of the day."""
    sku, cat, _ = _summaries(spark, folder, shared=True)
    ci = indices.compute_indices(sku, BASE_DATE)["category"]
    return ci.join(cat.select("date", "category", "total_sales"), ["date", "category"], "left")


def basket_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product master lines that point to a leaf category (before the last-line rule)."""
    cats = read_basket_categories(spark, folder)
    leaves = F.broadcast(basket.leaf_categories(cats).select("category_id"))
    return read_basket_products(spark, folder).join(leaves, "category_id", "left_semi")


def basket_overall_index(spark: SparkSession, folder: str) -> DataFrame:
    """The daily fixed-basket index series."""
    return _basket(spark, folder)["index"]


def basket_index_change(spark: SparkSession, folder: str) -> DataFrame:
    """The basket index with its previous value and day-on-day change."""
    from pricetide.functions.series import period_change

    return period_change(_basket(spark, folder)["index"], [], ["date"])


def quote_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension over the span of parsable quote days."""
    return reports.calendar_of(cleaning.with_quote_day(read_price_quotes(spark, folder)))


def summarize(spark: SparkSession, folder: str) -> DataFrame:
    """SKU, category and market summaries stacked under a level column."""
    return reports.summaries_long(*_summaries(spark, folder, shared=True))



# Cross-shop and cross-platform prices ------------------------------------------


def sku_price_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of shop prices per SKU-day."""
    return markets.sku_price_dispersion(_clean(spark, folder))


def platform_price_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Each platform's mean price against the cross-platform mean per SKU-day."""
    return markets.platform_price_gap(_clean(spark, folder))


def promo_discount_check(spark: SparkSession, folder: str) -> DataFrame:
    """Promotion prices against each SKU's lowest price of the 30 days before."""
    return markets.promo_discount_check(_clean(spark, folder))


def sku_master(spark: SparkSession, folder: str) -> DataFrame:
    """One clean master record per SKU."""
    return markets.sku_master(read_price_quotes(spark, folder))


def category_index_rebased(
    spark: SparkSession, folder: str, new_base: str = "2024-04-15"
) -> DataFrame:
    """Store the category index, then rebase it to a later date from what is stored."""
    path = layer_path(storage.new_run_folder(spark, "category_index"), "category_index")
    category_index(spark, folder).write.parquet(path)
    return indices.rebase_category_index(spark.read.parquet(path), new_base)


def basket_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Each leaf category's contribution to the daily change of the basket index."""
    return basket.basket_contributions(_basket(spark, folder)["category"])


# Index methods and publications -------------------------------------------------


def weekly_multilateral_index(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly price index from all pairs of weeks."""
    return multilateral.weekly_multilateral_index(_clean(spark, folder))


def _sku_parts(spark: SparkSession, folder: str) -> DataFrame:
    rows = indices.sku_index_rows(_summaries(spark, folder)[0], BASE_DATE)
    return drivers.sku_parts(rows).checkpoint()


def overall_index_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's change of the overall index by category: prices, mix and SKUs without a base."""
    return drivers.index_drivers(_sku_parts(spark, folder))


def overall_index_std_error(spark: SparkSession, folder: str) -> DataFrame:
    """The overall index per day with its standard error over the choice of SKUs."""
    return drivers.index_std_error(_sku_parts(spark, folder))


def index_revision_run(spark: SparkSession, folder: str) -> DataFrame:
    """The overall index as it was known up to five days after each quote day."""
    return revisions.index_revisions(read_price_quotes(spark, folder), BASE_DATE)


def basket_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What is missing or wrong in each daily basket price file."""
    return price_files.audit_price_files(
        read_basket_prices(spark, folder),
        read_basket_products(spark, folder),
        read_basket_categories(spark, folder),
    )


def dashboard_feeds_run(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the dashboard's six feeds; the quotes are cleaned once for all of them."""
    sku, _, ovr = _summaries(spark, folder, shared=True)
    found = indices.compute_indices(sku, BASE_DATE)
    published = {
        "overall_index": found["overall"].select("date", "index", "change_pct"),
        "category_index": found["category"],
        "sku_index": found["sku"],
        "top_movers": found["top"],
        "daily_report": reports.daily_report(found["overall"], ovr),
        "basket_index": _basket(spark, folder)["index"],
    }
    return feeds.publish_feeds(spark, published, storage.new_run_folder(spark, "dashboard_feeds"))
