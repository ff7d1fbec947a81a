"""Explicit schemas of the input tables and of the main derived layers."""

from pyspark.sql import types as T

S, L, D, I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()

PRICE_QUOTES = T.StructType(
    [
        T.StructField("quote_id", L),
        T.StructField("date", S),
        T.StructField("sku_id", S),
        T.StructField("product_id", S),
        T.StructField("product_name", S),
        T.StructField("category_l1", S),
        T.StructField("category_l2", S),
        T.StructField("brand", S),
        T.StructField("platform", S),
        T.StructField("shop_id", S),
        T.StructField("price", D),
        T.StructField("sales", L),
        T.StructField("is_promo", I),
        T.StructField("collect_time", T.TimestampNTZType()),
    ]
)

BASKET_CATEGORIES = T.StructType(
    [
        T.StructField("category_id", S),
        T.StructField("parent_id", S),
        T.StructField("hierarchy", I),
        T.StructField("category_name", S),
        T.StructField("weight", D),
    ]
)

BASKET_PRODUCTS = T.StructType(
    [
        T.StructField("product_id", L),
        T.StructField("category_id", S),
        T.StructField("product_name", S),
        T.StructField("weight", D),
        T.StructField("line_no", L),
    ]
)

BASKET_PRICES = T.StructType(
    [
        T.StructField("file_name", S),
        T.StructField("line_no", L),
        T.StructField("product_id", L),
        T.StructField("price", D),
    ]
)

TABLE_SCHEMAS = {
    "price_quotes": PRICE_QUOTES,
    "basket_categories": BASKET_CATEGORIES,
    "basket_products": BASKET_PRODUCTS,
    "basket_prices": BASKET_PRICES,
}

# Columns of the clean quote layer: the raw columns with the quote day parsed.
CLEAN_QUOTE_COLUMNS = [f.name for f in PRICE_QUOTES.fields]

# Grouping keys of the SKU-day summary.
SKU_DAY_KEYS = ["date", "sku_id", "product_name", "category_l1", "category_l2", "brand"]

# Shop listing of a SKU on a quote day: the dedupe key.
LISTING_KEYS = ["date", "sku_id", "platform", "shop_id"]

SKU_DAILY = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("sku_id", S),
        T.StructField("product_name", S),
        T.StructField("category_l1", S),
        T.StructField("category_l2", S),
        T.StructField("brand", S),
        T.StructField("avg_price", D),
        T.StructField("total_sales", L),
        T.StructField("shop_count", L),
        T.StructField("record_count", L),
        T.StructField("min_price", D),
        T.StructField("max_price", D),
    ]
)
