"""DuckDB statements stating what the quote, summary and index jobs return.

They run over views named after the raw tables (``price_quotes`` and the
three basket tables) and serve as an independent statement of each job's
result in the test suite. ``r2`` is written out as half-even rounding of
cents.
"""

# Quotes with NaN prices as null and the quote day parsed from its text.
_PARSED = """
parsed AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN TRY_CAST(lpad(split_part(date, '-', 1), 4, '0') || '-' ||
                       lpad(split_part(date, '-', 2), 2, '0') || '-' ||
                       lpad(split_part(date, '-', 3), 2, '0') AS DATE) END AS date,
    CASE WHEN isnan(price) THEN NULL ELSE price END AS price)
  FROM price_quotes
)"""

_VALID = """
valid AS (
  SELECT * FROM parsed
  WHERE date IS NOT NULL AND price > 0 AND sales >= 0
    AND product_name IS NOT NULL AND product_name <> ''
)"""

_CLEAN = """
unspiked AS (
  SELECT * EXCLUDE (med) FROM (
    SELECT *, median(price) OVER (PARTITION BY date, sku_id) AS med FROM valid)
  WHERE price <= med * 10
),
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY date, sku_id, platform, shop_id ORDER BY quote_id) AS rn
    FROM unspiked)
  WHERE rn = 1
)"""

_SUMMARIES = """
sku_daily AS (
  SELECT date, sku_id, product_name, category_l1, category_l2, brand,
         round_even(CAST(sum(CAST(price AS DECIMAL(18,6))) * 100 AS DOUBLE) / count(price), 0) / 100 + 0.0 AS avg_price,
         CAST(sum(sales) AS BIGINT) AS total_sales,
         count(DISTINCT shop_id) AS shop_count,
         count(*) AS record_count,
         round_even(min(price) * 100, 0) / 100 + 0.0 AS min_price,
         round_even(max(price) * 100, 0) / 100 + 0.0 AS max_price
  FROM clean
  WHERE date IS NOT NULL AND sku_id IS NOT NULL AND product_name IS NOT NULL
    AND category_l1 IS NOT NULL AND category_l2 IS NOT NULL AND brand IS NOT NULL
  GROUP BY ALL
),
category_daily AS (
  SELECT date, category_l1 AS category,
         round_even(CAST(sum(CAST(avg_price AS DECIMAL(18,6))) * 100 AS DOUBLE) / count(avg_price), 0) / 100 + 0.0 AS avg_price,
         CAST(sum(total_sales) AS BIGINT) AS total_sales,
         count(DISTINCT sku_id) AS sku_count,
         CAST(sum(record_count) AS BIGINT) AS record_count,
         min(min_price) AS min_price, max(max_price) AS max_price
  FROM sku_daily GROUP BY ALL
),
overall_daily AS (
  SELECT date,
         round_even(CAST(sum(CAST(avg_price AS DECIMAL(18,6))) * 100 AS DOUBLE) / count(avg_price), 0) / 100 + 0.0 AS avg_price,
         CAST(sum(total_sales) AS BIGINT) AS total_sales,
         count(DISTINCT sku_id) AS total_skus,
         CAST(sum(record_count) AS BIGINT) AS total_records,
         min(min_price) AS min_price, max(max_price) AS max_price
  FROM sku_daily GROUP BY ALL
)"""

# change_pct of a series from its value and previous value.
_CHANGE = "coalesce(round_even((index / nullif(prev, 0) - 1) * 100 * 100, 0) / 100 + 0.0, 0.0)"

_INDICES = f"""
base AS (
  SELECT sku_id, avg_price AS base_price FROM sku_daily WHERE date = DATE '2024-03-01'
),
sku_index0 AS (
  SELECT s.*, b.base_price,
         round_even(s.avg_price / nullif(b.base_price, 0) * 100 * 100, 0) / 100 + 0.0 AS index
  FROM sku_daily s LEFT JOIN base b USING (sku_id)
),
sku_index1 AS (
  SELECT *, lag(index) OVER (PARTITION BY sku_id ORDER BY date, product_name,
                             category_l1, category_l2, brand, base_price) AS prev
  FROM sku_index0
),
sku_index AS (SELECT *, {_CHANGE} AS change_pct FROM sku_index1),
category_index0 AS (
  SELECT date, category_l1 AS category,
         coalesce(round_even(CAST(sum(CASE WHEN index IS NOT NULL THEN
                    CAST(index AS DECIMAL(18,2)) * CAST(total_sales AS DECIMAL(18,0)) END) * 100 AS DOUBLE)
                  / nullif(CAST(sum(total_sales) AS DOUBLE), 0), 0) / 100 + 0.0, 0.0) AS index
  FROM sku_index GROUP BY ALL
),
category_index1 AS (
  SELECT *, lag(index) OVER (PARTITION BY category ORDER BY date) AS prev FROM category_index0
),
category_index AS (SELECT *, {_CHANGE} AS change_pct FROM category_index1),
overall_index0 AS (
  SELECT c.date,
         coalesce(round_even(CAST(sum(CAST(c.index AS DECIMAL(18,2)) * CAST(d.total_sales AS DECIMAL(18,0))) * 100 AS DOUBLE)
                  / nullif(CAST(sum(d.total_sales) AS DOUBLE), 0), 0) / 100 + 0.0, 0.0) AS index
  FROM category_index c LEFT JOIN category_daily d USING (date, category)
  GROUP BY ALL
),
overall_index1 AS (SELECT *, lag(index) OVER (ORDER BY date) AS prev FROM overall_index0),
overall_index AS (SELECT *, {_CHANGE} AS change_pct FROM overall_index1)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


_QUOTE_COLS = (
    "quote_id, date, sku_id, product_id, product_name, category_l1, category_l2, brand, "
    "platform, shop_id, price, sales, is_promo, collect_time"
)

CLEAN_QUOTES = _with(_PARSED, _VALID, _CLEAN) + f"\nSELECT {_QUOTE_COLS} FROM clean"

DROP_PRICE_SPIKES = (
    _with(_PARSED, _VALID)
    + f"\nSELECT {_QUOTE_COLS} FROM (SELECT *, median(price) OVER (PARTITION BY date, sku_id) AS med"
    " FROM valid) WHERE price <= med * 10"
)

DROP_PRICE_SPIKES_POOLED = (
    _with(_PARSED, _VALID)
    + f"\nSELECT {_QUOTE_COLS} FROM (SELECT *, median(price) OVER (PARTITION BY sku_id) AS med"
    " FROM valid) WHERE price <= med * 10"
)

# The same with prices as stored, NaN included.
_PARSED_AS_STORED = _PARSED.replace("CASE WHEN isnan(price) THEN NULL ELSE price END AS price", "price AS price")

DEDUPE_QUOTES = (
    _with(_PARSED_AS_STORED)
    + f"\nSELECT {_QUOTE_COLS} FROM (SELECT *, row_number() OVER ("
    "PARTITION BY date, sku_id, platform, shop_id ORDER BY quote_id) AS rn"
    " FROM parsed WHERE date IS NOT NULL) WHERE rn = 1"
)

_CHAIN = _with(_PARSED, _VALID, _CLEAN, _SUMMARIES, _INDICES)

SKU_DAILY = _CHAIN + "\nSELECT * FROM sku_daily"
CATEGORY_DAILY = _CHAIN + "\nSELECT * FROM category_daily"
OVERALL_DAILY = _CHAIN + "\nSELECT * FROM overall_daily"
SKU_INDEX = _CHAIN + "\nSELECT * FROM sku_index"
CATEGORY_INDEX = _CHAIN + "\nSELECT date, category, index, prev, change_pct FROM category_index"
OVERALL_INDEX = _CHAIN + "\nSELECT date, index, prev, change_pct FROM overall_index"

DAILY_REPORT = _CHAIN + """
SELECT o.date, o.index AS overallIndex, o.change_pct AS changePct,
       d.total_skus AS totalSkus, d.total_sales AS totalSales, d.avg_price AS avgPrice
FROM overall_index o LEFT JOIN overall_daily d USING (date)"""

TOP_MOVERS = _CHAIN + """,
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY date ORDER BY change_pct DESC, sku_id, product_name,
                       category_l1, category_l2, brand, base_price) AS up,
    row_number() OVER (PARTITION BY date ORDER BY change_pct ASC, sku_id, product_name,
                       category_l1, category_l2, brand, base_price) AS down
  FROM sku_index WHERE date <> DATE '2024-03-01'
)
SELECT * EXCLUDE (up, down) FROM ranked WHERE up <= 25
UNION ALL
SELECT * EXCLUDE (up, down) FROM ranked WHERE down <= 25"""

QUOTE_TOTALS = _with(_PARSED, _VALID, _CLEAN) + """
SELECT count(*) AS rows,
       CAST(sum(CAST(price AS DECIMAL(18,6))) AS DOUBLE) / nullif(count(price), 0) AS avg_price,
       CAST(sum(sales) AS BIGINT) AS total_sales
FROM clean"""

INDEX_LONG = _CHAIN + """
SELECT date, 'overall' AS index_type, 'ALL' AS dimension_value, index AS index_value,
       change_pct, 100.0 AS base_value FROM overall_index
UNION ALL
SELECT date, 'category', category, index, change_pct, 100.0 FROM category_index
UNION ALL
SELECT date, 'sku', sku_id, index, change_pct, base_price FROM sku_index"""

ALL_INDICES = INDEX_LONG + f"""
UNION ALL
SELECT date, 'top_mover', sku_id, index, change_pct, base_price FROM ({TOP_MOVERS})"""

CATEGORY_DAILY_REPORT = _CHAIN + """
SELECT c.date, c.category, c.index, c.change_pct, d.sku_count, d.total_sales, d.avg_price
FROM category_index c LEFT JOIN category_daily d USING (date, category)"""

INDEX_RANGE = _CHAIN + """
SELECT count(*) AS days, min(index) AS min_index, max(index) AS max_index FROM overall_index"""

OVERVIEW = _CHAIN + """
SELECT date, avg_price, total_sales, total_skus, total_records
FROM overall_daily ORDER BY date LIMIT 10"""

CATEGORY_OVERVIEW = _CHAIN + """
SELECT date, category, avg_price, total_sales
FROM category_daily ORDER BY date, category COLLATE "C" LIMIT 10"""

TOP_SKU_DAYS = _CHAIN + """
SELECT date, sku_id, product_name, avg_price, total_sales
FROM sku_daily ORDER BY total_sales DESC, date, sku_id, product_name LIMIT 10"""

MONTHLY_INDEX_SUMMARY = _CHAIN + """
SELECT strftime(date, '%Y%m') AS month, count(*) AS days,
       arg_min(index, date) AS first_index, arg_max(index, date) AS last_index,
       min(index) AS min_index, max(index) AS max_index
FROM overall_index GROUP BY ALL"""

SKU_COVERAGE = _CHAIN + """
SELECT r.n AS skus_raw, c.n AS skus_clean, c.n / r.n AS ratio, c.n / r.n >= 0.8 AS passed
FROM (SELECT count(DISTINCT sku_id) AS n FROM price_quotes) r,
     (SELECT count(DISTINCT sku_id) AS n FROM clean) c"""

SALES_SHARE = _CHAIN + """
SELECT date, 'sku' AS level, category_l1 AS parent, sku_id AS member, product_name,
       total_sales / nullif(sum(total_sales) OVER (PARTITION BY date, category_l1), 0) AS share
FROM sku_daily
UNION ALL
SELECT date, 'category', 'ALL', category, NULL,
       total_sales / nullif(sum(total_sales) OVER (PARTITION BY date), 0)
FROM category_daily"""

CATEGORY_INDEX_MATCHED_ONLY = _CHAIN + f""",
m0 AS (
  SELECT date, category_l1 AS category,
         coalesce(round_even(CAST(sum(CASE WHEN index IS NOT NULL THEN
                    CAST(index AS DECIMAL(18,2)) * CAST(total_sales AS DECIMAL(18,0)) END) * 100 AS DOUBLE)
                  / nullif(CAST(sum(CASE WHEN index IS NOT NULL THEN total_sales END) AS DOUBLE), 0), 0) / 100 + 0.0, 0.0) AS index
  FROM sku_index GROUP BY ALL
),
m1 AS (SELECT *, lag(index) OVER (PARTITION BY category ORDER BY date) AS prev FROM m0)
SELECT date, category, index, prev, {_CHANGE} AS change_pct FROM m1"""

CATEGORY_TOP_MOVERS = _CHAIN + """,
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY date, category_l1 ORDER BY change_pct DESC, sku_id, product_name, base_price) AS up,
    row_number() OVER (PARTITION BY date, category_l1 ORDER BY change_pct ASC, sku_id, product_name, base_price) AS down
  FROM sku_index WHERE date <> DATE '2024-03-01'
)
SELECT date, category_l1, 'up' AS direction, CAST(up AS INTEGER) AS rank, sku_id, product_name, index, change_pct
FROM ranked WHERE up <= 5
UNION ALL
SELECT date, category_l1, 'down', CAST(down AS INTEGER), sku_id, product_name, index, change_pct
FROM ranked WHERE down <= 5"""

INDEX_TREND = _CHAIN + "\nSELECT date, index AS index_value, change_pct FROM overall_index"

CATEGORY_RANKING = _CHAIN + """
SELECT category AS dimension_value, index AS index_value, change_pct FROM category_index
WHERE date = DATE '2024-05-29' ORDER BY change_pct DESC, category COLLATE "C" LIMIT 10"""

CATEGORY_TOP_SKUS = _CHAIN + """
SELECT date, sku_id, product_name, avg_price, total_sales FROM sku_daily
WHERE category_l1 = '数码通讯' AND date = DATE '2024-05-29'
ORDER BY total_sales DESC, sku_id COLLATE "C", product_name COLLATE "C" LIMIT 20"""

SKU_INDEX_TREND = _CHAIN + """
SELECT date, index AS index_value, change_pct, base_price AS base_value FROM sku_index
WHERE sku_id = 'SKU000000007'"""

PROMO_DAY_SUMMARY = _CHAIN + """
SELECT CASE WHEN dayofweek(d.date) IN (3, 5) THEN 'promo'
            WHEN dayofweek(d.date) IN (0, 6) THEN 'weekend' ELSE 'ordinary' END AS day_type,
       count(*) AS days, avg(o.index) AS mean_index, avg(d.total_sales) AS mean_sales,
       avg(d.avg_price) AS mean_price
FROM overall_daily d LEFT JOIN overall_index o USING (date) GROUP BY ALL"""

CHAINED_OVERALL_INDEX = _with(_PARSED, _VALID, _CLEAN) + """,
sku_day AS (
  SELECT sku_id, date, CAST(sum(CAST(price AS DECIMAL(18,6))) AS DOUBLE) / count(price) AS p,
         sum(sales) AS s
  FROM clean GROUP BY ALL
),
days AS (SELECT date, lag(date) OVER (ORDER BY date) AS prev_date FROM (SELECT DISTINCT date FROM clean)),
matched AS (
  SELECT t.date, sum(t.s * t.p / y.p) AS num, sum(t.s) AS den
  FROM sku_day t JOIN days d USING (date) JOIN sku_day y ON y.sku_id = t.sku_id AND y.date = d.prev_date
  GROUP BY t.date
),
links AS (
  SELECT d.date, CASE WHEN d.prev_date IS NULL THEN NULL
                      ELSE coalesce(m.num / nullif(m.den, 0), 1.0) END AS link
  FROM days d LEFT JOIN matched m USING (date)
)
SELECT date, 100.0 * exp(sum(ln(coalesce(link, 1.0))) OVER (ORDER BY date)) AS index, link FROM links"""

# Quality jobs ---------------------------------------------------------------

AUDIT_QUOTES = _with(_PARSED) + """,
raw AS (
  SELECT p.date AS day, q.date AS date_text, q.price, q.sales, q.product_name, q.sku_id,
         q.platform, q.category_l1
  FROM price_quotes q POSITIONAL JOIN parsed p
),
counts AS (
  SELECT
    count(*) FILTER (WHERE day IS NULL) AS date_format,
    count(*) FILTER (WHERE day NOT BETWEEN DATE '2024-03-01' AND DATE '2024-05-29') AS date_range,
    count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS price_missing,
    count(*) FILTER (WHERE price <= 0) AS price_not_positive,
    count(*) FILTER (WHERE sales IS NULL) AS sales_missing,
    count(*) FILTER (WHERE sales < 0) AS sales_negative,
    count(*) FILTER (WHERE product_name IS NULL OR product_name = '') AS name_empty,
    0 AS required_columns,
    count(*) FILTER (WHERE date_text IS NULL OR sku_id IS NULL OR platform IS NULL) AS null_keys,
    count(*) FILTER (WHERE category_l1 IS NOT NULL AND category_l1 NOT IN
      ('休闲零食','办公设备','厨卫电器','宠物生活','家居清洁','户外装备','护肤彩妆','数码通讯','母婴用品','男女服饰')) AS unknown_category,
    count(*) FILTER (WHERE platform IS NOT NULL AND platform NOT IN ('星河商城','橙子拼团','青禾优选')) AS unknown_platform
  FROM raw
)
SELECT rule, CAST(violations AS BIGINT) AS violations FROM counts
UNPIVOT (violations FOR rule IN (date_format, date_range, price_missing, price_not_positive,
  sales_missing, sales_negative, name_empty, required_columns, null_keys, unknown_category,
  unknown_platform))"""

DUPLICATE_QUOTE_GROUPS = _with(_PARSED) + """
SELECT date, sku_id, platform, shop_id, count(*) AS rows, count(DISTINCT quote_id) AS quote_ids,
       min(quote_id) AS kept_quote_id, min(price) AS min_price, max(price) AS max_price
FROM parsed WHERE date IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

LATE_QUOTE_REPORT = _with(_PARSED) + """
SELECT date, CAST(CAST(collect_time AS DATE) - date AS INTEGER) AS lag_days, count(*) AS rows
FROM parsed
WHERE date IS NOT NULL AND collect_time IS NOT NULL AND CAST(collect_time AS DATE) > date
GROUP BY ALL"""

SKUS_WITHOUT_BASE = _CHAIN + """
SELECT sku_id, min(date) AS first_date, count(DISTINCT date) AS days,
       CAST(sum(total_sales) AS BIGINT) AS total_sales
FROM sku_daily GROUP BY sku_id
HAVING count(*) FILTER (WHERE date = DATE '2024-03-01') = 0"""

SKU_COVERAGE_GAPS = _CHAIN + """,
span AS (SELECT sku_id, min(date) AS f, max(date) AS l FROM sku_daily GROUP BY sku_id),
cal AS (SELECT sku_id, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS missing_date FROM span)
SELECT sku_id, missing_date FROM cal
WHERE missing_date NOT IN (SELECT f FROM span s WHERE s.sku_id = cal.sku_id)
  AND missing_date NOT IN (SELECT l FROM span s WHERE s.sku_id = cal.sku_id)
  AND NOT EXISTS (SELECT 1 FROM sku_daily d WHERE d.sku_id = cal.sku_id AND d.date = cal.missing_date)"""

SKU_PRICE_CARRY_FORWARD = _with(_PARSED, _VALID, _CLEAN) + """,
obs AS (
  SELECT sku_id, date,
         round_even(CAST(sum(CAST(price AS DECIMAL(18,6))) * 100 AS DOUBLE) / count(price), 0) / 100 + 0.0 AS p
  FROM clean GROUP BY ALL
),
span AS (SELECT sku_id, min(date) AS f, max(date) AS l FROM obs GROUP BY sku_id),
cal AS (SELECT sku_id, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS date FROM span)
SELECT c.sku_id, c.date,
       last_value(o.p IGNORE NULLS) OVER (PARTITION BY c.sku_id ORDER BY c.date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price,
       o.p IS NULL AS imputed
FROM cal c LEFT JOIN obs o USING (sku_id, date)"""

# Basket ---------------------------------------------------------------------

_BASKET = """
leaves AS (SELECT * FROM basket_categories WHERE hierarchy = 3),
members AS (
  SELECT product_id, category_id, weight, line_no FROM (
    SELECT p.*, row_number() OVER (PARTITION BY product_id ORDER BY line_no DESC) AS rn
    FROM basket_products p WHERE category_id IN (SELECT category_id FROM leaves))
  WHERE rn = 1
),
dated AS (
  SELECT * FROM (
    SELECT CAST(try_strptime(regexp_extract(file_name, 'daily_prices_([0-9]{8})', 1), '%Y%m%d') AS DATE) AS date,
           line_no, product_id, CASE WHEN isnan(price) THEN NULL ELSE price END AS price
    FROM basket_prices)
  WHERE date IS NOT NULL
),
basket_base AS (
  SELECT product_id, price AS base_price FROM (
    SELECT d.*, row_number() OVER (PARTITION BY product_id ORDER BY line_no DESC) AS rn
    FROM dated d WHERE date = DATE '2024-03-01' AND product_id IN (SELECT product_id FROM members))
  WHERE rn = 1
),
relatives AS (
  SELECT d.date, d.line_no, d.product_id, m.category_id, d.price, b.base_price,
         d.price / nullif(b.base_price, 0) * 100 AS relative, coalesce(m.weight, 0.0001) AS weight
  FROM dated d JOIN members m USING (product_id) JOIN basket_base b USING (product_id)
),
cat_index AS (
  SELECT r.date, r.category_id,
         coalesce(sum(CASE WHEN relative IS NOT NULL THEN relative * r.weight END), 0.0) / nullif(sum(r.weight), 0) AS cat_index,
         coalesce(any_value(c.weight), 0.001) AS cat_weight
  FROM relatives r LEFT JOIN basket_categories c USING (category_id)
  GROUP BY r.date, r.category_id
),
basket_index AS (
  SELECT date, round_even(sum(cat_index * cat_weight) / sum(cat_weight) * 100, 0) / 100 + 0.0 AS index
  FROM cat_index GROUP BY date
)"""

LEAF_CATEGORIES = "SELECT * FROM basket_categories WHERE hierarchy = 3"

LATEST_PER_KEY = """
SELECT product_id, category_id, product_name, weight, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY line_no DESC) AS rn FROM basket_products)
WHERE rn = 1"""

BASKET_MEMBERS = _with(_BASKET) + "\nSELECT * FROM members"
BASKET_BASE_PRICES = _with(_BASKET) + "\nSELECT * FROM basket_base"
BASKET_RELATIVES = _with(_BASKET) + "\nSELECT * FROM relatives"
BASKET_CATEGORY_INDEX = _with(_BASKET) + "\nSELECT * FROM cat_index"
BASKET_INDEX = _with(_BASKET) + "\nSELECT * FROM basket_index"
READ_DATED_PRICE_FILES = _with(_BASKET) + "\nSELECT * FROM dated"

INDEX_COMPARISON = _CHAIN + "," + _BASKET + """
SELECT coalesce(o.date, b.date) AS date, o.index AS sales_weighted, b.index AS basket,
       b.index - o.index AS gap
FROM overall_index o FULL JOIN basket_index b ON o.date = b.date"""

CATEGORY_ANCESTRY = """
WITH RECURSIVE walk(category_id, ancestor_id, depth) AS (
  SELECT c.category_id, c.parent_id, 1 FROM basket_categories c
  JOIN basket_categories p ON p.category_id = c.parent_id
  UNION
  SELECT w.category_id, c.parent_id, w.depth + 1 FROM walk w
  JOIN basket_categories c ON c.category_id = w.ancestor_id
  JOIN basket_categories p ON p.category_id = c.parent_id
  WHERE w.depth < 64
)
SELECT category_id, ancestor_id, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY ALL"""

# Models ---------------------------------------------------------------------

CATEGORY_PRICE_ELASTICITY = _CHAIN + """,
pts AS (SELECT category_l1, ln(avg_price) AS x, ln(total_sales) AS y FROM sku_daily
        WHERE total_sales > 0 AND avg_price > 0)
SELECT category_l1, count(*) AS rows,
       CASE WHEN count(*) >= 3 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 3 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 3 AND var_pop(x) > 0 THEN regr_r2(y, x) END AS fit_r2
FROM pts GROUP BY ALL"""

# Warehouse layers -----------------------------------------------------------

_NARROW = """
narrow AS (
  SELECT date, coalesce(sku_id, '') AS sku_id, coalesce(product_name, '') AS product_name,
         coalesce(category_l1, '') AS category_l1, coalesce(category_l2, '') AS category_l2,
         coalesce(brand, '') AS brand, price, sales
  FROM parsed WHERE date IS NOT NULL
),
basic AS (
  SELECT * FROM narrow WHERE price > 0 AND sales >= 0 AND product_name <> ''
)"""

CONFORM_QUOTES = _with(_PARSED, _NARROW) + "\nSELECT * FROM narrow"
CLEAN_QUOTES_BASIC = _with(_PARSED, _NARROW) + "\nSELECT * FROM basic"
SKU_DAILY_BASIC = _with(_PARSED, _NARROW) + """
SELECT date, sku_id, product_name, category_l1, category_l2, brand,
       CAST(sum(CAST(price AS DECIMAL(18,6))) AS DOUBLE) / count(price) AS avg_price,
       CAST(sum(sales) AS BIGINT) AS total_sales, count(*) AS record_count
FROM basic GROUP BY ALL"""

SELECT_DATE_RANGE = _with(_PARSED_AS_STORED) + f"""
SELECT {_QUOTE_COLS} FROM parsed WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-05-29'"""

NORMALIZE_DATES = _with(_PARSED) + """
SELECT q.quote_id, q.date AS date_text, p.date, p.date IS NOT NULL AS valid
FROM price_quotes q POSITIONAL JOIN parsed p"""

QUARANTINE_REJECTED_QUOTES = _with(_PARSED) + f""",
tagged AS (
  SELECT q.*, p.date AS day, p.price AS clean_price,
         CASE WHEN p.date IS NULL THEN 'date'
              WHEN p.price IS NULL OR p.price <= 0 THEN 'price'
              WHEN q.sales IS NULL OR q.sales < 0 THEN 'sales'
              WHEN q.product_name IS NULL OR q.product_name = '' THEN 'name' END AS early
  FROM price_quotes q POSITIONAL JOIN parsed p
),
valid AS (
  SELECT *, median(clean_price) OVER (PARTITION BY day, sku_id) AS med FROM tagged WHERE early IS NULL
),
ranked AS (
  SELECT *, clean_price > med * 10 AS spike,
         row_number() OVER (PARTITION BY day, sku_id, platform, shop_id
                            ORDER BY clean_price > med * 10, quote_id) AS rn
  FROM valid
)
SELECT {_QUOTE_COLS}, early AS reason
FROM tagged WHERE early IS NOT NULL
UNION ALL
SELECT {_QUOTE_COLS},
       CASE WHEN spike THEN 'spike' ELSE 'duplicate' END
FROM ranked WHERE spike OR rn > 1"""

# Shops and marketplaces -----------------------------------------------------

SKU_PRICE_DISPERSION = _with(_PARSED, _VALID, _CLEAN) + """
SELECT date, sku_id, count(*) AS quotes, count(DISTINCT shop_id) AS shops,
       min(price) AS min_price, max(price) AS max_price,
       max(price) / nullif(min(price), 0) AS spread_ratio,
       stddev_pop(price) / nullif(avg(price), 0) AS cv
FROM clean GROUP BY ALL"""

PLATFORM_PRICE_GAP = _with(_PARSED, _VALID, _CLEAN) + """,
per_platform AS (
  SELECT date, sku_id, platform,
         CAST(sum(CAST(price AS DECIMAL(18,6))) AS DOUBLE) / count(price) AS platform_price,
         count(*) AS quotes
  FROM clean GROUP BY ALL
)
SELECT *, avg(platform_price) OVER (PARTITION BY date, sku_id) AS market_price,
       round_even((platform_price / nullif(avg(platform_price) OVER (PARTITION BY date, sku_id), 0) - 1) * 100 * 100, 0) / 100 + 0.0 AS gap_pct
FROM per_platform"""

# What the storing jobs read back --------------------------------------------

WRITE_DAILY_PARTITIONS = _with(_PARSED, _VALID, _CLEAN) + """
SELECT date AS dt, count(*) AS rows, CAST(sum(sales) AS BIGINT) AS sales FROM clean GROUP BY ALL"""

WRITE_SUMMARY_CSV = _CHAIN + """
SELECT 'sku' AS name, count(*) AS rows, CAST(sum(total_sales) AS BIGINT) AS total_sales FROM sku_daily
UNION ALL SELECT 'category', count(*), CAST(sum(total_sales) AS BIGINT) FROM category_daily
UNION ALL SELECT 'overall', count(*), CAST(sum(total_sales) AS BIGINT) FROM overall_daily"""

LOAD_MONTHLY_TABLE = _with(_PARSED, _NARROW) + """
SELECT strftime(date, '%Y%m') AS month, count(*) AS rows, min(date) AS first_date, max(date) AS last_date
FROM basic GROUP BY ALL"""

WAREHOUSE_LOAD_RUN = _with(_PARSED, _NARROW) + """,
summary AS (SELECT date FROM basic GROUP BY date, sku_id, product_name, category_l1, category_l2, brand)
SELECT 'raw' AS layer, strftime(date, '%Y%m') AS month, count(*) AS rows FROM narrow GROUP BY ALL
UNION ALL SELECT 'clean', strftime(date, '%Y%m'), count(*) FROM basic GROUP BY ALL
UNION ALL SELECT 'sku_daily', strftime(date, '%Y%m'), count(*) FROM summary GROUP BY ALL"""

LAYER_COUNTS = _CHAIN + """
SELECT 'raw' AS layer, (SELECT count(*) FROM price_quotes) AS rows
UNION ALL SELECT 'clean', (SELECT count(*) FROM clean)
UNION ALL SELECT 'removed', (SELECT count(*) FROM price_quotes) - (SELECT count(*) FROM clean)
UNION ALL SELECT 'sku_daily', (SELECT count(*) FROM sku_daily)
UNION ALL SELECT 'category_daily', (SELECT count(*) FROM category_daily)
UNION ALL SELECT 'overall_daily', (SELECT count(*) FROM overall_daily)"""

RESUME_AFTER_STOP = _CHAIN + """,
r AS (SELECT date, count(*) AS raw_rows FROM parsed WHERE date IS NOT NULL GROUP BY date),
c AS (SELECT date, count(*) AS clean_rows FROM clean GROUP BY date),
s AS (SELECT date, count(*) AS sku_days FROM sku_daily GROUP BY date)
SELECT r.date, r.raw_rows, coalesce(c.clean_rows, 0) AS clean_rows, coalesce(s.sku_days, 0) AS sku_days
FROM r LEFT JOIN c USING (date) LEFT JOIN s USING (date)"""
