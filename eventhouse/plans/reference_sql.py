"""Reference SQL (DuckDB dialect) stating what each job returns, used by the tests.

The SQL runs over the landed tables registered as views under their own
names (``shop_events``, ``product_catalog``, ``landed_files``). It restates
the contracts independently of the Spark code: field rules as regular
expressions and casts, loads as file-level filters, reports as plain
aggregates. The default zone for times without ` UTC` is Asia/Bangkok.
"""

from __future__ import annotations

# Checked event lines at timestamp and day grain, with the first failing rule as ``reason``.
CHECKED_EVENTS = r"""
parsed AS (
  SELECT file_name, line_no, landed_at, n_fields,
         event_time AS raw_event_time, event_type AS raw_event_type, product_id AS raw_product_id,
         price AS raw_price, user_id AS raw_user_id, user_session AS raw_user_session,
         CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}( UTC)?')
                   AND CAST(substr(event_time, 18, 2) AS INTEGER) < 60
              THEN try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS wall,
         CASE WHEN regexp_full_match(price, '-?\$?(\d{1,3}(,\d{3})+|\d+)(\.\d+)?')
              THEN round(try_cast(
                     regexp_extract(replace(replace(price, '$', ''), ',', ''), '^(-?\d+)', 1) || '.' ||
                     rpad(substr(regexp_extract(replace(replace(price, '$', ''), ',', ''), '\.(\d+)$', 1), 1, 3), 3, '0')
                   AS DECIMAL(38,3)), 2) END AS cents
  FROM shop_events
),
checked_ts AS (
  SELECT *,
    CASE WHEN wall IS NOT NULL
         THEN timezone(CASE WHEN suffix(raw_event_time, ' UTC') THEN 'UTC' ELSE 'Asia/Bangkok' END, wall) END AS t_time,
    CASE WHEN n_fields IS DISTINCT FROM 6 THEN 'field_count'
         WHEN wall IS NULL THEN 'event_time'
         WHEN raw_event_type IS NOT NULL AND length(raw_event_type) > 32 THEN 'event_type'
         WHEN raw_product_id IS NOT NULL AND NOT (regexp_full_match(raw_product_id, '[+-]?\d+')
              AND try_cast(raw_product_id AS BIGINT) IS NOT NULL) THEN 'product_id'
         WHEN raw_price IS NOT NULL AND NOT coalesce(abs(cents) < 1e17, false) THEN 'price'
         WHEN raw_user_id IS NOT NULL AND NOT regexp_full_match(raw_user_id, '[+-]?\d{1,38}') THEN 'user_id'
         WHEN raw_user_session IS NOT NULL AND length(raw_user_session) > 36 THEN 'user_session'
    END AS reason
  FROM parsed
),
conformed_ts AS (
  SELECT file_name, line_no, landed_at, t_time AS event_time, raw_event_type AS event_type,
         CAST(raw_product_id AS BIGINT) AS product_id, CAST(cents AS DECIMAL(19,2)) AS price,
         CAST(raw_user_id AS DECIMAL(38,0)) AS user_id, rpad(raw_user_session, 36, ' ') AS user_session
  FROM checked_ts WHERE reason IS NULL
),
clean AS (
  SELECT DISTINCT event_time, event_type, product_id, price, user_id, user_session FROM conformed_ts
),
checked_day AS (
  SELECT *,
    CASE WHEN n_fields IS DISTINCT FROM 6 THEN 'field_count'
         WHEN raw_event_time IS NOT NULL AND wall IS NULL THEN 'event_time'
         WHEN raw_event_type IS NOT NULL AND length(raw_event_type) > 20 THEN 'event_type'
         WHEN raw_product_id IS NOT NULL AND NOT regexp_full_match(raw_product_id, '[+-]?\d{1,38}') THEN 'product_id'
         WHEN raw_price IS NOT NULL AND NOT coalesce(abs(cents) < 1e17, false) THEN 'price'
         WHEN raw_user_id IS NOT NULL AND NOT regexp_full_match(raw_user_id, '[+-]?\d{1,38}') THEN 'user_id'
         WHEN raw_user_session IS NOT NULL AND length(raw_user_session) > 64 THEN 'user_session'
    END AS reason
  FROM parsed
),
conformed_day AS (
  SELECT file_name, line_no, CAST(wall AS DATE) AS event_time, raw_event_type AS event_type,
         CAST(raw_product_id AS DECIMAL(38,0)) AS product_id, CAST(cents AS DECIMAL(19,2)) AS price,
         CAST(raw_user_id AS DECIMAL(38,0)) AS user_id, raw_user_session AS user_session
  FROM checked_day WHERE reason IS NULL
),
event_files AS (
  SELECT file_name, lower(split_part(file_name, '.', 1)) AS table_name FROM landed_files WHERE folder = 'customer'
),
day_rows AS (
  SELECT f.table_name, c.* FROM conformed_day c JOIN event_files f USING (file_name)
  WHERE c.file_name NOT IN (SELECT file_name FROM checked_day WHERE reason IS NOT NULL)
),
item_lines AS (
  SELECT p.*, f.landed_at FROM product_catalog p JOIN landed_files f USING (file_name)
),
items_text AS (
  SELECT CAST(product_id AS DECIMAL(38,0)) AS product_id, category_id, category_code, brand
  FROM item_lines
  WHERE file_name NOT IN (
    SELECT file_name FROM item_lines
    WHERE (product_id IS NOT NULL AND NOT regexp_full_match(product_id, '[+-]?\d{1,38}'))
       OR length(category_id) > 255 OR length(category_code) > 255 OR length(brand) > 255)
),
products AS (
  SELECT product_id, category_id, category_code, brand, source_file, source_line FROM (
    SELECT CAST(product_id AS BIGINT) AS product_id, category_id, category_code, brand,
           file_name AS source_file, line_no AS source_line,
           row_number() OVER (PARTITION BY CAST(product_id AS BIGINT)
                              ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS rn
    FROM item_lines
    WHERE regexp_full_match(product_id, '[+-]?\d+') AND try_cast(product_id AS BIGINT) IS NOT NULL
      AND coalesce(length(category_id) <= 255, true) AND coalesce(length(category_code) <= 255, true)
      AND coalesce(length(brand) <= 255, true)
  ) WHERE rn = 1
),
enriched AS (
  SELECT e.*, p.category_id, p.category_code, p.brand, p.product_id IS NOT NULL AS matched
  FROM clean e LEFT JOIN products p ON e.product_id = p.product_id
),
buys AS (
  SELECT * FROM clean WHERE lower(trim(event_type)) = 'purchase'
),
enriched_buys AS (
  SELECT * FROM enriched WHERE lower(trim(event_type)) = 'purchase'
),
real_sessions AS (
  SELECT *, lower(trim(event_type)) AS kind FROM clean WHERE trim(user_session) <> ''
)
"""


def _q(body: str) -> str:
    return "WITH " + CHECKED_EVENTS.strip() + "\n" + body


CONFORM_EVENTS_TS = _q(r"SELECT file_name, line_no, event_time, event_type, product_id, price, user_id, user_session FROM conformed_ts")

CONFORM_EVENTS_DAY = _q(r"SELECT * FROM conformed_day")

QUARANTINE_BAD_LINES = _q(r"""
SELECT file_name, line_no, raw_event_time AS event_time, raw_event_type AS event_type, raw_product_id AS product_id,
       raw_price AS price, raw_user_id AS user_id, raw_user_session AS user_session, reason
FROM checked_ts WHERE reason IS NOT NULL""")

DEDUP_ROWS = _q(r"SELECT * FROM clean")

LOAD_EVENTS_DAILY = _q(r"""
SELECT table_name, event_time, event_type, product_id, price, user_id, user_session FROM day_rows""")

LOAD_EVENTS_TIMESTAMPED = _q(r"""
SELECT f.table_name, c.event_time, c.event_type, c.product_id, c.price, c.user_id, c.user_session
FROM conformed_ts c JOIN event_files f USING (file_name)
WHERE c.file_name NOT IN (SELECT file_name FROM checked_ts WHERE reason IS NOT NULL)""")

SALVAGE_REJECTED_FILES = _q(r"""
SELECT f.table_name, c.event_time, c.event_type, c.product_id, c.price, c.user_id, c.user_session
FROM conformed_ts c JOIN event_files f USING (file_name)""")

LOAD_DIRECTORY = _q(r"""
SELECT f.file_name, f.table_name,
       CASE WHEN s.lines IS NULL THEN 'empty' WHEN s.bad IS NOT NULL THEN 'rejected' ELSE 'loaded' END AS status,
       CASE WHEN s.lines IS NOT NULL AND s.bad IS NULL THEN s.lines ELSE 0 END AS rows_loaded,
       s.bad AS first_bad_line
FROM event_files f LEFT JOIN (
  SELECT file_name, count(*) AS lines, min(CASE WHEN reason IS NOT NULL THEN line_no END) AS bad
  FROM checked_ts GROUP BY file_name) s USING (file_name)""")

LOAD_ITEMS_TEXT = _q(r"SELECT * FROM items_text")

LOAD_ITEMS_NUMERIC = _q(r"""
SELECT CAST(product_id AS BIGINT) AS product_id, CAST(category_id AS DECIMAL(38,0)) AS category_id,
       category_code, brand
FROM item_lines
WHERE file_name NOT IN (
  SELECT file_name FROM item_lines
  WHERE (product_id IS NOT NULL AND NOT (regexp_full_match(product_id, '[+-]?\d+') AND try_cast(product_id AS BIGINT) IS NOT NULL))
     OR (category_id IS NOT NULL AND NOT regexp_full_match(category_id, '[+-]?\d{1,38}'))
     OR length(brand) > 255)""")

VALIDATE_FILE_MANIFEST = _q(r"""
SELECT f.file_name, f.folder, lower(split_part(f.file_name, '.', 1)) AS table_name,
       CASE WHEN f.header IS NULL THEN 'zero_bytes' WHEN coalesce(n.c, 0) = 0 THEN 'header_only' ELSE 'ok' END AS status,
       coalesce(n.c, 0) AS data_lines,
       CASE WHEN f.header IS NOT NULL THEN (CASE WHEN starts_with(f.header, chr(65279)) THEN substr(f.header, 2) ELSE f.header END) =
            CASE WHEN f.folder = 'customer' THEN 'event_time,event_type,product_id,price,user_id,user_session'
                 ELSE 'product_id,category_id,category_code,brand' END END AS header_matches
FROM landed_files f LEFT JOIN (
  SELECT file_name, count(*) AS c FROM (SELECT file_name FROM shop_events UNION ALL SELECT file_name FROM product_catalog)
  GROUP BY file_name) n USING (file_name)""")

APPEND_TABLE = _q(r"""
SELECT event_time, event_type, product_id, price, user_id, user_session FROM day_rows
WHERE table_name IN ('data_2022_oct', 'data_2022_nov')""")

UNION_BY_PREFIX = _q(r"""
SELECT event_time, event_type, product_id, price, user_id, user_session FROM day_rows WHERE starts_with(table_name, 'data_202')""")

DEDUP_IN_PLACE = _q(r"""
SELECT DISTINCT event_time, event_type, product_id, price, user_id, user_session FROM day_rows
WHERE starts_with(table_name, 'data_202')""")

ENRICH_JOIN = _q(r"""
SELECT e.event_time, e.event_type, e.price, e.user_id, e.user_session, e.product_id,
       i.category_id, i.category_code, i.brand
FROM (SELECT DISTINCT event_time, event_type, product_id, price, user_id, user_session FROM day_rows
      WHERE starts_with(table_name, 'data_202')) e
JOIN items_text i ON e.product_id = i.product_id""")

BUILD_WAREHOUSE = ENRICH_JOIN

UPDATE_WAREHOUSE = ENRICH_JOIN

RESTART_LOAD_AFTER_STOP = LOAD_EVENTS_TIMESTAMPED

RELOAD_PERIOD = _q(r"""
SELECT c.event_time, c.event_type, c.product_id, c.price, c.user_id, c.user_session
FROM conformed_ts c JOIN event_files f USING (file_name)
WHERE f.table_name = 'data_2022_dec'
  AND c.file_name NOT IN (SELECT file_name FROM checked_ts WHERE reason IS NOT NULL)""")

MATERIALIZE = ENRICH_JOIN.replace("JOIN items_text i ON e.product_id = i.product_id",
                                  "JOIN items_text i ON e.product_id = i.product_id\nCROSS JOIN (VALUES (1), (2)) AS copies(k)")

DELETE_USER_EVENTS = _q(r"""
SELECT DISTINCT event_time, event_type, product_id, price, user_id, user_session FROM day_rows
WHERE starts_with(table_name, 'data_202') AND (user_id IS NULL OR user_id <> 512004207)""")

PARTITIONED_FACT_EXPORT = _q(r"SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS event_date FROM clean")

UPSERT_CATALOG = _q(r"SELECT * FROM products")

ENRICH_LEFT_JOIN = _q(r"SELECT * FROM enriched")

DAILY_EVENT_COUNTS = _q(r"""
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, lower(trim(event_type)) AS event_type,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM clean GROUP BY ALL""")

DAILY_ACTIVE_USERS = _q(r"""
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, count(DISTINCT user_id) AS users,
       count(DISTINCT CASE WHEN trim(user_session) <> '' THEN user_session END) AS sessions
FROM clean GROUP BY ALL""")

HOURLY_ACTIVITY_HEATMAP = _q(r"""
SELECT CAST(isodow(timezone('UTC', event_time)) AS INTEGER) AS weekday,
       CAST(hour(timezone('UTC', event_time)) AS INTEGER) AS hour,
       count(*) AS events, count(*) FILTER (WHERE lower(trim(event_type)) = 'purchase') AS purchases
FROM clean GROUP BY ALL""")

DAILY_REVENUE = _q(r"""
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, count(*) AS purchases,
       CAST(coalesce(sum(price), 0) AS DECIMAL(29,2)) AS revenue, count(DISTINCT user_id) AS buyers
FROM buys GROUP BY ALL""")

REVENUE_BY_BRAND = _q(r"""
SELECT nullif(lower(trim(brand)), '') AS brand, count(*) AS purchases,
       CAST(coalesce(sum(price), 0) AS DECIMAL(29,2)) AS revenue, count(DISTINCT user_id) AS buyers
FROM enriched_buys GROUP BY ALL""")

PRODUCT_DAILY_ACTIVITY = _q(r"""
SELECT product_id, CAST(timezone('UTC', event_time) AS DATE) AS day,
       count(*) FILTER (WHERE lower(trim(event_type)) = 'view') AS views,
       count(*) FILTER (WHERE lower(trim(event_type)) = 'cart') AS carts,
       count(*) FILTER (WHERE lower(trim(event_type)) = 'remove_from_cart') AS removes,
       count(*) FILTER (WHERE lower(trim(event_type)) = 'purchase') AS purchases
FROM clean WHERE product_id IS NOT NULL
  AND lower(trim(event_type)) IN ('view', 'cart', 'remove_from_cart', 'purchase')
GROUP BY ALL""")

TOP_USERS_BY_EVENTS = _q(r"""
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank, user_id, events,
       events / sum(events) OVER () AS share
FROM (SELECT user_id, count(*) AS events FROM clean WHERE user_id IS NOT NULL GROUP BY user_id)
QUALIFY rank <= 100""")

SESSION_SUMMARY = _q(r"""
SELECT user_session, min(user_id) AS user_id, min(event_time) AS first_event, max(event_time) AS last_event,
       CAST(epoch(max(event_time)) - epoch(min(event_time)) AS BIGINT) AS duration_s, count(*) AS events,
       count(*) FILTER (WHERE kind = 'view') AS views, count(*) FILTER (WHERE kind = 'cart') AS carts,
       count(*) FILTER (WHERE kind = 'purchase') AS purchases,
       CAST(coalesce(sum(price) FILTER (WHERE kind = 'purchase'), 0) AS DECIMAL(29,2)) AS revenue,
       count(*) FILTER (WHERE kind = 'purchase') > 0 AS purchased
FROM real_sessions GROUP BY user_session""")

CART_ABANDONMENT = _q(r"""
SELECT user_session, min(user_id) AS user_id, count(*) FILTER (WHERE kind = 'cart') AS carts,
       count(DISTINCT product_id) FILTER (WHERE kind = 'cart') AS cart_products,
       CAST(coalesce(sum(price) FILTER (WHERE kind = 'cart'), 0) AS DECIMAL(29,2)) AS cart_value,
       max(event_time) FILTER (WHERE kind = 'cart') AS last_cart
FROM real_sessions GROUP BY user_session
HAVING count(*) FILTER (WHERE kind = 'cart') > 0 AND count(*) FILTER (WHERE kind = 'purchase') = 0""")

SESSION_PATHS = _q(r"""
SELECT user_session, list(product_id ORDER BY event_time, product_id) AS products, count(*) AS n
FROM real_sessions WHERE kind = 'view' AND product_id IS NOT NULL GROUP BY user_session""")

EVENT_TYPE_TRANSITIONS = _q(r"""
SELECT from_type, to_type, count(*) AS transitions FROM (
  SELECT lag(kind) OVER w AS from_type, kind AS to_type, row_number() OVER w AS rn
  FROM real_sessions
  WINDOW w AS (PARTITION BY user_session ORDER BY event_time NULLS FIRST, kind NULLS FIRST,
                                                  product_id NULLS FIRST, price NULLS FIRST))
WHERE rn > 1 GROUP BY ALL""")

TIME_TO_PURCHASE = _q(r"""
SELECT p.user_session, p.product_id, p.event_time AS purchase_time, p.price, v.first_view,
       CAST(epoch(p.event_time) - epoch(v.first_view) AS BIGINT) AS seconds
FROM real_sessions p JOIN (
  SELECT user_session, product_id, min(event_time) AS first_view FROM real_sessions
  WHERE kind = 'view' AND product_id IS NOT NULL GROUP BY ALL) v
  ON p.user_session = v.user_session AND p.product_id = v.product_id
WHERE p.kind = 'purchase' AND v.first_view <= p.event_time""")

ENTRY_PRODUCT_CONVERSION = _q(r"""
SELECT entry AS product_id, count(*) AS sessions, sum(converted) AS converted,
       CAST(sum(revenue) AS DECIMAL(29,2)) AS revenue
FROM (
  SELECT user_session,
         arg_min(product_id, (event_time, product_id)) FILTER (WHERE kind = 'view' AND product_id IS NOT NULL) AS entry,
         max(CASE WHEN kind = 'purchase' THEN 1 ELSE 0 END) AS converted,
         coalesce(sum(price) FILTER (WHERE kind = 'purchase'), 0) AS revenue
  FROM real_sessions GROUP BY user_session)
WHERE entry IS NOT NULL GROUP BY entry""")

PRODUCT_FUNNEL = _q(r"""
SELECT product_id,
       count(*) FILTER (WHERE lower(trim(event_type)) = 'view') AS views,
       count(*) FILTER (WHERE lower(trim(event_type)) = 'cart') AS carts,
       count(*) FILTER (WHERE lower(trim(event_type)) = 'remove_from_cart') AS removes,
       count(*) FILTER (WHERE lower(trim(event_type)) = 'purchase') AS purchases,
       count(DISTINCT user_session) FILTER (WHERE lower(trim(event_type)) = 'view' AND trim(user_session) <> '') AS view_sessions,
       CASE WHEN views > 0 THEN purchases / views END AS purchase_rate
FROM clean WHERE product_id IS NOT NULL GROUP BY product_id""")

USER_RFM = _q(r"""
SELECT user_id, max(event_time) AS last_purchase,
       CAST(floor((epoch_us(TIMESTAMPTZ '2023-04-01 00:00:00+00') - epoch_us(max(event_time))) / 86400000000) AS INTEGER) AS recency_days,
       count(*) AS purchases, count(DISTINCT CAST(timezone('UTC', event_time) AS DATE)) AS purchase_days,
       CAST(coalesce(sum(price), 0) AS DECIMAL(29,2)) AS monetary
FROM buys WHERE user_id IS NOT NULL GROUP BY user_id""")

PRODUCT_PRICE_STATS = _q(r"""
SELECT product_id, count(*) AS n, min(price) AS min_price, max(price) AS max_price,
       CAST(avg(price) AS DOUBLE) AS mean_price, quantile_cont(CAST(price AS DOUBLE), 0.5) AS median_price,
       count(DISTINCT price) AS distinct_prices
FROM clean WHERE product_id IS NOT NULL AND price IS NOT NULL GROUP BY product_id""")

SHARED_SESSIONS = _q(r"""
SELECT user_session, count(DISTINCT user_id) AS users, count(*) AS events,
       list(DISTINCT user_id ORDER BY user_id) AS user_ids
FROM clean WHERE user_id IS NOT NULL AND trim(user_session) <> ''
GROUP BY user_session HAVING count(DISTINCT user_id) >= 2""")

UNMATCHED_PRODUCTS = _q(r"""
SELECT product_id, count(*) AS events, min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(DISTINCT user_id) AS users
FROM clean WHERE product_id IS NOT NULL AND CAST(product_id AS DECIMAL(38,0)) NOT IN (
  SELECT try_cast(product_id AS DECIMAL(38,0)) FROM product_catalog
  WHERE regexp_full_match(product_id, '[+-]?\d+') AND try_cast(product_id AS DECIMAL(38,0)) IS NOT NULL)
GROUP BY product_id""")

CATALOG_KEY_CONFLICTS = _q(r"""
SELECT product_id, count(DISTINCT (category_id, category_code, brand)) AS versions, count(*) AS lines,
       count(DISTINCT file_name) AS files
FROM product_catalog WHERE product_id IS NOT NULL GROUP BY product_id
HAVING count(DISTINCT (category_id, category_code, brand)) >= 2""")

BRAND_SPELLING_VARIANTS = _q(r"""
SELECT lower(trim(brand)) AS brand_key, list(DISTINCT brand ORDER BY brand) AS spellings, count(*) AS lines
FROM product_catalog WHERE brand IS NOT NULL GROUP BY ALL HAVING count(DISTINCT brand) >= 2""")

CROSS_FILE_DUPLICATES = _q(r"""
SELECT event_time, event_type, product_id, price, user_id, user_session,
       count(DISTINCT file_name) AS n_files, count(*) AS n_lines, list(DISTINCT file_name ORDER BY file_name) AS files
FROM conformed_ts GROUP BY ALL HAVING count(DISTINCT file_name) >= 2""")

NEAR_DUPLICATE_EVENTS = _q(r"""
SELECT e.*, e.event_time + INTERVAL 1 SECOND AS later_time FROM clean e
WHERE EXISTS (SELECT 1 FROM clean l WHERE l.event_time = e.event_time + INTERVAL 1 SECOND
  AND l.event_type IS NOT DISTINCT FROM e.event_type AND l.product_id IS NOT DISTINCT FROM e.product_id
  AND l.price IS NOT DISTINCT FROM e.price AND l.user_id IS NOT DISTINCT FROM e.user_id
  AND l.user_session IS NOT DISTINCT FROM e.user_session)""")

LATE_ARRIVALS = _q(r"""
SELECT table_name, event_month, count(*) AS lines,
       CASE WHEN period IS NOT NULL THEN event_month < period END AS late
FROM (
  SELECT lower(split_part(file_name, '.', 1)) AS table_name,
         strftime(timezone('UTC', event_time), '%Y-%m') AS event_month,
         CASE WHEN regexp_full_match(lower(split_part(file_name, '.', 1)), 'data_\d{4}_[a-z]{3}')
                   AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                     right(lower(split_part(file_name, '.', 1)), 3)) IS NOT NULL
              THEN substr(lower(split_part(file_name, '.', 1)), 6, 4) || '-' ||
                   lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                           right(lower(split_part(file_name, '.', 1)), 3)) AS VARCHAR), 2, '0') END AS period
  FROM conformed_ts)
GROUP BY table_name, event_month, period""")

REVENUE_BY_CATEGORY_ROLLUP = _q(r"""
SELECT CAST(CASE grouping(level1, level2) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS grouping_level,
       level1, level2, count(*) AS purchases, CAST(coalesce(sum(price), 0) AS DECIMAL(29,2)) AS revenue
FROM (SELECT split_part(category_code, '.', 1) AS level1,
             CASE WHEN strpos(category_code, '.') > 0 THEN split_part(category_code, '.', 2) END AS level2, price
      FROM enriched_buys)
GROUP BY ROLLUP (level1, level2)""")

TOP_PRODUCTS_PER_CATEGORY = _q(r"""
SELECT level1, CAST(rank AS INTEGER) AS rank, product_id, purchases, revenue FROM (
  SELECT level1, product_id, count(*) AS purchases, CAST(coalesce(sum(price), 0) AS DECIMAL(29,2)) AS revenue,
         row_number() OVER (PARTITION BY level1 ORDER BY count(*) DESC, product_id) AS rank
  FROM (SELECT split_part(category_code, '.', 1) AS level1, product_id, price FROM enriched_buys
        WHERE product_id IS NOT NULL AND category_code IS NOT NULL)
  GROUP BY level1, product_id)
WHERE rank <= 5""")

TOP_BRANDS_PER_CATEGORY = _q(r"""
SELECT level1, CAST(rank AS INTEGER) AS rank, brand, revenue, purchases FROM (
  SELECT level1, brand, CAST(coalesce(sum(price), 0) AS DECIMAL(29,2)) AS revenue, count(*) AS purchases,
         row_number() OVER (PARTITION BY level1 ORDER BY coalesce(sum(price), 0) DESC, brand) AS rank
  FROM (SELECT split_part(category_code, '.', 1) AS level1, nullif(lower(trim(brand)), '') AS brand, price
        FROM enriched_buys WHERE category_code IS NOT NULL)
  WHERE brand IS NOT NULL GROUP BY level1, brand)
WHERE rank <= 3""")

BRAND_FUNNEL = _q(r"""
SELECT brand, views, carts, purchases,
       CASE WHEN views > 0 THEN carts / views END AS cart_rate,
       CASE WHEN carts > 0 THEN purchases / carts END AS purchase_rate
FROM (SELECT nullif(lower(trim(brand)), '') AS brand,
             count(*) FILTER (WHERE lower(trim(event_type)) = 'view') AS views,
             count(*) FILTER (WHERE lower(trim(event_type)) = 'cart') AS carts,
             count(*) FILTER (WHERE lower(trim(event_type)) = 'purchase') AS purchases
      FROM enriched WHERE lower(trim(event_type)) IN ('view', 'cart', 'purchase') GROUP BY 1)""")

REPEAT_PURCHASE_RATE = _q(r"""
SELECT first_month, count(*) AS buyers, count(*) FILTER (WHERE days >= 2) AS repeat_buyers,
       count(*) FILTER (WHERE days >= 2) / count(*) AS repeat_rate
FROM (SELECT user_id, strftime(timezone('UTC', min(event_time)), '%Y-%m') AS first_month,
             count(DISTINCT CAST(timezone('UTC', event_time) AS DATE)) AS days
      FROM buys WHERE user_id IS NOT NULL GROUP BY user_id)
GROUP BY ROLLUP (first_month)""")

MONTHLY_COHORT_RETENTION = _q(r"""
SELECT cohort_month, month_offset, users, first_value(users) OVER (PARTITION BY cohort_month ORDER BY month_offset) AS cohort_size,
       users / first_value(users) OVER (PARTITION BY cohort_month ORDER BY month_offset) AS retention
FROM (
  SELECT strftime(c, '%Y-%m') AS cohort_month,
         CAST(datediff('month', c, m) AS INTEGER) AS month_offset, count(DISTINCT user_id) AS users
  FROM (SELECT user_id, date_trunc('month', timezone('UTC', event_time)) AS m,
               min(date_trunc('month', timezone('UTC', event_time))) OVER (PARTITION BY user_id) AS c
        FROM clean WHERE user_id IS NOT NULL)
  GROUP BY ALL)""")

BOT_USER_DETECTION = _q(r"""
SELECT user_id, sum(n) AS events, max(n) AS max_per_minute, count(*) FILTER (WHERE n >= 10) AS busy_minutes,
       sum(v) / sum(n) AS view_share
FROM (SELECT user_id, date_trunc('minute', timezone('UTC', event_time)) AS minute, count(*) AS n,
             count(*) FILTER (WHERE lower(trim(event_type)) = 'view') AS v
      FROM clean WHERE user_id IS NOT NULL GROUP BY ALL)
GROUP BY user_id HAVING max(n) >= 10""")

PRICE_OUTLIERS = _q(r"""
SELECT c.*, m.median_price, CASE WHEN m.median_price <> 0 THEN CAST(c.price AS DOUBLE) / m.median_price END AS ratio
FROM clean c JOIN (SELECT product_id, quantile_cont(CAST(price AS DOUBLE), 0.5) AS median_price FROM clean
                   WHERE product_id IS NOT NULL AND price IS NOT NULL GROUP BY product_id) m USING (product_id)
WHERE c.price IS NOT NULL AND (CAST(c.price AS DOUBLE) > m.median_price * 3 OR CAST(c.price AS DOUBLE) < m.median_price / 3)""")

PRICE_HISTORY = _q(r"""
SELECT product_id, event_time AS valid_from, price, lead(event_time) OVER (PARTITION BY product_id ORDER BY event_time, price) AS valid_to
FROM (SELECT product_id, event_time, price, lag(price) OVER (PARTITION BY product_id ORDER BY event_time, price) AS prev
      FROM (SELECT DISTINCT product_id, event_time, price FROM clean WHERE product_id IS NOT NULL AND price IS NOT NULL))
WHERE prev IS NULL OR prev <> price""")

SESSIONIZE_BY_GAP = _q(r"""
SELECT user_id, CAST(session_no AS INTEGER) AS session_no, min(event_time) AS session_start,
       max(event_time) AS session_end, count(*) AS events
FROM (SELECT user_id, event_time, sum(s) OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session_no
      FROM (SELECT user_id, event_time,
                   CASE WHEN lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) IS NULL
                          OR event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) > INTERVAL 30 MINUTE
                        THEN 1 ELSE 0 END AS s
            FROM clean WHERE user_id IS NOT NULL))
GROUP BY user_id, session_no""")

ROLLING_7DAY_ACTIVE_USERS = _q(r"""
SELECT d.day, count(DISTINCT a.user_id) FILTER (WHERE a.day = d.day) AS users_1d, count(DISTINCT a.user_id) AS users_7d
FROM (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
      FROM (SELECT CAST(timezone('UTC', event_time) AS DATE) AS day FROM clean WHERE user_id IS NOT NULL)) d
LEFT JOIN (SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS day FROM clean WHERE user_id IS NOT NULL) a
  ON a.day BETWEEN d.day - 6 AND d.day
GROUP BY d.day""")

CUMULATIVE_REVENUE = _q(r"""
SELECT d.day, CAST(coalesce(r.revenue, 0) AS DECIMAL(29,2)) AS revenue,
       CAST(sum(coalesce(r.revenue, 0)) OVER (ORDER BY d.day) AS DECIMAL(38,2)) AS cumulative_revenue
FROM (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
      FROM (SELECT CAST(timezone('UTC', event_time) AS DATE) AS day FROM buys)) d
LEFT JOIN (SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, coalesce(sum(price), 0) AS revenue
           FROM buys GROUP BY 1) r USING (day)""")


# ---- streaming: the batch results the streams must reach --------------------------

_STREAM_DEDUP = r"""
, ordered AS (
  SELECT *, lag(landed_at) OVER (PARTITION BY event_time, event_type, product_id, price, user_id, user_session
                                 ORDER BY landed_at, file_name, line_no) AS prev_landed
  FROM conformed_ts
), survivors AS (
  SELECT file_name, line_no, landed_at, event_time, event_type, product_id, price, user_id, user_session
  FROM ordered WHERE prev_landed IS NULL OR landed_at - prev_landed > INTERVAL 10 MINUTE
)
"""

STREAM_INGEST_EVENTS = CONFORM_EVENTS_TS

STREAM_DEDUP_WATERMARK = _q(_STREAM_DEDUP + "SELECT * FROM survivors")

STREAM_HOURLY_COUNTS = _q(_STREAM_DEDUP + r"""
SELECT date_trunc('hour', timezone('UTC', event_time)) AS window_start,
       date_trunc('hour', timezone('UTC', event_time)) + INTERVAL 1 HOUR AS window_end,
       lower(trim(event_type)) AS event_type, count(*) AS events
FROM survivors
WHERE timezone('UTC', landed_at) < date_trunc('hour', timezone('UTC', event_time)) + INTERVAL 2 HOUR
GROUP BY ALL""")

STREAM_BOT_ALERTS = _q(_STREAM_DEDUP + r"""
SELECT user_id, date_trunc('minute', timezone('UTC', event_time)) AS window_start, count(*) AS events
FROM survivors
WHERE user_id IS NOT NULL
  AND timezone('UTC', landed_at) < date_trunc('minute', timezone('UTC', event_time)) + INTERVAL 6 MINUTE
GROUP BY ALL HAVING count(*) >= 10""")

STREAM_PURCHASE_ATTRIBUTION = _q(_STREAM_DEDUP + r"""
, timely AS (SELECT *, lower(trim(event_type)) AS kind FROM survivors WHERE landed_at <= event_time + INTERVAL 1 HOUR)
SELECT p.file_name, p.line_no, p.user_id, p.product_id, p.price, p.event_time AS purchase_time,
       max(v.event_time) AS view_time, count(v.event_time) AS views
FROM timely p LEFT JOIN timely v ON v.kind = 'view' AND v.user_id = p.user_id AND v.product_id = p.product_id
  AND v.event_time BETWEEN p.event_time - INTERVAL 1 HOUR AND p.event_time
WHERE p.kind = 'purchase' GROUP BY ALL""")

STREAM_CART_REMINDERS = _q(_STREAM_DEDUP + r"""
, timely AS (SELECT *, lower(trim(event_type)) AS kind FROM survivors WHERE landed_at <= event_time + INTERVAL 1 HOUR)
SELECT DISTINCT c.user_id, c.product_id, c.event_time AS cart_time, c.event_time + INTERVAL 1 HOUR AS due_at
FROM timely c WHERE c.kind = 'cart' AND c.user_id IS NOT NULL AND c.product_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM timely o WHERE o.user_id = c.user_id AND o.product_id = c.product_id
    AND o.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 1 HOUR
    AND (o.kind IN ('purchase', 'remove_from_cart') OR o.kind = 'cart' AND o.event_time > c.event_time))""")

STREAM_SESSION_WINDOWS = _q(_STREAM_DEDUP + r"""
SELECT user_id, min(event_time) AS window_start, max(event_time) + INTERVAL 30 MINUTE AS window_end, count(*) AS events
FROM (SELECT user_id, event_time,
             sum(s) OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS g
      FROM (SELECT user_id, event_time,
                   CASE WHEN lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) IS NULL
                          OR event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) >= INTERVAL 30 MINUTE
                        THEN 1 ELSE 0 END AS s
            FROM survivors WHERE user_id IS NOT NULL AND landed_at <= event_time + INTERVAL 60 MINUTE))
GROUP BY user_id, g""")

STREAM_ENRICH = _q(r"""
SELECT c.file_name, c.line_no, c.event_time, c.event_type, c.product_id, c.price, c.user_id, c.user_session,
       p.category_id, p.category_code, p.brand
FROM conformed_ts c LEFT JOIN products p ON c.product_id = p.product_id""")

STREAM_REVENUE_BY_BRAND = _q(_STREAM_DEDUP + r"""
SELECT nullif(lower(trim(p.brand)), '') AS brand, count(*) AS purchases,
       CAST(coalesce(sum(s.price), 0) AS DECIMAL(29,2)) AS revenue, count(DISTINCT s.user_id) AS buyers
FROM survivors s LEFT JOIN products p ON s.product_id = p.product_id
WHERE lower(trim(s.event_type)) = 'purchase' GROUP BY 1""")


# ---- baskets and browsing graph ------------------------------------------------------

_VIEW_BASKETS = r"""
, vb AS (SELECT DISTINCT user_session, product_id FROM real_sessions WHERE kind = 'view' AND product_id IS NOT NULL)
, pb AS (SELECT DISTINCT user_session, product_id FROM real_sessions WHERE kind = 'purchase' AND product_id IS NOT NULL)
"""

CO_VIEW_PAIRS = _q(_VIEW_BASKETS + r"""
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS sessions
FROM vb a JOIN vb b ON a.user_session = b.user_session AND a.product_id < b.product_id
GROUP BY ALL HAVING count(*) >= 3""")

FREQUENTLY_BOUGHT_TOGETHER = _q(_VIEW_BASKETS + r"""
, n AS (SELECT product_id, count(*) AS c FROM pb GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS support,
       count(*) / any_value(na.c) AS confidence_ab, count(*) / any_value(nb.c) AS confidence_ba
FROM pb a JOIN pb b ON a.user_session = b.user_session AND a.product_id < b.product_id
JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id
GROUP BY 1, 2 HAVING count(*) >= 2""")

PRODUCT_TRANSITIONS = _q(r"""
, steps AS (
  SELECT lag(product_id) OVER (PARTITION BY user_session ORDER BY event_time, product_id) AS from_product,
         product_id AS to_product
  FROM real_sessions WHERE kind = 'view' AND product_id IS NOT NULL)
SELECT from_product, to_product, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_product) AS probability
FROM steps WHERE from_product IS NOT NULL AND from_product <> to_product GROUP BY 1, 2""")

APPROX_DISTINCT_USERS = _q(r"""
SELECT 'day' AS grain, strftime(timezone('UTC', event_time), '%Y-%m-%d') AS period, count(DISTINCT user_id) AS users
FROM clean WHERE user_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'month', strftime(timezone('UTC', event_time), '%Y-%m'), count(DISTINCT user_id)
FROM clean WHERE user_id IS NOT NULL GROUP BY ALL""")

HEAVY_HITTER_PRODUCTS = _q(r"""
SELECT product_id, count(*) AS views, count(*) / sum(count(*)) OVER () AS share
FROM clean WHERE product_id IS NOT NULL AND lower(trim(event_type)) = 'view'
GROUP BY product_id QUALIFY count(*) >= 0.005 * sum(count(*)) OVER ()""")

SIMILAR_PRODUCTS = _q(r"""
, v AS (SELECT DISTINCT user_id, product_id FROM clean
        WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND lower(trim(event_type)) = 'view')
, n AS (SELECT product_id, count(*) AS n FROM v GROUP BY 1)
, pairs AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS common_users
            FROM v x JOIN v y ON x.user_id = y.user_id AND x.product_id <> y.product_id GROUP BY 1, 2)
SELECT a AS product_id, CAST(rank AS INTEGER) AS rank, b AS neighbour, similarity, common_users FROM (
  SELECT p.a, p.b, p.common_users, p.common_users / sqrt(na.n * nb.n) AS similarity,
         row_number() OVER (PARTITION BY p.a ORDER BY p.common_users / sqrt(na.n * nb.n) DESC, p.b) AS rank
  FROM pairs p JOIN n na ON na.product_id = p.a JOIN n nb ON nb.product_id = p.b)
WHERE rank <= 10""")


_PROFILE_FIELD = """
SELECT file_name, '{name}' AS column_name, count(*) AS lines,
       count(*) FILTER (WHERE {raw} IS NULL) AS nulls, count(*) FILTER (WHERE {raw} = '') AS empties,
       count(*) FILTER (WHERE {raw} IS NOT NULL AND {bad}) AS invalid
FROM parsed GROUP BY file_name"""

COLUMN_PROFILE = _q("\nUNION ALL".join(_PROFILE_FIELD.format(name=n, raw=f"raw_{n}", bad=b) for n, b in [
    ("event_time", "wall IS NULL"),
    ("event_type", "length(raw_event_type) > 32"),
    ("product_id", r"NOT (regexp_full_match(raw_product_id, '[+-]?\d+') AND try_cast(raw_product_id AS BIGINT) IS NOT NULL)"),
    ("price", "NOT coalesce(abs(cents) < 1e17, false)"),
    ("user_id", r"NOT regexp_full_match(raw_user_id, '[+-]?\d{1,38}')"),
    ("user_session", "length(raw_user_session) > 36"),
]))

CATALOG_SCD2_HISTORY = _q(r"""
, usable AS (
  SELECT CAST(product_id AS BIGINT) AS product_id, category_id, category_code, brand, file_name, line_no, landed_at
  FROM item_lines
  WHERE regexp_full_match(product_id, '[+-]?\d+') AND try_cast(product_id AS BIGINT) IS NOT NULL
    AND coalesce(length(category_id) <= 255, true) AND coalesce(length(category_code) <= 255, true)
    AND coalesce(length(brand) <= 255, true)
), per_file AS (
  SELECT product_id, file_name, landed_at,
         arg_max(category_id, line_no) AS category_id, arg_max(category_code, line_no) AS category_code,
         arg_max(brand, line_no) AS brand, max(line_no) AS last_line
  FROM usable GROUP BY product_id, file_name, landed_at
), states AS (
  SELECT u.product_id, u.file_name, u.landed_at, u.category_id, u.category_code, u.brand
  FROM usable u JOIN per_file p ON u.product_id = p.product_id AND u.file_name = p.file_name AND u.line_no = p.last_line
), marked AS (
  SELECT *, lag(category_id) OVER w AS pc, lag(category_code) OVER w AS pcc, lag(brand) OVER w AS pb,
         row_number() OVER w AS rn
  FROM (SELECT DISTINCT * FROM states)
  WINDOW w AS (PARTITION BY product_id ORDER BY landed_at, file_name)
), versions AS (
  SELECT product_id, category_id, category_code, brand, landed_at AS valid_from FROM marked
  WHERE rn = 1 OR pc IS DISTINCT FROM category_id OR pcc IS DISTINCT FROM category_code OR pb IS DISTINCT FROM brand
)
SELECT product_id, category_id, category_code, brand, valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) IS NULL AS is_current
FROM versions""")

LOAD_ITEMS_REPORT = _q(r"""
, item_checks AS (
  SELECT file_name, line_no,
         CASE WHEN product_id IS NOT NULL AND NOT regexp_full_match(product_id, '[+-]?\d{1,38}') THEN 'product_id'
              WHEN length(category_id) > 255 THEN 'category_id'
              WHEN length(category_code) > 255 THEN 'category_code'
              WHEN length(brand) > 255 THEN 'brand' END AS reason
  FROM product_catalog
), per_file AS (
  SELECT file_name, count(*) AS lines, min(CASE WHEN reason IS NOT NULL THEN line_no END) AS bad,
         arg_min(reason, CASE WHEN reason IS NOT NULL THEN line_no END) AS bad_reason
  FROM item_checks GROUP BY file_name
)
SELECT f.file_name, 'items' AS table_name,
       CASE WHEN p.lines IS NULL THEN 'empty' WHEN p.bad IS NOT NULL THEN 'rejected' ELSE 'loaded' END AS status,
       CASE WHEN p.lines IS NOT NULL AND p.bad IS NULL THEN p.lines ELSE 0 END AS rows_loaded,
       p.bad AS first_bad_line, p.bad_reason AS first_bad_reason
FROM landed_files f LEFT JOIN per_file p USING (file_name) WHERE f.folder = 'items'""")

PERIOD_RECONCILIATION = _q(r"""
, per_file AS (
  SELECT f.file_name, f.table_name, count(c.line_no) AS lines, count(c.line_no) FILTER (WHERE c.reason IS NULL) AS ok_lines
  FROM event_files f LEFT JOIN checked_day c USING (file_name) GROUP BY 1, 2
), tables AS (
  SELECT table_name, count(*) AS files, sum(lines) AS lines, sum(ok_lines) AS conforming_lines,
         count(*) FILTER (WHERE ok_lines < lines) AS rejected_files,
         sum(CASE WHEN ok_lines = lines THEN lines ELSE 0 END) AS rows_loaded
  FROM per_file GROUP BY 1
), dist AS (
  SELECT table_name, count(*) AS distinct_rows FROM (
    SELECT DISTINCT table_name, event_time, event_type, product_id, price, user_id, user_session FROM day_rows) GROUP BY 1
)
SELECT t.table_name, t.files, t.lines, t.conforming_lines, t.rejected_files, t.rows_loaded,
       coalesce(d.distinct_rows, 0) AS distinct_rows
FROM tables t LEFT JOIN dist d USING (table_name)""")

STREAM_QUARANTINE = QUARANTINE_BAD_LINES

CATALOG_STREAM_UPSERT = UPSERT_CATALOG

ENRICH_JOIN_INCREMENTAL = ENRICH_JOIN

CATALOG_QUARANTINE = r"""
SELECT * FROM (
  SELECT file_name, line_no, product_id, category_id, category_code, brand,
         CASE WHEN product_id IS NOT NULL AND NOT regexp_full_match(product_id, '[+-]?\d{1,38}') THEN 'product_id'
              WHEN length(category_id) > 255 THEN 'category_id'
              WHEN length(category_code) > 255 THEN 'category_code'
              WHEN length(brand) > 255 THEN 'brand' END AS reason
  FROM product_catalog)
WHERE reason IS NOT NULL
"""

WITHDRAW_FILE = _q(r"""
SELECT DISTINCT event_time, event_type, product_id, price, user_id, user_session FROM day_rows
WHERE starts_with(table_name, 'data_202') AND file_name <> 'data_2022_dec.000.csv'
""")

REFRESH_DAILY_MART = _q(r"""
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, count(*) AS events, count(DISTINCT user_id) AS users,
       count(DISTINCT user_session) FILTER (WHERE trim(user_session) <> '') AS sessions,
       count(*) FILTER (WHERE lower(trim(event_type)) = 'purchase') AS purchases,
       coalesce(sum(price) FILTER (WHERE lower(trim(event_type)) = 'purchase'), 0) AS revenue
FROM clean GROUP BY 1
""")

ENRICH_AS_OF = _q(f"""
, history AS ({CATALOG_SCD2_HISTORY})
SELECT e.*, h.category_id, h.category_code, h.brand, h.valid_from AS version_from
FROM clean e LEFT JOIN history h ON e.product_id = h.product_id AND h.valid_from <= e.event_time
  AND (h.valid_to IS NULL OR e.event_time < h.valid_to)
""")


COMPARE_WIDE_TABLES = f"""
WITH old AS ({ENRICH_JOIN}), new AS ({ENRICH_JOIN.replace("JOIN items_text i", "JOIN products i")}),
copies AS (SELECT *, 1 AS o, 0 AS n FROM old UNION ALL SELECT *, 0, 1 FROM new)
SELECT * EXCLUDE (o, n), sum(o)::BIGINT AS old_copies, sum(n)::BIGINT AS new_copies FROM copies GROUP BY ALL HAVING sum(o) <> sum(n)
"""

COMPLETE_PRODUCT_RECORDS = _q(r"""
, usable AS (
  SELECT CAST(product_id AS BIGINT) AS product_id, landed_at, file_name, line_no,
         CASE WHEN regexp_replace(category_id, '\s', '', 'g') <> '' THEN category_id END AS category_id,
         CASE WHEN regexp_replace(category_code, '\s', '', 'g') <> '' THEN category_code END AS category_code,
         CASE WHEN regexp_replace(brand, '\s', '', 'g') <> '' THEN brand END AS brand
  FROM item_lines
  WHERE regexp_full_match(product_id, '[+-]?\d+') AND try_cast(product_id AS BIGINT) IS NOT NULL
    AND coalesce(length(category_id) <= 255, true) AND coalesce(length(category_code) <= 255, true) AND coalesce(length(brand) <= 255, true)),
last_values AS (
  SELECT x.product_id, last(x.category_id ORDER BY landed_at, file_name, line_no) FILTER (x.category_id IS NOT NULL) AS category_id,
         last(x.brand ORDER BY landed_at, file_name, line_no) FILTER (x.brand IS NOT NULL) AS brand
  FROM usable x GROUP BY x.product_id),
own AS (
  SELECT v.product_id, any_value(v.category_id) AS category_id, any_value(v.brand) AS brand,
         last(u.category_code ORDER BY landed_at, file_name, line_no) FILTER (u.category_code IS NOT NULL AND
           (v.category_id IS NULL OR ltrim(u.category_id, '0') = ltrim(v.category_id, '0'))) AS code
  FROM last_values v JOIN usable u USING (product_id) GROUP BY v.product_id),
usual AS (
  SELECT category, code FROM (
    SELECT ltrim(category_id, '0') AS category, code, row_number() OVER (PARTITION BY ltrim(category_id, '0') ORDER BY count(*) DESC, code) AS r
    FROM own WHERE code IS NOT NULL AND category_id IS NOT NULL GROUP BY ltrim(category_id, '0'), code) WHERE r = 1)
SELECT o.product_id, o.category_id, coalesce(o.code, u.code) AS category_code, o.brand,
       CASE WHEN o.code IS NOT NULL THEN 'product' WHEN u.code IS NOT NULL THEN 'category' END AS code_source
FROM own o LEFT JOIN usual u ON ltrim(o.category_id, '0') = u.category""")

SHOPPER_WEEKLY_FEATURES = _q(r"""
, e AS (SELECT *, timezone('UTC', event_time) AS t, lower(trim(event_type)) AS kind FROM clean),
weeks AS (
  SELECT unnest(generate_series(date_trunc('week', (SELECT min(t) FROM e)), (SELECT max(t) FROM e), INTERVAL 7 DAY)) AS s)
SELECT e.user_id, timezone('UTC', w.s) AS snapshot, count(*) AS events, count(*) FILTER (kind = 'view') AS views,
       count(*) FILTER (kind = 'cart') AS carts, count(*) FILTER (kind = 'purchase') AS purchases,
       count(DISTINCT CAST(t AS DATE)) AS active_days,
       CAST(coalesce(sum(price) FILTER (kind = 'purchase'), 0) AS DECIMAL(29,2)) AS spend, max(event_time) AS last_event,
       CASE WHEN (SELECT max(t) FROM e) >= w.s + INTERVAL 7 DAY THEN EXISTS (
         SELECT 1 FROM e b WHERE b.user_id = e.user_id AND b.kind = 'purchase' AND b.t >= w.s AND b.t < w.s + INTERVAL 7 DAY) END AS buys_next
FROM e JOIN weeks w ON e.t >= w.s - INTERVAL 28 DAY AND e.t < w.s WHERE e.user_id IS NOT NULL GROUP BY e.user_id, w.s""")

BRAND_MISSPELLINGS = _q(r"""
, keys AS (SELECT lower(trim(brand, chr(32) || chr(9) || chr(10) || chr(13))) AS k, count(*) AS lines FROM product_catalog WHERE brand IS NOT NULL GROUP BY 1)
SELECT a.k AS brand_a, b.k AS brand_b, CAST(levenshtein(a.k, b.k) AS INTEGER) AS edits, a.lines AS lines_a, b.lines AS lines_b
FROM keys a JOIN keys b ON a.k < b.k WHERE 5 * levenshtein(a.k, b.k) <= greatest(length(a.k), length(b.k))""")


def all_sql() -> dict[str, str]:
    """Reference SQL per job name."""
    return {name.lower(): sql for name, sql in globals().items()
            if name.isupper() and not name.startswith("_") and name != "CHECKED_EVENTS" and isinstance(sql, str)}
