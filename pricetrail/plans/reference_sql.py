"""Reference SQL for jobs whose result plain SQL can state.

Written for DuckDB over the landed tables registered as views under their
table names.  The tests compare the Spark jobs with these queries; the SQL
reads offers with regular expressions, independently of the HTML reader,
and decodes the few character entities the site uses.
"""

from __future__ import annotations

# A valid request URL: http or https, then a host of dot-separated labels.
_VALID_URL = r"'^[hH][tT][tT][pP][sS]?://[^/?#:@\s.]+(\.[^/?#:@\s.]+)+([/?#:].*)?$'"

WATCHLIST_EXPAND_SQL = """
SELECT basket_name, CAST(i AS INTEGER) AS item_pos, urls[i] AS url
FROM watchlists, generate_series(1, len(urls)) AS t(i)
"""

FETCH_HEALTH_SQL = r"""
WITH p AS (
  SELECT DISTINCT snapshot_id, page_id, url, http_status, html IS NULL AS no_body FROM fetched_pages
), k AS (
  SELECT p.*,
    CASE
      WHEN url LIKE '%;0280-0.htm' THEN 'product'
      WHEN coalesce(regexp_extract(url, '^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*(/[^?#]*)', 1), '') LIKE '/zestaw/%' THEN 'set'
      WHEN regexp_replace(url, ';0020-30-0-0-[0-9]+\.htm$', '') IN (SELECT url FROM category_seeds) THEN 'category'
      ELSE 'other'
    END AS kind
  FROM p
)
SELECT snapshot_id, kind, http_status,
  count(DISTINCT page_id) AS n_fetches,
  count(DISTINCT url) AS n_urls,
  count(DISTINCT CASE WHEN no_body THEN page_id END) AS n_without_body
FROM k GROUP BY snapshot_id, kind, http_status
"""

LATE_FETCH_REPORT_SQL = """
WITH p AS (
  SELECT DISTINCT page_id, snapshot_id, url, fetched_at,
    strptime(snapshot_id, '%Y_%m_%d_%H_%M_%S') AS run_start
  FROM fetched_pages
)
SELECT page_id, snapshot_id, url, fetched_at,
  CAST(epoch(date_trunc('second', fetched_at)) - epoch(run_start) AS BIGINT) AS delay_seconds
FROM p WHERE fetched_at >= run_start + INTERVAL 1 HOUR
"""

DUPLICATE_LANDING_REPORT_SQL = """
SELECT snapshot_id, url, count(*) AS n_rows, count(DISTINCT page_id) AS n_fetches,
  count(*) - count(DISTINCT page_id) AS n_duplicate_rows
FROM fetched_pages GROUP BY snapshot_id, url HAVING count(*) > 1
"""

MISSING_FETCH_REPORT_SQL = f"""
WITH req AS (
  SELECT basket_name, urls[i] AS url FROM watchlists, generate_series(1, len(urls)) AS t(i)
), wanted AS (
  SELECT 'basket' AS source, url || ';0280-0.htm' AS url, count(DISTINCT basket_name) AS n_requesters
  FROM req WHERE regexp_matches(url, {_VALID_URL}) GROUP BY 2
  UNION ALL
  SELECT 'category', url, count(DISTINCT category_name) FROM category_seeds GROUP BY 2
  UNION ALL
  SELECT 'set', url, count(*) FROM set_requests WHERE regexp_matches(url, {_VALID_URL}) GROUP BY 2
), runs AS (SELECT DISTINCT snapshot_id FROM fetched_pages)
SELECT r.snapshot_id, w.source, w.url, CAST(w.n_requesters AS BIGINT) AS n_requesters
FROM runs r CROSS JOIN wanted w
WHERE NOT EXISTS (SELECT 1 FROM fetched_pages f WHERE f.snapshot_id = r.snapshot_id AND f.url = w.url)
"""

# Decode the entities the site writes into attribute values.
_DECODE = "replace(replace(replace(replace(replace({x}, '&quot;', '\"'), '&#39;', ''''), '&lt;', '<'), '&gt;', '>'), '&amp;', '&')"


def _attr(tag: str, name: str) -> str:
    raw = f"regexp_extract({tag}, ' {name}=\"([^\"]*)\"', 1)"
    return f"CASE WHEN regexp_matches({tag}, ' {name}=\"') THEN {_DECODE.format(x=raw)} END"


def _price(x: str) -> str:
    s = f"replace(replace(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), ' ', ''), ',', '.')"
    parsed = f"round(TRY_CAST({s} AS DECIMAL(38,10)), 2)"
    ok = f"regexp_matches({s}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')"
    return f"CASE WHEN {ok} AND abs({parsed}) < 10000000000 THEN CAST({parsed} AS DECIMAL(12,2)) END"


_OFFER_TAG = (
    "'<div class=\"product-offer__container clickable-offer js_offer-container-click "
    "js_product-offer\"([^>]*)>'"
)

# Requests, first-offer products and the per-name dedupe shared by the basket queries.
_BASKET_CTES = f"""
WITH req AS (
  SELECT basket_name, CAST(i AS INTEGER) AS item_pos, urls[i] AS url, len(urls) AS n_requested
  FROM watchlists, generate_series(1, len(urls)) AS t(i)
), valid AS (
  SELECT *, url || ';0280-0.htm' AS fetch_url FROM req WHERE regexp_matches(url, {_VALID_URL})
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_id, url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM fetched_pages)
), chosen AS (
  SELECT snapshot_id, url, page_id, fetched_at,
    regexp_extract_all(html, {_OFFER_TAG}, 1) AS tags
  FROM ranked WHERE rn = 1 AND http_status = 200 AND html IS NOT NULL
), first AS (
  SELECT *, tags[1] AS t1,
    list_bool_and(list_transform(tags, lambda t: regexp_matches(t, ' data-shopurl="') AND regexp_matches(t, ' data-price="'))) AS later_ok
  FROM chosen WHERE len(tags) > 0
), product AS (
  SELECT snapshot_id, url, page_id, fetched_at, later_ok, tags,
    {_attr('t1', 'data-gaproductname')} AS raw_name,
    {_attr('t1', 'data-price')} AS price_raw,
    {_attr('t1', 'data-productid')} AS part_id,
    {_attr('t1', 'data-brand')} AS brand,
    {_attr('t1', 'data-gacategoryname')} AS category,
    {_attr('t1', 'data-shopurl')} AS shop_name,
    {_attr('t1', 'data-shop')} AS shop_id
  FROM first
), priced AS (
  SELECT *,
    CASE WHEN strpos(raw_name, '/') > 0 THEN split_part(raw_name, '/', 2) ELSE raw_name END AS name,
    {_price('price_raw')} AS price
  FROM product
  WHERE later_ok AND raw_name IS NOT NULL AND price_raw IS NOT NULL AND part_id IS NOT NULL
    AND brand IS NOT NULL AND category IS NOT NULL AND shop_name IS NOT NULL AND shop_id IS NOT NULL
), rows AS (
  SELECT p.snapshot_id, v.basket_name, v.item_pos, v.n_requested, p.name, p.price, p.part_id, p.category,
    p.brand, p.shop_name, p.shop_id, p.fetched_at, p.tags
  FROM valid v JOIN priced p ON p.url = v.fetch_url
  WHERE p.price IS NOT NULL
), kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_id, basket_name, name ORDER BY item_pos DESC) AS k
    FROM rows) WHERE k = 1
)
"""

BASKET_SNAPSHOT_SQL = _BASKET_CTES + """
SELECT snapshot_id, basket_name, name, price, part_id, category, brand, shop_name, shop_id,
  CASE WHEN count(*) OVER (PARTITION BY snapshot_id, basket_name) = n_requested
    THEN 'ok' ELSE 'missing_products' END AS status,
  max(fetched_at) OVER (PARTITION BY snapshot_id, basket_name) AS timestamp
FROM kept
"""

# Listed totals against totals at each kept product's cheapest offer on its page.
BASKET_SAVINGS_SQL = _BASKET_CTES + f"""
, costed AS (
  SELECT *, list_min(list_transform(tags, lambda x: {_price(_attr('x', 'data-price'))})) AS cheapest
  FROM kept
)
SELECT snapshot_id, basket_name, CAST(count(*) AS BIGINT) AS n_items,
  CAST(sum(price) AS DECIMAL(22,2)) AS listed_total,
  CAST(sum(cheapest) AS DECIMAL(22,2)) AS cheapest_total,
  CAST(sum(price) - sum(cheapest) AS DECIMAL(22,2)) AS savings,
  CASE WHEN count(*) = max(n_requested) THEN 'ok' ELSE 'missing_products' END AS status
FROM costed GROUP BY snapshot_id, basket_name
"""

REQUEST_VALIDATE_SQL = f"""
SELECT basket_name, CAST(i AS INTEGER) AS item_pos, urls[i] AS url,
  coalesce(regexp_matches(urls[i], {_VALID_URL}), false) AS valid,
  CASE WHEN regexp_matches(urls[i], {_VALID_URL}) THEN urls[i] || ';0280-0.htm' END AS fetch_url
FROM watchlists, generate_series(1, len(urls)) AS t(i)
"""

PAGE_SCAN_SQL = f"""
WITH req AS (
  SELECT basket_name, CAST(i AS INTEGER) AS item_pos, urls[i] || ';0280-0.htm' AS fetch_url
  FROM watchlists, generate_series(1, len(urls)) AS t(i)
  WHERE regexp_matches(urls[i], {_VALID_URL})
), latest AS (
  SELECT snapshot_id, url, page_id, http_status, html IS NOT NULL AS has_body,
    row_number() OVER (PARTITION BY snapshot_id, url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM fetched_pages)
), runs AS (SELECT DISTINCT snapshot_id FROM fetched_pages)
SELECT r.snapshot_id, q.basket_name, q.item_pos, q.fetch_url, l.page_id, l.http_status,
  coalesce(l.http_status = 200 AND l.has_body, false) AS usable
FROM runs r CROSS JOIN req q
LEFT JOIN latest l ON l.rn = 1 AND l.snapshot_id = r.snapshot_id AND l.url = q.fetch_url
"""

# Per run and build: kept rows and their total, over the whole run-by-build grid.
_BASKET_GRID = _BASKET_CTES + """
, found AS (
  SELECT snapshot_id, basket_name, count(*) AS n_found, sum(price) AS total
  FROM kept GROUP BY snapshot_id, basket_name
), grid AS (
  SELECT r.snapshot_id, w.basket_name, CAST(len(w.urls) AS BIGINT) AS n_requested,
    CAST(coalesce(f.n_found, 0) AS BIGINT) AS n_found,
    CAST(f.total AS DECIMAL(22,2)) AS total
  FROM (SELECT DISTINCT snapshot_id FROM fetched_pages) r CROSS JOIN watchlists w
  LEFT JOIN found f ON f.snapshot_id = r.snapshot_id AND f.basket_name = w.basket_name
)
"""

BASKET_STATUS_SQL = _BASKET_GRID + """
SELECT snapshot_id, basket_name, n_requested, n_found,
  CASE WHEN n_found = n_requested THEN 'ok' ELSE 'missing_products' END AS status
FROM grid
"""

BASKET_TOTAL_HISTORY_SQL = _BASKET_GRID + """
SELECT snapshot_id, basket_name, n_found AS n_items, total,
  CASE WHEN n_found = n_requested THEN 'ok' ELSE 'missing_products' END AS status
FROM grid
"""

BASKET_COMPLETENESS_TREND_SQL = _BASKET_GRID + """
SELECT snapshot_id, CAST(count(*) AS BIGINT) AS n_baskets,
  CAST(count(*) FILTER (WHERE n_found = n_requested) AS BIGINT) AS n_ok,
  CAST(count(*) FILTER (WHERE n_found = n_requested) AS DOUBLE) / count(*) AS share_ok
FROM grid GROUP BY snapshot_id
"""

# Distinct usable product pages with their offer tags.
_PRODUCT_PAGES = f"""
WITH pp AS (
  SELECT DISTINCT snapshot_id, page_id, url, fetched_at,
    regexp_extract_all(html, {_OFFER_TAG}, 1) AS tags
  FROM fetched_pages
  WHERE http_status = 200 AND html IS NOT NULL AND url LIKE '%;0280-0.htm'
)
"""

# Per run and product URL: the latest usable page, priced by a complete first offer.
_LISTED = _PRODUCT_PAGES + f"""
, latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_id, url ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM pp) WHERE rn = 1
), first AS (
  SELECT *, tags[1] AS t1,
    list_bool_and(list_transform(tags, lambda t: regexp_matches(t, ' data-shopurl="') AND regexp_matches(t, ' data-price="'))) AS later_ok
  FROM latest WHERE len(tags) > 0
), product AS (
  SELECT snapshot_id, url, page_id, fetched_at, later_ok,
    {_attr('t1', 'data-gaproductname')} AS raw_name,
    {_attr('t1', 'data-price')} AS price_raw,
    {_attr('t1', 'data-productid')} AS part_id,
    {_attr('t1', 'data-brand')} AS brand,
    {_attr('t1', 'data-gacategoryname')} AS category,
    {_attr('t1', 'data-shopurl')} AS shop_name,
    {_attr('t1', 'data-shop')} AS shop_id
  FROM first
), listed AS (
  SELECT *, {_price('price_raw')} AS price FROM product
  WHERE later_ok AND raw_name IS NOT NULL AND price_raw IS NOT NULL AND part_id IS NOT NULL
    AND brand IS NOT NULL AND category IS NOT NULL AND shop_name IS NOT NULL AND shop_id IS NOT NULL
)
"""

_HISTORY = _LISTED + """
, history AS (
  SELECT * FROM (
    SELECT snapshot_id, part_id, url, price, shop_name, fetched_at,
      row_number() OVER (PARTITION BY snapshot_id, part_id ORDER BY fetched_at DESC, page_id DESC) AS k
    FROM listed WHERE price IS NOT NULL) WHERE k = 1
)
"""

PRODUCT_PRICE_HISTORY_SQL = _HISTORY + """
SELECT snapshot_id, part_id, url, price, shop_name, fetched_at FROM history
"""

PRICE_CHANGE_EVENTS_SQL = _HISTORY + """
SELECT part_id, snapshot_id, prev_snapshot_id, prev_price, price,
  CAST(price - prev_price AS DECIMAL(13,2)) AS change
FROM (
  SELECT part_id, snapshot_id, price,
    lag(snapshot_id) OVER (PARTITION BY part_id ORDER BY snapshot_id) AS prev_snapshot_id,
    lag(price) OVER (PARTITION BY part_id ORDER BY snapshot_id) AS prev_price
  FROM history)
WHERE prev_price IS NOT NULL AND price <> prev_price
"""

# Alerts at the default threshold of 5%, compared exactly in decimals.
PRICE_DROP_ALERTS_SQL = _HISTORY + """
SELECT part_id, snapshot_id, prev_snapshot_id, prev_price, price,
  1 - CAST(price AS DOUBLE) / CAST(prev_price AS DOUBLE) AS "drop"
FROM (
  SELECT part_id, snapshot_id, price,
    lag(snapshot_id) OVER (PARTITION BY part_id ORDER BY snapshot_id) AS prev_snapshot_id,
    lag(price) OVER (PARTITION BY part_id ORDER BY snapshot_id) AS prev_price
  FROM history)
WHERE prev_price IS NOT NULL AND price <= prev_price * 0.95
"""

DAILY_PRICE_SUMMARY_SQL = _HISTORY + """
SELECT part_id, CAST(strptime(snapshot_id, '%Y_%m_%d_%H_%M_%S') AS DATE) AS day,
  CAST(count(*) AS BIGINT) AS n_runs, min(price) AS min_price, max(price) AS max_price,
  avg(CAST(price AS DOUBLE)) AS avg_price
FROM history GROUP BY 1, 2
"""

SHOP_BEST_OFFER_SHARE_SQL = _LISTED + """
, led AS (SELECT DISTINCT snapshot_id, url, shop_name FROM listed WHERE price IS NOT NULL)
SELECT snapshot_id, shop_name, CAST(count(DISTINCT url) AS BIGINT) AS n_products,
  count(DISTINCT url) / (SELECT count(DISTINCT l2.url) FROM led l2 WHERE l2.snapshot_id = led.snapshot_id) AS share
FROM led GROUP BY snapshot_id, shop_name
"""

# Every offer of every distinct usable product page, with its parsed price.
_OFFERS = _PRODUCT_PAGES + f"""
, tagged AS (
  SELECT page_id, fetched_at, CAST(i AS INTEGER) AS offer_pos, tags[i] AS t, len(tags) AS n
  FROM pp, generate_series(1, len(tags)) AS g(i)
), offers AS (
  SELECT page_id, fetched_at, offer_pos, n,
    {_attr('t', 'data-productid')} AS part_id,
    {_attr('t', 'data-shopurl')} AS shop_name,
    {_attr('t', 'data-gacategoryname')} AS category,
    {_price(_attr('t', 'data-price'))} AS price
  FROM tagged
)
"""

HOURLY_MIN_PRICE_SQL = _OFFERS + """
SELECT date_trunc('hour', fetched_at) AS window_start, part_id, min(price) AS min_price,
  CAST(count(DISTINCT page_id) AS BIGINT) AS n_pages, CAST(count(*) AS BIGINT) AS n_offers
FROM (SELECT DISTINCT * FROM offers) WHERE price IS NOT NULL GROUP BY 1, 2
"""

# Exact distinct counts, which meet any error bound on the approximate count.
APPROX_DISTINCT_SHOPS_SQL = _OFFERS + """
SELECT category, CAST(fetched_at AS DATE) AS day, CAST(count(DISTINCT shop_name) AS BIGINT) AS approx_shops
FROM offers GROUP BY 1, 2
"""

OFFER_SPREAD_SQL = _OFFERS + """
, per_page AS (
  SELECT DISTINCT page_id, offer_pos, n, price FROM offers
)
SELECT page_id, CAST(max(n) AS BIGINT) AS n_offers, CAST(count(price) AS BIGINT) AS n_priced,
  min(price) AS min_price, max(price) AS max_price,
  max(price) FILTER (WHERE offer_pos = 1) AS first_price,
  max(price) FILTER (WHERE offer_pos = 1) = min(price) AS first_is_cheapest
FROM per_page GROUP BY page_id
"""

SHOP_PRICE_INDEX_SQL = _OFFERS + """
, priced AS (
  SELECT *, min(price) OVER (PARTITION BY page_id) AS page_min FROM offers WHERE price IS NOT NULL
)
SELECT shop_name, CAST(count(*) AS BIGINT) AS n_offers,
  avg(CAST(price AS DOUBLE) / CAST(page_min AS DOUBLE)) AS mean_ratio,
  CAST(count(*) FILTER (WHERE price = page_min) AS BIGINT) AS n_cheapest
FROM priced WHERE page_min > 0 GROUP BY shop_name
"""

PRODUCT_TOP_SHOPS_SQL = _OFFERS + """
, best AS (
  SELECT part_id, shop_name, min(price) AS best_price FROM offers WHERE price IS NOT NULL GROUP BY 1, 2
)
SELECT part_id, CAST(rank AS INTEGER) AS rank, shop_name, best_price FROM (
  SELECT *, row_number() OVER (
    PARTITION BY part_id ORDER BY best_price, shop_name ASC NULLS FIRST) AS rank
  FROM best)
WHERE rank <= 3
"""

# First offers of every distinct usable product page (not only the latest per run).
_ALL_FIRST = _PRODUCT_PAGES + f"""
, first AS (
  SELECT *, tags[1] AS t1,
    list_bool_and(list_transform(tags, lambda t: regexp_matches(t, ' data-shopurl="') AND regexp_matches(t, ' data-price="'))) AS later_ok
  FROM pp WHERE len(tags) > 0
), product AS (
  SELECT snapshot_id, page_id, fetched_at, later_ok,
    {_attr('t1', 'data-gaproductname')} AS raw_name,
    {_attr('t1', 'data-price')} AS price_raw,
    {_attr('t1', 'data-productid')} AS part_id,
    {_attr('t1', 'data-brand')} AS brand,
    {_attr('t1', 'data-gacategoryname')} AS category,
    {_attr('t1', 'data-shopurl')} AS shop_name,
    {_attr('t1', 'data-shop')} AS shop_id
  FROM first
), complete AS (
  SELECT *, CASE WHEN strpos(raw_name, '/') > 0 THEN split_part(raw_name, '/', 2) ELSE raw_name END AS name
  FROM product
  WHERE later_ok AND raw_name IS NOT NULL AND price_raw IS NOT NULL AND part_id IS NOT NULL
    AND brand IS NOT NULL AND category IS NOT NULL AND shop_name IS NOT NULL AND shop_id IS NOT NULL
)
"""

NAME_COLLISION_REPORT_SQL = _ALL_FIRST + """
SELECT name, CAST(count(DISTINCT part_id) AS BIGINT) AS n_ids, list_sort(list(DISTINCT part_id)) AS ids
FROM complete GROUP BY name HAVING count(DISTINCT part_id) > 1
"""

# Runs merged in order, the latest run winning per product; within a run the
# latest fetch (ties: larger page_id).  The same as the newest priced page overall.
CURRENT_PRICE_UPSERT_SQL = _ALL_FIRST + f"""
, priced AS (SELECT *, {_price('price_raw')} AS price FROM complete)
SELECT part_id, name, price, shop_name, shop_id, snapshot_id, fetched_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY part_id ORDER BY snapshot_id DESC, fetched_at DESC, page_id DESC) AS k
  FROM priced WHERE price IS NOT NULL)
WHERE k = 1
"""

_RUN_START = "strptime({x}, '%Y_%m_%d_%H_%M_%S')"

PRODUCT_PRICE_TREND_SQL = _HISTORY + f"""
, t0 AS (SELECT min({_RUN_START.format(x='snapshot_id')}) AS first_run FROM fetched_pages)
, pts AS (
  SELECT part_id, CAST(price AS DOUBLE) AS y,
    (epoch({_RUN_START.format(x='snapshot_id')}) - epoch(first_run)) / 86400.0 AS t
  FROM history, t0
)
SELECT part_id, CAST(count(*) AS BIGINT) AS n_points, regr_slope(y, t) AS slope_per_day,
  regr_intercept(y, t) AS intercept,
  CASE WHEN var_pop(y) > 0 THEN regr_r2(y, t) END AS r2
FROM pts GROUP BY part_id HAVING count(*) >= 2
"""

SNAPSHOT_DIFF_SQL = _BASKET_CTES + """
, run_list AS (
  SELECT snapshot_id, lag(snapshot_id) OVER (ORDER BY snapshot_id) AS prev
  FROM (SELECT DISTINCT snapshot_id FROM fetched_pages)
), pairs AS (SELECT * FROM run_list WHERE prev IS NOT NULL)
, now_rows AS (
  SELECT p.snapshot_id, k.basket_name, k.name, k.price FROM pairs p JOIN kept k ON k.snapshot_id = p.snapshot_id
), before_rows AS (
  SELECT p.snapshot_id, k.basket_name, k.name, k.price FROM pairs p JOIN kept k ON k.snapshot_id = p.prev
)
SELECT coalesce(n.basket_name, b.basket_name) AS basket_name,
  coalesce(n.snapshot_id, b.snapshot_id) AS snapshot_id,
  coalesce(n.name, b.name) AS name,
  CASE WHEN b.name IS NULL THEN 'added' WHEN n.name IS NULL THEN 'removed' ELSE 'repriced' END AS change,
  b.price AS old_price, n.price AS new_price
FROM now_rows n FULL OUTER JOIN before_rows b
  ON n.snapshot_id = b.snapshot_id AND n.basket_name = b.basket_name AND n.name = b.name
WHERE n.name IS NULL OR b.name IS NULL OR n.price <> b.price
"""

BASKET_PRICE_FORECAST_SQL = _BASKET_GRID + f"""
, span AS (
  SELECT min({_RUN_START.format(x='snapshot_id')}) AS first_run, max({_RUN_START.format(x='snapshot_id')}) AS last_run
  FROM fetched_pages
), pts AS (
  SELECT basket_name, CAST(total AS DOUBLE) AS y,
    (epoch({_RUN_START.format(x='snapshot_id')}) - epoch(first_run)) / 3600.0 AS t,
    (epoch(last_run) - epoch(first_run)) / 3600.0 AS t_last
  FROM grid, span WHERE n_found = n_requested AND total IS NOT NULL
)
SELECT basket_name, CAST(count(*) AS BIGINT) AS n_points, regr_slope(y, t) AS slope_per_hour,
  regr_intercept(y, t) AS intercept,
  regr_intercept(y, t) + regr_slope(y, t) * (max(t_last) + 24) AS forecast
FROM pts GROUP BY basket_name HAVING count(*) >= 2
"""

# Every distinct usable page (status 200 with a body), whatever its URL, with its offer tags.
_USABLE_PAGES = f"""
WITH pg AS (
  SELECT DISTINCT page_id, regexp_extract_all(html, {_OFFER_TAG}, 1) AS tags
  FROM fetched_pages WHERE http_status = 200 AND html IS NOT NULL
), tagged AS (
  SELECT page_id, CAST(i AS INTEGER) AS offer_pos, tags[i] AS t FROM pg, generate_series(1, len(tags)) AS g(i)
), attrs AS (
  SELECT page_id, offer_pos,
    {_attr('t', 'data-gaproductname')} AS raw_name,
    {_attr('t', 'data-price')} AS price_raw,
    {_attr('t', 'data-productid')} AS part_id,
    {_attr('t', 'data-brand')} AS brand,
    {_attr('t', 'data-gacategoryname')} AS category,
    {_attr('t', 'data-shopurl')} AS shop_name,
    {_attr('t', 'data-shop')} AS shop_id
  FROM tagged
), extracted AS (
  SELECT page_id, offer_pos,
    CASE WHEN strpos(raw_name, '/') > 0 THEN split_part(raw_name, '/', 2) ELSE raw_name END AS name,
    raw_name, price_raw, part_id, brand, category, shop_name, shop_id
  FROM attrs
)
"""

OFFER_EXTRACT_SQL = _USABLE_PAGES + """
SELECT page_id, offer_pos, name, price_raw, part_id, brand, category, shop_name, shop_id FROM extracted
"""

OFFER_LADDER_SQL = _USABLE_PAGES + """
SELECT page_id, CAST(count(*) AS INTEGER) AS n_offers,
  list({'offer_pos': offer_pos, 'shop_name': shop_name, 'price_raw': price_raw} ORDER BY offer_pos) AS offers
FROM extracted GROUP BY page_id
"""

FIRST_OFFER_SQL = _USABLE_PAGES + """
, checks AS (
  SELECT page_id, bool_and(shop_name IS NOT NULL AND price_raw IS NOT NULL) AS later_ok FROM extracted GROUP BY page_id
)
SELECT e.page_id, e.name, e.price_raw, e.part_id, e.brand, e.category, e.shop_name, e.shop_id
FROM extracted e JOIN checks c USING (page_id)
WHERE e.offer_pos = 1 AND c.later_ok AND e.raw_name IS NOT NULL AND e.price_raw IS NOT NULL
  AND e.part_id IS NOT NULL AND e.brand IS NOT NULL AND e.category IS NOT NULL
  AND e.shop_name IS NOT NULL AND e.shop_id IS NOT NULL
"""

PAGE_TITLES_SQL = """
WITH t AS (
  SELECT DISTINCT page_id,
    CASE WHEN regexp_matches(html, '<title[^>]*>') THEN
      replace(replace(replace(replace(replace(regexp_extract(html, '<title[^>]*>([^<]*)', 1),
        '&quot;', '"'), '&#39;', ''''), '&lt;', '<'), '&gt;', '>'), '&amp;', '&') END AS raw_title
  FROM fetched_pages WHERE html IS NOT NULL
)
SELECT page_id, raw_title,
  regexp_replace(split_part(raw_title, '-', 1), '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') AS title
FROM t
"""

CATEGORY_PAGE_PLAN_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT snapshot_id, url, http_status, html,
      row_number() OVER (PARTITION BY snapshot_id, url ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM fetched_pages)) WHERE rn = 1
), seed AS (
  SELECT l.snapshot_id, s.category_name, s.url,
    TRY_CAST(trim(regexp_extract(l.html,
      '<input class="js_pagination-top-input" data-pagecount="([^"]*)"', 1)) AS BIGINT) AS n
  FROM category_seeds s JOIN latest l ON l.url = s.url
  WHERE l.http_status = 200 AND l.html IS NOT NULL
)
SELECT snapshot_id, category_name, CAST(i AS INTEGER) AS page_no,
  CASE WHEN i = 0 THEN url ELSE url || ';0020-30-0-0-' || CAST(i AS VARCHAR) || '.htm' END AS url
FROM seed, generate_series(0, n - 1) AS g(i) WHERE n >= 1
"""
