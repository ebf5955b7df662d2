"""Expected-result SQL (DuckDB dialect) stating what the deterministic queries return.

Each constant is a complete query over the landed tables registered as views
under their own names. The test suite runs them in DuckDB and compares the
rows with the Spark jobs. Means are written in exact integer arithmetic
(prices in ten-thousandths) so that rounding does not depend on the engine.
"""

# Region codes 1-13 and their names, as a VALUES list.
_NAMES = """names(code, name) AS (VALUES (1, 'catalogue_collections'), (2, 'London'), (3, 'South East'),
  (4, 'South West'), (5, 'East Anglia'), (6, 'East Midlands'), (7, 'West Midlands'),
  (8, 'Yorkshire and Humber'), (9, 'North West'), (10, 'North'), (11, 'Wales'), (12, 'Scotland'),
  (13, 'Northern Ireland'))"""

_MONTH = """CASE WHEN regexp_full_match(q.quote_date, '[0-9]{4}(0[1-9]|1[0-2])')
  THEN make_date(CAST(substr(q.quote_date, 1, 4) AS INTEGER), CAST(substr(q.quote_date, 5, 2) AS INTEGER), 1) END"""

_PRICE = """CASE WHEN regexp_full_match(trim(q.price), '-?[0-9]+(\\.[0-9]{1,4})?')
  THEN TRY_CAST(trim(q.price) AS DECIMAL(18,4)) END"""

_PRICE_VALID = """coalesce(regexp_full_match(trim(q.price), '-?[0-9]+(\\.[0-9]{1,4})?'), false)"""

_PRICE_MISSING = """(q.price IS NULL OR lower(trim(q.price)) IN ('', 'na', 'n/a', 'nan', 'null'))"""

_KNOWN_REGION = """coalesce(q.region IN ('1','2','3','4','5','6','7','8','9','10','11','12','13'), false)"""

# Lenient quote rows: (quote_date, item_id, region, price) with null keys dropped.
_LENIENT = f"""{_NAMES},
lenient AS (
  SELECT {_MONTH} AS quote_date, q.item_id, coalesce(n.name, trim(q.region)) AS region, {_PRICE} AS price
  FROM QUOTES q LEFT JOIN names n ON TRY_CAST(trim(q.region) AS INTEGER) = n.code
),
lenient_rows AS (
  SELECT * FROM lenient WHERE quote_date IS NOT NULL AND item_id IS NOT NULL AND region IS NOT NULL
),
item_means AS (
  SELECT quote_date, item_id, region, CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS price
  FROM lenient_rows GROUP BY ALL
),
item_cats AS (
  SELECT DISTINCT c.item_id, c.coicop4_id, d."desc"
  FROM (SELECT DISTINCT item_id, coicop4_id FROM item_classes WHERE item_id IS NOT NULL AND coicop4_id IS NOT NULL) c
  JOIN (SELECT DISTINCT coicop4_id, "desc" FROM category_codes WHERE "desc" IS NOT NULL) d USING (coicop4_id)
),
category_prices AS (
  SELECT m.quote_date, m.region, c."desc",
    CAST(sum(CAST(floor(m.price * 1e8 + 0.5) AS DECIMAL(38,0))) AS DOUBLE) / nullif(count(m.price), 0) / 1e8 AS price
  FROM item_means m JOIN item_cats c USING (item_id) GROUP BY ALL
)"""

# Strict quote rows and penny-rounded means (exact integer rounding, halves away from zero).
_STRICT = f"""{_NAMES},
strict AS (
  SELECT {_MONTH} AS quote_date, q.item_id, n.name AS region, CAST({_PRICE} * 10000 AS HUGEINT) AS units
  FROM QUOTES q JOIN names n ON q.region = CAST(n.code AS VARCHAR)
),
pennies AS (
  SELECT quote_date, item_id, region,
    CASE WHEN count(units) = 0 THEN NULL
         WHEN sum(units) >= 0 THEN (sum(units) + 50 * count(units)) // (100 * count(units))
         ELSE -((-sum(units) + 50 * count(units)) // (100 * count(units))) END AS cents
  FROM strict GROUP BY ALL
)"""

_ITEM_CHANGES_TAIL = """,
products AS (
  SELECT item_id, min("desc") AS product FROM product_labels WHERE "desc" IS NOT NULL GROUP BY item_id
),
lagged AS (
  SELECT p.*, lag(cents) OVER (PARTITION BY region, p.item_id ORDER BY quote_date NULLS FIRST) AS prev_cents
  FROM pennies p
)
SELECT l.quote_date, l.item_id, pr.product, l.region,
  CAST(l.cents AS DOUBLE) / 100 AS price,
  CAST(l.prev_cents AS DOUBLE) / 100 AS prev_price,
  CAST(l.cents - l.prev_cents AS DOUBLE) / 100 AS price_diff
FROM lagged l LEFT JOIN products pr USING (item_id)"""

# Current quotes: distinct file lines, latest batch per (month, item_id, shop_code).
_CURRENT = f"""distinct_lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS rn FROM price_quotes) WHERE rn = 1
),
keyed AS (
  SELECT d.*, {_MONTH.replace('q.', 'd.')} AS _m FROM distinct_lines d
),
latest AS (
  SELECT *, max(loaded_at) OVER (PARTITION BY _m, item_id, shop_code) AS _lt FROM keyed
),
latest_batch AS (
  SELECT *, max(CASE WHEN loaded_at = _lt THEN batch_id END) OVER (PARTITION BY _m, item_id, shop_code) AS _lb
  FROM latest
),
current_quotes AS (
  SELECT * EXCLUDE (_m, _lt, _lb) FROM latest_batch
  WHERE _m IS NULL OR item_id IS NULL OR shop_code IS NULL OR (loaded_at = _lt AND batch_id = _lb)
)"""

CLEAN_QUOTES_LENIENT_SQL = f"""WITH {_LENIENT.replace('QUOTES', 'price_quotes')}
SELECT quote_date, item_id, region, price FROM item_means"""

CLEAN_QUOTES_STRICT_SQL = f"""WITH {_STRICT.replace('QUOTES', 'price_quotes')}
SELECT quote_date, item_id, region, CAST(cents AS DOUBLE) / 100 AS price FROM pennies"""

CATEGORY_PRICES_SQL = f"""WITH {_LENIENT.replace('QUOTES', 'price_quotes')}
SELECT quote_date, region, "desc", price FROM category_prices"""

HARMONISED_CATEGORY_PRICES_SQL = CATEGORY_PRICES_SQL.replace(
    "coalesce(n.name, trim(q.region)) AS region",
    "CASE WHEN coalesce(n.name, trim(q.region)) IN ('North West', 'Yorkshire and Humber') THEN 'North' "
    "ELSE coalesce(n.name, trim(q.region)) END AS region",
)

ITEM_PRICE_CHANGES_SQL = f"""WITH {_STRICT.replace('QUOTES', 'price_quotes')}{_ITEM_CHANGES_TAIL}"""

CLASSIFY_ITEMS_SQL = f"""WITH {_LENIENT.replace('QUOTES', 'price_quotes')}
SELECT m.quote_date, m.item_id, m.region, m.price, c.coicop4_id, d."desc", d.cat
FROM item_means m
LEFT JOIN item_classes c ON m.item_id = c.item_id
LEFT JOIN category_codes d ON c.coicop4_id = d.coicop4_id"""

DEDUPE_QUOTES_SQL = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS rn FROM price_quotes) WHERE rn = 1"""

APPLY_QUOTE_CORRECTIONS_SQL = f"""WITH {_CURRENT}
SELECT source_file, line_no, quote_date, item_id, item_desc, shop_code, price, region, batch_id, loaded_at
FROM current_quotes"""

CATEGORY_PRICES_CURRENT_SQL = f"""WITH {_CURRENT}, {_LENIENT.replace('QUOTES', 'current_quotes')}
SELECT quote_date, region, "desc", price FROM category_prices"""

ITEM_PRICE_CHANGES_CURRENT_SQL = f"""WITH {_CURRENT}, {_STRICT.replace('QUOTES', 'current_quotes')}{_ITEM_CHANGES_TAIL}"""

DISTINCT_CATEGORIES_SQL = f"""WITH {_LENIENT.replace('QUOTES', 'price_quotes')}
SELECT DISTINCT "desc" AS category FROM category_prices"""

CATEGORY_PRICE_CHANGES_SQL = f"""WITH {_LENIENT.replace('QUOTES', 'price_quotes')}
SELECT quote_date, region, "desc", price,
  lag(price) OVER (PARTITION BY region, "desc" ORDER BY quote_date) AS prev_price,
  price - lag(price) OVER (PARTITION BY region, "desc" ORDER BY quote_date) AS price_diff
FROM category_prices"""

DEAREST_REGIONS_SQL = f"""WITH {_LENIENT.replace('QUOTES', 'price_quotes')}
SELECT * FROM (
  SELECT quote_date, "desc", CAST(row_number() OVER (PARTITION BY quote_date, "desc"
    ORDER BY price DESC, region COLLATE C ASC) AS INTEGER) AS rank, region, price
  FROM category_prices WHERE price IS NOT NULL) WHERE rank <= 3"""

DEFAULT_CATEGORY_SQL = f"""WITH {_LENIENT.replace('QUOTES', 'price_quotes')}
SELECT "desc" AS category, quote_date AS first_month, region AS first_region
FROM category_prices ORDER BY quote_date, region COLLATE C, "desc" COLLATE C LIMIT 1"""

ITEM_PRICE_SPREAD_SQL = f"""WITH {_LENIENT.replace('QUOTES', 'price_quotes')}
SELECT quote_date, item_id, region, count(price) AS prices, min(price) AS min_price, max(price) AS max_price
FROM lenient_rows GROUP BY ALL HAVING count(price) > 0"""

SERIES_GAPS_SQL = f"""WITH {_STRICT.replace('QUOTES', 'price_quotes')},
keys AS (SELECT DISTINCT item_id, region, quote_date FROM pennies WHERE quote_date IS NOT NULL),
stepped AS (
  SELECT item_id, region, lag(quote_date) OVER (PARTITION BY item_id, region ORDER BY quote_date) AS from_month,
    quote_date AS to_month FROM keys)
SELECT item_id, region, from_month, to_month,
  CAST(date_diff('month', from_month, to_month) - 1 AS INTEGER) AS missing_months
FROM stepped WHERE date_diff('month', from_month, to_month) > 1"""

VALIDATE_QUOTES_SQL = f"""WITH mapped AS (
  SELECT DISTINCT item_id FROM item_classes WHERE coicop4_id IS NOT NULL
),
flags AS (
  SELECT
    q.quote_date IS NULL AS month_missing,
    q.quote_date IS NOT NULL AND NOT regexp_full_match(q.quote_date, '[0-9]{{4}}(0[1-9]|1[0-2])') AS month_invalid,
    {_PRICE_MISSING} AS price_missing,
    NOT {_PRICE_MISSING} AND NOT {_PRICE_VALID} AS price_invalid,
    {_PRICE_VALID} AND TRY_CAST(trim(q.price) AS DECIMAL(18,4)) = 0 AS price_zero,
    {_PRICE_VALID} AND TRY_CAST(trim(q.price) AS DECIMAL(18,4)) < 0 AS price_negative,
    NOT {_KNOWN_REGION} AS region_unknown,
    m.item_id IS NULL AS item_unmapped
  FROM price_quotes q LEFT JOIN mapped m ON q.item_id = m.item_id
),
totals AS (
  SELECT
    count(*) FILTER (WHERE month_missing) AS month_missing,
    count(*) FILTER (WHERE month_invalid) AS month_invalid,
    count(*) FILTER (WHERE price_missing) AS price_missing,
    count(*) FILTER (WHERE price_invalid) AS price_invalid,
    count(*) FILTER (WHERE price_zero) AS price_zero,
    count(*) FILTER (WHERE price_negative) AS price_negative,
    count(*) FILTER (WHERE region_unknown) AS region_unknown,
    count(*) FILTER (WHERE item_unmapped) AS item_unmapped,
    (SELECT count(*) FROM price_quotes) - (SELECT count(*) FROM (SELECT DISTINCT source_file, line_no FROM price_quotes)) AS repeated_row
  FROM flags
)
SELECT rule, CAST(rows AS BIGINT) AS rows FROM totals UNPIVOT (rows FOR rule IN (
  month_missing, month_invalid, price_missing, price_invalid, price_zero, price_negative,
  region_unknown, item_unmapped, repeated_row))"""

QUARANTINE_BAD_QUOTES_SQL = f"""WITH d AS ({DEDUPE_QUOTES_SQL})
SELECT * FROM (
  SELECT source_file, line_no,
    CASE WHEN q.quote_date IS NULL THEN 'month_missing'
         WHEN NOT regexp_full_match(q.quote_date, '[0-9]{{4}}(0[1-9]|1[0-2])') THEN 'month_invalid'
         WHEN NOT {_PRICE_MISSING} AND NOT {_PRICE_VALID} THEN 'price_invalid'
         WHEN NOT {_KNOWN_REGION} THEN 'region_unknown' END AS reason,
    quote_date, item_id, price, region, loaded_at
  FROM d q) WHERE reason IS NOT NULL"""

BATCH_LOAD_AUDIT_SQL = f"""SELECT batch_id, min(source_file COLLATE C) AS source_file, max(loaded_at) AS loaded_at,
  count(*) AS rows, count(DISTINCT line_no) AS distinct_lines,
  count(*) FILTER (WHERE NOT {_PRICE_MISSING} AND NOT {_PRICE_VALID}) AS price_invalid_rows,
  count(*) FILTER (WHERE NOT {_KNOWN_REGION}) AS region_unknown_rows
FROM price_quotes q GROUP BY batch_id"""

REGION_CODE_AUDIT_SQL = f"""WITH {_NAMES}
SELECT q.region AS region_text, count(*) AS rows,
  any_value(s.name) AS strict_region,
  any_value(coalesce(n.name, trim(q.region))) AS lenient_region
FROM price_quotes q
LEFT JOIN names s ON q.region = CAST(s.code AS VARCHAR)
LEFT JOIN names n ON TRY_CAST(trim(q.region) AS INTEGER) = n.code
GROUP BY q.region"""

LATE_QUOTE_REPORT_SQL = f"""WITH d AS ({DEDUPE_QUOTES_SQL}),
m AS (SELECT {_MONTH} AS quote_date, loaded_at FROM d q)
SELECT quote_date, count(*) AS quotes,
  count(*) FILTER (WHERE epoch_us(loaded_at) >= epoch_us(CAST(quote_date + INTERVAL 2 MONTH AS TIMESTAMP))) AS late_quotes,
  CAST(floor((epoch_us(max(loaded_at)) - epoch_us(CAST(quote_date + INTERVAL 1 MONTH AS TIMESTAMP))) / 86400000000) AS INTEGER) AS max_delay_days
FROM m WHERE quote_date IS NOT NULL GROUP BY quote_date"""

QUOTE_COUNTS_SQL = f"""WITH {_NAMES}, d AS ({DEDUPE_QUOTES_SQL})
SELECT {_MONTH} AS quote_date, coalesce(n.name, trim(q.region)) AS region, count(*) AS quotes,
  count(*) FILTER (WHERE {_PRICE_VALID}) AS priced,
  count(DISTINCT q.shop_code) AS shops, count(DISTINCT q.item_id) AS items
FROM d q LEFT JOIN names n ON TRY_CAST(trim(q.region) AS INTEGER) = n.code
WHERE {_MONTH} IS NOT NULL GROUP BY ALL"""

ITEM_DESC_VARIANTS_SQL = """SELECT item_id, count(DISTINCT item_desc) AS variants,
  count(DISTINCT trim(regexp_replace(upper(item_desc), '\\s+', ' ', 'g'))) AS normalised_variants,
  CAST(max(length(item_desc)) AS INTEGER) AS longest_desc
FROM price_quotes WHERE item_id IS NOT NULL AND item_desc IS NOT NULL
GROUP BY item_id HAVING count(DISTINCT item_desc) >= 2"""

UNMAPPED_ITEMS_SQL = """WITH codes AS (
  SELECT DISTINCT item_id, coicop4_id FROM item_classes WHERE coicop4_id IS NOT NULL
),
classes AS (
  SELECT c.item_id, bool_or(k.coicop4_id IS NOT NULL) AS has_category
  FROM codes c LEFT JOIN (SELECT DISTINCT coicop4_id FROM category_codes) k USING (coicop4_id)
  GROUP BY c.item_id
),
labels AS (SELECT DISTINCT item_id FROM product_labels WHERE "desc" IS NOT NULL),
counts AS (SELECT item_id, count(*) AS quotes FROM price_quotes WHERE item_id IS NOT NULL GROUP BY item_id)
SELECT * FROM (
  SELECT q.item_id, q.quotes, c.item_id IS NULL AS no_class,
    c.item_id IS NOT NULL AND NOT c.has_category AS no_category, l.item_id IS NULL AS no_label
  FROM counts q LEFT JOIN classes c USING (item_id) LEFT JOIN labels l USING (item_id))
WHERE no_class OR no_category OR no_label"""

MAPPER_CONFLICTS_SQL = """SELECT 'item_classes' AS mapper, item_id,
  list_sort(list_distinct(list(coicop4_id) FILTER (WHERE coicop4_id IS NOT NULL))) AS item_values, count(*) AS mapper_rows
FROM item_classes GROUP BY item_id HAVING count(DISTINCT coicop4_id) >= 2
UNION ALL
SELECT 'product_labels', item_id,
  list_sort(list_distinct(list("desc") FILTER (WHERE "desc" IS NOT NULL))), count(*)
FROM product_labels GROUP BY item_id HAVING count(DISTINCT "desc") >= 2"""

HEAVY_HITTER_ITEMS_SQL = """WITH c AS (SELECT item_id, count(*) AS quotes FROM price_quotes GROUP BY item_id),
t AS (SELECT count(*) AS n FROM price_quotes)
SELECT item_id, quotes, quotes / n AS share FROM c, t WHERE item_id IS NOT NULL AND quotes >= 0.01 * n"""

_BOUNDARIES = """b AS (
  SELECT *, CASE WHEN nuts_name IN ('North West (England)', 'Yorkshire and the Humber', 'North East (England)')
    THEN 'North' ELSE nuts_name END AS merged
  FROM region_boundaries WHERE nuts_name IN ('London', 'South East (England)', 'South West (England)',
    'East Anglia', 'East Midlands (England)', 'West Midlands (England)', 'Yorkshire and the Humber',
    'North West (England)', 'Wales', 'Scotland', 'Northern Ireland', 'North East (England)')
),
layer_rows AS (
  SELECT *, CASE WHEN merged LIKE '% (England)' THEN merged[1:length(merged) - 10] ELSE merged END AS region FROM b
),
prices AS (
  SELECT quote_date, item_id, item_desc, price,
    CASE WHEN region IN ('North West', 'Yorkshire and Humber') THEN 'North' ELSE region END AS region, shop_code
  FROM labelled_prices
)"""

JOIN_BOUNDARIES_SQL = f"""WITH {_BOUNDARIES}
SELECT p.quote_date, p.item_id, p.item_desc, p.price, p.region, p.shop_code, b.merged AS nuts_name, b.geometry
FROM prices p JOIN b ON p.region = b.merged"""

REGION_MAP_LAYER_SQL = f"""WITH {_BOUNDARIES}
SELECT region, count(*) AS boundaries, list(geometry ORDER BY nuts_id) AS shapes, list_sort(list_distinct(list(crs))) AS crs
FROM layer_rows GROUP BY region"""

UNMATCHED_PRICE_REGIONS_SQL = f"""WITH {_BOUNDARIES},
names AS (SELECT DISTINCT region FROM layer_rows),
texts AS (SELECT region AS region_text, count(*) AS rows FROM labelled_prices GROUP BY region)
SELECT t.region_text, t.rows, m.map_region, n.region IS NOT NULL AS matched
FROM texts t, LATERAL (SELECT CASE WHEN t.region_text IN ('North West', 'Yorkshire and Humber') THEN 'North'
  ELSE t.region_text END AS map_region) m
LEFT JOIN names n ON m.map_region = n.region"""

LOAD_QUOTE_BATCHES_SQL = f"""WITH {_NAMES}, d AS ({DEDUPE_QUOTES_SQL})
SELECT q.source_file, q.line_no, {_MONTH} AS month, q.item_id, q.item_desc, q.shop_code, {_PRICE} AS price,
  q.region AS region_code, n.name AS region, q.batch_id, q.loaded_at
FROM d q LEFT JOIN names n ON q.region = CAST(n.code AS VARCHAR)"""

UPSERT_ITEM_MEANS_SQL = f"""WITH {_CURRENT}, {_NAMES},
rows AS (
  SELECT {_MONTH} AS quote_date, q.item_id, coalesce(n.name, trim(q.region)) AS region, {_PRICE} AS price, q.loaded_at
  FROM current_quotes q LEFT JOIN names n ON TRY_CAST(trim(q.region) AS INTEGER) = n.code
)
SELECT quote_date, item_id, region, CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS price,
  count(price) AS quotes, max(loaded_at) AS last_loaded_at
FROM rows WHERE quote_date IS NOT NULL AND item_id IS NOT NULL AND region IS NOT NULL GROUP BY ALL"""

_DISTINCT_LINES = f"""distinct_lines AS ({DEDUPE_QUOTES_SQL})"""

STREAM_ITEM_MEANS_SQL = f"""WITH {_DISTINCT_LINES}, {_LENIENT.replace('QUOTES', 'distinct_lines')}
SELECT quote_date, item_id, region, price FROM item_means"""

STREAM_CATEGORY_PRICES_SQL = f"""WITH {_DISTINCT_LINES}, {_LENIENT.replace('QUOTES', 'distinct_lines')}
SELECT quote_date, region, "desc", price FROM category_prices"""

STREAM_ITEM_PRICE_CHANGES_SQL = f"""WITH {_DISTINCT_LINES}, {_STRICT.replace('QUOTES', 'distinct_lines')}{_ITEM_CHANGES_TAIL}"""

STREAM_LATE_ARRIVALS_SQL = f"""WITH d AS ({DEDUPE_QUOTES_SQL}),
m AS (SELECT source_file, line_no, {_MONTH} AS quote_date, loaded_at FROM d q)
SELECT source_file, line_no, quote_date, loaded_at,
  CAST(floor((epoch_us(loaded_at) - epoch_us(CAST(quote_date + INTERVAL 1 MONTH AS TIMESTAMP))) / 86400000000) AS INTEGER) AS delay_days
FROM m WHERE quote_date IS NOT NULL
  AND epoch_us(loaded_at) >= epoch_us(CAST(quote_date + INTERVAL 2 MONTH AS TIMESTAMP))"""

EXPORT_BY_CATEGORY_SQL = f"""WITH {_LENIENT.replace('QUOTES', 'price_quotes')}
SELECT "desc" AS category, count(*) AS rows, min(quote_date) AS first_month, max(quote_date) AS last_month
FROM category_prices GROUP BY "desc\""""

REGIONAL_SERIES_SQL = f"""WITH {_LENIENT.replace('QUOTES', 'price_quotes')}
SELECT "desc" AS category, region, list(struct_pack(quote_date := quote_date, price := price) ORDER BY quote_date) AS series
FROM category_prices GROUP BY ALL"""

_LAYER = """layer AS (
  SELECT region, list(geometry ORDER BY nuts_id) AS shapes FROM layer_rows GROUP BY region
)"""

REGIONAL_TABLES_SQL = f"""WITH {_BOUNDARIES}, {_LAYER}
SELECT p.quote_date, p.item_id, p.item_desc, p.price, p.region, p.shop_code, l.shapes
FROM prices p JOIN layer l USING (region)"""

CATEGORY_PRICE_MAP_SQL = f"""WITH {_LENIENT.replace('QUOTES', 'price_quotes')}, {_BOUNDARIES}, {_LAYER}
SELECT c.quote_date, c.region AS price_region, l.region AS map_region, c."desc", c.price, l.shapes
FROM category_prices c
JOIN layer l ON l.region = CASE WHEN c.region IN ('North West', 'Yorkshire and Humber') THEN 'North' ELSE c.region END"""

CARRY_FORWARD_PRICES_SQL = f"""WITH {_STRICT.replace('QUOTES', 'price_quotes')},
s AS (SELECT item_id, region, quote_date, cents FROM pennies WHERE quote_date IS NOT NULL),
bounds AS (SELECT item_id, region, min(quote_date) AS lo, max(quote_date) AS hi FROM s GROUP BY ALL),
calendar AS (
  SELECT item_id, region, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS quote_date
  FROM bounds
),
joined AS (
  SELECT c.item_id, c.region, c.quote_date, s.cents FROM calendar c LEFT JOIN s
  ON c.item_id IS NOT DISTINCT FROM s.item_id AND c.region = s.region AND c.quote_date = s.quote_date
)
SELECT quote_date, item_id, region,
  CAST(last_value(cents IGNORE NULLS) OVER (PARTITION BY item_id, region ORDER BY quote_date
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / 100 AS price,
  cents IS NULL AS imputed
FROM joined"""

CATEGORY_VIEW_SQL = f"""WITH {_LENIENT.replace('QUOTES', 'price_quotes')},
first AS (SELECT "desc" FROM category_prices ORDER BY quote_date, region COLLATE C, "desc" COLLATE C LIMIT 1)
SELECT quote_date AS "Quote Date", region AS "Region", c."desc" AS "Category", price AS "Price"
FROM category_prices c JOIN first f ON c."desc" = f."desc"
"""

# Stored upload files: one copy per path, split into lines (CR removed) and CSV fields.
_UPLOAD_LINES = """files AS (
  SELECT file_path, content FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY loaded_at, batch_id) AS rn FROM quote_files)
  WHERE rn = 1
),
exploded AS (
  SELECT f.file_path, f.content, t.raw_line, t.idx
  FROM files f, unnest(string_split(f.content, chr(10))) WITH ORDINALITY AS t(raw_line, idx)
),
lines AS (
  SELECT file_path, content, idx, regexp_replace(raw_line, '\\r$', '') AS line FROM exploded
),
fielded AS (
  SELECT file_path, content, idx, line,
    list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
      lambda f: CASE WHEN regexp_full_match(f, '".*"') THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
  FROM lines
),
headers AS (
  SELECT file_path, list_transform(fields, lambda f: lower(f)) AS header FROM fielded WHERE idx = 1
),
data_rows AS (
  SELECT d.file_path, CAST(d.idx AS BIGINT) AS line_no, d.fields, h.header
  FROM fielded d JOIN headers h USING (file_path) WHERE d.idx > 1 AND d.line <> ''
),
named AS (
  SELECT file_path, line_no,
    nullif(fields[list_position(header, 'quote_date')], '') AS quote_date,
    nullif(fields[list_position(header, 'item_id')], '') AS item_id,
    nullif(fields[list_position(header, 'item_desc')], '') AS item_desc,
    nullif(fields[list_position(header, 'price')], '') AS price,
    nullif(fields[list_position(header, 'region')], '') AS region,
    nullif(fields[list_position(header, 'shop_code')], '') AS shop_code,
    nullif(fields[list_position(header, 'validity')], '') AS validity
  FROM data_rows
)"""

SCAN_MONTH_RANGE_SQL = f"""WITH {_UPLOAD_LINES}
SELECT file_path, line_no, quote_date, item_id, item_desc, price, region FROM named
WHERE regexp_extract(file_path, '(?:^|/)uploads/([0-9]{{6}})/', 1) BETWEEN '202001' AND '202312'"""

SCAN_DIRECTORY_SQL = f"""WITH {_UPLOAD_LINES}
SELECT file_path, line_no, quote_date, item_id, item_desc, price, region FROM named
WHERE file_path LIKE '%.csv'"""

INGEST_QUOTE_FILES_SQL = f"""WITH {_UPLOAD_LINES}
SELECT file_path, line_no, {_MONTH} AS quote_date, item_id, item_desc, {_PRICE} AS price, region, shop_code, validity
FROM named q"""

FILE_LAYOUTS_SQL = f"""WITH {_UPLOAD_LINES}
SELECT f.file_path, h.header,
  CAST(count(*) FILTER (WHERE l.idx > 1 AND l.line <> '') AS BIGINT) AS data_lines,
  list_filter(['quote_date', 'item_id', 'item_desc', 'price', 'region'], lambda x: NOT list_contains(h.header, x)) AS missing,
  contains(f.content, chr(13) || chr(10)) AS crlf
FROM files f JOIN headers h USING (file_path) JOIN lines l USING (file_path)
GROUP BY f.file_path, h.header, f.content"""

CHAINED_CATEGORY_INDEX_SQL = f"""WITH {_LENIENT.replace('QUOTES', 'price_quotes')},
positive AS (SELECT item_id, region, quote_date, price FROM item_means WHERE price > 0),
relatives AS (
  SELECT a.item_id, a.region, a.quote_date, ln(a.price / b.price) AS log_rel
  FROM positive a JOIN positive b
    ON a.item_id = b.item_id AND a.region = b.region AND b.quote_date = CAST(a.quote_date - INTERVAL 1 MONTH AS DATE)
  WHERE a.quote_date > DATE '2020-01-01' AND a.quote_date <= DATE '2023-12-01'
),
links AS (
  SELECT r.region, c."desc", r.quote_date, avg(r.log_rel) AS log_link, count(*) AS matched
  FROM relatives r JOIN item_cats c USING (item_id) GROUP BY ALL
),
pairs AS (SELECT DISTINCT region, "desc" FROM category_prices),
months AS (
  SELECT CAST(unnest(generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2023-12-01', INTERVAL 1 MONTH)) AS DATE) AS quote_date
),
filled AS (
  SELECT p.region, p."desc", m.quote_date,
    CASE WHEN m.quote_date = DATE '2020-01-01' THEN 0 ELSE coalesce(l.log_link, 0) END AS log_link,
    CASE WHEN m.quote_date = DATE '2020-01-01' THEN 0 ELSE coalesce(l.matched, 0) END AS matched_items
  FROM pairs p CROSS JOIN months m
  LEFT JOIN links l ON l.region = p.region AND l."desc" = p."desc" AND l.quote_date = m.quote_date
)
SELECT quote_date, region, "desc",
  100 * exp(sum(log_link) OVER (PARTITION BY region, "desc" ORDER BY quote_date)) AS index_value,
  CAST(matched_items AS BIGINT) AS matched_items
FROM filled"""
