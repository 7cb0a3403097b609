"""Reference SQL (DuckDB dialect) for the sales queries, used to test the Spark jobs.

Each constant is a complete statement over the source tables registered as
views under their names (``order_lines``, ...). The statements spell out the
same rules as the Spark code in plain SQL, independently of it: null tokens,
strict number and date parsing, first-copy deduplication, cents rounding half
to even, keys by first appearance or by value.
"""

from __future__ import annotations

_NULL_TOKENS = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
                "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")
# Python's notion of white space, spelled out for RE2.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN ({_NULL_TOKENS}) THEN NULL ELSE {c} END"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _num(c: str) -> str:
    t = _strip(c)
    v = f"TRY_CAST({t} AS DOUBLE)"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND isfinite({v}) THEN {v} END")


def _ts(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
            f"AND substr({c}, 1, 4) <> '0000' THEN TRY_CAST(replace({c}, 'T', ' ') AS TIMESTAMP) END")


TOKENIZED_LINES_SQL = f"""
SELECT _seq, run_id, {_tok('SalesOrderNumber')} AS SalesOrderNumber, SalesOrderLineNumber,
       {_tok('OrderDate')} AS OrderDate, {_tok('CustomerName')} AS CustomerName,
       {_tok('EmailAddress')} AS EmailAddress, {_tok('Item')} AS Item,
       {_tok('Quantity')} AS Quantity, {_tok('UnitPrice')} AS UnitPrice, {_tok('TaxAmount')} AS TaxAmount
FROM order_lines
"""

TYPED_LINES_SQL = f"""
SELECT _seq, run_id, SalesOrderNumber, SalesOrderLineNumber, {_ts('OrderDate')} AS OrderDate,
       CustomerName, EmailAddress, Item, {_num('Quantity')} AS Quantity,
       {_num('UnitPrice')} AS UnitPrice, {_num('TaxAmount')} AS TaxAmount
FROM ({TOKENIZED_LINES_SQL}) tok
"""

FIRST_COPIES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY SalesOrderNumber, SalesOrderLineNumber ORDER BY _seq) AS rn
  FROM ({TYPED_LINES_SQL}) typed) WHERE rn = 1
"""

CLEAN_LINES_SQL = f"""
SELECT _seq, SalesOrderNumber, SalesOrderLineNumber, OrderDate, CustomerName, EmailAddress, Item,
       Quantity, UnitPrice, TaxAmount, round_even((Quantity * UnitPrice + TaxAmount) * 100, 0) / 100 AS LineTotal
FROM ({FIRST_COPIES_SQL}) f
WHERE OrderDate IS NOT NULL AND Quantity IS NOT NULL AND UnitPrice IS NOT NULL
  AND CustomerName IS NOT NULL AND Item IS NOT NULL
"""

_WITH_CLEAN = f"WITH clean_lines AS ({CLEAN_LINES_SQL})\n"
_CENTS = "CAST(sum(CAST(LineTotal AS DECIMAL(38,2))) AS DOUBLE)"

_STAR_CTES = f"""
WITH clean_lines AS ({CLEAN_LINES_SQL}),
dim_customer AS (
  SELECT row_number() OVER (ORDER BY min(_seq)) AS customer_key, CustomerName, EmailAddress
  FROM clean_lines GROUP BY CustomerName, EmailAddress),
dim_product AS (
  SELECT row_number() OVER (ORDER BY min(_seq)) AS product_key, Item,
         {_strip("CASE WHEN strpos(Item, ',') > 0 THEN regexp_replace(Item, ',[^,]*$', '') ELSE Item END")} AS product_name,
         CASE WHEN strpos(Item, ',') > 0 THEN {_strip("regexp_extract(Item, ',([^,]*)$', 1)")} END AS size
  FROM clean_lines GROUP BY Item),
dim_date AS (
  SELECT row_number() OVER (ORDER BY OrderDate) AS date_key, OrderDate,
         CAST(year(OrderDate) AS INTEGER) AS year, CAST(quarter(OrderDate) AS INTEGER) AS quarter,
         CAST(month(OrderDate) AS INTEGER) AS month, dayname(OrderDate) AS day_of_week
  FROM (SELECT DISTINCT OrderDate FROM clean_lines) d),
resolved AS (
  SELECT c.*, dc.customer_key, dp.product_key, dd.date_key
  FROM clean_lines c
  LEFT JOIN dim_customer dc ON c.CustomerName = dc.CustomerName
       AND c.EmailAddress IS NOT DISTINCT FROM dc.EmailAddress
  LEFT JOIN dim_product dp ON c.Item = dp.Item
  LEFT JOIN dim_date dd ON c.OrderDate = dd.OrderDate),
fact_sales AS (
  SELECT SalesOrderNumber, SalesOrderLineNumber, date_key, customer_key, product_key,
         Quantity, UnitPrice, TaxAmount, LineTotal FROM resolved)
"""

PROJECT_COLUMNS_SQL = """
SELECT _seq, SalesOrderNumber, SalesOrderLineNumber, OrderDate, CustomerName, EmailAddress, Item,
       Quantity, UnitPrice, TaxAmount FROM order_lines
"""

COERCE_TIMESTAMP_SQL = f"SELECT _seq, {_ts(_tok('OrderDate'))} AS OrderDate FROM order_lines"

COERCE_NUMBER_SQL = (f"SELECT _seq, {_num(_tok('Quantity'))} AS Quantity, {_num(_tok('UnitPrice'))} AS UnitPrice, "
                     f"{_num(_tok('TaxAmount'))} AS TaxAmount FROM order_lines")

DEDUP_FIRST_SQL = f"SELECT _seq, SalesOrderNumber, SalesOrderLineNumber FROM ({FIRST_COPIES_SQL}) f"

DROP_INCOMPLETE_SQL = f"SELECT _seq FROM ({CLEAN_LINES_SQL}) c"

LINE_TOTAL_SQL = f"SELECT _seq, LineTotal FROM ({CLEAN_LINES_SQL}) c"

SPLIT_LAST_SQL = f"""
SELECT Item, CASE WHEN strpos(Item, ',') > 0 THEN regexp_replace(Item, ',[^,]*$', '') ELSE Item END AS head,
       CASE WHEN strpos(Item, ',') > 0 THEN regexp_extract(Item, ',([^,]*)$', 1) END AS tail
FROM (SELECT DISTINCT {_tok('Item')} AS Item FROM order_lines) i WHERE Item IS NOT NULL
"""

STRIP_WHITESPACE_SQL = f"""
SELECT CustomerName, {_strip('CustomerName')} AS stripped
FROM (SELECT DISTINCT {_tok('CustomerName')} AS CustomerName FROM order_lines) n WHERE CustomerName IS NOT NULL
"""

_DISTINCT_DATES = f"(SELECT DISTINCT {_ts(_tok('OrderDate'))} AS OrderDate FROM order_lines) d WHERE OrderDate IS NOT NULL"

DATE_PARTS_SQL = f"""
SELECT OrderDate, CAST(year(OrderDate) AS INTEGER) AS year, CAST(quarter(OrderDate) AS INTEGER) AS quarter,
       CAST(month(OrderDate) AS INTEGER) AS month FROM {_DISTINCT_DATES}
"""

WEEKDAY_NAME_SQL = f"SELECT OrderDate, dayname(OrderDate) AS day_of_week FROM {_DISTINCT_DATES}"

MONTH_LABEL_SQL = f"""
SELECT DISTINCT CAST(year(OrderDate) AS INTEGER) AS year, CAST(month(OrderDate) AS INTEGER) AS month,
       strftime(OrderDate, '%Y-%m') AS label FROM {_DISTINCT_DATES}
"""

KEYS_FIRST_SEEN_SQL = _WITH_CLEAN + """
SELECT Item, min(_seq) AS first_seq, row_number() OVER (ORDER BY min(_seq)) AS key
FROM clean_lines GROUP BY Item
"""

KEYS_SORTED_SQL = _WITH_CLEAN + """
SELECT OrderDate, row_number() OVER (ORDER BY OrderDate) AS key FROM (SELECT DISTINCT OrderDate FROM clean_lines) d
"""

SORT_ROWS_SQL = _WITH_CLEAN + """
SELECT row_number() OVER (ORDER BY OrderDate, _seq) AS pos, _seq, OrderDate FROM clean_lines ORDER BY pos
"""

DISTINCT_MEMBERS_SQL = _WITH_CLEAN + """
SELECT CustomerName, EmailAddress, count(*) AS lines FROM clean_lines GROUP BY CustomerName, EmailAddress
"""

LOOKUP_COMPOSITE_SQL = _STAR_CTES + "SELECT _seq, customer_key FROM resolved"
LOOKUP_SINGLE_SQL = _STAR_CTES + "SELECT _seq, product_key, date_key FROM resolved"
DIM_CUSTOMER_SQL = _STAR_CTES + "SELECT * FROM dim_customer"
DIM_PRODUCT_SQL = _STAR_CTES + "SELECT * FROM dim_product"
DIM_DATE_SQL = _STAR_CTES + "SELECT * FROM dim_date"
FACT_SALES_SQL = _STAR_CTES + "SELECT * FROM fact_sales"

STAR_SCHEMA_SQL = _STAR_CTES + """
SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
"""

_FACT_COLUMNS = ("SalesOrderNumber", "SalesOrderLineNumber", "date_key", "customer_key", "product_key",
                 "Quantity", "UnitPrice", "TaxAmount", "LineTotal")

NULL_PROFILE_SQL = _STAR_CTES + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE {c} IS NULL))::DOUBLE / count(*) END AS null_fraction "
    f"FROM fact_sales" for c in _FACT_COLUMNS)

_WORST = ("greatest(" + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in _FACT_COLUMNS) +
          ")::DOUBLE / nullif(count(*), 0)")

CHECK_KEYS_RESOLVED_SQL = _STAR_CTES + """
SELECT count(*) FILTER (WHERE customer_key IS NULL OR product_key IS NULL OR date_key IS NULL) AS unresolved,
       count(*) FILTER (WHERE customer_key IS NULL OR product_key IS NULL OR date_key IS NULL) = 0 AS passed
FROM fact_sales
"""

CHECK_MIN_ROWS_SQL = _STAR_CTES + """
SELECT count(*) AS fact_rows, CAST(1000 AS BIGINT) AS min_row_count, count(*) >= 1000 AS passed FROM fact_sales
"""

_ORPHANS = """
SELECT 0 AS o, 'customer_key' AS fk, 'dim_customer' AS dimension,
       (SELECT count(*) FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_key = f.customer_key)) AS orphans
UNION ALL SELECT 1, 'product_key', 'dim_product',
       (SELECT count(*) FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_key = f.product_key))
UNION ALL SELECT 2, 'date_key', 'dim_date',
       (SELECT count(*) FROM fact_sales f WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.date_key))
"""

CHECK_FOREIGN_KEYS_SQL = _STAR_CTES + f"SELECT fk, dimension, orphans, orphans = 0 AS passed FROM ({_ORPHANS}) o ORDER BY o"

QUALITY_GATE_SQL = _STAR_CTES + f"""
, m AS (SELECT count(*) AS fact_rows,
              count(*) FILTER (WHERE customer_key IS NULL OR product_key IS NULL OR date_key IS NULL) AS unresolved,
              {_WORST} AS worst FROM fact_sales)
SELECT check_name, subject, observed, threshold, passed FROM (
  SELECT 0 AS o, 'keys_resolved' AS check_name, 'fact_sales' AS subject, unresolved::DOUBLE AS observed,
         0.0::DOUBLE AS threshold, unresolved = 0 AS passed FROM m
  UNION ALL SELECT 1, 'min_rows', 'fact_sales', fact_rows::DOUBLE, 1000.0, fact_rows >= 1000 FROM m
  UNION ALL SELECT 2, 'null_fraction', 'fact_sales', worst, 0.0, coalesce(worst <= 0.0, true) FROM m
  UNION ALL SELECT 3 + o, 'foreign_key', fk, orphans::DOUBLE, 0.0, orphans = 0 FROM ({_ORPHANS}) x
) g ORDER BY o
"""

CLEANING_AUDIT_SQL = f"""
WITH typed AS ({TYPED_LINES_SQL}), first AS ({FIRST_COPIES_SQL}), clean AS ({CLEAN_LINES_SQL})
SELECT (SELECT count(*) FROM typed) AS rows_read,
       (SELECT count(*) FROM typed) - (SELECT count(*) FROM first) AS duplicates,
       (SELECT count(*) FROM first) - (SELECT count(*) FROM clean) AS incomplete,
       (SELECT count(*) FROM typed) - (SELECT count(*) FROM clean) AS dropped,
       (SELECT count(*) FROM clean) AS rows_kept
"""

MONTHLY_REVENUE_SQL = _STAR_CTES + f"""
SELECT d.year, d.month, {_CENTS} AS revenue
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.year, d.month ORDER BY d.year, d.month
"""

TOP_PRODUCTS_SQL = _STAR_CTES + f"""
SELECT p.product_name, {_CENTS} AS revenue, sum(Quantity) AS units_sold
FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
GROUP BY p.product_name ORDER BY revenue DESC NULLS LAST, product_name ASC NULLS FIRST LIMIT 10
"""

REVENUE_TREND_SQL = _STAR_CTES + f"""
SELECT printf('%04d-%02d', d.year, d.month) AS label, {_CENTS} AS revenue
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.year, d.month ORDER BY d.year, d.month
"""

STAR_JOIN_SQL = _STAR_CTES + """
SELECT f.SalesOrderNumber, f.SalesOrderLineNumber, d.year, d.month, p.product_name, f.LineTotal
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key JOIN dim_product p ON f.product_key = p.product_key
"""

GROUPED_SUM_SQL = _STAR_CTES + f"""
SELECT p.product_name, d.year, d.month, {_CENTS} AS revenue, sum(Quantity) AS units
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key JOIN dim_product p ON f.product_key = p.product_key
GROUP BY p.product_name, d.year, d.month
"""

TOP_K_SQL = _STAR_CTES + f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, t.customer_key) AS INTEGER) AS rank,
       t.customer_key, c.CustomerName, c.EmailAddress, revenue
FROM (SELECT customer_key, {_CENTS} AS revenue FROM fact_sales GROUP BY customer_key
      ORDER BY revenue DESC NULLS LAST, customer_key LIMIT 10) t
JOIN dim_customer c ON c.customer_key = t.customer_key ORDER BY rank
"""

REVENUE_BY_QUARTER_SQL = _STAR_CTES + f"""
SELECT d.year, d.quarter, {_CENTS} AS revenue, sum(Quantity) AS units, count(*) AS lines
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.year, d.quarter ORDER BY d.year, d.quarter
"""

REVENUE_BY_WEEKDAY_SQL = _STAR_CTES + f"""
SELECT d.day_of_week, {_CENTS} AS revenue, count(*) AS lines
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.day_of_week
"""

UNITS_BY_SIZE_SQL = _STAR_CTES + f"""
SELECT p.product_name, p.size, sum(Quantity) AS units, {_CENTS} AS revenue
FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key GROUP BY p.product_name, p.size
"""

CUSTOMER_SUMMARY_SQL = _STAR_CTES + f"""
SELECT f.customer_key, count(DISTINCT SalesOrderNumber) AS orders, count(*) AS lines, {_CENTS} AS revenue,
       min(d.OrderDate) AS first_order, max(d.OrderDate) AS last_order
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key GROUP BY f.customer_key
"""

ORDER_SUMMARY_SQL = _WITH_CLEAN + f"""
SELECT SalesOrderNumber, count(*) AS lines, sum(Quantity) AS units, {_CENTS} AS revenue,
       min(OrderDate) AS first_order, max(OrderDate) AS last_order,
       count(DISTINCT (CustomerName, EmailAddress)) AS customers
FROM clean_lines GROUP BY SalesOrderNumber
"""

REVENUE_ROLLING_3_MONTHS_SQL = _STAR_CTES + f"""
, mr AS (SELECT d.year, d.month, {_CENTS} AS revenue
         FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.year, d.month)
SELECT a.year, a.month, a.revenue,
       (SELECT CAST(sum(CAST(b.revenue AS DECIMAL(38,2))) AS DOUBLE) FROM mr b
        WHERE b.year * 12 + b.month BETWEEN a.year * 12 + a.month - 2 AND a.year * 12 + a.month) AS rolling_3
FROM mr a ORDER BY a.year, a.month
"""

RETURN_LINES_SQL = _WITH_CLEAN + f"""
SELECT CAST(year(OrderDate) AS INTEGER) AS year, CAST(month(OrderDate) AS INTEGER) AS month, count(*) AS lines,
       count(*) FILTER (WHERE Quantity = 0) AS zero_lines, sum(Quantity) AS units, {_CENTS} AS value
FROM clean_lines WHERE Quantity <= 0 GROUP BY 1, 2
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = _STAR_CTES + """
, fd AS (SELECT f.customer_key, d.OrderDate, d.year, d.month FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key),
first_month AS (SELECT customer_key, arg_min(year * 12 + month, OrderDate) AS fm FROM fd GROUP BY customer_key)
SELECT year, month, count(DISTINCT fd.customer_key) AS customers,
       count(DISTINCT CASE WHEN year * 12 + month = fm THEN fd.customer_key END) AS new_customers
FROM fd JOIN first_month USING (customer_key) GROUP BY year, month
"""

CUSTOMER_EMAIL_CONFLICTS_SQL = _WITH_CLEAN + """
SELECT CustomerName, count(DISTINCT coalesce(EmailAddress, chr(0) || 'null')) AS emails, count(*) AS lines,
       min(_seq) AS first_seq
FROM clean_lines GROUP BY CustomerName HAVING count(DISTINCT coalesce(EmailAddress, chr(0) || 'null')) >= 2
"""

DUPLICATE_LINE_VERSIONS_SQL = f"""
WITH typed AS ({TYPED_LINES_SQL}),
k AS (SELECT *, first_value(_seq) OVER w AS kept_seq
      FROM typed WINDOW w AS (PARTITION BY SalesOrderNumber, SalesOrderLineNumber ORDER BY _seq)),
kept AS (SELECT * FROM typed WHERE _seq IN (SELECT kept_seq FROM k))
SELECT k.SalesOrderNumber, k.SalesOrderLineNumber, count(*) AS copies, min(k._seq) AS kept_seq,
       max(k._seq) AS last_seq, count(DISTINCT k.run_id) AS runs,
       bool_or(k.OrderDate IS DISTINCT FROM kept.OrderDate OR k.CustomerName IS DISTINCT FROM kept.CustomerName
               OR k.EmailAddress IS DISTINCT FROM kept.EmailAddress OR k.Item IS DISTINCT FROM kept.Item
               OR k.Quantity IS DISTINCT FROM kept.Quantity OR k.UnitPrice IS DISTINCT FROM kept.UnitPrice
               OR k.TaxAmount IS DISTINCT FROM kept.TaxAmount) AS changed
FROM k JOIN kept ON kept._seq = k.kept_seq
GROUP BY k.SalesOrderNumber, k.SalesOrderLineNumber HAVING count(*) >= 2
"""

ROUND_SUM_SQL = _WITH_CLEAN + f"SELECT {_CENTS} AS revenue, count(*) AS lines, count(LineTotal) AS priced_lines FROM clean_lines"

TABLE_COUNTS_SQL = _STAR_CTES + f"""
SELECT 'extract' AS table_name, count(*) AS row_count, 13 AS column_count FROM order_lines
UNION ALL SELECT 'clean_lines', count(*), 11 FROM clean_lines
UNION ALL SELECT 'dim_customer', count(*), 3 FROM dim_customer
UNION ALL SELECT 'dim_product', count(*), 4 FROM dim_product
UNION ALL SELECT 'dim_date', count(*), 6 FROM dim_date
UNION ALL SELECT 'fact_sales', count(*), 9 FROM fact_sales
UNION ALL SELECT 'monthly_revenue', count(*), 3 FROM (SELECT DISTINCT d.year, d.month FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key) x
UNION ALL SELECT 'top_products', least(10, count(DISTINCT product_name)), 3 FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
"""

_VALID_CHANGES = f"""
SELECT DISTINCT ON (change_id) change_id, run_id, changed_at,
       lower({_strip('op')}) AS op, {_tok('SalesOrderNumber')} AS SalesOrderNumber, SalesOrderLineNumber,
       {_tok('OrderDate')} AS OrderDate, {_tok('CustomerName')} AS CustomerName,
       {_tok('EmailAddress')} AS EmailAddress, {_tok('Item')} AS Item, {_tok('Quantity')} AS Quantity,
       {_tok('UnitPrice')} AS UnitPrice, {_tok('TaxAmount')} AS TaxAmount
FROM line_changes
"""

_LATEST_CHANGES = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY SalesOrderNumber, SalesOrderLineNumber
                               ORDER BY changed_at DESC, change_id DESC) AS rn,
         count(*) OVER (PARTITION BY SalesOrderNumber, SalesOrderLineNumber) AS versions
  FROM ({_VALID_CHANGES}) v WHERE op IN ('upsert', 'delete')) x WHERE rn = 1
"""

CHANGE_FEED_LATEST_SQL = f"""
SELECT SalesOrderNumber, SalesOrderLineNumber, change_id, changed_at, op, versions FROM ({_LATEST_CHANGES}) l
"""

MERGE_LINE_CHANGES_SQL = f"""
WITH clean_lines AS ({CLEAN_LINES_SQL}), latest AS ({_LATEST_CHANGES}),
ups AS (
  SELECT SalesOrderNumber, SalesOrderLineNumber, {_ts('OrderDate')} AS OrderDate, CustomerName, EmailAddress, Item,
         {_num('Quantity')} AS Quantity, {_num('UnitPrice')} AS UnitPrice, {_num('TaxAmount')} AS TaxAmount
  FROM latest WHERE op = 'upsert')
SELECT c.SalesOrderNumber, c.SalesOrderLineNumber, c.OrderDate, c.CustomerName, c.EmailAddress, c.Item,
       c.Quantity, c.UnitPrice, c.TaxAmount, c.LineTotal, 'base' AS origin
FROM clean_lines c WHERE NOT EXISTS (
  SELECT 1 FROM latest l WHERE l.SalesOrderNumber IS NOT DISTINCT FROM c.SalesOrderNumber
                           AND l.SalesOrderLineNumber IS NOT DISTINCT FROM c.SalesOrderLineNumber)
UNION ALL
SELECT SalesOrderNumber, SalesOrderLineNumber, OrderDate, CustomerName, EmailAddress, Item, Quantity, UnitPrice,
       TaxAmount, round_even((Quantity * UnitPrice + TaxAmount) * 100, 0) / 100, 'change'
FROM ups WHERE OrderDate IS NOT NULL AND Quantity IS NOT NULL AND UnitPrice IS NOT NULL
           AND CustomerName IS NOT NULL AND Item IS NOT NULL
"""

MONTHLY_REVENUE_AFTER_MERGE_SQL = f"""
SELECT CAST(year(OrderDate) AS INTEGER) AS year, CAST(month(OrderDate) AS INTEGER) AS month, {_CENTS} AS revenue
FROM ({MERGE_LINE_CHANGES_SQL}) m GROUP BY 1, 2 ORDER BY 1, 2
"""

_RUN_POS = "(SELECT *, row_number() OVER (ORDER BY started_at, run_id) AS run_pos FROM extract_runs)"

SNAPSHOT_FALLBACK_SQL = f"""
WITH r AS {_RUN_POS},
u AS (SELECT r.run_id, r.source_reachable,
             (SELECT s.run_id FROM r s WHERE s.source_reachable AND s.run_pos <= r.run_pos
              ORDER BY s.run_pos DESC LIMIT 1) AS used_run_id FROM r)
SELECT run_id, used_run_id,
       CASE WHEN source_reachable THEN 'source' WHEN used_run_id IS NOT NULL THEN 'snapshot' ELSE 'none' END AS mode,
       (SELECT count(*) FROM order_lines o WHERE o.run_id = u.used_run_id) AS line_rows
FROM u
"""

RUN_LOAD_SUMMARY_SQL = f"""
WITH f AS (SELECT _seq, run_id, row_number() OVER (PARTITION BY {_tok('SalesOrderNumber')}, SalesOrderLineNumber
                                                  ORDER BY _seq) AS rn FROM order_lines)
SELECT r.run_id, r.status, (SELECT count(*) FROM f WHERE f.run_id = r.run_id) AS lines,
       (SELECT count(*) FROM f WHERE f.run_id = r.run_id AND rn = 1) AS first_copies,
       (SELECT count(*) FROM f WHERE f.run_id = r.run_id AND rn > 1) AS repeats
FROM extract_runs r
"""

LATE_LINES_SQL = f"""
WITH clean AS (SELECT c._seq, o.run_id, c.OrderDate FROM ({CLEAN_LINES_SQL}) c JOIN order_lines o USING (_seq))
SELECT * FROM (
  SELECT c._seq, c.run_id, c.OrderDate,
         (SELECT count(*) FROM extract_runs x WHERE x.run_id <> c.run_id AND x.started_at >= c.OrderDate
                                               AND x.started_at < own.started_at) AS runs_missed
  FROM clean c JOIN extract_runs own ON own.run_id = c.run_id) t
WHERE runs_missed > 0
"""

BACKFILL_GATE_HISTORY_SQL = f"""
WITH r AS {_RUN_POS},
typed AS (SELECT t.*, rr.run_pos FROM ({TYPED_LINES_SQL}) t JOIN r rr USING (run_id)),
prefix AS (
  SELECT r.run_id, r.run_pos AS upto, r.min_row_count, r.max_null_fraction, t.*
  FROM r JOIN typed t ON t.run_pos <= r.run_pos),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY upto, SalesOrderNumber, SalesOrderLineNumber
                                              ORDER BY _seq) AS rn FROM prefix) x
  WHERE rn = 1 AND OrderDate IS NOT NULL AND Quantity IS NOT NULL AND UnitPrice IS NOT NULL
    AND CustomerName IS NOT NULL AND Item IS NOT NULL),
m AS (SELECT upto, count(*) AS fact_rows,
             greatest(count(*) FILTER (WHERE SalesOrderNumber IS NULL),
                      count(*) FILTER (WHERE SalesOrderLineNumber IS NULL),
                      count(*) FILTER (WHERE TaxAmount IS NULL)) AS worst_nulls
      FROM firsts GROUP BY upto)
SELECT r.run_id, coalesce(m.fact_rows, 0) AS fact_rows,
       CASE WHEN m.fact_rows > 0 THEN m.worst_nulls::DOUBLE / m.fact_rows END AS worst_null_fraction,
       CAST(0 AS BIGINT) AS orphans,
       coalesce(m.fact_rows, 0) >= r.min_row_count
         AND coalesce(CASE WHEN m.fact_rows > 0 THEN m.worst_nulls::DOUBLE / m.fact_rows END <= r.max_null_fraction, true)
         AS passed
FROM r LEFT JOIN m ON m.upto = r.run_pos
"""

# Every second stretch between quotes lies inside a quoted field; its commas are hidden while fields are split.
_CSV_FIELDS = """list_transform(
  string_split(array_to_string(list_transform(string_split(text, '"'),
    lambda part, i: CASE WHEN i % 2 = 0 THEN replace(part, ',', chr(1)) ELSE part END), '"'), ','),
  lambda f: replace(CASE WHEN starts_with(f, '"') THEN replace(f[2:len(f) - 1], '""', '"') ELSE f END, chr(1), ','))"""

_CSV_HEADERS = f"""
SELECT file_path, line_no AS header_line, {_CSV_FIELDS} AS header
FROM (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS rn FROM csv_lines) x WHERE rn = 1
"""

_REQUIRED = ("SalesOrderNumber", "SalesOrderLineNumber", "OrderDate", "CustomerName", "EmailAddress", "Item",
             "Quantity", "UnitPrice", "TaxAmount")
_MISSING = ("list_filter([" + ", ".join(f"CASE WHEN list_contains(header, '{c}') THEN NULL ELSE '{c}' END"
                                        for c in _REQUIRED) + "], lambda x: x IS NOT NULL)")

REQUIRE_COLUMNS_SQL = f"SELECT file_path, {_MISSING} AS missing, len({_MISSING}) = 0 AS ok FROM ({_CSV_HEADERS}) h"

CSV_SCAN_SQL = f"""
WITH h AS ({_CSV_HEADERS}),
d AS (SELECT l.file_path, l.line_no, {_CSV_FIELDS} AS fields, h.header
      FROM csv_lines l JOIN h USING (file_path) WHERE l.line_no <> h.header_line AND l.text <> '')
SELECT file_path, line_no, {", ".join(f"{_tok(f'fields[list_position(header, {chr(39)}{c}{chr(39)})]')} AS {c}" for c in _REQUIRED)}
FROM d WHERE len(fields) <= len(header) AND len({_MISSING}) = 0
"""

CHECK_NULL_FRACTION_SQL = _STAR_CTES + """
, p AS (""" + "\nUNION ALL\n".join(
    f"SELECT {i} AS o, '{c}' AS c, count(*) FILTER (WHERE {c} IS NULL) AS n, count(*) AS rows FROM fact_sales"
    for i, c in enumerate(_FACT_COLUMNS)) + """)
SELECT CASE WHEN rows > 0 THEN c END AS worst_column, CASE WHEN rows > 0 THEN n::DOUBLE / rows END AS worst,
       0.0::DOUBLE AS max_null_fraction,
       coalesce(CASE WHEN rows > 0 THEN n::DOUBLE / rows END <= 0.0, true) AS passed
FROM p ORDER BY n DESC, o LIMIT 1
"""

ORPHAN_ROWS_SQL = _STAR_CTES + """
SELECT SalesOrderNumber, SalesOrderLineNumber, 'customer_key' AS fk FROM fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_key = f.customer_key)
UNION ALL SELECT SalesOrderNumber, SalesOrderLineNumber, 'product_key' FROM fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_key = f.product_key)
UNION ALL SELECT SalesOrderNumber, SalesOrderLineNumber, 'date_key' FROM fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.date_key)
"""

REJECTED_LINES_SQL = f"""
WITH typed AS ({TYPED_LINES_SQL}),
k AS (SELECT *, row_number() OVER (PARTITION BY SalesOrderNumber, SalesOrderLineNumber ORDER BY _seq) AS rn FROM typed)
SELECT _seq, CASE WHEN rn > 1 THEN 'duplicate' ELSE 'incomplete' END AS reason,
       CASE WHEN rn > 1 THEN []::VARCHAR[] ELSE list_filter([
         CASE WHEN OrderDate IS NULL THEN 'OrderDate' END, CASE WHEN Quantity IS NULL THEN 'Quantity' END,
         CASE WHEN UnitPrice IS NULL THEN 'UnitPrice' END, CASE WHEN CustomerName IS NULL THEN 'CustomerName' END,
         CASE WHEN Item IS NULL THEN 'Item' END], lambda x: x IS NOT NULL) END AS missing
FROM k WHERE rn > 1 OR OrderDate IS NULL OR Quantity IS NULL OR UnitPrice IS NULL OR CustomerName IS NULL
          OR Item IS NULL
"""

WAREHOUSE_SQL_SQL = _STAR_CTES + """
SELECT d.year, count(*) AS lines, sum(f.Quantity) AS units
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.year ORDER BY d.year
"""

CUSTOMER_COHORTS_SQL = _STAR_CTES + """
, active AS (SELECT DISTINCT f.customer_key, date_trunc('month', d.OrderDate)::DATE AS m
             FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key),
firsts AS (SELECT customer_key, min(m) AS cohort FROM active GROUP BY customer_key),
sizes AS (SELECT cohort, count(*) AS size FROM firsts GROUP BY cohort)
SELECT year(cohort)::INT AS cohort_year, month(cohort)::INT AS cohort_month,
       date_diff('month', cohort, m)::INT AS months_later, count(*) AS customers, count(*) / any_value(size)::DOUBLE AS share
FROM active JOIN firsts USING (customer_key) JOIN sizes USING (cohort) GROUP BY cohort, m
"""

# Each round hands the lowest key on to all customers with the same name or email, until nothing changes.
CUSTOMER_MATCH_GROUPS_SQL = _STAR_CTES.replace("WITH ", "WITH RECURSIVE ", 1) + f"""
, folded AS (SELECT customer_key, nullif(lower({_strip('CustomerName')}), '') AS name,
                    nullif(lower({_strip('EmailAddress')}), '') AS email FROM dim_customer),
links AS (SELECT a.customer_key AS a, b.customer_key AS b FROM folded a JOIN folded b ON a.name = b.name
          UNION SELECT a.customer_key, b.customer_key FROM folded a JOIN folded b ON a.email = b.email),
reach AS (SELECT customer_key AS node, customer_key AS member FROM dim_customer
          UNION SELECT r.node, l.b FROM reach r JOIN links l ON r.member = l.a)
SELECT node AS customer_key, min(member) AS group_key, count(*) AS members FROM reach GROUP BY node
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = _STAR_CTES + """
, baskets AS (SELECT DISTINCT SalesOrderNumber AS o, product_name AS p FROM fact_sales JOIN dim_product USING (product_key)
              WHERE Quantity > 0 AND SalesOrderNumber IS NOT NULL),
sold AS (SELECT p, count(*) AS n FROM baskets GROUP BY p)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders,
       count(*)::DOUBLE * (SELECT count(DISTINCT o) FROM baskets) / (any_value(sa.n)::DOUBLE * any_value(sb.n)) AS lift
FROM baskets a JOIN baskets b ON a.o = b.o AND a.p < b.p JOIN sold sa ON sa.p = a.p JOIN sold sb ON sb.p = b.p GROUP BY a.p, b.p
"""

PUBLISH_COMPLETE_LINES_SQL = _STAR_CTES.replace(CLEAN_LINES_SQL, CLEAN_LINES_SQL + """
  AND SalesOrderNumber IS NOT NULL AND SalesOrderLineNumber IS NOT NULL AND TaxAmount IS NOT NULL
""") + "SELECT * FROM fact_sales WHERE (SELECT count(*) FROM fact_sales) >= 1000"

_MERGED_LINES = MERGE_LINE_CHANGES_SQL.replace("c.LineTotal, 'base' AS origin", "c.LineTotal, NULL AS change_id").replace(
    "/ 100, 'change'", "/ 100, change_id").replace("TaxAmount\n  FROM latest", "TaxAmount, change_id\n  FROM latest")


def _extended(dim: str, key: str, columns: tuple[str, ...], order: str) -> str:
    """A dimension's natural and surrogate keys, with new members of the merged lines numbered on."""
    same = " AND ".join(f"d.{c} IS NOT DISTINCT FROM m.{c}" for c in columns)
    names = ", ".join(columns)
    return f"""SELECT {key}, {names} FROM {dim} UNION ALL
  SELECT (SELECT max({key}) FROM {dim}) + row_number() OVER (ORDER BY {order}), {names}
  FROM merged m WHERE NOT EXISTS (SELECT 1 FROM {dim} d WHERE {same}) GROUP BY {names}"""


INCREMENTAL_STAR_LOAD_SQL = _STAR_CTES + f"""
, merged AS ({_MERGED_LINES}),
customers AS ({_extended('dim_customer', 'customer_key', ('CustomerName', 'EmailAddress'), 'min(change_id)')}),
products AS ({_extended('dim_product', 'product_key', ('Item',), 'min(change_id)')}),
dates AS ({_extended('dim_date', 'date_key', ('OrderDate',), 'OrderDate')})
SELECT SalesOrderNumber, SalesOrderLineNumber, date_key, customer_key, product_key, Quantity, UnitPrice, TaxAmount, LineTotal
FROM merged m JOIN customers c ON m.CustomerName = c.CustomerName AND m.EmailAddress IS NOT DISTINCT FROM c.EmailAddress
JOIN products p ON m.Item = p.Item JOIN dates d ON m.OrderDate = d.OrderDate
"""
