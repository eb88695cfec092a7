"""Reference SQL (DuckDB dialect) for the feed validation queries.

Each constant states, over the input tables registered as views under their
own names, what the matching query returns. The tests run them in DuckDB and
compare with the Spark results; the library never executes them.
"""

# A CTE that tags every feed row with its failed rules, in rule order, and its typed values.
TAGGED_FEED_CTE = r"""
WITH p AS (
  SELECT *,
    TRY_CAST(regexp_extract(trim(InvoiceNo, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS i_inv,
    TRY_CAST(regexp_extract(trim(StockCode, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS i_code,
    TRY_CAST(regexp_extract(trim(CustomerID, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS i_cust,
    TRY_CAST(regexp_extract(trim(Quantity, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS i_qty,
    regexp_full_match(regexp_extract(trim(Quantity, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 2), '([.]0*)?') AS qty_whole,
    CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}')
         THEN try_strptime(InvoiceDate, '%d-%m-%Y %H:%M') END AS t_date,
    CASE WHEN regexp_full_match(trim(UnitPrice, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(UnitPrice, ' ') AS DECIMAL(10,4)) END AS t_price
  FROM invoice_feed
), tagged AS (
  SELECT *, list_filter([
      CASE WHEN coalesce(length(CAST(i_inv AS VARCHAR)) = 6, false) THEN NULL ELSE 'invoice_no' END,
      CASE WHEN coalesce(length(CAST(i_code AS VARCHAR)) = 5, false) THEN NULL ELSE 'stock_code' END,
      CASE WHEN coalesce(length(Description) <= 150, false) THEN NULL ELSE 'description' END,
      CASE WHEN i_qty IS NOT NULL AND qty_whole THEN NULL ELSE 'quantity' END,
      CASE WHEN t_date IS NOT NULL THEN NULL ELSE 'invoice_date' END,
      CASE WHEN t_price IS NOT NULL THEN NULL ELSE 'unit_price' END,
      CASE WHEN coalesce(length(CAST(i_cust AS VARCHAR)) = 5, false) THEN NULL ELSE 'customer_id' END,
      CASE WHEN coalesce(length(Country) <= 30, false) THEN NULL ELSE 'country' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM p
), clean AS (
  SELECT DISTINCT CAST(i_inv AS VARCHAR) AS InvoiceNo, CAST(i_code AS VARCHAR) AS StockCode, Description,
         i_qty AS Quantity, t_date AS InvoiceDate, t_price AS UnitPrice, CAST(i_cust AS VARCHAR) AS CustomerID,
         Country, batch_id
  FROM tagged WHERE len(reasons) = 0
)
"""

VALIDATED_FEED_SQL = TAGGED_FEED_CTE + r"""
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, batch_id, reasons
FROM tagged
"""

REJECTED_FEED_SQL = TAGGED_FEED_CTE + r"""
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, batch_id, reasons
FROM tagged WHERE len(reasons) > 0
"""

CLEAN_FEED_SQL = TAGGED_FEED_CTE + "SELECT * FROM clean"

REASON_COUNTS_SQL = TAGGED_FEED_CTE + r"""
, sizes AS (SELECT batch_id, count(*) AS batch_rows FROM tagged GROUP BY batch_id)
SELECT t.batch_id, r.reason, count(*) AS failing_rows,
       count(*) FILTER (WHERE len(t.reasons) = 1) AS only_reason_rows, any_value(s.batch_rows) AS batch_rows
FROM tagged t, unnest(t.reasons) AS r(reason), sizes s
WHERE s.batch_id = t.batch_id
GROUP BY t.batch_id, r.reason
"""

NULL_COUNTS_SQL = r"""
SELECT batch_id, count(*) AS rows,
  count(*) FILTER (WHERE InvoiceNo IS NULL) AS InvoiceNo, count(*) FILTER (WHERE StockCode IS NULL) AS StockCode,
  count(*) FILTER (WHERE Description IS NULL) AS Description, count(*) FILTER (WHERE Quantity IS NULL) AS Quantity,
  count(*) FILTER (WHERE InvoiceDate IS NULL) AS InvoiceDate, count(*) FILTER (WHERE UnitPrice IS NULL) AS UnitPrice,
  count(*) FILTER (WHERE CustomerID IS NULL) AS CustomerID, count(*) FILTER (WHERE Country IS NULL) AS Country
FROM invoice_feed GROUP BY batch_id
"""

ID_PARSES_SQL = r"""
WITH s AS (
  SELECT 'InvoiceNo' AS "column", InvoiceNo AS raw FROM invoice_feed
  UNION ALL SELECT 'StockCode', StockCode FROM invoice_feed
  UNION ALL SELECT 'CustomerID', CustomerID FROM invoice_feed
), c AS (
  SELECT "column", raw, count(*) AS rows,
    TRY_CAST(regexp_extract(trim(raw, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS value
  FROM s WHERE raw IS NOT NULL GROUP BY "column", raw
)
SELECT "column", raw, value, CAST(value AS VARCHAR) AS canonical,
  coalesce(length(CAST(value AS VARCHAR)) = CASE WHEN "column" = 'InvoiceNo' THEN 6 ELSE 5 END, false) AS width_ok,
  rows
FROM c
"""

DATE_PARSES_SQL = r"""
SELECT InvoiceDate AS raw,
  CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}')
       THEN try_strptime(InvoiceDate, '%d-%m-%Y %H:%M') END AS parsed,
  count(*) AS rows
FROM invoice_feed WHERE InvoiceDate IS NOT NULL GROUP BY InvoiceDate
"""

DEDUPE_COUNTS_SQL = TAGGED_FEED_CTE + r"""
, acc AS (SELECT batch_id, count(*) AS accepted_rows FROM tagged WHERE len(reasons) = 0 GROUP BY batch_id),
first AS (
  SELECT *, min(batch_id) OVER (PARTITION BY InvoiceNo, StockCode, Description, Quantity, InvoiceDate,
                                             UnitPrice, CustomerID, Country) AS f
  FROM clean
), cl AS (
  SELECT batch_id, count(*) AS clean_rows, count(*) FILTER (WHERE f < batch_id) AS resent_rows FROM first GROUP BY batch_id
)
SELECT acc.batch_id, accepted_rows, clean_rows, accepted_rows - clean_rows AS dropped_rows, resent_rows
FROM acc JOIN cl USING (batch_id)
"""

STORED_WIDTH_SQL = TAGGED_FEED_CTE + r"""
, v AS (
  SELECT InvoiceNo, StockCode, Description, Country, UnitPrice, batch_id, list_filter([
      CASE WHEN length(Description) > 150 THEN 'description_width' END,
      CASE WHEN Country IS NULL THEN 'country_missing' END,
      CASE WHEN length(Country) > 30 THEN 'country_width' END,
      CASE WHEN t_price IS NULL THEN 'price_range' END], lambda x: x IS NOT NULL) AS violations
  FROM tagged
  WHERE NOT list_has_any(reasons, ['invoice_no', 'stock_code', 'customer_id', 'quantity', 'invoice_date'])
    AND Description IS NOT NULL
)
SELECT * FROM v WHERE len(violations) > 0
"""

LEGACY_COMPARISON_SQL = TAGGED_FEED_CTE + r"""
, l AS (
  SELECT batch_id, len(reasons) = 0 AS ours,
    coalesce(length(CAST(i_inv AS VARCHAR)) = 6, false) AND coalesce(length(CAST(i_code AS VARCHAR)) = 5, false)
    AND Description IS NOT NULL AND i_qty IS NOT NULL AND t_date IS NOT NULL AND t_price IS NOT NULL
    AND coalesce(length(CAST(i_cust AS VARCHAR)) = 5, false) AS legacy, i_qty
  FROM tagged
), c AS (
  SELECT batch_id, count(*) FILTER (WHERE ours) AS ours_accepted, count(*) FILTER (WHERE legacy) AS legacy_accepted,
         CAST(sum(i_qty) FILTER (WHERE legacy) AS BIGINT) AS legacy_clean_units
  FROM l GROUP BY batch_id
), u AS (SELECT batch_id, CAST(sum(Quantity) AS BIGINT) AS ours_clean_units FROM clean GROUP BY batch_id)
SELECT c.batch_id, ours_accepted, legacy_accepted, legacy_accepted - ours_accepted AS only_legacy,
       legacy_clean_units, ours_clean_units
FROM c LEFT JOIN u USING (batch_id)
"""

DUPLICATE_LINES_SQL = r"""
WITH l AS (
  SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, batch_id,
         count(*) AS n
  FROM invoice_feed GROUP BY ALL
), f AS (
  SELECT *, min(batch_id) OVER (PARTITION BY InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
                                             CustomerID, Country) AS first
  FROM l
)
SELECT batch_id, CAST(sum(n) AS BIGINT) AS raw_rows, count(*) AS distinct_lines,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, count(*) FILTER (WHERE first < batch_id) AS resent_lines
FROM f GROUP BY batch_id
"""

LATE_ROWS_SQL = TAGGED_FEED_CTE + r"""
, b AS (SELECT batch_id, max(InvoiceDate) AS m FROM clean GROUP BY batch_id),
marks AS (SELECT batch_id, max(m) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM b)
SELECT c.batch_id, count(*) AS clean_rows,
       count(*) FILTER (WHERE c.InvoiceDate < mark) AS late_rows,
       CAST(max(date_diff('minute', c.InvoiceDate, mark)) FILTER (WHERE c.InvoiceDate < mark) AS BIGINT) AS max_lag_minutes
FROM clean c JOIN marks USING (batch_id) GROUP BY c.batch_id
"""

CANCELLATIONS_SQL = r"""
SELECT batch_id, count(*) AS lines, count(DISTINCT trim(InvoiceNo, ' ')) AS invoices,
  CAST(sum(TRY_CAST(regexp_extract(trim(Quantity, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER)) AS BIGINT) AS units,
  count(DISTINCT CAST(TRY_CAST(regexp_extract(trim(CustomerID, ' '), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS VARCHAR)) AS customers
FROM invoice_feed WHERE regexp_full_match(trim(InvoiceNo, ' '), 'C[0-9]{6}')
GROUP BY batch_id
"""

ARRIVAL_LAG_SQL = r"""
WITH p AS (
  SELECT batch_id, received_at,
    CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}')
         THEN try_strptime(InvoiceDate, '%d-%m-%Y %H:%M') END AS d
  FROM invoice_feed
)
SELECT batch_id, max(received_at) AS received_at, min(d) AS first_invoice, max(d) AS last_invoice,
       date_diff('second', max(d), max(received_at)) / 3600.0 AS lag_hours,
       count(*) FILTER (WHERE d > received_at) AS future_rows
FROM p WHERE d IS NOT NULL GROUP BY batch_id
"""

STOCK_PRICE_PAIRS_SQL = TAGGED_FEED_CTE + r"""
SELECT batch_id, StockCode, UnitPrice, count(*) AS lines FROM clean GROUP BY ALL
"""

STOCK_DESCRIPTION_SQL = TAGGED_FEED_CTE + r"""
SELECT batch_id, StockCode, max(Description) AS Description, count(DISTINCT Description) AS variants
FROM clean GROUP BY ALL
"""

# Mean of distinct prices, rounded half away from zero to 3 places in integer arithmetic
# (S: sum in ten-thousandths, n: count): sign(S) * ((2|S| + 10n) // (20n)) thousandths.
_MEAN_PRICE = (
    "CAST(sign(s) * ((2 * abs(s) + 10 * n) // (20 * n)) AS DECIMAL(18,0)) / 1000"
)

STOCK_PRICE_STATS_SQL = TAGGED_FEED_CTE + r"""
, d AS (SELECT DISTINCT batch_id, StockCode, UnitPrice FROM clean),
a AS (SELECT batch_id, StockCode, CAST(sum(CAST(UnitPrice * 10000 AS BIGINT)) AS BIGINT) AS s, count(*) AS n
      FROM d GROUP BY ALL)
SELECT batch_id, StockCode, CAST(""" + _MEAN_PRICE + r""" AS DECIMAL(10,3)) AS UnitPrice, n AS Instances FROM a
"""

STOCK_DELTA_SQL = TAGGED_FEED_CTE + r"""
, d AS (SELECT DISTINCT batch_id, StockCode, UnitPrice FROM clean),
a AS (SELECT batch_id, StockCode, CAST(sum(CAST(UnitPrice * 10000 AS BIGINT)) AS BIGINT) AS s, count(*) AS n
      FROM d GROUP BY ALL),
m AS (SELECT batch_id, StockCode, max(Description) AS Description FROM clean GROUP BY ALL)
SELECT batch_id, StockCode, Description, CAST(""" + _MEAN_PRICE + r""" AS DECIMAL(10,3)) AS UnitPrice, n AS Instances
FROM a JOIN m USING (batch_id, StockCode)
"""

QUANTITY_DELTA_SQL = TAGGED_FEED_CTE + r"""
SELECT batch_id, CustomerID, StockCode, Country, CAST(sum(Quantity) AS BIGINT) AS QuantitySum FROM clean GROUP BY ALL
"""

COUNTRY_VARIANTS_SQL = r"""
WITH c AS (SELECT Country, count(*) AS n FROM invoice_feed WHERE Country IS NOT NULL GROUP BY Country)
SELECT lower(trim(Country, ' ')) AS norm, list_sort(list(Country)) AS variants, CAST(sum(n) AS BIGINT) AS rows
FROM c GROUP BY 1
"""

ROW_COUNTS_SQL = TAGGED_FEED_CTE + r"""
SELECT 'feed_raw' AS name, count(*) AS row_count FROM tagged
UNION ALL SELECT 'feed_accepted', count(*) FROM tagged WHERE len(reasons) = 0
UNION ALL SELECT 'feed_rejected', count(*) FROM tagged WHERE len(reasons) > 0
UNION ALL SELECT 'feed_clean', count(*) FROM clean
UNION ALL SELECT 'invoice_history', count(*) FROM invoice_history
UNION ALL SELECT 'quantity_state', count(*) FROM quantity_state
UNION ALL SELECT 'stock_state', count(*) FROM stock_state
UNION ALL SELECT 'loaded_batches', count(*) FROM loaded_batches
"""

REVENUE_RESTATEMENTS_SQL = TAGGED_FEED_CTE + r"""
, lines AS (
  SELECT InvoiceDate, Quantity, UnitPrice, batch_id FROM invoice_history
  UNION ALL SELECT InvoiceDate, Quantity, UnitPrice, batch_id FROM clean
), changes AS (
  SELECT CAST(date_trunc('month', InvoiceDate) AS DATE) AS month, batch_id,
         CAST(sum(CAST(Quantity AS DECIMAL(18, 0)) * UnitPrice) AS DECIMAL(38, 4)) AS revenue_change
  FROM lines GROUP BY ALL
)
SELECT month, batch_id, row_number() OVER w AS version, revenue_change, sum(revenue_change) OVER w AS revenue_known
FROM changes WINDOW w AS (PARTITION BY month ORDER BY batch_id)
"""
