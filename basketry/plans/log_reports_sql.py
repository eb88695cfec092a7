"""Reference SQL (DuckDB dialect) for the clean-log reports and the state queries.

Run by the tests over the input tables registered as views under their own
names; the library never executes them.
"""

REVENUE_BY_COUNTRY_MONTH_SQL = r"""
SELECT Country, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month,
  CAST(sum(Quantity * UnitPrice) AS DECIMAL(38,4)) AS revenue, CAST(sum(Quantity) AS BIGINT) AS units,
  count(*) AS lines, count(DISTINCT (InvoiceNo, CustomerID, InvoiceDate)) AS invoices,
  count(DISTINCT CustomerID) AS customers
FROM invoice_history GROUP BY ALL
"""

TOP_PRODUCTS_BY_COUNTRY_SQL = r"""
WITH u AS (SELECT Country, StockCode, CAST(sum(Quantity) AS BIGINT) AS units
           FROM invoice_history WHERE Country IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY Country ORDER BY units DESC, StockCode) AS INTEGER) AS rank FROM u)
SELECT Country, rank, StockCode, units FROM r WHERE rank <= 10
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = r"""
WITH c AS (SELECT CustomerID, CAST(sum(Quantity * UnitPrice) AS DECIMAL(38,4)) AS revenue,
                  count(DISTINCT (InvoiceNo, InvoiceDate)) AS baskets
           FROM invoice_history GROUP BY CustomerID),
r AS (SELECT CAST(row_number() OVER (ORDER BY revenue DESC, CustomerID) AS INTEGER) AS rank, * FROM c)
SELECT rank, CustomerID, revenue, baskets FROM r WHERE rank <= 20
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = r"""
WITH f AS (SELECT CustomerID, date_trunc('month', min(InvoiceDate)) AS fm FROM invoice_history GROUP BY 1),
a AS (SELECT DISTINCT date_trunc('month', InvoiceDate) AS m, CustomerID FROM invoice_history)
SELECT CAST(m AS DATE) AS month, count(*) AS active, count(*) FILTER (WHERE fm = m) AS new,
       count(*) - count(*) FILTER (WHERE fm = m) AS returning
FROM a JOIN f USING (CustomerID) GROUP BY m
"""

INVOICE_TOTALS_SQL = r"""
SELECT InvoiceNo, CustomerID, InvoiceDate, max(Country) AS Country, count(*) AS lines,
       count(DISTINCT StockCode) AS products, CAST(sum(Quantity) AS BIGINT) AS units,
       CAST(sum(Quantity * UnitPrice) AS DECIMAL(38,4)) AS value
FROM invoice_history GROUP BY InvoiceNo, CustomerID, InvoiceDate
"""

BASKET_SIZES_SQL = r"""
WITH s AS (SELECT count(DISTINCT StockCode) AS size FROM invoice_history GROUP BY InvoiceNo, CustomerID, InvoiceDate)
SELECT CAST(size AS BIGINT) AS size, count(*) AS invoices, count(*) / sum(count(*)) OVER () AS share FROM s GROUP BY size
"""

COHORT_RETENTION_SQL = r"""
WITH f AS (SELECT CustomerID, date_trunc('month', min(InvoiceDate)) AS cohort FROM invoice_history GROUP BY 1),
a AS (SELECT DISTINCT CustomerID, date_trunc('month', InvoiceDate) AS m FROM invoice_history),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY 1),
o AS (SELECT cohort, CAST(date_diff('month', cohort, m) AS INTEGER) AS offset_months, count(*) AS active
      FROM a JOIN f USING (CustomerID) GROUP BY ALL)
SELECT CAST(cohort AS DATE) AS cohort, offset_months, cohort_size, active, active / cohort_size AS retention
FROM o JOIN s USING (cohort)
"""

RETURNS_BY_PRODUCT_SQL = r"""
WITH p AS (SELECT StockCode, CAST(coalesce(sum(Quantity) FILTER (WHERE Quantity > 0), 0) AS BIGINT) AS sold,
                  CAST(coalesce(sum(-Quantity) FILTER (WHERE Quantity < 0), 0) AS BIGINT) AS returned,
                  count(*) FILTER (WHERE Quantity < 0) AS return_lines
           FROM invoice_history GROUP BY StockCode)
SELECT *, CASE WHEN sold <> 0 THEN returned / sold END AS return_rate FROM p
"""

PRICE_HISTORY_SQL = r"""
WITH p AS (SELECT StockCode, UnitPrice, min(InvoiceDate) AS first_seen, max(InvoiceDate) AS last_seen, count(*) AS lines
           FROM invoice_history GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY StockCode ORDER BY first_seen, UnitPrice) AS INTEGER) AS price_rank FROM p
"""

ROLLING_28DAY_REVENUE_SQL = r"""
WITH d AS (SELECT Country, CAST(InvoiceDate AS DATE) AS day, sum(Quantity * UnitPrice) AS revenue_day
           FROM invoice_history WHERE Country IS NOT NULL GROUP BY ALL)
SELECT Country, day, CAST(revenue_day AS DECIMAL(38,4)) AS revenue_day,
  CAST(sum(revenue_day) OVER (PARTITION BY Country ORDER BY day RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW)
       AS DECIMAL(38,4)) AS revenue_28d
FROM d
"""

DAILY_SALES_CALENDAR_SQL = r"""
WITH d AS (SELECT CAST(InvoiceDate AS DATE) AS day, sum(Quantity * UnitPrice) AS revenue, count(*) AS lines,
                  count(DISTINCT (InvoiceNo, CustomerID, InvoiceDate)) AS invoices
           FROM invoice_history GROUP BY 1),
c AS (SELECT CAST(unnest(generate_series(min(CAST(InvoiceDate AS DATE)), max(CAST(InvoiceDate AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
      FROM invoice_history)
SELECT c.day, CAST(isodow(c.day) AS INTEGER) AS weekday, CAST(coalesce(revenue, 0) AS DECIMAL(38,4)) AS revenue,
       CAST(coalesce(lines, 0) AS BIGINT) AS lines, CAST(coalesce(invoices, 0) AS BIGINT) AS invoices
FROM c LEFT JOIN d USING (day)
"""

CUSTOMER_LIFETIME_SQL = r"""
SELECT CustomerID, min(InvoiceDate) AS first_purchase, max(InvoiceDate) AS last_purchase,
  count(DISTINCT (InvoiceNo, InvoiceDate)) AS purchases, CAST(sum(Quantity) AS BIGINT) AS units,
  CAST(sum(Quantity * UnitPrice) AS DECIMAL(38,4)) AS revenue, count(DISTINCT StockCode) AS products,
  count(DISTINCT date_trunc('month', InvoiceDate)) AS active_months
FROM invoice_history GROUP BY CustomerID
"""

PRICE_OUTLIERS_SQL = r"""
WITH s AS (SELECT StockCode, UnitPrice, row_number() OVER (PARTITION BY StockCode ORDER BY UnitPrice) AS pos,
                  count(*) OVER (PARTITION BY StockCode) AS n FROM invoice_history),
m AS (SELECT StockCode, UnitPrice AS median_price FROM s WHERE pos = CAST(ceil(n / 2) AS BIGINT))
SELECT h.id, h.StockCode, h.UnitPrice, m.median_price
FROM invoice_history h JOIN m USING (StockCode)
WHERE m.median_price > 0 AND (h.UnitPrice > 3 * m.median_price OR h.UnitPrice < m.median_price / 3)
"""

REPEAT_PURCHASE_GAPS_SQL = r"""
WITH t AS (SELECT DISTINCT CustomerID, InvoiceDate FROM invoice_history),
g AS (SELECT CustomerID, date_diff('minute', lag(InvoiceDate) OVER (PARTITION BY CustomerID ORDER BY InvoiceDate), InvoiceDate) / 1440.0 AS gap FROM t)
SELECT CustomerID, count(*) + 1 AS purchases, median(gap) AS median_gap_days, avg(gap) AS mean_gap_days
FROM g WHERE gap IS NOT NULL GROUP BY CustomerID
"""

RFM_SCORES_SQL = r"""
WITH ref AS (SELECT max(CAST(InvoiceDate AS DATE)) + 1 AS r FROM invoice_history),
c AS (SELECT CustomerID, CAST(date_diff('day', max(CAST(InvoiceDate AS DATE)), any_value(ref.r)) AS INTEGER) AS recency_days,
             count(DISTINCT (InvoiceNo, InvoiceDate)) AS frequency, CAST(sum(Quantity * UnitPrice) AS DECIMAL(38,4)) AS monetary
      FROM invoice_history, ref GROUP BY CustomerID),
s AS (SELECT *, count(*) OVER () AS n,
        rank() OVER (ORDER BY recency_days DESC) - 1 AS r_more,
        rank() OVER (ORDER BY frequency) - 1 AS f_less,
        rank() OVER (ORDER BY monetary) - 1 AS m_less FROM c)
SELECT CustomerID, recency_days, frequency, monetary,
  CAST(1 + floor(5 * r_more / n) AS INTEGER) AS r_score, CAST(1 + floor(5 * f_less / n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * m_less / n) AS INTEGER) AS m_score,
  CAST(1 + floor(5 * r_more / n) AS INTEGER) || CAST(1 + floor(5 * f_less / n) AS INTEGER) || CAST(1 + floor(5 * m_less / n) AS INTEGER) AS rfm
FROM s
"""

SALES_REPORT_SQL = r"""
SELECT q.CustomerID, q.StockCode, s.Description, q.Country, s.UnitPrice, q.QuantitySum
FROM quantity_state q JOIN stock_state s USING (StockCode)
"""

REBUILT_QUANTITY_SQL = r"""
SELECT CustomerID, StockCode, Country, CAST(sum(Quantity) AS BIGINT) AS QuantitySum
FROM invoice_history WHERE Country IS NOT NULL GROUP BY ALL
"""

STATE_LOG_DIFFERENCES_SQL = r"""
WITH l AS (SELECT CustomerID, StockCode, Country, CAST(sum(Quantity) AS BIGINT) AS log_qty
           FROM invoice_history WHERE Country IS NOT NULL GROUP BY ALL)
SELECT CustomerID, StockCode, Country, s.QuantitySum AS state_qty, l.log_qty,
       CAST(coalesce(l.log_qty, 0) - coalesce(s.QuantitySum, 0) AS BIGINT) AS diff
FROM quantity_state s FULL JOIN l USING (CustomerID, StockCode, Country)
WHERE s.QuantitySum IS DISTINCT FROM l.log_qty
"""

CUSTOMER_COUNTRY_CONFLICTS_SQL = r"""
WITH c AS (SELECT CustomerID, Country, count(*) AS n FROM invoice_history WHERE Country IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY n DESC, Country) AS k FROM c)
SELECT CustomerID, list_sort(list(Country)) AS countries, max(Country) FILTER (WHERE k = 1) AS main_country,
       max(n) / sum(n) AS main_share
FROM r GROUP BY CustomerID HAVING count(*) >= 2
"""

PRODUCT_SIMILARITY_SQL = """
WITH weights AS (
    SELECT CustomerID, StockCode, count(*)::DOUBLE AS w
    FROM (SELECT DISTINCT CustomerID, StockCode, InvoiceNo, InvoiceDate FROM invoice_history)
    GROUP BY ALL
), lengths AS (
    SELECT StockCode, sqrt(sum(w * w)) AS length FROM weights GROUP BY ALL
), products AS (
    SELECT a.StockCode, b.StockCode AS similar_code, sum(a.w * b.w) AS product
    FROM weights a JOIN weights b ON a.CustomerID = b.CustomerID AND a.StockCode <> b.StockCode
    GROUP BY ALL
), alike AS (
    SELECT p.StockCode, similar_code, product / (x.length * y.length) AS similarity
    FROM products p JOIN lengths x ON x.StockCode = p.StockCode JOIN lengths y ON y.StockCode = similar_code
)
SELECT StockCode, row_number() OVER (PARTITION BY StockCode ORDER BY similarity DESC, similar_code)::INT AS rank, similar_code, similarity
FROM alike QUALIFY rank <= 5
"""
