"""DuckDB SQL stating what the cleaning and feature queries return.

Each constant is a complete query over views named after the shop's tables
(``invoice_lines``, ``retail_exports``, ``segment_actions``). The test suite
runs them in DuckDB and compares with the Spark results. Money is summed in
whole micro-pounds and rounded half to even with integer arithmetic, the same
exact semantics the Spark operators implement.
"""

CLEAN_LINES_CTE = """
parsed AS (
  SELECT invoice, stock_code, description, quantity,
         strptime(invoice_date, '%Y-%m-%d %H:%M:%S') AS invoice_date,
         price,
         TRY_CAST(trunc(TRY_CAST(customer_id AS DECIMAL(38,9))) AS BIGINT) AS customer_id,
         country, loaded_at
  FROM invoice_lines
),
flagged AS (
  SELECT *,
         CASE WHEN coalesce(starts_with(invoice, 'C'), false) THEN 1
              WHEN customer_id IS NULL THEN 2
              WHEN NOT coalesce(quantity > 0 AND price > 0 AND NOT isnan(price), false) THEN 3
              ELSE 0 END AS rule
  FROM parsed
),
clean AS (
  SELECT DISTINCT invoice, stock_code, description, quantity, invoice_date, price,
         customer_id, country, loaded_at
  FROM flagged WHERE rule = 0
),
clean_lines AS (
  SELECT *, quantity * price AS total_price,
         quantity * TRY_CAST(round(price * 1000000) AS BIGINT) AS micros
  FROM clean
)"""

# Integer half-to-even division of a non-negative numerator by a positive denominator.
def _half_even(num: str, den: str) -> str:
    return (f"(({num}) // ({den}) + CASE WHEN 2 * (({num}) % ({den})) > ({den}) THEN 1 "
            f"WHEN 2 * (({num}) % ({den})) = ({den}) THEN (({num}) // ({den})) % 2 "
            f"ELSE 0 END)")


CUSTOMER_CTE = CLEAN_LINES_CTE + f""",
agg AS (
  SELECT customer_id, max(invoice_date) AS last_purchase,
         count(DISTINCT invoice) AS frequency, sum(micros) AS micros, count(*) AS lines,
         count(DISTINCT stock_code) AS unique_products,
         count(DISTINCT country) AS unique_countries
  FROM clean_lines GROUP BY customer_id
),
anchor AS (SELECT max(last_purchase) + INTERVAL 1 DAY AS anchor FROM agg),
rfm AS (
  SELECT customer_id,
         CAST((epoch_us(anchor) - epoch_us(last_purchase)) // 86400000000 AS BIGINT) AS recency,
         CAST(frequency AS BIGINT) AS frequency,
         CAST({_half_even('micros', '10000')} AS DOUBLE) / 100.0 AS monetary,
         CAST({_half_even('micros', 'lines * 10000')} AS DOUBLE) / 100.0 AS avg_order_value,
         CAST(unique_products AS BIGINT) AS unique_products,
         CAST(unique_countries AS BIGINT) AS unique_countries
  FROM agg, anchor
)"""

FEATURES_CTE = CUSTOMER_CTE + """,
edges AS (SELECT quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) AS e FROM rfm),
n AS (SELECT count(*) AS n FROM rfm),
ranked AS (
  SELECT rfm.*,
         row_number() OVER (ORDER BY frequency, customer_id) AS f_rank,
         row_number() OVER (ORDER BY monetary, customer_id) AS m_rank
  FROM rfm
),
scored AS (
  SELECT ranked.*,
         CAST(5 - ((e[1] < recency)::INT + (e[2] < recency)::INT + (e[3] < recency)::INT
                   + (e[4] < recency)::INT) AS INT) AS r_score,
         CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (f_rank - 1) + n - 2) // (n - 1)) END
              AS INT) AS f_score,
         CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * (m_rank - 1) + n - 2) // (n - 1)) END
              AS INT) AS m_score
  FROM ranked, edges, n
),
features AS (
  SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score,
         CAST(r_score + f_score + m_score AS INT) AS rfm_score,
         CAST(recency > 90 AS INT) AS churned, avg_order_value,
         unique_products, unique_countries
  FROM scored
)"""

CLEAN_INVOICE_LINES_SQL = "WITH" + CLEAN_LINES_CTE + """
SELECT invoice, stock_code, description, quantity, invoice_date, price, customer_id,
       country, loaded_at, total_price
FROM clean_lines"""

CLEANING_AUDIT_SQL = "WITH" + CLEAN_LINES_CTE + """,
counts AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE rule = 1) AS r1,
         count(*) FILTER (WHERE rule = 2) AS r2,
         count(*) FILTER (WHERE rule = 3) AS r3,
         count(*) FILTER (WHERE rule = 0) - (SELECT count(*) FROM clean) AS r4
  FROM flagged
)
SELECT * FROM (
  SELECT 1 AS step_no, 'cancellation' AS step, r1 AS removed, total - r1 AS remaining FROM counts
  UNION ALL SELECT 2, 'no_customer', r2, total - r1 - r2 FROM counts
  UNION ALL SELECT 3, 'not_positive', r3, total - r1 - r2 - r3 FROM counts
  UNION ALL SELECT 4, 'duplicate', r4, total - r1 - r2 - r3 - r4 FROM counts
)"""

DAILY_REVENUE_SQL = "WITH" + CLEAN_LINES_CTE + """
SELECT CAST(invoice_date AS DATE) AS day,
       CAST(CAST(sum(micros) AS DOUBLE) / 1000000.0 AS DOUBLE) AS revenue
FROM clean_lines GROUP BY 1"""

TRANSACTION_SUMMARY_SQL = "WITH" + CLEAN_LINES_CTE + """
SELECT count(*) AS lines, 10 AS columns,
       CAST(min(invoice_date) AS DATE) AS first_day, CAST(max(invoice_date) AS DATE) AS last_day,
       count(DISTINCT customer_id) AS customers, count(DISTINCT stock_code) AS products,
       count(DISTINCT country) AS countries
FROM clean_lines"""

REFERENCE_DATE_SQL = "WITH" + CLEAN_LINES_CTE + """
SELECT max(invoice_date) + INTERVAL 1 DAY AS anchor FROM clean_lines"""

CLEAN_RESIDUAL_NULLS_SQL = "WITH" + CLEAN_LINES_CTE + """,
m AS (
  SELECT count(*) FILTER (WHERE invoice IS NULL) AS invoice,
         count(*) FILTER (WHERE stock_code IS NULL) AS stock_code,
         count(*) FILTER (WHERE description IS NULL) AS description,
         count(*) FILTER (WHERE quantity IS NULL) AS quantity,
         count(*) FILTER (WHERE invoice_date IS NULL) AS invoice_date,
         count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS price,
         count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
         count(*) FILTER (WHERE country IS NULL) AS country,
         count(*) FILTER (WHERE loaded_at IS NULL) AS loaded_at,
         count(*) FILTER (WHERE total_price IS NULL OR isnan(total_price)) AS total_price
  FROM clean_lines
),
u AS (UNPIVOT m ON COLUMNS(*) INTO NAME column_name VALUE missing_count)
SELECT column_name, CAST(missing_count AS BIGINT) AS missing_count,
       CAST(sum(missing_count) OVER () AS BIGINT) AS total_missing
FROM u"""

RAW_COLUMN_OVERVIEW_SQL = """
WITH m AS (
  SELECT count(*) AS n,
         count(invoice) AS c1, count(stock_code) AS c2, count(description) AS c3,
         count(quantity) AS c4, count(invoice_date) AS c5,
         count(*) FILTER (WHERE price IS NOT NULL AND NOT isnan(price)) AS c6,
         count(customer_id) AS c7, count(country) AS c8, count(loaded_at) AS c9
  FROM invoice_lines
)
SELECT * FROM (
  SELECT 1 AS position, 'invoice' AS column_name, 'string' AS data_type, n AS rows, c1 AS non_null FROM m
  UNION ALL SELECT 2, 'stock_code', 'string', n, c2 FROM m
  UNION ALL SELECT 3, 'description', 'string', n, c3 FROM m
  UNION ALL SELECT 4, 'quantity', 'bigint', n, c4 FROM m
  UNION ALL SELECT 5, 'invoice_date', 'string', n, c5 FROM m
  UNION ALL SELECT 6, 'price', 'double', n, c6 FROM m
  UNION ALL SELECT 7, 'customer_id', 'string', n, c7 FROM m
  UNION ALL SELECT 8, 'country', 'string', n, c8 FROM m
  UNION ALL SELECT 9, 'loaded_at', 'timestamp_ntz', n, c9 FROM m
)"""

RAW_MISSING_REPORT_SQL = """
WITH o AS (""" + RAW_COLUMN_OVERVIEW_SQL + """)
SELECT column_name, rows - non_null AS missing_count,
       round_even(100.0 * (rows - non_null) / rows, 2) AS missing_pct
FROM o WHERE rows - non_null > 0"""

RAW_DUPLICATE_COUNT_SQL = """
SELECT (SELECT count(*) FROM invoice_lines)
       - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines)) AS duplicate_rows"""

RFM_TABLE_SQL = "WITH" + CUSTOMER_CTE + """
SELECT customer_id, recency, frequency, monetary FROM rfm"""

CUSTOMER_PREVIEW_SQL = "WITH" + CUSTOMER_CTE + """
SELECT customer_id, recency, frequency, monetary FROM rfm ORDER BY customer_id LIMIT 10"""

RECENCY_QUINTILE_EDGES_SQL = "WITH" + CUSTOMER_CTE + """
SELECT CAST(unnest(range(1, 5)) AS INT) AS edge_no,
       CAST(unnest(quantile_cont(recency, [0.2, 0.4, 0.6, 0.8])) AS DOUBLE) AS edge
FROM rfm"""

DESCRIBE_RFM_SQL = "WITH" + CUSTOMER_CTE + """,
long AS (
  SELECT 'recency' AS metric, CAST(recency AS DOUBLE) AS v FROM rfm
  UNION ALL SELECT 'frequency', CAST(frequency AS DOUBLE) FROM rfm
  UNION ALL SELECT 'monetary', monetary FROM rfm
)
SELECT metric, count(*) AS count, round_even(avg(v), 2) AS mean,
       round_even(stddev_samp(v), 2) AS std, round_even(min(v), 2) AS min,
       round_even(quantile_cont(v, 0.25), 2) AS p25, round_even(quantile_cont(v, 0.5), 2) AS p50,
       round_even(quantile_cont(v, 0.75), 2) AS p75, round_even(max(v), 2) AS max
FROM long GROUP BY metric"""

RFM_HISTOGRAM_SQL = "WITH" + CUSTOMER_CTE + """,
long AS (
  SELECT 'recency' AS metric, CAST(recency AS DOUBLE) AS v FROM rfm
  UNION ALL SELECT 'frequency', CAST(frequency AS DOUBLE) FROM rfm
  UNION ALL SELECT 'monetary', monetary FROM rfm
),
r0 AS (SELECT metric, min(v) AS lo, max(v) AS hi FROM long GROUP BY metric),
r AS (
  SELECT metric,
         CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
         CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi
  FROM r0
),
ru AS (
  SELECT metric, lo, (hi - lo) / 50.0 AS w,
         CAST(round(lo * 1000000) AS BIGINT) AS lo_u, CAST(round(hi * 1000000) AS BIGINT) AS hi_u
  FROM r
),
placed AS (
  SELECT long.metric,
         least((CAST(round(v * 1000000) AS BIGINT) - lo_u) * 50 // (hi_u - lo_u), 49) AS bin
  FROM long JOIN ru USING (metric)
),
counts AS (SELECT metric, bin, count(*) AS customers FROM placed GROUP BY ALL),
grid AS (SELECT metric, lo, w, b AS bin FROM ru, range(0, 50) t(b))
SELECT grid.metric, CAST(grid.bin AS INT) AS bin, lo + bin * w AS bin_lo, lo + (bin + 1) * w AS bin_hi,
       CAST(coalesce(customers, 0) AS BIGINT) AS customers
FROM grid LEFT JOIN counts USING (metric, bin)"""

BUILD_CUSTOMER_FEATURES_SQL = "WITH" + FEATURES_CTE + """
SELECT * FROM features"""

CHURN_SUMMARY_SQL = "WITH" + FEATURES_CTE + """
SELECT 'Churned' AS status, count(*) FILTER (WHERE churned = 1) AS customers,
       round_even(100.0 * count(*) FILTER (WHERE churned = 1) / count(*), 1) AS pct FROM features
UNION ALL
SELECT 'Active', count(*) FILTER (WHERE churned = 0),
       round_even(100.0 * count(*) FILTER (WHERE churned = 0) / count(*), 1) FROM features"""

RFM_SCORE_RANGE_SQL = "WITH" + FEATURES_CTE + """
SELECT min(rfm_score) AS min_rfm_score, max(rfm_score) AS max_rfm_score FROM features"""

FREQUENCY_SPEND_RANKS_SQL = "WITH" + CUSTOMER_CTE + """
SELECT customer_id,
       row_number() OVER (ORDER BY frequency, customer_id) AS frequency_rank,
       row_number() OVER (ORDER BY monetary, customer_id) AS monetary_rank
FROM rfm"""

COHORT_RETENTION_SQL = "WITH" + CLEAN_LINES_CTE + """,
months AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month FROM clean_lines),
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM months GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM firsts GROUP BY ALL),
grid AS (
  SELECT cohort_month, cohort_customers,
         unnest(range(0, date_diff('month', cohort_month, (SELECT max(month) FROM months)) + 1)) AS month_no
  FROM sizes
),
active AS (
  SELECT cohort_month, date_diff('month', cohort_month, month) AS month_no, count(*) AS n
  FROM months JOIN firsts USING (customer_id) GROUP BY ALL
)
SELECT cohort_month, month_no, cohort_customers, coalesce(n, 0) AS active_customers,
       100.0 * coalesce(n, 0) / cohort_customers AS retention_pct
FROM grid LEFT JOIN active USING (cohort_month, month_no)"""

CUSTOMER_COUNTRY_MIX_SQL = "WITH" + CLEAN_LINES_CTE + """,
several AS (SELECT customer_id, count(DISTINCT country) > 1 AS s FROM clean_lines GROUP BY ALL)
SELECT country, count(DISTINCT customer_id) AS customers, sum(micros) / 1000000 AS revenue,
       100.0 * count(DISTINCT customer_id) FILTER (WHERE s) / count(DISTINCT customer_id) AS multi_country_customers_pct,
       100.0 * coalesce(sum(micros) FILTER (WHERE s), 0) / sum(micros) AS multi_country_revenue_pct
FROM clean_lines JOIN several USING (customer_id) GROUP BY country"""

_NUMBER_OF_NULLS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing_count FROM features"
    for c in ("customer_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score", "rfm_score",
              "churned", "avg_order_value", "unique_products", "unique_countries"))

FEATURE_MISSING_REPORT_SQL = "WITH" + FEATURES_CTE + f""",
missing AS ({_NUMBER_OF_NULLS})
SELECT *, (SELECT sum(missing_count) FROM missing) AS total_missing FROM missing"""


def _pounds(micros: str) -> str:
    return f"sign({micros}) * CAST({_half_even(f'abs({micros})', '10000')} AS DOUBLE) / 100.0"


NET_CUSTOMER_SPEND_SQL = "WITH" + CLEAN_LINES_CTE + f""",
back AS (
  SELECT invoice AS cancellation, sum(-quantity * CAST(round(price * 1000000) AS BIGINT)) AS micros
  FROM (SELECT DISTINCT * EXCLUDE rule FROM flagged) WHERE quantity < 0 AND price > 0 AND NOT isnan(price) GROUP BY ALL
),
links AS (
  SELECT cancellation, original_invoice FROM invoice_returns
  QUALIFY row_number() OVER (PARTITION BY cancellation ORDER BY return_id DESC) = 1
),
buyers AS (SELECT invoice AS original_invoice, min(customer_id) AS customer_id FROM clean_lines GROUP BY ALL),
refunds AS (
  SELECT customer_id, sum(micros) AS micros, count(*) AS n
  FROM back JOIN links USING (cancellation) JOIN buyers USING (original_invoice) GROUP BY ALL
),
gross AS (SELECT customer_id, sum(micros) AS micros FROM clean_lines GROUP BY ALL),
sums AS (
  SELECT customer_id, gross.micros AS gross, coalesce(refunds.micros, 0) AS back, coalesce(n, 0) AS n
  FROM gross LEFT JOIN refunds USING (customer_id)
)
SELECT customer_id, {_pounds("gross")} AS gross_spend, {_pounds("back")} AS refunded,
       {_pounds("(gross - back)")} AS net_spend, n AS cancellations
FROM sums"""

SEGMENT_TRANSITIONS_SQL = "WITH" + CLEAN_LINES_CTE + """,
refreshes AS (
  SELECT unnest(generate_series(date_trunc('month', min(loaded_at)) + INTERVAL 1 MONTH,
                                date_trunc('month', max(loaded_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS month
  FROM clean_lines
),
states AS (
  SELECT month, customer_id, max(invoice_date) AS last, count(DISTINCT invoice) AS frequency
  FROM refreshes JOIN clean_lines ON loaded_at < month GROUP BY month, customer_id
),
aged AS (
  SELECT *, (epoch_us(max(last) OVER (PARTITION BY month) + INTERVAL 1 DAY) - epoch_us(last)) // 86400000000 AS recency
  FROM states
),
clustered AS (
  SELECT *, CASE WHEN recency <= 45 THEN 0 WHEN recency <= 100 THEN 1 WHEN recency <= 300 THEN 2 ELSE 3 END AS cluster
  FROM aged
),
named AS (
  SELECT month, cluster,
         CASE WHEN avg(recency) < 60 AND avg(frequency) > 5 THEN 'Champions'
              WHEN avg(recency) < 90 AND avg(frequency) >= 3 THEN 'Loyal Customers'
              WHEN avg(recency) > 300 THEN 'Lost Customers'
              ELSE 'At Risk' END AS segment
  FROM clustered GROUP BY month, cluster
),
segmented AS (SELECT month, customer_id, segment FROM clustered JOIN named USING (month, cluster))
SELECT CAST(now.month AS DATE) AS refresh_date, coalesce(earlier.segment, 'New') AS from_segment,
       now.segment AS to_segment, count(*) AS customers
FROM segmented now LEFT JOIN segmented earlier
  ON now.customer_id = earlier.customer_id AND earlier.month = now.month - INTERVAL 1 MONTH
GROUP BY ALL"""

RETURN_AFTER_SILENCE_SQL = "WITH" + CLEAN_LINES_CTE + """,
times AS (
  SELECT customer_id, invoice_date, row_number() OVER w AS number, lead(invoice_date) OVER w AS next
  FROM (SELECT DISTINCT customer_id, invoice_date FROM clean_lines) WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_date)
),
pauses AS (
  SELECT CASE WHEN number <= 2 THEN '1-2' WHEN number <= 5 THEN '3-5' ELSE '6+' END AS purchases, next IS NOT NULL AS ended,
         (epoch_us(coalesce(next, (SELECT max(invoice_date) + INTERVAL 1 DAY FROM clean_lines))) - epoch_us(invoice_date))
           // 86400000000 AS length
  FROM times
),
days AS (SELECT purchases, unnest(range(1, max(length) + 1)) AS days FROM pauses GROUP BY purchases),
counted AS (
  SELECT purchases, days, count(*) AS at_risk, count(*) FILTER (WHERE ended AND length = days) AS returned
  FROM days JOIN pauses USING (purchases) WHERE length >= days GROUP BY ALL
)
SELECT purchases, CAST(days AS INT) AS days, at_risk, returned,
       100 * product(1 - returned / at_risk) OVER (PARTITION BY purchases ORDER BY days) AS silent_pct
FROM counted"""

CUSTOMER_DISCOUNTS_SQL = "WITH" + CLEAN_LINES_CTE + """,
lines AS (
  SELECT customer_id, upper(stock_code) AS product, CAST(invoice_date AS DATE) AS day, quantity,
         TRY_CAST(round(price * 1000000) AS BIGINT) AS price
  FROM clean_lines WHERE regexp_matches(stock_code, '^[0-9]')
),
going AS (
  SELECT d.product, d.day, quantile_disc(p.price, 0.5) AS going
  FROM (SELECT DISTINCT product, day FROM lines) d JOIN lines p
    ON p.product = d.product AND p.day BETWEEN d.day - 29 AND d.day GROUP BY ALL
),
sums AS (
  SELECT customer_id, CAST(sum(quantity * going) AS BIGINT) AS full_micros,
         CAST(sum(quantity * greatest(going - price, 0)) AS BIGINT) AS saved_micros
  FROM lines JOIN going USING (product, day) GROUP BY customer_id
)
SELECT customer_id, """ + f"""{_half_even('full_micros', '10000')} / 100.0 AS full_spend,
       {_half_even('saved_micros', '10000')} / 100.0 AS discount, 100.0 * saved_micros / full_micros AS discount_pct
FROM sums"""

UNUSUAL_REVENUE_DAYS_SQL = "WITH" + CLEAN_LINES_CTE + """,
invoices AS (SELECT CAST(invoice_date AS DATE) AS day, invoice, sum(micros) AS micros FROM clean_lines GROUP BY ALL),
days AS (
  SELECT d.day, coalesce(sum(micros), 0) AS micros
  FROM (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM invoices) d
  LEFT JOIN invoices USING (day) GROUP BY d.day
),
compared AS (
  SELECT a.day, any_value(a.micros) AS micros, median(b.micros) AS expected
  FROM days a JOIN days b ON abs(a.day - b.day) IN (7, 14, 21, 28) GROUP BY a.day
),
top AS (
  SELECT day, invoice, micros FROM invoices WHERE invoice IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY day ORDER BY micros DESC, invoice) = 1
)
SELECT c.day, c.micros / 1e6 AS revenue, c.expected / 1e6 AS expected, top.invoice AS top_invoice, top.micros / 1e6 AS top_invoice_revenue
FROM compared c LEFT JOIN top USING (day) WHERE c.micros > 3 * expected OR 3 * c.micros < expected"""
