"""Reference SQL (DuckDB dialect) for the jobs on histories, checks of reports and questions to the sales history.

Like ``reference_sql``, each constant restates one job over the input tables, registered as views under their names.
"""

from niaga.operators import reference_sql as R

PRODUCT = f"{R.SKU} || '; Series ' || series_num"
CHARTED = "customer_name IS DISTINCT FROM 'Kedaimas Prima Niaga, PT'"

CUSTOMER_HISTORY = """
WITH dates AS (SELECT updated_date, row_number() OVER (ORDER BY updated_date) AS n, lead(updated_date) OVER (ORDER BY updated_date) AS following
               FROM (SELECT DISTINCT updated_date FROM customer_snapshots)),
one AS (SELECT * FROM customer_snapshots QUALIFY row_number() OVER (PARTITION BY indo_type, customer_id, updated_date
        ORDER BY customer_name NULLS FIRST, customer_address NULLS FIRST, city NULLS FIRST, province NULLS FIRST, shop_type NULLS FIRST, contact_name NULLS FIRST) = 1),
-- Runs of equal details keep a constant difference between the snapshot's number and the row's among its equals.
runs AS (SELECT one.*, n, following, n - row_number() OVER (PARTITION BY indo_type, customer_id, customer_name, customer_address, city, province,
         shop_type, contact_name ORDER BY n) AS run FROM one JOIN dates USING (updated_date))
SELECT indo_type, customer_id, min(updated_date) AS valid_from, arg_max_null(following, n) AS valid_to, customer_name, customer_address, city, province,
       shop_type, contact_name
FROM runs GROUP BY indo_type, customer_id, customer_name, customer_address, city, province, shop_type, contact_name, run
"""

SEGMENT_TRANSITIONS = f"""
WITH d AS (SELECT {R._trim("split_part(customer_name, '(', 1)")} AS customer_name, {R._trim('customer_id')} AS customer_id, {R._trim('city')} AS city,
                  invoice_date, qty_packs, amount, last_day(system_date) AS loaded FROM invoice_lines WHERE channel = 'direct'),
m AS (SELECT DISTINCT loaded AS refresh_date FROM d),
newest AS (SELECT refresh_date, max(invoice_date) AS newest FROM m JOIN d ON loaded <= refresh_date GROUP BY ALL),
f AS (SELECT refresh_date, customer_name, customer_id, city, (any_value(newest) - max(invoice_date))::INTEGER AS rec, count(qty_packs) AS freq,
             coalesce(sum(amount), 0)::DOUBLE / 1000000 AS mon
      FROM newest JOIN d ON loaded <= refresh_date WHERE customer_name IS NOT NULL AND customer_id IS NOT NULL AND city IS NOT NULL GROUP BY ALL),
e AS (SELECT refresh_date, quantile_cont(rec::DOUBLE, [0.25, 0.5, 0.75]) AS re, quantile_cont(mon, [0.25, 0.5, 0.75]) AS me, min(freq) AS lo, max(freq) AS hi
      FROM f GROUP BY ALL),
s AS (SELECT f.*, CASE WHEN rec <= re[1] THEN 4 WHEN rec <= re[2] THEN 3 WHEN rec <= re[3] THEN 2 ELSE 1 END AS r,
             CASE WHEN mon <= me[1] THEN 1 WHEN mon <= me[2] THEN 2 WHEN mon <= me[3] THEN 3 ELSE 4 END AS m,
             CASE WHEN lo = hi THEN 2 WHEN freq <= lo + (hi - lo) / 4.0 THEN 1 WHEN freq <= lo + (hi - lo) / 2.0 THEN 2
                  WHEN freq <= lo + (hi - lo) * 0.75 THEN 3 ELSE 4 END AS q
      FROM f JOIN e USING (refresh_date)),
g AS (SELECT refresh_date, r, row_number() OVER (PARTITION BY refresh_date ORDER BY avg(r + m + q) DESC, r) AS rk FROM s GROUP BY refresh_date, r),
t AS (SELECT s.*, rk, lag(rk) OVER (PARTITION BY customer_name, customer_id, city ORDER BY refresh_date) AS was FROM s JOIN g USING (refresh_date, r)),
n AS (SELECT ['The Star Performer', 'High Spender', 'Loyal Spender', 'Low Spender'] AS names)
SELECT refresh_date, customer_name, customer_id, city, names[rk] AS segment, names[was] AS previous_segment,
       CASE WHEN was IS NULL THEN 'new' WHEN rk < was THEN 'improved' WHEN rk > was THEN 'lapsed' ELSE 'unchanged' END AS move
FROM t, n
"""

REVENUE_CHANGE = f"""
WITH {R.CHART_LINES},
l AS (SELECT channel, {R.COMPANY} AS company, {PRODUCT} AS product, invoice_date, coalesce(amount, 0) AS amount FROM invoice_lines WHERE {CHARTED}),
p AS (SELECT l.channel, dt_range, company, product,
             sum(amount) FILTER (invoice_date BETWEEN start_date - 365 AND anchor - 365) AS b, sum(amount) FILTER (invoice_date BETWEEN start_date AND anchor) AS n
      FROM l JOIN win USING (channel) GROUP BY ALL HAVING b IS NOT NULL OR n IS NOT NULL)
SELECT channel, dt_range, company, coalesce(sum(b), 0) AS amount_before, coalesce(sum(n), 0) AS amount_now, coalesce(sum(n) FILTER (b IS NULL), 0) AS taken_up,
       coalesce(sum(b) FILTER (n IS NULL), 0) AS dropped, coalesce(sum(n - b), 0) AS same_products
FROM p GROUP BY ALL
"""

OVERDUE_CUSTOMERS = f"""
WITH d AS (SELECT {R._trim('customer_id')} AS customer_id, customer_name, invoice_date, qty_packs FROM invoice_lines WHERE channel = 'direct'),
o AS (SELECT customer_id, invoice_date, min(customer_name) AS name FROM d WHERE qty_packs > 0 AND customer_id <> '' GROUP BY ALL),
g AS (SELECT *, invoice_date - lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS gap FROM o),
c AS (SELECT customer_id, arg_max(name, invoice_date) AS customer_name, count(*) AS order_days, max(invoice_date) AS last_order, avg(gap) AS mean_gap,
             max(gap) AS longest_gap, ((SELECT max(invoice_date) FROM d) - max(invoice_date)) AS days_silent FROM g GROUP BY ALL)
SELECT *, coalesce(days_silent > longest_gap, false) AS overdue FROM c
"""

SERIES_LAUNCHES = f"""
WITH l AS (SELECT channel, {PRODUCT} AS product, invoice_date, amount, nullif({R._trim("CASE WHEN channel = 'direct' THEN customer_id ELSE customer_name END")}, '') AS who
           FROM invoice_lines WHERE {CHARTED}),
s AS (SELECT channel, product, min(invoice_date) AS launch_date FROM l GROUP BY ALL),
e AS (SELECT channel, max(invoice_date) AS newest FROM l GROUP BY ALL),
w AS (SELECT channel, product, launch_date, unnest(range(0, (newest - launch_date) // 7 + 1))::INTEGER AS week FROM s JOIN e USING (channel)),
f AS (SELECT channel, product, who, min(invoice_date) AS first FROM l WHERE who IS NOT NULL GROUP BY ALL),
n AS (SELECT channel, product, (first - launch_date) // 7 AS week, count(*) AS won FROM f JOIN s USING (channel, product) GROUP BY ALL),
a AS (SELECT channel, product, (invoice_date - launch_date) // 7 AS week, sum(amount) AS amount FROM l JOIN s USING (channel, product) GROUP BY ALL),
j AS (SELECT w.*, coalesce(won, 0) AS won, coalesce(amount, 0) AS amount FROM w LEFT JOIN n USING (channel, product, week) LEFT JOIN a USING (channel, product, week))
SELECT channel, product, week, launch_date, won AS new_customers, (sum(won) OVER so_far)::BIGINT AS customers, {R.millions2('amount')} AS amount_million,
       {R.millions2('sum(amount) OVER so_far')} AS amount_million_so_far
FROM j WINDOW so_far AS (PARTITION BY channel, product ORDER BY week)
"""

RECONCILE_REPORTS = f"""
WITH {R.DIRECT_ROWS},
u AS ({R.UNPIVOT_DIRECT_REPORT}),
t AS (SELECT tot.file_name, tot.row, lag(tot.row, 1, lay.hr) OVER (PARTITION BY tot.file_name ORDER BY tot.row) AS after
      FROM tot JOIN lay USING (file_name, sheet) WHERE tot.row > lay.hr),
h AS (SELECT t.*, heads.c AS col, header AS sku_header FROM t JOIN heads USING (file_name)),
v AS (SELECT DISTINCT file_name, row, col, TRY_CAST(value AS DECIMAL(28, 2)) AS v FROM dc),
s AS (SELECT h.file_name, h.row, h.col, sum(u.qty_packs) AS p, sum(u.amount) AS a FROM h JOIN u ON u.file_name = h.file_name AND u.col = h.col
        AND u.row > h.after AND u.row < h.row GROUP BY ALL)
SELECT h.file_name, h.row, h.col, sku_header, x.v AS stated_packs, y.v AS stated_amount, coalesce(p, 0) AS line_packs, coalesce(a, 0) AS line_amount,
       coalesce(x.v = coalesce(p, 0) AND y.v = coalesce(a, 0), false) AS balanced
FROM h LEFT JOIN v x ON x.file_name = h.file_name AND x.row = h.row AND x.col = h.col
LEFT JOIN v y ON y.file_name = h.file_name AND y.row = h.row AND y.col = h.col + 1
LEFT JOIN s ON s.file_name = h.file_name AND s.row = h.row AND s.col = h.col
"""

_SAME = ", ".join(["invoice_date", *(f"{R._trim(c)} AS {c}" for c in ("customer_id", "customer_name", "sku", "series_num")), "qty_packs", "amount"])

RESENT_REPORTS = f"""
WITH d AS ({R.UNPIVOT_DIRECT_REPORT}), c AS ({R.UNPIVOT_CHAIN_REPORT}),
a AS (SELECT 'direct' AS channel, false AS stored, file_name, {_SAME} FROM d
      UNION ALL SELECT 'chain', false, file_name, {_SAME} FROM (SELECT *, NULL::VARCHAR AS customer_id FROM c)
      UNION ALL SELECT channel, true, source_file, {_SAME} FROM invoice_lines WHERE source_file IS NOT NULL),
-- The k-th copy of a line in one report is the k-th copy in the other.
k AS (SELECT *, row_number() OVER (PARTITION BY channel, stored, file_name, invoice_date, customer_id, customer_name, sku, series_num, qty_packs, amount) AS copy,
             count(*) OVER (PARTITION BY channel, stored, file_name) AS lines FROM a)
SELECT w.channel, w.file_name, o.file_name AS other_file, o.stored AS other_stored, w.lines, o.lines AS other_lines, count(*) AS shared_lines,
       coalesce(sum(w.amount), 0) AS shared_amount
FROM k w JOIN k o ON w.channel = o.channel AND w.copy = o.copy AND w.invoice_date IS NOT DISTINCT FROM o.invoice_date AND w.sku IS NOT DISTINCT FROM o.sku
  AND w.customer_name IS NOT DISTINCT FROM o.customer_name AND w.customer_id IS NOT DISTINCT FROM o.customer_id AND w.series_num IS NOT DISTINCT FROM o.series_num
  AND w.qty_packs IS NOT DISTINCT FROM o.qty_packs AND w.amount IS NOT DISTINCT FROM o.amount
WHERE NOT w.stored AND (o.stored OR w.file_name <> o.file_name) GROUP BY ALL HAVING count(*) >= 0.5 * w.lines
"""

STREAM_MONTHLY_REVENUE_WATERMARKED = f"""
SELECT channel, year(invoice_date)::INTEGER AS year, month(invoice_date)::INTEGER AS month, count(*) AS lines, coalesce({R.millions2('sum(amount)')}, 0) AS amount_million,
       coalesce({R.cartons2(f'sum({R.UNITS})')}, 0) AS qty_mc
FROM invoice_lines WHERE system_date <= last_day(invoice_date) + 31 GROUP BY ALL
"""

BACKFILL_SALES_LOCATIONS = f"""
WITH m AS (SELECT * FROM ({R.BUILD_CUSTOMER_MASTER}) WHERE city <> 'CITY NA'),
d AS (SELECT * FROM m WHERE indo_type = 'NON_INDO' QUALIFY row_number() OVER (PARTITION BY customer_id
      ORDER BY customer_name NULLS FIRST, customer_address NULLS FIRST, city NULLS FIRST) = 1),
c AS (SELECT * FROM m WHERE indo_type = 'INDO' QUALIFY row_number() OVER (PARTITION BY customer_name ORDER BY customer_id DESC NULLS LAST, city DESC) = 1),
l AS (SELECT * FROM invoice_lines WHERE city IS NULL OR city = 'CITY NA'),
r AS (SELECT l.*, d.city AS c1, d.province AS c2, d.shop_type AS c3, d.customer_address AS c4, d.latitude AS c5, d.longitude AS c6
      FROM l JOIN d ON l.customer_id = d.customer_id WHERE channel = 'direct'
      UNION ALL SELECT l.*, c.city, c.province, c.shop_type, NULL, c.latitude, c.longitude
      FROM l JOIN c ON {R._trim('l.customer_name')} = c.customer_name WHERE channel = 'chain')
SELECT channel, customer_id, customer_name, invoice_date, sku, series_num, qty_packs, amount, system_date, source_file, source_row,
       c1 AS city, c2 AS province, c3 AS shop_type, c4 AS customer_address, c5 AS latitude, c6 AS longitude FROM r
"""

_WEEKLY = f"""SELECT channel, {R.PROVINCE} AS province, {R.CITY} AS city, {R.COMPANY} AS company, {PRODUCT} AS product,
       date_trunc('week', invoice_date)::DATE AS week_start, count(*) AS lines, coalesce(sum(qty_packs), 0) AS packs, coalesce(sum(amount), 0) AS amount"""

UPDATE_SALES_SUMMARY = f"""
WITH n AS (SELECT * FROM ({R.LOAD_DIRECT_REPORT}) UNION ALL SELECT * FROM ({R.LOAD_CHAIN_REPORT})),
g AS ({_WEEKLY} FROM n WHERE {CHARTED} GROUP BY ALL),
b AS ({_WEEKLY} FROM invoice_lines WHERE {CHARTED} GROUP BY ALL)
SELECT g.channel, g.province, g.city, g.company, g.product, g.week_start, coalesce(b.lines, 0) AS lines_before, coalesce(b.lines, 0) + g.lines AS lines_after,
       coalesce(b.packs, 0) AS qty_packs_before, coalesce(b.packs, 0) + g.packs AS qty_packs_after, coalesce(b.amount, 0) AS amount_before,
       coalesce(b.amount, 0) + g.amount AS amount_after
FROM g LEFT JOIN b ON b.channel = g.channel AND b.province IS NOT DISTINCT FROM g.province AND b.city IS NOT DISTINCT FROM g.city
  AND b.company IS NOT DISTINCT FROM g.company AND b.product IS NOT DISTINCT FROM g.product AND b.week_start IS NOT DISTINCT FROM g.week_start
"""

ORACLES = {
    "customer_history": CUSTOMER_HISTORY,
    "segment_transitions": SEGMENT_TRANSITIONS,
    "revenue_change": REVENUE_CHANGE,
    "overdue_customers": OVERDUE_CUSTOMERS,
    "series_launches": SERIES_LAUNCHES,
    "reconcile_reports": RECONCILE_REPORTS,
    "resent_reports": RESENT_REPORTS,
    "stream_monthly_revenue_watermarked": STREAM_MONTHLY_REVENUE_WATERMARKED,
    "backfill_sales_locations": BACKFILL_SALES_LOCATIONS,
    "update_sales_summary": UPDATE_SALES_SUMMARY,
}
