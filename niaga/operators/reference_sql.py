"""Reference SQL (DuckDB dialect) for the table jobs, used by the tests.

Each constant is one SELECT over the input tables registered as views under
their names. They restate the business rules independently of the Spark
operators: exact decimal sums, half-even rounding done with integer
arithmetic (DuckDB divides decimals in double), letter-run title case, and
the preset windows. Names say what each query computes.
"""

from __future__ import annotations


def _title(x: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({x}, '\\p{{L}}+|\\P{{L}}+'), "
            f"lambda t: CASE WHEN regexp_matches(t, '^\\p{{L}}') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '')")


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"


def _half_even_div(n: str, d: str) -> str:
    """Half-even rounded n / d for integer-valued n and d (null when d = 0)."""
    an, ad = f"abs(({n})::HUGEINT)", f"abs(({d})::HUGEINT)"
    q = f"floor({an}::DOUBLE / {ad}::DOUBLE)::HUGEINT"
    r = f"({an} - {q} * {ad})"
    return (f"(CASE WHEN ({d}) = 0 THEN NULL ELSE sign(({n})::HUGEINT) * sign(({d})::HUGEINT) * ({q} + "
            f"CASE WHEN 2 * {r} > {ad} THEN 1 WHEN 2 * {r} = {ad} THEN {q} % 2 ELSE 0 END) END)")


def cartons2(units_sum: str) -> str:
    """Sum of packs weighted x6 for starter decks -> cartons, 2 decimals (double)."""
    return f"({_half_even_div(f'({units_sum}) * 100', '720')})::DOUBLE / 100"


def millions2(amount_sum: str) -> str:
    return f"round_even(({amount_sum}) * 0.000001, 2)::DOUBLE"


def percent2(part: str, total: str) -> str:
    """100 * part / total, 2 decimals, for 2-decimal inputs (null when total is 0)."""
    return (f"({_half_even_div(f'round(({part}) * 100)::HUGEINT * 10000', f'round(({total}) * 100)::HUGEINT')})"
            f"::DOUBLE / 100")


UNITS = "CASE WHEN sku = 'STARTER DECK' THEN qty_packs * 6 ELSE qty_packs END"
CITY = _trim(_title("split_part(city, ',', 1)"))
PROVINCE = f"CASE WHEN province IS NULL OR {_title('province')} = 'Nan' THEN 'Unknown' ELSE {_trim(_title('province'))} END"
SKU = _trim(_title("sku"))
COMPANY = _trim("CASE WHEN channel = 'chain' THEN split_part(customer_name, '-(', 1) "
                "ELSE split_part(customer_name, '(', 1) END")

CHART_LINES = f"""
anchors AS (SELECT channel, max(invoice_date) AS anchor FROM invoice_lines GROUP BY channel),
win AS (SELECT channel, dt_range, anchor, (anchor - days)::DATE AS start_date
        FROM anchors, (VALUES ('6_month', 183), ('3_month', 92), ('1_month', 31)) r(dt_range, days)),
cl0 AS (SELECT w.dt_range, l.*
        FROM invoice_lines l JOIN win w ON l.channel = w.channel AND l.invoice_date >= w.start_date
        WHERE l.customer_name IS DISTINCT FROM 'Kedaimas Prima Niaga, PT'),
cl AS (SELECT *, {CITY} AS out_city, {PROVINCE} AS out_province, {SKU} AS out_sku,
              {COMPANY} AS company, {SKU} || '; Series ' || series_num AS product FROM cl0)
"""

PROVINCE_SHARE = f"""
WITH {CHART_LINES},
p AS (SELECT channel, dt_range, out_province AS province, sum({UNITS}) AS u, sum(amount) AS a
      FROM cl GROUP BY ALL),
r AS (SELECT channel, dt_range, province, {cartons2('u')} AS qty_mc, round_even(a * 0.000001, 2) AS am FROM p),
t AS (SELECT channel, dt_range, sum(am) AS total FROM r GROUP BY ALL)
SELECT r.channel, r.dt_range, province, qty_mc, am::DOUBLE AS amount_million,
       {percent2('am', 'total')} AS percentage, total::DOUBLE AS total_revenue
FROM r JOIN t USING (channel, dt_range)
"""

SALES_BY_LOCATION = f"""
WITH {CHART_LINES}
SELECT dt_range, out_province AS province, out_city AS city, {cartons2(f'sum({UNITS})')} AS qty_mc,
       {millions2('sum(amount)')} AS amount_million
FROM cl WHERE channel = 'direct' GROUP BY ALL
"""

SALES_BY_COMPANY = f"""
WITH {CHART_LINES}
SELECT channel, dt_range, company, {cartons2(f'sum({UNITS})')} AS qty_mc, {millions2('sum(amount)')} AS amount_million
FROM cl GROUP BY ALL
"""

SALES_BY_PRODUCT = f"""
WITH {CHART_LINES}
SELECT channel, dt_range, product, {cartons2(f'sum({UNITS})')} AS qty_mc, {millions2('sum(amount)')} AS amount_million
FROM cl GROUP BY ALL
"""

TRAILING_WINDOWS = f"""
WITH {CHART_LINES}
SELECT w.channel, w.dt_range, w.anchor, w.start_date,
       (SELECT count(*) FROM cl WHERE cl.channel = w.channel AND cl.dt_range = w.dt_range)::BIGINT AS lines
FROM win w
"""

CLEAN_DIMENSIONS = f"""
SELECT DISTINCT channel, city, province, sku, customer_name, {CITY} AS out_city, {PROVINCE} AS out_province,
       {SKU} AS out_sku, {COMPANY} AS company
FROM invoice_lines
"""

PRODUCT_LABELS = f"""
SELECT DISTINCT sku, series_num, {SKU} || '; Series ' || series_num AS product, 'series ' || series_num AS series_label
FROM invoice_lines
"""

CITY_SHARE = f"""
WITH {CHART_LINES},
c AS (SELECT channel, dt_range, out_province AS province, out_city AS city, sum({UNITS}) AS u, sum(amount) AS a,
             arg_min([latitude, longitude], (invoice_date, system_date, source_file, source_row))
               FILTER (WHERE latitude IS NOT NULL) AS pos
      FROM cl GROUP BY ALL),
r AS (SELECT *, round_even(a * 0.000001, 2) AS am,
             round_even(sum(a) OVER (PARTITION BY channel, dt_range, province) * 0.000001, 2) AS pt FROM c),
q AS (SELECT channel, dt_range, quantile_cont(am::DOUBLE, [0.25, 0.5, 0.75]) AS e FROM r GROUP BY ALL)
SELECT r.channel, r.dt_range, province, city, {cartons2('u')} AS qty_mc, am::DOUBLE AS amount_million,
       pt::DOUBLE AS province_total_amount_million, {percent2('am', 'pt')} AS city_percentage,
       pos[1] AS latitude, pos[2] AS longitude,
       (CASE WHEN am <= e[1] THEN 0 WHEN am <= e[2] THEN 1 WHEN am <= e[3] THEN 2 ELSE 3 END)::INTEGER AS size_category
FROM r JOIN q USING (channel, dt_range)
"""

PRODUCT_MIX = f"""
WITH {CHART_LINES},
leaf AS (SELECT channel, dt_range, out_province AS province, out_city AS city, company, out_sku AS sku, series_num,
                {cartons2(f'sum({UNITS})')} AS qty_mc, round_even(sum(amount) * 0.000001, 2) AS s
         FROM cl GROUP BY ALL),
t AS (SELECT *, sum(s) OVER (PARTITION BY channel, dt_range, province, city, company, sku) AS st,
             sum(s) OVER (PARTITION BY channel, dt_range, province, city, company) AS ct FROM leaf)
SELECT channel, dt_range, province, city, company, sku, 'series ' || series_num AS series_label, qty_mc,
       s::DOUBLE AS series_total_amount_million, st::DOUBLE AS sku_total_amount_million, ct::DOUBLE AS comp_total_value,
       {percent2('st', 'ct')} AS sku_percentage, {percent2('s', 'ct')} AS series_percentage
FROM t
"""

WEEKLY_PRODUCT_SALES = f"""
WITH {CHART_LINES},
b AS (SELECT channel, dt_range, date_trunc('week', min(invoice_date))::DATE AS lo,
             date_trunc('week', max(invoice_date))::DATE AS hi FROM cl GROUP BY ALL),
wk AS (SELECT channel, dt_range, unnest(generate_series(lo, hi, INTERVAL 7 DAY))::DATE AS week_start FROM b),
pairs AS (SELECT DISTINCT channel, dt_range, company, product FROM cl),
s AS (SELECT channel, dt_range, company, product, date_trunc('week', invoice_date)::DATE AS week_start,
             sum(amount) AS a FROM cl GROUP BY ALL)
SELECT p.channel, p.dt_range, p.company, p.product, wk.week_start,
       strftime(wk.week_start, '%Y-%m-%d') || ' to ' || strftime(wk.week_start + 6, '%Y-%m-%d') || ' week '
         || week(wk.week_start) AS week_label,
       coalesce(round_even(s.a * 0.000001, 2), 0)::DOUBLE AS amount_million
FROM pairs p JOIN wk USING (channel, dt_range)
LEFT JOIN s ON s.channel = p.channel AND s.dt_range = p.dt_range AND s.company IS NOT DISTINCT FROM p.company
  AND s.product IS NOT DISTINCT FROM p.product AND s.week_start = wk.week_start
"""

MONTHLY_TOTAL = f"""
WITH {CHART_LINES},
m AS (SELECT channel, dt_range, year(invoice_date)::INTEGER AS year, month(invoice_date)::INTEGER AS month,
             sum(amount) AS a FROM cl GROUP BY ALL)
SELECT channel, dt_range, year, month, strftime(make_date(year, month, 1), '%b') AS month_label,
       round_even(a * 0.000001, 2)::DOUBLE AS amount_million,
       (['#032762', '#064181', '#0B5EA3', '#367DC6', '#609EE9', '#7DB0F0', '#B1D0F6'])[
         ((row_number() OVER (PARTITION BY channel, dt_range ORDER BY year, month) - 1) % 7) + 1] AS color
FROM m
"""

MONTHLY_BY_PROVINCE = f"""
WITH {CHART_LINES},
mo AS (SELECT DISTINCT channel, dt_range, year(invoice_date)::INTEGER AS year, month(invoice_date)::INTEGER AS month FROM cl),
e AS (SELECT DISTINCT channel, dt_range, out_province AS province FROM cl),
s AS (SELECT channel, dt_range, out_province AS province, year(invoice_date)::INTEGER AS year,
             month(invoice_date)::INTEGER AS month, sum(amount) AS a FROM cl GROUP BY ALL)
SELECT e.channel, e.dt_range, e.province, mo.year, mo.month,
       coalesce(round_even(s.a * 0.000001, 2), 0)::DOUBLE AS amount_million
FROM e JOIN mo USING (channel, dt_range)
LEFT JOIN s ON s.channel = e.channel AND s.dt_range = e.dt_range AND s.province = e.province
  AND s.year = mo.year AND s.month = mo.month
"""

RFM_FEATURES = f"""
WITH d AS (SELECT {_trim("split_part(customer_name, '(', 1)")} AS customer_name, {_trim('customer_id')} AS customer_id,
                  {_trim('city')} AS city, invoice_date, qty_packs, amount
           FROM invoice_lines WHERE channel = 'direct'),
n AS (SELECT max(invoice_date) AS newest FROM d)
SELECT customer_name, customer_id, city, (max(n.newest) - max(invoice_date))::INTEGER AS Recency,
       count(qty_packs)::BIGINT AS Frequency, (coalesce(sum(amount), 0) * 0.000001)::DOUBLE AS Monetary,
       ({_half_even_div('sum(n.newest - invoice_date)', 'count(*)')})::INTEGER AS Avg_order_gap
FROM d, n
WHERE customer_name IS NOT NULL AND customer_id IS NOT NULL AND city IS NOT NULL
GROUP BY customer_name, customer_id, city
"""

RFM_SCORES = f"""
WITH f AS ({RFM_FEATURES}),
s AS (SELECT quantile_cont(Recency, [0.25, 0.5, 0.75]) AS r, quantile_cont(Monetary, [0.25, 0.5, 0.75]) AS m,
             min(Frequency)::DOUBLE AS lo, max(Frequency)::DOUBLE AS hi FROM f),
b AS (SELECT f.customer_name, f.customer_id, f.city,
             (4 - CASE WHEN Recency <= r[1] THEN 0 WHEN Recency <= r[2] THEN 1 WHEN Recency <= r[3] THEN 2 ELSE 3 END)::INTEGER AS R_score,
             (CASE WHEN lo = hi THEN 2 WHEN Frequency <= lo + (hi - lo) / 4 THEN 1
                   WHEN Frequency <= lo + (hi - lo) / 4 * 2 THEN 2 WHEN Frequency <= lo + (hi - lo) / 4 * 3 THEN 3
                   ELSE 4 END)::INTEGER AS F_score,
             (1 + CASE WHEN Monetary <= m[1] THEN 0 WHEN Monetary <= m[2] THEN 1 WHEN Monetary <= m[3] THEN 2 ELSE 3 END)::INTEGER AS M_score
      FROM f, s)
SELECT *, (R_score + F_score + M_score) / 3.0 AS RFM_score FROM b
"""

INVALID_SALES = """
SELECT channel, customer_name, sku, invoice_date, qty_mc,
       CASE WHEN qty_packs < 0 THEN 'negative quantity' WHEN sku IS NULL THEN 'missing sku'
            WHEN series_num IS NULL THEN 'missing series' WHEN customer_name IS NULL THEN 'missing name'
            WHEN invoice_date IS NULL THEN 'missing invoice date' ELSE 'missing load date' END AS reason
FROM invoice_lines
WHERE qty_packs < 0 OR sku IS NULL OR series_num IS NULL OR customer_name IS NULL OR invoice_date IS NULL
   OR system_date IS NULL
"""

RELOADED_LINES = """
WITH g AS (SELECT channel, invoice_date, sku, series_num, amount, customer_name, system_date, count(*) AS copies
           FROM invoice_lines GROUP BY ALL),
f AS (SELECT *, min(system_date) OVER (PARTITION BY channel, invoice_date, sku, series_num, amount, customer_name)
        AS first_load FROM g)
SELECT channel, invoice_date, sku, series_num, amount, customer_name, first_load, system_date, copies::BIGINT AS copies
FROM f WHERE system_date > first_load
"""

ROUTE_FILES = """
SELECT file_id, file_name,
       CASE WHEN NOT (lower(file_name) LIKE '%.xlsx') OR starts_with(file_name, '~$') THEN 'ignored'
            WHEN contains(lower(split_part(file_name, '.', 1)), 'customer') THEN 'master'
            WHEN contains(lower(split_part(file_name, '.', 1)), 'kedaimart') THEN 'chain'
            ELSE 'direct' END AS route
FROM inbox_files
"""

LATEST_SNAPSHOT = """
SELECT * FROM customer_snapshots WHERE updated_date = (SELECT max(updated_date) FROM customer_snapshots)
"""

CONVERT_UNITS = """
SELECT DISTINCT sku, qty_packs, amount,
       CASE WHEN sku = 'STARTER DECK' THEN qty_packs::DOUBLE / 120 ELSE qty_packs::DOUBLE / 720 END AS qty_mc,
       amount::DOUBLE / 1000000 AS amount_million
FROM invoice_lines
"""

CALENDAR_COLUMNS = """
SELECT DISTINCT invoice_date, year(invoice_date)::INTEGER AS year, month(invoice_date)::INTEGER AS month,
       isoyear(invoice_date)::INTEGER AS iso_year, week(invoice_date)::INTEGER AS iso_week,
       date_trunc('week', invoice_date)::DATE AS week_start
FROM invoice_lines
"""

PERIOD_LABELS = """
SELECT DISTINCT invoice_date, date_trunc('week', invoice_date)::DATE AS week_start,
       strftime(date_trunc('week', invoice_date), '%Y-%m-%d') || ' to '
         || strftime(date_trunc('week', invoice_date) + INTERVAL 6 DAY, '%Y-%m-%d') || ' week '
         || week(invoice_date) AS week_label,
       strftime(invoice_date, '%b') AS month_label
FROM invoice_lines
"""

WEEK_OF_MONTH = """
SELECT DISTINCT invoice_date,
       ceil((day(invoice_date) + isodow(date_trunc('month', invoice_date)) - 1) / 7.0)::INTEGER AS week_of_month,
       greatest(date_trunc('week', invoice_date)::DATE, date_trunc('month', invoice_date)::DATE) AS week_first,
       least((date_trunc('week', invoice_date) + INTERVAL 6 DAY)::DATE, last_day(invoice_date)) AS week_last
FROM invoice_lines
"""

EXCLUDE_ACCOUNTS = """
SELECT channel, customer_id, customer_name, invoice_date, sku, series_num, amount, system_date
FROM invoice_lines WHERE customer_name IS DISTINCT FROM 'Kedaimas Prima Niaga, PT'
"""

FILTER_DATE_RANGE = """
SELECT channel, customer_name, invoice_date, sku, series_num, qty_mc, amount
FROM invoice_lines WHERE invoice_date BETWEEN DATE '2021-01-01' AND DATE '2021-03-31'
"""

MONTH_WEEK_DRILLDOWN = f"""
SELECT customer_name, year(invoice_date)::INTEGER AS year, month(invoice_date)::INTEGER AS month,
       {SKU} || '; Series ' || series_num AS product,
       ceil((day(invoice_date) + isodow(date_trunc('month', invoice_date)) - 1) / 7.0)::INTEGER AS week_of_month,
       sum(amount)::DECIMAL(28, 2) AS amount
FROM invoice_lines WHERE channel = 'chain' GROUP BY ALL
"""

REJECT_BAD_REQUESTS = """
WITH r AS (SELECT *, lower(category) AS cat,
                  CASE WHEN regexp_matches(from_date, '^\\d{4}-\\d{2}-\\d{2}$') THEN try_strptime(from_date, '%Y-%m-%d') END AS fd,
                  CASE WHEN regexp_matches(to_date, '^\\d{4}-\\d{2}-\\d{2}$') THEN try_strptime(to_date, '%Y-%m-%d') END AS td
           FROM dashboard_requests),
c AS (SELECT request_id,
             CASE WHEN surface IS NULL OR surface NOT IN ('web', 'mobile') THEN 'unknown surface'
                  WHEN cat IS NULL OR cat NOT IN ('non_indo', 'indo', 'rfm') THEN 'unknown category'
                  WHEN cat = 'rfm' THEN NULL
                  WHEN (from_date = '') <> (to_date = '') THEN 'half range'
                  WHEN from_date = '' AND to_date = '' AND (date_range IS NULL OR date_range NOT IN ('6_month', '3_month', '1_month'))
                    THEN 'unknown range'
                  WHEN from_date <> '' AND to_date <> '' AND (fd IS NULL OR td IS NULL) THEN 'bad date'
                  WHEN from_date <> '' AND to_date <> '' AND fd > td THEN 'reversed range' END AS reason
      FROM r)
SELECT request_id, reason FROM c WHERE reason IS NOT NULL
"""

ORACLES = {
    "province_share": PROVINCE_SHARE,
    "sales_by_location": SALES_BY_LOCATION,
    "sales_by_company": SALES_BY_COMPANY,
    "sales_by_product": SALES_BY_PRODUCT,
    "trailing_windows": TRAILING_WINDOWS,
    "clean_dimensions": CLEAN_DIMENSIONS,
    "product_labels": PRODUCT_LABELS,
    "city_share": CITY_SHARE,
    "product_mix": PRODUCT_MIX,
    "weekly_product_sales": WEEKLY_PRODUCT_SALES,
    "monthly_total": MONTHLY_TOTAL,
    "monthly_by_province": MONTHLY_BY_PROVINCE,
    "rfm_features": RFM_FEATURES,
    "rfm_scores": RFM_SCORES,
    "invalid_sales": INVALID_SALES,
    "reloaded_lines": RELOADED_LINES,
    "route_files": ROUTE_FILES,
    "latest_snapshot": LATEST_SNAPSHOT,
    "convert_units": CONVERT_UNITS,
    "calendar_columns": CALENDAR_COLUMNS,
    "period_labels": PERIOD_LABELS,
    "week_of_month": WEEK_OF_MONTH,
    "exclude_accounts": EXCLUDE_ACCOUNTS,
    "filter_date_range": FILTER_DATE_RANGE,
    "month_week_drilldown": MONTH_WEEK_DRILLDOWN,
    "reject_bad_requests": REJECT_BAD_REQUESTS,
}

FIRST = "(invoice_date, system_date, source_file, source_row)"

COMPANY_SHARE = f"""
WITH {CHART_LINES},
c AS (SELECT channel, dt_range, out_province AS province, out_city AS city, company, sum({UNITS}) AS u,
             sum(amount) AS a, arg_min([latitude, longitude], {FIRST}) AS pos
      FROM cl GROUP BY ALL),
r AS (SELECT *, round_even(a * 0.000001, 2) AS am,
             round_even(sum(a) OVER (PARTITION BY channel, dt_range, province, city) * 0.000001, 2) AS ct FROM c),
q AS (SELECT channel, dt_range, quantile_cont(am::DOUBLE, [0.25, 0.5, 0.75]) AS e FROM r GROUP BY ALL)
SELECT r.channel, r.dt_range, province, city, company, {cartons2('u')} AS qty_mc, am::DOUBLE AS amount_million,
       {percent2('am', 'ct')} AS company_percentage, pos[1] AS latitude, pos[2] AS longitude,
       (CASE WHEN am <= e[1] THEN 0 WHEN am <= e[2] THEN 1 WHEN am <= e[3] THEN 2 ELSE 3 END)::INTEGER AS size_category
FROM r JOIN q USING (channel, dt_range)
"""

MAIN = "(product LIKE '%Starter Deck%' OR product LIKE '%Booster A%' OR product LIKE '%Booster B%')"


def _matrix_sql(axis: str, out: str, by: str = "") -> str:
    by_sel = f"{by}, " if by else ""
    by_eq = f" AND s.{by} IS NOT DISTINCT FROM x.{by}" if by else ""
    return f"""
WITH {CHART_LINES},
p AS (SELECT DISTINCT channel, dt_range, product FROM cl WHERE {MAIN}),
x AS (SELECT DISTINCT channel, dt_range, {by_sel}{axis} AS {out} FROM cl),
s AS (SELECT channel, dt_range, {by_sel}product, {axis} AS {out}, sum(amount) AS a FROM cl GROUP BY ALL)
SELECT p.channel, p.dt_range, {'x.' + by + ', ' if by else ''}p.product, x.{out},
       coalesce(round_even(s.a * 0.000001, 2), 0)::DOUBLE AS amount_million
FROM p JOIN x USING (channel, dt_range)
LEFT JOIN s ON s.channel = p.channel AND s.dt_range = p.dt_range AND s.product = p.product
  AND s.{out} IS NOT DISTINCT FROM x.{out}{by_eq}
"""


PRODUCT_BY_CITY = _matrix_sql("out_city", "city")
PRODUCT_BY_COMPANY = _matrix_sql("company", "company")
PRODUCT_BY_COMPANY_IN_CITY = _matrix_sql("company", "company", by="city").replace(
    "FROM cl),", "FROM (SELECT * EXCLUDE (city), out_city AS city FROM cl)),", 1).replace(
    "sum(amount) AS a FROM cl GROUP BY ALL", "sum(amount) AS a FROM (SELECT * EXCLUDE (city), out_city AS city FROM cl) GROUP BY ALL")

MOBILE_COMPANY = _trim("split_part(CASE WHEN channel = 'chain' THEN split_part(customer_name, '-(', 1) "
                       "ELSE customer_name END, '(', 1)")


def _monthly_entity_sql(entity: str, out: str, attr: str | None, attr_out: str | None) -> str:
    attr_cte = (f", f AS (SELECT channel, dt_range, {entity} AS {out}, arg_min_null({attr}, {FIRST}) AS {attr_out} "
                f"FROM cl2 GROUP BY ALL)") if attr else ""
    attr_sel = f"f.{attr_out}, " if attr else ""
    attr_join = (f" JOIN f ON f.channel = e.channel AND f.dt_range = e.dt_range AND f.{out} IS NOT DISTINCT FROM e.{out}"
                 if attr else "")
    return f"""
WITH {CHART_LINES},
cl2 AS (SELECT *, {MOBILE_COMPANY} AS mobile_company FROM cl),
mo AS (SELECT DISTINCT channel, dt_range, year(invoice_date)::INTEGER AS year, month(invoice_date)::INTEGER AS month FROM cl2),
e AS (SELECT DISTINCT channel, dt_range, {entity} AS {out} FROM cl2),
s AS (SELECT channel, dt_range, {entity} AS {out}, year(invoice_date)::INTEGER AS year,
             month(invoice_date)::INTEGER AS month, sum(amount) AS a FROM cl2 GROUP BY ALL){attr_cte}
SELECT e.channel, e.dt_range, e.{out}, {attr_sel}mo.year, mo.month,
       coalesce(round_even(s.a * 0.000001, 2), 0)::DOUBLE AS amount_million
FROM e JOIN mo USING (channel, dt_range){attr_join}
LEFT JOIN s ON s.channel = e.channel AND s.dt_range = e.dt_range AND s.{out} IS NOT DISTINCT FROM e.{out}
  AND s.year = mo.year AND s.month = mo.month
"""


MONTHLY_BY_CITY = _monthly_entity_sql("out_city", "city", "out_province", "province")
MONTHLY_BY_COMPANY = _monthly_entity_sql("mobile_company", "company", "out_city", "city")

MONTHLY_PRODUCT_SALES = f"""
WITH {CHART_LINES},
cl2 AS (SELECT *, {MOBILE_COMPANY} AS mobile_company FROM cl),
b AS (SELECT channel, dt_range, date_trunc('month', min(invoice_date))::DATE AS lo,
             date_trunc('month', max(invoice_date))::DATE AS hi FROM cl2 GROUP BY ALL),
mo AS (SELECT channel, dt_range, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS month_start FROM b),
pairs AS (SELECT DISTINCT channel, dt_range, mobile_company AS company, product FROM cl2),
s AS (SELECT channel, dt_range, mobile_company AS company, product,
             date_trunc('month', invoice_date)::DATE AS month_start, sum(amount) AS a FROM cl2 GROUP BY ALL)
SELECT p.channel, p.dt_range, p.company, p.product, mo.month_start,
       coalesce(round_even(s.a * 0.000001, 2), 0)::DOUBLE AS amount_million
FROM pairs p JOIN mo USING (channel, dt_range)
LEFT JOIN s ON s.channel = p.channel AND s.dt_range = p.dt_range AND s.company IS NOT DISTINCT FROM p.company
  AND s.product = p.product AND s.month_start = mo.month_start
"""

DENSIFY_MONTHS = f"""
WITH {CHART_LINES},
mo AS (SELECT DISTINCT channel, dt_range, year(invoice_date)::INTEGER AS year, month(invoice_date)::INTEGER AS month FROM cl),
e AS (SELECT DISTINCT channel, dt_range, out_province AS province FROM cl),
s AS (SELECT channel, dt_range, out_province AS province, year(invoice_date)::INTEGER AS year,
             month(invoice_date)::INTEGER AS month, count(*) AS n FROM cl GROUP BY ALL)
SELECT e.channel, e.dt_range, e.province, mo.year, mo.month, coalesce(s.n, 0)::BIGINT AS lines
FROM e JOIN mo USING (channel, dt_range)
LEFT JOIN s ON s.channel = e.channel AND s.dt_range = e.dt_range AND s.province = e.province
  AND s.year = mo.year AND s.month = mo.month
"""

CALENDAR_SPINE = f"""
WITH {CHART_LINES},
b AS (SELECT channel, dt_range, date_trunc('week', min(invoice_date))::DATE AS lo,
             date_trunc('week', max(invoice_date))::DATE AS hi FROM cl GROUP BY ALL),
wk AS (SELECT channel, dt_range, unnest(generate_series(lo, hi, INTERVAL 7 DAY))::DATE AS week_start FROM b),
e AS (SELECT DISTINCT channel, dt_range, company FROM cl),
s AS (SELECT channel, dt_range, company, date_trunc('week', invoice_date)::DATE AS week_start, count(*) AS n
      FROM cl GROUP BY ALL)
SELECT e.channel, e.dt_range, e.company, wk.week_start, coalesce(s.n, 0)::BIGINT AS lines
FROM e JOIN wk USING (channel, dt_range)
LEFT JOIN s ON s.channel = e.channel AND s.dt_range = e.dt_range AND s.company IS NOT DISTINCT FROM e.company
  AND s.week_start = wk.week_start
"""

PALETTE = ("['#ED5565', '#006B72', '#FF8000', '#142F4B', '#881E00', '#44B5BC', '#FFBF41', '#0669B4', "
           "'#CC4D8B', '#00A37B', '#A1B746', '#693E00', '#005700', '#76079C', '#5D9CEC', '#6C6DA3']")

PROVINCE_PALETTE = f"""
WITH {CHART_LINES},
pc AS (SELECT DISTINCT channel, dt_range, out_province AS province, out_city AS city FROM cl),
p AS (SELECT channel, dt_range, province,
             row_number() OVER (PARTITION BY channel, dt_range ORDER BY province COLLATE "C") AS i
      FROM (SELECT DISTINCT channel, dt_range, province FROM pc)),
c AS (SELECT *, row_number() OVER (PARTITION BY channel, dt_range, province ORDER BY city COLLATE "C" NULLS FIRST) AS j
      FROM pc)
SELECT c.channel, c.dt_range, c.province, c.city, ({PALETTE})[((p.i - 1) % 16) + 1] AS province_color,
       ({PALETTE})[((c.j - 1) % 16) + 1] AS city_color
FROM c JOIN p USING (channel, dt_range, province)
"""

ORDER_PRODUCTS = f"""
WITH p AS (SELECT DISTINCT {SKU} || '; Series ' || series_num AS product FROM invoice_lines)
SELECT product,
       row_number() OVER (ORDER BY CASE WHEN contains(product, 'Starter Deck') THEN 0 WHEN contains(product, 'Booster A')
                          THEN 1 WHEN contains(product, 'Booster B') THEN 2 ELSE 3 END, product COLLATE "C")::INTEGER AS bar_rank,
       row_number() OVER (ORDER BY CASE WHEN contains(product, 'Starter Deck') THEN 0 ELSE 1 END,
                          product COLLATE "C")::INTEGER AS series_rank
FROM p
"""

ORACLES.update({
    "company_share": COMPANY_SHARE,
    "product_by_city": PRODUCT_BY_CITY,
    "product_by_company": PRODUCT_BY_COMPANY,
    "product_by_company_in_city": PRODUCT_BY_COMPANY_IN_CITY,
    "monthly_by_city": MONTHLY_BY_CITY,
    "monthly_by_company": MONTHLY_BY_COMPANY,
    "monthly_product_sales": MONTHLY_PRODUCT_SALES,
    "densify_months": DENSIFY_MONTHS,
    "calendar_spine": CALENDAR_SPINE,
    "province_palette": PROVINCE_PALETTE,
    "order_products": ORDER_PRODUCTS,
})

ROUTE = ("CASE WHEN NOT (lower(file_name) LIKE '%.xlsx') OR starts_with(file_name, '~$') THEN 'ignored' "
         "WHEN contains(lower(split_part(file_name, '.', 1)), 'customer') THEN 'master' "
         "WHEN contains(lower(split_part(file_name, '.', 1)), 'kedaimart') THEN 'chain' ELSE 'direct' END")

DIRECT_ROWS = f"""
dc AS (SELECT c.* FROM sheet_cells c
       WHERE c.sheet = 'Sheet1' AND c.file_name IN (SELECT file_name FROM inbox_files WHERE {ROUTE} = 'direct')),
lay AS (SELECT file_name, sheet, min(CASE WHEN value = 'Date' THEN row END) AS hr, max(row) AS lr
        FROM dc GROUP BY ALL HAVING min(CASE WHEN value = 'Date' THEN row END) IS NOT NULL),
tot AS (SELECT DISTINCT file_name, sheet, row FROM dc WHERE col = 1 AND value = 'Total'),
kept AS (SELECT DISTINCT dc.file_name, dc.sheet, dc.row, dc.col, dc.value FROM dc JOIN lay USING (file_name, sheet)
         WHERE dc.value IS NOT NULL AND dc.value <> '' AND dc.row > lay.hr + 1 AND dc.row < lay.lr
           AND (dc.file_name, dc.sheet, dc.row) NOT IN (SELECT (file_name, sheet, row) FROM tot)),
krow AS (SELECT file_name, sheet, row, max(CASE WHEN col = 0 THEN value END) AS d,
                max(CASE WHEN col = 1 THEN value END) AS id, max(CASE WHEN col = 2 THEN value END) AS name
         FROM kept GROUP BY ALL),
filled AS (SELECT *, last_value(d IGNORE NULLS) OVER (PARTITION BY file_name, sheet ORDER BY row
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dtext FROM krow),
heads AS (SELECT DISTINCT dc.file_name, dc.sheet, dc.col AS c, dc.value AS header FROM dc JOIN lay USING (file_name, sheet)
          WHERE dc.row = lay.hr AND dc.col >= 3 AND dc.value IS NOT NULL AND dc.value <> ''),
cand AS (SELECT f.file_name, f.sheet, f.row, h.c AS col, h.header, f.dtext, f.id, f.name,
                (SELECT any_value(value) FROM kept k WHERE k.file_name = f.file_name AND k.sheet = f.sheet
                   AND k.row = f.row AND k.col = h.c) AS packs,
                (SELECT any_value(value) FROM kept k WHERE k.file_name = f.file_name AND k.sheet = f.sheet
                   AND k.row = f.row AND k.col = h.c + 1) AS amt
         FROM filled f JOIN heads h USING (file_name, sheet))
"""

SKU_RULE = ("CASE WHEN contains(upper(header), ' A') THEN 'BOOSTER A' WHEN contains(upper(header), ' B') "
            "THEN 'BOOSTER B' WHEN contains(upper(header), 'STARTER') THEN 'STARTER DECK' ELSE header END")
SERIES_RULE = "coalesce(nullif(regexp_extract(header, '[0-9]'), ''), '1')"
REPORT_DATE = "try_strptime(substr(dtext, 1, 10), '%Y-%m-%d')::DATE"

STRIP_REPORT_PADDING = f"""
WITH {DIRECT_ROWS}
SELECT file_name, row, col, value FROM kept
"""

FORWARD_FILL_DATES = f"""
WITH {DIRECT_ROWS}
SELECT file_name, row, {REPORT_DATE} AS invoice_date FROM filled
"""

CLASSIFY_SKU = f"""
WITH {DIRECT_ROWS}
SELECT DISTINCT header, {SKU_RULE} AS sku FROM heads
"""

EXTRACT_SERIES = f"""
WITH {DIRECT_ROWS}
SELECT DISTINCT header, {SERIES_RULE} AS series_num FROM heads
"""

MISSING = "({x} IS NULL OR {x} = '' OR {x} = '-')"

DROP_MISSING_MEASURES = f"""
WITH {DIRECT_ROWS}
SELECT file_name, row, col, NOT {MISSING.format(x='packs')} AND NOT {MISSING.format(x='amt')} AS kept,
       CASE WHEN {MISSING.format(x='packs')} AND {MISSING.format(x='amt')} THEN 'missing both'
            WHEN {MISSING.format(x='packs')} THEN 'missing packs' WHEN {MISSING.format(x='amt')} THEN 'missing amount' END AS reason
FROM cand
"""

UNPIVOT_DIRECT_REPORT = f"""
WITH {DIRECT_ROWS},
l AS (SELECT *, {SKU_RULE} AS sku, TRY_CAST(packs AS DECIMAL(18, 2)) AS p, TRY_CAST(amt AS DECIMAL(18, 2)) AS a
      FROM cand WHERE NOT {MISSING.format(x='packs')} AND NOT {MISSING.format(x='amt')})
SELECT file_name, row, col, {REPORT_DATE} AS invoice_date, regexp_replace(id, '\\.0$', '') AS customer_id,
       name AS customer_name, sku, {SERIES_RULE} AS series_num, p AS qty_packs, a AS amount,
       CASE WHEN sku = 'STARTER DECK' THEN p::DOUBLE / 120 ELSE p::DOUBLE / 720 END AS qty_mc,
       a::DOUBLE / 1000000 AS amount_million
FROM l
"""

CHAIN_BLOCKS = f"""
cc AS (SELECT file_name, sheet, row, col, {_trim('value')} AS value FROM sheet_cells
       WHERE file_name IN (SELECT file_name FROM inbox_files WHERE {ROUTE} = 'chain')),
st AS (SELECT file_name, sheet, row, row_number() OVER (PARTITION BY file_name, sheet ORDER BY row) AS block
       FROM (SELECT DISTINCT file_name, sheet, row FROM cc WHERE value = 'Invoice Date')),
en AS (SELECT file_name, sheet, row, row_number() OVER (PARTITION BY file_name, sheet ORDER BY row) AS block
       FROM (SELECT DISTINCT file_name, sheet, row FROM cc WHERE value = 'Total')),
ti AS (SELECT file_name, sheet, row, arg_min(value, col) AS title FROM cc WHERE value IS NOT NULL AND value <> ''
       GROUP BY ALL),
blocks AS (SELECT st.file_name, st.sheet, st.block::INTEGER AS block, st.row AS start_row, en.row AS end_row,
                  nullif(regexp_extract(ti.title, '[0-9]'), '') AS series_num
           FROM st JOIN en USING (file_name, sheet, block)
           LEFT JOIN ti ON ti.file_name = st.file_name AND ti.sheet = st.sheet AND ti.row = st.row - 1),
chead AS (SELECT b.*, c.col AS c, c.value AS header FROM blocks b JOIN cc c
          ON c.file_name = b.file_name AND c.sheet = b.sheet AND c.row = b.start_row AND c.col >= 2
          WHERE c.value IS NOT NULL AND c.value <> ''),
crow AS (SELECT b.file_name, b.sheet, b.block, r.row, max(CASE WHEN r.col = 0 AND r.value <> '' THEN r.value END) AS d,
                max(CASE WHEN r.col = 1 THEN r.value END) AS name
         FROM blocks b JOIN cc r ON r.file_name = b.file_name AND r.sheet = b.sheet
           AND r.row > b.start_row + 1 AND r.row < b.end_row
         GROUP BY ALL),
cfill AS (SELECT *, last_value(d IGNORE NULLS) OVER (PARTITION BY file_name, sheet, block ORDER BY row
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dtext FROM crow),
ccand AS (SELECT f.file_name, f.sheet, f.row, h.c AS col, h.header, h.series_num, f.dtext, f.name,
                 (SELECT any_value(value) FROM cc k WHERE k.file_name = f.file_name AND k.sheet = f.sheet
                    AND k.row = f.row AND k.col = h.c) AS packs,
                 (SELECT any_value(value) FROM cc k WHERE k.file_name = f.file_name AND k.sheet = f.sheet
                    AND k.row = f.row AND k.col = h.c + 1) AS amt
          FROM cfill f JOIN chead h USING (file_name, sheet, block)),
cval AS (SELECT *, CASE WHEN {MISSING.format(x='packs')} THEN 0::DECIMAL(18, 2) ELSE TRY_CAST(packs AS DECIMAL(18, 2)) END AS p,
                CASE WHEN {MISSING.format(x='amt')} THEN 0::DECIMAL(18, 2) ELSE TRY_CAST(amt AS DECIMAL(18, 2)) END AS a
         FROM ccand)
"""

SPLIT_REPORT_BLOCKS = f"""
WITH {CHAIN_BLOCKS}
SELECT file_name, sheet, block, start_row, end_row, series_num FROM blocks
"""

DROP_ZERO_MEASURES = f"""
WITH {CHAIN_BLOCKS}
SELECT file_name, row, col, p AS qty_packs, a AS amount, NOT (p = 0 AND a = 0) AS kept FROM cval
"""

UNPIVOT_CHAIN_REPORT = f"""
WITH {CHAIN_BLOCKS}
SELECT file_name, row, col, {REPORT_DATE} AS invoice_date, name AS customer_name, header AS sku, series_num,
       p AS qty_packs, a AS amount, CASE WHEN header = 'STARTER DECK' THEN p::DOUBLE / 120 ELSE p::DOUBLE / 720 END AS qty_mc,
       a::DOUBLE / 1000000 AS amount_million
FROM cval WHERE NOT (p = 0 AND a = 0)
"""

PROMOTE_HEADER = f"""
WITH f AS (SELECT DISTINCT file_name, {ROUTE} AS route FROM inbox_files),
c AS (SELECT s.*, f.route FROM sheet_cells s JOIN f USING (file_name) WHERE f.route IN ('direct', 'master')),
h AS (SELECT file_name, sheet, min(row) AS hr FROM c
      WHERE (route = 'direct' AND value = 'Date') OR (route = 'master' AND col = 0 AND value IN ('Customer No.', 'Customer Number'))
      GROUP BY ALL),
names AS (SELECT c.file_name, c.sheet, c.col, any_value(c.value) AS header FROM c JOIN h USING (file_name, sheet)
          WHERE c.row = h.hr GROUP BY ALL)
SELECT c.file_name, c.sheet, c.row, c.col, c.value, n.header
FROM c JOIN h USING (file_name, sheet)
LEFT JOIN names n ON n.file_name = c.file_name AND n.sheet = c.sheet AND n.col = c.col
WHERE c.row > h.hr
"""

MASTER_ROWS = f"""
m AS (SELECT arg_max(file_name, (modified_at, file_id)) AS file_name FROM inbox_files WHERE {ROUTE} = 'master'),
mc AS (SELECT * FROM sheet_cells WHERE file_name = (SELECT file_name FROM m) AND sheet IN ('Non-Kedaimart', 'Kedaimart')),
mh AS (SELECT sheet, min(row) AS hr FROM mc WHERE col = 0 AND value IN ('Customer No.', 'Customer Number') GROUP BY ALL),
mrow AS (SELECT mc.sheet, mc.row, max(CASE WHEN col = 0 THEN value END) AS c0, max(CASE WHEN col = 1 THEN value END) AS c1,
                max(CASE WHEN col = 2 THEN value END) AS c2, max(CASE WHEN col = 3 THEN value END) AS c3,
                max(CASE WHEN col = 4 THEN value END) AS c4, max(CASE WHEN col = 5 THEN value END) AS c5,
                max(CASE WHEN col = 6 THEN value END) AS c6
         FROM mc JOIN mh USING (sheet) WHERE mc.row > mh.hr AND mc.value IS NOT NULL AND mc.value <> '' GROUP BY ALL),
um AS (SELECT sheet, row, CASE WHEN sheet = 'Kedaimart' THEN 'INDO' ELSE 'NON_INDO' END AS indo_type,
              CASE WHEN sheet = 'Kedaimart' THEN
                CASE WHEN contains(c1, '(') THEN coalesce(nullif(regexp_extract(c1, '\\w+[\\d\\-]\\w+'), ''), c1) ELSE c1 END
              ELSE c0 END AS customer_id,
              c1 AS customer_name, c2 AS customer_address, c3 AS city, c4 AS province, c5 AS shop_type, c6 AS contact_name
       FROM mrow),
nm AS (SELECT sheet, row, upper(indo_type) AS indo_type, customer_id, upper(customer_name) AS customer_name,
              upper(customer_address) AS customer_address, upper(city) AS city, upper(province) AS province,
              upper(shop_type) AS shop_type, upper(contact_name) AS contact_name FROM um),
dd AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, customer_name
          ORDER BY CASE WHEN sheet = 'Non-Kedaimart' THEN 0 ELSE 1 END, row) AS rn FROM nm) WHERE rn = 1)
"""

UNION_MASTER_SHEETS = f"""
WITH {MASTER_ROWS}
SELECT * FROM um
"""

NORMALIZE_MASTER = f"""
WITH {MASTER_ROWS}
SELECT * FROM nm
"""

DEDUPE_CUSTOMERS = f"""
WITH {MASTER_ROWS}
SELECT * FROM dd
"""

FULL_ADDRESS = f"""
WITH {MASTER_ROWS}
SELECT sheet, row, customer_id, concat_ws(', ', customer_address, city, province) || ', Indonesia' AS full_address FROM nm
"""

EXTRACT_OUTLET_CODE = f"""
WITH {MASTER_ROWS}
SELECT DISTINCT customer_name, customer_id FROM um WHERE indo_type = 'INDO'
"""

CARRY_FORWARD_GEOCODES = f"""
WITH {MASTER_ROWS},
cur AS (SELECT * FROM customer_snapshots WHERE updated_date = (SELECT max(updated_date) FROM customer_snapshots)),
k AS (SELECT customer_id, first({{'f': formal_address, 'lo': longitude, 'la': latitude}}
                                ORDER BY formal_address NULLS FIRST, longitude NULLS FIRST, latitude NULLS FIRST) AS g
      FROM cur WHERE longitude IS NOT NULL GROUP BY ALL)
SELECT dd.customer_id, dd.customer_name, k.g.f AS formal_address, k.g.lo AS longitude, k.g.la AS latitude,
       k.g IS NOT NULL AS carried
FROM dd LEFT JOIN k USING (customer_id)
"""

ORACLES.update({
    "strip_report_padding": STRIP_REPORT_PADDING,
    "forward_fill_dates": FORWARD_FILL_DATES,
    "classify_sku": CLASSIFY_SKU,
    "extract_series": EXTRACT_SERIES,
    "drop_missing_measures": DROP_MISSING_MEASURES,
    "unpivot_direct_report": UNPIVOT_DIRECT_REPORT,
    "split_report_blocks": SPLIT_REPORT_BLOCKS,
    "drop_zero_measures": DROP_ZERO_MEASURES,
    "unpivot_chain_report": UNPIVOT_CHAIN_REPORT,
    "promote_header": PROMOTE_HEADER,
    "union_master_sheets": UNION_MASTER_SHEETS,
    "normalize_master": NORMALIZE_MASTER,
    "dedupe_customers": DEDUPE_CUSTOMERS,
    "full_address": FULL_ADDRESS,
    "extract_outlet_code": EXTRACT_OUTLET_CODE,
    "carry_forward_geocodes": CARRY_FORWARD_GEOCODES,
})

CURRENT = "cur AS (SELECT * FROM customer_snapshots WHERE updated_date = (SELECT max(updated_date) FROM customer_snapshots))"

DIRECT_LINES = f"""
{DIRECT_ROWS.strip()},
dl AS (SELECT file_name, row, col, regexp_replace(id, '\\.0$', '') AS customer_id, name AS customer_name,
              {REPORT_DATE} AS invoice_date, {SKU_RULE} AS sku, {SERIES_RULE} AS series_num,
              TRY_CAST(amt AS DECIMAL(18, 2)) AS amount
       FROM cand WHERE NOT {MISSING.format(x='packs')} AND NOT {MISSING.format(x='amt')})
"""

ENRICH_DIRECT_SALES = f"""
WITH {DIRECT_LINES}, {CURRENT},
m AS (SELECT customer_id, first({{'ci': city, 'pr': province, 'st': shop_type, 'ad': customer_address,
                                  'la': latitude, 'lo': longitude}}
                                ORDER BY customer_name NULLS FIRST, customer_address NULLS FIRST, city NULLS FIRST,
                                         province NULLS FIRST, shop_type NULLS FIRST, latitude NULLS FIRST,
                                         longitude NULLS FIRST) AS g
      FROM cur WHERE indo_type = 'NON_INDO' GROUP BY ALL)
SELECT file_name, row, col, dl.customer_id, coalesce(g.ci, 'CITY NA') AS city, g.pr AS province, g.st AS shop_type,
       g.ad AS customer_address, g.la AS latitude, g.lo AS longitude
FROM dl LEFT JOIN m USING (customer_id)
"""

CHAIN_LINES = f"""
{CHAIN_BLOCKS.strip()},
chl AS (SELECT file_name, row, col, {REPORT_DATE} AS invoice_date, name AS customer_name, header AS sku, series_num,
               a AS amount FROM cval WHERE NOT (p = 0 AND a = 0))
"""

ENRICH_CHAIN_SALES = f"""
WITH {CHAIN_LINES}, {CURRENT},
m AS (SELECT customer_name, first({{'ci': city, 'pr': province, 'st': shop_type, 'la': latitude, 'lo': longitude}}
                                  ORDER BY customer_id DESC NULLS LAST, city DESC NULLS LAST, province DESC NULLS LAST,
                                           shop_type DESC NULLS LAST, latitude DESC NULLS LAST,
                                           longitude DESC NULLS LAST) AS g
      FROM cur WHERE indo_type = 'INDO' GROUP BY ALL)
SELECT file_name, row, col, chl.customer_name, coalesce(g.ci, 'CITY NA') AS city, g.pr AS province,
       g.st AS shop_type, g.la AS latitude, g.lo AS longitude
FROM chl LEFT JOIN m USING (customer_name)
"""

UNKNOWN_CUSTOMERS = f"""
WITH {DIRECT_LINES}, {CHAIN_BLOCKS.strip()},
chl AS (SELECT name AS customer_name FROM cval WHERE NOT (p = 0 AND a = 0)), {CURRENT}
SELECT DISTINCT 'direct' AS channel, customer_id AS customer FROM dl
WHERE customer_id IS NOT NULL AND customer_id <> ''
  AND customer_id NOT IN (SELECT customer_id FROM cur WHERE indo_type = 'NON_INDO' AND customer_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'chain', customer_name FROM chl
WHERE customer_name IS NOT NULL AND customer_name <> ''
  AND customer_name NOT IN (SELECT customer_name FROM cur WHERE indo_type = 'INDO' AND customer_name IS NOT NULL)
"""

DROP_ALREADY_LOADED = f"""
WITH {DIRECT_LINES}, {CHAIN_LINES.strip()},
b AS (SELECT 'direct' AS channel, file_name, row, col, invoice_date, sku, series_num, amount, customer_name FROM dl
      UNION ALL
      SELECT 'chain', file_name, row, col, invoice_date, sku, series_num, amount, customer_name FROM chl)
SELECT channel, file_name, row, col,
       EXISTS (SELECT 1 FROM invoice_lines h WHERE h.channel = b.channel
               AND h.invoice_date IS NOT DISTINCT FROM b.invoice_date AND h.sku IS NOT DISTINCT FROM b.sku
               AND h.series_num IS NOT DISTINCT FROM b.series_num AND h.amount IS NOT DISTINCT FROM b.amount
               AND h.customer_name IS NOT DISTINCT FROM b.customer_name) AS already_loaded
FROM b
"""

ERROR_REPORT = f"""
WITH {CURRENT},
run_day AS (SELECT max(system_date) AS d FROM invoice_lines),
batch AS (SELECT * FROM invoice_lines WHERE system_date = (SELECT d FROM run_day)),
bad AS (SELECT * FROM batch WHERE qty_packs < 0 OR sku IS NULL OR series_num IS NULL OR customer_name IS NULL
        OR invoice_date IS NULL OR system_date IS NULL)
SELECT (SELECT d FROM run_day) AS processing_date, 'transaction_error' AS type,
       to_json({{'customer_name': customer_name, 'sku': sku, 'invoice_date': strftime(invoice_date, '%Y-%m-%d'),
                'qty_mc': qty_mc}})::VARCHAR AS output_json FROM bad
UNION ALL
SELECT (SELECT d FROM run_day), 'missing_customer_error', to_json({{'customer': customer}})::VARCHAR FROM (
  SELECT DISTINCT customer_id AS customer FROM batch WHERE channel = 'direct' AND customer_id IS NOT NULL
    AND customer_id <> '' AND customer_id NOT IN (SELECT customer_id FROM cur WHERE indo_type = 'NON_INDO' AND customer_id IS NOT NULL)
  UNION
  SELECT DISTINCT customer_name FROM batch WHERE channel = 'chain' AND customer_name IS NOT NULL AND customer_name <> ''
    AND customer_name NOT IN (SELECT customer_name FROM cur WHERE indo_type = 'INDO' AND customer_name IS NOT NULL))
UNION ALL
SELECT (SELECT d FROM run_day), 'cusotmer_error_json',
       to_json({{'customer_id': customer_id, 'customer_name': customer_name, 'city': city,
                'customer_address': customer_address, 'error_type': error_type}})::VARCHAR
FROM cur WHERE error_type IS DISTINCT FROM 'No_Error'
"""

LATEST_DOCUMENTS = """
WITH p AS (SELECT *, max(process_date) OVER (PARTITION BY surface, category, dt_range) AS newest FROM chart_documents
           WHERE surface IN ('web', 'mobile') AND category IN ('non_indo', 'indo')
             AND dt_range IN ('6_month', '3_month', '1_month')),
r AS (SELECT *, max(process_date) OVER (PARTITION BY surface) AS newest FROM chart_documents
      WHERE surface IN ('web', 'mobile') AND category = 'rfm')
SELECT DISTINCT surface, category, dt_range, process_date, graph_type, json_file FROM p
WHERE to_date = '' AND process_date = newest
UNION
SELECT DISTINCT surface, category, dt_range, process_date, graph_type, json_file FROM r WHERE process_date = newest
"""

PUBLISH_DOCUMENTS = """
WITH b AS (SELECT * FROM chart_documents WHERE process_date = (SELECT max(process_date) FROM chart_documents)),
u AS (SELECT *, 1 AS tag FROM b UNION ALL SELECT *, 0 AS tag FROM chart_documents)
SELECT surface, graph_type, category, dt_range, coalesce(to_date, '') AS to_date, coalesce(from_date, '') AS from_date,
       process_date, arg_max(json_file, (tag, json_file IS NOT NULL, json_file)) AS json_file
FROM u GROUP BY surface, graph_type, category, dt_range, coalesce(to_date, ''), coalesce(from_date, ''), process_date
"""

INVALIDATE_CUSTOM_RANGES = """
WITH load AS (SELECT DISTINCT channel, invoice_date FROM invoice_lines
              WHERE system_date = (SELECT max(system_date) FROM invoice_lines)),
d AS (SELECT *, CASE WHEN regexp_matches(from_date, '^\\d{4}-\\d{2}-\\d{2}$') THEN try_strptime(from_date, '%Y-%m-%d')::DATE END AS f,
             CASE WHEN regexp_matches(to_date, '^\\d{4}-\\d{2}-\\d{2}$') THEN try_strptime(to_date, '%Y-%m-%d')::DATE END AS t
      FROM chart_documents WHERE dt_range = 'custom_date')
SELECT DISTINCT surface, graph_type, category, from_date, to_date, process_date FROM d
WHERE f IS NOT NULL AND t IS NOT NULL AND EXISTS (
  SELECT 1 FROM load WHERE load.channel = CASE d.category WHEN 'non_indo' THEN 'direct' WHEN 'indo' THEN 'chain' END
    AND load.invoice_date BETWEEN d.f AND d.t)
"""

ORACLES.update({
    "enrich_direct_sales": ENRICH_DIRECT_SALES,
    "enrich_chain_sales": ENRICH_CHAIN_SALES,
    "unknown_customers": UNKNOWN_CUSTOMERS,
    "drop_already_loaded": DROP_ALREADY_LOADED,
    "error_report": ERROR_REPORT,
    "latest_documents": LATEST_DOCUMENTS,
    "publish_documents": PUBLISH_DOCUMENTS,
    "invalidate_custom_ranges": INVALIDATE_CUSTOM_RANGES,
})

LOCATED = f"""
{MASTER_ROWS.strip()}, {CURRENT},
k AS (SELECT customer_id, first({{'f': formal_address, 'lo': longitude, 'la': latitude}}
                                ORDER BY formal_address NULLS FIRST, longitude NULLS FIRST, latitude NULLS FIRST) AS g
      FROM cur WHERE longitude IS NOT NULL GROUP BY ALL),
up AS (SELECT dd.*, k.g, k.g IS NOT NULL AS carried,
              concat_ws(', ', customer_address, city, province) || ', Indonesia' AS full_address
       FROM dd LEFT JOIN k USING (customer_id)),
look AS (SELECT *, NOT carried AND (indo_type = 'INDO' OR (indo_type = 'NON_INDO' AND customer_address IS NOT NULL
                                                          AND city IS NOT NULL)) AS lookup FROM up),
cand AS (SELECT customer_id, customer_name, full_address, i - 1 AS depth,
                regexp_replace(array_to_string(string_split(full_address, ',')[i:], ','), '^[\\s\\p{{Z}}]+', '') AS c
         FROM look, range(1, len(string_split(full_address, ',')) + 1) t(i) WHERE lookup),
gz AS (SELECT lower({_trim('address')}) AS key,
              first({{'f': formal_address, 'la': latitude, 'lo': longitude}}
                    ORDER BY formal_address NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST) AS g
       FROM gazetteer WHERE address IS NOT NULL GROUP BY ALL),
hit AS (SELECT customer_id, customer_name, arg_min({{'c': c, 'g': gz.g}}, depth) AS h, min(depth) AS d
        FROM cand JOIN gz ON gz.key = lower({_trim('c')}) GROUP BY ALL),
geo AS (SELECT look.customer_id, look.customer_name, hit.h.c AS matched_address, hit.h.g.f AS formal_address,
               hit.h.g.la AS latitude, hit.h.g.lo AS longitude, coalesce(hit.d <> 0, true) AS needs_confirmation
        FROM look LEFT JOIN hit ON hit.customer_id IS NOT DISTINCT FROM look.customer_id
          AND hit.customer_name IS NOT DISTINCT FROM look.customer_name
        WHERE look.lookup),
flags AS (SELECT look.*, geo.matched_address, geo.formal_address AS f_formal, geo.latitude AS f_lat,
                 geo.longitude AS f_lon, geo.needs_confirmation,
                 CASE WHEN indo_type = 'NON_INDO' AND (customer_address IS NULL OR city IS NULL) THEN 'missing city or address'
                      WHEN lookup AND coalesce(geo.needs_confirmation, false)
                        THEN 'address and api calling require double confirmation'
                      ELSE 'No_Error' END AS error_type
          FROM look LEFT JOIN geo ON geo.customer_id IS NOT DISTINCT FROM look.customer_id
            AND geo.customer_name IS NOT DISTINCT FROM look.customer_name)
"""

GEOCODABLE_CUSTOMERS = f"""
WITH {LOCATED}
SELECT customer_id, customer_name, full_address FROM look WHERE lookup
"""

GEOCODE_ADDRESSES = f"""
WITH {LOCATED}
SELECT * FROM geo
"""

FLAG_CUSTOMER_ERRORS = f"""
WITH {LOCATED}
SELECT customer_id, customer_name, coalesce(city, 'CITY NA') AS city, error_type FROM flags
"""

BUILD_CUSTOMER_MASTER = f"""
WITH {LOCATED}
SELECT customer_id, customer_name, customer_address,
       CASE WHEN carried THEN g.f ELSE f_formal END AS formal_address, coalesce(city, 'CITY NA') AS city, province,
       shop_type, contact_name, CASE WHEN carried THEN g.lo ELSE f_lon END AS longitude,
       CASE WHEN carried THEN g.la ELSE f_lat END AS latitude, error_type, indo_type, DATE '2022-01-10' AS updated_date
FROM flags
"""

SERVE_DASHBOARD_REQUESTS = f"""
WITH rej AS ({REJECT_BAD_REQUESTS}),
latest AS ({LATEST_DOCUMENTS}),
v AS (SELECT r.*, lower(r.category) AS cat FROM dashboard_requests r WHERE request_id NOT IN (SELECT request_id FROM rej)),
pre AS (SELECT * FROM v WHERE cat = 'rfm' OR (from_date = '' AND to_date = '')),
cus AS (SELECT * FROM v WHERE NOT (cat = 'rfm' OR (from_date = '' AND to_date = ''))),
docs AS (SELECT DISTINCT surface, category, to_date, from_date, graph_type, process_date, json_file FROM chart_documents)
SELECT request_id, 'rejected' AS status, NULL::VARCHAR AS graph_type, NULL::DATE AS process_date, NULL::VARCHAR AS json_file
FROM rej
UNION ALL
SELECT pre.request_id, 'preset', l.graph_type, l.process_date, l.json_file FROM pre
LEFT JOIN latest l ON l.surface = pre.surface AND l.category = pre.cat
  AND (pre.cat = 'rfm' OR l.dt_range = pre.date_range)
UNION ALL
SELECT cus.request_id, CASE WHEN d.surface IS NULL THEN 'compute' ELSE 'cached' END, d.graph_type, d.process_date,
       d.json_file
FROM cus LEFT JOIN docs d ON d.surface = cus.surface AND d.category = cus.cat AND d.to_date = cus.to_date
  AND d.from_date = cus.from_date
"""

ORACLES.update({
    "geocodable_customers": GEOCODABLE_CUSTOMERS,
    "geocode_addresses": GEOCODE_ADDRESSES,
    "flag_customer_errors": FLAG_CUSTOMER_ERRORS,
    "build_customer_master": BUILD_CUSTOMER_MASTER,
    "serve_dashboard_requests": SERVE_DASHBOARD_REQUESTS,
})

PRODUCT_STYLES = f"""
WITH p AS (SELECT DISTINCT {SKU} AS sku, series_num FROM invoice_lines),
s AS (SELECT DISTINCT sku FROM p),
o AS (SELECT sku, row_number() OVER (ORDER BY sku COLLATE "C") AS i FROM s
      WHERE sku NOT IN ('Starter Deck', 'Booster A', 'Booster B')),
b AS (SELECT s.sku,
             CASE s.sku WHEN 'Starter Deck' THEN '#0068BD' WHEN 'Booster A' THEN '#101214' WHEN 'Booster B' THEN '#fa0729'
                  ELSE (['#00BD33', '#c5704b', '#BD009C', '#8B4513', '#8B8113'])[((o.i - 1) % 5) + 1] END AS base,
             CASE s.sku WHEN 'Starter Deck' THEN 1 WHEN 'Booster A' THEN 2 WHEN 'Booster B' THEN 3 ELSE 3 + o.i END AS stack
      FROM s LEFT JOIN o USING (sku)),
r AS (SELECT p.*, dense_rank() OVER (PARTITION BY sku ORDER BY TRY_CAST(series_num AS INTEGER) NULLS LAST, series_num) - 1 AS rk,
             count(*) OVER (PARTITION BY sku) AS n FROM p),
x AS (SELECT r.*, b.base, b.stack, CASE WHEN n >= 5 THEN 30 ELSE 50 END * rk AS add FROM r JOIN b USING (sku))
SELECT sku, series_num,
       CASE WHEN rk = 0 THEN base ELSE '#' || printf('%02x', least(('0x' || substr(base, 2, 2))::INTEGER + add, 255))
            || printf('%02x', least(('0x' || substr(base, 4, 2))::INTEGER + add, 255))
            || printf('%02x', least(('0x' || substr(base, 6, 2))::INTEGER + add, 255)) END AS color,
       stack::INTEGER AS stack
FROM x
"""

SCAN_SALES = "SELECT * FROM invoice_lines"

_LOAD_COLUMNS = """channel, sku, series_num, customer_id, customer_name, invoice_date, qty_mc, qty_packs, amount,
       amount_million, city, province, shop_type, customer_address, latitude, longitude,
       year(invoice_date)::INTEGER AS year, month(invoice_date)::INTEGER AS month,
       week(invoice_date)::INTEGER AS week_of_month, DATE '2022-01-10' AS system_date, file_name AS source_file,
       row AS source_row"""

_NOT_LOADED = """NOT EXISTS (SELECT 1 FROM invoice_lines h WHERE h.channel = b.channel
                 AND h.invoice_date IS NOT DISTINCT FROM b.invoice_date AND h.sku IS NOT DISTINCT FROM b.sku
                 AND h.series_num IS NOT DISTINCT FROM b.series_num AND h.amount IS NOT DISTINCT FROM b.amount
                 AND h.customer_name IS NOT DISTINCT FROM b.customer_name)"""

LOAD_DIRECT_REPORT = f"""
WITH e AS ({UNPIVOT_DIRECT_REPORT}),
n AS ({ENRICH_DIRECT_SALES}),
b AS (SELECT 'direct' AS channel, e.*, n.city, n.province, n.shop_type, n.customer_address, n.latitude, n.longitude
      FROM e JOIN n USING (file_name, row, col))
SELECT {_LOAD_COLUMNS} FROM b WHERE {_NOT_LOADED}
"""

LOAD_CHAIN_REPORT = f"""
WITH e AS ({UNPIVOT_CHAIN_REPORT}),
n AS ({ENRICH_CHAIN_SALES}),
b AS (SELECT 'chain' AS channel, e.*, NULL::VARCHAR AS customer_id, NULL::VARCHAR AS customer_address, n.city,
             n.province, n.shop_type, n.latitude, n.longitude
      FROM e JOIN n USING (file_name, row, col))
SELECT {_LOAD_COLUMNS} FROM b WHERE {_NOT_LOADED}
"""

ORACLES.update({
    "product_styles": PRODUCT_STYLES,
    "scan_sales": SCAN_SALES,
    "load_direct_report": LOAD_DIRECT_REPORT,
    "load_chain_report": LOAD_CHAIN_REPORT,
})

CLEAN_SALES_HISTORY = """
SELECT * EXCLUDE (first_load) FROM (
  SELECT *, min(system_date) OVER (PARTITION BY channel, invoice_date, sku, series_num, amount, customer_name)
         AS first_load
  FROM invoice_lines)
WHERE system_date IS NULL OR system_date = first_load
"""

ORACLES["clean_sales_history"] = CLEAN_SALES_HISTORY
