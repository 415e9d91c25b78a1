"""Plain SQL statements of what the reports return, for checking the jobs.

Each constant is a self-contained query over the four source tables,
registered under their own names (``brand1_weekly_stock``,
``brand1_prod_cost``, ``brand2_weekly_stock``, ``brand2_prod_cost``), written
in the portable SQL that DuckDB runs. They restate each report in the
straightforward staged form (cost, de-duplicate, filter, sum) so that a test
can compare the optimized Spark plans against them. The report date is the
scheduled one: the week of 2026-04-01 starts on Monday 2026-03-30.
"""

CURRENT_WEEK = "DATE '2026-03-30'"
PRIOR_YEAR_WEEK = "DATE '2025-03-31'"  # 364 days (52 weeks) earlier
PRIOR_WEEK = "DATE '2026-03-23'"  # 7 days earlier
PRIOR_QUARTER_WEEK = "DATE '2025-12-29'"  # 91 days (13 weeks) earlier


def _div0(a: str, b: str) -> str:
    return (
        f"CASE WHEN ({a}) IS NULL OR ({b}) IS NULL THEN NULL WHEN ({b}) = 0 THEN 0.0 "
        f"ELSE CAST(({a}) AS DOUBLE) / CAST(({b}) AS DOUBLE) END"
    )


def _typed_tables(brand: str = "brand") -> str:
    """Typed, source-tagged rows of both sources and their month-aligned costing."""
    return TYPED_TABLES_TEMPLATE.replace("{brand}", brand)


TYPED_TABLES_TEMPLATE = """
stock AS (
    SELECT 1 AS source, {brand} AS brand, sku, CAST(reporting_date AS TIMESTAMP) AS reporting_date, quantity,
           loaded_at
    FROM brand1_weekly_stock
    UNION ALL
    SELECT 2, {brand}, sku, CAST(reporting_date AS TIMESTAMP), quantity, loaded_at FROM brand2_weekly_stock
),
cost AS (
    SELECT 1 AS source, sku, CAST(month_start_date AS DATE) AS month_start_date, cost, loaded_at
    FROM brand1_prod_cost
    UNION ALL
    SELECT 2, sku, CAST(month_start_date AS DATE), cost, loaded_at FROM brand2_prod_cost
),
costed AS (
    SELECT s.source, s.brand, s.sku,
           CAST(s.reporting_date AS DATE) AS reporting_date,
           CAST(date_trunc('week', CAST(s.reporting_date AS DATE)) AS DATE) AS reporting_week,
           CAST(year(CAST(s.reporting_date AS DATE)) AS INTEGER) AS year,
           s.quantity AS available_stock, c.month_start_date AS cost_date, c.cost AS prod_cost
    FROM cost c
    JOIN stock s
      ON s.source = c.source AND s.sku = c.sku
     AND date_trunc('month', CAST(s.reporting_date AS DATE)) = date_trunc('month', c.month_start_date)
),
lines AS (
    SELECT DISTINCT brand, sku, available_stock, reporting_week, prod_cost, year FROM costed
),
valued AS (
    SELECT *, available_stock * prod_cost AS stock_value FROM lines
)
"""

TYPED_TABLES_SQL = _typed_tables()


def _growth(prior_week: str, tables: str | None = None) -> str:
    return f"""
WITH {tables or TYPED_TABLES_SQL},
pw_stock AS (
    SELECT brand, SUM(stock_value) AS inventory_pw_value FROM valued
    WHERE reporting_week = {CURRENT_WEEK} GROUP BY brand
),
py_stock AS (
    SELECT brand, SUM(stock_value) AS inventory_py_value FROM valued
    WHERE reporting_week = {prior_week} GROUP BY brand
),
cmp AS (
    SELECT pw.brand, py.inventory_py_value, pw.inventory_pw_value
    FROM pw_stock pw LEFT JOIN py_stock py ON pw.brand = py.brand
)
SELECT brand, FALSE AS is_total,
       CAST(inventory_py_value AS DECIMAL(35,4)) AS inventory_py_value,
       CAST(inventory_pw_value AS DECIMAL(35,4)) AS inventory_pw_value,
       {_div0('inventory_pw_value - inventory_py_value', 'inventory_py_value')} AS pw_py_percent
FROM cmp
UNION ALL
SELECT 'Total', TRUE,
       CAST(SUM(inventory_py_value) AS DECIMAL(35,4)),
       CAST(SUM(inventory_pw_value) AS DECIMAL(35,4)),
       {_div0('SUM(inventory_pw_value) - SUM(inventory_py_value)', 'SUM(inventory_py_value)')}
FROM cmp
GROUP BY 'Total'
"""


GROWTH_SUMMARY_SQL = _growth(PRIOR_YEAR_WEEK)
WEEK_OVER_WEEK_GROWTH_SQL = _growth(PRIOR_WEEK)
QUARTER_OVER_QUARTER_GROWTH_SQL = _growth(PRIOR_QUARTER_WEEK)

STOCK_GROWTH_SQL = f"""
SELECT brand, pw_py_percent AS "Stock Growth" FROM ({GROWTH_SUMMARY_SQL}) g
"""

GRAND_TOTAL_SQL = f"""
SELECT brand, inventory_py_value, inventory_pw_value, pw_py_percent FROM ({GROWTH_SUMMARY_SQL}) g WHERE is_total
"""

ROUNDED_REPORT_SQL = f"""
SELECT brand, ROUND(inventory_py_value, 0) AS "p/Y this week", ROUND(inventory_pw_value, 0) AS "On Current Week",
       pw_py_percent AS "Stock Growth"
FROM ({GROWTH_SUMMARY_SQL}) g
"""

SCAN_WEEKLY_STOCK_SQL = f"""
WITH {TYPED_TABLES_SQL}
SELECT source, brand, sku, reporting_date, quantity, loaded_at FROM stock
"""

SCAN_PRODUCT_COST_SQL = f"""
WITH {TYPED_TABLES_SQL}
SELECT source, sku, month_start_date, cost, loaded_at FROM cost
"""

CALENDAR_COLUMNS_SQL = f"""
WITH {TYPED_TABLES_SQL},
days AS (SELECT DISTINCT CAST(reporting_date AS DATE) AS reporting_date FROM stock WHERE reporting_date IS NOT NULL)
SELECT reporting_date,
       CAST(date_trunc('week', reporting_date) AS DATE) AS reporting_week,
       CAST(date_trunc('month', reporting_date) AS DATE) AS reporting_month,
       CAST(year(reporting_date) AS INTEGER) AS year,
       CAST(date_trunc('week', reporting_date) AS DATE) - 364 AS prior_year_week
FROM days
"""

MONTH_ALIGNED_JOIN_SQL = f"""
WITH {TYPED_TABLES_SQL}
SELECT source, sku, cost_date AS month_start_date, prod_cost AS cost, brand, reporting_date,
       available_stock AS quantity
FROM costed
"""

NEWEST_FIRST_STOCK_SQL = MONTH_ALIGNED_JOIN_SQL

COSTED_STOCK_SQL = f"""
WITH {TYPED_TABLES_SQL}
SELECT source, brand, reporting_week, sku, year, available_stock, cost_date, prod_cost FROM costed
"""

CURRENT_WEEK_FILTER_SQL = f"""
WITH {TYPED_TABLES_SQL}
SELECT source, brand, reporting_week, sku, year, available_stock, cost_date, prod_cost FROM costed
WHERE reporting_week = {CURRENT_WEEK}
"""

PRIOR_WEEK_FILTER_SQL = f"""
WITH {TYPED_TABLES_SQL}
SELECT source, brand, reporting_week, sku, year, available_stock, cost_date, prod_cost FROM costed
WHERE reporting_week = {PRIOR_YEAR_WEEK}
"""

SKU_VALUATION_SQL = f"""
WITH {TYPED_TABLES_SQL}
SELECT brand, sku, available_stock, reporting_week, prod_cost, year,
       CAST(stock_value AS DECIMAL(25,4)) AS stock_value
FROM valued WHERE reporting_week IN ({CURRENT_WEEK}, {PRIOR_YEAR_WEEK})
"""

BRAND_VALUATION_SQL = f"""
WITH {TYPED_TABLES_SQL}
SELECT brand, reporting_week, CAST(SUM(stock_value) AS DECIMAL(35,4)) AS inventory_value
FROM valued WHERE reporting_week IN ({CURRENT_WEEK}, {PRIOR_YEAR_WEEK})
GROUP BY brand, reporting_week
"""

PERIOD_COMPARISON_SQL = f"""
WITH {TYPED_TABLES_SQL},
pw AS (SELECT brand, SUM(stock_value) AS v FROM valued WHERE reporting_week = {CURRENT_WEEK} GROUP BY brand),
py AS (SELECT brand, SUM(stock_value) AS v FROM valued WHERE reporting_week = {PRIOR_YEAR_WEEK} GROUP BY brand)
SELECT pw.brand, CAST(py.v AS DECIMAL(35,4)) AS inventory_py_value, CAST(pw.v AS DECIMAL(35,4)) AS inventory_pw_value,
       {_div0('pw.v', 'py.v')} AS pw_py_stock,
       {_div0('pw.v - py.v', 'py.v')} AS pw_py_percent
FROM pw LEFT JOIN py ON pw.brand = py.brand
"""

GROWTH_ALL_BRANDS_SQL = f"""
WITH {TYPED_TABLES_SQL},
pw AS (SELECT brand, SUM(stock_value) AS v FROM valued WHERE reporting_week = {CURRENT_WEEK} GROUP BY brand),
py AS (SELECT brand, SUM(stock_value) AS v FROM valued WHERE reporting_week = {PRIOR_YEAR_WEEK} GROUP BY brand),
both_weeks AS (
    SELECT COALESCE(pw.brand, py.brand) AS brand, py.v AS py_v, pw.v AS pw_v
    FROM pw FULL OUTER JOIN py ON pw.brand IS NOT DISTINCT FROM py.brand
)
SELECT brand, FALSE AS is_total, CAST(py_v AS DECIMAL(35,4)) AS inventory_py_value,
       CAST(pw_v AS DECIMAL(35,4)) AS inventory_pw_value, {_div0('pw_v - py_v', 'py_v')} AS pw_py_percent
FROM both_weeks
UNION ALL
SELECT 'Total', TRUE, CAST(SUM(py_v) AS DECIMAL(35,4)), CAST(SUM(pw_v) AS DECIMAL(35,4)),
       {_div0('SUM(pw_v) - SUM(py_v)', 'SUM(py_v)')}
FROM both_weeks GROUP BY 'Total'
"""

SOURCE_GROWTH_SQL = f"""
WITH {TYPED_TABLES_SQL},
src_lines AS (
    SELECT DISTINCT source, brand, sku, available_stock, reporting_week, prod_cost, year FROM costed
),
pw AS (SELECT source, SUM(available_stock * prod_cost) AS v, COUNT(*) AS n FROM src_lines
       WHERE reporting_week = {CURRENT_WEEK} GROUP BY source),
py AS (SELECT source, SUM(available_stock * prod_cost) AS v FROM src_lines
       WHERE reporting_week = {PRIOR_YEAR_WEEK} GROUP BY source)
SELECT pw.source, CAST(py.v AS DECIMAL(35,4)) AS inventory_py_value, CAST(pw.v AS DECIMAL(35,4)) AS inventory_pw_value,
       {_div0('pw.v - py.v', 'py.v')} AS growth
FROM pw LEFT JOIN py ON pw.source = py.source
"""

SKU_YOY_GROWTH_SQL = f"""
WITH {TYPED_TABLES_SQL},
cur AS (SELECT brand, sku, SUM(stock_value) AS v FROM valued WHERE reporting_week = {CURRENT_WEEK} GROUP BY brand, sku),
pri AS (SELECT brand, sku, SUM(stock_value) AS v FROM valued WHERE reporting_week = {PRIOR_YEAR_WEEK} GROUP BY brand, sku),
brand_cur AS (SELECT DISTINCT brand FROM cur),
brand_pri AS (SELECT brand, SUM(stock_value) AS v FROM valued WHERE reporting_week = {PRIOR_YEAR_WEEK} GROUP BY brand),
brand_prior AS (SELECT b.brand, p.v FROM brand_cur b LEFT JOIN brand_pri p ON b.brand = p.brand),
per_sku AS (
    SELECT cur.brand, cur.sku, pri.v AS py_v, cur.v AS pw_v
    FROM cur LEFT JOIN pri ON cur.brand = pri.brand AND cur.sku = pri.sku
)
SELECT s.brand, s.sku, CAST(s.py_v AS DECIMAL(35,4)) AS sku_py_value, CAST(s.pw_v AS DECIMAL(35,4)) AS sku_pw_value,
       CAST(s.pw_v - s.py_v AS DECIMAL(35,4)) AS value_change,
       {_div0('s.pw_v - s.py_v', 'bp.v')} AS share_of_brand_prior
FROM per_sku s LEFT JOIN brand_prior bp ON s.brand = bp.brand
"""

BRAND_GROWTH_RANK_SQL = f"""
SELECT brand, pw_py_percent AS growth,
       CAST(CASE WHEN pw_py_percent IS NULL THEN NULL
            ELSE RANK() OVER (ORDER BY pw_py_percent DESC NULLS LAST) END AS INTEGER) AS growth_rank
FROM ({GROWTH_SUMMARY_SQL}) g WHERE NOT is_total
"""

NEW_AND_DISCONTINUED_BRANDS_SQL = f"""
WITH {TYPED_TABLES_SQL},
pw AS (SELECT brand, SUM(stock_value) AS v FROM valued WHERE reporting_week = {CURRENT_WEEK} AND brand IS NOT NULL GROUP BY brand),
py AS (SELECT brand, SUM(stock_value) AS v FROM valued WHERE reporting_week = {PRIOR_YEAR_WEEK} AND brand IS NOT NULL GROUP BY brand)
SELECT brand, 'new' AS status, CAST(v AS DECIMAL(35,4)) AS inventory_value FROM pw
WHERE brand NOT IN (SELECT brand FROM py)
UNION ALL
SELECT brand, 'discontinued', CAST(v AS DECIMAL(35,4)) FROM py
WHERE brand NOT IN (SELECT brand FROM pw)
"""

BRAND_VALUE_SHARE_SQL = f"""
WITH {TYPED_TABLES_SQL},
b AS (SELECT brand, SUM(stock_value) AS v FROM valued WHERE reporting_week = {CURRENT_WEEK} GROUP BY brand)
SELECT brand, CAST(v AS DECIMAL(35,4)) AS inventory_value,
       {_div0('v', '(SELECT SUM(v) FROM b)')} AS share
FROM b
"""

TOP_SKUS_BY_VALUE_SQL = f"""
WITH {TYPED_TABLES_SQL},
s AS (SELECT brand, sku, SUM(stock_value) AS v FROM valued WHERE reporting_week = {CURRENT_WEEK} GROUP BY brand, sku),
r AS (SELECT brand, sku, v, ROW_NUMBER() OVER (PARTITION BY brand ORDER BY v DESC, sku ASC) AS value_rank
      FROM s WHERE v IS NOT NULL)
SELECT brand, CAST(value_rank AS INTEGER) AS value_rank, sku, CAST(v AS DECIMAL(35,4)) AS sku_value
FROM r WHERE value_rank <= 10
"""

ABC_CLASSIFICATION_SQL = f"""
WITH {TYPED_TABLES_SQL},
s AS (SELECT brand, sku, SUM(stock_value) AS v FROM valued WHERE reporting_week = {CURRENT_WEEK} GROUP BY brand, sku),
t AS (SELECT brand, sku, v, SUM(v) OVER (PARTITION BY brand) AS total,
             SUM(v) OVER (PARTITION BY brand ORDER BY v DESC, sku ASC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
      FROM s WHERE v IS NOT NULL)
SELECT brand, sku, CAST(v AS DECIMAL(35,4)) AS sku_value,
       CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CASE WHEN CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) - CAST(v AS DOUBLE) / CAST(total AS DOUBLE) < 0.8 THEN 'A'
            WHEN CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) - CAST(v AS DOUBLE) / CAST(total AS DOUBLE) < 0.95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM t WHERE total > 0
"""

VALUE_ROLLUP_SOURCE_BRAND_SQL = f"""
WITH {TYPED_TABLES_SQL},
src_lines AS (
    SELECT DISTINCT source, brand, sku, available_stock, reporting_week, prod_cost, year FROM costed
    WHERE reporting_week = {CURRENT_WEEK}
)
SELECT 'source_brand' AS level, source, brand, CAST(SUM(available_stock * prod_cost) AS DECIMAL(35,4)) AS inventory_value
FROM src_lines GROUP BY source, brand
UNION ALL
SELECT 'source', source, NULL, CAST(SUM(available_stock * prod_cost) AS DECIMAL(35,4)) FROM src_lines GROUP BY source
UNION ALL
SELECT 'all', NULL, NULL, CAST(SUM(available_stock * prod_cost) AS DECIMAL(35,4)) FROM src_lines GROUP BY 'all'
"""

WEEKLY_BRAND_VALUATION_SQL = f"""
WITH {TYPED_TABLES_SQL}
SELECT brand, reporting_week, CAST(SUM(stock_value) AS DECIMAL(35,4)) AS inventory_value
FROM valued GROUP BY brand, reporting_week
"""

WEEKLY_TOTAL_VALUATION_SQL = f"""
WITH {TYPED_TABLES_SQL}
SELECT reporting_week, CAST(SUM(stock_value) AS DECIMAL(35,4)) AS total_value, COUNT(DISTINCT brand) AS brands
FROM valued GROUP BY reporting_week
"""

WEEKLY_BRAND_UNITS_SQL = f"""
WITH {TYPED_TABLES_SQL}
SELECT brand, reporting_week, CAST(SUM(available_stock) AS DECIMAL(22,2)) AS units, COUNT(DISTINCT sku) AS skus
FROM lines GROUP BY brand, reporting_week
"""

BRAND_SKU_COUNT_BY_WEEK_SQL = f"""
WITH {TYPED_TABLES_SQL}
SELECT brand, reporting_week, COUNT(DISTINCT sku) AS sku_count FROM costed GROUP BY brand, reporting_week
"""

BRAND_VALUE_MOVING_AVERAGE_SQL = f"""
WITH {TYPED_TABLES_SQL},
w AS (SELECT brand, reporting_week, SUM(stock_value) AS v FROM valued GROUP BY brand, reporting_week)
SELECT a.brand, a.reporting_week, CAST(a.v AS DECIMAL(35,4)) AS inventory_value,
       (SELECT AVG(CAST(b.v AS DOUBLE)) FROM w b
        WHERE b.brand IS NOT DISTINCT FROM a.brand
          AND b.reporting_week BETWEEN a.reporting_week - 21 AND a.reporting_week) AS moving_avg_4w
FROM w a
"""

BRAND_MONTH_END_VALUE_SQL = f"""
WITH {TYPED_TABLES_SQL},
w AS (SELECT brand, reporting_week, SUM(stock_value) AS v FROM valued GROUP BY brand, reporting_week)
SELECT brand, CAST(date_trunc('month', reporting_week) AS DATE) AS month, reporting_week,
       CAST(v AS DECIMAL(35,4)) AS inventory_value
FROM w WHERE month(reporting_week + 7) <> month(reporting_week)
"""

CARRIED_COST_VALUATION_SQL = f"""
WITH {TYPED_TABLES_SQL},
s AS (SELECT *, CAST(date_trunc('month', CAST(reporting_date AS DATE)) AS DATE) AS m FROM stock
      WHERE sku IS NOT NULL AND reporting_date IS NOT NULL),
c AS (SELECT *, CAST(date_trunc('month', month_start_date) AS DATE) AS m FROM cost
      WHERE sku IS NOT NULL AND month_start_date IS NOT NULL),
pick AS (
    SELECT DISTINCT s.source, s.sku, s.m,
           (SELECT MAX(c.m) FROM c WHERE c.source = s.source AND c.sku = s.sku AND c.m <= s.m) AS cm
    FROM s
),
carried AS (
    SELECT DISTINCT s.brand, s.sku, s.quantity AS available_stock,
           CAST(date_trunc('week', CAST(s.reporting_date AS DATE)) AS DATE) AS reporting_week,
           c.cost AS prod_cost, CAST(year(CAST(s.reporting_date AS DATE)) AS INTEGER) AS year
    FROM s JOIN pick p ON s.source = p.source AND s.sku = p.sku AND s.m = p.m
    JOIN c ON c.source = p.source AND c.sku = p.sku AND c.m = p.cm
)
SELECT brand, reporting_week, CAST(SUM(available_stock * prod_cost) AS DECIMAL(35,4)) AS inventory_value
FROM carried GROUP BY brand, reporting_week
"""

LATEST_WEEKLY_SNAPSHOT_SQL = f"""
WITH {TYPED_TABLES_SQL},
s AS (SELECT *, CAST(date_trunc('week', CAST(reporting_date AS DATE)) AS DATE) AS reporting_week FROM stock
      WHERE sku IS NOT NULL AND reporting_date IS NOT NULL),
r AS (SELECT *, COUNT(*) OVER (PARTITION BY source, sku, reporting_week) AS rows_in_week,
             ROW_NUMBER() OVER (PARTITION BY source, sku, reporting_week
                                ORDER BY reporting_date DESC, loaded_at DESC, quantity DESC NULLS LAST,
                                         brand ASC NULLS LAST) AS rn
      FROM s)
SELECT source, sku, reporting_week, brand, reporting_date, quantity, loaded_at, rows_in_week FROM r WHERE rn = 1
"""

LATEST_SNAPSHOT_GROWTH_SQL = f"""
WITH {TYPED_TABLES_SQL},
s AS (SELECT *, CAST(date_trunc('week', CAST(reporting_date AS DATE)) AS DATE) AS reporting_week FROM stock
      WHERE sku IS NOT NULL AND reporting_date IS NOT NULL),
snap AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY source, sku, reporting_week
                                     ORDER BY reporting_date DESC, loaded_at DESC, quantity DESC NULLS LAST,
                                              brand ASC NULLS LAST) AS rn
        FROM s) x WHERE rn = 1
),
c AS (
    SELECT * FROM (
        SELECT source, sku, CAST(date_trunc('month', month_start_date) AS DATE) AS m, cost,
               ROW_NUMBER() OVER (PARTITION BY source, sku, date_trunc('month', month_start_date)
                                  ORDER BY loaded_at DESC, cost DESC NULLS LAST) AS rn
        FROM cost WHERE sku IS NOT NULL AND month_start_date IS NOT NULL) y WHERE rn = 1
),
v AS (
    SELECT snap.brand, snap.reporting_week, snap.quantity * c.cost AS stock_value
    FROM snap JOIN c ON snap.source = c.source AND snap.sku = c.sku
     AND CAST(date_trunc('month', CAST(snap.reporting_date AS DATE)) AS DATE) = c.m
),
pw AS (SELECT brand, SUM(stock_value) AS v FROM v WHERE reporting_week = {CURRENT_WEEK} GROUP BY brand),
py AS (SELECT brand, SUM(stock_value) AS v FROM v WHERE reporting_week = {PRIOR_YEAR_WEEK} GROUP BY brand),
cmp AS (SELECT pw.brand, py.v AS py_v, pw.v AS pw_v FROM pw LEFT JOIN py ON pw.brand = py.brand)
SELECT brand, FALSE AS is_total, CAST(py_v AS DECIMAL(35,4)) AS inventory_py_value,
       CAST(pw_v AS DECIMAL(35,4)) AS inventory_pw_value, {_div0('pw_v - py_v', 'py_v')} AS pw_py_percent
FROM cmp
UNION ALL
SELECT 'Total', TRUE, CAST(SUM(py_v) AS DECIMAL(35,4)), CAST(SUM(pw_v) AS DECIMAL(35,4)),
       {_div0('SUM(pw_v) - SUM(py_v)', 'SUM(py_v)')}
FROM cmp GROUP BY 'Total'
"""

UNCOSTED_STOCK_SQL = f"""
WITH {TYPED_TABLES_SQL}
SELECT s.source, s.brand, s.sku, CAST(s.reporting_date AS DATE) AS reporting_date,
       CAST(date_trunc('month', CAST(s.reporting_date AS DATE)) AS DATE) AS cost_month, s.quantity
FROM stock s
WHERE s.sku IS NOT NULL AND s.reporting_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cost c WHERE c.source = s.source AND c.sku = s.sku
                  AND date_trunc('month', c.month_start_date) = date_trunc('month', CAST(s.reporting_date AS DATE)))
"""

UNMATCHED_COSTS_SQL = f"""
WITH {TYPED_TABLES_SQL}
SELECT c.source, c.sku, c.month_start_date, c.cost FROM cost c
WHERE NOT EXISTS (SELECT 1 FROM stock s WHERE s.source = c.source AND s.sku = c.sku
                  AND date_trunc('month', CAST(s.reporting_date AS DATE)) = date_trunc('month', c.month_start_date))
"""

COST_COVERAGE_BY_MONTH_SQL = f"""
WITH {TYPED_TABLES_SQL},
s AS (
    SELECT s.source, CAST(date_trunc('month', CAST(s.reporting_date AS DATE)) AS DATE) AS stock_month,
           EXISTS (SELECT 1 FROM cost c WHERE c.source = s.source AND c.sku = s.sku
                   AND date_trunc('month', c.month_start_date) = date_trunc('month', CAST(s.reporting_date AS DATE))) AS has_cost
    FROM stock s WHERE s.sku IS NOT NULL AND s.reporting_date IS NOT NULL
)
SELECT source, stock_month, COUNT(*) AS stock_rows, COUNT(*) FILTER (WHERE has_cost) AS costed_rows,
       CAST(COUNT(*) FILTER (WHERE has_cost) AS DOUBLE) / COUNT(*) AS coverage
FROM s GROUP BY source, stock_month
"""

CROSS_SOURCE_PRICE_GAP_SQL = f"""
WITH {TYPED_TABLES_SQL},
c AS (SELECT source, sku, CAST(date_trunc('month', month_start_date) AS DATE) AS cost_month, cost FROM cost
      WHERE sku IS NOT NULL AND month_start_date IS NOT NULL AND cost IS NOT NULL),
a AS (SELECT sku, cost_month, MIN(cost) AS mn, MAX(cost) AS mx, COUNT(DISTINCT cost) AS nd FROM c WHERE source = 1 GROUP BY ALL),
b AS (SELECT sku, cost_month, MIN(cost) AS mn, MAX(cost) AS mx, COUNT(DISTINCT cost) AS nd FROM c WHERE source = 2 GROUP BY ALL)
SELECT a.sku, a.cost_month, a.mn AS s1_min_cost, a.mx AS s1_max_cost, b.mn AS s2_min_cost, b.mx AS s2_max_cost,
       (a.nd = 1 AND b.nd = 1 AND a.mn = b.mn) AS same_price
FROM a JOIN b ON a.sku = b.sku AND a.cost_month = b.cost_month
"""

RESTATED_COSTS_SQL = f"""
WITH {TYPED_TABLES_SQL}
SELECT source, sku, CAST(date_trunc('month', month_start_date) AS DATE) AS cost_month,
       COUNT(DISTINCT cost) AS distinct_costs, MIN(cost) AS min_cost, MAX(cost) AS max_cost, COUNT(*) AS cost_rows
FROM cost WHERE sku IS NOT NULL AND month_start_date IS NOT NULL
GROUP BY ALL HAVING COUNT(DISTINCT cost) >= 2
"""

SKU_COST_HISTORY_SQL = f"""
WITH {TYPED_TABLES_SQL},
m AS (SELECT source, sku, CAST(date_trunc('month', month_start_date) AS DATE) AS cost_month,
             MIN(cost) AS min_cost, MAX(cost) AS max_cost
      FROM cost WHERE sku IS NOT NULL AND month_start_date IS NOT NULL AND cost IS NOT NULL GROUP BY ALL)
SELECT a.source, a.sku, a.cost_month, a.min_cost, a.max_cost,
       CAST(a.max_cost - p.max_cost AS DECIMAL(13,2)) AS change_vs_prev_month
FROM m a LEFT JOIN m p ON p.source = a.source AND p.sku = a.sku
 AND p.cost_month = CAST(a.cost_month - INTERVAL 1 MONTH AS DATE)
"""

DUPLICATE_SNAPSHOTS_SQL = f"""
WITH {TYPED_TABLES_SQL}
SELECT source, brand, sku, reporting_date, quantity, loaded_at, COUNT(*) AS copies
FROM stock GROUP BY ALL HAVING COUNT(*) >= 2
"""

STOCK_DATE_COVERAGE_SQL = f"""
WITH {TYPED_TABLES_SQL},
w AS (SELECT source, brand, CAST(date_trunc('week', CAST(reporting_date AS DATE)) AS DATE) AS wk, loaded_at
      FROM stock WHERE reporting_date IS NOT NULL)
SELECT source, brand, MIN(wk) AS first_week, MAX(wk) AS last_week, COUNT(DISTINCT wk) AS weeks_present,
       CAST((MAX(wk) - MIN(wk)) / 7 + 1 - COUNT(DISTINCT wk) AS BIGINT) AS missing_weeks,
       MAX(loaded_at) AS last_loaded_at
FROM w GROUP BY source, brand
"""

LATE_SNAPSHOTS_SQL = f"""
WITH {TYPED_TABLES_SQL}
SELECT source, brand, sku, reporting_date, loaded_at, quantity,
       CAST(floor(epoch(loaded_at - reporting_date) / 86400) AS INTEGER) AS delay_days
FROM stock WHERE reporting_date IS NOT NULL AND loaded_at > reporting_date + INTERVAL 7 DAY
"""

NEGATIVE_STOCK_SQL = f"""
WITH {TYPED_TABLES_SQL}
SELECT source, brand, CAST(date_trunc('week', CAST(reporting_date AS DATE)) AS DATE) AS reporting_week,
       COUNT(*) AS negative_rows, CAST(SUM(quantity) AS DECIMAL(22,2)) AS negative_units
FROM stock WHERE reporting_date IS NOT NULL AND quantity < 0 GROUP BY ALL
"""

SKU_LIFECYCLE_SQL = f"""
WITH {TYPED_TABLES_SQL},
s AS (SELECT source, sku, CAST(reporting_date AS DATE) AS d, quantity FROM stock
      WHERE sku IS NOT NULL AND reporting_date IS NOT NULL),
agg AS (SELECT source, sku, MIN(d) AS first_date, MAX(d) AS last_date,
               COUNT(DISTINCT date_trunc('week', d)) AS active_weeks FROM s GROUP BY source, sku)
SELECT a.source, a.sku, a.first_date, a.last_date, a.active_weeks,
       (SELECT MAX(quantity) FROM s WHERE s.source = a.source AND s.sku = a.sku AND s.d = a.last_date) AS last_quantity
FROM agg a
"""


STOCK_QUARANTINE_SQL = """
WITH raw AS (
    SELECT 1 AS source, brand, sku, strftime(reporting_date, '%Y-%m-%d %H:%M:%S') AS reporting_date,
           reporting_date IS NULL AS no_date, FALSE AS bad_date, quantity, loaded_at
    FROM brand1_weekly_stock
    UNION ALL
    SELECT 2, brand, sku, reporting_date, reporting_date IS NULL,
           NOT regexp_matches(reporting_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
           OR try_cast(reporting_date AS TIMESTAMP) IS NULL,
           quantity, loaded_at
    FROM brand2_weekly_stock
)
SELECT source, brand, sku, reporting_date, quantity, loaded_at,
       CASE WHEN sku IS NULL THEN 'null_sku' WHEN no_date THEN 'null_date' ELSE 'bad_date' END AS reason
FROM raw WHERE sku IS NULL OR no_date OR bad_date
"""

COST_QUARANTINE_SQL = """
WITH raw AS (
    SELECT 1 AS source, sku, strftime(month_start_date, '%Y-%m-%d') AS month_start_date,
           month_start_date IS NULL AS no_month, FALSE AS bad_month, cost, loaded_at
    FROM brand1_prod_cost
    UNION ALL
    SELECT 2, sku, month_start_date, month_start_date IS NULL,
           NOT regexp_matches(month_start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
           OR try_cast(month_start_date AS DATE) IS NULL,
           cost, loaded_at
    FROM brand2_prod_cost
)
SELECT source, sku, month_start_date, cost, loaded_at,
       CASE WHEN sku IS NULL THEN 'null_sku' WHEN no_month THEN 'null_month' ELSE 'bad_month' END AS reason
FROM raw WHERE sku IS NULL OR no_month OR bad_month
"""

STOCK_SNAPSHOT_MERGE_SQL = f"""
WITH {TYPED_TABLES_SQL}
SELECT source, brand, sku, reporting_date, quantity, MIN(loaded_at) AS first_loaded_at, COUNT(*) AS copies
FROM stock WHERE sku IS NOT NULL AND reporting_date IS NOT NULL
GROUP BY source, brand, sku, reporting_date, quantity
"""

COST_MERGE_SQL = f"""
WITH {TYPED_TABLES_SQL}
SELECT source, sku, CAST(date_trunc('month', month_start_date) AS DATE) AS cost_month, cost,
       MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
FROM cost WHERE sku IS NOT NULL AND month_start_date IS NOT NULL
GROUP BY ALL
"""


def _report_of_week(week: str) -> str:
    prior = f"({week} - 364)"
    return f"""
SELECT {week} AS report_week, brand, is_total, inventory_py_value, inventory_pw_value, pw_py_percent AS stock_growth
FROM ({_growth(prior).replace(CURRENT_WEEK, week)}) g
"""


PUBLISH_GROWTH_REPORT_SQL = (
    _report_of_week("DATE '2026-03-02'") + " UNION ALL " + _report_of_week(CURRENT_WEEK)
)

GROWTH_REPORT_BACKFILL_SQL = f"""
WITH {TYPED_TABLES_SQL},
bw AS (SELECT brand, reporting_week, SUM(stock_value) AS v FROM valued GROUP BY brand, reporting_week),
cmp AS (
    SELECT c.reporting_week AS report_week, c.brand, p.v AS py_v, c.v AS pw_v
    FROM bw c LEFT JOIN bw p ON p.brand = c.brand AND p.reporting_week = c.reporting_week - 364
)
SELECT report_week, brand, FALSE AS is_total, CAST(py_v AS DECIMAL(35,4)) AS inventory_py_value,
       CAST(pw_v AS DECIMAL(35,4)) AS inventory_pw_value, {_div0('pw_v - py_v', 'py_v')} AS stock_growth
FROM cmp
UNION ALL
SELECT report_week, 'Total', TRUE, CAST(SUM(py_v) AS DECIMAL(35,4)), CAST(SUM(pw_v) AS DECIMAL(35,4)),
       {_div0('SUM(pw_v) - SUM(py_v)', 'SUM(py_v)')}
FROM cmp GROUP BY report_week
"""

STREAM_COSTED_STOCK_SQL = COSTED_STOCK_SQL
STREAM_STOCK_VALIDATION_SQL = STOCK_QUARANTINE_SQL
STREAM_BRAND_WEEK_VALUE_SQL = WEEKLY_BRAND_VALUATION_SQL


# Brand spellings merged by key: trimmed, NFC-normalized, lower-cased.
BRAND_KEY_GROWTH_SQL = _growth(PRIOR_YEAR_WEEK, _typed_tables("lower(nfc_normalize(trim(brand)))"))

RESTATEMENT_IMPACT_SQL = f"""
WITH {TYPED_TABLES_SQL},
reported AS (SELECT brand, reporting_week, SUM(stock_value) AS v FROM valued GROUP BY brand, reporting_week),
s AS (SELECT *, CAST(date_trunc('week', CAST(reporting_date AS DATE)) AS DATE) AS reporting_week FROM stock
      WHERE sku IS NOT NULL AND reporting_date IS NOT NULL),
snap AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY source, sku, reporting_week
                                     ORDER BY reporting_date DESC, loaded_at DESC, quantity DESC NULLS LAST,
                                              brand ASC NULLS LAST) AS rn
        FROM s) x WHERE rn = 1
),
c AS (
    SELECT * FROM (
        SELECT source, sku, CAST(date_trunc('month', month_start_date) AS DATE) AS m, cost,
               ROW_NUMBER() OVER (PARTITION BY source, sku, date_trunc('month', month_start_date)
                                  ORDER BY loaded_at DESC, cost DESC NULLS LAST) AS rn
        FROM cost WHERE sku IS NOT NULL AND month_start_date IS NOT NULL) y WHERE rn = 1
),
latest AS (
    SELECT snap.brand, snap.reporting_week, SUM(snap.quantity * c.cost) AS v
    FROM snap JOIN c ON snap.source = c.source AND snap.sku = c.sku
     AND CAST(date_trunc('month', CAST(snap.reporting_date AS DATE)) AS DATE) = c.m
    GROUP BY snap.brand, snap.reporting_week
)
SELECT COALESCE(r.brand, l.brand) AS brand, COALESCE(r.reporting_week, l.reporting_week) AS reporting_week,
       CAST(r.v AS DECIMAL(35,4)) AS reported_value, CAST(l.v AS DECIMAL(35,4)) AS latest_value,
       CAST(r.v - l.v AS DECIMAL(35,4)) AS restatement_effect
FROM reported r FULL OUTER JOIN latest l
  ON r.brand IS NOT DISTINCT FROM l.brand AND r.reporting_week = l.reporting_week
"""

PRODUCT_BRANDS_SQL = f"""
WITH {TYPED_TABLES_SQL},
keyed AS (SELECT source, sku, brand, lower(nfc_normalize(trim(brand))) AS k FROM stock),
usual AS (
    SELECT k, arg_min(brand, (-n, brand)) AS brand
    FROM (SELECT k, brand, COUNT(*) AS n FROM keyed WHERE k IS NOT NULL GROUP BY k, brand) GROUP BY k
),
chosen AS (
    SELECT source, sku, arg_min(k, (-n, k)) AS k
    FROM (SELECT source, sku, k, COUNT(*) AS n FROM keyed WHERE k IS NOT NULL AND sku IS NOT NULL GROUP BY source, sku, k)
    GROUP BY source, sku
)
SELECT s.source, s.sku, c.k AS brand_key, u.brand, COUNT(*) AS stock_rows,
       COUNT(*) FILTER (WHERE u.brand IS NOT NULL AND s.brand IS DISTINCT FROM u.brand) AS repaired_rows
FROM keyed s LEFT JOIN chosen c ON s.source = c.source AND s.sku = c.sku LEFT JOIN usual u ON u.k = c.k
WHERE s.sku IS NOT NULL
GROUP BY s.source, s.sku, c.k, u.brand
"""

# Each unit on hand belongs to the newest receipts; a receipt keeps what newer ones leave uncovered.
STOCK_AGING_SQL = f"""
WITH snap AS ({LATEST_WEEKLY_SNAPSHOT_SQL}),
{TYPED_TABLES_SQL.strip()},
counts AS (SELECT *, GREATEST(quantity, 0) AS q FROM snap WHERE quantity IS NOT NULL AND reporting_week <= {CURRENT_WEEK}),
rises AS (SELECT *, q - COALESCE(LAG(q) OVER (PARTITION BY source, sku ORDER BY reporting_week), 0) AS rise FROM counts),
now AS (SELECT * FROM counts WHERE reporting_week = {CURRENT_WEEK} AND q > 0),
c AS (
    SELECT source, sku, CAST(date_trunc('month', month_start_date) AS DATE) AS m, cost,
           ROW_NUMBER() OVER (PARTITION BY source, sku, date_trunc('month', month_start_date)
                              ORDER BY loaded_at DESC, cost DESC NULLS LAST) AS rn
    FROM cost
),
kept AS (
    SELECT n.source, n.sku, r.reporting_week, n.brand, n.reporting_date, r.rise,
           n.q - COALESCE((SELECT SUM(x.rise) FROM rises x WHERE x.source = r.source AND x.sku = r.sku AND x.rise > 0
                           AND x.reporting_week > r.reporting_week), 0) AS uncovered
    FROM now n JOIN rises r ON r.source = n.source AND r.sku = n.sku AND r.rise > 0
)
SELECT k.source, k.sku, k.reporting_week AS received_week, k.brand,
       CAST(date_diff('day', k.reporting_week, {CURRENT_WEEK}) // 7 AS INTEGER) AS age_weeks,
       CAST(LEAST(rise, uncovered) AS DECIMAL(12,2)) AS units,
       CAST(LEAST(rise, uncovered) * c.cost AS DECIMAL(25,4)) AS stock_value
FROM kept k LEFT JOIN c ON c.source = k.source AND c.sku = k.sku AND c.rn = 1
 AND c.m = CAST(date_trunc('month', k.reporting_date) AS DATE)
WHERE uncovered > 0
"""

# Valuation lines with the moment the first count and cost giving them had both landed.
_KNOWN_LINES = f"""
{TYPED_TABLES_SQL.strip()},
known AS (
    SELECT s.brand, s.sku, s.quantity, CAST(date_trunc('week', s.reporting_date) AS DATE) AS w, year(s.reporting_date) AS y, c.cost,
           s.quantity * c.cost AS v, MIN(GREATEST(s.loaded_at, c.loaded_at)) AS known_at
    FROM stock s JOIN cost c ON s.source = c.source AND s.sku = c.sku
     AND date_trunc('month', s.reporting_date) = date_trunc('month', c.month_start_date)
    GROUP BY ALL
)"""

REPORT_REVISIONS_SQL = f"""
WITH {_KNOWN_LINES},
final_pw AS (SELECT w, brand, SUM(v) AS v FROM known GROUP BY ALL),
first_pw AS (SELECT w, brand, SUM(v) AS v FROM known WHERE known_at < w + INTERVAL 7 DAYS GROUP BY ALL),
first_py AS (SELECT w + 364 AS w, brand, SUM(v) AS v FROM known WHERE known_at < w + INTERVAL 371 DAYS GROUP BY ALL),
today AS (SELECT a.w, a.brand, a.v AS pw, b.v AS py FROM final_pw a LEFT JOIN final_pw b ON b.brand = a.brand AND b.w = a.w - 364),
early AS (SELECT a.w, a.brand, a.v AS pw, b.v AS py FROM first_pw a LEFT JOIN first_py b ON b.brand = a.brand AND b.w = a.w),
today_rows AS (SELECT w, brand, FALSE AS t, pw, py FROM today UNION ALL SELECT w, 'Total', TRUE, SUM(pw), SUM(py) FROM today GROUP BY w),
early_rows AS (SELECT w, brand, FALSE AS t, pw, py FROM early UNION ALL SELECT w, 'Total', TRUE, SUM(pw), SUM(py) FROM early GROUP BY w)
SELECT n.w AS report_week, n.brand, n.t AS is_total, CAST(e.pw AS DECIMAL(35,4)) AS first_value, CAST(n.pw AS DECIMAL(35,4)) AS final_value,
       {_div0('e.pw - e.py', 'e.py')} AS first_growth, {_div0('n.pw - n.py', 'n.py')} AS final_growth
FROM today_rows n LEFT JOIN early_rows e ON e.w = n.w AND e.brand IS NOT DISTINCT FROM n.brand AND e.t = n.t
"""

# The whole history after every landing month; a row's last change is the latest month after which it differs.
GROWTH_HISTORY_REFRESH_SQL = f"""
WITH {_KNOWN_LINES},
months AS (
    SELECT DISTINCT CAST(date_trunc('month', loaded_at) AS DATE) AS m FROM (SELECT loaded_at FROM stock UNION ALL SELECT loaded_at FROM cost)
),
bw AS (SELECT m, w, brand, SUM(v) AS v FROM known JOIN months ON date_trunc('month', known_at) <= m GROUP BY ALL),
cmp AS (SELECT a.m, a.w, a.brand, b.v AS py, a.v AS pw FROM bw a LEFT JOIN bw b ON b.m = a.m AND b.brand = a.brand AND b.w = a.w - 364),
r AS (SELECT m, w, brand, FALSE AS t, py, pw FROM cmp UNION ALL SELECT m, w, 'Total', TRUE, SUM(py), SUM(pw) FROM cmp GROUP BY m, w),
steps AS (
    SELECT *, ROW_NUMBER() OVER o = 1 OR py IS DISTINCT FROM LAG(py) OVER o OR pw IS DISTINCT FROM LAG(pw) OVER o AS changed
    FROM r WINDOW o AS (PARTITION BY w, brand, t ORDER BY m)
)
SELECT w AS report_week, brand, t AS is_total, CAST(arg_max((py,), m)[1] AS DECIMAL(35,4)) AS inventory_py_value,
       CAST(arg_max((pw,), m)[1] AS DECIMAL(35,4)) AS inventory_pw_value,
       {_div0('arg_max((pw,), m)[1] - arg_max((py,), m)[1]', 'arg_max((py,), m)[1]')} AS stock_growth,
       MAX(m) FILTER (WHERE changed) AS last_changed
FROM steps GROUP BY w, brand, t
"""

_LANDED = "loaded_at < TIMESTAMP '2025-11-01' OR loaded_at >= TIMESTAMP '2025-12-01'"

# The brand-week values without anything that landed in November 2025.
WITHDRAW_LOAD_SQL = f"""
WITH {TYPED_TABLES_SQL},
left_lines AS (
    SELECT DISTINCT s.brand, s.sku, s.quantity, c.cost, year(s.reporting_date) AS year,
           CAST(date_trunc('week', CAST(s.reporting_date AS DATE)) AS DATE) AS reporting_week
    FROM (SELECT * FROM stock WHERE {_LANDED}) s
    JOIN (SELECT * FROM cost WHERE {_LANDED}) c
      ON s.source = c.source AND s.sku = c.sku
     AND date_trunc('month', CAST(s.reporting_date AS DATE)) = date_trunc('month', c.month_start_date)
)
SELECT brand, reporting_week, CAST(SUM(quantity * cost) AS DECIMAL(35,4)) AS inventory_value, COUNT(*) AS lines
FROM left_lines GROUP BY brand, reporting_week
"""

_ATTRIBUTES = ("source", "brand", "sku", "cost_band", "presence")

# Every combination of attributes over all lines; one left open must differ between lines or be missing in some.
GROWTH_DRIVERS_SQL = f"""
WITH {TYPED_TABLES_SQL},
l AS (
    SELECT *, available_stock * prod_cost AS v, reporting_week = {CURRENT_WEEK} AS now
    FROM (SELECT DISTINCT source, brand, sku, available_stock, reporting_week, prod_cost, year FROM costed
          WHERE reporting_week IN ({CURRENT_WEEK}, {PRIOR_YEAR_WEEK}))
    WHERE available_stock * prod_cost IS NOT NULL
),
a AS (
    SELECT source, brand, sku, v, now,
           CASE WHEN MAX(prod_cost) OVER p < 10 THEN 'low' WHEN MAX(prod_cost) OVER p < 50 THEN 'mid' ELSE 'high' END AS cost_band,
           CASE WHEN bool_and(now) OVER p THEN 'new' WHEN bool_or(now) OVER p THEN 'both' ELSE 'gone' END AS presence
    FROM l WINDOW p AS (PARTITION BY source, sku)
),
t AS (SELECT SUM(v) AS total FROM a WHERE NOT now),
g AS (
    SELECT {", ".join(_ATTRIBUTES)}, COALESCE(SUM(v) FILTER (NOT now), 0) AS py, COALESCE(SUM(v) FILTER (now), 0) AS pw
    FROM a GROUP BY CUBE ({", ".join(_ATTRIBUTES)})
    HAVING {" AND ".join(f"CASE WHEN GROUPING({c}) = 0 THEN {c} IS NOT NULL ELSE COUNT(DISTINCT a.{c}) <> 1 OR COUNT(a.{c}) < COUNT(*) END" for c in _ATTRIBUTES)}
)
SELECT {", ".join(_ATTRIBUTES)}, CAST(py AS DECIMAL(35,4)) AS prior_value, CAST(pw AS DECIMAL(35,4)) AS current_value,
       CAST(pw - py AS DOUBLE) / CAST(total AS DOUBLE) AS contribution
FROM g, t WHERE total > 0 AND 100 * ABS(pw - py) >= total
"""

# A count is current for 28 days. A spell starts where one ends and no other is current, or with a first row that is older.
STREAM_MISSING_COUNTS_SQL = f"""
WITH {TYPED_TABLES_SQL},
r AS (
    SELECT DISTINCT source, sku, loaded_at AS a, reporting_date AS counted, reporting_date + INTERVAL 28 DAY AS z
    FROM stock WHERE sku IS NOT NULL AND reporting_date IS NOT NULL
),
current_rows AS (SELECT * FROM r WHERE z > a),
firsts AS (SELECT source, sku, MIN(a) AS a, arg_min(counted, (a, -epoch_us(counted))) AS counted FROM r GROUP BY source, sku),
starts AS (
    SELECT DISTINCT source, sku, z AS missing_from, counted AS last_count FROM current_rows x
    WHERE NOT EXISTS (SELECT 1 FROM current_rows y WHERE y.source = x.source AND y.sku = x.sku AND y.a <= x.z AND y.z > x.z)
    UNION ALL
    SELECT source, sku, a, counted FROM firsts WHERE counted + INTERVAL 28 DAY <= a
)
SELECT s.source, s.sku, s.missing_from, s.last_count,
       (SELECT MIN(a) FROM current_rows c WHERE c.source = s.source AND c.sku = s.sku AND c.a > s.missing_from) AS found_at
FROM starts s JOIN (SELECT source, MAX(loaded_at) AS now FROM stock GROUP BY source) n ON n.source = s.source
WHERE s.missing_from < n.now
"""

_LATEST_COSTS = """
latest_costs AS (
    SELECT source, sku, CAST(date_trunc('month', month_start_date) AS DATE) AS m, cost,
           ROW_NUMBER() OVER (PARTITION BY source, sku, date_trunc('month', month_start_date)
                              ORDER BY loaded_at DESC, cost DESC NULLS LAST) AS rn
    FROM cost WHERE sku IS NOT NULL AND month_start_date IS NOT NULL
)"""

SUSPECT_COUNTS_SQL = f"""
WITH snap AS ({LATEST_WEEKLY_SNAPSHOT_SQL}),
{TYPED_TABLES_SQL.strip()}, {_LATEST_COSTS},
numbered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY source, sku ORDER BY reporting_week) AS no FROM snap WHERE quantity IS NOT NULL
),
judged AS (
    SELECT a.source, a.sku, a.no, median(CAST(b.quantity AS DECIMAL(13,3))) AS usual
    FROM numbered a JOIN numbered b ON a.source = b.source AND a.sku = b.sku AND b.no BETWEEN a.no - 4 AND a.no + 4 AND b.no <> a.no
    GROUP BY a.source, a.sku, a.no HAVING COUNT(*) >= 4
)
SELECT n.source, n.sku, n.reporting_week, n.brand, n.quantity, CAST(j.usual AS DECIMAL(13,3)) AS usual_quantity,
       CAST((n.quantity - CAST(j.usual AS DECIMAL(13,3))) * c.cost AS DECIMAL(27,5)) AS value_effect
FROM numbered n JOIN judged j ON n.source = j.source AND n.sku = j.sku AND n.no = j.no
LEFT JOIN latest_costs c ON c.rn = 1 AND c.source = n.source AND c.sku = n.sku AND c.m = date_trunc('month', n.reporting_date)
WHERE j.usual > 0 AND (n.quantity >= 5 * j.usual OR 5 * n.quantity <= j.usual)
"""

# Every week of the calendar takes the last count of the product, if that is recent enough.
WEEKLY_STOCK_POSITIONS_SQL = f"""
WITH snap AS ({LATEST_WEEKLY_SNAPSHOT_SQL}),
brands AS ({PRODUCT_BRANDS_SQL}),
{TYPED_TABLES_SQL.strip()}, {_LATEST_COSTS},
weeks AS (SELECT CAST(unnest(generate_series(MIN(reporting_week), MAX(reporting_week), INTERVAL 7 DAY)) AS DATE) AS w FROM snap),
counts AS (SELECT * FROM snap WHERE quantity IS NOT NULL),
standing AS (
    SELECT w, c.*, CAST((w - c.reporting_week) / 7 AS INTEGER) AS carried,
           ROW_NUMBER() OVER (PARTITION BY w, source, sku ORDER BY c.reporting_week DESC) AS latest
    FROM weeks JOIN counts c ON w - c.reporting_week BETWEEN 0 AND 56
),
dated AS (SELECT *, CAST(date_trunc('month', reporting_date + to_days(7 * carried)) AS DATE) AS month FROM standing WHERE latest = 1)
SELECT d.source, d.sku, d.w AS reporting_week, b.brand, d.quantity, d.carried AS weeks_carried, c.cost AS unit_cost,
       CAST(d.quantity * c.cost AS DECIMAL(25,4)) AS stock_value
FROM dated d LEFT JOIN brands b ON b.source = d.source AND b.sku = d.sku
ASOF LEFT JOIN (SELECT * FROM latest_costs WHERE rn = 1) c ON c.source = d.source AND c.sku = d.sku AND c.m <= d.month
"""

_REPAIRED_TABLES = f"brands AS ({PRODUCT_BRANDS_SQL}),\n" + TYPED_TABLES_SQL.strip().replace("stock AS (", "landed AS (", 1).replace(
    "\ncost AS (",
    """
stock AS (
    SELECT l.source, b.brand, l.sku, l.reporting_date, l.quantity, l.loaded_at
    FROM landed l LEFT JOIN brands b ON b.source = l.source AND b.sku = l.sku
),
cost AS (""",
    1,
)
_VALUED_POSITIONS = f"""positions AS ({WEEKLY_STOCK_POSITIONS_SQL}),
valued AS (SELECT brand, reporting_week, stock_value FROM positions WHERE stock_value IS NOT NULL)"""
_BRIDGE = {
    "reported": GROWTH_SUMMARY_SQL,
    "brands": _growth(PRIOR_YEAR_WEEK, _REPAIRED_TABLES),
    "counts": LATEST_SNAPSHOT_GROWTH_SQL.replace(TYPED_TABLES_SQL, _REPAIRED_TABLES),
    "positions": _growth(PRIOR_YEAR_WEEK, _VALUED_POSITIONS),
    "all_brands": GROWTH_ALL_BRANDS_SQL.replace(TYPED_TABLES_SQL, _VALUED_POSITIONS),
}

GROWTH_BRIDGE_SQL = "\nUNION ALL\n".join(
    f"SELECT {step} AS step, '{name}' AS correction, brand, is_total, inventory_py_value, inventory_pw_value, pw_py_percent AS growth FROM ({sql})"
    for step, (name, sql) in enumerate(_BRIDGE.items(), 1)
)
