"""DuckDB reference queries that tests compare the sales jobs against."""

from __future__ import annotations

_JOIN_CONDITION = "e.year_month = p.year_month AND e.client_code = p.client_code AND e.product_code = p.product_code"
_EVIDENCE_CONDITION = f"e.sales_year = 2024 AND {_JOIN_CONDITION}"
_HAS_TRANSFER = f"""EXISTS (
    FROM sales_transfers e WHERE {_EVIDENCE_CONDITION} AND e.source_system = 'current' AND e.market_code <> 5)"""
_HAS_FLOW = f"EXISTS (FROM market_flows e WHERE {_EVIDENCE_CONDITION})"

_PAIRS = """
    SELECT year_month, c.sales_year, market_code, c.brand_code, product_code, c.final_client_code, client_code,
           territory_type_name, territory_code, c.sales_qty AS cur_qty, c.all_sales_qty AS all_qty,
           l.sales_qty AS old_qty, abs(c.sales_qty::decimal(19,4) - l.sales_qty)::decimal(19,4) AS qty_diff
    FROM published_sales c JOIN published_sales l
    USING (year_month, market_code, product_code, client_code, territory_type_name, territory_code)
    WHERE c.source_system = 'current' AND l.source_system = 'legacy'"""

RECONCILE_SALES_SQL = f"""
WITH pairs AS ({_PAIRS}), facts AS (
    SELECT p.*, {_HAS_TRANSFER} AS transferred, {_HAS_FLOW} AS delivered,
           (SELECT sum(quantity) FROM market_flows e WHERE {_EVIDENCE_CONDITION}) AS market,
           EXISTS (FROM sales_transfers e WHERE {_EVIDENCE_CONDITION} AND e.source_system = 'current'
                   AND e.is_supplement = 'true' AND e.territory_type_name <> 'KA') AS supplemented,
           (SELECT sum(e.sales_qty) FROM sales_transfers e WHERE {_EVIDENCE_CONDITION} AND e.source_system = 'legacy'
            AND e.is_supplement = 'false' AND e.territory_type_name <> 'KA') AS legacy
    FROM pairs p WHERE p.sales_year = 2024 AND qty_diff > 0.01
)
SELECT * EXCLUDE (transferred, delivered, market, supplemented, legacy),
       CASE WHEN qty_diff < 1 THEN 'acceptable'
            WHEN cur_qty = 0 AND NOT transferred AND NOT delivered THEN 'no_source_rows'
            WHEN old_qty = 0 AND supplemented THEN 'supplement_only'
            WHEN old_qty = 0 AND NOT transferred AND abs(all_qty - market) < 0.1 THEN 'legacy_missed_market'
            WHEN old_qty = 0 AND abs(all_qty - legacy) < 0.1 THEN 'legacy_missed_transfer'
            WHEN cur_qty = 0 AND abs(all_qty - legacy) < 0.1 THEN 'legacy_ignored_zero' END AS reason
FROM facts
"""

REASON_TOTALS_SQL = f"""
SELECT year_month, coalesce(reason, 'unexplained') AS reason, count(*) AS pairs, count(DISTINCT client_code) AS clients,
       (sum(cur_qty) - sum(old_qty))::decimal(28,4) AS net_diff, sum(qty_diff)::decimal(28,4) AS gross_diff
FROM ({RECONCILE_SALES_SQL}) GROUP BY ALL
"""

RESENT_DELIVERIES_SQL = """
SELECT client_code, product_code, sale_date, quantity, count(*) AS copies, min(flow_id) AS first_flow_id,
       max(flow_id) AS last_flow_id, (sum(quantity) - min(quantity))::decimal(28,4) AS excess_qty
FROM market_flows WHERE COLUMNS(['client_code', 'product_code', 'sale_date', 'quantity']) IS NOT NULL
GROUP BY ALL HAVING copies > 1
"""

NO_SOURCE_ROWS_SQL = f"""
WITH pairs AS ({_PAIRS})
SELECT p.*, 'no_source_rows' AS reason, rank() OVER (ORDER BY client_code, territory_code DESC) AS sort_rank
FROM pairs p
WHERE p.year_month = 202401 AND cur_qty = 0 AND qty_diff >= 1 AND NOT {_HAS_TRANSFER} AND NOT {_HAS_FLOW}
ORDER BY sort_rank
"""

EVIDENCE_SQL = """
WITH transfers AS (
    SELECT year_month, client_code, product_code,
           bool_or(source_system = 'current' AND market_code <> 5) AS has_transfer,
           bool_or(source_system = 'current' AND is_supplement = 'true' AND territory_type_name <> 'KA') AS supplement,
           sum(sales_qty) FILTER (source_system = 'legacy' AND is_supplement = 'false' AND territory_type_name <> 'KA')
               AS legacy
    FROM sales_transfers WHERE sales_year = 2024 GROUP BY ALL
), flows AS (
    SELECT year_month, client_code, product_code, count(*) AS market_rows, sum(quantity) AS market
    FROM market_flows WHERE sales_year = 2024 GROUP BY ALL
)
SELECT year_month, client_code, product_code, coalesce(has_transfer, false) AS has_transfer,
       coalesce(supplement, false) AS has_supplement, coalesce(market_rows, 0) AS market_rows,
       market::decimal(28,4) AS market_qty, legacy::decimal(28,4) AS legacy_transfer_qty
FROM transfers FULL JOIN flows USING (year_month, client_code, product_code)
WHERE year_month IS NOT NULL AND client_code IS NOT NULL AND product_code IS NOT NULL
"""

CONTROL_TOTALS_SQL = """
WITH keys AS (
    SELECT year_month, market_code, client_code, product_code,
           count(*) FILTER (source_system = 'current') AS cur_rows,
           count(*) FILTER (source_system = 'legacy') AS old_rows,
           coalesce(sum(sales_qty) FILTER (source_system = 'current'), 0) AS cur_qty,
           coalesce(sum(sales_qty) FILTER (source_system = 'legacy'), 0) AS old_qty
    FROM published_sales WHERE source_system IN ('current', 'legacy') GROUP BY ALL
)
SELECT year_month, market_code, sum(cur_rows)::bigint AS current_rows, sum(old_rows)::bigint AS legacy_rows,
       sum(cur_qty)::decimal(28,4) AS current_qty, sum(old_qty)::decimal(28,4) AS legacy_qty,
       (sum(cur_qty) - sum(old_qty))::decimal(28,4) AS net_diff,
       sum(abs(cur_qty - old_qty))::decimal(28,4) AS gross_diff,
       count(*) FILTER (abs(cur_qty - old_qty) > 0.01) AS differing_keys
FROM keys GROUP BY ALL
"""

_OTHER_SYSTEM = """
    FROM published_sales o
    WHERE o.source_system IN ('current', 'legacy') AND o.source_system <> p.source_system
      AND o.year_month = p.year_month AND o.market_code = p.market_code
      AND o.product_code = p.product_code AND o.client_code = p.client_code"""

UNMATCHED_ROWS_SQL = f"""
SELECT source_system, year_month, market_code, product_code, client_code, territory_type_name, territory_code,
       sales_qty,
       CASE WHEN year_month IS NULL OR market_code IS NULL OR product_code IS NULL OR client_code IS NULL
                 OR territory_type_name IS NULL OR territory_code IS NULL THEN 'null_key'
            WHEN EXISTS ({_OTHER_SYSTEM}) THEN 'other_territory' ELSE 'absent' END AS cause
FROM published_sales p
WHERE source_system IN ('current', 'legacy') AND NOT EXISTS (
    {_OTHER_SYSTEM} AND o.territory_type_name = p.territory_type_name AND o.territory_code = p.territory_code)
"""

REPORTING_PERIOD_SALES_SQL = """
SELECT year_month, brand_code, count(*) AS row_count, count(DISTINCT client_code) AS client_count,
       sum(sales_qty)::decimal(28,4) AS total_qty
FROM published_sales WHERE source_system = 'current' AND year_month IN (202409, 202312, 202212) GROUP BY ALL
"""

_PERIOD_TO_DATE_COLUMNS = ", ".join(
    f"""(sum(day_qty) OVER (PARTITION BY client_code, product_code, date_trunc('{period}', sale_date)
                            ORDER BY sale_date))::decimal(28,4) AS {period[0]}td_qty"""
    for period in ("month", "quarter", "year")
)

PERIOD_TO_DATE_SQL = f"""
WITH daily AS (
    SELECT client_code, product_code, sale_date, sum(coalesce(quantity, 0))::decimal(28,4) AS day_qty
    FROM market_flows WHERE client_code IS NOT NULL AND product_code IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL
)
SELECT *, {_PERIOD_TO_DATE_COLUMNS} FROM daily
"""

BUSINESS_DATES_SQL = """
SELECT flow_id, strftime(here, '%Y%m%d%H%M%S') AS local_stamp, year(here)::int AS local_year,
       month(here)::int AS local_month, day(here)::int AS local_day, here::date - 1 AS local_yesterday,
       here::date - 366 AS local_year_back, updated_at::date AS utc_date, strftime(updated_at, '%H:%M:%S') AS utc_time,
       floor(epoch(updated_at))::bigint AS epoch_seconds
FROM (SELECT *, updated_at + INTERVAL 8 HOUR AS here FROM market_flows)
"""

UNLOAD_TOTALS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, (SELECT string_agg(column_name, '|') FROM (DESCRIBE {table})) AS header_line,
               count(*) AS row_count, sum({qty_column})::decimal(28,4) AS total_qty,
               count(*) - count({qty_column}) AS null_qty
        FROM {table} WHERE {condition}"""
    for table, qty_column, condition in (
        ("published_sales", "sales_qty", "source_system = 'current'"),
        ("sales_transfers", "sales_qty", "sales_year = 2024"),
        ("market_flows", "quantity", "true"),
    )
)
