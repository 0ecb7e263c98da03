"""Reference SQL (DuckDB dialect) for the billing-report tables.

Each constant states one table's result over the stored tables
(``charge_lines``, ``shipment_listing``, ``report_views``) independently of the
Spark plan, for tests to compare against.
"""

from __future__ import annotations

from cargoledger.plans.container_breakdown_sql import _trim, _ts


def _count(expr: str) -> str:
    t = _trim(expr)
    return (
        f"coalesce(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') "
        f"THEN TRY_CAST(trunc(TRY_CAST({t} AS DECIMAL(38,10))) AS BIGINT) END, 0)"
    )


CLEAN_CTE = f"""
clean AS (
  SELECT source_file, source_row, shipment_job, supplier_name, order_reference, incoterms, mode,
         loading_port, destination_port, booking_ref, vessel_voyage, {_count('container_count')} AS container_count,
         containers, {_ts('etd')} AS etd, {_ts('eta')} AS eta, {_ts('atd')} AS atd, {_ts('ata')} AS ata
  FROM shipment_listing
  WHERE regexp_matches(shipment_job, '^[A-Za-z]{{1,3}}[0-9]')
),
kf AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY shipment_job ORDER BY source_file, source_row) AS rn FROM clean)
  WHERE rn = 1
),
enriched AS (
  SELECT l.*, kf.shipment_job, kf.supplier_name, kf.loading_port, kf.destination_port, kf.order_reference,
         kf.incoterms, kf.containers, kf.container_count, kf.mode, kf.etd
  FROM charge_lines l LEFT JOIN kf ON l.job = kf.shipment_job
),
bs AS (
  SELECT e.shipment_job, any_value(supplier_name) AS supplier_name, any_value(loading_port) AS loading_port,
         any_value(destination_port) AS destination_port, any_value(order_reference) AS order_reference,
         any_value(incoterms) AS incoterms, any_value(containers) AS containers,
         CAST(coalesce(sum(CASE WHEN currency = 'AUD' THEN total END), 0) AS DECIMAL(38,4)) AS aud,
         CAST(coalesce(sum(CASE WHEN currency = 'USD' THEN total END), 0) AS DECIMAL(38,4)) AS usd,
         CAST(coalesce(sum(local_total), 0) AS DECIMAL(38,4)) AS local_total
  FROM enriched e WHERE e.shipment_job IS NOT NULL
  GROUP BY e.shipment_job
  HAVING bool_or(coalesce(currency IN ('AUD', 'USD'), false))
),
report_lines AS (
  SELECT * FROM enriched WHERE shipment_job IN (SELECT shipment_job FROM bs)
)"""

_WITH = f"WITH {CLEAN_CTE}\n"

KEEP_FIRST_SQL = _WITH + "SELECT * FROM kf"

ENRICH_BILLING_SQL = _WITH + "SELECT * FROM enriched"

BILLING_SUMMARY_SQL = _WITH + "SELECT * FROM bs"

SUPPLIER_SUMMARY_SQL = _WITH + """
SELECT b.supplier_name, b.shipments, b.charge_lines, b.local_total, c.container_count
FROM (SELECT supplier_name, count(DISTINCT shipment_job) AS shipments, count(*) AS charge_lines,
             CAST(coalesce(sum(local_total), 0) AS DECIMAL(38,4)) AS local_total
      FROM enriched WHERE supplier_name IS NOT NULL GROUP BY supplier_name) b
LEFT JOIN (SELECT supplier_name, CAST(sum(container_count) AS BIGINT) AS container_count
           FROM kf GROUP BY supplier_name) c ON b.supplier_name = c.supplier_name
"""

BILLING_KPIS_SQL = _WITH + """
SELECT position, metric, CAST(value AS DECIMAL(38,4)) AS value FROM (VALUES
  (1, 'Total Shipments', (SELECT count(DISTINCT shipment_job) FROM report_lines)),
  (2, 'Total Containers', (SELECT coalesce(sum(container_count), 0) FROM kf WHERE shipment_job IN (SELECT shipment_job FROM bs))),
  (3, 'AUD Charges', (SELECT coalesce(sum(total), 0) FROM report_lines WHERE currency = 'AUD')),
  (4, 'USD Charges', (SELECT coalesce(sum(total), 0) FROM report_lines WHERE currency = 'USD')),
  (5, 'Total Billed (AUD)', (SELECT coalesce(sum(local_total), 0) FROM report_lines))
) t(position, metric, value)
"""

CROSS_FILTER_SQL = _WITH + """
SELECT v.view_id, kf.shipment_job
FROM report_views v, kf
WHERE kf.shipment_job IN (SELECT shipment_job FROM bs)
  AND (coalesce(len(v.suppliers), 0) = 0 OR list_contains(v.suppliers, kf.supplier_name))
  AND (coalesce(len(v.loading_ports), 0) = 0 OR list_contains(v.loading_ports, kf.loading_port))
  AND (coalesce(len(v.destination_ports), 0) = 0 OR list_contains(v.destination_ports, kf.destination_port))
  AND (coalesce(len(v.incoterms), 0) = 0 OR list_contains(v.incoterms, kf.incoterms))
  AND (coalesce(len(v.modes), 0) = 0 OR list_contains(v.modes, kf.mode))
  AND (coalesce(len(v.months), 0) = 0 OR list_contains(v.months, strftime(kf.etd, '%b %Y')))
"""

TOP_CHARGE_TYPES_SQL = _WITH + """
SELECT CAST(row_number() OVER (ORDER BY local_total DESC, description) AS INTEGER) AS rank, description, local_total
FROM (SELECT description, CAST(coalesce(sum(local_total), 0) AS DECIMAL(38,4)) AS local_total
      FROM report_lines WHERE description IS NOT NULL GROUP BY description)
ORDER BY local_total DESC, description LIMIT 10
"""

SHIPMENT_LISTING_CLEAN_SQL = _WITH + "SELECT * FROM clean"

FILTER_KEY_PREFIX_SQL = """
SELECT source_file, source_row, shipment_job FROM shipment_listing
WHERE regexp_matches(shipment_job, '^[A-Za-z]{1,3}[0-9]')
"""

SHIPMENT_SUMMARY_SQL = _WITH + """
SELECT shipment_job, supplier_name, loading_port, destination_port, order_reference, incoterms, containers,
       container_count, mode, vessel_voyage, booking_ref, etd, eta, atd, ata FROM kf
"""

DUPLICATE_LISTING_JOBS_SQL = _WITH + """
SELECT shipment_job, count(*) AS listed,
       arg_min(source_file, struct_pack(f := source_file, r := source_row)) AS first_source_file,
       arg_min(source_row, struct_pack(f := source_file, r := source_row)) AS first_source_row
FROM clean GROUP BY shipment_job HAVING count(*) >= 2
"""

BILLING_DETAIL_SQL = _WITH + """
SELECT source_file, source_row, shipment_job, order_reference, supplier_name, loading_port, destination_port,
       incoterms, containers, description, currency, amount, tax, total, local_total, exchange_rate FROM enriched
"""

ADD_MONTH_SQL = _WITH + """
SELECT source_file, source_row, job, shipment_job, CAST(date_trunc('month', etd) AS DATE) AS month_start,
       strftime(etd, '%b %Y') AS month FROM enriched
"""

MONTH_OPTIONS_SQL = _WITH + """
SELECT CAST(row_number() OVER (ORDER BY month_start) AS INTEGER) AS month_index, month_start,
       strftime(month_start, '%b %Y') AS month
FROM (SELECT DISTINCT CAST(date_trunc('month', etd) AS DATE) AS month_start FROM enriched WHERE etd IS NOT NULL)
"""

_REPORT_SUM = "CAST(coalesce(sum(local_total), 0) AS DECIMAL(38,4)) AS local_total"

SPEND_BY_SUPPLIER_SQL = _WITH + f"""
SELECT supplier_name, {_REPORT_SUM} FROM report_lines WHERE supplier_name IS NOT NULL GROUP BY 1
"""

SPEND_BY_INCOTERM_SQL = _WITH + f"""
SELECT incoterms, {_REPORT_SUM} FROM report_lines WHERE incoterms IS NOT NULL GROUP BY 1
"""

SHIPMENTS_BY_INCOTERM_SQL = _WITH + """
SELECT incoterms, count(DISTINCT shipment_job) AS shipments FROM kf
WHERE shipment_job IN (SELECT shipment_job FROM bs) AND incoterms IS NOT NULL GROUP BY 1
"""

MONTHLY_BY_INCOTERM_SQL = _WITH + f"""
SELECT CAST(date_trunc('month', etd) AS DATE) AS month_start, strftime(any_value(etd), '%b %Y') AS month, incoterms,
       {_REPORT_SUM}
FROM report_lines WHERE etd IS NOT NULL AND incoterms IS NOT NULL GROUP BY 1, 3 HAVING sum(coalesce(local_total, 0)) > 0
"""

TOP_CHARGE_TYPES_BY_CURRENCY_SQL = _WITH + f"""
SELECT r.description, r.currency, CAST(t.k - t.rank AS INTEGER) AS "order", {_REPORT_SUM.replace('local_total)', 'r.local_total)')}
FROM report_lines r JOIN (
  SELECT description, row_number() OVER (ORDER BY lt DESC, description) AS rank, count(*) OVER () AS k
  FROM (SELECT description, coalesce(sum(local_total), 0) AS lt FROM report_lines
        WHERE description IS NOT NULL GROUP BY 1 ORDER BY lt DESC, description LIMIT 10)) t
  ON r.description = t.description
WHERE r.currency IS NOT NULL GROUP BY r.description, r.currency, t.k, t.rank
"""

SUPPLIER_MONTHLY_SPEND_SQL = _WITH + f"""
SELECT supplier_name, CAST(date_trunc('month', etd) AS DATE) AS month_start, strftime(any_value(etd), '%b %Y') AS month,
       currency, count(*) AS lines, {_REPORT_SUM}
FROM report_lines WHERE supplier_name IS NOT NULL AND currency IS NOT NULL AND etd IS NOT NULL GROUP BY 1, 2, 4
"""

BILLED_SHIPMENTS_SQL = _WITH + """
SELECT shipment_job, supplier_name, loading_port, destination_port, incoterms, mode FROM kf
WHERE shipment_job IN (SELECT job FROM charge_lines WHERE job IS NOT NULL)
"""

FACET_VALUES_SQL = _WITH + """
SELECT DISTINCT facet, value FROM (
  SELECT 'supplier_name' AS facet, supplier_name AS value FROM billed UNION ALL
  SELECT 'loading_port', loading_port FROM billed UNION ALL
  SELECT 'destination_port', destination_port FROM billed UNION ALL
  SELECT 'incoterms', incoterms FROM billed UNION ALL
  SELECT 'mode', mode FROM billed)
WHERE value IS NOT NULL
""".replace("FROM billed", "FROM (SELECT * FROM kf WHERE shipment_job IN (SELECT job FROM charge_lines))")

_KEPT = CROSS_FILTER_SQL.split("SELECT v.view_id, kf.shipment_job", 1)[1]

VIEW_SUPPLIER_SUMMARY_SQL = _WITH + f"""
, kept AS (SELECT v.view_id, kf.shipment_job {_KEPT})
SELECT k.view_id, e.supplier_name, count(DISTINCT e.shipment_job) AS shipments, count(*) AS charge_lines,
       CAST(coalesce(sum(e.local_total), 0) AS DECIMAL(38,4)) AS local_total,
       (SELECT CAST(sum(kf2.container_count) AS BIGINT) FROM kept k2 JOIN kf kf2 ON kf2.shipment_job = k2.shipment_job
        WHERE k2.view_id = k.view_id AND kf2.supplier_name = e.supplier_name) AS container_count
FROM kept k JOIN enriched e ON e.shipment_job = k.shipment_job
WHERE e.supplier_name IS NOT NULL GROUP BY k.view_id, e.supplier_name
""".replace("WITH \n", "WITH \n", 1)

REPORT_TOTALS_SQL = _WITH + f"""
, kept AS (SELECT v.view_id, kf.shipment_job {_KEPT})
SELECT v.view_id,
       (SELECT count(*) FROM kept k WHERE k.view_id = v.view_id) AS kept_jobs,
       (SELECT count(*) FROM bs) AS all_jobs,
       (SELECT count(*) FROM kept k WHERE k.view_id = v.view_id) AS listing_rows,
       (SELECT count(*) FROM kept k JOIN enriched e ON e.shipment_job = k.shipment_job WHERE k.view_id = v.view_id)
         AS detail_lines,
       (SELECT coalesce(sum(kf.container_count), 0) FROM kept k JOIN kf ON kf.shipment_job = k.shipment_job
        WHERE k.view_id = v.view_id) AS containers,
       (SELECT CAST(coalesce(sum(b.aud), 0) AS DECIMAL(38,4)) FROM kept k JOIN bs b ON b.shipment_job = k.shipment_job
        WHERE k.view_id = v.view_id) AS aud,
       (SELECT CAST(coalesce(sum(b.usd), 0) AS DECIMAL(38,4)) FROM kept k JOIN bs b ON b.shipment_job = k.shipment_job
        WHERE k.view_id = v.view_id) AS usd,
       (SELECT CAST(coalesce(sum(b.local_total), 0) AS DECIMAL(38,4)) FROM kept k JOIN bs b
          ON b.shipment_job = k.shipment_job WHERE k.view_id = v.view_id) AS local_total
FROM report_views v
"""

REPEATED_CHARGE_LINES_SQL = """
SELECT source_file, source_row, job, charge_code, description, currency, amount, tax, total, local_amount,
       local_total, exchange_rate, tax_date, count(*) AS copies
FROM charge_lines GROUP BY ALL HAVING count(*) >= 2
"""
