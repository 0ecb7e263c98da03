"""Reference SQL (DuckDB dialect) for the container-breakdown tables.

Each constant states one table's result directly over the stored tables
(``charge_lines``, ``container_listing``), independently of the Spark plan, so
tests can compare the two.  Money is split with integer cents, since DuckDB
divides decimals as doubles.
"""

from __future__ import annotations

# Leading/trailing Unicode whitespace, as in the Spark trimming.
_WS = r"[\t\n\x0B\f\r \x{85}\p{Z}]"


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _ts(expr: str) -> str:
    t = _trim(expr)
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
        f"THEN TRY_CAST({t} AS TIMESTAMP) "
        f"WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN TRY_CAST(substr({t}, 7, 4) || '-' || substr({t}, 1, 2) || '-' || substr({t}, 4, 2) AS TIMESTAMP) END"
    )


def _num(expr: str) -> str:
    t = _trim(expr)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({t} AS DOUBLE) END"


def half_even_div(num: str, den: str) -> str:
    """Integer quotient num / den rounded half to even, exactly (HUGEINT arithmetic)."""
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    q = f"(abs({n}) // abs({d}))"
    r = f"(abs({n}) % abs({d}))"
    bump = f"CASE WHEN 2 * {r} > abs({d}) OR (2 * {r} = abs({d}) AND {q} % 2 = 1) THEN 1 ELSE 0 END"
    sign = f"CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END"
    return f"(CASE WHEN {d} = 0 THEN NULL ELSE {sign} * ({q} + {bump}) END)"


def money_div(total: str, den: str) -> str:
    """A 2-place money total divided by ``den``, rounded half-even to cents, as DECIMAL(38,2)."""
    cents = f"round({total} * 100)"
    return f"CAST(CAST({half_even_div(cents, den)} AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2))"


SHIPMENTS_CTE = f"""
keyed AS (
  SELECT {_trim('job')} AS tjob, * EXCLUDE (job) FROM container_listing
),
cs AS (
  SELECT tjob AS job, source_file, source_row, container_list, consignor, origin, destination,
         discharge_port, vessel, shipping_line, mode, incoterms,
         {_ts('etd')} AS etd, {_ts('eta')} AS eta, {_ts('ata')} AS ata,
         {_num('container_count')} AS container_count, {_num('teu')} AS teu, {_num('weight')} AS weight,
         entry_ref, order_reference
  FROM (SELECT *, row_number() OVER (PARTITION BY tjob ORDER BY source_file, source_row) AS rn
        FROM keyed WHERE regexp_full_match(tjob, '[A-Za-z][0-9]{{6,}}'))
  WHERE rn = 1
)"""

TABLE_CTE = f"""
toks AS (
  SELECT job, list_filter(list_transform(string_split(replace(container_list, ';', ','), ','),
                                         lambda t: {_trim('t')}),
                          lambda t: t <> '' AND lower(t) <> 'nan') AS tl
  FROM cs
),
pairs AS (
  SELECT job, list_filter(list_transform(tl, lambda t: {{'container': {_trim("split_part(t, '(', 1)")},
      'container_size': CASE WHEN strpos(t, '(') > 0 THEN {_trim("regexp_extract(t, '\\(([^)]*)', 1)")} ELSE '' END}}),
      lambda p: p.container <> '') AS pl
  FROM toks
),
plist AS (
  SELECT job, CASE WHEN pl IS NULL OR len(pl) = 0
                   THEN [{{'container': '(no container listed)', 'container_size': ''}}] ELSE pl END AS pl
  FROM pairs
),
ct AS (
  SELECT p.job, CAST(i AS INTEGER) AS position, p.pl[i].container AS container, p.pl[i].container_size AS container_size,
         len(p.pl) AS n, cs.consignor, cs.origin, cs.destination, cs.discharge_port, cs.vessel, cs.shipping_line,
         cs.mode, cs.incoterms, cs.etd, cs.eta
  FROM plist p, generate_series(1, len(p.pl)) g(i), cs WHERE cs.job = p.job
)"""


def _share(col: str) -> str:
    """Integer-cent share of ``col`` at ct.position of ct.n, as decimal(18,2)."""
    v = f"CAST(round(coalesce(l.{col}, 0) * 10000) AS HUGEINT)"
    a = f"abs({v})"
    q = f"({a} // 100)"
    r = f"({a} % 100)"
    c = f"({q} + CASE WHEN {r} > 50 OR ({r} = 50 AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    s = f"(CASE WHEN {v} < 0 THEN -1 ELSE 1 END)"
    share = f"{s} * ({c} // ct.n + CASE WHEN ct.position <= {c} % ct.n THEN 1 ELSE 0 END)"
    return f"CAST(CAST({share} AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2))"


DETAIL_CTE = f"""
detail AS (
  SELECT l.source_file, l.source_row, ct.job, ct.container, ct.container_size, ct.position,
         coalesce(upper({_trim('l.charge_code')}), 'NAN') AS charge_code, l.description, l.currency,
         CAST(ct.n AS INTEGER) AS containers_on_job, l.local_amount AS line_total_ex_tax,
         {_share('amount')} AS allocated_amount, {_share('tax')} AS allocated_tax,
         {_share('total')} AS allocated_total, {_share('local_amount')} AS allocated_local_amount,
         {_share('local_total')} AS allocated_local_total,
         ct.consignor, ct.origin, ct.destination, ct.discharge_port, ct.vessel, ct.shipping_line,
         ct.mode, ct.incoterms, ct.etd, ct.eta, l.tax_date AS charge_date
  FROM charge_lines l JOIN ct ON {_trim('l.job')} = ct.job
),
unmatched AS (
  SELECT * FROM charge_lines l
  WHERE l.job IS NULL OR {_trim('l.job')} NOT IN (SELECT job FROM cs)
)"""

_WITH = f"WITH {SHIPMENTS_CTE}, {TABLE_CTE}, {DETAIL_CTE}\n"

CONTAINER_SHIPMENTS_SQL = f"WITH {SHIPMENTS_CTE}\nSELECT * FROM cs"

CONTAINER_TABLE_SQL = f"WITH {SHIPMENTS_CTE}, {TABLE_CTE}\nSELECT * EXCLUDE (n) FROM ct"

ALLOCATE_CHARGES_SQL = _WITH + "SELECT * FROM detail"

UNMATCHED_CHARGES_SQL = _WITH + "SELECT * FROM unmatched"

RECONCILE_SQL = _WITH + """
SELECT a, u, s, CAST(round_even(a + u - s, 2) AS DECIMAL(38,2)) AS difference,
       abs(round_even(a + u - s, 2)) < 0.01 AS balanced
FROM (SELECT (SELECT CAST(coalesce(sum(allocated_local_amount), 0) AS DECIMAL(38,2)) FROM detail) AS a,
             (SELECT CAST(coalesce(sum(local_amount), 0) AS DECIMAL(38,4)) FROM unmatched) AS u,
             (SELECT CAST(coalesce(sum(local_amount), 0) AS DECIMAL(38,4)) FROM charge_lines) AS s)
"""

CONTAINER_SUMMARY_SQL = _WITH + """
SELECT d.job, d.container, d.container_size, count(*) AS charge_lines, count(DISTINCT d.charge_code) AS charge_codes,
       CAST(sum(allocated_local_amount) AS DECIMAL(38,2)) AS total_ex_tax,
       CAST(sum(allocated_local_total) AS DECIMAL(38,2)) AS total_inc_tax,
       any_value(cs.consignor) AS consignor, any_value(cs.origin) AS origin, any_value(cs.destination) AS destination,
       any_value(cs.discharge_port) AS discharge_port, any_value(cs.vessel) AS vessel,
       any_value(cs.shipping_line) AS shipping_line, any_value(cs.mode) AS mode,
       any_value(cs.incoterms) AS incoterms, any_value(cs.etd) AS etd, any_value(cs.eta) AS eta
FROM detail d JOIN cs ON cs.job = d.job
GROUP BY d.job, d.container, d.container_size
"""

CHARGE_CODE_SUMMARY_SQL = _WITH + f"""
SELECT charge_code, shipments, containers, charge_lines, total_ex_tax,
       {money_div('total_ex_tax', 'containers')} AS avg_per_container,
       CASE WHEN grand <> 0 THEN CAST(CAST({half_even_div('round(total_ex_tax * 100) * 10000', 'round(grand * 100)')}
            AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) END AS share_of_spend_pct
FROM (SELECT charge_code, count(DISTINCT job) AS shipments, count(DISTINCT container) AS containers,
             count(*) AS charge_lines, CAST(sum(allocated_local_amount) AS DECIMAL(38,2)) AS total_ex_tax,
             sum(sum(allocated_local_amount)) OVER () AS grand
      FROM detail GROUP BY charge_code)
"""

CONTAINER_KPIS_SQL = _WITH + f"""
SELECT position, metric, CAST(value AS DECIMAL(38,2)) AS value FROM (VALUES
  (1, 'Shipments billed', (SELECT CAST(count(DISTINCT job) AS DECIMAL(38,2)) FROM detail)),
  (2, 'Shipments in listing', (SELECT count(*) FROM cs)),
  (3, 'Containers', (SELECT count(DISTINCT container) FROM detail)),
  (4, 'Charge lines allocated', (SELECT count(*) FROM detail)),
  (5, 'Charge codes', (SELECT count(DISTINCT charge_code) FROM detail)),
  (6, 'Total ex tax (NZD)', (SELECT coalesce(sum(allocated_local_amount), 0) FROM detail)),
  (7, 'Total inc tax (NZD)', (SELECT coalesce(sum(allocated_local_total), 0) FROM detail)),
  (8, 'Average per container (NZD)',
      (SELECT coalesce({money_div('sum(allocated_local_amount)', 'count(DISTINCT container)')}, 0) FROM detail)),
  (9, 'Unmatched charges excluded (NZD)', (SELECT round_even(coalesce(sum(local_amount), 0), 2) FROM unmatched))
) t(position, metric, value)
"""

FILTER_KEY_STRICT_SQL = f"""
SELECT source_file, source_row, {_trim('job')} AS job FROM container_listing
WHERE regexp_full_match({_trim('job')}, '[A-Za-z][0-9]{{6,}}')
"""

PARSE_CONTAINERS_SQL = f"WITH {SHIPMENTS_CTE}, {TABLE_CTE}\n" + """
SELECT p.job, CAST(i AS INTEGER) AS position, p.pl[i].container AS container, p.pl[i].container_size AS container_size
FROM pairs p, generate_series(1, len(p.pl)) g(i) WHERE p.pl IS NOT NULL AND len(p.pl) > 0
"""

MATCH_CONTAINERS_SQL = _WITH + f"""
SELECT l.source_file, l.source_row, ct.job, ct.position, ct.container
FROM charge_lines l JOIN ct ON {_trim('l.job')} = ct.job
"""

UNMATCHED_JOBS_SQL = _WITH + f"""
SELECT {_trim('job')} AS job, count(*) AS lines, CAST(coalesce(sum(local_amount), 0) AS DECIMAL(38,4)) AS local_amount
FROM unmatched GROUP BY 1
"""

JOBS_WITHOUT_CONTAINERS_SQL = _WITH + f"""
SELECT ct.job, count(*) AS lines
FROM ct JOIN charge_lines l ON {_trim('l.job')} = ct.job
WHERE ct.n = 1 AND ct.container = '(no container listed)'
GROUP BY ct.job
"""

RECONCILE_BY_FILE_SQL = _WITH + """
SELECT s.source_file, s.lines, a, u, src,
       CAST(round_even(a + u - src, 2) AS DECIMAL(38,2)) AS difference, abs(round_even(a + u - src, 2)) < 0.01 AS balanced
FROM (SELECT source_file, count(*) AS lines, CAST(coalesce(sum(local_amount), 0) AS DECIMAL(38,4)) AS src
      FROM charge_lines GROUP BY source_file) s
LEFT JOIN (SELECT source_file, CAST(sum(allocated_local_amount) AS DECIMAL(38,2)) AS a0 FROM detail GROUP BY 1) d
  ON d.source_file = s.source_file
LEFT JOIN (SELECT source_file, CAST(sum(local_amount) AS DECIMAL(38,4)) AS u0 FROM unmatched GROUP BY 1) m
  ON m.source_file = s.source_file,
LATERAL (SELECT CAST(coalesce(a0, 0) AS DECIMAL(38,2)) AS a, CAST(coalesce(u0, 0) AS DECIMAL(38,4)) AS u)
"""

JOB_COST_SUMMARY_SQL = _WITH + f"""
SELECT d.job, count(DISTINCT container) AS containers, count(*) AS charge_lines,
       CAST(sum(allocated_local_amount) AS DECIMAL(38,2)) AS total_ex_tax,
       CAST(sum(allocated_local_total) AS DECIMAL(38,2)) AS total_inc_tax,
       {money_div('sum(allocated_local_amount)', 'count(DISTINCT container)')} AS cost_per_container,
       any_value(cs.consignor), any_value(cs.origin), any_value(cs.destination), any_value(cs.discharge_port),
       any_value(cs.vessel), any_value(cs.shipping_line), any_value(cs.mode), any_value(cs.incoterms),
       any_value(cs.container_count), any_value(cs.teu), any_value(cs.etd), any_value(cs.eta), any_value(cs.ata),
       any_value(cs.entry_ref), any_value(cs.order_reference)
FROM detail d JOIN cs ON cs.job = d.job GROUP BY d.job
"""


def _spend_sql(keys: str, where: str, extra_select: str = "") -> str:
    return _WITH + f"""
SELECT {keys}{extra_select}, count(DISTINCT job) AS shipments, count(DISTINCT container) AS containers,
       CAST(sum(allocated_local_amount) AS DECIMAL(38,2)) AS total_ex_tax,
       {money_div('sum(allocated_local_amount)', 'count(DISTINCT container)')} AS avg_per_container
FROM (SELECT *, CAST(date_trunc('month', etd) AS DATE) AS month_start FROM detail) WHERE {where}
GROUP BY {keys}
"""


CONSIGNOR_SUMMARY_SQL = _spend_sql("consignor", "consignor IS NOT NULL")
LANE_SUMMARY_SQL = _spend_sql("origin, destination", "origin IS NOT NULL AND destination IS NOT NULL")
MONTHLY_SUMMARY_SQL = _spend_sql("month_start", "etd IS NOT NULL", ", strftime(any_value(month_start), '%b %Y') AS month")
LANE_MONTHLY_COST_SQL = _spend_sql(
    "origin, destination, month_start", "origin IS NOT NULL AND destination IS NOT NULL AND etd IS NOT NULL"
)

TOP_CHARGE_CODES_SQL = _WITH + """
SELECT CAST(row_number() OVER (ORDER BY total_ex_tax DESC, charge_code) AS INTEGER) AS rank, charge_code, total_ex_tax
FROM (SELECT charge_code, CAST(sum(allocated_local_amount) AS DECIMAL(38,2)) AS total_ex_tax FROM detail GROUP BY 1)
ORDER BY total_ex_tax DESC, charge_code LIMIT 15
"""

GROUP_RUNS_SQL = _WITH + """
SELECT job, container, row_number() OVER (ORDER BY job, container) AS run_id,
       CAST((row_number() OVER (ORDER BY job, container) - 1) % 2 AS INTEGER) AS band, rows
FROM (SELECT job, container, count(*) AS rows FROM detail GROUP BY 1, 2)
"""

REUSED_CONTAINERS_SQL = f"WITH {SHIPMENTS_CTE}, {TABLE_CTE}\n" + """
SELECT container, count(DISTINCT job) AS jobs, list_sort(list(DISTINCT job)) AS job_list
FROM ct WHERE container <> '(no container listed)' GROUP BY container HAVING count(DISTINCT job) >= 2
"""

SPLIT_AMOUNT_SQL = _WITH + f"""
, line_parts AS (
  SELECT l.source_file, l.source_row, p.job, len(p.pl) AS n,
         CAST(round(coalesce(l.local_amount, 0) * 10000) AS HUGEINT) AS v
  FROM charge_lines l JOIN plist p ON {_trim('l.job')} = p.job
)
SELECT source_file, source_row, job, CAST(n AS INTEGER) AS parts,
       list_transform(range(1, n + 1), lambda i: CAST(CAST(
         (CASE WHEN v < 0 THEN -1 ELSE 1 END)
         * ((abs(v) // 100 + CASE WHEN abs(v) % 100 > 50 OR (abs(v) % 100 = 50 AND (abs(v) // 100) % 2 = 1)
                                  THEN 1 ELSE 0 END) // n
            + CASE WHEN i <= (abs(v) // 100 + CASE WHEN abs(v) % 100 > 50
                                                     OR (abs(v) % 100 = 50 AND (abs(v) // 100) % 2 = 1)
                                                   THEN 1 ELSE 0 END) % n THEN 1 ELSE 0 END)
         AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2))) AS shares
FROM line_parts
"""
