"""Roll-ups of the charge detail: per container, job, code, consignor, lane and month.

All of them are grouped aggregates over the allocated rows.  Spark computes them
as a partial (map-side) and a final aggregate, and exact distinct counts as an
``Expand`` followed by two aggregates, so a hot job or consignor is combined
before it is shuffled.  Distinct counts stay exact: they divide money.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargoledger import config
from cargoledger.functions import columns as C
from cargoledger.operators.ranking import global_row_number
from cargoledger.session import ensure_checkpoint_dir

EX_TAX = "allocated_local_amount"
INC_TAX = "allocated_local_total"


def per_job_container(detail: DataFrame, keys: list) -> DataFrame:
    """Detail rows combined per (keys, job, container): rows and both money totals.

    Every summary with exact distinct job and container counts starts here.  The
    combine runs map-side, so a hot job is reduced to one row per container and
    key before anything is shuffled, and the distinct counts that follow work on
    this much smaller table instead of expanding every detail row.
    """
    return detail.groupBy(*keys, "job", "container").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(EX_TAX).alias("_ex"),
        F.sum(INC_TAX).alias("_inc"),
    )


def _spend_by(detail: DataFrame, keys: list) -> DataFrame:
    """shipments, containers, total_ex_tax, avg_per_container per ``keys`` (NULL keys dropped)."""
    rows = detail
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return per_job_container(rows, keys).groupBy(*keys).agg(
        F.count_distinct("job").alias("shipments"),
        F.count_distinct("container").alias("containers"),
        C.sum0("_ex").cast("decimal(38,2)").alias("total_ex_tax"),
    ).withColumn("avg_per_container", C.per_container("total_ex_tax", "containers"))


def container_summary(detail: DataFrame, shipments: DataFrame) -> DataFrame:
    """Lines, codes and both totals per (job, container, size), with the job's context."""
    per = detail.groupBy("job", "container", "container_size").agg(
        F.count(F.lit(1)).alias("charge_lines"),
        F.count_distinct("charge_code").alias("charge_codes"),
        C.sum0(EX_TAX).cast("decimal(38,2)").alias("total_ex_tax"),
        C.sum0(INC_TAX).cast("decimal(38,2)").alias("total_inc_tax"),
    )
    ctx = shipments.select("job", *config.CONTEXT_COLUMNS)
    return per.join(ctx, "job", "left")


def job_cost_summary(detail: DataFrame, shipments: DataFrame) -> DataFrame:
    """Containers, lines, both totals and ex-tax cost per container for every billed job."""
    per = detail.groupBy("job").agg(
        F.count_distinct("container").alias("containers"),
        F.count(F.lit(1)).alias("charge_lines"),
        C.sum0(EX_TAX).cast("decimal(38,2)").alias("total_ex_tax"),
        C.sum0(INC_TAX).cast("decimal(38,2)").alias("total_inc_tax"),
    ).withColumn("cost_per_container", C.per_container("total_ex_tax", "containers"))
    ctx = shipments.select(
        "job",
        "consignor",
        "origin",
        "destination",
        "discharge_port",
        "vessel",
        "shipping_line",
        "mode",
        "incoterms",
        "container_count",
        "teu",
        "etd",
        "eta",
        "ata",
        *[c if c in shipments.columns else F.lit(None).cast("string").alias(c) for c in ("entry_ref", "order_reference")],
    )
    return per.join(ctx, "job", "left")


def charge_code_summary(detail: DataFrame) -> DataFrame:
    """Spend per charge code with its share of all spend (the share is taken on the small aggregate)."""
    per = per_job_container(detail, ["charge_code"]).groupBy("charge_code").agg(
        F.count_distinct("job").alias("shipments"),
        F.count_distinct("container").alias("containers"),
        F.sum("_rows").alias("charge_lines"),
        C.sum0("_ex").cast("decimal(38,2)").alias("total_ex_tax"),
    )
    # One row per code: the grand total is a window over this small table, in the
    # same pass, rather than a second evaluation of the whole detail.
    grand = F.sum("total_ex_tax").over(Window.partitionBy())
    return per.select(
        "charge_code",
        "shipments",
        "containers",
        "charge_lines",
        "total_ex_tax",
        C.per_container("total_ex_tax", "containers").alias("avg_per_container"),
        C.percent("total_ex_tax", grand).alias("share_of_spend_pct"),
    )


def consignor_summary(detail: DataFrame) -> DataFrame:
    return _spend_by(detail, ["consignor"])


def lane_summary(detail: DataFrame) -> DataFrame:
    return _spend_by(detail, ["origin", "destination"])


def monthly_summary(detail: DataFrame) -> DataFrame:
    dated = detail.where(F.col("etd").isNotNull()).withColumn("month_start", C.month_start("etd"))
    out = _spend_by(dated, ["month_start"])
    return out.select(
        "month_start",
        F.date_format("month_start", "MMM yyyy").alias("month"),
        "shipments",
        "containers",
        "total_ex_tax",
        "avg_per_container",
    )


def lane_monthly_cost(detail: DataFrame) -> DataFrame:
    dated = detail.where(F.col("etd").isNotNull()).withColumn("month_start", C.month_start("etd"))
    return _spend_by(dated, ["origin", "destination", "month_start"])


def container_kpis(detail: DataFrame, shipments: DataFrame, unmatched: DataFrame) -> DataFrame:
    """The nine headline figures as (position, metric, value)."""
    d = per_job_container(detail, ["charge_code"]).agg(
        F.count_distinct("job").alias("jobs"),
        C.sum0("_rows").alias("rows"),
        C.sum0("_ex").alias("ex_tax"),
        C.sum0("_inc").alias("inc_tax"),
    )
    containers = detail.agg(F.count_distinct("container")).scalar()
    codes = detail.agg(F.count_distinct("charge_code")).scalar()
    return _kpi_rows(d, containers, codes, shipments, unmatched)


def _kpi_rows(d: DataFrame, containers, codes, shipments: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Stack the nine figures from a one-row aggregate (jobs, rows, ex_tax, inc_tax) and scalars."""
    listed = shipments.agg(F.count(F.lit(1))).scalar()
    missing = unmatched.agg(C.sum0("local_amount")).scalar()
    v = "decimal(38,2)"
    wide = d.select(
        F.col("jobs").cast(v).alias("m1"),
        listed.cast(v).alias("m2"),
        containers.cast(v).alias("m3"),
        F.col("rows").cast(v).alias("m4"),
        codes.cast(v).alias("m5"),
        F.col("ex_tax").cast(v).alias("m6"),
        F.col("inc_tax").cast(v).alias("m7"),
        F.coalesce(C.per_container("ex_tax", containers), F.lit(0)).cast(v).alias("m8"),
        F.bround(missing, 2).cast(v).alias("m9"),
    )
    return _stack_kpis(wide)


def _stack_kpis(wide: DataFrame) -> DataFrame:
    """(m1..m9) -> nine (position, metric, value) rows."""
    v = "decimal(38,2)"
    names = [
        "Shipments billed",
        "Shipments in listing",
        "Containers",
        "Charge lines allocated",
        "Charge codes",
        f"Total ex tax ({config.LOCAL_CURRENCY})",
        f"Total inc tax ({config.LOCAL_CURRENCY})",
        f"Average per container ({config.LOCAL_CURRENCY})",
        f"Unmatched charges excluded ({config.LOCAL_CURRENCY})",
    ]
    stack = ", ".join(f"{i + 1}, '{n}', m{i + 1}" for i, n in enumerate(names))
    return wide.selectExpr(f"stack({len(names)}, {stack}) AS (position, metric, value)").select(
        F.col("position").cast("int"), "metric", F.col("value").cast(v)
    )


def top_charge_codes(code_summary: DataFrame, k: int = 15) -> DataFrame:
    """The k codes with the largest ex-tax spend (a top-k over the small per-code table)."""
    w = Window.orderBy(F.col("total_ex_tax").desc(), F.col("charge_code").asc())
    top = code_summary.orderBy(F.col("total_ex_tax").desc(), F.col("charge_code").asc()).limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "charge_code", "total_ex_tax")


def container_matrix(detail: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """Ex-tax money per (job, container, size) by charge code, plus a row total.

    Code columns are prefixed ``code_`` so a code named TOTAL cannot collide with
    the total; codes that differ in case alone are numbered.  Pass ``codes`` for a fixed schema; otherwise they are discovered.
    """
    if codes is None:
        codes = sorted(r[0] for r in detail.select("charge_code").distinct().collect())
    # Rows stay narrow until a container's sums are together: a column per code would make every shuffled row wide.
    # The columns aren't a pivot's, as codes can hold any character and differ in case alone.
    keys, money = ["job", "container", "container_size"], "decimal(38,2)"
    sums = detail.groupBy(*keys, "charge_code").agg(F.sum(EX_TAX).cast(money).alias("_sum"))
    wanted = F.col("charge_code").isin(codes) if codes else F.lit(False)
    rows = sums.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.when(wanted, F.struct("charge_code", "_sum")))).alias("_cells"),
        C.sum0(F.when(wanted, F.col("_sum"))).cast(money).alias("total"))
    cells = [F.try_element_at("_cells", F.lit(c)).alias(name) for c, name in zip(codes, C.unique_names([f"code_{c}" for c in codes]))]
    return rows.select(*keys, *cells, "total")


def group_runs(detail: DataFrame) -> DataFrame:
    """Runs of detail rows per (job, container) in export order, with alternating bands.

    The run number is a gap-free rank over the distinct pairs, computed on the
    per-pair aggregate with a distributed row number (no single-task window).
    """
    pairs = detail.groupBy("job", "container").agg(F.count(F.lit(1)).alias("rows"))
    ranked = global_row_number(pairs, ["job", "container"], "run_id")
    return ranked.select(
        "job",
        "container",
        F.col("run_id").cast("bigint").alias("run_id"),
        ((F.col("run_id") - 1) % 2).cast("int").alias("band"),
        "rows",
    )


def reused_containers(table: DataFrame) -> DataFrame:
    """Container numbers found on two or more distinct jobs (placeholder excluded)."""
    real = table.where(F.col("container") != config.NO_CONTAINER).select("container", "job").distinct()
    return (
        real.groupBy("container")
        .agg(F.count(F.lit(1)).alias("jobs"), F.array_sort(F.collect_list("job")).alias("job_list"))
        .where(F.col("jobs") >= 2)
    )


def approx_distinct_containers_by_lane(detail: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Sketched distinct containers per lane, exact for small lanes, with exact money."""
    lanes = detail.where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
    return lanes.groupBy("origin", "destination").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("container", log_buckets)).cast("double").alias("containers_estimate"),
        C.sum0(EX_TAX).cast("decimal(38,2)").alias("total_ex_tax"),
    )


def container_cost_quantiles(summary: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of per-container ex-tax cost per lane."""
    vals = summary.where(
        F.col("origin").isNotNull()
        & F.col("destination").isNotNull()
        & (F.col("container") != config.NO_CONTAINER)
    )
    return vals.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("total_ex_tax").cast("double"), 0.5, accuracy).alias("p50"),
        F.percentile_approx(F.col("total_ex_tax").cast("double"), 0.9, accuracy).alias("p90"),
    )


def container_size_cost(detail: DataFrame) -> DataFrame:
    """Ex-tax cost per container size on each lane, for comparing rates by equipment type.

    Placeholder rows (jobs without containers) and rows without a size or lane are
    left out; containers are counted by number, once per lane and size.
    """
    rows = detail.where(
        (F.col("container") != config.NO_CONTAINER)
        & (F.col("container_size") != "")
        & F.col("origin").isNotNull()
        & F.col("destination").isNotNull()
    )
    return _spend_by(rows, ["origin", "destination", "container_size"])


def late_invoices(matched: DataFrame, late_days: int = 30) -> DataFrame:
    """Charge lines dated long after their shipment's ETD, per consignor and ETD month.

    Works on matched charge lines (one row per line, before the container split):
    ``late_lines`` counts lines whose charge date is more than ``late_days`` after
    the ETD, ``late_local_amount`` sums their local amounts and ``max_days_late``
    is the longest gap.  Lines without a charge date or an ETD are left out.
    """
    dated = matched.where(
        F.col("_job").isNotNull() & F.col("tax_date").isNotNull() & F.col("_ctx_etd").isNotNull()
        & F.col("_ctx_consignor").isNotNull()
    ).select(
        F.col("_ctx_consignor").alias("consignor"),
        C.month_start("_ctx_etd").alias("month_start"),
        F.datediff(F.col("tax_date").cast("date"), F.col("_ctx_etd").cast("date")).alias("_days"),
        "local_amount",
    )
    late = F.col("_days") > late_days
    return dated.groupBy("consignor", "month_start").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late_lines"),
        C.sum0(F.when(late, F.col("local_amount"))).cast("decimal(38,4)").alias("late_local_amount"),
        F.max("_days").cast("int").alias("max_days_late"),
    ).where(F.col("late_lines") > 0)


# ------------------------------------------------------------------------------
# Summaries from matched lines, without expanding lines over containers.
#
# A line's shares always add up to its amount rounded to cents, so any total over
# detail rows equals a total over lines of their rounded amounts; a line has
# ``containers_on_job`` detail rows.  Container counts come from each job's
# container list, joined per (key, job) after the lines are aggregated.  These
# give the same results as the detail-based summaries while the detail (lines
# times containers) is never built.


def matched_values(totals: DataFrame) -> DataFrame:
    """Totals per listed job and charge code, reduced to what the summaries need."""
    return totals.where(F.col("_job").isNotNull()).select(
        F.col("_job").alias("job"),
        "charge_code",
        (F.col("_lines") * F.col("_n")).alias("_rows"),
        "_ex",
        "_inc",
        *[F.col(f"_ctx_{c}").alias(c) for c in config.CONTEXT_COLUMNS],
    )


def _per_key_job(lines: DataFrame, keys: list) -> DataFrame:
    return lines.groupBy(*keys, "job").agg(
        F.sum("_rows").alias("_rows"), F.sum("_ex").alias("_ex"), F.sum("_inc").alias("_inc")
    )


def _container_names(job_containers: DataFrame) -> DataFrame:
    """(job, container) for every distinct container value of each listed job."""
    return job_containers.select(
        F.col("job").alias("_cjob"), F.explode(F.array_distinct(F.col("containers.container"))).alias("container")
    )


def _distinct_containers(per: DataFrame, job_containers: DataFrame, keys: list) -> DataFrame:
    names = _container_names(job_containers)
    pairs = per.select(*keys, "job").join(names, F.col("job") == F.col("_cjob"), "inner")
    return pairs.groupBy(*keys).agg(F.count_distinct("container").alias("containers"))


def spend_by_from_lines(lines: DataFrame, job_containers: DataFrame, keys: list) -> DataFrame:
    """shipments, containers, total_ex_tax, avg_per_container per ``keys`` (NULL keys dropped)."""
    rows = lines
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    per = _per_key_job(rows, keys)
    totals = per.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("shipments"), C.sum0("_ex").cast("decimal(38,2)").alias("total_ex_tax")
    )
    return (
        totals.join(_distinct_containers(per, job_containers, keys), keys, "inner")
        .select(*keys, "shipments", "containers", "total_ex_tax")
        .withColumn("avg_per_container", C.per_container("total_ex_tax", "containers"))
    )


def with_month(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("etd").isNotNull()).withColumn("month_start", C.month_start("etd"))


def monthly_summary_from_lines(lines: DataFrame, job_containers: DataFrame) -> DataFrame:
    out = spend_by_from_lines(with_month(lines), job_containers, ["month_start"])
    return out.select("month_start", F.date_format("month_start", "MMM yyyy").alias("month"), "shipments",
                      "containers", "total_ex_tax", "avg_per_container")


def charge_code_summary_from_lines(lines: DataFrame, job_containers: DataFrame) -> DataFrame:
    per = _per_key_job(lines, ["charge_code"])
    totals = per.groupBy("charge_code").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("_rows").alias("charge_lines"),
        C.sum0("_ex").cast("decimal(38,2)").alias("total_ex_tax"),
    )
    joined = totals.join(_distinct_containers(per, job_containers, ["charge_code"]), "charge_code", "inner")
    grand = F.sum("total_ex_tax").over(Window.partitionBy())
    return joined.select(
        "charge_code",
        "shipments",
        "containers",
        "charge_lines",
        "total_ex_tax",
        C.per_container("total_ex_tax", "containers").alias("avg_per_container"),
        C.percent("total_ex_tax", grand).alias("share_of_spend_pct"),
    )


def job_cost_summary_from_lines(lines: DataFrame, job_containers: DataFrame, shipments: DataFrame) -> DataFrame:
    per = _per_key_job(lines, [])
    sizes = job_containers.select(
        F.col("job").alias("_cjob"), F.size(F.array_distinct(F.col("containers.container"))).cast("long").alias("containers")
    )
    out = per.join(sizes, F.col("job") == F.col("_cjob"), "inner").select(
        "job",
        "containers",
        F.col("_rows").alias("charge_lines"),
        F.col("_ex").cast("decimal(38,2)").alias("total_ex_tax"),
        F.col("_inc").cast("decimal(38,2)").alias("total_inc_tax"),
    ).withColumn("cost_per_container", C.per_container("total_ex_tax", "containers"))
    ctx = shipments.select(
        "job", "consignor", "origin", "destination", "discharge_port", "vessel", "shipping_line", "mode",
        "incoterms", "container_count", "teu", "etd", "eta", "ata",
        *[c if c in shipments.columns else F.lit(None).cast("string").alias(c) for c in ("entry_ref", "order_reference")],
    )
    return out.join(ctx, "job", "left")


def container_kpis_from_lines(totals: DataFrame, job_containers: DataFrame, shipments: DataFrame) -> DataFrame:
    """The nine headline figures from the totals per job and charge code, listed or not.

    Line counts, money, distinct jobs and codes and the unmatched amount come from
    a single aggregate; distinct containers from the billed jobs' container lists.
    """
    hit = F.col("_job").isNotNull()
    stats = totals.agg(
        F.count_distinct(F.when(hit, F.col("_job"))).alias("jobs"),
        C.sum0(F.when(hit, F.col("_lines") * F.col("_n"))).alias("rows"),
        C.sum0(F.when(hit, F.col("_ex"))).alias("ex_tax"),
        C.sum0(F.when(hit, F.col("_inc"))).alias("inc_tax"),
        F.count_distinct(F.when(hit, F.col("charge_code"))).alias("codes"),
        C.sum0(F.when(~hit, F.col("_billed"))).alias("missing"),
    )
    billed = totals.where(hit).select(F.col("_job").alias("job")).distinct()
    names = _container_names(job_containers)
    containers = billed.join(names, F.col("job") == F.col("_cjob"), "inner").agg(
        F.count_distinct("container")
    ).scalar()
    listed = shipments.agg(F.count(F.lit(1))).scalar()
    v = "decimal(38,2)"
    wide = stats.select(
        F.col("jobs").cast(v).alias("m1"),
        listed.cast(v).alias("m2"),
        containers.cast(v).alias("m3"),
        F.col("rows").cast(v).alias("m4"),
        F.col("codes").cast(v).alias("m5"),
        F.col("ex_tax").cast(v).alias("m6"),
        F.col("inc_tax").cast(v).alias("m7"),
        F.coalesce(C.per_container("ex_tax", containers), F.lit(0)).cast(v).alias("m8"),
        F.bround(F.col("missing"), 2).cast(v).alias("m9"),
    )
    return _stack_kpis(wide)


def position_totals(matched: DataFrame, job_containers: DataFrame, keys: list | None = None) -> DataFrame:
    """Allocated totals per (keys, job, position) without expanding lines over containers.

    A line's share at position p is its low share plus one cent (with the line's
    sign) when p <= its remainder.  Per (keys, job) the total at p is therefore the
    sum of low shares plus the sum of one-cent bumps of lines whose remainder is
    at least p: a running sum over a histogram of remainders, which has at most
    one row per container of the job.  Returns (keys, job, position, container,
    container_size, _rows, _ex, _inc) with ``_rows`` the number of lines.
    """
    keys = list(keys or [])
    m = matched.where(F.col("_job").isNotNull()).select(
        F.col("_job").alias("job"),
        *[(C.normalized_code("charge_code") if k == "charge_code" else F.col(k)).alias(k) for k in keys],
        C.share_bounds("local_amount", F.col("_n")).alias("_bex"),
        C.share_bounds("local_total", F.col("_n")).alias("_binc"),
    )
    # The joined lines are aggregated once, per measure and remainder; all else derives from that.
    measures = [
        F.struct(F.lit(name).alias("_m"), F.col(f"{b}.extra").alias("_e"), F.col(f"{b}.low").alias("_low"),
                 (F.col(f"{b}.high") - F.col(f"{b}.low")).alias("_d"))
        for name, b in (("ex", "_bex"), ("inc", "_binc"))
    ]
    parts = m.select(*keys, "job", F.inline(F.array(*measures))).groupBy(*keys, "job", "_m", "_e").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("_low").alias("_low"), F.sum("_d").alias("_d"))
    ensure_checkpoint_dir(matched.sparkSession)
    parts = parts.checkpoint()
    ex = F.col("_m") == "ex"
    base = parts.groupBy(*keys, "job").agg(
        F.sum(F.when(ex, F.col("_rows"))).alias("_rows"),
        F.sum(F.when(ex, F.col("_low"))).alias("_low_ex"),
        F.sum(F.when(~ex, F.col("_low"))).alias("_low_inc"),
    )
    hist = parts.where(F.col("_e") > 0)
    # One row per distinct remainder of a job and measure: bounded by the job's container count.
    w = Window.partitionBy(*keys, "job", "_m").orderBy(F.col("_e").desc())
    ranged = hist.select(
        *keys,
        "job",
        "_m",
        F.sum("_d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.coalesce(F.lead("_e").over(w), F.lit(0)).alias("_below"),
        "_e",
    )
    bumps = (
        ranged.select(
            *keys,
            "job",
            "_m",
            "_cum",
            F.explode(F.sequence((F.col("_below") + 1).cast("int"), F.col("_e").cast("int"))).alias("position"),
        )
        .groupBy(*keys, "job", "position")
        .agg(
            F.sum(F.when(F.col("_m") == "ex", F.col("_cum"))).alias("_bump_ex"),
            F.sum(F.when(F.col("_m") == "inc", F.col("_cum"))).alias("_bump_inc"),
        )
    )

    slots = base.join(job_containers.withColumnRenamed("job", "_cjob"), F.col("job") == F.col("_cjob"), "inner")
    slots = slots.select(*keys, "job", "_rows", "_low_ex", "_low_inc",
                         F.posexplode("containers").alias("_pos", "_c")).select(
        *keys, "job", (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_c.container").alias("container"), F.col("_c.container_size").alias("container_size"),
        "_rows", "_low_ex", "_low_inc",
    )
    zero = F.lit(0)
    return slots.join(bumps, [*keys, "job", "position"], "left").select(
        *keys, "job", "position", "container", "container_size", "_rows",
        (F.col("_low_ex") + F.coalesce("_bump_ex", zero)).cast("decimal(38,2)").alias("_ex"),
        (F.col("_low_inc") + F.coalesce("_bump_inc", zero)).cast("decimal(38,2)").alias("_inc"),
    )


def container_summary_from_positions(positions: DataFrame, shipments: DataFrame) -> DataFrame:
    """container_summary from position totals per charge code."""
    per = positions.groupBy("job", "container", "container_size").agg(
        F.sum("_rows").alias("charge_lines"),
        F.count_distinct("charge_code").alias("charge_codes"),
        C.sum0("_ex").cast("decimal(38,2)").alias("total_ex_tax"),
        C.sum0("_inc").cast("decimal(38,2)").alias("total_inc_tax"),
    )
    return per.join(shipments.select("job", *config.CONTEXT_COLUMNS), "job", "left")


def container_summary_from_lines(matched: DataFrame, values: DataFrame, job_containers: DataFrame,
                                 shipments: DataFrame) -> DataFrame:
    """container_summary from position totals (no line expansion); ``values`` has each job's charge codes."""
    per = position_totals(matched, job_containers).groupBy("job", "container", "container_size").agg(
        F.sum("_rows").alias("charge_lines"),
        C.sum0("_ex").cast("decimal(38,2)").alias("total_ex_tax"),
        C.sum0("_inc").cast("decimal(38,2)").alias("total_inc_tax"),
    )
    codes = values.groupBy("job").agg(F.count_distinct("charge_code").alias("charge_codes"))
    ctx = shipments.select("job", *config.CONTEXT_COLUMNS)
    return (
        per.join(codes, "job", "inner")
        .select("job", "container", "container_size", "charge_lines", "charge_codes", "total_ex_tax", "total_inc_tax")
        .join(ctx, "job", "left")
    )


def group_runs_from_lines(matched: DataFrame, job_containers: DataFrame) -> DataFrame:
    """group_runs from position totals: a container's rows are its lines times its listings."""
    pairs = position_totals(matched, job_containers).groupBy("job", "container").agg(F.sum("_rows").alias("rows"))
    ranked = global_row_number(pairs, ["job", "container"], "run_id")
    return ranked.select(
        "job",
        "container",
        F.col("run_id").cast("bigint").alias("run_id"),
        ((F.col("run_id") - 1) % 2).cast("int").alias("band"),
        "rows",
    )


def container_matrix_from_lines(matched: DataFrame, job_containers: DataFrame,
                                codes: list[str] | None = None) -> DataFrame:
    """container_matrix from per-code position totals (no line expansion)."""
    per = position_totals(matched, job_containers, ["charge_code"]).withColumnRenamed("_ex", EX_TAX)
    return container_matrix(per, codes)


def container_size_cost_from_lines(matched: DataFrame, job_containers: DataFrame, shipments: DataFrame) -> DataFrame:
    """container_size_cost from position totals with each job's lane attached."""
    lanes = shipments.select(F.col("job").alias("_ljob"), "origin", "destination")
    per = position_totals(matched, job_containers).join(lanes, F.col("job") == F.col("_ljob"), "inner")
    rows = per.where(
        (F.col("container") != config.NO_CONTAINER)
        & (F.col("container_size") != "")
        & F.col("origin").isNotNull()
        & F.col("destination").isNotNull()
    )
    keys = ["origin", "destination", "container_size"]
    return rows.groupBy(*keys).agg(
        F.count_distinct("job").alias("shipments"),
        F.count_distinct("container").alias("containers"),
        C.sum0("_ex").cast("decimal(38,2)").alias("total_ex_tax"),
    ).withColumn("avg_per_container", C.per_container("total_ex_tax", "containers"))
