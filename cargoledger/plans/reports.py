"""Report bundles and end-to-end jobs.

Writers take an output folder; when none is given they write under a fresh
folder inside the session's shared checkpoint folder (``spark.checkpoint.dir``).
Intermediate tables that several outputs read (the charge detail, the matched
lines) are written once to that shared folder and read back, which both cuts
lineage and lets a rerun after a lost executor restart from stored data.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoledger import config
from cargoledger.functions import columns as C
from cargoledger.operators import allocation as A
from cargoledger.operators import billing_report as B
from cargoledger.operators import container_report as R
from cargoledger.operators import filters as FL
from cargoledger.operators import listing as L
from cargoledger.operators.skew import split_hot_join
from cargoledger.plans.billing_report import ReportInputs, report_inputs
from cargoledger.session import scratch_path, table_exists
from cargoledger.sources import exports as X
from cargoledger.sources import sheets as S
from cargoledger.sources import sinks
from cargoledger.sources import tables
from cargoledger.sources import workbook as W

BILLING_TABLES = ("Billing Detail", "Shipment Summary", "Billing Summary", "Supplier Summary", "Analysis")
#: A task writes at most so many partitions of a table side by side; with more, it sorts the remaining rows.
MOST_OPEN = 100


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or scratch_path(spark, name)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and read it back (lineage cut, reusable)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def lines_of_jobs(lines: DataFrame, first: DataFrame, kept: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Charge lines of the kept jobs with their shipment; hot jobs are split over tasks.

    The listing is cut down to the kept jobs first, so the lines are joined once.
    With a ``scope`` a job can be kept by several scopes (views); those are gathered
    into one array per job (bounded by the number of views), and the lines are
    repeated per scope after the join.
    """
    listing = first.select(*B.LISTING_FIELDS)
    if not scope:
        listing = listing.join(kept, "shipment_job", "left_semi")
        return split_hot_join(lines, F.col("job"), listing, "shipment_job", how="inner")
    scopes = kept.groupBy("shipment_job").agg(F.collect_list(F.struct(*scope)).alias("_scopes"))
    joined = split_hot_join(lines, F.col("job"), listing.join(scopes, "shipment_job"), "shipment_job", how="inner")
    return joined.withColumn("_s", F.explode("_scopes")).select("*", *[F.col(f"_s.{c}").alias(c) for c in scope])


def scoped_supplier_summary(jobs: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Supplier summary over the report's (kept) jobs: lines, money and declared containers."""
    return (
        B.report_jobs(jobs)
        .where(F.col("supplier_name").isNotNull())
        .groupBy(*scope, "supplier_name")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.sum("lines").alias("charge_lines"),
            F.sum("local_total").cast(B.M4).alias("local_total"),
            F.sum("container_count").cast("bigint").alias("container_count"),
        )
    )


def billing_bundle_tables(r: ReportInputs) -> list[sinks.BundleTable]:
    """The five billing-report tables with no filter set: all report jobs are kept."""
    kept = B.report_jobs(r.jobs).select("shipment_job")
    detail = B.billing_detail(lines_of_jobs(r.lines, r.first, kept))
    shipments = L.shipment_summary(r.first.join(kept, "shipment_job", "left_semi"))
    frames = [
        (detail, "billing_detail"),
        (shipments.orderBy("shipment_job"), "shipment_summary"),
        (B.billing_summary(r.jobs).orderBy("shipment_job"), "billing_summary"),
        (scoped_supplier_summary(r.jobs).orderBy(F.col("local_total").desc(), "supplier_name"), "supplier_summary"),
        (B.analysis_sections(r.jobs, r.by_currency, r.by_description).orderBy("section_no", "position"), "analysis"),
    ]
    return [sinks.BundleTable(i + 1, name, df, kind) for i, (name, (df, kind)) in enumerate(zip(BILLING_TABLES, frames))]


def write_billing_bundle(r: ReportInputs, out_dir: str) -> DataFrame:
    return sinks.write_bundle(r.lines.sparkSession, billing_bundle_tables(r), out_dir)


def billing_report_bundle(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the unfiltered billing report (five tables, in order) and return its manifest."""
    return write_billing_bundle(report_inputs(spark, data_dir), _out(spark, out_dir, "billing-report"))


def view_tables(r: ReportInputs, views: DataFrame) -> list[sinks.BundleTable]:
    """The five billing-report tables for the jobs that each view keeps, with its ``view_id``.

    All views are computed together, so the lines are read once however many there are.
    """
    scope = ("view_id",)
    view_jobs = materialize(FL.cross_filter(views, r.jobs).join(r.jobs, "shipment_job"),
                            scratch_path(views.sparkSession, "view-jobs"))
    kept = view_jobs.select("view_id", "shipment_job")
    frames = [
        (lines_of_jobs(r.lines, r.first, kept, scope).select("view_id", *B.DETAIL_COLUMNS), "billing_detail"),
        (r.first.join(kept, "shipment_job", "inner").select("view_id", *L.SHIPMENT_SUMMARY_COLUMNS),
         "shipment_summary"),
        (view_jobs.select("view_id", "shipment_job", *B.SUMMARY_CONTEXT, "aud", "usd", "local_total"),
         "billing_summary"),
        (scoped_supplier_summary(view_jobs, scope), "supplier_summary"),
        (B.analysis_sections(view_jobs, r.by_currency, r.by_description, scope, views), "analysis"),
    ]
    return [sinks.BundleTable(i + 1, name, df, kind) for i, (name, (df, kind)) in enumerate(zip(BILLING_TABLES, frames))]


def saved_view_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the filtered billing report of every saved view: a folder ``view_id=N`` with its five tables.

    Each table is computed once for all views and stored by view; every view's part
    is then moved to its folder, without writing its rows again.  Only where an earlier run left
    a table, and where a view has no rows, a table is written there.  Views are filter sets
    that people save, few enough to list.  Returns the manifest (view_id, position,
    table_name, rows).
    """
    out = _out(spark, out_dir, "saved-views")
    stage = f"{out}/_work/{uuid.uuid4().hex}"
    views = tables.report_views(spark, data_dir)
    ids = list(dict.fromkeys(r["view_id"] for r in views.select("view_id").collect()))
    stored = []
    for t in view_tables(report_inputs(spark, data_dir), views):
        frame = sinks.with_headers(t.frame, t.kind)
        path = sinks.table_path(stage, t.position, t.name)
        with sinks.open_parts(spark, min(len(ids), MOST_OPEN)):
            frame.write.partitionBy("view_id").parquet(path)
        # Without a row there is no file to take the columns from.
        stored.append((t, path, spark.read.schema(frame.schema).parquet(path)))

    manifest = None
    for t, _, frame in stored:
        counts = frame.groupBy("view_id").agg(F.count(F.lit(1)).alias("rows"))
        entry = views.select("view_id").join(counts, "view_id", "left").select(
            "view_id",
            F.lit(t.position).cast("int").alias("position"),
            F.lit(t.name).alias("table_name"),
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        )
        manifest = entry if manifest is None else manifest.unionByName(entry)
    manifest = materialize(manifest.coalesce(1), f"{stage}/manifest")

    def place(part: tuple[int, sinks.BundleTable, str, DataFrame]) -> None:
        view, t, path, frame = part
        target = sinks.table_path(f"{out}/view_id={view}", t.position, t.name)
        if not sinks.move_new(spark, f"{path}/view_id={view}", target):
            frame.where(F.col("view_id") == view).drop("view_id").write.mode("overwrite").parquet(target)

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(place, [(view, *part) for view in ids for part in stored]))
    return materialize(manifest, f"{out}/_manifest")


#: Full-container sea freight under two Incoterms in the first half of 2024.
SEA_FREIGHT_2024_H1 = {
    "incoterms": ["FOB", "CIF"],
    "modes": ["FCL"],
    "months": ["Jan 2024", "Feb 2024", "Mar 2024", "Apr 2024", "May 2024", "Jun 2024"],
}


def adhoc_report_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        filters: dict[str, list[str]] = SEA_FREIGHT_2024_H1) -> DataFrame:
    """Write the billing report for filters picked on the spot; returns its billing summary.

    ``filters`` holds lists named as in a saved view (suppliers, loading_ports,
    destination_ports, incoterms, modes, months); one that is missing or empty
    filters nothing.  All five tables are written, empty ones too, with a manifest.
    """
    out = _out(spark, out_dir, "adhoc-report")
    found = view_tables(report_inputs(spark, data_dir), FL.adhoc_view(spark, **filters))
    sinks.write_bundle(spark, [replace(t, frame=t.frame.drop("view_id")) for t in found], out)
    return sinks.from_headers(spark.read.parquet(sinks.table_path(out, 3, "Billing Summary")), "billing_summary")


# ------------------------------------------------------------------ container side


def container_summary_tables(totals: DataFrame, positions: DataFrame, shipments: DataFrame) -> list[sinks.BundleTable]:
    """The report's tables other than the charge detail and the unmatched charges, from two small ones.

    ``totals`` sums the lines of each job and charge code, ``positions`` what they put on each of the job's containers.
    """
    def largest_first(df: DataFrame, *keys: str) -> DataFrame:
        # Report order: biggest spend first, ties by key (these tables are aggregates).
        return df.orderBy(F.col("total_ex_tax").desc(), *keys)

    values, held = R.matched_values(totals), A.shipment_containers(shipments).select("job", "containers")
    matrix = R.container_matrix(positions.withColumnRenamed("_ex", R.EX_TAX))
    frames = [
        (1, "KPIs", R.container_kpis_from_lines(totals, held, shipments).orderBy("position"), "kpis"),
        (3, "Container Matrix", matrix.orderBy("job", "container", "container_size"), "container_matrix"),
        (4, "Container Summary", largest_first(R.container_summary_from_positions(positions, shipments), "job", "container"), "container_summary"),
        (5, "Shipment Summary", largest_first(R.job_cost_summary_from_lines(values, held, shipments), "job"), "job_cost_summary"),
        (6, "Charge Code Summary", largest_first(R.charge_code_summary_from_lines(values, held), "charge_code"), "charge_code_summary"),
        (7, "Consignor Summary", largest_first(R.spend_by_from_lines(values, held, ["consignor"]), "consignor"), "spend_summary"),
        (8, "Lane Summary", largest_first(R.spend_by_from_lines(values, held, ["origin", "destination"]), "origin", "destination"), "spend_summary"),
        (9, "Monthly Summary", R.monthly_summary_from_lines(values, held).orderBy("month_start"), "spend_summary"),
    ]
    return [sinks.BundleTable(*t) for t in frames]


def write_container_bundle(lines: DataFrame, shipments: DataFrame, out: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the container report; returns (manifest, stored detail, stored unmatched lines).

    Lines are joined to the listing once; the joined lines are kept (memory, then disk) while the charge detail,
    the unmatched lines and the totals that all other tables come from are written.  Nothing but the detail itself
    is made from lines expanded over containers.  Tables that an earlier run left in the folder don't survive.
    """
    spark = lines.sparkSession
    matched = A.match_lines(lines, shipments).persist(StorageLevel.MEMORY_AND_DISK)
    written = []

    def write(df: DataFrame, position: int, name: str, kind: str, *order: str) -> DataFrame:
        path = sinks.table_path(out, position, name)
        if sinks.left_out(df, path):
            return df
        written.append((position, name, sinks.write_table(sinks.with_headers(df.orderBy(*order) if order else df, kind), path)))
        return sinks.from_headers(spark.read.parquet(path), kind).select(*df.columns)

    # File and row let the sort divide a job's rows between tasks.
    detail = write(A.allocate_matched(matched), 2, "Charge Detail", "charge_detail", "job", "container", "charge_code", "source_file", "source_row")
    unmatched = write(A.unmatched_from(matched, lines.columns), 10, "Unmatched Charges", "charge_lines")
    held = A.shipment_containers(shipments).select("job", "containers")
    positions = materialize(R.position_totals(matched, held, ["charge_code"]), f"{out}/_work/positions")
    matched.unpersist()
    totals = materialize(A.match_totals(lines, shipments), f"{out}/_work/totals")
    manifest = sinks.write_bundle(spark, container_summary_tables(totals, positions, shipments), out, skip_empty=True, written=written)
    return manifest, detail, unmatched


def container_report_bundle(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the container-breakdown report (empty tables skipped) and return its manifest."""
    out = _out(spark, out_dir, "container-report")
    lines = tables.charge_lines(spark, data_dir)
    shipments = materialize(L.container_shipments(tables.container_listing(spark, data_dir)), f"{out}/_work/shipments")
    return write_container_bundle(lines, shipments, out)[0]


def charge_detail_table_write(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Store the charge detail partitioned by ETD month; a rerun replaces the table whole.

    The new version is written to a fresh folder and only then published by
    swapping a small pointer file, so readers see the old table or the new one,
    never a mix.  Returns the stored table read back.
    """
    root = _out(spark, table_dir, "charge-detail")
    lines = tables.charge_lines(spark, data_dir)
    shipments = L.container_shipments(tables.container_listing(spark, data_dir))
    detail = A.allocate_charges(lines, shipments).withColumn("month_start", F.trunc(F.col("etd").cast("date"), "month"))
    return publish_table(detail, root, partition_by=["month_start"])


def publish_table(df: DataFrame, root: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a new version of a table under ``root`` and point readers at it atomically.

    Every version goes to its own folder; publishing appends one row to a version
    log only after the version is fully written.  Readers take the logged version
    with the highest number, whatever the clock says, so they see the old table or
    the new one, never a mix, and a job that dies half-way leaves the previous
    version in place.
    """
    spark = df.sparkSession
    version = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        with sinks.open_parts(spark, MOST_OPEN):
            writer.partitionBy(*partition_by).parquet(version)
    else:
        writer.parquet(version)
    log = f"{root.rstrip('/')}/_versions"
    last = spark.read.parquet(log).agg(F.max("number")).first()[0] if table_exists(spark, log) else 0
    entry = spark.createDataFrame([(last + 1, version)], "number long, path string")
    entry.coalesce(1).write.mode("append").parquet(log)
    return read_published(spark, root)


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The newest published version of the table under ``root``."""
    latest = spark.read.parquet(f"{root.rstrip('/')}/_versions").orderBy(F.col("number").desc()).first()
    return spark.read.parquet(latest["path"])


def workbook_burst(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   max_rows: int = config.SHEET_MAX_DATA_ROWS) -> DataFrame:
    """Write the charge detail as one workbook per consignor; refuse groups over the sheet limit.

    Group sizes are counted first (a map-side combined aggregate).  Groups over the
    limit are never gathered: their rows are dropped from the write by a broadcast
    anti join against the list of too-large groups, which has at most
    ``rows / max_rows`` entries.  Returns (consignor, rows, status) per group.
    """
    out = _out(spark, out_dir, "workbooks")
    lines = tables.charge_lines(spark, data_dir)
    shipments = L.container_shipments(tables.container_listing(spark, data_dir))
    detail = materialize(A.allocate_charges(lines, shipments), f"{out}/_work/detail")
    counts = materialize(detail.groupBy("consignor").agg(F.count(F.lit(1)).alias("rows")), f"{out}/_work/counts")
    too_large = counts.where(F.col("rows") > max_rows).select("consignor")
    null_too_large = too_large.where(F.col("consignor").isNull()).agg(F.count(F.lit(1)) > 0).scalar()
    writable = detail.join(F.broadcast(too_large.where(F.col("consignor").isNotNull())), "consignor", "left_anti")
    writable = writable.where(~(F.col("consignor").isNull() & null_too_large))
    columns = list(A.DETAIL_COLUMNS)
    headers = [sinks.REPORT_HEADERS["charge_detail"].get(c, c) for c in columns]
    written = materialize(
        W.write_workbooks(writable, "consignor", out, columns, headers, ["job", "container", "charge_code"]),
        f"{out}/_work/written",
    )
    status = F.when(F.col("rows") > max_rows, F.lit("too_large")).when(F.col("_path").isNotNull(), F.lit("written"))
    return counts.join(
        written.select(F.col("key").alias("_key"), F.col("path").alias("_path")),
        counts["consignor"].eqNullSafe(F.col("_key")),
        "left",
    ).select("consignor", "rows", status.alias("status"))


# ------------------------------------------------------------------ end-to-end jobs


def billing_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Billing report from landed exports and raw listing sheets; returns the billing summary.

    Exports are decoded once into a stored table from which both the charge lines
    and the rejects table are cut.  Unmatched lines are counted into the bundle
    folder as ``_unmatched``.
    """
    out = _out(spark, out_dir, "billing-report-job")
    decoded = materialize(X.decode_exports(tables.export_files(spark, data_dir), "all"), f"{out}/_work/decoded")
    X.rejects(decoded).write.mode("overwrite").parquet(f"{out}/_rejects")
    lines = materialize(X.typed_lines(decoded), f"{out}/_work/lines")
    listing = S.normalize_shipments(tables.listing_sheets(spark, data_dir))
    first = materialize(L.keep_first(listing, "shipment_job"), f"{out}/_work/first")
    r = ReportInputs(lines, first)
    billed = lines.groupBy("job").agg(F.count(F.lit(1)).alias("lines"))
    unmatched = billed.join(first, billed["job"] == first["shipment_job"], "left_anti").agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("unmatched_lines"))
    unmatched.write.mode("overwrite").parquet(f"{out}/_unmatched")
    write_billing_bundle(r, out)
    return spark.read.parquet(sinks.table_path(out, 3, "Billing Summary")).select(
        *[F.col(f"`{h}`").alias(c) for c, h in sinks.REPORT_HEADERS["billing_summary"].items()]
    )


def _workbooks(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Landed workbooks of one kind, told by how their file names start; each is opened in the task that has it."""
    return tables.read_table(spark, data_dir, "workbook_files").where(F.col("path").rlike(f"(^|/){kind}_[^/]*$"))


def _workbook_lines(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Charge lines of the landed billing workbooks; unreadable ones go to a rejects table with the reason."""
    decoded = materialize(W.decode_workbooks(_workbooks(spark, data_dir, "billing")), f"{out}/_work/workbooks")
    W.workbook_rejects(decoded).write.mode("overwrite").parquet(f"{out}/_rejected_workbooks")
    return W.workbook_lines(decoded)


def _write_workbook_report(spark: SparkSession, data_dir: str, lines: DataFrame, out: str) -> DataFrame:
    """Write the billing report of ``lines`` and the landed listing workbooks, other currencies included.

    Returns the first listing row of each job.
    """
    sheets = W.sheet_rows(_workbooks(spark, data_dir, "listing"))
    sheets = materialize(sheets.withColumn("source_file", F.concat(F.lit(S.LISTING_PREFIX), "source_file")), f"{out}/_work/sheets")
    first = materialize(L.keep_first(S.normalize_shipments(sheets), "shipment_job"), f"{out}/_work/first")
    write_billing_bundle(ReportInputs(lines, first, other_currencies=True), out)
    return first


def workbook_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Billing report straight from dropped workbooks, exports and listings alike; returns the billing summary.

    Jobs billed only in other currencies than the report's two are in it, with both totals 0.
    """
    out = _out(spark, out_dir, "workbook-report-job")
    lines = materialize(_workbook_lines(spark, data_dir, out), f"{out}/_work/lines")
    _write_workbook_report(spark, data_dir, lines, out)
    return sinks.from_headers(spark.read.parquet(sinks.table_path(out, 3, "Billing Summary")), "billing_summary")


def month_end_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both reports from everything dropped at month end, and how they differ for each job.

    Exports may be CSV files or workbooks, listings are workbooks of either layout.  The billing report goes to
    ``billing`` and the container report to ``containers`` under the output folder.  Returned, and stored as
    ``_differences``: for each trimmed job its lines, the money billed, and how much of it each report holds.
    """
    out = _out(spark, out_dir, "month-end")
    exports = tables.export_files(spark, data_dir)
    missing = X.missing_everywhere(exports, also=W.workbook_headers(_workbooks(spark, data_dir, "billing")))
    if missing:
        raise X.MissingColumnsError(missing)
    decoded = materialize(X.decode_exports(exports, "all"), f"{out}/_work/decoded")
    X.rejects(decoded).write.mode("overwrite").parquet(f"{out}/_rejects")
    lines = materialize(X.typed_lines(decoded).unionByName(_workbook_lines(spark, data_dir, out)), f"{out}/_work/lines")

    first = _write_workbook_report(spark, data_dir, lines, f"{out}/billing")
    sheets = W.sheet_rows(_workbooks(spark, data_dir, "breakdown"))
    sheets = materialize(sheets.withColumn("source_file", F.concat(F.lit(S.BREAKDOWN_PREFIX), "source_file")), f"{out}/_work/sheets")
    shipments = materialize(S.normalize_container_shipments(sheets), f"{out}/_work/shipments")
    _, detail, _ = write_container_bundle(lines, shipments, f"{out}/containers")

    # Summed per job as it is written before the join: the billing report matches jobs exactly, padding included.
    m4 = "decimal(38,4)"
    billed = lines.groupBy("job").agg(F.count(F.lit(1)).alias("lines"), F.sum("local_total").alias("money"))
    billed = billed.join(first.select(F.col("shipment_job").alias("listed")), F.col("job") == F.col("listed"), "left")
    jobs = billed.groupBy(C.strip("job").alias("job")).agg(
        F.sum("lines").alias("lines"), C.sum0("money").cast(m4).alias("source_local_total"),
        C.sum0(F.when(F.col("listed").isNotNull(), F.col("money"))).cast(m4).alias("reported_local_total"))
    allocated = detail.groupBy(F.col("job").alias("_job")).agg(F.sum("allocated_local_total").alias("allocated"))
    allocated = jobs.join(allocated, F.col("job") == F.col("_job"), "left").withColumn(
        "allocated_local_total", F.coalesce("allocated", F.lit(0)).cast("decimal(38,2)"))
    result = allocated.select("job", "lines", "source_local_total", "reported_local_total", "allocated_local_total",
                              (F.col("reported_local_total") - F.col("allocated_local_total")).cast(m4).alias("difference"))
    return materialize(result, f"{out}/_differences")


def container_breakdown_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Container breakdown from landed exports and raw breakdown sheets, ending in reconciliation.

    Refuses to run, naming every missing column at once, when a required export
    column occurs in no readable file.  Writes the detail and report tables, the
    unmatched lines and both job diagnostics, and returns the reconciliation row.
    """
    exports = tables.export_files(spark, data_dir)
    missing = X.missing_everywhere(exports)
    if missing:
        raise X.MissingColumnsError(missing)
    out = _out(spark, out_dir, "container-breakdown-job")
    decoded = materialize(X.decode_exports(exports, "all"), f"{out}/_work/decoded")
    X.rejects(decoded).write.mode("overwrite").parquet(f"{out}/_rejects")
    lines = materialize(X.typed_lines(decoded), f"{out}/_work/lines")
    shipments = materialize(S.normalize_container_shipments(tables.listing_sheets(spark, data_dir)),
                            f"{out}/_work/shipments")
    _, detail, unmatched = write_container_bundle(lines, shipments, out)
    A.unmatched_jobs(unmatched).write.mode("overwrite").parquet(f"{out}/_unmatched_jobs")
    A.jobs_without_containers(lines, shipments).write.mode("overwrite").parquet(f"{out}/_jobs_without_containers")
    result = A.reconcile(detail, unmatched, lines)
    return materialize(result, f"{out}/_reconcile")
