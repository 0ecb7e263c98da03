"""Container allocation: split every charge line across its job's containers.

The listing is parsed once per shipment (higher-order functions run outside
code generation, so they stay on the small side, before the join).  Charge lines
are joined to it once with a skew-safe join, then exploded over the job's
containers; every money column is split in whole cents with a closed form, so no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoledger import config
from cargoledger.functions import columns as C
from cargoledger.operators.skew import split_hot_join

LINE_COLUMNS = (
    "source_file",
    "source_row",
    "job",
    "charge_code",
    "description",
    "currency",
    "amount",
    "tax",
    "total",
    "local_amount",
    "local_total",
    "exchange_rate",
    "tax_date",
)

DETAIL_COLUMNS = (
    "source_file",
    "source_row",
    "job",
    "container",
    "container_size",
    "position",
    "charge_code",
    "description",
    "currency",
    "containers_on_job",
    "line_total_ex_tax",
    "allocated_amount",
    "allocated_tax",
    "allocated_total",
    "allocated_local_amount",
    "allocated_local_total",
    *config.CONTEXT_COLUMNS,
    "charge_date",
)

_ALLOCATED = {
    "amount": "allocated_amount",
    "tax": "allocated_tax",
    "total": "allocated_total",
    "local_amount": "allocated_local_amount",
    "local_total": "allocated_local_total",
}


def _line_col(lines: DataFrame, name: str, dtype: str):
    return F.col(name) if name in lines.columns else F.lit(None).cast(dtype)


def shipment_containers(shipments: DataFrame) -> DataFrame:
    """One row per breakdown job with its parsed container array (placeholder when empty)."""
    parsed = shipments.select(
        "job", *config.CONTEXT_COLUMNS, C.container_pairs("container_list").alias("_pairs")
    )
    return parsed.select(
        "job",
        *config.CONTEXT_COLUMNS,
        F.when(F.coalesce(F.size("_pairs"), F.lit(0)) > 0, F.col("_pairs"))
        .otherwise(C.placeholder_pairs())
        .alias("containers"),
    ).withColumn("containers_on_job", F.size("containers"))


def parse_containers(shipments: DataFrame) -> DataFrame:
    """(job, position, container, container_size) for every parsed token; no placeholders."""
    return shipments.select("job", F.posexplode(C.container_pairs("container_list")).alias("_pos", "_c")).select(
        "job",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_c.container").alias("container"),
        F.col("_c.container_size").alias("container_size"),
    )


def container_table(shipments: DataFrame) -> DataFrame:
    """One row per container of every listed job, placeholder included, with context."""
    return shipment_containers(shipments).select(
        "job",
        F.posexplode("containers").alias("_pos", "_c"),
        *config.CONTEXT_COLUMNS,
    ).select(
        "job",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_c.container").alias("container"),
        F.col("_c.container_size").alias("container_size"),
        *config.CONTEXT_COLUMNS,
    )


def match_lines(lines: DataFrame, shipments: DataFrame, buckets: int | None = None) -> DataFrame:
    """Every charge line, with its job's container array when its trimmed job is listed.

    Unmatched lines keep NULL in ``_job``.  This is the single join both the
    allocation and the unmatched side are cut from.
    """
    right = shipment_containers(shipments)
    right = right.select(
        F.col("job").alias("_job"),
        F.col("containers").alias("_containers"),
        F.col("containers_on_job").alias("_n"),
        *[F.col(c).alias(f"_ctx_{c}") for c in config.CONTEXT_COLUMNS],
    )
    return split_hot_join(lines, C.strip("job"), right, "_job", how="left", buckets=buckets)


def match_totals(lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Charge lines summed per trimmed job and charge code, with the job's listing when it is listed.

    ``_lines`` counts them, ``_ex`` and ``_inc`` sum their amounts rounded to cents one by
    one, and ``_billed`` sums the amounts as they are.  Summing comes first, so the join
    sees a hot job once per charge code.  Unlisted jobs keep NULL in ``_job``.
    """
    totals = lines.groupBy(C.strip("job").alias("_billed_job"), C.normalized_code("charge_code").alias("charge_code")).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(C.cents_to_money(C.cents("local_amount"))).alias("_ex"),
        F.sum(C.cents_to_money(C.cents("local_total"))).alias("_inc"),
        F.sum("local_amount").alias("_billed"),
    )
    listed = shipment_containers(shipments).select(
        F.col("job").alias("_job"),
        F.col("containers_on_job").alias("_n"),
        *[F.col(c).alias(f"_ctx_{c}") for c in config.CONTEXT_COLUMNS],
    )
    return totals.join(listed, F.col("_billed_job") == F.col("_job"), "left").drop("_billed_job")


def allocate_matched(matched: DataFrame) -> DataFrame:
    """Explode matched lines over their containers and split each measure to the cent.

    The cent arithmetic runs once per line (the two possible shares and the
    position where they switch); each exploded row only compares its position.
    """
    m = matched.where(F.col("_job").isNotNull()).select(
        "*",
        *[C.share_bounds(_line_col(matched, src, "decimal(18,4)"), F.col("_n")).alias(f"_b_{src}")
          for src in _ALLOCATED],
    )
    exploded = m.select("*", F.posexplode("_containers").alias("_pos", "_c")).withColumn(
        "_p", (F.col("_pos") + 1).cast("int")
    )
    shares = [C.pick_share(f"_b_{src}", F.col("_p")).alias(dst) for src, dst in _ALLOCATED.items()]
    return exploded.select(
        "source_file",
        "source_row",
        F.col("_job").alias("job"),
        F.col("_c.container").alias("container"),
        F.col("_c.container_size").alias("container_size"),
        F.col("_p").alias("position"),
        C.normalized_code(_line_col(matched, "charge_code", "string")).alias("charge_code"),
        _line_col(matched, "description", "string").alias("description"),
        _line_col(matched, "currency", "string").alias("currency"),
        F.col("_n").cast("int").alias("containers_on_job"),
        _line_col(matched, "local_amount", "decimal(18,4)").alias("line_total_ex_tax"),
        *shares,
        *[F.col(f"_ctx_{c}").alias(c) for c in config.CONTEXT_COLUMNS],
        _line_col(matched, "tax_date", "timestamp_ntz").alias("charge_date"),
    )


def unmatched_from(matched: DataFrame, line_columns) -> DataFrame:
    return matched.where(F.col("_job").isNull()).select(*line_columns)


def allocate_charges(lines: DataFrame, shipments: DataFrame, buckets: int | None = None) -> DataFrame:
    """The charge detail: each matched line once per container of its job, split to the cent."""
    return allocate_matched(match_lines(lines, shipments, buckets))


def unmatched_charges(lines: DataFrame, shipments: DataFrame, buckets: int | None = None) -> DataFrame:
    """Whole charge lines whose trimmed job is not listed (NULL jobs included)."""
    return unmatched_from(match_lines(lines, shipments, buckets), lines.columns)


def match_containers(lines: DataFrame, shipments: DataFrame, buckets: int | None = None) -> DataFrame:
    """Every (charge line, container of its job) pair."""
    m = match_lines(lines.select("source_file", "source_row", "job"), shipments, buckets).where(
        F.col("_job").isNotNull()
    )
    return m.select(
        "source_file",
        "source_row",
        F.col("_job").alias("job"),
        F.posexplode("_containers").alias("_pos", "_c"),
    ).select(
        "source_file",
        "source_row",
        "job",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_c.container").alias("container"),
    )


def split_amount(lines: DataFrame, shipments: DataFrame, buckets: int | None = None) -> DataFrame:
    """Each matched line's local amount split over its job's containers, as an array of shares."""
    m = match_lines(lines.select("source_file", "source_row", "job", "local_amount"), shipments, buckets)
    return m.where(F.col("_job").isNotNull()).select(
        "source_file",
        "source_row",
        F.col("_job").alias("job"),
        F.col("_n").cast("int").alias("parts"),
        C.split_shares("local_amount", F.col("_n")).alias("shares"),
    )


def unmatched_jobs(unmatched: DataFrame) -> DataFrame:
    """Distinct unlisted jobs (trimmed; NULL as one row) with line counts and money."""
    return unmatched.groupBy(C.strip("job").alias("job")).agg(
        F.count(F.lit(1)).alias("lines"),
        C.sum0("local_amount").cast("decimal(38,4)").alias("local_amount"),
    )


def jobs_without_containers(lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Listed jobs whose only container is the placeholder, with their billed line counts.

    Lines are counted per trimmed job first (map-side combined), so the join sees one
    row per job however many lines it has.
    """
    bare = shipment_containers(shipments).where(
        (F.col("containers_on_job") == 1) & (F.col("containers")[0]["container"] == config.NO_CONTAINER)
    ).select("job")
    per_job = (
        lines.select(C.strip("job").alias("job"))
        .where(F.col("job").isNotNull())
        .groupBy("job")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return bare.join(per_job, "job", "inner").select("job", "lines")


def reconcile(detail: DataFrame, unmatched: DataFrame, lines: DataFrame) -> DataFrame:
    """Allocated + unmatched local amounts against the source, as one row."""
    allocated = detail.agg(C.sum0("allocated_local_amount").cast("decimal(38,2)")).scalar()
    missing = unmatched.agg(C.sum0("local_amount").cast("decimal(38,4)")).scalar()
    source = lines.agg(C.sum0("local_amount").cast("decimal(38,4)")).scalar()
    spark = lines.sparkSession
    return _reconcile_columns(
        spark.range(1).select(
            allocated.alias("allocated_local_amount"),
            missing.alias("unmatched_local_amount"),
            source.alias("source_local_amount"),
        )
    )


def _reconcile_columns(df: DataFrame) -> DataFrame:
    diff = F.bround(
        F.col("allocated_local_amount") + F.col("unmatched_local_amount") - F.col("source_local_amount"), 2
    ).cast("decimal(38,2)")
    return df.withColumn("difference", diff).withColumn("balanced", F.abs(F.col("difference")) < F.lit(0.01))


def reconcile_by_file(detail: DataFrame, unmatched: DataFrame, lines: DataFrame) -> DataFrame:
    """The reconciliation per billing export file, to find files that do not add back."""
    alloc = detail.groupBy("source_file").agg(F.sum("allocated_local_amount").alias("_a"))
    miss = unmatched.groupBy("source_file").agg(F.sum("local_amount").alias("_u"))
    src = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"), F.sum("local_amount").alias("_s"))
    zero = F.lit(0)
    out = src.join(alloc, "source_file", "left").join(miss, "source_file", "left").select(
        "source_file",
        "lines",
        F.coalesce("_a", zero).cast("decimal(38,2)").alias("allocated_local_amount"),
        F.coalesce("_u", zero).cast("decimal(38,4)").alias("unmatched_local_amount"),
        F.coalesce("_s", zero).cast("decimal(38,4)").alias("source_local_amount"),
    )
    return _reconcile_columns(out)
