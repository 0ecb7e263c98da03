"""Keep the stored charge detail right while billing lines and listing rows keep arriving.

Both arrive in any order.  A job's first listing row, by file and row, decides how its lines are split, and it
can come late: after the lines, or after a later row that stood in for it.  Each step therefore allocates

* the lines that are new, if their job is listed, and
* all earlier lines of jobs whose first listing row is new.

A shared ``PieceStore`` holds the listing, the lines, the detail, and the lines that wait for a listing.  Detail isn't
rewritten when a listing row is replaced.  The job is noted with the step, and detail that was allocated before
it no longer counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cargoledger.functions import columns as C
from cargoledger.operators import allocation as A
from cargoledger.operators import listing as L
from cargoledger.sources.pieces import PieceStore

#: Jobs whose listing row was replaced, and in which step.
REPLACED = T.StructType([T.StructField("job", T.StringType()), T.StructField("since", T.LongType())])
_KEY, _STEP = "_line_job", "_allocated_in"


def _plus(schema: T.StructType, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(name, kind)])


def _still_valid(detail: DataFrame, replaced: DataFrame) -> DataFrame:
    last = replaced.groupBy(F.col("job").alias("_job")).agg(F.max("since").alias("_since"))
    return detail.join(last, (F.col("job") == F.col("_job")) & (F.col(_STEP) < F.col("_since")), "left_anti")


def still_waiting(lines: DataFrame, listed: DataFrame) -> DataFrame:
    """Whole lines whose trimmed job isn't in ``listed`` (job); those without a job wait for ever."""
    return lines.join(listed.select(F.col("job").alias("_job")), C.strip("job") == F.col("_job"), "left_anti")


def refresh(spark: SparkSession, root: str, step: int, lines: DataFrame, listing: DataFrame) -> None:
    """Bring the charge lines and raw breakdown-listing rows of one step into the store under ``root``.

    Steps are numbered upwards.  Repeating the last one with the same rows changes nothing.
    """
    store = PieceStore(spark, root, before=step)
    arrived = L.container_shipments(listing)
    listed, stored_line = arrived.schema, _plus(lines.schema, _KEY, T.StringType())

    known = L.keep_first(store.lookup("listing", listed, arrived.select("job"), "job"), "job")
    order = ["source_file", "source_row", *(c for c in listed.names if c not in ("job", "source_file", "source_row"))]
    now, before = (F.struct(*[F.col(f"{side}.{c}") for c in order]) for side in ("now", "before"))
    earlier = arrived.alias("now").join(known.alias("before"), "job", "left").where(F.col("before.source_file").isNull() | (now < before))
    changed = store.add("listing", earlier.select(*[F.col("job") if c == "job" else F.col(f"now.{c}") for c in listed.names]), "job", listing.count())
    replaced = changed.join(known.select("job"), "job", "left_semi").select("job", F.lit(step).cast("long").alias("since"))
    store.add("replaced", replaced)

    again = store.lookup("lines", stored_line, changed.select(F.col("job").alias(_KEY)), _KEY).drop(_KEY)
    new = store.add("lines", lines.withColumn(_KEY, C.strip("job")), _KEY, lines.count()).drop(_KEY)
    first = L.keep_first(store.table("listing", listed), "job")
    matched = A.match_lines(new.union(again), first).persist()
    detail = A.allocate_matched(matched).withColumn(_STEP, F.lit(step).cast("long"))
    store.add("detail", detail, even=True)  # the join has spread the lines; their shares take many times the room
    store.add("waiting", A.unmatched_from(matched, lines.columns))
    matched.unpersist()

    store.fold("listing", listed, lambda rows: L.keep_first(rows, "job"), "job")
    store.fold("replaced", REPLACED, lambda rows: rows.groupBy("job").agg(F.max("since").alias("since")))
    store.fold("lines", stored_line, lambda rows: rows, _KEY)
    store.fold("detail", detail.schema, lambda rows: _still_valid(rows, store.table("replaced", REPLACED)), even=True)
    store.fold("waiting", lines.schema, lambda rows: still_waiting(rows, first))
    store.commit(step)


def current_detail(spark: SparkSession, root: str) -> DataFrame:
    """The charge detail of everything that has arrived, as ``allocate_charges`` gives it."""
    store = PieceStore(spark, root)
    return _still_valid(store.table("detail"), store.table("replaced", REPLACED)).select(*A.DETAIL_COLUMNS)


def current_unmatched(spark: SparkSession, root: str, line_schema: T.StructType) -> DataFrame:
    """Whole lines that have arrived and whose job isn't listed so far."""
    store = PieceStore(spark, root)
    jobs = store.table("listing", T.StructType([T.StructField("job", T.StringType())]))
    return still_waiting(store.table("waiting", line_schema), jobs).select(*line_schema.names)


def start_paired_stream(
    spark: SparkSession,
    lines_dir: str,
    line_schema: T.StructType,
    listing_dir: str,
    listing_schema: T.StructType,
    checkpoint_dir: str,
    max_files_per_trigger: int | None,
    available_now: bool,
    take: Callable[[int, DataFrame, DataFrame], None],
) -> StreamingQuery:
    """Read charge lines and listing rows as one stream; each batch goes to ``take`` (number, lines, listing rows)."""

    def arriving(folder: str, schema: T.StructType, side: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        row = F.struct(*schema.names)
        return reader.parquet(folder).select(*[(row if side == x else F.lit(None).cast(s)).alias(x) for x, s in (("line", line_schema), ("listing", listing_schema))])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        take(batch_id, *(batch.where(F.col(x).isNotNull()).select(f"{x}.*") for x in ("line", "listing")))

    both = arriving(lines_dir, line_schema, "line").union(arriving(listing_dir, listing_schema, "listing"))
    writer = both.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_detail_refresh(
    spark: SparkSession,
    lines_dir: str,
    line_schema: T.StructType,
    listing_dir: str,
    listing_schema: T.StructType,
    root: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the stream that reads both folders and refreshes the store under ``root`` with each batch."""
    return start_paired_stream(spark, lines_dir, line_schema, listing_dir, listing_schema, checkpoint_dir, max_files_per_trigger, available_now,
                               lambda step, lines, listing: refresh(spark, root, step, lines, listing))
