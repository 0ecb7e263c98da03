"""Track charge lines whose job is not listed yet, with both sides arriving as streams.

Lines and breakdown listing rows arrive in any relative order.  A shared ``PieceStore`` holds the
jobs listed so far and the open lines.  Each batch adds the lines whose job isn't listed; lines that a
later listing row closes no longer count, and are left out for good when pieces are folded, so the table
doesn't grow with what has been settled.  Nothing is dropped for age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cargoledger.operators import listing as L
from cargoledger.sources.pieces import PieceStore
from cargoledger.streaming.refresh import start_paired_stream, still_waiting

JOB = T.StructType([T.StructField("job", T.StringType())])


def track(spark: SparkSession, root: str, step: int, lines: DataFrame, listing: DataFrame) -> None:
    """Bring the charge lines and raw breakdown-listing rows of one step into the store under ``root``."""
    store = PieceStore(spark, root, before=step)
    store.add("listed", L.filter_key_strict(listing).select("job").distinct())
    listed = store.table("listed", JOB).distinct()
    store.add("waiting", still_waiting(lines, listed))
    store.fold("listed", JOB, lambda rows: rows.distinct())
    store.fold("waiting", lines.schema, lambda rows: still_waiting(rows, listed))
    store.commit(step)


def start_open_lines_stream(
    spark: SparkSession,
    lines_dir: str,
    line_schema: T.StructType,
    listing_dir: str,
    listing_schema: T.StructType,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Start tracking open lines; results go under ``out_dir`` (see :func:`open_lines`)."""
    return start_paired_stream(spark, lines_dir, line_schema, listing_dir, listing_schema, checkpoint_dir, max_files_per_trigger, available_now,
                               lambda step, lines, listing: track(spark, out_dir, step, lines, listing))


def open_lines(spark: SparkSession, out_dir: str, line_schema: T.StructType) -> DataFrame:
    """The stored open lines: those whose job isn't listed so far."""
    store = PieceStore(spark, out_dir)
    return still_waiting(store.table("waiting", line_schema), store.table("listed", JOB))
