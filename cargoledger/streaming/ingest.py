"""Continuous ingestion of landed billing exports, each file exactly once.

Files are read as a ``binaryFile`` stream, oldest modification time first; the
stream's checkpoint records which files were taken in which batch.  Each
micro-batch is decoded once on the executors and split into the charge-line
table and the rejects table, both written per batch id so a replayed batch
replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pyspark.sql import types as T

from cargoledger.sources import exports as X
from cargoledger.streaming.batches import read_batches, write_batch


# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)


def start_export_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    source_name=None,
    available_now: bool = False,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest stream.

    A batch takes up to ``max_files_per_trigger`` files, or files of about ``max_bytes_per_trigger``
    bytes together.  Each batch costs a few seconds whatever it holds, so a backlog of many small files is
    taken in sooner with a limit on bytes.

    ``source_name`` maps the file's path column to the stored ``source_file``
    (default: the path itself).  ``available_now`` processes what has landed and stops.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    files = reader.load(landing_dir).select(
        (source_name(F.col("path")) if source_name else F.col("path")).alias("path"),
        F.col("modificationTime").alias("modified_at"),
        "length",
        "content",
    )
    lines_dir = f"{table_dir.rstrip('/')}/lines"
    rejects_dir = f"{table_dir.rstrip('/')}/rejects"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        decoded_dir = f"{table_dir.rstrip('/')}/_decoded"
        write_batch(X.decode_exports(batch, "all"), decoded_dir, batch_id)
        decoded = batch.sparkSession.read.parquet(f"{decoded_dir}/batch_id={batch_id}")
        write_batch(X.typed_lines(decoded), lines_dir, batch_id)
        write_batch(X.rejects(decoded), rejects_dir, batch_id)

    writer = files.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingested_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_batches(spark, f"{table_dir.rstrip('/')}/lines")


def ingested_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_batches(spark, f"{table_dir.rstrip('/')}/rejects")


def strip_prefix(prefix: str):
    """A ``source_name`` that removes a landing-folder prefix (with or without a URI scheme)."""
    bare = prefix.rstrip("/")

    def name(path: Column) -> Column:
        return F.regexp_replace(path, r"^(file:)?" + _quote(bare), "")

    return name


def _quote(text: str) -> str:
    import re

    return re.escape(text)
