"""Session helpers: a configured SparkSession and the shared scratch location."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the engine relies on: adaptive execution (runtime join choice,
# partition coalescing, skew splitting) and a fixed session time zone.
ENGINE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "cargoledger",
                  extra: dict | None = None, driver_memory: str = "12g") -> SparkSession:
    """A session for local runs and tests; on a cluster use the cluster's session.

    In local mode every task runs inside the driver JVM, so its heap is the only
    memory setting that matters.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for k, v in {**ENGINE_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The cluster's setting always wins; a folder is only set here when the session
    has none (local runs and tests).
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a SparkContext (remote clients) use the configured folder.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise ValueError("set spark.checkpoint.dir to a folder all executors can reach")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not fallback and not (sc.master == "local" or sc.master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors can reach")
        import tempfile

        configured = fallback or tempfile.mkdtemp(prefix="cargoledger-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


@contextmanager
def listing_tasks(spark: SparkSession, most: int = 64) -> Iterator[None]:
    """Let Spark list many files with up to ``most`` tasks, not with one for each file."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(most))
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1_000) -> Iterator[None]:
    """Hand Python at most ``rows`` rows at a time in what runs inside the block.

    Spark's default of 10,000 long texts takes tens of MB several times over, on either side.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    if not 0 < int(before) <= rows:
        spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Is there anything at ``path``?  Errors other than its absence are raised."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for intermediate tables."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code on the workers can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def apply_engine_conf(spark: SparkSession) -> None:
    """Turn on the adaptive settings for a session built elsewhere, leaving others alone."""
    for k, v in ENGINE_CONF.items():
        if k == "spark.sql.session.timeZone":
            continue
        try:
            spark.conf.set(k, v)
        except Exception:  # a locked setting on a managed cluster
            pass


__all__ = ["build_session", "ensure_checkpoint_dir", "scratch_path", "listing_tasks", "small_batches", "table_exists", "local_path", "apply_engine_conf"]
