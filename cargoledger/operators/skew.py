"""Skew-safe many-to-one joins.

Charge lines are joined to shipment tables on the job key, and one consolidation
job can hold a large share of all lines.  A plain shuffle join would send every
line of that job to a single task.  ``split_hot_join`` finds such hot keys with a
map-side-combined count, spreads each hot key's lines over several salt buckets
and copies the (one-row-per-key) right side into each bucket.

The hot-key table has a proven size bound: a key is hot only when it holds more
than ``1/buckets`` of all rows, so there can be fewer than ``buckets`` hot keys.
That bound is what makes broadcasting it safe at any data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SALT = "_salt"
_KEY = "_join_key"
_PARTS = "_parts"


def default_buckets(spark: SparkSession) -> int:
    """Split hot keys into roughly as many pieces as the shuffle has partitions."""
    try:
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        n = 200
    return max(2, n)


def hot_keys(keys: DataFrame, key: str, buckets: int) -> DataFrame:
    """Keys with more than ``1/buckets`` of the rows, and how many pieces to cut each into.

    ``keys`` has one column ``key`` (NULL keys excluded).  At most ``buckets - 1``
    rows come back, whatever the data size.
    """
    counts = keys.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    # The total is a one-row aggregate of the counts, broadcast to them once.
    total = counts.agg(F.sum("_rows").alias("_total")).withColumn("_one", F.lit(1))
    share = counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").select(
        key, (F.col("_rows") * F.lit(buckets) / F.col("_total")).alias("_share")
    )
    return share.where(F.col("_share") > 1).select(
        key, F.least(F.lit(buckets), F.ceil("_share")).cast("int").alias(_PARTS)
    )


def split_hot_join(
    left: DataFrame,
    left_key: Column,
    right: DataFrame,
    right_key: str,
    how: str = "left",
    buckets: int | None = None,
    salt_columns: list[str] | None = None,
    sort_merge: bool = False,
) -> DataFrame:
    """``left`` joined to ``right`` (unique on ``right_key``) on ``left_key == right_key``.

    Lines of a hot key are spread over salt buckets chosen from a hash of the row,
    so identical lines land together and the result is deterministic under retries.
    Left rows with a NULL key never match; they are spread the same way instead of
    piling onto the single partition that NULL hashes to.  The result has the left
    columns and the right columns, as an ordinary join would.  With ``sort_merge`` the
    right side is never broadcast, which spares Spark's driver a table that grows.
    """
    if how not in ("left", "inner"):
        raise ValueError("split_hot_join supports 'left' and 'inner' joins")
    overlap = set(left.columns) & set(right.columns)
    if overlap:
        raise ValueError(f"rename columns present on both sides first: {sorted(overlap)}")
    spark = left.sparkSession
    buckets = buckets or default_buckets(spark)
    if not salt_columns:
        # The row's position in its source identifies it; hashing only that keeps
        # the Parquet scan pruned to the columns the query really reads.
        positional = ["source_file", "source_row"]
        salt_columns = positional if all(c in left.columns for c in positional) else left.columns

    keyed = left.withColumn(_KEY, left_key)
    hot = hot_keys(keyed.select(_KEY).where(F.col(_KEY).isNotNull()), _KEY, buckets)

    row_hash = F.xxhash64(*[F.col(c) for c in salt_columns])
    salted_left = (
        keyed.join(F.broadcast(hot), _KEY, "left")
        .withColumn(
            _SALT,
            F.when(F.col(_KEY).isNull(), F.pmod(row_hash, F.lit(buckets)))
            .when(F.col(_PARTS).isNotNull(), F.pmod(row_hash, F.col(_PARTS)))
            .otherwise(F.lit(0))
            .cast("int"),
        )
        .drop(_PARTS)
    )
    salted_right = (
        right.join(F.broadcast(hot.withColumnRenamed(_KEY, right_key)), right_key, "left")
        .withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_PARTS), F.lit(1)) - 1)))
        .drop(_PARTS)
    )
    cond = (F.col(f"l.{_KEY}") == F.col(f"r.{right_key}")) & (F.col(f"l.{_SALT}") == F.col(f"r.{_SALT}"))
    if sort_merge:
        salted_right = salted_right.hint("merge")
    joined = salted_left.alias("l").join(salted_right.alias("r"), cond, how)
    cols = [F.col(f"l.{c}") for c in left.columns] + [F.col(f"r.{c}") for c in right.columns]
    return joined.select(*cols)
