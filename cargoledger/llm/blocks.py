"""Compare rows that share a key inside tasks, however many share it.

Rows of a key are dealt into blocks of bounded size.  Each block, and each pair of blocks,
is one piece of work whose rows come to a task together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1_000


def pieces_of_work(rows: DataFrame, key: str, row_id: str, block: int | None = None) -> DataFrame:
    """The rows of keys with two or more, once for each piece: ``work`` names it, ``crossed`` tells if it
    compares two blocks with each other, ``first`` which of them the row is from."""
    sizes = rows.groupBy(key).agg(F.count("*").alias("rows_of_key")).where("rows_of_key > 1")
    blocks = F.ceil(F.col("rows_of_key") / (block or BLOCK)).cast("int")
    rows = rows.join(sizes.hint("merge"), key).withColumn("blocks", blocks)
    rows = rows.withColumn("own", F.pmod(F.xxhash64(row_id), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.withColumns({
        "work": F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other")),
        "first": F.col("own") <= F.col("other"), "crossed": F.col("own") != F.col("other")})
    return rows.drop("rows_of_key", "blocks", "own", "other")


def whole_pieces(batches: Iterator[pa.RecordBatch], compare: Callable[[pa.Table, np.ndarray], Iterator[pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
    """Call compare(rows, bounds of the pieces among them) on rows sorted by ``work``, never with a part of a piece."""
    left: pa.Table | None = None

    def bounded(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        works = rows.column("work").to_numpy()
        return compare(rows.combine_chunks(), np.flatnonzero(np.concatenate([[True], works[1:] != works[:-1], [True]])))

    for batch in batches:
        table = pa.Table.from_batches([batch])
        left = table if left is None else pa.concat_tables([left, table])
        works = left.column("work").to_numpy()
        if len(works) and works[0] != works[-1]:
            cut = len(works) - int(np.argmax(works[::-1] != works[-1]))
            yield from bounded(left.slice(0, cut))
            left = left.slice(cut)
    if left is not None and len(left):
        yield from bounded(left)


def sides(first: np.ndarray, crossed: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of a piece to compare with which."""
    every = np.arange(len(first))
    return (np.flatnonzero(first), np.flatnonzero(~first)) if crossed else (every, every)
