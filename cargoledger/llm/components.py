"""Connected components of a large graph, by stars.

Each round links every node's larger neighbours to its smallest one, then its smaller
neighbours and itself to the smallest.  Rounds repeat until each component is a star
around its smallest node.  Edges never outnumber the first ones plus the nodes, the
smallest neighbour is pre-aggregated, and each half of a round is checkpointed to the shared
folder, so that no plan grows beyond one join.  Joins are by sorting: a table of ids is small
in its files and large once broadcast, which Spark's driver would have to hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoledger.session import ensure_checkpoint_dir


def with_smallest(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with the smallest b of each a, or a itself if smaller, as ``least``."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least.hint("merge"), "a").withColumn("least", F.least("a", "least"))


def edges_of(rows: DataFrame, *edges: tuple[str, str]) -> DataFrame:
    """Several edges (a, b) from each row, named by its columns; the rows are read once."""
    return rows.select(F.inline(F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in edges])))


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that the edges (a, b) name; root is the smallest node that it reaches.

    Nulls and loops are left out, repeated edges don't matter.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        larger = with_smallest(edges_of(edges, ("a", "b"), ("b", "a"))).where("b > a and b <> least")
        larger = larger.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct().checkpoint()
        # A node that is itself the smallest keeps its larger neighbours in the line above.
        edges = edges_of(with_smallest(larger), ("b", "least"), ("a", "least")).where("a <> b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
        state = now
