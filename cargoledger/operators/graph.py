"""Connected components of jobs linked by shared container numbers.

Jobs and containers form a bipartite graph.  Labels propagate as minimum job
names: each round every container takes the smallest label of its jobs, every
job the smallest label of its containers, and then each job's label jumps to the
label of the job it names (pointer jumping), which shortens chains quickly.
Rounds repeat until no label changes, however many that takes; the only thing
the driver reads per round is one count.  Each round's labels are checkpointed
to the shared checkpoint folder, so lineage stays short and a lost executor costs
one round, not the whole run.  Labels grow with the jobs, so they are joined by
sorting and never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoledger import config
from cargoledger.operators.skew import split_hot_join
from cargoledger.session import ensure_checkpoint_dir


def container_links(table: DataFrame) -> DataFrame:
    """Distinct (job, container) edges, placeholder excluded."""
    return table.where(F.col("container") != config.NO_CONTAINER).select("job", "container").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(job, label) where label is the smallest job of the job's component."""
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.checkpoint(eager=True)
    labels = edges.select("job").distinct().withColumn("label", F.col("job")).checkpoint(eager=True)
    while True:
        by_container = edges.join(labels.hint("merge"), "job").groupBy("container").agg(F.min("label").alias("clabel"))
        # A container can link very many jobs and a label can name a huge component,
        # so these two joins split hot keys instead of sending them to one task.
        by_job = (
            split_hot_join(edges, F.col("container"), by_container.withColumnRenamed("container", "_c"), "_c", sort_merge=True)
            .groupBy("job")
            .agg(F.min("clabel").alias("nlabel"))
        )
        stepped = labels.join(by_job.hint("merge"), "job", "left").select(
            "job", F.least(F.col("label"), F.coalesce(F.col("nlabel"), F.col("label"))).alias("label")
        )
        # Pointer jumping: adopt the label of the job my label names, if smaller.
        hop = stepped.select(F.col("job").alias("_target"), F.col("label").alias("_hop"))
        jumped = split_hot_join(stepped, F.col("label"), hop, "_target", sort_merge=True).select(
            "job", F.least(F.col("label"), F.coalesce(F.col("_hop"), F.col("label"))).alias("label")
        ).checkpoint(eager=True)
        changed = jumped.alias("n").join(labels.alias("o").hint("merge"), "job").where(F.col("n.label") != F.col("o.label")).count()
        labels = jumped
        if changed == 0:
            return labels


def shared_container_groups(table: DataFrame) -> DataFrame:
    """Per job with a real container: its group (smallest job linked to it) and the group size."""
    labels = connected_components(container_links(table))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes.hint("merge"), "label").select("job", F.col("label").alias("group_id"), "group_size")
