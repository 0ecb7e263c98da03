"""Container costs for every mix of consignor, lane, month and charge code, with exact counts.

Money and lines add up from finer groups to coarser ones; distinct containers don't, as one can be in
several groups.  So containers are numbered, and each group keeps the bits of its numbers, in
words of 64.  Coarser groups join the words of finer ones, and no roll-up goes back to the container lists.
Numbers follow consignor, lane and month, which keeps the containers of a fine group within few words.  Most
groups are fine ones with few containers, so what they store has to be small.

A job is in one group by consignor, lane and month but in several by charge code.  It is counted once for each
code, and once at its first code for groups that don't tell codes apart; both numbers add up.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargoledger.functions import columns as C
from cargoledger.operators.ranking import global_row_number
from cargoledger.session import scratch_path

#: Dimensions of the cube and the columns that each consists of.
DIMENSIONS = {"consignor": ["consignor"], "lane": ["origin", "destination"], "month": ["month_start"], "charge_code": ["charge_code"]}
COLUMNS = [c for columns in DIMENSIONS.values() for c in columns]
SETS = ["+".join(x) for n in range(len(DIMENSIONS), -1, -1) for x in combinations(DIMENSIONS, n)]
_SUMS = ["_jobs", "_first", "_rows", "_ex"]


def columns_of(name: str) -> list[str]:
    """The columns of a set of dimensions, such as ``lane+month``."""
    return [c for d in name.split("+") if d for c in DIMENSIONS[d]]


def parent_of(name: str) -> str:
    """The set with one more dimension that a set is added up from."""
    have = name.split("+")
    missing = next(d for d in reversed(DIMENSIONS) if d not in have)
    return "+".join(d for d in DIMENSIONS if d in have or d == missing)


def finest_cells(values: DataFrame, job_containers: DataFrame) -> DataFrame:
    """Cells by all dimensions: one row of sums, with ``_bucket`` null, and one for each word of containers."""
    first = Window.partitionBy("job").orderBy("charge_code")  # a job has few codes
    values = values.withColumns({"month_start": C.month_start("etd"), "_jobs": F.lit(1), "_first": (F.row_number().over(first) == 1).cast("int")})
    sums = values.groupBy(*COLUMNS).agg(*[F.sum(c).alias(c) for c in _SUMS])

    held = job_containers.select(F.col("job").alias("_cjob"), F.explode(F.array_distinct("containers.container")).alias("container"))
    place = F.struct("consignor", "origin", "destination", "month_start")
    jobs = values.where("_first = 1").join(held, F.col("job") == F.col("_cjob")).select("job", "container", place.alias("place"))
    numbers = global_row_number(jobs.groupBy("container").agg(F.min("place").alias("place")), ["place", "container"], "number")
    numbered = jobs.drop("place").join(numbers.drop("place"), "container").select(F.col("job").alias("_cjob"), "number")
    bits = values.join(numbered, F.col("job") == F.col("_cjob")).groupBy(*COLUMNS, F.shiftright("number", 6).alias("_bucket")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(number & 63 as int))")).alias("_bits"))
    return sums.unionByName(bits, allowMissingColumns=True)


def rolled_up(cells: DataFrame, targets: list[str]) -> DataFrame:
    """Cells of the sets ``targets`` from those of their parents."""
    def target(name: str):
        kept = columns_of(name)
        return F.struct(F.lit(name).alias("dimensions"), *[(F.col(c) if c in kept else F.lit(None)).cast(cells.schema[c].dataType).alias(c) for c in COLUMNS])

    by_parent = F.filter(F.array(*[F.when(F.col("dimensions") == parent_of(x), target(x)) for x in targets]), lambda x: x.isNotNull())
    rows = cells.select(F.explode(by_parent).alias("_to"), "_bucket", "_bits", *_SUMS).select("_to.*", "_bucket", "_bits", *_SUMS)
    bits = rows.where("_bucket is not null").groupBy("dimensions", *COLUMNS, "_bucket").agg(F.bit_or("_bits").alias("_bits"))
    sums = rows.where("_bucket is null").groupBy("dimensions", *COLUMNS).agg(*[F.sum(c).alias(c) for c in _SUMS])
    return bits.unionByName(sums, allowMissingColumns=True)


def container_cost_cube(values: DataFrame, job_containers: DataFrame) -> DataFrame:
    """One row per group of each of the 16 sets of dimensions, named in ``dimensions``; '' is the set of none.

    ``values`` has the totals of each job and charge code.  Groups with a null in one of the set's columns are
    left out of that set only.  Each level of the cube is stored before the next is added up from it.
    """
    spark, stored = values.sparkSession, scratch_path(values.sparkSession, "cube")
    cells, levels = finest_cells(values, job_containers).withColumn("dimensions", F.lit(SETS[0])), []
    for dimensions in range(len(DIMENSIONS), -1, -1):
        if levels:
            cells = rolled_up(levels[-1], [x for x in SETS if len(list(filter(None, x.split("+")))) == dimensions])
        cells.write.parquet(f"{stored}/{dimensions}")
        levels.append(spark.read.parquet(f"{stored}/{dimensions}"))
    rows = levels[0]
    for level in levels[1:]:
        rows = rows.unionByName(level)

    known = F.lit(False)
    for name in SETS:
        filled = F.lit(True)
        for c in columns_of(name):
            filled &= F.col(c).isNotNull()
        known |= (F.col("dimensions") == name) & filled
    groups = rows.where(known).groupBy("dimensions", *COLUMNS).agg(
        F.sum(F.when(F.col("dimensions").endswith("charge_code"), F.col("_jobs")).otherwise(F.col("_first"))).alias("shipments"),
        F.sum(F.bit_count("_bits")).alias("containers"), F.sum("_rows").alias("charge_lines"), C.sum0("_ex").cast("decimal(38,2)").alias("total_ex_tax"))
    return groups.where("charge_lines > 0").withColumn("avg_per_container", C.per_container("total_ex_tax", "containers"))
