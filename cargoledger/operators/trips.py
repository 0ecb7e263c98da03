"""Container trips: which jobs shared a container at sea, and what the trip cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargoledger import config
from cargoledger.functions import columns as C


def container_trips(shipments: DataFrame, positions: DataFrame) -> DataFrame:
    """One row per container and trip, with its jobs, period and money.

    Jobs with one container are on one trip if their periods from etd to eta meet, directly or through further jobs.
    A job without such a period, or with one that ends before it starts, is a trip of its own.  ``positions`` holds
    the money of each job and container.  Jobs that leave at the same moment are added up before the periods of a
    container are put in order, so a container on very many jobs brings one row per departure to that step.
    """
    names = F.explode(F.array_distinct(C.container_pairs("container_list")["container"]))
    pairs = shipments.select("job", "etd", "eta", names.alias("container")).where(F.col("container") != config.NO_CONTAINER)
    money = positions.groupBy("job", "container").agg(F.sum("_ex").alias("money"))
    sailed = F.coalesce(F.col("eta") >= F.col("etd"), F.lit(False))
    pairs = pairs.join(money, ["job", "container"], "left").withColumn("lone", F.when(~sailed, F.col("job")))
    pairs = pairs.withColumns({c: F.when(sailed, F.col(c)) for c in ("etd", "eta")})
    departures = pairs.groupBy("container", "lone", "etd").agg(
        F.min("job").alias("job"), F.count(F.lit(1)).alias("jobs"), F.max("eta").alias("eta"), F.sum("money").alias("money"))

    order = Window.partitionBy("container", "lone").orderBy("etd")
    reached = F.max("eta").over(order.rowsBetween(Window.unboundedPreceding, -1))
    trips = departures.withColumn("later", F.coalesce(F.col("etd") > reached, F.lit(False)).cast("int"))
    trips = trips.withColumn("trip", F.sum("later").over(order))
    return trips.groupBy("container", "lone", "trip").agg(
        F.min("job").alias("first_job"), F.sum("jobs").alias("jobs"), F.min("etd").alias("trip_start"), F.max("eta").alias("trip_end"),
        C.sum0("money").cast("decimal(38,2)").alias("total_ex_tax")).drop("lone", "trip")
