"""Container-breakdown tables computed from the stored freight tables.

Each function takes ``(spark, data_dir)``, reads ``charge_lines`` and
``container_listing`` from ``data_dir`` and returns one report table as a lazy
DataFrame.  Tables that show or split single lines start from the lines joined to
the listing; spend summaries sum the lines per job and charge code first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoledger.operators import allocation as A
from cargoledger.operators import classify as CL
from cargoledger.operators import cost_cube
from cargoledger.operators import graph as G
from cargoledger.operators import container_report as R
from cargoledger.operators import listing as L
from cargoledger.operators import trips
from cargoledger.session import scratch_path
from cargoledger.sources import tables


@dataclass
class BreakdownInputs:
    lines: DataFrame
    shipments: DataFrame
    matched: DataFrame

    @property
    def detail(self) -> DataFrame:
        return A.allocate_matched(self.matched)

    @property
    def unmatched(self) -> DataFrame:
        return A.unmatched_from(self.matched, self.lines.columns)

    @property
    def totals(self) -> DataFrame:
        """Lines summed per job and charge code before they meet the listing."""
        return A.match_totals(self.lines, self.shipments)

    @property
    def values(self) -> DataFrame:
        """Totals of listed jobs as the summaries need them."""
        return R.matched_values(self.totals)

    @property
    def job_containers(self) -> DataFrame:
        return A.shipment_containers(self.shipments).select("job", "containers")


def breakdown_inputs(spark: SparkSession, data_dir: str) -> BreakdownInputs:
    lines = tables.charge_lines(spark, data_dir)
    shipments = L.container_shipments(tables.container_listing(spark, data_dir))
    return BreakdownInputs(lines, shipments, A.match_lines(lines, shipments))


def filter_key_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.filter_key_strict(tables.container_listing(spark, data_dir))


def container_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.container_shipments(tables.container_listing(spark, data_dir))


def parse_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.parse_containers(container_shipments(spark, data_dir))


def container_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.container_table(container_shipments(spark, data_dir))


def match_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.match_containers(tables.charge_lines(spark, data_dir), container_shipments(spark, data_dir))


def split_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.split_amount(tables.charge_lines(spark, data_dir), container_shipments(spark, data_dir))


def allocate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdown_inputs(spark, data_dir).detail


def unmatched_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdown_inputs(spark, data_dir).unmatched


def unmatched_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed jobs that aren't listed; lines are summed per job before they meet the listing."""
    billed = A.unmatched_jobs(tables.charge_lines(spark, data_dir))
    return billed.join(container_shipments(spark, data_dir).select("job"), "job", "left_anti")


def jobs_without_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.jobs_without_containers(tables.charge_lines(spark, data_dir), container_shipments(spark, data_dir))


def reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    b = breakdown_inputs(spark, data_dir)
    return A.reconcile(b.detail, b.unmatched, b.lines)


def reconcile_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    b = breakdown_inputs(spark, data_dir)
    return A.reconcile_by_file(b.detail, b.unmatched, b.lines)


def container_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    b = breakdown_inputs(spark, data_dir)
    return R.container_matrix_from_lines(b.matched, b.job_containers)


def container_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    b = breakdown_inputs(spark, data_dir)
    return R.container_summary_from_lines(b.matched, b.values, b.job_containers, b.shipments)


def job_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    b = breakdown_inputs(spark, data_dir)
    return R.job_cost_summary_from_lines(b.values, b.job_containers, b.shipments)


def charge_code_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    b = breakdown_inputs(spark, data_dir)
    return R.charge_code_summary_from_lines(b.values, b.job_containers)


def consignor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    b = breakdown_inputs(spark, data_dir)
    return R.spend_by_from_lines(b.values, b.job_containers, ["consignor"])


def lane_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    b = breakdown_inputs(spark, data_dir)
    return R.spend_by_from_lines(b.values, b.job_containers, ["origin", "destination"])


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    b = breakdown_inputs(spark, data_dir)
    return R.monthly_summary_from_lines(b.values, b.job_containers)


def lane_monthly_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    b = breakdown_inputs(spark, data_dir)
    return R.spend_by_from_lines(R.with_month(b.values), b.job_containers, ["origin", "destination", "month_start"])


def container_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    b = breakdown_inputs(spark, data_dir)
    return R.container_kpis_from_lines(b.totals, b.job_containers, b.shipments)


def top_charge_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_charge_codes(charge_code_summary(spark, data_dir))


def group_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    b = breakdown_inputs(spark, data_dir)
    return R.group_runs_from_lines(b.matched, b.job_containers)


def reused_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.reused_containers(container_table(spark, data_dir))


def approx_distinct_containers_by_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distinct_containers_by_lane(allocate_charges(spark, data_dir))


def container_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.container_cost_quantiles(container_summary(spark, data_dir))


def shared_container_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.shared_container_groups(container_table(spark, data_dir))


def charge_code_from_description(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Predicted codes for uncoded lines, learned from every coded line.

    How far to trust them is stored first, in ``report_dir``: lines, correct predictions
    and accuracy on every tenth sheet row, by a model learned from the other rows.
    """
    lines = tables.charge_lines(spark, data_dir)
    held_out = F.col("source_row") % 10 == 0
    accuracy = CL.holdout_accuracy(CL.train_code_model(lines.where(~held_out)), lines.where(held_out))
    accuracy.write.parquet(report_dir or scratch_path(spark, "code-accuracy"))
    model = CL.train_code_model(lines)
    return CL.predict_codes(model, lines)


def container_size_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    b = breakdown_inputs(spark, data_dir)
    return R.container_size_cost_from_lines(b.matched, b.job_containers, b.shipments)


def late_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.late_invoices(breakdown_inputs(spark, data_dir).matched)


def container_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of each container trip: jobs that shared a container at sea are added up."""
    b = breakdown_inputs(spark, data_dir)
    return trips.container_trips(b.shipments, R.position_totals(b.matched, b.job_containers))


def container_cost_cube(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Container costs by every mix of consignor, lane, ETD month and charge code.

    Stored with a folder for each set of dimensions, ``set=lane+month`` for one, so that one can be read alone.
    """
    b, out = breakdown_inputs(spark, data_dir), table_dir or scratch_path(spark, "cost-cube")
    cube = cost_cube.container_cost_cube(b.values, b.job_containers)
    named = F.when(F.col("dimensions") == "", "all").otherwise(F.col("dimensions"))
    cube.withColumn("set", named).repartition("set").write.mode("overwrite").partitionBy("set").parquet(out)
    return spark.read.parquet(out).drop("set")
