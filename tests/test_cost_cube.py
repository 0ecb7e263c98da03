"""The cost cube against groups of the expanded charge detail."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from cargoledger.operators import cost_cube
from cargoledger.plans import container_breakdown as breakdown


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_equals_groups_of_the_detail(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    groups = defaultdict(lambda: [set(), set(), 0, Decimal(0)])
    for r in breakdown.allocate_charges(spark, data_dir).select(
            "job", "container", "consignor", "origin", "destination", "etd", "charge_code", "allocated_local_amount").collect():
        cell = {**r.asDict(), "month_start": r.etd.date().replace(day=1) if r.etd else None}
        for name in cost_cube.SETS:
            kept = cost_cube.columns_of(name)
            if None not in [cell[c] for c in kept]:
                g = groups[(name, *(cell[c] if c in kept else None for c in cost_cube.COLUMNS))]
                g[0].add(r.job), g[1].add(r.container)
                g[2], g[3] = g[2] + 1, g[3] + (r.allocated_local_amount or 0)
    want = {k: (len(a), len(b), n, x, (x / len(b)).quantize(Decimal("0.01"), ROUND_HALF_EVEN)) for k, (a, b, n, x) in groups.items()}
    rows = breakdown.container_cost_cube(spark, data_dir, str(tmp_path / "cube")).collect()
    got = {tuple(r)[:6]: tuple(r)[6:] for r in rows}
    assert len(rows) == len(got) and got == want
    alone = spark.read.parquet(str(tmp_path / "cube" / "set=lane+month"))
    assert alone.count() == sum(k[0] == "lane+month" for k in want)


def test_groups_with_few_containers_take_little_room(spark):
    values = spark.createDataFrame([("J1", "FRT", 2, Decimal(5), "A", "X", "Y", None)],
                                   "job string, charge_code string, _rows long, _ex decimal(38,2), consignor string, origin string, destination string, etd timestamp_ntz")
    held = spark.createDataFrame([("J1", [("C1",), ("C2",)])], "job string, containers array<struct<container: string>>")
    words = cost_cube.finest_cells(values, held).where("_bucket is not null").collect()
    assert [r["_bits"].bit_count() for r in words] == [2] and words[0]["_bits"] < 2**64
