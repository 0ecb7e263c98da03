"""Read one billing CSV export that is too large for a single task.

Spark hands out the file in byte ranges that start at a line, but a line can be the middle of a
record: quoted fields may hold line breaks, so where a range starts within the quotes is unknown until everything
before it has been read.  A first pass works out, for each range, how it would end and how many records it
would begin if it started outside quotes, and if it started inside.  From these few numbers the true
start and record number of every range follow.  The second pass then parses all ranges at once; a record that
reaches over the edge of a range is put together from its parts afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoledger import config
from cargoledger.session import scratch_path
from cargoledger.sources.exports import ROW, cells_of, csv_rows, field_places, typed_lines

_CLOSED = r'(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+)'
#: Lines after which no quoted field is open, by whether one was open before.
ENDS_OUTSIDE = {False: re.compile(rf"{_CLOSED}(?:,{_CLOSED})*+"), True: re.compile(rf'(?:[^"]++|"")*+"[^,]*+(?:,{_CLOSED})*+')}
_BOM = "\ufeff"
_FIELDS = list(config.BILLING_COLUMNS.values())
_PARSED = "record long, part_of long, part string, " + ", ".join(f"cell_{f} string" for f in _FIELDS)


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """(at, value): the lines of the file in order, with the place where their byte range begins."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("_metadata.file_block_start").alias("at"), "value")


def ranges_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, bool]]:
    """(at, lines, is this the first batch of the range) of each range's part of a batch."""
    last = None
    for batch in batches:
        places = batch.column("at").to_numpy()
        cuts = [0, *(np.flatnonzero(places[1:] != places[:-1]) + 1).tolist(), len(places)]
        for low, high in zip(cuts, cuts[1:], strict=False):
            if low == high:
                continue
            lines, at = batch.column("value").slice(low, high - low), int(places[low])
            if at == 0 and last is None and lines[0].as_py().startswith(_BOM):
                lines = pa.concat_arrays([pa.array([lines[0].as_py()[1:]], lines.type), lines.slice(1)])
            yield at, lines, at != last
            last = at


def range_effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each range and either start: does it end inside quotes, and how many records begin in it?"""
    found: dict[int, list] = {}
    for at, lines, _ in ranges_of(batches):
        inside, records = found.setdefault(at, [[False, True], [0, 0]])
        quoted = np.flatnonzero(pc.match_substring(lines, '"').to_numpy(zero_copy_only=False)).tolist()
        full = np.concatenate([[0], np.cumsum(~pc.is_in(lines, pa.array(["", "\r", '""', '""\r'], lines.type)).to_numpy(zero_copy_only=False))])
        texts = lines.take(pa.array(quoted, pa.int64())).to_pylist()
        for start in (0, 1):
            done = 0
            for k, text in zip(quoted, texts, strict=True):
                if not inside[start]:
                    records[start] += int(full[k + 1] - full[done])
                inside[start] = not ENDS_OUTSIDE[inside[start]].fullmatch(text)
                done = k + 1
            if not inside[start]:
                records[start] += int(full[-1] - full[done])
    columns = [(at, *inside, *records) for at, (inside, records) in found.items()]
    if columns:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*columns, strict=True)], ["at", "end_0", "end_1", "records_0", "records_1"])


def parse_ranges(batches: Iterator[pa.RecordBatch], starts: dict[int, tuple[bool, int]], places: dict[str, int]) -> Iterator[pa.RecordBatch]:
    """Records of each range, and the parts of those that reach over its edges; ``starts``: (inside quotes, records before)."""
    out: list[tuple] = []
    open_lines: list[str] = []
    at, inside, number, heading = -1, False, 0, False

    def part(record: int) -> None:
        if open_lines:
            out.append((record, at, "\n".join(open_lines), *[None] * len(_FIELDS)))
            open_lines.clear()

    def sent() -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), *[pa.string()] * (1 + len(_FIELDS))]
        names = ["record", "part_of", "part", *(f"cell_{f}" for f in _FIELDS)]
        batch = pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True), types, strict=True)], names)
        out.clear()
        return batch

    for now, lines, first in ranges_of(batches):
        if first:
            part(number - heading)
            at, (inside, number) = now, starts[now]
            heading = inside  # the first lines finish a record of an earlier range
        quoted = np.flatnonzero(pc.match_substring(lines, '"').to_numpy(zero_copy_only=False)).tolist()
        texts, closed, done = lines.to_pylist(), 0, 0
        for k in quoted:
            if not inside:
                closed = k
            inside = not ENDS_OUTSIDE[inside].fullmatch(texts[k])
            done = k + 1
            if not inside:
                closed = done
                if heading:
                    open_lines.extend(texts[:done])
                    part(number - 1)
                    texts[:done], heading = [None] * done, False
        if not inside:
            closed = len(texts)
        whole = [x for x in [*open_lines, *texts[:closed]] if x is not None] if closed else []
        if closed:
            open_lines.clear()
        open_lines.extend(texts[closed:])
        for _, row in csv_rows(whole):
            if row and row != [""]:
                out.append((number, None, None, *map(cells_of(row, places).get, _FIELDS)))
                number += 1
        if out:
            yield sent()
    part(number - heading)
    if out:
        yield sent()


def read_large_export(spark: SparkSession, path: str) -> DataFrame:
    """(record, charge-line columns) of a CSV export, typed as smaller exports are.

    ``record`` numbers the records from 1 in file order, the header and blank lines not counting.  Lines end
    with a line feed, perhaps after a carriage return.  Raises ValueError if the first line doesn't name the job column.
    """
    lines = file_lines(spark, path)
    first = lines.where("at = 0").first()
    header = [x.strip() for x in next(csv_rows([first["value"].removeprefix(_BOM)]))[1]] if first and first["value"] else []
    if config.BILLING_KEY_HEADER not in header:
        raise ValueError(f"{path} has no {config.BILLING_KEY_HEADER} column")
    places = field_places(header)

    effects = lines.mapInArrow(range_effects, "at long, end_0 boolean, end_1 boolean, records_0 long, records_1 long").collect()
    starts, inside, number = {}, False, 0
    for r in sorted(effects, key=lambda r: r["at"]):
        starts[r["at"]] = inside, number
        inside, number = (r["end_1"], number + r["records_1"]) if inside else (r["end_0"], number + r["records_0"])

    stored = scratch_path(spark, "large-export")
    lines.mapInArrow(lambda batches: parse_ranges(batches, starts, places), _PARSED).write.parquet(stored)
    parsed = spark.read.parquet(stored)
    parts = F.array_sort(F.collect_list(F.struct("part_of", "part")))
    torn = parsed.where("part is not null").groupBy("record").agg(F.array_join(F.transform(parts, lambda x: x["part"]), "\n").alias("text"))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for record, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                cells = cells_of(next(csv_rows(text.split("\n")))[1], places)
                yield pa.RecordBatch.from_pylist([{"record": record, **{f"cell_{f}": cells.get(f) for f in _FIELDS}}],
                                                 pa.schema([("record", pa.int64()), *((f"cell_{f}", pa.string()) for f in _FIELDS)]))

    rows = torn.mapInArrow(joined, "record long, " + ", ".join(f"cell_{f} string" for f in _FIELDS))
    rows = parsed.where("part is null").select(rows.columns).union(rows).where("record > 0")
    typed = typed_lines(rows.select("*", F.lit(ROW).alias("kind"), F.lit(path).alias("path"), F.col("record").alias("source_row")))
    return typed.withColumnRenamed("source_row", "record").drop("source_file")
