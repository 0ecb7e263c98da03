"""Stored tables that grow piece by piece, with all changes of a step switched on at once.

A store is a folder with several tables.  Each step adds pieces, which are never changed, and
then writes a small snapshot file that lists the pieces of every table.  Readers take the newest
snapshot, so they see a step whole or not at all, and a step that is repeated after a failure starts from the
snapshot before it.  When a table has ``FAN`` pieces of one level they are folded into one of the next, which is
also when rows that no longer count are left out: a row is rewritten only a few times, however long the store lives.

Large pieces are divided into buckets by a hash of the key, more of them the more rows there are, so that
looking up some keys reads only their buckets.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargoledger.session import table_exists

FAN = 8
BUCKET_ROWS = 1_000_000
_BUCKET = "_bucket"


@dataclass(frozen=True)
class Piece:
    table: str
    path: str
    level: int
    rows: int
    buckets: int


class PieceStore:
    """The tables under ``root`` as they were after the last step, or after the last one before ``before``."""

    def __init__(self, spark: SparkSession, root: str, before: int | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        self.pieces: list[Piece] = []
        self.step = -1
        folder = f"{self.root}/_snapshots"
        if table_exists(spark, folder):
            names = sorted(x.getPath().getName() for x in self._files().listStatus(self._path(folder)))
            names = [x for x in names if x.endswith(".json") and (before is None or int(x.split("-")[0]) < before)]
            if names:
                self.step = int(names[-1].split("-")[0])
                text = spark.read.text(f"{folder}/{names[-1]}", wholetext=True).first()[0]
                self.pieces = [Piece(**x) for x in json.loads(text)]

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(name)

    def _files(self):
        return self._path(self.root).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _read(self, pieces: list[Piece], schema: T.StructType, buckets: set[int] | None = None) -> DataFrame:
        """Rows of the pieces; ``buckets`` are those wanted of the finest division."""
        frames = []
        for p in pieces:
            frame = self.spark.read.schema(T.StructType([*schema, T.StructField(_BUCKET, T.IntegerType())]) if p.buckets > 1 else schema).parquet(p.path)
            if buckets is not None and p.buckets > 1:
                frame = frame.where(F.col(_BUCKET).isin(sorted({b % p.buckets for b in buckets})))
            frames.append(frame.select(*schema.names))
        return reduce(DataFrame.union, frames) if frames else self.spark.createDataFrame([], schema)

    def table(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """All stored rows of a table, with the columns of ``schema``.  Only a table that has rows can do without one."""
        pieces = [p for p in self.pieces if p.table == name]
        if schema is None and not pieces:
            raise ValueError(f"no {name} are stored under {self.root}")
        schema = schema or T.StructType([f for f in self.spark.read.parquet(pieces[0].path).schema if f.name != _BUCKET])
        return self._read(pieces, schema)

    def lookup(self, name: str, schema: T.StructType, keys: DataFrame, key: str) -> DataFrame:
        """The stored rows whose ``key`` is in ``keys``, which has one column of that name."""
        pieces = [p for p in self.pieces if p.table == name]
        finest = max((p.buckets for p in pieces), default=1)
        buckets = None
        if finest > 1:
            buckets = {r[0] for r in keys.select(F.pmod(F.xxhash64(key), F.lit(finest)).cast("int")).distinct().collect()}
        return self._read(pieces, schema, buckets).join(keys.distinct(), key, "left_semi").select(*schema.names)

    def add(self, name: str, rows: DataFrame, key: str | None = None, about: int = 0, level: int = 0, even: bool = False) -> DataFrame:
        """Write ``rows`` as a new piece and return them as stored.

        With a ``key`` and ``about`` how many rows there are, the piece is divided into buckets of ``BUCKET_ROWS``.
        The sizes of the files follow the data: a bucket with a very common key has several.
        Rows that are ``even`` among tasks already are written where they are, without a shuffle.
        """
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        buckets = 1
        while key and buckets * BUCKET_ROWS < about:
            buckets *= 2
        if buckets > 1:
            rows.withColumn(_BUCKET, F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")).hint("rebalance", _BUCKET).write.partitionBy(_BUCKET).parquet(path)
        else:
            (rows if even else rows.hint("rebalance")).write.parquet(path)
        piece = Piece(name, path, level, self._read([Piece(name, path, level, 0, buckets)], rows.schema).count(), buckets)
        if piece.rows:
            self.pieces.append(piece)
        return self._read([piece], rows.schema)

    def fold(self, name: str, schema: T.StructType, kept: Callable[[DataFrame], DataFrame], key: str | None = None, even: bool = False) -> None:
        """Fold pieces of a level that has ``FAN`` of them into one that holds what ``kept`` leaves of their rows."""
        level = 0
        while any(p.table == name and p.level >= level for p in self.pieces):
            full = [p for p in self.pieces if p.table == name and p.level == level]
            if len(full) >= FAN:
                self.pieces = [p for p in self.pieces if p not in full]
                self.add(name, kept(self._read(full, schema)), key, sum(p.rows for p in full), level + 1, even)
            level += 1

    def commit(self, step: int) -> None:
        """Switch readers to the pieces as they are now.  A step that is committed twice must have had the same input."""
        files, name = self._files(), f"{step:015d}-{uuid.uuid4().hex}"
        draft = self._path(f"{self.root}/_snapshots/{name}.draft")
        out = files.create(draft)
        out.write(bytearray(json.dumps([asdict(p) for p in self.pieces]).encode()))
        out.close()
        files.rename(draft, self._path(f"{self.root}/_snapshots/{name}.json"))
        self.step = step
