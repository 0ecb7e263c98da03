"""The prefix tree of conversations: which openings are shared, by how many, and what sharing saves.

Each turn becomes a *step*: a hash of its role and text, and the text's length.  The steps of a
conversation in order are its path, so sorted paths visit the tree from left to right.  Points that
divide a sample of the paths evenly split the sorted ones into shards.  Only a node on the way to such a
point can have members in two shards.  These nodes, the *skeleton*, are broadcast.  Each shard
finishes all other nodes by itself in one pass, and sends partial sums for the skeleton's, which
are then added up.  Equal conversations are split between shards too, by id.

Texts are read once, to be hashed.  A task holds the steps of one conversation, 20 bytes a turn.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargoledger.session import scratch_path

STEP = 20
SHARD_TURNS = 500_000
PIECE_IDS = 50_000
BATCH_ROWS = 20_000

NODE = """conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,
    saved_tokens long, ends_sha256 string"""
#: What shards send: finished nodes; sums for the skeleton's node ``bone``; and, in order, ids of conversations that end there.
SENT = NODE + ", parent_bone int, bone int, first_end long, ends string"
NOTHING_ENDS = hashlib.sha256(b"").hexdigest()


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, step) for each turn; places count from 1.

    Turns without a number come first.  Turns of one number go by role, then text; repeated rows
    are turns of their own.  A null role or text counts as empty.  Rows without a conv_id are left out.
    """
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    content = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"))
    step = F.concat(content, F.lpad(F.hex(F.length("text")), 8, "0"))
    return turns.select("conv_id", F.row_number().over(order).cast("long").alias("place"), F.unhex(step).alias("step"))


def common(a: bytes, b: bytes) -> int:
    """How many steps two paths share at their start."""
    low, high = 0, min(len(a), len(b)) // STEP
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * STEP : middle * STEP] == b[low * STEP : middle * STEP]:
            low = middle
        else:
            high = middle - 1
    return low


def splitters(sample: list[tuple[bytes, int]], shards: int) -> list[tuple[bytes, int]]:
    """Up to ``shards`` - 1 points that divide the sampled (path, conv_id) into parts of about as many turns.

    Each is cut after the step in which it differs from the sampled path before it, so what only
    one long conversation says stays out of the skeleton.
    """
    sample = sorted(set(sample))
    share = sum(len(path) // STEP + 1 for path, _ in sample) / shards
    points, weight = [], 0.0
    for (before, _), (path, conv) in zip(sample, sample[1:], strict=False):
        weight += len(before) // STEP + 1
        if weight >= share * (len(points) + 1):
            points.append((path, conv) if path == before else (path[: (common(before, path) + 1) * STEP], -(2**63)))
    return points


def skeleton(points: list[tuple[bytes, int]]) -> tuple[dict[tuple[int, bytes], int], list[tuple[int, int, int]]]:
    """({(node, step): child}, [(depth, parent, characters of the last text)]) of the tree of the points' paths."""
    children: dict[tuple[int, bytes], int] = {}
    nodes = [(0, -1, 0)]
    for path, _ in points:
        at = 0
        for k in range(0, len(path), STEP):
            step = path[k : k + STEP]
            if (at, step) not in children:
                children[at, step] = len(nodes)
                nodes.append((k // STEP + 1, at, int.from_bytes(step[16:], "big")))
            at = children[at, step]
    return children, nodes


class Node:
    """An open node: all that its members so far add up to."""

    __slots__ = ("bone", "size", "least", "convs", "children", "leaves", "saved", "ends", "first_end", "digest", "waiting")

    def __init__(self, bone: int, size: int) -> None:
        self.bone, self.size = bone, size
        self.least, self.convs, self.children, self.leaves, self.saved = 2**63 - 1, 0, 0, 0, 0
        self.ends: list[str] = []
        self.first_end, self.digest = 0, None
        self.waiting: list[tuple] = []


def shard_nodes(batches: Iterator[pa.RecordBatch], children: dict[tuple[int, bytes], int]) -> Iterator[pa.RecordBatch]:
    """Nodes and partial sums of shards whose rows (shard, path, conv_id) come sorted.

    A finished child waits for its parent's smallest member, unless the parent is in the skeleton.
    """
    names = pa.schema([(x.split()[0], {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[x.split()[1]]) for x in SENT.split(",")])
    out: list[tuple] = []
    stack: list[Node] = []

    def end_piece(node: Node) -> None:
        """Pass on the ids gathered so far: to the digest, or, for the skeleton, to those who join them."""
        if not node.ends:
            return
        text = ",".join(node.ends)
        if node.bone >= 0:
            out.append((None,) * 9 + (node.bone, node.first_end, text))
        elif node.digest:
            node.digest.update(b"," + text.encode())
        else:
            node.digest = hashlib.sha256(text.encode())
        node.ends = []

    def close() -> None:
        node, depth = stack.pop(), len(stack)
        end_piece(node)
        above = stack[-1] if stack else None
        if above:
            above.least, above.convs = min(above.least, node.least), above.convs + node.convs
        if node.bone >= 0:
            out.append((node.least, depth, None, node.convs, node.children, node.leaves, node.saved, None, None, node.bone, None, None))
            if above:
                above.leaves, above.saved = above.leaves + node.leaves, above.saved + node.saved
            return
        leaves, saved = node.leaves or 1, node.saved + (node.convs - 1) * node.size
        above.children, above.leaves, above.saved = above.children + 1, above.leaves + leaves, above.saved + saved
        out.extend((*row[:2], node.least, *row[3:]) for row in node.waiting)
        ends = node.digest.hexdigest() if node.digest else NOTHING_ENDS
        row = (node.least, depth, None, node.convs, node.children, leaves, saved, ends, above.bone, None, None, None)
        if above.bone >= 0:
            out.append(row)
        else:
            above.waiting.append((*row[:8], None, None, None, None))

    def sent() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True), names.types, strict=True)], schema=names)
        out.clear()
        return batch

    shard, before = None, b""
    for batch in batches:
        for now, path, conv in zip(*(batch.column(x).to_pylist() for x in ("shard", "path", "conv_id")), strict=True):
            if now != shard:
                while stack:
                    close()
                shard, before = now, b""
                stack.append(Node(0, 0))
            if path != before:
                shared = common(before, path)
                while len(stack) > shared + 1:
                    close()
                for k in range(shared * STEP, len(path), STEP):
                    step = path[k : k + STEP]
                    stack.append(Node(children.get((stack[-1].bone, step), -1), int.from_bytes(step[16:], "big")))
                before = path
            node = stack[-1]
            node.least, node.convs = min(node.least, conv), node.convs + 1
            if not node.ends:
                node.first_end = conv
            node.ends.append(str(conv))
            if len(node.ends) == PIECE_IDS:
                end_piece(node)
            if len(out) >= BATCH_ROWS:
                yield sent()
    while stack:
        close()
    if out:
        yield sent()


def joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(bone, ends_sha256) from pieces (bone, ends) that come in order; one piece is held at a time."""
    bone, digest, found = None, None, []
    for batch in batches:
        for now, text in zip(batch.column("bone").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if now != bone:
                if digest:
                    found.append((bone, digest.hexdigest()))
                bone, digest = now, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
    if digest:
        found.append((bone, digest.hexdigest()))
        bones, digests = zip(*found, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(bones, pa.int32()), pa.array(digests)], ["bone", "ends_sha256"])


def skeleton_rows(nodes: list[tuple[int, int, int]], sums: dict, digests: dict) -> list[tuple]:
    """Finished rows of the skeleton's nodes: shards' sums plus what the skeleton's own nodes add to those above them."""
    least, convs = [sums[k]["least"] for k in range(len(nodes))], [sums[k]["convs"] for k in range(len(nodes))]
    children, leaves, saved = ([sums[k][x] for k in range(len(nodes))] for x in ("children", "leaves", "saved"))
    more_leaves, more_saved = [0] * len(nodes), [0] * len(nodes)
    for k in range(len(nodes) - 1, -1, -1):  # children have higher numbers than their parents
        _, above, size = nodes[k]
        more_leaves[k] += children[k] == 0
        more_saved[k] += (convs[k] - 1) * size
        if above >= 0:
            children[above] += 1
            more_leaves[above] += more_leaves[k]
            more_saved[above] += more_saved[k]
    return [(least[k], depth, least[above] if above >= 0 else None, convs[k], children[k], leaves[k] + more_leaves[k],
             saved[k] + more_saved[k], digests.get(k, NOTHING_ENDS)) for k, (depth, above, _) in enumerate(nodes)]


def prefix_tree(turns: DataFrame, members: DataFrame | None = None, shards: int | None = None) -> DataFrame:
    """One row for each node of the tree of ``turns`` (conv_id, place, step), as ``numbered_turns`` returns them.

    ``members`` (conv_id) names conversations that count even if they have no turn: they end at the root.
    No conversations give no rows.  See ``conversation_tree`` for the columns.
    """
    spark = turns.sparkSession
    stored = scratch_path(spark, "conversations")
    steps = turns.select("conv_id", F.struct("place", F.hex("step").alias("step")).alias("turn"))
    if members is not None:
        steps = steps.union(members.where("conv_id is not null").select("conv_id", F.lit(None).cast(steps.schema["turn"].dataType)))
    path: Column = F.array_join(F.transform(F.array_sort(F.collect_list("turn")), lambda x: x["step"]), "")
    steps.groupBy("conv_id").agg(F.unhex(path).alias("path")).write.parquet(f"{stored}/paths")
    paths = spark.read.parquet(f"{stored}/paths")
    convs, length = paths.agg(F.count("*"), F.sum(F.length("path") / STEP)).first()
    if not convs:
        return spark.createDataFrame([], NODE)

    shards = shards or max(2 * spark.sparkContext.defaultParallelism, int(length / SHARD_TURNS) + 1)
    # The sample only places the points; every conversation is in a shard, wherever they are.
    sample = paths.sample(min(1.0, 40 * shards / convs), 7).select("path", "conv_id").collect()
    points = splitters([(bytes(x.path), x.conv_id) for x in sample], shards)
    children, nodes = skeleton(points)
    shared = spark.sparkContext.broadcast((points, children))

    @F.arrow_udf("int")
    def shard(path: pa.Array, conv_id: pa.Array) -> pa.Array:
        points = shared.value[0]
        return pa.array([bisect_right(points, x) for x in zip(path.to_pylist(), conv_id.to_pylist(), strict=True)], pa.int32())

    split = paths.withColumn("shard", shard("path", "conv_id")).repartition("shard").sortWithinPartitions("shard", "path", "conv_id")
    split.mapInArrow(lambda x: shard_nodes(x, shared.value[1]), SENT).write.parquet(f"{stored}/nodes")
    sent = spark.read.parquet(f"{stored}/nodes")

    sums = sent.where("bone is not null and ends is null").groupBy("bone").agg(
        F.min("conv_id").alias("least"), F.sum("n_convs").alias("convs"), F.sum("n_children").alias("children"),
        F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")).collect()
    pieces = sent.where("ends is not null").select("bone", "first_end", "ends").repartition("bone").sortWithinPartitions("bone", "first_end")
    digests = dict(map(tuple, pieces.mapInArrow(joined_digests, "bone int, ends_sha256 string").collect()))
    bones = skeleton_rows(nodes, {x.bone: x for x in sums}, digests)
    above = spark.createDataFrame([(k, row[0]) for k, row in enumerate(bones)], "parent_bone int, bone_conv_id long")
    done = sent.where("bone is null").join(F.broadcast(above), "parent_bone", "left")
    done = done.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "bone_conv_id"))
    columns = [x.split()[0] for x in NODE.split(",")]
    return done.select(columns).union(spark.createDataFrame(bones, NODE))


def conversation_tree(conversations: DataFrame) -> DataFrame:
    """The prefix tree of conversations (conv_id, turn, role, text); other columns don't matter.

    A node is a distinct opening of ``depth`` turns, the root none at all; conversations that start
    with it are its members.  For each: ``conv_id``, its smallest member, and ``parent_conv_id``, its
    parent's; ``n_convs`` members; ``n_children``; ``n_leaves``, nodes without children in its subtree;
    ``saved_tokens``, the characters that needn't be read again when members share the subtree's turns;
    and ``ends_sha256``, a digest of the ids of members that end there, in order, with commas between.
    """
    return prefix_tree(numbered_turns(conversations))


def with_last_turn(nodes: DataFrame, conversations: DataFrame) -> DataFrame:
    """Nodes with the role and text of their last turn, as ``conversation_tree`` orders turns; null for the root."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    said = conversations.select("conv_id", F.row_number().over(order).cast("long").alias("depth"), "role", "text")
    return nodes.join(said, ["conv_id", "depth"], "left")
