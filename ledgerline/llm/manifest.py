"""A Merkle tree over a dataset's rows, with a proof for each row.

Whoever holds the root can check any row with the row's proof alone. Leaves are
ordered, and every two consecutive nodes become the hash of their digests until
one is left, first within each group of rows, then over the groups.

The tree is computed by time-forward processing. Nodes are labelled level by level,
so a parent's label comes after its children's. A priority queue ordered by
label hands each digest on to the parent, which is complete when its turn comes.
A sweep in the opposite order hands each node's proof on to its children. Spark
shuffles sort the nodes into blocks of consecutive ones, a task sweeps a block
with a queue of its own, and the blocks' top digests are the next round's nodes. So
no task holds more than a block, and a tree of any size takes a few rounds.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.shared import stored

# Levels that a task climbs at once: a block has up to 4,096 nodes.
BLOCK_LEVELS = 12
NODE_COLUMNS = "tree string, position long, digest string, levels int"
PATH_COLUMNS = "tree string, position long, path array<string>, subroot string, root string"
PROOF_COLUMNS = "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def sha256_hex(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def record_digest(values: list[Column]) -> Column:
    """SHA-256 of the values, each as its UTF-8 byte count, a colon and its text, or ``-`` for null."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def number_within(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Stores ``rows`` with their ``position`` in the order of their group, from 0, and ``size``, the group's row count.

    Rows are dealt to tasks by ranges of the order, so a group may span any
    number of them; equal rows are told apart by where they were read.
    """
    dealt = rows.withColumn("read_at", F.monotonically_increasing_id())
    keys = [group, *order, "read_at"]
    placed = dealt.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("read_at")
    placed = stored(placed.withColumns({"task": F.spark_partition_id(), "place": F.monotonically_increasing_id()}), "ordered-rows")
    runs = placed.groupBy(group, "task").agg(F.min("place").alias("first_place"), F.count("*").alias("n"))
    earlier = Window.partitionBy(group).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select(group, "task", "first_place", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy(group)).alias("size"))
    return placed.join(starts, [group, "task"]).withColumn("position", F.col("before") + F.col("place") - F.col("first_place")).drop("task", "place", "first_place", "before")


def levels_above(size: Column) -> Column:
    """Levels between the leaves of a tree of ``size`` leaves and its root."""
    return F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0).cast("int")


def sweep_up(leaves: list[str], levels: int) -> tuple[str, list[tuple[tuple[int, int], list[tuple[int, str]]]]]:
    """The top digest, and every parent's label (level, index) with its children, in label order."""
    queue = [((1, i // 2), i, digest) for i, digest in enumerate(leaves)] if levels else []
    heapq.heapify(queue)
    top, families = leaves[0], []
    while queue:
        label, *child = heapq.heappop(queue)
        children = [tuple(child)]
        while queue and queue[0][0] == label:
            children.append(heapq.heappop(queue)[1:])
        families.append((label, children))
        top = sha256_hex(*[digest for _, digest in children])
        level, index = label
        if level < levels:
            heapq.heappush(queue, ((level + 1, index // 2), index, top))
    return top, families


def sweep_down(families: list, levels: int, path: list[str]) -> list[list[str]]:
    """The path of each leaf of a block, given the path of the block's top.

    A path has an entry per level, from the node upwards: the sibling's digest
    after ``<`` if it goes in front and ``>`` if it follows, or nothing for a node
    without a sibling.
    """
    paths = {(levels, 0): path}
    for (level, index), children in reversed(families):
        above = paths.pop((level, index))
        if len(children) == 1:
            paths[level - 1, children[0][0]] = ["", *above]
        else:
            (a, left), (b, right) = children
            paths[level - 1, a], paths[level - 1, b] = [">" + right, *above], ["<" + left, *above]
    return [paths[0, i] for i in range(len(paths))]


def fold(digest: str, path: list[str]) -> str:
    """The root that a leaf and its path lead to."""
    for step in path:
        digest = sha256_hex(step[1:], digest) if step[:1] == "<" else sha256_hex(digest, step[1:])
    return digest


def _columns(table: pa.Table, *names: str) -> list[list]:
    """The columns as lists, in order of position."""
    table = table.sort_by("position")
    return [table[n].to_pylist() for n in names]


def _climb(block: pa.Table) -> pa.Table:
    digests, levels, tree, position = _columns(block, "digest", "levels", "tree", "position")
    climbed = min(levels[0], BLOCK_LEVELS)
    top, _ = sweep_up(digests, climbed)
    return pa.table({"tree": tree[:1], "position": [position[0] >> BLOCK_LEVELS], "digest": [top], "levels": pa.array([levels[0] - climbed], pa.int32())})


def _paths(block: pa.Table, top: pa.Table) -> tuple[list[list[str]], str, str]:
    digests, levels = _columns(block, "digest", "levels")
    climbed = min(levels[0], BLOCK_LEVELS)
    above = top.to_pylist()[0]
    return sweep_down(sweep_up(digests, climbed)[1], climbed, above["path"]), above["subroot"], above["root"]


def _hand_down(block: pa.Table, top: pa.Table) -> pa.Table:
    paths, subroot, root = _paths(block, top)
    tree, position = _columns(block, "tree", "position")
    return pa.table({"tree": tree, "position": position, "path": pa.array(paths, pa.list_(pa.string())), "subroot": pa.array([subroot] * len(tree), pa.string()), "root": [root] * len(tree)})


def _prove(block: pa.Table, top: pa.Table) -> pa.Table:
    paths, subroot, root = _paths(block, top)
    ids, leaves, presented = _columns(block, "id", "digest", "presented")
    folded = [fold(digest, path) for digest, path in zip(presented, paths, strict=True)]
    return pa.table(
        {
            "id": pa.array(ids, pa.int64()),
            "leaf": leaves,
            "subroot": [subroot] * len(ids),
            "root": [root] * len(ids),
            "proof_sha256": [sha256_hex(*[step[1:] for step in path]) for path in paths],
            "folded_root": folded,
            "verified": [f == root for f in folded],
        }
    )


def build_up(leaves: DataFrame) -> list[DataFrame]:
    """The nodes that each round starts from, and at last one node per tree, its root."""
    rounds = [leaves]
    while rounds[-1].agg(F.max("levels")).first()[0]:
        rounds.append(stored(_blocks(rounds[-1].select("tree", "position", "digest", "levels")).applyInArrow(_climb, NODE_COLUMNS), "tree-nodes"))
    return rounds


def _blocks(nodes: DataFrame):
    return nodes.groupBy("tree", F.shiftright("position", BLOCK_LEVELS))


def hand_down(rounds: list[DataFrame], tops: DataFrame, prove: bool = False) -> DataFrame:
    """Paths of the first round's nodes, from those of the roots; with ``prove``, the proofs they give."""
    paths = tops
    for depth, nodes in reversed(list(enumerate(rounds))):
        last = prove and not depth
        paths = _blocks(nodes).cogroup(paths.groupBy("tree", "position")).applyInArrow(_prove if last else _hand_down, PROOF_COLUMNS if last else PATH_COLUMNS)
    return paths


def prove_rows(rows: DataFrame, columns: list[str], group_col: str, id_col: str = "doc_id", presented: dict[str, Column] | None = None) -> DataFrame:
    """Commits to ``rows`` with a Merkle tree and checks every row, as presented, against the root.

    A leaf is the ``record_digest`` of ``columns``. The rows of each group, by
    ascending id, form a tree, and the groups' roots (null first, then by
    UTF-8 bytes) form one over those. ``presented`` replaces values of columns in the rows
    that are checked, as if they had changed since.

    Returns per row ``id_col``, ``leaf``, ``subroot`` and ``root`` of its group and of all,
    ``proof_sha256`` (digest of its siblings from the leaf up), ``folded_root`` (what the
    presented row and those siblings lead to) and ``verified``. Rows that repeat an id are
    ordered by their digest; rows without an id come first. Other columns are ignored.
    """
    group = F.col(group_col).cast("string")
    shown = [(presented or {}).get(c, F.col(c)) for c in columns]
    leaves = rows.select(
        F.col(id_col).cast("long").alias("id"),
        F.when(group.isNull(), "").otherwise(F.concat(F.lit("="), group)).alias("tree"),
        record_digest([F.col(c) for c in columns]).alias("digest"),
        record_digest(shown).alias("presented"),
    )
    numbered = number_within(stored(leaves, "leaves"), "tree", ["id", "digest"])
    rounds = build_up(numbered.withColumn("levels", levels_above(F.col("size"))))
    subroots = rounds[-1].select(F.lit("").alias("over"), "tree", F.col("digest"))
    groups = number_within(subroots, "over", ["tree"]).withColumnRenamed("tree", "group")
    upper = build_up(groups.select(F.col("over").alias("tree"), "position", "digest", levels_above(F.col("size")).alias("levels"), "group"))
    root = upper[-1].select("tree", "position", F.array().cast("array<string>").alias("path"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    paths = hand_down(upper, stored(root, "root")).select("position", "path", "root")
    tops = groups.join(paths, "position").select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("position"), "path", F.col("digest").alias("subroot"), "root")
    return hand_down(rounds, stored(tops, "tree-tops"), prove=True).withColumnRenamed("id", id_col)
