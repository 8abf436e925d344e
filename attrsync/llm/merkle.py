"""A Merkle manifest of a table: one root hash for all rows, and a proof for each.

Rows are leaves; each ``tree`` (a language, say) has its own tree over its rows in id order, and
the roots of the trees are the leaves of one more.  A node is the hash of two nodes below it,
or of one where the level ends with an odd one.

Spark cuts the leaves into blocks of ``2 ** BLOCK_LEVELS`` neighbours and hashes every block to its top, then
the tops likewise until one node is left; only nodes from the tops upwards are stored, about one per
2000 leaves.  Then each block writes down the coordinates of the nodes that its proofs need but it
cannot derive from its own leaves, fetches each of them once, derives all nodes inside the block again,
and puts the proofs of its leaves together on the spot.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrsync.llm.text import records

BLOCK_LEVELS = 12
STEPS = "array<struct<left: string, right: string>>"
"""A proof: from the leaf upwards, what stands left and right of the node in the text that is hashed next."""


def leaf_hash(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of values that cannot run into each other: each with its length in bytes, NULL as ``-``."""
    parts = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _hash(nodes: list[bytes]) -> bytes:
    return hashlib.sha256(b"".join(nodes)).hexdigest().encode()


def _levels(nodes: list[bytes], height: int) -> list[list[bytes]]:
    """The nodes and ``height`` levels above them."""
    levels = [nodes]
    for _ in range(height):
        levels.append([_hash(levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def _height(size: Column) -> Column:
    """Levels above ``size`` nodes until one is left."""
    return F.when(size <= 1, 0).otherwise(F.length(F.bin(size - 1))).cast("int")


def numbered(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Give the leaves of each ``tree`` their ``place``, from 0 in the given order, and the tree's ``size``.

    Rows are sorted across tasks, and places follow from the number of rows before each task's, so a tree can be as
    large as the table.
    """
    stored = leaves.checkpoint()  # the sort samples its input first; this keeps texts from being hashed twice
    keys = [F.col(c).asc_nulls_first() for c in ("tree", *order)]
    ordered = stored.repartitionByRange(*keys).sortWithinPartitions(*keys).checkpoint()
    row = F.monotonically_increasing_id()
    located = ordered.withColumn("row", row).withColumn("task", F.shiftright("row", 33))
    before = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = located.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    offsets = runs.select(
        "tree",
        "task",
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("size"),
    )
    return located.join(offsets, ["tree", "task"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "task", "shift")


_NODES = "tree string, size long, level int, place long, hash string"


def _climb(nodes: DataFrame, level: int, keep_all: bool) -> DataFrame:
    """Hash blocks of nodes of one ``level`` to their tops; return the tops, or all nodes with ``keep_all``."""

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (tree, block), group in groupby(records(batches), lambda r: r[:2]):
            rows = list(group)
            size, height = rows[0][2:4]
            levels = _levels([r[4].encode() for r in rows], min(BLOCK_LEVELS, height - level))
            first = 0 if keep_all else len(levels) - 1
            found = [(up, (block << BLOCK_LEVELS >> up) + i, h) for up in range(first, len(levels)) for i, h in enumerate(levels[up])]
            ups, places, hashes = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([tree] * len(found)),
                    pa.array([size] * len(found)),
                    pa.array([level + up for up in ups], pa.int32()),
                    pa.array(places),
                    pa.array(hashes, pa.binary()).cast(pa.string()),
                ],
                ["tree", "size", "level", "place", "hash"],
            )

    return (
        nodes.withColumn("block", F.shiftright("place", BLOCK_LEVELS))
        .repartition("tree", "block")
        .sortWithinPartitions("tree", "block", "place")
        .select("tree", "block", "size", _height(F.col("size")).alias("height"), "hash")
        .mapInArrow(climb, _NODES)
    )


def upper_nodes(leaves: DataFrame) -> DataFrame:
    """Every node from the tops of the leaves' blocks up to the roots."""
    tops = _climb(leaves, 0, keep_all=False).checkpoint()
    found, level = tops, BLOCK_LEVELS
    while tops.where(_height(F.col("size")) > level).limit(1).count():
        higher = _climb(tops.where(_height(F.col("size")) > level), level, keep_all=True).checkpoint()
        found = found.union(higher.where(F.col("level") > level))
        level += BLOCK_LEVELS
        tops = higher.where(F.col("level") == level)
    return found


def _fetched(nodes: DataFrame) -> DataFrame:
    """Per block, the steps from its top to the root, from nodes that it cannot derive itself."""
    height = _height(F.col("size"))
    tops = nodes.where(F.col("level") == F.least(F.lit(BLOCK_LEVELS), height)).select("tree", "size", F.col("place").alias("block"))
    climbs = tops.where(height > BLOCK_LEVELS).select(
        "tree", "block", "size", F.explode(F.sequence(F.lit(BLOCK_LEVELS), height - 1)).alias("level")
    )
    own = F.expr(f"shiftright(block, level - {BLOCK_LEVELS})")
    wanted = climbs.select("tree", "block", "level", own.bitwiseXOR(F.lit(1)).alias("place"), (own % 2 == 1).alias("on_left"))
    beside = wanted.join(nodes.select("tree", "level", "place", "hash"), ["tree", "level", "place"], "left")
    side = F.coalesce("hash", F.lit(""))
    step = F.struct(
        "level", F.when(F.col("on_left"), side).otherwise("").alias("left"), F.when(F.col("on_left"), "").otherwise(side).alias("right")
    )
    steps = beside.groupBy("tree", "block").agg(F.sort_array(F.collect_list(step)).alias("steps"))
    return tops.join(steps, ["tree", "block"], "left").select(
        "tree", "block", F.expr(f"cast(transform(coalesce(steps, array()), s -> struct(s.left, s.right)) as {STEPS})").alias("above")
    )


def _expand(leaves: DataFrame, fetched: DataFrame, carried: Sequence[str]) -> DataFrame:
    """The proof of every leaf, put together block by block."""
    kinds = dict(leaves.dtypes)
    schema = ", ".join([f"`{c}` {kinds[c]}" for c in carried] + ["leaf string", "subroot string", "root string", f"proof {STEPS}"])

    def steps(nodes: list[list[bytes]], places: np.ndarray, above: list[dict]) -> pa.Array:
        left = np.full((len(places), len(nodes) + len(above)), b"", "S64")
        right = left.copy()
        for up, level in enumerate(nodes):
            padded, own = np.array([*level, b""], "S64"), places >> up
            left[:, up] = np.where(own & 1, padded[own - 1], b"")
            right[:, up] = np.where(own & 1, b"", padded[np.minimum(own + 1, len(level))])
        for i, step in enumerate(above, len(nodes)):
            left[:, i], right[:, i] = step["left"].encode(), step["right"].encode()
        sides = [pa.array(side.ravel()).cast(pa.string()) for side in (left, right)]
        return pa.ListArray.from_arrays(
            pa.array(np.arange(len(places) + 1) * left.shape[1], pa.int32()), pa.StructArray.from_arrays(sides, ["left", "right"])
        )

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(records(batches), lambda r: r[:2]):
            *_, above, subroot, root = next(group)
            rows = list(group)
            height = min(BLOCK_LEVELS, rows[0][2])
            nodes = _levels([r[3].encode() for r in rows], height)[:height]
            for first in range(0, len(rows), 1024):
                part = rows[first : first + 1024]
                values = [pa.array(c, t) for c, t in zip(zip(*(r[4 : 4 + len(carried)] for r in part)), types)]
                same = [pa.array([value] * len(part)) for value in (subroot, root)]
                proof = steps(nodes, np.arange(first, first + len(part)), above)
                yield pa.RecordBatch.from_arrays(
                    [*values, pa.array([r[3] for r in part]), *same, proof], [*carried, "leaf", "subroot", "root", "proof"]
                )

    from pyspark.sql.pandas.types import to_arrow_type

    types = [to_arrow_type(leaves.schema[c].dataType) for c in carried]
    block = F.shiftright("place", BLOCK_LEVELS).alias("block")
    own = leaves.select("tree", block, "place", _height(F.col("size")).alias("height"), "hash", *carried)
    return (
        own.unionByName(fetched, allowMissingColumns=True)
        .repartition("tree", "block")
        .sortWithinPartitions("tree", "block", F.col("place").asc_nulls_first())
        .select("tree", "block", "height", "hash", *carried, "above", "subroot", "root")
        .mapInArrow(expand, schema)
    )


def _proofs(leaves: DataFrame, order: Sequence[str], carried: Sequence[str], join_trees: bool) -> DataFrame:
    """Proofs of leaves (``tree``, ``hash``) to the root of their tree, or to that of all trees."""
    placed = numbered(leaves, order)
    nodes = upper_nodes(placed)
    roots = nodes.where(F.col("level") == _height(F.col("size"))).select("tree", F.col("hash").alias("subroot"))
    if join_trees:
        as_leaves = roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("subroot").alias("hash"))
        last = _proofs(as_leaves, ["name"], ["name"], False).select(
            F.col("name").alias("tree"), F.col("leaf").alias("subroot"), "root", F.col("proof").alias("rest")
        )
    else:
        last = roots.select("tree", "subroot", F.col("subroot").alias("root"), F.array().cast(STEPS).alias("rest"))
    fetched = _fetched(nodes).join(last, "tree")
    return _expand(placed, fetched.withColumn("above", F.concat("above", "rest")).drop("rest"), carried)


def manifest(rows: DataFrame, columns: Sequence[str], key: str, tree: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per input row: ``key``, the columns ``keep``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``columns`` are hashed into the leaf, all others are ignored.  Leaves are ordered by ``key`` (NULL first), equal keys by
    their hash, so repeated rows are leaves of their own in any order; a NULL ``tree`` is a tree too
    and comes first.  An empty table has an empty manifest.
    """
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("")).alias("tree"),
        F.col(key).alias("_key"),
        leaf_hash(columns).alias("hash"),
        *[F.col(c).alias(f"_keep_{c}") for c in keep],
    )
    proofs = _proofs(leaves, ["_key", "hash"], ["_key", *[f"_keep_{c}" for c in keep]], True)
    return proofs.withColumnsRenamed({"_key": key, **{f"_keep_{c}": c for c in keep}})


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; equal to the manifest's root if neither was changed."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]).cast("binary"), 256))


def siblings(proof: Column) -> Column:
    """The hashes that a proof adds, from the leaf upwards, as one text."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")
