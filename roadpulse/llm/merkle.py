"""A Merkle manifest of a dataset: a root digest, a proof for every row, and the root of every changed copy.

The rows of each group (a source, say) form a tree, whose root is a leaf of the tree over all groups. Aligned
blocks of leaves are hashed in one task each; their digests are the leaves of the next stage, until one is left.
Back down, each block receives the path from its own digest up to the root, and adds its rows' paths.

A changed row makes a version of the tree. It copies only the nodes above the row within its block and shares
all others; above the block, versions continue as rows of a DataFrame, hashed along their paths by Spark.

A digest is the lower-case hexadecimal SHA-256 of its parts joined; digests enter as hexadecimal text.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.session import run_dir

#: Nodes that are hashed into one, and levels that a block spans.
ARITY = 3
BLOCK_LEVELS = 7

_STEPS = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
_STEPS_DDL = "array<struct<left:string,right:string>>"


def row_digest(columns: list[str | Column]) -> Column:
    """Digest of a row: each value as its number of UTF-8 bytes, a colon and the value, or ``-`` if null."""

    def part(column: str | Column) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def folded(digest: Column, steps: Column) -> Column:
    """The root that a digest leads to with the digests to its left and right at each step."""
    return F.aggregate(steps, digest, lambda d, s: F.sha2(F.concat(s["left"], d, s["right"]), 256))


def _digest(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


class Tree:
    """The levels of one block, given the nodes of all its tree: up to a single node or, in a larger tree, ``height`` levels."""

    def __init__(self, leaves: list[str], nodes: int, height: int):
        self.levels = [leaves]
        while len(self.levels[-1]) > 1 if nodes <= ARITY**height else len(self.levels) <= height:
            below = self.levels[-1]
            self.levels.append([_digest(below[i : i + ARITY]) for i in range(0, len(below), ARITY)])

    @property
    def root(self) -> str:
        return self.levels[-1][0]

    def version(self, place: int, leaf: str) -> str:
        """The root of the version in which a leaf has changed; only the nodes above it are made anew."""
        node = leaf
        for level in self.levels[:-1]:
            first = place - place % ARITY
            node = _digest([*level[first:place], node, *level[place + 1 : first + ARITY]])
            place //= ARITY
        return node

    def steps(self) -> tuple[pa.Array, np.ndarray]:
        """What lies left and right of every node in its run, and for each leaf the places of the nodes above it."""
        left, right, starts = [], [], [0]
        for level in self.levels[:-1]:
            for i in range(len(level)):
                first = i - i % ARITY
                left.append("".join(level[first:i]))
                right.append("".join(level[i + 1 : first + ARITY]))
            starts.append(len(left))
        leaf = np.arange(len(self.levels[0]))
        above = [start + leaf // ARITY**k for k, start in enumerate(starts[:-1])]
        return pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"]), (
            np.stack(above, axis=1) if above else np.zeros((len(leaf), 0), np.int64)
        )


def numbered(rows: DataFrame, tree: str, order: list[str], folder: str) -> DataFrame:
    """Adds ``place``, the row's place from 0 on among its tree's rows in order, and ``nodes``, their number.

    Rows are dealt by ranges, so a tree of any size is spread over many tasks. Rows, ranges and starts are
    written in turn, so that all readings of them agree.
    """

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return table.sparkSession.read.parquet(f"{folder}/{name}")

    dealt = kept(rows, "rows").repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    dealt = kept(dealt.withColumn("at", F.monotonically_increasing_id()), "dealt").withColumn("part", F.shiftright("at", 33))
    counts = dealt.groupBy(tree, "part").agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    whole = Window.partitionBy(tree)
    before = F.coalesce(F.sum("rows").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = kept(counts.select(tree, "part", (before - F.col("first")).alias("start"), F.sum("rows").over(whole).alias("nodes")), "starts")
    return dealt.join(starts, [tree, "part"]).withColumn("place", F.col("at") + F.col("start")).drop("at", "part", "start")


_NODES = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("nodes", pa.int64()), ("digest", pa.string())])
_NODES_DDL = "tree string, place long, nodes long, digest string"


def _climb(key: tuple, block: pa.Table, height: int) -> pa.Table:
    """A block's digest as a node of the next stage."""
    nodes = block["nodes"][0].as_py()
    root = Tree(block.sort_by("place")["digest"].to_pylist(), nodes, height).root
    return pa.table([[key[0].as_py()], [key[1].as_py()], [-(-nodes // ARITY**height)], [root]], schema=_NODES)


class Forest:
    """Trees over numbered nodes (tree, place, nodes, digest and others), in stages of blocks."""

    def __init__(self, nodes: DataFrame, folder: str, height: int):
        self.height = height
        #: The nodes of each stage, and the roots (tree, digest) of the trees that end in it.
        self.stages: list[tuple[DataFrame, DataFrame]] = []
        while not self.stages or not nodes.isEmpty():
            path = f"{folder}/stage{len(self.stages)}"
            blocks = self._in_blocks(nodes.select("tree", "place", "nodes", "digest"))
            blocks.groupBy("tree", "block").applyInArrow(lambda key, block: _climb(key, block, height), _NODES_DDL).write.parquet(path)
            made = nodes.sparkSession.read.parquet(path)
            self.stages.append((nodes, made.where("nodes = 1").select("tree", "digest")))
            nodes = made.where("nodes > 1")

    def _in_blocks(self, nodes: DataFrame) -> DataFrame:
        return nodes.withColumn("block", F.floor(F.col("place") / ARITY**self.height))

    def roots(self) -> DataFrame:
        """Every tree's root: tree, digest."""
        return reduce(DataFrame.unionByName, [roots for _, roots in self.stages])

    def with_steps(self, above: DataFrame) -> DataFrame:
        """The first stage's nodes with their steps, given those from each tree's root on (tree, steps).

        Adds ``subroot``, the tree's root; ``steps``, of which ``inner`` lie within the node's block; and ``version``,
        the digest that the block has with the node's ``changed`` one, or null.
        """
        higher, height = None, self.height
        for nodes, roots in reversed(self.stages):
            blocks = roots.join(above, "tree").select("tree", F.lit(0).cast("long").alias("block"), F.col("digest").alias("subroot"), "steps")
            if higher is not None:
                blocks = blocks.unionByName(higher.select("tree", F.col("place").alias("block"), "subroot", "steps"))
            if "changed" not in nodes.columns:
                nodes = nodes.withColumn("changed", F.lit(None).cast("string"))
            kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema.fields)
            pairs = self._in_blocks(nodes).groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block"))
            higher = pairs.applyInArrow(lambda block, path: _descend(block, path, height), f"{kept}, subroot string, steps {_STEPS_DDL}, inner int, version string")
        return higher


def _descend(block: pa.Table, path: pa.Table, height: int) -> pa.Table:
    """Adds to the nodes of a block their steps, up to its digest and from there on."""
    block = block.sort_by("place")
    tree = Tree(block["digest"].to_pylist(), block["nodes"][0].as_py(), height)
    own, index = tree.steps()
    upper = path["steps"].combine_chunks().flatten().cast(_STEPS.value_type)
    index = np.concatenate([index, np.broadcast_to(len(own) + np.arange(len(upper)), (len(index), len(upper)))], axis=1)
    steps = pa.concat_arrays([own, upper]).take(pa.array(index.ravel()))
    ends = pa.array(np.arange(len(index) + 1) * index.shape[1], pa.int32())
    version = [None if leaf is None else tree.version(i, leaf) for i, leaf in enumerate(block["changed"].to_pylist())]
    added = {
        "subroot": pa.array([path["subroot"][0].as_py()] * len(index), pa.string()),
        "steps": pa.ListArray.from_arrays(ends, steps),
        "inner": pa.array([len(tree.levels) - 1] * len(index), pa.int32()),
        "version": pa.array(version, pa.string()),
    }
    block = block.drop_columns(["block"])
    for name, column in added.items():
        block = block.append_column(name, column)
    return block


def manifest(rows: DataFrame, columns: list[str], group: str, order: str, copy: dict[str, str] | None = None, height: int = BLOCK_LEVELS) -> DataFrame:
    """Digests and proofs of all rows: the order column, leaf, subroot, root, steps, copy_root.

    ``columns`` make up a row's digest. The rows of each ``group`` are ordered by ``order``, the groups by name,
    null first in both. ``steps`` holds what lies left and right of the row's node in each run up to the
    root. ``copy`` names for some columns others that hold the values of a copy received from elsewhere;
    ``copy_root`` is the root of the dataset with the row's copy in its place, and equals ``root`` for a copy
    that is whole. A task hashes ``height`` levels at a time. Null and empty values differ. Repeated rows stay repeated. An empty table has an empty
    manifest. Columns that are not named are not read.
    """
    folder = run_dir(rows.sparkSession, "manifest")
    leaf, received = row_digest(columns), row_digest([(copy or {}).get(c, c) for c in columns])
    leaves = rows.select(
        F.coalesce(F.concat(F.lit(":"), F.col(group).cast("string")), F.lit("-")).alias("tree"),  # a null group comes first
        F.col(order).alias("row"), leaf.alias("digest"), F.nullif(received, leaf).alias("changed"),
    )
    groups = Forest(numbered(leaves, "tree", ["row", "digest"], f"{folder}/leaves"), f"{folder}/leaves", height)
    subroots = groups.roots().select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    dataset = Forest(numbered(subroots, "tree", ["name"], f"{folder}/groups"), f"{folder}/groups", height)
    top = dataset.roots().select("tree", F.array().cast(_STEPS_DDL).alias("steps"))
    above = dataset.with_steps(top).select(F.col("name").alias("tree"), F.col("subroot").alias("root"), "steps")
    above.write.parquet(f"{folder}/above")
    above = rows.sparkSession.read.parquet(f"{folder}/above")
    root = above.select("root").head()
    nodes = groups.with_steps(above.select("tree", "steps"))
    beyond = F.when(F.col("version").isNull(), F.col("steps")).otherwise(F.slice("steps", F.col("inner") + 1, F.size("steps")))
    return nodes.select(
        F.col("row").alias(order), F.col("digest").alias("leaf"), "subroot", F.lit(root and root[0]).alias("root"), "steps",
        folded(F.coalesce("version", "digest"), beyond).alias("copy_root"),
    )


def proof_digest(steps: Column) -> Column:
    """Digest of a proof: the digests beside a row's nodes, from its own run up to the root's, left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def manifest_report(docs: DataFrame, height: int = BLOCK_LEVELS) -> DataFrame:
    """Every document's digests and whether its copy, whose text is ``copy_text``, belongs to the dataset."""
    found = manifest(docs, ["doc_id", "source", "lang", "n_chars", "text"], "source", "doc_id", {"text": "copy_text"}, height)
    return found.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("steps")).alias("proof_sha256"),
        F.col("copy_root").alias("folded_root"), (F.col("copy_root") == F.col("root")).alias("verified"),
    )
