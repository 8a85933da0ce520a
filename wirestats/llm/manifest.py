"""A Merkle manifest of a dataset: one digest that vouches for every record.

The records of one source are the leaves of a tree, in a stated order; three
consecutive nodes make up one node of the next level, and the trees of all
sources are in turn the leaves of one more tree.  Every record gets its
witness, the siblings between it and the root, so that anyone who holds the
root can check a single record without the rest of the data.

A task appends the leaves of one aligned block one after another.  Subtrees
that still wait for siblings carry the unfinished witnesses of their leaves,
and each sibling that completes a run extends them.  The root of a block is
then appended, like a leaf, to the tree above, so a source of any size is
spread over tasks that hold ``ARITY ** LEVELS`` leaves each.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wirestats.functions.joins import broadcast_if_small
from wirestats.session import stored

ARITY = 3
#: Levels of a block, which one task closes: 729 leaves.
LEVELS = 6

_WIDTH = ARITY ** LEVELS
_PATH = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))
_WITNESS = [T.StructField("path", _PATH), T.StructField("subroot", T.StringType()), T.StructField("root", T.StringType())]
_BLOCK_ROOT = "tree string, position long, size long, digest string"


def leaf_digest(*columns: Column | str) -> Column:
    """SHA-256 of a record's fields, as lower-case hex digits.

    Each field is its number of UTF-8 bytes, a colon and its text, or ``-`` if
    it is null, so that different records never hash the same text.
    """
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that a leaf digest leads to along a witness."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(path: Column | str = "path") -> Column:
    """SHA-256 of all siblings of a witness, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def witnesses(leaves: DataFrame, source: str = "source", order: str = "doc_id", digest: str = "leaf") -> DataFrame:
    """Add ``path``, ``subroot`` and ``root`` to every row of ``leaves``.

    ``path`` lists, from the leaf up, what stands ``before`` and ``after`` its
    own node in each run; ``subroot`` is the root of the row's source.  Rows of
    one source ascend by ``order`` (null first), and equal ones by ``digest``,
    so repeated rows are leaves of their own.  Sources ascend bytewise, a null
    one first.  A row without a digest is an error of the caller: use
    ``leaf_digest``, which has none.  No rows give no rows.  Other columns stay,
    but for any called path, subroot or root.
    """
    kept = [c for c in leaves.columns if c not in ("path", "subroot", "root")]
    # The sign keeps a null source apart from an empty one, and before it.
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    rows = _numbered(stored(leaves.select(tree.alias("tree"), F.col(order).alias("rank"), F.col(digest).alias("digest"),
                                          F.struct(*kept).alias("record")), "leaves"))
    levels, subroots = _climb(rows)
    sources, top = _climb(_numbered(subroots.select(
        F.lit("").alias("tree"), F.col("tree").alias("rank"), "digest", F.struct("tree").alias("record"))))
    above = top.withColumns({"path": F.lit(None).cast(_PATH), "subroot": F.lit(None).cast("string"), "root": F.col("digest")})
    for nodes in reversed(sources):
        above = _extended(nodes, above)
    above = above.select("record.tree", F.lit(0).cast("long").alias("position"), "path", F.col("digest").alias("subroot"), "root")
    for nodes in reversed(levels or [rows]):
        above = _extended(nodes, above)
    return above.select("record.*", "path", "subroot", "root")


def append_all(digests: Sequence[str], levels: int) -> tuple[list[list[tuple[str, str]]], str]:
    """Append leaves one after another to an empty tree of ``levels`` levels.

    Returns each leaf's witness and the digest of the whole.  The tree may lack
    leaves at its end; runs that stay open there are closed as they are.
    """
    paths: list[list[tuple[str, str]]] = [[] for _ in digests]
    waiting: list[list[tuple[str, range]]] = [[] for _ in range(levels + 1)]

    def append(level: int, digest: str, leaves: range) -> None:
        waiting[level].append((digest, leaves))
        if level < levels and len(waiting[level]) == ARITY:
            complete(level)

    def complete(level: int) -> None:
        run, waiting[level] = waiting[level], []
        siblings = [digest for digest, _ in run]
        for place, (_, leaves) in enumerate(run):
            step = "".join(siblings[:place]), "".join(siblings[place + 1:])
            for leaf in leaves:
                paths[leaf].append(step)
        append(level + 1, sha256("".join(siblings).encode()).hexdigest(), range(run[0][1].start, run[-1][1].stop))

    for leaf, digest in enumerate(digests):
        append(0, digest, range(leaf, leaf + 1))
    for level in range(levels):
        if waiting[level]:
            complete(level)
    return paths, waiting[levels][0][0]


def _numbered(nodes: DataFrame) -> DataFrame:
    """Add each node's ``position`` in its tree and the tree's ``size``.

    Range partitions split a large source; a count per source and partition
    tells how many nodes lie before each partition.
    """
    placed = stored(nodes.repartitionByRange("tree", "rank", "digest").sortWithinPartitions("tree", "rank", "digest")
                    .withColumn("place", F.monotonically_increasing_id()), "ordered-leaves")
    placed = placed.withColumn("part", F.shiftright("place", 33))
    parts = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("held"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("tree", "part", (F.coalesce(F.sum("held").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("held").over(whole).alias("size"))
    return (placed.join(broadcast_if_small(parts), ["tree", "part"])
            .select("tree", (F.col("place") + F.col("shift")).alias("position"), "size", "digest", "record"))


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels whose nodes have siblings, from the leaves up, and the one node of each tree above them."""
    levels = []
    while nodes.where("size > 1").limit(1).count():
        levels.append(nodes)
        nodes = stored(nodes.groupBy("tree", _block()).applyInArrow(_block_root, _BLOCK_ROOT), "block-roots")
    return levels, nodes


def _block() -> Column:
    return F.floor(F.col("position") / F.lit(_WIDTH)).cast("long")


def _extended(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Each node with its witness up to the root, given those of the blocks."""
    return (nodes.groupBy("tree", _block()).cogroup(above.groupBy("tree", "position"))
            .applyInArrow(_extend_block, T.StructType(nodes.schema.fields + _WITNESS)))


def _grown(block: pa.Table) -> tuple[pa.Table, list[list[tuple[str, str]]], str]:
    block = block.sort_by("position")
    size, levels = block.column("size")[0].as_py(), 0
    while levels < LEVELS and ARITY ** levels < size:
        levels += 1
    return (block, *append_all(block.column("digest").to_pylist(), levels))


def _block_root(block: pa.Table) -> pa.Table:
    block, _, root = _grown(block)
    tree, position, size = (block.column(name)[0].as_py() for name in ("tree", "position", "size"))
    return pa.table({"tree": [tree], "position": [position // _WIDTH], "size": [-(-size // _WIDTH)], "digest": [root]})


def _extend_block(block: pa.Table, above: pa.Table) -> pa.Table:
    block, paths, _ = _grown(block)
    rest = [(step["before"], step["after"]) for step in above.column("path")[0].as_py() or ()]
    steps = [step for path in paths for step in (*path, *rest)]
    ends = np.cumsum([0] + [len(path) + len(rest) for path in paths])
    flat = pa.StructArray.from_arrays([pa.array([step[side] for step in steps], pa.string()) for side in (0, 1)], ["before", "after"])
    block = block.append_column("path", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat))
    for name in ("subroot", "root"):
        block = block.append_column(name, pa.array([above.column(name)[0].as_py()] * len(block), pa.string()))
    return block
