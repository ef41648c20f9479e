"""A manifest of a dataset as a tree of SHA-256 hashes, which proves single rows unchanged.

The rows of each group are leaves in the order of their keys. Sixteen neighbours become one hash
until one is left for the group; the groups' hashes are joined in the same way to the root.

A block of 256 neighbouring nodes keeps each of its levels as one string of hexadecimal hashes.
Substrings of fixed width are hashed to give the level above, and the substrings on either side
of a node are its siblings. What is left of a block is a node of the next, much smaller table, so
a group of any size is shared out over many tasks.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litmine.operators.ordering import sequence_within
from litmine.session import materialize

FANOUT = 16
BLOCK = FANOUT * FANOUT
_WIDTH = 64


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and everything else as it was."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def leaf_hash(*fields: Column) -> Column:
    """The hash of a row: each field as its length in bytes, a colon and its text; null as ``-``."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _cut(level: Column, first: Column, nodes: Column) -> Column:
    return F.substring(level, (first * _WIDTH + 1).cast("int"), (nodes * _WIDTH).cast("int"))


def _level_above(level: Column, nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.ceil(nodes / FANOUT).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda run: F.sha2(_cut(level, run * FANOUT, F.lit(FANOUT)), 256)),
                        "").cast("binary")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of neighbouring nodes (tree, position from 0, node, carried).

    ``size`` is that of the tree, or at least more than a block where the tree has several.
    """
    member = F.struct("position", "node", "carried")
    gathered = nodes.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(member)).alias("members"))
    lower = gathered.select(
        "tree", "block", F.when(F.col("block") > 0, BLOCK + 1).otherwise(F.size("members")).alias("size"),
        F.transform("members", lambda m: m["carried"]).alias("carried"),
        F.array_join(F.transform("members", lambda m: m["node"]), "").cast("binary").alias("lower"))
    upper = lower.withColumn("upper", F.when(F.col("size") > 1, _level_above(F.col("lower"), F.size("carried"))))
    top = F.when(F.col("size") > FANOUT, F.sha2("upper", 256)).otherwise(
        F.coalesce("upper", "lower").cast("string"))
    return materialize(upper.withColumn("top", top))


def _placed(nodes: DataFrame) -> DataFrame:
    """Nodes (tree, key, node, carried) with their positions in the order of keys."""
    order = [F.col("key").asc_nulls_first(), F.col("node")]
    return sequence_within(nodes, ["tree"], order, "place").select(
        "tree", (F.col("place") - 1).alias("position"), "node", "carried")


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Tables of blocks from the leaves upwards, and the node (tree, top) that remains of each tree."""
    tables = [_blocks(nodes)]
    while tables[-1].where("block > 0").limit(1).count():
        tables.append(_blocks(tables[-1].select(
            "tree", F.col("block").alias("position"), F.col("top").alias("node"), F.struct(F.lit(None).cast("int").alias("nothing")).alias("carried"))))
    return tables, tables[-1].select("tree", "top")


def _descend(tables: list[DataFrame], above: DataFrame) -> DataFrame:
    """Each leaf (tree, position, carried) with its ``path``.

    ``above`` has the path that goes on from the top of each tree, and ``tops``, which every
    leaf below gets too.
    """
    above = above.withColumn("position", F.lit(0).cast("long"))
    for table in reversed(tables):
        over = above.select(F.col("tree").alias("over_tree"), F.col("position").alias("over_position"),
                            F.col("path").alias("over_path"), "tops")
        joined = table.join(over, F.col("tree").eqNullSafe(F.col("over_tree")) & (F.col("block") == F.col("over_position")))
        leaves = joined.select("tree", "size", "block", "lower", "upper", "over_path", "tops",
                               F.posexplode("carried").alias("index", "carried"))
        index = F.col("index")
        run = F.floor(index / FANOUT)

        def siblings(level: Column, first: Column, own: Column) -> Column:
            return F.struct(_cut(level, first, own - first).cast("string").alias("before"),
                            _cut(level, own + 1, first + FANOUT - own - 1).cast("string").alias("after"))

        steps = F.array(F.when(F.col("size") > 1, siblings(F.col("lower"), run * FANOUT, index)),
                        F.when(F.col("size") > FANOUT, siblings(F.col("upper"), F.lit(0), run)))
        above = leaves.select("tree", (F.col("block") * BLOCK + index).alias("position"), "carried",
                              F.concat(F.array_compact(steps), "over_path").alias("path"), "tops")
    return above


def build_manifest(docs: DataFrame, leaf: Column, key: str = "doc_id", group: str = "source",
                   **carried: Column) -> DataFrame:
    """The place of every row of ``docs`` in the hash tree.

    Returns ``key``, the columns given as name=expression, ``leaf``, ``subroot`` (the hash of its
    group), ``root`` and ``path``: for each level, the hashes ``before`` and ``after`` the row's
    own in its run. Groups come in bytewise order, the null group first. Rows of a group come by
    key, nulls first, and by leaf where keys are equal. Other columns of ``docs`` play no part
    unless ``leaf`` reads them. An empty table gives an empty manifest.
    """
    leaves = docs.select(F.col(group).alias("tree"), F.col(key).alias("key"), leaf.alias("node"),
                         F.struct(F.col(key).alias("key"), leaf.alias("leaf"),
                                  *(value.alias(f"carried_{name}") for name, value in carried.items())).alias("carried"))
    tables, tops = _climb(_placed(leaves))

    upper, root = _climb(_placed(tops.select(
        F.lit(0).alias("tree"), F.col("tree").alias("key"), F.col("top").alias("node"),
        F.struct(F.col("tree").alias("group"), F.col("top").alias("subroot")).alias("carried"))))
    over = root.select("tree", F.array().cast("array<struct<before: string, after: string>>").alias("path"),
                       F.col("top").alias("tops"))
    over = _descend(upper, over).select(F.col("carried.group").alias("tree"), "path", F.struct(
        "carried.subroot", F.col("tops").alias("root")).alias("tops"))
    return _descend(tables, over).select(
        F.col("carried.key").alias(key), *(F.col(f"carried.carried_{name}").alias(name) for name in carried),
        "carried.leaf", "tops.subroot", "tops.root", "path")


def proof_hash(path: Column) -> Column:
    """The hash of all siblings on a row's way to the root, from left to right on each level."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings; another than the manifest's if the row changed."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))
