"""Merkle manifest of a table: proofs that a row belongs to a published version of a dataset.

Every row is a leaf, hashed from its columns.  The leaves of a group (such as
a language) stand in the order of a key and form a tree: two neighbours become
the hash of both, a last one without neighbour the hash of itself alone, until
one hash remains.  The roots of the groups form a tree in the same way.  Who
knows the last root can check any row with the siblings on its way up.

The trees are built in blocks of ``BLOCK`` neighbours.  A block keeps each of
its levels as one string of hashes; parents are hashes of fixed-width
substrings, and what stands beside a node in its substring are its siblings.
The tops of the blocks form the next, ``BLOCK`` times smaller tree.  No task
ever holds more than one block at a time, so a group may be of any size.

All steps are built-in functions of Spark.  Rows with equal keys are told
apart by their hashes; equal rows are interchangeable.  Null keys come first,
and null groups are a group of their own, before all others.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.storage import stored

# Levels and nodes of a block; a block of n levels has 2 to the power of n nodes.
LEVELS = 8
BLOCK = 2**LEVELS
# Characters of a hash.
WIDTH = 64

_ROW_BITS = 33


def record_hash(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of columns, each preceded by its number of bytes, so that no two records read alike; null is ``-``."""
    parts = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        sized = F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        parts.append(F.coalesce(sized, F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with the ``place`` of each among those of its ``tree``, from 0 on, and the tree's ``size``.

    Rows are sorted over all tasks at once; the places follow from how many
    rows of a tree the tasks before hold, so a tree may span any number of them.
    """
    row = F.monotonically_increasing_id()
    keys = ["tree", *order, "_row"]
    laid = nodes.withColumn("_row", row).repartitionByRange(*keys).sortWithinPartitions(*keys)
    at = laid.select(*nodes.columns, row.alias("_at"))
    at = at.select(*nodes.columns, F.shiftright("_at", _ROW_BITS).alias("_task"), (F.col("_at") % 2**_ROW_BITS).alias("_at"))
    at = stored(at, "ordered-nodes")
    tasks = at.groupBy("tree", "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    of_tree = Window.partitionBy("tree")
    tasks = tasks.select(
        "tree",
        "_task",
        (F.sum("_n").over(of_tree.orderBy("_task")) - F.col("_n") - F.col("_first")).alias("_shift"),
        F.sum("_n").over(of_tree).alias("size"),
    )
    placed = at.join(tasks, ["tree", "_task"]).withColumn("place", F.col("_at") + F.col("_shift"))
    return placed.select(*nodes.columns, "place", "size")


def parents(level: Column) -> Column:
    """The next level of a block: hashes of every two hashes of ``level``, of one alone at its end."""
    last = ((F.length(level) - 1) / (2 * WIDTH)).cast("int")
    pair = lambda i: F.sha2(F.substring(level, i * (2 * WIDTH) + 1, F.lit(2 * WIDTH)), 256)
    return F.array_join(F.transform(F.sequence(F.lit(0), last), pair), "")


def siblings(level: Column, place: Column) -> Column:
    """What stands before and after a node in the substring that becomes its parent."""
    start = (place - place % 2) * WIDTH + 1
    before = F.substring(level, start, place % 2 * WIDTH)
    after = F.substring(level, start + (place % 2 + 1) * WIDTH, (1 - place % 2) * WIDTH)
    return F.struct(before.alias("before"), after.alias("after"))


def folded(node: str, path: str) -> Column:
    """The root that follows from a node and the siblings on its way up."""
    return F.aggregate(path, F.col(node), lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]), 256))


def path_digest(path: str) -> Column:
    """SHA-256 of all siblings of a path, in order."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def climbed(nodes: DataFrame) -> DataFrame:
    """``(tree, place, record, path, top)`` from ``(tree, place, size, node, record)``.

    ``path`` holds the siblings of each node from its level upwards, ``top`` is the root of its tree.
    """
    count = F.least("size", F.lit(BLOCK))
    # Levels up to a single node: the binary digits of the last place, none for a lone node.
    height = F.when(count > 1, F.length(F.bin(count - 1))).otherwise(0)
    members = F.array_sort(F.collect_list(F.struct((F.col("place") % BLOCK).cast("int").alias("at"), "node", "record")))
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))
    blocks = blocks.agg(members.alias("members"), F.first("size").alias("size")).withColumn("height", height)
    bottom = F.array_join(F.transform("members", lambda m: m["node"]), "")
    grown = F.aggregate(
        F.sequence(F.lit(0), F.lit(LEVELS)),
        F.array(bottom),
        lambda levels, i: F.when(i < F.col("height"), F.array_append(levels, parents(F.element_at(levels, -1)))).otherwise(levels),
    )
    blocks = stored(blocks.withColumn("levels", grown), "tree-blocks")

    tops = blocks.where(F.col("size") > BLOCK).select(
        "tree",
        F.col("block").alias("place"),
        F.ceil(F.col("size") / BLOCK).alias("size"),
        F.element_at("levels", -1).alias("node"),
        F.lit(None).cast("int").alias("record"),
    )
    own = lambda at: F.transform(
        F.slice("levels", 1, F.col("height")), lambda level, i: siblings(level, F.floor(at / F.pow(F.lit(2), i)).cast("int"))
    )
    if tops.isEmpty():
        path, top = own, F.element_at("levels", -1)
    else:
        above = climbed(tops).select("tree", F.col("place").alias("block"), F.col("path").alias("_path"), F.col("top").alias("_top"))
        blocks = blocks.join(above, ["tree", "block"], "left")
        path = lambda at: F.concat(own(at), F.coalesce("_path", F.array().cast("array<struct<before:string,after:string>>")))
        top = F.coalesce("_top", F.element_at("levels", -1))
    place = lambda m: (F.col("block") * BLOCK + m["at"]).alias("place")
    rows = F.transform("members", lambda m: F.struct(place(m), m["record"].alias("record"), path(m["at"]).alias("path")))
    return blocks.select("tree", top.alias("top"), F.inline(rows)).select("tree", "place", "record", "path", "top")


ADDED = ("subroot", "root", "path")


def with_proofs(records: DataFrame, leaf: str, group: str, key: str) -> DataFrame:
    """``records`` with the root of each row's group, the root of all groups and the siblings up to it.

    ``leaf`` names the column with a row's hash, such as ``record_hash`` makes.
    Groups are ordered by their bytes.  Columns named like the new ones are
    replaced.  Without rows there is no root, and the result is empty.
    """
    # A text that is never null and orders like the group, null first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kept = F.struct(*[F.col(f"`{c}`") for c in records.columns if c not in ADDED])
    leaves = records.select(tree.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("node"), kept.alias("record"))
    proven = climbed(numbered(stored(leaves, "leaves"), ["key", "node"]))

    groups = proven.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("record"), F.col("top").alias("node"))
    groups = climbed(numbered(stored(groups, "subroots"), ["record"]))
    groups = stored(groups.select(F.col("record").alias("tree"), F.col("path").alias("last"), F.col("top").alias("root")), "roots")
    whole = F.concat("path", "last").alias("path")
    return proven.join(groups, "tree").select("record.*", F.col("top").alias("subroot"), "root", whole)
