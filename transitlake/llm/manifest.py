"""A Merkle tree over a document table: digests, proofs, and the root that each
document's received text leads to.

The tree is persistent.  A changed leaf makes a version of its own that copies the
leaf's ancestors only and shares all other nodes.  Trees are built in aligned
blocks, so that no task ever holds a whole source, and versions go on from the
root of their block through the levels above it.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.session import job_folder, ship_package

FAN = 3
"""Consecutive nodes that are hashed together."""

BLOCK = FAN**8
"""Leaves of the subtrees that single tasks build; a power of FAN, so that runs of
nodes never cross two blocks."""

GAP = "*"
"""Stands in a path for the digest that comes from below."""


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def build(leaves: list[str], room: int = 1) -> list[list[str]]:
    """All levels of a tree, leaves first, up to one node.  A block that isn't full
    gets as many levels as one with ``room`` leaves."""
    levels, full = [leaves], 1
    while len(levels[-1]) > 1 or full < room:
        below = levels[-1]
        levels.append([_digest("".join(below[i : i + FAN])) for i in range(0, len(below), FAN)])
        full *= FAN
    return levels


def path(levels: list[list[str]], i: int) -> list[str]:
    """For each level below the root, the run of nodes that holds leaf ``i`` or its
    ancestor, with a gap in that one's place."""
    out = []
    for level in levels[:-1]:
        first = i - i % FAN
        out.append("".join(level[first:i]) + GAP + "".join(level[i + 1 : first + FAN]))
        i //= FAN
    return out


def copy_path(steps: list[str], leaf: str) -> str:
    """The root of the version in which ``leaf`` stands at the end of the path."""
    for step in steps:
        leaf = _digest(step.replace(GAP, leaf))
    return leaf


def _field(value: Column) -> Column:
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def _leaf(text: str) -> Column:
    return F.sha2(F.concat(*[_field(F.col(c)) for c in ("doc_id", "source", "lang", "n_chars", text)]), 256)


def _numbered(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Adds each row's place ``i`` in its ``tree``, from 0, and the tree's ``size``.

    Rows are sorted over the cluster, so a large tree spreads over many tasks; only
    the number of rows by task and tree goes through a window."""
    (rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
     .withColumn("at", F.monotonically_increasing_id()).write.parquet(folder))
    rows = rows.sparkSession.read.parquet(folder).withColumn("task", F.shiftright("at", 33))
    parts = rows.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    parts.select(
        "tree", "task", (F.sum("n").over(Window.partitionBy("tree").orderBy("task")) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("size")).write.parquet(f"{folder}-parts")
    return rows.join(rows.sparkSession.read.parquet(f"{folder}-parts"), ["tree", "task"]).withColumn("i", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def _in_blocks(nodes: DataFrame, folder: str) -> DataFrame:
    """Builds the blocks of all trees from ``tree, i, size, digest, version``.

    Adds ``path`` up to the root of the node's block, that root as ``top``, and as
    ``copied`` the root of the version that has ``version`` in the node's place."""
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in nodes.schema)}, path array<string>, top string, copied string"

    def run(part: pa.Table) -> pa.Table:
        part = part.drop(["bucket"]).sort_by([("tree", "ascending"), ("i", "ascending")])
        tree, at, size, digest, version = (part[c].to_pylist() for c in ("tree", "i", "size", "digest", "version"))
        paths, tops, copies, first = [], [], [], 0
        for end in range(1, len(tree) + 1):
            if end == len(tree) or tree[end] != tree[first] or at[end] // BLOCK != at[first] // BLOCK:
                levels = build(digest[first:end], 1 if size[first] <= BLOCK else BLOCK)
                paths += [path(levels, i) for i in range(end - first)]
                tops += levels[-1] * (end - first)
                first = end
        copies = [copy_path(p, v) for p, v in zip(paths, version)]
        for name, column in (("path", pa.array(paths, pa.list_(pa.string()))), ("top", pa.array(tops, pa.string())), ("copied", pa.array(copies, pa.string()))):
            part = part.append_column(name, column)
        return part

    buckets = -(-nodes.count() // (2 * BLOCK)) or 1
    bucket = F.pmod(F.xxhash64("tree", F.expr(f"i div {BLOCK}")), F.lit(buckets))
    nodes.withColumn("bucket", bucket).groupBy("bucket").applyInArrow(run, schema).write.parquet(folder)
    return nodes.sparkSession.read.parquet(folder)


def _copied(path: str, version: str) -> Column:
    """:func:`copy_path` as a column."""
    return F.aggregate(path, F.col(version), lambda below, step: F.sha2(F.replace(step, F.lit(GAP), below), 256))


def _above(built: DataFrame, folder: str) -> DataFrame:
    """``tree, block, above, root`` for all blocks: the path from the top of the block
    to the root of its tree."""
    tops = built.groupBy("tree", F.expr(f"i div {BLOCK}").alias("i")).agg(
        F.first(F.expr(f"(size + {BLOCK - 1}) div {BLOCK}")).alias("size"), F.first("top").alias("digest")).withColumn("version", F.col("digest"))
    upper = _in_blocks(tops, folder)
    out = upper.select("tree", F.col("i").alias("block"), F.col("path").alias("above"), F.col("top").alias("root"))
    if upper.where(F.col("size") > BLOCK).isEmpty():
        return out
    more = _above(upper, f"{folder}-up").select("tree", F.col("block").alias("next"), F.col("above").alias("more"), F.col("root").alias("end"))
    return out.withColumn("next", F.expr(f"block div {BLOCK}")).join(more, ["tree", "next"]).select(
        "tree", "block", F.concat("above", "more").alias("above"), F.col("end").alias("root"))


def document_proofs(docs: DataFrame) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified`` for every
    row of ``docs`` (``doc_id, source, lang, n_chars, text, received``).

    A leaf is the digest of the first five columns; each counts as its length in
    bytes, a colon and its value, or as ``-`` if it is null.  The leaves of a source
    by ``doc_id`` form a tree with ``subroot``, the subroots by source, null first,
    one with ``root``.  ``proof_sha256`` is the digest of all siblings on the way up.
    ``folded_root`` is the root of the version in which the row's text is
    ``received``, and ``verified`` says whether that is ``root``.

    Repeated rows all count; rows that share source and ``doc_id`` stand in the order
    of their leaves, null keys come first.  A table without rows has no tree and no
    proofs.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = job_folder(spark, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # sorts null first
    docs.select("doc_id", tree.alias("tree"), _leaf("text").alias("digest"), _leaf("received").alias("version")).write.parquet(f"{folder}/leaves")
    leaves = _in_blocks(_numbered(spark.read.parquet(f"{folder}/leaves"), ["doc_id", "digest"], f"{folder}/order"), f"{folder}/blocks")

    sources = _above(leaves, f"{folder}/sources")
    subroots = sources.groupBy("tree").agg(F.first("root").alias("digest")).select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    top = _in_blocks(_numbered(subroots, ["source"], f"{folder}/subroots").withColumn("version", F.col("digest")), f"{folder}/top")
    ends = top.withColumn("block", F.expr(f"i div {BLOCK}")).join(_above(top, f"{folder}/root"), ["tree", "block"]).select(
        F.col("source").alias("tree"), F.col("digest").alias("subroot"), F.concat("path", "above").alias("more"), F.col("root").alias("end"))
    upper = sources.join(ends, "tree").select("tree", "block", F.concat("above", "more").alias("above"), "subroot", F.col("end").alias("root"))

    # A block has a bounded number of leaves, so no key of this join is hot.
    joined = leaves.withColumn("block", F.expr(f"i div {BLOCK}")).join(upper, ["tree", "block"])
    siblings = F.replace(F.array_join(F.concat("path", "above"), ""), F.lit(GAP), F.lit(""))
    return joined.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        _copied("above", "copied").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
