"""A Merkle tree over a dataset, and each record's proof that it belongs to it.

Records form one tree per group (a language, say), ordered by their key; the
groups' roots form one more tree, whose root stands for the whole dataset. Every
``FANOUT`` neighbours share a parent.

Only every few levels of a tree are stored. Above each stored level the nodes lie
in aligned subtrees of ``FANOUT ** levels`` nodes. Proofs are read from the root
downwards: a task gets one such subtree's stored nodes, works out the nodes in
between again, hands out the siblings on each path and forgets them. No task
holds more than one subtree, however large a group is.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bucketmerge.llm.tables import stored

FANOUT = 8
_PROOF = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))


def record_digest(columns: list[Column]) -> Column:
    """Lower-case hex SHA-256 of a record: each value's UTF-8 byte count, a colon and its text, or ``-`` for a null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a record's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]).cast("binary"), 256))


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each node's position in its ``tree`` and the tree's ``size``.

    The nodes are stored in order over many range partitions. A partition's first
    position follows from the row counts of those before it: one row per tree and
    partition, so that a tree with most of the rows is numbered by many tasks.
    """
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    rows = stored(ranged.select("*", F.spark_partition_id().alias("part"), row.alias("row")), "manifest-nodes")
    counts = rows.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")
    shifts = counts.select("tree", "part", before.alias("shift"), F.sum("n").over(tree).alias("size"))
    return rows.join(shifts, ["tree", "part"]).select(*nodes.columns, (F.col("row") + F.col("shift")).alias("position"), "size")


def _subtree(digests: list[str], size: int, levels: int) -> list[list[str]]:
    """An aligned subtree level by level, up to ``levels`` above ``digests`` or the root of a tree with ``size`` such nodes."""
    out = [digests]
    while size > 1 and len(out) <= levels:
        below = out[-1]
        out.append([hashlib.sha256("".join(below[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)])
        size = -(-size // FANOUT)
    return out


def _top(nodes: pa.Table, levels: int) -> pa.Table:
    nodes = nodes.sort_by("position")
    size = nodes["size"][0].as_py()
    top = _subtree(nodes["digest"].to_pylist(), size, levels)[-1][0]
    row = {"tree": nodes["tree"][0].as_py(), "digest": top, "position": nodes["subtree"][0].as_py(), "size": -(-size // FANOUT**levels)}
    return pa.Table.from_pylist([row], pa.schema([("tree", pa.string()), ("digest", pa.string()), ("position", pa.int64()), ("size", pa.int64())]))


def _by_subtree(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("subtree", F.expr(f"position div {FANOUT**levels}"))


def _stored_levels(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """``leaves`` and every ``levels``-th level above them, up to one node per tree."""
    out = [leaves]
    while len(out) == 1 or (out[-1].agg(F.max("size")).first()[0] or 0) > 1:
        nodes = _by_subtree(out[-1].select("tree", "digest", "position", "size"), levels)
        tops = nodes.groupBy("tree", "subtree").applyInArrow(lambda t: _top(t, levels), "tree string, digest string, position long, size long")
        out.append(stored(tops, "manifest-level"))
    return out


def _add_siblings(nodes: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """The nodes of one subtree with their siblings on the way to the root, from what its top has."""
    nodes = nodes.sort_by("position")
    subtree = _subtree(nodes["digest"].to_pylist(), nodes["size"][0].as_py(), levels)
    paths = [[(s["before"], s["after"]) for s in above["proof"][0].as_py()]]
    for level in reversed(subtree[:-1]):
        runs = [level[i : i + FANOUT] for i in range(0, len(level), FANOUT)]
        paths = [[("".join(run[:i]), "".join(run[i + 1 :])), *path] for run, path in zip(runs, paths, strict=True) for i in range(len(run))]
    siblings = [s for path in paths for s in path]
    columns = [pa.array([s[i] for s in siblings], pa.string()) for i in (0, 1)]
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in paths])]).astype(np.int32)
    out = nodes.drop_columns(["subtree"]).append_column("proof", pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, ["before", "after"])))
    for name in ("subroot", "root"):
        out = out.append_column(name, pa.array(above[name].to_pylist() * len(out), pa.string()))
    return out


def _proofs(stored_levels: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The lowest level with each node's ``proof``, ``subroot`` and ``root``, going down from ``above``, a row per tree."""
    for nodes in reversed(stored_levels[:-1]):
        schema = T.StructType([*nodes.schema.fields, T.StructField("proof", _PROOF), T.StructField("subroot", T.StringType()), T.StructField("root", T.StringType())])
        tops = above.select("tree", F.col("position").alias("subtree"), "proof", "subroot", "root")
        both = _by_subtree(nodes, levels).groupBy("tree", "subtree").cogroup(tops.groupBy("tree", "subtree"))
        above = both.applyInArrow(lambda n, a: _add_siblings(n, a, levels), schema)
    return above


def prove_records(docs: DataFrame, *, key: str = "doc_id", group: str = "lang", columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"), received: str | None = None, levels: int = 4) -> DataFrame:
    """Digest, proof and roots of every record.

    Returns per row of ``docs``: the ``key`` column, ``leaf`` (digest of
    ``columns``), ``subroot`` (of its group's tree), ``root`` (of the dataset) and
    ``proof``: for each level up to the root, the digests of the siblings before and
    after the node, joined. ``received`` names a struct column that holds the same
    ``columns`` as they arrived elsewhere; then ``folded_root`` is the root which
    that record leads to, and ``verified`` says whether it is the dataset's.

    Groups are ordered bytewise as text, null first. Rows that share a key are
    ordered by digest, and equal rows each have a place. A group with one record
    has it as its root; a single group's root is the dataset's. An empty table gives
    no rows. Other columns are ignored. ``levels`` sets how many levels lie between
    stored ones and doesn't change the result.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col(key).alias("key"), record_digest([F.col(c) for c in columns]).alias("digest"), *([record_digest([F.col(received)[c] for c in columns]).alias("received")] if received else []))
    groups = _stored_levels(_numbered(leaves, ["key", "digest"]), levels)
    roots = _numbered(groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), ["group"])
    dataset = _stored_levels(roots, levels)
    top = dataset[-1].withColumns({"proof": F.array().cast(_PROOF), "subroot": F.lit(None).cast("string"), "root": F.col("digest")})
    subroots = _proofs(dataset, top, levels).select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("position"), "proof", F.col("digest").alias("subroot"), "root")
    out = _proofs(groups, stored(subroots, "manifest-roots"), levels)
    result = out.select(F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "proof", *["received"] * bool(received))
    if received:
        result = result.withColumn("folded_root", folded_root(F.col("received"), F.col("proof"))).withColumn("verified", F.col("folded_root") == F.col("root")).drop("received")
    return result
