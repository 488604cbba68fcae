"""The tree of shared conversation openings: what a cache of common prefixes would save.

Every distinct sequence of first turns is a node. Conversations with equal
turns are collapsed into one weighted sequence before the tree is built, so a
group of copies costs no more than one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qualimetry.plans.storage import new_run_dir

#: Identity of the sequence without turns.
ROOT = bytes(16)
#: Nodes with more than this share of all prefix rows are joined by broadcast; there cannot be more than its inverse.
WIDE_SHARE = 0.001


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (conversation, turn's digest, length) in order to (conversation, depth, node, length, last turn or not).

    A node is the digest of its parent and its turn. A batch's last row waits
    for the next batch, which tells whether its conversation goes on.
    """
    names = ["conv", "depth", "node", "chars", "last"]
    current, depth, node = None, 0, ROOT
    held: list[tuple] = []
    for batch in batches:
        rows = held
        for conv, digest, chars in zip(*[c.to_pylist() for c in batch.columns]):
            if conv != current:
                current, depth, node = conv, 0, ROOT
            depth, node = depth + 1, hashlib.blake2b(node + digest, digest_size=16).digest()
            rows.append((conv, depth, node, chars))
        if rows:
            convs = [r[0] for r in rows]
            last = [a != b for a, b in zip(convs, convs[1:])]
            yield pa.record_batch([*[pa.array(c) for c in list(zip(*rows[:-1]))], pa.array(last)], names) if last else _nothing(names)
            held = rows[-1:]
    if held:
        yield pa.record_batch([*[pa.array(c) for c in zip(*held)], pa.array([True])], names)


def _nothing(names: list[str]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.bool_())], names)


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (node, conversation) in order to one row per node of each batch: its smallest id, their number and all ids as text."""
    for batch in batches:
        nodes, ids = batch.column(0), batch.column(1)
        if not len(ids):
            continue
        starts = np.concatenate([[0], 1 + np.flatnonzero(np.asarray(pc.not_equal(nodes[1:], nodes[:-1]))), [len(ids)]]).astype(np.int32)
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(starts), ids.cast(pa.string())), ",")
        first = pa.array(starts[:-1])
        yield pa.record_batch([nodes.take(first), ids.take(first), pa.array(np.diff(starts).astype(np.int64)), texts], ["node", "conv", "n", "ids"])


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of each node's ids in order to one row per node, with the SHA-256 of them all; holds one piece at a time."""
    current = None
    for batch in batches:
        done = []
        for node, conv, n, ids in zip(*[c.to_pylist() for c in batch.columns]):
            if current and current[0] == node:
                current[2] += n
                current[3].update(b"," + ids.encode())
            else:
                done += [current] if current else []
                current = [node, conv, n, hashlib.sha256(ids.encode())]
        yield _digest_rows(done)
    yield _digest_rows([current] if current else [])


def _digest_rows(done: list[list]) -> pa.RecordBatch:
    columns = [[d[0] for d in done], [d[1] for d in done], [d[2] for d in done], [d[3].hexdigest() for d in done]]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64(), pa.string()))], ["node", "conv", "n", "ends"])


def whole_sequences(ends: DataFrame) -> DataFrame:
    """(``node``, ``conv``, ``n``, ``ends``) per distinct whole conversation of (``node``, ``conv``) rows.

    ``conv`` is the smallest id of ``n``, ``ends`` the SHA-256 of all ids in
    ascending order, joined by commas. A digest needs its input in order; a
    large group's ids are sorted and put into text by many tasks, and one
    task only hashes that text, piece by piece.
    """
    ordered = ends.select("node", "conv").repartitionByRange("node", "conv").sortWithinPartitions("node", "conv")
    pieces = ordered.mapInArrow(_joined_ids, "node binary, conv bigint, n bigint, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "conv").mapInArrow(_id_digests, "node binary, conv bigint, n bigint, ends string")


def _with_nodes(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """``paths`` with each row's node; nodes that many rows share never meet in one shuffle partition."""
    total = nodes.agg(F.sum("n_paths")).first()[0] or 0
    wide = F.broadcast(nodes.where(F.col("n_paths") > total * WIDE_SHARE))
    narrow = paths.join(wide.select("node"), "node", "left_anti").join(nodes, "node")
    return paths.join(wide, "node").unionByName(narrow)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns of (``conv_id``, ``turn``, ``role``, ``text``) rows, the empty one included.

    Members of a node are the conversations that begin with its sequence.
    ``conv_id`` is the smallest of ``n_convs`` members and names the node
    together with its ``depth``; ``parent_conv_id`` names its parent, one turn
    shorter. ``n_children`` and ``n_leaves`` count the nodes right below and
    the childless nodes in the subtree (itself, if childless).
    ``saved_tokens`` adds up, over the subtree, the characters of each node's
    last text times its members but one. ``ends_sha256`` digests the ids of the
    members that end there.

    Turns are ordered by number, null first, equal numbers by a digest of
    their content; repeated rows are repeated turns. A null role or text is
    empty. Rows without ``conv_id`` belong to no conversation. Conversations
    without turns can be added by ``conversations``, a table of ``conv_id``.
    """
    spark = turns.sparkSession
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256))
    known = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv"), "turn", digest.alias("digest"), F.char_length(text).cast("bigint").alias("chars"))
    ordered = known.repartition("conv").sortWithinPartitions("conv", F.col("turn").asc_nulls_first(), "digest").select("conv", "digest", "chars")
    folder = new_run_dir(spark, "conversation_prefixes")
    ordered.mapInArrow(_prefixes, "conv bigint, depth bigint, node binary, chars bigint, last boolean").write.parquet(f"{folder}/turns")
    steps = spark.read.parquet(f"{folder}/turns")

    # Equal conversations become one sequence with their number and ids.
    ends = steps.where("last").select("node", "conv")
    if conversations is not None:
        named = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv")).distinct()
        ends = ends.unionByName(named.join(ends, "conv", "left_anti").select(F.lit(ROOT).alias("node"), "conv"))
    whole_sequences(ends).write.parquet(f"{folder}/sequences")
    sequences = spark.read.parquet(f"{folder}/sequences")

    # A sequence that others go on from is no leaf.
    inner = steps.where("NOT last").select("node").distinct().unionByName(steps.limit(1).select(F.lit(ROOT).alias("node")))
    leaves = sequences.join(inner, "node", "left_anti").select("conv", F.lit(1).alias("leaf"))
    marked = sequences.select("conv", "n").join(leaves, "conv", "left")
    top = marked.select("conv", F.lit(0).cast("bigint").alias("depth"), F.lit(ROOT).alias("node"), F.lit(0).cast("bigint").alias("chars"), "n", "leaf")
    steps.select("conv", "depth", "node", "chars").join(marked, "conv").unionByName(top).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")

    # A node belongs to the sequence of its smallest member; sums along each sequence then count every node once.
    nodes = paths.groupBy("node").agg(F.sum("n").alias("n_convs"), F.min("conv").alias("owner"), F.count(F.lit(1)).alias("n_paths"))
    up = Window.partitionBy("conv").orderBy(F.desc("depth"))
    own = F.col("owner") == F.col("conv")
    saved = F.when(own, (F.col("n_convs") - 1) * F.col("chars")).otherwise(0)
    along = _with_nodes(paths, nodes).select(
        "node", "depth", "n_convs", "owner", "leaf",
        F.sum(saved).over(up.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("saved"),
        F.lag(own.cast("int")).over(up).alias("child"),
        F.when(own, F.lead("owner").over(up)).alias("parent"),
    )
    tree = along.groupBy("node").agg(
        F.min("owner").alias("conv_id"), F.min("depth").alias("depth"), F.max("parent").alias("parent_conv_id"), F.min("n_convs").alias("n_convs"),
        F.coalesce(F.sum("child"), F.lit(0)).alias("n_children"), F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"), F.sum("saved").alias("saved_tokens"),
    )
    return tree.join(sequences.select("node", "ends"), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
