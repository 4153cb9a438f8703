"""The prefix tree of conversations: which openings are shared, by how many, and what that saves.

Conversations are dealt to shards of up to 1,024 neighbouring ids.  A shard keeps, for each
turn at each position, the set of its conversations with that turn as bits of one number.
Starting from all conversations, the bits of a node and of a turn at the next position,
taken together, are one of the node's children.

A node is known by a digest of its turns, so the same node of several shards is merged by
counts that combine before the shuffle.  An opening that a third of all conversations
share thus has one row per shard.  Sums over the part of the tree below a node also start
inside the shards: what a node adds is booked in the shard of its first conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom import storage

SHARD_BITS = 10
ROOT = bytes(16)
WORD = r"[^\x20\x09-\x0D]+"

SHARD_NODES = (
    "shard long, at int, below int, parent_at int, node binary, parent binary, depth long, conv_id long, n_convs long, words long, ends string"
)


def _digest(*parts: bytes) -> bytes:
    return hashlib.sha256(b"".join(parts)).digest()[:16]


def shard_tree(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """Nodes of a few conversations' prefix tree, each before those below it.

    ``turns`` has a digest and a number of words for each turn of each conversation.
    Yields ``(parent_at, node, parent, depth, first conversation, conversations, words, ends)``,
    where ``parent_at`` is the parent's place among the nodes.
    """
    postings: dict[tuple[int, bytes], int] = {}
    ends: dict[int, int] = {}
    for i, own in enumerate(turns):
        ends[len(own)] = ends.get(len(own), 0) | 1 << i
        for at, (turn, _) in enumerate(own):
            postings[at, turn] = postings.get((at, turn), 0) | 1 << i
    waiting, place = [((1 << len(ids)) - 1, 0, ROOT, None, 0, -1)], 0
    while waiting:
        members, depth, node, parent, words, parent_at = waiting.pop()
        over = members & ends.get(depth, 0)
        listed = ",".join(str(ids[i]) for i in _places(over)) if over else None
        yield parent_at, node, parent, depth, ids[_lowest(members)], members.bit_count(), words, listed
        rest = members & ~over
        while rest:
            turn, n = turns[_lowest(rest)][depth]
            child = members & postings[depth, turn]
            waiting.append((child, depth + 1, _digest(node, turn), node, n, place))
            rest &= ~child
        place += 1


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _places(bits: int) -> Iterator[int]:
    while bits:
        yield _lowest(bits)
        bits &= bits - 1


def _shard_nodes(group: pa.Table) -> pa.Table:
    """The prefix tree of one shard from ``(shard, conv_id, turn, digest, words)``; rows without a digest only name a conversation."""
    group = group.sort_by([("conv_id", "ascending"), ("has_turn", "ascending"), ("turn", "ascending"), ("digest", "ascending")])
    turns: dict[int, list[tuple[bytes, int]]] = {}
    for conv, turn, words in zip(group["conv_id"].to_pylist(), group["digest"].to_pylist(), group["words"].to_pylist(), strict=True):
        own = turns.setdefault(conv, [])
        if turn is not None:
            own.append((turn, words))
    parent_at, *columns = zip(*shard_tree(list(turns), list(turns.values())), strict=True)
    below = np.ones(len(parent_at), np.int32)
    for i in range(len(parent_at) - 1, 0, -1):
        below[parent_at[i]] += below[i]
    n = len(parent_at)
    types = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
    return pa.table(
        [
            pa.array([group["shard"][0].as_py()] * n, pa.int64()), pa.array(np.arange(n, dtype=np.int32)), pa.array(below), pa.array(parent_at, pa.int32()),
            *[pa.array(c, t) for c, t in zip(columns, types, strict=True)],
        ],
        [c.split()[0] for c in SHARD_NODES.split(", ")],
    )


def _sums_below(group: pa.Table) -> pa.Table:
    """For each node of a shard, its parent's first conversation and the sums over it and all nodes below."""
    group = group.sort_by("at")
    at, below = group["at"].to_numpy(), group["below"].to_numpy()
    parent = group["conv_id"].take(pa.array(np.maximum(group["parent_at"].to_numpy(), 0)))
    sums = []
    for name in ("leaves", "saved"):
        total = np.concatenate([[0], np.cumsum(group[name].to_numpy())])
        sums.append(pa.array(total[at + below] - total[at], pa.int64()))
    return pa.table([group["node"], parent, *sums], ["node", "parent_conv_id", "n_leaves", "saved_tokens"])


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of all lists of a node, joined; rows come in order, so only one digest is open at a time."""
    node, digest = None, None
    for batch in batches:
        done = []
        for own, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if own == node:
                digest.update(b"," + ends.encode())
                continue
            if node is not None:
                done.append((node, digest.hexdigest()))
            node, digest = own, hashlib.sha256(ends.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256)``, one row per node.

    ``turns`` has ``(conv_id, turn, role, text)``.  A node stands for the first ``depth``
    turns of a conversation, compared by role and text, and the root for none.  Its
    members are the conversations that start with them.

    - ``conv_id`` is the smallest member, ``parent_conv_id`` that of the node above;
    - ``n_convs`` counts members, ``n_children`` the nodes right below, and ``n_leaves``
      the nodes without children in its part of the tree, which may be itself;
    - ``saved_tokens`` sums, over its part of the tree, the words of a node's last turn
      times its members but one: what is saved if each shared opening is read once;
    - ``ends_sha256`` is a digest of the members that end here, in order, joined by commas.

    Turns are in order of ``turn`` with NULL first; equal numbers are in order of a digest
    of role and text.  NULL roles and texts count as empty.  ``conversations`` may name
    more ids, for conversations without turns.  Rows with a NULL id are left out.
    """
    spark = turns.sparkSession
    work = storage.new_work_dir(spark, "prefix-trie")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    rows = rows.where("conv_id IS NOT NULL").select(
        F.shiftright("conv_id", SHARD_BITS).cast("long").alias("shard"), F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").isNotNull().cast("int").alias("has_turn"), "turn", "digest", "words"
    )
    parts = storage.materialize(spark, rows.groupBy("shard").applyInArrow(_shard_nodes, SHARD_NODES), "shards", work)

    nodes = parts.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.first("words").alias("words")
    )
    nodes = storage.materialize(spark, nodes, "nodes", work)
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))

    own = nodes.select("node", F.col("conv_id").alias("first"), (F.col("n_children") == 0).alias("is_leaf"), ((F.col("n_convs") - 1) * F.col("words")).alias("saves"))
    booked = lambda value: F.when(F.col("conv_id") == F.col("first"), value).otherwise(F.lit(0)).cast("long")
    placed = parts.select("node", "shard", "at", "below", "parent_at", "conv_id").join(own, "node")
    placed = placed.select("node", "shard", "at", "below", "parent_at", F.col("first").alias("conv_id"), booked(F.col("is_leaf").cast("long")).alias("leaves"), booked(F.col("saves")).alias("saved"))
    below = placed.groupBy("shard").applyInArrow(_sums_below, "node binary, parent_conv_id long, n_leaves long, saved_tokens long")
    below = below.groupBy("node").agg(F.first("parent_conv_id").alias("parent_conv_id"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    ends = parts.where("ends IS NOT NULL").select("node", "ends", "shard").repartition("node").sortWithinPartitions("node", "shard")
    ends = ends.mapInArrow(_list_digests, "node binary, ends_sha256 string")
    return nodes.join(below, "node").join(ends, "node", "left").select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
