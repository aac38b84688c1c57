"""The prefix trie of conversations: which ones begin with the same turns, and what sharing them saves.

Conversations are dealt to shards of neighbouring ids.  A shard keeps vertical
bitmaps: for every position and turn, the set of its conversations that have
this turn there, one bit each.  Going depth first, a node's set intersected with
such a posting is a child; its bits count the child's conversations, and those
without a further turn are its list of ends.  A turn that very many
conversations share is thus one row per shard.

Nodes of different shards are the same if their turns are; 128-bit hashes name
them.  Every node is counted in the shard of its smallest conversation, so that
sums over subtrees can be added up from the shards.

Turns are ordered by number, null first, those of one number by their hashes.
Null roles and texts are empty.  Rows without a conversation id are left out.
A conversation stands in one shard as a whole; only hashes of its turns do, not
the texts.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmetrics.session import stage

SHARD = 4_096  # conversations, so a set takes 512 bytes
NODE = ["high", "low"]  # the halves of a node's hash

_NODES = pa.schema(
    [("shard", pa.int64()), ("place", pa.int64()), ("depth", pa.int64()), ("high", pa.int64()), ("low", pa.int64())]
    + [("conv_id", pa.int64()), ("n_convs", pa.int64()), ("bytes", pa.int64()), ("ends", pa.list_(pa.int64()))]
)
_NODES_DDL = "shard long, place long, depth long, high long, low long, conv_id long, n_convs long, bytes long, ends array<long>"
_SUMS_DDL = (
    "high long, low long, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_bytes long"
)


def _hashed(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, turn, hash, bytes`` of every turn, and a row without a hash for each of ``conversations``."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    named = F.unhex(F.md5(F.concat(F.octet_length(role), F.lit(":"), role, text)))
    rows = turns.select(F.col("conv_id").cast("long"), "turn", named.alias("hash"), F.octet_length(text).cast("long").alias("bytes"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    return rows.where("conv_id IS NOT NULL")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple[bytes, int]]]]:
    """Ids and turns of sorted rows."""
    rows = (row for b in batches for row in zip(*(b[c].to_pylist() for c in ("conv_id", "hash", "bytes"))))
    for conv_id, group in groupby(rows, lambda row: row[0]):
        yield conv_id, [(name, size) for _, name, size in group if name is not None]


def _trie(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """A shard's nodes, depth first: ``depth, hash, conv_id, n_convs, bytes, ends``."""
    having, ending = defaultdict(int), defaultdict(int)
    for i, own in enumerate(turns):
        ending[len(own)] |= 1 << i
        for at, (turn, _) in enumerate(own):
            having[at, turn] |= 1 << i
    nodes = [(0, bytes(16), (1 << len(ids)) - 1, 0)]
    while nodes:
        depth, name, members, size = nodes.pop()
        ends = members & ending[depth]
        rest = members ^ ends
        bits = np.unpackbits(np.frombuffer(ends.to_bytes(len(ids) // 8 + 1, "little"), np.uint8), bitorder="little") if ends else []
        first = (members & -members).bit_length() - 1
        yield depth, name, ids[first], members.bit_count(), size, [ids[i] for i in np.flatnonzero(bits)]
        while rest:
            turn, length = turns[(rest & -rest).bit_length() - 1][depth]
            child = rest & having[depth, turn]
            nodes.append((depth + 1, hashlib.blake2b(name + turn, digest_size=16).digest(), child, length))
            rest ^= child


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId() << 32  # rises with the ids
    found = _conversations(batches)
    while some := [c for _, c in zip(range(SHARD), found)]:
        depth, names, *columns, ends = zip(*_trie(*zip(*some)))
        high, low = np.frombuffer(b"".join(names), "<i8").reshape(-1, 2).T
        n = len(depth)
        table = [np.full(n, shard), np.arange(n), depth, high, low, *columns, ends]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(table, _NODES)], schema=_NODES)
        shard += 1


def _sums(rows: pa.Table) -> pa.Table:
    """A shard's share of the sums over subtrees, and the description of the nodes it counts."""
    rows = rows.sort_by("place")
    depth, conv, n_convs = (rows[c].to_pylist() for c in ("depth", "conv_id", "n_convs"))
    owned, leaf, saved = (rows[c].to_pylist() for c in ("owned", "leaf", "saved"))
    parents, above = [], {-1: None}
    for d, c in zip(depth, conv):
        parents.append(above[d - 1])
        above[d] = c
    below = defaultdict(lambda: (0, 0, 0))  # of the nodes seen at a depth since their parent
    sums = []
    for d, own, is_leaf, save in zip(reversed(depth), reversed(owned), reversed(leaf), reversed(saved)):
        children, leaves, total = below.pop(d + 1, (0, 0, 0))
        leaves, total = leaves + (own and is_leaf), total + own * save
        sums.append((children, leaves, total))
        same = below[d]
        below[d] = (same[0] + own, same[1] + leaves, same[2] + total)
    described = [pa.array([v if own else None for v, own in zip(c, owned)], pa.int64()) for c in (conv, depth, parents, n_convs)]
    added = [pa.array(c, pa.int64()) for c in zip(*reversed(sums))]
    names = [part.split()[0] for part in _SUMS_DDL.split(", ")]
    return pa.table([rows["high"], rows["low"], *described, *added], names)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ends, whose lists come sorted; one list is held at a time."""
    rows = (row for b in batches for row in zip(*(b[c].to_pylist() for c in (*NODE, "ends"))))
    for (high, low), lists in groupby(rows, lambda row: row[:2]):
        digest, comma = hashlib.sha256(), ""
        for _, _, ends in lists:
            digest.update((comma + ",".join(map(str, ends))).encode())
            comma = ","
        yield pa.RecordBatch.from_pylist([{"high": high, "low": low, "ends_sha256": digest.hexdigest()}])


def shard_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every shard's nodes, depth first by ``place``: ``shard, place, depth, high, low, conv_id,
    n_convs, bytes, ends``, the ends being the ids of conversations without further turns."""
    hashed = stage(_hashed(turns, conversations), "trie-turns")
    ordered = hashed.repartitionByRange("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "hash")
    return stage(ordered.mapInArrow(_shards, _NODES_DDL), "trie-nodes")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per different beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conv_id`` (the smallest with this beginning) and ``depth`` name a node,
    ``parent_conv_id`` and ``depth - 1`` its parent.  ``n_convs`` conversations
    begin so; the node has ``n_children``, and ``n_leaves`` in its subtree
    (itself included) have none.  ``saved_bytes`` is the text that need not be
    stored or computed again if the subtree's shared turns are kept once;
    ``ends_sha256`` names the conversations that end here (ids in rising order,
    joined by commas).  ``conversations`` (conv_id) may add some without turns.
    """
    nodes = shard_nodes(turns, conversations)
    size = F.size("ends").cast("long")
    totals = nodes.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.min("shard").alias("first_shard"),
        F.sum("n_convs").alias("n_convs"),
        (F.sum("n_convs") == F.sum(size)).alias("leaf"),
        ((F.sum("n_convs") - 1) * F.min("bytes")).alias("saved"),
    )
    placed = nodes.select("shard", "place", "depth", *NODE).join(totals, NODE)
    placed = placed.withColumn("owned", F.col("shard") == F.col("first_shard")).drop("first_shard")
    sums = placed.groupBy("shard").applyInArrow(_sums, _SUMS_DDL).groupBy(*NODE)
    described = ("conv_id", "depth", "parent_conv_id", "n_convs")
    added = ("n_children", "n_leaves", "saved_bytes")
    whole = sums.agg(*(F.max(c).alias(c) for c in described), *(F.sum(c).alias(c) for c in added))
    ends = nodes.where(size > 0).select(*NODE, "shard", "ends").repartition(*NODE).sortWithinPartitions(*NODE, "shard")
    digests = ends.mapInArrow(_digests, "high long, low long, ends_sha256 string")
    digest = F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")
    return whole.join(digests, NODE, "left").select(*described, *added, digest)
