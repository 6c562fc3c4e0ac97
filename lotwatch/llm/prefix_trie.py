"""The trie of conversation beginnings, built with vertical bitmaps.

Conversations that begin with the same turns share the work of reading them. Each beginning is a node
of a trie, from the empty one down to whole conversations. Different conversations are
sorted by their turns over the cluster and cut into shards of neighbours. A shard has an index from
each place and turn to the bitset of its conversations with that turn there. Going down from the
root, the bitset of a node is intersected with the index entries of the next place: each result
is a child. Popcounts tell how many conversations a node has, and as copies of a conversation have one bit
together, there is a bitset for every binary digit of their number.

Sorting leaves few nodes in more than one shard: the beginnings that two neighbours on either side of
a cut have in common. Every figure of a node is a sum or a minimum over shards, so those few are
merged by an aggregation, and all other nodes are final where they are made.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Different conversations in one shard, and turns after which a shard is closed early.
SHARD = 4096
SHARD_TURNS = 200_000
# Ids of equal conversations that travel as one string.
ID_BITS = 10
# Nodes shared by shards that are sent to every task to name the parents of others.
SENT_NODES = 500_000

_NO_TURNS = hashlib.sha256(b"").hexdigest()
_NODE = {
    "key": pa.binary(), "parent_key": pa.binary(), "conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(),
    "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends_sha256": pa.string(),
}
_NODE_DDL = (
    "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard: int = SHARD) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text. ``conversations`` may name more conv_ids, which count as
    conversations without turns. Returned are, all but the last long:

    * conv_id: the smallest conversation that begins so; with depth, the number of turns, it names the node;
    * parent_conv_id: the parent's conv_id, null for the root;
    * n_convs: conversations that begin so; n_children: different turns that follow;
    * n_leaves: beginnings under the node, or the node itself, that nothing follows;
    * saved_tokens: code points that need not be read again under the node when each beginning is read once;
    * ends_sha256: digest of the ids of the conversations that end here, ascending and joined by commas. The
      list itself can be of any length.

    Turns are ordered by turn, a null first, then by role and a hash of the text; repeated rows are turns of their
    own. A null role or text is empty. Rows without a conv_id are ignored. An empty table has no root and gives no rows.
    Other columns are not read. ``shard`` is the number of different conversations in one index. The turns of one conversation must fit in a task at 12 bytes each.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    item = F.struct(
        F.col("turn").isNotNull().alias("placed"), "turn", role.alias("role"), F.xxhash64(role, text).alias("code"), F.length(text).alias("chars")
    )
    items = turns.select("conv_id", item.alias("item"))
    if conversations is not None:
        items = items.unionByName(conversations.select("conv_id", F.lit(None).cast(items.schema["item"].dataType).alias("item")))
    told = items.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("item")).alias("turns"))
    copies = (
        told.select("conv_id", F.transform("turns", lambda t: t.code).alias("path"), F.transform("turns", lambda t: t.chars).alias("chars"))
        .groupBy("path", F.shiftright("conv_id", ID_BITS).alias("block"))
        .agg(
            F.any_value("chars").alias("chars"),
            F.count("*").alias("copies"),
            F.min("conv_id").alias("first_id"),
            F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
        )
    )
    placed = copies.repartitionByRange("path").sortWithinPartitions("path", "block").withColumn("part", F.spark_partition_id()).checkpoint()
    shared = _shared_across(placed.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last")).collect())
    nodes = placed.mapInArrow(lambda batches: _nodes(batches, shared, shard), _NODE_DDL).checkpoint()
    merged = nodes.where("key is not null").groupBy("key", "depth").agg(
        F.min("parent_key").alias("parent_key"),
        F.min("conv_id").alias("conv_id"),
        F.lit(None).cast("long").alias("parent_conv_id"),
        *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends_sha256").alias("ends_sha256"),
    )
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("merged_parent"))
    if parents.count() <= SENT_NODES:
        parents = F.broadcast(parents)
    return (
        nodes.where("key is null")
        .unionByName(merged)
        .join(parents, "parent_key", "left")
        .select(
            "conv_id",
            "depth",
            F.coalesce("parent_conv_id", "merged_parent").alias("parent_conv_id"),
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.lit(_NO_TURNS)).alias("ends_sha256"),
        )
    )


@dataclass
class _Talk:
    """A conversation and its copies: one bit of a shard."""

    path: list[int]
    chars: list[int]
    part: int
    first_id: int
    copies: int = 0
    ids: "hashlib._Hash" = field(default_factory=hashlib.sha256)


def _common(a: list[int], b: list[int]) -> int:
    """Number of leading turns that both have."""
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _shared_across(ends: list) -> dict[int, tuple[int, int]]:
    """Per part: the leading turns its first conversation has in common with the part before, and its last with the next.

    -1 where there is no other part. ``ends`` has two conversations per part.
    """
    ends = sorted(ends, key=lambda row: row.part)
    cuts = [-1, *[_common(a.last, b.first) for a, b in zip(ends, ends[1:])], -1]
    return {row.part: (before, after) for row, before, after in zip(ends, cuts, cuts[1:])}


def _talks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Talk]:
    """Different conversations in order, with the ids of their copies hashed as they come."""
    talk = None
    for batch in batches:
        for row in batch.to_pylist():
            if talk is None or row["path"] != talk.path:
                if talk is not None:
                    yield talk
                talk = _Talk(row["path"], row["chars"], row["part"], row["first_id"])
            talk.ids.update((("," if talk.copies else "") + row["ids"]).encode())
            talk.copies += row["copies"]
            talk.first_id = min(talk.first_id, row["first_id"])
    if talk is not None:
        yield talk


def _nodes(batches: Iterator[pa.RecordBatch], shared: dict[int, tuple[int, int]], most: int) -> Iterator[pa.RecordBatch]:
    """The nodes of every shard of one part."""
    shard: list[_Talk] = []
    before, size = -1, 0
    for talk in _talks(batches):
        if not shard:
            before = shared[talk.part][0]
        elif len(shard) == most or size > SHARD_TURNS:
            after = _common(shard[-1].path, talk.path)
            yield _trie(shard, before, after)
            shard, before, size = [], after, 0
        shard.append(talk)
        size += len(talk.path)
    if shard:
        yield _trie(shard, before, shared[shard[-1].part][1])


def _trie(shard: list[_Talk], before: int, after: int) -> pa.RecordBatch:
    """The part of the trie that a shard's conversations make.

    A node down to depth ``before`` on the way to the first conversation is in the shard before as well, and one down
    to ``after`` on the way to the last is in the next; those get a key to be merged by.
    """
    postings: dict[tuple[int, int], int] = {}
    longer = [0] * max(len(talk.path) for talk in shard)
    digits = [0] * max(talk.copies.bit_length() for talk in shard)
    for bit, talk in enumerate(shard):
        for place, turn in enumerate(talk.path):
            postings[place, turn] = postings.get((place, turn), 0) | 1 << bit
            longer[place] |= 1 << bit
        for k in range(talk.copies.bit_length()):
            digits[k] |= (talk.copies >> k & 1) << bit
    longer.append(0)

    last = 1 << len(shard) - 1
    found: dict[str, list] = {name: [] for name in _NODE}
    parents = []
    waiting = [(2 * last - 1, 0, -1)]
    while waiting:
        bits, depth, parent = waiting.pop()
        one = shard[(bits & -bits).bit_length() - 1]
        known = bool(bits & 1) and depth <= before
        goes_on = bool(bits & last) and depth <= after
        going, node, children = bits & longer[depth], len(parents), 0
        ended = bits ^ going
        while going:
            turn = shard[(going & -going).bit_length() - 1].path[depth]
            child = going & postings[depth, turn]
            waiting.append((child, depth + 1, node))
            going ^= child
            children += 1
        if children and before > depth and bits & 1:  # its first child was counted in the shard before
            children -= 1
        n_convs = sum((bits & digit).bit_count() << k for k, digit in enumerate(digits))
        chars = one.chars[depth - 1] if depth else 0
        end = shard[ended.bit_length() - 1] if ended else None
        parents.append(parent)
        found["key"].append(hashlib.sha256(np.array(one.path[:depth], np.int64)).digest()[:16] if known or goes_on else None)
        found["parent_key"].append(found["key"][parent] if depth else None)
        found["conv_id"].append(end.first_id if end else None)
        found["depth"].append(depth)
        found["n_convs"].append(n_convs)
        found["n_children"].append(children)
        found["n_leaves"].append(int(bits == ended and not goes_on))
        found["saved_tokens"].append((n_convs - (not known)) * chars)
        found["ends_sha256"].append(end.ids.hexdigest() if end else None)
    first = found["conv_id"]
    for node in range(len(parents) - 1, 0, -1):
        up = parents[node]
        first[up] = first[node] if first[up] is None else min(first[up], first[node])
        found["n_leaves"][up] += found["n_leaves"][node]
        found["saved_tokens"][up] += found["saved_tokens"][node]
    found["parent_conv_id"] = [
        None if up < 0 or key is not None else first[up] for up, key in zip(parents, found["parent_key"])
    ]
    return pa.RecordBatch.from_arrays([pa.array(found[name], kind) for name, kind in _NODE.items()], list(_NODE))
