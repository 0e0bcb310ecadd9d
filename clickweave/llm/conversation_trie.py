"""Prefix trie of conversations, from vertical bitmaps.

A node of the trie is a sequence of turns with which at least one conversation starts; the
root is the empty sequence.  Conversations are cut into shards of neighbouring ids.  In a
shard, an index maps (position, turn) to the bitset of the conversations that have that turn
there.  Depth first, the bitset of a node is intersected with the postings of the next
position: each intersection is a child, its popcount the number of conversations, and
the members without a further turn are the node's end list.  The nodes of all shards are
then merged by a digest of their turns, so a node that a third of all conversations share
costs one row for each shard.

Values of whole subtrees need no walk over levels.  Every node belongs to its member with
the smallest id, which makes the nodes of a conversation a tail of its path.  A subtree
holds, of each member, that whole tail; only the owner's begins above the subtree.

Rows without a conv_id are left out.  A null role or text is empty.  Turns with equal or null
turn numbers are ordered by role and text digest, null numbers first, and a repeated row is a
further turn.  An empty table gives no nodes.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.config import ship_package
from clickweave.llm.tables import stored
from clickweave.llm.texts import whole_text, word_count

# A shard's limits: its bitsets have one bit for each conversation.
SHARD_CONVERSATIONS = 4096
SHARD_TURNS = 1 << 17

ROOT = bytes(16)
_NODE = "node binary, parent binary, depth long, n_convs long, conv_id long, words long, members array<long>, ends array<long>"


@dataclass
class Trie:
    """``nodes``: node, parent, depth, conv_id (smallest member), parent_conv_id, n_convs, n_children,
    n_leaves and saved_tokens.  ``ends``: node and conv_ids, the conversations that end there, as
    ascending lists; a node has one list for each shard, and ``first`` puts them in order.
    """

    nodes: DataFrame
    ends: DataFrame


class _Shard:
    """Neighbouring conversations, or a stretch of a very long one."""

    def __init__(self, top: bytes = ROOT, depth: int = 0):
        self.top, self.depth = top, depth
        self.ids: list[int] = []
        self.turns: list[list[tuple[bytes, int]]] = []
        self.size = 0

    def nodes(self, ended: bool = True) -> pa.RecordBatch:
        """The shard's nodes; ``ended`` tells whether its last conversation is complete."""
        index: dict[tuple[int, bytes], int] = {}
        lengths: dict[int, int] = {}
        for i, turns in enumerate(self.turns):
            bit = 1 << i
            for position, (turn, _) in enumerate(turns):
                index[position, turn] = index.get((position, turn), 0) | bit
            if ended or i + 1 < len(self.turns):
                lengths[len(turns)] = lengths.get(len(turns), 0) | bit
        ids = np.array(self.ids, np.int64)
        found, members, ends = [], [], []
        stack = [(self.top, None, 0, (1 << len(ids)) - 1, 0)]
        while stack:
            node, parent, position, bits, words = stack.pop()
            done = bits & lengths.get(position, 0)
            # The top of a later stretch was reported with the stretch before it.
            if position or not self.depth:
                who = _members(ids, bits)
                found.append((node, parent, self.depth + position, len(who), int(who[0]), words))
                members.append(who)
                ends.append(_members(ids, done))
            rest = bits ^ done
            while rest:
                any_member = self.turns[(rest & -rest).bit_length() - 1]
                if position == len(any_member):  # the end of an unfinished stretch
                    break
                turn, n = any_member[position]
                child = rest & index[position, turn]
                rest ^= child
                stack.append((hashlib.blake2b(node + turn, digest_size=16).digest(), node, position + 1, child, n))
        self.top = max(found, key=lambda row: row[2])[0] if self.size else self.top
        columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.binary(), pa.binary(), *[pa.int64()] * 4))]
        return pa.RecordBatch.from_arrays([*columns, _lists(members), _lists(ends)],
                                          names=["node", "parent", "depth", "n_convs", "conv_id", "words", "members", "ends"])


def _members(ids: np.ndarray, bits: int) -> np.ndarray:
    if not bits & (bits - 1):
        return ids[bits.bit_length() - 1:bits.bit_length()] if bits else ids[:0]
    packed = np.frombuffer(bits.to_bytes((bits.bit_length() + 7) // 8, "little"), np.uint8)
    return ids[np.flatnonzero(np.unpackbits(packed, bitorder="little"))]


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(arrays)))


def _shard_nodes(batches: Iterator[pa.RecordBatch], conversations: int, turns: int) -> Iterator[pa.RecordBatch]:
    """Nodes of each shard, from rows sorted by conversation and turn; a row without a turn only names its conversation."""
    shard = _Shard()
    for batch in batches:
        for conv_id, turn, words in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "key", "words"))):
            if not shard.ids or conv_id != shard.ids[-1]:
                if shard.depth or len(shard.ids) >= conversations or shard.size >= turns:
                    yield shard.nodes()
                    shard = _Shard()
                shard.ids.append(conv_id)
                shard.turns.append([])
            if turn is None:
                continue
            if len(shard.turns[-1]) >= turns:
                # A very long conversation: first what came before it, then the stretch so far.
                own = shard.turns.pop()
                shard.ids.pop()
                shard.size -= len(own)
                if shard.ids:
                    yield shard.nodes()
                    shard = _Shard()
                shard.ids, shard.turns, shard.size = [conv_id], [own], len(own)
                yield shard.nodes(ended=False)
                shard = _Shard(shard.top, shard.depth + len(own))
                shard.ids, shard.turns = [conv_id], [[]]
            shard.turns[-1].append((turn, words))
            shard.size += 1
    if shard.ids:
        yield shard.nodes()


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_conversations: int = SHARD_CONVERSATIONS,
               shard_turns: int = SHARD_TURNS) -> Trie:
    """The trie over ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) may name further ones, which have no turns and end at the
    root.  ``saved_tokens`` counts the words that a cache of shared prefixes needn't process
    again: for each node of a subtree, the words of its last text times the number of
    conversations after the first.
    """
    ship_package(turns.sparkSession)
    role, text = whole_text(F.col("role")), whole_text(F.col("text"))
    # The role's length keeps "ab" + "c" and "a" + "bc" apart.
    key = F.unhex(F.md5(F.concat_ws(":", F.octet_length(role).cast("string"), role, text)))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("turn"), role.alias("role"),
                        key.alias("key"), word_count(F.col("text")).alias("words"))
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(named, allowMissingColumns=True)
    rows = rows.where("conv_id is not null").repartitionByRange("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "key").select("conv_id", "key", "words")
    local = stored(rows.mapInArrow(lambda batches: _shard_nodes(batches, shard_conversations, shard_turns), _NODE), "trie-shards")
    nodes = stored(local.groupBy("node").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.sum("n_convs").alias("n_convs"),
        F.min("conv_id").alias("conv_id"), F.max("words").alias("words")), "trie-nodes")
    return Trie(_with_subtrees(nodes, local), local.where(F.size("ends") > 0).select(
        "node", F.element_at("ends", 1).alias("first"), F.col("ends").alias("conv_ids")))


def _with_subtrees(nodes: DataFrame, local: DataFrame) -> DataFrame:
    """Adds to merged nodes what depends on their parent, children and subtree."""
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    known = nodes.join(children, "node", "left").join(parents, "parent", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("words")})
    known = stored(known.withColumn("leaf", (F.col("n_children") == 0).cast("long")), "trie-family")
    owned = known.groupBy("conv_id").agg(F.sum("leaf").alias("leaves"), F.sum("saved").alias("saved"))
    members = local.select("node", F.explode("members").alias("conv_id"))
    whole = members.join(owned, "conv_id").groupBy("node").agg(F.sum("leaves").alias("leaves_below"), F.sum("saved").alias("saved_below"))
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    outside = {c: F.coalesce(F.sum(c).over(above), F.lit(0)) for c in ("leaf", "saved")}
    return known.withColumns({"leaves_above": outside["leaf"], "saved_above": outside["saved"]}).join(whole, "node").select(
        "node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children",
        (F.col("leaves_below") - F.col("leaves_above")).alias("n_leaves"),
        (F.col("saved_below") - F.col("saved_above")).alias("saved_tokens"))


def end_digests(ends: DataFrame) -> DataFrame:
    """node and ends_sha256, the lowercase digest of its decimal conversation ids, ascending and joined by commas.

    A node's lists pass through one task in order, since each digest depends on the ids before;
    the task holds one list at a time.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            nodes, digests = [], []
            for key, ids in zip(batch.column("node").to_pylist(), batch.column("conv_ids")):
                text = ",".join(map(str, ids.as_py())).encode()
                if key != node:
                    if running:
                        nodes.append(node), digests.append(running.hexdigest())
                    node, running = key, hashlib.sha256(text)
                else:
                    running.update(b"," + text)
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], names=["node", "ends_sha256"])
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([running.hexdigest()])], names=["node", "ends_sha256"])

    ordered = ends.repartition("node").sortWithinPartitions("node", "first").select("node", "conv_ids")
    return ordered.mapInArrow(digest, "node binary, ends_sha256 string")
