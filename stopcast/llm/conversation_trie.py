"""Which beginnings conversations share, as a trie of their turns.

Training on a beginning once instead of with every conversation that has it saves tokens; the trie
tells how many. Conversations are sorted by their turns and cut into shards, so whatever
shares a beginning lies together, and many equal conversations spread over several shards. In a
shard, turns are numbered in order and each conversation is added to a ternary search
tree, the median first, which keeps the tree balanced. A walk from the youngest node to the oldest
adds up each subtree.

Only nodes on the way to a shard's first or last conversation can lie in other shards
too. A shard knows the last conversation before it and counts only what it adds to that one,
so the counts of such a node's parts simply add up when the parts are merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopcast.llm.common import written

#: Turns in a shard, unless the session asks for more partitions.
SHARD_TURNS = 1_000_000
ID_BYTES = 16

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: ``key`` names a node that other shards may have too, and ``ends`` lists the conversations that end there.
PART = f"{NODE}, shard long, key binary, parent_key binary, ends string"


def conversation_turns(rows: DataFrame) -> DataFrame:
    """``(conv_id, turns)``: each conversation's turns in order, as ``(turn, role, id, size)``.

    ``id`` stands for role and text, ``size`` is the text's length in bytes. A null role or text counts as
    empty. A null turn comes first, and equal ones are ordered by role and id, so repeated rows are
    repeated turns. Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256))
    turn = F.struct("turn", role.alias("role"), F.substring(digest, 1, ID_BYTES).alias("id"), F.octet_length(text).alias("size"))
    return rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))


class SearchTree:
    """A ternary search tree over sequences of numbers; node 0 stands for the empty sequence.

    ``low`` and ``high`` lead to other turns at the same depth, ``down`` to the next depth.
    """

    def __init__(self) -> None:
        self.turn, self.parent, self.depth = [-1], [-1], [0]
        self.low, self.high, self.down = [0], [0], [0]

    def add(self, path: tuple[int, ...]) -> list[int]:
        """The nodes from the root to the end of ``path``, made where missing."""
        nodes, at = [0], 0
        for turn in path:
            parent, side, node = at, self.down, self.down[at]
            while node and self.turn[node] != turn:
                at, side = node, self.low if turn < self.turn[node] else self.high
                node = side[node]
            if not node:
                node = side[at] = len(self.turn)
                self.turn.append(turn)
                self.parent.append(parent)
                self.depth.append(self.depth[parent] + 1)
                for links in (self.low, self.high, self.down):
                    links.append(0)
            nodes.append(node)
            at = node
        return nodes


def medians_first(count: int) -> Iterator[int]:
    """The numbers below ``count``: the middle one, then the middles of both halves, and so on."""
    ranges = [(0, count)]
    for low, high in ranges:
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def shard_nodes(shard: pa.Table) -> pa.Table:
    """The nodes of one shard; ``earlier`` marks the last conversation of the shard before it."""
    number = shard["shard"][0].as_py()
    ids = shard["ids"].combine_chunks()
    known, turns = np.unique(np.array(ids.flatten().to_pylist(), f"S{ID_BYTES}"), return_inverse=True)
    ends = np.cumsum([0, *map(len, ids)])
    sizes = np.zeros(len(known), np.int64)
    sizes[turns] = shard["sizes"].combine_chunks().flatten().to_numpy()
    turns = turns.tolist()

    members: dict[tuple[int, ...], list[int]] = {}
    before = None
    for row, (conv_id, earlier) in enumerate(zip(shard["conv_id"].to_pylist(), shard["earlier"].to_pylist())):
        path = tuple(turns[ends[row] : ends[row + 1]])
        if earlier:
            before = path
        else:
            members.setdefault(path, []).append(conv_id)
    paths = sorted(members)
    tree, ending = SearchTree(), {}
    for at in medians_first(len(paths)):
        ending[tree.add(paths[at])[-1]] = sorted(members[paths[at]])
    counted = [] if before is None else tree.add(before)
    edge = set(counted) | set(tree.add(paths[-1]))

    size = len(tree.turn)
    convs = [len(ending.get(node, ())) for node in range(size)]
    first = [ending[node][0] if node in ending else None for node in range(size)]
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    new = [1] * size
    for node in counted:
        new[node] = 0
    # A node is always younger than its parent.
    for node in range(size - 1, -1, -1):
        leaves[node] = leaves[node] or 1
        if node:
            parent = tree.parent[node]
            saved[node] += (convs[node] - new[node]) * int(sizes[tree.turn[node]])
            convs[parent] += convs[node]
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
            if first[node] is not None and (first[parent] is None or first[node] < first[parent]):
                first[parent] = first[node]
    # What the conversation before the shard accounts for by itself.
    for node in counted:
        leaves[node] -= 1
        children[node] -= node != counted[-1]

    keys: dict[int, bytes] = {}
    for node in sorted(edge):
        last = known[tree.turn[node]].ljust(ID_BYTES, b"\0") if node else b""
        keys[node] = hashlib.sha256(keys.get(tree.parent[node], b"") + last).digest()
    rows = []
    for node in range(size):
        if convs[node] == 0:
            continue
        listed, parent = ",".join(map(str, ending.get(node, ()))), tree.parent[node]
        shared = node in edge
        rows.append((
            first[node], tree.depth[node], None if parent in edge or not node else first[parent], convs[node], children[node], leaves[node], saved[node],
            None if shared else hashlib.sha256(listed.encode()).hexdigest(), number, keys.get(node), keys.get(parent), listed if shared and listed else None,
        ))
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    names, types = zip(*(field.split() for field in PART.split(", ")))
    return pa.table([pa.array(column, kinds[kind]) for column, kind in zip(zip(*rows), types)], names)


def hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(key, ends_sha256)`` of lists that come in several rows, one after the other; only a row at a time is held."""
    current, digest = None, None
    for batch in batches:
        done = []
        for key, ends in zip(batch["key"], batch["ends"]):
            if key.as_py() == current:
                digest.update(b"," + ends.as_py().encode())
                continue
            if current is not None:
                done.append((current, digest.hexdigest()))
            current, digest = key.as_py(), hashlib.sha256(ends.as_py().encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["key", "ends_sha256"])
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def sorted_shards(conversations: DataFrame) -> DataFrame:
    """``(shard, conv_id, ids, sizes, earlier)``: conversations in shards by their turns, each with the last one before it."""
    spark = conversations.sparkSession
    flat = written(conversations.select("conv_id", F.col("turns.id").alias("ids"), F.col("turns.size").alias("sizes")), "conversations")
    turns = flat.agg(F.sum(F.size("ids"))).first()[0] or 0
    count = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-turns // SHARD_TURNS))
    ranged = flat.repartitionByRange(count, "ids", "conv_id").select(F.spark_partition_id().cast("long").alias("shard"), "*")
    shards = written(ranged, "shards")
    last = shards.groupBy("shard").agg(F.max(F.struct("ids", "conv_id", "sizes")).alias("last"))
    # One number per shard.
    numbers = sorted(row["shard"] for row in shards.select("shard").distinct().collect())
    following = spark.createDataFrame(list(zip(numbers, numbers[1:])), "shard long, next long")
    earlier = last.join(F.broadcast(following), "shard").select(
        F.col("next").alias("shard"), "last.conv_id", "last.ids", "last.sizes", F.lit(True).alias("earlier")
    )
    return shards.withColumn("earlier", F.lit(False)).unionByName(earlier)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations of ``(conv_id, turns)``, the empty one included.

    ``conv_id`` is the smallest conversation that begins so and ``n_convs`` their number; ``depth`` counts
    turns. ``n_leaves`` and ``saved_tokens`` (bytes of text that need not be repeated) are sums over
    all longer beginnings too. ``ends_sha256`` is a digest of the ids of the conversations that
    end there. Equal conversations share all nodes. An empty table gives an empty
    result; a conversation without turns belongs to the empty beginning. One conversation
    must fit in memory, a group of equal ones need not.
    """
    parts = written(sorted_shards(conversations).groupBy("shard").applyInArrow(shard_nodes, PART), "trie-parts")
    columns = [field.split()[0] for field in NODE.split(", ")]
    edges = parts.where("key IS NOT NULL")
    lists = edges.where("ends IS NOT NULL").select("key", "shard", "ends").repartition("key").sortWithinPartitions("key", "shard")
    hashed = lists.mapInArrow(hash_lists, "key binary, ends_sha256 string")
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = edges.groupBy("key", "parent_key", "depth").agg(F.min("conv_id").alias("conv_id"), *sums).join(hashed, "key", "left")
    merged = written(merged.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256))), "trie-edges")
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    # Nodes below a merged one: joined by shard too, as most hang on few parents.
    in_shard = edges.select("shard", F.col("key").alias("parent_key")).join(parents, "parent_key")
    below = parts.where("key IS NULL AND parent_key IS NOT NULL").drop("parent_conv_id").join(in_shard, ["shard", "parent_key"])
    inside = parts.where("key IS NULL AND parent_key IS NULL")
    return inside.select(columns).unionByName(below.select(columns)).unionByName(merged.join(parents, "parent_key", "left").select(columns))
