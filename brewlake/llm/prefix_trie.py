"""Build the trie of conversation prefixes: which conversations begin alike.

Every turn becomes an id, a 128-bit hash of its role and text. Equal
conversations are counted once, and the different ones are dealt by range into
shards, so that conversations that begin alike are neighbours. A shard lays its
conversations out as rows of a padded matrix of turn ids and sorts them
(``lexsort``). A row's columns from the first one that differs from the row
before, found by OR-ing the changes from left to right, start new nodes; the
conversations, children, leaves and saved text of all nodes of one depth are
then sums between those starts (``reduceat``).

Each shard also sees the last conversation of the shard before and the first one
of the shard after. So it counts a node's text and children only where they
begin, and nodes that lie in several shards are combined by adding up.

Only ids and lengths are gathered per conversation, never texts. Very long
conversations are sorted a few columns at a time.

Odd input: null roles and texts are empty; a null turn number comes first, and
turns with the same number are in a fixed order that depends on their content;
repeated rows are turns of their own; rows without a conversation id are left
out; other columns are ignored; no conversations give no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brewlake.llm.common import stage

SHARD_TURNS = 1_000_000
CELLS = 1 << 24
PAD = np.iinfo(np.int64).min
NODE = (
    "depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_chars long, "
    "ends long, node binary, parent binary"
)
SUMS = ["n_convs", "n_children", "n_leaves", "saved_chars"]


def turn_sequences(turns: DataFrame, everyone: DataFrame | None = None) -> DataFrame:
    """``(conv_id, seq)``: three numbers per turn, its id's halves and its
    number of characters. ``everyone`` adds conversations without turns."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    high = F.greatest(F.xxhash64(role, text), F.lit(int(PAD) + 1))
    one = F.struct("turn", high.alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"), F.length(text).cast("long").alias("n"))
    rows = turns.select("conv_id", one.alias("one"))
    if everyone is not None:
        # A null is not collected, so these add no turn.
        rows = rows.unionByName(everyone.select("conv_id", F.lit(None).cast(rows.schema["one"].dataType).alias("one")))
    ordered = F.sort_array(F.collect_list("one"))
    numbers = F.flatten(F.transform(ordered, lambda t: F.array(t["a"], t["b"], t["n"])))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(numbers.alias("seq"))


def sort_rows(ids: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows in order, and how many first turns each shares with the one
    before (-1 for the first). Row i has the ids from ``start[i]`` on."""
    order, shared = np.arange(len(start)), np.full(len(start), -1)
    todo = [(0, len(start), 0)]
    while todo:
        low, high, done = todo.pop()
        rows = order[low:high]
        left = length[rows] - done
        width = int(max(1, min(left.max(), CELLS // len(rows))))
        filled = np.clip(left, 0, width)
        matrix = np.full((len(rows), width, 2), PAD)
        column = np.arange(width)
        inside = column < filled[:, None]
        matrix[inside] = ids[(start[rows, None] + done + column)[inside]]
        by = np.lexsort(matrix.reshape(len(rows), -1).T[::-1])
        order[low:high], matrix = rows[by], matrix[by]
        changed = np.logical_or.accumulate((matrix[1:] != matrix[:-1]).any(axis=2), axis=1)
        alike = width - changed.sum(axis=1)
        shared[low + 1 : high] = done + alike
        # Rows alike in all these columns are told apart by the next ones.
        runs = np.flatnonzero(np.diff(np.r_[0, alike == width, 0]))
        todo += [(low + a, low + b + 1, done + width) for a, b in zip(runs[::2].tolist(), runs[1::2].tolist())]
    return order, shared


def path_keys(ids: np.ndarray, depth: int) -> list[bytes]:
    """A key for each of the nodes on a conversation's path down to ``depth``."""
    digest, keys = hashlib.blake2b(digest_size=16), []
    for d in range(depth + 1):
        if d:
            digest.update(ids[d - 1].tobytes())
        keys.append(digest.copy().digest())
    return keys


def shard_nodes(table: pa.Table) -> pa.Table:
    """The nodes of one shard. Rows with ``n`` 0 are its neighbours'
    conversations. Nodes that reach into another shard have a key (``node``)."""
    seq = table["seq"].combine_chunks()
    numbers = seq.flatten().to_numpy(zero_copy_only=False).reshape(-1, 3)
    ends = np.cumsum(seq.value_lengths().to_numpy(zero_copy_only=False)) // 3
    length = np.diff(np.r_[0, ends])
    order, shared = sort_rows(numbers[:, :2], ends - length, length)
    follows = np.r_[shared[1:], -1]
    n = table["n"].to_numpy()[order]
    own = n > 0
    order, shared, follows, n = order[own], shared[own], follows[own], n[own]
    start, length = (ends - length)[order], length[order]
    conv = table["conv_id"].to_numpy()[order].astype(np.int64)
    chars = np.r_[0, np.cumsum(numbers[:, 2])]
    whole = chars[start + length]
    leaf = follows < length
    before = path_keys(numbers[start[0] : start[0] + length[0], :2], shared[0]) if len(start) else []
    after = path_keys(numbers[start[-1] : start[-1] + length[-1], :2], follows[-1]) if len(start) else []
    columns: list[dict] = []
    rows, parent_of, parents = np.arange(len(start)), None, None
    for depth in range(int(length.max(initial=-1)) + 1):
        rows = rows[length[rows] >= depth]
        new = shared[rows] < depth
        new[0] = True
        first = np.flatnonzero(new)
        above = chars[start[rows] + max(0, depth - 1)]
        begun = chars[start[rows] + np.maximum(shared[rows], max(0, depth - 1))]
        saved = n[rows] * (whole[rows] - above) - (whole[rows] - begun)
        children = (length[rows] > depth) & (shared[rows] <= depth)
        keys = np.full(len(first), None, object)
        if depth < len(before):
            keys[0] = before[depth]
        if depth < len(after):
            keys[-1] = after[depth]
        top = rows[first]
        node = {
            "depth": np.full(len(first), depth, np.int32),
            "conv_id": np.minimum.reduceat(conv[rows], first),
            "n_convs": np.add.reduceat(n[rows], first),
            "n_children": np.add.reduceat(children.astype(np.int64), first),
            "n_leaves": np.add.reduceat(leaf[rows].astype(np.int64), first),
            "saved_chars": np.add.reduceat(saved, first),
            "ends": pa.array(conv[top], mask=length[top] > depth),
            "node": pa.array(keys, pa.binary()),
        }
        if depth:
            up = parent_of[top]
            node["parent"] = pa.array(parents[1][up], pa.binary())
            node["parent_conv_id"] = pa.array(parents[0][up])
        else:
            node["parent"], node["parent_conv_id"] = pa.nulls(len(first), pa.binary()), pa.nulls(len(first), pa.int64())
        columns.append(node)
        parent_of = np.zeros(len(start), np.int64)
        parent_of[rows] = np.cumsum(new) - 1
        parents = node["conv_id"], keys
    names = [c.split()[0] for c in NODE.split(", ")]
    types = {"depth": pa.int32(), "node": pa.binary(), "parent": pa.binary()}
    fields = pa.schema([(c, types.get(c, pa.int64())) for c in names])
    return pa.concat_tables([pa.table([c[x] for x in names], schema=fields) for c in columns] or [fields.empty_table()])


def prefix_nodes(sequences: DataFrame) -> DataFrame:
    """The trie's nodes from stored ``(conv_id, seq)``. A node is named by its
    depth and smallest conversation id; ``ends`` is the smallest id of the
    conversations that end there. ``n_leaves`` and ``saved_chars`` (characters
    not stored again for conversations that share a turn) cover the node and
    all below it."""
    different = stage(sequences.groupBy("seq").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id")), "trie")
    turns = different.agg(F.sum(F.size("seq") / 3 + 1)).first()[0] or 0
    shards = int(turns // SHARD_TURNS) + 1
    dealt = stage(different.repartitionByRange(shards, "seq").withColumn("shard", F.spark_partition_id()), "trie")
    # One row per shard, however many conversations there are.
    across = Window.orderBy("shard")
    edges = dealt.groupBy("shard").agg(F.min("seq").alias("low"), F.max("seq").alias("high"))
    edges = edges.select("shard", F.array(F.lag("high").over(across), F.lead("low").over(across)).alias("beside"))
    edges = edges.select("shard", F.explode("beside").alias("seq"))
    edges = edges.where("seq is not null").select("seq", F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("conv_id"), "shard")
    both = dealt.select("seq", "n", F.col("conv_id").cast("long").alias("conv_id"), "shard").unionAll(edges)
    parts = stage(both.groupBy("shard").applyInArrow(shard_nodes, NODE), "trie")
    sums = [F.sum(c).alias(c) for c in SUMS]
    across_shards = parts.where("node is not null").groupBy("node", "depth", "parent")
    combined = stage(across_shards.agg(F.min("conv_id").alias("conv_id"), F.min("ends").alias("ends"), *sums), "trie")
    columns = ["depth", "conv_id", "parent_conv_id", *SUMS, "ends"]
    split = parts.where("node is null and parent is not null").drop("node", "parent_conv_id").unionByName(combined.drop("node"))
    named = combined.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    inside = parts.where("node is null and parent is null").select(columns)
    return inside.unionByName(split.join(named, "parent", "left").select(columns))



def _runs(keys: list[np.ndarray]) -> np.ndarray:
    """Where a new combination of values begins."""
    return np.flatnonzero(np.r_[True, np.any([k[1:] != k[:-1] for k in keys], axis=0)][: len(keys[0])])


def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of the comma-joined ids of every path, from sorted rows."""
    for b in batches:
        a, c, conv = (b[i].to_numpy() for i in range(3))
        first = _runs([a, c])
        last = np.r_[first[1:], len(a)]
        text = [",".join(map(str, conv[i:j].tolist())) for i, j in zip(first, last)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (a[first], c[first], conv[first], text)], ["a", "b", "conv_id", "ids"])


def hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the pieces of every path, in order, one piece at a time."""
    now, ends, digest = None, None, None
    for b in batches:
        out = []
        for a, c, conv, ids in zip(*(x.to_pylist() for x in b.columns)):
            if (a, c) == now:
                digest.update(b"," + ids.encode())
                continue
            if now is not None:
                out.append((ends, digest.hexdigest()))
            now, ends, digest = (a, c), conv, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([o[0] for o in out], pa.int64()), pa.array([o[1] for o in out], pa.string())], ["ends", "sha256"])
    if now is not None:
        yield pa.RecordBatch.from_arrays([pa.array([ends]), pa.array([digest.hexdigest()])], ["ends", "sha256"])


def ending_digests(sequences: DataFrame) -> DataFrame:
    """``(ends, sha256)``: for equal conversations, their smallest id and the
    SHA-256 of all their ids, ascending and comma-joined. The ids are sorted and
    joined by range, so the task that hashes a common conversation reads few rows."""
    paths = sequences.select(F.xxhash64("seq").alias("a"), F.xxhash64(F.lit(1), "seq").alias("b"), F.col("conv_id").cast("long").alias("conv_id"))
    ranged = paths.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
    pieces = ranged.mapInArrow(join_ids, "a long, b long, conv_id long, ids string")
    together = pieces.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    return together.mapInArrow(hash_ids, "ends long, sha256 string")
