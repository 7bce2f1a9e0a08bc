"""Near-duplicate documents by SimHash fingerprints and anchor points.

A fingerprint has 64 bits; two documents are linked if theirs differ in at most
``max_bits`` bits, and groups are formed transitively. To find the links
without comparing all pairs, the bits are cut into ``BLOCKS`` blocks. Linked
fingerprints differ in at most ``max_bits // BLOCKS`` bits of some block. The
codewords of a covering code serve as anchors of each block: Hamming code words
on the first ``2**ORDER - 1`` bits, all patterns on the others, so that every
pattern lies within distance 1 (the covering radius) of an anchor. A
fingerprint is sent to every anchor within the covering radius plus the block's
threshold; at the anchor nearest to one of two linked fingerprints, both meet.
Fingerprints at an anchor are compared with the ones that are nearest to it.

Equal fingerprints are merged first. An anchor's comparison grows a component
from one fingerprint at a time over those not yet reached, and reports one link
per fingerprint reached, so a dense group costs few comparisons and never all
of its pairs. Anchors with many fingerprints are cut into parts that are
compared part by part in different tasks.

Odd input: null and empty texts have fingerprint zero and are linked like any
other; rows with a null key get their group's component id, which is null only
if the whole group has no key; repeated keys are allowed; other columns pass
through, those named as the ones added here are replaced.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.llm.common import stage
from brewlake.llm.components import component_roots

BLOCKS = 3
ORDER = 4
RADIUS = 1
# Fingerprints compared at once at one anchor.
PART = 4096


def shingle_hashes(text: str | None, shingle: int) -> np.ndarray:
    """XXH64 of every run of ``shingle`` lower-cased words, repeats included; a
    shorter text is one run, a text without words has none."""
    words = text.encode().lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = [e + i for i, e in enumerate(accumulate(map(len, words)))]
    starts = [0, *(e + 1 for e in ends)]
    runs = zip(starts, ends[shingle - 1 :] or ends[-1:])
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(joined[a:b], 42) for a, b in runs), np.uint64)


def fingerprint(text: str | None, shingle: int) -> int:
    """A bit is set if it is set in more than half of the hashes; signed."""
    hashes = shingle_hashes(text, shingle)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle: int) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def anchor_moves(bits: int, reach: int) -> list[list[int]]:
    """For each syndrome, the bit changes that lead from a pattern of ``bits``
    bits to all anchors within ``reach``, nearest first."""
    coded = (1 << ORDER) - 1
    moves: list[list[int]] = [[] for _ in range(1 << ORDER)]
    for n in range(reach + 1):
        for places in combinations(range(bits), n):
            syndrome = 0
            for p in places:
                syndrome ^= p + 1 if p < coded else 0
            moves[syndrome].append(sum(1 << p for p in places))
    return moves


def anchors(fp: Column, max_bits: int) -> Column:
    """Structs ``(anchor, home)`` for all anchors a fingerprint is sent to;
    ``home`` marks the nearest of each block."""
    def sent(part: Column, moves: Column, block: int) -> Column:
        def at(move, i):
            return F.struct(part.bitwiseXOR(move).bitwiseOR(F.lit(block << 60)).alias("anchor"), (i == 0).alias("home"))

        return F.transform(moves, at)

    out, low = [], 0
    for block in range(BLOCKS):
        bits = (64 - low) // (BLOCKS - block)
        part = F.shiftrightunsigned(fp, low).bitwiseAND(F.lit((1 << bits) - 1))
        # Parity checks: bit k of the syndrome covers the places whose number has bit k.
        syndrome = F.lit(0)
        for k in range(ORDER):
            places = sum(1 << p for p in range((1 << ORDER) - 1) if (p + 1) >> k & 1)
            syndrome = syndrome + (F.bit_count(part.bitwiseAND(F.lit(places))) % 2) * (1 << k)
        moves = [
            F.array(*[F.lit(m).cast("long") for m in of]) for of in anchor_moves(bits, RADIUS + max_bits // BLOCKS)
        ]
        out.append(sent(part, F.get(F.array(*moves), syndrome), block))
        low += bits
    return F.concat(*out)


def links_at(homes: np.ndarray, fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all of ``fps`` which are connected through pairs within
    ``max_bits`` with at least one end in ``homes`` (a mask)."""
    links = []
    left = np.ones(len(fps), bool)
    for seed in np.flatnonzero(homes):
        if not left[seed]:
            continue
        left[seed], todo = False, [seed]
        while todo:
            at = todo.pop()
            rest = np.flatnonzero(left if homes[at] else left & homes)
            near = rest[np.bitwise_count(fps[rest] ^ fps[at]) <= max_bits]
            left[near] = False
            links += [(int(fps[at]), int(fps[n])) for n in near]
            todo += near.tolist()
    return links


def _pairs_in_small_groups(anchor: np.ndarray, home: np.ndarray, fps: np.ndarray, max_bits: int):
    """All links at anchors with few fingerprints, by comparing every row with
    the next one, the one after it, and so on within its anchor."""
    a, b = [], []
    for step in range(1, len(fps)):
        same = np.flatnonzero(anchor[step:] == anchor[:-step])
        if not len(same):
            break
        other = same + step
        near = (np.bitwise_count(fps[same] ^ fps[other]) <= max_bits) & (home[same] | home[other])
        a.append(fps[same[near]])
        b.append(fps[other[near]])
    return (np.concatenate(a), np.concatenate(b)) if a else (fps[:0], fps[:0])


def _compare(table: pa.Table, max_bits: int, small: int = 32) -> pa.Table:
    """Links between the fingerprints of every anchor in ``table``."""
    anchor = table["anchor"].to_numpy()
    part = table["part"].to_numpy()
    order = np.lexsort((part, anchor))
    anchor, part = anchor[order], part[order]
    fps = table["fp"].to_numpy()[order].view(np.uint64)
    home = table["home"].to_numpy(zero_copy_only=False)[order]
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1])])
    sizes = np.diff(np.r_[new, len(anchor)])
    group = np.repeat(np.arange(len(new)), sizes)
    few = (sizes <= small)[group]
    a, b = _pairs_in_small_groups(group[few], home[few], fps[few], max_bits)
    links = {(int(x), int(y)) for x, y in zip(a, b)}
    for g in np.flatnonzero(sizes > small):
        rows = slice(new[g], new[g] + sizes[g])
        links.update(links_at(home[rows], fps[rows], max_bits))
    ends = np.array(sorted(links), np.uint64).reshape(-1, 2).view(np.int64)
    return pa.table({"a": ends[:, 0].copy(), "b": ends[:, 1].copy()})


def fingerprint_links(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``fps(fp)``
    whose groups are connected through pairs within ``max_bits`` bits."""
    sent = stage(fps.select("fp", F.explode(anchors(F.col("fp"), max_bits)).alias("x")).select("fp", "x.*"), "anchors")
    n = sent.count()
    # An anchor with more than PART fingerprints is cut into k parts, and every
    # two parts meet in one comparison.
    busy = stage(
        sent.groupBy("anchor").count().where(F.col("count") > PART)
        .select("anchor", F.ceil(F.col("count") / PART).cast("int").alias("k")),
        "anchors",
    )
    if busy.isEmpty():
        placed = sent.withColumn("part", F.lit(0))
    else:
        mine = F.pmod(F.xxhash64("fp"), F.col("k")).cast("int")
        meetings = F.transform(
            F.sequence(F.lit(0), F.col("k") - 1), lambda j: F.least(mine, j) * F.col("k") + F.greatest(mine, j)
        )
        placed = sent.join(busy, "anchor", "left").select(
            "fp", "anchor", "home", F.explode(F.when(F.col("k").isNull(), F.array(F.lit(0))).otherwise(meetings)).alias("part")
        )
    # Many anchors share one comparison task; their number follows the input.
    tasks = F.lit(max(1, n // 200_000))
    lot = F.pmod(F.xxhash64("anchor", "part"), tasks)

    def compare(table: pa.Table) -> pa.Table:
        return _compare(table, max_bits)

    return placed.withColumn("lot", lot).groupBy("lot").applyInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle: int = 4, max_bits: int = 4, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(key, fingerprint, component_id)`` for every row of ``docs``."""
    rows = stage(docs.select(F.col(key), fingerprints(F.col(text), shingle).alias("fp")), "simhash")
    groups = rows.groupBy("fp").agg(F.min(key).alias("first"))
    roots = component_roots(fingerprint_links(groups.select("fp"), max_bits), "a", "b")
    linked = groups.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")
    )
    linked = stage(linked, "simhash")
    ids = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    members = linked.join(ids, "root").select("fp", "component_id")
    return rows.join(members, "fp").select(
        key, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
