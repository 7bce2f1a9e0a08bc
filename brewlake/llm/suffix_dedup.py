"""Remove passages that occur more than once, by suffix arrays.

A byte is removed if a string of ``size`` bytes that covers it also starts at
another place of the corpus. Texts are cut into segments such that equal strings
meet in the group of one anchor (:mod:`brewlake.llm.segments`). Segments with
equal content are counted and collapsed. Where an anchor has several contents,
these are compared through a suffix array over their chunks
(:mod:`brewlake.llm.suffix_groups`): strings are equal if their chunks share a
place in the sorted order and the bytes before and after them agree.

Segments travel as hashes; only one copy of each content to compare is sent as
text. An anchor with very many contents is split by where its strings begin and
by the bytes they share, which keeps equal strings together. Contents and bytes
at the ends of strings are compared by 64-bit hashes.

Odd input: null texts are empty; rows with null or repeated keys count as
documents of their own, and equal rows get equal results; other columns pass
through, those named as the ones added here are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brewlake.llm.common import stage
from brewlake.llm.segments import cut_segments
from brewlake.llm.suffix_groups import suffix_array

CHUNK = 40
BLOCK = 8
# Contents of one anchor compared at once; beyond that they are split.
BUSY = 4_000
# Bytes of text that one task gets, and that it compares at once.
LOT, STEP = 1 << 24, 1 << 20
_SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
CUT = T.StructType([T.StructField("spans", T.ArrayType(_SPAN)), T.StructField("kept", T.BinaryType())])
_FOUND = pa.schema([(c, pa.int64()) for c in ("anchor", "body", "start", "end")])
_RANDOM = np.random.default_rng(11)
_BYTE = _RANDOM.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)


def list_segments(size: int):
    """Segments of every text: ``(row, anchor, body, first, place, n)``."""

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found, bodies = [], []
            for text in b["text"]:
                data = text.encode()
                segments = cut_segments(np.frombuffer(data, np.uint8), size)
                found.append(segments)
                ends = segments[1] + segments[2] + (size - 1)
                bodies += [xxhash.xxh64_intdigest(data[i:j]) for i, j in zip(segments[1].tolist(), ends.tolist())]
            anchor, first, n, place = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 4
            yield pd.DataFrame(
                {
                    "row": np.repeat(b["row"].to_numpy(), [len(f[0]) for f in found]),
                    "anchor": anchor.view(np.int64),
                    "body": np.array(bodies, np.uint64).view(np.int64),
                    "first": first,
                    "place": place - first,
                    "n": n,
                }
            )

    return of


def extract(size: int):
    """The text of wanted segments, busy ones in pieces: ``(meeting, anchor,
    body, skip, place, n, data)``. ``skip`` is the piece's offset."""

    def pieces(data: bytes, w: dict):
        if not w["busy"]:
            yield w["anchor"], 0, w["n"], data
            return
        place = w["place"]
        for block in range((place - w["n"] + 1) // BLOCK, place // BLOCK + 1):
            # Strings that begin up to BLOCK bytes apart share all but their ends.
            a, b = max(0, place - BLOCK * block - BLOCK + 1), min(w["n"], place - BLOCK * block + 1)
            core = data[place - BLOCK * block : place - BLOCK * block + size - BLOCK + 1]
            yield xxhash.xxh64_intdigest(core, block + BLOCK) - (1 << 63), a, b - a, data[a : b + size - 1]

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["meeting", "anchor", "body", "skip", "place", "n", "data"]
        rows: list[tuple] = []
        for b in batches:
            for text, wanted in zip(b["text"], b["wanted"]):
                data = text.encode()
                rows += [
                    (meeting, w["anchor"], w["body"], skip, w["place"] - skip, n, part)
                    for w in wanted
                    for meeting, skip, n, part in pieces(data[w["first"] : w["first"] + w["n"] + size - 1], w)
                ]
                if len(rows) > 50_000:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
        yield pd.DataFrame(rows, columns=columns)

    return of


def spread(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each i, ``counts[i]`` consecutive numbers from ``starts[i]``, and i."""
    of = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[of], of


def repeated_strings(data: list[bytes], place: np.ndarray, n: np.ndarray, size: int) -> np.ndarray:
    """Which of the ``n[i]`` strings of ``size`` bytes in each ``data[i]`` occur
    again, as one mask over all of them in order. ``place[i]`` is the anchor,
    from which chunks are counted."""
    text = np.frombuffer(b"".join(data), np.uint8)
    length = np.array([len(d) for d in data])
    offset = np.cumsum(length) - length
    # Hashes of any stretch of bytes, from running sums.
    power = np.full(len(text) + 1, _BASE, np.uint64)
    back = np.full(len(text) + 1, _INVERSE, np.uint64)
    power[0] = back[0] = 1
    power, back = np.multiply.accumulate(power), np.multiply.accumulate(back)
    sums = np.r_[np.uint64(0), np.add.accumulate(_BYTE[text] * power[:-1])]

    def stretch(a, b):
        h = (sums[b] - sums[a]) * back[a]
        return (h ^ h >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)

    # Chunks as symbols, each content closed by symbol 0.
    lead = place % CHUNK
    chunks = np.maximum(0, (length - lead) // CHUNK)
    at, of = spread(np.zeros(len(data), np.int64), chunks)
    begin = offset[of] + lead[of] + CHUNK * at
    symbol = np.unique(stretch(begin, begin + CHUNK), return_inverse=True)[1] + 1
    first = np.cumsum(chunks + 1) - (chunks + 1)
    sequence = np.zeros(int((chunks + 1).sum()) + size // CHUNK, np.int64)
    sequence[first[of] + at] = symbol
    order = np.array(suffix_array(sequence.tolist()))
    # Suffixes that share their first chunks are neighbours in the order.
    alike, classes = np.ones(len(order) - 1, bool), {}
    for depth in range(size // CHUNK):
        ahead = np.r_[sequence, np.zeros(depth, np.int64)][order + depth]
        alike = alike & (ahead[1:] == ahead[:-1]) & (ahead[1:] > 0)
        classes[depth + 1] = np.empty(len(order), np.uint64)
        classes[depth + 1][order] = np.r_[0, np.cumsum(~alike)].astype(np.uint64)
    start, of = spread(np.zeros(len(data), np.int64), n)
    head = (place[of] - start) % CHUNK
    chunk = first[of] + (start + head - lead[of]) // CHUNK
    full = (size - head) // CHUNK
    group = np.where(full == size // CHUNK, classes[size // CHUNK][chunk], classes[size // CHUNK - 1][chunk])
    a = offset[of] + start
    ends = stretch(a, a + head) + np.uint64(3) * stretch(a + head + CHUNK * full, a + size)
    key = (ends + group) * np.uint64(0xC2B2AE3D27D4EB4F) + head.astype(np.uint64)
    by = np.argsort(key)
    same = key[by][1:] == key[by][:-1]
    again = np.zeros(len(key), bool)
    again[by] = np.r_[False, same] | np.r_[same, False]
    return again


def steps_of(table: pa.Table) -> Iterator[pa.Table]:
    """The pieces of a lot, a few meetings at a time: about ``STEP`` bytes, or one
    larger meeting. Only pieces of one meeting can hold equal strings."""
    if not len(table):
        return
    meeting = table["meeting"].to_numpy()
    order = np.argsort(meeting, kind="stable")
    total = np.cumsum(pc.binary_length(table["data"]).to_numpy()[order])
    last = np.flatnonzero(np.r_[np.diff(meeting[order]) != 0, True])
    # A step ends with the last meeting that begins below the next multiple of STEP.
    cut = last[np.r_[np.diff(total[last] // STEP) != 0, True]] + 1
    for a, b in zip(np.r_[0, cut[:-1]], cut):
        yield table.take(order[a:b])


def compare(size: int):
    """Repeated strings of the contents of some anchors: ``(anchor, body, start,
    end)``, ranges of first bytes."""

    def of(table: pa.Table) -> pa.Table:
        return pa.concat_tables([step(t) for t in steps_of(table)] or [_FOUND.empty_table()])

    def step(table: pa.Table) -> pa.Table:
        t = table.to_pandas().drop_duplicates(["meeting", "anchor", "body", "skip"])
        n = t["n"].to_numpy()
        again = repeated_strings(t["data"].tolist(), t["place"].to_numpy(), n, size)
        start, row = spread(t["skip"].to_numpy(), n)
        start, row = start[again], row[again]
        new = np.r_[True, (np.diff(start) != 1) | (np.diff(row) != 0)][: len(start)]
        last = np.r_[new[1:], True][: len(start)]
        hit = t.iloc[row[new]]
        return pa.table(
            {
                "anchor": hit["anchor"].to_numpy(),
                "body": hit["body"].to_numpy(),
                "start": start[new].astype(np.int64),
                "end": start[last].astype(np.int64) + 1,
            },
            schema=_FOUND,
        )

    return of


@F.pandas_udf(CUT)
def _cut_out(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
    out = []
    for text, ranges in zip(texts, found):
        data, spans, kept, at = text.encode(), [], [], 0
        for r in sorted(ranges, key=lambda r: r["start"]) if ranges is not None else []:
            if spans and r["start"] <= spans[-1]["end"]:
                spans[-1]["end"] = max(spans[-1]["end"], r["end"])
            else:
                spans.append({"start": r["start"], "end": r["end"]})
        for s in spans:
            kept.append(data[at : s["start"]])
            at = s["end"]
        out.append((spans, b"".join([*kept, data[at:]])))
    return pd.DataFrame(out, columns=["spans", "kept"])


def remove_repeated(docs: DataFrame, size: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``spans`` (removed byte ranges) and ``kept`` (the other bytes)."""
    content = F.coalesce(F.col(text), F.lit(""))
    row = F.xxhash64(F.lit(1), F.col(key), content)
    texts = docs.select(row.alias("row"), content.alias("text"))
    schema = "row long, anchor long, body long, first int, place int, n int"
    segments = stage(texts.mapInPandas(list_segments(size), schema), "segments")
    # Only segments whose anchor occurs again can hold repeated strings.
    again = segments.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    segments = stage(segments.join(stage(again, "anchors"), "anchor", "left_semi"), "segments")
    bodies = segments.groupBy("anchor", "body").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "first", "place", "n")).alias("at")
    )
    bodies = stage(bodies, "bodies")
    several = bodies.groupBy("anchor").agg(F.count("*").alias("bodies")).where("bodies > 1")
    chosen = stage(bodies.join(several, "anchor").select("anchor", "body", "at.*", (F.col("bodies") > BUSY).alias("busy")), "wanted")
    wanted = chosen.groupBy("row").agg(F.collect_list(F.struct([c for c in chosen.columns if c != "row"])).alias("wanted"))
    pieces = texts.join(wanted, "row").select("text", "wanted").mapInPandas(
        extract(size), "meeting long, anchor long, body long, skip int, place int, n int, data binary"
    )
    text_bytes = F.when(F.col("busy"), (F.col("n") / BLOCK + 2) * (size + BLOCK)).otherwise(F.col("n") + size)
    lots = int((chosen.agg(F.sum(text_bytes)).first()[0] or 0) // LOT) + 1
    found = (
        pieces.withColumn("lot", F.pmod(F.xxhash64("meeting"), F.lit(lots)))
        .groupBy("lot")
        .applyInArrow(compare(size), "anchor long, body long, start long, end long")
    )
    whole = bodies.where("copies > 1").select(
        "anchor", "body", F.lit(0).cast("long").alias("start"), F.col("at.n").cast("long").alias("end")
    )
    repeated = stage(found.unionAll(whole), "repeated").groupBy("anchor", "body")
    repeated = stage(repeated.agg(F.collect_set(F.struct("start", "end")).alias("ranges")), "repeated")
    # Stored on both sides of the join, so that Spark can split it where one content is very common.
    holders = stage(segments.join(repeated, ["anchor", "body"]).select("row", "first", "ranges"), "repeated")
    ranges = (
        holders.select("row", "first", F.inline("ranges"))
        .select("row", (F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("end") + size - 1).alias("end"))
        .distinct()
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "end")).alias("__found"))
    )
    out = docs.withColumn("__row", row).join(ranges, F.col("__row") == F.col("row"), "left")
    out = out.withColumn("__cut", _cut_out(content, F.col("__found")))
    return out.withColumns({"spans": F.col("__cut.spans"), "kept": F.col("__cut.kept")}).drop(
        "__row", "row", "__found", "__cut"
    )
