"""Score texts with a weighted backoff automaton over words.

A text is read as its lower-cased words and an end mark. A state of the automaton
is the word before. It has an arc for every word that followed it at least twice in
training, with the share of its occurrences that this word followed. For any other
word a failure arc leads to the state without context, weighted with the share of
followers seen only once, which is about how often a new one comes. There, words
have their smoothed share of the whole corpus. Both arcs together form a
distribution. As the state is just the word before, all steps of a text are known at
once, and their log-probabilities are looked up together.

The automaton grows with the corpus and no task holds it whole. Texts are dealt into
blocks of about ``BLOCK`` bytes. Every block sends its sorted words and pairs of words,
each once, to as many shards; a shard adds up the counts of all blocks and answers
each with the totals, in the order asked. All of these travel as packed arrays, one for
each block and shard, which take a fraction of the room of single rows. Words are known by 64-bit hashes, a pair by 36 bits of its first
and 28 bits of its second word, so that a pair tells its state.

Odd input: null texts are empty (only the end mark); rows with null or repeated
keys are scored one by one; a null key is in neither held-out nor training
rows; without training rows all probabilities are those of the smoothing. Texts are
read more than once, so ``docs`` must give the same rows each time.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1 << 24
END_CODE = np.uint64(xxhash.xxh64_intdigest(b"\n"))
SECOND_BITS = np.uint64(28)
LOW_BITS = np.uint64((1 << 28) - 1)
# Pairs are spread by an odd factor, so that those of a frequent word fall into all
# shards; the second factor undoes the first.
SPREAD = 0x9E3779B97F4A7C15
GATHER = np.uint64(pow(SPREAD, -1, 1 << 64))
SPREAD = np.uint64(SPREAD)

ASKED = "shard long, block long, words binary, word_n binary, pairs binary, pair_n binary"
ADDED = "shard long, block long, words binary, word_n binary, arcs binary"
ANSWERS = "block long, shard long, arcs binary, totals binary, seen binary, followed binary, tokens long, distinct long"


def token_codes(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of an end mark and of all texts' tokens after it, and each text's
    number of tokens. The end mark of a text stands in front of the next one."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = pa.chunked_array(pc.ascii_split_whitespace(texts))
    # An empty text is split into one empty word.
    sizes = pc.list_value_length(words).to_numpy() - pc.equal(texts, "").to_numpy()
    flat = pc.list_flatten(words)
    flat = flat.filter(pc.not_equal(flat, "")).combine_chunks().dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in flat.dictionary.to_pylist()], np.uint64)
    codes = np.insert(hashes[flat.indices.to_numpy()], np.cumsum(sizes), END_CODE)
    return np.concatenate([[END_CODE], codes]), sizes + 1


def pairs_of(codes: np.ndarray) -> np.ndarray:
    """Each token but the first, with the one before it."""
    return ((codes[:-1] & ~LOW_BITS) | (codes[1:] & LOW_BITS)) * SPREAD


def pack(values: np.ndarray) -> bytes:
    """Small numbers, or sorted codes, in few bytes: of codes only the steps are kept,
    and the upper bytes of all numbers, mostly zeros, stand together."""
    if values.dtype == np.uint64:
        values = np.diff(values, prepend=np.uint64(0))
    return zlib.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(column: pa.ChunkedArray, kind: type = np.int64) -> list[np.ndarray]:
    """The numbers of every row of a column."""
    planes = (np.frombuffer(zlib.decompress(b), np.uint8).reshape(8, -1) for b in column.to_pylist())
    numbers = [np.ascontiguousarray(p.T).reshape(-1).view(kind) for p in planes]
    return [np.cumsum(n, dtype=kind) for n in numbers] if kind == np.uint64 else numbers


def joined(column: pa.ChunkedArray, kind: type = np.int64) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *unpack(column, kind)])


def split(codes: np.ndarray, shards: int, *values: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Sorted codes and their values by shard, each of which has a range of codes.
    Words that share a state share a shard."""
    edges = np.array([(i << 36) // shards << 28 for i in range(1, shards)], np.uint64)
    at = np.searchsorted(codes, edges)
    return list(zip(*[np.split(a, at) for a in (codes, *values)]))


def add_up(which: np.ndarray, n: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(which, n, size).astype(np.int64)


def rows_of(schema: str, rows: list[tuple]) -> pa.Table:
    fields = [f.split() for f in schema.split(", ")]
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    rows = [[pack(v) if isinstance(v, np.ndarray) else v for v in row] for row in rows]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.table({name: pa.array(c, kinds[kind]) for (name, kind), c in zip(fields, columns)})


def count_block(texts: pa.Table, shards: int) -> pa.Table:
    """Training counts of all words and pairs of a block's texts; those that only
    other texts hold count 0."""
    codes, sizes = token_codes(texts["text"])
    weigh = np.repeat(texts["training"].to_numpy(), sizes)
    parts = []
    for keys in (codes[1:], pairs_of(codes)):
        found, which = np.unique(keys, return_inverse=True)
        parts.append(split(found, shards, add_up(which, weigh, len(found))))
    block = texts["block"][0].as_py()
    # Every shard is asked, if for nothing, since each knows a part of the corpus size.
    return rows_of(ASKED, [(i, block, *words, *pairs) for i, (words, pairs) in enumerate(zip(*parts))])


def add_pairs(asked: pa.Table, shards: int) -> pa.Table:
    """How often each pair occurs, 0 for those without an arc; and how often the arcs
    of each state were followed, for the shards of the states. Words pass through."""
    parts = unpack(asked["pairs"], np.uint64)
    pairs, which = np.unique(np.concatenate(parts), return_inverse=True)
    total = add_up(which, joined(asked["pair_n"]), len(pairs))
    total[total < 2] = 0
    arcs = np.split(total[which], np.cumsum([len(p) for p in parts])[:-1])
    rows = list(zip(*[asked[c].to_pylist() for c in ("shard", "block", "words", "word_n")], arcs))
    states, which = np.unique(pairs[total > 0] * GATHER & ~LOW_BITS, return_inverse=True)
    followed = split(states, shards, add_up(which, total[total > 0], len(states)))
    return rows_of(ADDED, rows + [(i, None, *part, None) for i, part in enumerate(followed) if len(part[0])])


def add_words(added: pa.Table) -> pa.Table:
    """How often each word occurs, and how often its state was seen and its arcs followed."""
    asked = added.filter(pc.is_valid(added["block"]))
    partial = added.filter(pc.is_null(added["block"]))
    parts = unpack(asked["words"], np.uint64)
    words, which = np.unique(np.concatenate(parts), return_inverse=True)
    total = add_up(which, joined(asked["word_n"]), len(words))
    states, state = np.unique(words & ~LOW_BITS, return_inverse=True)
    seen = add_up(state, total, len(states))
    at = np.searchsorted(states, joined(partial["words"], np.uint64))
    followed = add_up(at, joined(partial["word_n"]), len(states))
    ends = np.cumsum([len(p) for p in parts])[:-1]
    found = zip(*[np.split(n[which], ends) for n in (total, seen[state], followed[state])])
    size = int(total.sum()), int((total > 0).sum())
    rows = zip(*[asked[c].to_pylist() for c in ("block", "shard", "arcs")], found)
    return rows_of(ANSWERS, [(*row, *parts, *size) for *row, parts in rows])


def score_block(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Known tokens and the log-probabilities of a block's texts, without and with
    context."""
    codes, sizes = token_codes(texts["text"])
    counts = counts.sort_by("shard")
    tokens, distinct = pc.sum(counts["tokens"]).as_py(), pc.sum(counts["distinct"]).as_py()
    words, word = np.unique(codes[1:], return_inverse=True)
    before = np.concatenate([[np.searchsorted(words, END_CODE)], word[:-1]])
    total = joined(counts["totals"])
    share = (total + 0.1) / (tokens + 0.1 * (distinct + 1))
    # One more than was seen, so that a new follower is never impossible.
    seen = joined(counts["seen"]) + 1
    fail = 1 - joined(counts["followed"]) / seen
    arc = joined(counts["arcs"])[np.unique(pairs_of(codes), return_inverse=True)[1]]
    score = np.log10(arc / seen[before] + fail[before] * share[word])
    first = np.cumsum(sizes) - sizes
    return pa.table(
        {
            "id": texts["id"],
            "held_out": texts["held_out"],
            "n_tokens": sizes.astype(np.int64),
            "n_known": np.add.reduceat((total > 0).astype(np.int64)[word], first),
            "train_tokens": np.full(len(sizes), tokens),
            "base_score": np.add.reduceat(np.log10(share)[word], first),
            "score": np.add.reduceat(score, first),
        }
    )


def score_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", folds: int = 10) -> DataFrame:
    """Score every row of ``docs`` with models of the rows whose key's CRC-32
    is not divisible by ``folds``: ``(key, held_out, n_tokens, n_known,
    train_tokens, base_score, score)``."""
    fold = F.crc32(F.col(key).cast("string").cast("binary")) % folds
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = size // BLOCK + 1
    rows = docs.select(
        F.col(key).alias("id"),
        F.col(text).alias("text"),
        F.coalesce(fold == 0, F.lit(False)).alias("held_out"),
        F.coalesce(fold != 0, F.lit(False)).alias("training"),
        F.pmod(F.xxhash64(key, text), F.lit(blocks)).alias("block"),
    )
    asked = rows.groupBy("block").applyInArrow(lambda t: count_block(t, blocks), ASKED)
    added = asked.groupBy("shard").applyInArrow(lambda t: add_pairs(t, blocks), ADDED)
    counts = added.groupBy("shard").applyInArrow(add_words, ANSWERS)
    columns = "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    schema = f"id {docs.schema[key].dataType.simpleString()}, {columns}"
    scored = rows.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(score_block, schema)
    return scored.withColumnRenamed("id", key)
