"""Near-duplicate documents by SimHash, with a pivot distance table.

A document's fingerprint has 64 bits; two documents are near duplicates if theirs differ in a
few. For every fingerprint the Hamming distances to a set of reference fingerprints (pivots)
are computed first. Two fingerprints that differ in b bits are at distances from any pivot
that differ by b at most, so a pair whose largest difference is above the bound is discarded
without looking at the fingerprints; the rest are verified.

Distances to pivots crowd around 32 bits, so the table alone would leave every row to be
paired with a good part of all others. Rows therefore only meet where they agree in two of
(bits + 2) blocks of the fingerprint, which any pair within the bound does.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import smallest_reachable
from tripmart.llm.shared import filtered, map_column, saved, whole_keys

SEED = 42
PIVOTS = np.random.default_rng(SEED).integers(0, 2**64, 16, dtype=np.uint64)
# Shingles whose bits are counted at a time, which bounds the memory that a long text takes.
SHINGLES_AT_A_TIME = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text: a bit is set if it is in over half the hashes (XXH64, seed
    42) of its word shingles, repeats included. Words are split at ASCII white space, with A-Z
    in lower case. A shorter text is one shingle; one without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    starts = max(1, len(words) - shingle_words + 1)
    digest = partial(xxhash.xxh64_intdigest, seed=SEED)
    counts = np.zeros(64, np.int64)
    for first in range(0, starts, SHINGLES_AT_A_TIME):
        last = min(first + SHINGLES_AT_A_TIME, starts)
        parts = [words[first + i : last + i] for i in range(min(shingle_words, len(words)))]
        hashes = np.fromiter(map(digest, map(b" ".join, zip(*parts))), "<u8", last - first)
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, np.int64)
    return int(np.packbits(2 * counts > starts, bitorder="little").view("<i8")[0])


def with_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """documents with their fingerprint as a long (its 64 bits, signed). Null text has no words."""
    encoded = documents.withColumn("fingerprint", F.encode("text", "utf-8"))
    return _fingerprinted(encoded, shingle_words)


def _fingerprinted(encoded: DataFrame, shingle_words: int) -> DataFrame:
    return map_column(encoded, "fingerprint", "long", lambda texts: [fingerprint(t, shingle_words) for t in texts])


def _agreeing_blocks(max_bits: int) -> list[int]:
    """Masks of every two blocks out of max_bits + 2."""
    edges = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def connecting_pairs(key: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs with equal keys and fingerprints at most max_bits apart: enough of
    them to connect whatever such pairs connect, and no pair that earlier ones connect already.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((table[:, 0], key))
    key, prints, table = key[order], prints[order], table[order]
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    group = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(key)]))
    root, found = np.arange(len(key)), []
    here, step = np.arange(len(key)), 0
    while len(here):
        step += 1
        here = here[here + step < len(key)]
        there = here + step
        # Rows are sorted by the first pivot's distance: past the bound, no later row is near.
        near = (key[here] == key[there]) & (table[there, 0] - table[here, 0] <= max_bits)
        here, there = here[near], there[near]
        open_ = root[here] != root[there]
        a, b = here[open_], there[open_]
        near = np.abs(table[a] - table[b]).max(1, initial=0) <= max_bits
        a, b = a[near], b[near]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        for x, y in zip(a[near].tolist(), b[near].tolist()):
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            if x != y:
                root[max(x, y)] = min(x, y)
                found.append((x, y))
        if near.any():
            while (root != root[root]).any():
                root = root[root]
        if step % 16 == 0:  # a group that is connected throughout needs no further pairs
            split = np.logical_or.reduceat(root != root[starts][group], starts)
            here = here[split[group[here]]]
    pairs = order[np.array(found, np.int64).reshape(-1, 2)]
    return pairs[:, 0], pairs[:, 1]


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): fingerprints at most max_bits apart, enough to connect all that are."""

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches, "key"):
            values = table["fingerprint"].to_numpy()
            a, b = connecting_pairs(table["key"].to_numpy(), values.view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(values[a]), pa.array(values[b])], names=["a", "b"])

    masks = [mask - (1 << 64) if mask >> 63 else mask for mask in _agreeing_blocks(max_bits)]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    keyed = prints.select(F.explode(keys).alias("key"), "fingerprint")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(pair, "a long, b long")


def near_duplicate_groups(fingerprinted: DataFrame, max_bits: int) -> DataFrame:
    """One row per distinct fingerprint: the group that links of at most max_bits differing
    bits connect it with. component_id is the smallest doc_id of the group (null if all are),
    and group_fingerprint a fingerprint that only this group has.

    Exact copies count once, so a text repeated without end costs one row here.
    """
    first = saved(fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    reached = smallest_reachable(_links(first.select("fingerprint"), max_bits))
    grouped = first.join(reached, first.fingerprint == reached.node, "left").select(
        "fingerprint", "first_id", F.coalesce("smallest", "fingerprint").alias("group_fingerprint")
    )
    ids = grouped.groupBy("group_fingerprint").agg(F.min("first_id").alias("component_id"))
    return grouped.join(ids, "group_fingerprint").select("fingerprint", "group_fingerprint", "component_id")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id that near-duplicate links reach from it, its own included.

    Rows that repeat a doc_id are documents of their own. Null and empty texts all have
    fingerprint 0 and so form one group with whatever is near it.
    """
    encoded = documents.select("doc_id", F.encode("text", "utf-8").alias("fingerprint"))
    prints = saved(_fingerprinted(encoded, shingle_words), "simhash")
    groups = near_duplicate_groups(prints, max_bits)
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """documents with one row of each group of near duplicates: that with the smallest doc_id
    (null ids last)."""
    return filtered(documents, lambda rows: _one_of_each(rows, shingle_words, max_bits))


def _one_of_each(documents: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    prints = saved(with_fingerprints(documents, shingle_words), "simhash")
    groups = near_duplicate_groups(prints.select("doc_id", "fingerprint"), max_bits).select(
        F.col("fingerprint").alias("_print"), "group_fingerprint", "component_id"
    )
    keepers = groups.join(prints.select("fingerprint", F.col("doc_id").alias("_id")), F.col("_print") == F.col("fingerprint"))
    keepers = keepers.where(F.col("_id").eqNullSafe(F.col("component_id"))).groupBy("group_fingerprint", "_id").agg(
        F.min("_print").alias("_print")
    )
    kept = prints.join(
        keepers.select("_id", "_print"),
        F.col("fingerprint").eqNullSafe(F.col("_print")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi",
    )
    return kept.dropDuplicates(["doc_id", "fingerprint"])
