"""The trie of all prefixes that conversations share, with what caching each prefix would save.

A prefix is known by a 128-bit digest of its turns. A count-min sketch of all digests, small
enough for every task, tells which prefixes only one conversation has: an estimate of one proves
it, and then no longer prefix of that conversation is shared either. Nodes of such tails are
written where the conversation is. Only prefixes that may be shared are shuffled and grouped
exactly, so a sketch that is too small costs time but never changes the result.

Each node belongs to its smallest conversation, which then also owns the longer prefixes on its
own path. Sums over a subtree are therefore sums over the conversations below it, each adding
what it owns, and need neither a walk over the trie nor a pass per level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.shared import saved

# The sketch has four rows of counters, which say one or more: up to 32 MB once merged.
SKETCH_ROWS, SLICE, MOST_SLICES = 4, 1 << 16, 1 << 10
# A parent with at least this share of all conversations as children is joined by broadcast.
HEAVY = 1000
NODE = ["high", "low", "depth"]
NO_TEXT = hashlib.sha256(b"").hexdigest()


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, high, low, sums): the two halves of the digest of each prefix, and the UTF-8 bytes
    of its texts, from that without turns on. Only digests of turns are shuffled, not texts."""
    role, text = (F.encode(F.coalesce(c, F.lit("")), "utf-8") for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.encode(F.length(role).cast("string"), "utf-8"), F.lit(b":"), role, text), 256))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", digest.alias("digest"), F.length(text).cast("long").alias("size"))
    known = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), turn.alias("turn"))
    others = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(None).cast(known.schema["turn"].dataType).alias("turn"))
    grouped = known.unionAll(others).groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            highs, lows, sums = [], [], []
            for digests, sizes in zip(*(batch.column(c).to_pylist() for c in ("digests", "sizes"))):
                prefix, path = hashlib.sha256(), []
                for digest in digests:
                    prefix.update(digest)
                    path.append(prefix.digest()[:16])
                halves = np.frombuffer(b"".join(path), "<i8")
                highs.append(halves[::2])
                lows.append(halves[1::2])
                sums.append(np.cumsum([0, *sizes]))
            arrays = [pa.array(a, pa.list_(pa.int64())) for a in (highs, lows, sums)]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *arrays], ["conv_id", "high", "low", "sums"])

    columns = grouped.select("conv_id", F.col("turns.digest").alias("digests"), F.col("turns.size").alias("sizes"))
    return columns.mapInArrow(chain, "conv_id long, high array<long>, low array<long>, sums array<long>")


def sketch_cells(high: np.ndarray, low: np.ndarray, slices: int) -> np.ndarray:
    """The counters of digests in a sketch with so many slices a row: one row of cells for each."""
    halves = np.stack([high, low]).view(np.uint64)
    parts = np.concatenate([halves >> np.uint64(32), halves & np.uint64(0xFFFFFFFF)])
    return (parts % np.uint64(slices * SLICE)).astype(np.int64) + np.arange(SKETCH_ROWS)[:, None] * slices * SLICE


def repeated_cells(paths: DataFrame, slices: int) -> np.ndarray:
    """Count-min sketch of all prefixes, reduced to a bit a counter: whether it is above one.

    Each task sends the counters that it touched, by slices; each slice is summed in one task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            high, low = (batch.column(c).flatten().to_numpy() for c in ("high", "low"))
            cells, n = np.unique(sketch_cells(high, low, slices), return_counts=True)
            of, first = np.unique(cells // SLICE, return_index=True)
            parts = [np.split(a, first[1:]) if len(a) else [] for a in ((cells % SLICE).astype("<u2"), np.minimum(n, 2).astype("u1"))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(of, pa.int64()), *(pa.array([a.tobytes() for a in part], pa.binary()) for part in parts)], ["slice", "cells", "counts"]
            )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for of, cells, counts in zip(*(column.to_pylist() for column in batch.columns)):
                total = totals.setdefault(of, np.zeros(SLICE, np.uint8))
                at = np.frombuffer(cells, "<u2")
                total[at] = np.minimum(total[at] + np.frombuffer(counts, "u1"), 2)
        bits = [np.packbits(total > 1).tobytes() for total in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.int64()), pa.array(bits, pa.binary())], ["slice", "bits"])

    counted = paths.select("high", "low").mapInArrow(count, "slice long, cells binary, counts binary")
    repeated = np.zeros((SKETCH_ROWS * slices, SLICE // 8), np.uint8)
    for row in counted.repartition("slice").mapInArrow(merge, "slice long, bits binary").toLocalIterator():
        repeated[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return repeated.reshape(-1)


def screened(paths: DataFrame) -> DataFrame:
    """paths with n_turns and shared_to: the longest prefix that other conversations may have."""
    turns = paths.agg(F.sum(F.size("high"))).first()[0] or 0
    slices = min(MOST_SLICES, 1 + 4 * turns // SLICE)
    repeated = repeated_cells(paths, slices)

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            high, low = (batch.column(c).flatten().to_numpy() for c in ("high", "low"))
            cells = sketch_cells(high, low, slices)
            counted_once = (repeated[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1) == 0
            single = np.append(np.flatnonzero(counted_once.any(axis=0)), len(high))
            lengths = batch.column("high").value_lengths().to_numpy().astype(np.int64)
            starts = np.cumsum(lengths) - lengths
            shared = np.minimum(single[np.searchsorted(single, starts)] - starts, lengths)
            yield batch.append_column("n_turns", pa.array(lengths)).append_column("shared_to", pa.array(shared))

    return paths.mapInArrow(screen, "conv_id long, high array<long>, low array<long>, sums array<long>, n_turns long, shared_to long")


def digest_of_ends(ends: DataFrame) -> DataFrame:
    """(high, low, depth, ends_sha256) of (high, low, depth, conv_id): SHA-256 of the conversations
    that end at a node, in ascending order.

    Ids are sorted over all tasks and joined to long strings there; the task that hashes a node
    then reads few rows, one after another, however many conversations end there.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in NODE])
            first = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)]))[: batch.num_rows]
            ids = batch.column("conv_id").to_pylist()
            texts = [",".join(map(str, ids[a:b])) for a, b in zip(first, [*first[1:], len(ids)])]
            columns = [pa.array(keys[i][first]) for i in range(3)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([ids[a] for a in first], pa.int64()), pa.array(texts, pa.string())], [*NODE, "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, running, done = None, None, []
        for batch in batches:
            for *key, _, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if key == at:
                    running.update(b"," + ids.encode())
                else:
                    if at:
                        done.append((*at, running.hexdigest()))
                    at, running = key, hashlib.sha256(ids.encode())
            yield rows(done)
            done = []
        if at:
            yield rows([(*at, running.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)

    schema = pa.schema({"high": pa.int64(), "low": pa.int64(), "depth": pa.int64(), "ends_sha256": pa.string()})
    ordered = ends.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
    joined = ordered.mapInArrow(join, "high long, low long, depth long, first long, ids string")
    return joined.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(digest, "high long, low long, depth long, ends_sha256 string")


def of_shared_prefixes(paths: DataFrame, *columns: Callable[[Column], Column]) -> DataFrame:
    """A row for each prefix that a conversation may share, from the empty one on: high, low,
    depth, conv_id and what the columns compute from the depth."""

    def row(depth: Column) -> Column:
        halves = [F.coalesce(F.get(c, depth - 1), F.lit(0)).alias(c) for c in ("high", "low")]
        return F.struct(*halves, depth.alias("depth"), F.col("conv_id"), *(column(depth) for column in columns))

    return paths.select(F.inline(F.transform(F.sequence(F.lit(0).cast("long"), "shared_to"), row)))


def with_owned(paths: DataFrame) -> DataFrame:
    """paths with owned_from, the first prefix that no smaller conversation has, and is_leaf:
    whether the conversation is the smallest of a prefix that nothing follows."""
    nodes = of_shared_prefixes(paths, lambda depth: F.col("n_turns").alias("n_turns")).groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.max("n_turns").alias("longest")
    )
    owners = nodes.groupBy("conv_id").agg(F.min("depth").alias("owned_from"), F.max(F.col("depth") == F.col("longest")).alias("is_leaf"))
    tail = F.col("shared_to") < F.col("n_turns")
    return paths.join(owners, "conv_id", "left").withColumns({
        "owned_from": F.coalesce("owned_from", F.col("shared_to") + 1), "is_leaf": tail | F.coalesce("is_leaf", F.lit(False))
    })


def shared_nodes(paths: DataFrame) -> DataFrame:
    """The nodes of prefixes that may be shared, without their parents."""

    def child(depth: Column) -> Column:
        return ((F.col("owned_from") <= depth + 1) & (depth < F.col("n_turns"))).cast("long").alias("children")

    def saved_bytes(depth: Column) -> Column:
        """Texts from this prefix's last turn on that a smaller conversation has, too."""
        until, before = (F.get("sums", F.greatest(d - 1, F.lit(0))) for d in (F.greatest(depth, "owned_from"), depth))
        return (until - before).alias("saved")

    rows = of_shared_prefixes(paths, child, saved_bytes, lambda depth: F.col("is_leaf").cast("long").alias("leaf"))
    return rows.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum("children").alias("n_children"),
        F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"),
    )


def with_parents(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """(conv_id, owned_from, parent, shared_to, n_turns): parent is the smallest conversation of
    the node above owned_from.

    A third of all conversations may branch off one node. Apart from one child each, nodes have
    no more children than there are conversations, so few have a large share of them; these
    are broadcast.
    """
    above = [F.coalesce(F.get(c, F.col("owned_from") - 2), F.lit(0)).alias(c) for c in ("high", "low")]
    owned = (F.col("owned_from") > 0) & (F.col("owned_from") <= F.col("n_turns"))
    tops = paths.where(owned).select("conv_id", *above, (F.col("owned_from") - 1).alias("depth"))
    many = F.col("n_children") > 1 + paths.count() // HEAVY
    found = nodes.select(*NODE, F.col("conv_id").alias("parent"), many.alias("many"))
    heavy, light = F.broadcast(found.where("many")), found.where("not many")
    parents = tops.join(heavy, NODE).unionAll(tops.join(heavy, NODE, "left_anti").join(light, NODE)).select("conv_id", "parent")
    return paths.select("conv_id", "owned_from", "shared_to", "n_turns").join(parents, "conv_id", "left")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct sequence of first turns (role, text) of conversations, one row each.

    turns has conv_id, turn, role and text; turns are ordered by number, null first, equal
    numbers in an order that depends on their contents alone. Null roles and texts are empty.
    conversations may name further conv_ids, which then have no turns; rows without a conv_id
    belong to no conversation. Other columns are ignored. Without conversations there is no node.

    conv_id is the smallest conversation that starts with the sequence, depth its number of
    turns, parent_conv_id the conv_id of the sequence without its last turn (null for the empty
    one), n_convs how many conversations start with it, n_children by how many different turns
    they go on, n_leaves how many different conversations nothing follows there. saved_tokens
    is what caching saves in the subtree: for each node, the UTF-8 bytes of its last text for each
    conversation but the first. ends_sha256 is the SHA-256 of the conv_ids that end here,
    ascending and joined by commas.
    """
    none = turns.select("conv_id").limit(0)
    paths = saved(conversation_paths(turns, none if conversations is None else conversations), "trie-paths")
    paths = saved(with_owned(saved(screened(paths), "trie-screened")), "trie-owned")
    nodes = saved(shared_nodes(paths), "trie-nodes")
    ending = paths.where("shared_to = n_turns").select(
        *[F.coalesce(F.get(c, F.col("n_turns") - 1), F.lit(0)).alias(c) for c in ("high", "low")], F.col("n_turns").alias("depth"), "conv_id"
    )
    of = saved(with_parents(paths, nodes), "trie-parents")
    parent = F.when(F.col("depth") > F.col("owned_from"), F.col("conv_id")).otherwise(F.col("parent")).alias("parent_conv_id")
    shared = nodes.join(digest_of_ends(ending), NODE, "left").join(of, "conv_id").select(
        "conv_id", "depth", parent, "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_TEXT)).alias("ends_sha256")
    )
    tails = of.where("shared_to < n_turns").withColumn("depth", F.explode(F.sequence(F.col("shared_to") + 1, "n_turns")))
    last, one = F.col("depth") == F.col("n_turns"), F.lit(1).cast("long")
    return shared.unionAll(tails.select(
        "conv_id", "depth", parent, one, (~last).cast("long"), one, F.lit(0).cast("long"),
        F.when(last, F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(F.lit(NO_TEXT)),
    ))
