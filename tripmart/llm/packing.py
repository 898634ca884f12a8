"""Packing tokenised documents into training sequences of one length, by column generation.

Documents are cut into pieces of at most the sequence length. How many pieces there are of
each length is all that the driver sees. From this histogram it solves the cutting-stock
linear program: a column is a pattern of lengths that fill one sequence, a knapsack over the
current prices finds the next column worth adding, and the solution says how often each
pattern is used. The whole part of every count is taken; the few sequences' worth of pieces
that rounding leaves are filled one by one. Pieces of equal length are then ranked, and the
rank decides which place of which pattern a piece takes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.llm.shared import ranked_within, saved

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
# Lengths are told apart in steps of so many tokens, which may stay empty in a sequence.
STEP = 4
# Columns added at most, and the distance from the linear program's optimum that is enough.
ROUNDS, GAP = 4000, 0.002

# How the vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def _fast_encoder(vocabulary: str) -> tiktoken.Encoding:
    with open(f"{vocabulary}.tiktoken", "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})


@cache
def _full_encoder(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(f"{vocabulary}.json")


def encode(text: str, vocabulary: str) -> list[int]:
    """The ids of a text in a byte-level BPE vocabulary; <|endoftext|> is the id after the last.

    The vocabulary is in two files: NAME.tiktoken holds ranks for the faster library, which refuses
    about a million white-space characters in a row, and NAME.json the same for the other.
    """
    try:
        return _fast_encoder(vocabulary).encode(text, allowed_special="all")
    except ValueError:
        return _full_encoder(vocabulary).encode(text, add_special_tokens=False).ids


def cut_points(tokens: int) -> list[int]:
    """Where to cut a document of so many tokens: after each full sequence, and once more after
    half a sequence if more than that is left. Pieces above half a sequence find few partners;
    without the last cut, padding takes 5 to 8 % instead of well under 1 %."""
    last = tokens - tokens % SEQUENCE_TOKENS
    half = last + SEQUENCE_TOKENS // 2
    return sorted({*range(0, last + 1, SEQUENCE_TOKENS), *([half] if half < tokens else []), tokens})


def token_pieces(documents: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, start, length, ids, doc_tokens): each document's tokens and an end mark, cut into
    pieces that fit a sequence. ids are little-endian 32-bit integers; a null text has
    the end mark only. The files of the vocabulary must be on every executor."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"doc_id": batch_type, "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(), "doc_tokens": pa.int64()})
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                ids = np.array([*encode(text or "", vocabulary), END_OF_DOCUMENT], "<u4")
                cuts = cut_points(len(ids))
                rows += [(doc_id, a, b - a, ids[a:b].tobytes(), len(ids)) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    batch_type = pa.int64()
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long"
    )


def best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable way to fill the room with sizes (ascending), as counts; any may repeat."""
    value, pick = np.zeros(room + 1), np.full(room + 1, -1)
    fitting = np.searchsorted(sizes, np.arange(room + 1), "right")
    for full in range(1, room + 1):
        value[full] = value[full - 1]
        if n := fitting[full]:
            worth = value[full - sizes[:n]] + prices[:n]
            best = worth.argmax()
            if worth[best] > value[full]:
                value[full], pick[full] = worth[best], best
    counts, full = np.zeros(len(sizes)), room
    while full > 0:
        if pick[full] < 0:
            full -= 1
        else:
            counts[pick[full]] += 1
            full -= sizes[pick[full]]
    return value[room], counts


def solve_patterns(sizes: np.ndarray, wanted: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows: counts of each size) and how often to use each, in fractions, so that
    all wanted pieces are placed in nearly the fewest sequences: the revised simplex method
    with columns priced by a knapsack."""
    most = room // sizes
    patterns, inverse, uses = np.diag(most).astype(float), np.diag(1 / most), wanted / most
    enough = sizes @ wanted / room * (1 + GAP)  # sequences if there were hardly any padding
    for _ in range(ROUNDS):
        if uses.sum() <= enough:
            break
        worth, column = best_pattern(inverse.sum(0), sizes, room)
        if worth <= 1 + GAP:  # the optimum is no lower than the present total / worth
            break
        change = inverse @ column
        limits = np.divide(uses, change, out=np.full(len(uses), np.inf), where=change > 1e-9)
        leaves = limits.argmin()
        uses = np.maximum(uses - limits[leaves] * change, 0)
        uses[leaves], patterns[leaves] = limits[leaves], column
        row = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, row)
        inverse[leaves] = row
    return patterns, uses


def fill_one(left: dict[int, int], room: int) -> dict[int, int]:
    """Pieces for one sequence out of those left: the largest, and what fills the rest best."""
    largest = max(left)
    room -= largest
    reached, steps = 1, []  # bit s: some choice adds up to s
    for size in sorted(left, reverse=True):
        for _ in range(min(left[size] - (size == largest), room // size)):
            if reached >> room & 1:
                break
            steps.append((size, reached))
            reached |= (reached << size) & ((2 << room) - 1)
    chosen, total = {largest: 1}, reached.bit_length() - 1
    for size, before in reversed(steps):
        if not before >> total & 1:
            chosen[size] = chosen.get(size, 0) + 1
            total -= size
    return chosen


def plan_sequences(histogram: dict[int, int], room: int) -> list[tuple[int, dict[int, int]]]:
    """How often to use which pattern (size: count), so that every piece has exactly one place."""
    if not histogram:
        return []
    sizes = np.array(sorted(histogram))
    wanted = np.array([histogram[s] for s in sizes.tolist()])
    patterns, uses = solve_patterns(sizes, wanted.astype(float), room)
    plan, left = [], wanted.copy()
    for pattern, times in zip(patterns.astype(int), np.floor(uses + 1e-6).astype(int)):
        times = min(times, *(left[pattern > 0] // pattern[pattern > 0]))
        if times > 0:
            plan.append((int(times), {int(s): int(n) for s, n in zip(sizes, pattern) if n}))
            left -= times * pattern
    rest = {int(s): int(n) for s, n in zip(sizes, left) if n}
    while rest:
        chosen = fill_one(rest, room)
        times = min(rest[s] // n for s, n in chosen.items())
        plan.append((times, chosen))
        rest = {s: n - times * chosen.get(s, 0) for s, n in rest.items() if n > times * chosen.get(s, 0)}
    return plan


def pack(pieces: DataFrame, key: list[str]) -> DataFrame:
    """pieces with the sequence_id (from 0) and the offset at which each lies.

    A piece is any row with a length of 1 to 2048; the key columns tell pieces apart, and
    pieces of about equal length are ranked in a random order of these. Other columns are
    kept; those named like the new ones are replaced. Offsets have no gaps.
    """
    room = SEQUENCE_TOKENS // STEP
    size = F.ceil(F.col("length") / STEP).cast("int")
    pieces = saved(pieces.drop("sequence_id", "offset").withColumns({"_size": size, "_piece": F.monotonically_increasing_id()}), "pieces", "zstd")
    histogram = {row["_size"]: row["count"] for row in pieces.groupBy("_size").count().collect()}
    places, taken, sequence = [], dict.fromkeys(histogram, 0), 0
    for times, pattern in plan_sequences(histogram, room):
        for size, n in pattern.items():
            places.append((size, taken[size], sequence, n))
            taken[size] += times * n
        sequence += times
    sizes, firsts, sequences, copies = np.array(sorted(places), np.int64).reshape(-1, 4).T
    order = (sizes << 48) + firsts

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = (batch.column(c).to_numpy().astype(np.int64) for c in ("_size", "_rank"))
            at = np.searchsorted(order, (size << 48) + rank, "right") - 1
            found = pa.array(sequences[at] + (rank - firsts[at]) // copies[at])
            yield batch.set_column(batch.schema.get_field_index("_rank"), "_rank", found)

    # Places are found without the tokens, which then move once.
    ranked = ranked_within(pieces.select("_piece", "_size", F.col("length").alias("_length"), *key), "_size", key)
    ranked = ranked.select("_piece", "_size", "_length", F.col("_rank").cast("long"), "_key")
    placed = ranked.mapInArrow(place, ranked.schema).withColumnRenamed("_rank", "sequence_id")
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("_length"), "_key", "_piece").rowsBetween(Window.unboundedPreceding, -1)
    places = placed.select("_piece", "sequence_id", F.coalesce(F.sum("_length").over(earlier), F.lit(0)).alias("offset"))
    return pieces.join(places, "_piece").drop("_piece", "_size")


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")


def packed_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Every piece of every document with its ids and its place: doc_id, start, length, ids,
    doc_tokens, sequence_id and offset.

    ids are little-endian 32-bit integers. Laying the ids of a sequence one after another by
    offset, and padding them to 2048, gives the training sequence. Repeated rows are packed as
    often as they occur; rows without a doc_id are packed, too. No documents give no pieces.
    """
    return pack(token_pieces(documents, vocabulary), ["doc_id", "start"])
