"""Removing passages that other documents repeat word for word, by fixed-block anchors.

A passage of 13 words, wherever it lies in a document, holds a whole block of 7 words out of
those that start at every seventh word. So:

1. Every document's non-overlapping 7-word blocks form the index, and every rolling 7-word
   window of every document probes it. Only short hashes move here.
2. Around the hits, and only there, the full 13-word windows are compared by 128-bit hashes.
   Windows that overlap join up to the maximal repeat.
3. Words that a repeated window covers go, except in the document with the smallest doc_id.

Entries travel packed, many to a row, grouped by hash or by document. Where a task already
sees that a smaller document has the same words, it decides on the spot and sends one entry
for all of them, so a passage that a third of all documents share costs each task one entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.shared import whole_keys

WINDOW, BLOCK = 13, 7
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
# Text bytes to a group of documents or hashes; a task holds one group at a time.
GROUP_BYTES = 8 << 20
# A prime below 2^31 and a factor that scatter document ids over groups.
MIX_PRIME, MIX_FACTOR = 2_147_483_647, 1_103_515_245
# Windows hashed at a time, and words whose numbers are remembered.
WINDOWS_AT_A_TIME = 1 << 20
KNOWN_WORDS = 1 << 18

PACKED = "slot int, decided boolean, docs binary, hashes binary, starts binary"
PACKED_ARROW = pa.schema({"slot": pa.int32(), "decided": pa.bool_(), "docs": pa.binary(), "hashes": pa.binary(), "starts": pa.binary()})


class WordNumbers(dict):
    """A random 64-bit number for each word, the same everywhere."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        number = self[word] = xxhash.xxh3_64_intdigest(word)
        return number


def rolled(numbers: np.ndarray, size: int, factor: np.uint64) -> np.ndarray:
    """A hash of each run of so many numbers."""
    count = len(numbers) - size + 1
    out = numbers[:count].copy()
    for i in range(1, size):
        out = out * factor + numbers[i : count + i]
    return (out ^ (out >> np.uint64(29))) * factor


def _packed(slots: np.ndarray, decided: bool, docs: np.ndarray, hashes: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """One row for each slot, with the entries that belong there."""
    order = np.argsort(slots, kind="stable")
    slots, columns = slots[order], (docs[order], hashes[order], starts[order])
    cuts = np.flatnonzero(np.r_[True, slots[1:] != slots[:-1], True]) if len(slots) else np.zeros(1, int)
    rows: dict[str, list] = {"slot": [], "decided": [], "docs": [], "hashes": [], "starts": []}
    for a, b in zip(cuts, cuts[1:]):
        ids, found, at = (c[a:b] for c in columns)
        rows["slot"].append(int(slots[a]))
        rows["decided"].append(decided)
        # Ids mostly ascend, so their differences are small and pack well.
        for name, values in (("docs", np.diff(ids, prepend=0)), ("starts", at)):
            size = values.nbytes.to_bytes(4, "little")
            rows[name].append(size + pa.compress(values.tobytes(), "zstd", asbytes=True))
        rows["hashes"].append(found.tobytes())
    return pa.RecordBatch.from_pydict(rows, PACKED_ARROW)


def _unpacked(table: pa.Table, kind: type | np.dtype) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    def values(name: str) -> list[bytes]:
        return [pa.decompress(v[4:], int.from_bytes(v[:4], "little"), "zstd", asbytes=True) for v in table[name].to_pylist()]

    docs = [np.cumsum(np.frombuffer(v, np.int64)) for v in values("docs")]
    return (
        np.concatenate([np.zeros(0, np.int64), *docs]),
        np.frombuffer(b"".join(table["hashes"].to_pylist()), kind),
        np.frombuffer(b"".join(values("starts")), np.uint32),
    )


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the keys that occur more than once, in order of key; where each key's run
    starts among them; and the run of each."""
    order = np.argsort(keys)
    new = np.r_[True, keys[order[1:]] != keys[order[:-1]], True] if len(keys) else np.ones(1, bool)
    order = order[~(new[:-1] & new[1:])]
    starts = np.flatnonzero(np.r_[True, keys[order[1:]] != keys[order[:-1]]]) if len(order) else np.zeros(0, int)
    return order, starts, np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(order)]))


def _anchored(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which 7-word windows a block of a smaller document equals; and which matter to the
    second step, these and the blocks that larger documents hit. The lowest bit of a hash
    tells blocks from other windows."""
    later, matters = np.zeros(len(docs), bool), np.zeros(len(docs), bool)
    order, starts, run = _runs(hashes >> 1)
    if len(order):
        block, ids = (hashes[order] & 1).astype(bool), docs[order]
        first = np.minimum.reduceat(np.where(block, ids, np.iinfo(np.int64).max), starts)[run]
        hit = np.maximum.reduceat(ids, starts)[run] > first
        later[order] = ids > first
        matters[order] = (ids > first) | (block & hit)
    return later, matters


def _repeated(windows: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which windows a smaller document has too."""
    later = np.zeros(len(docs), bool)
    order, starts, run = _runs(windows)
    if len(order):
        later[order] = docs[order] > np.minimum.reduceat(docs[order], starts)[run]
    return later


def _texts(table: pa.Table | pa.RecordBatch) -> Iterator[tuple[int, int, bytes]]:
    """Ids and texts of the documents that have an id, by ascending id, and where the positions of
    a text's words begin: texts that share an id lie end to end."""
    before, offset = None, 0
    texts = zip(table["doc_id"].to_pylist(), table["words"].to_pylist())
    for doc, text in sorted((doc, text or b"") for doc, text in texts if doc is not None):
        offset = offset if doc == before else 0
        yield doc, offset, text
        before, offset = doc, offset + len(text)


def _numbers(text: bytes, known: WordNumbers) -> np.ndarray:
    """The number of each word; none for a text without a full window."""
    words = text.split()
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words)) if len(words) >= WINDOW else np.zeros(0, np.uint64)


def _block_hashes(numbers: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Slot and 31-bit hash of each 7-word window."""
    full = rolled(numbers, BLOCK, FACTORS[0])
    return ((full >> np.uint64(32)) % np.uint64(groups)).astype(np.int32), full.astype(np.uint32) >> 1


def _group_of(docs: np.ndarray, groups: int) -> np.ndarray:
    """The group of documents that an id belongs to; ids in regular steps are spread, too."""
    return ((docs % MIX_PRIME * MIX_FACTOR % MIX_PRIME >> 7) % groups).astype(np.int32)


def _group_column(groups: int) -> Column:
    """As `_group_of`, for the column doc_id. Rows without an id repeat nothing, and go by their text."""
    mixed = F.shiftright(F.pmod("doc_id", F.lit(MIX_PRIME)) * MIX_FACTOR % MIX_PRIME, 7) % groups
    return F.coalesce(mixed, F.pmod(F.xxhash64("text"), F.lit(groups))).cast("int")


def _find_anchors(documents: DataFrame, groups: int) -> DataFrame:
    """Packed by group of documents: the slot and hash of the windows that matter."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordNumbers()
        for batch in batches:
            held, count = [], 0
            for doc, _, text in _texts(batch):
                if len(numbers := _numbers(text, known)):
                    slot, short = _block_hashes(numbers, groups)
                    blocks = (np.arange(len(slot)) % BLOCK == 0).astype(np.uint32)
                    held.append((np.full(len(slot), doc), slot, short << 1 | blocks))
                    count += len(slot)
                if count >= WINDOWS_AT_A_TIME:
                    yield from sent(*map(np.concatenate, zip(*held)))
                    held, count = [], 0
            if held:
                yield from sent(*map(np.concatenate, zip(*held)))

    def sent(docs: np.ndarray, slots: np.ndarray, hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
        later, matters = _anchored(slots.astype(np.int64) << 32 | hashes, docs)
        none = np.zeros(len(docs), np.uint32)[:0]
        yield _packed(slots[~later], False, docs[~later], hashes[~later], np.zeros((~later).sum(), np.uint32))
        yield found(docs[matters], slots[matters], hashes[matters]) if matters.any() else _packed(none, True, none, none, none)

    def found(docs: np.ndarray, slots: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
        return _packed(_group_of(docs, groups), True, docs, hashes >> 1, slots.astype(np.uint32))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches, "slot"):
            decided = table["decided"].to_numpy()
            yield from table.filter(pa.array(decided)).to_batches()
            asked = table.filter(pa.array(~decided))
            if asked.num_rows:
                docs, hashes, _ = _unpacked(asked, np.uint32)
                # A table may hold several slots.
                slots = np.repeat(asked["slot"].to_numpy(), [len(h) // hashes.itemsize for h in asked["hashes"].to_pylist()])
                _, matters = _anchored(slots.astype(np.int64) << 32 | hashes, docs)
                yield found(docs[matters], slots[matters], hashes[matters])

    probes = documents.select("doc_id", "words").mapInArrow(probe, PACKED)
    return probes.repartition("slot").sortWithinPartitions("slot").mapInArrow(match, PACKED)


def _find_repeats(documents: DataFrame, anchors: DataFrame, groups: int) -> DataFrame:
    """Packed by group of documents: where the repeated 13-word windows start."""
    wide = np.dtype([("a", np.uint64), ("b", np.uint64)])

    def extend(texts: pa.Table, hits: pa.Table) -> pa.Table:
        docs, hashes, slots = _unpacked(hits, np.uint32)
        order = np.argsort(docs, kind="stable")
        docs, marks = docs[order], (slots.astype(np.uint64) << np.uint64(32) | hashes)[order]
        ids, starts, windows = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)], [np.zeros(0, wide)]
        known = WordNumbers()
        for doc, offset, text in _texts(texts) if len(docs) else ():
            own = marks[np.searchsorted(docs, doc) : np.searchsorted(docs, doc, "right")]
            if len(own):
                numbers = _numbers(text, known)
                slot, short = _block_hashes(numbers, groups)
                hit = np.r_[0, np.cumsum(np.isin(slot.astype(np.uint64) << np.uint64(32) | short, own))]
                inside = WINDOW - BLOCK + 1
                at = np.flatnonzero(hit[inside:] > hit[:-inside])
                full = np.empty(len(at), wide)
                full["a"], full["b"] = (rolled(numbers, WINDOW, f)[at] for f in FACTORS)
                ids.append(np.full(len(at), doc))
                starts.append((at + offset).astype(np.uint32))
                windows.append(full)
        return pa.Table.from_batches(sent(*map(np.concatenate, (ids, starts, windows))))

    def numbered(windows: np.ndarray) -> np.ndarray:
        """Equal numbers for equal windows only."""
        order = np.lexsort((windows["b"], windows["a"]))
        numbers = np.empty(len(windows), np.int64)
        numbers[order] = np.cumsum(np.r_[False, windows[order[1:]] != windows[order[:-1]]]) if len(order) else 0
        return numbers

    def sent(docs: np.ndarray, starts: np.ndarray, windows: np.ndarray) -> list[pa.RecordBatch]:
        later = _repeated(numbered(windows), docs)
        slots = (windows["a"] % np.uint64(groups)).astype(np.int32)
        return [_packed(slots[~later], False, docs[~later], windows[~later], starts[~later]), found(docs[later], starts[later])]

    def found(docs: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        return _packed(_group_of(docs, groups), True, docs, np.zeros(len(docs), np.uint8), starts)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches, "slot"):
            decided = table["decided"].to_numpy()
            yield from table.filter(pa.array(decided)).to_batches()
            docs, windows, starts = _unpacked(table.filter(pa.array(~decided)), wide)
            later = _repeated(numbered(windows), docs)
            yield found(docs[later], starts[later])

    windows = documents.groupBy("slot").cogroup(anchors.groupBy("slot")).applyInArrow(extend, PACKED)
    return windows.repartition("slot").sortWithinPartitions("slot").mapInArrow(match, PACKED)


def drop_repeated_passages(documents: DataFrame) -> DataFrame:
    """(doc_id, text, n_words, n_removed): each document without the words that lie in a run of
    13 words which a document with a smaller doc_id has too; what is kept is joined by spaces.

    Words are split at ASCII white space and compared as they are. A null text has no words.
    Rows that share a doc_id do not count against each other; rows
    without one stay whole and count against nobody. Other columns are ignored.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = int(size // GROUP_BYTES) + 8
    grouped = documents.select(
        "doc_id", F.encode("text", "utf-8").alias("words"), _group_column(groups).alias("slot")
    )
    repeats = _find_repeats(grouped, _find_anchors(grouped, groups), groups)

    def cut(texts: pa.Table, removed: pa.Table) -> pa.Table:
        docs, _, starts = _unpacked(removed, np.uint8)
        order = np.argsort(docs, kind="stable")
        docs, starts = docs[order], starts[order]
        rows = []
        for text in texts.filter(pc.is_null(texts["doc_id"]))["words"].to_pylist():
            words = (text or b"").split()
            rows.append((None, b" ".join(words), len(words), 0))
        for doc, offset, text in _texts(texts):
            words = kept = text.split()
            own = starts[np.searchsorted(docs, doc) : np.searchsorted(docs, doc, "right")].astype(np.int64) - offset
            own = own[(own >= 0) & (own + WINDOW <= len(words))]
            if len(own):
                cover = np.zeros(len(words) + 1, np.int64)
                np.add.at(cover, own, 1)
                np.add.at(cover, own + WINDOW, -1)
                kept = [w for w, covered in zip(words, np.cumsum(cover).tolist()) if not covered]
            rows.append((doc, b" ".join(kept), len(words), len(words) - len(kept)))
        columns = zip(*rows) if rows else ((), (), (), ())
        kinds = {"doc_id": pa.int64(), "text": pa.binary(), "n_words": pa.int64(), "n_removed": pa.int64()}
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))

    kept = grouped.groupBy("slot").cogroup(repeats.groupBy("slot")).applyInArrow(
        cut, "doc_id long, text binary, n_words long, n_removed long"
    )
    return kept.withColumn("text", F.decode("text", "utf-8"))
