"""Benchmark decontamination: find test items inside training documents.

The word windows of all benchmark items form a hash set that every task gets by broadcast.
Each document's windows are looked up in it by a rolling hash, hits are verified against the
words themselves, and the hit words or the documents are removed.

A set too large for one broadcast is looked up in parts, with one pass over the documents for
each; a pass adds what it finds to what earlier ones found.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.shared import filtered, saved

WINDOW_WORDS = 13
# Windows that one broadcast holds at most, about 200 bytes each.
WINDOWS_A_PASS = 250_000
# Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
TO_WORDS = bytes(ord(" ") if not WORD.fullmatch(bytes([b])) else b for b in range(256)).lower()
FACTOR = np.uint64(0x9E3779B97F4A7C15)

FOUND = "n_words long, spans array<struct<first:int,last:int>>, items array<string>"


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, with A-Z in lower case."""
    return text.translate(TO_WORDS).split()


def windows_of(text: bytes) -> set[bytes]:
    """Every run of 13 words, space-joined; a shorter text with any words is one window."""
    words = words_of(text)
    size = min(WINDOW_WORDS, len(words))
    return {b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


class WindowSet:
    """Benchmark windows with the items they come from, ready to be looked up."""

    def __init__(self, rows: list) -> None:
        self.items: dict[bytes, list[str]] = defaultdict(list)
        for row in rows:
            self.items[bytes(row["window"])].append(row["item"])
        self.words: dict[bytes, int] = {}
        sizes = defaultdict(list)
        for window in self.items:
            words = window.split(b" ")
            self.words.update((w, xxhash.xxh64_intdigest(w) | 1) for w in words if w not in self.words)
            sizes[len(words)].append(self._rolled(self._numbers(words), len(words))[0])
        self.hashes = {size: np.unique(np.array(found, np.uint64)) for size, found in sizes.items()}

    def _numbers(self, words: list[bytes]) -> np.ndarray:
        """A number for each word; 0 if no window has it."""
        return np.fromiter((self.words.get(w, 0) for w in words), np.uint64, len(words))

    @staticmethod
    def _rolled(numbers: np.ndarray, size: int) -> np.ndarray:
        rolled = numbers[: len(numbers) - size + 1].copy()
        for i in range(1, size):
            rolled = rolled * FACTOR + numbers[i : len(numbers) - size + 1 + i]
        return rolled

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, list[str]]]:
        """First word, word after the last, and items of every window that occurs."""
        numbers = self._numbers(words)
        unknown = np.r_[0, np.cumsum(numbers == 0)]
        for size, hashes in self.hashes.items():
            if len(words) < size:
                continue
            starts = np.flatnonzero(unknown[size:] == unknown[:-size])
            if len(starts):
                starts = starts[np.isin(self._rolled(numbers, size)[starts], hashes)]
            for first in starts.tolist():
                items = self.items.get(b" ".join(words[first : first + size]))
                if items:
                    yield first, first + size, items


def _merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    merged: list[dict[str, int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1]["last"]:
            merged[-1]["last"] = max(merged[-1]["last"], last)
        else:
            merged.append({"first": first, "last": last})
    return merged


def _scanned(documents: DataFrame, rows: list) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(rows)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = WindowSet(shared.value)
        for batch in batches:
            columns = {"n_words": [], "spans": [], "items": []}
            for text, spans, items in zip(*(batch.column(c) for c in ("_encoded", "spans", "items"))):
                words = words_of(text.as_py() or b"")
                found = list(windows.find(words))
                spans = [(s["first"], s["last"]) for s in spans.as_py()] + [(a, b) for a, b, _ in found]
                columns["n_words"].append(len(words))
                columns["spans"].append(_merged(spans))
                columns["items"].append(sorted({*items.as_py(), *(i for _, _, found_in in found for i in found_in)}))
            for name, values in columns.items():
                at = batch.schema.get_field_index(name)
                batch = batch.set_column(at, batch.schema.field(at), pa.array(values, batch.schema.field(at).type))
            yield batch

    return documents.mapInArrow(scan, documents.schema)


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """documents with n_words, spans and items.

    spans are the runs of words (first, and the one after the last) that benchmark windows
    cover, items the ids of the items those come from, as sorted strings (a null id: an empty
    one). Null or wordless texts and items have no windows. Input columns of these names are
    replaced. An empty benchmark finds nothing.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = list(windows_of(text or b""))
                yield pa.RecordBatch.from_pydict({"window": pa.array(found, pa.binary()), "item": [item] * len(found)},
                                                 pa.schema({"window": pa.binary(), "item": pa.string()}))

    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.encode("text", "utf-8"))
    windows = saved(items.mapInArrow(split, "window binary, item string").distinct(), "windows")
    passes = max(1, -(-windows.count() // WINDOWS_A_PASS))
    found = documents.drop("n_words", "spans", "items").withColumns({
        "_encoded": F.encode("text", "utf-8"), "n_words": F.lit(None).cast("long"),
        "spans": F.array().cast("array<struct<first:int,last:int>>"), "items": F.array().cast("array<string>"),
    })
    for part in range(passes):
        rows = windows.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == part).collect()
        found = _scanned(found if part == 0 else saved(found, "contamination"), rows)
    return found.drop("_encoded")


def hit_words() -> F.Column:
    """The number of words that the spans cover."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])


def is_contaminated() -> F.Column:
    """At least a twentieth of the document's words, and any at all, are benchmark text."""
    return (hit_words() > 0) & (20 * hit_words() >= F.col("n_words"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """documents without the contaminated ones; those with slight overlap stay as they are."""
    return filtered(documents, lambda rows: find_contamination(rows, benchmark).where(~is_contaminated()))
