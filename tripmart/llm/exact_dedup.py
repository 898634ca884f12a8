"""Finding documents with equal texts by Grace hashing, which compares complete texts.

Texts are spread over buckets by a hash, as many as it takes for a bucket's different texts to
fit in the memory of one task. There a table with open addressing (a dict) tells texts apart by
their whole content. What doesn't fit after all is written out and partitioned again by another
hash, until nothing is left.

Copies that stand near each other in the input are merged first, so that a text which a third
of all documents repeat reaches its bucket once per Arrow batch and not once per document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.shared import saved

# How many bytes of different texts one task may hold, and what an entry takes besides its text.
BUCKET_BYTES, ENTRY_BYTES = 64 << 20, 250
NO_ID = 1 << 63  # sorts after every doc_id

RECORDS = "doc_id long, row long, merged_into long, copies long, text_sha256 string, size long, text binary"
SETTLED = "doc_id long, row long, copies long, text_sha256 string, keep_id long, keep_row long, group_size long, size long, text binary"


def normalised(text: bytes) -> bytes:
    """text with each run of ASCII white space replaced by one space, at its ends too."""
    words = b" ".join(text.split())
    if not words:
        return text and b" "
    return b" " * text[:1].isspace() + words + b" " * text[-1:].isspace()


def _arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def merge_near_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One record per document. Of the equal texts of a batch, that with the smallest doc_id
    carries the text and the number of copies; the others name its row instead."""
    schema, row = _arrow_schema(RECORDS), TaskContext.get().partitionId() << 33
    for batch in batches:
        same: dict[bytes, list[tuple[int, int]]] = {}
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            same.setdefault(normalised(text.as_py() or b""), []).append((NO_ID if doc_id is None else doc_id, row))
            row += 1
        records = []
        for text, members in same.items():
            digest, first = hashlib.sha256(text).hexdigest(), min(members)
            for member in members:
                doc_id = None if member[0] == NO_ID else member[0]
                carried = (len(members), digest, len(text) + ENTRY_BYTES, text) if member == first else (None, digest, None, None)
                records.append((doc_id, member[1], first[1], *carried))
        if records:
            yield _batch(records, schema)


def settle_bucket(batches: Iterator[pa.RecordBatch], room: int) -> Iterator[pa.RecordBatch]:
    """The records of one bucket with the document that their text's copies leave (keep_id,
    keep_row) and the number of copies (group_size).

    Once the table is full, records whose text isn't in it pass through with their text: all
    records of such a text do, since none came before.
    """
    schema = _arrow_schema(SETTLED)
    table: dict[bytes, int] = {}
    keepers: list[tuple[int, int]] = []
    sizes: list[int] = []
    held: list[tuple] = []
    for batch in batches:
        unsettled = []
        for doc_id, row, copies, digest, size, text in zip(*(column.to_pylist() for column in batch.columns)):
            group = table.get(text)
            if group is None and (room >= size or not table):
                group = table[text] = len(table)
                room -= size
                keepers.append((NO_ID, row))
                sizes.append(0)
            if group is None:
                unsettled.append((doc_id, row, copies, digest, None, None, None, size, text))
            else:
                keepers[group] = min(keepers[group], (NO_ID if doc_id is None else doc_id, row))
                sizes[group] += copies
                held.append((doc_id, row, copies, digest, group))
        if unsettled:
            yield _batch(unsettled, schema)
    for at in range(0, len(held), 10_000):
        rows = []
        for doc_id, row, copies, digest, group in held[at : at + 10_000]:
            keep_id, keep_row = keepers[group]
            rows.append((doc_id, row, copies, digest, None if keep_id == NO_ID else keep_id, keep_row, sizes[group], None, None))
        yield _batch(rows, schema)


def settle(records: DataFrame, bucket_bytes: int) -> DataFrame:
    """Every record with a text, settled: partitioned by a new hash in each round, until each
    bucket's texts have fitted in its table."""
    left, settled, level = records, None, 0
    while True:
        total = left.agg(F.sum("size")).first()[0]
        if total is None and settled is not None:
            return settled
        buckets = 1 + 2 * (total or 0) // bucket_bytes
        spread = left.select("doc_id", "row", "copies", "text_sha256", "size", "text").repartition(buckets, F.xxhash64(F.lit(level), "text"))
        done = saved(spread.mapInArrow(lambda batches: settle_bucket(batches, bucket_bytes), SETTLED), f"exact-{level}")
        fitted = done.where("text is null")
        settled = fitted if settled is None else settled.unionAll(fitted)
        left, level = done.where("text is not null"), level + 1


def exact_duplicates(documents: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), one row per row of documents.

    Texts are equal if they are identical after each run of white space (space, tab to carriage
    return) is replaced by one space; a null text is an empty one. Of equal texts, the row
    with the smallest doc_id is kept, and keep_id names it. Rows without a doc_id come last;
    of rows with the same doc_id and text just one is kept. text_sha256 is the digest of the
    text with its white space replaced. Other columns of documents are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.encode("text", "utf-8"))
    records = saved(rows.mapInArrow(merge_near_copies, RECORDS), "exact-records")
    settled = settle(records.where("text is not null"), bucket_bytes)
    result = ["doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"]
    merged = records.where("text is null").select("doc_id", "row", "merged_into", "text_sha256")
    groups = settled.where("copies > 1").select(F.col("row").alias("merged_into"), "keep_id", "keep_row", "group_size")
    return settled.select(*result).unionAll(merged.join(groups, "merged_into").select(*result))
