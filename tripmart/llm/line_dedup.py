"""Removing lines that many documents repeat, with levelled sorted runs of line hashes.

What is known about lines is kept in runs: tables sorted by line hash, with the number of
documents that hold the line and the largest doc_id among them. A new batch is merge-joined
with the runs and adds a small run of its own: lines that no run has start new entries, known
ones get new totals. When a level has collected a few runs, they are merged into one run of
the next level, so a line is rewritten only as often as there are levels.

Any later batch can bring the document that makes a line a repeated one, or the one that keeps
it. Which lines to drop is therefore looked up after the last batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.shared import saved

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Shorter lines, in code points, are never dropped; nor are lines in fewer documents.
SHORTEST, FEWEST_DOCUMENTS = 40, 5
BATCHES, RUNS_A_LEVEL = 4, 2
# A line that very many documents hold is looked up in so many parts.
SALTS = 32


def line_key(line: bytes) -> bytes | None:
    """A 128-bit hash of a line without white space at its ends and with A-Z in lower case;
    None for lines too short to be dropped."""
    line = line.strip(WHITE_SPACE).lower()
    if len(line) < SHORTEST or not line.isascii() and len(line.decode("utf-8", "replace")) < SHORTEST:
        return None
    return xxhash.xxh3_128_digest(line)


class LineRuns:
    """Runs of (line, documents, last_id), by level. A line's newest entry holds its totals,
    which never fall. stored is what `known` returned for earlier documents."""

    def __init__(self, runs_a_level: int = RUNS_A_LEVEL, stored: DataFrame | None = None) -> None:
        self.runs_a_level = runs_a_level
        self.stored = [] if stored is None else [stored]
        self.levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> None:
        """A batch of (line, doc_id), once per document row, as a run of its own: new entries for
        lines that no run has, new totals for the others."""
        batch = lines.groupBy("line").agg(F.count("*").alias("documents"), F.max("doc_id").alias("last_id"))
        if self.stored or self.levels:
            known = self.known().toDF("line", "_documents", "_last_id").hint("merge")
            documents = F.col("documents") + F.coalesce("_documents", F.lit(0))
            last_id = F.greatest("last_id", "_last_id")
            batch = batch.join(known, "line", "left").select("line", documents.alias("documents"), last_id.alias("last_id"))
        self._keep(0, batch)

    def _keep(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        runs = self.levels[level]
        runs.append(saved(run.sortWithinPartitions("line"), f"lines-{level}"))
        if len(runs) == self.runs_a_level:
            self.levels[level] = []
            self._keep(level + 1, self._merged(runs))

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        merged = runs[0]
        for run in runs[1:]:
            merged = merged.unionAll(run)
        return merged.groupBy("line").agg(F.max("documents").alias("documents"), F.max("last_id").alias("last_id"))

    def known(self) -> DataFrame:
        """Every line once, over all runs."""
        return self._merged([*self.stored, *(run for runs in self.levels for run in runs)])


def document_lines(documents: DataFrame) -> DataFrame:
    """(line, doc_id): the hash of each line long enough to be dropped, once per document row."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, ids = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = {line_key(line) for line in (text or b"").split(b"\n")} - {None}
                lines += found
                ids += [doc_id] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.binary()), pa.array(ids, pa.int64())], names=["line", "doc_id"])

    encoded = documents.select(F.col("doc_id").cast("long"), F.encode("text", "utf-8"))
    return encoded.mapInArrow(split, "line binary, doc_id long")


def drop_repeated_lines(documents: DataFrame, batches: int = BATCHES, runs: LineRuns | None = None) -> DataFrame:
    """documents with text rid of repeated lines, and n_lines (before) and n_dropped.

    A line of at least 40 characters that at least 5 document rows hold stays only in the one
    with the largest doc_id; lines count as equal whatever their case (A-Z) and outer white
    space. Rows without a doc_id keep such a line only if no row with one has it. A null or
    empty text is one empty line, and stays as it is. Input columns named n_lines or
    n_dropped are replaced. The number of batches changes the runs, not the result.

    With runs, the documents that they have seen count too, and these are added to them; what
    was returned for earlier documents stays as it was.
    """
    lines = saved(document_lines(documents), "document-lines")
    runs = runs or LineRuns()
    for batch in range(batches):
        runs.add(lines.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch))
    repeated = runs.known().where(F.col("documents") >= FEWEST_DOCUMENTS).where("last_id is not null")
    repeated = repeated.select("line", "last_id", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = lines.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    dropped = (
        salted.join(repeated, ["line", "salt"]).where("doc_id is null or doc_id < last_id")
        .groupBy(F.col("doc_id").alias("_of")).agg(F.collect_set("line").alias("_dropped"))
    )
    names = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    n_lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    counted = documents.select(*names, F.coalesce(n_lines, F.lit(1)).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped"))
    joined = counted.join(dropped, F.col("doc_id").eqNullSafe(F.col("_of")), "left").drop("_of")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, gone in zip(batch.column("text"), batch.column("_dropped")):
                text, n = text.as_py(), 0
                if gone.is_valid and text is not None:
                    gone, split = set(gone.as_py()), text.encode().split(b"\n")
                    kept = [line for line in split if line_key(line) not in gone]
                    text, n = b"\n".join(kept).decode(), len(split) - len(kept)
                texts.append(text)
                counts.append(n)
            for name, values in (("text", pa.array(texts, batch.schema.field("text").type)), ("n_dropped", pa.array(counts, pa.int64()))):
                batch = batch.set_column(batch.schema.get_field_index(name), name, values)
            yield batch.drop_columns(["_dropped"])

    return joined.mapInArrow(cut, counted.schema)
