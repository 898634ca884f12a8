"""How the vocabulary of each source of text differs from that of other sources in its language.

Terms are counted per language and source; those in enough documents of the language get an id,
and each source becomes arrays of (term id, count), sorted and cut into blocks of ids. For each
unordered pair of sources the two arrays of a block meet in one task: the terms of the shorter
are searched in the longer, then shared terms, terms of one side and terms of neither are
priced. The price of a term is the same both ways, so each pair is computed once.

All shares and prices are whole numbers, so results don't depend on the order of summation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.shared import ranked_within, saved

FEWEST_DOCUMENTS = 10
TOP_TERMS = 10
# A term's share of all occurrences is counted in billionths, as if each term occurred twice more.
SHARE, SMOOTHING = 1_000_000_000, 2
# Terms of one block, which bounds the arrays that a pair of sources brings to a task.
BLOCK_BITS = 16
TILE_SOURCES = 16
PAIR = pa.schema({"lang": pa.string(), "a": pa.string(), "b": pa.string(), "value": pa.int64()})

# Letters A to Z in lower case, bytes of non-ASCII characters as they are, all else a space.
TERM_BYTES = bytes(b | 0x20 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def count_terms(documents: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents): occurrences, and documents that hold the term.

    Terms are runs of letters A to Z and non-ASCII characters, A to Z in lower case. Each language
    and source also has a row with an empty term, so that none is lost. Nulls count as empty texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            words = pc.ascii_split_whitespace(pa.array([t.as_py().translate(TERM_BYTES) for t in batch.column("text")], pa.large_string()))
            terms = pc.list_flatten(words).dictionary_encode()
            row = np.repeat(np.arange(len(words)), pc.list_value_length(words).to_numpy())
            # Once for each document and term, then once for each group and term.
            held, n = np.unique(row << 32 | terms.indices.to_numpy(), return_counts=True)
            keys = group[held >> 32] << 32 | held & 0xFFFFFFFF
            order = np.argsort(keys, kind="stable")
            found, first = np.unique(keys[order], return_index=True)
            groups = np.unique(group)
            of = np.concatenate([groups, found >> 32])
            yield pa.RecordBatch.from_pydict({
                "lang": lang.dictionary.take(pa.array(of // len(source.dictionary))),
                "source": source.dictionary.take(pa.array(of % len(source.dictionary))),
                "term": pa.concat_arrays([pa.array([""] * len(groups)), terms.dictionary.take(pa.array(found & 0xFFFFFFFF)).cast(pa.string())]),
                "n": np.concatenate([np.zeros(len(groups), np.int64), np.add.reduceat(n[order], first) if len(first) else first]),
                "documents": np.concatenate([np.zeros(len(groups), np.int64), np.diff(np.append(first, len(order)))]),
            })

    whole = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]
    texts = documents.select(*whole, F.coalesce(F.encode("text", "utf-8"), F.lit(b"")).alias("text"))
    counted = texts.mapInArrow(count, "lang string, source string, term string, n long, documents long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(n: Column | str, total: Column | str, kept: Column | str) -> Column:
    """A term's smoothed share of total occurrences over the kept terms, in billionths, exactly."""
    n, total, kept = (F.col(c) if isinstance(c, str) else c for c in (n, total, kept))
    scaled = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(SHARE).cast("decimal(10,0)")
    return F.call_function("div", scaled, (total + SMOOTHING * kept).cast("decimal(20,0)")) + 1


def price(p: Column, q: Column) -> Column:
    """How far two shares are apart: the square of their difference over their sum."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def shares(n: np.ndarray, total: int, kept: int) -> np.ndarray:
    """As `share`, for an array: a long division by three digits at a time, within 64 bits."""
    whole, rest = np.divmod(n + SMOOTHING, total + SMOOTHING * kept)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total + SMOOTHING * kept)
        whole = whole * 1000 + digits
    return whole + 1


def prices(p: np.ndarray, q: np.ndarray | int) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


@dataclass
class BlockTerms:
    """The terms of one source in one block of ids: sorted ids, their shares, and the share of
    the terms that the source lacks."""

    source: str
    terms: np.ndarray
    shares: np.ndarray
    absent: int

    @classmethod
    def of_rows(cls, rows: pa.Table) -> list[BlockTerms]:
        found = []
        for source, total, kept, terms, counts in zip(*(rows[c] for c in ("source", "total", "kept", "terms", "counts"))):
            counts = np.append(counts.values.to_numpy() if counts.is_valid else np.zeros(0, np.int64), 0)
            of = shares(counts, total.as_py(), kept.as_py())
            found.append(cls(source.as_py(), terms.values.to_numpy() if terms.is_valid else counts[:0], of[:-1], int(of[-1])))
        return found


def merge_pair(a: BlockTerms, b: BlockTerms, size: int) -> int:
    """The summed price of a block's terms between two sources.

    Each term of the shorter array is searched in the longer, on from where the last was found.
    """
    if len(a.terms) > len(b.terms):
        a, b = b, a
    at = np.searchsorted(b.terms, a.terms)
    shared = at < len(b.terms)
    shared[shared] = b.terms[at[shared]] == a.terms[shared]
    only_b = np.ones(len(b.terms), bool)
    only_b[at[shared]] = False
    value = prices(a.shares[shared], b.shares[at[shared]]).sum()
    value += prices(a.shares[~shared], b.absent).sum() + prices(b.shares[only_b], a.absent).sum()
    return int(value) + (size - len(a.terms) - int(only_b.sum())) * prices(a.absent, b.absent)


def pair_values(blocks: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language, both ways.

    Sources are dealt into tiles of about 16. A task gets the arrays of one block for two tiles
    and merges each pair between them, so an array is sent once a tile, not once a source.
    """
    last_block = F.shiftright(F.greatest(F.col("kept") - 1, F.lit(0)), BLOCK_BITS)
    cells = groups.withColumn("tile", F.pmod(F.xxhash64("source"), "tiles")).withColumn("block", F.explode(F.sequence(F.lit(0), last_block)))
    cells = saved(cells.join(blocks, ["lang", "source", "block"], "left"), "source-blocks")
    columns = ["lang", "a", "b", "block", "source", "total", "kept", "terms", "counts"]
    # toDF gives each side columns of its own, as both come from the same table.
    left = cells.select("*", F.col("tile").alias("a"), F.explode(F.sequence("tile", F.col("tiles") - 1)).alias("b")).select(*columns).toDF(*columns)
    right = cells.select("*", F.explode(F.sequence(F.lit(0), "tile")).alias("a"), F.col("tile").alias("b")).select(*columns).toDF(*columns)

    def merge(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        if left.num_rows and right.num_rows:
            lang, tile_a, tile_b, block, kept = (left[c][0].as_py() for c in ("lang", "a", "b", "block", "kept"))
            size = min(kept - (block << BLOCK_BITS), 1 << BLOCK_BITS)
            others = BlockTerms.of_rows(right) if kept else []
            for a in BlockTerms.of_rows(left) if kept else []:
                rows += [(lang, a.source, b.source, merge_pair(a, b, size)) for b in others if tile_a < tile_b or a.source < b.source]
            if not kept:
                names = [side["source"].to_pylist() for side in (left, right)]
                rows = [(lang, a, b, 0) for a in names[0] for b in names[1] if tile_a < tile_b or a < b]
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PAIR)], schema=PAIR) if rows else PAIR.empty_table()

    key = ["lang", "a", "b", "block"]
    merged = left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(merge, "lang string, a string, b string, value long")
    both = F.array(*[F.struct(F.col(x).alias("source"), F.col(y).alias("item")) for x, y in ("ab", "ba")])
    return merged.groupBy("lang", "a", "b").agg(F.sum("value").alias("value")).select("lang", F.inline(both), "value")


def source_divergence(documents: DataFrame, fewest_documents: int = FEWEST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every language and source of documents.

    Part `pair` ranks the other sources of the language by how far their terms are from the
    source's; part `term` names up to top_terms terms that the source uses most in excess of
    its language. The highest value comes first, ties by item. Only terms in at least
    fewest_documents rows of the language count. Null texts, languages and sources are empty
    ones; other columns are ignored. A language without such terms has pairs of value 0.
    """
    counts = saved(count_terms(documents), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
    kept = kept.where((F.col("documents") >= fewest_documents) & (F.col("term") != ""))
    kept = saved(ranked_within(kept, "lang", ["term"]).select("lang", "term", "lang_n", F.col("_rank").alias("id")), "kept-terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_n").alias("lang_total"))
    found = saved(counts.where("n > 0").join(kept, ["lang", "term"]).select("lang", "source", "term", "id", "n", "lang_n"), "source-terms")
    totals = found.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    tiles = counts.where("term = ''").groupBy("lang").agg((1 + F.count("*") / TILE_SOURCES).cast("long").alias("tiles"))
    groups = saved(groups.fillna(0, ["total", "kept", "lang_total"]).join(tiles, "lang"), "source-totals")

    entries = F.array_sort(F.collect_list(F.struct(F.col("id").bitwiseAND((1 << BLOCK_BITS) - 1).cast("int").alias("id"), "n")))
    blocks = found.groupBy("lang", "source", F.shiftright("id", BLOCK_BITS).alias("block")).agg(entries.alias("entries"))
    blocks = blocks.select("lang", "source", "block", F.col("entries.id").alias("terms"), F.col("entries.n").alias("counts"))
    pairs = pair_values(blocks, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    p, q = F.col("p"), F.col("q")
    own = found.join(groups, ["lang", "source"]).withColumns(
        {"p": share("n", "total", "kept"), "q": share("lang_n", "lang_total", "kept")}
    )
    excess = own.where(p > q).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), price(p, q).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).unionAll(excess.select("*", rank).where(F.col("rank") <= top_terms))
