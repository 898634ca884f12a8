"""The operators of this package over a folder of tables: documents, embeddings, pages,
benchmark, labels. Each query takes a session and the folder and covers the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import (
    decontamination,
    exact_dedup,
    line_dedup,
    packing,
    quality_classifier,
    sharding,
    simhash_dedup,
    source_divergence,
    substring_dedup,
    vector_search,
    warc_archive,
)
from tripmart.llm.shared import read_table
from tripmart.plans.storage import new_run_folder

SHARDS = 8
# Pages carry no time of capture, which every record must have.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def _sha256(text: str) -> F.Column:
    return F.sha2(F.coalesce(F.encode(text, "utf-8"), F.lit(b"")), 256)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and the smallest doc_id among its near duplicates."""
    return simhash_dedup.near_duplicates(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality from 0 to 1, and whether that is good enough to keep it."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = quality_classifier.with_quality(documents, read_table(spark, folder, "labels"))
    accepted = F.col("score") >= quality_classifier.ACCEPTED
    held_out = quality_classifier.is_held_out(F.col("doc_id"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", accepted.cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words, those that benchmark items cover, and which items these are."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(documents, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", decontamination.hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    packed = packing.packed_documents(read_table(spark, folder, "documents"), packing.default_vocabulary())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return vector_search.top_scores(read_table(spark, folder, "embeddings"))


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat a passage of an earlier one, and a digest of the rest."""
    kept = substring_dedup.drop_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", _sha256("text").alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages, written to archives of WARC records and read back from there."""
    archives = new_run_folder(spark, "archives")
    pages = warc_archive.with_revisits(read_table(spark, folder, "pages"))
    warc_archive.write_archives(pages, archives, UNKNOWN_DATE)
    return warc_archive.read_archives(spark, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and slot, in shards that hold all sources in proportion and differ
    by one row at most."""
    text = F.coalesce(F.encode("text", "utf-8"), F.lit(b""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", "source", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = sharding.interleave(rows, "source", ["doc_id", "text_crc32"], SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document are boilerplate that others repeat, and a digest of the rest."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text but for white space, and which of them stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def source_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How far the words of each source are from those of other sources in its language, and
    which words set it apart."""
    return source_divergence.source_divergence(read_table(spark, folder, "documents"))
