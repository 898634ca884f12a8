"""The corpus pipeline over the small tables: every stage keeps the columns and does its part."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tripmart.llm import decontamination, packing, simhash_dedup


def test_stages_hand_on_documents(spark, data_root):
    for scale in ("sf0.01", "odd"):
        folder = os.path.join(data_root, scale)
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        columns, rows = docs.columns, docs.count()
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, folder).cache()
            assert docs.columns == columns
            assert 0 < docs.count() <= rows, name
            rows = docs.count()
        groups = simhash_dedup.near_duplicates(docs)
        assert groups.where("doc_id is not null and doc_id != component_id").count() == 0
        benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
        assert decontamination.find_contamination(docs, benchmark).where(decontamination.is_contaminated()).count() == 0
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
        assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
        assert packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 2048
        texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
        ids: dict[int, bytes] = {}
        for piece in packed.orderBy("start").collect():
            ids[piece.doc_id] = ids.get(piece.doc_id, b"") + bytes(piece.ids)
        tokenizer = Tokenizer.from_file(f"{packing.default_vocabulary()}.json")
        assert all(tokenizer.decode(np.frombuffer(i, "<u4")[:-1].tolist()) == (texts[d] or "") for d, i in ids.items())


def test_clashing_columns_come_through_every_filter(spark, sf0001):
    # Names that the operators use themselves, as extra columns of the documents.
    taken = ["fingerprint", "_id", "_print", "component_id", "score", "measures", "n_words", "spans", "items", "_encoded",
             "n_lines", "n_dropped", "_of", "_dropped", "shard", "length", "start"]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    docs = docs.select("*", *[F.concat_ws("/", F.lit(name), "doc_id").alias(name) for name in taken])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns, name
        wrong = [F.col(c) != F.concat_ws("/", F.lit(c), "doc_id") for c in taken]
        assert kept.count() and kept.where(F.greatest(*wrong)).count() == 0, name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).count() >= docs.count()
