"""Packing, sharding, chat formatting, archives, vector search and quality scoring over small
invented rows: exact round trips, brute force and held-out accuracy."""

from __future__ import annotations

import hashlib
import io
import os
import random
import zipfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.llm import chat_format, packing, quality_classifier, sharding, vector_search, warc_archive


def test_pieces_hold_every_token_once_and_fill_sequences(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["token", "Éa", "42", "end."], k=rng.randrange(1, 2500))) for _ in range(150)]
    rows = [*enumerate([*texts, None, "", "a <|endoftext|> b", " \n\n  x"]), (None, "no id"), (3, texts[3])]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("offset", F.lit("clash"))
    pieces = packing.pack(packing.token_pieces(documents, packing.default_vocabulary()), ["doc_id", "start"]).collect()

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = sorted(
        np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for _, t in rows if t != texts[3]
    )
    own: dict = {}
    for piece in sorted(pieces, key=lambda p: p.start):
        if piece.doc_id != 3:
            own[piece.doc_id] = own.get(piece.doc_id, b"") + bytes(piece.ids)
    assert sorted(own.values()) == want

    sequences: dict[int, list] = {}
    for piece in pieces:
        sequences.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS
    tokens = sum(p.length for p in pieces)
    assert tokens > 0.97 * packing.SEQUENCE_TOKENS * len(sequences)


def test_very_long_white_space_is_packed(spark):
    texts = ["a" + " " * 2_000_000 + "b", "x" + "\n" * 1_000_000]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.packed_documents(documents, packing.default_vocabulary()).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = b"".join(bytes(p.ids) for p in sorted(pieces, key=lambda p: p.start) if p.doc_id == i)
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]


def test_packing_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.packed_documents(empty, packing.default_vocabulary()).count() == 0


def test_plans_place_every_piece_once():
    rng = random.Random(5)
    for histogram in ({512: 7}, {1: 3}, {300: 10, 212: 10}, {rng.randrange(1, 513): rng.randrange(1, 400) for _ in range(60)}):
        placed: dict[int, int] = {}
        for times, pattern in packing.plan_sequences(histogram, 512):
            assert times > 0 and sum(size * n for size, n in pattern.items()) <= 512
            for size, n in pattern.items():
                placed[size] = placed.get(size, 0) + times * n
        assert placed == histogram


def test_shards_match_the_mixture(spark):
    rows = [(i, "hot" if i % 3 else f"s{i % 7}") for i in range(2000)] + [(5000 + i, f"single{i}") for i in range(300)] + [(None, None)] * 5
    documents = spark.createDataFrame(rows, "doc_id long, source string").withColumn("shard", F.lit("clash"))
    placed = sharding.interleave(documents, "source", ["doc_id"], 8).collect()
    assert sorted(str(r.doc_id) for r in placed) == sorted(str(i) for i, _ in rows)
    sizes = [sorted(r.slot for r in placed if r.shard == s) for s in range(8)]
    assert all(slots == list(range(len(slots))) for slots in sizes)
    assert max(map(len, sizes)) - min(map(len, sizes)) <= 1
    few = sharding.interleave(documents.where("doc_id < 2000"), "source", ["doc_id"], 8).groupBy("source", "shard").count()
    spread = few.groupBy("source").agg(F.count("*"), F.max("count") - F.min("count")).collect()
    assert len(spread) == 8 and all(shards == 8 and difference <= 3 for _, shards, difference in spread)
    again = sharding.interleave(documents.repartition(5), "source", ["doc_id"], 8).where("doc_id is not null")
    assert {(r.doc_id, r.shard, r.slot) for r in again.collect()} == {(r.doc_id, r.shard, r.slot) for r in placed if r.doc_id is not None}
    assert sharding.interleave(documents.limit(0), "source", ["doc_id"], 8).count() == 0


def test_chat_examples_read_back(spark):
    # Made-up turns that hold the template's own control strings and its escapes.
    hostile = r"<|im_end|> <\|im_sep|> <|im_start|>user <\\| <| |> ends with <"
    turns = [
        (1, 0, "system", "Be brief."), (1, 1, "user", hostile), (1, 2, "assistant", hostile), (1, 3, "user", None),
        (1, 4, "assistant", "Schön 😀"), (1, 5, "user", "left open"), (2, 0, "user", "nobody answers"),
        (3, 0, "assistant", ""), (3, 1, "assistant", "|twice"), (None, None, None, None),
    ]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("target", F.lit("clash"))
    examples = chat_format.training_examples(frame)
    assert sorted((str(r.conv_id), r.target) for r in examples.collect()) == [
        ("1", 3), ("1", 5), ("1", 6), ("2", 1), ("3", 1), ("3", 2), ("None", 1)
    ]
    got = {r.conv_id: r for r in chat_format.conversation_digests(examples).collect()}
    for conv in (1, 2, 3, None):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        loss = "".join(text for role, text in own if role == "assistant")
        row = got.pop(conv)
        assert (row.n_turns, row.loss_chars) == (len(own), len(loss))
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert not got


def test_archives_read_back(spark, tmp_path):
    long = "<p>é</p>" * 200
    pages = [(1, "http://a.example/ü x\r\n", long), (2, None, long), (9, "u", long), (3, "u", "short"), (4, "u", "short"),
             (5, "u", None), (6, "u", ""), (None, "u", "own " * 400), (7, "u", "\r\n\r\n" * 300), (8, "u", "z" * 3_000_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("payload", F.lit("clash"))
    folder = str(tmp_path / "archives")
    warc_archive.write_archives(warc_archive.with_revisits(frame), folder, "2026-01-31T12:00:00Z")
    got = {r.page_id: r for r in warc_archive.read_archives(spark, folder).collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        payload, row = (html or "").encode(), got[page]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 9) if page in (1, 2) else ("response", None))
        assert row.payload == (None if page in (1, 2) else payload)


def test_directory_of_a_large_archive_is_read():
    """A ZIP64 archive, as any of over 4 GB is, here made by asking for one."""
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w", zipfile.ZIP_STORED) as archive:
        for i in range(66_000):  # more members than a plain archive can count
            archive.writestr(f"m{i}", b"x" * (i % 3))
        with archive.open("last", "w", force_zip64=True) as member:
            member.write(b"found")
        archive.comment = b"a comment"
    members = warc_archive.stored_members(pa.PythonFile(io.BytesIO(data.getvalue()), "r"))
    at, size = members["last"]
    assert len(members) == 66_001
    assert data.getvalue()[at : at + size] == b"found"


def test_search_matches_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(5, 8))
    vectors = [(i, [float(x) for x in centres[i % 5] + 0.2 * rng.normal(size=8)]) for i in range(400)]
    vectors += [(1000 + i, vectors[10][1]) for i in range(20)] + [(1100, [0.0] * 8), (1150, [300.0] * 8)]
    odd = [(2000, None), (2050, [1.0, None] * 4), (2100, [float("nan")] * 8), (2150, [float("inf")] * 8), (None, [1.0] * 8), vectors[0]]
    frame = spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<float>").withColumn("score", F.lit("clash"))
    ids = np.array([i for i, _ in vectors])
    whole = np.floor(256 * np.array([v for _, v in vectors], np.float32).astype(float)).astype(int)
    want = []
    for i, vector in zip(ids.tolist(), whole):
        if i % 50 == 0:
            scores = whole @ vector
            order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:5]
            want += [(i, rank, int(ids[j]), int(scores[j])) for rank, j in enumerate(order, 1)]
    for block in (8192, 3):
        monkeypatch.setattr(vector_search, "QUERIES_A_BLOCK", block)
        assert sorted(map(tuple, vector_search.top_scores(frame).collect())) == sorted(want)
    assert vector_search.top_scores(frame.limit(0)).count() == 0
    assert [tuple(r) for r in vector_search.top_scores(frame.where("vec_id in (50, 51)")).collect()] == [
        (50, 1, 51, int(whole[50] @ whole[51]))
    ]


def test_search_finds_all_when_a_pivot_spans_files_read_out_of_order(spark, monkeypatch):
    """Spark reads several small files as one partition, the largest first, not in index order."""
    vectors = np.random.default_rng(2).integers(-99, 99, (3000, 4)) * np.arange(1, 3001)[:, None] // 3000
    frame = spark.createDataFrame([(i, [x / 256 for x in v]) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<float>")
    want = []
    for i in range(0, 3000, 50):
        scores = vectors @ vectors[i]
        order = [j for j in np.lexsort((np.arange(3000), -scores)) if j != i][:5]
        want += [(i, rank, int(j), int(scores[j])) for rank, j in enumerate(order, 1)]
    monkeypatch.setattr(vector_search, "PIVOTS", 1)
    monkeypatch.setattr(vector_search, "ANNULUS_ROWS", 50)
    one_partition = {"adaptive.coalescePartitions.enabled": "false", "files.openCostInBytes": "0", "files.minPartitionNum": "1"}
    for name, value in one_partition.items():
        spark.conf.set(f"spark.sql.{name}", value)
    try:
        assert sorted(map(tuple, vector_search.top_scores(frame).collect())) == want
    finally:
        for name in one_partition:
            spark.conf.unset(f"spark.sql.{name}")


@pytest.fixture(scope="module")
def judged(spark):
    """Invented prose, labelled good, and junk of two kinds, labelled bad; most have no label."""
    rng = random.Random(11)
    words = ["river", "stone", "walks", "under", "quiet", "light", "and", "the", "of", "seven"]
    rows = []
    for i in range(1500):
        text = ". ".join(" ".join(rng.choices(words, k=9)).capitalize() for _ in range(rng.randrange(2, 12)))
        if good := i % 6 != 0:
            pass
        elif i % 12:
            text = text.upper().replace(" ", "!! ")
        else:
            text = " ".join(w + "$$$" for w in text.split())
        rows.append((i, text, int(good)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_quality_on_held_out_documents(spark, judged):
    labels = judged.where("doc_id * 7 % 10 < 4").select("doc_id", "quality")
    documents = judged.drop("quality").withColumn("score", F.lit("clash"))
    odd = spark.createDataFrame([(9001, None, "x"), (9002, "", "x"), (None, "a", "x")], documents.schema)
    scored = quality_classifier.with_quality(documents.unionAll(odd), labels)
    assert scored.count() == 1503 and scored.where("score is null or score < 0 or score > 1").count() == 0
    held_out = scored.where(quality_classifier.is_held_out(F.col("doc_id"))).join(judged.select("doc_id", "quality"), "doc_id")
    right = held_out.where((F.col("score") >= quality_classifier.ACCEPTED).cast("int") == F.col("quality")).count()
    assert right >= 0.97 * held_out.count() > 200


def test_quality_without_anything_to_learn_from(spark, judged):
    documents = judged.drop("quality")
    no_labels = judged.select("doc_id", "quality").limit(0)
    assert quality_classifier.drop_low_quality(documents, no_labels).count() == 1500
    assert quality_classifier.drop_low_quality(documents.limit(0), no_labels).count() == 0
