"""Exact duplicates, conversation prefixes and source vocabularies against plain Python versions,
over small invented rows with nulls, empty texts, repeated rows and clashing column names."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tripmart.llm import exact_dedup, prefix_trie, source_divergence

SPACE = r"[\x20\x09-\x0D]+"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("text", ["", " ", "\n\t", " a  b\x0b", "a", "a   b\x1c", "\r\n é\x0c"])
def test_white_space_becomes_one_space(text):
    assert exact_dedup.normalised(text.encode()) == re.sub(SPACE, " ", text).encode()


@pytest.mark.parametrize("bucket_bytes", [4000, 1 << 20])
def test_equal_texts_share_the_smallest_document(spark, bucket_bytes):
    """With small buckets most texts don't fit and are partitioned again."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["ka", "lo", "mi"], k=3)) for _ in range(40)] + ["same text"] * 30 + [None, "", " ", "x" * 9000]
    rows = [(i * 3, t.replace(" ", "\n ") if t and i % 2 else t) for i, t in enumerate(texts)]
    rows += [(None, "same text"), (None, "only here"), rows[5], rows[5]]
    docs = spark.createDataFrame([(i, t, -1, "row") for i, t in rows], "doc_id long, text string, keep_id long, row string").repartition(3)
    got = exact_dedup.exact_duplicates(docs, bucket_bytes).collect()
    same = defaultdict(list)
    for i, t in rows:
        same[re.sub(SPACE, " ", t or "")].append(i)
    want = [(i, min((j for j in ids if j is not None), default=None), len(ids), digest(t)) for t, ids in same.items() for i in ids]
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == Counter(want)
    kept = [r for r in got if r.kept]
    assert len(kept) == len(same) and all(r.doc_id == r.keep_id for r in kept)
    assert not exact_dedup.exact_duplicates(docs.limit(0)).collect()


def trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children, sums = defaultdict(list), defaultdict(list), {}
    for c in sorted(conversations):
        for depth in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:depth])].append(c)
    rows = []
    for path in sorted(members, key=len, reverse=True):
        if path:
            children[path[:-1]].append(path)
        below = [sums[child] for child in children[path]]
        saved = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        sums[path] = sum(n for n, _ in below) or 1, saved + sum(s for _, s in below)
        ends = ",".join(str(c) for c in members[path] if len(conversations[c]) == len(path))
        parent = members[path[:-1]][0] if path else None
        rows.append((members[path][0], len(path), parent, len(members[path]), len(children[path]), *sums[path], digest(ends)))
    return rows


@pytest.mark.parametrize("most_slices", [0, 1 << 10])
def test_prefixes_match_a_trie_in_memory(spark, monkeypatch, most_slices):
    """A sketch with one counter a row finds no unshared tail; the result is the same."""
    if not most_slices:
        monkeypatch.setattr(prefix_trie, "sketch_cells", lambda high, low, slices: np.zeros((4, len(high)), np.int64))
    rng = random.Random(5)
    conversations = {7 * c: [(rng.choice(["user", "bot"]), rng.choice(["hi", "né", ""])) for _ in range(rng.randrange(7))] for c in range(-3, 60)}
    conversations |= {1000 + c: [("user", "hello"), ("bot", "again")] for c in range(50)} | {5: [("user", str(i)) for i in range(300)]}
    rows = [(c, i or None, r or None, t or None) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    frame = spark.createDataFrame([(*row, "x") for row in [*rows, (None, 1, "user", "lost")]], "conv_id long, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    assert sorted(map(tuple, prefix_trie.prefix_trie(frame, ids).collect()), key=str) == sorted(trie(conversations), key=str)


def test_no_conversations_have_no_prefixes(spark):
    assert not prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).collect()


def divergence(rows: list[tuple], fewest: int, top: int) -> list[tuple]:
    counts, holders, result = defaultdict(Counter), defaultdict(Counter), []
    lower = {c: c + 32 for c in range(65, 91)}
    for lang, source, text in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        counts[lang or "", source or ""].update(found)
        holders[lang or ""].update(set(found))
    for lang, held in holders.items():
        kept = [t for t, n in held.items() if n >= fewest]
        of = {s: c for (at, s), c in counts.items() if at == lang}

        def share(c: Counter, t: str, kept=kept) -> int:
            return 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept))

        def price(a: Counter, b: Counter, t: str, share=share) -> int:
            return (share(a, t) - share(b, t)) ** 2 // (share(a, t) + share(b, t))

        whole = sum(of.values(), Counter())
        for s, c in of.items():
            pairs = [(-sum(price(c, o, t) for t in kept), item.encode()) for item, o in of.items() if item != s]
            terms = [(-price(c, whole, t), t.encode()) for t in kept if c[t] and share(c, t) > share(whole, t)]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)]
    return result


@pytest.mark.parametrize(("block_bits", "tile"), [(16, 16), (2, 2)])
def test_source_vocabularies_match_brute_force(spark, monkeypatch, block_bits, tile):
    monkeypatch.setattr(source_divergence, "BLOCK_BITS", block_bits)
    monkeypatch.setattr(source_divergence, "TILE_SOURCES", tile)
    rng = random.Random(9)
    words = ["Ka", "lo", "mi", "né", "Éa", "zz", "x-y", "Ωm", "the", "THE"]
    rows = [("en", f"s{i % 7}", " ".join(rng.choices(words[i % 5 :], k=rng.randrange(30)))) for i in range(120)]
    rows += [("fr", s, "un seul") for s in ("a", "b")] + [(None, None, None), (None, "b", "nul"), ("en", "silent", ""), ("en", None, "the 9 lo"), rows[0]]
    frame = spark.createDataFrame([(*r, 0, "x") for r in rows], "lang string, source string, text string, value int, term string").repartition(3)
    got = source_divergence.source_divergence(frame, 4, 3).collect()
    assert sorted(map(tuple, got)) == sorted(divergence(rows, 4, 3))
    assert not source_divergence.source_divergence(frame.limit(0)).collect()


def test_shares_are_exact_for_large_counts():
    counts, total, kept = np.array([0, 3, 10**12, 9 * 10**12]), 9_000_000_000_000, 12345
    want = [1 + 10**9 * (int(n) + 2) // (total + 2 * kept) for n in counts]
    assert source_divergence.shares(counts, total, kept).tolist() == want
