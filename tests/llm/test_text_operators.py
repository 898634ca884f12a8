"""Text operators against plain Python versions of the same rules, over small invented texts
with nulls, empty and repeated rows, and columns whose names the operators use themselves."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
import xxhash

from tripmart.llm import decontamination, line_dedup, simhash_dedup, substring_dedup

SCHEMA = "doc_id long, text string, fingerprint string, n_words string, spans string, score string, n_lines string"


def frame(spark, rows):
    """Documents with further columns that clash with what operators add."""
    return spark.createDataFrame([(i, t, "f", "w", "s", "q", "l") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Invented word salad with copies, edited copies, shared passages and lines, and odd rows."""
    rng = random.Random(7)
    words = [f"{a}{b}" for a in ("ka", "Lo", "mi", "é", "9") for b in ("ra", "ne", "TU", "ß", "x-y")]
    passage = " ".join(rng.choices(words, k=40))
    line = "This line of boilerplate stands in many of the documents."
    rows: list[tuple[int | None, str | None]] = []
    for i in range(60):
        text = " ".join(rng.choices(words, k=rng.choice((3, 12, 13, 60, 200))))
        if i % 4 == 0:
            text += "\n" + passage[i % 7 :]
        if i % 5 == 0:
            text = f"  {line.upper() if i % 2 else line}\t\n{text}\n{line}"
        rows.append((i * 3, text))
    rows += [(200 + i, rows[7][1]) for i in range(5)]
    rows += [(300 + i, f"{rows[9][1]} end{i}") for i in range(5)]
    rows += [(400, None), (401, ""), (402, " \n\t "), (None, rows[3][1]), (403, "x" * 5000), (404, "a " * 3000)]
    return rows


LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def test_fingerprints_and_groups_match_brute_force(spark, texts):
    def simhash(text: str | None) -> int:
        words = (text or "").translate(LOWER).encode().split()
        if not words:
            return 0
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = [simhash(text) for _, text in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(g for g, q in zip(group, prints) if (p ^ q).bit_count() <= 3) for p in prints]
    smallest = {g: min((i for (i, _), h in zip(texts, group) if h == g and i is not None), default=None) for g in group}
    want = sorted((str(i), f"{p:016x}", smallest[g]) for (i, _), p, g in zip(texts, prints, group))
    got = simhash_dedup.near_duplicates(frame(spark, texts)).collect()
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in got) == want

    kept = simhash_dedup.drop_near_duplicates(frame(spark, [*texts, texts[0]]))
    assert kept.columns == frame(spark, []).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(smallest.values()))


def test_links_connect_a_dense_group_without_all_pairs():
    import numpy as np

    centre = 0x0123456789ABCDEF
    prints = np.array([centre ^ (1 << a) ^ (1 << b) for a in range(40) for b in range(a)], np.uint64)
    a, b = simhash_dedup.connecting_pairs(np.zeros(len(prints), np.int64), prints, 3)
    assert len(a) == len(prints) - 1
    linked = {0}
    for _ in range(len(prints)):
        linked |= {y for x, y in zip(a.tolist(), b.tolist()) if x in linked} | {x for x, y in zip(a.tolist(), b.tolist()) if y in linked}
        if len(linked) == len(prints):
            break
    assert len(linked) == len(prints)


def test_repeated_passages_match_brute_force(spark, texts):
    first: dict[tuple, int] = {}
    for i, text in texts:
        words = (text or "").encode().split()
        for at in range(len(words) - 12):
            if i is not None:
                window = tuple(words[at : at + 13])
                first[window] = min(first.get(window, i), i)
    want = []
    for i, text in texts:
        words, gone = (text or "").encode().split(), set()
        for at in range(len(words) - 12):
            if i is not None and first[tuple(words[at : at + 13])] < i:
                gone.update(range(at, at + 13))
        kept = b" ".join(w for at, w in enumerate(words) if at not in gone).decode()
        want.append((str(i), kept, len(words), len(gone)))
    got = substring_dedup.drop_repeated_passages(frame(spark, texts)).collect()
    assert sorted((str(r.doc_id), r.text, r.n_words, r.n_removed) for r in got) == sorted(want)
    assert sum(n for *_, n in want) > 200


def test_passages_shared_between_many_small_tasks(spark):
    """Invented passages meet in tasks that hold several groups; rows that share a doc_id are cut each by its own text."""
    rng = random.Random(1)
    words = [f"w{i}" for i in range(3000)]
    passages = [rng.choices(words, k=40) for _ in range(12)]
    rows = []
    for i in range(400):
        text: list[str] = []
        while len(text) < 60:
            start = rng.randrange(40)
            text += rng.choice(passages)[start : start + rng.randint(5, 40)] + rng.choices(words, k=rng.randint(1, 25))
        rows.append((i * 2 // 3, text))
    first: dict[tuple[str, ...], int] = {}
    for doc, text in rows:
        for i in range(len(text) - 12):
            first.setdefault(tuple(text[i : i + 13]), doc)
    want = []
    for doc, text in rows:
        gone = {i + k for i in range(len(text) - 12) if first[tuple(text[i : i + 13])] < doc for k in range(13)}
        want.append((doc, " ".join(w for i, w in enumerate(text) if i not in gone), len(text), len(gone)))
    documents = spark.createDataFrame([(doc, " ".join(text)) for doc, text in rows], "doc_id long, text string").repartition(7)
    assert sorted(map(tuple, substring_dedup.drop_repeated_passages(documents).collect())) == sorted(want)


@pytest.mark.parametrize("batches", [1, 4, 7])
def test_repeated_lines_match_brute_force(spark, texts, batches):
    def key(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    holders = defaultdict(list)
    for i, text in texts:
        for line in {key(x) for x in (text or "").split("\n")}:
            holders[line].append(-1 if i is None else i)
    want = []
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == (-1 if i is None else i)]
        want.append((str(i), None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    result = line_dedup.drop_repeated_lines(frame(spark, texts), batches)
    got = [(str(r.doc_id), r.text, r.n_lines, r.n_dropped) for r in result.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(n for *_, n in want) > 10


def test_each_batch_of_lines_is_looked_up_in_the_runs(spark):
    runs = line_dedup.LineRuns(runs_a_level=3)
    for batch in ([(b"a", 7), (b"a", 3), (b"b", None)], [(b"a", 5), (b"b", 2), (b"c", 1)]):
        runs.add(spark.createDataFrame(batch, "line binary, doc_id long"))
    newest = [(bytes(r.line), r.documents, r.last_id) for r in runs.levels[0][-1].collect()]
    assert sorted(newest) == [(b"a", 3, 7), (b"b", 2, 2), (b"c", 1, 1)]


def test_later_documents_are_checked_against_stored_lines(spark, tmp_path):
    line, other = "This line stands in earlier and in later documents.", "This line stands in later documents only, and in few."
    runs = line_dedup.LineRuns()
    first = line_dedup.drop_repeated_lines(frame(spark, [(i, line) for i in (1, 2, 3, 50)]), runs=runs)
    assert {r.n_dropped for r in first.collect()} == {0}
    runs.known().write.parquet(f"{tmp_path}/lines")
    stored = line_dedup.LineRuns(stored=spark.read.parquet(f"{tmp_path}/lines"))
    for known in (runs, stored):
        later = line_dedup.drop_repeated_lines(frame(spark, [(4, f"{line}\n{other}"), (60, line), (5, other)]), runs=known)
        assert sorted((r.doc_id, r.text) for r in later.collect()) == [(4, other), (5, other), (60, line)]
        assert {(r.documents, r.last_id) for r in known.known().collect()} == {(6, 60), (2, 5)}


def test_contamination_matches_brute_force(spark, texts, monkeypatch):
    items = [(1, " ".join(texts[0][1].split()[4:30])), (2, "Two words"), (3, None), (4, ""), (None, "9ra, Lone! xxx"), (5, "Two words")]
    documents = [*texts, (500, "it has two WORDS, yes"), (501, "9RA lone XXX " + "and " * 80)]

    def words(text: str | None) -> list[bytes]:
        return decontamination.WORD.findall((text or "").translate(LOWER).encode())

    windows = defaultdict(set)
    for item, text in items:
        found = words(text)
        size = min(13, len(found))
        for at in range(len(found) - size + 1 if found else 0):
            windows[tuple(found[at : at + size])].add("" if item is None else str(item))
    want = []
    for i, text in documents:
        found, hit, of = words(text), set(), set()
        for window, holders in windows.items():
            for at in range(len(found) - len(window) + 1):
                if tuple(found[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    of |= holders
        want.append((str(i), len(found), len(hit), sorted(of), bool(hit) and 20 * len(hit) >= len(found)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for windows_a_pass in (1000, 5):  # one pass, and many
        monkeypatch.setattr(decontamination, "WINDOWS_A_PASS", windows_a_pass)
        found = decontamination.find_contamination(frame(spark, documents), benchmark)
        rows = found.select("doc_id", "n_words", decontamination.hit_words(), "items", decontamination.is_contaminated()).collect()
        assert sorted((str(r[0]), r[1], r[2], list(r[3]), r[4]) for r in rows) == sorted(want)
    kept = decontamination.drop_contaminated(frame(spark, documents), benchmark)
    assert kept.columns == frame(spark, []).columns
    assert kept.count() == sum(not bad for *_, bad in want)


def test_empty_tables(spark):
    empty = frame(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert simhash_dedup.near_duplicates(empty).count() == 0
    assert substring_dedup.drop_repeated_passages(empty).count() == 0
    assert line_dedup.drop_repeated_lines(empty).count() == 0
    assert decontamination.drop_contaminated(empty, benchmark).count() == 0
    assert decontamination.drop_contaminated(frame(spark, [(1, "a b")]), benchmark).count() == 1
