"""Operators on document tables against brute force, on small rows built here."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tidewatch.llm import decontamination, exact_dedup, jaccard_join, substring_dedup

BLANK = r"[\x20\x09-\x0D]+"


def texts() -> list[str | None]:
    rng = random.Random(5)
    base = [[rng.choice(["sea", "fog", "Ärm", "buoy", "x1", "tide", "keel", "rope"]) + str(rng.randrange(9)) for _ in range(n)] for n in (3, 8, 40, 90, 200, 4000)]
    out: list[str | None] = [None, "", " \t\n", "one", "ONE", "one  two\nthree", "one two three", "a b c d e", "a b c d e"]
    for words in base:
        for edits in (0, 0, 1, 2, 4, 9):
            copy = list(words)
            for _ in range(edits if len(words) > 20 else 0):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(99)}"
            out.append(" ".join(copy))
    out += [" ".join(base[3] + base[4][50:120]), " ".join(base[4][20:90] + base[2]), "same " * 300]
    return out


@pytest.fixture(scope="module")
def table(spark):
    rows = [(i * 3 % 101, t, "x", 1, 2) for i, t in enumerate(texts())]
    # Columns named like those that the operators make must not disturb them.
    return spark.createDataFrame(rows, "doc_id long, text string, node string, key int, component_id int").repartition(5).cache()


def rows_of(table) -> list[tuple[int, str]]:
    return sorted((r.doc_id, r.text or "") for r in table.select("doc_id", "text").collect())


def test_repeated_passages(table):
    for width in (20, 3):
        got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in substring_dedup.remove_repeated_passages(table, width).collect()}
        seen, want = set(), {}
        for i, text in rows_of(table):
            words = [w for w in re.split(BLANK, text) if w]
            gone = [False] * len(words)
            for k in range(len(words) - width + 1):
                window = tuple(words[k : k + width])
                if window in seen:
                    gone[k : k + width] = [True] * width
                seen.add(window)
            want[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
        assert got == want


def test_similar_groups(table):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(table).collect()}
    sets = {}
    for i, text in rows_of(table):
        words = [w for w in re.split(BLANK, re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    least = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    least[a] = least[b] = min(least[a], least[b])
    assert got == {i: (len(s), least[i]) for i, s in sets.items()}


def test_exact_copies(table):
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.duplicate_groups(table).collect()}
    groups = defaultdict(list)
    for i, text in rows_of(table):
        groups[re.sub(BLANK, " ", text)].append(i)
    assert got == {i: (ids[0], len(ids), i == ids[0], hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}


def test_overfull_buckets_split(spark):
    entries = spark.range(1000).selectExpr("xxhash64(id) as slot")
    directory = exact_dedup.bucket_directory(entries, capacity=50, bits=8)
    held = entries.selectExpr("shiftrightunsigned(slot, 56) as prefix").join(directory, "prefix").groupBy("depth", "head").count()
    assert held.agg({"count": "max"}).first()[0] <= 50 and held.agg({"count": "sum"}).first()[0] == 1000


@pytest.mark.parametrize("block", [10_000_000, 200])
def test_benchmark_passages(spark, table, block, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", block)
    source = dict(rows_of(table))
    long = sorted(source.values(), key=len)
    items = [(1, " ".join(long[-8].split()[5:40])), (2, "ONE, two; three"), (3, None), (4, ""), (10, " ".join(long[-3].split()[:15]).upper()), (11, "not in there at all")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.items) for r in decontamination.benchmark_passages(table, benchmark).collect()}

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    want = {}
    for i, text in source.items():
        mine, hit, found = words(text), set(), set()
        for item, passage in items:
            other = words(passage)
            n = min(10, len(other))
            windows = {tuple(other[k : k + n]) for k in range(len(other) - n + 1)} if n else set()
            for k in range(len(mine) - n + 1):
                if tuple(mine[k : k + n]) in windows:
                    hit |= {*range(k, k + n)}
                    found.add(str(item))
        want[i] = (len(mine), len(hit), sorted(found))
    assert got == want and any(w[1] for w in want.values())


def test_empty_tables(spark, table):
    none = table.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert substring_dedup.remove_repeated_passages(none).count() == 0
    assert jaccard_join.similar_groups(none).count() == 0
    assert exact_dedup.duplicate_groups(none).count() == 0
    assert decontamination.benchmark_passages(none, benchmark).count() == 0
    assert decontamination.benchmark_passages(table, benchmark).where("n_hit > 0").count() == 0


def test_tile_of_many_short_texts():
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(12)) for _ in range(70_000)]
    texts.append(texts[-1] + " more")
    last = len(texts) - 1
    tile = pa.table({"node": range(len(texts)), "component": [0] * last + [last], "asks": [False] * last + [True], "text": texts})
    assert jaccard_join._links_in_tile(80)(tile).to_pylist() == [{"a": last, "b": last - 1}]


def test_windows_around_a_common_phrase_are_split(spark, monkeypatch):
    rng = random.Random(9)
    phrases = pa.array([f"by{k} our own reporter" for k in range(5000)])
    least = phrases[int(np.argmin(substring_dedup.runs_of(substring_dedup.Words(phrases).hashes(), 4)[::4]))].as_py()
    filler = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(18))
    rows = [(k, f"{filler()} {least} {filler()}") for k in range(4000)]
    rows += [(k + 4000, rows[k][1]) for k in range(0, 4000, 40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(4).cache()
    monkeypatch.setattr(substring_dedup, "BUCKET_WINDOWS", 5000)
    crowded = substring_dedup.crowded_buckets(documents, 20, 4)
    runs = documents.mapInArrow(substring_dedup._travelling(20, 4, crowded), substring_dedup._RUNS)
    assert runs.where("windows is not null").groupBy("bucket").agg({"size": "sum"}).agg({"sum(size)": "max"}).first()[0] < 10_000
    removed = {r.doc_id: r.n_removed for r in substring_dedup.remove_repeated_passages(documents).collect()}
    assert removed == {k: 40 if k >= 4000 else 0 for k, _ in rows}
