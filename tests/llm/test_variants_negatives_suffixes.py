"""Spelling variants, hard negatives and repeated byte passages against brute force on made-up rows."""

import random
from collections import Counter

import numpy as np
import pytest

from tidewatch.llm import hard_negatives, spelling_variants, suffix_dedup


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_each_word_gets_its_most_frequent_near_word(spark):
    rng = random.Random(1)
    words = [w for _ in range(700) for w in ["".join(rng.choices("abé", k=rng.randrange(3, 8)))] * rng.randrange(1, 9)]
    words += [None, "", *["x" * 3000] * 4, *["x" * 3001] * 9]
    rows = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    got = {r.word: r for r in spelling_variants.spelling_variants(rows).collect()}
    n = {w: c for w, c in Counter(words).items() if w and len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b and n[b] >= 2 * n[w] else None for w, b in best.items()}
    assert set(got) == set(n)
    for word, row in got.items():
        root = word
        while form[root]:
            root = form[root]
        assert (row.form, row.root, row.n, row.n_near, row.form_n) == (form[word], root, n[word], len(near[word]), n.get(form[word]))


def test_crowded_branches_are_cut_without_losing_near_words(spark, monkeypatch):
    words = [(a + b + c + "xyz",) for a in "abcde" for b in "abcde" for c in "abcde" for _ in range(3)]
    rows = spark.createDataFrame(words, "word string")
    monkeypatch.setattr(spelling_variants, "BRANCH_WORDS", 7)
    assert {r.n_near for r in spelling_variants.spelling_variants(rows).collect()} == {12}


def test_letter_runs_take_latin_letters_only(spark):
    rows = spark.createDataFrame([(1, "Ærø ÆRØSKØ x1Hello2 Éclair's"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spelling_variants.letter_runs(rows).collect()] == ["ÆrØskØ", "hello", "Éclair"]


def brute_negatives(rows, every):
    whole = {v: (label, np.floor(256 * np.array(e))) for v, label, e in rows if None not in (v, label, e) and all(x is not None and np.isfinite(x) for x in e)}

    def ranked(anchor, keep):
        score = {v: int(whole[v][1] @ whole[anchor][1]) for v in whole if v != anchor and keep(whole[v][0] == whole[anchor][0])}
        return sorted(score.items(), key=lambda p: (-p[1], p[0]))

    for anchor in (v for v in whole if v % every == 0):
        for positive, best in ranked(anchor, bool)[:5]:
            fitting = [(v, s) for v, s in ranked(anchor, lambda same: not same) if 30 * best <= 100 * s <= 90 * best]
            yield from ((anchor, positive, k + 1, v, best, s) for k, (v, s) in enumerate(fitting[:10]))


def test_hard_negatives_equal_all_products(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(k, int(rng.integers(3)), (centres[k % 6] + rng.normal(size=8) * 0.4).tolist()) for k in range(400)]
    rows += [(400 + k, k % 2, rows[7][2]) for k in range(40)]  # ties
    rows += [(500, None, [1.0] * 8), (501, 1, None), (502, 1, [1.0, None] * 4), (503, 1, [float("nan")] * 8), (504, 1, [float("inf")] * 8), (510, 1, [0.0] * 8)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label int, embedding array<double>, rank int")
    got = hard_negatives.mine_hard_negatives(table, anchor_every=10).collect()
    assert sorted(map(tuple, got)) == sorted(brute_negatives(rows, 10))
    assert hard_negatives.mine_hard_negatives(table.where("false")).collect() == []


def test_very_large_components_are_scored_exactly(spark):
    rows = [(0, 1, [1e6, 3.0]), (1, 1, [1e6, 2.0]), (2, 2, [7e5, 1.0]), (3, 2, [1e30, 1.0])]
    (got,) = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")).collect()
    assert tuple(got) == (0, 1, 1, 2, 65536 * (10**12 + 6), 65536 * (7 * 10**11 + 3))


def brute_bytes(texts, width):
    seen = set()
    for text in texts:
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - width + 1):
            if data[k : k + width] in seen:
                gone[k : k + width] = [True] * width
            seen.add(data[k : k + width])
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        yield len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)


@pytest.mark.parametrize("width, anchor", [(12, 5), (8, 8), (21, 6)])
def test_later_copies_of_bytes_go(spark, width, anchor):
    rng = random.Random(width)
    texts = ["".join(rng.choices(["ab", "é", "cat ", "a", "\0", "zz", "中"], k=rng.randrange(60))) for _ in range(200)]
    texts += [None, "", "a" * 500, "a" * 7]
    rows = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, start int").repartition(5)
    got = suffix_dedup.remove_repeated_bytes(rows, width, anchor).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got] == list(brute_bytes(texts, width))


def test_crowded_anchors_and_small_arrays_change_nothing(spark, monkeypatch):
    rng = random.Random(8)
    texts = [f"{rng.random()} the same line in all of them, {rng.randrange(3)} or nearly so {rng.random()}" for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    monkeypatch.setattr(suffix_dedup, "CROWDED", 20)
    monkeypatch.setattr(suffix_dedup, "COUNTED", 1)
    got = suffix_dedup.remove_repeated_bytes(rows, 24, 8).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got] == list(brute_bytes(texts, 24))


def test_suffix_order_is_that_of_the_bytes():
    text = np.frombuffer(b"banana bandana " * 3 + b"\0\0an", dtype=np.uint8)
    order, rank = suffix_dedup.suffix_order(text, 9)
    keys = [text[k : k + 9].tobytes().ljust(9, b"\0") for k in range(len(text))]
    assert order.tolist() == sorted(range(len(text)), key=lambda k: (keys[k], k))
    assert rank.tolist() == [sorted(set(keys)).index(k) for k in keys]
