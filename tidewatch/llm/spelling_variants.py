"""Grouping of spelling variants: each word with the more frequent word it is probably a slip of.

Two words are near if one inserted, deleted or replaced letter turns one into the other. Letters are
dealt into groups; the number of letters of each group, one group after the other, is a word's path in
a trie. One edit adds at most one letter to a group and takes at most one from another. A depth-first
search for the words near a given one may therefore leave its path once upwards and once downwards, and
only the words on the leaves it reaches are compared letter by letter.

The trie is cut at its upper levels: every branch is built and searched in a task of its own, and each
word is sent to the few branches that its search can enter. Branches with many words are cut further.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.sections import sections
from tidewatch.llm.words import Words
from tidewatch.plans.session import checkpoint

LEAST_LETTERS = 5
LEAST_COUNT = 3
#: Letters fall into this many groups, by their code point.
GROUPS = 12
#: Levels at which the trie is cut; counts from CUT_COUNT on share a branch there.
CUT_LEVELS = 3
CUT_COUNT = 3
#: Words of a branch beyond which it is cut further.
BRANCH_WORDS = 100_000

_LETTERS = "[A-Za-zÀ-ÿ]"
_BRANCHES = (CUT_COUNT + 1) ** CUT_LEVELS


class _Spelled:
    """The letters of some words, and how many each has of every group."""

    def __init__(self, words: pa.Array):
        parts = [w.encode("utf-32-le") for w in words.to_pylist()]
        self.letters = np.frombuffer(b"".join(parts), dtype="<u4")
        self.size = np.array([len(p) // 4 for p in parts], dtype=np.int64)
        self.start = np.cumsum(self.size) - self.size
        owner = np.repeat(np.arange(len(parts)), self.size)
        ends = self.start + self.size - 1
        self.head, self.tail = ((self.letters[i].astype(np.int64) << 32) | self.letters[j] for i, j in ((self.start, np.minimum(self.start + 1, ends)), (np.maximum(ends - 1, self.start), ends)))
        self.counts = np.bincount(owner * GROUPS + self.letters % GROUPS, minlength=len(parts) * GROUPS).reshape(-1, GROUPS)


class _Trie:
    """Words by the number of letters that they have of each group."""

    def __init__(self, counts: np.ndarray):
        self.words = np.lexsort(counts.T[::-1])
        self.levels, node = [], np.zeros(len(counts), np.int64)
        for level in range(GROUPS):
            children = (node << 32) + counts[self.words, level]
            new = np.concatenate([[True], children[1:] != children[:-1]])
            self.levels.append(children[new])
            node = np.cumsum(new) - 1
        self.first = np.append(np.flatnonzero(new), len(counts))

    def search(self, counts: np.ndarray, rows: np.ndarray, nodes: np.ndarray, level: int = 0, surplus: int = 1, deficit: int = 1):
        """Leaves that words (``rows`` of ``counts``) reach from ``nodes`` with what is left to spend."""
        if level == GROUPS:
            yield rows, nodes
            return
        children = self.levels[level]
        for change, more, fewer in ((0, surplus, deficit), (1, surplus - 1, deficit), (-1, surplus, deficit - 1)):
            if more < 0 or fewer < 0:
                continue
            wanted = (nodes << 32) + counts[rows, level] + change
            at = np.minimum(np.searchsorted(children, wanted), len(children) - 1)
            found = children[at] == wanted
            if found.any():
                yield from self.search(counts, rows[found], at[found], level + 1, more, fewer)

    def near(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row of ``counts``, word of the trie) that may be one edit apart."""
        everything = np.arange(len(counts))
        rows, leaves = zip(*self.search(counts, everything, np.zeros(len(counts), np.int64)), (everything[:0],) * 2)
        rows, leaves = np.concatenate(rows), np.concatenate(leaves)
        size = self.first[leaves + 1] - self.first[leaves]
        inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        return np.repeat(rows, size), self.words[np.repeat(self.first[leaves], size) + inside]


def _one_edit_apart(a: _Spelled, i: np.ndarray, b: _Spelled, j: np.ndarray) -> np.ndarray:
    """Whether exactly one edit lies between words ``i`` of ``a`` and words ``j`` of ``b``."""
    letters = np.concatenate([a.letters, b.letters])
    start = np.stack([a.start[i], b.start[j] + len(a.letters)])
    size = np.stack([a.size[i], b.size[j]])
    flip = size[0] > size[1]
    start[:, flip], size[:, flip] = start[::-1, flip], size[::-1, flip]
    apart = np.zeros(len(i), dtype=bool)
    for length in np.unique(size[0]):
        group, column = np.flatnonzero(size[0] == length), np.arange(length)
        step = max(1, 2_000_000 // int(length))
        for k in range(0, len(group), step):
            pairs = group[k : k + step]
            short, long = (letters[start[side, pairs][:, None] + column] for side in (0, 1))
            differ = short != long
            # With a letter put in before the first difference, the rest must agree.
            first = np.where(differ.any(axis=1), differ.argmax(axis=1), length)
            shifted = short != letters[np.minimum(start[1, pairs][:, None] + column + 1, len(letters) - 1)]
            put_in = ~(shifted & (column >= first[:, None])).any(axis=1)
            apart[pairs] = np.where(size[1, pairs] == length, differ.sum(axis=1) == 1, put_in & (size[1, pairs] == length + 1))
    return apart


def _branch(counts: np.ndarray) -> np.ndarray:
    levels = np.minimum(counts[:, :CUT_LEVELS], CUT_COUNT)
    return levels @ (CUT_COUNT + 1) ** np.arange(CUT_LEVELS)


def _branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(_branch(_Spelled(batch.column("word")).counts))], names=["branch"])


def _placed(parts: np.ndarray):
    """Map function: each word once for the branch it stands in, and once for each one it searches."""
    same = np.zeros(CUT_LEVELS, np.int64)
    steps = np.eye(CUT_LEVELS, dtype=np.int64)
    moves = [same, *steps, *-steps, *(a - b for a in steps for b in steps if (a != b).any())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            counts = _Spelled(batch.column("word")).counts
            home = _branch(counts)
            spread = (Words(batch.column("word"), np.ones(256, dtype=bool)).hashes() % parts[home].astype(np.uint64)).astype(np.int64)
            rows, branch = [np.arange(len(home))], [home + _BRANCHES * spread]
            moved = np.stack([_branch(counts[:, :CUT_LEVELS] + m) for m in moves], axis=1)
            valid = np.stack([(counts[:, :CUT_LEVELS] + m >= 0).all(axis=1) for m in moves], axis=1)
            reached = np.unique((np.arange(len(home))[:, None] * _BRANCHES + moved)[valid])
            row, target = reached // _BRANCHES, reached % _BRANCHES
            for part in range(parts.max()):
                enter = parts[target] > part
                rows.append(row[enter])
                branch.append(target[enter] + _BRANCHES * part)
            searches = np.repeat([False, True], [len(home), sum(map(len, rows[1:]))])
            at = np.concatenate(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(branch)), pa.array(searches), batch.column("word").take(pa.array(at)), batch.column("n").take(pa.array(at))],
                names=["branch", "searches", "word", "n"],
            )

    return run


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each searching word, the number of near words in its branch and the most frequent one.

    Rows come sorted by branch, the words of the trie before those that search it.
    """
    held, branch, trie = [], None, None
    for here, searches, part in sections(batches, "branch", "searches"):
        if here != branch:
            held, branch, trie = [], here, None
        if not searches:
            held.append(part)
            continue
        if not held:
            continue
        if trie is None:
            words = pa.concat_batches(held)
            spelled, count = _Spelled(words.column("word")), np.asarray(words.column("n"))
            trie = _Trie(spelled.counts)
        asked = _Spelled(part.column("word"))
        row, word = trie.near(asked.counts)
        # One edit in a word of four letters or more leaves its first two or its last two as they are.
        maybe = (asked.head[row] == spelled.head[word]) | (asked.tail[row] == spelled.tail[word]) | (asked.size[row] < 4) | (spelled.size[word] < 4)
        row, word = row[maybe], word[maybe]
        near = _one_edit_apart(asked, row, spelled, word)
        row, word = row[near], word[near]
        # Words of the trie stand in code-point order.
        order = np.lexsort([word, -count[word], row])
        row, word = row[order], word[order]
        first = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]])) if len(row) else row
        yield pa.RecordBatch.from_arrays(
            [
                part.column("word").take(pa.array(row[first])), pa.array(np.diff(np.append(first, len(row)))),
                words.column("word").take(pa.array(word[first])), pa.array(count[word[first]]),
            ],
            names=["word", "n_near", "near", "near_n"],
        )


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that following forms leads to, for each word that has one.

    Every round doubles the steps taken. A form is at least twice as frequent, so chains are short.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = checkpoint(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        reached = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            return reached


def letter_runs(documents: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """doc_id and word of every run of at least ``least_letters`` Latin letters in ``text``, with A to Z
    in lower case.

    A null or empty text has none; each occurrence is a row.
    """
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return documents.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(f"{_LETTERS}{{{least_letters},}}"), F.lit(0))).alias("word"))


def spelling_variants(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Each distinct word with the word it is probably a variant of.

    ``words`` needs a column word, one row per occurrence; other columns are ignored and nulls left
    out. Words of fewer than ``least_letters`` letters or ``least_count`` occurrences take no part.
    Returns word; form, its near word of most occurrences if that has at least twice as many (equal
    ones: first in code-point order), else null; root, where following forms ends; n, the
    occurrences; n_near, the number of near words; form_n, those of the form.
    """
    known = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    known = checkpoint(known.where(F.col("n") >= least_count))
    parts = np.ones(_BRANCHES, np.int64)
    for row in known.select("word").mapInArrow(_branches, "branch long").groupBy("branch").count().collect():
        parts[row["branch"]] = -(-row["count"] // BRANCH_WORDS)
    found = (
        known.mapInArrow(_placed(parts), "branch long, searches boolean, word string, n long")
        .repartition("branch").sortWithinPartitions("branch", "searches", "word")
        .mapInArrow(_search, "word string, n_near long, near string, near_n long")
        .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    )
    frequent = -F.col("best.less") >= 2 * F.col("n")
    judged = checkpoint(known.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n"),
    ))
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
