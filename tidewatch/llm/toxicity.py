"""Toxicity of whole texts, from two Kneser-Ney language models.

One model is learned from texts labelled toxic and one from ordinary texts. Both spell words byte by
byte, so a rare or inflected expression is judged by the beginnings and endings it shares with known
ones; where a class has not seen a spelling, both models back off to the same shared counts, and the
expression says nothing either way. A text is scored by the difference of the two log-likelihoods
per word: over the whole text, and over its most telling passage, so that a long text cannot hide an
insult. A logistic curve fitted on labelled texts turns both into a score from 0 to 1.

The class counts come from all labelled texts and the shared counts from all documents. Spark sums
them up by word, then by spelling; only the finished counts are gathered, so what has to be held
grows with the variety of spellings, not with the number of texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.words import ALPHANUMERIC, Words, slices
from tidewatch.operators.joins import broadcast_if_small

ORDER = 7  # bytes of a spelling, the last one included
DISCOUNT = 0.75
PASSAGE_WORDS = 3
#: Texts of each class that the curve is fitted on, at most; it has three parameters.
CURVE_TEXTS = 1500
SIEVE_BITS = 1 << 24
REMEMBERED_WORDS = 2_000_000
#: Counts of a word or spelling: in toxic and ordinary texts apart from those of the curve, then in those of the curve.
_CLASSES = ("toxic", "ordinary", "curve_toxic", "curve_ordinary")


class _Spellings:
    """The distinct words of some texts, each as bytes between a start and an end mark."""

    def __init__(self, words: Words, index: np.ndarray):
        """``index`` picks one occurrence of each word."""
        size = (words.end - words.start)[index] + 2
        self.first = np.concatenate([[0], np.cumsum(size)])
        self.owner = np.repeat(np.arange(len(index)), size)
        self.place = np.arange(self.first[-1]) - self.first[self.owner]
        inner = (self.place > 0) & (self.place < size[self.owner] - 1)
        self.letters = np.where(self.place == 0, 1, 2).astype(np.uint64)
        self.letters[inner] = words.data[(words.start[index][self.owner] + self.place - 1)[inner]]

    def grams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions with at least ``order`` bytes up to them in their word, and those bytes as a number."""
        at = np.flatnonzero(self.place >= order - 1)
        key = np.full(len(at), order, dtype=np.uint64)
        for k in range(order - 1, -1, -1):
            key = (key << np.uint64(8)) | self.letters[at - k]
        return at, key


class _Table:
    """Sums by key, 0 for unknown keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, at = np.unique(keys, return_inverse=True)
        self.values = np.empty((len(self.keys), len(values)), dtype=np.float32)
        for k, v in enumerate(values):
            self.values[:, k] = np.bincount(at, v, len(self.keys))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros((len(keys), self.values.shape[1]), np.float32)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys)[:, None], self.values[at], 0)


class ToxicityModel:
    """Spelling models of two classes and the curve that turns their difference into a score."""

    def __init__(self, keys: np.ndarray, counts: list[np.ndarray]):
        """``counts`` of each spelling: in toxic texts, in ordinary ones, and among distinct words."""
        self.known, self.ratio = np.empty(0, np.uint64), np.empty(0)
        self.weights = np.array([0.0, 0.0, -30.0])
        order = np.argsort(keys)
        self.learned = keys[order], np.array([c[order] for c in counts], dtype=np.float32) if len(keys) else np.empty((3, 0), np.float32)
        self.seen, self.follow = [], []
        if not all(c.any() for c in counts):
            return
        for order in range(1, ORDER + 1):
            part = keys >> np.uint64(8 * order) == order
            self.seen.append(table := _Table(keys[part], [c[part] for c in counts]))
            contexts = (table.keys >> np.uint64(8)) & np.uint64((1 << (8 * (order - 1))) - 1)
            self.follow.append(_Table(contexts, [*table.values.T, *(table.values > 0).T]))

    def __reduce__(self):
        """Only the counts travel to the tasks; sorted keys differ little and pack well."""
        keys, counts = self.learned
        return _unpacked, (zlib.compress(np.diff(keys, prepend=np.uint64(0)).tobytes(), 1), zlib.compress(counts.tobytes(), 1), self.weights)

    def word_scores(self, spelled: _Spellings) -> np.ndarray:
        """Log-likelihood ratio, toxic to ordinary, of each distinct word."""
        shared = np.full(len(spelled.letters), 1 / 256)
        ratio = np.zeros(len(spelled.letters))
        for order in range(1, ORDER + 1):
            at, keys = spelled.grams(order)
            seen = self.seen[order - 1](keys)
            follow = self.follow[order - 1]((keys >> np.uint64(8)) & np.uint64((1 << (8 * (order - 1))) - 1))
            total, kinds, lower = follow[:, :3], follow[:, 3:], shared[at, None]
            p = np.where(total > 0, (np.maximum(seen - DISCOUNT, 0) + DISCOUNT * kinds * lower) / np.maximum(total, 1), lower)
            ratio[at] = np.log(p[:, 0]) - np.log(p[:, 1])
            shared[at] = p[:, 2]
        ratio[spelled.place == 0] = 0
        return np.bincount(spelled.owner, ratio, len(spelled.first) - 1)

    def _ratios(self, words: Words) -> np.ndarray:
        """word_scores of every word in order; those of words met before are remembered."""
        hashes, index, word = np.unique(words.hashes(), return_index=True, return_inverse=True)
        new = ~np.isin(hashes, self.known, assume_unique=True)
        if new.any():
            if len(self.known) > REMEMBERED_WORDS:
                self.known, self.ratio, new = self.known[:0], self.ratio[:0], np.ones(len(hashes), bool)
            known = np.concatenate([self.known, hashes[new]])
            order = np.argsort(known)
            self.known, self.ratio = known[order], np.concatenate([self.ratio, self.word_scores(_Spellings(words, index[new]))])[order]
        return self.ratio[np.searchsorted(self.known, hashes)][word]

    def evidence(self, words: Words) -> np.ndarray:
        """For each text, the ratio per word over the whole text and over its most telling passage."""
        n = len(words.first) - 1
        out = np.zeros((n, 2))
        if len(words) and self.seen:
            score = self._ratios(words)
            size = np.diff(words.first)
            out[:, 0] = np.bincount(words.owner, score, n) / np.maximum(size, 1)
            total = np.concatenate([[0], np.cumsum(score)])
            stop = np.minimum(np.arange(len(words)) + PASSAGE_WORDS, words.first[words.owner + 1])
            passage = (total[stop] - total[:-1]) / PASSAGE_WORDS
            filled = np.flatnonzero(size)
            out[filled, 1] = np.maximum.reduceat(passage, words.first[:-1][filled])
        return out

    def fit(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic regression by Newton steps."""
        x = np.column_stack([evidence, np.ones(len(evidence))])
        weight = np.full(len(x), 1 / len(x))
        self.weights = np.zeros(3)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            slope = x.T @ (weight * (p - toxic)) + 1e-5 * self.weights
            curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-5 * np.eye(3)
            self.weights -= np.linalg.solve(curve, slope)

    def scores(self, texts: pa.Array) -> np.ndarray:
        evidence = self.evidence(Words(texts, ALPHANUMERIC, lower=True))
        return 1 / (1 + np.exp(-np.clip(evidence @ self.weights[:2] + self.weights[2], -30, 30)))


def _unpacked(keys: bytes, counts: bytes, weights: np.ndarray) -> ToxicityModel:
    keys = np.cumsum(np.frombuffer(zlib.decompress(keys), dtype=np.uint64), dtype=np.uint64)
    model = ToxicityModel(keys, list(np.frombuffer(zlib.decompress(counts), dtype=np.float32).reshape(3, -1)))
    model.weights = weights
    return model


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each distinct word of a slice of texts occurs in each class (``kind`` 0 is none)."""
    for batch in slices(batches, "text"):
        words = Words(batch.column("text"), ALPHANUMERIC, lower=True)
        if not len(words):
            continue
        _, index, word = np.unique(words.hashes(), return_index=True, return_inverse=True)
        kind = np.asarray(batch.column("kind"))[words.owner]
        counts = np.bincount(word * 5 + kind, minlength=5 * len(index)).reshape(-1, 5)[:, 1:]
        offsets = np.concatenate([[0], np.cumsum((words.end - words.start)[index])])
        letters = words.data[np.arange(offsets[-1]) + np.repeat(words.start[index] - offsets[:-1], np.diff(offsets))]
        spelled = pa.Array.from_buffers(pa.string(), len(index), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters)])
        yield pa.RecordBatch.from_arrays([spelled, *(pa.array(c) for c in counts.T)], names=["word", *_CLASSES])


def _joined(batches: Iterator[pa.RecordBatch], rows: int = 50_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``rows``, so that more of them are summed up before a shuffle."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def _count_spellings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the counts of distinct words by the spellings in them; ``words`` is the number of words."""
    for batch in slices(_joined(batches), "word"):
        words = Words(batch.column("word"), np.ones(256, dtype=bool))
        spelled = _Spellings(words, np.arange(len(words)))
        counts = [np.asarray(batch.column(c)) for c in _CLASSES] + [np.ones(len(words), np.int64)]
        # Spellings of different length are never equal, so each length is summed up by itself, in less memory.
        for order in range(1, ORDER + 1):
            at, keys = spelled.grams(order)
            keys, group = np.unique(keys, return_inverse=True)
            owner = spelled.owner[at]
            sums = [np.bincount(group, c[owner], len(keys)).astype(np.int64) for c in counts]
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *map(pa.array, sums)], names=["key", *_CLASSES, "words"])


def _curve_evidence(model: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            whole, passage = model.value.evidence(Words(batch.column("text"), ALPHANUMERIC, lower=True)).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array(whole), pa.array(passage)], names=["doc_id", "toxic", "whole", "passage"])

    return run


def _sieve(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """``df`` with the column listed: false only if ``values`` does not hold the row's ``column``.

    The values are noted in SIEVE_BITS bits, by hash, so what is broadcast has a fixed size. With very
    many values more rows are listed for nothing.
    """
    place = F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(SIEVE_BITS))
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    noted = values.select(place.alias("place")).groupBy(F.floor(F.col("place") / 64).alias("row")).agg(F.bit_or(bit).alias("bits"))
    placed = df.withColumn("place", place).withColumn("row", F.floor(F.col("place") / 64))
    listed = F.coalesce(F.col("bits").bitwiseAND(bit) != 0, F.lit(False))
    return placed.join(F.broadcast(noted), "row", "left").select(*df.columns, listed.alias("listed"))


def train(documents: DataFrame, labels: DataFrame, curve_texts: int = CURVE_TEXTS) -> ToxicityModel:
    """Learn spellings from all labelled documents, against those of all documents.

    ``documents`` needs doc_id and text, ``labels`` doc_id and toxic (0 or 1; null is no label).
    The curve is fitted on a quarter of each class, at most ``curve_texts``, chosen by a hash of
    doc_id; for that, their own counts are left out. Without texts of both classes nothing can be
    learned, and the model scores every text 0.
    """
    documents = documents.select("doc_id", "text")
    labels = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.empty(0, np.uint64), [np.empty(0)] * 3)
    classes = [labels.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(min(curve_texts, -(-n // 4))) for k, n in sizes.items()]
    curve = F.broadcast(classes[0].unionByName(classes[1]))
    kinds = labels.join(curve.select("doc_id", F.lit(2).alias("apart")), "doc_id", "left").select("doc_id", (2 - F.col("toxic") + F.coalesce("apart", F.lit(0))).alias("kind"))

    sums = [F.sum(c).alias(c) for c in _CLASSES]
    columns = ", ".join(f"{c} long" for c in _CLASSES)
    sieved = _sieve(documents, "doc_id", labels)
    # Only texts that may have a label meet the labels; the others are counted where they are.
    met = sieved.where("listed").join(broadcast_if_small(kinds), "doc_id", "left").select("text", F.coalesce("kind", F.lit(0)).alias("kind"))
    counted = met.unionByName(sieved.where("not listed").select("text", F.lit(0).alias("kind")))
    words = counted.mapInArrow(_count_words, f"word string, {columns}").groupBy("word").agg(*sums)

    def spelled(words: DataFrame) -> DataFrame:
        return words.mapInArrow(_count_spellings, f"key long, {columns}, words long").withColumn("context", F.shiftrightunsigned("key", 8))

    # After letters that neither class has seen, both models say the same, whatever follows.
    known = spelled(words.where(" + ".join(_CLASSES) + " > 0")).select("context")
    counts = _sieve(spelled(words), "context", known).where("listed").groupBy("key").agg(*sums, F.sum("words").alias("words")).toArrow()
    keys = counts["key"].to_numpy().view(np.uint64)
    toxic, ordinary, curve_toxic, curve_ordinary, among = (counts[c].to_numpy().astype(np.float32) for c in (*_CLASSES, "words"))

    del counts

    # One model at a time: the first leaves out the texts that the curve is fitted on.
    apart = documents.sparkSession.sparkContext.broadcast(ToxicityModel(keys, [toxic, ordinary, among]))
    columns = "doc_id long, toxic int, whole double, passage double"
    found = documents.join(curve, "doc_id").mapInArrow(_curve_evidence(apart), columns).toArrow().sort_by("doc_id")
    apart.destroy()
    del apart
    model = ToxicityModel(keys, [toxic + curve_toxic, ordinary + curve_ordinary, among])
    if model.seen and len(found["toxic"].unique()) == 2:
        model.fit(np.column_stack([found["whole"], found["passage"]]), found["toxic"].to_numpy())
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is more toxic) of every whole text.

    ``documents`` needs doc_id and text; others are ignored. Null, empty and wordless texts get the
    low score of a text without evidence.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.scores(batch.column("text")))], names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def held_out(folds: int = 5) -> Column:
    """Whether a document is kept out of training: one in ``folds``, by the CRC-32 of its doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0


def toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity of every text of ``documents``, learned from the labelled ones that are not held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(documents, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out()))
    return score_toxicity(documents, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
