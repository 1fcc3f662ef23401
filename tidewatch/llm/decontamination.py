"""Benchmark passages that occur word for word in training documents.

The words of each shard of documents (a slice of one task's input) are put into a suffix array:
word positions sorted by the words that follow. Every benchmark suffix is looked up in it by binary
search. A match of ``window`` words counts, and matches that overlap merge into the longest verbatim
passages. Positions whose next words do not all occur in the benchmark cannot match and are left
out of the array.

The benchmark is looked up in blocks of a bounded number of characters, each sent to all tasks
once, so a benchmark of any size can be used.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.words import ALPHANUMERIC, Words, slices

WINDOW = 10
BLOCK_CHARACTERS = 20_000_000


class _Suffixes:
    """Benchmark suffixes of up to ``window`` words, as fixed-width keys that sort like the words."""

    def __init__(self, items: list[str], texts: list[str | None], window: int):
        self.items, self.window = np.array(items, dtype=object), window
        words = Words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
        self.vocabulary = np.unique(words.hashes())
        length = np.minimum(np.diff(words.first), window)[words.owner]
        at = np.arange(len(words))
        full = at + length <= words.first[words.owner + 1]
        # A phrase that many items share is looked up once.
        self.key, first, number = np.unique(self.keys(self.codes(words), at[full], at[full] + length[full]), return_index=True, return_inverse=True)
        self.length = length[full][first]
        self.shortest = int(self.length.min(initial=window))
        self._gather(number.ravel(), words.owner[full])

    def _gather(self, number: np.ndarray, item: np.ndarray) -> None:
        """Number the sets of items that share a key: ``group`` of each key, ``members`` of each group.

        The phrases of a shared sentence have the same items, so these are listed once and not by phrase.
        """
        many = max(1, len(self.items))
        pairs = np.unique(number.astype(np.int64) * many + item)
        number, item = pairs // many, pairs % many
        start = np.searchsorted(number, np.arange(len(self.key) + 1))
        marks = np.random.default_rng(0).integers(0, 2**63, (2, many), dtype=np.uint64)
        sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(m[item], dtype=np.uint64)]) for m in marks]
        marked = np.stack([s[start[1:]] - s[start[:-1]] for s in sums], axis=1)
        _, first, self.group = np.unique(np.ascontiguousarray(marked).view("V16").ravel(), return_index=True, return_inverse=True)
        self.group, self.members = self.group.ravel(), (start[first], start[first + 1] - start[first], item)

    def items_of(self, document: np.ndarray, key: np.ndarray) -> np.ndarray:
        """Distinct (document, item) pairs, in order, as two rows."""
        start, size, item = self.members
        groups, many = max(1, len(start)), max(1, len(self.items))
        met = np.unique(document.astype(np.int64) * groups + self.group[key])
        document, group = met // groups, met % groups
        size = size[group]
        at = np.arange(size.sum()) + np.repeat(start[group] - np.cumsum(size) + size, size)
        pairs = np.unique(np.repeat(document, size) * many + item[at])
        return np.stack([pairs // many, pairs % many])

    def codes(self, words: Words) -> np.ndarray:
        """Number of each word in the benchmark's vocabulary, 0 for others."""
        hashes = words.hashes()
        if not len(self.vocabulary):
            return np.zeros(len(hashes), dtype=np.uint32)
        at = np.searchsorted(self.vocabulary, hashes)
        at[at == len(self.vocabulary)] = 0
        return np.where(self.vocabulary[at] == hashes, at + 1, 0).astype(np.uint32)

    def keys(self, codes: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The codes from start to stop (``window`` at most), then zeros, as byte strings."""
        at = start[:, None] + np.arange(self.window)
        block = np.where(at < stop[:, None], codes[np.minimum(at, max(0, len(codes) - 1))], 0) if len(start) else np.empty((0, self.window))
        return np.ascontiguousarray(block.astype(">u4")).view(f"S{4 * self.window}").ravel()

    def matches(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (distinct benchmark suffix, word position) that agree over the suffix's length."""
        codes = self.codes(words)
        known = np.concatenate([[0], np.cumsum(codes > 0)])
        last = words.first[words.owner + 1]
        reach = np.arange(len(codes)) + self.shortest
        able = np.flatnonzero(reach <= last)
        able = able[known[reach[able]] - known[able] == self.shortest]
        keys = self.keys(codes, able, last[able])
        order = np.argsort(keys, kind="stable")
        keys, suffixes = keys[order], able[order]
        low = np.searchsorted(keys, self.key)
        ceiling = self.key.view(np.uint8).reshape(-1, 4 * self.window).copy() if len(self.key) else np.empty((0, 4 * self.window), np.uint8)
        ceiling[np.arange(4 * self.window) >= 4 * self.length[:, None]] = 255
        high = np.searchsorted(keys, ceiling.view(f"S{4 * self.window}").ravel(), "right")
        found = high - low
        which = np.repeat(np.arange(len(found)), found)
        offset = np.arange(len(which)) - np.repeat(np.cumsum(found) - found, found)
        return which, suffixes[low[which] + offset]


def _search(block, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests = _Suffixes(*block.value, window)
        for batch in slices(batches, "text", most=8_000_000):
            words = Words(batch.column("text"), ALPHANUMERIC, lower=True)
            which, at = tests.matches(words)
            hit = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(hit, at, 1)
            np.add.at(hit, at + tests.length[which], -1)
            hit = np.concatenate([[False], np.cumsum(hit[:-1]) > 0, [False]])
            edge = np.concatenate([[-1], words.owner, [-1]])
            new = np.flatnonzero(hit[1:] & (~hit[:-1] | (edge[1:] != edge[:-1])))
            stop = np.flatnonzero(hit[:-1] & (~hit[1:] | (edge[1:] != edge[:-1])))
            base = words.first[words.owner[new]] if len(new) else new
            spans = pa.StructArray.from_arrays([pa.array((new - base).astype(np.int32)), pa.array((stop - base).astype(np.int32))], ["start", "stop"])
            bounds = np.searchsorted(words.owner[new], np.arange(batch.num_rows + 1)) if len(new) else np.zeros(batch.num_rows + 1, np.int64)
            pairs = tests.items_of(words.owner[at], which)
            parts = np.searchsorted(pairs[0], np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(words.first)),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), spans),
                    pa.ListArray.from_arrays(pa.array(parts.astype(np.int32)), pa.array(tests.items[pairs[1]].tolist(), pa.string())),
                ],
                names=["doc_id", "n_words", "passages", "items"],
            )

    return run


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each document with its verbatim benchmark passages.

    ``documents`` needs doc_id and text, ``benchmark`` item_id and text; other columns are ignored.
    Words are runs of digits, letters (A to Z as lower case) and characters beyond ASCII. A passage
    holds at least ``window`` consecutive words of an item, or a whole shorter item. Returns doc_id,
    n_words, passages (first word and the word after the last, in order, not overlapping), n_hit
    (words in passages) and items (their item_ids as text, sorted). A null or empty text has no
    words, hits nothing and is hit by nothing.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id is not null and text is not null")
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 1) // BLOCK_CHARACTERS)
    found = None
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        block = spark.sparkContext.broadcast(([r.item_id for r in rows], [r.text for r in rows]))
        part = documents.select("doc_id", "text").mapInArrow(
            _search(block, window), "doc_id long, n_words long, passages array<struct<start: int, stop: int>>, items array<string>"
        )
        found = part if found is None else found.unionByName(part)
    if blocks > 1:
        found = found.groupBy("doc_id").agg(
            F.max("n_words").alias("n_words"), F.flatten(F.collect_list("passages")).alias("passages"), F.flatten(F.collect_list("items")).alias("items")
        )
        # Passages of different blocks can overlap or touch; merge them in order.
        found = found.withColumn("passages", F.expr("""
            aggregate(array_sort(passages), cast(array() as array<struct<start: int, stop: int>>), (done, p) ->
                if(size(done) > 0 and p.start <= done[size(done) - 1].stop,
                   concat(slice(done, 1, size(done) - 1), array(named_struct('start', done[size(done) - 1].start, 'stop', greatest(p.stop, done[size(done) - 1].stop)))),
                   concat(done, array(p))))"""))
    return found.select(
        "doc_id", "n_words", "passages",
        F.expr("aggregate(passages, 0L, (n, p) -> n + p.stop - p.start)").alias("n_hit"),
        F.array_sort(F.array_distinct("items")).alias("items"),
    )


def decontamination(spark, data_dir: str) -> DataFrame:
    """Words of ``documents`` that lie in passages of ``benchmark``."""
    found = benchmark_passages(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
