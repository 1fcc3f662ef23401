"""Removal of word passages that occur earlier in the corpus.

A window is ``width`` consecutive words of one document. Every window has a minimiser: the least
hash among the short word runs inside it. Equal windows have equal minimisers, so it is enough to
compare windows within the bucket of a minimiser. Neighbouring windows mostly share theirs, and
travel to the bucket as one packed string of fingerprints instead of one row each.

Where all copies of a window meet, the first by (document, position) stays and the others are
marked. Copies inside one batch of documents are marked before the shuffle, so a passage that a
large share of all documents repeats reaches its bucket once per batch, not once per document.

A short phrase that many documents share amid different words is the minimiser of many different
windows. Such a bucket is split by the fingerprints of the windows, so that equal ones still meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.words import Words, distinct, mix, repeated, runs_of, slices

WIDTH = 20
SEED_WORDS = 4
#: Windows in a bucket beyond which it is split.
BUCKET_WINDOWS = 500_000
#: One document in so many is counted to find those buckets. What is found decides only where windows
#: are compared, never the result.
COUNTED = 16
_PRINT = 6  # bytes of a window's fingerprint inside its bucket; the minimiser adds 8 more
_RUNS = "bucket long, doc_id long, start int, size int, windows binary"


def _spans(mask: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of True in ``mask`` over which all ``keys`` are constant."""
    if not len(mask):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    new = np.ones(len(mask), dtype=bool)
    new[1:] = ~mask[:-1]
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    start = np.flatnonzero(mask & new)
    stop = np.flatnonzero(mask & np.concatenate([new[1:] | ~mask[1:], [True]])) + 1
    return start, stop - start


def _packed(windows: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.Array:
    """The fingerprints of each run of windows as one binary value."""
    offsets = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - start, size)
    data = windows[at].view(np.uint8).reshape(-1, 8)[:, :_PRINT].tobytes()
    return pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer((offsets * _PRINT).astype(np.int32)), pa.py_buffer(data)])


def _travelling(width: int, seed: int, crowded: tuple[np.ndarray, np.ndarray] | None = None):
    """Map function: documents to packed runs of windows, and to marks for copies in the same batch.

    ``crowded`` holds minimisers in ascending order and the number of parts to split each into.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", most=8_000_000):
            batch = batch.take(pa.array(np.argsort(np.asarray(batch.column("doc_id")), kind="stable")))
            words = Words(batch.column("text"))
            n = len(words) - width + 1
            if n <= 0:
                continue
            hashes = words.hashes()
            windows, least, reach = runs_of(hashes, width), runs_of(hashes, seed), 1
            inside = width - seed + 1
            while reach < inside:
                step = min(reach, inside - reach)
                least = np.minimum(least[:-step], least[step:])
                reach += step
            if crowded and len(crowded[0]):
                at = np.minimum(np.searchsorted(crowded[0], least), len(crowded[0]) - 1)
                split = np.flatnonzero(crowded[0][at] == least)
                least[split] = mix(least[split] + mix(mix(windows[split]) % crowded[1][at[split]]))
            whole = words.owner[:n] == words.owner[width - 1 :]
            known = np.zeros(n, dtype=bool)
            known[whole] = repeated(windows[whole])
            ids, owner = np.asarray(batch.column("doc_id")), words.owner[:n]
            place = np.arange(n) - words.first[owner]
            start, size = _spans(whole & ~known, owner, least)
            done, length = _spans(whole & known, owner)
            at = np.concatenate([start, done])
            none = pa.nulls(len(done), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([least[start].view(np.int64), mix(done.astype(np.uint64)).view(np.int64)])),
                    pa.array(ids[owner[at]].astype(np.int64)),
                    pa.array(place[at].astype(np.int32)),
                    pa.array(np.concatenate([size, length]).astype(np.int32)),
                    pa.concat_arrays([_packed(windows, start, size), none]),
                ],
                names=["bucket", "doc_id", "start", "size", "windows"],
            )

    return run


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark windows seen before in their bucket. Rows come sorted by bucket, document and position;
    only the distinct fingerprints of the bucket at hand are carried from batch to batch."""
    current, seen = None, np.empty(0, np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        bucket, ids, start, size = (np.asarray(batch.column(c)) for c in ("bucket", "doc_id", "start", "size"))
        passed = np.asarray(batch.column("windows").is_null())
        row = np.repeat(np.flatnonzero(~passed), size[~passed])
        packed = b"".join(batch.column("windows").drop_null().to_pylist())
        prints = np.zeros((len(row), 8), dtype=np.uint8)
        prints[:, :_PRINT] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, _PRINT)
        keys = mix(prints.view(np.uint64).ravel() ^ mix(bucket[row].view(np.uint64)))
        old = seen if current == bucket[0] else np.empty(0, np.uint64)
        again = repeated(np.concatenate([old, keys]))[len(old) :]
        offsets = np.concatenate([[0], np.cumsum(size[~passed])])
        place = start[row] + np.arange(len(row)) - np.repeat(offsets[:-1], size[~passed])
        at, length = _spans(again, row)
        last = keys[bucket[row] == bucket[-1]]
        seen = distinct(np.concatenate([old, last]) if current == bucket[-1] == bucket[0] else last)
        current = bucket[-1]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([ids[row[at]], ids[passed]])),
                pa.array(np.concatenate([place[at], start[passed]]).astype(np.int32)),
                pa.array(np.concatenate([length, size[passed]]).astype(np.int32)),
            ],
            names=["doc_id", "start", "size"],
        )


def crowded_buckets(documents: DataFrame, width: int, seed_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Minimisers of more than about BUCKET_WINDOWS windows, and the number of parts that each needs."""
    counted = documents.select("doc_id", "text").where(F.pmod(F.xxhash64("doc_id"), F.lit(COUNTED)) == 0)
    found = (
        counted.mapInArrow(_travelling(width, seed_words), _RUNS).where("windows is not null")
        .groupBy("bucket").agg((F.sum("size") * COUNTED).alias("n")).where(F.col("n") > BUCKET_WINDOWS).toArrow()
    )
    buckets = found["bucket"].to_numpy().view(np.uint64)
    order = np.argsort(buckets)
    return buckets[order], (found["n"].to_numpy()[order] // BUCKET_WINDOWS + 1).astype(np.uint64)


def repeated_windows(documents: DataFrame, width: int = WIDTH, seed_words: int = SEED_WORDS) -> DataFrame:
    """Runs of windows (doc_id, first word, number of windows) that also start earlier in the corpus."""
    seed_words = min(seed_words, width)
    crowded = crowded_buckets(documents, width, seed_words)
    rows = documents.select("doc_id", "text").mapInArrow(_travelling(width, seed_words, crowded), _RUNS)
    return (
        rows.repartition("bucket")
        .sortWithinPartitions("bucket", "doc_id", "start")
        .mapInArrow(_compare, "doc_id long, start int, size int")
    )


def _keep(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"))
            hit = np.zeros(len(words) + 1, dtype=np.int64)
            runs = batch.column("runs")
            flat = runs.flatten()
            if len(flat):
                counts = np.asarray(runs.value_lengths().fill_null(0))
                base = np.repeat(words.first[:-1], counts)
                start, size = base + np.asarray(flat.field("start")), np.asarray(flat.field("size"))
                np.add.at(hit, start, 1)
                np.add.at(hit, start + size + width - 1, -1)
            gone = np.cumsum(hit[:-1]) > 0
            data, texts = words.data.tobytes(), []
            for a, b in zip(words.first[:-1], words.first[1:]):
                stay = np.flatnonzero(~gone[a:b]) + a
                texts.append(b" ".join([data[i:j] for i, j in zip(words.start[stay].tolist(), words.end[stay].tolist())]))
            total = np.diff(words.first)
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total), pa.array(removed), pa.array(texts, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"],
            )

    return run


def remove_repeated_passages(documents: DataFrame, width: int = WIDTH, seed_words: int = SEED_WORDS) -> DataFrame:
    """Each document without the words that a repeated window covers.

    ``documents`` needs columns doc_id (unique integers) and text. Words are runs of characters
    other than space and tab to carriage return. A word goes if any window over it also starts
    earlier: in a document with a smaller doc_id, or further up in the same one. Returns doc_id,
    n_words, n_removed and text (the words that stay, joined by one space). A null, empty or blank
    text gives zero words and an empty text; a document shorter than ``width`` words stays as it
    is. Other columns are ignored, so their names cannot clash.
    """
    runs = (
        repeated_windows(documents, width, seed_words)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "size")).alias("runs"))
    )
    return (
        documents.select("doc_id", "text")
        .join(runs, "doc_id", "left")
        .mapInArrow(_keep(width), "doc_id long, n_words long, n_removed long, text string")
    )


def substring_dedup(spark, data_dir: str) -> DataFrame:
    """Passages of 20 words kept only where they first occur in ``documents``."""
    kept = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))
