"""Removal of byte passages that occur earlier in the corpus, by longest previous factors.

In a suffix array, the earlier position that shares the longest beginning with a position is one of its
two neighbours that stand earlier in the text (the previous and the next smaller position). A window of
``width`` bytes goes if that longest previous factor is as long as the window. So only the order of the
first ``width`` bytes matters, and suffixes that agree in them are kept in corpus order: the previous
smaller position of each is then the one right before it, and the first copy stays.

No machine has to hold the suffixes of all texts. Every window has an anchor: the least hash among the
runs of ``anchor`` bytes inside it. Equal windows have equal anchors. A first pass over the hashes alone
finds the anchors that occur twice; only the text around those travels on, to a suffix array for each
group of anchors. The rest of the corpus cannot hold a repeated window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.words import byte_runs, slices

WIDTH = 100
ANCHOR = 40
#: Stretches of text around one anchor beyond which windows avoid it, if they hold any other.
CROWDED = 500_000
#: One document in so many is counted to find those anchors. They decide where windows meet, not the result.
COUNTED = 16
#: Bytes of text in one suffix array, unless a single anchor needs more.
ARRAY_BYTES = 1 << 20

_ALL_CROWDED = np.uint64(1 << 63)
_STRETCH = np.dtype([("anchor", "<u8"), ("doc_id", "<i8"), ("start", "<i4"), ("size", "<i4")])


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts together, and where each begins and the last ends."""
    size = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    data = b"".join(t.as_buffer() for t in texts.cast(pa.large_binary()) if t.is_valid)
    return np.frombuffer(data, dtype=np.uint8), np.concatenate([[0], np.cumsum(size)])


def _runs(mask: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every run of True along which the keys stay the same."""
    edge = np.diff(mask.astype(np.int8), prepend=0, append=0) != 0
    for key in keys:
        edge[1:-1] |= key[1:] != key[:-1]
    edges = np.flatnonzero(edge)
    start, stop = edges[:-1], edges[1:]
    inside = mask[start]
    return start[inside], (stop - start)[inside]


def _stretches(batch: pa.RecordBatch, width: int, anchor: int, crowded: np.ndarray) -> np.ndarray:
    """Runs of windows with the same anchor: the anchor, the document, the first window, how many.

    The number is negative if the anchor stands in several places of the run, as in periodic text.
    """
    data, first = _bytes_of(batch.column("text"))
    windows = len(data) - width + 1
    if windows <= 0:
        return np.empty(0, _STRETCH)
    least = byte_runs(data, anchor) >> np.uint64(1)
    if len(crowded):
        at = np.minimum(np.searchsorted(crowded, least), len(crowded) - 1)
        least[crowded[at] == least] |= _ALL_CROWDED
    reach, inside, place = 1, width - anchor + 1, np.arange(len(least), dtype=np.int32)
    while reach < inside:
        step = min(reach, inside - reach)
        place = np.where(least[step:] < least[:-step], place[step:], place[:-step])
        least = np.minimum(least[:-step], least[step:])
        reach += step
    owner = np.repeat(np.arange(batch.num_rows, dtype=np.int32), np.diff(first))
    start, size = _runs(owner[:windows] == owner[width - 1 :], owner[:windows], least)
    out = np.empty(len(start), _STRETCH)
    out["anchor"], out["start"] = least[start], start - first[owner[start]]
    out["size"] = np.where(place[start] == place[start + size - 1], size, -size)
    out["doc_id"] = np.asarray(batch.column("doc_id"))[owner[start]]
    return out


def _anchors(width: int, anchor: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, count = np.unique(_stretches(batch, width, anchor, np.empty(0, np.uint64))["anchor"], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(count)], names=["anchor", "n"])

    return run


def _packed_stretches(width: int, anchor: int, crowded: np.ndarray, parts: int):
    """Map function: all stretches, those of one anchor in the same part, a row for each part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", most=8_000_000):
            found = _stretches(batch, width, anchor, crowded)
            # Crowded anchors are known to repeat, so their stretches need not meet.
            key = np.where(found["anchor"] < _ALL_CROWDED, found["anchor"], np.arange(len(found), dtype=np.uint64))
            part = (key % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
            packed = [p.tobytes() for p in np.split(found[order], cuts[1:])] if len(cuts) else []
            yield pa.RecordBatch.from_arrays([pa.array(part[order][cuts]), pa.array(packed, pa.binary())], names=["part", "stretches"])

    return run


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches whose anchor occurs more than once. Rows come sorted by part."""

    def chosen(packed: list[bytes]) -> pa.RecordBatch:
        found = np.frombuffer(b"".join(packed), _STRETCH)
        found = found[np.argsort(found["anchor"])]
        same = found["anchor"][1:] == found["anchor"][:-1]
        again = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        found = found[again | (found["anchor"] >= _ALL_CROWDED) | (found["size"] < 0)]
        columns = [found["doc_id"], found["anchor"].view(np.int64), found["start"], np.abs(found["size"])]
        return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names=["doc_id", "anchor", "start", "size"])

    held, current = [], None
    for batch in batches:
        for part, packed in zip(batch.column("part").to_pylist(), batch.column("stretches").to_pylist()):
            if part != current and held:
                yield chosen(held)
                held = []
            current = part
            held.append(packed)
    if held:
        yield chosen(held)


def _cut(width: int):
    """Map function: the text of each stretch. Of equal ones in a batch, the first stands for all; the
    others are settled (their text is null)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", most=16_000_000):
            batch = batch.take(pc.sort_indices(batch.column("doc_id")))
            rows, texts, seen = [], [], set()
            for doc_id, text, found in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), batch.column("found")):
                flat = found.values
                anchor, start, size = (np.asarray(flat.field(c)) for c in ("anchor", "start", "size"))
                order = np.argsort(start)
                for a, s, n in zip(anchor[order].tolist(), start[order].tolist(), size[order].tolist()):
                    piece = text[s : s + n + width - 1]
                    known = piece in seen
                    seen.add(piece)
                    rows.append((a if not known else doc_id, doc_id, s, n))
                    texts.append(None if known else piece)
            columns = np.array(rows, dtype=np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0]), pa.array(columns[1]), pa.array(columns[2].astype(np.int32)), pa.array(columns[3].astype(np.int32)), pa.array(texts, pa.binary())],
                names=["anchor", "doc_id", "start", "size", "text"],
            )

    return run


def _sorted(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of keys below 2**bits, equal ones as they stand, and the rank of each key."""
    low = np.uint64(len(keys).bit_length())
    if bits + int(low) <= 64:
        keys = np.sort((keys << low) | np.arange(len(keys), dtype=np.uint64))
        order, keys = (keys & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64), keys >> low
    else:
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
    rank = np.empty(len(keys), dtype=np.uint64)
    rank[order] = np.cumsum(np.concatenate([[False], keys[1:] != keys[:-1]]))
    return order, rank


def suffix_order(text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``text`` in the order of the ``width`` (4 or more) bytes from there on, and their ranks.

    Equal beginnings have the same rank and stand in text order. The ranks of short beginnings give
    those of beginnings twice as long. What lies beyond the end counts as zeros.
    """
    keys = np.zeros(len(text), dtype=np.uint64)
    for k in range(length := min(4, width)):
        keys[: len(text) - k] |= text[k:].astype(np.uint64) << np.uint64(8 * (length - 1 - k))
    order, rank = _sorted(keys, 8 * length)
    bits = len(text).bit_length()
    while length < width:
        step = min(length, width - length)
        keys = rank << np.uint64(bits)
        keys[: max(0, len(text) - step)] |= rank[step:]
        order, rank = _sorted(keys, 2 * bits)
        length += step
    return order, rank


def _repeats(width: int):
    """Map function: runs of windows that also start earlier. Rows come sorted by anchor, document and
    start; text of whole anchors is gathered until it fills a suffix array."""

    def marked(rows: pa.Table) -> pa.RecordBatch:
        settled = rows.filter(pc.is_null(rows["text"]))
        rows = rows.filter(pc.is_valid(rows["text"])).combine_chunks()
        ids, start, size = (rows[c].to_numpy() for c in ("doc_id", "start", "size"))
        text = np.frombuffer(b"".join(rows["text"].to_pylist()), dtype=np.uint8)
        row = np.repeat(np.arange(len(size)), size + width - 1)
        first = np.cumsum(size + width - 1) - size - width + 1
        place = np.arange(len(text)) - first[row]
        window = place < size[row]
        again = np.zeros(len(text), dtype=bool)
        if len(text):
            order, rank = suffix_order(text, width)
            order = order[window[order]]
            again[order[1:]] = rank[order[1:]] == rank[order[:-1]]
        at, length = _runs(again, row)
        columns = [(ids[row[at]], "doc_id"), (start[row[at]] + place[at], "start"), (length, "size")]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([values, settled[name].to_numpy()]).astype(np.int64)) for values, name in columns], names=["doc_id", "start", "size"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            anchor = np.asarray(batch.column("anchor"))
            begins = np.flatnonzero(np.diff(anchor, prepend=anchor[:1] - 1))
            if held and held[-1].column("anchor")[-1].as_py() == anchor[0]:
                begins = begins[1:]
            total = np.concatenate([[0], np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column("text")), 0)))])
            done = 0
            for begin in begins.tolist():
                if size + total[begin] - total[done] >= ARRAY_BYTES:
                    yield marked(pa.Table.from_batches([*held, batch.slice(done, begin - done)]))
                    held, size, done = [], 0, begin
            if done < batch.num_rows:
                held.append(batch.slice(done))
                size += total[-1] - total[done]
        if held:
            yield marked(pa.Table.from_batches(held))

    return run


def repeated_windows(documents: DataFrame, width: int = WIDTH, anchor: int = ANCHOR) -> DataFrame:
    """Runs of windows (doc_id, first byte, number of windows) that also start earlier in the corpus."""
    documents = documents.select("doc_id", "text").where("doc_id is not null")
    anchor = min(anchor, width)
    counted = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(COUNTED)) == 0).mapInArrow(_anchors(width, anchor), "anchor long, n long")
    crowded = counted.groupBy("anchor").agg(F.sum("n").alias("n")).where(F.col("n") * COUNTED > CROWDED).select("anchor").toArrow()
    crowded = np.sort(crowded["anchor"].to_numpy().view(np.uint64))
    parts = max(1024, 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    found = (
        documents.mapInArrow(_packed_stretches(width, anchor, crowded, parts), "part int, stretches binary")
        .repartition("part").sortWithinPartitions("part")
        .mapInArrow(_repeated, "doc_id long, anchor long, start int, size int")
        .groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "size")).alias("found"))
    )
    return (
        documents.join(found, "doc_id").mapInArrow(_cut(width), "anchor long, doc_id long, start int, size int, text binary")
        .repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
        .mapInArrow(_repeats(width), "doc_id long, start long, size long")
    )


def _keep(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, first = _bytes_of(batch.column("text"))
            change = np.zeros(len(data) + 1, dtype=np.int32)
            found = batch.column("found")
            flat = found.flatten()
            start = np.repeat(first[:-1], np.asarray(found.value_lengths().fill_null(0))) + np.asarray(flat.field("start"))
            np.add.at(change, start, 1)
            np.add.at(change, start + np.asarray(flat.field("size")) + width - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            owner = np.repeat(np.arange(batch.num_rows), np.diff(first))
            spans = np.bincount(owner[_runs(gone, owner)[0]], minlength=batch.num_rows)
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[first])
            kept, ends = data[~gone].tobytes(), np.cumsum(np.diff(first) - removed)
            texts = [kept[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(first)), pa.array(removed), pa.array(spans), pa.array(texts, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return run


def remove_repeated_bytes(documents: DataFrame, width: int = WIDTH, anchor: int = ANCHOR) -> DataFrame:
    """Each document without the bytes that a repeated window covers.

    ``documents`` needs doc_id (unique integers; rows that share one would lose what they have in
    common) and text; other columns are ignored. A byte goes if any ``width`` bytes over it, all of one
    document, also start earlier: in a document with a smaller doc_id, or further up in the same one.
    Returns doc_id, n_bytes (UTF-8), n_removed, n_spans (removed stretches that do not touch) and kept,
    the remaining bytes, which can begin or end inside a character. A null text counts as empty; a text
    of fewer than ``width`` bytes stays as it is. Rows without a doc_id are left out.
    """
    # Both joins of the documents then read the same shuffled copy of them.
    documents = documents.select("doc_id", "text").where("doc_id is not null")
    runs = repeated_windows(documents, width, anchor).groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("found"))
    return documents.join(runs, "doc_id", "left").mapInArrow(
        _keep(width), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def suffix_dedup(spark, data_dir: str) -> DataFrame:
    """Passages of 100 bytes kept only where they first occur in ``documents``."""
    kept = remove_repeated_bytes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
