"""Hard negatives for contrastive training: rows of another label that score nearly like a positive.

Scores are exact integer inner products, and most of them are never worked out. Every row stores its
angles to a few reference directions. By the triangle inequality two rows are at least as far apart as
their angles to a reference differ, and at most as far as these add up to. That bounds the cosine, and
with the norms the score. Rows are compared in windows of neighbours around one reference, and a window
is scored only for the queries whose wanted range of scores overlaps its bounds.

Queries are dealt into blocks that a task can hold, and rows are streamed past them. Each task keeps
the few best rows of a query; a last step merges those of all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.sections import sections
from tidewatch.plans.session import checkpoint

#: Components are scored as whole numbers of this fraction.
SCALE = 256
REFERENCES = 24
#: Rows that the reference directions are chosen from. They decide what is skipped, never a result.
SAMPLE_ROWS = 2000
QUERY_BLOCK = 32_768
#: Rows are split into this many streams at least, and into more beyond STREAM_ROWS rows each.
STREAMS = 12
STREAM_ROWS = 1_000_000
WINDOW_ROWS = 256
#: Stored angles are off by less than this, in radians.
ANGLE_ERROR = 1e-6

_LEAST, _MOST = -(2**63), 2**63 - 1
_ROW = "vec_id long, label int, vector binary, angles binary"


def _matrix(column: pa.Array, dtype: str, width: int | None = None) -> np.ndarray:
    """Packed vectors as rows, shorter ones filled up with zeros."""
    rows = [np.frombuffer(v, dtype=dtype) for v in column.to_pylist()]
    out = np.zeros((len(rows), max([width or 0, *map(len, rows)])))
    for row, values in zip(out, rows):
        row[: len(values)] = values
    return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    norm = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norm > 0, norm, 1)


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = [np.floor(SCALE * np.asarray(v, dtype=np.float64)).tobytes() for v in batch.column("embedding").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(vectors, pa.binary())], names=["vec_id", "label", "vector"])


def _reference_directions(vectors: np.ndarray) -> np.ndarray:
    """Directions far from one another: each next one is the row worst covered so far."""
    vectors = _unit(vectors)
    chosen, covered = [], np.full(len(vectors), -1.0)
    for _ in range(min(REFERENCES, len(vectors))):
        chosen.append(vectors[covered.argmin()])
        covered = np.maximum(covered, vectors @ chosen[-1])
    return np.array(chosen).reshape(len(chosen), vectors.shape[1])


def _with_angles(references: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), "<f8", references.shape[1])
            wide = np.zeros((len(references), vectors.shape[1]))
            wide[:, : references.shape[1]] = references
            angles = np.arccos(np.clip(_unit(vectors) @ wide.T, -1, 1)).astype("<f4")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([a.tobytes() for a in angles], pa.binary())], names=[*batch.schema.names, "angles"])

    return run


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, cut to 64 bits."""
    if np.linalg.norm(a, axis=1).max() * np.linalg.norm(b, axis=1).max() < 2**52:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, _LEAST, _MOST).astype(np.int64)


def _score_bounds(angles: np.ndarray, norm: np.ndarray, window: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each query, the least and the greatest score that a row of the window can have."""
    nearest, farthest = window.min(axis=0) - ANGLE_ERROR, window.max(axis=0) + ANGLE_ERROR
    apart = np.maximum(np.maximum(angles - farthest, nearest - angles).max(axis=1, initial=0) - ANGLE_ERROR, 0)
    reach = np.minimum(np.minimum(angles + farthest, 2 * np.pi - angles - nearest).min(axis=1, initial=np.pi) + ANGLE_ERROR, np.pi)
    low, high = np.cos(reach), np.cos(apart)
    slack = 1 + 1e-9 * norm * norms.max()
    return norm * low * np.where(low < 0, norms.max(), norms.min()) - slack, norm * high * np.where(high < 0, norms.min(), norms.max()) + slack


class _Best:
    """The ``most`` best rows of each query of a block, by score, then vec_id."""

    def __init__(self, queries: pa.RecordBatch, most: int, same_label: bool):
        self.queries, self.most, self.same_label = queries, most, same_label
        self.vectors, self.angles = _matrix(queries.column("vector"), "<f8"), _matrix(queries.column("angles"), "<f4")
        self.norm = np.linalg.norm(self.vectors, axis=1)
        self.ids, self.label, self.least, self.greatest = (np.array(queries.column(c)) for c in ("vec_id", "label", "least", "greatest"))
        self.query, self.score, self.found = (np.empty(0, np.int64) for _ in range(3))

    def compare(self, rows: pa.RecordBatch) -> None:
        vectors, angles = _matrix(rows.column("vector"), "<f8", self.vectors.shape[1]), _matrix(rows.column("angles"), "<f4")
        if vectors.shape[1] > self.vectors.shape[1]:
            self.vectors = np.pad(self.vectors, ((0, 0), (0, vectors.shape[1] - self.vectors.shape[1])))
        norm, ids, label = np.linalg.norm(vectors, axis=1), np.asarray(rows.column("vec_id")), np.asarray(rows.column("label"))
        reference = angles.argmin(axis=1)
        order = np.lexsort([angles[np.arange(len(angles)), reference], reference])
        step = min(WINDOW_ROWS, max(16, 2_000_000 // len(self.ids)))
        for k in range(0, len(order), step):
            window = order[k : k + step]
            low, high = _score_bounds(self.angles, self.norm, angles[window], norm[window])
            asked = np.flatnonzero((high >= self.least) & (low <= self.greatest))
            if not len(asked):
                continue
            score = _scores(self.vectors[asked], vectors[window])
            fits = (score >= self.least[asked, None]) & (score <= self.greatest[asked, None]) & (self.ids[asked, None] != ids[window])
            i, j = np.nonzero(fits & ((self.label[asked, None] == label[window]) == self.same_label))
            self._add(asked[i], score[i, j], ids[window[j]])

    def _add(self, query: np.ndarray, score: np.ndarray, found: np.ndarray) -> None:
        query, score, found = (np.concatenate(p) for p in ((self.query, query), (self.score, score), (self.found, found)))
        order = np.lexsort([found, ~score, query])
        query, score, found = query[order], score[order], found[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = place == self.most - 1
        self.least[query[last]] = score[last]
        kept = place < self.most
        self.query, self.score, self.found = query[kept], score[kept], found[kept]

    def result(self) -> pa.RecordBatch:
        at = pa.array(self.query)
        columns = [self.queries.column(c).take(at) for c in ("vec_id", "positive_id", "positive_score")]
        return pa.RecordBatch.from_arrays([*columns, pa.array(self.found), pa.array(self.score)], names=["anchor_id", "positive_id", "positive_score", "found_id", "score"])


def _compare(most: int, same_label: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, cell, best = [], None, None
        for here, is_row, part in sections(batches, "cell", "is_row"):
            if here != cell:
                if best:
                    yield best.result()
                held, cell, best = [], here, None
            if not is_row:
                held.append(part)
            elif held:
                best = best or _Best(pa.concat_batches(held), most, same_label)
                best.compare(part)
        if best:
            yield best.result()

    return run


def _best_rows(rows: DataFrame, queries: DataFrame, most: int, same_label: bool) -> DataFrame:
    """The ``most`` rows of highest score for each query, of its label or of others, with their rank.

    ``queries`` are rows with positive_id, positive_score and the range ``least`` to ``greatest`` of wanted scores.
    """
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    streams = max(STREAMS, -(-rows.count() // STREAM_ROWS))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id", "positive_id"), F.lit(blocks))).withColumn("stream", F.explode(F.sequence(F.lit(0), F.lit(streams - 1))))
    passed = rows.withColumn("stream", F.pmod(F.xxhash64("vec_id"), F.lit(streams))).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    cell = (F.col("block") * streams + F.col("stream")).cast("long").alias("cell")
    both = asked.select(cell, F.lit(False).alias("is_row"), *queries.columns).unionByName(passed.select(cell, F.lit(True).alias("is_row"), *rows.columns), allowMissingColumns=True)
    found = both.repartition("cell").sortWithinPartitions("cell", "is_row").mapInArrow(
        _compare(most, same_label), "anchor_id long, positive_id long, positive_score long, found_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def mine_hard_negatives(embeddings: DataFrame, anchor_every: int = 100, positives: int = 5, negatives: int = 10,
                        least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels in a range of scores.

    ``embeddings`` needs vec_id (unique), label and embedding (an array of numbers); other columns are
    ignored. Rows with a null in any of these, or with a null or non-finite component, take no part; of
    rows that share a vec_id, one counts. Anchors are the rows whose vec_id ``anchor_every`` divides. An
    anchor's positives are the ``positives`` other rows of its label that score highest. A negative
    scores from ``least_percent`` to ``most_percent`` of the positive. Equal scores go by vec_id.
    Vectors of unequal length are compared over the components both have, and scores beyond 64 bits
    are cut to them. Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; a pair without any such row has none.
    """
    usable = embeddings.where(
        "vec_id is not null and label is not null and embedding is not null"
        " and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    ).selectExpr("cast(vec_id as long) as vec_id", "cast(label as int) as label", "embedding")
    whole = usable.mapInArrow(_whole, "vec_id long, label int, vector binary")
    whole = whole.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    sample = whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow().combine_chunks()
    references = _reference_directions(_matrix(sample["vector"], "<f8"))
    rows = checkpoint(whole.mapInArrow(_with_angles(references), _ROW))

    anchors = rows.where(F.col("vec_id") % anchor_every == 0)
    none = F.lit(None).cast("long")
    first = anchors.select("*", none.alias("positive_id"), none.alias("positive_score"), F.lit(_LEAST).alias("least"), F.lit(_MOST).alias("greatest"))
    pairs = _best_rows(rows, first, positives, True).select(F.col("anchor_id").alias("vec_id"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))

    def percent(share: int, rounded):
        return rounded(F.col("positive_score").cast("decimal(20,0)") * share / 100).cast("long")

    # A range of percentages of a score below zero is empty.
    ranges = checkpoint(pairs.where("positive_score >= 0").join(anchors, "vec_id").select(
        *rows.columns, "positive_id", "positive_score", percent(least_percent, F.ceil).alias("least"), percent(most_percent, F.floor).alias("greatest")
    ))
    return _best_rows(rows, ranges, negatives, False).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
