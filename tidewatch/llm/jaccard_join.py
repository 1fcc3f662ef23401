"""Groups of documents whose word shingles overlap: an exact set-similarity join.

A document is the set of its distinct 5-word shingles. Two sets link when their intersection holds
at least ``threshold`` percent of their union; documents joined by links form a component.

Finding partners without comparing all pairs: similar sets differ in a limited number D of
shingles. Hash the universe of shingles into more than D segments; then two similar sets agree
exactly on some segment, and a set can be indexed by the contents of its segments. The number of
segments depends on the size band, since D grows with the size. Segments that hold nothing say
little, so each set buys its guarantee where it is cheapest: if its filled segments outnumber D,
their exact contents are enough; otherwise every filled segment is also indexed with each single
shingle left out, which tolerates one difference per segment and counts twice. Only a set too
lopsided even for that is indexed by its empty segments as well.

A set whose contents are shared with others in too few segments cannot have a partner and leaves
at once; this removes nearly all documents. The others are compared exactly. Copies count as one
set, and each set is first compared with the hub of its surroundings, which links most of a large
family of near copies with one comparison per member. Only the sets that stay apart are then
compared with all sets around the same hubs, in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.words import Words, distinct, mix, runs_of, slices
from tidewatch.operators.components import connected_components
from tidewatch.plans.session import checkpoint

SHINGLE_WORDS = 5
THRESHOLD = 80  # percent
SPARE = 1.2  # segments per tolerated difference
TILE_SHINGLES = 2_000_000  # of the sets compared with each other in one task

_BITS = np.uint64(48)
_MOST_TEXTS = 1 << 16  # whose numbers fit above the 48 bits of a hash
_LOW = np.uint64((1 << 48) - 1)
_LEFT_OUT, _EMPTY = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as sorted (text number, 48-bit hash) arrays.

    A text of fewer words than ``size`` is one shingle of all its words; one without words has none.
    """
    if len(texts) > _MOST_TEXTS:
        starts = range(0, len(texts), _MOST_TEXTS)
        owners, tokens = zip(*(shingle_sets(texts.slice(k, _MOST_TEXTS), size) for k in starts))
        return np.concatenate([owner + k for owner, k in zip(owners, starts)]), np.concatenate(tokens)
    words = Words(texts, lower=True)
    hashes = words.hashes()
    runs = runs_of(hashes, size)
    whole = words.owner[: len(runs)] == words.owner[size - 1 :] if len(runs) else np.empty(0, bool)
    keys = [(words.owner[: len(runs)][whole].astype(np.uint64) << _BITS) | (runs[whole] & _LOW)]
    count = np.diff(words.first)
    for n in range(1, size):
        short = np.flatnonzero(count == n)
        total = sum((hashes[words.first[short] + k] * np.uint64(2 * n + 1) + np.uint64(k) for k in range(n)), np.zeros(len(short), np.uint64))
        for k in range(n):
            total = mix(total + hashes[words.first[short] + k])
        keys.append((short.astype(np.uint64) << _BITS) | (total & _LOW))
    keys = distinct(np.concatenate(keys))
    return (keys >> _BITS).astype(np.int64), keys & _LOW


def _set_ids(owner: np.ndarray, tokens: np.ndarray, n: int) -> np.ndarray:
    """One 64-bit identity per set; equal sets have equal ones."""
    total = np.zeros(n, dtype=np.uint64)
    np.add.at(total, owner, mix(tokens + np.uint64(1)))
    return mix(total ^ np.bincount(owner, minlength=n).astype(np.uint64)).view(np.int64)


def size_bands(largest: int, ratio: float = 1.5) -> np.ndarray:
    """Lower ends of the size bands up to ``largest``."""
    ends = [1]
    while ends[-1] <= largest:
        ends.append(max(ends[-1] + 1, int(np.ceil(ends[-1] * ratio))))
    return np.array(ends)


def _identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        owner, tokens = shingle_sets(batch.column("text"))
        size = np.bincount(owner, minlength=batch.num_rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(size), pa.array(_set_ids(owner, tokens, batch.num_rows))],
            names=["doc_id", "n_shingles", "node"],
        )


def _signatures(owner: np.ndarray, tokens: np.ndarray, size: np.ndarray, band: np.ndarray, segments: np.ndarray, allowed: np.ndarray):
    """Index keys of sets (signature, set number, shared signatures that a partner implies)."""
    base = np.concatenate([[0], np.cumsum(segments)])
    at = base[owner] + (tokens % segments[owner].astype(np.uint64)).astype(np.int64)
    content = np.zeros(base[-1], dtype=np.uint64)
    np.add.at(content, at, mix(tokens))
    held = np.bincount(at, minlength=base[-1])
    holder = np.repeat(np.arange(len(size)), segments)
    place = mix((np.arange(base[-1]) - base[holder]).astype(np.uint64) + (band[holder].astype(np.uint64) << np.uint64(40)))
    filled = np.bincount(holder[held > 0], minlength=len(size))
    need = np.maximum(1, filled - allowed)
    use = held > 0
    keys, sets = [mix(content[use] + place[use])], [holder[use]]
    weak = filled <= allowed
    if weak.any():
        use = (held > 0) & weak[holder]
        keys.append(mix(content[use] + place[use] + _LEFT_OUT))
        sets.append(holder[use])
        out = weak[owner] & (held[at] > 1)
        keys.append(mix(content[at[out]] - mix(tokens[out]) + place[at[out]] + _LEFT_OUT))
        sets.append(owner[out])
        lopsided = weak & (np.bincount(holder[held > 1], minlength=len(size)) <= allowed // 2)
        use = (held == 0) & lopsided[holder]
        keys.append(mix(place[use] + _EMPTY))
        sets.append(holder[use])
    sets = np.concatenate(sets)
    return np.concatenate(keys), sets, need[sets]


def _index(threshold: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            owner, tokens = shingle_sets(batch.column("text"))
            nodes = _set_ids(owner, tokens, batch.num_rows)
            size = np.bincount(owner, minlength=batch.num_rows)
            single = np.zeros(batch.num_rows, dtype=bool)
            single[np.unique(nodes, return_index=True)[1]] = True  # copies within the batch are indexed once
            single &= size > 0
            bands = size_bands(int(size.max(initial=1)))
            band = np.searchsorted(bands, size, "right") - 1
            spread = 100 - threshold
            for lower in (False, True):
                # A set also meets the smaller ones of the band below, in that band's segments.
                chosen = single & (band > 0) & (np.ceil(size * threshold / 100) < bands[band]) if lower else single
                if not chosen.any():
                    continue
                number = np.cumsum(chosen) - 1
                mine = chosen[owner]
                z, b = size[chosen], band[chosen] - lower
                segments = (spread * (bands[b + 1] - 1) // threshold * SPARE).astype(np.int64) + 1
                allowed = spread * (z + bands[b + 1] - 1) // (100 + threshold) if lower else spread * z // threshold
                keys, sets, need = _signatures(number[owner[mine]], tokens[mine], z, b, segments, allowed)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(nodes[chosen][sets]), pa.array((need * 2 + lower).astype(np.int32))],
                    names=["key", "node", "need"],
                )

    return run


def _similar(threshold: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_a", "text_b"):
            n = batch.num_rows
            (a, x), (b, y) = shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b"))
            both = np.sort(np.concatenate([(a.astype(np.uint64) << _BITS) | x, (b.astype(np.uint64) << _BITS) | y]))
            common = np.bincount((both[1:][both[1:] == both[:-1]] >> _BITS).astype(np.int64), minlength=n)
            union = np.bincount(a, minlength=n) + np.bincount(b, minlength=n) - common
            yield batch.select(["a", "b"]).filter(pa.array(100 * common >= threshold * union))

    return run


def _links_in_tile(threshold: int):
    """Compare each asking set of a tile with all its sets of other components, and return one link
    for every two components that meet."""

    def run(tile: pa.Table) -> pa.Table:
        tile = tile.combine_chunks()
        owner, tokens = shingle_sets(tile.column("text").combine_chunks())
        size = np.bincount(owner, minlength=tile.num_rows)
        first = np.concatenate([[0], np.cumsum(size)])
        codes = np.unique(tokens, return_inverse=True)[1]
        present = np.zeros(len(codes) + 1, dtype=np.int64)
        nodes, group = np.asarray(tile.column("node")), np.asarray(tile.column("component")).copy()
        found = []
        for q in np.flatnonzero(np.asarray(tile.column("asks"))):
            mine = codes[first[q] : first[q + 1]]
            present[mine] = 1
            common = np.add.reduceat(present[codes], first[:-1])
            present[mine] = 0
            near = (100 * common >= threshold * (size + size[q] - common)) & (group != group[q])
            for other in np.unique(group[near]):
                found.append((nodes[q], nodes[near & (group == other)][0]))
                group[group == other] = group[q]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _tiles(near: DataFrame, component: DataFrame) -> DataFrame:
    """Deal the sets around each hub into tiles (hub, i, j) of bounded size in which every two sets
    that are still in different components meet.

    Only sets outside the hub's most common component ask; they are dealt over i and repeated for
    each j, the asked sets the other way round. A hub with few sets is a single tile.
    """
    placed = near.join(component, "node")
    asks = F.col("component") != F.col("main")
    hubs = placed.groupBy("hub").agg(F.mode("component", True).alias("main"), F.min("component").alias("low"), F.max("component").alias("high"))
    placed = placed.join(hubs.where("low < high"), "hub").withColumn("asks", asks)
    parts = placed.groupBy("hub").agg(
        F.ceil(F.sum(F.when(F.col("asks"), F.col("n_shingles"))) / TILE_SHINGLES).cast("int").alias("rows"),
        F.ceil(F.sum("n_shingles") / TILE_SHINGLES).cast("int").alias("columns"),
    )
    placed = placed.join(parts, "hub")
    row, column = F.pmod(F.xxhash64("node"), "rows").cast("int"), F.pmod(F.xxhash64("node", F.lit(1)), "columns").cast("int")
    keep = ["hub", "node", "component"]
    asking = placed.where("asks").select(*keep, F.lit(True).alias("asks"), row.alias("i"), F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("j"))
    asked = placed.select(*keep, F.lit(False).alias("asks"), column.alias("j"), F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("i"))
    return asking.unionByName(asked).groupBy("hub", "i", "j", "node", "component").agg(F.max("asks").alias("asks"))


def similar_groups(documents: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Each document with the smallest doc_id that links of similar documents lead to.

    ``documents`` needs columns doc_id (unique integers) and text; others are ignored. Returns
    doc_id, n_shingles and component_id. A null, empty or blank text has no shingles and is linked
    with nothing; texts of fewer words than a shingle link only when all their words are equal.
    Letters A to Z count as lower case.
    """
    documents = documents.select("doc_id", "text")
    sets = checkpoint(documents.mapInArrow(_identify, "doc_id long, n_shingles long, node long"))
    filled = sets.where("n_shingles > 0")
    keyed = documents.mapInArrow(_index(threshold), "key long, node long, need int")
    bucket, own = Window.partitionBy("key"), Window.partitionBy("node", "need")
    shared = (
        keyed.repartition("key")
        .select("*", F.min("node").over(bucket).alias("low"), F.max("node").over(bucket).alias("high"), F.count("node").over(bucket).alias("members"))
        .where("low < high")
        .groupBy("key", "node", "need").agg(F.max("members").alias("members"))
    )
    # Of the shared keys of a set, the rarest are enough to meet every partner; the rest, such as
    # those of a widespread notice, would only bring strangers together.
    buckets = checkpoint(
        shared.select("*", F.count("key").over(own).alias("n"), F.sum("members").over(own).alias("weight"), F.row_number().over(own.orderBy("members", "key")).alias("rank"))
        .where("rank <= n - need div 2 + 1")
        .select("key", "node", "weight")
    )
    # The hub of a bucket is its most widely shared set: in a family of near copies, the one that
    # the others were made from, or the nearest to it.
    hubs = buckets.groupBy("key").agg(F.max_by("node", F.struct("weight", "node")).alias("hub"))
    sizes = filled.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    near = checkpoint(buckets.join(hubs, "key").groupBy("node", "hub").count().join(sizes.drop("doc_id"), "node"))
    texts = checkpoint(documents.join(sizes.join(near.select("node").distinct(), "node"), "doc_id").select("node", "text"))

    nearest = near.groupBy("node").agg(F.max_by("hub", F.struct("count", "hub")).alias("hub")).where("node != hub")
    pairs = nearest.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
    links = checkpoint(
        pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
        .mapInArrow(_similar(threshold), "a long, b long")
    )

    def components(links: DataFrame) -> DataFrame:
        linked = connected_components(links)
        return texts.select("node").join(linked, "node", "left").select("node", F.coalesce("component", "node").alias("component"))

    tiles = _tiles(near, components(links)).join(texts, "node")
    more = checkpoint(tiles.groupBy("hub", "i", "j").applyInArrow(_links_in_tile(threshold), "a long, b long"))
    groups = filled.join(components(links.unionByName(more)), "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    alone = sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return groups.join(smallest, "component").select("doc_id", "n_shingles", "component_id").unionByName(alone)


def jaccard_join(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: five-word shingles, similarity of 0.8 or more."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
