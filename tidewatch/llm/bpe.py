"""Byte-level BPE encoding and decoding of whole texts with a given vocabulary.

Encoding repeats one step: of all adjacent token pairs in a piece of text, merge the leftmost one of
lowest rank. A segment tree over the pair ranks has that pair at its root; a merge changes three
leaves, so it costs logarithmic time however long the piece is. The trees of many pieces are kept
as rows of one array and advance together; a few long ones go one by one.

Texts repeat most of their pieces, so each Python worker remembers the pieces it has met, up to a
bounded number, and encodes only new ones.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.words import slices

VOCABULARY_FILE = "byte_bpe_50k.json"
REMEMBERED_PIECES = 120_000
#: Letters of a piece beyond which it is not remembered.
REMEMBERED_LETTERS = 200
#: Groups of fewer pieces are merged one by one.
GROUP_PIECES = 16

# The split rule of byte-level vocabularies: contractions, then letters, numbers or signs with the
# space before them, then white space.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Stretches between which no piece can reach; they are what a task remembers.
_STRETCHES = regex.compile(r" ?\S+|\s+(?!\S)|\s+")

_NONE = np.int64(1) << 62


def _byte_letters() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself if it is visible,
    otherwise the next one from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class BytePairs:
    """A vocabulary with its merges."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        vocabulary, letters = data["model"]["vocab"], _byte_letters()
        special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        self.bytes = {i: bytes(letters[c] for c in t) for t, i in vocabulary.items() if t not in special}
        self.bytes |= {i: t.encode() for t, i in special.items()}
        self.special = {t: np.uint32(i).tobytes() for t, i in special.items()}
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.letter = np.zeros(256, dtype=np.int64)
        for c, b in letters.items():
            self.letter[b] = vocabulary[c]
        merges = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        pairs = np.array([(vocabulary[a] << 32) | vocabulary[b] for a, b in merges], dtype=np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]
        self.rank_of = dict(zip(self.pairs.tolist(), self.order.tolist()))
        self.known = dict(self.special)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge; _NONE where there is none or a token is missing (-1)."""
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[at] == keys) & (left >= 0) & (right >= 0), self.order[at], _NONE)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece, as little-endian unsigned 32-bit integers."""
        sizes, out = np.array([len(p) for p in pieces]), [b""] * len(pieces)
        widths = 1 << np.maximum(1, np.ceil(np.log2(np.maximum(sizes, 1))).astype(int))
        for width in np.unique(widths):
            group = np.flatnonzero(widths == width)
            if len(group) < GROUP_PIECES:
                for i in group.tolist():
                    out[i] = self._merge_alone(pieces[i], int(width))
                continue
            step = max(1, 4_000_000 // int(width))
            for k in range(0, len(group), step):
                rows = group[k : k + step]
                tokens = self._merge_rows([pieces[i] for i in rows], sizes[rows], int(width))
                left = tokens >= 0
                data, ends = tokens[left].astype("<u4").tobytes(), 4 * np.cumsum(left.sum(axis=1))
                for i, a, b in zip(rows.tolist(), [0, *ends[:-1].tolist()], ends.tolist()):
                    out[i] = data[a:b]
        return out

    def _merge_alone(self, piece: bytes, width: int) -> bytes:
        size, shift = len(piece), width.bit_length()
        letters = self.letter[np.frombuffer(piece, dtype=np.uint8)]
        ranks = self.ranks(letters[:-1], letters[1:])
        level = np.full(width, _NONE)
        level[: max(0, size - 1)] = np.where(ranks < _NONE, (ranks << shift) | np.arange(len(ranks)), _NONE)
        levels = [level]
        while len(level) > 1:
            levels.append(level := np.minimum(level[::2], level[1::2]))
        tree = np.concatenate([level, *levels[::-1]]).tolist()
        tokens, after, before = letters.tolist(), list(range(1, size + 1)), list(range(-1, size - 1))
        none, rank_of, place = int(_NONE), self.rank_of, (1 << shift) - 1

        def put(leaf: int, left: int, right: int) -> None:
            rank = rank_of.get((tokens[left] << 32) | tokens[right]) if left >= 0 and right < size else None
            node, value = leaf + width, none if rank is None else (rank << shift) | leaf
            while node and tree[node] != value:
                tree[node] = value
                node >>= 1
                value = min(tree[2 * node], tree[2 * node + 1])

        while (root := tree[1]) < none:
            at = root & place
            gone = after[at]
            tokens[at], tokens[gone] = int(self.merged[root >> shift]), -1
            after[at] = follower = after[gone]
            if follower < size:
                before[follower] = at
            put(gone, -1, size)
            put(at, at, follower)
            if before[at] >= 0:
                put(before[at], before[at], at)
        return np.array([t for t in tokens if t >= 0], dtype="<u4").tobytes()

    def _merge_rows(self, pieces: list[bytes], sizes: np.ndarray, width: int) -> np.ndarray:
        n, shift = len(pieces), width.bit_length()
        # One column more on the right stands for the end of a piece, and for its start.
        tokens = np.full((n, width + 1), -1, dtype=np.int64)
        tokens[:, :width][np.arange(width) < sizes[:, None]] = self.letter[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (n, 1))
        before = np.tile(np.concatenate([[width], np.arange(width)]), (n, 1))
        tree = np.full((n, 2 * width), _NONE)
        ranks = self.ranks(tokens[:, :-1], tokens[:, 1:])
        tree[:, width:] = np.where(ranks < _NONE, (ranks << shift) | np.arange(width), _NONE)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        row = np.flatnonzero(tree[:, 1] < _NONE)
        while len(row):
            root = tree[row, 1]
            at = root & ((1 << shift) - 1)
            gone = after[row, at]
            follower, leader = after[row, gone], before[row, at]
            tokens[row, at], tokens[row, gone] = self.merged[root >> shift], -1
            after[row, at], before[row, follower] = follower, at
            new = tokens[row, at]
            for leaf, rank in (
                (gone, np.full(len(row), _NONE)),
                (at, self.ranks(new, tokens[row, follower])),
                (leader, self.ranks(tokens[row, leader], new)),
            ):
                real = leaf < width
                r, leaf, rank = row[real], leaf[real], rank[real]
                node = leaf + width
                tree[r, node] = np.where(rank < _NONE, (rank << shift) | leaf, _NONE)
                while len(node) and node[0] > 1:
                    node = node >> 1
                    tree[r, node] = np.minimum(tree[r, 2 * node], tree[r, 2 * node + 1])
            row = row[tree[row, 1] < _NONE]
        return tokens

    def learn(self, stretches: set[str]) -> None:
        """Encode stretches of text and remember them."""
        stretches = list(stretches)
        # Letters alone, with or without a space before them, are one piece.
        parts = [(s,) if s.isalpha() or (s[0] == " " and s[1:].isalpha()) else _PIECES.findall(s) for s in stretches]
        pieces = list({p for ps in parts for p in ps}.difference(self.known))
        self.known.update(zip(pieces, self.merge([p.encode() for p in pieces])))
        self.known.update((s, b"".join([self.known[p] for p in ps])) for s, ps in zip(stretches, parts) if len(ps) > 1)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of whole texts. The strings of special tokens become those tokens."""
        if len(self.known) > REMEMBERED_PIECES:
            self.known = dict(self.special)
        parts = []
        for text in texts:
            sections = self.split.split(text) if self.split else [text]
            parts.append([x for s in sections for x in ((s,) if s in self.special else _STRETCHES.findall(s))])
        self.learn(new := {s for p in parts for s in p}.difference(self.known))
        ids = [b"".join([self.known[s] for s in p]) for p in parts]
        if max(map(len, new), default=0) > REMEMBERED_LETTERS:
            self.known = {s: i for s, i in self.known.items() if len(s) <= REMEMBERED_LETTERS}
        return ids

    def decode(self, ids: bytes) -> str:
        """The text of token ids; bytes that are not valid UTF-8 become replacement characters."""
        return b"".join([self.bytes[i] for i in np.frombuffer(ids, dtype="<u4").tolist()]).decode("utf-8", "replace")


_loaded: dict[int, BytePairs] = {}


def _vocabulary(definition) -> BytePairs:
    """The broadcast vocabulary, parsed once per Python worker."""
    key = hash(definition.value)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = BytePairs(definition.value)
    return _loaded[key]


def read_vocabulary(path: str | None = None) -> str:
    """Text of a vocabulary file: ``path``, or the usual one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        return f.read()


def encode_texts(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Add the column ids (binary: little-endian unsigned 32-bit token ids) to ``documents``.

    ``documents`` needs doc_id and text; returns doc_id and ids. A null or empty text has no tokens.
    """
    definition = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _vocabulary(definition)
        for batch in slices(batches, "text", most=2_000_000):
            ids = pairs.encode([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """The texts of encoded documents: doc_id, ids and text. Null ids give an empty text."""
    definition = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _vocabulary(definition)
        for batch in slices(batches, "ids", most=2_000_000):
            texts = [pairs.decode(i or b"") for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")


def encode_and_decode(documents: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, ids (as ``encode_texts`` gives them) and the text that they decode to.

    Both steps run in one Python worker, so each task holds the vocabulary once.
    """
    definition = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _vocabulary(definition)
        for batch in slices(batches, "text", most=2_000_000):
            ids = pairs.encode([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(map(pairs.decode, ids), pa.string())], names=["doc_id", "ids", "text"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, text string")


def bpe(spark, data_dir: str) -> DataFrame:
    """Token ids of every text of ``documents``, and the texts that they decode to."""
    decoded = encode_and_decode(spark.read.parquet(f"{data_dir}/documents.parquet"), read_vocabulary())
    return decoded.select(
        "doc_id", F.expr("cast(octet_length(ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )
