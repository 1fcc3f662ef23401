"""Secrets in texts: fixed rules, and formats inferred from the secrets that the rules find.

The rules find assignments (``password = ...``), access keys and long hexadecimal strings. What they
find in a sample of documents serves as labelled credentials. The strings of each kind form a prefix
tree; states whose continuations are statistically compatible are merged, which leaves a small
probabilistic automaton of the format. Another automaton describes ordinary long tokens. A token
that no rule covers is reported if some credential format explains it far better per character.
"""

from __future__ import annotations

import heapq
import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.words import slices

KINDS = ("assign", "access", "hex", "format")

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

SAMPLE_STRINGS = 500  # of each kind to learn from, out of all documents
MARGIN = 1.0  # natural logarithm of how much better a format must explain each character

# Characters that formats do not tell apart, with the size of each group.
_GROUPS = {"a": "abcdef", "g": "ghijklmnopqrstuvwxyz", "A": "ABCDEF", "G": "GHIJKLMNOPQRSTUVWXYZ", "0": "0123456789"}
_GROUP_OF = str.maketrans({c: g for g, members in _GROUPS.items() for c in members})


def find_by_rule(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of what the fixed rules find, by start, then kind."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


class FormatAutomaton:
    """A probabilistic automaton inferred from strings by merging compatible prefix-tree states."""

    def __init__(self, strings: list[str], doubt: float = 0.05):
        self.next: list[dict[str, int]] = [{}]
        self.count: list[Counter] = [Counter()]
        self.spread = math.sqrt(0.5 * math.log(2 / doubt))
        for string in strings:
            state = 0
            for c in string.translate(_GROUP_OF):
                self.count[state][c] += 1
                if c not in self.next[state]:
                    self.next[state][c] = len(self.next)
                    self.next.append({})
                    self.count.append(Counter())
                state = self.next[state][c]
            self.count[state][""] += 1
        settled = [0]
        for state in settled:
            for c in sorted(self.next[state]):
                new = self.next[state][c]
                if new in settled:
                    continue
                for old in settled:
                    if self._compatible(old, new):
                        self.next[state][c] = old
                        self._fold(old, new)
                        break
                else:
                    settled.append(new)

    def _compatible(self, a: int, b: int) -> bool:
        """Whether both states continue alike, within what their counts can tell (Hoeffding's bound)."""
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            m, n = self.count[a].total(), self.count[b].total()
            if not m or not n:
                continue
            bound = self.spread * (1 / math.sqrt(m) + 1 / math.sqrt(n))
            if any(abs(self.count[a][c] / m - self.count[b][c] / n) > bound for c in self.count[a].keys() | self.count[b].keys()):
                return False
            waiting += [(self.next[a][c], self.next[b][c]) for c in self.next[b] if c in self.next[a]]
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below b to a."""
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            self.count[a].update(self.count[b])
            for c, target in self.next[b].items():
                if c in self.next[a]:
                    waiting.append((self.next[a][c], target))
                else:
                    self.next[a][c] = target

    def compiled(self) -> dict[int, dict[str, tuple[float, int]]]:
        """For each reachable state, the log-probability per character and the next state."""
        out, waiting = {}, [0]
        while waiting:
            state = waiting.pop()
            if state in out:
                continue
            total = self.count[state].total() + 1
            out[state] = {c: (math.log(self.count[state][c] / total / len(_GROUPS.get(c, c))), t) for c, t in self.next[state].items()}
            waiting += self.next[state].values()
        return out


_UNSEEN = math.log(1e-4)


def likelihood(states: dict[int, dict[str, tuple[float, int]]], string: str) -> float:
    """Mean log-probability per character; an unseen character costs a fixed amount and restarts."""
    state, total = 0, 0.0
    for c in string.translate(_GROUP_OF):
        p, state = states[state].get(c, (_UNSEEN, 0))
        total += p
    return total / len(string)


def _order(value: str) -> tuple[int, str]:
    return zlib.crc32(value.encode("utf-8", "replace")), value


def _examples(strings: int):
    """Credentials and ordinary tokens of one task's texts, the first ``strings`` of each kind by their hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[str, set[str]] = {}
        for batch in slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                spans = find_by_rule(text or "")
                for kind, a, b in spans:
                    kept.setdefault(kind, set()).add(re.split(r"[:=]\x20*[\"']?", text[a:b], maxsplit=1)[-1] if kind == "assign" else text[a:b])
                for m in _TOKEN.finditer(text or ""):
                    if not any(a < m.end() and m.start() < b for _, a, b in spans):
                        kept.setdefault("ordinary", set()).add(m[0])
            kept = {kind: set(heapq.nsmallest(strings, values, key=_order)) for kind, values in kept.items()}
        rows = [(kind, value) for kind, values in kept.items() for value in values]
        kinds, values = zip(*rows) if rows else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(values, pa.string())], names=["kind", "value"])

    return run


def infer_formats(documents: DataFrame, strings: int = SAMPLE_STRINGS) -> dict[str, dict]:
    """Compiled automata by kind, and of ordinary tokens, from at most ``strings`` strings of each kind.

    All documents are searched, so a rare kind has its format too. Which strings count depends on their hash only.
    """
    order = F.crc32(F.col("value").cast("binary")), F.col("value")
    rows = documents.select("text").mapInArrow(_examples(strings), "kind string, value string").distinct()
    for part in (F.pmod(F.hash("value"), F.lit(256)), F.lit(0)):
        first = Window.partitionBy("kind", part).orderBy(*order)
        rows = rows.withColumn("n", F.row_number().over(first)).where(F.col("n") <= strings).drop("n")
    rows = rows.collect()
    examples = {k: sorted(r.value[:200] for r in rows if r.kind == k) for k in {r.kind for r in rows}}
    # Secrets that no rule finds are among the ordinary tokens too. They are few, so mixtures of
    # characters that few tokens have do not count as ordinary.
    ordinary = examples.get("ordinary", [])
    mixtures = Counter(frozenset(s.translate(_GROUP_OF)) for s in ordinary)
    examples["ordinary"] = [s for s in ordinary if mixtures[frozenset(s.translate(_GROUP_OF))] > len(ordinary) / 100]
    return {k: FormatAutomaton(strings).compiled() for k, strings in sorted(examples.items())}


def find_by_format(text: str, taken: list[tuple[str, int, int]], formats: dict[str, dict], margin: float = MARGIN) -> list[tuple[str, int, int]]:
    """Tokens outside the spans ``taken`` that a credential format explains better than ordinary text does."""
    ordinary, found = formats.get("ordinary"), []
    for m in _TOKEN.finditer(text) if ordinary and len(formats) > 1 else ():
        if any(a < m.end() and m.start() < b for _, a, b in taken):
            continue
        least = likelihood(ordinary, m[0]) + margin
        if any(likelihood(states, m[0]) > least for kind, states in formats.items() if kind != "ordinary"):
            found.append(("format", m.start(), m.end()))
    return found


def find_secrets(documents: DataFrame, formats: dict[str, dict]) -> DataFrame:
    """doc_id and secrets of every whole text: an array of (kind, start, end), by start, then kind.

    ``documents`` needs doc_id and text; others are ignored. Positions count code points, the end is
    exclusive. Spans of different rules may overlap; those found by format overlap no other. A null
    or empty text has none. Without any labelled credential, only the rules apply.
    """
    shared = documents.sparkSession.sparkContext.broadcast(formats)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = []
            for text in batch.column("text").to_pylist():
                spans = find_by_rule(text or "")
                more = find_by_format(text or "", spans, shared.value)
                found.append([dict(zip(("kind", "start", "end"), s)) for s in sorted(spans + more, key=lambda s: (s[1], KINDS.index(s[0])))])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], names=["doc_id", "secrets"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, secrets array<struct<kind: string, start: int, end: int>>")


def secret_scan(spark, data_dir: str) -> DataFrame:
    """Secrets in every text of ``documents``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_secrets(documents, infer_formats(documents))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"] != "format")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
