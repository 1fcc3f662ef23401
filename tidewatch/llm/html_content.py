"""Main text of web pages by a maximum-scoring run of words.

A page is a sequence of tags and words. Words score by where they stand, tags cost something, and
the contiguous region with the highest sum is the article. One linear scan finds it. The weights
come from labelled pages: those whose markup names the article. A tag that hardly ever stands
inside articles costs much, and words of an element that never does count against the region.

Elements that never belong to an article's text (menus, notices, adverts, forms, comments and the
like, by tag or by class, id and role) are left out wherever they stand, also inside the region.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.words import slices

SAMPLE_PAGES = 2000  # labelled pages to learn from, chosen by a hash of page_id
FEATURES = 10_000  # most frequent tags and contexts that get a weight

# A quote that no blank, slash or tag end follows closes nothing: its partner is missing. Every tag matches
# at the first attempt, so pages with stray quotes take no longer.
_ATTRIBUTES = r"(?:[^>\"']|\"[^\"]*\"(?=[\s/>]|\Z)|'[^']*'(?=[\s/>]|\Z)|[\"'])*+"
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|noscript|template|textarea|svg|title)\b{_ATTRIBUTES}(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)(" + _ATTRIBUTES + r")(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

_ARTICLE = {"article", "main"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_OUTSIDE = {"aside", "button", "dialog", "footer", "form", "head", "header", "iframe", "menu", "nav", "select"}
_OUTSIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|login|masthead|menu|modal|nav|navbar|navigation"
    r"|newsletter|notice|popup|promo\w*|related|repl(?:y|ies)|respond|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)


def page_parts(page: str) -> Iterator[tuple[str, str | None, bool, bool]]:
    """The page in order as (feature, text, outside, in article).

    A tag has no text and its name as feature. A piece of text has the nearest block or section
    around it as feature. ``outside`` marks what never belongs to an article, tags included.
    """
    open_: list[tuple[str, str, bool, bool]] = []  # element, feature of its text, outside, in article
    at = 0
    context, outside, inside = "", False, False
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            yield context, page[at : m.start()], outside, inside
        at = m.end()
        if m[3] is None:
            continue
        name = m[3].lower()
        if m[2]:
            for k in range(len(open_) - 1, -1, -1):
                if open_[k][0] == name:
                    del open_[k:]
                    break
            yield "/" + name, None, outside, inside
        else:
            named = " ".join(filter(None, (x for groups in _NAMES.findall(m[4]) for x in groups)))
            feature = f"{name}.{named}" if named else name
            if name in _ARTICLE:
                # An article ends whatever was left open before it by mistake.
                outside = False
            out = outside or name in _OUTSIDE or (name not in _ARTICLE and name != "body" and bool(named) and bool(_OUTSIDE_NAMES.search(named)))
            yield feature, None, out, inside
            if name in _VOID or m[4].endswith("/"):
                continue
            open_.append((name, context if name in _INLINE else feature, out, inside or name in _ARTICLE))
        context, outside, inside = open_[-1][1:] if open_ else ("", False, False)
    if at < len(page):
        yield context, page[at:], outside, inside


def _observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        seen: dict[tuple[str, bool], list[int]] = {}
        for page in batch.column("html").to_pylist():
            for feature, text, outside, inside in page_parts(page):
                if outside:
                    continue
                count = seen.setdefault((feature, text is None), [0, 0])
                count[inside] += 1 if text is None else len(text.split())
        rows = [(f, tag, out, within) for (f, tag), (out, within) in seen.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.bool_(), pa.int64(), pa.int64()))] if rows else [pa.array([], t) for t in (pa.string(), pa.bool_(), pa.int64(), pa.int64())],
            names=["feature", "tag", "out", "within"],
        )


def learn_weights(pages: DataFrame, sample: int = SAMPLE_PAGES) -> dict[tuple[str, bool], float]:
    """Weights of tags and of words by context, from pages that mark their article."""
    labelled, order = F.col("html").rlike(r"(?i)<(article|main)\b"), F.xxhash64("page_id")
    last = pages.where(labelled).select(order.alias("order")).orderBy("order").limit(sample).agg(F.max("order")).first()[0]
    chosen = pages.select("html").where(order <= F.lit(last)).where(labelled)
    counts = chosen.mapInArrow(_observe, "feature string, tag boolean, out long, within long").groupBy("feature", "tag").agg(F.sum("out").alias("out"), F.sum("within").alias("within"))
    rows = counts.orderBy((F.col("out") + F.col("within")).desc(), "feature", "tag").limit(FEATURES).collect()
    weights = {}
    for r in rows:
        odds = math.log((r.within + 1) / (r.out + 1))
        weights[r.feature, r.tag] = min(-0.1, max(-5.0, odds)) if r.tag else min(3.0, max(-3.0, odds))
    return weights


def main_text(page: str, weights: dict[tuple[str, bool], float]) -> str:
    """Text of the best region: character references decoded, blanks and block borders as one space."""
    best, start, stop, total, begin = 0.0, 0, 0, 0.0, 0
    parts = []
    for feature, text, outside, _ in page_parts(page):
        if text is None:
            score = -0.1 if outside else weights.get((feature, True), -0.3)
            # A tag between words of one block joins them; any other separates them.
            text = "" if feature.lstrip("/").split(".")[0] in _INLINE else " "
        elif outside:
            score, text = 0.0, ""
        else:
            score = len(text.split()) * max(0.2, weights.get((feature, False), 1.0))
            text = html.unescape(text)
        parts.append(text)
        total += score
        if total <= 0:
            total, begin = 0.0, len(parts)
        elif total > best:
            best, start, stop = total, begin, len(parts)
    return " ".join("".join(parts[start:stop]).split())


def extract_text(pages: DataFrame, weights: dict[tuple[str, bool], float]) -> DataFrame:
    """page_id, url and text (the main text, empty if there is none) of every whole page.

    ``pages`` needs page_id, url and html; others are ignored. A null html gives an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(p or "", shared.value) for p in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")


def html_content(spark, data_dir: str) -> DataFrame:
    """Main text of every page of ``pages``."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_text(pages, learn_weights(pages)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
