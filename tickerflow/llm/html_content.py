"""Main text of web pages by maximum-scoring subsequence.

A page becomes a sequence of text runs and tags.  Every word scores by where it stands
(the kind of section around it, its block element, inside a link or not), and every tag
costs a little.  One linear scan finds the contiguous region with the highest total; its
text blocks are the main text.

What a section is called, such as menu, advert or comments, adds to the score of its
words.  If they then score below 0, they count only the cost of their tags and are left
out.  Names that often stand for the layout around an article (a form, a sidebar) mean
little there: ``<article>`` and ``<main>`` start afresh inside them, and they are passed
over where a page would have no text otherwise.

The weights are log-odds learned from labelled pages: pages whose markup names one
article, which says for every word whether it is content.  Places that no labelled page
has keep the default weights.

Null and empty pages, and pages without words, give an empty text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow._shipping import ship_by_value
from tickerflow.llm.sampling import sample_by_hash

ship_by_value()

MAX_LABELLED = 5_000
#: A quote opens a value only right after '='; elsewhere, as in <p class=it's>, it is a character like others.
ATTRIBUTES = r"""(?:[^>=]|=\s*+(?:"[^"]*+"|'[^']*+')?+)*"""
MARKUP = re.compile((
    r"<!--.*?(?:-->|\Z)"
    # without an end tag, these hide the rest of the page
    r"|<(script|style|noscript|template|iframe|textarea)\bATTRIBUTES>.*?(?:</\1\s*>|\Z)"
    # without an end tag of their own, these hide nothing
    r"|<(svg|select|button)\bATTRIBUTES(?<!/)>(?:(?!<\2\b).)*?</\2\s*>"
    # the head ends with its last element, whether </head> follows or not
    r"|<head\bATTRIBUTES>(?:\s++|<!--.*?-->|<(?:meta|link|base)\bATTRIBUTES>"
    r"|<(title|script|style|noscript|template)\bATTRIBUTES>.*?</\3\s*>)*+"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)(ATTRIBUTES)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)").replace("ATTRIBUTES", ATTRIBUTES), re.DOTALL | re.IGNORECASE)
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split())
SECTIONS = frozenset("""article aside blockquote details dialog div dl figure footer form header main menu nav ol
    section table ul""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Section kinds by tag, then by words in the class, id or role.
KIND_BY_TAG = {"nav": "menu", "menu": "menu", "footer": "footer", "header": "header", "aside": "aside",
               "form": "form", "dialog": "notice"}
KIND_BY_NAME = (
    ("advert", r"ads?|advert\w*|sponsor\w*|promo\w*|banner"),
    ("comments", r"comments?|replies|disqus"),
    ("menu", r"nav|navbar|navigation|menu|breadcrumbs?|pagination|pager|toc"),
    ("notice", r"cookies?|consent|notice|popup|modal|gdpr|newsletter|subscribe|paywall"),
    ("share", r"share|sharing|social"),
    ("footer", r"footer|contentinfo"),
    ("sidebar", r"sidebar|related|widget|recommend\w*|complementary"),
    ("header", r"header|masthead|topbar"),
    ("form", r"form|search|login|signup"),
    ("vague", r"discussion|respond|reply|side|aside|alert|copyright|legal"),
)
#: What a kind adds to the score of a word, where no labelled page has told.
KIND_WEIGHT = {"sidebar": -2.0, "header": -2.0, "form": -2.0, "vague": -0.5}
OTHER_KINDS = -4.0
#: Kinds that may also be the name of the layout around an article.
LAYOUT = frozenset(["sidebar", "header", "form", "vague"])
_NAMES = re.compile("|".join(f"(?P<{k}>(?<![a-z0-9])(?<!no-)(?<!with-)(?<!without-)(?<!has-)(?:{p})(?![a-z0-9]))" for k, p in KIND_BY_NAME), re.IGNORECASE)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


@dataclass
class Run:
    """Text between two tags."""
    words: list[str]
    place: tuple[str, str, bool]  # section kind, block element, inside a link
    block: int                    # runs of one block share this number
    tags: int                     # tags since the run before
    labelled: bool                # in the page's article, but not in an advert or the like inside it
    glued: bool                   # no white space between this run and the one before


@dataclass(frozen=True)
class ContentWeights:
    words: dict[tuple[str, str, bool], float] = field(default_factory=dict)
    tag: float = -0.1

    def of(self, place: tuple[str, str, bool]) -> float:
        known = self.words.get(place)
        if known is not None:
            return known
        kind, _, link = place
        return (-0.5 if link else 1.0) + (KIND_WEIGHT.get(kind, OTHER_KINDS) if kind else 0.0)

    def leaves_out(self, place: tuple[str, str, bool]) -> bool:
        """Whether the words of a named section are no content."""
        return place[0] != "" and self.of(place) < 0


def section_kind(tag: str, attributes: str, inside_article: bool) -> str:
    """What a section is, or '' if it may hold content."""
    if tag in KIND_BY_TAG and not (tag == "header" and inside_article):
        return KIND_BY_TAG[tag]
    if tag in ("article", "main", "body", "html") or not attributes:
        return ""
    for m in _NAMED.finditer(attributes):
        if found := _NAMES.search(m[1] or m[2] or m[3] or ""):
            if not (found.lastgroup == "header" and inside_article):
                return found.lastgroup
    return ""


def runs(page: str) -> Iterator[Run]:
    """The text runs of a page in order."""
    open_sections: list[tuple[str, str]] = []  # tag, kind (inherited)
    element, block, tags, links, articles, at, ends_in_space = "", 0, 0, 0, 0, 0, True
    end = len(page)
    while at <= end:
        m = MARKUP.search(page, at)
        upto = m.start() if m else end
        if upto > at:
            text = html.unescape(page[at:upto])
            if words := text.split():
                kind = open_sections[-1][1] if open_sections else ""
                yield Run(words, (kind, element, links > 0), block, tags, articles > 0 and kind in ("", "vague"),
                          not ends_in_space and not text[0].isspace())
                tags, ends_in_space = 0, text[-1].isspace()
            elif text:
                ends_in_space = True
        if not m:
            return
        at = m.end()
        tag = (m[5] or "").lower()
        if not tag:
            continue
        tags += 1
        if tag == "br":
            ends_in_space = True
        if tag in BLOCKS:
            block += 1
            ends_in_space = True
            links = 0 if tag not in ("li", "div") else links
            element = "" if m[4] else tag
        if tag == "a":
            links = 0 if m[4] else 1
        if tag in SECTIONS and not m[6].endswith("/"):
            if not m[4]:
                outer = open_sections[-1][1] if open_sections else ""
                if tag in ("article", "main") and outer in LAYOUT:
                    outer = ""
                own = section_kind(tag, m[6], articles > 0) if not outer or outer in LAYOUT else ""
                open_sections.append((tag, own or outer))
                articles += tag == "article"
            elif any(t == tag for t, _ in open_sections):
                while True:
                    closed, _ = open_sections.pop()
                    articles -= closed == "article"
                    if closed == tag:
                        break


def best_region(scores: list[tuple[float, float]]) -> tuple[int, int]:
    """First and last item of the contiguous region with the highest total, (0, -1) if none is above 0.

    Each item has the cost of what stands before it, which counts only inside a region,
    and its own score.  Of equal regions the first and longest wins.
    """
    best, region, total, start = 0.0, (0, -1), 0.0, 0
    for i, (before, own) in enumerate(scores):
        if total + before > 0:
            total += before + own
        else:
            total, start = own, i
        if total > best or total == best > 0 and start == region[0]:
            best, region = total, (start, i)
    return region


def region_text(every: list[Run], weights: ContentWeights) -> str:
    """The text of the best region, without the sections that are no content."""
    left_out = [weights.leaves_out(r.place) for r in every]
    first, last = best_region([(r.tags * weights.tag, 0.0 if out else len(r.words) * weights.of(r.place))
                               for r, out in zip(every, left_out)])
    lines: list[str] = []
    block = None
    for r, out in zip(every[first:last + 1], left_out[first:last + 1]):
        if out:
            continue
        text = " ".join(r.words)
        if r.block != block:
            lines.append(text)
        else:
            lines[-1] += text if r.glued else " " + text
        block = r.block
    return "\n".join(lines)


def main_text(page: str | None, weights: ContentWeights = ContentWeights()) -> str:
    every = list(runs(page or ""))
    return region_text(every, weights) or region_text(
        [replace(r, place=("", *r.place[1:])) if r.place[0] in LAYOUT else r for r in every], weights)


def plain_text(page: str | None) -> str:
    """All visible text of a page, one line per block."""
    lines: list[str] = []
    block = None
    for r in runs(page or ""):
        if r.block != block:
            lines.append("")
        lines[-1] += ("" if r.glued or not lines[-1] else " ") + " ".join(r.words)
        block = r.block
    return "\n".join(lines)


def fit_weights(pages: DataFrame, page_id: str = "page_id", html_col: str = "html",
                max_pages: int = MAX_LABELLED) -> ContentWeights:
    """Learn word weights from the pages that mark their article among about ``max_pages`` pages."""
    labelled = (sample_by_hash(pages, page_id, max_pages).select(F.col(html_col).alias("html"))
                .where(F.col("html").rlike("(?i)<article[\\s>]")))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for b in batches:
            for page in b.column(0):
                for r in runs(page.as_py()):
                    seen[(*r.place, r.labelled)] += len(r.words)
        columns = list(zip(*seen)) or [(), (), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.bool_()),
             pa.array(columns[3], pa.bool_()), pa.array(seen.values(), pa.int64())],
            ["section", "element", "link", "content", "n"])

    places = (labelled.mapInArrow(counted, "section string, element string, link boolean, content boolean, n long")
              .groupBy("section", "element", "link")
              .agg(F.sum(F.when(F.col("content"), F.col("n")).otherwise(0)).alias("inside"),
                   F.sum(F.when(F.col("content"), 0).otherwise(F.col("n"))).alias("outside")).collect())
    return ContentWeights({(r["section"], r["element"], r["link"]):
                           math.log((r["inside"] + 0.5) / (r["outside"] + 0.5)) for r in places})


def extract_main_text(pages: DataFrame, weights: ContentWeights, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``; a column of that name is replaced."""

    @F.pandas_udf("string")
    def extracted(values: pd.Series) -> pd.Series:
        return values.map(lambda page: main_text(page, weights))

    return pages.withColumn("text", extracted(F.coalesce(F.col(html_col), F.lit(""))))
