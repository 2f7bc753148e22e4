"""Main text of web pages: markup roles and a suffix array for each host.

Every page is cut into blocks of text with the role that its markup gives them.
What pages of a host repeat is boilerplate: the token streams of a host's pages
are joined, their suffixes are sorted, and stretches that several pages share
are found as neighbours in that order. They are removed, and the runs that are
unique to a page stay. An article that a page marks as such is kept whole, for
other pages may carry it too and menus may quote it; then what is unique but
stands outside the article goes as well.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.staging import per_row, staged

# Elements whose text is never read, and those that hold no main text.
SILENT = frozenset("script style noscript template svg iframe object textarea select head title".split())
CHROME = frozenset("nav header footer aside form button dialog menu".split())
ARTICLE = frozenset(("article", "main"))
# Anything else, text included, ends a head that is still open.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo br cite code data dfn em font i kbd label mark q s samp small span strong sub sup time tt u var wbr img".split())
# Class, id and role words of blocks that hold no main text. Only whole words
# count: "no-sidebar" and "has-comments" say something else.
NAME = (r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|comments?|replies|sidebar|menu|nav\w*|"
        r"breadcrumbs?|footer|header|share|social|related|newsletter|subscribe|popup|modal|contentinfo|complementary|search)")
CHROME_NAME = re.compile(rf"{NAME}(?:[_-](?:{NAME}|area|bar|box|buttons|form|links|list|posts|section|widget))*", re.I)

# Stretches of fewer tokens are not boilerplate, whoever repeats them.
LEAST_TOKENS = 8
# Pages of a host are held in groups of about this many characters of markup.
GROUP_CHARS = 4_000_000
BLANKS = re.compile(r"\s+")


class ArticleFound(Exception):
    """A page marks an article, and no more was asked."""


class Blocks(HTMLParser):
    """Collects (text, kind) blocks in page order; kind is "article", "open"
    (undecided), "chrome", or one that the whole page decides: "named" (chrome
    by its name, but an article may stand inside), "inner" (such an article) or
    "form"."""

    def __init__(self, stop_at_article: bool = False) -> None:
        super().__init__(convert_charrefs=True)
        self._stop_at_article = stop_at_article
        self.blocks: list[tuple[str, str]] = []
        self.marked = False  # whether an article outside of named elements has text
        self._open: list[tuple[str, str]] = []  # tag and kind
        self._parts: list[str] = []

    @property
    def _kind(self) -> str:
        return self._open[-1][1] if self._open else "open"

    def _end_block(self) -> None:
        text = BLANKS.sub(" ", "".join(self._parts)).strip()
        if text:
            self.blocks.append((text, self._kind))
            if self._stop_at_article and self._kind == "article":
                raise ArticleFound
            self.marked = self.marked or self._kind == "article" and any(tag == "article" for tag, _ in self._open)
        self._parts = []

    def _leave_head(self) -> None:
        for i, (tag, _) in enumerate(self._open):
            if tag == "head":
                del self._open[i:]
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self._open and self._open[-1][0] == "head" and tag not in IN_HEAD:
            self._leave_head()
        if tag == "br":
            self._parts.append(" ")
        if tag not in INLINE:
            self._end_block()
        if tag in VOID:
            return
        kind = self._kind
        if tag in SILENT:
            kind = "silent"
        elif kind not in ("silent", "chrome"):
            kind = self._kind_inside(kind, tag, attrs)
        self._open.append((tag, kind))

    @staticmethod
    def _kind_inside(kind: str, tag: str, attrs: list[tuple[str, str | None]]) -> str:
        """Kind of an element that begins inside one of ``kind``."""
        if tag in ARTICLE:
            # Comments and teasers may be articles too, but a page has one main.
            return "inner" if tag == "article" and kind in ("named", "inner") else "article"
        if tag in ("html", "body"):
            return kind
        titled = kind in ("article", "inner")  # where a header holds the title
        if tag in CHROME and tag != "form" and not (tag == "header" and titled):
            return "chrome"
        names = [n for name, value in attrs if name in ("class", "id", "role") for n in (value or "").split()]
        if any(CHROME_NAME.fullmatch(n) and not (titled and n.lower() == "header") for n in names):
            return "named"
        if tag == "form":
            return "form" if kind in ("open", "form") else "named"
        return kind

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] == tag:
                del self._open[i:]
                break
            if tag in INLINE and self._open[i][0] not in INLINE:
                break  # an inline end tag closes nothing around its block

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Browsers read anything that begins with <![ as a comment."""
        return self.parse_bogus_comment(i, 0)

    def handle_data(self, data: str) -> None:
        if self._open and self._open[-1][0] == "head" and data.strip():
            self._leave_head()
        if self._kind != "silent":
            self._parts.append(data)


def blocks(html: str | None, stop_at_article: bool = False) -> list[tuple[str, str]]:
    """(text, kind) of a page's blocks. A form that holds most of the text is
    the page's frame and undecided. An article inside an element with a chrome
    name stays "inner", and is kept, when no other is marked and it outweighs the
    text around it. Else both are chrome. With ``stop_at_article``, the first
    text of an article raises ArticleFound."""
    parser = Blocks(stop_at_article)
    parser.feed(html or "")
    parser.close()
    parser._end_block()
    chars = Counter()
    for text, kind in parser.blocks:
        chars[kind] += len(text)
    settled = {"named": "chrome"}
    if chars["article"] or chars["form"] <= chars["open"]:
        settled["form"] = "chrome"
    else:
        settled["form"] = "open"
    if parser.marked or chars["inner"] <= chars["article"] + chars["open"]:
        settled["inner"] = "chrome"
    return [(text, settled.get(kind, kind)) for text, kind in parser.blocks]


def repeated_tokens(tokens: np.ndarray, pages: np.ndarray, least: int) -> np.ndarray:
    """True for tokens inside a stretch of ``least`` tokens or more that two
    pages share.

    ``tokens`` are the joined streams as numbers, ``pages`` says whose each
    token is. Suffixes are sorted by doubling, as far as ``least`` tokens: equal
    neighbours in that order share a stretch, and longer ones are covered by
    overlapping stretches.
    """
    size = len(tokens)
    covered = np.zeros(size, dtype=bool)
    if size < least:
        return covered
    rank, width = np.unique(tokens, return_inverse=True)[1].astype(np.int64), 1
    while width < least:
        step = min(width, least - width)
        pair = rank[: len(rank) - step] * (rank.max() + 1) + rank[step:]
        rank, width = np.unique(pair, return_inverse=True)[1].astype(np.int64), width + step
    start = np.arange(len(rank))
    whole = pages[start] == pages[start + least - 1]  # no stretch runs over a page's end
    order = np.argsort(rank[whole], kind="stable")
    suffix = start[whole][order]
    if not len(suffix):
        return covered
    first = np.flatnonzero(np.concatenate([[True], np.diff(rank[suffix]) != 0]))
    lowest, highest = np.minimum.reduceat(pages[suffix], first), np.maximum.reduceat(pages[suffix], first)
    hits = suffix[np.repeat(lowest != highest, np.diff(np.append(first, len(suffix))))]
    return _stretched(size, hits, least)


def _stretched(size: int, starts: np.ndarray, least: int) -> np.ndarray:
    """True for tokens inside a stretch of ``least`` tokens from one of ``starts``."""
    edge = np.zeros(size + 1, dtype=np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + least, -1)
    return np.cumsum(edge[:-1]) > 0


def stretch_digests(words: list[str]) -> np.ndarray:
    """64-bit digest of the LEAST_TOKENS words from each place on, as far as
    there are so many; the same in every process."""
    count = max(0, len(words) - LEAST_TOKENS + 1)
    digests = np.zeros(count, dtype=np.uint64)
    if count:
        tokens = pd.util.hash_array(np.array(words, dtype=object))
        for k in range(LEAST_TOKENS):
            digests = digests * np.uint64(0x9E3779B97F4A7C15) + tokens[k : k + count]
    return digests.view(np.int64)


def unique_run(words: list[str], covered: np.ndarray) -> str:
    """A block's words without its covered stretches. A short covered stretch at
    the edge of a block belongs to what repeats beside it, and stays."""
    if covered.all():
        return ""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], covered.view(np.int8), [0]])))
    keep = ~covered
    for start, end in edges.reshape(-1, 2):
        keep[start:end] = end - start < LEAST_TOKENS
    return " ".join(w for w, k in zip(words, keep) if k)


def _main_texts(group: pd.DataFrame, elsewhere: pd.DataFrame) -> pd.DataFrame:
    """Main text of the pages of one group of a host; ``elsewhere`` has the
    digests of their stretches that pages of any group of the host repeat."""
    words, owner, spans = [], [], []
    for page, (texts, kinds) in enumerate(zip(group["texts"], group["kinds"])):
        for text, kind in zip(texts, kinds):
            parts = text.split(" ")
            spans.append((page, kind, len(words), len(words) + len(parts)))
            words += parts
            owner += [page] * len(parts)
    pages = np.array(owner, dtype=np.int64)
    covered = repeated_tokens(pd.factorize(np.array(words, dtype=object))[0], pages, LEAST_TOKENS)
    if len(elsewhere):
        starts = np.flatnonzero(np.isin(stretch_digests(words), elsewhere["digest"].to_numpy()))
        starts = starts[pages[starts] == pages[starts + LEAST_TOKENS - 1]]
        covered |= _stretched(len(words), starts, LEAST_TOKENS)
    has_article = ["article" in kinds for kinds in group["kinds"]]
    lines: list[list[str]] = [[] for _ in has_article]
    for page, kind, start, end in spans:
        if kind in ("article", "inner"):
            lines[page].append(" ".join(words[start:end]))
        elif kind == "open" and not has_article[page]:
            unique = unique_run(words[start:end], covered[start:end])
            lines[page] += [unique] if unique else []
    return pd.DataFrame({"page_id": group["page_id"], "url": group["url"], "text": ["\n".join(x) for x in lines]})


def _page_digests(marked: bool) -> Callable[..., Iterator[tuple]]:
    """Yields (bucket, digest) for the distinct stretches of a page that marks
    an article, or of one that doesn't."""

    def rows(html: str | None, bucket: str) -> Iterator[tuple]:
        try:
            found = [b for b in blocks(html, stop_at_article=not marked) if b[1] != "chrome"]
        except ArticleFound:
            return
        if any(kind == "article" for _, kind in found) == marked:
            words = [word for text, _ in found for word in text.split(" ")]
            for digest in np.unique(stretch_digests(words)).tolist():
                yield bucket, digest

    return rows


def _repeated_across_groups(pages: DataFrame) -> DataFrame:
    """bucket and digest of the stretches of pages without an article that
    several pages of their host hold, for ``pages`` (html, host, bucket) of
    hosts with several groups. Pages with an article are only asked where a
    host has others."""
    host = F.regexp_replace("bucket", " [0-9]+$", "").alias("host")
    schema = pa.schema([("bucket", pa.string()), ("digest", pa.int64())])

    def digests(part: DataFrame, marked: bool) -> DataFrame:
        return part.select("html", "bucket").mapInArrow(
            per_row(_page_digests(marked), schema), "bucket string, digest long").select(host, "bucket", "digest")

    undecided = staged(digests(pages, False), "page-stretches")
    others = digests(pages.join(undecided.select("host").distinct(), "host", "leftsemi"), True)
    # Counted in every task first, so a menu of all pages is a few partial counts.
    repeated = (
        undecided.select("host", "digest").unionByName(others.select("host", "digest"))
        .groupBy("host", "digest").agg(F.count(F.lit(1)).alias("pages")).filter("pages > 1")
    )
    return undecided.distinct().join(repeated, ["host", "digest"], "leftsemi").select("bucket", "digest")


def main_text(pages: DataFrame, group_chars: int = GROUP_CHARS) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html; other columns are
    ignored): page_id, url, text and n_chars (code points).

    Blocks are joined by line breaks, white space inside a block is one blank,
    and character references are decoded. Null or empty pages have an empty
    text, pages without a URL are compared with each other, and repeated rows
    are reported again. An empty table gives an empty result.

    A large host is dealt at random over groups of about ``group_chars``
    characters of markup. What its pages repeat is counted over all groups, so
    the size of a group doesn't change the result.
    """
    fields = [("page_id", pa.int64()), ("url", pa.string()), ("texts", pa.list_(pa.string())),
              ("kinds", pa.list_(pa.string())), ("bucket", pa.string())]

    def parse(page_id: int | None, url: str | None, html: str | None, bucket: str) -> Iterator[tuple]:
        found = [b for b in blocks(html) if b[1] != "chrome"]
        yield page_id, url, [t for t, _ in found], [k for _, k in found], bucket

    rows = pages.select(
        F.col("page_id").cast("long"), "url", "html",
        F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z]+://([^/?#]+)", 1), F.lit(""))).alias("host"),
    )
    large = staged(
        rows.groupBy("host").agg(F.ceil(F.sum(F.length("html")) / group_chars).alias("groups")).filter("groups > 1"),
        "large-hosts",
    )
    group = F.pmod(F.xxhash64("page_id", "url"), F.coalesce("groups", F.lit(1)))
    # One string, so that the groups of a host are dealt to different tasks.
    dealt = rows.join(large, "host", "left").withColumn("bucket", F.concat_ws(" ", "host", group))
    return (
        dealt.select("page_id", "url", "html", "bucket")
        .mapInArrow(per_row(parse, pa.schema(fields), 1000),
                    "page_id long, url string, texts array<string>, kinds array<string>, bucket string")
        .groupBy("bucket")
        .cogroup(_repeated_across_groups(dealt.filter("groups > 1")).groupBy("bucket"))
        .applyInPandas(_main_texts, "page_id long, url string, text string")
        .withColumn("n_chars", F.length("text").cast("long"))
    )
