"""The main text of web pages, by the wrapper that the pages of a host share.

Pages of one host come from few layouts. Every page is read as a tree of its
block elements, in which repeated siblings count as one place. The most
frequent tree of a host is its wrapper, and simple tree matching finds, for
each place of a page, the place of the wrapper that it fills. Text that stays
the same there in nearly all articles of the host belongs to the template; what
varies is content. Parts that vary but are marked as something else, such as
menus, adverts and comments, are left out by their element or class names.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlens.operators.joins import small_side
from chatlens.plans.common import materialize
from chatlens.session import output_dir

# Template text stands in at least this share of a host's articles, and in so many.
CONSTANT_SHARE, LEAST_ARTICLES = 0.8, 5

# Deeper elements, and children after so many, count as the last ones before.
MAX_DEPTH, MAX_CHILDREN = 64, 64

# Comments, declarations, and tags with their attributes; an unfinished one reaches to the end.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z)
    |<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<marks>(?:=\s*+"[^"]*+(?:"|\Z)|=\s*+'[^']*+(?:'|\Z)|=|[^>=]++)*+)(?:>|\Z)""",
    re.S | re.X,
)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# Elements whose content is no markup, up to their end tag.
RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "noembed", "noframes", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that stand within a line of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
    "kbd", "label", "mark", "output", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
    "sup", "time", "tt", "u", "var",
}
# Elements whose start ends an open one of these, unless it lies outside the given ones.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "option": ({"option"}, {"select"}),
}
# Elements that never hold the article's own text.
ASIDE = {
    "head", "nav", "footer", "aside", "form", "template", "button", "select", "dialog", "menu", "svg", "math", "canvas",
    "audio", "video", "object", "datalist",
}
# Words in class names, ids and roles that mark such parts.
ASIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "dialog", "disqus", "footer",
    "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup",
    "promo", "promotion", "related", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
    "toolbar", "widget",
}


class Place:
    """A place in a page's tree: an element and its like siblings."""

    __slots__ = ("label", "number", "children")

    def __init__(self, label: str, number: int):
        self.label, self.number = label, number
        self.children: list[Place] = []


class Page:
    """The places of a page and its blocks of text, each with its place; parts marked as no content are left out."""

    def __init__(self, source: str):
        self.places = [Place("page", 0)]
        self.blocks: list[tuple[str, int]] = []
        self._text: list[str] = []
        # Open elements: tag, place, whether no content, and 2 within an article, 1 within main.
        self._open = [("page", self.places[0], False, 0)]
        self._tags = Counter()
        self._best, at = 0, 0
        while (found := MARKUP.search(source, at)) is not None:
            self._say(source[at : found.start()])
            at = found.end()
            tag = (found["tag"] or "").lower()
            if tag == "plaintext":
                break
            if found["end"]:
                self._close(tag)
            elif tag in RAW:
                over = re.compile(f"</{tag}(?![a-z0-9])", re.I).search(source, at)
                at = over.start() if over else len(source)
                if tag == "textarea":
                    self._end_block()
            elif tag:
                self._start(tag, found["marks"])
        self._say(source[at:])
        self._end_block()

    def _say(self, text: str) -> None:
        if text and not self._open[-1][2]:
            self._text.append(text)

    def _end_block(self) -> None:
        if self._text:
            # Character references never reach over markup.
            text = " ".join("".join(map(entities.unescape, self._text)).split())
            self._text = []
            inside = self._open[-1][3]
            if text and inside >= self._best:
                if inside > self._best:
                    self.blocks, self._best = [], inside
                self.blocks.append((text, self._open[-1][1].number))

    def _leave(self, tags: set[str], scope: set[str] = frozenset()) -> None:
        """Ends the innermost open element of ``tags``, and all within it, unless one of ``scope`` is nearer."""
        if not any(self._tags[t] for t in tags):
            return
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self._open[depth][0]
            if tag in tags:
                self._end_block()
                self._tags.subtract(e[0] for e in self._open[depth:])
                del self._open[depth:]
                return
            if tag in scope:
                return

    def _close(self, tag: str) -> None:
        if tag == "br":
            self._say(" ")
        elif tag == "p" and not self._tags[tag]:
            self._end_block()
        else:
            self._leave({tag})

    def _start(self, tag: str, marks: str) -> None:
        if tag == "br":
            self._say(" ")
            return
        names = {w for m in NAMES.finditer(marks) for w in re.findall("[a-z]+", (m[1] or m[2] or m[3] or "").lower())} if marks else set()
        named = names & ASIDE_NAMES and tag not in ("html", "body", "main")
        if tag in INLINE and not named and not self._open[-1][2]:
            return
        self._end_block()
        if tag in VOID:
            return
        if tag not in INLINE:
            self._leave(*CLOSES.get(tag, ({"p"}, {"td", "th", "button", "object"})))
        _, above, beside, inside = self._open[-1]
        # The header of an article holds its title; that of a page does not.
        outside = bool(beside or named or tag in ASIDE or (tag == "header" and not inside))
        place = above if beside else self._place(above, tag + "".join(f".{n}" for n in sorted(names)))
        inside = max(inside, {"main": 1, "article": 2}.get(tag, 0))
        self._open.append((tag, place, outside, inside))
        self._tags[tag] += 1

    def _place(self, above: Place, label: str) -> Place:
        if len(self._open) > MAX_DEPTH:
            return above
        for known in above.children:
            if known.label == label:
                return known
        if len(above.children) >= MAX_CHILDREN:
            return above.children[-1]
        place = Place(label, len(self.places))
        self.places.append(place)
        above.children.append(place)
        return place

    def outline(self) -> str:
        """The tree of places as text, as :func:`read_outline` takes it."""

        def told(place: Place) -> str:
            return place.label + "(" + "".join(map(told, place.children)) + ")"

        return told(self.places[0])


def read_outline(outline: str) -> Place:
    """The tree of an outline; places are numbered as they stand in it."""
    root, number = Place("", -1), 0
    stack = [root]
    for label, bracket in re.findall(r"([^()]*)([()])", outline):
        if bracket == ")":
            stack.pop()
            continue
        place = Place(label, number)
        number += 1
        stack[-1].children.append(place)
        stack.append(place)
    return root.children[0]


def match_trees(a: Place, b: Place) -> tuple[int, list[tuple[int, int]]]:
    """The most places that two trees have in common in the same order, by simple tree matching."""
    if a.label != b.label:
        return 0, []
    rows, columns = len(a.children), len(b.children)
    best = np.zeros((rows + 1, columns + 1), int)
    pairs = {}
    for i, x in enumerate(a.children):
        for j, y in enumerate(b.children):
            best[i + 1, j + 1] = max(best[i, j + 1], best[i + 1, j])
            if x.label == y.label:
                pairs[i, j] = match_trees(x, y)
                best[i + 1, j + 1] = max(best[i + 1, j + 1], best[i, j] + pairs[i, j][0])
    found, i, j = [(a.number, b.number)], rows, columns
    while i and j:
        if best[i, j] == best[i - 1, j]:
            i -= 1
        elif best[i, j] == best[i, j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            found += pairs[i, j][1]
    return int(best[rows, columns]) + 1, found


@lru_cache(maxsize=4096)
def slots(outline: str, wrapper: str) -> dict[int, int]:
    """For each place of a page, in the order of its outline, the place of the wrapper that it fills."""
    return dict(match_trees(read_outline(outline), read_outline(wrapper))[1])


def slotted_blocks(page: Page, wrapper: str) -> Iterator[tuple[str, int]]:
    """A page's blocks of text, each with its slot of the wrapper, -1 for none."""
    order, stack = {}, [page.places[0]]
    while stack:
        place = stack.pop()
        order[place.number] = len(order)
        stack += reversed(place.children)
    filled = slots(page.outline(), wrapper)
    return ((text, filled.get(order[place], -1)) for text, place in page.blocks)


def text_hash(text: str) -> int:
    """A 64-bit value of a text that is the same in every process."""
    return int.from_bytes(md5(text.encode("utf-8", "replace"), usedforsecurity=False).digest()[:8], signed=True)


def host_of(url: Column | str) -> Column:
    """The lower-case host of an address, empty if it has none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")))


def _each_page(df: DataFrame, schema: str, rows: Callable[..., Iterator[tuple]]) -> DataFrame:
    """Rows that ``rows`` makes of each row of ``df``."""
    names = [f.split()[0] for f in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for top in range(0, batch.num_rows, 64):
                part = batch.slice(top, 64)
                made = [r for values in zip(*(c.to_pylist() for c in part.columns)) for r in rows(*values)]
                if made:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*made)], names=names)

    return df.mapInArrow(run, schema)


def find_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper, constants`` for hosts whose articles share text, from ``pages`` (``host, html``).

    ``constants`` lists that text as pairs of a slot and a text's hash. An article
    counts once, by its longest block, however many copies of it there are.
    """
    outlines = _each_page(pages, "host string, outline string", lambda host, html: [(host, Page(html).outline())])
    counted = outlines.groupBy("host", "outline").agg(F.count(F.lit(1)).alias("n"))
    wrappers = counted.groupBy("host").agg(F.sum("n").alias("pages"), F.max(F.struct("n", "outline")).alias("most"))
    wrappers = wrappers.where(F.col("pages") >= LEAST_ARTICLES).select("host", F.col("most.outline").alias("wrapper"))
    wrappers = materialize(wrappers, f"{output_dir(pages.sparkSession, 'page_text')}/wrappers")

    def blocks(host: str, html: str, wrapper: str) -> set[tuple]:
        found = list(slotted_blocks(Page(html), wrapper))
        article = text_hash(max((t for t, _ in found), key=lambda t: (len(t), t), default=""))
        # A row without a slot stands for the article itself.
        return {(host, -1, 0, article)} | {(host, slot, text_hash(text), article) for text, slot in found if slot >= 0}

    schema = "host string, slot bigint, text bigint, article bigint"
    seen = _each_page(pages.join(small_side(wrappers), "host").select("host", "html", "wrapper"), schema, blocks)
    times = seen.distinct().groupBy("host", "slot", "text").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_ARTICLES)
    articles = times.where("slot = -1").select("host", F.col("n").alias("articles"))
    constant = times.where("slot >= 0").join(articles, "host").where(F.col("n") >= CONSTANT_SHARE * F.col("articles"))
    listed = constant.groupBy("host").agg(F.collect_list(F.struct("slot", "text")).alias("constants"))
    return wrappers.join(listed, "host")


def extract_text(df: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``df``'s columns but ``html_col``, plus ``text``, the main text of each page.

    White space within a block becomes one space, and blocks are joined by line
    breaks in page order. Where a page has an ``article`` (or ``main``) element,
    only text within it counts. A null or empty page has an empty text. Pages
    without a host form one host. An existing column ``text`` is replaced.
    """
    kept = [c for c in df.columns if c not in (html_col, "text")]
    pages = df.select(host_of(url_col).alias("host"), F.coalesce(html_col, F.lit("")).alias("html"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("kept"))
    wrappers = find_wrappers(pages.select("host", "html"))
    wrappers = materialize(wrappers, f"{output_dir(df.sparkSession, 'page_text')}/constants")
    schema = T.StructType([pages.schema["kept"], T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for top in range(0, batch.num_rows, 64):
                part = batch.slice(top, 64)
                texts = [main_text(*row) for row in zip(*(part.column(i).to_pylist() for i in range(3)))]
                yield pa.RecordBatch.from_arrays([part.column(3), pa.array(texts, pa.string())], names=["kept", "text"])

    joined = pages.join(small_side(wrappers), "host", "left").select("html", "wrapper", "constants", "kept")
    return joined.mapInArrow(run, schema).select("kept.*", "text")


def main_text(html: str, wrapper: str | None = None, constants: list[dict] | None = None) -> str:
    """A page's text without what its host's ``wrapper`` has as ``constants``."""
    page = Page(html)
    if not constants:
        return "\n".join(text for text, _ in page.blocks)
    template = {(c["slot"], c["text"]) for c in constants}
    return "\n".join(text for text, slot in slotted_blocks(page, wrapper) if (slot, text_hash(text)) not in template)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``."""
    pages = spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
