"""Main text of web pages, by a style tree of each site.

The pages of a host are merged into one tree: a node for each path of elements, with how
many pages have it, the ways its children are arranged, and the texts found in it. A
branch whose arrangement and texts are much the same on page after page says little about
any one page: its importance, an entropy between 0 and 1, is low, and it is cut from the
host's pages. Sites of a few pages show no such pattern, so elements that by their tag,
role or class are navigation, adverts, forms or comments are cut as well. If most of what
is left lies in elements marked as the article, the rest is left out.

Forms and class names can also wrap the article ("has-sidebar"). Such an element stays if
it, with others of its name, holds most of the page's text outside links, or the only article.

Defined results: a null page has the text of an empty one, an empty string. Pages with a
null address form one site.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loyalmix.storage import scratch_dir

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td"
    " tfoot th thead tr ul".split()
)
#: Start tags that end an open paragraph, list item or table part.
ENDS_PARAGRAPH = BLOCKS - frozenset("caption dd dt li tbody td tfoot th thead tr legend summary body html".split())
SIBLINGS = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
    "th": ("td", "th"), "option": ("option",),
}
#: Elements that hold no article text.
NOT_TEXT = frozenset(
    "aside button canvas datalist dialog embed footer head iframe input link map menu meta nav noscript object"
    " script select style svg template textarea title video audio".split()
)
ARTICLE = frozenset(("article", "main"))
ROLES = frozenset("banner complementary contentinfo dialog navigation search menu menubar alert".split())
#: Words of class and id names that mark an element as not the article.
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|banner|breadcrumbs?|comments?|commentlist|cookies?|consent|disqus|footer"
    r"|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|replies"
    r"|respond|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Those whose text may be longer than the article, or lie in article elements of its own.
ASIDES = re.compile(
    r"(?:^|[_-])(?:ads?|advert\w*|adsense|comments?|commentlist|cookies?|consent|disqus|gdpr|modal|popup|related|replies"
    r"|respond)(?:$|[_-])",
    re.IGNORECASE,
)
WHITE = re.compile(r"\s+")
NUMBER = re.compile(r"[0-9]")

#: Branches of lower importance are cut.
IMPORTANCE = 0.2
#: A site needs so many pages with a branch before alikeness means anything.
LEAST_PAGES = 5


@lru_cache(100_000)
def _marked(names: str) -> tuple[str, ...]:
    """The names that mark an element as not the article."""
    return tuple(name for name in names.split() if MARKS.search(name))


@lru_cache(100_000)
def _place(tag: str, names: str) -> str:
    """What an element is called in the style tree.

    Names with a number ("post-3") are often another on every page, which would hide that the
    pages are alike. They don't count.
    """
    steady = " ".join([name for name in names.split() if not NUMBER.search(name)])
    return f"{tag}.{steady}" if steady else tag


@lru_cache(100_000)
def _aside(names: tuple[str, ...]) -> bool:
    return any(map(ASIDES.search, names))


class _Element(NamedTuple):
    """An open element, with what it has from those around it."""

    tag: str = ""
    label: str = ""
    cut: bool = False
    article: bool = False
    linked: bool = False
    marks: tuple[tuple[str, ...], ...] = ()  # names of each form or marked element it lies in
    outside: int = 0  # how many of them lie around the article


class _Page(HTMLParser):
    """Splits a page into blocks of text, each with the path of elements it lies in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.path = [_Element()]
        self.parts: list[tuple[str, _Element]] = []  # the open block's text
        self.blocks: list[tuple[str, bool, list[tuple[str, _Element]]]] = []  # path, inside an article, text
        self.articles = 0
        self.headed: set[str] = set()  # marks with the page's heading inside
        self.titled = False  # whether an article has the heading

    def end_block(self) -> None:
        if any(text and not text.isspace() for text, _ in self.parts):
            self.blocks.append(("/".join([e.label for e in self.path[1:]]), self.path[-1].article, self.parts))
        self.parts = []

    def wrappers(self) -> set[str]:
        """Names of forms and marked elements that hold most of the page's text outside links.

        Asides count only if the page's heading is in them: comments can be longer than the article.
        If the heading is in an article, text outside articles doesn't count.
        """
        sizes: Counter[tuple[tuple[str, ...], ...]] = Counter()
        for _, _, parts in self.blocks:
            for text, element in parts:
                if not element.cut and not element.linked and (element.article or not self.titled):
                    sizes[element.marks] += len(text.strip())

        for marks in list(sizes):
            if any(_aside(names) and self.headed.isdisjoint(names) for names in marks):
                del sizes[marks]
        held: Counter[str] = Counter()
        for marks, size in sizes.items():
            for name in {name for names in marks for name in names}:
                held[name] += size
        return {name for name, size in held.items() if 2 * size > sizes.total()}

    def kept(self) -> Iterator[tuple[str, str, bool]]:
        """Path, text and whether inside an article, of each block, without what is cut by kind."""
        wrappers = self.wrappers()

        def is_cut(element: _Element) -> bool:
            return element.cut or any(
                wrappers.isdisjoint(names) and (self.articles != 1 or i >= element.outside or _aside(names))
                for i, names in enumerate(element.marks)
            )

        for path, article, parts in self.blocks:
            if text := WHITE.sub(" ", "".join([text for text, element in parts if not is_cut(element)])).strip():
                yield path, text, article

    def close_to(self, tags: tuple[str, ...], stop: frozenset[str]) -> None:
        """End the innermost open element of ``tags``, unless one of ``stop`` is nearer."""
        for i in range(len(self.path) - 1, 0, -1):
            if self.path[i].tag in tags:
                self.end_block()
                del self.path[i:]
                return
            if self.path[i].tag in stop:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
            return
        if tag in ENDS_PARAGRAPH:
            self.close_to(("p",), ENDS_PARAGRAPH - {"p"})
        elif tag in SIBLINGS:
            self.close_to(SIBLINGS[tag], frozenset(("ul", "ol", "dl", "table", "select")))
        if tag in BLOCKS:
            self.end_block()
        if tag in VOID:
            return
        named = dict(attrs)
        names = f"{named.get('class') or ''} {named.get('id') or ''}".strip()
        label = f"{tag}.{names}" if names else tag
        role = (named.get("role") or "").lower()
        _, _, cut, article, linked, marks, outside = self.path[-1]
        article = article or tag in ARTICLE
        cut = (
            cut or tag in NOT_TEXT or (tag == "header" and not article) or "hidden" in named
            or role in ROLES or named.get("aria-hidden") == "true"
        )
        if tag == "main":
            marks, outside = (), 0
        elif tag == "article":
            outside = len(marks)
            self.articles += not cut
        elif tag == "form" or role == "form":
            marks += ((label,),)
        elif names and tag not in ("html", "body") and (found := _marked(names)):
            marks += (found,)
        if tag == "h1":
            self.headed.update(name for names in marks for name in names)
            self.titled = self.titled or (article and not cut)
        self.path.append(_Element(tag, _place(tag, names), cut, article, linked or tag == "a", marks, outside))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        for i in range(len(self.path) - 1, 0, -1):
            if self.path[i].tag == tag:
                del self.path[i:]
                return
            if self.path[i].tag in ("td", "th", "table", "article", "body") and tag not in BLOCKS:
                return  # a stray inline end tag doesn't end the block around it

    def handle_data(self, data: str) -> None:
        self.parts.append((data, self.path[-1]))


def blocks(html: str | None) -> list[tuple[str, str, bool]]:
    """The page's blocks of text that aren't cut by kind: path, text, whether in an article."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    return list(page.kept())


def _branches(path: str) -> Iterator[str]:
    at = -1
    while (at := path.find("/", at + 1)) >= 0:
        yield path[:at]
    yield path


def _nodes(pages: pd.Series) -> pd.Series:
    """For each branch of a page: how what lies in it is arranged, what it says, and a hash of the page's text."""

    def of(html: str | None) -> list[tuple[str, int, int, int]]:
        inside: dict[str, tuple[list[str], list[str]]] = {}
        found = blocks(html)
        for path, text, _ in found:
            for branch in _branches(path):
                look, content = inside.setdefault(branch, ([], []))
                look.append(path)
                content.append(text)
        signed = lambda parts: xxh64_intdigest("\n".join(parts)) - (1 << 63)
        page = signed([part for path, text, _ in found for part in (path, text)])
        return [(path, signed(a), signed(b), page) for path, (a, b) in inside.items()]

    return pages.map(of)


NODES = "array<struct<path string, look long, content long, page long>>"


def site(url: Column) -> Column:
    """The host of an address, in lower case."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))


def style_tree(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """One row per branch of each site: host, path, pages, importance (0 to 1).

    The importance is the larger of two entropies over the site's pages, of the ways a
    branch is arranged and of what it says; 1 if every page differs, 0 if all are alike.
    Copies of a page count once. What is cut by kind doesn't count, so copies may differ in it.
    """
    nodes = pages.select(site(F.col(url)).alias("host"), F.explode(F.pandas_udf(_nodes, NODES)(F.col(html))).alias("n")).select("host", "n.*")
    alike = nodes.distinct().groupBy("host", "path", "look", "content").agg(F.count(F.lit(1)).alias("n"))

    def entropy_of(feature: str) -> DataFrame:
        counts = alike.groupBy("host", "path", feature).agg(F.sum("n").alias("n"))
        total, weighted = F.sum("n"), F.sum(F.col("n") * F.log("n"))
        entropy = F.when(total < 2, F.lit(1.0)).otherwise(1 - weighted / (total * F.log(total)))
        return counts.groupBy("host", "path").agg(total.alias("pages"), entropy.alias("importance"))

    both = entropy_of("look").unionByName(entropy_of("content"))
    return both.groupBy("host", "path").agg(F.max("pages").alias("pages"), F.max("importance").alias("importance"))


def noise(tree: DataFrame, importance: float = IMPORTANCE, least_pages: int = LEAST_PAGES) -> DataFrame:
    """The paths to cut from each site's pages: host, noise (array of paths)."""
    low = (F.col("importance") < importance) & (F.col("pages") >= least_pages)
    return tree.where(low).groupBy("host").agg(F.sort_array(F.collect_list("path")).alias("noise"))


def _text(pages: pd.Series, noise: pd.Series) -> pd.Series:
    def of(html: str | None, cut: list[str] | None) -> str:
        found = blocks(html)
        low = frozenset(() if cut is None else cut)
        # If nothing is left, nothing else tells what the page is about.
        kept = [x for x in found if not low or low.isdisjoint(_branches(x[0]))] or found
        marked = [x for x in kept if x[2]]
        if 2 * sum(len(x[1]) for x in marked) > sum(len(x[1]) for x in kept):
            kept = marked
        return "\n".join(text for _, text, _ in kept)

    return pd.Series([of(a, b) for a, b in zip(pages, noise)], dtype=object)


def extract(pages: DataFrame, url: str = "url", html: str = "html", name: str = "text") -> DataFrame:
    """Add ``name``, the main text: blocks in page order, one per line.

    The paths to cut are written to the shared scratch folder first. Spark then knows their
    size, and shuffles the pages by host only if the paths are too many to send to every task.
    """
    spark, folder = pages.sparkSession, scratch_dir(pages.sparkSession, "site-noise")
    noise(style_tree(pages, url, html)).write.option("compression", "none").parquet(folder)
    paths = spark.read.parquet(folder).withColumnsRenamed({"host": "host__", "noise": "noise__"})
    return (
        pages.join(paths, site(F.col(url)) == F.col("host__"), "left")
        .withColumn(name, F.pandas_udf(_text, "string")(F.col(html), F.col("noise__")))
        .drop("host__", "noise__")
    )
