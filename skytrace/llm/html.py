"""Main text of web pages, with the help of one style tree for each site.

The pages of a host are merged into one tree of element paths. A branch whose content and
presentation hardly change from page to page, or which is mostly links, is of low importance
(low entropy) and is removed from every page. Tags and class names are evidence beside it:
elements that they call menus, headers, footers, sidebars, notices, adverts, forms or comments
go too, unless the page's main part lies inside; names that only hint at such a role ask for
more importance; and an article mark counts where the article holds a fair share of the text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.llm.components import cut

#: A branch is judged from this many different pages on, and removed below this importance.
LEAST_PAGES, LEAST_IMPORTANCE = 5, 0.2
#: Importance that a branch needs if its names hint at another role than the article's.
HINTED_IMPORTANCE = 0.5
#: Articles that hold a smaller share of a page's text than this are not its main part.
LEAST_MARKED = 0.25
#: Low-importance paths up to which the site trees travel to every task instead of being joined by host.
BROADCAST_PATHS = 100_000

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|title|object)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[/!?a-z][^>]*(?:>|\Z)", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

INLINE = set("a abbr b bdi bdo big cite code data dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
LEAVES = set("p h1 h2 h3 h4 h5 h6 li dt dd".split())
CELLS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}
MAIN = {"article", "main"}
REMOVED = set("head nav footer aside form button select dialog menu".split())
#: Words in class names, ids and roles that tell an element apart from the article.
ROLES = set("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus
footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promotion
related respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
#: Words that say nothing about the role; a name of other words beside a role's is only a hint.
NEUTRAL = set("""area bar block body bottom box button buttons container content entry first form global group inner item items
last left link links list main outer page post posts primary right secondary section site slot top unit wrap wrapper""".split())


@dataclass
class Element:
    """An open element: its tag, its path in the site tree, and what it holds so far."""

    tag: str
    path: str = ""
    up: Element | None = None
    article: Element | None = None
    suspect: bool = False
    hinted: bool = False
    removed: bool = False
    children: list[str] = field(default_factory=list)
    content: list[str] = field(default_factory=list)
    linked: int = 0
    #: Letters, letters in links and articles inside it, whether removed or not.
    size: int = 0
    links: int = 0
    articles: int = 0


def named_role(names: str) -> tuple[bool, bool]:
    """Whether one of an element's names tells a role apart from the article's, and whether one hints at it."""
    told = hinted = False
    for name in names.split():
        words = {w for w in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()) if w}
        if words & ROLES:
            told, hinted = told or words <= ROLES | NEUTRAL, True
    return told, hinted


class Page:
    """A parsed page: its text blocks with their paths, and its branches."""

    def __init__(self, source: str):
        self.blocks: list[tuple[Element, str]] = []
        self.elements: list[Element] = []
        self.text: list[str] = []
        self.links = 0
        root = Element("")
        self.open = [root]
        at = 0
        for token in TOKEN.finditer(source):
            self.add(source[at:token.start()])
            at = token.end()
            if tag := (token[3] or "").lower():
                if token[2]:
                    self.close(tag)
                else:
                    self.start(tag, token[4])
        self.add(source[at:])
        while self.open:
            self.leave()
        for e in self.elements:
            holds_main = 2 * e.size > root.size and e.articles == root.articles and 2 * e.links < e.size
            e.removed = e.up.removed or (e.suspect and not holds_main)
        self.blocks = [(e, text) for e, text in self.blocks if not e.removed]
        for e, text in self.blocks:
            while e:
                e.content.append(text)
                e = e.up
        for e in reversed(self.elements):
            if not e.removed:
                e.up.linked += e.linked

    def branches(self) -> list[Element]:
        """The elements that the site tree judges."""
        return [e for e in self.elements if not e.removed and e.tag not in LEAVES | MAIN | INLINE | {"html", "body"}]

    def add(self, raw: str) -> None:
        if raw:
            text = html.unescape(raw) if "&" in raw else raw
            self.text.append(text)
            if self.links:
                self.open[-1].linked += len(text)
                self.open[-1].links += len(text)

    def flush(self) -> None:
        """End the current block."""
        if self.text:
            if text := " ".join("".join(self.text).split()):
                top = self.open[-1]
                top.size += len(text)
                self.blocks.append((top, text))
            self.text = []

    def start(self, tag: str, attributes: str) -> None:
        if tag in EMPTY:
            self.text.append(" ")
            return
        self.links += tag == "a"
        named = "class" in attributes or "id" in attributes or "role" in attributes or attributes.isupper()
        names = ["".join(n) for n in NAMES.findall(attributes)] if named else []
        if tag in INLINE and not names:
            return
        if tag not in INLINE:
            self.flush()
            if self.open[-1].tag in LEAVES - CELLS.keys():
                self.leave()
            if tag in CELLS:
                for k in range(len(self.open) - 1, 0, -1):
                    if self.open[k].tag == tag:
                        self.close(tag)
                    if self.open[min(k, len(self.open) - 1)].tag in CELLS[tag] | {tag}:
                        break
        up = self.open[-1]
        label = ".".join([tag, *re.sub(r"\d+", "", " ".join(names)).split()])
        up.children.append(label)
        told, hinted = named_role(" ".join(names))
        element = Element(tag, f"{up.path}/{label}", up, up.article, hinted=hinted and not up.article)
        if tag in MAIN:
            element.article, element.articles = up.article or element, 1
        element.suspect = tag in REMOVED or (tag == "header" and not element.article) or (
            told and tag not in {"html", "body", *MAIN})
        self.elements.append(element)
        self.open.append(element)

    def close(self, tag: str) -> None:
        self.links -= tag == "a" and self.links > 0
        if tag not in INLINE:
            self.flush()
        elif not any(e.tag in INLINE for e in self.open):
            return
        if any(e.tag == tag for e in self.open):
            while self.open[-1].tag != tag:
                self.leave()
            self.leave()

    def leave(self) -> None:
        if self.open[-1].tag not in INLINE:
            self.flush()
        element = self.open.pop()
        if up := element.up:
            up.size += element.size
            up.links += element.links
            up.articles += element.articles

    def main_text(self, unimportant: set[str]) -> str:
        """Blocks in page order that are left without the site's unimportant branches.

        If articles hold a fair share of them, only those inside one stay. Else articles with
        links are teasers and go.
        """
        kept = [(e, text) for e, text in self.blocks
                if not unimportant or not any(e.path == u or e.path.startswith(f"{u}/") for u in unimportant)]
        marked = sum(len(text) for e, text in kept if e.article)
        if marked and marked >= LEAST_MARKED * sum(len(text) for _, text in kept):
            kept = [(e, text) for e, text in kept if e.article]
        else:
            kept = [(e, text) for e, text in kept if not (e.article and e.article.linked)]
        return "\n".join(text for _, text in kept)


def site_branches(pages: DataFrame) -> DataFrame:
    """Every branch of every page.

    Columns are ``host``, ``path``, hashes of presentation, content and page, the share of
    linked text and the ``least`` importance that the branch needs.
    """

    def walked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, source in zip(batch.column(0).to_pylist(), batch.column(1)):
                page = Page(source.as_py() or "")
                whole = digest("\n".join(text for _, text in page.blocks))
                rows += [(host, e.path, digest("/".join(e.children)), digest("\n".join(e.content)), whole,
                          e.linked / max(1, sum(map(len, e.content))), HINTED_IMPORTANCE if e.hinted else LEAST_IMPORTANCE) for e in page.branches()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, types)], names)

    names = ["host", "path", "style", "content", "page", "linked", "least"]
    types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    return pages.select("host", "html").mapInArrow(
        walked, "host string, path string, style long, content long, page long, linked double, least double")


def digest(text: str) -> int:
    return int.from_bytes(xxhash.xxh64_digest(text.encode("utf-8", "surrogatepass")), "big", signed=True)


def unimportant_branches(branches: DataFrame) -> DataFrame:
    """``host`` and ``path`` of the branches that a site repeats or fills with links.

    Importance is the larger of the entropies of a branch's presentation and its content over
    the site's pages, in units of the greatest possible one, times the share of text outside
    links. Copies of a page count once.
    """
    fresh = branches.groupBy("host", "path", "style", "content", "page").agg(F.max("linked").alias("linked"), F.max("least").alias("least"))
    pages = fresh.groupBy("host", "path").agg(F.count("*").alias("pages"), F.avg("linked").alias("linked"), F.max("least").alias("least"))

    def entropy(column: str) -> DataFrame:
        return (fresh.groupBy("host", "path", column).agg(F.count("*").alias("n"))
                .groupBy("host", "path").agg(F.sum(F.col("n") * F.log("n")).alias(f"{column}_sum")))

    n = F.col("pages")
    spread = 1 - F.least("style_sum", "content_sum") / (n * F.log(n))
    return (pages.where(n >= LEAST_PAGES).join(entropy("style"), ["host", "path"]).join(entropy("content"), ["host", "path"])
            .where(spread * (1 - F.least(F.col("linked"), F.lit(1.0))) < F.col("least")).select("host", "path"))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The article text of every page: ``page_id``, ``url``, ``text`` (one line for each block).

    A null or broken page gives what can be read of it, an empty text if that is nothing.
    Repeated pages are returned as often as they come.
    """

    def extracted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(source.as_py() or "").main_text(set(low.as_py() or ()))
                     for source, low in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^\w+://([^/?#]*)", 1))
    named = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    low = cut(unimportant_branches(cut(site_branches(named))))
    sites = low.groupBy("host").agg(F.collect_set("path").alias("low"))
    if low.count() <= BROADCAST_PATHS:
        sites = F.broadcast(sites)
    kind = pages.schema[id_col].dataType.simpleString()
    return (named.join(sites, "host", "left").select("page_id", "url", "html", "low")
            .mapInArrow(extracted, f"page_id {kind}, url string, text string"))
