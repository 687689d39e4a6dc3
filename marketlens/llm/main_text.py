"""Main text of web pages, without the parts that a site repeats.

Every element subtree with text is hashed, also inside declared articles. Spark counts on
how many pages of a host each subtree stands; those on a good share of them
belong to the site's template and are deleted. Inside a declared article that
takes most of the host's pages, since articles may share paragraphs. Pages with the
same text count as one, so a page stored many times keeps its text. Elements whose name, role
or class marks them as navigation, adverts, forms or comments go as well,
since small hosts repeat too little to tell. Of what is left, the declared
article is the text, unless more stands outside: then it was only a teaser.
"""

from __future__ import annotations

import hashlib
import html as entities
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import read_table, slices, stored

# A subtree on so many pages of a host, and on this share of them, belongs to its template.
TEMPLATE_PAGES = 5
TEMPLATE_SHARE = 0.2
ARTICLE_SHARE = 0.5  # for a subtree inside a declared article
SHARED_SUBTREES = 1_000_000

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
                  r"""|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_RAW = set("script style textarea title noscript iframe xmp".split())
_INLINE = set("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt
                 s samp small span strike strong sub sup time tt u var wbr""".split())
# An opening tag ends an open element of these names.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
_SCOPE = set("ul ol dl table body article section div main td th".split())
_DROPPED = set("""head nav footer aside form menu dialog template button select object svg canvas audio video
                  script style textarea title noscript iframe xmp""".split())
# Words in class, id or role that mark an element as no part of the text.
_EVERYWHERE = set("""ad ads advert adverts advertisement advertising banner promo promotion sponsor sponsored
                     comment comments disqus share sharing social related recommended newsletter subscribe signup
                     cookie cookies consent notice notices popup modal nav navigation menu breadcrumb breadcrumbs
                     pagination sidebar complementary search""".split())
_OUTSIDE = set("header masthead footer banner contentinfo widget toolbar topbar alert".split())
# Class names that begin so tell what an element has or is about, not what it is.
_ABOUT = set("has with no category tag".split())


@dataclass(eq=False)
class Element:
    """An open or closed element; ``digest`` names its subtree's tags and text.

    Digests inside a declared article are odd, all others even.

    ``removed`` tells whether its own tag or attributes remove it, and
    ``named`` whether only a word in its class or id does. ``declares`` is 0,
    or higher the more surely the element is the page's article.
    """

    name: str
    parent: Element | None
    dropped: bool
    article: bool
    parts: list[str] = field(default_factory=list)
    digest: int = 0
    removed: bool = False
    named: bool = False
    declares: int = 0


def read_page(html: str) -> list[tuple[str, Element]]:
    """The text blocks of a page in order, each with the innermost element around all of it."""
    top = Element("", None, False, False)
    at, open_, blocks, text, holder, doubtful = 0, top, [], [], None, False
    depth: Counter[str] = Counter()  # open elements by name

    def end_block() -> None:
        nonlocal text, holder
        words = " ".join(entities.unescape("".join(text)).split())
        if words:
            blocks.append((words, holder))
        text, holder = [], None

    def add(piece: str) -> None:
        nonlocal holder
        if piece:
            if not piece.isspace():
                holder = holder or open_
                while holder.digest:  # closed before this piece
                    holder = holder.parent
            text.append(piece)
            open_.parts.append(piece)

    def close(element: Element) -> None:
        nonlocal open_
        while open_ is not element.parent:
            data = "\0".join([open_.name, *open_.parts]).encode("utf-8", "surrogatepass")
            digest = int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little", signed=True)
            open_.digest = digest | 1 if open_.article else digest & ~1
            depth[open_.name] -= 1
            open_.parent.parts.append(str(open_.digest))
            open_.parts = []
            open_ = open_.parent

    while found := _TAG.search(html, at):
        add(html[at:found.start()])
        at = found.end()
        name = (found[2] or found[5] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            end_block()
        elif name == "br":
            add(" ")
        if found[1] or found[4]:
            if not depth[name]:
                continue
            element = open_
            while element.parent and element.name != name:
                element = element.parent
            if element.parent:
                if (open_.dropped, open_.article) != (element.parent.dropped, element.parent.article):
                    end_block()
                close(element)
            continue
        if name in _VOID:
            continue
        ends = _ENDS.get(name) or (set() if name in _INLINE else {"p"})
        if any(depth[x] for x in ends):
            element = open_
            while element.parent and element.name not in ends and element.name not in _SCOPE:
                element = element.parent
            if element.parent and element.name in ends:
                close(element)
        marks = {m[1].lower(): (m[2] or "").strip("\"'").lower() for m in _ATTRIBUTE.finditer(found[3] or found[6] or "")}
        role = set(marks.get("role", "").split())
        declares = (3 if marks.get("itemprop") == "articlebody" else 2 if name == "article"
                    else int(name == "main" or "main" in role))
        article = open_.article or declares > 0
        unwanted = _EVERYWHERE if article else _EVERYWHERE | _OUTSIDE
        page = name in ("html", "body")
        removed = name in _DROPPED or "hidden" in marks or not page and bool(role & unwanted) or (
            name == "header" and not article)
        named = not page and any(words[0] not in _ABOUT and not unwanted.isdisjoint(words) for words in (
            re.split(r"[^a-z]+", x) for x in f"{marks.get('class', '')} {marks.get('id', '')}".split()))
        dropped = open_.dropped or removed or named
        doubtful |= dropped and declares > 0
        if (dropped, article) != (open_.dropped, open_.article):
            end_block()
        open_ = Element(name, open_, dropped, article, removed=removed, named=named, declares=declares)
        depth[name] += 1
        if name in _RAW:
            stop = re.compile(rf"</{re.escape(name)}\b", re.I).search(html, at)
            stop = stop.start() if stop else len(html)
            open_.parts.append(html[at:stop])
            at = stop
    add(html[at:])
    end_block()
    if open_.parent:
        while open_.parent.parent:
            close(open_)
        close(open_)
    if doubtful:
        _restore_article(blocks)
    return blocks


def _restore_article(blocks: list[tuple[str, Element]]) -> None:
    """Let no word in a class or id remove the article, or what it stands in.

    Of several declared articles, the longest is the page's own.
    """
    removed = _inherited(blocks, lambda e: e.removed)
    sizes = dict.fromkeys(removed, 0)
    for words, holder in blocks:
        if holder in sizes and not removed[holder]:
            sizes[holder] += len(words)
    for element in reversed(sizes):
        if element.parent in sizes:
            sizes[element.parent] += sizes[element]
    article = max((e for e in sizes if e.declares and sizes[e]), key=lambda e: (e.declares, sizes[e]), default=None)
    if article:
        kept = set()
        while article:
            kept.add(article)
            article = article.parent
        for element, dropped in _inherited(blocks, lambda e: e.removed or e.named and e not in kept).items():
            element.dropped = dropped


def _inherited(blocks: list[tuple[str, Element]], test: Callable[[Element], bool]) -> dict[Element, bool]:
    """Whether ``test`` holds for an element or any around it, for all elements around text.

    Outer elements come before those inside. Every element is visited once.
    """
    state: dict[Element, bool] = {}
    for _, element in blocks:
        path = []
        while element.parent and element not in state:
            path.append(element)
            element = element.parent
        for inner in reversed(path):
            state[inner] = state.get(inner.parent, False) or test(inner)
    return state


def subtrees(blocks: list[tuple[str, Element]]) -> set[int]:
    """Digests of all subtrees around text that no mark removes."""
    left = [block for block in blocks if not block[1].dropped]
    return {e.digest for e in _inherited(left, lambda e: False)}


def main_text(blocks: list[tuple[str, Element]], template: set[int]) -> str:
    """The blocks left after removing ``template`` subtrees and marked elements."""
    repeated = _inherited(blocks, lambda e: e.digest in template) if template else {}
    left = [(words, holder.article) for words, holder in blocks
            if not holder.dropped and not repeated.get(holder, False)]
    declared = [words for words, article in left if article]
    inside, all_ = sum(map(len, declared)), sum(len(words) for words, _ in left)
    return "\n\n".join(declared if 2 * inside >= all_ else [words for words, _ in left])


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's subtrees, named together with their site, and a hash of its text.

    The site's own name stands for the page as a whole.
    """
    for part in slices(batches, "html"):
        sites, names, keys, texts = [], [], [], []
        for key, site, html in zip(*(part.column(c).to_pylist() for c in ("key", "site", "html")), strict=True):
            blocks = read_page(html or "")
            text = main_text(blocks, set()).encode("utf-8", "surrogatepass")
            found = [site, *(d ^ site for d in subtrees(blocks))]
            names += found
            sites += [site] * len(found)
            keys += [key] * len(found)
            texts += [int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little", signed=True)] * len(found)
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (sites, names, keys, texts)],
                                         names=["site", "subtree", "key", "same_text"])


def _extract(shared):
    """Texts of pages; their templates come from ``shared`` or, without it, from each row."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            texts = []
            for site, html, own in zip(*(part.column(c).to_pylist() for c in ("site", "html", "template")), strict=True):
                blocks = read_page(html or "")
                if shared is not None:
                    named = np.array([d ^ site for d in subtrees(blocks)], dtype=np.int64)
                    at = np.searchsorted(shared.value, named)
                    own = named[at < np.searchsorted(shared.value, named, side="right")].tolist()
                texts.append(main_text(blocks, {d ^ site for d in own or ()}))
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("url"), pa.array(texts, pa.string())],
                                             names=["id", "url", "text"])
    return extract


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                      template_pages: int = TEMPLATE_PAGES, template_share: float = TEMPLATE_SHARE,
                      article_share: float = ARTICLE_SHARE, shared_subtrees: int = SHARED_SUBTREES) -> DataFrame:
    """``id``, ``url`` and ``text`` of every row of ``pages``.

    Null html and pages without text give an empty text. Pages whose url is
    null or names no host count as one host. Pages of a host with the
    same text count once, both towards a template and among the host's pages.
    Other columns are not read.

    Up to ``shared_subtrees`` template subtrees (8 bytes each) are sent to all
    executors. If there are more, every page is joined with its own instead.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1), F.lit("")))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                        F.xxhash64(host).alias("site"), F.xxhash64(id_col, url_col, html_col).alias("key"))
    read = rows.select("key", "site", "html")
    found = read.mapInArrow(_subtrees, "site bigint, subtree bigint, key bigint, same_text bigint")
    counts = stored(found.select("site", "subtree", "same_text").distinct().groupBy("site", "subtree")
                    .agg(F.count("*").alias("n")).filter(F.col("n") >= template_pages), "site-subtrees")
    hosts = counts.filter("subtree = site").select("site", F.col("n").alias("pages"))
    inside = F.col("subtree").bitwiseXOR(F.col("site")).bitwiseAND(F.lit(1)) == 1
    share = F.when(inside, article_share).otherwise(template_share)
    template = stored(counts.filter("subtree != site").join(hosts, "site")
                      .filter(F.col("n") >= share * F.col("pages")).select("subtree").distinct(), "site-templates")
    known = template.limit(shared_subtrees + 1).toArrow().column(0).to_numpy()
    shared = None
    if len(known) <= shared_subtrees:
        shared = pages.sparkSession.sparkContext.broadcast(np.sort(known))
        rows = rows.withColumn("template", F.lit(None).cast("array<bigint>"))
    else:
        own = stored(found.select("subtree", "key").join(template, "subtree", "left_semi")
                     .groupBy("key").agg(F.collect_set("subtree").alias("template")), "page-templates")
        rows = rows.join(own, "key", "left")
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "url", "html", "site", "template").mapInArrow(
        _extract(shared), f"id {id_type}, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages")).select(
        F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
