"""Main text of web pages, without the templates of their sites.

A first pass hashes every container element of a page with all it holds; Spark
counts on how many pages of a host each subtree occurs. Subtrees that recur on
many pages are the site's template and are deleted in the second pass, along
with elements whose name or class marks them as menus, adverts, comments and
the like. Nothing inside an article is taken for a template, nor is an article
deleted with a container around it, so copies of an article on one host keep
their text. So do copies of a page without an article: a page made of nothing but
recurring parts keeps them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from groupstats.llm import tables
from groupstats.llm.url_filter import host_of

TEMPLATE_PAGES, TEMPLATE_SHARE = 5, 0.1   # pages of a host, and share of them, that a template recurs on
TEASER_SHARE = 0.25    # articles with less of a page's text than this only point to other pages
BROADCAST_TEMPLATES = 200_000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|select|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.S | re.I)
_NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_CONTAINERS = frozenset("div section aside ul ol dl table nav header footer form figure dialog".split())
_ARTICLES = frozenset(("article", "main"))
_BLOCKS = _CONTAINERS | _ARTICLES | frozenset(
    "html head body p h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody caption blockquote pre hr address figcaption "
    "fieldset details summary".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_DROPPED = frozenset("head nav aside footer form dialog".split())
_COMMENTS = frozenset("comment comments disqus respond".split())
_ADVERTS = frozenset("ad ads advert adverts advertisement sponsor sponsored".split())
_MARKED = _COMMENTS | _ADVERTS | frozenset(
    "promo sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead banner cookie cookies consent "
    "notice notices alert popup modal newsletter subscribe share sharing social related login search widget contentinfo "
    "complementary".split())
# Words that only say what kind of box a marked name stands for, as in "ad-slot".
_BOXES = frozenset(
    "area bar block body bottom box buttons container content count form group header icons inner item items left links "
    "list main media outer page panel posts primary right section secondary signup site slot top unit wrap wrapper".split())
_EMPTY = frozenset(("hr",))


def _is_marked(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's class, role or id says that it is no main text.

    A name counts as a whole: ``search-box`` does, ``search-results`` doesn't.
    Ids also serve as link targets, so those of headings never count, and within
    an article only those of comments and adverts do. An article element is
    dropped only as a comment.
    """
    for kind, *values in _NAMES.findall(attributes):
        marks = _MARKED
        if name in _ARTICLES:
            marks = _COMMENTS
        elif kind.lower() == "id":
            marks = frozenset() if name in _HEADINGS else _COMMENTS | _ADVERTS if in_article else _MARKED
        for word in "".join(values).lower().split():
            parts = {part for part in re.split(r"[^a-z]+", word) if len(part) > 1}
            if not marks.isdisjoint(parts) and parts <= marks | _BOXES:
                return True
    return False


def read_page(html: str, templates: frozenset[int] = frozenset()) -> tuple[list[str], set[int]]:
    """The text blocks of a page in order, and the hashes of its container elements outside articles.

    An open element is [name, dropped, first block, hash so far]. Elements that
    are never closed end with the page.
    """
    blocks: list[list] = []     # text, and "article", "page" or "template" for where it stands
    hashes: set[int] = set()
    text: list[str] = []
    open_: list[list] = [["", False, 0, 0]]
    in_article = 0
    button: tuple[int, int] | None = None   # number of open elements and of text parts before an open button

    def end_block() -> None:
        nonlocal button
        if button:
            del text[button[1]:]
            button = button[0], 0
        joined = " ".join(unescape("".join(text)).split())
        text.clear()
        if joined:
            blocks.append([joined, "article" if in_article else "page"])
            open_[-1][3] = hash((open_[-1][3], xxhash.xxh3_64_intdigest(joined)))

    def close() -> None:
        nonlocal in_article, button
        end_block()
        if button and len(open_) <= button[0]:
            button = None
        name, dropped, first, content = open_.pop()
        own = hash((xxhash.xxh3_64_intdigest(name), content)) & 0x7FFFFFFFFFFFFFFF
        open_[-1][3] = hash((open_[-1][3], own))
        if dropped:
            del blocks[first:]
        if name in _CONTAINERS and not in_article:
            hashes.add(own)
            if own in templates:
                for block in blocks[first:]:
                    block[1] = "template" if block[1] == "page" else block[1]
        in_article -= name in _ARTICLES

    at = 0
    for token in _TOKEN.finditer(html):
        text.append(html[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if name not in _BLOCKS:
            if name == "br":
                text.append(" ")
            elif name == "button":
                if button and token[2]:
                    del text[button[1]:]
                    button = None
                elif not button and not token[2]:
                    button = len(open_), len(text)
            continue
        end_block()
        if token[2]:
            if any(e[0] == name for e in open_):
                while open_[-1][0] != name:
                    close()
                close()
            continue
        if open_[-1][0] == "p" or open_[-1][0] == name in ("li", "dt", "dd", "tr", "td"):
            close()
        if name in _EMPTY:
            continue
        dropped = name in _DROPPED or name == "header" and not in_article
        if not dropped and name not in ("html", "body") and token[4]:
            dropped = _is_marked(name, token[4], in_article > 0)
        open_.append([name, dropped, len(blocks), 0])
        in_article += name in _ARTICLES
    text.append(html[at:])
    while len(open_) > 1:
        close()
    end_block()
    found = {place: [block for block, where in blocks if where == place] for place in ("article", "page", "template")}
    size = {place: sum(map(len, kept)) for place, kept in found.items()}
    if size["article"] and size["article"] >= TEASER_SHARE * (size["article"] + size["page"]):
        return found["article"], hashes
    return found["page"] or found["article"] or found["template"], hashes


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct container hashes of each page; hash -1 stands for the page itself."""
    for batch in batches:
        hosts, hashes = [], []
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            found = read_page(html)[1] | {-1}
            hosts += [host] * len(found)
            hashes += found
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(hashes, pa.int64())], ["host", "hash"])


def _main_text(pages: pa.Array, templates: pa.Array) -> pa.Array:
    return pa.array(["\n\n".join(read_page(html or "", frozenset(known or ()))[0])
                     for html, known in zip(pages.to_pylist(), templates.to_pylist())], pa.string())


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                      least_pages: int = TEMPLATE_PAGES, least_share: float = TEMPLATE_SHARE) -> DataFrame:
    """The article text of each page.

    Returns one row for each input row: the id, the URL, ``text`` (blocks in
    page order, joined by an empty line; white space inside a block is one
    blank) and ``n_chars``. Null or empty HTML gives an empty text. Pages with a
    null URL count as one host. A page without an article or main element, or with
    most of its text outside them, gives the text outside that is no template and
    not marked as something else.
    """
    known = pages.select(F.col(id_col).alias(id_col), F.col(url_col).alias(url_col),
                         host_of(F.col(url_col)).alias("__host"), F.coalesce(html_col, F.lit("")).alias("__html"))
    counts = tables.written(
        known.select(F.col("__host").alias("host"), F.col("__html").alias("html"))
        .mapInArrow(_subtrees, "host string, hash long")
        .groupBy("host", "hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_pages), "templates")
    sizes = counts.where("hash = -1").select("host", F.col("n").alias("pages"))
    templates = tables.written(
        counts.where("hash != -1").join(sizes, "host").where(F.col("n") >= least_share * F.col("pages"))
        .groupBy(F.col("host").alias("__host")).agg(F.collect_list("hash").alias("__templates")), "templates")
    total = templates.agg(F.coalesce(F.sum(F.size("__templates")), F.lit(0)), F.count(F.lit(1))).first()
    if sum(total) <= BROADCAST_TEMPLATES:
        templates = F.broadcast(templates)
    return (known.join(templates, "__host", "left")
            .select(id_col, url_col, F.arrow_udf(_main_text, "string")("__html", "__templates").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
