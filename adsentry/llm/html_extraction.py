"""Main text of web pages, without what repeats on a host.

Each page is read as lines of text, each with its place: the elements around
it. Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
and comments are recognised by element, ARIA role, class or id. Of the rest,
the lines inside an article or main element count, or all if there is none.

Boilerplate without such marks shows by comparing a host's pages. They are
aligned into a wrapper, a regular expression without alternatives over lines:

- a text that several pages share in the same order is a constant, and
  optional if some pages lack it;
- texts that differ fill a slot, known by the elements around them. A slot
  that pages fill several times is a repeated group.

Constants on at least half of the host's pages, and on ``MIN_PAGES`` or more,
are its template; a page's article is what fills the slots. Exact copies of a
page count once, so an article is not lost because it was fetched often.

A busy host is aligned in many tasks, whose wrappers are then aligned with each
other. Only digests of the lines take part.
"""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsentry.llm.tables import unused_name
from adsentry.sources.tables import read_table

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|iframe|textarea|svg|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*)(?:>|(?=<)|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
# Elements that stay inside a line of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose start ends an open one of the same kind, or an open paragraph.
_SELF_CLOSING = frozenset("li dt dd tr td th option p".split())
_NOISE_TAGS = frozenset("nav header footer aside form button select menu dialog head".split())
_NOISE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
# Words in a class or id that mark an element as no part of the article.
_NOISE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice popup promo promoted related replies share "
    "sidebar social sponsor sponsored subscribe topbar widget".split()
)
# Those of them that never stand around the article itself.
_REPLY_WORDS = frozenset("comment comments disqus related replies".split())
# Words that make a class tell of a state, such as "has-sidebar" or "comments-open".
_STATE_WORDS = frozenset("has have no not non with without is hide hidden open opened closed enabled disabled".split())
_ARTICLE = frozenset(("article", "main"))
# A text on fewer different pages of a host is no template.
MIN_PAGES = 3
# A wrapper of this many pages forgets texts that fewer than one in RARE pages have. Pages meet in
# random order, so a text of half of all pages is that rare among 64 with a chance below 1e-10.
MANY_PAGES, RARE = 64, 8
# Wrappers of one host meet in so many groups before the last round, and its pages are read in so many tasks.
HOST_PARTS = 64


class _Element:
    """An open element, with what is known of those around it.

    ``noise`` holds if it is boilerplate for sure, ``marked`` if only its class
    or id says so. ``article``, ``heading`` and ``outer`` are the nearest
    article, the nearest first heading and the outermost marked element of
    this one and those around it. :func:`_settle` fills in the rest.
    """

    __slots__ = ("tag", "parent", "noise", "marked", "article", "heading", "outer", "hidden", "place")

    def __init__(self, tag: str, parent: _Element | None, noise: bool, marked: bool):
        self.tag, self.parent, self.marked = tag, parent, marked
        self.noise = noise or parent is not None and parent.noise
        self.article = self if tag in _ARTICLE else parent and parent.article
        self.heading = self if tag == "h1" else parent and parent.heading
        self.outer = parent and parent.outer or (self if marked else None)


def _settle(elements: list[_Element]) -> None:
    """Whether each element is hidden, and a checksum of its path; parents come first."""
    for e in elements:
        above = e.parent
        e.hidden = e.noise or e.marked or above is not None and above.hidden
        e.place = zlib.crc32(f"/{e.tag}".encode(), above.place if above else 0)


def _has_noise_role(attributes: str) -> bool:
    return any(n.lower() == "role" and v.strip("\"'").lower() in _NOISE_ROLES for n, v in _ATTRIBUTE.findall(attributes))


def _noise_words(attributes: str) -> set[str]:
    """The words of classes and id that name a kind of boilerplate."""
    out: set[str] = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        value = value.strip("\"'").lower()
        if name.lower() != "role":
            for word in value.split():
                parts = set(re.split(r"[^a-z]+", word))
                if not parts & _STATE_WORDS:
                    out |= parts & _NOISE_WORDS
            if value == "header":
                out.add(value)
    return out


def _free_article(lines: list[tuple[str, _Element | None]]) -> None:
    """Drop the marks around the page's article if they would hide it.

    That is so if no article or main element is free of marks, and the marked
    element with the most text around one has more than all unmarked lines
    together. On a page without unmarked lines, a first heading tells the same.
    """
    free, sizes, found = 0, {}, {}
    for text, element in lines:
        if element is None:
            free += len(text)
        elif element.noise:
            continue
        elif element.outer:
            outer = element.outer
            sizes[outer] = sizes.get(outer, 0) + len(text)
            if element.article or element.heading and outer not in found:
                found[outer] = element.article or element.heading
        elif element.article:
            return
        else:
            free += len(text)
    around = [e for e, inner in found.items() if sizes[e] > free and (inner.tag != "h1" or not free)]
    if around:
        inner = found[max(around, key=sizes.__getitem__)]
        while inner:
            inner.marked = False
            inner = inner.parent


def page_lines(page: str | None) -> list[tuple[str, _Element | None]]:
    """Lines of text in page order, each with the innermost element around it.

    A class or id never marks html, body, main or an article, unless that
    stands inside another one, as comments do. A header inside an article
    belongs to it. Elements may be nested to any depth.
    """
    stack: list[_Element] = []
    depth: Counter[str] = Counter()
    elements: list[_Element] = []
    line: list[str] = []
    lines: list[tuple[str, _Element | None]] = []
    marks = False

    def finish() -> None:
        text = " ".join("".join(line).split())
        line.clear()
        if text:
            lines.append((text, stack[-1] if stack else None))

    for found in _TOKEN.finditer(page or ""):
        if found["text"]:
            line.append(html.unescape(found["text"]))
        elif found["tag"]:
            tag, attributes = found["tag"].lower(), not found["close"] and found["attributes"]
            noise = bool(attributes) and _has_noise_role(attributes)
            marked = _noise_words(attributes) if attributes else set()
            if marked and (tag in ("html", "body", "main") or tag == "article" and not depth["article"]):
                marked = set()
            noise = noise or not marked.isdisjoint(_REPLY_WORDS)
            if tag == "br":
                line.append(" ")
            if tag == "br" or tag in _INLINE and not (noise or marked) and not depth[tag]:
                continue
            finish()
            if found["close"]:
                while depth[tag]:
                    closed = stack.pop().tag
                    depth[closed] -= 1
                    if closed == tag:
                        break
            elif tag not in _EMPTY:
                if stack and stack[-1].tag in _SELF_CLOSING and stack[-1].tag in (tag, "p"):
                    depth[stack.pop().tag] -= 1
                noise = noise or tag in _NOISE_TAGS and not (tag == "header" and depth["article"])
                stack.append(_Element(tag, stack[-1] if stack else None, noise, bool(marked)))
                depth[tag] += 1
                elements.append(stack[-1])
                marks = marks or bool(marked)
    finish()
    if marks:
        _free_article(lines)
    _settle(elements)
    return lines


def article_lines(page: str | None) -> list[tuple[str, int]]:
    """Lines that may belong to the article, each with a checksum of its place."""
    clean = [(text, element) for text, element in page_lines(page) if element is None or not element.hidden]
    inside = [(text, element) for text, element in clean if element and element.article]
    return [(text, element.place if element else 0) for text, element in inside or clean]


def _digest(data: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little", signed=True)


def line_digests(lines: list[tuple[str, int]]) -> list[int]:
    """A digest of each line's text and place, and of how often both came before on the page."""
    seen: Counter[tuple[str, int]] = Counter()
    out = []
    for line in lines:
        out.append(_digest(f"{line[1]} {seen[line]} {line[0]}".encode("utf-8", "replace")))
        seen[line] += 1
    return out


class Part(NamedTuple):
    """A constant of a wrapper, or a slot if ``text`` is 0, and how many texts of the pages it stands for."""

    place: int
    text: int
    n: int


class Wrapper(NamedTuple):
    pages: int
    parts: list[Part]


def in_common_order(left: list[int], right: list[int]) -> list[tuple[int, int]]:
    """Positions of the longest common subsequence; no text but 0, which matches nothing, occurs twice on a side."""
    at = {text: i for i, text in enumerate(left) if text}
    ends: list[int] = []
    chains: list[tuple] = []
    for j, text in enumerate(right):
        i = at.get(text)
        if i is not None:
            k = bisect_left(ends, i)
            chain = (i, j, chains[k - 1] if k else None)
            ends[k:k + 1], chains[k:k + 1] = [i], [chain]
    out = []
    chain = chains[-1] if chains else None
    while chain:
        out.append(chain[:2])
        chain = chain[2]
    return out[::-1]


def align(a: Wrapper, b: Wrapper) -> Wrapper:
    """One wrapper for the pages of both.

    Between two shared constants stand those of either side, now optional, and
    the slots of both, joined where their places agree. A text that both have
    in another order is no constant of ``b`` but fills a slot.
    """
    known = {part.text for part in a.parts}
    parts: list[Part] = []
    i = j = 0
    for x, y in [*in_common_order([p.text for p in a.parts], [p.text for p in b.parts]), (len(a.parts), len(b.parts))]:
        slots: Counter[int] = Counter()
        own = []
        for part in b.parts[j:y]:
            if part.text and part.text not in known:
                own.append(part)
            else:
                slots[part.place] += part.n
        parts += [part if part.text else part._replace(n=part.n + slots.pop(part.place, 0)) for part in a.parts[i:x]]
        parts += own
        parts += [Part(place, 0, n) for place, n in slots.items()]
        if x < len(a.parts):
            parts.append(a.parts[x]._replace(n=a.parts[x].n + b.parts[y].n))
        i, j = x + 1, y + 1
    pages = a.pages + b.pages
    return generalise(Wrapper(pages, parts), -(-pages // RARE)) if pages >= MANY_PAGES else Wrapper(pages, parts)


def generalise(wrapper: Wrapper, least: int) -> Wrapper:
    """Turn constants of fewer than ``least`` pages into slots, and leave out slots filled less often.

    Slots of one place between two constants become one.
    """
    parts: list[Part] = []
    slots: Counter[int] = Counter()
    for part in [*wrapper.parts, None]:
        if part and (not part.text or part.n < least):
            slots[part.place] += part.n
            continue
        parts += [Part(place, 0, n) for place, n in slots.items() if n >= least]
        slots.clear()
        if part:
            parts.append(part)
    return Wrapper(wrapper.pages, parts)


_WRAPPERS = "host long, page long, pages long, places array<long>, texts array<long>, counts array<long>"


def _rows(rows: list[tuple[int, int, Wrapper]]) -> pa.RecordBatch:
    columns = [[host for host, _, _ in rows], [page for _, page, _ in rows], [w.pages for _, _, w in rows]]
    lists = [[[part[k] for part in w.parts] for _, _, w in rows] for k in range(3)]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.int64()) for c in columns] + [pa.array(c, pa.list_(pa.int64())) for c in lists],
        ["host", "page", "pages", "places", "texts", "counts"],
    )


def _single_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every page with text as a wrapper of its own, known by a digest of its lines."""
    for batch in batches:
        rows = []
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html")):
            lines = article_lines(page.as_py())
            if lines:
                texts = line_digests(lines)
                parts = [Part(place, text, 1) for (_, place), text in zip(lines, texts)]
                rows.append((host, _digest(repr(texts).encode()), Wrapper(1, parts)))
        yield _rows(rows)


def _aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for all of a host's in this task, from rows sorted by host.

    Wrappers of about equal size are aligned first, so that few wait at a time.
    """
    waiting: list[Wrapper] = []
    host = first = None

    def finish() -> list[tuple[int, int, Wrapper]]:
        while len(waiting) > 1:
            last = waiting.pop()
            waiting.append(align(waiting.pop(), last))
        return [(host, first, waiting.pop())] if waiting else []

    for batch in batches:
        done = []
        for row in range(batch.num_rows):
            key, page, pages, *lists = (column[row].as_py() for column in batch.columns)
            if key != host:
                done += finish()
                host, first = key, page
            wrapper = Wrapper(pages, [Part(*part) for part in zip(*lists)])
            while waiting and waiting[-1].pages <= wrapper.pages:
                wrapper = align(waiting.pop(), wrapper)
            waiting.append(wrapper)
        yield _rows(done)
    yield _rows(finish())


def host_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper for each host of ``pages`` (host, html): the parts as lists, in page order.

    ``counts`` tells what a part is: below ``pages`` it is optional, and a slot
    above it is a repeated group.
    """
    single = pages.mapInArrow(_single_pages, _WRAPPERS)
    distinct = single.groupBy("host", "page").agg(*(F.first(c).alias(c) for c in ("pages", "places", "texts", "counts")))
    # The pages of a host lie in all partitions here. Each makes one wrapper of its share.
    wrappers = distinct.sortWithinPartitions("host", "page").mapInArrow(_aligned, _WRAPPERS)
    for group in (["host", F.pmod("page", F.lit(HOST_PARTS))], ["host"]):
        wrappers = wrappers.repartition(*group).sortWithinPartitions("host", "page").mapInArrow(_aligned, _WRAPPERS)
    return wrappers


def host_templates(pages: DataFrame) -> DataFrame:
    """The constants of each host's template in page order, from ``pages`` (host, html)."""

    def constants(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, templates = [], []
            for host, _, n, *lists in zip(*(column.to_pylist() for column in batch.columns)):
                wrapper = generalise(Wrapper(n, [Part(*part) for part in zip(*lists)]), max(MIN_PAGES, -(-n // 2)))
                hosts.append(host)
                templates.append([part.text for part in wrapper.parts if part.text])
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.int64()), pa.array(templates, pa.list_(pa.int64()))], ["host", "template"])

    return host_wrappers(pages).mapInArrow(constants, "host long, template array<long>")


def main_text(page: str | None, template: list[int]) -> str:
    """The lines of the article that are not constants of the host's template."""
    lines = article_lines(page)
    constant = {j for _, j in in_common_order(template, line_digests(lines))} if template else ()
    return "\n".join(text for j, (text, _) in enumerate(lines) if j not in constant)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with a column ``text``: the article's lines in page order.

    Needs ``url`` and ``html``; an existing ``text`` is replaced, other columns
    stay. A null or empty page gives an empty text. Pages without a readable
    host count as one host.
    """
    name = F.lower(F.coalesce(F.regexp_extract(F.col("url").cast("string"), r"^[^:/?#]+://([^/?#]*)", 1), F.lit("")))
    host, source = F.xxhash64(name), F.col("html").cast("string")
    templates = host_templates(pages.select(host.alias("host"), source.alias("html")))

    def read(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, known in batches:
            yield pa.array([main_text(page.as_py(), template.as_py() or []) for page, template in zip(texts, known)], pa.string())

    read.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    names = [f"p.`{c}`" for c in pages.columns if c != "text"]
    key, part = unused_name(pages, "host_key"), unused_name(pages, "host_part")
    # Templates are small: each goes to every part of its host's pages, so that a busy host is read in many tasks.
    parts = templates.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    return (
        pages.withColumn(key, host).withColumn(part, F.pmod(F.xxhash64("url", "html"), F.lit(HOST_PARTS)).cast("int")).alias("p")
        .join(parts.alias("t"), (F.col(f"p.{key}") == F.col("t.host")) & (F.col(f"p.{part}") == F.col("t.part")), "left")
        .select(*names, F.arrow_udf(read, "string")(F.col("p.html").cast("string"), "t.template").alias("text"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page: page_id, url, text and its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
