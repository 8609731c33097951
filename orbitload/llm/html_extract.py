"""Main text of web pages, by containers that the pages of a host agree on.

A page's container is the smallest element that holds its main headings and
most of its text or, without such headings, all its blocks of some length. It
is named by its generalised path of tags and classes (numbers as ``#``). The
pages of a host vote on these paths with the share of their text. The winning
path decides what is content on every page of the host: all that is outside it
goes, whatever its name. Only a page of another template, where the path holds
less than half of the text or not the main headings, is taken by all its
blocks of some length.

Menus, headers of pages, footers, sidebars, notices, adverts, forms, scripts, styles and
reader comments are left out, by element and by class or id. What holds most of
a page's text is not left out for its class or id.

A null or empty page, or one without text, gives an empty text. Pages without a
host vote together. Repeated rows are treated alike, and an empty table gives
an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from html import unescape
from itertools import chain
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitload.llm.batches import map_texts, stored

# Comments, elements whose content is not markup, declarations, and tags with their attributes.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*>"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:\s(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)?)/?>?", re.S | re.I)
NAMES = re.compile(r"""\s(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
LEFT_OUT = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "head"}
# One class or id, which may go on with a word for a part of the page. "has-sidebar" and the like tell of the element's surroundings.
LEFT_OUT_NAMES = re.compile(
    r"(?<!\S)(?!(?:\S*[_-])?(?:has|no|with|without)[_-])(?:\S*[_-])?"
    r"(?:ads?|adverts?|advertisement|banner|sponsor(?:ed)?|promo|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe"
    r"|nav|navbar|navigation|menu|breadcrumbs?|header|footer|sidebar|related|share|sharing|social|comments?|replies|disqus|login|search)"
    r"(?:[_-](?:area|bar|block|bottom|box|buttons?|form|items?|left|links?|list|posts?|right|section|slot|top|widgets?|[0-9x]+))*(?!\S)", re.I)
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = {"article", "body", "div", "main", "section", "td"}
# Elements that end others of their kind whose end tag is missing, up to the nearest of the named ones.
ENDS = {"p": ({"p"}, CONTAINERS), "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"})}
LEAST_CHARS = 40  # of a block that is content by its length


class Element(NamedTuple):
    tag: str
    path: str
    left_out: bool
    named: int  # the innermost element around it, or itself, that may be left out for its name; 0: none


class Block(NamedTuple):
    path: str
    text: str
    heading: bool  # a main one

    @property
    def content(self) -> bool:
        return self.heading or len(self.text) >= LEAST_CHARS


def names_of(attributes: str) -> str:
    return " ".join("".join(found) for found in NAMES.findall(attributes))


def left_out_by_name(outer: list[int], pieces: Iterable[tuple[int, str]]) -> list[bool]:
    """For each named element whether it is left out: if it, or one around it, holds at most half of the text.

    ``outer`` gives the named element around each, which comes before it.
    """
    held = [0] * len(outer)
    for named, text in pieces:
        held[named] += len(text.strip())
    for i in range(len(outer) - 1, 0, -1):
        held[outer[i]] += held[i]
    out = [False]
    for i in range(1, len(outer)):
        out.append(out[outer[i]] or 2 * held[i] <= held[0])
    return out


def blocks(html: str) -> list[Block]:
    """Each block of text that is not left out, in page order."""
    found: list[tuple[str, bool, list[tuple[int, str]]]] = []
    stack = [Element("", "", False, 0)]
    outer = [0]
    pieces: list[tuple[int, str]] = []

    def end_block() -> None:
        if any(text and not text.isspace() for _, text in pieces):
            path = next((e.path for e in reversed(stack) if e.tag in CONTAINERS), "")
            found.append((path, stack[-1].tag == "h1", pieces.copy()))
        pieces.clear()

    def close(tags: set[str], within: set[str]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in tags:
                del stack[i:]
            elif stack[i].tag not in within:
                continue
            return

    at = 0
    for mark in chain(MARKUP.finditer(html), [None]):
        if not stack[-1].left_out:
            pieces.append((stack[-1].named, html[at:mark.start() if mark else len(html)]))
        if not mark:
            break
        at, tag, attributes = mark.end(), (mark["tag"] or "").lower(), mark["attributes"] or ""
        if not tag:
            continue
        inline, parent = tag in INLINE, stack[-1]
        if not inline:
            end_block()
        elif tag == "br":
            pieces.append((parent.named, " "))
        if mark["close"]:
            close({tag}, CONTAINERS if inline else set())
        elif tag not in EMPTY:
            close(*ENDS.get(tag, (set(), set())))
            parent, names = stack[-1], names_of(attributes)
            # The header of an article holds its title.
            of_article = tag == "header" and any(e.tag in ("article", "main") for e in stack)
            out, named = parent.left_out or (tag in LEFT_OUT and not of_article), parent.named
            if not out and tag not in ("html", "body", "main", "article") and LEFT_OUT_NAMES.search(names):
                outer.append(named)
                named = len(outer) - 1
            if not inline or out or named != parent.named:
                path = parent.path if inline else f"{parent.path}/{'.'.join([tag, *re.sub('[0-9]+', '#', names).lower().split()])}"
                stack.append(Element(tag, path, out, named))
    end_block()
    gone = left_out_by_name(outer, chain.from_iterable(pieces for _, _, pieces in found))
    texts = (" ".join(unescape("".join(text for named, text in pieces if not gone[named])).split()) for _, _, pieces in found)
    return [Block(path, text, heading) for (path, heading, _), text in zip(found, texts) if text]


def inside(path: str, container: str) -> bool:
    return f"{path}/".startswith(f"{container}/")


def content_paths(parts: list[Block]) -> set[str]:
    """Where a page's content is; on a page of short blocks only, all are content."""
    return {b.path for b in parts if b.content} or {b.path for b in parts}


def common_path(paths: Iterable[str]) -> str:
    return "/".join(commonprefix([path.split("/") for path in paths]))


def share(parts: list[Block], container: str) -> float:
    """How much of a page's text is inside ``container``."""
    total = sum(len(b.text) for b in parts)
    return sum(len(b.text) for b in parts if inside(b.path, container)) / total if total else 0.0


def vote(parts: list[Block]) -> tuple[str, float]:
    """The path that a page takes for its container, and its share of the text."""
    headings = [b.path for b in parts if b.heading]
    best = common_path(headings or content_paths(parts))
    while best and share(parts, best) < 0.5:
        best = best.rpartition("/")[0]
    return best, share(parts, best)


def main_text(html: str, container: str | None) -> str:
    """The blocks inside ``container``, or inside the smallest one with all content on a page of another template."""
    parts = blocks(html)
    if container is None or share(parts, container) < 0.5 or not all(inside(b.path, container) for b in parts if b.heading):
        container = common_path(content_paths(parts))
    return "\n".join(b.text for b in parts if inside(b.path, container))


def host_containers(pages: DataFrame) -> DataFrame:
    """``host, container``: the path with most votes on each host, from columns ``host, html``."""
    votes = map_texts(pages, lambda: lambda texts: list(zip(*(vote(blocks(t or "")) for t in texts.to_pylist()))) or [[]] * 2,
                      "path string, share double", text="html", keep=["host"])
    totals = votes.where("share > 0").groupBy("host", "path").agg(F.sum("share").alias("votes"))
    return totals.groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("container"))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page, from columns ``page_id, url, html``."""
    host = F.coalesce(F.lower(F.regexp_extract("url", "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", host.alias("host"), "html")
    # Stored, the containers have a known size: where they are few they are sent to the pages, which then are
    # not dealt by host; where they are many, Spark splits the pages of a large host over several tasks.
    containers = stored(host_containers(pages), "host-containers")
    pages = pages.join(containers, "host", "left").select("page_id", "url", F.struct("html", "container").alias("page"))
    found = map_texts(pages, lambda: lambda rows: [[main_text(r["html"] or "", r["container"]) for r in rows.to_pylist()]],
                      "text string", text="page", keep=["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("long"))
