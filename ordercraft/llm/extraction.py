"""Main text of web pages, with templates deduced from pages of the same host.

A token is a container or a text, together with the containers around it.  All tokens that
occur equally often in the same pages of a host form one equivalence class.  Two tokens are
compared by one number, the sum over pages of the page's hash times the token's count, so
classes follow from sums and no occurrence vector is ever gathered.  A class belongs to the
template if at least half of the host's pages have it, if these are not all copies of one
page, and if it holds containers too: a text repeated by chance does not keep step with
any.  Its tokens must follow each other in one order; that they nest is part of their
names.  What the texts of the template leave open are a page's slots.

The text is that of all slots under the smallest container around those with sentences,
a title or much text.  Elements marked as article or main narrow the choice where they
hold most of the open text.  An article of which the template claims more than half is a
copy of others on its host and stays whole.
"""

from __future__ import annotations

import html as markup
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from ordercraft.llm.shared import written

# HTML's own rules: a quote opens a value only after "=", a value without quotes ends at
# white space or ">", and a tag that never ends takes the rest of the page with it.
_ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)?+"""
_ATTRIBUTES = rf"(?:[\s/]++|{_ATTRIBUTE})*+"
_TOKEN = re.compile(
    rf"<(script|style|textarea|title|iframe|xmp)(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>"
    r"|<!--.*?(?:--!?>|\Z)|<[!?][^>]*+>?|</[^a-z][^>]*+>?|</?[a-z].*+",
    re.S | re.I,
)
_NAMED = re.compile(_ATTRIBUTE)

CONTAINERS = frozenset(
    "html head body header nav main article section aside footer form div ul ol dl table figure dialog".split()
)
#: Elements inside a line; every other element ends the block of text before it.
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split()
)
#: Elements, and whole names in class, id or role, that mark what is not the article.
ASIDE = frozenset("head nav aside footer form dialog noscript template svg select button".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsored banner promo cookie cookies consent notice alert popup modal "
    "menu nav navigation navbar breadcrumb breadcrumbs pagination sidebar footer comment comments reply replies "
    "newsletter subscribe share social related".split()
)
#: Elements that no name sets aside, because they hold the page's text.
HOLDERS = frozenset("html body main article".split())
#: Pages that must support a template: fewer share texts by chance.
LEAST_PAGES = 4
#: A container with less text than this, no sentence and no title holds only labels.
LEAST_TEXT = 80
#: Containers nest so deep at most, as in browsers; deeper ones are ignored.
DEEPEST = 512
_SENTENCE = re.compile(r"[.!?\u2026\u061f\u0964][\"'\u00bb\u201d\u2019)\]]*(?:\s|\Z)|[\u3002\uff01\uff1f]")


class Block(NamedTuple):
    """A block of text, or a container (text None), with the names and the numbers of the containers around it."""

    place: str
    holders: tuple[int, ...]
    article: bool
    title: bool
    text: str | None


class _Container(NamedTuple):
    tag: str
    place: str
    holders: tuple[int, ...]
    article: bool
    aside: bool


_OUTSIDE = _Container("", "", (), False, False)


def _names(attributes: str) -> list[str]:
    """Words of the class, id and role among a tag's attributes."""
    found = []
    for attribute in _NAMED.findall(attributes):
        name, _, value = attribute.partition("=")
        if name.strip().lower() in ("class", "id", "role"):
            found += value.strip().strip("\"'").lower().split()
    return found


def page_blocks(html: str) -> list[Block]:
    """Every container and block of text outside menus, adverts and the like, in page order.

    White space is not yet collapsed.  Unclosed and wrongly nested elements end with the
    container around them.
    """
    found: list[Block] = []
    stack: list[_Container] = []
    parts: list[str] = []
    here, at, title = _OUTSIDE, 0, False

    def close() -> None:
        if parts:
            text = "".join(parts)
            parts.clear()
            if not here.aside and not text.isspace():
                found.append(Block(here.place, here.holders, here.article, title, text))

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            parts.append(html[at:token.start()])
        at = token.end()
        tag = token[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in INLINE:
            close()
            title = tag == "h1" and not token[2]
        if token[2]:
            if any(x.tag == tag for x in stack):
                while stack.pop().tag != tag:
                    pass
                here = stack[-1] if stack else _OUTSIDE
            continue
        names = _names(token[4]) if token[4] else ()
        aside = tag in ASIDE or tag not in HOLDERS and not ASIDE_NAMES.isdisjoint(names)
        if tag == "body":
            stack.clear()
            here = _OUTSIDE
        elif stack and stack[-1].tag == tag and tag in ("p", "li"):
            stack.pop()
            here = stack[-1] if stack else _OUTSIDE
        if len(stack) < DEEPEST and (tag in CONTAINERS or aside and tag not in ("br", "hr", "img", "input", "meta", "link")):
            if aside and tag in INLINE:
                close()
            article = here.article or tag in ("article", "main") or "main" in names
            aside = here.aside or aside or tag == "header" and not article
            here = _Container(tag, f"{here.place}/{tag}", (*here.holders, at), article, aside)
            stack.append(here)
            if not aside:
                # with and without its names, which may be the page's own
                found += (Block(place, here.holders, article, False, None) for place in {here.place: 0, f"{here.place} {' '.join(names)}".rstrip(): 0})
    parts.append(html[at:])
    close()
    return found


def _clean(text: str) -> str:
    return " ".join((markup.unescape(text) if "&" in text else text).split())


def block_token(block: Block) -> int:
    """Number of a container or text by its place and words; even for containers, odd for texts."""
    words = "" if block.text is None else _clean(block.text)
    own = xxhash.xxh64_intdigest(f"{block.place}\n{words}".encode("utf-8", "replace")) >> 1
    return own & ~1 if block.text is None else own | 1


def host_classes(pages: DataFrame, least_pages: int = LEAST_PAGES) -> DataFrame:
    """(host, token, class) of the equivalence classes that hold containers and texts and are
    on at least half of a host's pages.  ``pages`` has host and html."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums: dict[tuple, list[int]] = {}
            for host, html in zip(batch["host"], batch["html"]):
                page = xxhash.xxh32_intdigest(html.encode("utf-8", "replace"))
                for token, times in Counter(map(block_token, page_blocks(html))).items():
                    own = sums.setdefault((host, token), [0, 0, page, page])
                    own[0] += page * times
                    own[1] += 1
                    own[2], own[3] = min(own[2], page), max(own[3], page)
            rows = [(*k, v[0] % (1 << 62), *v[1:]) for k, v in sums.items()]
            yield pd.DataFrame(rows, columns=["host", "token", "vector", "pages", "first", "last"])

    # written, so that Spark can split a host with many tokens when it joins them
    counted = written(
        pages.select("host", "html").mapInPandas(count, "host string, token long, vector long, pages long, first long, last long")
        .groupBy("host", "token").agg(
            F.sum(F.col("vector").cast("decimal(38,0)")).alias("class"), F.sum("pages").alias("pages"),
            F.min("first").alias("first"), F.max("last").alias("last"),
        )
        # most texts are on one page only and go no further
        .where((2 * F.col("pages") >= least_pages) & (F.col("first") < F.col("last"))), "tokens",
    )
    hosts = written(pages.groupBy("host").agg(F.count("*").alias("all_pages")).where(F.col("all_pages") >= least_pages), "hosts")
    # on half of the pages are at most twice as many tokens as a page has
    frequent = counted.join(hosts, "host").where(2 * F.col("pages") >= F.col("all_pages")).select("host", "token", "class")
    mixed = frequent.groupBy("host", "class").agg(F.count_if(F.col("token") % 2 == 0).alias("containers"), F.count("*").alias("n"))
    return frequent.join(mixed.where("containers > 0 and containers < n").select("host", "class"), ["host", "class"]).select(
        "host", "token", F.xxhash64("class").alias("class")
    )


def host_templates(pages: DataFrame, least_pages: int = LEAST_PAGES) -> DataFrame:
    """(host, fixed): the texts of each host's template, as tokens."""
    classes = written(
        host_classes(pages, least_pages).groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("token", "class"))).alias("classes")), "classes"
    )

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            before: dict[tuple[str, int], list[int]] = {}
            for host, html, own in zip(batch["host"], batch["html"], batch["classes"]):
                last: dict[int, int] = {}
                for token in map(block_token, page_blocks(html)):
                    if (of := own.get(token)) is not None:
                        ahead = last.get(of, 0)
                        seen = before.setdefault((host, token), [ahead, ahead])
                        seen[0], seen[1] = min(seen[0], ahead), max(seen[1], ahead)
                        last[of] = token
            rows = [(*k, *v) for k, v in before.items()]
            yield pd.DataFrame(rows, columns=["host", "token", "least", "most"])

    # a token that follows different ones of its class is out of order and no template
    return (
        pages.join(classes, "host").select("host", "html", "classes")
        .mapInPandas(follow, "host string, token long, least long, most long").where("token % 2 = 1")
        .groupBy("host", "token").agg(F.min("least").alias("least"), F.max("most").alias("most")).where("least = most")
        .groupBy("host").agg(F.collect_list("token").alias("fixed"))
    )


def _around_text(slots: list[Block]) -> tuple[int, ...]:
    """The smallest container around all slots with sentences, a title or much text."""
    sizes: dict[tuple, int] = defaultdict(int)
    for slot in slots:
        sizes[slot.holders] += len(slot.text)
    return tuple(commonprefix([
        s.holders for s in slots if s.title or sizes[s.holders] >= LEAST_TEXT or _SENTENCE.search(s.text)
    ]))


def main_text(html: str | None, fixed: np.ndarray | None) -> str:
    """The article of one page, given its host's template; blocks are joined by a space."""
    blocks = [b for b in page_blocks(html or "") if b.text is not None]
    template = set() if fixed is None else set(fixed)
    is_slot = [not template or block_token(b) not in template for b in blocks]
    length = lambda blocks: sum(len(b.text) for b in blocks)
    # a page without any text of its own repeats another's article
    slots = [b for b, own in zip(blocks, is_slot) if own] or blocks
    marked = [b for b in slots if b.article]
    if marked and 2 * length(marked) >= length(slots):
        inside = [b.article for b in blocks]
    else:
        around = _around_text(slots)
        inside = [b.holders[:len(around)] == around for b in blocks]
    whole = [b for b, held in zip(blocks, inside) if held]
    open_ = [b for b, held, own in zip(blocks, inside, is_slot) if held and own]
    text = open_ if 2 * length(open_) >= length(whole) else whole
    return " ".join(filter(None, (_clean(b.text) for b in text)))


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages``; NULL or empty html gives an empty text.

    Pages whose url names no host share one template.  A page is read in time that grows
    with its length, however broken its markup is.
    """
    own = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
        F.coalesce(F.lower(F.try_parse_url("url", F.lit("HOST"))), F.lit("")).alias("host"),
    )
    templates = written(host_templates(own), "templates")

    @F.pandas_udf("string")
    def extract(html: pd.Series, fixed: pd.Series) -> pd.Series:
        return pd.Series([main_text(*x) for x in zip(html, fixed)], dtype=object)

    return own.join(templates, "host", "left").select("page_id", "url", extract("html", "fixed").alias("text"))
