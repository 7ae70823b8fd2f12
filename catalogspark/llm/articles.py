"""Extract the main text of web pages; pages of one host agree on where it stands."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Collection, Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogspark.llm.texts import row_and
from catalogspark.session import cut_lineage

BROADCAST_HOSTS = 200_000
SHARE = 0.85
#: A place surrounds the articles of a host if it stands on this many different pages and this share of all pages,
MIN_PAGES = 3
PAGE_SHARE = 0.1
#: and either says the same everywhere or consists of links to this share.
LINK_SHARE = 2 / 3

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose content is never part of an article.
DROPPED = frozenset("""annotation aside button canvas datalist dialog footer head iframe input label menu nav noscript object option
    script select style svg template textarea title audio video""".split())
#: Words in a class, id or role that mark everything around an article.
AROUND = frozenset("""ad ads adsense advert advertisement adverts advertising alert author-bio banner breadcrumb breadcrumbs comment comments consent
    contentinfo cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices notification
    outbrain pager pagination popup promo promoted promotion recommended related replies respond search share sharing sidebar signup
    skip social sponsor sponsored subscribe subscription taboola toolbar widget widgets""".split())
#: Those of them that mark what readers wrote, which may be longer than the article.
READERS = frozenset("comment comments disqus replies respond".split())
EXEMPT = frozenset("html body main article".split())
CLOSED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
             "option": ("option",)}
HOLDS = frozenset("article aside body div main section table ul ol dl td th blockquote form nav header footer".split())


TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
#: Their content is text, whatever tags it seems to hold.
RAW = {tag: re.compile(f"</{tag}[^>]*>", re.I) for tag in ("script", "style", "textarea", "title", "noscript", "iframe", "template")}
CONTAINERS = {"article": 2, "main": 1, "html": 0, "body": 0, "section": 0, "div": 0, "td": 0, "center": 0, "ul": 0, "ol": 0}


class _Element(NamedTuple):
    tag: str
    path: int
    gone: bool
    headed: bool
    heading: bool
    own: bool
    around: float
    linked: bool


@lru_cache(100_000)
def _element(above: _Element, tag: str, attributes: str) -> _Element:
    """An element below ``above``; its path ends in two bits that tell articles and main parts.

    ``around`` is 0, or for a form or an element with a listed name the share of the
    page's text from which on it is not what its name says.  Some sites put a form around the whole page.  "has-sidebar" may well hold
    the article, "sidebar-left" hardly, and comments only if there is nothing else.
    """
    attrs = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    names = [re.findall(r"[a-z]+", x) for x in f"{attrs.get('class', '')} {attrs.get('id', '')} {attrs.get('role', '')}".lower().split()]
    listed = any(not AROUND.isdisjoint(x) for x in names)
    heads = AROUND.intersection(x[0] for x in names if x)
    hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true" or "display:none" in attrs.get("style", "").replace(" ", "")
    gone = above.gone or tag in DROPPED or hidden
    around = 0.0
    if listed and tag not in EXEMPT:
        around = 0.5 if not heads else SHARE if heads.isdisjoint(READERS) else 1.0
    elif tag == "form":
        around = SHARE
    path = above.path
    if tag in CONTAINERS:
        kind = re.sub(r"[\d_-]+", "", ".".join(sorted(attrs.get("class", "").lower().split())))
        digest = hashlib.blake2b(f"{above.path}>{tag}.{kind}".encode(errors="replace"), digest_size=8).digest()
        path = int.from_bytes(digest, "big", signed=True) & ~3 | CONTAINERS[tag]
    return _Element(tag, path, gone, above.headed or tag == "header", above.heading or tag in HEADINGS,
                    tag in ("article", "main") and not gone and not listed, around, above.linked or tag == "a")


TOP = _Element("", 0, False, False, False, False, 0.0, False)


class Block(NamedTuple):
    """A block of text: the paths of the containers around it, outermost first, and where on the page it stands.

    A place is a path that also counts like containers side by side.  It is
    0 inside an article or main element, whose text needs no vote.
    """
    paths: tuple[int, ...]
    text: str
    place: int
    linked: float


class _Place(NamedTuple):
    """Which elements with a listed name are around, and whether an article or main element is around them all."""
    named: tuple[int, ...]
    clear: bool


def surroundings(named: list[tuple[float, bool, bool]], parts: list[tuple[_Place, str, bool]]) -> set[int]:
    """Which of the elements with a listed name do not hold the article.

    One inside an article or main element is measured by the text in there.  One
    outside can only hold the article if no such element beside it has text.

    :param named: ``around`` of each, whether an article or main element is inside, and whether it is in a clear place.
    :param parts: the place of each piece of text, the text, and whether it is a link.
    """
    size, total, clear = [0] * len(named), 0, 0
    for place, text, _ in parts:
        n = len(text.strip())
        total += n
        clear += n * place.clear
        for k in place.named:
            size[k] += n
    return {k for k, (share, holds, inside) in enumerate(named)
            if (size[k] < share * clear if inside else clear or not (holds or size[k] >= share * total))}


def text_blocks(html: str | None) -> list[Block]:
    """Every block of text that may belong to an article."""
    html = html or ""
    open_, places, named = [TOP], [_Place((), False)], []
    spots, like = [1], Counter()
    blocks, text, at = [], [], 0

    def flush():
        if text:
            blocks.append((tuple(dict.fromkeys(x.path for x in open_)), spots[-1], text.copy()))
            text.clear()

    def close(tags, within=()):
        for i in range(len(open_) - 1, 0, -1):
            if open_[i].tag in tags:
                if any(x.tag in BLOCKS for x in open_[i:]):
                    flush()
                del open_[i:], places[i:], spots[i:]
                return
            if open_[i].tag in within:
                return

    def add(part):
        top = open_[-1]
        if part and not top.gone and (top.heading or not top.headed):
            text.append((places[-1], part, top.linked))

    while found := TAG.search(html, at):
        add(html[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            close((tag,))
            continue
        if tag in BLOCKS:
            close(("p", *CLOSED_BY.get(tag, ())), HOLDS - {tag} if tag in CLOSED_BY else HOLDS)
            flush()
        elif tag == "br":
            add(" ")
        if tag in RAW:
            end = RAW[tag].search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID:
            attributes = found[3] if any(k in found[3].lower() for k in ("class", "id", "role", "hidden", "style")) else ""
            open_.append(_element(open_[-1], tag, attributes))
            place = places[-1]
            if open_[-1].own:
                for k in place.named:
                    named[k] = named[k][0], True, named[k][2]
                place = _Place(place.named, place.clear or not place.named)
            if open_[-1].around:
                named.append((open_[-1].around, False, place.clear))
                place = _Place((*place.named, len(named) - 1), place.clear)
            places.append(place)
            spot = spots[-1]
            if open_[-1].own:
                spot = 0
            elif spot and tag in CONTAINERS:
                key = spot, open_[-1].path
                like[key] += 1
                spot = ((spot * 1_000_003 ^ open_[-1].path) * 1_000_003 + like[key]) % (1 << 63) or 1
            spots.append(spot)
    add(html[at:])
    flush()
    gone = surroundings(named, [part for _, _, parts in blocks for part in parts]) if named else set()
    found = []
    for paths, spot, parts in blocks:
        parts = [x for x in parts if gone.isdisjoint(x[0].named)]
        joined = " ".join(unescape("".join(x for _, x, _ in parts)).split())
        if joined:
            sizes = [(len(x.strip()), linked) for _, x, linked in parts]
            found.append(Block(paths, joined, spot, sum(n for n, linked in sizes if linked) / max(1, sum(n for n, _ in sizes))))
    return found


def held(blocks: list[Block], path: int | None) -> bool:
    """Whether nearly all of the text is under ``path``."""
    return sum(len(b.text) for b in blocks if path in b.paths) >= SHARE * sum(len(b.text) for b in blocks)


def main_container(blocks: list[Block]) -> int | None:
    """The outermost article that holds nearly all of the text, else such a main part, else the whole page."""
    depth = {p: d for b in blocks for d, p in enumerate(b.paths)}
    fit = [p for p in depth if p == TOP.path or p & 3 and held(blocks, p)]
    return max(fit, key=lambda p: (p & 3, -depth[p], p)) if fit else None


def article_text(blocks: list[Block], agreed: int | None, around: Collection[int] = ()) -> str:
    """The text under the host's path, or under the page's own where that lacks much of the text.

    :param around: places that surround the articles of the host; they count only if there is other text.
    """
    blocks = [b for b in blocks if b.place not in around] or blocks
    if not held(blocks, agreed):
        agreed = main_container(blocks)
    return "\n".join(b.text for b in blocks if agreed in b.paths)


def _digest(texts: list[str]) -> int:
    return int.from_bytes(hashlib.blake2b("\n".join(texts).encode(errors="replace"), digest_size=8).digest(), "big", signed=True)


def page_votes(html: str | None) -> Iterator[tuple[int, bool, int, float, int, int, int]]:
    """What a page tells about its host: its main container, and each place outside an article or main element.

    :return: path or place, whether it is the main container, characters, those in links, digest of
        what it says, characters and digest of the page.
    """
    blocks = text_blocks(html)
    if blocks:
        whole, page = sum(len(b.text) for b in blocks), _digest([b.text for b in blocks])
        yield main_container(blocks), True, whole, 0.0, 0, whole, page
        for place in {b.place for b in blocks if b.place}:
            own = [b for b in blocks if b.place == place]
            yield (place, False, sum(len(b.text) for b in own), sum(len(b.text) * b.linked for b in own), _digest([b.text for b in own]),
                   whole, page)


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes = [(host, *vote) for host, html in zip(batch.column("host").to_pylist(), batch.column("html")) for vote in page_votes(html.as_py())]
        types = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.float64(), pa.int64(), pa.int64(), pa.int64()]
        columns = zip(*votes) if votes else [[] for _ in types]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["host", "key", "main", "chars", "linked", "says", "whole", "page"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = [article_text(text_blocks(html.as_py()), path.as_py(), frozenset(around.as_py() or ()))
                for html, path, around in zip(batch.column("html"), batch.column("path"), batch.column("around"))]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(text, pa.string())], ["row", "article"])


def host_votes(hosted: DataFrame) -> DataFrame:
    """Where the articles of each host stand: the path of its main container, and the places around them.

    :param hosted: ``host``, ``html``.
    :return: ``host``, ``path``, ``around`` (an array, NULL if there are none).
    """
    votes = cut_lineage(
        hosted.select("host", "html")
        .mapInArrow(_votes, "host long, key long, main boolean, chars long, linked double, says long, whole long, page long")
        .groupBy("host", "key", "main")
        .agg(F.count("*").alias("pages"), F.sum("chars").alias("chars"), F.sum("linked").alias("linked"), F.sum("whole").alias("whole"),
             (F.min("says") == F.max("says")).alias("same"),
             # 64 bits, one set by each page's digest: at least as many different pages as bits
             F.bit_count(F.bit_or(F.expr("shiftleft(1L, int(pmod(page, 64)))"))).alias("different")))
    hosts = votes.filter("main").groupBy("host").agg(F.max(F.struct("pages", "key")).alias("best"), F.sum("pages").alias("all_pages"))
    surrounds = (F.col("same") & (2 * F.col("chars") < F.col("whole"))) | (F.col("linked") >= LINK_SHARE * F.col("chars"))
    around = (votes.filter(~F.col("main") & (F.col("different") >= MIN_PAGES) & surrounds).join(hosts, "host")
              .filter(F.col("pages") >= PAGE_SHARE * F.col("all_pages")).groupBy("host").agg(F.collect_list("key").alias("around")))
    return hosts.join(around, "host", "left").select("host", F.col("best.key").alias("path"), "around")


def extract_articles(pages: DataFrame) -> DataFrame:
    """The text of each page's article, without anything around it.

    Menus, headers, footers, side columns, notices, adverts, forms, scripts and
    reader comments are known by their element or by a word in their class, id or
    role.  Such a word does not count on an element that holds the page's only
    article or main part, or most of its text.  The pages of a host then vote, by
    the tags and classes on the way to each container, without numbers.  Outside article
    and main elements, a container goes if it says the same on all its pages or holds
    little but links, as menus and footers do whatever their names.  Of what is left, the article
    or main part that holds nearly all text on most pages is read on all pages where it
    holds nearly all text, or the whole page if there is none.

    White space inside a block becomes one space, blocks are joined by line breaks.
    A NULL or empty page gives an empty text.  Pages with a NULL or broken address
    count as one host.  Repeated rows each get their text.  Other columns play no part.

    :param pages: ``url``, ``html`` and any others.
    :return: ``row`` (a struct of the columns of ``pages`` but ``html``) and ``article``.
    """
    host = F.xxhash64(F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit("")))
    kept = [F.col(f"`{c}`") for c in pages.columns if c != "html"]
    hosted = pages.select(F.struct(*kept).alias("row"), host.alias("host"), "html")
    votes = cut_lineage(host_votes(hosted))
    agreed = F.broadcast(votes) if votes.count() <= BROADCAST_HOSTS else votes
    return hosted.join(agreed, "host", "left").select("row", "html", "path", "around").mapInArrow(
        _texts, row_and(pages.select(*kept).schema, "article string"))
