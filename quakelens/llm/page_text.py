"""Extract the main text of web pages by deducing the template that pages of a host share.

Pages are sorted by host and read in blocks of bounded size.  Within a block, every element
is a token, told apart by its path from the root.  Tokens that occur equally often on each
page share an occurrence vector and form an equivalence class; a class found on most pages
belongs to the template, and classes nest by their paths.  What the template's elements
enclose are its slots.  The slot with the page's own text is the main one: an ``article`` or
``main`` element of the template if there is one, else the deepest element that encloses all
of a page's main blocks.  Its text is returned whole, without menus, adverts and the like.
"""

from __future__ import annotations

import html
import os.path
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelens.session import read_table

BLOCK_PAGES = 200
#: Share of a block's pages that a template element is found on.
TEMPLATE_SHARE = 0.5

MAIN_ELEMENTS = ("article", "main")
VOID_ELEMENTS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW_ELEMENTS = frozenset("script style textarea title noscript iframe xmp noembed".split())
INLINE_ELEMENTS = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp "
                            "small span strike strong sub sup time tt u var wbr".split())
#: Elements that are, or are parts of, a block of text.
TEXT_ELEMENTS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table caption thead tbody tfoot tr td th".split())
#: Elements that end an open paragraph.
BLOCK_ELEMENTS = frozenset("address article aside blockquote center details div dl fieldset figcaption figure footer form h1 h2 "
                           "h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: Elements whose end tag may be left out, and those that close them.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
             "option": {"option", "optgroup"}}
#: Elements, and words in class names, ids and roles, that mark what isn't main text.
OTHER_ELEMENTS = frozenset("nav header footer aside form script style noscript template iframe svg button select textarea menu "
                           "dialog object canvas audio video head title".split())
OTHER_NAMES = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|shar(?:e|ing)"
    r"|social|sidebar|menu|nav\w*|breadcrumbs?|comments?|disqus|related|footer|header|masthead|widget|pagination|complementary"
    r"|contentinfo)(?![a-z])")

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)", re.DOTALL)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_NUMBERS = re.compile(r"\d+")


class Piece(NamedTuple):
    """Text between two tags: its element's path, whether it is outside the page's own text, and the text."""

    path: tuple[str, ...]
    other: bool
    text: str


def pieces(page: str) -> tuple[list[Piece], Counter]:
    """A page's text pieces in order, block limits as single spaces, and how often each element path occurs."""
    found: list[Piece] = []
    elements: Counter = Counter()
    stack: list[tuple[str, tuple[str, ...], bool]] = [("", (), False)]
    at = 0

    def close(position: int) -> None:
        if any(name not in INLINE_ELEMENTS for name, _, _ in stack[position:]):
            found.append(Piece(stack[position - 1][1], stack[position - 1][2], " "))
        del stack[position:]

    while at < len(page):
        tag = _TAG.search(page, at)
        if text := page[at : tag.start() if tag else len(page)]:
            found.append(Piece(stack[-1][1], stack[-1][2], html.unescape(text)))
        if not tag:
            break
        at = tag.end()
        if not (name := (tag[2] or "").lower()):
            continue
        if tag[1]:
            position = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name), 0)
            if position:
                close(position)
            continue
        ends = {"p"} if name in BLOCK_ELEMENTS else {e for e, by in CLOSED_BY.items() if name in by}
        for k in range(len(stack) - 1, 0, -1):
            if stack[k][0] in ends:
                close(k)
                break
            if stack[k][0] not in INLINE_ELEMENTS and stack[k][0] != "p":
                break
        names = " ".join(x for m in _NAMES.findall(tag[3]) for x in m if x).lower()
        path = (*stack[-1][1], f"{name}.{_NUMBERS.sub('0', names)}" if names else name)
        elements[path] += 1
        other = stack[-1][2] or name in OTHER_ELEMENTS or bool(
            names and name not in ("html", "body", *MAIN_ELEMENTS) and OTHER_NAMES.search(names))
        if name not in INLINE_ELEMENTS:
            found.append(Piece(path, other, " "))
        if name in RAW_ELEMENTS:
            end = re.compile(rf"</{name}(?=[\s/>]|\Z)[^>]*(?:>|\Z)", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID_ELEMENTS and not tag[3].endswith("/"):
            stack.append((name, path, other))
    return found, elements


def template_elements(pages: Sequence[Counter], share: float = TEMPLATE_SHARE) -> set[tuple[str, ...]]:
    """The element paths of all valid equivalence classes: on enough pages, and nested in another or at the root."""
    vectors: dict[tuple[str, ...], list[tuple[int, int]]] = defaultdict(list)
    for number, elements in enumerate(pages):
        for path, count in elements.items():
            vectors[path].append((number, count))
    classes: dict[tuple, list[tuple[str, ...]]] = defaultdict(list)
    for path, vector in vectors.items():
        classes[tuple(vector)].append(path)
    template: set[tuple[str, ...]] = set()
    for vector, paths in sorted(classes.items(), key=lambda c: min(map(len, c[1]))):
        if len(vector) >= share * len(pages):
            template.update(p for p in paths if len(p) == 1 or p[:-1] in template or p[:-1] in paths)
    return template


def named_slots(template: set[tuple[str, ...]], pages: Sequence[list[Piece]]) -> list[tuple[str, ...]]:
    """The template's ``article`` and ``main`` elements with text, without those inside others."""
    filled = {piece.path[:depth] for page in pages for piece in page if not piece.other and piece.text.strip()
              for depth in range(len(piece.path) + 1)}
    named = sorted((p for p in template if p[-1].split(".")[0] in MAIN_ELEMENTS and p in filled), key=len)
    return [p for k, p in enumerate(named) if not any(p[: len(q)] == q for q in named[:k])]


def template_texts(pages: Sequence[list[Piece]], share: float = TEMPLATE_SHARE) -> set[tuple[tuple[str, ...], str]]:
    """Path and text of what stands at the same place on enough pages, and on more than one."""
    counts = Counter(x for page in pages for x in {(p.path, p.text.strip()) for p in page if not p.other})
    return {x for x, n in counts.items() if n > 1 and n >= share * len(pages)}


def enclosing_slot(page: list[Piece], repeated: set[tuple[tuple[str, ...], str]]) -> tuple[str, ...]:
    """The deepest element around all main blocks of a page, never one that is a block of text itself.

    Main blocks are paragraphs, headings, lists, quotes and tables, and any other text that
    the template doesn't repeat.  Links count as other text, since menus may be lists.
    """
    texts = [p for p in page if not p.other and p.text.strip()]
    main = []
    for piece in texts:
        names = {element.split(".")[0] for element in piece.path}
        if (names & TEXT_ELEMENTS and "a" not in names) or (piece.path, piece.text.strip()) not in repeated:
            main.append(piece.path)
    slot = os.path.commonprefix(main or [p.path for p in texts])
    while slot and slot[-1].split(".")[0] in TEXT_ELEMENTS | INLINE_ELEMENTS:
        slot = slot[:-1]
    return tuple(slot)


def extract(pages: Sequence[str | None]) -> list[str]:
    """The main text of each page of one host; white space becomes single spaces."""
    parsed = [pieces(p or "") for p in pages]
    slots = named_slots(template_elements([e for _, e in parsed]), [p for p, _ in parsed])
    repeated = template_texts([p for p, _ in parsed])
    texts = []
    for found, elements in parsed:
        own = [s for s in slots if s in elements]
        if slots and not own:  # a page that isn't made by the template
            own = named_slots(template_elements([elements]), [found])
        own = own or [enclosing_slot(found, repeated)]
        text = "".join(p.text for p in found if not p.other and any(p.path[: len(s)] == s for s in own))
        texts.append(" ".join(text.split()))
    return texts


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page; null and empty pages have an empty text.

    Pages without a host form a group of their own.  Sorting by host and then by id spreads
    a large host over many tasks.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            rows: list[tuple] = []
            for row in zip(*(batch.column(k).to_pylist() for k in range(3)), batch.column(3)):
                if held and (row[0] != held[0][0] or len(held) == BLOCK_PAGES):
                    rows += finished(held)
                    held = []
                held.append((*row[:3], row[3].as_py()))
            yield table(rows)
        if held:
            yield table(finished(held))

    def finished(block: list[tuple]) -> list[tuple]:
        return [(page_id, url, text, len(text)) for (_, page_id, url, _), text in zip(block, extract([b[3] for b in block]))]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.string(), pa.string(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                                          names=["page_id", "url", "text", "n_chars"])

    host = F.lower(F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), r"^(?:[^:/?#]+:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    return (pages.select(host.alias("host"), F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
            .repartitionByRange("host", "page_id").sortWithinPartitions("host", "page_id")
            .mapInArrow(read, "page_id long, url string, text string, n_chars long"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of the whole ``pages`` table."""
    return main_texts(read_table(spark, tables_dir, "pages"))
