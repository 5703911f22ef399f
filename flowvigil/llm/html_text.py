"""Main text of web pages.

A page is cut into flat text blocks.  Each block is described by its own and
its neighbours' word count and link density and by the elements around it, and
a small decision tree, trained on the labelled blocks below, tells article
text from the rest.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowvigil.llm.storage import map_batches

FEATURES = (
    "words", "link_density", "words_before", "link_density_before",
    "words_after", "link_density_after", "in_article", "in_frame",
)

# in_article: 1 inside an article or main element, 0 outside one, -1 on pages that have none.
# in_frame: 1 inside navigation, header, footer, sidebar, form, notice, advert or comments.
# Both weigh what surrounds a block by the text it holds, see ``_weighed``.
# Last column: 1 for article text.
LABELLED_BLOCKS = [
    (9, 0.0, 0, 0.0, 62, 0.0, 1, 0, 1),
    (62, 0.0, 9, 0.0, 48, 0.1, 1, 0, 1),
    (48, 0.1, 62, 0.0, 3, 0.0, 1, 0, 1),
    (3, 0.0, 48, 0.1, 5, 1.0, 1, 0, 1),
    (2, 0.0, 2, 0.0, 3, 0.0, 1, 0, 1),
    (5, 1.0, 3, 0.0, 30, 0.0, 1, 0, 1),
    (1, 0.0, 5, 1.0, 1, 1.0, 1, 0, 1),
    (4, 0.5, 8, 1.0, 8, 1.0, 1, 0, 1),
    (140, 0.0, 6, 1.0, 0, 0.0, 1, 0, 1),
    (25, 0.0, 60, 0.0, 12, 0.0, 1, 1, 0),
    (4, 1.0, 80, 0.0, 4, 1.0, 1, 1, 0),
    (70, 0.0, 55, 0.0, 40, 0.0, 1, 1, 0),
    (1, 1.0, 0, 0.0, 1, 1.0, 0, 1, 0),
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 1, 0),
    (12, 0.0, 1, 1.0, 9, 0.0, 0, 1, 0),
    (14, 0.0, 75, 0.0, 0, 0.0, 0, 1, 0),
    (90, 0.0, 12, 0.2, 64, 0.0, 0, 1, 0),
    (33, 0.0, 20, 0.0, 51, 0.0, 0, 0, 0),
    (6, 0.0, 2, 1.0, 110, 0.0, 0, 0, 0),
    (80, 0.0, 95, 0.0, 0, 0.0, 0, 0, 0),
    (2, 1.0, 2, 1.0, 7, 0.0, 0, 0, 0),
    (88, 0.0, 7, 0.0, 52, 0.0, -1, 0, 1),
    (52, 0.05, 88, 0.0, 35, 0.1, -1, 0, 1),
    (35, 0.1, 52, 0.05, 40, 0.0, -1, 0, 1),
    (19, 0.0, 40, 0.0, 66, 0.0, -1, 0, 1),
    (16, 0.2, 70, 0.0, 3, 1.0, -1, 0, 1),
    (7, 0.0, 2, 1.0, 88, 0.0, -1, 0, 1),
    (4, 0.0, 45, 0.0, 58, 0.0, -1, 0, 1),
    (8, 0.0, 30, 0.0, 24, 0.0, -1, 0, 1),
    (2, 1.0, 0, 0.0, 2, 1.0, -1, 0, 0),
    (3, 1.0, 2, 1.0, 2, 1.0, -1, 0, 0),
    (9, 0.9, 3, 1.0, 60, 0.0, -1, 0, 0),
    (24, 0.8, 9, 0.9, 5, 1.0, -1, 0, 0),
    (5, 0.0, 4, 1.0, 3, 1.0, -1, 0, 0),
    (6, 0.3, 3, 1.0, 0, 0.0, -1, 0, 0),
    (40, 0.7, 55, 0.0, 33, 0.8, -1, 0, 0),
    (50, 0.0, 60, 0.0, 20, 0.0, -1, 1, 0),
    (18, 0.0, 30, 0.0, 15, 0.0, -1, 1, 0),
    (3, 0.0, 2, 0.0, 1, 1.0, -1, 1, 0),
]

_INVISIBLE = "script|style|noscript|template|svg|math|iframe|object|canvas|audio|video|select|textarea|title"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<hidden>{_INVISIBLE})(?=[\s/>]).*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^\"'>]|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(?P<close2>/?)(?P<tag2>[a-z][^\s/>]*)[^>]*(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(
    r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE
)
_ATTRIBUTE = re.compile(r"([^\s\"'=/]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
_UNSEEN = re.compile(r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)(?![\w-])")
_HREF = re.compile(r"(?<![\w-])href\s*=", re.IGNORECASE)
_PART = re.compile(r"[a-z]+")

_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby "
    "s samp small span strike strong sub sup time tt u var wbr".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ARTICLE = frozenset({"article", "main"})
_FRAME = frozenset("nav footer aside form menu dialog button fieldset head".split())
_CLOSED_BY_BLOCKS = frozenset({"p"})
_CLOSED_BY_SAME = frozenset("li dt dd tr td th option".split())
# words in class, id and role values that mark what is not article text
_FRAME_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog discussion disqus footer gdpr login masthead menu "
    "modal nav navbar navigation newsletter notice notification pagination popup promo promoted promotion recommended "
    "related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)
# class names that begin with these tell about the page or its layout, as in has-sidebar
_ABOUT = frozenset("has no with without is not category tag tags topic section page layout".split())


def _is_hidden(attributes: str) -> bool:
    """Whether the element is not shown; clipped content, as in ``overflow:hidden``, is."""
    lower = attributes.lower()
    if "hidden" not in lower and "none" not in lower:
        return False
    return any(
        name == "hidden"
        or name == "aria-hidden" and value.strip("\"' ") == "true"
        or name == "style" and _UNSEEN.search(value)
        for name, value in _ATTRIBUTE.findall(lower)
    )


def _has_frame_name(attributes: str) -> bool:
    for value in _NAMES.findall(attributes):
        for name in value.strip("\"'").lower().split():
            parts = _PART.findall(name)
            if parts and (parts[0] not in _ABOUT or len(parts) == 1) and not _FRAME_NAMES.isdisjoint(parts):
                return True
    return False


class Block(NamedTuple):
    """``named`` numbers the elements around the block that only their names mark as a frame."""

    text: str
    words: int
    link_words: int
    in_article: bool
    in_frame: bool
    named: tuple[int, ...] = ()
    title: bool = False


def _weighed(blocks: list[Block]) -> tuple[list[bool], bool]:
    """Which blocks lie in a frame, and whether the page marks its article with an element.

    An element that holds the page's title and most of its text is no frame, whatever
    it is called.  Article elements that hold less than a quarter of the text are
    teasers beside an article that has no such element.
    """
    plain = [b.words - b.link_words for b in blocks]
    held: dict[int, int] = {}
    for b, n in zip(blocks, plain, strict=True):
        for name in b.named:
            held[name] = held.get(name, 0) + n
    titled = {name for b in blocks if b.title for name in b.named}
    released = {name for name in titled if 2 * held[name] > sum(plain)}
    framed = [b.in_frame or any(name not in released for name in b.named) for b in blocks]
    left = [(b.in_article, n) for b, n, f in zip(blocks, plain, framed, strict=True) if not f]
    inside = sum(n for article, n in left if article)
    if 4 * inside < sum(n for _, n in left):
        return [f or b.in_article for b, f in zip(blocks, framed, strict=True)], False
    return framed, any(article for article, _ in left)


def text_blocks(page: str) -> list[Block]:
    """The visible text of a page in flat blocks, in page order.

    Block-level tags and line breaks end a block.  Character references are
    decoded, and white space inside a block becomes one space.
    """
    blocks: list[Block] = []
    # open elements that matter: tag, inside an article, inside a frame, and named ones around
    opened: list[tuple[str, bool, bool, tuple[int, ...]]] = [("", False, False, ())]
    parts: list[str] = []
    linked: list[str] = []
    in_link = False

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            links = " ".join(linked).split()
            title = any(name in ("h1", "main") for name, *_ in opened[-2:])
            blocks.append(Block(text, text.count(" ") + 1, len(links), *opened[-1][1:], title))
        parts.clear()
        linked.clear()

    def add(text: str) -> None:
        parts.append(text)
        if in_link:
            linked.append(text)

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            add(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or token["tag2"] or "").lower()
        if not tag:
            continue
        closes = bool(token["close"] or token["close2"])
        attributes = token["attributes"] or ""
        if tag == "a":
            in_link = not closes and bool(_HREF.search(attributes))  # others only mark a place
        if tag in _EMPTY:
            if tag not in _INLINE:
                end_block()
            continue
        _, article, frame, around = opened[-1]
        if closes:
            if tag not in _INLINE:
                end_block()
            if any(tag == name for name, *_ in opened):
                while opened[-1][0] != tag:
                    end_block()
                    opened.pop()
                end_block()
                opened.pop()
            continue
        hidden = _is_hidden(attributes)
        named = not hidden and _has_frame_name(attributes)
        if tag in _INLINE:
            # one inside another of its kind is noted, so that its end does not close the outer one
            if (hidden or named) and tag != "a" or any(tag == name for name, *_ in opened):
                if hidden or named:
                    end_block()
                opened.append((tag, article, frame or hidden or named, around))
            continue
        end_block()
        if opened[-1][0] in _CLOSED_BY_BLOCKS or tag in _CLOSED_BY_SAME and opened[-1][0] == tag:
            opened.pop()
            _, article, frame, around = opened[-1]
        starts = tag in _ARTICLE and not frame
        framed = tag in _FRAME or tag == "header" and not article or hidden
        if named and tag not in ("html", "body"):
            around = (*around, token.start())
        opened.append((tag, article or starts, frame or framed, around))
    add(page[at:])
    end_block()
    return blocks


class Node(NamedTuple):
    """A split on ``feature <= bound``, or a leaf when ``feature`` is -1."""

    feature: int
    bound: float
    low: Node | None
    high: Node | None
    keep: bool


def fit_tree(rows: list[tuple], depth: int = 6) -> Node:
    """A binary decision tree by Gini impurity; the last column is the label."""
    ones = sum(r[-1] for r in rows)
    leaf = Node(-1, 0.0, None, None, 2 * ones >= len(rows))
    if not depth or ones in (0, len(rows)):
        return leaf
    impurity = lambda part: (k := sum(r[-1] for r in part)) * (len(part) - k) / len(part)
    best = None
    for f in reversed(range(len(rows[0]) - 1)):
        values = sorted({r[f] for r in rows})
        for a, b in zip(values, values[1:], strict=False):
            bound = (a + b) / 2
            low, high = [r for r in rows if r[f] <= bound], [r for r in rows if r[f] > bound]
            cost = impurity(low) + impurity(high)
            if best is None or cost < best[0] - 1e-12:
                best = cost, f, bound, low, high
    if best is None:
        return leaf
    _, f, bound, low, high = best
    return Node(f, bound, fit_tree(low, depth - 1), fit_tree(high, depth - 1), leaf.keep)


def main_text(page: str | None, tree: Node) -> str:
    """The article text of one page: kept blocks in page order, joined by one space."""
    blocks = text_blocks(page or "")
    framed, has_article = _weighed(blocks)
    edge = (0, 0.0)
    about = [edge, *((b.words, b.link_words / b.words) for b in blocks), edge]
    kept = []
    for k, (block, in_frame) in enumerate(zip(blocks, framed, strict=True), 1):
        place = int(block.in_article) if has_article else -1
        row = (*about[k], *about[k - 1], *about[k + 1], place, int(in_frame))
        node = tree
        while node.feature >= 0:
            node = node.low if row[node.feature] <= node.bound else node.high
        if node.keep:
            kept.append(block.text)
    return " ".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page, from its whole ``html``.

    Null and empty pages, and pages without article text, give an empty text.
    Broken markup is read as far as it goes.  Repeated rows are all returned;
    other columns are ignored.
    """
    tree = fit_tree(LABELLED_BLOCKS)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), tree) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    return pages.select(F.col("page_id").cast("long"), "url", "html").transform(
        map_batches, extract, "page_id long, url string, text string, n_chars long"
    )
