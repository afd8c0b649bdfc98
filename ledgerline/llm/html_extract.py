"""Main text of web pages by tag-path ratios.

All text blocks under the same path of tags are taken together: how much text
and how much punctuation a block of that path has on average.  Both ratios are
smoothed over neighbouring paths and multiplied; paths above the average are
content.  The element that holds them all is the article, and everything in it that
isn't marked as something else (menus, adverts, forms, comments) is its text.
A mark on an element that holds the article or most of the content doesn't count.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

TOKENS = re.compile(
    r"""<!--.*?(?:-->|$)
    |<svg(?=[\s/])(?:"[^"]*"|'[^']*'|[^'">])*/>
    |<(?P<raw>script|style|noscript|template|svg|textarea|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|$)
    |<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^'">])*)(?:>|$)
    |<[!?/].*?(?:>|$)
    |(?P<text>[^<]+|<)""",
    re.S | re.I | re.X,
)
LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
    "u", "var", "wbr",
}
TEXT_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "blockquote", "td", "th", "figcaption"}
# An opening tag ends an open element of these kinds, as browsers do.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
OTHER_TAGS = {"head", "nav", "footer", "aside", "button", "select", "dialog", "menu"}
# Words in a class, id or role that name something else than the article.
OTHER_WORDS = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|nav\w*|menu|sidebar|breadcrumbs?|"
    r"footer|header|masthead|comments?|respond|share|social|related|newsletter|subscribe|widget|complementary|"
    r"contentinfo|search"
)
HEADER_WORDS = {"header", "masthead"}
COMMENT_WORDS = {"comment", "comments", "respond"}
# Words beside them that change nothing: "post-comments" are comments, but "search-algorithms" may be a chapter.
PLAIN_WORDS = set(
    "area bar blog bottom box button buttons container fixed form global icons inner item items left link links list main "
    "mobile outer page panel primary right secondary section site text title top".split()
)
OWNER_WORDS = {"article", "entry", "post", "posts", "story"}
UNSURE, SURE, COMMENTS, ALWAYS = 1, 2, 3, 4  # how firmly an element is marked as something else
PUNCTUATION = re.compile(r"[.,;:!?。、，！？]")

Path = tuple[tuple[int, str], ...]  # number and name of every open element
Marks = tuple[tuple[int, int], ...]  # number and mark of every open element that has one
Block = tuple[Path, Marks, str]


@lru_cache(4096)
def _label_mark(label: str, in_article: bool) -> int:
    """How firmly one class, id or role says that an element isn't the article; 0 for not at all."""
    words = [w for w in re.split("[_-]+", label.lower()) if w and not w.isdigit()]
    named = {w for w in words if OTHER_WORDS.fullmatch(w)}
    rest = set(words) - named - PLAIN_WORDS
    if named <= HEADER_WORDS:  # an article has a header of its own
        return SURE if named and not rest and not in_article else 0
    if rest - OWNER_WORDS:
        return UNSURE
    return COMMENTS if named & COMMENT_WORDS else SURE


def text_blocks(page: str) -> Iterator[Block]:
    """Each block of text with the path of its element and the marks on that path."""
    stack: list[tuple[int, str, int]] = []
    parts: list[str] = []
    count = 0

    def finish() -> Iterator[Block]:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            holders = [(n, tag) for n, tag, _ in stack if tag not in INLINE]
            yield tuple(holders), tuple((n, mark) for n, _, mark in stack if mark), text

    for token in TOKENS.finditer(page):
        if token["text"] is not None:
            parts.append(html.unescape(token["text"]))
            continue
        if token["tag"] is None:
            continue
        tag = token["tag"].lower()
        if tag == "br":
            parts.append("\n")
            continue
        if tag not in INLINE:
            yield from finish()
        if token["close"]:
            if any(open_tag == tag for _, open_tag, _ in stack):
                while stack.pop()[1] != tag:
                    pass
            continue
        if tag in VOID or token["attributes"].endswith("/"):
            continue
        ended = ENDS.get(tag, set()) | ({"p"} if tag not in INLINE else set())
        for place in range(len(stack) - 1, -1, -1):
            if stack[place][1] in ended:
                del stack[place:]
                break
            if stack[place][1] not in INLINE:
                break
        count += 1
        in_article = any(t in ("article", "main") for _, t, _ in stack)
        mark = ALWAYS if tag in OTHER_TAGS or (tag == "header" and not in_article) else SURE if tag == "form" else 0
        if not mark and tag not in HEADINGS and tag not in ("html", "body", "article", "main", "header"):
            labels = " ".join(x for found in LABELS.findall(token["attributes"]) for x in found).split()
            mark = max((_label_mark(label, in_article) for label in labels), default=0)
        stack.append((count, tag, mark))
    yield from finish()


def content_weights(blocks: list[Block], reach: int = 1) -> list[int]:
    """Length of each block whose path scores above the average, 0 for the others.

    Scores are smoothed over ``reach`` paths before and after.
    """
    ratios: dict[tuple[str, ...], list[int]] = {}
    paths = [tuple(tag for _, tag in path) for path, _, _ in blocks]
    for path, (_, _, text) in zip(paths, blocks):
        entry = ratios.setdefault(path, [0, 0, 0])
        entry[0] += 1
        entry[1] += len(text)
        entry[2] += len(PUNCTUATION.findall(text))
    raw = [(chars / n, marks / n) for n, chars, marks in ratios.values()]
    fused = {}
    for i, name in enumerate(ratios):
        near = raw[max(0, i - reach) : i + reach + 1]
        chars, marks = (sum(r[k] + (r[k] if r is raw[i] else 0) for r in near) / (len(near) + 1) for k in (0, 1))
        fused[name] = chars * (1 + marks)
    threshold = sum(fused.values()) / len(fused) if fused else 0
    return [len(text) if fused[path] >= threshold else 0 for path, (_, _, text) in zip(paths, blocks)]


def without_others(blocks: list[Block]) -> list[Block]:
    """The blocks outside elements that are marked as something else and don't hold the article."""
    blocks = [block for block in blocks if all(mark != ALWAYS for _, mark in block[1])]
    kept: set[int] = set()  # elements whose marks don't count
    outside: set[int] = set()  # marked elements that aren't in an article element
    plain_article = False  # whether an article element has no mark around it
    for path, marks, _ in blocks:
        article = next((n for n, tag in path if tag in ("article", "main")), 0)
        main = next((n for n, tag in path if tag == "main"), 0)
        kept.update(n for n, _ in marks if n < main)
        outside.update(n for n, _ in marks if not 0 < article < n)
        plain_article |= article > 0 and all(n > article or n < main for n, _ in marks)
    if plain_article:
        blocks = [block for block in blocks if all(n in kept or n not in outside for n, _ in block[1])]
    if not any(marks for _, marks, _ in blocks):
        return blocks

    weights = content_weights(blocks, reach=0)
    marked: dict[int, list[int]] = {}  # mark, content and all text of each marked element
    all_content = all_text = 0  # without readers' comments, which can be longer than the article
    for (_, marks, text), weight in zip(blocks, weights):
        for number, mark in marks:
            entry = marked.setdefault(number, [mark, 0, 0])
            entry[1] += weight
            entry[2] += len(text)
        if all(mark != COMMENTS for _, mark in marks):
            all_content += weight
            all_text += len(text)
    for number, (mark, content, size) in marked.items():
        most = 2 * content > all_content
        if mark == UNSURE and (most or 2 * content > size) or mark == SURE and most and 2 * size > all_text:
            kept.add(number)
    while True:
        left = [block for block in blocks if all(n in kept for n, _ in block[1])]
        if left or not marked.keys() - kept:
            return left
        # Everything is marked, so the mark on most of the content means nothing.
        kept.add(max(marked.keys() - kept, key=lambda n: (marked[n][0] != COMMENTS, marked[n][1], -n)))


def main_text(page: str) -> str:
    """Blocks of the article in page order, one per line."""
    blocks = without_others(list(text_blocks(page)))
    weights: dict[Path, int] = {}
    for (path, _, _), weight in zip(blocks, content_weights(blocks)):
        if weight:
            weights[path] = weights.get(path, 0) + weight

    # Go down from the page while one element holds all of the content, or an article element most of it.
    elements: dict[Path, int] = {}
    for path, weight in weights.items():
        for depth in range(1, len(path) + 1):
            elements[path[:depth]] = elements.get(path[:depth], 0) + weight
    total = sum(weights.values())
    named = [e for e, weight in elements.items() if e[-1][1] in ("article", "main") and weight >= 0.6 * total]
    if named:
        article = min(named, key=len)
        return "\n".join(text for path, _, text in blocks if path[: len(article)] == article)
    whole = [e for e, weight in elements.items() if weight == total and not any(tag in TEXT_BLOCKS for _, tag in e)]
    article = max(whole, key=len, default=())
    depth = len(article)
    # Menus and the like before the first part with content and after the last aren't the article's.
    parts = [path[depth][0] for path in weights if len(path) > depth]
    inside = all(len(path) > depth and path[depth][1] not in TEXT_BLOCKS for path in weights)
    return "\n".join(
        text
        for path, _, text in blocks
        if path[:depth] == article
        and (not inside or len(path) == depth or path[depth][1] in TEXT_BLOCKS or min(parts) <= path[depth][0] <= max(parts))
    )


def extract(page: Column) -> Column:
    """Main text of each whole page; empty for null, empty or textless pages."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "") for p in pages], pa.string())

    return texts(page)
