"""Main text of web pages, found by how text is spread over tag paths.

A page is cut into blocks at its block-level tags.  Every block has a tag path,
such as ``html/body/article/p``.  Articles put much text and punctuation into few
paths, while menus and footers spread little text over many short blocks.  So
the text length and the punctuation per block are aggregated for each path,
smoothed over the page, fused into one ratio and compared with that of the page's
typical text.  The blocks of the paths above this threshold mark the element that
holds the article.  Short paragraphs and lists in that element belong to it too,
but paths whose text is mostly links do not, and neither do headings with nothing
but such links below them.  Blocks above the threshold outside of the element are
returned as well, unless it is an ``article`` or ``main``.

Elements that name themselves as something else (menus, adverts, forms, reader
comments) are left out before the ratios are taken.  A class or id alone does not
remove an element that holds most of the page's text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from math import sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|title|textarea)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)",
    re.IGNORECASE | re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s=/"'<>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
#: Class names that tell what is in or beside an element, not what it is.
MODIFIER = re.compile(r"(?:has|with|without|no)[-_]\S*", re.IGNORECASE)
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
PUNCTUATION = re.compile(r"[.,;:!?…。，、]")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
#: Start tags that end an open element of these names.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
#: Elements that leave an open head open; any other start tag ends it.
HEAD_TAGS = {"base", "link", "meta"}
#: Elements that an implied end tag does not reach out of.
SCOPES = set("ul ol dl table article section main div body html".split())
CONTAINERS = {"article", "main"}
HEADINGS = {f"h{level}": level for level in range(1, 7)}

SIDE_TAGS = set("nav footer aside form button select dialog head menu".split())
SIDE_ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert form menu menubar "
                 "toolbar".split())
#: Words in a class or id that name something other than the article.
SIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices "
    "pager pagination popup promo promotion related replies reply respond share sharing sidebar signup social sponsor sponsored "
    "subscribe subscription toolbar widget widgets".split())


#: A block counts as article text from this share of the ratio that the median character of the page has.
LEAST_RATIO = 0.5
#: Paths with a smaller share of text outside links are lists of links.
LEAST_PLAIN = 0.5
#: The article's element is the innermost that holds this share of the article text.
ARTICLE_SHARE = 0.9


@dataclass
class Element:
    """An element of the page; ``above`` is the number of the one around it, always a smaller number."""

    tag: str
    above: int = -1
    side: bool = False
    named: bool = False
    container: int = -1
    outer: int = 0
    path: int = 0


@dataclass
class Block:
    """Text between two block-level tags; ``element`` is the number of the innermost block-level element around it."""

    element: int
    parts: list[tuple[str, bool, int]] = field(default_factory=list)
    text: str = ""
    linked: int = 0

    @property
    def plain(self) -> int:
        return max(0, len(self.text) - self.linked)


def _is_side(tag: str, attributes: dict[str, str], in_container: bool) -> bool:
    """Whether tag, role or style say that an element is hidden or not part of the article."""
    if tag in SIDE_TAGS or (tag == "header" and not in_container):
        return True
    if tag in ("html", "body", "main"):
        return False
    return ("hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true"
            or attributes.get("role", "").lower() in SIDE_ROLES
            or bool(re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", attributes.get("style", ""), re.IGNORECASE)))


def _is_named_side(tag: str, attributes: dict[str, str], in_container: bool) -> bool:
    """Whether class or id name something other than the article."""
    if tag in ("html", "body", "main"):
        return False
    value = MODIFIER.sub(" ", f"{attributes.get('class', '')} {attributes.get('id', '')}")
    names = {n.lower() for n in NAME.findall(value)}
    return bool(names & SIDE_NAMES) or ("header" in names and not in_container)


def _inside(elements: list[Element], own: Counter[int]) -> list[int]:
    """Sum of ``own`` over each element and all within it."""
    sums = [own[i] for i in range(len(elements))]
    for i in range(len(elements) - 1, 0, -1):
        sums[elements[i].above] += sums[i]
    return sums


def _within(elements: list[Element], marked: set[int]) -> list[bool]:
    """Whether each element is marked or lies in a marked one."""
    found = [0 in marked]
    for i, e in enumerate(elements[1:], 1):
        found.append(i in marked or found[e.above])
    return found


def _left_out(elements: list[Element], blocks: list[Block]) -> list[bool]:
    """Elements that a class or id names as something else.

    One that holds most of the page's text, with no article beside it, is misnamed and stays.
    """
    own: Counter[int] = Counter()
    contained: Counter[int] = Counter()
    for raw, linked, at in (part for b in blocks for part in b.parts):
        n = 0 if linked else len(raw.strip())
        own[at] += n
        if elements[at].container >= 0:
            contained[at] += n
    inside, held = _inside(elements, own), _inside(elements, contained)
    return _within(elements, {i for i, e in enumerate(elements) if e.named
                              and not (2 * inside[i] > inside[0] and 4 * (held[0] - held[i]) < inside[i])})


def page_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """The elements of a page, and its text blocks outside those that name themselves as something else."""
    elements = [Element("")]
    blocks: list[Block] = []
    stack = [0]
    opened: Counter[str] = Counter()
    paths: dict[tuple[int, str], int] = {}
    current: Block | None = None
    at = 0

    def add(raw: str) -> None:
        nonlocal current
        inner = elements[stack[-1]]
        if not raw or inner.side:
            return
        if current is None:
            current = Block(inner.outer)
            blocks.append(current)
        current.parts.append((raw, opened["a"] > 0, stack[-1]))

    def close(tags: set[str], scopes: set[str]) -> None:
        """Close the innermost open element of these tags, if no scope lies between."""
        nonlocal current
        if not any(opened[t] for t in tags):
            return
        for i in range(len(stack) - 1, 0, -1):
            tag = elements[stack[i]].tag
            if tag in tags:
                for ended in (elements[n].tag for n in stack[i:]):
                    opened[ended] -= 1
                    if ended not in INLINE:
                        current = None
                del stack[i:]
                return
            if tag in scopes:
                return

    for m in TOKEN.finditer(html):
        add(html[at:m.start()])
        at = m.end()
        if m["tag"] is None:
            continue
        tag = m["tag"].lower()
        if m["close"]:
            close({tag}, set())
            if tag not in INLINE:
                current = None
            continue
        if elements[stack[-1]].tag == "head" and tag not in HEAD_TAGS:
            close({"head"}, set())
        if tag == "br":
            add(" ")
        if tag not in INLINE:
            current = None
            close(ENDS.get(tag, set()) | {"p"}, SCOPES)
        if tag in VOID or m["attributes"].endswith("/"):
            continue
        around = elements[stack[-1]]
        attributes: dict[str, str] = {}
        for name, value in ATTRIBUTE.findall(m["attributes"]):
            attributes.setdefault(name.lower(), value.strip("\"'"))
        in_container = around.container >= 0
        number = len(elements)
        new = Element(tag, stack[-1], around.side or _is_side(tag, attributes, in_container),
                      bool(attributes) and _is_named_side(tag, attributes, in_container),
                      number if tag in CONTAINERS and not in_container else around.container, around.outer, around.path)
        if tag not in INLINE:
            new.outer, new.path = number, paths.setdefault((around.path, tag), len(paths) + 1)
        elements.append(new)
        stack.append(number)
        opened[tag] += 1
    add(html[at:])
    left_out = _left_out(elements, blocks)
    for b in blocks:
        kept = [(raw, linked) for raw, linked, inner in b.parts if not left_out[inner]]
        b.text = " ".join(unescape("".join([raw for raw, _ in kept])).split())
        b.linked = sum(len(raw) for raw, linked in kept if linked)
    return elements, [b for b in blocks if b.text]


def path_ratios(elements: list[Element], blocks: list[Block]) -> tuple[np.ndarray, np.ndarray]:
    """For each block, what its tag path tells.

    The first ratio fuses text length and punctuation per block of the path,
    smoothed over the page.  The second is the share of text outside links, taken
    for each element around such paths alone, so that a menu does not count
    against a list of the article.
    """
    paths = np.array([elements[b.element].path for b in blocks])
    plain = np.array([b.plain for b in blocks], dtype=float)
    marks = np.array([len(PUNCTUATION.findall(b.text)) for b in blocks], dtype=float)
    n = np.bincount(paths)
    values = np.column_stack([(np.bincount(paths, v) / np.maximum(n, 1))[paths] for v in (plain, marks)])
    padded = np.vstack([values[:1], values, values[-1:]])
    smooth = (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4
    fused = np.sqrt(smooth[:, 0] * (1 + smooth[:, 1]))
    keys = [(elements[b.element].above, elements[b.element].path) for b in blocks]
    number = {key: i for i, key in enumerate(dict.fromkeys(keys))}
    lists = np.array([number[key] for key in keys])
    share = np.bincount(lists, plain) / np.bincount(lists, [len(b.text) for b in blocks])
    return (np.bincount(paths, fused) / np.maximum(n, 1))[paths], share[lists]


def _with_headings(levels: list[int], kept: list[bool]) -> list[bool]:
    """Let each heading share the fate of what stands below it, up to the next heading of its level or above.

    ``levels`` is 0 for other blocks.  A heading stays when any of its text does, or when it has none.
    """
    result = list(kept)
    text, dropped = [False] * 7, [False] * 7
    for i in range(len(levels) - 1, -1, -1):
        level = levels[i]
        if level:
            result[i] = text[level] or not dropped[level]
            text[level:] = dropped[level:] = [False] * (7 - level)
        elif kept[i]:
            text = [True] * 7
        else:
            dropped = [True] * 7
    return result


def content_blocks(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """The blocks of the element that the tag paths with the highest ratios point to, without lists of links."""
    if not blocks:
        return []
    fused, plain = path_ratios(elements, blocks)
    own = np.array([b.plain for b in blocks])
    order = np.argsort(fused)
    summed = np.cumsum(own[order])
    typical = fused[order][np.searchsorted(summed, summed[-1] / 2)]
    chosen = fused > LEAST_RATIO * typical
    if not chosen.any():
        chosen[:] = True

    text = own * chosen
    held = np.array([elements[b.element].container for b in blocks])
    if ((held >= 0) & chosen).any() and 2 * text[held >= 0].sum() >= text.sum():
        belongs = np.isin(held, held[(held >= 0) & chosen])
    else:
        around: Counter[int] = Counter()
        for b, n in zip(blocks, text.tolist(), strict=True):
            around[max(0, elements[b.element].above)] += n
        inside = _inside(elements, around)
        article = max(i for i, n in enumerate(inside) if n >= ARTICLE_SHARE * inside[0])
        within = _within(elements, {article})
        belongs = chosen | np.array([within[b.element] for b in blocks])
    candidates = [(b, bool(p >= LEAST_PLAIN)) for b, p, c in zip(blocks, plain, belongs, strict=True) if c]
    if not any(p for _, p in candidates):
        return [b for b, _ in candidates]
    levels = [HEADINGS.get(elements[b.element].tag, 0) for b, _ in candidates]
    kept = _with_headings(levels, [p for _, p in candidates])
    return [b for (b, _), k in zip(candidates, kept, strict=True) if k]


def main_text(html: str | None) -> str:
    """The article of one page: blocks in page order, one per line; empty for null."""
    return "\n".join(b.text for b in content_blocks(*page_blocks(html or "")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page, from its whole HTML.

    A page without an article has an empty text.  Repeated rows give repeated
    results; other columns are ignored.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [main_text(h) for h in batch["html"]]
            yield batch[["page_id", "url"]].assign(text=text, n_chars=[*map(len, text)])

    return pages.select("page_id", "url", "html").mapInPandas(
        extract, "page_id long, url string, text string, n_chars long")
