"""Read HTML into a tree of elements and the text runs between them."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

TOKENS = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>?|<[!?][^>]*>?|([^<]+|<)", re.S)
ATTRIBUTES = re.compile(r"([a-zA-Z_:-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")

EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("script style noscript template textarea title iframe svg object select".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split())
#: Elements that end when one of these starts.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}, "tbody": {"tr", "td", "th", "thead", "tbody"}}


class Page(NamedTuple):
    """Elements in page order with their parents, and text runs as (element, block number, text)."""

    tags: list[str]
    attributes: list[str]
    parents: list[int]
    runs: list[tuple[int, int, str]]


def read_page(source: str) -> Page:
    """Parse leniently: unclosed, misnested and cut-off markup still gives a tree."""
    tags, attributes, parents, runs = ["#root"], [""], [-1], []
    stack, block = [0], 0
    at, size = 0, len(source)
    while at < size:
        token = TOKENS.match(source, at)
        at = token.end()
        closing, name, rest, text = token.groups()
        if text:
            runs.append((stack[-1], block, text))
            continue
        if not name:
            continue
        name = name.lower()
        if name in BLOCKS:
            block += 1
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if tags[stack[depth]] == name:
                    del stack[depth:]
                    break
                if name not in BLOCKS and tags[stack[depth]] in BLOCKS:
                    break
            continue
        if name in BLOCKS:
            # a block ends an open paragraph, and items end their predecessors
            ends = CLOSES.get(name, set()) | {"p"}
            for depth in range(len(stack) - 1, 0, -1):
                tag = tags[stack[depth]]
                if tag in ends:
                    del stack[depth:]
                elif tag in BLOCKS:
                    break
        if name == "br":
            runs.append((stack[-1], block, " "))
        tags.append(name)
        attributes.append(rest)
        parents.append(stack[-1])
        if name in UNSEEN and not rest.endswith("/"):
            end = re.compile(f"</{name}\\b[^>]*>?", re.I).search(source, at)
            at = end.end() if end else size
        elif name not in EMPTY:
            stack.append(len(tags) - 1)
    return Page(tags, attributes, parents, runs)


def block_texts(runs: list[tuple[int, int, str]]) -> list[str]:
    """The text of each block, in page order, with references decoded and white space as single spaces."""
    blocks: dict[int, list[str]] = {}
    for _, block, text in runs:
        blocks.setdefault(block, []).append(text)
    texts = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return [x for x in texts if x]


def names_in(attributes: str) -> list[str]:
    """The words of an element's class, id and role, and whether it is hidden."""
    if not attributes:
        return []
    names = ["hidden"] if re.search(r"\bhidden\b(?!\s*=)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", attributes, re.I) else []
    for name, *values in ATTRIBUTES.findall(attributes):
        if name.lower() in ("class", "id", "role", "itemprop"):
            names += re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", "".join(values)).lower())
    return names
