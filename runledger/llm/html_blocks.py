"""Splitting web pages into leaf blocks of text with their tag paths."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

TAG = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>", re.S
)
LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
NAME = re.compile(r"[a-z]+")
# Elements whose text is not part of the page, up to their end tag.
RAW = {"script", "style", "title", "textarea"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s",
    "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track"}
# A start tag ends an open element of its own kind, and any of these ends an open paragraph.
SELF_ENDING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}


class Block(NamedTuple):
    path: tuple[str, ...]  # tags from the root, each followed by .name for its class, id and role words
    text: str
    link_share: float  # of the characters


def _end(text: str, name: str, at: int) -> int:
    found = re.compile(rf"</{re.escape(name)}(?=[\s/>])", re.I).search(text, at)
    return found.start() if found else len(text)


def leaf_blocks(html: str | None) -> list[Block]:
    """The non-empty text blocks of ``html`` in page order.

    Character references are decoded and white space becomes single spaces.
    Inline tags do not end a block; unclosed and unknown tags are tolerated.
    """
    html = html or ""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    at = linked = in_link = 0

    def close_block():
        nonlocal parts, linked
        if parts:
            raw = "".join(parts)
            text = " ".join(unescape(raw).split())
            if text:
                blocks.append(Block(tuple(x for _, names in stack for x in names), text, linked / len(raw)))
            parts, linked = [], 0

    while found := TAG.search(html, at):
        if found.start() > at:
            parts.append(html[at : found.start()])
            linked += (found.start() - at) * in_link
        at = found.end()
        end, name, rest = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
        if not name:
            continue
        name = name.lower()
        if name == "a":
            in_link = not end
        if name in INLINE:
            continue
        close_block()
        if end:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
        elif name in RAW:
            at = _end(html, name, at)
        elif name not in VOID:
            while stack and stack[-1][0] in SELF_ENDING and stack[-1][0] in ("p", name):
                stack.pop()
            labels = NAME.findall(" ".join(x for groups in LABEL.findall(rest) for x in groups).lower()) if rest else ()
            stack.append((name, (name, *("." + x for x in labels))))
    if at < len(html):
        parts.append(html[at:])
        linked += (len(html) - at) * in_link
    close_block()
    return blocks
