"""Split an HTML page into its leaf blocks of text, with the tags around them."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

# A comment, a declaration, or a tag with its attributes; a tag cut off at the end of the page counts too.
# A quotation mark opens a value only right after "="; elsewhere it is a letter like others.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*)(?:>|\Z)", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"'][^\s>]*))""", re.I)
ATTRIBUTE = re.compile(r"""([^\s=>"'/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"'][^\s>]*)))?""")
HIDDEN_STYLE = re.compile(r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)\b", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template svg iframe select".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# What a new tag ends if its end tag was left out; any block also ends a paragraph.
SELF_ENDING = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
               "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
# Tags that cannot stand in a list of choices or a drawing, so they end one that was left open.
OUTSIDE = re.compile(r"</?(?:address|article|aside|blockquote|body|div|dl|fieldset|footer|form|h[1-6]|header|li|main|nav|ol|p|pre|section|table|td|ul)\b", re.I)


@dataclass
class Block:
    """One run of text without a block tag inside."""

    text: str
    tags: tuple[str, ...]
    names: tuple[str, ...]
    linked: float = 0.0
    features: list[str] = field(default_factory=list)


def is_hidden(attributes: str) -> bool:
    """Whether a tag has the attribute ``hidden`` or a style that hides the element."""
    for name, *values in ATTRIBUTE.findall(attributes):
        value = "".join(values)
        if name.lower() == "hidden" and value.lower() != "false" or name.lower() == "style" and HIDDEN_STYLE.search(value):
            return True
    return False


def leaf_blocks(page: str | None) -> list[Block]:
    """The blocks of a page in order, with character references decoded and white space joined.

    Scripts, styles, titles, comments and hidden elements have no blocks.
    Unclosed and badly nested tags are repaired as browsers do in the common
    cases; a page cut off midway gives the blocks up to the cut.
    """
    page = page or ""
    blocks: list[Block] = []
    open_: list[tuple[str, str, bool]] = []
    parts: list[str] = []
    linked = at = 0

    def close_block() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            outer = [(t, n) for t, n, _ in open_ if t not in INLINE]
            blocks.append(Block(text, tuple(t for t, _ in outer), tuple(n for _, n in outer), min(1.0, linked / len(text))))
        parts, linked = [], 0

    size = len(page)
    while at < size:
        mark = MARKUP.search(page, at)
        stop = mark.start() if mark else size
        if stop > at and not any(hidden for *_, hidden in open_):
            parts.append(page[at:stop])
            if any(t == "a" for t, *_ in open_):
                linked += stop - at
        if not mark:
            break
        at = mark.end()
        end, tag = mark[1], (mark[2] or "").lower()
        if not tag:
            continue
        if tag in RAW:
            if tag not in INLINE:
                close_block()
            if not end and not (tag == "svg" and mark[3].rstrip().endswith("/")):
                at = _skip(page, at, tag)
            continue
        if tag not in INLINE:
            close_block()
        elif tag == "br":
            parts.append(" ")
        if end:
            where = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == tag), None)
            # The end of an inline tag never closes the blocks around it.
            if where is not None and (tag not in INLINE or all(t in INLINE for t, *_ in open_[where:])):
                del open_[where:]
        elif tag not in VOID:
            if tag not in INLINE:
                _end_before(open_, tag)
            if not mark[3].rstrip().endswith("/"):
                open_.append((tag, " ".join("".join(x) for x in NAMES.findall(mark[3])).lower(), is_hidden(mark[3])))
    close_block()
    return blocks


def _end_before(open_: list[tuple[str, str, bool]], tag: str) -> None:
    """Close what a new block ends: paragraphs and items without an end tag, and inline tags unless they hide it."""
    ended = ("p", *SELF_ENDING.get(tag, ()))
    while True:
        block = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] not in INLINE), None)
        if block is None or open_[block][0] not in ended:
            break
        del open_[block:]
    while open_ and open_[-1][0] in INLINE and not open_[-1][2]:
        open_.pop()


def _skip(page: str, at: int, tag: str) -> int:
    """The position after the end tag that belongs to an element whose content is left out."""
    depth = 1
    for mark in re.compile(rf"<(/?){re.escape(tag)}\b[^>]*>", re.I).finditer(page, at):
        if tag == "svg" and mark[0].endswith("/>"):
            continue
        depth += -1 if mark[1] else (tag not in ("script", "style", "title", "textarea"))
        if not depth:
            return mark.end()
    outside = OUTSIDE.search(page, at) if tag in ("select", "svg") else None
    return outside.start() if outside else len(page)
