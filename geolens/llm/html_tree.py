"""A tolerant reader of HTML that yields its block elements and texts in page order."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

#: Elements that run inside a line of text; they neither begin nor end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark output q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe template svg math object select".split())
#: What an opening tag closes if it is open in the same parent.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

# A quote opens a value only behind an equals sign; elsewhere it belongs to a name, as in browsers.
_ATTRIBUTES = r"""(?>=\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*)|[^>])*+"""
_MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)({_ATTRIBUTES})>", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

Path = tuple[str, ...]


def signature(name: str, attributes: str) -> str:
    """The element's name and the words of its class, id and role, without numbers."""
    if not attributes:
        return name
    words = {w.lower() for found in _NAMES.findall(attributes) for w in _WORD.findall("".join(found))}
    return " ".join([name, *sorted(words)])


def blocks(html: str) -> Iterator[tuple[Path, str | None, int]]:
    """Block elements and texts of a page in order, as (path, text, characters in links).

    The path holds the signatures from the outermost block element to the innermost. An
    element that opens yields None as its text. A text is all that stands between two
    block boundaries, with character references decoded and runs of white space as one
    space; empty ones are left out.
    """
    path: list[str] = []
    words: list[str] = []
    links = in_link = at = 0

    def text() -> tuple[Path, str, int] | None:
        nonlocal links, words
        joined = " ".join("".join(words).split())
        out = (tuple(path), joined, links) if joined else None
        words, links = [], 0
        return out

    while at < len(html):
        tag = _MARKUP.search(html, at)
        chunk = html[at : tag.start()] if tag else html[at:]
        if chunk:
            chunk = unescape(chunk)
            words.append(chunk)
            links += in_link and len(chunk)
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name, closing = tag[2].lower(), tag[1]
        if name in RAW and not closing:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name == "a":
            in_link = not closing
        elif name == "br":
            words.append(" ")
        elif name in INLINE:
            continue
        else:
            if found := text():
                yield found
            names = [p.split(" ", 1)[0] for p in path]
            if closing:
                if name in names:
                    del path[len(names) - 1 - names[::-1].index(name) :]
            elif name not in VOID:
                while path and (names[len(path) - 1] == "p" or names[len(path) - 1] in CLOSES.get(name, ())):
                    path.pop()
                path.append(signature(name, tag[3]))
                yield tuple(path), None, 0
    if found := text():
        yield found
