"""Main text of web pages, read with wrappers inferred from all pages of a host.

A wrapper is a regular expression over block elements without alternatives: it is made
of elements, text slots, optional parts and repeated groups. The first page of a host
is its first wrapper. Each further page is aligned with it. Where they differ, an
element that one side lacks becomes optional and neighbours that are alike become a
repeated group. Wrappers align with each other in the same way, so tasks infer them
from their own pages and merge them host by host; a host with very many pages is
merged in several groups first.

Texts are aligned too: a text that every page has in the same place belongs to the
template, and where texts differ there is a slot.

The finished wrapper tells how to read its host's pages. The main parts are the article
elements or what comes nearest to them on that host; all that a page has are joined in
page order. An element that only its class calls main must hold a slot, if others do. Menus, footers, sidebars, notices, adverts,
forms and readers' comments inside them are left out, but not a form that holds most of
the host's text. Pages without a main part are read whole, less the template's own text
(unless the page holds nothing else).

A null or empty page has an empty text. A null URL is a host of its own. A column that
has the name of a new one is replaced, repeated rows are all kept, and an empty table
gives an empty result.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geolens.llm.html_tree import Path, blocks
from geolens.llm.storage import written
from geolens.llm.urls import url_host

#: Groups in which a host's wrappers are merged before they meet.
MERGE_GROUPS = 32

#: Elements, and words of a class, id or role, that mark parts beside the article.
ASIDE_ELEMENTS = frozenset("nav footer aside form head button dialog menu fieldset".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar navigation breadcrumb breadcrumbs "
    "footer notice notices cookie cookies consent gdpr alert newsletter subscribe signup login share sharing social related recommended "
    "comment comments disqus respond reply replies popup modal overlay toolbar pagination pager complementary contentinfo search widget".split()
)
#: Names of the main part, best first; a page without any is read whole.
MAIN_ELEMENTS = ("article", "main")
MAIN_WORDS = frozenset("article content main post entry story".split())

# A node of a wrapper is [signature, optional, repeated, characters of text outside links, children, marks of the texts that
# every page has, whether texts differ between pages].
# The signature "" stands for a repeated group of several elements.
Node = list


def _same(a: Node, b: Node) -> bool:
    """Whether two nodes may stand for the same part of a page."""
    return a[0] == b[0] and (a[0] != "" or [x[0] for x in a[4]] == [x[0] for x in b[4]])


def align(left: list[Node], right: list[Node], pages: bool = True) -> list[Node]:
    """One sequence of nodes that generates both; what only one side has becomes optional.

    The sides come from different pages, or else from neighbouring parts of the same ones.
    """
    if len(left) == len(right) and all(map(_same, left, right)):
        return [_joined(a, b, pages) for a, b in zip(left, right, strict=True)]
    # Longest common subsequence, from the back.
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in range(len(left) - 1, -1, -1):
        for j in range(len(right) - 1, -1, -1):
            best[i][j] = best[i + 1][j + 1] + 1 if _same(left[i], right[j]) else max(best[i + 1][j], best[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(left) or j < len(right):
        if i < len(left) and j < len(right) and _same(left[i], right[j]):
            out.append(_joined(left[i], right[j], pages))
            i, j = i + 1, j + 1
        elif j == len(right) or (i < len(left) and best[i + 1][j] >= best[i][j + 1]):
            out.append(_optional(left[i], pages))
            i += 1
        else:
            out.append(_optional(right[j], pages))
            j += 1
    return repeated(out)


def _optional(node: Node, pages: bool) -> Node:
    """The node where the other side lacks it. If that is another page, none of its texts are on every page."""
    return [node[0], True, *node[2:]] if not pages else [node[0], True, *_unshared(node)[2:]]


def _unshared(node: Node) -> Node:
    return [*node[:4], [_unshared(x) for x in node[4]], [], node[6] or bool(node[5])]


def _joined(a: Node, b: Node, pages: bool) -> Node:
    texts = set(a[5]) & set(b[5]) if pages else set(a[5]) | set(b[5])
    differ = a[6] or b[6] or (pages and set(a[5]) != set(b[5]))
    return [a[0], a[1] or b[1], a[2] or b[2], a[3] + b[3], align(a[4], b[4], pages), sorted(texts), differ]


def repeated(nodes: list[Node], longest: int = 4) -> list[Node]:
    """The sequence with neighbouring groups of up to `longest` nodes that are alike joined into repeated ones."""
    for size in range(1, longest + 1):
        out: list[Node] = []
        for node in nodes:
            out.append(node)
            if len(out) >= 2 * size and all(map(_same, out[-2 * size : -size], out[-size:])):
                group = [_joined(a, b, False) for a, b in zip(out[-2 * size : -size], out[-size:], strict=True)]
                out[-2 * size :] = [[group[0][0], group[0][1], True, *group[0][3:]]] if size == 1 else [["", False, True, 0, group, [], False]]
            elif size > 1 and len(out) > size and out[-size - 1][0] == "" and len(out[-size - 1][4]) == size and all(map(_same, out[-size - 1][4], out[-size:])):
                out[-size - 1 :] = [["", out[-size - 1][1], True, 0, align(out[-size - 1][4], out[-size:], False), [], False]]
        nodes = out
    return nodes


def mark(text: str) -> int:
    """A short stand-in for a text."""
    return len(text) << 32 | zlib.crc32(text.encode("utf-8", "surrogatepass"))


def page_wrapper(html: str) -> list[Node]:
    """The wrapper of a single page: its elements, with repeated ones joined."""
    root: Node = ["", False, False, 0, [], [], False]
    open_nodes = [root]
    for path, text, links in blocks(html):
        if text is not None:
            node = open_nodes[len(path)]
            node[3] += len(text) - min(links, len(text))
            node[5].append(mark(text))
            continue
        while len(open_nodes) > len(path):
            closed = open_nodes.pop()
            closed[4] = repeated(closed[4])
        node = [path[-1], False, False, 0, [], [], False]
        open_nodes[-1][4].append(node)
        open_nodes.append(node)
    for node in open_nodes[::-1]:
        node[4] = repeated(node[4])
    return root[4]


def _aside(signature: str) -> bool:
    name, *words = signature.split(" ")
    return name in ASIDE_ELEMENTS or (name not in ("html", "body") and not ASIDE_WORDS.isdisjoint(words))


def _rank(signature: str) -> int | None:
    """How surely an element is a main part, 0 being best; None if nothing says so."""
    name, *words = signature.split(" ")
    if name in MAIN_ELEMENTS:
        return MAIN_ELEMENTS.index(name)
    return len(MAIN_ELEMENTS) if name in ("div", "section", "td") and not MAIN_WORDS.isdisjoint(words) else None


class Reading(NamedTuple):
    """How to read the pages of a host."""

    mains: list[set[Path]]  #: paths of main parts, for each rank
    forms: set[Path]  #: forms that hold most of the text
    template: dict[Path, set[int]]  #: marks of the texts that all pages have

    def to_json(self) -> str:
        return json.dumps([[sorted(m) for m in self.mains], sorted(self.forms), [(p, sorted(t)) for p, t in self.template.items()]])

    @classmethod
    def from_json(cls, text: str) -> Reading:
        mains, forms, template = json.loads(text)
        return cls([set(map(tuple, m)) for m in mains], set(map(tuple, forms)), {tuple(p): set(t) for p, t in template})


def _holds_article(node: Node) -> bool:
    return any((x[0].split(" ")[0] in MAIN_ELEMENTS and not _aside(x[0])) or _holds_article(x) for x in node[4])


def reading(wrapper: list[Node]) -> Reading:
    """Label the parts of a finished wrapper."""
    chars = lambda node: node[3] + sum(map(chars, node[4]))
    total = sum(map(chars, wrapper))
    found = Reading([set() for _ in range(len(MAIN_ELEMENTS) + 1)], set(), {})
    still: list[set[Path]] = [set() for _ in found.mains]

    def visit(nodes: list[Node], path: Path, beside: bool) -> bool:
        """Whether any text of the nodes differs between pages."""
        slots = False
        for node in nodes:
            signature, _, _, _, children, texts, varies = node
            inner = (*path, signature) if signature else path
            if signature.split(" ")[0] == "form" and 2 * chars(node) > total:
                found.forms.add(inner)
            # A part that holds the article is not beside it, whatever its name says.
            aside = beside or (signature != "" and _aside(signature) and inner not in found.forms and not _holds_article(node))
            if texts:
                found.template.setdefault(inner, set()).update(texts)
            varies |= visit(children, inner, aside)
            rank = _rank(signature)
            if rank is not None and not aside and chars(node):
                (found.mains if varies else still)[rank].add(inner)
            slots |= varies
        return slots

    slots = visit(wrapper, (), False)
    for rank, parts in enumerate(still):
        # A part that only its class calls main is the template's if its text never differs, but others do.
        if rank < len(MAIN_ELEMENTS) or not found.mains[rank]:
            found.mains[rank].update(parts)
    return found if slots else found._replace(template={})


def main_text(html: str | None, how: Reading) -> str:
    """Text blocks of the page's main parts, joined by newlines."""
    texts = [(path, text) for path, text, _ in blocks(html or "") if text is not None]

    def inside(path: Path, start: int) -> bool:
        return not any(_aside(path[k]) and path[: k + 1] not in how.forms for k in range(start, len(path)))

    for mains in how.mains:
        found = []
        for path, text in texts:
            start = next((k for k in range(1, len(path) + 1) if path[:k] in mains), None)
            if start and inside(path, start):
                found.append(text)
        if found:
            return "\n".join(found)
    whole = [(path, text) for path, text in texts if inside(path, 0)]
    return "\n".join([text for path, text in whole if mark(text) not in how.template.get(path, ())] or [text for _, text in whole])


def host_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper per host, as JSON, from rows of host and html."""

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[Node]] = {}
        for batch in batches:
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                page = page_wrapper(html or "")
                known[host] = align(known[host], page) if host in known else page
        yield pa.RecordBatch.from_pydict({"host": pa.array(known, pa.string()), "wrapper": pa.array(map(json.dumps, known.values()), pa.string())})

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        merged: list[Node] = json.loads(rows["wrapper"].iloc[0])
        for text in rows["wrapper"].iloc[1:]:
            merged = align(merged, json.loads(text))
        return pd.DataFrame({"host": rows["host"].iloc[:1], "wrapper": [json.dumps(merged)]})

    schema = "host string, wrapper string"
    partial = pages.select("host", "html").mapInArrow(infer, schema)
    grouped = partial.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(MERGE_GROUPS))).applyInPandas(merge, schema)
    return grouped.groupBy("host").applyInPandas(merge, schema)


def with_main_text(df: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Add text and n_chars (its code points) to each page."""

    @F.arrow_udf("string")
    def readings(wrappers: pa.Array) -> pa.Array:
        return pa.array([reading(json.loads(w)).to_json() for w in wrappers.to_pylist()], pa.string())

    @F.arrow_udf("string")
    def read(pages: pa.Array, hosts: pa.Array) -> pa.Array:
        known: dict[str, Reading] = {}
        out = []
        for page, host in zip(pages.to_pylist(), hosts.to_pylist(), strict=True):
            if host not in known:
                known[host] = Reading.from_json(host)
            out.append(main_text(page, known[host]))
        return pa.array(out, pa.string())

    rest = [F.col(f"`{c}`") for c in df.columns if c not in ("text", "n_chars")]
    host = url_host(F.col(url))
    # Written first, so that the planner knows how small they are before it moves any page.
    wrappers = host_wrappers(df.select(host.alias("host"), F.col(html).alias("html")))
    wrappers = written(wrappers.select(F.col("host").alias("_host"), readings("wrapper").alias("_reading")), "wrappers")
    pages = df.select(F.struct(*rest).alias("_page"), host.alias("_host"), F.col(html).alias("_html")).join(wrappers, "_host")
    return pages.select("_page.*", read("_html", "_reading").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
