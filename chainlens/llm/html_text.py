"""Extract the main text of web pages with wrappers inferred per host.

The pages of a host come from a few templates. Their token streams are aligned one
after another: where the next page lacks a part, the part becomes optional, where
siblings recur they become a repeated group, and where texts differ there is a text slot. What
remains is a union-free regular expression of the host's pages, its wrapper. It tells which
slots belong to the article and which to the frame around it: link lists, text that never
changes, and parts whose tag or class says so.

Pages are aligned where they are read; only wrappers, one per host and task, are
shuffled and aligned further.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.rows import map_rows
from chainlens.session import staged

#: Comments, elements whose content is no markup, declarations and tags.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.I | re.S,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Parts of names with digits, such as a page's number in "post-123"; they are alike in a wrapper.
_NUMBERED = re.compile(r"[^\s_-]*\d[^\s_-]*")

#: Elements within a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without content; those that end a block, and those within one.
VOID = frozenset("area base col embed hr img input link meta param source track".split())
#: Elements that end where the next of these begins, up to the element that holds them.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
#: Elements, and words of a class, id or role, that mark the frame of a page.
FRAME_TAGS = frozenset("nav footer aside form button select dialog menu head".split())
FRAME_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|promo\w*|sponsor\w*|cookies?|consent|notices?|alert|newsletter|subscribe|signup|side-?bar|menu"
    r"|nav\w*|breadcrumbs?|footer|site-?header|masthead|comments?|respond|repl(?:y|ies)|share|social|related|popup|modal)(?:$|[\s_-])",
    re.I,
)
#: Of these, the words of lists that hold articles of their own.
LIST_WORDS = re.compile(r"(?:^|[\s_-])(?:comments?|respond|repl(?:y|ies)|related|promo\w*|sponsor\w*)(?:$|[\s_-])", re.I)


def blocks(html: str | None) -> list[tuple[tuple[str, ...], str, bool]]:
    """The text blocks of a page in order: the elements around each, its text, and whether all of it is links."""
    found, stack, text, linked, plain, links = [], [], [], False, False, 0

    def end_block() -> None:
        nonlocal plain, linked
        if text and (joined := " ".join(unescape("".join(text)).split())):
            found.append((tuple(stack), joined, linked and not plain))
        text.clear()
        plain = linked = False

    def add(piece: str) -> None:
        nonlocal plain, linked
        if piece:
            text.append(piece)
            if not piece.isspace():
                linked, plain = linked or links > 0, plain or links == 0

    def close(names: set[str], within: set[str]) -> None:
        for i in range(len(stack) - 1, -1, -1):
            name = stack[i].partition(".")[0]
            if name in names:
                del stack[i:]
                return
            if name in within:
                return

    html, at = html or "", 0
    for m in _MARKUP.finditer(html):
        add(html[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            text.append(" ")
        elif tag in INLINE:
            links = max(0, links + (-1 if m[2] else 1)) if tag == "a" else links
        else:
            end_block()
            links = 0
            if m[2]:
                close({tag}, set())
            elif tag not in VOID:
                if stack and stack[-1].partition(".")[0] == "p":
                    stack.pop()
                close(*ENDED_BY.get(tag, (set(), {"html"})))
                names = " ".join(filter(None, (x for found_names in _NAMED.findall(m[4]) for x in found_names)))
                stack.append(f"{tag}.{_NUMBERED.sub('0', names)}" if names else tag)
    add(html[at:])
    end_block()
    return found


# A wrapper node is [instances, elements that hold one, the text all share ("" if there is none, null if they
# differ), children by name, the page it is from (null if different pages hold it)]. Copies of a page are one page.
def _node(page: int) -> list:
    return [0, 0, "", {}, page]


def page_wrapper(html: str | None) -> list:
    """The wrapper of a single page: its elements, with recurring siblings folded into one."""
    source = crc32((html or "").encode("utf-8", "replace"))
    root = _node(source)
    root[0] = 1
    for path, text, links in blocks(html):
        node = root
        for name in (*path, "@" if links else "#"):
            node = node[3].setdefault(name, _node(source))
            node[0] += 1
            node[1] = 1
        shared = str(crc32(text.encode("utf-8", "replace")))
        node[2] = shared if node[2] in ("", shared) else None
    return root


def align(one: list, other: list) -> list:
    """The wrapper of the pages of both: parts that one lacks are optional, differing texts become slots."""
    texts = {one[2], other[2]} - {""}
    text = None if len(texts) > 1 else next(iter(texts), "")
    children = {name: align(node, other[3][name]) if name in other[3] else node for name, node in one[3].items()}
    for name, node in other[3].items():
        children.setdefault(name, node)
    return [one[0] + other[0], one[1] + other[1], text, children, one[4] if one[4] == other[4] else None]


def expression(node: list, pages: int | None = None) -> str:
    """A wrapper as a union-free regular expression over tags and text slots."""
    pages, parts = pages or node[0], []
    for name, child in node[3].items():
        inner = name if name in "#@" else f"<{name}>{expression(child, child[1])}</{name.partition('.')[0]}>"
        repeated, optional = child[0] > child[1], child[1] < pages
        parts.append(f"({inner}){'*' if optional else '+'}" if repeated else f"({inner})?" if optional else inner)
    return "".join(parts)


def _holds(node: list, *tags: str) -> bool:
    """Whether an element with one of the tags lies within a wrapper's node."""
    return any(name.partition(".")[0] in tags or _holds(child, *tags) for name, child in node[3].items())


def _differs(node: list, paragraph: bool = False) -> bool:
    """Whether paragraphs within a wrapper's node differ between pages."""
    return any(
        paragraph and child[2] is None if name == "#" else _differs(child, name.partition(".")[0] == "p")
        for name, child in node[3].items()
    )


def _prose(node: list) -> bool:
    """Whether a paragraph within a wrapper's node holds text that is no link."""
    return any("#" in child[3] if name.partition(".")[0] == "p" else _prose(child) for name, child in node[3].items())


def content_slots(wrapper: list) -> dict[str, int]:
    """The slots that can hold main text, by path.

    3 stands for those within an article or main element and 2 for others. The rest counts only on pages
    without any other text: 1 for paragraphs that different pages share word for word, 0 for articles
    within a frame, such as comments, and for paragraphs of a form.
    """
    slots: dict[str, int] = {}

    def framed(name: str, node: list, article: bool) -> bool:
        tag, _, names = name.partition(".")
        if tag in ("html", "body", "main", "article") or _holds(node, "main"):
            return False
        if tag == "form" and not article and _differs(node):
            return False
        if tag in FRAME_TAGS or tag == "header" and not article:
            return tag not in ("form", "header") or not _holds(node, "article")
        if article and _prose(node):  # A section on related work is no list of related pages.
            names = re.sub("related", "", names, flags=re.I)
        # A layout's name, such as "no-sidebar", says nothing about the article within.
        return bool(FRAME_WORDS.search(names)) and (bool(LIST_WORDS.search(names)) or not _holds(node, "article"))

    def walk(node: list, path: tuple[str, ...], article: bool, frame: str) -> None:
        for name, child in node[3].items():
            tag = name.partition(".")[0]
            if name in ("#", "@"):
                paragraph = bool(path) and path[-1].partition(".")[0] == "p"
                template = child[2] is not None and child[4] is None
                if frame:
                    kind = 0 if article or frame == "form" and paragraph and name == "#" and not template else None
                elif article:
                    kind = 3
                elif template:
                    kind = 1 if paragraph and name == "#" else None
                else:
                    kind = 2 if paragraph or name == "#" else None
                if kind is not None:
                    slots["/".join((*path, name))] = kind
            elif frame or not framed(name, child, article):
                walk(child, (*path, name), article or tag in ("article", "main"), frame)
            elif tag == "form" or _holds(child, "article"):
                walk(child, (*path, name), False, tag)

    walk(wrapper, (), False, "")
    return slots


def main_text(html: str | None, slots: dict[str, int]) -> str:
    """The blocks of a page that lie in content slots, of the highest kind that it has."""
    found = [(slots.get("/".join((*path, "@" if links else "#")), -1), text) for path, text, links in blocks(html)]
    best = max((kind for kind, _ in found), default=-1)
    return "\n".join(text for kind, text in found if kind == best >= 0)


def _aligned(wrappers: DataFrame) -> DataFrame:
    """One wrapper per ``(host, part)`` of ``wrappers (host, part, wrapper)``."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        key, merged = None, None
        for batch in batches:
            for host, part, wrapper in zip(*(c.to_pylist() for c in batch.columns)):
                if key == (host, part):
                    merged = align(merged, json.loads(wrapper))
                    continue
                if merged:
                    yield [(*key, json.dumps(merged))]
                key, merged = (host, part), json.loads(wrapper)
        if merged:
            yield [(*key, json.dumps(merged))]

    dealt = wrappers.repartition("host", "part").sortWithinPartitions("host", "part", "wrapper")
    return map_rows(dealt, "host string, part int, wrapper string", merge)


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper`` (as JSON) for the hosts of ``pages (host, page_id, html)``, from all their pages."""

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        for batch in batches:
            merged: dict[str, list] = {}
            for host, html in zip(*(c.to_pylist() for c in batch.columns)):
                page = page_wrapper(html)
                merged[host] = align(merged[host], page) if host in merged else page
            yield [(host, crc32(w.encode()) % 64, w) for host, w in ((h, json.dumps(m)) for h, m in merged.items())]

    partial = map_rows(pages.select("host", "html"), "host string, part int, wrapper string", infer)
    return _aligned(_aligned(partial).withColumn("part", F.lit(0))).select("host", "wrapper")


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages (page_id, url, html)``.

    Character references are decoded, white space within a block is one
    space, and blocks are joined by a line end. A page without main text, or
    with null html, has an empty text. Pages without a host in their url share a wrapper.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]+)", 1)), F.lit(""))
    hosted = pages.select(host.alias("host"), "page_id", "url", "html")
    wrappers = staged(host_wrappers(hosted), "wrappers").withColumnRenamed("host", "of_host")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        slots: dict[str, dict[str, int]] = {}
        for batch in batches:
            rows = []
            for page_id, url, html, wrapper in zip(*(c.to_pylist() for c in batch.columns)):
                if wrapper not in slots:
                    slots[wrapper] = content_slots(json.loads(wrapper))
                text = main_text(html, slots[wrapper])
                rows.append((page_id, url, text, len(text)))
            yield rows

    # The wrappers' stored size decides whether they are broadcast.
    joined = hosted.join(wrappers, F.col("host") == F.col("of_host")).select("page_id", "url", "html", "wrapper")
    return map_rows(joined, "page_id long, url string, text string, n_chars long", extract)
