"""Main text of web pages: paragraphs vote for the container that holds the article.

The markup becomes a small tree.  Each paragraph passes points for its length and its
commas to its ancestors, the more the nearer; a container's points are discounted by the
share of its text that stands in links.  The best container and all its siblings that
aren't mostly links are kept, however short, without the parts that are no article by their element,
role or class name.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

_OPENING = re.compile(r"<!--|<!\[CDATA\[|<[!?]|<(/?)([a-zA-Z][^\s/<>]*)")
#: What ends markup that isn't a tag.
_CLOSING = {"<!--": "-->", "<![CDATA[": "]]>", "<!": ">", "<?": ">"}
_TAG_END = re.compile(r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>")
_ATTRIBUTE = re.compile(r"([^\s/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'][^\s]*)))?")
_WORD = re.compile(r"[a-z]+")
#: Elements without content, and those whose content is no markup.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: Elements that are never part of an article.
OUTSIDE = frozenset(
    "head nav footer aside form script style noscript template iframe button select option textarea input svg canvas "
    "object embed applet audio video map menu dialog title xmp noembed noframes".split()
)
OUTSIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar toolbar".split())
#: Words in a class name or id that mark menus, notices, adverts, sidebars and reader comments.
OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
    "notice notices popup modal overlay newsletter subscribe subscription signup sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs footer masthead comment comments commentlist respond disqus replies related recommended share "
    "sharing social widget widgets login search toolbar pagination pager skip".split()
)
#: Class names with one of these words describe a layout or the article itself.
INSIDE_NAMES = frozenset("has with no without article content main story body post entry text".split())
BLOCKS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hgroup "
    "hr html li main ol p pre section summary table tbody td tfoot th thead tr ul caption".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = frozenset("p pre td blockquote li dd".split())
#: An opening tag of the first kind ends an open element of the second, up to the third.
_ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
_ENDS = {k: (frozenset(a.split()), frozenset(b.split())) for k, (a, b) in _ENDS.items()}


class Node:
    """An element: its children are nodes and text."""

    __slots__ = ("block", "children", "in_link", "linked", "name", "outside", "parent", "points", "size")

    def __init__(self, name: str, parent: Node | None, outside: bool):
        self.name, self.parent, self.outside = name, parent, outside
        self.block: Node = self if parent is None or name in BLOCKS else parent.block  # the nearest block around the text
        self.in_link = name == "a" or (parent is not None and parent.in_link)
        self.children: list[Node | str] = []
        self.points = 0.0
        self.size = self.linked = 0


def _is_outside(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element and all in it is no part of an article."""
    if name in OUTSIDE:
        return True
    if name == "header":  # an article's own header holds its title
        return not in_article
    if not attributes or name in ("html", "body", "article", "main"):
        return False
    for key, *values in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values).lower()
        if key == "hidden" or (key == "aria-hidden" and value == "true") or (key == "role" and value in OUTSIDE_ROLES):
            return True
        if key in ("class", "id"):
            for one in value.split():
                words = set(_WORD.findall(one))
                if words & OUTSIDE_NAMES and (not words & INSIDE_NAMES or words & {"comment", "comments"}):
                    return True
    return False


class _TagEnds:
    """Where tags end on a page, quotes observed, each in logarithmic time however many never end."""

    def __init__(self, page: str, start: int):
        marks = [(m.start(), m[0]) for m in re.finditer("[>\"']", page[start:])]
        self.places = [start + place for place, _ in marks]
        self.ends = [-1] * (len(marks) + 1)
        after = {"\"": -1, "'": -1}  # the end for a tag whose quoted value is closed by the next such quote
        for k in range(len(marks) - 1, -1, -1):
            mark = marks[k][1]
            self.ends[k] = self.places[k] + 1 if mark == ">" else after[mark]
            if mark != ">":
                after[mark] = self.ends[k + 1]

    def find(self, place: int) -> int:
        return self.ends[bisect_left(self.places, place)]


def parse(page: str) -> Node:
    """Tree of a page; missing end tags are supplied and stray ones ignored.

    A tag that never ends is text.
    """
    path = [Node("", None, False)]
    depths: defaultdict[str, list[int]] = defaultdict(list)  # of the open elements by name

    def close(depth: int) -> None:
        while len(path) > depth:
            depths[path.pop().name].pop()

    ends: _TagEnds | None = None
    place = text = 0
    while found := _OPENING.search(page, place):
        begin, place = found.span()
        name = (found[2] or "").lower()
        if name:
            if ends is None:
                tag = _TAG_END.match(page, place)
                if not tag:
                    ends = _TagEnds(page, place)
            end = ends.find(place) if ends else tag.end()
            if end < 0:
                continue
            attributes = page[place : end - 1]
        else:
            closing = _CLOSING[found[0]]
            end = page.find(closing, place)
            end = len(page) if end < 0 else end + len(closing)
        if begin > text:
            path[-1].children.append(page[text:begin])
        place = text = end
        if not name:
            continue
        if found[1]:
            if depths[name]:
                close(depths[name][-1])
            continue
        if name in BLOCKS and path[-1].block.name == "p":  # a paragraph holds no other block
            close(depths["p"][-1])
        if name in _ENDS:
            ended, limits = _ENDS[name]
            limit = max((depths[n][-1] for n in limits if depths[n]), default=0)
            close(min((depths[n][k] for n in ended if (k := bisect_right(depths[n], limit)) < len(depths[n])), default=len(path)))
        at = path[-1]
        node = Node(name, at, at.outside or _is_outside(name, attributes, bool(depths["article"] or depths["main"])))
        at.children.append(node)
        if name in RAW:
            closed = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, place)
            place = text = closed.end() if closed else len(page)
        elif name not in VOID:
            depths[name].append(len(path))
            path.append(node)
    if text < len(page):
        path[-1].children.append(page[text:])
    return path[0]


def _walk(root: Node) -> Iterator[tuple[Node | str, Node | None, bool]]:
    """Texts and elements in page order, each with its parent; an element comes again when it ends."""
    stack: list[tuple[Node | str, Node | None, bool]] = [(root, None, False)]
    while stack:
        item = stack.pop()
        yield item
        if isinstance(item[0], Node) and not item[2] and not item[0].outside:
            stack.append((item[0], item[1], True))
            stack.extend((c, item[0], False) for c in reversed(item[0].children))


def blocks(root: Node) -> list[tuple[Node, str]]:
    """Text blocks in page order with the element that holds each, white space made single."""
    out: list[tuple[Node, str]] = []
    held: list[str] = []
    owner = root

    def flush() -> None:
        text = " ".join("".join(held).split())
        if text:
            out.append((owner, text))
        held.clear()

    for item, parent, ends in _walk(root):
        if isinstance(item, str):
            if not held:
                owner = parent.block
            held.append(html.unescape(item))
        elif item.name in BLOCKS:
            flush()
        elif item.name == "br" and not ends:
            held.append(" ")
    flush()
    return out


def _score(root: Node, found: list[tuple[Node, str]]) -> None:
    for owner, text in found:
        owner.size += len(text)
        if owner.name not in HEADINGS:
            # text straight in a container counts for it, a paragraph's for the element around it
            node = owner.parent if owner.name in PARAGRAPHS and owner.parent else owner
            node.points += 1 + text.count(",") + min(len(text) / 100, 3)
    for item, parent, ends in _walk(root):
        if isinstance(item, str):
            if parent.in_link:
                parent.linked += len(" ".join(item.split()))
        elif ends and parent:  # all within the element is counted: its share goes up
            parent.size += item.size
            parent.linked += item.linked
            parent.points += item.points / 2


def _density(node: Node) -> float:
    return min(1.0, node.linked / node.size) if node.size else 0.0


def main_text(page: str) -> str:
    """Blocks of the article, joined by an empty line; empty if the page has no text."""
    root = parse(page)
    found = blocks(root)
    if not found:
        return ""
    _score(root, found)
    best, top = root, -1.0
    holders: dict[int, Node] = {}
    for owner, _ in found:
        node = owner
        while node and id(node) not in holders:
            holders[id(node)] = node
            node = node.parent
    for node in holders.values():
        if node.name not in HEADINGS and node.name not in PARAGRAPHS:
            worth = node.points * (1 - _density(node))
            if worth > top:
                best, top = node, worth
    node = best
    while node:  # the page may say itself where the article is
        if node.name in ("article", "main"):
            best = node
            break
        node = node.parent
    kept = {id(best)}
    if node is None and best.parent:
        for other in best.parent.children:
            if isinstance(other, Node) and _density(other) < 0.3:
                kept.add(id(other))
    inside: dict[int, bool] = {}

    def belongs(node: Node) -> bool:
        path = []
        while node and id(node) not in inside and id(node) not in kept:
            path.append(id(node))
            node = node.parent
        value = node is not None and (id(node) in kept or inside[id(node)])
        inside.update(dict.fromkeys(path, value))
        return value

    return "\n\n".join(text for owner, text in found if belongs(owner))


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """The pages with their main text instead of the markup.

    A null or empty page, or one without an article, gets an empty text.  Other
    columns stay; one that has the name of the new column is replaced.
    """
    names = [c for c in pages.columns if c not in (html_col, text_col)]
    fields = "".join(f"`{c}` {pages.schema[c].dataType.simpleString()}, " for c in names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py() or "") for x in batch.column(html_col)]
            yield pa.RecordBatch.from_arrays([*batch.select(names).columns, pa.array(texts, pa.string())], [*names, text_col])

    return pages.select(*names, html_col).mapInArrow(run, f"{fields}`{text_col}` string")
