"""Main text of web pages, by composite text density.

Content elements hold much text for few tags and few links; menus, adverts and
footers do not.  Every element gets a density of characters per tag, adjusted
for links; the element whose blocks' densities sum highest is the centre of
the content.  The least dense element between it and the body sets a
threshold: outside the centre only what is as dense belongs to the content,
and inside it groups of links that are less dense do not.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var".split())
# Elements that never hold an article's text.
ASIDE = frozenset("head title nav footer aside form script style noscript template button select iframe object svg dialog menu textarea".split())
# Words in class, id or role that name such parts of a page.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "menu modal nav navbar navigation newsletter notice popup promo promotion related reply respond share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
# Names such as "has-sidebar" and "no-comments" tell of another element.
ELSEWHERE = re.compile(r"\b(?:has|no|with|without)[-_]+[a-z]+")
CONTENT = frozenset(("article", "main"))
# Elements that may hold a menu or a list of links amid the text.
GROUPS = frozenset("div dl ol section table ul".split())
# An opening tag of the first kind ends an open element of the second.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())


class Element:
    __slots__ = ("tag", "parent", "content", "skipped", "named", "chars", "tags", "link_chars", "link_tags", "density", "sum", "peak")

    def __init__(self, tag: str, parent: Element | None, skipped: bool = False, named: bool = False):
        self.tag, self.parent, self.content, self.skipped, self.named = tag, parent, [], skipped, named
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.sum = 0.0
        self.peak = self  # the element with the highest sum from here down


class Tree(HTMLParser):
    """The elements of a page in document order; unclosed and stray tags are repaired."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("body", None)
        self.elements = [self.root]
        self.feed(html)
        self.close()

    def _close(self, tags: tuple[str, ...], within: frozenset[str] = frozenset()) -> None:
        at = self.open
        while at.parent is not None and at.tag not in tags:
            if at.tag in within:
                return
            at = at.parent
        if at.parent is not None:
            self.open = at.parent

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            return
        if tag in ENDS_PARAGRAPH:
            self._close(("p",), ENDS_PARAGRAPH - {"p"})
        if tag in ENDED_BY:
            self._close(ENDED_BY[tag], frozenset(("ul", "ol", "dl", "table", "select")))
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        named = tag not in CONTENT and not ASIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", ELSEWHERE.sub(" ", names)))
        skipped = tag in ASIDE
        if tag == "header":
            at = self.open
            while at is not None and at.tag not in CONTENT:
                at = at.parent
            skipped = skipped or at is None  # an article's own header holds its title
        element = Element(tag, self.open, skipped, named)
        self.open.content.append(element)
        self.elements.append(element)
        if tag not in VOID:
            self.open = element

    def handle_endtag(self, tag):
        if tag == "head":
            self._close(("head",))
        elif tag not in VOID and tag not in ("html", "body"):
            at = self.open
            while at is not None and at.tag != tag:
                at = at.parent
            if at is not None and at.parent is not None:
                self.open = at.parent

    def handle_data(self, data):
        self.open.content.append(data)


def _set_aside(tree: Tree) -> None:
    """Skips elements by their names, and all that lies in a skipped element.

    Sometimes a name of the whole content holds such a word.  Then hardly any
    unlinked text stands outside the named elements, and the one with most of
    it is kept.
    """
    texts: dict[Element | None, int] = {None: 0}
    within: dict[Element, tuple[Element | None, bool]] = {}  # the innermost named element, and whether a link is around
    for e in tree.elements:  # parents come before their children
        e.skipped = e.skipped or (e.parent is not None and e.parent.skipped)
        if e.skipped:
            continue
        name, linked = within[e.parent] if e.parent is not None else (None, False)
        within[e] = name, linked = e if e.named else name, linked or e.tag == "a"
        if not linked:
            texts[name] = texts.get(name, 0) + sum(len(c) - c.count(" ") for c in e.content if isinstance(c, str))
    most = max(texts, key=texts.get)
    if most is not None and texts[None] * 10 < texts[most]:
        while most is not None:
            most.named = False
            most = most.parent
    for e in tree.elements:
        e.skipped = e.skipped or e.named or (e.parent is not None and e.parent.skipped)


def _measure(tree: Tree) -> None:
    """Characters, tags and links below every element, then its density; skipped parts count nothing."""
    for e in reversed(tree.elements):  # children come after their parents
        if e.skipped:
            continue
        e.chars += sum(len(c) - c.count(" ") for c in e.content if isinstance(c, str))
        if e.tag == "a":
            e.link_chars, e.link_tags = e.chars, 1
        if e.parent is not None:
            p = e.parent
            p.chars += e.chars
            p.tags += e.tags + 1
            p.link_chars += e.link_chars
            p.link_tags += e.link_tags
    body = tree.root
    link_share = body.link_chars / max(1, body.chars)

    def density(chars: int, tags: int, link_chars: int, link_tags: int) -> float:
        if chars <= 0:
            return 0.0
        tags, linked, plain = max(1, tags), max(1, link_chars), max(1, chars - link_chars)
        base = math.log(chars * linked / plain + link_share * chars + math.e)
        return chars / tags * math.log(chars / linked * tags / max(1, link_tags) + 1) / base

    for e in reversed(tree.elements):
        if e.skipped or not e.chars or e.tag in INLINE:
            continue
        e.density = density(e.chars, e.tags, e.link_chars, e.link_tags)
        # Text that stands in no block of its own counts like one more block.
        blocks = [c for c in e.content if not isinstance(c, str) and c.density]
        rest = [getattr(e, name) - sum(getattr(c, name) for c in blocks) for name in ("chars", "tags", "link_chars", "link_tags")]
        e.sum = sum(c.density for c in blocks) + density(*rest)
        e.peak = max([e, *[c.peak for c in blocks]], key=lambda c: c.sum)


def main_text(html: str | None) -> str:
    """The article text of a page: blocks in page order, joined by one space."""
    if not html:
        return ""
    tree = Tree(html)
    _set_aside(tree)
    _measure(tree)
    centre = tree.root.peak
    path, at = [], centre
    while at is not None:
        path.append(at)
        at = at.parent
    threshold = min(e.density for e in path)
    article = next((e for e in path if e.tag in CONTENT), None)  # taken whole
    out: list[str] = []
    pending: list = [(article or tree.root, article is not None)]
    kept = {centre}
    while pending:
        e, inside = pending.pop()
        if isinstance(e, str):
            if inside:
                out.append(e)
            continue
        if e.skipped or (article is None and e.tag in GROUPS and e.density < threshold and 2 * e.link_chars > e.chars):
            continue
        if e.density >= threshold:
            kept.add(e.peak)
        inside = inside or e in kept
        edge = "" if e.tag in INLINE else " "
        pending.append((edge, True))
        pending.extend((c, inside) for c in reversed(e.content))
        pending.append((edge, True))
    return " ".join("".join(out).split())


def extract_pages(pages: DataFrame) -> DataFrame:
    """``pages (html, ...)`` with ``text``, the main text, in place of ``html``.

    All rows and other columns stay.  A page without text, and a NULL or empty
    one, gets an empty text.  A column ``text`` of the input is replaced.
    """
    kept = pages.drop("text")

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = pa.array([main_text(html) for html in part.column("html").to_pylist()], pa.string())
                rest = [n for n in part.schema.names if n != "html"]
                yield pa.RecordBatch.from_arrays([*[part.column(n) for n in rest], texts], [*rest, "text"])

    schema = T.StructType([*[f for f in kept.schema.fields if f.name != "html"], T.StructField("text", T.StringType())])
    return kept.mapInArrow(run, schema)
