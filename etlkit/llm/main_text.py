"""The main text of web pages, by two passes of rules over their blocks.

A page is cut into blocks at its block-level tags.  The first pass decides what
it can: menus, footers, forms and other parts named by their tag or class go, as
do blocks made mostly of links, also in an article; other blocks of an article
stay, and so do long blocks with many stop words.  The second pass gives each
block that is still open, mostly short ones, the label of the nearest decided
neighbours.

Classes often describe the layout around an article.  So the name of an element
that holds an article counts only if the page has a long text in an article
under fewer such names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from etlkit.llm.rows import pieces

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code del dfn em font i ins kbd mark q s samp small span strong sub sup time u var".split())
SILENT = frozenset("script style noscript template title textarea select option button svg iframe object canvas".split())
ASIDE = frozenset("nav footer header aside form menu dialog".split())
BODY = frozenset("article main".split())
#: Elements whose start ends an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr main menu nav ol p pre search section summary table ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words in a class or id that name parts beside the article; "has-sidebar" names no sidebar.
ASIDE_NAMES = regex.compile(
    r"(?:^|[\s_-])(?<!\b(?:has|no|with|without)[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|nav\w*|newsletter"
    r"|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])",
    regex.IGNORECASE,
)
#: Frequent short words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a and are as at be but by for from in is it not of on or that the this to was were which will with "
    "als auch auf das dem den der des die ein eine für im ist mit nicht sich sie und von zu "
    "au avec ce dans de du elle en est et il la le les ne pas pour que qui sur un une "
    "al con del el la las lo los no para por que se su una y".split()
)
LINK_SHARE, LONG_WORDS, STOP_SHARE = 0.5, 12, 0.15
WORD = regex.compile(r"\w+")


@dataclass(eq=False)
class Named:
    """An element whose class or id names a part beside the article, and how many such elements it makes with those around."""

    outer: Named | None
    depth: int
    holds_article: bool = False


class Element(NamedTuple):
    """An open element, with what it has from those around it."""

    tag: str
    aside: bool = False
    article: bool = False
    named: Named | None = None
    heading: bool = False
    silent: bool = False


class Block(NamedTuple):
    text: str
    linked: int  # characters in links
    place: Element

    def mostly_links(self) -> bool:
        return self.linked > LINK_SHARE * len(self.text)


class Blocks(HTMLParser):
    """Collects the blocks of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[Block] = []
        self.open: list[Element] = []
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append(Block(text, self.linked, self.open[-1] if self.open else Element("")))
        self.parts, self.linked = [], 0

    def end_paragraph(self) -> None:
        """Close a paragraph that is open around nothing but inline elements."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == "p":
                self.end_block()
                del self.open[i:]
            elif self.open[i].tag in INLINE:
                continue
            return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in ENDS_PARAGRAPH:
            self.end_paragraph()
        if tag in VOID:
            return
        if tag not in INLINE:
            self.end_block()
        around = self.open[-1] if self.open else Element("")
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        hidden = any(k == "hidden" for k, _ in attrs)
        aside = around.aside or hidden or tag in ASIDE and not (tag == "header" and around.article)
        named = around.named
        if names and tag not in ("html", "body") and ASIDE_NAMES.search(names):
            named = Named(named, named.depth + 1 if named else 1)
        if tag in BODY and not aside:
            holder = named
            while holder and not holder.holds_article:
                holder.holds_article = True
                holder = holder.outer
        article, heading = around.article or tag in BODY, around.heading or tag in HEADINGS
        self.open.append(Element(tag, aside, article, named, heading, around.silent or tag in SILENT))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1].silent:
            return
        self.parts.append(data)
        if any(o.tag == "a" for o in self.open):
            self.linked += len(data.strip())


def _names_around(blocks: list[Block]) -> int:
    """Under how many names the page's article lies: the fewest around a long text in an article, or else around any."""
    found = [
        (len(WORD.findall(b.text)) < LONG_WORDS, b.place.named.depth if b.place.named else 0)
        for b in blocks
        if b.place.article and not b.place.aside and not b.mostly_links() and (not b.place.named or b.place.named.holds_article)
    ]
    return min(found, default=(True, 0))[1]


def _decide(block: Block, names_around: int) -> bool | None:
    place = block.place
    if place.aside or place.named and not (place.named.holds_article and place.named.depth <= names_around):
        return False
    if block.mostly_links():
        # Headlines of articles often link to the article itself.
        return None if place.article and place.heading else False
    if place.article:
        return True
    words = WORD.findall(block.text.lower())
    if len(words) < LONG_WORDS:
        return None
    return sum(w in STOP_WORDS for w in words) >= STOP_SHARE * len(words) or None


def main_text(html: str | None) -> str:
    """The blocks of the article, white space made single, joined by spaces."""
    page = Blocks()
    page.feed(html or "")
    page.close()
    page.end_block()
    names_around = _names_around(page.found)
    labels = [_decide(b, names_around) for b in page.found]
    before, after, last = [], [], None
    for i, label in enumerate(labels):
        last = i if label is not None else last
        before.append(last)
    last = None
    for i in range(len(labels) - 1, -1, -1):
        last = i if labels[i] is not None else last
        after.append(last)
    kept = []
    for i, (near, far) in enumerate(zip(before, reversed(after), strict=True)):
        around = [(abs(i - j), not labels[j], j) for j in (near, far) if j is not None]
        # Of two neighbours equally near, one that stays decides; without any decided block all stay.
        if not around or labels[min(around)[2]]:
            kept.append(page.found[i].text)
    return " ".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url and text (the main text) of every row of pages(page_id, url, html).

    NULL and empty pages, and pages without any text to keep, have an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text=2):
            found = pa.array([main_text(h) for h in batch.column(2).to_pylist()], pa.string())
            yield pa.record_batch([batch.column(0), batch.column(1), found], names=["page_id", "url", "text"])

    rows = pages.selectExpr("page_id", "url", "CAST(html AS string) AS text")
    return rows.mapInArrow(run, rows.schema)
