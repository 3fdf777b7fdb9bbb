"""Main text of web pages from the streamed events of the standard library's HTML parser.

The events are gathered into lines, one per block element, with the number of characters and of tags in
each. The text-to-tag ratio per line is smoothed with a Gaussian window, and a threshold on the smoothed
ratios marks the lines of running text. Lines lie in regions, bounded by the elements that frame parts of a
page; a region with a marked line is content and keeps all its lines, short ones included. Names that may
stand for page furniture or for the subject of a section ("related", "search") only make a region suspect: it
goes unless its ratios and links say that it is running text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Elements that never hold article text.
_DROPPED = frozenset("""nav footer aside form script style template noscript head title button select option textarea
iframe object svg canvas audio video dialog menu""".split())
# Elements that begin and end a line of text.
_BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th
thead tr ul""".split())
_REGIONS = frozenset("article main section div header body td".split())
_ARTICLES = frozenset(("article", "main"))
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CELLS, _ROWS = frozenset(("td", "th")), frozenset(("tr", "td", "th"))
_SECTIONS = _ROWS | {"thead", "tbody", "tfoot"}
# What the start of an element ends although its end tag is missing, and the elements beyond which it does not reach.
_ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": (_CELLS, {"table"}), "th": (_CELLS, {"table"}), "tr": (_ROWS, {"table"}),
    "thead": (_SECTIONS, {"table"}), "tbody": (_SECTIONS, {"table"}), "tfoot": (_SECTIONS, {"table"})}
# Words that name page furniture in class, id or role.
_FURNITURE = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
complementary consent contentinfo cookie cookies disclaimer footer masthead menu nav navbar navigation newsletter notice notices pagination
popup promo promotion replies sidebar sponsor sponsored sponsors subscribe toolbar""".split())
# Words that name page furniture or what a text is about.
_AMBIGUOUS = frozenset("related search share sharing social widget".split())
# Words that go with the above where they name a part of the page.
_PARTS = frozenset("""area bar block bottom box buttons container form header inner item items left links list main outer
page panel post posts right section site slot thread top wrap wrapper""".split())
_NAME = re.compile(r"[^\W\d_]+")
_HUMP = re.compile(r"(?<=[a-z])(?=[A-Z])")
_WHITE = re.compile(r"[ \t\n\r\x0b\x0c]+")
_LANGUAGE = re.compile(r"\s*([A-Za-z]{2,3})\b")
_SIGMA = 1.0
# Text with this many characters a tag is running text, however long other lines of the page are.
_RUNNING = 25
_LINK_WEIGHT = 0.25


class Line(NamedTuple):
    region: int
    text: str
    tags: int
    linked: int = 0  # characters inside links


class _Element(NamedTuple):
    name: str = ""
    dropped: bool = False
    region: int = 0
    in_article: bool = False
    in_link: bool = False


def _furniture(tag: str, attributes: dict[str, str]) -> bool | None:
    """Whether the names of an element say that it is page furniture; None if they leave it open.

    Ids are often made from headings, so there a word counts only if nothing but parts of a page go with it.
    """
    verdict: bool | None = False
    for kind in ("class", "role", "id"):
        for name in (attributes.get(kind) or "").split() if kind != "id" or tag not in _HEADINGS else ():
            words = {w.lower() for w in _NAME.findall(_HUMP.sub(" ", name))}
            if words & _FURNITURE and (kind != "id" or words <= _FURNITURE | _AMBIGUOUS | _PARTS):
                return True
            if words & (_FURNITURE | _AMBIGUOUS):
                verdict = None
    return verdict


_OUTSIDE = _Element()


class _Lines(HTMLParser):
    """Collects a ``Line`` for every block outside dropped elements, and the language the page declares."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.articles: set[int] = set()
        self.suspects: set[int] = set()
        self.language: str | None = None
        self._open: list[_Element] = []
        self._parts: list[str] = []
        self._tags = self._regions = self._linked = 0

    def _top(self) -> _Element:
        return self._open[-1] if self._open else _OUTSIDE

    def _end_line(self) -> None:
        text = _WHITE.sub(" ", "".join(self._parts)).strip(" ")
        if text:
            self.lines.append(Line(self._top().region, text, self._tags, self._linked))
        self._parts, self._tags, self._linked = [], 0, 0

    def _end_unclosed(self, tag: str) -> None:
        """End the elements that HTML ends where ``tag`` starts."""
        if tag in _ENDED_BY:
            ended, limits = _ENDED_BY[tag]
            first = len(self._open)
            for i in range(len(self._open) - 1, -1, -1):
                if self._open[i].name in limits:
                    break
                if self._open[i].name in ended:
                    first = i
            del self._open[first:]
        block = next((i for i in range(len(self._open) - 1, -1, -1) if self._open[i].name in _BLOCKS), None)
        if block is not None and self._open[block].name == "p":
            del self._open[block:]

    def handle_starttag(self, tag, attrs):
        if tag == "html" and not self.language:
            named = (_LANGUAGE.match(v) for k, v in attrs if k in ("lang", "xml:lang") and v)
            self.language = next((m[1].lower() for m in named if m), None)
        if tag in _BLOCKS:
            self._end_line()
            self._end_unclosed(tag)
        _, dropped, region, in_article, in_link = self._top()
        self._tags += 1
        if tag in _VOID:
            self._parts.append(" " if tag == "br" and not dropped else "")
            return
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        named = _furniture(tag, dict(attrs)) if tag not in ("html", "body", *_ARTICLES) else False
        dropped = dropped or tag in _DROPPED or hidden or tag == "header" and not in_article or named is True
        suspect = named is None and tag in _BLOCKS
        if region not in self.suspects and (suspect or tag in _REGIONS and not in_article):
            self._regions += 1
            region = self._regions
            if suspect:
                self.suspects.add(region)
            elif tag in _ARTICLES:
                self.articles.add(region)
        self._open.append(_Element(tag, dropped, region, in_article or tag in _ARTICLES, in_link or tag == "a"))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in _BLOCKS:
            self._end_line()
        self._tags += 1
        blocks = False
        for i in range(len(self._open) - 1, -1, -1):
            name = self._open[i].name
            if name == tag:
                # The end of an inline element leaves the blocks open that began inside it.
                del self._open[i:i + 1 if blocks and tag not in _BLOCKS else None]
                break
            blocks = blocks or name in _BLOCKS
            if name in _ARTICLES and tag not in ("body", "html"):
                break

    def handle_data(self, data):
        top = self._top()
        if not top.dropped:
            self._parts.append(data)
            if top.in_link:
                self._linked += len(data.strip())

    def close(self):
        super().close()
        self._end_line()


def _threshold(ratios: np.ndarray) -> float:
    """The middle between the two clusters of log ratios, but no more than running text has.

    Without that limit, a few very long paragraphs would put ordinary ones into the lower cluster.
    """
    low, high = ratios.min(), ratios.max()
    for _ in range(10):
        upper = ratios > (low + high) / 2
        if upper.all() or not upper.any():
            break
        low, high = ratios[~upper].mean(), ratios[upper].mean()
    return min((low + high) / 2, np.log1p(_RUNNING))


def content_lines(lines: list[Line], articles: set[int] = frozenset(), suspects: set[int] = frozenset(),
                  sigma: float = _SIGMA) -> list[str]:
    """The lines of all regions that hold running text, by the smoothed text-to-tag ratio; text in links counts little.

    Article elements are kept in any case. A suspect region is kept only if most of its text is running text and few of
    its lines are links.
    """
    if not lines:
        return []
    ratios = np.log1p([(len(x.text) - (1 - _LINK_WEIGHT) * min(x.linked, len(x.text))) / max(1, x.tags) for x in lines])
    reach = min(len(lines) - 1, int(3 * sigma))
    window = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    smooth = np.convolve(np.pad(ratios, reach, mode="edge"), window / window.sum(), mode="valid")
    bar = _threshold(smooth)
    kept = {x.region for x, ratio in zip(lines, smooth) if ratio >= bar} - suspects | articles
    tallies = {region: np.zeros(4) for region in suspects}
    for x, ratio in zip(lines, ratios):
        if x.region in suspects:
            tallies[x.region] += (len(x.text), len(x.text) * (ratio >= bar), 1, 2 * x.linked >= len(x.text))
    kept |= {region for region, (size, running, count, links) in tallies.items() if 2 * running >= size and 4 * links < count}
    return [x.text for x in lines if x.region in kept]


def text_and_language(html: str | None) -> tuple[str, str | None]:
    """The article text of one page and the language code that its html element declares, if any."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    return "\n".join(content_lines(parser.lines, parser.articles, parser.suspects)), parser.language


def main_text(html: str | None) -> str:
    """The article text of one page: blocks joined by line feeds, empty if there is none."""
    return text_and_language(html)[0]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url, text and n_chars, its length in characters.

    A null or empty html gives an empty text; repeated rows are kept. Other columns are ignored.
    """

    def extract(batches):
        for batch in batches:
            texts = [main_text(html) for html in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")
