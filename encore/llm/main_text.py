"""Extract the main text of web pages from the density of their text.

A page is read as a stream of parser events and cut into lines at its block
elements. Each line has a ratio of text to tags. Smoothed over neighbouring
lines, the ratios part into a high cluster, the content, and a low one. The
article that holds the content is returned whole, headings and short paragraphs
included, without the page furniture inside it.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.tables import load

VOID = set("area base br col embed hr img input link meta source track wbr".split())
REGIONS = set("html body article main section div table td blockquote ul ol dl".split())
BLOCKS = REGIONS | set("address aside caption center dd details dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                       "header hr legend li nav p pre summary tbody tfoot th thead tr".split())
NO_TEXT = set("head title script style noscript template svg math iframe object canvas audio video select textarea button".split())
FURNITURE = set("nav footer aside dialog menu".split())
#: What can stand in a head; anything else ends it.
IN_HEAD = set("base link meta title style script noscript template".split())
#: How an element hides its text: always, or, as forms and named ones do, unless it holds the page's main part.
ALWAYS, BY_NAME = 1, 2
#: Words in an element's class, id or role that name page furniture.
NAMED = set("ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
            "cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
            "reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Words that can stand beside those without changing what is named: ``share-buttons`` are furniture, a ``share-price`` is not.
PLAIN = set("area bar block body bottom box button buttons col column container content fixed form group header heading inline inner item items left link "
            "links list main mobile outer overlay page panel post posts right row section site slot small sticky text title top unit wrap wrapper".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: A block that ends when another of the same kind starts.
SIBLINGS = set("li dt dd tr td th option".split())


def names_furniture(name: str) -> bool:
    words = set(re.split(r"[^a-z]+", name)) - {""}
    return not words.isdisjoint(NAMED) and words <= NAMED | PLAIN


class _Lines(HTMLParser):
    """Text, number of tags and enclosing regions of every line."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = []
        self.hidden = self.tags = 0
        self.regions: list[int] = [0]
        self.articles: set[int] = set()
        #: For every region, the outermost article element around it or itself; 0 is none.
        self.within: list[int] = [0]
        #: Forms and elements named like furniture: the one around each, and those now open. 0 is the page.
        self.around: list[int] = [0]
        self.named: list[int] = [0]
        #: The innermost such element of every article and every main element.
        self.places: dict[str, set[int]] = {"article": set(), "main": set()}
        self.seen = 0
        self.buffer: list[tuple[str, int]] = []
        self.found: list[tuple[list[tuple[str, int]], int, tuple[int, ...]]] = []

    def end_line(self) -> None:
        if self.buffer:
            self.found.append((self.buffer, self.tags, tuple(self.regions)))
        self.buffer, self.tags = [], 0

    def in_view(self) -> set[int]:
        """The page and those elements named like furniture that hold its main part."""
        view = {0}
        for place in self.places["main"]:
            while place not in view:
                view.add(place)
                place = self.around[place]
        if len(self.around) == 1 or not view.isdisjoint(self.places["article"] | self.places["main"]):
            return view
        own = [0] * len(self.around)
        for pieces, _, _ in self.found:
            for text, place in pieces:
                own[place] += len(text.strip())
        whole = own.copy()
        for place in range(len(own) - 1, 0, -1):
            whole[self.around[place]] += whole[place]
        # Without an article in view, the largest hidden element is the page's wrapper if it holds more text than is left outside.
        while view.isdisjoint(self.places["article"]):
            hidden = [i for i in range(1, len(own)) if i not in view and self.around[i] in view]
            largest = max(hidden, key=whole.__getitem__, default=0)
            if not largest or whole[largest] <= sum(own[i] for i in view):
                break
            view.add(largest)
        return view

    def lines(self) -> list[tuple[str, int, tuple[int, ...]]]:
        view = self.in_view()
        lines = ((" ".join("".join(text for text, place in pieces if place in view).split()), tags, regions) for pieces, tags, regions in self.found)
        return [line for line in lines if line[0]]

    def furniture(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        within = any(t in ("article", "main") for t, _ in self.open)
        if tag in NO_TEXT or tag in FURNITURE or tag == "header" and not within:
            return ALWAYS
        if any(k == "hidden" for k, _ in attrs):
            return ALWAYS
        # In an article, ids come from its headings.
        names = " ".join(v or "" for k, v in attrs if k in ("class", "role") or k == "id" and not within).lower().split()
        return BY_NAME if tag == "form" or tag not in HEADINGS | {"html", "body"} and any(map(names_furniture, names)) else 0

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.shut("head", set())

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag in BLOCKS:
            self.shut("p", REGIONS)
            if tag in SIBLINGS:
                self.shut(tag, REGIONS - {"td"})
            self.end_line()
        self.tags += 1
        if tag in VOID:
            if tag == "br":
                self.buffer.append((" ", 0))
            return
        hides = self.furniture(tag, attrs)
        self.open.append((tag, hides))
        self.hidden += hides == ALWAYS
        if hides == BY_NAME:
            self.around.append(self.named[-1])
            self.named.append(len(self.around) - 1)
        if tag in REGIONS:
            self.seen += 1
            self.within.append(self.within[self.regions[-1]] or (self.seen if tag == "article" else 0))
            self.regions.append(self.seen)
            if tag in ("article", "main"):
                self.articles.add(self.seen)
                if not self.hidden:
                    self.places[tag].add(self.named[-1])

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def shut(self, tag: str, within: set[str]) -> None:
        """Close the innermost open ``tag`` and all in it, unless one of ``within`` stands between."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                for name, hides in self.open[i:]:
                    self.hidden -= hides == ALWAYS
                    if hides == BY_NAME:
                        self.named.pop()
                    if name in REGIONS:
                        self.regions.pop()
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        self.shut(tag, set())

    def close(self) -> None:
        if self.cdata_elem is None and self.rawdata.startswith("<!--"):
            self.rawdata = ""  # a comment without an end goes on to the end of the page
        super().close()

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.hidden:
            self.buffer.append((data, self.named[-1]))


def _smoothed(values: np.ndarray, sigma: float) -> np.ndarray:
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    weight = np.convolve(np.ones(len(values)), kernel)[reach:reach + len(values)]
    return np.convolve(values, kernel)[reach:reach + len(values)] / weight


def main_text(html: str | None, sigma: float = 1.0) -> str:
    """The main text of one page, a line for each block; empty if it has none."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    lines = parser.lines()
    if not lines:
        return ""
    plain = np.array([len(text) / max(1, tags) for text, tags, _ in lines], float)
    ratios = _smoothed(plain, sigma)
    content = ratios >= min(ratios.mean(), ratios.max())
    lines, content = _without_teasers(lines, content, plain >= ratios.mean() / 2, parser.within)
    held: dict[int, int] = {}
    for (text, _, regions), chosen in zip(lines, content):
        for region in regions if chosen else ():
            held[region] = held.get(region, 0) + len(text)
    within = [not parser.articles.isdisjoint(regions) for _, _, regions in lines]
    if sum(len(text) for (text, _, _), chosen, inside in zip(lines, content, within) if chosen and inside) >= 0.9 * held[0]:
        return "\n".join(text for (text, _, _), inside in zip(lines, within) if inside)
    # Regions are numbered as they open, so the last one that holds all of the content is the smallest.
    region = max(r for r, size in held.items() if size == held[0])
    return "\n".join(text for text, _, regions in lines if region in regions)


def _without_teasers(lines: list, content: np.ndarray, dense: np.ndarray, within: list[int]) -> tuple[list, np.ndarray]:
    """Leave out the articles that are mostly of low density, other than the one with the most text of high density."""
    total: dict[int, int] = {}
    high: dict[int, int] = {}
    for (text, _, regions), chosen in zip(lines, dense):
        article = within[regions[-1]]
        total[article] = total.get(article, 0) + len(text)
        high[article] = high.get(article, 0) + len(text) * bool(chosen)
    articles = total.keys() - {0}
    first = max(articles, key=lambda a: (high[a], total[a]), default=0)
    kept = [article in (0, first) or 2 * high[article] >= total[article] for article in (within[regions[-1]] for _, _, regions in lines)]
    if not (content & kept).any():
        return lines, content
    return [line for line, keep in zip(lines, kept) if keep], content[kept]


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: the article without menus, headers, footers,
    sidebars, notices, adverts, forms, scripts, styles and reader comments.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars`` (code points), one
    row per row of ``pages``. Character references are decoded, white space in a
    block becomes one space, and blocks are joined by line feeds in page order.
    A null or empty page has an empty text. Other columns are ignored.
    """
    def extract(batches):
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array([t.encode("utf-8", "replace").decode() for t in texts], pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return rows.mapInArrow(extract, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_main_text(load(spark, data_dir, "pages"))
