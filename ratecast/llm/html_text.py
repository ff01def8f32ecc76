"""Main text of web pages by text-to-tag ratio.

Parser events are turned into lines, one for each block of text, while the page streams
by.  Lines of an article hold much text for few tags.  The ratios are smoothed over
neighbouring lines, and those above a threshold form the content regions.  The text is
that of the article around them or, on pages without one, of all elements that hold a
region: all lines except those of menus, adverts and the like, short ones included.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame

from ratecast.llm.frames import map_rows

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
# Elements whose text is never part of an article.
ASIDE = {"script", "style", "noscript", "template", "title", "nav", "footer", "aside", "form", "button", "select",
         "textarea", "iframe", "object", "svg", "menu", "dialog"}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "form"}
# Classes and ids of elements beside the article, alone or with words for their place and form.
ASIDE_NAMES = re.compile(
    r"(?<!\S)(?:(?:site|page|main|post|article|entry|global|top|bottom|left|right|primary|secondary|cookie|social|user)[_-]+)*"
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|menu|nav(?:bar|igation)?|breadcrumbs?|footer|comments?(?:list)?|disqus|"
    r"respond|cookies?|consent|notices?|alert|popup|modal|newsletter|subscri\w*|share|sharing|social|related|recommended|"
    r"widget)(?:[_-]+(?:bar|box|block|buttons?|links?|list|items?|icons?|area|section|wrap(?:per)?|container|inner|content|"
    r"form|media|menu|banner|posts?|articles?|stories|news|top|bottom|left|right|slot|unit|signup|\d+))*(?!\S)", re.I)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "hgroup"}
# Elements that end when a new one like them begins.
SELF_ENDING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
               "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Elements nested deeper than this count as siblings, as in browsers.
MAX_DEPTH = 256
HOLDERS = {"html", "body", "main", "article", "section", "div", "ul", "ol", "dl", "table", "td", "blockquote"}


class _Lines(HTMLParser):
    """Collects (text, tags, holder) of each block; ``holder`` is the number of the element around it, 0 if none."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        # Tag, number of the holder, whether the text is left out, whether an article is around it.
        self.open: list[tuple[str, int, bool, bool]] = []
        self.parents = [0]  # for each holder, the one around it
        self.articles: set[int] = set()
        self.named: set[int] = set()  # holders that their class or id puts beside the article
        self.titles: list[int] = []  # holders with a main element or top heading in them
        self.headings: set[int] = set()  # lines
        self.parts: list[str] = []
        self.tags = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            if self.open and self.open[-1][0] in HEADINGS:
                self.headings.add(len(self.lines))
            self.lines.append((text, self.tags, self.open[-1][1] if self.open else 0))
        if text or self.tags > 50:
            self.tags = 0
        self.parts = []

    def _close(self, at: int) -> None:
        del self.open[at:]

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            if tag == "hr":
                self._end_line()
            return
        if tag not in INLINE:
            self._end_line()
            ends = SELF_ENDING.get(tag, {"p"})
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] in HOLDERS - {"td"}:
                    break
                if self.open[at][0] in ends:
                    self._close(at)
                    break
        given = {k: v or "" for k, v in attrs}
        _, holder, skipped, inside_article = self.open[-1] if self.open else ("", 0, False, False)
        if tag in ("h1", "main") and not skipped:
            self.titles.append(holder)
        named = (tag not in HEADINGS and tag not in ("html", "body", "article", "main")
                 and bool(ASIDE_NAMES.search(f"{given.get('class', '')} {given.get('id', '')}")))
        skip = (skipped or tag in ASIDE or tag == "header" and not inside_article
                or "hidden" in given or given.get("aria-hidden") == "true" or given.get("role") in ASIDE_ROLES
                or named and tag in INLINE)
        if tag in HOLDERS or named and not skip:
            self.parents.append(holder)
            holder = len(self.parents) - 1
            if named:
                self.named.add(holder)
            if tag in ("article", "main"):
                self.articles.add(holder)
        self._close(MAX_DEPTH - 1)
        self.open.append((tag, holder, skip, inside_article or tag in ("article", "main")))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.tags += 1
        if tag not in INLINE:
            self._end_line()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self._close(at)
                break
            if tag in INLINE and self.open[at][0] not in INLINE:
                break

    def handle_data(self, data):
        if not (self.open and self.open[-1][2]):
            self.parts.append(data)


def _smoothed(values: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    reach = np.arange(-3, 4)
    weights = np.exp(-reach ** 2 / (2 * sigma ** 2))
    return np.convolve(np.pad(values, 3, mode="edge"), weights / weights.sum(), mode="valid")


def _summed(own: list[int], parents: list[int]) -> list[int]:
    """Each element's value with those of all elements in it; numbers grow with depth."""
    own = own.copy()
    for number in range(len(own) - 1, 0, -1):
        own[parents[number]] += own[number]
    return own


def _without_asides(page: _Lines) -> list[tuple[str, int, int, bool]]:
    """(text, tags, holder, whether a heading) of the lines outside the elements that are named as asides.

    A name does not count if the page's main element and top headings are all inside: that is its wrapper.
    """
    titles = [0] * len(page.parents)
    for number in page.titles:
        titles[number] += 1
    held = _summed(titles, page.parents)
    aside = [False]
    for i in range(1, len(held)):
        wrapper = 0 < held[0] == held[i]
        aside.append(aside[page.parents[i]] or i in page.named and not wrapper)
    lines, before = [], 0
    for i, (text, tags, number) in enumerate(page.lines):
        if aside[number]:
            before = before + tags if before + tags <= 50 else 0
        else:
            lines.append((text, tags + before, number, i in page.headings))
            before = 0
    return lines


def main_text(html: str | None) -> str:
    """Blocks of the article, white space collapsed, joined by an empty line; "" if there are none."""
    page = _Lines()
    page.feed(html or "")
    page.close()
    page._end_line()
    lines = _without_asides(page)
    if not lines:
        return ""
    ratios = _smoothed(np.array([len(text) / max(1, tags) for text, tags, *_ in lines]))
    region = ratios >= min(ratios.std(), ratios.max())
    own = [0] * len(page.parents)
    for (text, _, number, _), inside in zip(lines, region, strict=True):
        own[number] += len(text) if inside else 0
    held = _summed(own, page.parents)
    # An article is whole, and so is every element with text of a region directly in it.
    articles = {n for n in page.articles if held[n]}
    chosen, whole = [not articles], [not articles and own[0] > 0]
    for number in range(1, len(held)):
        around = page.parents[number]
        whole.append(whole[around] or number in articles or not articles and own[number] > 0)
        chosen.append(whole[number] or not articles and held[number] > 0)
    # On pages without an article, regions outside these elements stay too, and all between the first heading and the last region.
    last = int(np.flatnonzero(region)[-1])
    first = next((i for i, line in enumerate(lines) if line[3] or region[i]), 0)
    return "\n\n".join(text for i, (text, _, number, _) in enumerate(lines)
                       if chosen[number] or not articles and (region[i] or first <= i <= last))


def page_texts(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"), html_column: str = "html") -> DataFrame:
    """The ``keep`` columns of every page with its main ``text`` and ``n_chars``, its code points.

    A NULL or empty page has an empty text.  Repeated rows stay; other columns are left out.
    """

    def extract(html: str | None) -> tuple[str, int]:
        text = main_text(html)
        return text, len(text)

    return map_rows(pages, [html_column], extract, "text string, n_chars bigint", keep=keep)
