"""Main text of web pages: what a page does not share with the page next to it on the same
site, and the whole of the marked articles in which that stands."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.ranges import dealt, with_neighbours
from civicflow.llm.workers import ship_package
from civicflow.session import read_table

BLOCKS = frozenset(
    "address article blockquote body caption dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that are never part of the text.
LEFT_OUT = frozenset(
    "aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template "
    "textarea title".split())
#: Words in class, id or role that mark menus, notices, adverts, reader comments and the like.
MARKED_OUT = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|commentlist|consent|contentinfo|cookies?|disqus|"
    r"footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|"
    r"reply|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)


#: Elements whose end tag may be missing: what a start tag closes, and the elements that it doesn't reach beyond.
_CELLS, _ROWS = {"td", "th"}, {"td", "th", "tr"}
_SECTIONS = _ROWS | {"caption", "tbody", "tfoot", "thead"}
IMPLIED_ENDS = {
    "li": ({"li"}, {"menu", "ol", "ul"}), "dt": ({"dd", "dt"}, {"dl"}), "dd": ({"dd", "dt"}, {"dl"}), "option": ({"option"}, {"select"}),
    "td": (_CELLS, {"table"}), "th": (_CELLS, {"table"}), "tr": (_ROWS, {"table"}),
    "tbody": (_SECTIONS, {"table"}), "tfoot": (_SECTIONS, {"table"}), "thead": (_SECTIONS, {"table"}),
}
#: A paragraph ends where the next block begins, unless the block lies in one of these within it.
PARAGRAPH_LIMITS = frozenset({"button", "object", "table", "td", "template", "th"})


class _Blocks(HTMLParser):
    """Collects the text blocks of a page, with the number of the article that each lies in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str]] = []
        self.text: list[str] = []
        self.open: list[str] = []
        self.inside: list[int] = []  # the article numbers of open article and main elements
        self.articles = 0  # how many were numbered
        self.skipped = 0  # how many elements were open when one to be left out began, plus 1

    def end_block(self) -> None:
        if words := "".join(self.text).split():
            self.blocks.append((self.inside[-1] if self.inside else 0, " ".join(words)))
        self.text = []

    def close_from(self, place: int) -> None:
        """End the element at ``place`` and all that are open within it."""
        ended = self.open[place:]
        if not self.skipped and not BLOCKS.isdisjoint(ended):
            self.end_block()
        del self.open[place:]
        if len(self.open) < self.skipped:
            self.skipped = 0
        if not self.skipped:
            del self.inside[self.open.count("article") + self.open.count("main"):]

    def imply_ends(self, tags: set, limits: set | frozenset) -> None:
        """End the outermost open element of ``tags`` that lies within none of ``limits``."""
        found = None
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place] in tags:
                found = place
            elif self.open[place] in limits:
                break
        if found is not None:
            self.close_from(found)

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS and "p" in self.open:
            self.imply_ends({"p"}, PARAGRAPH_LIMITS)
        if tag in IMPLIED_ENDS:
            self.imply_ends(*IMPLIED_ENDS[tag])
        if tag in VOID:
            if not self.skipped:
                self.text.append(" " if tag == "br" else "")
                if tag in BLOCKS:
                    self.end_block()
            return
        self.open.append(tag)
        if self.skipped:
            return
        if tag in BLOCKS or tag in LEFT_OUT:
            self.end_block()
        marks = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        if tag in LEFT_OUT or tag == "header" and not self.inside or marks and tag not in ("html", "body", "article", "main") and MARKED_OUT.search(marks):
            self.end_block()
            self.skipped = len(self.open)
        elif tag in ("article", "main"):
            if "article" in self.open[:-1]:  # a part of that article
                self.inside.append(self.inside[-1])
            elif tag == "main":
                self.inside.append(-1)
            else:
                self.articles += 1
                self.inside.append(self.articles)

    def handle_startendtag(self, tag, attrs):
        if tag in VOID:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in self.open:  # else a stray one
            self.close_from(len(self.open) - 1 - self.open[::-1].index(tag))
        elif tag == "p" and not self.skipped:
            self.end_block()

    def handle_data(self, data):
        if not self.skipped:
            self.text.append(data)


def page_blocks(html: str) -> tuple[list[int], list[str]]:
    """The blocks of a page outside menus, adverts and the like, with character references
    decoded and white space made single, and the number of each one's article (-1: it only
    lies in the main element, 0: in neither)."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return [article for article, _ in parser.blocks], [text for _, text in parser.blocks]


def main_lines(articles: list[int], lines: list[str], own: set[int]) -> list[str]:
    """The main text of a page whose lines at the positions ``own`` are its own.

    On a page with marked articles these are the articles that hold a line of its own, with
    all their lines: a sentence that two articles share belongs to both. Articles without
    one, such as teasers that a site repeats, go, unless the page has no others. The main
    element counts as an article for the lines that lie in no other.
    """
    if not any(articles):
        return [line for i, line in enumerate(lines) if i in own]
    kept = {articles[i] for i in own} - {0}
    if max(kept, default=0) <= 0:  # the same articles again, perhaps under another heading
        kept = set(articles) - {0}
    return [line for article, line in zip(articles, lines) if article in kept]


def text_blocks(html: str) -> tuple[bool, list[str]]:
    """The main text of a page that is compared with no other, and whether it marks an article."""
    articles, lines = page_blocks(html)
    return any(articles), main_lines(articles, lines, set(range(len(lines))))


def common_lines(a: list, b: list) -> set[int]:
    """The positions in ``a`` of a longest common subsequence of ``a`` and ``b``.

    A row of the usual table is kept as one bit for each line of ``b``, 0 where the length
    rises, and a whole row is computed at once. Only some rows are kept; those between are
    computed again on the way back, so memory grows with the square root of the length.
    """
    start, end = 0, 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    found = {*range(start), *range(len(a) - end, len(a))}
    lines, others = a[start:len(a) - end], b[start:len(b) - end]
    places: dict = {}
    for j, line in enumerate(others):
        places[line] = places.get(line, 0) | 1 << j
    every = (1 << len(others)) - 1

    def rows(first: int, last: int, row: int) -> list[int]:
        out = [row]
        for line in lines[first:last]:
            match = row & places.get(line, 0)
            row = (row + match | row - match) & every
            out.append(row)
        return out

    step = max(1, int(len(lines) ** .5))
    kept = [every]
    for at in range(0, len(lines), step):
        kept.append(rows(at, at + step, kept[-1])[-1])
    i, j, part, known = len(lines), len(others), -1, []
    while i and j:
        if (i - 1) // step != part:
            part = (i - 1) // step
            known = rows(part * step, min((part + 1) * step, len(lines)), kept[part])
        if known[i - part * step] >> j - 1 & 1:
            j -= 1
        else:
            i -= 1
            if known[i - part * step] >> j - 1 & 1:  # the length rises in this row: a common line
                found.add(start + i)
                j -= 1
    return found


def own_lines(lines: list[str], others: list[str]) -> set[int]:
    """The positions of ``lines`` that the other page doesn't share. Copies of one page
    tell nothing about what is a template, so all their lines are their own."""
    every = set(range(len(lines)))
    return every - common_lines(lines, others) or every


def _path_words(url: str) -> tuple[str, list[str]]:
    host, _, path = re.sub(r"^[a-z][a-z0-9+.-]*://|[?#].*", "", url, flags=re.I).partition("/")
    return host.lower(), [p for p in path.split("/") if p]


def _closeness(url: str, other: str) -> int:
    """How many path segments two URLs of one host begin with; -1 for other hosts."""
    (host, path), (host2, path2) = _path_words(url), _path_words(other)
    if host != host2:
        return -1
    return next((i for i, (x, y) in enumerate(zip(path, path2)) if x != y), min(len(path), len(path2)))


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of each page and its length in code points.

    Pages are sorted by host and path, and each is compared with its nearer neighbour
    there: the lines that both hold, in a longest common subsequence, are the site's, the
    others its own. The text is its own lines or, if it marks articles, all of those that
    hold such lines. NULL or empty html gives an empty text; on a page without a URL or
    without a neighbour on its host all lines are its own.
    """
    ship_package(pages.sparkSession)
    url = F.coalesce(F.col(url_col), F.lit(""))
    place = F.regexp_replace(F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://", ""), r"[?#].*", "")
    rows = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"),
        F.concat_ws(" ", F.lower(F.substring_index(place, "/", 1)), place, F.col(id_col).cast("string")).alias("place"))
    kind = rows.schema["page_id"].dataType.simpleString()

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [page_blocks(html) for html in batch["html"]]
            out = batch.drop(columns="html")
            out["articles"] = [articles for articles, _ in found]
            out["lines"] = [lines for _, lines in found]
            yield out

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def text(before, page, after) -> str:
            near = [(_closeness(page.url, p.url), p) for p in (before, after) if page.url and p is not None and p.part == page.part and p.url]
            closest, other = max(near, key=lambda n: n[0], default=(-1, None))
            lines = list(page.lines)
            return " ".join(main_lines(list(page.articles), lines, own_lines(lines, [] if closest < 0 else list(other.lines))))

        before, page = None, None
        for batch in batches:
            out = []
            for after in batch.itertuples(index=False):
                if page is not None and not page.guest:
                    out.append((page.page_id, page.url, text(before, page, after)))
                before, page = page, after
            yield pd.DataFrame(out, columns=["page_id", "url", "text"])
        if page is not None and not page.guest:
            yield pd.DataFrame([(page.page_id, page.url, text(before, page, None))], columns=["page_id", "url", "text"])

    near = with_neighbours(rows, "place").mapInPandas(
        parse, f"page_id {kind}, url string, place string, part int, guest int, articles array<int>, lines array<string>")
    return (dealt(near).sortWithinPartitions("part", "guest", "place")
            .mapInPandas(compare, f"page_id {kind}, url string, text string")
            .withColumn("n_chars", F.char_length("text").cast("long")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(read_table(spark, tables_dir, "pages"))
