"""Main text of web pages, by markup and by what a host's pages repeat.

Text in an article or main element is kept, and menus, footers, adverts and the like are
dropped, by their markup. Other text is kept if most of its words are not part of a repeated
run: `RUN` words in a row that another page of the host holds too. The suffixes of all pages of
a host are dealt out by a hash of their first `RUN` words, so equal ones meet however many pages
the host has. Only runs that a single page holds go back to their page; all others are repeated.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyroom.llm.common import packed, stored, with_result
from tallyroom.llm.texthash import Substrings

RUN = 8
#: Hosts up to this number are sent to every executor.
BROADCAST_HOSTS = 1_000_000

MAIN = {"article", "main"}
DROPPED = {"aside", "button", "dialog", "fieldset", "footer", "form", "head", "iframe", "menu", "nav", "noscript", "script",
           "select", "style", "svg", "template", "textarea", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q",
          "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that may stand in a head; any other one closes it.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
#: Elements whose start closes an open paragraph.
CLOSES_P = {"address", "article", "aside", "blockquote", "center", "details", "dialog", "div", "dl", "fieldset", "figcaption", "figure",
            "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section",
            "table", "ul"}
#: Elements whose start closes an open one of these, inside the same list or table.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}}
LISTS = {"dl", "menu", "ol", "table", "ul"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BESIDE = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|menu|nav\w*|newsletter|notice"
           r"|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)")
#: Names, in a class, id or role, of something beside the text: such a word alone, first or last. Names
#: like has-sidebar or content-sidebar-wrap belong to what the text is in, too.
BESIDE = re.compile(rf"{_BESIDE}(?![a-z]).*|(?!(?:has|with|without|no)[-_]).*(?<![a-z]){_BESIDE}[^a-z]*", re.I)
ONLY_BESIDE = re.compile(_BESIDE, re.I)
COMMENTS = re.compile(r"(reader[-_]?)?comments?([-_]?(area|container|list|section|thread|wrap|wrapper))?|disqus.*", re.I)

#: Why an element's text is dropped. An article or main element inside ends a drop BY_NAME: wrappers of
#: the whole page have names like nav-fixed. Only main ends the drop of what is plainly NAMED sidebar,
#: related or comments, as these hold articles of their own. Inside an article names count for good.
NOT, BY_NAME, NAMED, FOR_GOOD = range(4)

Block = tuple[bool, str]  # inside an article, text


class _Blocks(HTMLParser):
    """Collects the blocks of text that the markup doesn't exclude."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # tag, inside an article, dropped
        self.blocks: list[Block] = []
        self.text: list[str] = []

    def _state(self) -> tuple[bool, int]:
        return self.open[-1][1:] if self.open else (False, NOT)

    def _close_implied(self, tag: str) -> None:
        """Close what the start of `tag` ends without an end tag."""
        tags = [name for name, *_ in self.open]
        if "head" in tags and tag not in IN_HEAD:
            del self.open[tags.index("head"):]
            return
        for at in range(len(tags) - 1, -1, -1):
            if tags[at] in CLOSES.get(tag, ()) or (tags[at] == "p" and tag in CLOSES_P):
                del self.open[at:]
                return
            if tags[at] in LISTS or (tag in CLOSES_P and tags[at] not in INLINE):
                return

    def _drop(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        main, dropped = self._state()
        if dropped == FOR_GOOD or tag in DROPPED or (tag == "header" and not main):
            return FOR_GOOD
        if tag == "main" or (tag == "article" and dropped == BY_NAME):
            return NOT
        if dropped or tag in {"html", "body", "article"}:
            return dropped
        # an id of a heading, or of an article's section, names its subject
        named = [name for k, v in attrs if k in ("class", "id", "role") for name in (v or "").split()
                 if k != "id" or not (tag in HEADINGS or (main and tag == "section" and not COMMENTS.fullmatch(name)))]
        if not any(BESIDE.fullmatch(name) for name in named):
            return NOT
        if any(outer == "article" for outer, *_ in self.open):
            return FOR_GOOD
        return NAMED if any(ONLY_BESIDE.fullmatch(name) or COMMENTS.fullmatch(name) for name in named) else BY_NAME

    def end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.blocks.append((self._state()[0], text))
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        self._close_implied(tag)
        if tag not in VOID:
            self.open.append((tag, self._state()[0] or tag in MAIN, self._drop(tag, attrs)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if at is not None:
            del self.open[at:]

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.open.pop()
        if not self._state()[1]:
            self.text.append(data)


def blocks(html: str | None) -> list[Block]:
    """The page's blocks of text in order, without those that the markup excludes."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


def is_marked(page: list[Block]) -> bool:
    """Whether markup alone tells the page's main text."""
    return any(main for main, _ in page)


def run_hashes(page: list[Block]) -> np.ndarray:
    """A hash of every `RUN` words in a row, in order of their first words."""
    data = np.frombuffer(" ".join(text for _, text in page).encode(), np.uint8)
    gaps = np.flatnonzero(data == ord(" "))
    start, end = np.append(0, gaps + 1), np.append(gaps, len(data))
    return Substrings(data).hashes(start[:1 - RUN], end[RUN - 1:]).view(np.int64)


def main_text(page: list[Block], own: list[int] | None) -> str:
    """The page's main text; `own` are the hashes of the runs that no other page of its host holds."""
    if is_marked(page):
        return " ".join(text for main, text in page if main)
    length = [len(text.split(" ")) for _, text in page]
    start = np.flatnonzero(~np.isin(run_hashes(page), np.array(own or [], np.int64)))
    edges = np.zeros(sum(length) + 1, int)
    edges[start] += 1
    edges[start + RUN] -= 1
    repeated = np.append(0, np.cumsum(np.cumsum(edges) > 0))  # repeated words before each word
    ends = np.cumsum([0, *length])
    return " ".join(text for (_, text), a, b in zip(page, ends, ends[1:]) if 2 * (repeated[b] - repeated[a]) < b - a)


def own_runs(pages: DataFrame) -> DataFrame:
    """Per `place` of a page without marked text: `own`, its runs that no other text of the host holds.

    `pages` has host, place and html. Copies of a whole page are one text, so they don't make each
    other's runs repeated.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [blocks(html) for html in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["host"], batch["place"], pa.array(map(is_marked, found), pa.bool_()),
                 pa.array([" ".join(text for _, text in page) for page in found], pa.string())], ["host", "place", "marked", "words"])

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.slice(at, 100)
                found = [np.unique(run_hashes([(False, words)])) for words in part["words"].to_pylist()]
                page = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
                yield pa.RecordBatch.from_arrays([*(part[c].take(page) for c in ("host", "text", "marked")), pa.array(np.concatenate(found))],
                                                 ["host", "text", "marked", "run"])

    texts = stored(pages.select("host", "place", "html").mapInArrow(read, "host long, place long, marked boolean, words string")
                   .withColumn("text", F.xxhash64("host", "words")))
    plain = texts.where("NOT marked AND words <> ''")
    hosts = plain.select("host").distinct()
    if hosts.count() <= BROADCAST_HOSTS:
        hosts = F.broadcast(hosts)
    held = (texts.join(hosts, "host", "left_semi").select("host", "text", "marked", "words")
            .mapInArrow(runs, "host long, text long, marked boolean, run long").groupBy("host", "run")
            .agg(F.min("text").alias("text"), F.max("text").alias("last"), F.min("marked").alias("marked")))
    own = held.where("text = last AND NOT marked").groupBy("text").agg(F.collect_list("run").alias("own"))
    return plain.select("place", "text").distinct().join(own, "text").select("place", "own")


def extract_main_text(pages: DataFrame, *, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """`pages` with `text`, the main text of `html`; '' where there is none.

    Pages without a URL are grouped as one host. Copies of a page have the same text. A column of `pages` named text is replaced.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^[^/]*//([^/:?#]*)", 1), F.lit("")))
    place = F.xxhash64(page_id, url, html).alias("place")
    own = stored(own_runs(pages.select(F.xxhash64(host).alias("host"), place, F.col(html).alias("html"))))
    rows = pages.select(packed(pages).alias("row"), F.col(html).alias("html"), place).join(own, "place", "left").select("row", "html", "own")

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(blocks(page), own) for page, own in zip(batch["html"].to_pylist(), batch["own"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.string())], ["row", "text"])

    rows = rows.mapInArrow(extract, f"row {rows.schema['row'].dataType.simpleString()}, text string")
    return with_result(rows, pages, "row", text=F.col("text"))
