"""Main text of web pages: by markup where it names the article, by page differencing where it does not.

Markup is read into lines, one for each block element, without menus,
headers, footers, adverts, forms, comments and the like. If the page has an
<article> or <main> element, its lines are the text. Otherwise the page is
compared with the page of the same host whose URL path is nearest: lines that
both have in the same order belong to the site's template and are deleted.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicgrid.llm.arrays import over_chunks
from topicgrid.llm.host_reputation import split_url

#: Elements that begin and end a line.
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
                   "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table "
                   "tbody td tfoot th thead title tr ul".split())
#: Elements that never hold main text; a header counts only outside the article, where it is the page's.
DROPPED = frozenset("aside button dialog footer form iframe menu nav noscript script select style svg template textarea title".split())
#: Whole class names and ids that mark such content on other elements.
DROPPED_NAMES = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                          "disclaimer footer menu modal nav navbar navigation newsletter notice popup promo related share sidebar "
                          "social sponsor sponsored subscribe widget".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SPACE = re.compile("[ \t-\r]+")


class _Lines(HTMLParser):
    """Collects (line, level): level 2 inside <article>, 1 inside <main>, 0 elsewhere."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int]] = []
        self.parts: list[str] = []
        self.open = {"article": 0, "main": 0}
        self.dropped, self.depth = "", 0
        self.found = self.named = False  # an article was found; the dropped element is so for its name only

    def end_line(self) -> None:
        line = _SPACE.sub(" ", "".join(self.parts)).strip(" ")
        self.parts = []
        if line:
            self.lines.append((line, 2 if self.open["article"] else 1 if self.open["main"] else 0))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.dropped in ("p", "li") and (tag in BLOCKS if self.dropped == "p" else tag == "li"):
            self.dropped = ""  # these end where the next one begins
        if tag == "article" and self.named and not self.found:
            self.dropped = ""  # whatever it is called, it holds the article
        if self.dropped:
            self.depth += tag == self.dropped
            return
        if tag in BLOCKS:
            self.end_line()
        elif tag == "br":
            self.parts.append(" ")
        names = {n for k, v in attrs if k in ("class", "id") and v for n in v.lower().split()}
        element = tag in DROPPED or tag == "header" and not self.open["article"]
        # the first article is the page's own; later ones may be comments or teasers
        named = bool(names & DROPPED_NAMES) and (tag != "article" or self.found)
        if tag not in VOID and tag not in ("html", "body", "main") and (element or named):
            self.dropped, self.depth, self.named = tag, 1, not element
        elif tag in self.open:
            self.open[tag] += 1
            self.found |= tag == "article"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if self.dropped:
            self.depth -= tag == self.dropped
            self.dropped = self.dropped if self.depth else ""
            return
        if tag in BLOCKS:
            self.end_line()
        if tag in self.open:
            self.open[tag] = max(self.open[tag] - 1, 0)

    def handle_data(self, data: str) -> None:
        if not self.dropped:
            self.parts.append(data)


def page_lines(html: str | None) -> tuple[list[str], bool]:
    """The page's lines, and whether its markup names the article, in which case they are the article's."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    level = max((at for _, at in parser.lines), default=0)
    return [line for line, at in parser.lines if at == level], level > 0


def without_shared(lines: list[str], other: list[str]) -> list[str]:
    """`lines` without their longest common subsequence with `other`; a page that shares every line is a copy and stays."""
    common = set(lines) & set(other)
    at = [i for i, line in enumerate(lines) if line in common]
    there = [line for line in other if line in common]
    codes = {line: k for k, line in enumerate(common)}
    ours, theirs = ([codes[x] for x in part] for part in ([lines[i] for i in at], there))
    lengths = np.zeros((len(ours) + 1, len(theirs) + 1), np.int32)
    for i, code in enumerate(ours):
        lengths[i + 1, 1:] = np.maximum.accumulate(np.maximum(lengths[i, 1:], lengths[i, :-1] + (np.asarray(theirs) == code)))
    shared, i, j = set(), len(ours), len(theirs)
    while i and j:
        if lengths[i, j] == lengths[i - 1, j]:
            i -= 1
        elif lengths[i, j] == lengths[i, j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            shared.add(at[i])
    return [line for i, line in enumerate(lines) if i not in shared] if len(shared) < len(lines) else lines


def _difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages in order of host and path; each undecided one is compared with the nearer of its neighbours."""
    def settle(before: dict | None, page: dict, after: dict | None) -> str:
        if page["decided"]:
            return page["text"]
        near = [n for n in (before, after) if n and n["host"] == page["host"]]
        if not near:
            return page["text"]
        best = max(near, key=lambda n: len(os.path.commonprefix([n["path"], page["path"]])))
        return "\n".join(without_shared(page["text"].split("\n"), best["text"].split("\n")))

    def emit(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                                          names=["page_id", "url", "text"])

    before = page = None
    rows: list[tuple] = []
    size = 0
    for batch in batches:
        kinds = [batch.schema.field("page_id").type, pa.string(), pa.string()]
        for k in range(batch.num_rows):
            after = {c: batch.column(c)[k].as_py() for c in batch.schema.names}
            if page:
                rows.append((page["page_id"], page["url"], settle(before, page, after)))
                size += len(rows[-1][2])
            before, page = page, after
            if size > 1 << 22:
                yield emit(rows)
                rows, size = [], 0
    if page:
        yield emit([*rows, (page["page_id"], page["url"], settle(before, page, None))])


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page; lines are joined by a line feed, and no text is an empty one.

    White space inside a line becomes one space. Pages without a host are
    each other's neighbours.
    """
    def read(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = [page_lines(html.as_py()) for html in batch.column("html")]
        return pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("page_id", "url", "host", "path")), pa.array(["\n".join(lines) for lines, _ in made], pa.string()),
             pa.array([decided for _, decided in made], pa.bool_())], names=["page_id", "url", "host", "path", "text", "decided"])

    kind = pages.schema["page_id"].dataType.simpleString()
    host, path = split_url()
    lines = pages.select("page_id", "url", host.alias("host"), path.alias("path"), "html").mapInArrow(
        over_chunks(read, "html"), f"page_id {kind}, url string, host string, path string, text string, decided boolean")
    # ranges of the order by host and path: a host with most of the pages spreads over many tasks
    return (lines.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
            .mapInArrow(_difference, f"page_id {kind}, url string, text string").withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
