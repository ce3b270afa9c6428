"""Main text of web pages by comparison with the nearest page of the same host.

Pages of a host share their frame: menus, notices, footers. Sorted by URL path,
neighbouring pages are aligned line by line, and what both have in common
outside their articles is deleted. Elements that name their purpose (articles,
menus, forms, adverts) are taken at their word after that.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.context import new_run_folder
from tillroll.operators.derive import assign_surrogate_keys

# Inside an article; of unknown purpose; named as something else; in a form, which may hold the whole page.
ARTICLE, OPEN, FRAME, FORM = range(4)

BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody tfoot
thead tr ul caption""".split())
#: Never text, whatever surrounds them.
UNSEEN = frozenset("head script style template noscript svg iframe object canvas audio video".split())
#: What may stand in a head; anything else ends one that isn't closed.
HEAD_PARTS = frozenset("title meta link base style script noscript template".split())
FRAME_TAGS = frozenset("nav aside footer menu dialog button select textarea".split())
#: Words in a class, id or role that name a part other than the article.
FRAME_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
complementary consent contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice
notices pagination popup promo promotion related share sharing sidebar signup social sponsor sponsored subscribe
toolbar widget""".split())
#: Elements of text, whose classes are often made of several words; only a whole name counts.
TEXT_TAGS = frozenset("article main p h1 h2 h3 h4 h5 h6 li blockquote pre figure span a b i em strong".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_NAME = re.compile(r"[a-z]+|[A-Z][a-z]*")


def _named_as_frame(tag: str, attrs: list) -> bool:
    """True if a class, id or role tells that the element isn't part of an article.

    The id of a text element is a place to link to and tells nothing."""
    for key, value in attrs:
        if value and (key in ("class", "role") or key == "id" and tag not in TEXT_TAGS):
            whole = tag in TEXT_TAGS or key == "id" and tag == "section"
            names = value.lower().split() if whole else map(str.lower, _NAME.findall(value))
            if not FRAME_NAMES.isdisjoint(names):
                return True
    return False


class _Lines(HTMLParser):
    """Collects the text blocks of a page, each with the kind of its place."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int]] = []
        self._text: list[str] = []
        self._open: list[tuple[str, int]] = []  # elements around this place and the kind each gives
        self._unseen = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text.clear()
        if text:
            self.lines.append((text, self._open[-1][1] if self._open else OPEN))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            if tag == "hr":
                self._end_line()
            elif tag == "br":
                self._text.append(" ")
            return
        if self._unseen and tag not in HEAD_PARTS and any(name == "head" for name, _ in self._open):
            self.handle_endtag("head")
        if tag in UNSEEN:
            self._unseen += 1
        elif tag in BLOCKS:
            self._end_line()
            if self._open and self._open[-1][0] == "p":  # a paragraph ends where the next block begins
                self._open.pop()
        elif tag in ("td", "th"):
            self._text.append(" ")
        around = self._open[-1][1] if self._open else OPEN
        if tag in ("html", "body"):  # their names tell what the page has somewhere
            kind = around
        elif around == FRAME or tag in FRAME_TAGS or tag == "header" and around != ARTICLE or _named_as_frame(tag, attrs):
            kind = FRAME
        elif tag in ("article", "main"):
            kind = ARTICLE
        else:
            kind = FORM if tag == "form" else around
        if tag in BLOCKS or tag in UNSEEN or kind != around:
            if kind != around:
                self._end_line_as(around)
            self._open.append((tag, kind))

    def _end_line_as(self, kind: int) -> None:
        """End the line before an element that isn't part of it."""
        self._open.append(("", kind))
        self._end_line()
        self._open.pop()

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] == tag:
                if tag in BLOCKS or self._open[i][1] != (self._open[i - 1][1] if i else OPEN):
                    self._end_line()
                self._unseen -= sum(name in UNSEEN for name, _ in self._open[i:])
                del self._open[i:]
                return
        if tag in BLOCKS:
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._text.append(data)

    def close(self) -> None:
        super().close()
        self._end_line()


def page_lines(html: str | None) -> list[tuple[str, int]]:
    """Text blocks of a page in order, with white space reduced to single spaces."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    return parser.lines


def common_lines(a: Sequence[int], b: Sequence[int]) -> list[int]:
    """Places in ``a`` of a longest common subsequence with ``b``.

    Row i of the usual table is one integer: a bit is clear where the length
    grows from one column to the next."""
    ones = (1 << len(b)) - 1
    places: dict[int, int] = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    rows, row = [], ones
    for line in a:
        hit = row & places.get(line, 0)
        row = (row + hit | row - hit) & ones
        rows.append(row)
    found, i, j = [], len(a), len(b)
    while i and j:
        if rows[i - 1] >> j - 1 & 1:
            j -= 1
            continue
        i -= 1
        if not i or rows[i - 1] >> j - 1 & 1:
            found.append(i)
            j -= 1
    return found[::-1]


def _alike(a: str, b: str) -> int:
    """Number of leading path steps that two URL paths share."""
    shared = 0
    for x, y in zip(a.split("/"), b.split("/")):
        if x != y:
            break
        shared += 1
    return shared


def frame_lines(pages: DataFrame) -> DataFrame:
    """Per page (column ``row``), the places of its lines outside articles that
    the nearest page of its host has as well; pages without any are left out.

    The nearest page is the one before or after it in order of host and path
    that shares more of the path. If one of the two has no line of its own, they
    are copies of one page, not two pages in one frame, and keep their lines."""
    spark = pages.sparkSession
    folder = new_run_folder(spark, "page-lines")

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, hashes = [], []
            for html in batch.column(3):
                lines = [(i, text) for i, (text, kind) in enumerate(page_lines(html.as_py())) if kind != ARTICLE]
                places.append([i for i, _ in lines])
                hashes.append([xxhash.xxh3_64_intdigest(text) >> 1 for _, text in lines])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(places, pa.list_(pa.int32())), pa.array(hashes, pa.list_(pa.int64()))],
                ["row", "host", "path", "places", "hashes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, deleted = [], []
            for page in batch.to_pylist():
                near = [x for x in (page["before"], page["after"]) if x and x["host"] == page["host"]]
                if not near:
                    continue
                other = max(near, key=lambda x: _alike(page["path"], x["path"]))
                shared = common_lines(page["hashes"], other["hashes"])
                if 0 < len(shared) < min(len(page["hashes"]), len(other["hashes"])):
                    rows.append(page["row"])
                    deleted.append([page["places"][i] for i in shared])
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(deleted, pa.list_(pa.int32()))],
                                             ["row", "deleted"])

    host = F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit(""))
    path = F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*(.*)$", 1), F.lit(""))
    (pages.select("row", F.lower(host).alias("host"), path.alias("path"), "html").mapInArrow(
        outline, "row long, host string, path string, places array<int>, hashes array<long>")
     .write.parquet(f"{folder}/lines"))
    lines = spark.read.parquet(f"{folder}/lines").filter(F.col("host") != "")
    numbered = assign_surrogate_keys(lines, ["host", "path", "row"], "number")
    page = F.struct("host", "path", "hashes")
    before = numbered.select((F.col("number") + 1).alias("number"), page.alias("before"))
    after = numbered.select((F.col("number") - 1).alias("number"), page.alias("after"))
    (numbered.join(before, "number", "left").join(after, "number", "left").drop("number")
     .mapInArrow(compare, "row long, deleted array<int>").dropDuplicates(["row"]).write.parquet(f"{folder}/deleted"))
    return spark.read.parquet(f"{folder}/deleted")


def main_text(pages: DataFrame) -> DataFrame:
    """Main text of each page (page_id, url, html), its blocks two newlines apart.

    If a page has articles, they are its text; else all blocks are that neither
    stand in the host's frame nor in an element of another purpose, or, if the
    whole page is a form, those in it. A missing page or one without such blocks
    has an empty text. Pages without a host are not compared with others. A page
    that is there twice has its text twice; whole pages are read, however long."""
    pages = pages.select("page_id", "url", "html", F.xxhash64("page_id", "url", "html").alias("row"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, deleted in zip(batch.column(2), batch.column(3).to_pylist()):
                gone = set(deleted or ())
                lines = [line for i, line in enumerate(page_lines(html.as_py())) if i not in gone]
                kinds = {kind for _, kind in lines}
                wanted = next((kind for kind in (ARTICLE, OPEN, FORM) if kind in kinds), OPEN)
                texts.append("\n\n".join(text for text, kind in lines if kind == wanted))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    return pages.join(frame_lines(pages), "row", "left").select("page_id", "url", "html", "deleted").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
