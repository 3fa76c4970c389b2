"""Main text of web pages, by page structure and by comparison with the page of the nearest URL.

Pages of one host are put in the order of their URLs' paths. Each page is
paired with the neighbour that shares the longest path with it, the text
blocks of both are aligned by their longest common subsequence, and blocks
that both hold are deleted: menus, notices and footers repeat, articles don't.
Elements that never hold main text are left out beforehand. Text that the page
itself marks as its article is never deleted for being shared, since articles
quote each other and are published under several addresses.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sensorkit.session import ensure_checkpoint_dir, ship_package

#: Elements without main text, whatever they hold.
SKIPPED = {"script", "style", "noscript", "template", "head", "nav", "header", "footer", "aside", "form", "menu",
           "button", "select", "textarea", "iframe", "svg", "canvas", "object", "dialog", "title"}
#: Elements whose name for class, id or role marks them as no main text.
SIDE = re.compile(r"(?i)(?:^|[\s_-])(ads?|advert\w*|banner|promo\w*|sponsor\w*|menu|nav\w*|breadcrumbs?|header|footer|"
                  r"side-?bar|widget|cookie\w*|consent|notice|popup|modal|newsletter|subscribe|share|social|related|"
                  r"comments?|disqus|replies|login|search|complementary|contentinfo)(?:$|[\s_-])")
#: Names that only tell how an element is set up, or that it treats of something.
SETTING = re.compile(r"(?i)^(?:has|no|with|without|is|not)[_-]|[_-](?:enabled|disabled)$|^related[_-]works?$")
#: Elements that end the block before them.
BLOCKS = {"p", "div", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "dl", "dt", "dd", "blockquote", "pre", "table",
          "tr", "td", "th", "section", "article", "main", "figure", "figcaption", "hr", "address", "details", "summary",
          "body", "html", "caption", "thead", "tbody", "tfoot", "center", "fieldset", *SKIPPED}
END_TAG = re.compile(r"</([A-Za-z][A-Za-z0-9]*)")
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
NEIGHBOURS = 64  # pages of a host, next to each other by URL, that one call compares


class _Blocks(HTMLParser):
    """Collects text blocks, with whether each lies inside an article or main element."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[bool, str]] = []
        self.part: list[str] = []
        self.open: list[tuple[str, bool, bool]] = []  # element, skipped, article
        self.ends: Counter[str] = Counter()  # end tags that are still to come

    def feed(self, data: str) -> None:
        self.ends.update(tag.lower() for tag in END_TAG.findall(data))
        super().feed(data)

    def is_side(self, tag: str, names: list[str]) -> bool:
        """Whether an element holds no main text; one that is never closed would take the rest of the page with it."""
        if tag in SKIPPED:
            return self.ends[tag] > sum(t == tag for t, *_ in self.open)
        return tag not in ("main", "body", "html") and any(SIDE.search(n) and not SETTING.search(n) for n in names)

    @property
    def skipped(self) -> bool:
        return bool(self.open) and self.open[-1][1]

    @property
    def article(self) -> bool:
        return bool(self.open) and self.open[-1][2]

    def end_block(self) -> None:
        text = " ".join("".join(self.part).split())
        self.part = []
        if text:
            self.blocks.append((self.article, text))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.part.append(" ")
        if tag in BLOCKS:
            self.end_block()
        if tag in VOID:
            return
        if tag not in BLOCKS:
            return
        if tag == "body":
            self.open.clear()  # an unclosed head ends here
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        main = tag in ("article", "main")
        side = hidden or self.is_side(tag, named.split())
        if main and not self.article:
            side = hidden or any(t in SKIPPED and skipped for t, skipped, _ in self.open)  # a wrapper named for its side bar can hold it
            self.open.append((tag, side, True))
            return
        if self.article and (tag == "header" or "header" in named.lower()):
            side = hidden  # the head of an article holds its title
        self.open.append((tag, self.skipped or side, self.article))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" or tag in BLOCKS:
            self.part.append(" ") if tag == "br" else self.end_block()

    def handle_endtag(self, tag: str) -> None:
        self.ends[tag] -= 1
        if tag in BLOCKS:
            self.end_block()
            for k in range(len(self.open) - 1, -1, -1):
                if self.open[k][0] == tag:
                    del self.open[k:]
                    break

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.part.append(data)


def text_blocks(html: str) -> list[tuple[bool, str]]:
    """``in_article, text`` for each block outside the elements that never hold main text."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def _lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` and each beginning of ``b``."""
    row = np.zeros(len(b) + 1, np.int64)
    for x in a:
        row[1:] = np.maximum.accumulate(np.where(b == x, row[:-1] + 1, row[1:]))
    return row


def shared_blocks(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which elements of ``a`` lie on a longest common subsequence with ``b``, in memory linear in both."""
    kept = np.zeros(len(a), bool)
    todo = [(0, len(a), 0, len(b))]
    while todo:
        i, m, j, n = todo.pop()
        while i < m and j < n and a[i] == b[j]:
            kept[i] = True
            i, j = i + 1, j + 1
        while i < m and j < n and a[m - 1] == b[n - 1]:
            kept[m - 1] = True
            m, n = m - 1, n - 1
        if i >= m or j >= n:
            continue
        if m - i == 1:
            kept[i] = bool((b[j:n] == a[i]).any())
            continue
        middle = (i + m) // 2
        cut = j + int((_lengths(a[i:middle], b[j:n]) + _lengths(a[middle:m][::-1], b[j:n][::-1])[::-1]).argmax())
        todo += [(i, middle, j, cut), (middle, m, cut, n)]
    return kept


def _common_start(a: str, b: str) -> int:
    n = 0
    for x, y in zip(a.split("/"), b.split("/"), strict=False):
        if x != y:
            break
        n += 1
    return n


def unshared_blocks(paths: list[str], codes: list[np.ndarray]) -> list[np.ndarray]:
    """Which blocks of each page the page of the nearest path lacks; pages are sorted by path."""
    kept = []
    for k, own in enumerate(codes):
        near = [j for j in (k - 1, k + 1) if 0 <= j < len(codes)]
        nearest = max(near, key=lambda j: _common_start(paths[k], paths[j]), default=None)
        kept.append(np.ones(len(own), bool) if nearest is None else ~shared_blocks(own, codes[nearest]))
    return kept


def main_text(html: str, unshared: list[bool]) -> str:
    """A page's main text, given which of its blocks its neighbour lacks."""
    blocks = text_blocks(html)
    # a page that marks its article holds no main text beside it
    marked = [article for article, _ in blocks]
    return "\n\n".join(t for (_, t), stays in zip(blocks, marked if any(marked) else unshared, strict=True) if stays)


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Blocks are joined by an empty line. A null html counts as empty and gives
    an empty text; pages with a null url are compared with each other. A page
    without a neighbour on its host is judged by its structure alone. Repeated
    rows each give a row.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    ship_package(pages.sparkSession)
    rows = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", "html")
    address = F.regexp_replace(F.coalesce("url", F.lit("")), "^[A-Za-z][A-Za-z0-9+.-]*://", "")

    @F.arrow_udf("array<bigint>")
    def block_codes(column: pa.Array) -> pa.Array:
        return pa.array([np.array([xxhash.xxh64_intdigest(t) for _, t in text_blocks(h.as_py() or "")], np.uint64)
                         .view(np.int64) for h in column], pa.list_(pa.int64()))

    places = rows.select("row", "page_id", F.lower(F.substring_index(address, "/", 1)).alias("host"),
                         F.regexp_replace(address, "^[^/]*/?|[?#].*$", "").alias("path"),
                         block_codes("html").alias("codes")).checkpoint()
    order = ["path", "page_id", "row"]
    # pages of a large host are numbered in ranges, so that no task sorts a whole host
    ranged = places.repartitionByRange("host", *order).withColumn("range", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("host", "range").count()
    of_host = Window.partitionBy("host")
    starts = sizes.select("host", "range", F.sum("count").over(of_host).alias("total"),
                          (F.sum("count").over(of_host.orderBy("range")) - F.col("count")).alias("start"))
    within = F.row_number().over(Window.partitionBy("host", "range").orderBy(*order)) - 1
    place = F.col("start") + F.col("within")
    # the last group takes the rest, so that no page of a larger host is alone
    last = F.greatest(F.lit(0), F.floor(F.col("total") / NEIGHBOURS) - 1)
    grouped = (ranged.withColumn("within", within).join(starts, ["host", "range"])
               .select("row", "host", "path", "codes", place.alias("place"), last.alias("last")))
    # a group also gets the page before it and the page after it, for comparison only
    group_of = [F.least(F.floor((F.col("place") + k) / NEIGHBOURS), F.col("last")) for k in (0, -1, 1)]
    grouped = (grouped.withColumn("own", group_of[0])
               .withColumn("group", F.explode(F.array_distinct(F.array(*group_of)))).where("group >= 0")
               .select("row", "host", "path", "codes", "place", "group", (F.col("group") == F.col("own")).alias("own")))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        kept = unshared_blocks(table["path"].to_pylist(), [c.values.to_numpy() for c in table["codes"]])
        return pa.table({"row": table["row"], "unshared": pa.array(kept, pa.list_(pa.bool_()))}).filter(table["own"])

    @F.arrow_udf("string")
    def text_of(column: pa.Array, unshared: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py() or "", u) for h, u in zip(column, unshared.to_pylist(), strict=True)], pa.string())

    compared = grouped.groupBy("host", "group").applyInArrow(compare, "row bigint, unshared array<boolean>")
    return (rows.join(compared, "row").select("page_id", "url", text_of("html", "unshared").alias("text"))
            .select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")))
