"""Main text of web pages: lines that a page shares with its neighbour by URL are layout."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.llm.staging import staged

#: Where a line stands: in an element of the page's layout, in none that tells, in its main part, in its article.
LAYOUT, OPEN, MAIN, ARTICLE = range(4)
_BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody tfoot thead
    tr ul""".split())
_SPACES = frozenset(("br", "td", "th", "img"))
_EMPTY = frozenset(("br", "hr", "img", "input", "link", "meta"))
#: Elements without text of the article.
_LAYOUT_TAGS = frozenset("aside button canvas datalist dialog footer form menu nav noscript object search select svg template".split())
#: Words of a class, id or role that say the same of any other element.
_LAYOUT_WORDS = frozenset("""ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog disqus footer menu modal nav navbar navigation newsletter notice popup promo related search share
    sidebar social sponsored subscribe""".split())
_WORD = re.compile("[a-z]+")
_NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.I)
#: Attributes of a tag up to its end: a quote opens a value only after an equals sign. What a page leaves open ends with the page.
_ATTRIBUTES = r"""((?:=\s*+"[^"]*+(?:"|\Z)|=\s*+'[^']*+(?:'|\Z)|[^>])*+)(?:>|\Z)"""
#: Comments, elements whose content is no markup, tags and declarations.
_MARKUP = re.compile(rf"""<!--.*?(?:-->|\Z)|<(script|style|title|textarea|iframe)\b{_ATTRIBUTES}.*?(?:</\1[^>]*+(?:>|\Z)|\Z)
    |<(/?)([a-z][^\s/>]*+){_ATTRIBUTES}|<[!?/][^>]*+(?:>|\Z)""", re.I | re.S | re.X)


class _Lines:
    """Collects the lines of a page, one for each block of text, and where each stands."""

    def __init__(self):
        self.lines: list[tuple[str, int]] = []
        self.inside: list[list] = []  # elements that change the place: tag, how many of that tag are open, place
        self.text: dict[bool, list[str]] = {False: [], True: []}  # of the block that is open; apart, what is layout in it

    @property
    def place(self) -> int:
        return self.inside[-1][2] if self.inside else OPEN

    def end_line(self, layout: bool) -> None:
        if line := " ".join("".join(self.text[layout]).split()):
            self.lines.append((line, LAYOUT if layout else self.place))
        self.text[layout] = []

    def add(self, text: str) -> None:
        if text:
            self.text[self.place == LAYOUT].append(unescape(text))

    def separate(self, tag: str) -> None:
        """A block's tag ends the line; some others stand for a space."""
        if tag in _BLOCKS:
            if self.place != LAYOUT:
                self.end_line(False)
            self.end_line(True)
        elif tag in _SPACES:
            self.add(" ")

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS and self.inside and self.inside[-1][0] == "p":
            self.end("p")
        self.separate(tag)
        for element in reversed(self.inside):
            if element[0] == tag:
                element[1] += 1
                break
        place = {"article": ARTICLE, "main": MAIN}.get(tag, OPEN)
        named = {word for value in _NAMED.findall(attributes) for word in _WORD.findall(value.lower())}
        if tag in _LAYOUT_TAGS or tag == "header" and self.place < MAIN or tag not in ("html", "body", "main") and named & _LAYOUT_WORDS:
            place = LAYOUT
        if tag not in _EMPTY and self.place != LAYOUT and (place == LAYOUT or place > self.place):
            self.inside.append([tag, 1, place])

    def end(self, tag: str) -> None:
        self.separate(tag)
        for i in range(len(self.inside) - 1, -1, -1):
            if self.inside[i][0] == tag:
                self.inside[i][1] -= 1
                if not self.inside[i][1]:
                    self.end_line(True)
                    del self.inside[i:]
                break


def page_lines(html: str | None) -> list[tuple[str, int]]:
    """Lines of a page in order, each with its place: character references decoded, white space as single spaces."""
    page, html, at = _Lines(), html or "", 0
    for markup in _MARKUP.finditer(html):
        page.add(html[at:markup.start()])
        at = markup.end()
        if markup[4]:
            tag = markup[4].lower()
            page.end(tag) if markup[3] else page.start(tag, markup[5])
    page.add(html[at:])
    page.end_line(False)
    page.end_line(True)
    return page.lines


def _common_lengths(one: list[int], other: list[int]) -> np.ndarray:
    """Length of the longest common subsequence of ``one`` with each prefix of ``other``, the empty one first.

    One bit of a long integer stands for each element of ``other``; a cleared bit marks where the length grows.
    """
    places: dict[int, list[int]] = {}
    for i, line in enumerate(other):
        places.setdefault(line, []).append(i)
    row = full = (1 << len(other)) - 1
    for line in one:
        if line in places:
            marks = np.zeros(len(other) + 1, dtype=np.uint8)
            marks[places[line]] = 1
            met = row & int.from_bytes(np.packbits(marks, bitorder="little").tobytes(), "little")
            row = (row + met | row - met) & full
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(other) // 8 + 1, "little"), dtype=np.uint8), bitorder="little")[:len(other)]
    return np.concatenate([[0], np.cumsum(1 - bits.astype(np.int64))])


def shared_places(one: list[int], other: list[int]) -> list[int]:
    """Places in ``one`` that a longest common subsequence with ``other`` aligns; memory grows with the lines, not their product."""
    both = set(one) & set(other)
    at = [i for i, line in enumerate(one) if line in both]
    found, open_ = [], [(0, [one[i] for i in at], [line for line in other if line in both])]
    while open_:
        start, a, b = open_.pop()
        same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        found += range(start, start + same)
        start, a, b = start + same, a[same:], b[same:]
        if len(a) == 1:
            found += [start] if a[0] in b else []
        elif a and b:
            half = len(a) // 2
            cut = int((_common_lengths(a[:half], b) + _common_lengths(a[half:][::-1], b[::-1])[::-1]).argmax())
            open_ += [(start, a[:half], b[:cut]), (start + half, a[half:], b[cut:])]
    return [at[i] for i in sorted(found)]


def _near_pages(pages: DataFrame) -> DataFrame:
    """``page, lines, near``: every page with the lines of the one that is nearest by URL path on its host.

    Pages are sorted by host and path over all tasks, so that a host of any size spreads. The nearest page is the one
    before or after that shares the longer start of the path, the one before if equal; pages with the same lines are passed over.
    """
    row = F.struct("host", "path", "page", "lines")
    sorted_ = staged(pages.orderBy("host", "path", "page").select(row.alias("row"), F.spark_partition_id().alias("part")), "pages-by-url")
    # one row for each part of the sort: its ends also visit the parts beside it
    ends = sorted_.groupBy("part").agg(F.min("row").alias("first"), F.max("row").alias("last"))
    order = Window.orderBy("part")
    ends = ends.select("first", "last", F.lag("part").over(order).alias("before"), F.lead("part").over(order).alias("after"))
    guests = ends.select(F.col("first").alias("row"), F.col("before").alias("part")).unionAll(ends.select("last", "after")).where("part is not null")
    beside = Window.partitionBy("part").orderBy("row.host", "row.path", "row.page")
    both = sorted_.withColumn("own", F.lit(True)).unionAll(guests.withColumn("own", F.lit(False))).select(
        "row", "own", F.lag("row").over(beside).alias("before"), F.lead("row").over(beside).alias("after")).where("own")

    def common(other: str) -> Column:
        """Length of the common start of both paths; none if the other page is of another host or a copy."""
        fits = (F.col(f"{other}.host") == F.col("row.host")) & (F.col(f"{other}.lines") != F.col("row.lines"))
        one, two = F.split("row.path", ""), F.split(f"{other}.path", "")
        differ = F.array_position(F.transform(F.arrays_zip(one.alias("a"), two.alias("b")), lambda c: ~c["a"].eqNullSafe(c["b"])), True)
        return F.when(fits, F.when(differ == 0, F.size(one) + 1).otherwise(differ))

    near = F.when(F.coalesce(common("before"), F.lit(0)) >= F.coalesce(common("after"), F.lit(0)), F.when(common("before").isNotNull(), F.col("before.lines")))
    return both.select("row.page", "row.lines", near.otherwise(F.col("after.lines")).alias("near"))


def shared_lines(pages: DataFrame) -> DataFrame:
    """``page, shared``: numbers of the lines that a page shares with its neighbour, for pages that share any.

    ``pages`` has ``page``, a value that names a page, ``host``, ``path`` and ``lines``, a hash of each line.
    """
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared_places(a.tolist(), b.tolist()) for a, b in zip(batch["lines"], batch["near"])]
            yield pd.DataFrame({"p": batch["p"], "q": batch["q"], "shared": found})

    near = _near_pages(pages).where("near is not null").select("page.p", "page.q", "lines", "near")
    return near.mapInPandas(align, "p long, q long, shared array<int>").where(F.size("shared") > 0)


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of every page, its lines joined by line feeds.

    Lines that a page shares with the nearest page on its host are deleted. The
    page's own markup then settles what comparing can't: lines of an element
    marked as article (or else as main part) belong to the text also where
    another page repeats them, and lines of menus, footers, adverts and other
    elements of the layout don't even where no page repeats them. If a page
    marks its article, nothing beside it is text.

    Null and empty pages give an empty text. Pages without a host in their URL,
    or alone on it, have no neighbour. Repeated rows are each returned.
    """
    def split(htmls: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in htmls:
            lines = [page_lines(html) for html in batch]
            yield pd.DataFrame({"line": [[text for text, _ in page] for page in lines], "place": [[place for _, place in page] for page in lines]})

    host, path = (F.regexp_extract("url", r"^[^:/?#]+://([^/?#]*)([^?#]*)", group) for group in (1, 2))
    lined = pages.select("page_id", "url", F.lower(host).alias("host"), path.alias("path"),
                         F.pandas_udf(split, "line array<string>, place array<int>")("html").alias("lines"))
    named = ["host", "path", "lines.line"]
    lined = lined.withColumn("page", F.struct(F.xxhash64(*named).alias("p"), F.xxhash64(F.lit(1), *named).alias("q")))  # two hashes name a page
    hashed = lined.where((F.col("host") != "") & (F.size("lines.line") > 0)).select(
        "page", "host", "path", F.transform("lines.line", lambda x: F.xxhash64(x)).alias("lines"))
    shared = staged(shared_lines(staged(hashed.dropDuplicates(["page"]), "page-lines")), "shared-lines")
    # pages and not only their matches are shuffled at every size: how many lines are shared depends on the site
    found = lined.join(shared.hint("shuffle_hash"), (F.col("page.p") == F.col("p")) & (F.col("page.q") == F.col("q")), "left")
    marked = F.greatest(F.array_max("lines.place"), F.lit(OPEN))

    def stays(line: Column, i: Column) -> Column:
        return (line["place"] == marked) & ((line["place"] > OPEN) | ~F.coalesce(F.array_contains("shared", i), F.lit(False)))

    kept = F.filter(F.arrays_zip("lines.line", "lines.place"), stays)
    return found.select("page_id", "url", F.array_join(F.transform(kept, lambda x: x["line"]), "\n").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
