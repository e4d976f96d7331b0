"""Main text of web pages by nearest-URL page differencing.

Markup is cut into text lines, one per block element. Menus, headers, footers, sidebars,
forms, adverts, notices, comments and code go by element or by a class, id or role that names
nothing else (`sidebar`, not `has-sidebar`). An article within an element so named stays,
unless another article stands outside such elements.

Every page is compared with its neighbours in the order of host and path: lines are aligned
by longest common subsequence, and those it shares with a neighbour are the site's template
and are deleted. If the page marks its article (`article`, `main`), the lines in it are the
text, also when other pages repeat them.

Pages of a host with equal lines are compared as one, at their smallest path, and get the
same text. Pages are sorted by ranges of (host, path), so a large host spreads over many
tasks; the ends of neighbouring ranges are compared afterwards. Null html gives an empty
text, a null url has an empty host. Other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from effortlens.llm.words import read, stored

#: A comment, an element whose content is no markup, or a tag; each may be cut off by the end.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*?)(?:>|\Z)", re.I | re.S)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data dfn em font i img kbd mark q s samp small span strong sub sup time u var wbr".split())
#: Elements that end where the next one of their kind starts.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())
ARTICLE = frozenset(("article", "main"))
OUTSIDE = frozenset("head nav footer aside form button select dialog menu".split())
#: Elements that hold the text whatever their class, id or role.
UNLABELLED = ARTICLE | {"html", "body"}
#: Names of a part beside the text, alone or joined as in cookie-banner.
NAME = ("(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|complementary|consent|cookies?|disqus|footer|menu|modal|nav[a-z]*|"
        "newsletter|notice|popup|promo[a-z]*|related|share|sidebar|social|sponsor[a-z]*|subscribe|toolbar)")
NAMES = f"{NAME}(?:[-_]+{NAME})*"
#: A class, id or role with such a name as a whole token.
LABEL = re.compile(
    rf"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"(?:[^"]*\s)?{NAMES}(?:\s[^"]*)?"|'(?:[^']*\s)?{NAMES}(?:\s[^']*)?'|{NAMES}(?=[\s/]|\Z))""", re.I)
#: Why an element's text is left out: its label, which an article within it overrides, or its kind.
BY_LABEL, BY_KIND = 1, 2


def lines(html: str) -> list[tuple[bool, str]]:
    """The page's text lines, each with whether a marked article holds it."""
    found: list[tuple[str, bool, str]] = []
    text: list[str] = []
    stack: list[tuple[str, str, bool, int]] = []  # tag, article or main around it, that within a labelled element, left out
    open_: Counter[str] = Counter()  # how many elements of each name the stack holds
    at = 0

    def state() -> tuple[str, bool, int]:
        return stack[-1][1:] if stack else ("", False, 0)

    def end_line() -> None:
        line = " ".join(unescape("".join(text)).split())
        if line:
            found.append((*state()[:2], line))
        text.clear()

    for tag in MARKUP.finditer(html):
        if not state()[2]:
            text.append(html[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            end_line()
        elif name == "br":
            text.append(" ")
        if tag[2]:
            while open_[name]:
                closed = stack.pop()[0]
                open_[closed] -= 1
                if closed == name:
                    break
        elif name not in VOID:
            if name in SELF_ENDING and stack and stack[-1][0] == name:
                open_[stack.pop()[0]] -= 1
            article, wrapped, out = state()
            labelled = name not in UNLABELLED and LABEL.search(tag[4])
            if name not in INLINE or labelled:
                if name in OUTSIDE or (name == "header" and not article):
                    out = BY_KIND
                elif name in ARTICLE:
                    article = name if article != "article" else article
                    wrapped, out = wrapped or out == BY_LABEL, out & BY_KIND
                elif labelled:
                    out = out or BY_LABEL
                stack.append((name, article, wrapped, out))
                open_[name] += 1
    if not state()[2]:
        text.append(html[at:])
    end_line()
    if any(article == "article" and not wrapped for article, wrapped, _ in found):
        found = [line for line in found if not line[1]]
    marked = any(article and not wrapped for article, wrapped, _ in found)
    return [(bool(article), line) for article, _, line in found if article or not marked]


def place(url: str | None) -> tuple[str, str]:
    """Host and path, without query, fragment, final slash and .html."""
    try:
        parts = urlsplit(url or "")
        return (parts.hostname or ""), re.sub(r"/?(\.html?)?/?$", "", parts.path)
    except ValueError:
        return "", url or ""


def _lengths(own: list, other: list) -> np.ndarray:
    """The length of the longest common subsequence of `own` and each start of `other`.

    One bit stands for each line of `other`, so a line of `own` is compared with all at once.
    """
    places: dict = {}
    for j, line in enumerate(other):
        places.setdefault(line, []).append(j)
    where = {}
    for line, at in places.items():
        bits = np.zeros(len(other), np.uint8)
        bits[at] = 1
        where[line] = int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")
    every = (1 << len(other)) - 1
    flat = every
    for line in own:
        hit = flat & where.get(line, 0)
        flat = (flat + hit | flat - hit) & every
    bits = np.frombuffer(flat.to_bytes(-(-len(other) // 8), "little"), np.uint8)
    return np.concatenate([[0], np.cumsum(1 - np.unpackbits(bits, count=len(other), bitorder="little").astype(np.int64))])


def _common(own: list, other: list) -> list[int]:
    """Positions of `own` in a longest common subsequence, found half by half."""
    start, end = 0, 0
    while start < min(len(own), len(other)) and own[start] == other[start]:
        start += 1
    while end < min(len(own), len(other)) - start and own[-1 - end] == other[-1 - end]:
        end += 1
    found = [*range(start), *range(len(own) - end, len(own))]
    own, other = own[start:len(own) - end], other[start:len(other) - end]
    if own and other:
        half = len(own) // 2
        if half:
            cut = int(np.argmax(_lengths(own[:half], other) + _lengths(own[half:][::-1], other[::-1])[::-1]))
            found += [start + i for i in _common(own[:half], other[:cut])] + [start + half + i for i in _common(own[half:], other[cut:])]
        elif own[0] in other:
            found.append(start)
    return found


def without_shared(own: list, other: list) -> set[int]:
    """Positions of the lines of `own` that its longest common subsequence with `other`
    leaves out; all of them if the pages are equal."""
    if own == other:
        return set(range(len(own)))
    # Lines that only one page has can't be shared.
    both = set(own) & set(other)
    at = [i for i, line in enumerate(own) if line in both]
    return set(range(len(own))) - {at[i] for i in _common([own[i] for i in at], [line for line in other if line in both])}


def _shared(own: list[int], *others: list[int] | None) -> list[bool]:
    """For every line of `own`, whether it is shared with one of the pages `others`."""
    kept = set(range(len(own))).intersection(*(without_shared(own, other) for other in others if other is not None))
    return [i not in kept for i in range(len(own))]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare every page of a sorted range with those before and after it."""
    schema = pa.schema({"host": pa.string(), "path": pa.string(), "page": pa.string(), "shared": pa.list_(pa.bool_()),
                        "first": pa.bool_(), "last": pa.bool_(), "line": pa.list_(pa.int64())})

    def compared(before: dict | None, page: dict, after: dict | None) -> dict:
        near = (other["line"] for other in (before, after) if other and other["host"] == page["host"])
        return page | {"shared": _shared(page["line"], *near), "first": not before, "last": not after,
                       "line": None if before and after else page["line"]}

    before = now = None
    for batch in batches:
        done = []
        for after in batch.to_pylist():
            if now:
                done.append(compared(before, now, after))
            before, now = now, after
        yield pa.RecordBatch.from_pylist(done, schema)
    if now:
        yield pa.RecordBatch.from_pylist([compared(before, now, None)], schema)


def _compare_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add what the ends of ranges share with their neighbours in other ranges."""
    schema = pa.schema({"host": pa.string(), "page": pa.string(), "shared": pa.list_(pa.bool_())})
    for batch in batches:
        yield pa.RecordBatch.from_pylist([
            {"host": end["host"], "page": end["page"],
             "shared": [a or b for a, b in zip(end["shared"], _shared(end["line"], end["before"], end["after"]))]}
            for end in batch.to_pylist()], schema)


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, len(whole), 500):
                batch = whole.slice(i, 500)
                cut = [lines(html or "") for html in batch.column(2).to_pylist()]
                host, path = zip(*map(place, batch.column(1).to_pylist()))
                yield pa.record_batch({"page_id": batch.column(0), "url": batch.column(1), "host": pa.array(host), "path": pa.array(path),
                                       "line": pa.array([[line for _, line in c] for c in cut], pa.list_(pa.string())),
                                       "marked": pa.array([[article for article, _ in c] for c in cut], pa.list_(pa.bool_()))})

    order = ("host", "path", "page")
    # Markup is cut once for the comparison and once for the text, which takes less disk than storing the lines.
    cut = pages.select(pages["page_id"].cast("long"), "url", "html").mapInArrow(
        split, "page_id long, url string, host string, path string, line array<string>, marked array<boolean>"
    ).withColumn("page", F.md5(F.array_join("line", "\n").cast("binary")))
    different = cut.groupBy("host", "page").agg(
        F.min("path").alias("path"), F.first(F.transform("line", lambda line: F.xxhash64(line))).alias("line"))
    found = stored(different.select(*order, "line").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _compare, "host string, path string, page string, shared array<boolean>, first boolean, last boolean, line array<long>"), "page-template")
    # The ends of a range meet the neighbours in the ranges beside it; there are two to a range.
    along = Window.partitionBy("host").orderBy("path", "page")
    ends = found.filter("first or last").select(
        "host", "page", "shared", "line", F.when(F.col("first"), F.lag("line").over(along)).alias("before"),
        F.when(F.col("last"), F.lead("line").over(along)).alias("after"))
    template = found.filter("not (first or last)").select("host", "page", "shared").union(
        ends.mapInArrow(_compare_ends, "host string, page string, shared array<boolean>"))
    text = F.array_join(F.filter("line", lambda line, i: F.get("marked", i) | ~F.get("shared", i)), "\n")
    return cut.join(template, ["host", "page"]).select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def run_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return main_text(read(spark, data_dir, "pages"))
