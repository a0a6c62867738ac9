"""Main text of web pages, by their difference from the nearest page of the same site.

Pages are sorted by host and address, so that each stands next to the pages whose addresses are
most like its own. Text lines are aligned with those of the nearest such page by their longest common
subsequence, and lines that both have are template text and go. Copies of a page under other
addresses say nothing about its template and are passed over. Markup decides where it is
explicit: menus, forms, adverts and the like always go, and lines within an `article` or `main`
element stay even if another page repeats them.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from html import unescape
from itertools import chain, islice
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from paintflow.llm.common import stored

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|template|noscript|iframe|svg|select|object|audio|video)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[/!?a-z][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
#: Elements within a line; all others begin a new one.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
CONTENT = frozenset(["article", "main"])
#: Elements that never hold main text.
CHROME = frozenset("nav footer aside form button menu dialog head".split())
ROLES = frozenset("navigation banner complementary contentinfo search dialog alert form menu menubar toolbar".split())
#: Words that mark an element as no main text if they begin or end one of its class names or its id.
CHROME_WORD = (
    "ad|ads|advert|advertisement|adverts|banner|breadcrumb|breadcrumbs|comment|comments|consent|cookie|cookies|disqus|footer|gdpr|masthead|menu|modal|nav|navbar|"
    "navigation|newsletter|notice|pagination|popup|promo|related|share|sharing|sidebar|social|sponsor|sponsored|subscribe|toolbar|widget"
)
CHROME_NAME = re.compile(rf"(?:{CHROME_WORD})(?:[-_].*)?|(?!.*(?:with|has|no)[-_]).*[-_](?:{CHROME_WORD})", re.IGNORECASE | re.DOTALL)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)", re.IGNORECASE)
#: Elements that end where the next one begins if they aren't closed.
UNCLOSED = frozenset("p li dt dd tr td th option".split())
#: Two pages are copies if the lines they share hold this part of the characters of either.
COPY = 0.97
#: Groups of copies to look through for a different page, on each side.
REACH = 4


class Line(NamedTuple):
    text: str
    inside: bool  #: within an `article` or `main` element


def _is_chrome(name: str, attributes: str, inside: bool) -> bool:
    if name in CHROME or name == "header" and not inside:
        return True
    if not attributes or name in ("html", "body", "main"):
        return False
    for key, *values in ATTRIBUTE.findall(attributes):
        value = "".join(values)
        if key.lower() == "role" and value.lower() in ROLES or key.lower() != "role" and any(map(CHROME_NAME.fullmatch, value.split())):
            return True
    return bool(HIDDEN.search(attributes))


def page_lines(html: str) -> list[Line]:
    """Lines of text outside elements that never hold main text, with character references decoded."""
    lines, buffer, at, depth = [], [], 0, 0
    skipped, open_skipped = "", 0

    def end_line() -> None:
        if text := " ".join(unescape("".join(buffer)).split()):
            lines.append(Line(text, depth > 0))
        buffer.clear()

    for token in TOKEN.finditer(html):
        if not skipped:
            buffer.append(html[at : token.start()])
        at = token.end()
        closing, name = token[2], (token[3] or "").lower()
        if not name:
            continue
        if skipped:
            if name == skipped:
                open_skipped += -1 if closing else 1
            if open_skipped == 0 or skipped in UNCLOSED and name not in INLINE:
                skipped = ""
            if skipped or closing:
                continue
        if name in INLINE:
            if name == "br":
                buffer.append(" ")
            if not closing and token[4] and name not in ("br", "img", "wbr") and _is_chrome(name, token[4], depth > 0):
                skipped, open_skipped = name, 1
            continue
        end_line()
        if name in CONTENT and closing:
            depth = max(0, depth - 1)
        elif not closing and _is_chrome(name, token[4], depth > 0):
            skipped, open_skipped = name, 1
        elif name in CONTENT:
            depth += 1
    if not skipped:
        buffer.append(html[at:])
    end_line()
    return lines


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Places in `own` of a longest common subsequence of both; of equal lines, the n-th matches the n-th."""

    def numbered(lines: list[str]) -> list[tuple[str, int]]:
        seen: Counter[str] = Counter()
        return [(line, seen.update([line]) or seen[line]) for line in lines]

    places = {line: place for place, line in enumerate(numbered(other))}
    ends, tails, before = [], [], {}
    for place, line in enumerate(numbered(own)):
        if (match := places.get(line)) is not None:
            length = bisect_left(ends, match)
            before[place] = tails[length - 1] if length else None
            ends[length : length + 1], tails[length : length + 1] = [match], [place]
    shared, place = set(), tails[-1] if tails else None
    while place is not None:
        shared.add(place)
        place = before[place]
    return shared


class Page(NamedTuple):
    host: str
    address: str  #: path and query
    row: tuple
    lines: list[Line]


def _shared(page: Page, other: Page) -> tuple[set[int], bool, bool]:
    """Places of the lines of `page` that `other` shares, and whether they are nearly all of each."""
    shared = shared_lines([line.text for line in page.lines], [line.text for line in other.lines])
    size = sum(len(page.lines[place].text) for place in shared)
    return shared, *(size >= COPY * sum(len(line.text) for line in x.lines) for x in (page, other))


def _template(page: Page, others: Iterable[Page]) -> tuple[int, set[int]] | None:
    """(likeness of addresses, shared places) for the first of `others` that is no copy of `page`.

    If different pages have all its lines, the page is nothing but template.
    """
    holders: list[Page] = []
    for other in others:
        if other.host != page.host or other.address == page.address:
            continue
        shared, all_own, all_other = _shared(page, other)
        if not (all_own or all_other) or all_own and any(not any(_shared(other, x)[1:]) for x in holders):
            return len(commonprefix([other.address, page.address])), shared
        if all_own:
            holders.append(other)
    return None


def main_text(page: Page, before: Iterable[Page], after: Iterable[Page]) -> str:
    """Lines that the nearest different page does not share, and those within an article even if it does."""
    found = [x for x in (_template(page, before), _template(page, after)) if x]
    shared = max(found, key=lambda x: x[0])[1] if found else set()
    return " ".join(line.text for place, line in enumerate(page.lines) if line.inside or place not in shared)


def _groups(pages: Iterable[Page]) -> Iterator[list[Page]]:
    """Runs of pages with one address or nearly the same lines."""
    group: list[Page] = []
    known: dict[Line, Line] = {}
    for page in pages:
        if group and not (page.host and page.host == group[0].host and (page.address == group[-1].address or all(_shared(page, group[0])[1:]))):
            yield group
            group, known = [], {}
        # Copies share their lines in memory, however many there are.
        group.append(page._replace(lines=[known.setdefault(line, line) for line in page.lines]))
    if group:
        yield group


def _texts(pages: Iterable[Page], before: Iterable[Page] = (), after: Iterable[Page] = ()) -> Iterator[tuple]:
    """Each page's row with its main text; `pages` are sorted, and stand between `before` and `after`."""
    groups, earlier, ahead = _groups(pages), deque(before, REACH), deque()
    while True:
        ahead.extend(islice(groups, REACH + 1 - len(ahead)))
        if not ahead:
            return
        group = ahead.popleft()
        later = [*(x[0] for x in ahead), *after][:REACH]
        for page in group:
            yield *page.row, main_text(page, reversed(earlier), later)
        earlier.append(group[-1])


def _packed(lines: list[Line]) -> bytes:
    return zlib.compress("\n".join(("+" if line.inside else "-") + line.text for line in lines).encode(), 1)


def _unpacked(data: bytes) -> list[Line]:
    return [Line(line[1:], line[0] == "+") for line in zlib.decompress(data).decode().split("\n") if line]


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[Page]:
    """Pages of rows (host, address, page_id, url, lines, ...)."""
    for batch in batches:
        for host, address, page_id, url, lines in zip(*batch.columns[:5], strict=True):
            yield Page(host.as_py(), address.as_py(), (page_id.as_py(), url.as_py()), _unpacked(lines.as_py()))


class Border(NamedTuple):
    """First and last pages of a partition, one of each group of copies, as (host, address, lines)."""

    first: list[tuple[str, str, bytes]]
    last: list[tuple[str, str, bytes]]


def _borders(pages: DataFrame) -> dict[int, Border]:
    """Borders of the partitions of `pages` (host, address, page_id, url, lines, part) that have rows."""

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = next((batch for batch in batches if batch.num_rows), None)
        if start is None:
            return
        first, last = [], deque(maxlen=REACH)
        for group in _groups(_read(chain([start], batches))):
            if len(first) < REACH:
                first.append(group[0])
            last.append(group[-1])
        part = start.column("part")[0].as_py()
        rows = [(part, side, place, page) for side, found in enumerate((first, last)) for place, page in enumerate(found)]
        yield pa.RecordBatch.from_pylist([{"part": part, "side": side, "place": place, "host": page.host, "address": page.address, "lines": _packed(page.lines)} for part, side, place, page in rows])

    borders: dict[int, Border] = {}
    found = pages.mapInArrow(ends, "part long, side long, place long, host string, address string, lines binary").collect()
    for row in sorted(found, key=lambda row: row[:3]):
        borders.setdefault(row.part, Border([], []))[row.side].append((row.host, row.address, bytes(row.lines)))
    return borders


def _beyond(part: int, borders: dict[int, Border]) -> tuple[list[Page], list[Page]]:
    """Nearest pages before and after a partition, each in order of address."""
    before: list[tuple] = []
    after: list[tuple] = []
    for other in sorted(borders):
        if other < part:
            before = [*before, *borders[other].last][-REACH:]
        elif other > part and len(after) < REACH:
            after += borders[other].first
    return tuple([Page(host, address, (), _unpacked(lines)) for host, address, lines in found] for found in (before, after[:REACH]))


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of each row of `pages` (page_id, url, html).

    White space within a line becomes one space, as do the breaks between lines. Pages without
    html have an empty text. Pages with the same address or nearly the same lines are never compared
    with each other, so a copy doesn't delete its original; a page with no other on its host
    loses no line but by its markup. Repeated rows and rows without id or url are kept. The
    sorted lines are stored, so that pages at the border of a partition can be compared with
    those beyond it.
    """
    host = F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1))
    address = F.regexp_extract("url", r"://[^/?#]*([^#]*)", 1)
    order = ["host", "address", "page_id", "url"]
    named = pages.select(*(F.coalesce(x, F.lit("")).alias(name) for x, name in ((host, "host"), (address, "address"))), "page_id", "url", F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    schema = named.select("page_id", "url").schema.add("text", "string").add("n_chars", "long")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = pa.array([_packed(page_lines(html.as_py())) for html in batch.column("html")], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], lines], [*order, "lines"])

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = next((batch for batch in batches if batch.num_rows), None)
        if start is None:
            return
        rows = []
        for page_id, url, text in _texts(_read(chain([start], batches)), *_beyond(start.column("part")[0].as_py(), shared.value)):
            rows.append({"page_id": page_id, "url": url, "text": text, "n_chars": len(text)})
            if len(rows) == 1000:
                yield pa.RecordBatch.from_pylist(rows, columns)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, columns)

    columns = to_arrow_schema(schema)
    parsed = named.mapInArrow(parse, named.select(*order).schema.add("lines", "binary"))
    ordered = stored(parsed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()))
    shared = pages.sparkSession.sparkContext.broadcast(_borders(ordered))
    return ordered.mapInArrow(clean, schema)
