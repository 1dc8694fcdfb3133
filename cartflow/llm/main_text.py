"""The main text of web pages, by markup and by comparison with the nearest page of the site.

Pages of one site share their menus, notices and footers.  So every page is
paired with the page of its host whose URL path is nearest, their text lines
are aligned by longest common subsequence, and shared lines are deleted.
Markup settles what the comparison can't: lines in a part that is named as
boilerplate (a menu, an advert, comments) go even if no other page has them,
and the paragraphs of a marked article stay even if another page repeats them.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow import config
from cartflow.llm import bytetext

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)
    | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""", re.S | re.X)
_ROLE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements whose content is never text of the page.
_RAW = {"script", "style", "template", "noscript", "textarea", "select", "button", "iframe", "svg", "object", "title"}
_BOILERPLATE = {"nav", "header", "footer", "aside", "form", "dialog", "menu"}
_PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "blockquote", "pre", "td", "th", "dd", "dt", "figcaption"}
_BLOCKS = _PROSE | _BOILERPLATE | {
    "address", "article", "body", "details", "div", "dl", "fieldset", "figure", "head", "hr", "html", "legend", "main",
    "ol", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Words in a class, id or role that name a part beside the article.
_NAMES = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
          "consent", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
          "notice", "popup", "promo", "related", "share", "sharing", "sidebar", "signup", "social", "sponsor",
          "sponsored", "subscribe", "toolbar"}
_TABLE_BITS = 1 << 31  # beyond this many cells an alignment is halved first


def _named_boilerplate(tag: str, attributes: str) -> bool:
    if tag in ("html", "body", "main"):
        return False
    names = " ".join("".join(m) for m in _ROLE.findall(attributes))
    return not _NAMES.isdisjoint(re.split(r"[^a-z0-9]+", names.lower()))


def lines(page: str) -> list[tuple[str, bool | None]]:
    """The page's text lines, each with True (article), False (boilerplate) or None (the markup doesn't tell)."""
    found: list[tuple[str, bool | None, bool]] = []
    parts: list[str] = []
    stack: list[tuple[str, bool]] = []  # open blocks, and whether each starts boilerplate
    still_open: Counter[str] = Counter()
    skipping = prose = 0
    seen_article = False

    def end_line() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            article = still_open["article"] + still_open["main"] > 0
            found.append((text, False if skipping else True if article and prose else None, article))

    def close() -> str:
        nonlocal skipping, prose
        name, started = stack.pop()
        still_open[name] -= 1
        skipping -= started
        prose -= name in _PROSE
        return name

    at = 0
    while at < len(page):
        mark = page.find("<", at)
        parts.append(page[at:mark] if mark >= 0 else page[at:])
        if mark < 0:
            break
        m = _TAG.match(page, mark)
        if not m:  # a plain less-than sign
            parts.append("<")
            at = mark + 1
            continue
        at, tag = m.end(), (m[2] or "").lower()
        if tag in _RAW and not m[1]:
            ending = re.compile(rf"</{tag}[\s/>]", re.I).search(page, at)
            end = page.find(">", ending.start()) if ending else -1
            at = end + 1 if end >= 0 else len(page)
            parts.append(" ")
        elif tag == "br":
            parts.append(" ")
        elif tag in _BLOCKS:
            end_line()
            if m[1]:
                while still_open[tag] and close() != tag:
                    pass
            elif tag not in _VOID:
                if tag == "p" and stack and stack[-1][0] == "p":
                    close()  # a paragraph ends where the next begins
                if tag in ("article", "main") and not seen_article:  # boilerplate that was never closed ends here
                    stack, skipping, seen_article = [(t, False) for t, _ in stack], 0, True
                in_article = still_open["article"] + still_open["main"] > 0
                starts = _named_boilerplate(tag, m[3]) or tag in _BOILERPLATE and not (tag == "header" and in_article)
                stack.append((tag, starts))
                still_open[tag] += 1
                skipping += starts
                prose += tag in _PROSE
    end_line()
    marked = any(inside and kind is not False for _, kind, inside in found)
    return [(text, False if marked and not inside else kind) for text, kind, inside in found]


def _rows(a: list[int], b: list[int]) -> list[int]:
    """Per prefix of a, bits that are 0 where the common subsequence with b grows."""
    places: dict[int, int] = {}
    for j, x in enumerate(b):
        places[x] = places.get(x, 0) | 1 << j
    full, v, rows = (1 << len(b)) - 1, (1 << len(b)) - 1, []
    for x in a:
        u = v & places.get(x, 0)
        v = (v + u | v - u) & full
        rows.append(v)
    return rows


def shared(a: list[int], b: list[int]) -> list[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``."""
    head = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        head += 1
    tail = 0
    while tail < min(len(a), len(b)) - head and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    ends = [*range(head), *range(len(a) - tail, len(a))]
    in_a, in_b = set(a[head:len(a) - tail]), set(b[head:len(b) - tail])
    left = [i for i in range(head, len(a) - tail) if a[i] in in_b]
    x, y = [a[i] for i in left], [v for v in b[head:len(b) - tail] if v in in_a]
    if not x or not y:
        return ends
    if len(x) > 1 and len(x) * len(y) > _TABLE_BITS:
        half = len(x) // 2
        first, last = _last_row(x[:half], y), _last_row(x[half:][::-1], y[::-1])
        cut, best, before, after = 0, -1, 0, sum(last)
        for j in range(len(y) + 1):
            if before + after > best:
                cut, best = j, before + after
            if j < len(y):
                before, after = before + first[j], after - last[len(y) - 1 - j]
        middle = shared(x[:half], y[:cut]) + [half + i for i in shared(x[half:], y[cut:])]
    else:
        rows, j, middle = _rows(x, y), len(y), []
        for i in range(len(x) - 1, -1, -1):
            grown = ~rows[i] & (1 << j) - 1
            before = (~rows[i - 1] & (1 << j) - 1).bit_count() if i else 0
            if grown.bit_count() > before:
                middle.append(i)
                j = grown.bit_length() - 1
    return ends + [left[i] for i in middle]


def _last_row(a: list[int], b: list[int]) -> list[int]:
    """1 for every place in b where the common subsequence with all of a grows."""
    v = (1 << len(b)) - 1
    places: dict[int, int] = {}
    for j, x in enumerate(b):
        places[x] = places.get(x, 0) | 1 << j
    full = v
    for x in a:
        u = v & places.get(x, 0)
        v = (v + u | v - u) & full
    return [1 - int(c) for c in reversed(f"{v:0{len(b)}b}")]


def _common(a: str, b: str) -> int:
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def template_lines(own: dict, neighbours: list[dict | None]) -> list[int]:
    """Positions of the page's lines that the nearest page of the site shares.

    A neighbour that shares most of the page's text is a copy of the page and
    tells nothing about the site; then the neighbour on the other side counts.
    """
    same_site = [n for n in neighbours if n and n["host"] == own["host"]]
    for other in sorted(same_site, key=lambda n: -_common(own["path"], n["path"])):
        found = shared(own["hashes"], other["hashes"])
        if 2 * sum(own["sizes"][i] for i in found) <= sum(own["sizes"]):
            return found
    return []


def _row_key(columns: list[str]) -> Column:
    return F.xxhash64(*columns)


def template_positions(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """(row_key, __template): for pages with lines in doubt, the positions that the nearest page shares.

    Only line hashes are sorted by URL.  Neighbours across the bounds of two
    sorted ranges come from one row per range, so a site of any size is spread
    over many tasks.
    """
    spark = pages.sparkSession
    kind = T.StructType.fromDDL("row_key bigint, host string, path string, hashes array<bigint>, sizes array<int>, doubt boolean")

    def signatures(batches):
        for batch in batches:
            rows = []
            for key, address, text in zip(*(c.to_pylist() for c in batch.columns)):
                site = re.match(r"(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)([^?#]*)", address)
                if site:
                    own = lines(text)
                    rows.append({"row_key": key, "host": site[1].lower(), "path": site[2],
                                 "hashes": [hash_line(t) for t, _ in own], "sizes": [len(t) for t, _ in own],
                                 "doubt": any(k is None for _, k in own)})
            yield pa.RecordBatch.from_pylist(rows, SIGNATURE)

    made = bytetext.bounded_batches(pages).where(F.col(url).isNotNull() & F.col(page).isNotNull()).select(
        _row_key([url, page]).alias("row_key"), url, page).mapInArrow(signatures, kind)
    folder = config.run_folder(spark, "page-lines")
    made.withColumn("same", F.xxhash64("host", "hashes")).write.parquet(f"{folder}/pages")
    every = spark.read.parquet(f"{folder}/pages")
    # Pages with the same lines count once, so the neighbour of a copied page is another page.
    order = ["host", "path", "same"]
    (every.groupBy("same").agg(F.min(F.struct("host", "path", "hashes", "sizes", "doubt")).alias("p")).select("same", "p.*")
     .repartitionByRange(*order).withColumn("range", F.spark_partition_id()).write.parquet(f"{folder}/ranges"))
    stored = spark.read.parquet(f"{folder}/ranges")
    one = F.struct("host", "path", "hashes")
    place = F.struct(*order)
    edges = stored.groupBy("range").agg(F.min_by(one, place).alias("first"), F.max_by(one, place).alias("last"))
    ranges = Window.orderBy("range")  # one row per range
    edges = edges.select("range", F.lag("last").over(ranges).alias("before"), F.lead("first").over(ranges).alias("after"))
    inside = Window.partitionBy("range").orderBy(*order)
    pairs = stored.withColumn("previous", F.lag(one).over(inside)).withColumn("next", F.lead(one).over(inside))
    pairs = pairs.where("doubt").join(edges, "range").select(
        "same", "host", "path", "hashes", "sizes", F.coalesce("previous", "before").alias("previous"),
        F.coalesce("next", "after").alias("next"))

    def compare(batches):
        for batch in batches:
            rows = batch.to_pylist()
            yield pa.RecordBatch.from_pylist(
                [{"same": r["same"], "__template": template_lines(r, [r["previous"], r["next"]])} for r in rows],
                pa.schema([("same", pa.int64()), ("__template", pa.list_(pa.int32()))]))

    found = pairs.mapInArrow(compare, "same bigint, __template array<int>").where(F.size("__template") > 0)
    # Stored, so that Spark knows its size and moves the pages only if it is large.
    every.select("row_key", "same").distinct().join(found, "same").select("row_key", "__template").write.parquet(f"{folder}/templates")
    return spark.read.parquet(f"{folder}/templates")


SIGNATURE = pa.schema([("row_key", pa.int64()), ("host", pa.string()), ("path", pa.string()),
                       ("hashes", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("doubt", pa.bool_())])


def hash_line(text: str) -> int:
    """A signed 64-bit hash that is the same in every process."""
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def extract(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``pages`` plus main_text, the article's lines joined by line breaks.

    White space within a line is one blank, and character references are
    decoded.  Null or empty pages have empty text.  Pages without a URL, and
    the only page of a site, are judged by their markup alone.  Repeated rows
    get the same text; an input column named main_text is replaced.
    """
    templates = template_positions(pages, url, page).withColumnRenamed("row_key", "__row")
    columns = [c for c in pages.columns if c != "main_text"]
    joined = pages.select(*columns).join(templates, _row_key([url, page]) == F.col("__row"), "left").drop("__row")

    def run(batch):
        texts = []
        for text, template in zip(batch.column(page).to_pylist(), batch.column("__template").to_pylist()):
            gone = set(template or ())
            texts.append("\n".join(t for i, (t, kind) in enumerate(lines(text or "")) if kind or kind is None and i not in gone))
        return {"main_text": pa.array(texts, pa.string())}

    return bytetext.map_text(joined, "main_text string", run).drop("__template")
