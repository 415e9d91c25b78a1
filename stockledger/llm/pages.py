"""Main text of web pages, by structure and by comparing neighbouring pages.

A page's blocks are read from its markup. Menus, headers, footers, sidebars,
notices, adverts, forms and reader comments are left out by element and class
name, and where the page marks an article only that counts. What is left can
still hold the site's boilerplate, so every page is compared: pages of a host
are paired in order of their path, those with an article and those without
apart, the longest common subsequence of the two pages' lines is taken, and
those shared lines are deleted from both. An article with lines of its own gets
its shared ones back, since two articles may have a sentence in common; one
without any, such as a teaser that the site repeats, stays deleted beside a
longer one. Pages of equal lines count as one there, so copies of a page do not
delete each other's text.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.llm.rows import whole_text, with_next, with_range_heads, written
from stockledger.llm.urls import host_of, path_of

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_UNCLOSED = frozenset(("p", "li", "dt", "dd"))
_CHROME = frozenset("nav header footer aside form button select dialog menu".split())
_CHROME_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer form header menu "
    "nav navbar navigation newsletter notice notices popup promo promotion related share sharing sidebar social sponsored subscribe toolbar widget".split()
)


def page_lines(source: str) -> tuple[list[str], list[int], bool]:
    """The page's blocks without boilerplate elements, the number of each one's article, and whether the page marks any.

    A block's character references are decoded and its white space becomes
    single spaces. With an ``article`` element only blocks of articles are
    returned, numbered from 1; other pages' blocks have the number 0.
    """
    lines: list[tuple[str, int]] = []
    block: list[str] = []
    skipped, depth, articles, number, marked, at = "", 0, 0, 0, False, 0

    def close() -> None:
        if line := " ".join(html.unescape("".join(block)).split()):
            lines.append((line, number if articles else 0))
        block.clear()

    for m in _TAG.finditer(source):
        if not skipped:
            block.append(source[at : m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if skipped:
            if skipped in _UNCLOSED:  # ends, at the latest, where the next block starts
                over, used = name not in _INLINE, bool(m[2]) and name == skipped
            else:
                depth += (-1 if m[2] else 1) * (name == skipped)
                over, used = not depth, True
            if not over:
                continue
            skipped = ""
            if used:
                continue
        if name == "br":
            block.append(" ")
        if name not in _INLINE:
            close()
        if name == "article":
            number += not m[2] and not articles
            articles = max(0, articles + (-1 if m[2] else 1))
            marked = True
        if not m[2] and name not in _VOID and (name in _CHROME or _is_chrome(m[4])) and name not in ("html", "body"):
            close()
            skipped, depth = name, 1
    if not skipped:
        block.append(source[at:])
        close()
    kept = [x for x in lines if x[1] or not marked]
    return [line for line, _ in kept], [article for _, article in kept], marked


def _is_chrome(attributes: str) -> bool:
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower() if "=" in attributes else ""
    return any(n in _CHROME_NAMES for n in re.split(r"[\s_-]+", names))


def shared_lines(a: list[str], b: list[str]) -> tuple[list[int], list[int]]:
    """Positions in ``a`` and ``b`` of one longest common subsequence.

    Rows of the usual table are held as bits of one number each, a set bit
    where the length does not grow.
    """
    places: dict[str, int] = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    full = (1 << len(b)) - 1
    rows, row = [], full
    for line in a:
        both = row & places.get(line, 0)
        row = (row + both | row - both) & full
        rows.append(row)
    i, j, in_a, in_b = len(a), len(b), [], []
    while i and j:
        if rows[i - 1] >> (j - 1) & 1:
            j -= 1
        else:
            i -= 1
            if not i or rows[i - 1] >> (j - 1) & 1:
                j -= 1
                in_a.append(i)
                in_b.append(j)
    return in_a[::-1], in_b[::-1]


def main_text(lines: list[str], articles: list[int], shared: list[int]) -> str:
    """The page's text without the lines at the positions ``shared``, unless an article needs them."""
    repeated, sizes, own = set(shared), dict.fromkeys(articles, 0), set()
    for i, (line, article) in enumerate(zip(lines, articles, strict=True)):
        sizes[article] += len(line)
        if i not in repeated:
            own.add(article)
    longest = max((sizes[a] for a in own), default=0)
    whole = {a for a in sizes if a and (a in own or sizes[a] >= longest)}
    return "\n".join(line for i, line in enumerate(lines) if articles[i] in whole or not articles[i] and i not in repeated)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages(page_id, url, html)``.

    ``text`` joins the main text's blocks with line breaks, in page order; it
    is empty for null and empty pages. Null urls share an empty host.
    """

    @F.arrow_udf("struct<lines:array<string>,articles:array<int>,marked:boolean>")
    def read(source: pa.Array) -> pa.Array:
        found = [page_lines(s.as_py()) for s in source]
        columns = [pa.array([f[k] for f in found], t) for k, t in enumerate((pa.list_(pa.string()), pa.list_(pa.int32()), pa.bool_()))]
        return pa.StructArray.from_arrays(columns, ["lines", "articles", "marked"])

    @F.arrow_udf("struct<own:array<int>,other:array<int>>")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        found = [shared_lines(x.as_py(), y.as_py() or []) for x, y in zip(a, b, strict=True)]
        return pa.StructArray.from_arrays([pa.array([f[k] for f in found], pa.list_(pa.int32())) for k in (0, 1)], ["own", "other"])

    @F.arrow_udf("string")
    def text(lines: pa.Array, articles: pa.Array, shared: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py(), y.as_py(), z.as_py() or []) for x, y, z in zip(lines, articles, shared, strict=True)], pa.string())

    page = ["host", "marked", "content"]
    parsed = pages.select("page_id", "url", read(whole_text("html")).alias("p")).select("page_id", "url", "p.*")
    parsed = parsed.withColumns({"host": host_of("url"), "content": F.unhex(F.sha2(F.array_join("lines", "\n"), 256))})
    # Lines are compared by their hashes. Pages are read again for their text, which takes less than storing it.
    hashed = parsed.select(*page, path_of("url").alias("path"), F.transform("lines", lambda x: F.xxhash64(x)).alias("hashes"))
    single = hashed.groupBy(*page).agg(F.min("path").alias("path"), F.first("hashes").alias("hashes"))
    order = ["host", "marked", "path", "content"]
    ranged = written(written(single, "page_lines").repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "page_order")
    pairs = with_next(with_range_heads(ranged, "range", order), "range", order, [*page, "hashes"])
    pairs = pairs.where("next.host = host AND next.marked = marked AND next.content <> content")
    common = written(pairs.select(*page, F.col("next.content").alias("next_content"), compare("hashes", "next.hashes").alias("c")), "shared_lines")
    shared = common.select(*page, F.col("c.own").alias("at")).union(common.select("host", "marked", "next_content", "c.other")).where(F.size("at") > 0)
    shared = shared.groupBy(*page).agg(F.array_distinct(F.flatten(F.collect_list("at"))).alias("shared"))
    return parsed.join(shared, page, "left").select("page_id", "url", text("lines", "articles", "shared").alias("text"))
