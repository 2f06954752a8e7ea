"""The article of each web page, without what the site puts around it.

A page is cut into blocks of text, each at a node of its site's style tree: the
elements from the root down, by tag and class.  Branches that the markup itself
calls something else than the article (menus, adverts, comments, ...) have no
importance.  For the rest the pages of a host are merged: text that differs
from page to page and a layout that varies make a node important, text that all
pages repeat makes it clutter.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popflow.sources.staging import staged
from popflow.sources.tables import table_path

CONTENT_SHARE = 0.9  # of the importance of a node's text; the rest is that of its layout
LOW = 0.3  # branches below this part of the site's most important one are clutter
FEW_PAGES = 4  # added to the number of pages that have a node, so that a few alike prove little

_TOKEN = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/][^>]*>|</?[a-zA-Z][^<>]*\Z""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))|(?<!\S)(hidden)(?!\S)""")
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is no markup, or never shown as text.
RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "template", "svg", "math", "object", "canvas", "select"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
# An element that ends an open one of its group, and what holds the group.
SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"})}
ARTICLE = {"article", "main"}
# Elements that are no part of an article, but may by mistake enclose one.
AROUND = {"nav", "header", "form", "menu", "head"}
CLUTTER = AROUND | {"footer", "aside", "button", "dialog"}
# Words in a class, id or role that say the same.
CLUTTER_NAMES = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "dialog disqus footer gdpr menu modal nav navbar navigation newsletter notice pagination popup promo related search share sidebar social sponsor sponsored subscribe teaser toolbar widget".split()
)

PARSED = "page_id long, url string, host string, row long, blocks array<struct<node: long, text: string>>, nodes array<struct<node: long, layout: long>>, texts array<struct<node: long, text: long, weight: double>>"


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


class _Element:
    """An open element: its node, the tags in it so far, and whether its text counts."""

    __slots__ = ("tag", "path", "tags", "clutter", "article")

    def __init__(self, tag: str, attributes: str, above: _Element | None):
        given = {(m[1] or m[5]).lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)} if attributes else {}
        names = {x.lower() for key in ("class", "id", "role") if key in given for x in _NAME.findall(given[key])}
        self.tag, self.tags = tag, []
        own = f"{tag}.{'.'.join(sorted(names))}" if names else tag
        self.path = f"{above.path}/{own}" if above and len(above.path) < 1000 else above.path if above else own
        starts = tag in ARTICLE or given.get("role") in ("main", "article") or given.get("itemprop") == "articleBody"
        self.article = starts or bool(above and above.article)
        named = tag not in ("html", "body") and not names.isdisjoint(CLUTTER_NAMES)
        # The head of an article holds its title.
        called = tag in CLUTTER and not (tag == "header" and above and above.article)
        inherited = above.clutter if above else ""
        if starts and inherited in AROUND:
            inherited = ""
        self.clutter = inherited or ("name" if named or "hidden" in given else tag if called else "")


def page_blocks(html: str) -> list[tuple[str, str, _Element]]:
    """Blocks of text that may be the article: text, path of their node, and the element around them."""
    blocks, open_elements, text = [], [_Element("", "", None)], []

    def end_block():
        words = " ".join("".join(text).split())
        text.clear()
        holder = next(i for i in range(len(open_elements) - 1, -1, -1) if open_elements[i].tag not in INLINE)
        if words:
            blocks.append((words, open_elements[holder].path, open_elements[max(0, holder - 1)], open_elements[holder].article))

    def close(place: int):
        if any(e.tag not in INLINE for e in open_elements[place:]):
            end_block()
        del open_elements[place:]

    at = 0
    while found := _TOKEN.search(html, at):
        if found.start() > at and not open_elements[-1].clutter:
            text.append(unescape(html[at : found.start()]))
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            for i in range(len(open_elements) - 1, 0, -1):
                if open_elements[i].tag == tag:
                    close(i)
                    break
                if tag in INLINE and open_elements[i].tag not in INLINE:
                    break
        elif tag in EMPTY:
            if tag == "hr":
                end_block()
            elif tag == "br":
                text.append(" ")
        elif tag in RAW:
            if not found[3].endswith("/"):
                ending = re.compile(f"</{tag}(?=[\\s/>])[^>]*>", re.IGNORECASE).search(html, at)
                at = ending.end() if ending else len(html)
        else:
            if tag not in INLINE:
                end_block()
                top = next(i for i in range(len(open_elements) - 1, -1, -1) if open_elements[i].tag not in INLINE)
                if open_elements[top].tag == "p":
                    close(top)
                group, holders = SIBLINGS.get(tag, ((), ()))
                for i in range(len(open_elements) - 1, 0, -1) if group else ():
                    if open_elements[i].tag in group:
                        close(i)
                        break
                    if open_elements[i].tag in holders:
                        break
                open_elements[-1].tags.append(tag)
            open_elements.append(_Element(tag, found[3], open_elements[-1]))
    if not open_elements[-1].clutter:
        text.append(unescape(html[at:]))
    end_block()
    in_article = any(b[3] for b in blocks)
    return [b[:3] for b in blocks if b[3] or not in_article]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = {"blocks": pa.list_(pa.struct([("node", pa.int64()), ("text", pa.string())])), "nodes": pa.list_(pa.struct([("node", pa.int64()), ("layout", pa.int64())])), "texts": pa.list_(pa.struct([("node", pa.int64()), ("text", pa.int64()), ("weight", pa.float64())]))}
    for batch in batches:
        columns = {name: [] for name in types}
        for html in batch.column("html"):
            found = page_blocks(html.as_py() or "")
            keys = {path: _hash(path) for _, path, _ in found}
            columns["blocks"].append([{"node": keys[path], "text": text} for text, path, _ in found])
            columns["nodes"].append([{"node": keys[path], "layout": _hash(" ".join(holder.tags))} for path, holder in {path: holder for _, path, holder in found}.items()])
            distinct = {path: set() for path in keys}
            for text, path, _ in found:
                distinct[path].add(_hash(text))
            columns["texts"].append([{"node": keys[path], "text": text, "weight": 1 / len(texts)} for path, texts in distinct.items() for text in texts])
        kept = [c for c in batch.schema.names if c != "html"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(pa.array(columns[c], t) for c, t in types.items())], [*kept, *types])


def unimportant_nodes(parsed: DataFrame) -> DataFrame:
    """``host, node`` of the style trees' branches that are clutter.

    A text on ``k`` of the ``n`` pages with its node has importance
    ``1 - log(k) / log(n)``, averaged over each page's texts and then over the
    pages.  The layout's importance is its entropy over these pages.  If all
    pages of a site are alike, none of its branches stands out, and all stay.
    """
    known = parsed.where("host IS NOT NULL")
    texts = known.select("host", F.explode("texts").alias("t")).groupBy("host", "t.node", "t.text").agg(F.count("*").alias("k"), F.sum("t.weight").alias("weight"))
    layouts = known.select("host", F.explode("nodes").alias("n")).groupBy("host", "n.node", "n.layout").agg(F.count("*").alias("k"))
    content = texts.groupBy("host", "node").agg(F.sum(F.col("weight") * F.log("k")).alias("repeated"))
    presentation = layouts.groupBy("host", "node").agg(F.sum("k").alias("pages"), F.sum(F.col("k") * F.log("k")).alias("alike"))
    most = F.log(F.col("pages") + FEW_PAGES)
    importance = CONTENT_SHARE * (1 - F.col("repeated") / F.col("pages") / most) + (1 - CONTENT_SHARE) * (F.log("pages") - F.col("alike") / F.col("pages")) / most
    nodes = staged(content.join(presentation, ["host", "node"]).select("host", "node", importance.alias("importance")), "style-trees")
    best = nodes.groupBy("host").agg(F.max("importance").alias("best"))
    return nodes.join(best, "host").where(F.col("importance") < LOW * F.col("best")).select("host", "node")


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages`` (``page_id, url, html``).

    ``text`` holds the article's blocks in page order with an empty line between
    them; white space inside a block is one blank.  If a page marks its article,
    only text in it counts.  A page without any text, or a null one, gives an
    empty text.  Pages without a host are judged by their markup alone.
    Repeated rows stay and count as pages of their own.
    """
    host = F.nullif(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    given = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", host.alias("host"), F.monotonically_increasing_id().alias("row"), "html")
    parsed = staged(given.mapInArrow(_parse, PARSED), "page-blocks")
    clutter = parsed.select("row", "host", F.explode("nodes.node").alias("node")).join(unimportant_nodes(parsed), ["host", "node"])
    # Written first: while few pages have such clutter, the join below then moves no texts.
    marked = staged(clutter.groupBy("row").agg(F.collect_list("node").alias("clutter")), "page-clutter")
    kept = F.filter("blocks", lambda b: F.col("clutter").isNull() | ~F.array_contains("clutter", b["node"]))
    text = F.array_join(F.transform(kept, lambda b: b["text"]), "\n\n")
    return parsed.join(marked, "row", "left").select("page_id", "url", text.alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def page_articles(spark: SparkSession, location: str) -> DataFrame:
    """The article of every row of ``pages``."""
    return extract_articles(spark.read.parquet(table_path(location, "pages")))
