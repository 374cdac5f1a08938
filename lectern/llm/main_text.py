"""Main text of web pages by site style trees.

Pages of one host are made from few templates. Their block elements, named by tag and
class and merged by position, form the site's style tree. Each node gets an importance
from 0 to 1 by entropy: a text that is spread over many pages counts for one page's
worth, and so does an arrangement of child elements, so menus and notices come near 0
and articles near 1. A branch of low importance is cut from every page. Pages of one
host with the same blocks count as one page, so copies do not look like boilerplate.

Names that say what an element is for count too: a node named as an advert, menu,
comment and so on keeps a quarter of its importance, or more if the named element holds
more of the page's running text, as a form around the whole page does. Reader comments
beside a main text or its headline have no such share, however long they are. A node inside an
article starts with the trust of ``TRUST`` blocks of new text, so small sites work as well."""

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.common import small_side, stored
from lectern.llm.words import small_batches

LOW = 0.3                       # importance below which a branch is cut
TRUST = 200                     # blocks
NAMED_AS_CLUTTER = 0.25         # least importance left to a node by its name
PRESENTATION = 0.1              # weight of an element's arrangement beside its texts
DEPTH = 32                      # elements nested deeper belong to their ancestor's node

# elements without running text
SILENT = {"script", "style", "noscript", "template", "head", "title", "svg", "math", "iframe", "object",
          "canvas", "audio", "video", "select", "textarea", "datalist"}
# elements that can stand in a head; any other one ends it
IN_HEAD = {"base", "head", "link", "meta", "noscript", "script", "style", "template", "title"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
         "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em",
          "font", "i", "ins", "kbd", "label", "mark", "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small",
          "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
# a start tag that ends an open element of these names
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
HOLDERS = {"article", "blockquote", "body", "div", "dl", "fieldset", "main", "ol", "section", "table", "ul"}
# tags, and words of a class, id or role, that name clutter and main text
CLUTTER = {"nav", "footer", "header", "aside", "form", "button", "menu", "dialog", "ad", "ads", "advert",
           "adverts", "advertisement", "banner", "sponsor", "sponsored", "promo", "navigation", "navbar",
           "breadcrumb", "breadcrumbs", "sidebar", "complementary", "cookie", "cookies", "consent", "notice",
           "alert", "newsletter", "subscribe", "signup", "login", "search", "comment", "comments", "disqus",
           "reply", "replies", "share", "social", "related", "recommended", "widget", "popup", "modal",
           "overlay", "copyright", "pagination", "pager", "toolbar", "topbar", "masthead"}
MAIN = {"article", "main", "content", "post", "entry", "story"}
COMMENTS = {"comment", "comments", "disqus", "reply", "replies"}


class Blocks(HTMLParser):
    """The text blocks of a page: (style node, text), and the child elements of each
    style node, in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool, bool]] = []   # tag, style node, silent, begins a block
        self.blocks: list[tuple[str, str]] = []
        self.children: list[tuple[str, str]] = []
        self.text: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            self.blocks.append((self.open[-1][1] if self.open else "", text))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.end_elements({"head"}, set() if tag == "body" else HOLDERS | {"noscript", "template"})
        if tag == "br":
            self.text.append(" ")
        if tag in EMPTY:
            return
        names = re.findall("[a-z]+", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower())
        block = tag not in INLINE or bool(CLUTTER.intersection(names))
        if block:
            self.end_block()
        if tag not in INLINE:
            self.end_elements({"p"} | ENDS.get(tag, set()), HOLDERS)
        _, node, silent, _ = self.open[-1] if self.open else ("", "", False, False)
        if block and node.count("/") < DEPTH:
            step = ".".join([tag, *names])
            self.children.append((node, step))
            node = f"{node}/{step}"
        silent = silent or tag in SILENT or any(k == "hidden" for k, _ in attrs)
        self.open.append((tag, node, silent, block))

    def end_elements(self, tags: set[str], holders: set[str]) -> None:
        """End the innermost open element of these tags, with all inside it, unless an
        open holder stands in between."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                del self.open[i:]
                return
            if self.open[i][0] in holders:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == tag:
                    if any(block for *_, block in self.open[i:]):
                        self.end_block()
                    del self.open[i:]
                    return
                if self.open[i][0] not in INLINE:
                    return
        elif tag not in EMPTY:
            self.end_block()
            self.end_elements({tag}, set())

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.open.pop()
        if not (self.open and self.open[-1][2]):
            self.text.append(data)


def read_blocks(html: str) -> Blocks:
    page = Blocks()
    page.feed(html)
    page.close()
    page.end_block()
    return page


@lru_cache(maxsize=1 << 14)
def clutter_elements(node: str) -> tuple[str, ...]:
    """The elements around a style node, itself included, that are named as clutter. A
    header inside an element named as main text heads that text and is none."""
    found, path, main = [], "", False
    for step in node.split("/")[1:]:
        path = f"{path}/{step}"
        tag, *names = step.split(".")
        main = main or tag not in ("html", "body") and not MAIN.isdisjoint((tag, *names))
        if CLUTTER.intersection((tag, *names)) - ({"header"} if main else set()):
            found.append(path)
    return tuple(found)


@lru_cache(maxsize=1 << 14)
def heads_or_main(node: str) -> bool:
    """Whether a style node is a headline or lies in an element named as main text."""
    return any(step.split(".")[0] == "h1" or not MAIN.isdisjoint(step.split("."))
               for step in node.split("/")[1:])


def named_shares(blocks: list[tuple[str, str]]) -> dict[str, int]:
    """For each style node inside elements named as clutter: the percentage of the page's
    running text that the smallest of them holds. A block counts by the square of its
    length, since menus are many short texts. Reader comments hold none if a main text or
    headline stands outside them, in no other clutter than they do themselves."""
    total, inside = 0, Counter()
    for node, text in blocks:
        total += len(text) ** 2
        for element in clutter_elements(node):
            inside[element] += len(text) ** 2
    nodes = dict.fromkeys(n for n, _ in blocks)
    main = {clutter_elements(n) for n in nodes if heads_or_main(n)}
    for element in inside:
        if not COMMENTS.isdisjoint(element.rsplit("/", 1)[1].split(".")):
            around = set(clutter_elements(element)) - {element}
            if any(around.issuperset(m) for m in main):
                inside[element] = 0
    return {node: min(100 * inside[e] // total for e in clutter_elements(node))
            for node in nodes if clutter_elements(node)}


def parsed(pages: DataFrame) -> DataFrame:
    """Each page with its host, text blocks (node, text), arrangements (node, the names of
    its child elements) and the result of ``named_shares`` (node, share)."""
    pair = "array<struct<node: string, {}: string>>"

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.list_(pa.struct([("node", pa.string()), (name, pa.string())])) for name in ("text", "kids")]
        shares = pa.list_(pa.struct([("node", pa.string()), ("share", pa.int32())]))
        for batch in small_batches(batches, 2):
            hosts, blocks, kids, named = [], [], [], []
            for url, html in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                found = re.match("[^:/?#]*://([^/?#]*)", url or "")
                hosts.append(found[1].lower() if found else "")
                page = read_blocks(html or "")
                blocks.append([{"node": n, "text": t} for n, t in page.blocks])
                steps: dict[str, list[str]] = {}
                for node, step in page.children:
                    steps.setdefault(node, []).append(step)
                kids.append([{"node": n, "kids": " ".join(k)} for n, k in steps.items()])
                named.append([{"node": n, "share": s} for n, s in named_shares(page.blocks).items()])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(hosts, pa.string()), pa.array(blocks, kinds[0]),
                 pa.array(kids, kinds[1]), pa.array(named, shares)],
                ["page_id", "url", "host", "blocks", "kids", "named"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        parse, f"page_id long, url string, host string, blocks {pair.format('text')}, "
               f"kids {pair.format('kids')}, named array<struct<node: string, share: int>>")


def _importance(items: DataFrame) -> DataFrame:
    """host, node, importance, seen (items counted). ``items`` has page, host, node, what
    (a hash of the content or arrangement) and weight. The entropy of an item's spread over
    pages gives the number of pages it is worth; its importance is one over that."""
    on_page = items.groupBy("page", "host", "node", "what", "weight").agg(F.count(F.lit(1)).alias("c"))
    spread = on_page.groupBy("host", "node", "what", "weight").agg(
        F.sum("c").alias("n"), (F.log(F.sum("c").cast("double"))
                                - F.sum(F.col("c") * F.log(F.col("c").cast("double"))) / F.sum("c")).alias("h"))
    heavy = F.col("n") * F.col("weight")
    return spread.groupBy("host", "node").agg(
        (F.sum(heavy * F.exp(-F.col("h"))) / F.sum(heavy)).alias("importance"), F.sum("n").alias("seen"))


def low_branches(pages: DataFrame) -> DataFrame:
    """host, cut: the style nodes of each site whose texts are left out. ``pages`` is the
    result of ``parsed``."""
    def different(items: Column) -> DataFrame:
        """The items of each different page of a host."""
        return (pages.select("host", F.xxhash64("blocks").alias("page"), items.alias("items"))
                .groupBy("host", "page").agg(F.min("items").alias("items"))
                .select("page", "host", F.explode("items").alias("i")).select("page", "host", "i.*"))

    content = _importance(different(F.transform("blocks", lambda b: F.struct(
        b.node.alias("node"), F.xxhash64(b.text).alias("what"), F.length(b.text).alias("weight")))))
    form = _importance(different(F.transform("kids", lambda k: F.struct(
        k.node.alias("node"), F.xxhash64(k.kids).alias("what"), F.lit(1).alias("weight")))))
    form = form.select("host", F.col("node").alias("parent"), F.col("importance").alias("form"))

    named = different(F.col("named")).groupBy("host", "node").agg((F.avg("share") / 100).alias("share"))
    main = F.arrays_overlap(F.split("node", "[/.]"), F.array(*[F.lit(w) for w in sorted(MAIN)]))
    own = F.col("importance") * (1 - PRESENTATION) + F.coalesce("form", F.lit(1.0)) * PRESENTATION
    trusted = (TRUST + F.col("seen") * own) / (TRUST + F.col("seen"))
    rated = (content.withColumn("parent", F.regexp_replace("node", "/[^/]*$", ""))
             .join(form, ["host", "parent"], "left").join(named, ["host", "node"], "left")
             .withColumn("value", F.when(main, trusted).otherwise(own)
                         * F.when(F.col("share").isNull(), 1.0)
                         .otherwise(F.greatest(F.lit(NAMED_AS_CLUTTER), "share"))))
    return rated.where(F.col("value") < LOW).groupBy("host").agg(F.collect_set("node").alias("cut"))


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars (its code points).

    Reads ``page_id``, ``url`` and ``html``; other columns are ignored. White space inside a
    block is one space, and blocks are joined by one. A null or empty page has an empty text,
    and pages whose url names no host form one site. Rows that repeat each have their text;
    an empty table gives no rows."""
    read = stored(parsed(pages), "page-blocks")
    kept = F.filter("blocks", lambda b: ~F.array_contains(F.coalesce("cut", F.array().cast("array<string>")), b.node))
    text = F.array_join(F.transform(kept, lambda b: b.text), " ")
    return (read.join(small_side(stored(low_branches(read), "page-branches")), "host", "left")
            .select("page_id", "url", text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
