"""The main text of web pages, by a style tree for each site.

Pages of one host are laid over each other: elements with the same path of tags, classes
and ids are one node of the host's style tree.  A node matters by what it presents
(menus, footers, adverts and the like are named as such) and by its content: what
hardly varies while the pages do is furniture.  Branches that matter little are cut from every page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minekit.llm.skew import join_hot, stored
from minekit.llm.url_filter import host_of

# A node's content is furniture below this share of the entropy of whole pages ...
LEAST_IMPORTANCE = 0.3
# ... if it stands on so many pages of the host and on this share of them.
LEAST_PAGES, LEAST_SHARE = 8, 0.1
# Cut lists of up to so many hosts are broadcast, larger ones joined; a list has at most nodes-per-page / LEAST_SHARE entries.
BROADCAST_HOSTS = 2_000

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that never hold main text.
FURNITURE = set("aside audio button canvas datalist dialog embed fieldset footer head iframe input map math menu nav noscript object option script select style svg template textarea title video".split())
MAIN = {"article", "main"}
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|hidden|login|masthead|menu|modal|"
    r"nav(?:bar|igation)?|newsletter|notices?|pager|pagination|popup|promo\w*|related|replies|respond|search|share|sharing|sidebar|"
    r"site-?header|skip|social|sponsor\w*|subscribe|tags|toolbar|widgets?)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Within an article only these names decide alone; the others need the style tree's agreement.
OUTRIGHT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|comments?|consent|cookies?|disqus|gdpr|newsletter|promo\w*|related|replies|respond|share|sharing|"
    r"social|sponsor\w*|subscribe)(?:$|[\s_-])",
    re.IGNORECASE,
)
COMMENT_END = re.compile("--!?>")
# A start tag that ends open elements of these kinds, up to the nearest of the second ones.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
# Why an element is left out: by its name or repeated content, which what it holds can overrule, or for good.
DOUBTFUL, SURELY = 1, 2
HOLDS_P = {"button", "td", "th", "table", "object", "caption"}


class PageTree(HTMLParser):
    """Reads one page: its blocks of text, and the nodes of the style tree with the text below them.

    A name like "no-sidebar" may belong to a wrapper of the whole page.  So no branch with an article or main element is
    left out for its name, nor, on pages without these, one with most of the text; such pages are read again with it.
    Forms are treated likewise, as some sites put whole pages into one.

    Whatever the page holds is read to its end: a comment or tag that is never closed takes the rest of the page, as in browsers.
    """

    def __init__(self, cut: frozenset[int] = frozenset(), spared: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.cut = cut
        self.spared = spared
        self.open: list[tuple[str, int, int, int, int, int]] = []  # tag, hash of its path, node, dropped, blocks before it, number
        self.tags: Counter[str] = Counter()  # of the open elements
        self.in_tag = False
        self.count = self.kept = 0
        self.doubtful: dict[int, int] = {}  # characters below elements left out in doubt
        self.holding: set[int] = set()  # those of them with an article or main element
        self.repeated: set[int] = set()  # elements whose content is unimportant on this site
        self.has_main = False
        self.blocks: list[str] = []
        self.parts: list[str] = []
        self.nodes: dict[int, int] = {}
        self.in_main = 0

    def read(self, html: str) -> PageTree:
        self.feed(html)
        self.close()
        self.end_block()
        while self.open:
            self.end_element()
        if not self.spared and self.doubtful:
            half = (self.kept + self.doubtful.get(0, 0)) / 2
            most = set() if self.has_main else {n for n, size in self.doubtful.items() if n and n not in self.repeated and size > half}
            if spared := self.holding | most:
                return PageTree(self.cut, frozenset(spared)).read(html)
        return self

    def to_mark(self, i: int) -> int:
        """The place after the next ``>``, or the page's end."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def parse_comment(self, i: int, report: bool = True) -> int:
        if self.rawdata.startswith((">", "->"), i + 4):
            return self.to_mark(i)
        end = COMMENT_END.search(self.rawdata, i + 4)
        return end.end() if end else len(self.rawdata)

    def parse_html_declaration(self, i: int) -> int:
        return self.to_mark(i)

    def parse_pi(self, i: int) -> int:
        return self.to_mark(i)

    def parse_endtag(self, i: int) -> int:
        return super().parse_endtag(i) if self.rawdata.find(">", i) > 0 else len(self.rawdata)

    def parse_starttag(self, i: int) -> int:
        self.in_tag = True
        end = super().parse_starttag(i)
        self.in_tag = False
        return end if end >= 0 else self.to_mark(i)

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.blocks.append(text)
            self.parts = []

    def end_element(self) -> None:
        tag, _, node, dropped, before, number = self.open.pop()
        self.tags[tag] -= 1
        if dropped == DOUBTFUL:
            above = self.open[-1][5] if self.open and self.open[-1][3] == DOUBTFUL else 0
            self.doubtful[above] = self.doubtful.get(above, 0) + self.doubtful.setdefault(number, 0)
        self.in_main -= tag in MAIN
        if tag not in INLINE:
            self.end_block()
            if not dropped and len(self.blocks) > before:
                own = xxhash.xxh64_intdigest("\n".join(self.blocks[before:]))
                self.nodes[node] = xxhash.xxh64_intdigest(own.to_bytes(8, "little"), self.nodes.get(node, 0))

    def end_kinds(self, kinds: set[str], limits: set[str]) -> None:
        if not any(self.tags[kind] for kind in kinds):
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in limits:
                return
            if self.open[at][0] in kinds:
                while len(self.open) > at:
                    self.end_element()
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            self.end_kinds({"p"}, HOLDS_P)
            if tag in ENDS:
                self.end_kinds(*ENDS[tag])
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        name, path, dropped = tag, self.open[-1][1] if self.open else 0, self.open[-1][3] if self.open else 0
        self.count += 1
        self.tags[tag] += 1
        if tag in INLINE and not attrs:
            self.open.append((tag, path, 0, dropped, 0, self.count))
            return
        shown = dict(attrs)
        label = f"{shown.get('class') or ''} {shown.get('id') or ''} {shown.get('role') or ''}"
        if label != "  ":
            name += "." + re.sub(r"\d+", "0", label)
        path = xxhash.xxh64_intdigest(name, path)
        node = path >> 1
        if dropped != SURELY and tag not in ("html", "body"):
            if tag in FURNITURE or (tag == "header" and not self.in_main) or (tag not in MAIN and "hidden" in shown):
                dropped = SURELY
            elif tag not in MAIN and self.count not in self.spared:
                named = FURNITURE_NAMES.search(label)
                if node in self.cut and (named or not self.in_main):
                    self.repeated.add(self.count)
                    dropped = DOUBTFUL
                elif tag == "form" or (OUTRIGHT_NAMES.search(label) if self.in_main else named):
                    dropped = DOUBTFUL
        if tag in MAIN and dropped != SURELY:
            self.has_main = True
            for element in reversed(self.open):  # what is below an element left out is left out too
                if element[3] != DOUBTFUL or element[5] in self.holding:
                    break
                self.holding.add(element[5])
        self.in_main += tag in MAIN
        self.open.append((tag, path, node, dropped, len(self.blocks), self.count))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if self.tags[tag]:
            while self.open[-1][0] != tag:
                self.end_element()
            self.end_element()
        elif tag == "br":
            self.parts.append(" ")

    def handle_data(self, data: str) -> None:
        if self.in_tag:  # a tag with odd marks in it
            self.handle_starttag(self.lasttag, [])
            return
        dropped, number = (self.open[-1][3], self.open[-1][5]) if self.open else (0, 0)
        if not dropped:
            self.parts.append(data)
            self.kept += len(data.strip())
        elif dropped == DOUBTFUL:
            self.doubtful[number] = self.doubtful.get(number, 0) + len(data.strip())


def style_nodes(pages: DataFrame) -> DataFrame:
    """``(host, node, content)``: each node of each page in ``pages (host, html)`` with a hash of the text below it."""

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [PageTree().read(html.as_py() or "").nodes for html in batch.column(1)]
            of = np.repeat(np.arange(len(found)), list(map(len, found)))
            ids = pa.array([node for page in found for node in page], pa.int64())
            contents = np.array([content for page in found for content in page.values()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(of, pa.int64())), ids, pa.array(contents)], ["host", "node", "content"])

    return pages.select("host", "html").mapInArrow(nodes, "host string, node long, content long")


def furniture(nodes: DataFrame) -> DataFrame:
    """``(host, cut)``: for each host the nodes whose content is unimportant.

    The entropy of a node's contents over the host's pages is held against the largest entropy of any
    node that stands on as many pages, that of whole pages as a rule.  Where all pages are copies of one, nothing is cut.
    """
    contents = nodes.groupBy("host", "node", "content").agg(F.count("*").alias("n"))
    entropy = F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")
    trees = stored(contents.groupBy("host", "node").agg(F.sum("n").alias("pages"), entropy.alias("entropy")))
    whole = trees.groupBy("host").agg(F.max("pages").alias("_pages"), F.max("entropy").alias("_entropy"))
    low = (F.col("entropy") < LEAST_IMPORTANCE * F.col("_entropy")) & (F.col("pages") >= LEAST_PAGES)
    rows = trees.join(whole, "host").where(low & (F.col("pages") >= LEAST_SHARE * F.col("_pages")))
    return rows.groupBy("host").agg(F.collect_list("node").alias("cut"))


def main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages``: the article without what surrounds it.

    White space inside a block of text becomes one space; blocks are joined by one
    space, in page order.  A page whose html is null, empty or all furniture has an empty text.
    """
    named = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), host_of(F.col(url)).alias("host"), F.col(html).alias("html"))
    cuts = stored(furniture(style_nodes(named)))
    if cuts.count() <= BROADCAST_HOSTS:
        joined = named.join(F.broadcast(cuts), "host", "left")
    else:
        joined = join_hot(named, cuts, "host", "page_id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                " ".join(PageTree(frozenset(cut.as_py() or ())).read(page.as_py() or "").blocks)
                for page, cut in zip(batch.column(2), batch.column(3), strict=True)
            ]
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string()), sizes], schema.names)

    schema = named.select("page_id", "url").schema.add("text", "string").add("n_chars", "long")
    return joined.select("page_id", "url", "html", "cut").mapInArrow(extract, schema)
