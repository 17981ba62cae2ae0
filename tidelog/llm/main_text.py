"""The main text of web pages, by comparing pages of one site.

Pages of a site are built from one template. Each page's DOM tree is aligned with that of
another page of its host by simple tree matching: text that is the same at the same place
belongs to the template, text that varies fills its slots. The part of the page that holds
the varying text is the article. Markup that says what it is (navigation, footers, forms,
comments and so on) is never part of it.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
import zlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.tables import columns_of, written
from tidelog.llm.url_rules import url_host
from tidelog.llm.words import small_batches

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes noscript".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
SKIPPED = frozenset("head nav footer aside script style noscript template button select option textarea iframe object "
                    "svg canvas audio video menu dialog title header".split())
SKIPPED_ROLES = frozenset("navigation banner contentinfo complementary search menu menubar dialog alertdialog alert".split())
#: Words of class and id names that mark parts around an article.
AROUND = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
                   "cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice notices "
                   "pagination popup promo promoted promotion related replies respond share sharing sidebar signup skip "
                   "social sponsor sponsored subscribe toolbar widget widgets".split())
#: An open element that a new one of these kinds ends, up to the listed ancestors.
ENDED_BY = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
            "tr": (("tr", "td", "th"), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
            "option": (("option",), ("select",))}
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre td dd".split())
#: The elements whose order makes a page's layout; those of running text differ from page to page.
LAYOUT = r"<(div|section|main|article|aside|nav|header|footer|form)\b"
DEEPEST = 60
#: Numbers that a comparison of two pages keeps at a time; what is dropped is worked out again.
REMEMBERED = 8_000_000
_EDGE = [None, None]  # stands before each list of siblings
_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>", re.S)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|itemprop)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Node:
    """An element with its children, which are elements and texts in page order."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.children = tag, []
        self.attributes = {m[1].lower(): next((v for v in m.groups()[1:] if v is not None), "")
                           for m in _ATTRIBUTE.finditer(attributes)} if attributes.strip(" /") else {}

    def around(self) -> bool:
        """Whether the kind of element says that this is not part of an article."""
        a = self.attributes
        return self.tag in SKIPPED or "hidden" in a or a.get("role", "").lower() in SKIPPED_ROLES

    def named_around(self) -> bool:
        """Whether this is a form, or class or id have a word for parts around an article; a wrapper of the article can be so too."""
        if self.tag == "form" or self.attributes.get("role", "").lower() == "form":
            return True
        names = f"{self.attributes.get('class', '')} {self.attributes.get('id', '')}" if self.attributes else ""
        return self.tag not in ("body", "html", "main", "article") and any(w.lower() in AROUND for w in _NAME_PARTS.findall(names))

    def article(self) -> bool:
        return self.tag in ("article", "main") or self.attributes.get("role", "").lower() in ("main", "article") \
            or self.attributes.get("itemprop", "").lower() == "articlebody"


def parse(page: str) -> Node:
    """The page's tree; unclosed and misplaced tags are mended as browsers do in common cases."""
    root = Node("html")
    open_nodes, at = [root], 0
    while at < len(page):
        found = _TAG.search(page, at)
        text = page[at:found.start()] if found else page[at:]
        if text:
            open_nodes[-1].children.append(text)
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            depth = next((i for i in range(len(open_nodes) - 1, 0, -1) if open_nodes[i].tag == tag), 0)
            if depth:
                del open_nodes[depth:]
            continue
        if tag not in INLINE and tag not in VOID:
            ended, bounds = ENDED_BY.get(tag, (("p",), ("table", "td", "th", "button", "article", "section", "div", "body")))
            for i in range(len(open_nodes) - 1, 0, -1):
                if open_nodes[i].tag in ended:
                    del open_nodes[i:]
                    break
                if open_nodes[i].tag in bounds:
                    break
        node = Node(tag, found[3])
        open_nodes[-1].children.append(node)
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}\\s*>", re.I).search(page, at)
            node.children.append(page[at:end.start() if end else len(page)])
            at = end.end() if end else len(page)
        elif tag not in VOID:
            open_nodes.append(node)
    return root


def pieces(node: Node | str, left_out: set[int], out: list[str]) -> list[str]:
    """The texts below a node in page order, with a space wherever a block begins or ends."""
    waiting: list[Node | str] = [node]
    while waiting:
        x = waiting.pop()
        if isinstance(x, str):
            out.append(x)
        elif id(x) not in left_out and not x.around():
            edge = [] if x.tag in INLINE else [" "]
            waiting.extend([*edge, *reversed(x.children), *edge])
    return out


def plain(parts: list[str]) -> str:
    """Character references decoded and white space turned into single spaces."""
    return " ".join(html.unescape("".join(parts)).split())


def _own_text(node: Node) -> tuple[str, list[Node]]:
    """A digest of the text that stands in a block itself, and the blocks in it."""
    text, blocks, waiting = [], [], node.children[::-1]
    while waiting:
        c = waiting.pop()
        if isinstance(c, str):
            text.append(c)
        elif c.tag in INLINE:
            waiting.extend(c.children[::-1])
        elif c.tag not in RAW and c.tag not in VOID:
            blocks.append(c)
    words = " ".join("".join(text).split())
    return hashlib.blake2b(words.encode(errors="replace"), digest_size=5).hexdigest() if words else "", blocks


def outline(node: Node, owners: dict[int, Node] | None = None, depth: int = 0) -> list:
    """The blocks of a page as nested lists [tag, text digest, children...], by which pages are compared.

    Blocks more than DEEPEST levels down follow each other as siblings; those that hold others
    get an empty child, so that they are not taken for leaves.
    """
    digest, blocks = _own_text(node)
    own = [node.tag, digest]
    if owners is not None:
        owners[id(own)] = node
    if depth < DEEPEST:
        own.extend([outline(c, owners, depth + 1) for c in blocks])
        return own
    waiting = blocks[::-1]
    while waiting:
        c = waiting.pop()
        digest, inner = _own_text(c)
        own.append([c.tag, digest, ["", ""]] if inner else [c.tag, digest])
        if owners is not None:
            owners[id(own[-1])] = c
        waiting.extend(inner[::-1])
    return own


class Alignment:
    """Simple tree matching of two outlines: their nodes are paired in order, parents before children, so that most nodes are shared.

    Nodes with the same text count twice. What a node shares is worked out for all nodes of one
    depth of the other tree at once, so siblings are compared in full however many there are.
    """

    def __init__(self, own: list, other: list):
        self.numbers: dict[str | None, int] = {None: 0}
        self.levels: list[list[list]] = []
        self.tags, self.texts, self.parents, self.ends, self.children, self.floors = [], [], [], [], [], []
        level = [other]
        while level:
            below, parents, ends, children = [], [], [], {}
            for i, node in enumerate(level):
                if len(node) > 2:
                    below.append(_EDGE)
                    children[i] = (len(below), len(below) + len(node) - 2)
                    below.extend(node[2:])
                    parents.append(i)
                    ends.append(len(below) - 1)
            self.levels.append(level)
            self.tags.append(np.array([self.numbers.setdefault(node[0], len(self.numbers)) for node in level]))
            self.texts.append(np.array([self.numbers.setdefault(node[1], len(self.numbers)) for node in level]))
            # Each list of siblings starts far above the one before, so that one running maximum serves them all.
            self.floors.append(np.cumsum(self.tags[-1] == 0) << 32)
            self.parents.append(np.array(parents, np.int64))
            self.ends.append(np.array(ends, np.int64))
            self.children.append(children)
            level = below
        self.kinds: dict[tuple[int, ...], int] = {}
        self.kind_of: dict[int, int] = {}
        self._sort(own)
        self.known: dict[tuple[int, int], np.ndarray] = {}
        self.held = 0

    def _sort(self, node: list) -> int:
        """Numbers the nodes so that those which share the same with any node of the other tree have one number."""
        kind = (self.numbers.get(node[0], -1), self.numbers.get(node[1], -1), *map(self._sort, node[2:]))
        self.kind_of[id(node)] = number = self.kinds.setdefault(kind, len(self.kinds))
        return number

    def _shared(self, node: list, depth: int) -> np.ndarray:
        """How much a node and what is below it share with every node of a depth of the other tree."""
        key = (depth, self.kind_of[id(node)])
        if key in self.known:
            return self.known[key]
        alike = self.tags[depth] == self.numbers.get(node[0], -1)
        found = alike * (1 + (self.texts[depth] == self.numbers.get(node[1], -1)))
        parents = self.parents[depth]
        if len(node) > 2 and len(parents) and alike[parents].any():
            floor, ends = self.floors[depth + 1], self.ends[depth]
            best = floor
            for child in node[2:]:
                best = _next_row(best, self._shared(child, depth + 1)[1:])
            found[parents] += alike[parents] * (best[ends] - floor[ends])
        if self.held > REMEMBERED:
            self.known.clear()
            self.held = 0
        self.held += len(found)
        self.known[key] = found
        return found

    def pairs(self, node: list, depth: int, at: int) -> list[tuple[list, int]]:
        """The children of a node that go with children of the other tree's node at a place of a depth, with their places."""
        x, (first, last) = node[2:], self.children[depth].get(at, (0, 0))
        found, start, end = [], 0, len(x)
        if first == last:
            return found
        others = self.levels[depth + 1]
        while start < end and first < last and len(x[start]) == 2 and x[start] == others[first]:
            found.append((x[start], first))
            start, first = start + 1, first + 1
        while start < end and first < last and len(x[end - 1]) == 2 and x[end - 1] == others[last - 1]:
            end, last = end - 1, last - 1
            found.append((x[end], last))
        return found + self._in_order(x[start:end], depth + 1, first, last)

    def _in_order(self, x: list[list], depth: int, first: int, last: int) -> list[tuple[list, int]]:
        """The best pairing in order of siblings with those of the other tree. Only some rows of the table are kept; the rest is worked out again."""
        if not x or first == last:
            return []
        step = max(isqrt(len(x)), 64)
        row = np.zeros(last - first + 1, np.int64)
        kept = [row]
        for i, p in enumerate(x[:(len(x) - 1) // step * step], 1):
            row = _next_row(row, self._shared(p, depth)[first:last])
            if i % step == 0:
                kept.append(row)
        found, j = [], last - first
        for start in range((len(kept) - 1) * step, -1, -step):
            rows = [kept.pop()]
            for p in x[start:start + step]:
                rows.append(_next_row(rows[-1], self._shared(p, depth)[first:last]))
            for i in range(len(rows) - 1, 0, -1):
                while j and rows[i][j] != rows[i - 1][j]:
                    j -= 1
                    if rows[i][j] != rows[i][j + 1]:
                        found.append((x[start + i - 1], first + j))
                        break
        return found


def _next_row(best: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """The most that can be shared up to each place, once one more sibling may be paired."""
    row = best.copy()
    np.maximum(best[1:], best[:-1] + shared, out=row[1:])
    return np.maximum.accumulate(row, out=row)


def _link_share(node: Node) -> float:
    """The share of a node's text that stands in links."""
    linked = total = 0
    waiting = [(node, False)]
    while waiting:
        x, inside = waiting.pop()
        for c in x.children:
            if isinstance(c, str):
                n = len(c.strip())
                total, linked = total + n, linked + n * inside
            else:
                waiting.append((c, inside or c.tag == "a"))
    return linked / total if total else 0.0


def template_nodes(page: Node, other: list) -> tuple[set[int], set[int]]:
    """The ids of nodes whose text is the same at the same place of another page of the site.

    A paragraph, heading or list item among siblings that vary is content that two articles
    share. If nothing varies, the pages are copies and show no template. The second set are
    those beside varying text of any kind, which are content where an article is marked.
    """
    owners: dict[int, Node] = {}
    own = outline(page, owners)
    alignment = Alignment(own, other)
    fixed, beside, varies, waiting = set(), set(), False, [(own, 0, 0)]
    while waiting:
        a, depth, at = waiting.pop()
        b = alignment.levels[depth][at]
        pairs = alignment.pairs(a, depth, at)
        paired = {id(p): p[1] == alignment.levels[depth + 1][q][1] for p, q in pairs}
        texts = [c for c in a[2:] if c[1]]
        slots = {c[0] for c in texts if not paired.get(id(c), False)}
        varies = varies or bool(slots)
        same = [c for c in texts if len(c) == 2 and paired.get(id(c), False) and not (c[0] in TEXT_BLOCKS and c[0] in slots)]
        fixed.update(id(owners[id(c)]) for c in same)
        if slots & TEXT_BLOCKS or a[1] != b[1]:
            beside.update(id(owners[id(c)]) for c in same if c[0] in TEXT_BLOCKS)
        waiting.extend((p, depth + 1, q) for p, q in pairs)
    return (fixed, beside) if varies else (set(), set())


def parts_around(root: Node, fixed: set[int]) -> set[int]:
    """The ids of elements whose names set them apart from the article.

    One that holds the only marked articles, or most of the varying text where no article
    is marked beside it, is a wrapper: it stays, and its own parts are judged in the same way.
    """
    nodes, waiting = [], [root]
    while waiting:
        x = waiting.pop()
        nodes.append(x)
        waiting.extend(c for c in x.children if not isinstance(c, str) and not c.around())
    size: dict[int, int] = {}
    marks: dict[int, int] = {}
    innermost = set()
    for x in reversed(nodes):
        own = 0 if id(x) in fixed else sum(len(c.strip()) for c in x.children if isinstance(c, str))
        size[id(x)] = own + sum(size.get(id(c), 0) for c in x.children)
        marks[id(x)] = sum(marks.get(id(c), 0) for c in x.children)
        if x.article() and not marks[id(x)]:
            marks[id(x)] = 1
            innermost.add(id(x))
    apart, scopes = set(), [root]
    while scopes:
        scope = scopes.pop()
        named: list[tuple[Node, Node | None]] = []
        marked, inside = False, [(scope, None)]
        while inside:
            x, article = inside.pop()
            if id(x) in innermost:
                marked, article = True, x
            for c in x.children:
                if id(c) in size:
                    (named if c.named_around() else inside).append((c, article))
        wrapped = any(marks[id(x)] for x, _ in named)
        for x, article in named:
            if marks[id(x)]:
                stays = not marked
            else:
                stays = (article is not None or not marked and not wrapped) and 2 * size[id(x)] > size[id(article or scope)]
            if stays:
                scopes.append(x)
            else:
                apart.add(id(x))
    return apart


def main_text(page: str, other: list | None) -> str:
    """The article of a page, given the outline of another page of its site, if there is one."""
    root = parse(page)
    fixed, beside = template_nodes(root, other) if other else (set(), set())
    apart = parts_around(root, fixed)
    articles, blocks, waiting = [], [], [(root, False)]
    while waiting:
        x, inside = waiting.pop()
        if x.around() or id(x) in apart:
            continue
        if x.article():
            if not inside:
                articles.append(x)
            inside = True
        elif x.tag in ("ul", "ol", "div", "section", "table", "p"):
            blocks.append(x)
        waiting.extend((c, inside) for c in reversed(x.children) if not isinstance(c, str))
    if articles:
        def text_without(left_out: set[int]) -> str:
            return plain([part for x in articles for part in (*pieces(x, left_out, []), " ")])

        text = text_without(apart)
        varying = text_without(apart | (fixed - beside)) if fixed else text
        # Articles that are mostly the same are versions of one text and show no template.
        if 2 * len(varying) > len(text):
            text = varying
        if text:
            return text
    menus = {id(x) for x in blocks if _link_share(x) > 0.7}
    return plain(pieces(root, fixed | menus | apart, [])) or plain(pieces(root, apart, []))


def _page_key(page: str) -> int:
    return int.from_bytes(hashlib.blake2b(page.encode(errors="replace"), digest_size=8).digest(), "little", signed=True)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pages with the smallest and the greatest key of each host and layout in this task, as outlines."""
    ends: dict[tuple[str, int], list[tuple[int, str]]] = {}
    for batch in small_batches(batches, "html"):
        for host, layout, page in zip(*(batch.column(c).to_pylist() for c in ("host", "layout", "html"))):
            if page:
                own = (_page_key(page), page)
                low, high = ends.get((host, layout), (own, own))
                ends[host, layout] = [min(low, own), max(high, own)]
        if len(ends) >= 1000:
            yield _outlines(ends)
            ends = {}
    if ends:
        yield _outlines(ends)


def _outlines(ends: dict[tuple[str, int], list[tuple[int, str]]]) -> pa.RecordBatch:
    rows = [(*site, key, zlib.compress(json.dumps(outline(parse(page))).encode())) for site, both in ends.items() for key, page in dict(both).items()]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["host", "layout", "key", "outline"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    read: dict[bytes, list] = {}
    for batch in small_batches(batches, "html"):
        texts = []
        for page, low, one, other in zip(*(batch.column(c).to_pylist() for c in ("html", "low", "one", "other"))):
            packed = other if page and low == _page_key(page) else one
            if packed and packed not in read:
                if len(read) > 500:
                    read.clear()
                read[packed] = json.loads(zlib.decompress(packed))
            texts.append(main_text(page, read.get(packed)) if page else "")
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """(page_id, url, text) of every row: the text of the page's article, blocks joined by spaces.

    Two pages stand for each layout of a host, found without gathering a host's pages; a page
    is compared with one that is not itself, and if its layout has no other page, with one of
    its host. Pages without a URL count as one site. Text of a null or empty page is empty;
    where markup leaves no article, all text outside marked parts counts.
    """
    own = columns_of(pages, page_id=id_column, url=url_column, html=html_column).withColumn("host", url_host(F.col("url")))
    own = own.withColumn("layout", F.xxhash64(F.regexp_extract_all(F.lower("html"), F.lit(LAYOUT), 1)))
    found = own.select("host", "layout", "html").mapInArrow(_examples, "host string, layout long, key long, outline binary")
    layouts = written(found.groupBy("host", "layout").agg(
        F.min("key").alias("low"), F.max("key").alias("high"), F.min_by("outline", "key").alias("one"),
        F.max_by("outline", "key").alias("other")), "layouts")
    hosts = written(layouts.groupBy("host").agg(F.struct(
        F.min("low").alias("low"), F.min_by("one", "low").alias("one"), F.max_by("other", "high").alias("other")).alias("of_host")), "sites")
    alike = layouts.where("low != high").select("host", "layout", F.struct("low", "one", "other").alias("of_layout"))
    compared = own.join(alike, ["host", "layout"], "left").join(hosts, "host", "left")
    return compared.select("page_id", "url", "html", F.coalesce("of_layout", "of_host").alias("site")).select(
        "page_id", "url", "html", "site.low", "site.one", "site.other").mapInArrow(_extract, "page_id long, url string, text string")
