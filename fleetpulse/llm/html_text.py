"""Extract the main text of web pages with wrappers induced from pages of the same host.

Pages of a host come from one template. Every page's tree is aligned with a reference page of its
host by simple tree matching. Nodes whose text stays the same on most pages belong to the
template. The smallest element around all other text is the slot for content. Parts of it that
markup names as something else (menus, adverts, comments ...) are left out. ``article`` and
``main`` elements check the slot: where a page has them, they narrow it, or replace it if it
misses one. What an ``article`` holds is content even where pages repeat it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.common import cut, small_batches

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold content.
SKIPPED = frozenset("aside button dialog footer form head iframe input menu nav noscript object script select style svg template textarea title".split())
#: Words in a class, id or role that name something else than content.
OTHER = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|login|menu|modal|nav|navbar|navigation|newsletter"
    r"|notice|notices|pagination|popup|promo|related|replies|search|share|sharing|sidebar|signup|social|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Elements whose own names never rule them out; sites put words such as "has-sidebar" there.
NEVER_OTHER = frozenset("article body html main root".split())
#: Words in the names of elements whose articles answer or follow the one around them.
FOLLOWING = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|related|replies)(?:$|[\s_-])", re.IGNORECASE)
#: Elements that end an open element of the same group.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPE = frozenset("article aside blockquote body div dl footer form header html main nav ol section table td th ul".split())

PART = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>(.*?)(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|<[a-zA-Z/!?][^>]*\Z",
    re.DOTALL | re.IGNORECASE,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


class Node:
    """An element: its tag, the names in its attributes, and texts and elements in page order."""

    __slots__ = ("children", "names", "parts", "shape", "size", "tag")

    def __init__(self, tag: str, names: str = ""):
        self.tag, self.names, self.parts, self.children = tag, names, [], []

    def add(self, child: Node) -> None:
        self.parts.append(child)
        self.children.append(child)

    def own_text(self) -> str:
        return " ".join(" ".join(x for x in self.parts if isinstance(x, str)).split())


def parse(page: str | None) -> Node:
    """The tree of a page; elements left open end where others imply it, stray end tags are ignored."""
    root = Node("root")
    stack, at, page, is_open = [root], 0, page or "", Counter()

    def end(i: int) -> None:
        is_open.subtract(node.tag for node in stack[i:])
        del stack[i:]

    for m in PART.finditer(page):
        if m.start() > at:
            stack[-1].parts.append(html.unescape(page[at : m.start()]))
        at = m.end()
        if m[1]:
            stack[-1].add(Node(m[1].lower()))
        if not m[4]:
            continue
        tag = m[4].lower()
        if m[3]:
            if is_open[tag]:
                end(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
            continue
        closes = CLOSES.get(tag) or ({"p"} if tag not in INLINE else ())
        for i in range(len(stack) - 1, 0, -1) if any(is_open[x] for x in closes) else ():
            if stack[i].tag in closes:
                end(i)
                break
            if stack[i].tag in SCOPE and stack[i].tag not in closes:
                break
        node = Node(tag, " ".join(x or y or z for x, y, z in NAMED.findall(m[5])) if m[5] else "")
        stack[-1].add(node)
        if tag not in VOID and not m[5].rstrip().endswith("/"):
            stack.append(node)
            is_open[tag] += 1
    if at < len(page):
        stack[-1].parts.append(html.unescape(page[at:]))
    return root


def alike(a: Node, b: Node) -> bool:
    return a.tag == b.tag and a.names == b.names


def measure(root: Node) -> Node:
    """Give every node its size (elements in it) and shape, which nodes with the same elements inside share.

    A tree that has them is left as it is."""
    if hasattr(root, "shape"):
        return root
    order = [root]
    for node in order:
        order += node.children
    for node in reversed(order):
        node.size = 1 + sum(x.size for x in node.children)
        node.shape = hash((node.tag, node.names, *(x.shape for x in node.children)))
    return root


class Matching:
    """Simple tree matching: the most pairs of alike nodes that keep order and ancestry.

    Subtrees of the same shape match whole. Others are compared once for each pair of shapes.
    """

    def __init__(self) -> None:
        self.known: dict[tuple[int, int], int] = {}

    def most(self, a: Node, b: Node) -> int:
        """The number of pairs between two subtrees."""
        todo = [(a, b)]
        while todo:
            a, b = todo[-1]
            if self._known(a, b) is not None:
                todo.pop()
                continue
            xs, ys, ends = self._differing(a, b)
            missing = {(x.shape, y.shape): (x, y) for x in {x.shape: x for x in xs}.values() for y in {y.shape: y for y in ys}.values() if self._known(x, y) is None}
            if missing:
                todo += missing.values()
            else:
                self.known[a.shape, b.shape] = 1 + sum(x.size for x, _ in ends) + int(self._rows(xs, ys)[-1])
        return self._known(a, b)

    def _known(self, a: Node, b: Node) -> int | None:
        if a.shape == b.shape:
            return a.size
        return self.known.get((a.shape, b.shape)) if alike(a, b) else 0

    @staticmethod
    def _differing(a: Node, b: Node) -> tuple[list[Node], list[Node], list[tuple[Node, Node]]]:
        """The children without those at both ends that have the same shapes, and the pairs of these."""
        xs, ys, low, end = a.children, b.children, 0, 0
        most = min(len(xs), len(ys))
        while low < most and xs[low].shape == ys[low].shape:
            low += 1
        while end < most - low and xs[-1 - end].shape == ys[-1 - end].shape:
            end += 1
        pairs = [*zip(xs[:low], ys[:low]), *zip(xs[len(xs) - end :], ys[len(ys) - end :])]
        return xs[low : len(xs) - end], ys[low : len(ys) - end], pairs

    def _rows(self, xs: list[Node], ys: list[Node]) -> np.ndarray:
        """The most pairs between all of ``xs`` and each beginning of ``ys``."""
        row, weights = np.zeros(len(ys) + 1, np.int64), {}
        for x in xs:
            if x.shape not in weights:
                weights[x.shape] = np.array([self._known(x, y) for y in ys], np.int64)
            row[1:] = np.maximum(row[1:], row[:-1] + weights[x.shape])
            row = np.maximum.accumulate(row)
        return row

    def _paired(self, xs: list[Node], ys: list[Node]) -> list[tuple[Node, Node]]:
        """Which of two lists of siblings match, by halving the first list."""
        todo, pairs = [(xs, ys)], []
        while todo:
            xs, ys = todo.pop()
            if len(xs) == 1 and ys:
                weights = [self._known(xs[0], y) for y in ys]
                if max(weights):
                    pairs.append((xs[0], ys[weights.index(max(weights))]))
            elif xs and ys:
                half = len(xs) // 2
                cut = int(np.argmax(self._rows(xs[:half], ys) + self._rows(xs[:half - 1 : -1], ys[::-1])[::-1]))
                todo += [(xs[:half], ys[:cut]), (xs[half:], ys[cut:])]
        return pairs

    def pairs(self, a: Node, b: Node) -> list[tuple[Node, Node]]:
        """The matching nodes of two measured trees."""
        self.most(a, b)
        found = [(a, b)] if alike(a, b) else []
        for a, b in found:
            if not a.children or not b.children:
                continue
            xs, ys, ends = self._differing(a, b)
            found += ends + self._paired(xs, ys)
        return found


def match(a: Node, b: Node) -> list[tuple[Node, Node]]:
    """The matching nodes of two trees."""
    return Matching().pairs(measure(a), measure(b))


def numbered(root: Node) -> dict[int, int]:
    """Every node's place in page order, by identity."""
    places, stack = {}, [root]
    while stack:
        node = stack.pop()
        places[id(node)] = len(places)
        stack += node.children[::-1]
    return places


def is_other(node: Node) -> bool:
    return node.tag not in NEVER_OTHER and OTHER.search(node.names) is not None


def content_wrappers(root: Node) -> set[int]:
    """Identities of elements that are named as something else, but hold the page's article or main element.

    Where some articles lie under fewer such names than others, the others are teasers or comments.
    """
    outer: list[tuple[int, ...]] = []
    in_main: list[tuple[int, ...]] = []
    stack: list[tuple[Node, tuple[int, ...], bool]] = [(root, (), False)]
    while stack:
        node, named, inside = stack.pop()
        if node.tag in SKIPPED or inside and is_other(node) and FOLLOWING.search(node.names):
            continue
        if is_other(node):
            named = (*named, id(node))
        if node.tag in ("article", "main"):
            (in_main if inside else outer).append(named)
        if node.tag != "article":
            stack += [(x, named, inside or node.tag == "main") for x in node.children]
    return {i for paths in (outer, in_main) for named in paths if len(named) == len(min(paths, key=len)) for i in named}


def left_out_of(root: Node) -> Callable[[Node], bool]:
    """Tells which elements of a page are something else than content by their tags or names."""
    wrappers = content_wrappers(root)
    return lambda node: node.tag in SKIPPED or is_other(node) and id(node) not in wrappers


def texts_by_place(page: Node, pairs: list[tuple[Node, Node]], places: dict[int, int]) -> Iterator[tuple[int, bool]]:
    """For each text of a page that may be content: its place on the reference page, and whether that has the same text.

    A text in an element that the reference page lacks has the place of the element around it.
    """
    partners, left_out, stack = {id(b): a for a, b in pairs}, left_out_of(page), [(page, 0)]
    while stack:
        node, place = stack.pop()
        partner = partners.get(id(node))
        place = place if partner is None else places[id(partner)]
        if text := node.own_text():
            yield place, partner is not None and partner.own_text() == text
        stack += [(x, place) for x in node.children if not left_out(x)]


def content_slot(reference: Node, places: dict[int, int], varying: list[int]) -> Node:
    """The smallest element of the reference page that holds all places whose text is not the template's."""
    measure(reference)
    slot, first, last = reference, min(varying, default=0), max(varying, default=0)
    while inner := [x for x in slot.children if places[id(x)] <= first and last < places[id(x)] + x.size]:
        slot = inner[0]
    return slot


def marked_parts(top: Node, left_out: Callable[[Node], bool]) -> list[Node]:
    """The outermost article and main elements within ``top``, in page order."""
    marked, stack = [], [top]
    while stack:
        node = stack.pop()
        if left_out(node):
            continue
        if node.tag in ("article", "main"):
            marked.append(node)
        else:
            stack += node.children[::-1]
    return marked


def is_content(slot: Node, root: Node, left_out: Callable[[Node], bool]) -> bool:
    """Whether neither ``slot`` nor an element around it is left out."""
    stack = [root]
    while stack:
        if (node := stack.pop()) is slot:
            return True
        stack += [x for x in node.children if not left_out(x)]
    return False


def main_text(root: Node, template: frozenset[int], slot: Node | None = None) -> str:
    """The text of the content slot, a line per block; ``template`` holds the identities of template nodes.

    Without a ``slot``, the whole page is taken for it.
    """
    left_out = left_out_of(root)
    if slot and not is_content(slot, root, left_out):
        slot = None
    marked = marked_parts(slot or root, left_out)
    if slot and len(everywhere := marked_parts(root, left_out)) > len(marked):
        slot, marked = None, everywhere

    def text(template: frozenset[int]) -> str:
        blocks: list[list[str]] = [[]]
        for top in marked or [slot or root]:
            # Each part comes with the element around it, and whether an article holds it.
            todo = [(None, top, top.tag == "article")]
            while todo:
                node, part, in_article = todo.pop()
                if part is None:  # the end of a block
                    blocks.append([])
                elif isinstance(part, str):
                    if in_article or id(node) not in template:
                        blocks[-1].append(part)
                elif left_out(part) or part.tag == "header" and not marked:
                    blocks.append([])
                else:
                    if part.tag == "br":
                        blocks[-1].append(" ")
                    in_article = in_article or part.tag == "article"
                    if part.tag not in INLINE:
                        blocks.append([])
                        todo.append((part, None, in_article))
                    todo += [(part, x, in_article) for x in reversed(part.parts)]
        return "\n".join(t for b in blocks if (t := " ".join("".join(b).split())))

    # A main element whose whole text is repeated, as on copies of a page, still holds the page's content.
    return text(template) or (text(frozenset()) if marked and template else "")


def extract_text(pages: DataFrame, constant: float = 0.8, least: int = 5, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """id, url and text of every page; the text is empty where a page has none.

    A text belongs to the template if at least ``constant`` of a host's pages, and ``least`` of
    them, repeat it in the same place. Pages without a host share one template. Null and
    empty pages have no text. Nothing is dropped but for its place; repeated rows stay, and
    other columns are ignored.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url_col, r"^[a-zA-Z][\w+.-]*://([^/?#]+)", 1), F.lit("")))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    draw = F.struct(F.xxhash64("html"), "html")
    references = cut(rows.where(F.length("html") > 0).groupBy("host").agg(F.min(draw)["html"].alias("reference"), F.count("*").alias("pages")))

    # Reference pages of up to 50 MB in all are broadcast; more are joined by a shuffle.
    small = (references.agg(F.sum(F.octet_length("reference"))).first()[0] or 0) <= 50_000_000
    near = F.broadcast if small else lambda df: df

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many texts of each place of the host's reference page are the same there, and how many differ."""
        parsed: dict[str, tuple] = {}
        for batch in small_batches(batches):
            found: dict[tuple[str, int], list[int]] = {}
            for host, page, reference in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if host not in parsed:
                    parsed = {} if len(parsed) > 1000 else parsed
                    parsed[host] = (first := parse(reference)), numbered(first)
                first, places = parsed[host]
                root = parse(page)
                for place, same in texts_by_place(root, match(first, root), places):
                    found.setdefault((host, place), [0, 0])[not same] += 1
            columns = [pa.array([k[0] for k in found], pa.string()), pa.array([k[1] for k in found], pa.int32())]
            columns += [pa.array([n[i] for n in found.values()], pa.int64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(columns, ["host", "node", "same", "other"])

    shared = references.where(F.col("pages") >= least)
    aligned = rows.where(F.length("html") > 0).join(near(shared), "host").select("host", "html", "reference")
    nodes = aligned.mapInArrow(compare, "host string, node int, same long, other long").groupBy("host", "node").agg(F.sum("same").alias("same"), F.sum("other").alias("other"))
    nodes = nodes.join(shared.select("host", "pages"), "host")
    fixed = (F.col("same") >= least) & (F.col("same") >= constant * F.col("pages"))
    places = lambda kind: F.sort_array(F.collect_list(F.when(kind, F.col("node"))))
    nodes = nodes.groupBy("host").agg(places(fixed).alias("fixed"), places(~fixed | (F.col("other") > 0)).alias("varying"))
    wrappers = cut(shared.join(nodes, "host").select("host", "reference", "fixed", "varying"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsed: dict[str, tuple] = {}
        for batch in small_batches(batches):
            texts = []
            for page, host, reference, fixed, varying in zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True):
                root, template, slot = parse(page), frozenset(), None
                if reference is not None and page:
                    if host not in parsed:
                        parsed = {} if len(parsed) > 1000 else parsed
                        first = parse(reference)
                        places = numbered(first)
                        parsed[host] = first, places, content_slot(first, places, varying), set(fixed)
                    first, places, content, same = parsed[host]
                    pairs = match(first, root)
                    slot = next((b for a, b in pairs if a is content), None)
                    template = frozenset(id(b) for a, b in pairs if places[id(a)] in same and a.own_text() == b.own_text())
                texts.append(main_text(root, template, slot))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["id", "url", "text"])

    kind = rows.schema["id"].dataType.simpleString()
    joined = rows.join(near(wrappers), "host", "left").select("id", "url", "html", "host", "reference", "fixed", "varying")
    return joined.mapInArrow(extract, f"id {kind}, url string, text string").toDF(id_col, url_col, "text")
