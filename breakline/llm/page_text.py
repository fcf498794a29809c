"""The main text of web pages, by a style tree for each site.

Where the markup says what a part of a page is (``article``, ``nav``, ``footer``,
a class called ``comments``), it is taken at its word. What it leaves open is
judged by the site's other pages. The element trees of all pages of a host are
merged into one tree: elements with the same path of names are one node. A node
matters if it differs from page to page, measured by entropy:

- its content, by how few pages share each of its texts;
- its presentation, by how evenly the pages use different sequences of children.

A branch whose content repeats and whose presentation does not vary is furniture
and is removed. The trees are counts per host and node, which add up before
they are shuffled, so the largest host costs no more tasks than its pages do.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from breakline.llm.texts import per_text, read_table, written
from breakline.session import ship_package

#: Branches below this importance are removed, if at least ``MIN_PAGES`` pages of the site have their nodes.
MIN_IMPORTANCE = 0.4
MIN_PAGES = 5

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th "
    "thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is not shown, or is a control.
HIDDEN = frozenset("audio button canvas datalist head math noscript object option select svg template video".split())
FURNITURE = frozenset("aside dialog footer menu nav search".split())
#: Words in a class or id that name furniture, and those that do so even around an article.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies copyright footer header legal login "
    "masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promotion search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
APART_NAMES = frozenset("comment commentlist comments discussion disqus recommended related replies reply respond".split())

#: An element that ends where the next one of its kind begins, and what may lie between the two.
SIBLINGS = {"li": "ul ol menu", "dt": "dl", "dd": "dl", "tr": "table", "td": "table tr", "th": "table tr"}

OPEN, MAIN, ASIDE, NEVER = range(4)

_ATTRIBUTES = r"""(?:[^>"'=]|=\s*+"[^"]*+"|=\s*+'[^']*+'|["'=])*+"""
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|iframe|xmp)\b{_ATTRIBUTES}(?:>|\Z).*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_IS_MAIN = re.compile(r"""\brole\s*=\s*["']?main\b""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*|(?<![0-9])[0-9]{1,2}(?![0-9])")


class Page:
    """The elements and text blocks of one page, read as a browser would read faulty markup.

    ``nodes`` holds (parent, path hash, role, whether a name sets it apart, name);
    ``blocks`` holds (node, text). Elements inside a line of text are no nodes,
    unless they are left out of the text.
    """

    def __init__(self, source: str):
        self.nodes: list[tuple[int, int, int, bool, str]] = [(-1, 0, OPEN, False, "")]
        self.blocks: list[tuple[int, str]] = []
        stack, places, line, owner, at = [("", 0)], {}, [], 0, 0

        def end_line() -> None:
            text = " ".join(html.unescape("".join(line)).split()) if line else ""
            line.clear()
            if text:
                self.blocks.append((owner, text))

        def close(depth: int) -> None:
            while len(stack) > depth:
                places[stack.pop()[0]].pop()

        def last(name: str) -> int:
            return places[name][-1] if places.get(name) else 0

        for token in _TOKEN.finditer(source):
            if self.nodes[stack[-1][1]][2] != NEVER and at < token.start():
                owner = owner if line else stack[-1][1]
                line.append(source[at : token.start()])
            at = token.end()
            name = (token[3] or "").lower()
            if not name:
                continue
            if token[2]:
                depth = last(name)
                if depth:
                    if any(n in BLOCKS for n, _ in stack[depth:]):
                        end_line()
                    close(depth)
                continue
            block = name in BLOCKS
            if block:
                end_line()
                if stack[-1][0] in ("p", "head"):
                    close(len(stack) - 1)
                if name in SIBLINGS and last(name) > max(map(last, SIBLINGS[name].split())):
                    close(last(name))
            elif name == "br":
                line.append(" ")
            words = self._names(token[4]) if len(token[4]) > 3 else ()
            parent = stack[-1][1]
            around = self.nodes[parent][2]
            role = MAIN if around != NEVER and _IS_MAIN.search(token[4]) else self._role(name, words, around)
            drawing = name in ("svg", "math") and token[4].endswith("/")
            if name in VOID or drawing or not (block or role == NEVER != around):
                continue
            label = f"{name}.{'.'.join(words)}" if words else name
            path = xxhash.xxh64_intdigest(label, self.nodes[parent][1]) >> 1
            self.nodes.append((parent, path, role, bool(words), label))
            places.setdefault(name, []).append(len(stack))
            stack.append((name, len(self.nodes) - 1))
        if self.nodes[stack[-1][1]][2] != NEVER:
            owner = owner if line else stack[-1][1]
            line.append(source[at:])
        end_line()

    @staticmethod
    def _names(attributes: str) -> list[str]:
        """The words in an element's class, id and role, without long numbers, which differ from page to page."""
        found = " ".join("".join(m) for m in _NAMED.findall(attributes))
        return sorted({word.lower() for word in _WORD.findall(found)}) if found else []

    @staticmethod
    def _role(name: str, words: Iterable[str], around: int) -> int:
        """What an element is by its markup, inside an element that is ``around``."""
        if around == NEVER or name in HIDDEN or name in FURNITURE:
            return NEVER
        words = set(words) if name not in ("html", "body") else set()
        if words & APART_NAMES:
            return NEVER
        if name in ("article", "main"):
            return MAIN
        if around == MAIN:
            return NEVER if name == "form" or words & (FURNITURE_NAMES - {"header"}) else MAIN
        return ASIDE if name in ("form", "header") or words & FURNITURE_NAMES else around

    def candidates(self) -> list[tuple[int, str]]:
        """The blocks of the article or, where none is marked, those that nothing speaks against."""
        for role in (MAIN, OPEN, ASIDE):
            found = [b for b in self.blocks if self.nodes[b[0]][2] == role]
            if found:
                return found
        return []

    def branches(self) -> dict[int, list[int]]:
        """The nodes that the site's tree may judge, outermost first, each with its children.

        Plain paragraphs and headings of an article are its text, whatever other
        pages say; only branches that a class or id sets apart are open there.
        """
        kept = {node for node, _ in self.candidates()}
        role = self.nodes[min(kept)][2] if kept else NEVER
        found: dict[int, list[int]] = {}
        for k, (parent, _, own, named, label) in enumerate(self.nodes):
            whole = label.split(".")[0] in ("", "html", "body", "article", "main")
            if own == role and not whole and (role != MAIN or named or parent in found):
                found[k] = []
                if parent in found:
                    found[parent].append(k)
        return found

    def features(self) -> set[tuple[int, bool, int]]:
        """(path, is content, value): what the site's tree counts, each once a page."""
        branches, styles = self.branches(), {}
        for k, children in branches.items():
            styles.setdefault(self.nodes[k][1], []).append([self.nodes[c][4] for c in children])
        texts = {(self.nodes[k][1], True, _number(text)) for k, text in self.candidates() if k in branches}
        return texts | {(path, False, _number(repr(style))) for path, style in styles.items()}

    def text(self, tree: dict[int, tuple[float | None, float]]) -> str:
        """The main text without the branches that ``tree``, (content, presentation) by path, shows to be furniture."""
        blocks, branches = self.candidates(), self.branches() if tree else {}
        size = sum(len(text) for _, text in blocks)
        own: dict[int, int] = {}
        for node, text in blocks:
            own[node] = own.get(node, 0) + len(text)
        # (characters, sum and number of content values, of presentation values) of each branch, from the inside out
        sums: dict[int, list[float]] = {}
        for k, children in reversed(branches.items()):
            content, presentation = tree.get(self.nodes[k][1], (1.0, 1.0))
            total = [own.get(k, 0), content or 0.0, content is not None, presentation if children else 0.0, bool(children)]
            for child in children:
                total = [a + b for a, b in zip(total, sums[child])]
            sums[k] = total
        removed: set[int] = set()
        for k in branches:
            chars, content, n, presentation, n_inner = sums[k]
            importance = 1 - (1 - content / max(n, 1)) * (1 - presentation / max(n_inner, 1))
            if self.nodes[k][0] in removed or importance < MIN_IMPORTANCE and 2 * chars < size:
                removed.add(k)
        return "\n".join(text for node, text in blocks if node not in removed)


def _number(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) >> 1


_FEATURES = pa.list_(pa.struct([("node", pa.int64()), ("content", pa.bool_()), ("value", pa.int64())]))
_READ = pa.struct([("text", pa.string()), ("template", pa.int64()), ("nodes", pa.list_(pa.int64()))])


def _features(data: bytes) -> list[tuple[int, bool, int]]:
    return list(Page(data.decode("utf-8", "replace")).features())


def _read(data: bytes) -> tuple[str, int | None, list[int]]:
    """The text as far as the markup alone tells, and the nodes that it leaves open."""
    page = Page(data.decode("utf-8", "replace"))
    nodes = sorted({page.nodes[k][1] for k in page.branches()})
    return page.text({}), _number(repr(nodes)) if nodes else None, nodes


def site_trees(pages: DataFrame) -> DataFrame:
    """(host, node, content, presentation): the merged tree of each host, importances from 0 to 1.

    ``content`` is null for nodes without text of their own. ``pages`` has host and html.
    """
    found = per_text(pages.sparkSession, _features, _FEATURES, pages["html"])
    seen = pages.where("host is not null").select("host", F.explode(found).alias("f")).select("host", "f.*")
    counts = seen.groupBy("host", "node", "content", "value").agg(F.count("*").alias("n"))
    style, text = F.when(~F.col("content"), F.col("n")), F.when(F.col("content"), F.col("n"))
    nodes = counts.groupBy("host", "node").agg(
        F.sum(style).alias("n_pages"), F.sum(style * F.ln(style)).alias("alike"), F.avg(F.ln(text)).alias("shared")
    )
    most = F.ln("n_pages")
    return nodes.where(F.col("n_pages") >= MIN_PAGES).select(
        "host", "node", (1 - F.col("shared") / most).alias("content"), (1 - F.col("alike") / F.col("n_pages") / most).alias("presentation")
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of ``pages`` (page_id, url, html).

    A null or empty page, or one without an article, has an empty text. Repeated
    rows are kept. A page without a host is judged by its markup alone. An empty
    table gives an empty result.
    """
    spark = pages.sparkSession
    ship_package(spark)
    host = F.lower(F.nullif(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))
    sites = pages.select("page_id", "url", host.alias("host"), "html")
    read = sites.select("*", per_text(spark, _read, _READ, sites["html"]).alias("r")).select("*", "r.*").drop("r")
    trees = site_trees(sites)
    # Few templates serve many pages, so the trees are laid out per template, and pages need not be shuffled.
    templates = read.where("host is not null and template is not null").groupBy("host", "template").agg(F.first("nodes").alias("nodes"))
    judged = templates.select("host", "template", F.explode("nodes").alias("node")).join(trees, ["host", "node"])
    node = F.struct("node", "content", "presentation")
    known = written(judged.groupBy("host", "template").agg(F.collect_list(node).alias("tree")))

    def again(sources: pa.Array, trees: pa.Array) -> pa.Array:
        out = []
        for source, tree in zip(sources, trees):
            nodes = tree.as_py()
            values = {n["node"]: (n["content"], n["presentation"]) for n in nodes or ()}
            out.append(Page(source.as_py().decode("utf-8", "replace")).text(values) if values else None)
        return pa.array(out, pa.string())

    again.__annotations__ = {"sources": pa.Array, "trees": pa.Array, "return": pa.Array}
    # Pages without open nodes get keys of their own, so that a shuffled join spreads them.
    key = F.coalesce("template", F.xxhash64("html"))
    joined = read.withColumn("template", key).join(known, ["host", "template"], "left")
    judged_text = F.arrow_udf(again, "string")(F.when(F.col("tree").isNotNull(), F.col("html")).cast("binary"), "tree")
    return joined.select("page_id", "url", F.coalesce(judged_text, "text").alias("text"))


def page_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_text(read_table(spark, tables_dir, "pages")).select("*", F.length("text").cast("long").alias("n_chars"))
