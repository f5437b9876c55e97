"""The main text of web pages, with site templates found by counting and removed.

Pages of one site repeat the same menus, banners and footers. Every element subtree of a page is hashed, and
Spark counts on how many pages of each host it occurs. Subtrees that recur on many pages of their host are
template and go. Three rules frame this: elements that say themselves that they are not article text (menus,
forms, adverts and so on) always go, which covers hosts with few pages; a text block inside the element that
the page declares as its article stays, however often a site quotes it; and pages with the same text count as one,
so a page that exists in several copies is no template of itself.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.llm.storage import saved

#: A subtree is template if it occurs on at least this many pages and this share of its host's pages.
TEMPLATE_PAGES = 5
TEMPLATE_SHARE = 0.05
#: The templates of all sites are sent to every executor up to this many hashes of eight bytes.
BROADCAST_HASHES = 2_000_000
#: Beyond that, the pages of one host are dealt to this many parts.
HOST_PARTS = 64

#: Elements whose content is no text of the page.
_RAW = "script style noscript template textarea title svg math iframe object canvas".split()
#: Elements that hold something other than the article.
_ASIDE = set("head nav footer aside form button select dialog menu audio video".split()) | set(_RAW)
#: Elements without an end tag.
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a block; all others, unknown ones too, stand within a line.
_BLOCK = set(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search section"
    " select summary table tbody td tfoot th thead title tr ul".split()
)
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Asides that never wrap a whole page; any other may, as a site-wide form or a layout named after its sidebar does.
_NEVER_WRAPS = {"head", "nav", "footer", "aside", "header", "dialog", "menu"} | set(_RAW)
#: Declared articles with a smaller share of the text than this are teasers beside the main text.
ARTICLE_SHARE = 0.25
#: Elements in which a recurring text block is a quotation, not template.
_ARTICLE = {"article", "main"}
#: Start tags that end an open element of the listed kinds.
_CLOSES = {tag: {"p"} for tag in "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()}
_CLOSES |= {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
#: Elements beyond which a start tag closes nothing.
_SCOPES = {"table", "ul", "ol", "dl", "div", "article", "section", "main", "body", "blockquote"}

#: Words that mark menus, headers, footers, sidebars, notices, adverts, forms and comments.
_MARK = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo(?:s|ted|tion\w*)?|banners?|nav(?:s|bar|list|links?|items?|igation)?|menu(?:s|bar|list|items?)?|breadcrumbs?|header|masthead|"
    r"footer|sidebar|widgets?|related|share|sharing|social|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|newsletter|"
    r"subscri\w*|signup|login|search|contentinfo|complementary|comments?|disqus|reply|replies|respond"
)
#: Words that say where or in what shape a marked element stands.
_LAYOUT = re.compile(
    r"site|page|main|global|top|bottom|left|right|upper|lower|primary|secondary|mobile|desktop|sticky|fixed|wp|js|the|my|"
    r"wrap|wrapper|container|inner|outer|area|bar|box|block|section|panel|row|column|col|list|items?|links?|buttons?|icons?|"
    r"form|field|input|title|text|content|body|posts?|articles?|stories|media|slot|unit|tabs?|thread|\d+(?:x\d+)?"
)
_COMMENTS = re.compile(r"comment|disqus|repl(?:y|ies)|respond", re.IGNORECASE)
#: Elements whose id is the target of links to a place in the text.
_ANCHORS = {"h1", "h2", "h3", "h4", "h5", "h6", "section", "p", "a", "span", "li", "dt"}
_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|$)", re.DOTALL
)
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in _RAW}
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(\"[^\"]*\"?|'[^']*'?|[^\s>]+))?")
#: The end of a start tag that closes itself; a slash within an unquoted value does not.
_SELF_CLOSED = re.compile(r"(?<!=)(?:^|[\s\"']|(?:^|\s)[^\s\"'=]+)/$")
_BLANK = re.compile(r"\s+")


@dataclass
class Node:
    """An element: where its text blocks begin and end in the page, and what is known about it."""

    tag: str
    parent: int
    first: int
    dropped: bool
    article: bool
    #: Whether its own tag or attributes make it an aside that may still wrap the whole page.
    wrapper: bool = False
    aside: bool = False
    last: int = -1
    digest: xxhash.xxh64 = field(default_factory=lambda: xxhash.xxh64(seed=1))


@dataclass
class Page:
    """A parsed page: its text blocks in order, whether each is kept so far, and its elements."""

    blocks: list[str]
    kept: list[bool]
    nodes: list[Node]
    places: list[int] = field(default_factory=list)

    def hashes(self) -> list[int]:
        """A hash of each element's tag, text and inner elements, as signed 64-bit numbers."""
        return [n.digest.intdigest() - (1 << 63) for n in self.nodes]

    def text(self) -> str:
        return "\n\n".join(b for b, k in zip(self.blocks, self.kept, strict=True) if k)

    def keep_wrapped(self) -> None:
        """Take back the asides that hold most of the page's text, or all its articles, where no article is kept."""
        if any(n.tag in _ARTICLE and not n.dropped and n.last > n.first for n in self.nodes) or not any(n.wrapper for n in self.nodes):
            return
        ends = list(accumulate(map(len, self.blocks), initial=0))
        declared = [n for n in self.nodes if n.tag in _ARTICLE and n.last > n.first]
        opened = {
            i
            for i, n in enumerate(self.nodes)
            if n.wrapper
            and ((ends[n.last] - ends[n.first]) * 2 > ends[-1] or (not any(self.kept) and declared and all(n.first <= d.first and d.last <= n.last for d in declared)))
        }
        if opened:
            for i, node in enumerate(self.nodes[1:], 1):
                node.dropped = i not in opened and (node.aside or self.nodes[node.parent].dropped)
            self.kept = [not self.nodes[place].dropped for place in self.places]

    def keep_articles(self) -> None:
        """Keep only blocks inside the page's articles, if it declares any that hold more than teasers."""
        inside = [False] * len(self.blocks)
        for node in self.nodes:
            if node.tag in _ARTICLE and not node.dropped:
                inside[node.first : node.last] = [True] * (node.last - node.first)
        kept = [k and i for k, i in zip(self.kept, inside, strict=True)]
        size, all_size = (sum(len(b) for b, k in zip(self.blocks, some, strict=True) if k) for some in (kept, self.kept))
        if size and size >= ARTICLE_SHARE * all_size:
            self.kept = kept

    def parts(self) -> list[int]:
        """The elements with text that may be template: none inside an article, and none that holds one or, on a page
        without articles, all of the page's text."""
        holds = set()
        for node in self.nodes:
            if node.tag in _ARTICLE and not node.dropped:
                above = node.parent
                while above >= 0 and above not in holds:
                    holds.add(above)
                    above = self.nodes[above].parent
        if not holds and any(self.kept):
            first, last = self.kept.index(True), len(self.kept) - self.kept[::-1].index(True)
            holds = {i for i, n in enumerate(self.nodes) if n.first <= first and n.last >= last}
        return [i for i, n in enumerate(self.nodes) if i and n.last > n.first and not n.article and i not in holds and n.tag not in _HEADINGS]


def _marked(name: str) -> bool:
    """Whether a class, role or id as a whole names a part of the page beside the article, such as `site-footer`.

    A marker word among others, as in `search-methods`, does not count.
    """
    name = re.sub(r"(?<![a-z])(side|sign|log)-(bar|up|in)(?![a-z])", r"\1\2", name.lower())
    words = [w for w in re.split(r"[_-]+", name) if w]
    return any(map(_MARK.fullmatch, words)) and all(_MARK.fullmatch(w) or _LAYOUT.fullmatch(w) for w in words)


def _says_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _ASIDE or (tag == "header" and not in_article):
        return True
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or (name == "aria-hidden" and value.strip().lower() == "true"):
            return True
        names = name in ("class", "role") or (name == "id" and not in_article and tag not in _ANCHORS)
        if names and tag not in ("body", "html", *_ARTICLE):
            # An article's own header holds its headline.
            if any(_marked(n) for n in value.split() if not (in_article and "header" in n.lower())):
                return True
    return False


def parse_page(source: str) -> Page:
    """The text blocks and elements of a page; any text parses, closed properly or not."""
    page = Page([], [], [Node("", -1, 0, False, False)])
    nodes, at, here, line = page.nodes, 0, 0, []

    def end_block() -> None:
        text = _BLANK.sub(" ", "".join(line)).strip()
        line.clear()
        if text:
            page.blocks.append(text)
            page.kept.append(not nodes[here].dropped)
            page.places.append(here)

    def close(node: int) -> int:
        nodes[node].last = len(page.blocks)
        parent = nodes[node].parent
        nodes[parent].digest.update(nodes[node].digest.digest())
        return parent

    def add(text: str) -> None:
        if text:
            nodes[here].digest.update(text)
            if not (nodes[here].dropped and nodes[here].tag not in _BLOCK and not nodes[here].wrapper):
                line.append(html.unescape(text))

    while at < len(source):
        token = _TOKEN.search(source, at)
        if token is None:
            add(source[at:])
            break
        add(source[at : token.start()])
        at = token.end()
        closing, tag, attributes = token[1], (token[2] or "").lower(), token[3] or ""
        if not tag:
            continue
        if tag in _BLOCK:
            end_block()
        elif tag == "br":
            line.append(" ")
        if closing:
            open_node = here
            while open_node and nodes[open_node].tag != tag:
                open_node = nodes[open_node].parent
            if open_node:
                while here != open_node:
                    here = close(here)
                here = close(here)
            continue
        if tag in ("svg", "math") and _SELF_CLOSED.search(attributes):
            continue
        if tag in _RAW_END:
            end = _RAW_END[tag].search(source, at)
            at = end.start() if end else len(source)
        if tag in _VOID:
            continue
        if tag in _CLOSES:
            open_node = here
            while open_node and nodes[open_node].tag not in _CLOSES[tag] and nodes[open_node].tag not in _SCOPES:
                open_node = nodes[open_node].parent
            if open_node and nodes[open_node].tag in _CLOSES[tag]:
                while here != open_node:
                    here = close(here)
                here = close(here)
        above = nodes[here]
        aside = _says_aside(tag, attributes, above.article)
        wrapper = aside and tag in _BLOCK and tag not in _NEVER_WRAPS and not _COMMENTS.search(attributes)
        nodes.append(Node(tag, here, len(page.blocks), above.dropped or aside, above.article or tag in _ARTICLE, wrapper, aside))
        here = len(nodes) - 1
        nodes[here].digest.update(tag)
    end_block()
    while here:
        here = close(here)
    nodes[0].last = len(page.blocks)
    page.keep_wrapped()
    page.keep_articles()
    return page


def main_text(source: str | None, template: np.ndarray) -> str:
    """The text of a page without its asides and without the subtrees whose hashes are in `template`."""
    page = parse_page(source or "")
    if len(template):
        hashes, parts = page.hashes(), page.parts()
        known = np.isin(np.array([hashes[i] for i in parts], np.int64), template)
        for i in np.flatnonzero(known):
            node = page.nodes[parts[i]]
            page.kept[node.first : node.last] = [False] * (node.last - node.first)
    return page.text()


def _host() -> Column:
    """The host that a page's address names, in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def site_templates(pages: DataFrame) -> DataFrame:
    """The subtrees that recur on many pages of their host: columns `host` and `hashes`, one row per host.

    A subtree counts once per page, and pages of a host with the same text count as one page. Each list is short however large the host is, because every subtree in it
    takes up at least `TEMPLATE_SHARE` of the host's pages.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, hashes, texts = [], [], []
            for host, source in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                page = parse_page(source.as_py() or "")
                all_hashes = page.hashes()
                # The row without a hash stands for the page itself.
                found = [None, *{all_hashes[i] for i in page.parts()}]
                hosts += [host] * len(found)
                hashes += found
                texts += [xxhash.xxh64_intdigest(page.text()) - (1 << 63)] * len(found)
            columns = [pa.array(hosts, pa.string()), pa.array(hashes, pa.int64()), pa.array(texts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["host", "hash", "page"])

    sources = pages.select(_host().alias("host"), F.col("html").cast("string").alias("html"))
    found = sources.mapInArrow(count, "host string, hash bigint, page bigint")
    counts = found.groupBy("host", "hash").agg(F.count_distinct("page").alias("found"))
    counts = saved(counts.where(F.col("hash").isNull() | (F.col("found") >= TEMPLATE_PAGES)))
    sizes = counts.where("hash is null").select("host", F.col("found").alias("pages"))
    often = counts.where("hash is not null").join(sizes, "host").where(F.col("found") >= F.col("pages") * TEMPLATE_SHARE)
    return often.groupBy("host").agg(F.collect_set("hash").alias("hashes"))


def _with_templates(pages: DataFrame, templates: DataFrame, broadcast_hashes: int) -> DataFrame:
    """`pages` with `__hashes`, the template of their host; no host's pages ever gather in one task."""
    templates = templates.select(F.col("host").alias("__host"), F.col("hashes").alias("__hashes"))
    pages = pages.withColumn("__host", _host())
    total = templates.agg(F.sum(F.size("__hashes") + 8)).first()[0] or 0  # a host's name and row take some bytes too
    if total <= broadcast_hashes:
        return pages.join(F.broadcast(templates), "__host", "left").drop("__host")
    part = F.pmod(F.xxhash64("url", "html"), F.lit(HOST_PARTS))
    parts = templates.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1)).cast("array<bigint>")))
    return pages.withColumn("__part", part).join(parts, ["__host", "__part"], "left").drop("__host", "__part")


def extract_text(pages: DataFrame, broadcast_hashes: int = BROADCAST_HASHES) -> DataFrame:
    """`pages` with `text`, the main text of `html`, and `n_chars`, its length in characters.

    Blocks follow page order, separated by an empty line; white space within a block is one space. A page without
    main text, or without html, has an empty text. Pages without a host count as one site. Columns of `pages` with
    these names are replaced.
    """

    @F.arrow_udf("string")
    def text(sources: pa.Array, templates: pa.Array) -> pa.Array:
        none = np.zeros(0, np.int64)
        pairs = zip(sources, templates, strict=True)
        return pa.array([main_text(s.as_py(), t.values.to_numpy() if t.is_valid else none) for s, t in pairs], pa.string())

    joined = _with_templates(pages, saved(site_templates(pages)), broadcast_hashes)
    found = joined.withColumn("text", text(F.col("html").cast("string"), F.col("__hashes")))
    return found.withColumn("n_chars", F.length("text").cast("bigint")).drop("__hashes")
