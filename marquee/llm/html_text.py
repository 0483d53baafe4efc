"""The main text of web pages, found with a wrapper induced for each host.

Pages of a host come from a few templates. The tree of each page is aligned with that of one page of
its host by simple tree matching: two nodes match if their parents do, their tags and names are
equal, and the order of the children is kept. Matched nodes share a slot, and what has no match gets
a slot by its tag and names. Text that many pages have in one slot belongs to the template, and what
varies there is content. The counts cover all pages of the host, so each of its layouts is learned.

Content also has menus, adverts and the like that change from page to page; elements that their tag,
role, class or id names as such are left out. Where an article or main element holds the headline,
the text is taken from there.
"""

from __future__ import annotations

import html as entities
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marquee.session import stored

_TAG = re.compile(r"<(?:!--|[!?]|(/?)([a-zA-Z][^\s/>]*))")
_QUOTED = re.compile(r"""[^>"']*(?:"[^"]*"[^>"']*|'[^']*'[^>"']*)*+>""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SPACE = re.compile(r"[\x20\x09-\x0D]+")
#: Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text only, up to their end tag.
_RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes".split())
#: Elements that begin and end a block of text.
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that end an open element of the same kind.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that say what the text after them is about.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 dt th caption summary".split())
_ARTICLES = frozenset(("article", "main"))
#: Elements that never hold main text.
_ASIDE_TAGS = frozenset("nav footer aside form button select svg template head menu dialog canvas object audio video".split()) | _RAW
#: Names in a class, id or role that mark something beside the main text.
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion nav navbar navigation menu breadcrumb breadcrumbs footer contentinfo sidebar "
    "complementary widget cookie cookies consent notice notices alert popup modal overlay newsletter subscribe share sharing social related recommended search login "
    "comment comments commentlist discussion disqus replies respond".split())
#: The same for the head of a page; that of an article holds its headline.
_HEAD_NAMES = frozenset("header banner masthead".split())
#: Parts of a class that tell of a state or a variant, such as ``has-sidebar`` and ``comments-open``.
_STATES = frozenset("has is no not with without js open opened closed enabled disabled active inactive visible hidden on off".split())


class Node:
    """An element with its children, or a piece of text."""

    __slots__ = ("tag", "names", "label", "children", "text", "headline")

    def __init__(self, tag: str, names: str = "", text: str | None = None):
        self.tag, self.children, self.text = tag, [], text
        self.headline = False  # whether it holds an article's headline
        self.names, self.label = frozenset(), (tag,)
        if names:
            self._name(names)

    def _name(self, names: str) -> None:
        classes = [set(re.split(r"[^a-z0-9]+", c)) for c in names.lower().split()]
        self.names = frozenset().union(*(c for c in classes if c.isdisjoint(_STATES)))
        self.label = (self.tag, *sorted(n for n in self.names if not n.isdigit()))

    def aside(self, in_article: bool) -> bool:
        if self.tag in _ASIDE_TAGS:
            return True
        if self.headline or self.tag in ("html", "body", "main"):
            return False
        return not self.names.isdisjoint(_ASIDE_NAMES) or not in_article and (self.tag == "header" or not self.names.isdisjoint(_HEAD_NAMES))


def parse(html: str) -> Node:
    """The tree of a page; unclosed and misplaced tags are mended roughly as browsers do."""
    root = Node("")
    path, at, text_from, open_ = [root], 0, 0, Counter()
    last, quotes = html.rfind(">"), True

    def close(depth: int) -> None:
        open_.subtract(n.tag for n in path[depth:])
        del path[depth:]

    while token := _TAG.search(html, at):
        begin, (closing, tag) = token.start(), token.groups()
        if tag and begin > last:  # nothing ends it, so it is text
            at = token.end()
            continue
        if begin > text_from:
            path[-1].children.append(Node("#", text=entities.unescape(html[text_from:begin])))
        if tag is None:
            end = html.find("-->", begin + 4) + 3 if token[0] == "<!--" else html.find(">", begin) + 1
            at = text_from = end if end > 2 else len(html)
            continue
        found = _QUOTED.match(html, token.end()) if quotes else None
        quotes = found is not None  # after a quote that never ends, tags end at the next bracket
        at = text_from = found.end() if found else html.find(">", token.end()) + 1
        tag = tag.lower()
        if closing:
            if open_[tag] > 0:
                close(next(d for d in range(len(path) - 1, 0, -1) if path[d].tag == tag))
            continue
        ended = _SIBLINGS.get(tag, set()) | ({"p"} if tag in _BLOCKS else set())
        if any(open_[t] > 0 for t in ended):
            for depth in range(len(path) - 1, 0, -1):
                if path[depth].tag in ended:
                    close(depth)
                    break
                if path[depth].tag in _BLOCKS:
                    break
        rest = html[token.end():at]
        node = Node(tag, " ".join(a or b or c for a, b, c in _NAMES.findall(rest)) if "=" in rest else "")
        path[-1].children.append(node)
        if tag == "h1" and any(open_[t] > 0 for t in _ARTICLES):
            inside = next(d for d in range(len(path) - 1, 0, -1) if path[d].tag in _ARTICLES)
            while inside >= 0 and not path[inside].headline:
                path[inside].headline = True
                inside -= 1
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}[^>]*>|\Z", re.I).search(html, at)
            at = text_from = end.end()
        elif tag not in _VOID:
            path.append(node)
            open_[tag] += 1
    if text_from < len(html):
        path[-1].children.append(Node("#", text=entities.unescape(html[text_from:])))
    return root


class Block:
    """A block of a page with the blocks and lines of text in it; a line has ``text`` and no children."""

    __slots__ = ("label", "children", "text", "headline", "whole", "slot")

    def __init__(self, label: tuple[str, ...], headline: bool = False, text: str | None = None):
        self.label, self.headline, self.text, self.children = label, headline, text, []


def blocks(root: Node) -> Block:
    """The blocks of a page without what stands beside its main text."""
    top = Block(("",))
    inside, texts, ending = [top], [[]], object()

    def end_line() -> None:
        if line := _SPACE.sub(" ", "".join(texts[-1])).strip(" "):
            inside[-1].children.append(Block(("#",), text=line))
        texts[-1].clear()

    waiting, articles = [root], 0
    while waiting:
        node = waiting.pop()
        if node is ending:
            end_line()
            texts.pop()
            done = inside.pop()
            articles -= done.label[0] in _ARTICLES
            done.whole = hash((done.label, *[c.whole if c.text is None else c.text for c in done.children]))
        elif node.text is not None:
            texts[-1].append(node.text)
        elif not node.aside(articles > 0):
            if node.tag == "br":
                texts[-1].append(" ")
            if node.tag in _BLOCKS:
                end_line()
                block = Block(node.label, node.headline)
                inside[-1].children.append(block)
                inside.append(block)
                texts.append([])
                articles += node.tag in _ARTICLES
                waiting.append(ending)
            waiting += reversed(node.children)
    end_line()
    return top


def _number(*parts: str | int) -> int:
    return int.from_bytes(blake2b("\0".join(map(str, parts)).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def matched(children: list[Block], others: list[Block]) -> list[int]:
    """For each child the place of its match in ``others``, in the same order, or -1.

    Children that are the same in all their content, and alone so on both sides, match first; as many
    of them as keep the order. Between those, children match in turn if they have the same label.
    """
    key = lambda c: c.text if c.text is not None else c.whole
    ours, theirs = Counter(map(key, children)), Counter(map(key, others))
    place = {k: j for j, c in enumerate(others) if theirs[k := key(c)] == 1}
    same = [(i, place[k]) for i, c in enumerate(children) if ours[k := key(c)] == 1 and k in place]
    # the longest rising sequence of places
    ends, chain, before = [], [], {}
    for i, j in same:
        at = bisect_left(ends, j)
        before[i] = chain[at - 1] if at else None
        ends[at:at + 1], chain[at:at + 1] = [j], [(i, j)]
    anchors, pair = [], chain[-1] if chain else None
    while pair:
        anchors.append(pair)
        pair = before[pair[0]]
    found, labels = [-1] * len(children), defaultdict(list)
    for j, c in enumerate(others):
        labels[c.label].append(j)
    i, j = 0, 0
    for stop, other_stop in [*reversed(anchors), (len(children), len(others))]:
        for i in range(i, stop):
            same_label = labels.get(children[i].label, ())
            at = bisect_left(same_label, j)
            if at < len(same_label) and same_label[at] < other_stop:
                found[i], j = same_label[at], same_label[at] + 1
        if stop < len(children):
            found[stop] = other_stop
        i, j = stop + 1, other_stop + 1
    return found


def align(page: Block, reference: Block | None) -> Iterator[tuple[int, Block]]:
    """Give each block and line of a page the number of its slot.

    Yields the lines, each with the slot of what it is part of: the article, or else the nearest block
    with more in it.
    """
    page.slot = 0
    waiting = [(page, reference, 0, False)]
    while waiting:
        block, other, around, in_article = waiting.pop()
        if not in_article and (len(block.children) > 1 or block.label[0] in _ARTICLES):
            around = block.slot
        in_article |= block.label[0] in _ARTICLES
        places = matched(block.children, other.children) if other else [-1] * len(block.children)
        for child, place in zip(block.children, places):
            child.slot = _number(block.slot, place) if place >= 0 else _number(block.slot, *child.label)
            if child.text is None:
                waiting.append((child, other.children[place] if place >= 0 else None, around, in_article))
            else:
                yield around, child


class Reference:
    """The page of a host that others are aligned with."""

    def __init__(self, html: str):
        self.page = blocks(parse(html))
        self.texts = {line.text for _, line in align(self.page, None)}


@lru_cache(maxsize=64)
def _reference(html: str) -> Reference:
    """A host's reference page, kept for its next page."""
    return Reference(html)


def main_text(html: str, reference: str | None = None, wrapper: frozenset[int] = frozenset()) -> str:
    """The blocks of a page's main text, one to a line."""
    page = blocks(parse(html))
    template = {id(line) for _, line in align(page, _reference(reference).page) if _number(line.slot, line.text) in wrapper} if wrapper else set()
    marked, headline, waiting = [], False, [page]
    while waiting:
        block = waiting.pop()
        if block.label[0] in _ARTICLES and not (block.label[0] == "main" and any(c.label[0] == "article" for c in block.children)):
            marked.append(block)
        else:
            headline |= block.label[0] == "h1"
            waiting += reversed(block.children)
    with_headline = [b for b in marked if b.headline]
    if with_headline:
        return _lines(with_headline, template)
    whole, text = _lines([page], template), _lines(marked, template)
    # no headline tells which is the story, so it is the longer part
    return text if not headline and 2 * len(text) >= len(whole) else whole


def _lines(parts: list[Block], template: set[int]) -> str:
    """Lines in page order without template text; a heading stays if what it introduces varies."""
    lines, waiting = [], [(p, False) for p in reversed(parts)]
    varies: dict[int, bool] = {}
    order = list(parts)
    for block in order:
        order += block.children
    for block in reversed(order):  # children before their parents
        varies[id(block)] = id(block) not in template if block.text is not None else any(varies[id(c)] for c in block.children)
    while waiting:
        block, kept = waiting.pop()
        if block.text is not None:
            if kept or id(block) not in template:
                lines.append(block.text)
            continue
        introduces, inner = False, []
        for child in reversed(block.children):
            heading = child.label[0] in _HEADINGS
            inner.append((child, kept or heading and introduces))
            introduces = False if heading else introduces or varies[id(child)]
        waiting += inner
    return "\n".join(lines)


def wrappers(rows: DataFrame) -> DataFrame:
    """The wrapper of each host of ``rows(host, html, reference)``, as numbers of slots with their text.

    Text is template if three different pages or more have it in one slot, and at least half of the
    host's pages that have the article or block around it. Pages count once if their longest line is
    the same, of those that the host's reference page lacks: they are copies, however slightly changed.
    """

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 200) for b in batches for i in range(0, len(b), 200)):
            at, found = [], []
            for i, (html, reference) in enumerate(zip(batch.column(1), batch.column(2))):
                reference = _reference(reference.as_py())
                lines = list(align(blocks(parse(html.as_py())), reference.page))
                page = _number(max((line.text for _, line in lines if line.text not in reference.texts), key=len, default=""))
                numbers = {(around, _number(line.slot, line.text)) for around, line in lines}
                numbers |= {(around, None) for around, _ in lines}  # counts the pages with the block
                at += [i] * len(numbers)
                found += [(around, number, page) for around, number in numbers]
            columns = zip(*found) if found else [[]] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at, pa.int64())), *[pa.array(c, pa.int64()) for c in columns]], names=["host", "around", "number", "page"])

    each = rows.select("host", "html", "reference").mapInArrow(per_batch, "host string, around bigint, number bigint, page bigint")
    counts = stored(each.distinct().groupBy("host", "around", "number").agg(F.count("*").alias("n")).where("n > 2"), "page-counts")
    having = counts.where("number is null").select("host", "around", F.col("n").alias("pages"))
    return counts.where("number is not null").join(having, ["host", "around"]).where("2 * n >= pages").groupBy("host").agg(F.collect_list("number").alias("wrapper"))


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", most_broadcast: int = 32 << 20) -> DataFrame:
    """One row per row of ``pages``: id, url, ``text`` and ``n_chars``.

    Each page is compared with the wrapper of its host. Null pages count as empty and have no
    text; a page whose url is null or has no host is read without a wrapper. Repeated rows come
    back repeated; other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.col(url_col), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"), F.coalesce(host, F.lit("")).alias("host"))
    hosts = rows.where("host != ''")
    references = stored(hosts.groupBy("host").agg(F.min_by("html", F.xxhash64("html")).alias("reference")), "reference-pages")

    def with_host(rows: DataFrame, known: DataFrame, how: str) -> DataFrame:
        size = known.agg(F.coalesce(F.sum(F.length("reference") + (8 * F.size("wrapper") if "wrapper" in known.columns else 0)), F.lit(0))).first()[0]
        return rows.join(F.broadcast(known) if size <= most_broadcast else known, "host", how)

    found = stored(wrappers(with_host(hosts, references, "inner")), "wrappers")
    rows = with_host(rows, references.join(found, "host"), "left")

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), reference.as_py(), frozenset(wrapper.as_py() or ())) for html, reference, wrapper in zip(*[batch.column(n) for n in (2, 3, 4)])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["id", "url", "text"])

    kind = rows.schema["id"].dataType.simpleString()
    done = rows.select("id", "url", "html", "reference", "wrapper").mapInArrow(extracted, f"id {kind}, url string, text string")
    return done.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))


def text_of_pages(spark, root: str) -> DataFrame:
    """The main text of all ``pages``."""
    return extract(spark.read.parquet(f"{root}/pages.parquet"))
