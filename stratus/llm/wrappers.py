"""Main text of web pages, by wrappers inferred from pages of the same host.

Pages of one host share a template. Their streams of block tags and texts are
aligned into a union-free regular expression: tokens that some pages lack become
optional, and groups that follow themselves become repeated. Each place for a
text remembers on how many pages which text stood there. What most pages repeat
is the template, and what differs fills its slots: the host's content. A page's
main text is what fills slots inside its article, without the parts that no
article consists of.

All pages of a host count, equal ones once. They are dealt into groups by a hash,
each group gets a wrapper, and the groups' wrappers are aligned with each other.
"""

from __future__ import annotations

import hashlib
import html
import pickle
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from stratus.llm.common import shuffle_partitions, table

#: Comments, scripts and the like with all they hold, then tags, then text. A quote opens a value only after an equals sign.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|</?[a-zA-Z](?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+>|[^<]+|<", re.S | re.I)
TAG = re.compile(r"<(/?)([a-zA-Z][\w:-]*)(.*)", re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
#: Elements that are never part of an article's text.
ASIDE_TAGS = {"nav", "aside", "footer", "form", "button", "select", "iframe", "menu", "dialog", "head"}
#: Words in class, id or role that mark menus, notices, adverts and readers' comments.
ASIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "footer", "menu", "modal", "nav", "navigation", "newsletter", "notice", "popup", "promo", "share", "sidebar", "social", "sponsored", "subscribe"}
#: Names made of these words alone mark links to related pages; `related-work` may be a part of the article.
RELATED_NAMES = {"related", "post", "posts", "article", "articles", "story", "stories", "link", "links", "content", "news", "reading", "reads", "topics", "pages", "items", "products", "videos", "more", "list", "box", "block", "widget", "section", "container", "wrapper"}
#: Repeated groups of up to this many parts are looked for size by size, longer ones where their last parts stood before.
SHORT_GROUP, LAST_PARTS = 24, 12
#: Elements within a line of text; all others begin a new block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
MAIN = ("article", "main")
HEADING = re.compile("(?:article|main)<h[1-6][ >]")


class Text(NamedTuple):
    """The text of a block and where it stands."""

    text: str
    inside: str  # the main element around it, if any
    aside: bool  # whether it belongs to what no article consists of
    after: str  # the block tag before it

    def entry(self) -> str:
        """The text's place, length and words, as templates hold them; in place of a long text, a hash."""
        text = " ".join(self.text.split())
        return f"{self.inside}{self.after}\t{len(text)}\t{text if len(text) <= 40 else '#' + hashlib.blake2b(text.encode('utf-8', 'replace'), digest_size=8).hexdigest()}"


@lru_cache(4096)
def stands_aside(value: str) -> bool:
    """Whether a class, id or role names something that no article consists of."""
    names = [set(re.findall("[a-z]+", name)) for name in value.lower().split()]
    return any(words & ASIDE_NAMES or "related" in words and words <= RELATED_NAMES for words in names)


def parts_of(page: str) -> Iterator[str | Text]:
    """The block tags and block texts of a page in order. Tags left open close with an element around them."""
    open_: list[tuple[str, bool]] = []
    pieces: dict[tuple[str, bool], list[str]] = {}
    after = ""
    for match in TOKEN.finditer(page):
        token = match[0]
        if match[1] or token.startswith(("<!", "<?")):
            continue
        tag = TAG.match(token) if token[0] == "<" else None
        if not tag:
            names = {t for t, _ in open_}
            pieces.setdefault((next((m for m in MAIN if m in names), ""), any(a for _, a in open_)), []).append(token)
            continue
        name, marks = tag[2].lower(), NAMES.findall(tag[3])
        if name not in INLINE:
            yield from (Text(text, *where, after) for where, held in pieces.items() if (text := "".join(held)).strip())
            pieces = {}
            after = f"<{tag[1]}{name}{' ' * bool(marks)}{''.join(sorted(marks))}>"
            yield after
        if tag[1]:
            at = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == name), None)
            if at is not None:
                del open_[at:]
        elif name not in VOID and not token.endswith("/>"):
            within = any(t in MAIN for t, _ in open_)
            header, outer = name == "header" and not within, name in MAIN and not within  # an article in an article may be a comment
            open_ = [x for x in open_ if x[0] != "p"] if name == "p" else open_
            open_.append((name, name in ASIDE_TAGS or header or any(map(stands_aside, marks)) and name not in ("html", "body") and not outer))
    yield from (Text(text, *where, after) for where, held in pieces.items() if (text := "".join(held)).strip())


class Node(NamedTuple):
    """A part of a wrapper: a tag, a place for texts or a repeated group."""

    key: str
    texts: dict[str, int]  # the pages that each text was on
    group: tuple = ()
    optional: bool = False
    pages: int = 1
    chars: int = 0  # the length of all texts here that stand in main elements


def merged(a: Node, b: Node) -> Node:
    """One node for the same place on other pages. It takes over the texts of `a`."""
    for text, pages in b.texts.items():
        a.texts[text] = a.texts.get(text, 0) + pages
    return Node(a.key, a.texts, tuple(map(merged, a.group, b.group)), a.optional or b.optional, a.pages + b.pages, a.chars + b.chars)


def repeated(a: Node, b: Node) -> Node:
    """One node for two places on the same page."""
    return Node(a.key, a.texts | b.texts, tuple(map(repeated, a.group, b.group)), chars=a.chars + b.chars)


def nodes_of(parts: Iterable[str | Text]) -> list[Node]:
    """A page's parts, with groups that follow themselves folded into one."""
    nodes: list[Node] = []
    ends: dict[tuple[str, ...], list[int]] = defaultdict(list)  # where the same last parts ended before
    awaited: dict[int, list[int]] = defaultdict(list)  # where long groups would end that follow a folded one
    for part in parts:
        nodes.append(Node(part, {}) if isinstance(part, str) else Node("#", {} if part.aside else {part.entry(): 1}, chars=len(part.text) if part.inside and not part.aside else 0))
        key, end = nodes[-1].key, len(nodes)
        sizes = [*range(1, min(SHORT_GROUP, end - 1) + 1)]
        if end > SHORT_GROUP:
            before_here = ends[tuple(n.key for n in nodes[-LAST_PARTS:])]
            sizes += [*awaited.pop(end, ()), *(end - e for e in before_here if end - e > SHORT_GROUP)]
            before_here.append(end)
        for size in sizes:
            before = nodes[-size - 1]
            if before.group and len(before.group) == size and before.group[-1].key == key and all(x.key == y.key for x, y in zip(before.group, nodes[-size:])):
                nodes[-size - 1 :] = [before._replace(group=tuple(map(repeated, before.group, nodes[-size:])))]
            elif size > 1 and before.key == key and 2 * size <= end and all(nodes[-k].key == nodes[-k - size].key for k in range(1, size + 1)):
                group = tuple(map(repeated, nodes[-2 * size : -size], nodes[-size:]))
                nodes[-2 * size :] = [Node("(" + "".join(n.key for n in group) + ")+", {}, group)]
            else:
                continue
            if size > SHORT_GROUP:
                awaited[len(nodes) + size].append(size)
            break
    return nodes


def align(wrapper: list[Node], other: list[Node]) -> list[Node]:
    """The wrapper, widened to match the other's pages too."""
    out: list[Node] = []
    for same, a, b, c, d in SequenceMatcher(None, [n.key for n in wrapper], [n.key for n in other], autojunk=False).get_opcodes():
        if same == "equal":
            out += map(merged, wrapper[a:b], other[c:d])
        else:
            out += [n._replace(optional=True) for n in [*wrapper[a:b], *other[c:d]]]
    return out


def aligned(wrappers: Iterable[list[Node]]) -> list[Node]:
    """One wrapper for all. Those of the same form are merged first, and the most common form is widened by the others."""
    forms: dict[tuple, list[Node]] = {}
    for wrapper in wrappers:
        form = tuple(n.key for n in wrapper)
        forms[form] = list(map(merged, forms[form], wrapper)) if form in forms else wrapper
    first, *others = sorted(forms.items(), key=lambda f: (-max((n.pages for n in f[1]), default=0), f[0])) or [((), [])]
    out = first[1]
    for _, wrapper in others:
        out = align(out, wrapper)
    return out


def infer_wrapper(pages: list[str]) -> list[Node]:
    return aligned(nodes_of(parts_of(page)) for page in pages)


def expression(wrapper: list[Node] | tuple) -> str:
    """The wrapper as a regular expression; #text is a slot."""
    text = lambda n: next(iter(n.texts)).split("\t", 2)[2] if len(n.texts) == 1 else "#text"
    part = lambda n: f"({expression(n.group)})+" if n.group else n.key if n.key != "#" else text(n)
    return "".join(f"({part(n)})?" if n.optional else part(n) for n in wrapper)


def flat(wrapper: list[Node] | tuple) -> Iterator[Node]:
    for node in wrapper:
        yield node
        yield from flat(node.group)


def constants(wrapper: list[Node]) -> set[str]:
    """Texts that the template itself holds: those on more than half (at most 52 %, after `without_rare`) of the pages that have their place.

    Two pages are enough for that outside a main element, three inside. Where such texts make up most of what the
    host's main elements hold, its pages are versions of one article, and what they share there is content. Headings
    in main elements are content too, however many articles have the same.
    """
    often = {t: pages for n in flat(wrapper) for t, pages in n.texts.items() if 2 * pages > n.pages and pages > 1 + t.startswith(MAIN)}
    shared = sum(pages * int(t.split("\t", 2)[1]) for t, pages in often.items() if t.startswith(MAIN))
    versions = 2 * shared > sum(n.chars for n in flat(wrapper))
    return {t for t in often if not (t.startswith(MAIN) and (versions or HEADING.match(t)))}


def main_parts(parts: Iterable[str | Text]) -> list[Text]:
    """The texts in a page's main element, or without one, all; nothing of what stands aside."""
    texts = [t for t in parts if isinstance(t, Text) and not t.aside]
    region = next((m for m in MAIN if any(t.inside == m for t in texts)), "")
    return [t for t in texts if t.inside == region]


def main_text(page: str, template: set[str]) -> str:
    """What fills slots of the template in a page's main part."""
    kept = [t.text for t in main_parts(parts_of(page)) if t.entry() not in template]
    return " ".join(html.unescape(" ".join(kept)).split())


def host_of(url: str):
    return F.coalesce(F.lower(F.regexp_extract(F.col(url), "^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))


def without_rare(wrapper: list[Node] | tuple) -> list[Node]:
    """The wrapper without texts on less than a 64th of the pages that have their place. It stays small however many those are."""
    return [n._replace(texts={t: c for t, c in n.texts.items() if 64 * c >= n.pages}, group=tuple(without_rare(n.group))) for n in wrapper]


PART = T.StructType([T.StructField("host", T.StringType()), T.StructField("page", T.LongType()), T.StructField("nodes", T.BinaryType())])
WRAPPER = T.StructType([T.StructField("host", T.StringType()), T.StructField("wrapper", T.StringType()), T.StructField("template", T.ArrayType(T.StringType()))])


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One row per host: its wrapper as an expression, and the template's own texts with their places.

    Pages with the same main text count once. A host with a single page has no constant texts, since nothing tells
    them from content. Pages without a url or host share the empty one.
    """
    part, arrow = to_arrow_schema(PART), to_arrow_schema(WRAPPER)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: dict[tuple, bytes] = {}
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                parts = list(parts_of(page))
                text = "\n".join(" ".join(t.text.split()) for t in main_parts(parts))
                key = host, int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)
                nodes = pickle.dumps(nodes_of(parts))
                held[key] = min(held.get(key, nodes), nodes)
            yield pa.RecordBatch.from_pylist([{"host": h, "page": p, "nodes": n} for (h, p), n in held.items()], schema=part)

    def infer_parts(group: pa.Table) -> pa.Table:
        hosts: dict[str, dict[int, bytes]] = {}
        for host, page, nodes in zip(*(group[c].to_pylist() for c in ("host", "page", "nodes"))):
            held = hosts.setdefault(host, {})
            held[page] = min(held.get(page, nodes), nodes)
        rows = [{"host": h, "page": min(held), "nodes": pickle.dumps(without_rare(aligned(pickle.loads(held[p]) for p in sorted(held))))} for h, held in hosts.items()]
        return pa.Table.from_pylist(rows, schema=part)

    def infer(host: pa.Table) -> pa.Table:
        parts = sorted(zip(host["page"].to_pylist(), host["nodes"].to_pylist()))
        wrapper = aligned(pickle.loads(nodes) for _, nodes in parts)
        return pa.Table.from_pylist([{"host": host["host"][0].as_py(), "wrapper": expression(wrapper), "template": sorted(constants(wrapper))}], schema=arrow)

    page = pages.select(host_of("url").alias("host"), "html").where("html IS NOT NULL").mapInArrow(read, PART)
    group = F.pmod(F.xxhash64("host", "page"), F.lit(shuffle_partitions(pages.sparkSession)))
    return page.groupBy(group.alias("group")).applyInArrow(infer_parts, PART).groupBy("host").applyInArrow(infer, WRAPPER)


def extract_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page, by its host's wrapper; a null or empty html has an empty text.

    White space is one space each, character references are decoded, and blocks are joined by a space.
    """
    schema = T.StructType([pages.schema["page_id"], pages.schema["url"], T.StructField("text", T.StringType())])
    arrow = to_arrow_schema(schema)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h or "", set(t or ())) for h, t in zip(*(batch.column(c).to_pylist() for c in ("html", "template")))]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], schema=arrow)

    page = pages.select("page_id", "url", "html", host_of("url").alias("host"))
    return page.join(wrappers.select("host", "template"), "host", "left").select("page_id", "url", "html", "template").mapInArrow(extract, schema)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, data_dir, "pages")
    return extract_text(pages, infer_wrappers(pages)).withColumn("n_chars", F.length("text").cast("long"))
