"""Main text of web pages by wrapper induction: what a host's pages share is its template, what varies is content.

Each page becomes a tree of block elements, repeated siblings merged. The pages of a host are aligned with the host's
most common tree by simple tree matching. Text that never changes does not tell where the article is; the region
that holds the varying text is the article, with all that stands in it. Menus, adverts and other furniture that vary too
are told by their elements and names, unless such an element wraps the article itself.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache
from html import unescape

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import annotate, free_name, small_enough, stored

#: Elements whose start and end separate blocks of text; all others run within a line.
BLOCKS = frozenset("""html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr
td th caption blockquote pre figure figcaption address hr details summary center header footer nav aside form fieldset
menu dialog head title""".split())
#: Elements that hold regions rather than one block of text.
REGIONS = frozenset("html body main article section div center td table tbody tr".split())
#: Elements whose content is no text of the page.
RAW = frozenset("script style noscript template iframe textarea svg object select button math canvas video audio".split())
#: Of these, the ones that hide the rest of the page if they are not closed.
HIDES_REST = frozenset("script style noscript iframe textarea".split())
#: Elements that never hold an article's text.
FURNITURE = frozenset("head title nav footer aside form menu dialog fieldset header".split())
#: Words in class, id and role attributes that mark furniture.
FURNITURE_NAMES = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner
cookie cookies consent gdpr notice notices alert popup modal overlay menu nav navbar navigation breadcrumb breadcrumbs
sidebar complementary footer contentinfo masthead comment comments disqus replies respond share sharing social related
recommended newsletter subscribe subscription login search pagination pager""".split())
#: Furniture by element, whatever it holds. Forms and names mark a wrapper as well, such as ``has-sidebar``.
NEVER_WRAPS = frozenset("head title nav footer aside menu".split())
_VOID = frozenset("hr br img input meta link area base col embed source track wbr".split())
#: Starting one of these ends an open paragraph; list items, cells and rows end their own kind.
_ENDS_ITS_KIND = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<(?=/?[a-zA-Z])[^>]*(?:>|\Z)|([^<]+|<)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements nested deeper belong to their ancestor at this depth.
DEEPEST = 100
#: The part of a region's text that one part must hold for the article to lie in it.
HOLDS = 0.8
#: Hosts whose wrappers are sent to every executor; with more, pages and wrappers are joined by a shuffle.
BROADCAST_HOSTS = 20_000


def element_ends(tag: str, html: str) -> dict[int, int]:
    """Where each closed ``tag`` element ends, by the end of its start tag; self-closed svg and math have no content."""
    ends: dict[int, int] = {}
    opened: list[int] = []
    for found in re.finditer(rf"""<(/?){tag}(?=[\s/>])((?:[^>"']|"[^"]*"|'[^']*')*)>""", html, re.I):
        if not found[1]:
            if tag not in ("svg", "math") or not found[2].endswith("/"):
                opened.append(found.end())
        elif opened:
            ends[opened.pop()] = found.end()
    return ends


def blocks_of(html: str) -> list[tuple[str, str]]:
    """(path, text) of every block of text in page order; paths name the elements around it, furniture with a ``!``."""
    out: list[tuple[str, str]] = []
    open_tags: list[str] = []
    paths: list[str] = [""]
    line: list[str] = []
    ends_of: dict[str, dict[int, int]] = {}

    def flush() -> None:
        if line:
            text = " ".join(unescape("".join(line)).split())
            line.clear()
            if text:
                out.append((paths[min(len(paths) - 1, DEEPEST)], text))

    def close(to: int) -> None:
        flush()
        del open_tags[to:], paths[to + 1:]

    at = 0
    while at < len(html):
        token = _TOKEN.match(html, at)
        at = token.end()
        end, tag, attributes, text = token.groups()
        if text is not None:
            line.append(text)
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag in HIDES_REST and not end:
            closing = re.compile(f"</{tag}\\s*>", re.I).search(html, at)
            at = closing.end() if closing else len(html)
        elif tag in RAW and not end:
            if tag not in ends_of:
                ends_of[tag] = element_ends(tag, html)
            at = ends_of[tag].get(at, at)
        elif tag == "br":
            line.append(" ")
        elif tag not in BLOCKS:
            continue
        elif end:
            if tag in open_tags:
                close(len(open_tags) - 1 - open_tags[::-1].index(tag))
            else:
                flush()
        else:
            ends = _ENDS_ITS_KIND.get(tag, ())
            if open_tags and (open_tags[-1] == "p" or open_tags[-1] in ends):
                close(len(open_tags) - 1)
                if tag == "tr" and open_tags and open_tags[-1] == "tr":
                    close(len(open_tags) - 1)
            flush()
            if tag not in _VOID:
                names = {w for m in _NAMES.findall(attributes) for w in re.split(r"[^a-z]+", "".join(m).lower()) if w}
                inside = any(x in ("article", "main") for x in open_tags)
                marked = tag in FURNITURE and not (tag == "header" and inside) or bool(names & FURNITURE_NAMES) and tag not in ("html", "body", "main", "article")
                open_tags.append(tag)
                paths.append(f"{paths[-1]}/{'!' * marked}{'.'.join([tag, *sorted(names)])}" if len(paths) <= DEEPEST else paths[-1])
    flush()
    return out


def tree_of(paths: list[str]) -> dict:
    """Nested children by label, in page order."""
    tree: dict = {}
    for path in paths:
        node = tree
        for label in path.split("/")[1:]:
            node = node.setdefault(label, {})
    return tree


def aligned(page: dict, host: dict, path: str = "") -> tuple[int, list[str]]:
    """Simple tree matching: the largest set of nodes that both trees have in the same order, as paths."""
    a, b = list(page), list(host)
    best: list[list[tuple[int, list[str]]]] = [[(0, [])] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, label in enumerate(a, 1):
        for j, other in enumerate(b, 1):
            best[i][j] = max(best[i - 1][j], best[i][j - 1], key=lambda x: x[0])
            if label == other:
                below, paths = aligned(page[label], host[label], f"{path}/{label}")
                if (size := best[i - 1][j - 1][0] + below + 1) > best[i][j][0]:
                    best[i][j] = size, [*best[i - 1][j - 1][1], f"{path}/{label}", *paths]
    return best[-1][-1]


@lru_cache(maxsize=4096)
def common_paths(page: str, host: str) -> frozenset[str]:
    return frozenset(aligned(json.loads(page), json.loads(host))[1])


def marked(path: str) -> list[str]:
    """The beginnings of ``path`` that end in an element marked as furniture, the outermost first."""
    return [path[:m.end()] for m in re.finditer("/![^/]*", path)] if "/!" in path else []


def is_furniture(path: str, wraps: frozenset[str] = frozenset()) -> bool:
    return any(m not in wraps for m in marked(path))


def elements(path: str) -> list[str]:
    return [label.split(".")[0].lstrip("!") for label in path.split("/")]


@lru_cache(maxsize=4096)
def wrapping(slots: tuple[tuple[str, bool, int], ...]) -> frozenset[str]:
    """Elements marked as furniture that wrap the article: they hold most of the varying text, and the titles if there are any."""
    varying = [s for s in slots if s[1]] or slots
    wraps: set[str] = set()
    while True:
        chars: dict[str, int] = {}
        titled: set[str] = set()
        for path, _, n in varying:
            around = next((m for m in marked(path) if m not in wraps), "")
            chars[around] = chars.get(around, 0) + n
            if {"h1", "h2"} & set(elements(path)):
                titled.add(around)
        free = chars.pop("", 0)
        able = {m: n for m, n in chars.items() if elements(m)[-1] not in NEVER_WRAPS}
        most = max(able, key=able.get, default="")
        if not most or able[most] < HOLDS * (free + able[most]) or "" in titled and most not in titled:
            return frozenset(wraps)
        wraps.add(most)


@lru_cache(maxsize=4096)
def article_region(slots: tuple[tuple[str, bool, int], ...]) -> str:
    """The path of the region that holds a host's varying text, from its slots' statistics.

    The region is never a part of an article or main element, and never leaves the pages' titles outside.
    """
    wraps = wrapping(slots)
    own = [s for s in slots if not is_furniture(s[0], wraps)]
    varying = [s for s in own if s[1]] or own
    titles = next((t for h in ("h1", "h2") if (t := [s[0] for s in varying if h in elements(s[0])])), [])
    region = ""
    while True:
        parts: dict[str, int] = {}
        for path, _, chars in varying:
            if path.startswith(f"{region}/"):
                part = path[len(region) + 1:].split("/")[0]
                parts[part] = parts.get(part, 0) + chars
        total = sum(parts.values()) + sum(s[2] for s in varying if s[0] == region)
        part = max(parts, key=parts.get, default="")
        if not part or part[0] != "!" and part.split(".")[0] not in REGIONS or parts[part] < HOLDS * total:
            break
        inner = f"{region}/{part}"
        if any(t.startswith(f"{region}/") and not t.startswith(f"{inner}/") for t in titles):
            break
        region = inner
    around = elements(region)
    for tag in ("article", "main"):
        if tag in around:
            return "/".join(region.split("/")[:around.index(tag) + 1])
    return region


def surveyor() -> Callable[..., map]:
    """The function that gives some pages' trees, the hash and length of the text at each path, and a hash of it all."""
    from xxhash import xxh3_64_intdigest

    def survey(html: bytes | None) -> tuple:
        texts: dict[str, list[str]] = {}
        for path, text in blocks_of(html.decode("utf-8", "replace") if html else ""):
            texts.setdefault(path, []).append(text)
        hashes = [xxh3_64_intdigest("\n".join(t)) - (1 << 63) for t in texts.values()]
        chars = [sum(map(len, t)) for t in texts.values()]
        wraps = wrapping(tuple((p, True, n) for p, n in zip(texts, chars)))
        own = "\n".join(f"{p} {h}" for p, h in zip(texts, hashes) if not is_furniture(p, wraps))
        return (json.dumps(tree_of(list(texts))), list(texts), hashes, chars,
                xxh3_64_intdigest(own) - (1 << 63))

    return lambda pages: map(survey, pages)


def wrappers(pages: DataFrame, html: str, host: str) -> DataFrame:
    """One row per host: its slots, with whether the text varies, and its characters.

    Pages that differ in furniture only count once. Text that a single page has is not known to be template: it varies.
    """
    seen = annotate(pages.select(F.col(host).alias("host"), F.col(html).alias("html")), ["html"],
                    "tree string, paths array<string>, hashes array<long>, chars array<long>, print long", surveyor)
    seen = stored(seen.select("host", "found.*").dropDuplicates(["host", "print"]), "page-trees")
    common = (seen.groupBy("host", "tree").count().groupBy("host")
              .agg(F.max_by("tree", F.struct("count", "tree")).alias("host_tree")))

    def match(trees: list[bytes], host_trees: list[bytes], paths: list[list[str]]):
        for tree, host_tree, own in zip(trees, host_trees, paths):
            both = common_paths(tree.decode(), host_tree.decode())
            yield ([p in both for p in own],)

    matched = annotate(seen.join(small_enough(common, BROADCAST_HOSTS), "host"), ["tree", "host_tree", "paths"],
                       "matched array<boolean>", lambda: match)
    slots = matched.select("host", F.explode(F.arrays_zip("paths", "hashes", "chars", "found.matched")).alias("x"))
    slots = (slots.where("x.matched").groupBy("host", F.col("x.paths").alias("path"))
             .agg(((F.min("x.hashes") != F.max("x.hashes")) | (F.count("*") == 1)).alias("varies"), F.sum("x.chars").alias("chars")))
    return slots.groupBy("host").agg(F.sort_array(F.collect_list(F.struct("path", "varies", "chars"))).alias("slots"))


def main_text(html: bytes | None, slots: list[dict] | None) -> str:
    """The blocks of a page in its host's article region; of the page's own region if it lacks the host's."""
    blocks = blocks_of(html.decode("utf-8", "replace") if html else "")

    def inside(known: tuple[tuple[str, bool, int], ...]) -> list[str]:
        region, wraps = article_region(known), wrapping(known)
        return [t for p, t in blocks if (p == region or p.startswith(f"{region}/")) and not is_furniture(p, wraps)]

    found = inside(tuple((s["path"], s["varies"], s["chars"]) for s in slots)) if slots else []
    return "\n".join(found or inside(tuple((p, True, len(t)) for p, t in blocks)))


def extract_text(pages: DataFrame, html: str = "html", url: str = "url", into: str = "text") -> DataFrame:
    """``pages`` with the main text of each page, its blocks joined by line ends.

    White space within a block becomes one space and character references are decoded. Null and empty pages, and
    pages without an article, give an empty text. Pages without a host form a host of their own. Repeated pages
    count once when the template is learned. Text inside the article stays even if all pages of the host have it.
    """
    host, slots, found = (free_name(pages, x) for x in ("host", "slots", "main"))
    named = pages.withColumn(host, F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit("")))
    learned = small_enough(stored(wrappers(named, html, host), "wrappers").toDF(host, slots), BROADCAST_HOSTS)
    out = annotate(named.join(learned, host, "left"), [html, slots], "text string",
                   lambda: lambda *columns: ((main_text(*x),) for x in zip(*columns)), found)
    return out.withColumn(into, F.col(found)["text"]).drop(host, slots, found)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
