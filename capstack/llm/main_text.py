"""The main text of web pages by site style trees.

The pages of a host are merged into one tree of elements, where an element is the
path of tags and classes that leads to it. An element's importance combines two
entropies over the host's pages: how varied its presentation is (the sequences of
its children) and how varied its content is (the text blocks below it). Menus and
notices repeat and score low; articles score high. Elements below LEAST_IMPORTANCE
are removed from every page together with all they contain.

Few pages say little about a host. So elements whose tag or class names them as
navigation, adverts, comments and the like have no importance from the start, and
within an article the plain text elements keep theirs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capstack.llm.schemas import with_columns
from capstack.session import cut_lineage

LEAST_IMPORTANCE = 0.2
#: How much an element's own presentation loses weight with each further style.
DECAY = 0.9
#: A host needs so many pages with an element before entropy can condemn it.
LEAST_PAGES = 10
#: Removed elements are sent to all tasks up to this many rows (about 100 MB).
SENT_TO_ALL = 1_000_000

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<![^>]*>|<\?[^>]*>"
    r"|<(script|style|noscript|template|textarea|svg|title|select|iframe)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
           "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub",
           "sup", "time", "tt", "u", "var", "wbr"}
_EMPTY = {"area", "base", "col", "embed", "hr", "input", "link", "meta", "param", "source", "track"}
_TEXT = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "blockquote", "pre",
         "table", "tbody", "thead", "tr", "td", "th", "figure", "figcaption", "section", "div"}
_CLOSED_BY_ITSELF = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
_CHROME_TAGS = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "head"}
_CHROME_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|menu|modal|"
    r"nav\w*|newsletter|notices?|popup|promo\w*|related|replies|share|sidebar|social|sponsor\w*|subscribe|"
    r"toolbar|widgets?)(?:$|[\s_-])", re.IGNORECASE)
_HEADER_NAMES = re.compile(r"(?:^|[\s_-])header(?:$|[\s_-])", re.IGNORECASE)
_COMMENT_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|replies|reply)(?:$|[\s_-])", re.IGNORECASE)
#: Names like "has-sidebar" tell what stands beside or within an element, not what it is.
_LAYOUT_NAMES = re.compile(r"(?:^|(?<=\s)|[_-])(?:has|no|with|without)[_-][\w-]+", re.IGNORECASE)
_MAIN = {"article", "main"}
_WHOLE_PAGE = {"html", "body"}


def text_blocks(html: str | None) -> Iterator[tuple[tuple[str, ...], str]]:
    """The blocks of a page in order: the elements around each and its text.

    An element is written as its tag and names, like "div.menu". Inline tags do
    not end a block. Unclosed and stray tags are tolerated."""
    stack: list[str] = []
    held: list[str] = []
    page, at = html or "", 0
    for tag in _TAG.finditer(page):
        held.append(page[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name in _INLINE or not name:
            if name == "br":
                held.append(" ")
            continue
        if text := " ".join(unescape("".join(held)).split()):
            yield tuple(stack), text
        held = []
        opened = [element.partition(".")[0] for element in stack]
        if tag[2]:
            if name in opened:
                del stack[len(opened) - 1 - opened[::-1].index(name):]
        elif name not in _EMPTY:
            if name in _CLOSED_BY_ITSELF and opened and opened[-1] == name or opened[-1:] == ["p"]:
                stack.pop()
            names = " ".join("".join(found) for found in _NAMES.findall(tag[4])) if tag[4] else ""
            stack.append(f"{name}.{names}" if names else name)
    held.append(page[at:])
    if text := " ".join(unescape("".join(held)).split()):
        yield tuple(stack), text


def _is_chrome(element: str, within_main: bool) -> bool:
    tag, _, names = element.partition(".")
    if tag in _WHOLE_PAGE:
        return False
    names = _LAYOUT_NAMES.sub("", names)
    # An article's own header holds its headline.
    header = not within_main and (tag == "header" or _HEADER_NAMES.search(names))
    return tag in _CHROME_TAGS or bool(header or _CHROME_NAMES.search(names))


def _article(path: tuple[str, ...]) -> int | None:
    """The place of the outermost article in a path; comments are none."""
    for i, element in enumerate(path):
        tag, _, names = element.partition(".")
        if tag not in _WHOLE_PAGE and _COMMENT_NAMES.search(_LAYOUT_NAMES.sub("", names)):
            return None
        if tag in _MAIN:
            return i
    return None


def _number(*parts: str) -> int:
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "surrogatepass"), digest_size=8).digest(),
                          "little", signed=True)


def host_of(url: Column) -> Column:
    """The lower-case host of an address; empty for null and odd addresses."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^\s*(?:[A-Za-z][\w+.-]*:)?//([^/?#\s]*)", 1))


def site_elements(pages: DataFrame) -> DataFrame:
    """(host, element, kind, feature, pages): on how many pages of a host an
    element has a style, that is a sequence of children, or holds a text block."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter = Counter()
            for host, html in zip(batch["host"], batch["html"]):
                children: dict[tuple[str, ...], list[str]] = {}
                texts = set()
                for path, text in text_blocks(html):
                    block = _number(text)
                    for depth in range(1, len(path) + 1):
                        below = children.setdefault(path[:depth], [])
                        child = path[depth] if depth < len(path) else "text"
                        if below[-1:] != [child]:
                            below.append(child)
                        texts.add((path[:depth], block))
                numbers = {path: _number(*path) for path in children}
                seen.update((host, numbers[path], "style", _number(*below)) for path, below in children.items())
                seen.update((host, numbers[path], "text", block) for path, block in texts)
            yield pd.DataFrame([(*key, n) for key, n in seen.items()],
                               columns=["host", "element", "kind", "feature", "pages"])

    parts = pages.select(host_of(F.col("url")).alias("host"), "html").mapInPandas(
        count, "host string, element long, kind string, feature long, pages long")
    return parts.groupBy("host", "element", "kind", "feature").agg(F.sum("pages").alias("pages"))


def unimportant_elements(pages: DataFrame) -> DataFrame:
    """(host, element) of the elements that carry little on their host."""
    def sum_of(kind: str, value: Column) -> Column:
        return F.sum(F.when(F.col("kind") == kind, value))

    n, log = F.col("pages"), F.log(F.col("pages"))
    # For page counts n of an element's features the entropy is ln N - sum(n ln n) / N.
    found = site_elements(pages).groupBy("host", "element").agg(
        sum_of("style", n).alias("on_pages"), sum_of("style", n * log).alias("styles_log"),
        F.count_if(F.col("kind") == "style").alias("styles"),
        sum_of("text", n).alias("texts"), sum_of("text", n * log).alias("texts_log"))
    spread = F.log(F.col("on_pages"))
    presentation = (spread - F.col("styles_log") / F.col("on_pages")) / spread
    content = 1 - F.col("texts_log") / F.col("texts") / spread
    own = F.pow(F.lit(DECAY), F.col("styles"))
    importance = (1 - own) * presentation + own * content
    return found.where((F.col("on_pages") >= LEAST_PAGES) & (importance < LEAST_IMPORTANCE)).select("host", "element")


def main_text(html: str | None, removed: set[int]) -> str:
    """The blocks of a page that stay when the removed elements are cut out."""
    blocks = list(text_blocks(html))
    articles: Counter = Counter()
    for path, text in blocks:
        if (root := _article(path)) is not None:
            articles[path[:root + 1]] += len(text)
    # What encloses the longest article is not judged by its names.
    longest = max(articles, key=articles.get, default=())
    kept = []
    for path, text in blocks:
        root = _article(path)
        if articles and root is None or any(
                _is_chrome(e, root is not None and i > root) for i, e in enumerate(path) if path[:i + 1] != longest[:i + 1]):
            continue
        # The article itself and its unnamed text elements stay even where all pages are copies.
        safe = 0 if root is None else root + 1
        while root is not None and safe < len(path) and path[safe] in _TEXT:
            safe += 1
        if not removed or not any(_number(*path[:i]) in removed for i in range(safe + 1, len(path) + 1)):
            kept.append(text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) with the main text of every row of pages.

    pages has page_id, url and html. A null, empty or textless page has an empty
    text. Pages without a host are judged together. Repeated rows stay."""
    removed = cut_lineage(unimportant_elements(pages).groupBy(F.col("host").alias("_host"))
                          .agg(F.collect_list("element").alias("removed")))
    elements = removed.agg(F.sum(F.size("removed"))).first()[0] or 0
    read = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    if elements:
        small = F.broadcast(removed) if elements <= SENT_TO_ALL else removed
        read = read.join(small, F.col("host") == F.col("_host"), "left").drop("_host")
    else:
        read = read.withColumn("removed", F.lit(None).cast("array<long>"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(html, set() if cut is None else set(cut))
                     for html, cut in zip(batch["html"], batch["removed"])]
            yield batch[["page_id", "url"]].assign(text=texts)

    return read.select("page_id", "url", "html", "removed").mapInPandas(
        extract, with_columns(pages.select("page_id", "url"), "text string"))
