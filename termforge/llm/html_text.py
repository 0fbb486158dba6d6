"""Main text of web pages, with the pages of a host agreeing on where it is.

Pages of one host share a layout. On each page, containers are scored by the
prose in them, and the best one's path of tags and classes, without numbers,
is a vote. The path with most votes on a host then leads to the text of all its
pages, so a page with a long menu or a short article follows the others.

The best container is often one block of several. The text is therefore that of
the article or main element around it or, without one, of the nearest container
that adds prose or the title.
"""

from __future__ import annotations

import html
import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termforge.llm.url_filter import with_address
from termforge.llm.work import slices

# Comments and elements whose content is not text, closed or not; else any tag.
# A tag that is not closed ends before the next one. No alternative fails after
# a long match, so a broken page takes no longer than a sound one.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^'"<>]|<(?![a-zA-Z/!?]))*+)"""
    r"""(?:>|(?=<)|\Z|["'][^>]*+(?:>|\Z))|<[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE)
_NAME = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements nested deeper than this belong to the one around them.
DEEPEST = 200
#: Parts that the pages of each host are dealt into.
HOST_PARTS = 32

_ARTICLES = {"article", "main"}
_CONTAINERS = {"article", "body", "div", "main", "section", "td"}
# Elements beside the article. Those of the second set are also put around whole pages.
_APART = {"aside", "button", "dialog", "footer", "menu", "nav", "select"}
_BOILERPLATE = _APART | {"form", "head", "header"}
_INLINE = {"a", "abbr", "b", "big", "cite", "code", "del", "em", "font", "i", "ins", "kbd", "mark", "q", "s",
           "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# An open element of the key ends when one of the same kind begins.
_SIBLINGS = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"},
             "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
# Words in classes, ids and roles that name parts beside the article. Those of
# the first set can hold more prose than the article does; an element with most
# of the prose that has a word of the second is a frame, as in "has-sidebar".
_WORDY = {"ad", "ads", "advert", "advertisement", "advertising", "comment", "comments", "consent", "cookie", "cookies",
          "disqus", "newsletter", "notice", "popup", "promo", "related", "sponsor", "sponsored", "subscribe"}
_ASIDE_WORDS = _WORDY | {"banner", "breadcrumb", "breadcrumbs", "footer", "header", "masthead", "menu", "nav", "navbar",
                         "navigation", "pagination", "search", "share", "sharing", "sidebar", "social", "toolbar", "widget"}
# Names of elements that hold an article.
_ARTICLE_NAMES = {"article", "content", "entry", "main", "page", "post", "story", "text"}


@dataclass(eq=False, slots=True)
class Part:
    """An element that can hold the main text or can stand beside it.

    After parsing, the counts cover the elements inside as well.
    """

    tag: str
    around: Part | None
    number: int = 0
    path: str = ""
    home: Part | None = None  # the nearest container, itself included
    marked: bool = False  # looks like a part beside the article
    apart: bool = False  # and may well hold much prose
    named: bool = False  # has a name of articles
    within: bool = False  # lies in an article or main element
    links: int = 0  # characters of links, in its own text
    own: int = 0  # other characters, in its own text
    chars: int = 0
    plain: int = 0  # chars that are in no inner part set apart
    titles: int = 0
    articles: bool = False  # is or holds an article or main element
    open_articles: bool = False  # and one that is in no inner marked part
    hidden: bool = False
    score: float = 0.0
    shown: int = 0  # chars that are not hidden
    shown_titles: int = 0
    end: int = 0  # the number after its last inner part


class Page:
    """The parts of a page in page order, and its text."""

    def __init__(self, page: str | None) -> None:
        self.root = Part("", None)
        self.root.home = self.root
        self.parts = [self.root]
        self.pieces: list[tuple[Part, str]] = []
        self._parse(page or "")
        self._hide()
        self._score()

    def _parse(self, page: str) -> None:
        stack: list[tuple[str, Part]] = [("", self.root)]
        in_link, at = 0, 0
        open_tags: Counter[str] = Counter()

        def text(raw: str) -> None:
            if raw:
                part, plain = stack[-1][1], html.unescape(raw)
                self.pieces.append((part, plain))
                if in_link:
                    part.links += len(plain.strip())
                else:
                    part.own += len(plain.strip())

        def pop() -> None:
            nonlocal in_link
            tag = stack.pop()[0]
            open_tags[tag] -= 1
            in_link -= tag == "a"

        for m in _MARKUP.finditer(page):
            text(page[at:m.start()])
            at = m.end()
            if not m["tag"]:
                continue
            tag = m["tag"].lower()
            if tag not in _INLINE:
                self.pieces.append((stack[-1][1], " "))
            if m["close"]:
                if open_tags[tag]:
                    while stack[-1][0] != tag:
                        pop()
                    pop()
                continue
            if tag in _EMPTY:
                continue
            if any(open_tags[t] for t in _SIBLINGS.get(tag, ())):
                for i in range(len(stack) - 1, max(0, len(stack) - 1 - DEEPEST), -1):
                    if stack[i][0] in _SIBLINGS[tag]:
                        while len(stack) > i:
                            pop()
                        break
                    if stack[i][0] in _CONTAINERS - _SIBLINGS[tag] or stack[i][0] in ("ul", "ol", "table", "dl"):
                        break
            in_link += tag == "a"
            open_tags[tag] += 1
            around = stack[-1][1]
            stack.append((tag, around if len(stack) > DEEPEST else self._part(tag, m["attributes"], around)))
        text(page[at:])

    def _part(self, tag: str, attributes: str, around: Part) -> Part:
        """A new part for the element, or ``around`` if it needs none of its own."""
        around.titles += tag == "h1"
        names = {k.lower(): a or b or c for k, a, b, c in _NAME.findall(attributes)} if attributes else {}
        within = around.within or around.tag in _ARTICLES
        known, marked, words = set(), tag in _BOILERPLATE, set()
        if names and tag not in ("html", "body"):
            known = set(" ".join(names.values()).lower().split())
            # Articles are named by whole names only: "share-enabled" says what one has.
            words = (known if tag in _ARTICLES else set(re.split(r"[^a-z]+", " ".join(known)))) & _ASIDE_WORDS
        if within:  # the header of an article has its title
            marked = marked and tag != "header"
            words.discard("header")
        marked = marked or bool(words)
        if not marked and tag not in _CONTAINERS:
            return around
        part = Part(tag, around, len(self.parts), around.path, around.home, marked, within=within)
        part.apart = tag in _APART or bool(words & _WORDY)
        part.named = bool(known & _ARTICLE_NAMES)
        part.articles = part.open_articles = tag in _ARTICLES
        if tag in _CONTAINERS:
            kind = ".".join([tag, *sorted(re.sub(r"[0-9]+", "", names.get("class", "")).split())])
            part.path, part.home = sys.intern(f"{around.path}/{kind}"), part
        self.parts.append(part)
        return part

    def _hide(self) -> None:
        """Hides marked parts with all in them, but not those around the article."""
        for part in reversed(self.parts):
            part.chars += part.own
            part.plain += part.own
            part.end = max(part.end, part.number + 1)
            outer = part.around
            if outer:
                outer.chars += part.chars
                outer.plain += 0 if part.apart else part.plain
                outer.articles |= part.articles
                outer.open_articles |= part.open_articles and not part.marked
                outer.end = max(outer.end, part.end)
        titles = [p.titles for p in self.parts]
        for part in reversed(self.parts[1:]):
            titles[part.around.number] += titles[part.number]
        frames = [self.root] * len(self.parts)  # the innermost marked part around each that is not hidden
        for part in self.parts[1:]:
            frame = frames[part.around.number]
            part.hidden = part.around.hidden or part.marked and not self._frames_article(part, frame, titles[part.number])
            frames[part.number] = part if part.marked else frame

    def _frames_article(self, part: Part, frame: Part, titles: int) -> bool:
        """Whether a marked part is around the article and not beside it."""
        if part.apart:
            return not frame.open_articles and 2 * part.chars > self.root.chars and bool(
                part.articles or part.named or titles)
        most = 2 * part.plain > self.root.plain
        return part.within and most if frame.open_articles else part.articles or most

    def _score(self) -> None:
        """A container gets the full length of the text in its own blocks, the
        one around it half; text of links counts against them."""
        for part in reversed(self.parts):
            if part.hidden:
                continue
            prose = part.own - part.links
            part.home.score += prose
            if part.home.around:
                part.home.around.home.score += prose / 2
            part.shown += part.own
            part.shown_titles += part.titles
            if part.around:
                part.around.shown += part.shown
                part.around.shown_titles += part.shown_titles

    def containers(self) -> list[Part]:
        """The containers that are not hidden."""
        return [p for p in self.parts if p.home is p and not p.hidden]

    def best(self) -> Part:
        """The container with most prose, the first of equals."""
        return max(self.containers(), key=lambda p: p.score)

    def text(self, blocks: list[Part]) -> str:
        """The text of the parts, in page order, without what is hidden in them."""
        chosen = bytearray(len(self.parts))
        for block in blocks:
            if not chosen[block.number]:
                chosen[block.number:block.end] = b"\1" * (block.end - block.number)
        return " ".join("".join(t for p, t in self.pieces if chosen[p.number] and not p.hidden).split())


def _is_body(part: Part) -> bool:
    return part.tag in ("", "body")


def _whole(block: Part, wide: bool) -> Part:
    """The container with all of the text that ``block`` is a part of; the
    page's body only if ``wide``."""
    line = [block]
    while line[-1].around:
        line.append(line[-1].around.home)
    articles = [p for p in line if p.tag in _ARTICLES]
    if articles:
        return articles[-1]
    if not wide:
        line = [block, *(p for p in line[1:] if not _is_body(p))]
    more = next((i for i, p in enumerate(line) if p.shown > block.shown), 0)
    title = next((i for i, p in enumerate(line) if p.shown_titles), 0)
    return line[max(more, title)]


def best_place(page: str | None) -> tuple[str | None, bool]:
    """The path of the container with most prose, None without text; and
    whether its text goes on in the page's body, outside any other container."""
    best = Page(page).best()
    return (best.path, _is_body(_whole(best, True))) if best.score > 0 else (None, False)


def best_path(page: str | None) -> str | None:
    """The path of the container with most prose, the first of equals; None without text."""
    return best_place(page)[0]


def main_text(page: str | None, path: str | None, wide: bool | None = None) -> str:
    """The text around ``path``, or around the page's own best path if it has none there.

    ``wide`` says whether the text may go on in the page's body; if null, the
    page decides. Character references are decoded, white space inside a block
    becomes one space, and blocks are joined by one.
    """
    parsed = Page(page)
    found, best = parsed.containers(), parsed.best()
    for wanted, far in ((path, wide), (best.path, None)):
        blocks = [p for p in found if p.path == wanted and (p.shown or p.links)]
        text = parsed.text([_whole(p, far is None or far) for p in blocks])
        if text:
            return text
    return parsed.text([best])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html, ...) with the column text instead of html, one row each.

    Pages without a host agree among themselves. A null html is an empty page,
    whose text is empty. A column text of the input is replaced. The pages of
    a host are dealt into ``HOST_PARTS`` parts, each with a copy of the host's
    path, so that no task gets all pages of a large host.
    """
    own = [c for c in pages.columns if c not in ("html", "text")]
    hosts = with_address(pages.select("url", "html")).select("host", "html")

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            places = [best_place(h) for h in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("host"), pa.array([p for p, _ in places], pa.string()), pa.array([w for _, w in places], pa.bool_())],
                ["host", "path", "wide"])

    votes = hosts.mapInArrow(vote, "host string, path string, wide boolean").where("path is not null").groupBy(
        "host", "path").agg(F.count(F.lit(1)).alias("n"), F.count_if("wide").alias("n_wide"))
    winners = votes.groupBy(F.col("host").alias("_host")).agg(
        F.max_by(F.struct("path", (2 * F.col("n_wide") > F.col("n")).alias("wide")), F.struct("n", "path")).alias("_place")).withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_html"):
            texts = [main_text(*page) for page in zip(*(part.column(c).to_pylist() for c in ("_html", "_path", "_wide")))]
            yield pa.RecordBatch.from_arrays([*part.columns[:-3], pa.array(texts, pa.string())], [*own, "text"])

    located = with_address(pages.select(F.struct(*own).alias("_own"), "url", F.col("html").alias("_html"))).select(
        "_own", "_html", F.col("host").alias("_host"), (F.monotonically_increasing_id() % HOST_PARTS).cast("int").alias("_part"))
    joined = located.join(winners, ["_host", "_part"], "left").select(*(F.col("_own")[c].alias(c) for c in own), "_html",
        F.col("_place.path").alias("_path"), F.col("_place.wide").alias("_wide"))
    schema = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in own)
    return joined.mapInArrow(extract, f"{schema}, text string")
