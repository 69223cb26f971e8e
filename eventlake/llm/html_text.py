"""The main text of web pages, without what belongs to the site rather than the page.

Some of a page's surroundings name themselves by tag, role or class.  The rest
shows by repetition: element subtrees are hashed, Spark counts on how many pages
of a host each occurs, and subtrees that recur there are deleted.  Paragraphs of
an article are its own even if other pages quote them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that never hold an article's text.
NO_TEXT = frozenset("head nav aside footer form noscript template iframe svg math button select object canvas dialog "
                    "audio video".split())
RAW = frozenset("script style textarea title xmp noembed noframes".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu form".split())
# Parts of class names and ids that mark menus, notices, adverts, comments and the like.
MARKS = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
                  "consent cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice "
                  "pagination popup promo related respond share sharing sidebar signup social sponsor sponsored "
                  "subscribe toolbar widget".split())
# Before such a part, these tell of an element's surroundings or settings, as in "has-sidebar".
ABOUT = frozenset("has no with without hide show layout".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th tr ul ol dl table tbody figcaption".split())
BLOCKS = PROSE | NO_TEXT | frozenset("html body div section article main header address center details figure fieldset "
                                     "hgroup summary thead tfoot caption hr".split())
# A start tag ends these open ones, up to the nearest of the second set.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z))""",
                 re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _names_mark(value: str) -> bool:
    """Whether one of the names in a class or id is that of a menu, notice or the like."""
    for name in value.split():
        parts = [part.lower() for part in NAME_PART.findall(name)]
        if any(part in MARKS and not ABOUT.intersection(parts[:i]) for i, part in enumerate(parts)):
            return True
    return False


def _marked(attributes: str) -> tuple[bool, bool, str]:
    """Whether an element's role or state, and whether its names, set it apart from an article; its class and id."""
    names, marked, named = [], False, False
    for key, *values in ATTRIBUTE.findall(attributes):
        value, key = "".join(values), key.lower()
        if key == "role":
            marked |= value.lower() in ROLES
        elif key == "hidden":
            marked = True
        else:
            names.append(value)
            named |= _names_mark(value)
    return marked, named, " ".join(names)


class Page:
    """A page's text blocks, and the hashes of subtrees that may be the site's.

    Elements named like menus or notices are left out.  If that takes away the
    page's article or main part, the page is read again without dropping what
    holds it for its names.
    """

    def __init__(self, html: str, templates: frozenset[int] = frozenset()) -> None:
        self.templates = templates
        self._read(html, 0)
        if self.hidden:
            depth = min(self.hidden)
            if not self.in_article and self.hidden[depth] > self.seen:
                self._read(html, depth)

    def _read(self, html: str, spared: int) -> None:
        """Reads the page; of nested elements with marked names, the outer ``spared`` ones are kept."""
        self.spared = spared
        self.seen = self.in_article = 0  # characters of text that is kept, and of that in articles
        self.hidden: dict[int, int] = {}  # characters of articles and main parts in so many elements with marked names
        self.named = self.barred = 0  # open elements with marked names, and those dropped for other reasons
        self.holders: list[int] = []  # for each open article or main part, how many of the former are around it
        self.blocks: list[tuple[str, bool, bool]] = []  # text, in an article, in the main part
        self.subtrees: dict[int, int] = {}
        self.words: list[str] = []
        self.open: list[list] = []  # tag, dropped, first block, hashed parts, marked name
        self.dropped = self.articles = self.mains = 0
        at = 0
        while found := TAG.search(html, at):
            self._text(html[at:found.start()])
            at = found.end()
            closing, name, attributes = found.groups()
            if not name:
                continue
            name = name.lower()
            if closing:
                self._end(name)
            elif name in RAW:
                end = re.compile(rf"</{name}\b[^>]*>?", re.I).search(html, at)
                at = end.end() if end else len(html)
            else:
                self._start(name, attributes)
        self._text(html[at:])
        while self.open:
            self._pop()
        self._flush()

    def _text(self, raw: str) -> None:
        if not raw:
            return
        if not self.dropped:
            self.words.append(unescape(raw) if "&" in raw else raw)
            size = len(raw.strip())
            self.seen += size
            self.in_article += size if self.articles else 0
        elif self.holders and not self.barred and self.holders[-1] == self.named and (size := len(raw.strip())):
            self.hidden[self.named] = self.hidden.get(self.named, 0) + size

    def _flush(self) -> None:
        if self.words:
            text = " ".join("".join(self.words).split())
            self.words = []
            if text:
                self.blocks.append((text, self.articles > 0, self.mains > 0))
                if self.open:
                    self.open[-1][3].append(text)

    def _start(self, name: str, attributes: str) -> None:
        if name in VOID:
            if name == "br":
                self._text(" ")
            elif name == "hr":
                self._flush()
            return
        if name not in BLOCKS:
            return
        self._flush()
        if self.open and self.open[-1][0] == "p":
            self._pop()
        if name in ENDS:
            ended, within = ENDS[name]
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in within:
                    break
                if self.open[i][0] in ended:
                    self._pop_to(i)
                    break
        marked, named, names = _marked(attributes) if attributes else (False, False, "")
        whole = name in ("html", "body", "main")
        barred = not whole and (marked or name in NO_TEXT or (name == "header" and not self.articles))
        # An article within another is a comment or the like if its names say so.
        named = named and not barred and not whole and (name != "article" or self.articles > 0)
        self.named += named
        self.barred += barred
        drop = barred or (named and self.named > self.spared)
        self.open.append([name, drop, len(self.blocks), [names], named])
        self.dropped += drop
        if name in ("article", "main"):
            self.holders.append(self.named)
        self.articles += name == "article"
        self.mains += name == "main"

    def _end(self, name: str) -> None:
        if name in BLOCKS:
            self._flush()
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == name:
                    self._pop_to(i)
                    return

    def _pop_to(self, place: int) -> None:
        while len(self.open) > place:
            self._pop()

    def _pop(self) -> None:
        import xxhash

        self._flush()
        name, drop, first, parts, named = self.open.pop()
        self.dropped -= drop
        self.named -= named
        self.barred -= drop and not named
        if name in ("article", "main"):
            self.holders.pop()
        self.articles -= name == "article"
        self.mains -= name == "main"
        if len(self.blocks) == first:
            return
        digest = xxhash.xxh64_intdigest("\x1f".join([name, *parts]).encode("utf-8", "replace")) - (1 << 63)
        if self.open:
            self.open[-1][3].append(f"{digest:x}")
        own = name in ("html", "body", "article", "main") or (self.articles and name in PROSE) or any(
            block[1] and not self.articles for block in self.blocks[first:first + 1])
        if not own:
            if digest in self.templates:
                del self.blocks[first:]
            else:
                self.subtrees[digest] = first

    def text(self) -> str:
        """The blocks of the page's articles; without any, of its main part or else of all of it."""
        for part in (1, 2):
            if any(block[part] for block in self.blocks):
                return "\n".join(block[0] for block in self.blocks if block[part])
        return "\n".join(block[0] for block in self.blocks)

    def signature(self) -> str:
        """All blocks: pages are copies if none differs."""
        return "\n".join(block[0] for block in self.blocks)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import xxhash

    for batch in batches:
        pages, hosts, subtrees, signatures = [], [], [], []
        for key, host, html in zip(batch["page"], batch["host"], batch["html"]):
            page = Page(html.as_py() or "")
            if page.subtrees:
                n = len(page.subtrees)
                pages += [key.as_py()] * n
                hosts += [host.as_py()] * n
                subtrees += page.subtrees
                signatures += [xxhash.xxh64_intdigest(page.signature().encode("utf-8", "replace")) - (1 << 63)] * n
        yield pa.RecordBatch.from_arrays(
            [pa.array(pages, pa.int64()), pa.array(hosts, pa.string()), pa.array(subtrees, pa.int64()),
             pa.array(signatures, pa.int64())], names=["page", "host", "subtree", "signature"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [Page(html.as_py() or "", frozenset(found.as_py() or ())).text()
                 for html, found in zip(batch["html"], batch["templates"])]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                         names=["page_id", "url", "text"])


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
               least: int = 10) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page, a line for each block of its article.

    A subtree is the site's if it stands on ``least`` or more pages of a host
    that aren't copies.  Null and empty pages have an empty text.  Pages are told
    apart by their address and html, so repeated rows have the same text.
    """
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    page = F.xxhash64("url", "html").alias("page")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    held = pages.select(page, host.alias("host"), "html").mapInArrow(
        _subtrees, "page bigint, host string, subtree bigint, signature bigint")
    templates = held.groupBy("host", "subtree", "signature").agg(F.lit(1)).groupBy("host", "subtree").agg(
        F.count("*").alias("n")).where(F.col("n") >= least)
    found = held.join(templates, ["host", "subtree"], "left_semi").groupBy("page").agg(
        F.collect_set("subtree").alias("templates"))
    return pages.withColumn("page", page).join(found, "page", "left").select("page_id", "url", "html", "templates").mapInArrow(
        _texts, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")
