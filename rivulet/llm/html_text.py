"""Main text of web pages by tag-path ratios.

Every text node has a path of tags from the root. For each path the text length
and the punctuation per node are summed over the page, smoothed along the page and
fused by multiplication: prose has long, punctuated nodes, furniture has not. Paths
above a threshold are content nodes. The smallest container that holds nearly all
of their text is the article, and gives all its blocks, short ones included. Unless
it is marked up as an article, content nodes outside it and their headings count too. Parts
that name themselves as furniture (menus, adverts, comments and so on) do not count,
but an article or a wrapper around most of the text does, whatever its name. An article
inside an article is a comment or a teaser. Paragraphs have the tag path of prose, so a
name that only contains such a word ("share-price") does not hide them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import table

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr", "br"}
HIDDEN = {"head", "script", "style", "noscript", "template", "title", "nav", "footer", "aside", "button", "select",
          "textarea", "iframe", "object", "svg", "canvas", "dialog", "menu"}
CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "center"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PROSE = {"p", "blockquote", "pre", "li", "dd", "dt", "td", "th", "tr", "figcaption", *HEADINGS}
# A class or id of an article that is one reader's comment.
COMMENT = re.compile(r"(comment|reply)([-_].*)?", re.IGNORECASE)
# Words in a class, id or role that mark furniture.
FURNITURE = set("""
    ad ads adv advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies discussion disqus footer gdpr menu modal nav navbar navigation newsletter notice notices notification
    pagination pager popup promo promoted promotion recommended related replies reply respond search share sharing sidebar
    signup skip social sponsor sponsored subscribe subscription toolbar tooltip widget
    """.split())
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？；：]")
SMOOTHING = (0.1, 0.2, 0.4, 0.2, 0.1)
THRESHOLD, COVERED = 0.1, 0.9


class Page(HTMLParser):
    """Reads a page into blocks: (text, path, containers from the root)."""

    def __init__(self, shown: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        # Tag, number, hidden, and the numbers of the innermost furniture and the outermost article around, or 0.
        self.open: list[tuple[str, int, bool, int, int]] = []
        self.shown = shown  # parts that count despite their names
        self.furniture: dict[int, tuple[int, int]] = {}  # the furniture and the article around each part named so
        self.articles: dict[int, int] = {}  # the furniture around each article
        self.sizes: dict[tuple[int, int], int] = defaultdict(int)  # characters by furniture and article
        self.count, self.words, self.blocks, self.kinds = 0, [], [], {0: "html"}

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words = []
        if text:
            self.blocks.append((text, "/".join(o[0] for o in self.open if o[0] not in INLINE),
                                (0, *(o[1] for o in self.open if o[0] in CONTAINERS))))

    def hides(self, tag: str, attrs: list) -> bool:
        if tag in HIDDEN or tag == "header" and not any(o[0] in ("article", "main") for o in self.open):
            return True
        return tag not in ("html", "body", "main") and any(k == "hidden" for k, _ in attrs)

    def is_furniture(self, tag: str, attrs: list) -> bool:
        if tag in ("html", "body", "main"):
            return False
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        if tag == "article":
            return any(o[0] == "article" for o in self.open) or any(map(COMMENT.fullmatch, named.split()))
        if tag in PROSE:
            return not FURNITURE.isdisjoint(named.lower().split())
        return tag == "form" or not FURNITURE.isdisjoint(
            re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", named).lower()))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.words.append(" ")
        elif tag not in INLINE:
            self.end_block()
            if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option"):
                self.close_open(tag, {"ul", "ol", "table", "dl", *CONTAINERS} - {tag})
        if tag not in VOID:
            self.count += 1
            self.kinds[self.count] = tag
            _, _, hidden, furniture, article = self.open[-1] if self.open else ("", 0, False, 0, 0)
            hidden = hidden or self.hides(tag, attrs)
            named = not hidden and self.count not in self.shown and self.is_furniture(tag, attrs)
            if tag == "article" and not article and not named:
                article = self.count
                self.articles[article] = furniture
            if named:
                self.furniture[self.count] = furniture, article
                furniture = self.count
            self.open.append((tag, self.count, hidden, furniture, article))

    def close_open(self, tag: str, within: set[str]) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return
            if self.open[at][0] in within:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        # An inline end tag never closes a block.
        self.close_open(tag, set() if tag not in INLINE else {o[0] for o in self.open if o[0] not in INLINE})

    def handle_data(self, data: str) -> None:
        _, _, hidden, furniture, article = self.open[-1] if self.open else ("", 0, False, 0, 0)
        if not hidden:
            self.sizes[furniture, article] += len(data.strip())
            if not furniture:
                self.words.append(data)

    def wrappers(self) -> frozenset[int]:
        """Parts named as furniture that hold most of the text, so that the name must mean something else.

        Long comments beside an article element are no wrapper.
        """
        own = defaultdict(int)
        for (furniture, _), n in self.sizes.items():
            own[furniture] += n
        held = own.copy()
        for part in sorted(self.furniture, reverse=True):
            held[self.furniture[part][0]] += held[part]
        total, seen, shown = held[0], own[0], {0}
        large = [a for a, around in self.articles.items() if self.sizes.get((around, a), 0) > (1 - COVERED) * total]

        def holds(part: int, article: int) -> bool:
            around = self.articles[article]
            while around > part:
                around = self.furniture[around][0]
            return around == part

        for part in sorted(self.furniture):
            around, article = self.furniture[part]
            # Against what is seen without it; small parts never are wrappers, even where nothing else is seen.
            if (around in shown and held[part] > seen and 4 * held[part] >= total
                    and all(a == article or holds(part, a) for a in large)):
                shown.add(part)
                seen += own[part]
        return frozenset(shown - {0})


def read(html: str, shown: frozenset[int] = frozenset()) -> Page:
    page = Page(shown)
    page.feed(html)
    page.close()
    page.end_block()
    return page


def main_text(html: str | None) -> str:
    """The article's blocks, one a line; empty for a page without text."""
    page = read(html or "")
    if wrappers := page.wrappers():
        page = read(html, wrappers)
    blocks = page.blocks
    if not blocks:
        return ""
    sums = defaultdict(lambda: [0, 0, 0])
    for text, path, _ in blocks:
        for i, n in enumerate((1, len(text), len(PUNCTUATION.findall(text)))):
            sums[path][i] += n
    ratios = [(sums[path][1] / sums[path][0], (1 + sums[path][2]) / sums[path][0]) for _, path, _ in blocks]

    def smooth(values: list[float]) -> list[float]:
        return [sum(w * values[min(max(i + d, 0), len(values) - 1)] for d, w in enumerate(SMOOTHING, -2)) for i in range(len(values))]

    fused = [a * b for a, b in zip(smooth([r[0] for r in ratios]), smooth([r[1] for r in ratios]), strict=True)]
    by_path = defaultdict(float)
    for value, (_, path, _) in zip(fused, blocks, strict=True):
        by_path[path] = max(by_path[path], value)
    least = THRESHOLD * max(by_path.values())
    held, total = defaultdict(int), 0
    for text, path, inside in blocks:
        if by_path[path] >= least:
            total += len(text)
            for container in inside:
                held[container] += len(text)
    article = max(c for c, n in held.items() if n >= COVERED * total)
    # A part of an article or main element stands for the whole.
    around = next(inside[:inside.index(article) + 1] for _, _, inside in blocks if article in inside)
    article = next((c for c in around if page.kinds[c] in ("article", "main")), article)
    if page.kinds[article] in ("article", "main"):
        return "\n".join(text for text, _, inside in blocks if article in inside)
    longest, kept, leads = max(r[0] for r in ratios), [], False
    for (text, path, inside), (length, _) in zip(reversed(blocks), reversed(ratios), strict=True):
        # A menu beside prose may pass by smoothing alone: its own nodes are short and have no punctuation.
        prose = by_path[path] >= least and (sums[path][2] > 0 or length >= THRESHOLD * longest)
        leads = article in inside or prose or leads and path.rpartition("/")[2] in HEADINGS
        if leads:
            kept.append(text)
    return "\n".join(reversed(kept))


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``html_col`` replaced by ``text`` and its length ``n_chars``.

    A null, empty or textless page has an empty text. Every row keeps its place; an empty table gives no rows.
    """
    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(h) for h in batch], dtype="object")

    kept = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    return (pages.select(*kept, of(F.col(html_col)).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("bigint")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract(table(spark, folder, "pages").select("page_id", "url", "html"))
