"""Main text of web pages by template deduction.

Pages of one host share a template. Elements and texts that occur in exactly the
same pages of the host, once in each, form an equivalence class. A class that
holds an element and texts inside it is template: wherever that element stands,
it says the same. What no such class covers are the slots, which differ from page
to page, and their text is the main text. Where a page marks its article as such,
the article is taken whole, and classes decide about menus and notices inside it.

An occurrence vector is kept as a sum of page hashes, combined before the
shuffle, so no list of pages is ever gathered.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riboframe.llm.tables import saved, with_fields
from riboframe.llm.words import slices

# Elements of kind "never" and "comments" are left out with everything inside.
LEFT_OUT = ("never", "comments")
# A quote opens an attribute value only right after the equals sign.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|"""
                    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+(?:>|\Z))""", re.DOTALL)
MARKS = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "xmp", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr", "img"}
NAMED = {"article", "main"}
# Elements that are never part of the article.
ASIDE = {"nav", "footer", "aside", "button", "select", "menu", "dialog", "object", "canvas", "head"}
# Names in class, id and role. Comments never count as article; the second group
# does only as a wrapper around it; the third also if its text is the page's own.
COMMENTS = {"comment", "comments", "disqus", "replies", "respond"}
ADDED = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "breadcrumb", "breadcrumbs", "consent", "contentinfo",
         "cookie", "cookies", "footer", "masthead", "modal", "navbar", "navigation", "newsletter", "popup", "promo", "sharing",
         "sidebar", "sponsor", "sponsored", "subscribe"}
DOUBTFUL = {"banner", "menu", "nav", "notice", "notices", "related", "share", "social", "widget"}
# Words that may stand beside those in one name, as in "comment-list".
NEUTRAL = {"", "area", "bar", "block", "body", "bottom", "box", "buttons", "container", "content", "form", "icons", "inner", "item",
           "left", "links", "list", "main", "outer", "panel", "posts", "right", "section", "site", "text", "thread", "top", "wrap",
           "wrapper"}

MIN_PAGES = 3
LEAST_SHARE = 0.1
SALTS = 16


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _kind(marks: str) -> str:
    """What the names of an element say: ``comments``, ``added``, ``doubtful`` or nothing."""
    found = ""
    for name in marks.split():
        words = set(re.split(r"[^a-z]+", name)) - NEUTRAL
        if words and words <= COMMENTS:
            return "comments"
        if words and words <= COMMENTS | ADDED | DOUBTFUL:
            found = "doubtful" if words <= DOUBTFUL and found != "added" else "added"
    return found


class Page:
    """The text blocks of a page and the elements around them.

    ``elements`` holds (parent, tag, token, kind), parents first; ``blocks``
    holds (element, text, letters outside links, token). The token of an element
    stands for its path, that of a block for its text in that place.
    """

    def __init__(self, source: str, unclosed: bool = False):
        self.elements: list[tuple[int, str, int, str]] = [(-1, "", 0, "")]
        self.blocks: list[tuple[int, str, int, int]] = []
        stack = [0]
        pieces: list[str] = []
        linked, links = False, 0

        def close_block():
            nonlocal linked, links
            text = " ".join(html.unescape("".join(pieces)).split())
            pieces.clear()
            if text and self.elements[stack[-1]][3] not in LEFT_OUT:
                token = _hash(f"{self.elements[stack[-1]][2]}:{text}")
                self.blocks.append((stack[-1], text, max(len(text) - links, 0), token))
            linked, links = False, 0

        at = 0
        while found := MARKUP.search(source, at):
            if found.start() > at:
                pieces.append(source[at:found.start()])
                links += linked * (found.start() - at)
            at = found.end()
            if not found[2]:
                continue
            tag = found[2].lower()
            if tag == "a":
                linked = not found[1] and "href" in found[3].lower()
            if found[1]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if self.elements[stack[i]][1] == tag), None)
                if tag not in INLINE or depth is not None:
                    close_block()
                if depth is not None:
                    del stack[depth:]
                continue
            if tag == "br":
                pieces.append(" ")
                continue
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.IGNORECASE).search(source, at)
                at = end.end() if end else len(source)
                continue
            marks = " ".join("".join(m) for m in MARKS.findall(found[3])).lower()
            kind = _kind(marks) if marks else ""
            if tag in INLINE and (tag in VOID or not kind and self.elements[stack[-1]][1] not in INLINE):
                continue
            close_block()
            if tag in VOID:
                continue
            while unclosed and tag in NAMED and self.elements[stack[-1]][3] == "never":
                stack.pop()
            for open_tag in {"p", tag} if tag in ("li", "tr", "td", "dt", "dd", "option") else {"p"}:
                if tag not in INLINE and self.elements[stack[-1]][1] == open_tag:
                    stack.pop()
            parent = self.elements[stack[-1]]
            if tag in ("html", "body"):
                kind = ""
            elif parent[3] in LEFT_OUT:
                kind = parent[3]
            elif kind != "comments" and (tag in ASIDE or (
                    tag == "header" and not any(self.elements[i][1] in NAMED for i in stack))):
                kind = "never"
            elif tag == "form" and kind != "comments":
                kind = "added"
            name = marks if marks and not re.search(r"\d", marks) else ""
            self.elements.append((stack[-1], tag, _hash(f"{parent[2]}/{tag}.{name}"), kind))
            stack.append(len(self.elements) - 1)
        pieces.append(source[at:])
        close_block()
        # An article found only inside menus and the like means that one of them was left open.
        named = {kind for _, tag, _, kind in self.elements if tag in NAMED}
        if not unclosed and "never" in named and named.issubset(LEFT_OUT):
            self.__init__(source, unclosed=True)

    def _within(self, roots: set[int]) -> list[bool]:
        """For every element, whether it is one of ``roots`` or inside one."""
        inside: list[bool] = []
        for i, (parent, *_) in enumerate(self.elements):
            inside.append(i in roots or (parent >= 0 and inside[parent]))
        return inside

    def _template_blocks(self, classes: dict[int, int]) -> list[bool]:
        """For every block, whether an element around it is of its class."""
        around: list[frozenset[int]] = []
        for parent, _, token, _ in self.elements:
            outer = around[parent] if parent >= 0 else frozenset()
            own = classes.get(token)
            around.append(outer if own is None or own in outer else outer | {own})
        return [token in classes and classes[token] in around[element] for element, _, _, token in self.blocks]

    def _letters(self, sizes: list[int]) -> list[int]:
        """Sums of ``sizes``, one a block, over everything inside each element."""
        total = [0] * len(self.elements)
        for (element, *_), size in zip(self.blocks, sizes, strict=True):
            total[element] += size
        for i in range(len(total) - 1, 0, -1):
            total[self.elements[i][0]] += total[i]
        return total

    def _articles(self, tags: set[str], letters: list[int]) -> tuple[set[int], set[int]]:
        """The outermost elements of these tags that hold text, and those of them that are teasers of other articles.

        Teasers stand several times in the same place, next to an article with a place of its own.
        """
        inside = self._within({i for i, e in enumerate(self.elements) if e[1] in tags})
        found = {i for i, e in enumerate(self.elements) if e[1] in tags and letters[i] and not inside[e[0]]}
        seen = Counter(self.elements[i][2] for i in found)
        teasers = {i for i in found if seen[self.elements[i][2]] > 1}
        return found, teasers if teasers != found else set()

    def text(self, classes: dict[int, int]) -> str:
        """The main text, given the template of the host as a class for each of its tokens."""
        template = self._template_blocks(classes)
        letters = self._letters([len(text) for _, text, _, _ in self.blocks])
        own = self._letters([0 if same else size for (_, _, size, _), same in zip(self.blocks, template, strict=True)])
        named, teasers = self._articles(NAMED, letters)
        articles, more_teasers = self._articles({"article"}, letters)
        named -= teasers
        total = sum(own[i] for i in named) if named else own[0]
        left_out = teasers | more_teasers
        for i, (_, _, _, kind) in enumerate(self.elements):
            wraps = own[i] > total * (0.9 if named else 0.5)
            if kind == "added" and not wraps or kind == "doubtful" and not wraps and (not named or 2 * own[i] <= letters[i]):
                left_out.add(i)
        for i in named:  # whatever the article and the elements around it are called
            while i > 0:
                left_out.discard(i)
                i = self.elements[i][0]
        scope, dropped, whole = self._within(named or {0}), self._within(left_out), self._within(articles)
        kept = [(text, whole[element] or not same) for (element, text, _, _), same in zip(self.blocks, template, strict=True)
                if scope[element] and not dropped[element]]
        return " ".join([text for text, slot in kept if slot] or [text for text, _ in kept])


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each element (kind 0), text in its place (1) and text of a whole page (2) occurs, by host."""
    names = ["host", "token", "kind", "pages", "repeated", "vector"]
    for batch in slices(batches, "html"):
        found: dict[tuple[int, int, int], list[int]] = defaultdict(lambda: [0, 0, 0])
        for host, key, source in zip(*(batch.column(c).to_pylist() for c in ("host", "key", "html")), strict=True):
            page = Page(source or "")
            tokens = Counter((token, 0) for _, _, token, kind in page.elements if kind not in LEFT_OUT)
            tokens.update((token, 1) for *_, token in page.blocks)
            tokens[_hash("\n".join(text for _, text, _, _ in page.blocks)), 2] = 1
            for token, count in tokens.items():
                cell = found[host, *token]
                cell[0] += 1
                cell[1] += count > 1
                cell[2] += key
        rows = [(*place, *cell) for place, cell in found.items()]
        yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows, strict=True) if rows else [[]] * 6, strict=True)),
                                         schema=pa.schema([(n, pa.int64()) for n in names]))


def templates(pages: DataFrame) -> DataFrame:
    """``(host, template)``: the class of every element and text that belongs to the template of a host.

    ``pages`` has ``host`` and ``key`` as numbers, and ``html``. A class counts if
    it occurs in at least three pages and a tenth of the host's, so a template
    has at most ten times as many tokens as a page. Hosts with fewer than three
    different texts have none.
    """
    tokens = pages.mapInArrow(_occurrences, "host long, token long, kind long, pages long, repeated long, vector long")
    tokens = tokens.groupBy("host", "token", "kind").agg(
        F.sum("pages").alias("pages"), F.sum("repeated").alias("repeated"),
        F.sum(F.col("vector").cast("decimal(20,0)")).alias("vector"))
    tokens = saved(tokens.where(f"kind = 2 or (repeated = 0 and pages >= {MIN_PAGES})"), "tokens")
    hosts = tokens.where("kind = 2").groupBy("host").agg(F.sum("pages").alias("all_pages"), F.count("*").alias("texts"))
    valid = tokens.where("kind < 2").join(hosts.where(f"texts >= {MIN_PAGES}"), "host").where(
        F.col("pages") >= LEAST_SHARE * F.col("all_pages")).select("host", "token", "kind", F.xxhash64("vector", "pages").alias("class"))
    # Texts in the class of no element differ between the pages that hold their element.
    elements = valid.where("kind = 0")
    texts = valid.where("kind = 1").join(elements.select("host", "class").distinct(), ["host", "class"], "left_semi")
    both = elements.select("host", "token", "class").unionByName(texts.select("host", "token", "class"))
    return both.groupBy("host").agg(F.collect_list(F.struct("token", "class")).alias("template"))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        texts = []
        for source, template in zip(batch.column("html"), batch.column("template"), strict=True):
            tokens = template.values.flatten() if template.is_valid else ([], [])
            texts.append(Page(source.as_py() or "").text(dict(zip(*(t.to_pylist() if t else [] for t in tokens), strict=True))))
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])


def page_text(pages: DataFrame, html_col: str = "html", url_col: str = "url") -> DataFrame:
    """``pages`` without the markup as a struct column ``row``, and the main ``text``.

    Blocks are joined by one space in page order, with white space inside a
    block made single and character references decoded. Null and empty pages
    have empty text. Pages without a url form a host of their own. A page that
    marks no article gives all text that is not template, comments, menus, forms
    and the like; if that leaves nothing, its template text stays. Repeated rows
    count as pages of their own.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^[^:/?#]*:?//([^/?#]*)", 1)), F.lit(""))
    rest = [c for c in pages.columns if c != html_col]
    source = pages.select(F.struct(*rest).alias("row"), F.col(html_col).alias("html"), F.xxhash64(host).alias("host"))
    # Keys of 44 bits: a batch can add half a million of them.
    keyed = source.select("host", F.shiftrightunsigned(F.xxhash64("row"), 20).alias("key"), "html")
    # Templates are small; copies of them spread the pages of one host over several tasks.
    copies = saved(templates(keyed), "templates").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = source.withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(SALTS)).cast("int"))
    joined = salted.join(copies, ["host", "salt"], "left").select("row", "html", "template")
    return joined.mapInArrow(_extract, with_fields(joined.select("row"), "text string"))
