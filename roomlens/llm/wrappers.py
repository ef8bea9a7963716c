"""Main text of web pages by wrapper induction.

Pages of one host come from one template. Some pages of each host are aligned by simple tree matching; nodes that are the
same on all of them belong to the template, slots that vary hold content. The wrapper of a host names
the template's own texts, and the article or main element if its pages have one, and is applied to all its pages. Parts that say what they
are (menus, adverts, forms, comments and the like) are not content, unless they are the layout around it.
"""

from __future__ import annotations

import json
import re
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomlens.session import new_run_dir

SAMPLE = 12  # pages of a host that are aligned, those with the least hashes
SURE = 8  # so many pages must agree before a text inside a page's own article counts as the template's; elsewhere two are enough
LARGEST = 200_000  # characters of a page that is aligned; longer ones are only read
DEEPEST = 100  # names in a path; what lies deeper shares the path of the last

BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html "
             "legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
NOT_TEXT = set("head title script style noscript template nav aside footer button select textarea option dialog menu iframe object svg math canvas audio video".split())
NOT_CONTENT = set("ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu modal nav navbar "
                  "navigation newsletter notice notices popup promo promoted promotion related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
IN_HEAD = set("html head title script style noscript template base link meta".split())
HEADINGS = {"h1", "h2"}
ROLES = set("navigation banner contentinfo complementary search form menu menubar dialog alert".split())
HOLDERS = {"article", "main"}
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LISTS = set("ul ol menu dl table tbody thead tfoot".split())


class _Element:
    """An open element and what the page says about it."""

    __slots__ = ("tag", "path", "hidden", "within", "doubt")

    def __init__(self, tag: str, path: tuple[str, ...], hidden: bool, within: bool, doubt: int):
        self.tag, self.path, self.hidden, self.within, self.doubt = tag, path, hidden, within, doubt


class _Reader(HTMLParser):
    """Collects the text blocks of a page, each with the elements around it.

    Whether an element named like a menu or an advert is one shows only when all of the page is read: such words also
    name the layout around the content.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[_Element] = []
        self.open: dict[str, int] = {}
        self.found: list[tuple[tuple[str, ...], str, int]] = []
        # Doubtful elements in order: the one around it, whether it holds an article or main, and characters of text. The first is the page.
        self.doubts: list[list[int]] = [[0, 1, 0]]
        self.text: list[str] = []
        self.named = False  # the page has an article or main
        self.articles = 0

    def flush(self) -> None:
        if self.text:
            words = " ".join("".join(self.text).split())
            if words:
                top = self.stack[-1] if self.stack else None
                self.found.append((top.path if top else (), words, top.doubt if top else 0))
            self.text = []

    def _cut(self, depth: int) -> None:
        for e in self.stack[depth:]:
            self.open[e.tag] -= 1
        del self.stack[depth:]

    def _pop_to(self, depth: int) -> None:
        self.flush()
        self._cut(depth)

    def _end_head(self) -> None:
        if self.open.get("head"):
            self._pop_to(next(k for k, e in enumerate(self.stack) if e.tag == "head"))

    def handle_starttag(self, tag: str, attrs) -> None:
        if tag == "body" or tag not in IN_HEAD and self.stack and self.stack[-1].tag == "head":
            self._end_head()
        if tag == "br":
            self.text.append(" ")
        if tag not in BLOCKS and tag not in NOT_TEXT or tag == "hr":
            if tag == "hr":
                self.flush()
            return
        if tag in BLOCKS:
            self.flush()
            ends = CLOSES.get(tag, ())
            if any(self.open.get(t) for t in ("p", *ends)):
                for k in range(len(self.stack) - 1, -1, -1):  # what this element ends by beginning
                    if self.stack[k].tag == "p" or self.stack[k].tag in ends:
                        self._pop_to(k)
                        if not ends:
                            break
                    elif self.stack[k].tag in LISTS or not ends:
                        break
        said = {k: (v or "").lower() for k, v in attrs if k in ("class", "id", "role", "hidden", "aria-hidden")} if attrs else {}
        names = set(re.split(r"[^a-z0-9]+", f"{said.get('class', '')} {said.get('id', '')}"))
        above = self.stack[-1] if self.stack else _Element("", (), False, False, 0)
        hidden = above.hidden or tag in NOT_TEXT or tag == "header" and not above.within or said.get("role") in ROLES \
            or "hidden" in said or said.get("aria-hidden") == "true"
        path = above.path
        if tag in BLOCKS and len(path) < DEEPEST:
            path = (*path, f"{tag}.{said['class']}" if said.get("class") else tag)
        element = _Element(tag, path, hidden, above.within or tag in HOLDERS, above.doubt)
        # Some systems put the whole page into one form.
        doubtful = tag == "form" or bool(names & NOT_CONTENT) and tag not in ("html", "body", "main")
        if tag in HOLDERS and not hidden:
            # Comments are often articles too, but they say so and follow the page's own.
            if not doubtful or not self.articles and not above.doubt:
                doubtful, self.named = False, True
                self.doubts[above.doubt][1] = 1
            self.articles += 1
        if doubtful and not hidden:
            element.doubt = len(self.doubts)
            self.doubts.append([above.doubt, 0, 0])
        self.stack.append(element)
        self.open[tag] = self.open.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if self.open.get(tag):
            k = next(k for k in range(len(self.stack) - 1, -1, -1) if self.stack[k].tag == tag)
            self._pop_to(k) if tag in BLOCKS else self._cut(k)

    def handle_data(self, data: str) -> None:
        if self.stack and self.stack[-1].tag == "head" and data.strip():
            self._end_head()
        if not (self.stack and self.stack[-1].hidden):
            self.text.append(data)

    def blocks(self) -> list[tuple[tuple[str, ...], str]]:
        """The blocks outside of doubtful elements, but for those that hold an article or main, or most text of a page that has neither."""
        for _, text, k in self.found:
            self.doubts[k][2] += len(text)
        for around, holds, size in self.doubts[:0:-1]:
            self.doubts[around][1] |= holds
            self.doubts[around][2] += size
        shown = [True]
        for around, holds, size in self.doubts[1:]:
            shown.append(shown[around] and bool(holds or not self.named and 2 * size > self.doubts[0][2]))
        return [(path, text) for path, text, k in self.found if shown[k]]


def read_blocks(html: str | None) -> list[tuple[tuple[str, ...], str]]:
    """The text blocks of a page outside of menus, adverts and the like, each with the path of elements to it."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.flush()
    return reader.blocks()


def as_tree(blocks) -> list:
    """Nested ``[name, text, children]`` nodes; only leaves have a text."""
    root = ["", None, []]
    path = [root]
    for names, text in blocks:
        depth = 0
        while depth < min(len(names), len(path) - 1) and path[depth + 1][0] == names[depth]:
            depth += 1
        if depth == len(names) and depth:  # the next block of the same kind is an element of its own
            depth -= 1
        del path[depth + 1:]
        for name in names[depth:]:
            node = [name, None, []]
            path[-1][2].append(node)
            path.append(node)
        path[-1][2].append(["#text", text, []])
    return root


def match_trees(a: list, b: list, pairs: list | None = None) -> int:
    """Simple tree matching: the most nodes of ``a`` and ``b`` that correspond in order and depth; equal texts count twice.

    ``pairs`` gets the matched leaves.
    """
    if a[0] != b[0]:
        return 0
    if a[1] is not None:
        if pairs is not None:
            pairs.append((a, b))
        return 1 + (a[1] == b[1])
    left, right = a[2], b[2]
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    worth = [[match_trees(x, y) for y in right] for x in left]
    for i, row in enumerate(worth):
        for j, w in enumerate(row):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + w)
    if pairs is not None:
        i, j = len(left), len(right)
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                match_trees(left[i], right[j], pairs)
    return best[-1][-1] + 1


def _in_holder(path) -> bool:
    return any(name.partition(".")[0] in HOLDERS for name in path)


def _different(pages: list) -> list:
    """The pages that share at most half of their text with each one before: copies of one article would pass for a template."""
    chosen: list = []
    for blocks in pages:
        size = sum(len(t) for _, t in blocks)
        if all(2 * sum(len(t) for p, t in blocks if (p, t) in other) <= size for _, other in chosen):
            chosen.append((blocks, set(blocks)))
    return [blocks for blocks, _ in chosen]


def induce(pages: list[str]) -> dict:
    """The wrapper of pages of one host: ``root``, the path of the article or main element if they name one, and ``fixed``, the template's [path, text] pairs."""
    read = [b for b in map(read_blocks, pages) if b]
    apart = _different(read)
    fixed: set[tuple[tuple[str, ...], str]] = set()
    if len(apart) > 1:
        first, same = as_tree(apart[0]), {}
        for other in apart[1:]:
            pairs: list = []
            match_trees(first, as_tree(other), pairs)
            for x, y in pairs:
                same[id(x)] = same.get(id(x), 0) + (x[1] == y[1])

        def walk(node, path):
            for child in node[2]:
                if child[1] is None:
                    walk(child, (*path, child[0]))
                elif same.get(id(child), 0) == len(apart) - 1 and (len(apart) >= SURE or not _in_holder(path)):
                    fixed.add((path, child[1]))

        walk(first, ())
    weight: dict[tuple[str, ...], int] = {}
    for path, text in (b for page in read for b in page if b not in fixed):
        for k in range(len(path) + 1):
            weight[path[:k]] = weight.get(path[:k], 0) + len(text)
    holders = [p for p in weight if p and p[-1].partition(".")[0] in HOLDERS and 2 * weight[p] >= weight[()]]
    return {"root": list(min(holders, key=len, default=())), "fixed": [[list(p), t] for p, t in sorted(fixed)]}


def extract(html: str | None, wrapper: dict | None) -> str:
    """The content blocks of a page, joined by line breaks: all but the template's.

    Where pages name their article, that is what its element holds and the headings above it. Pages without the element give all they have.
    """
    blocks = read_blocks(html)
    if wrapper:
        root = tuple(wrapper["root"])
        fixed = {(tuple(p), t) for p, t in wrapper["fixed"]}
        inside = [k for k, (path, _) in enumerate(blocks) if path[: len(root)] == root]
        if inside:
            blocks = [b for k, b in enumerate(blocks) if b[0][: len(root)] == root or k < inside[0] and b[0] and b[0][-1].partition(".")[0] in HEADINGS]
        blocks = [b for b in blocks if b not in fixed]
    return "\n".join(text for _, text in blocks)


def main_texts(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """``page`` (the input row) and ``text``, its main text.

    A null or empty page gives an empty text. Pages without a host share one wrapper. A host with a
    single page, or with copies of one only, has nothing to align and is read by the elements that its pages name. Repeated rows give equal texts.
    """
    spark = pages.sparkSession
    host = F.lower(F.coalesce(F.regexp_extract(F.col(f"`{url}`"), r"://([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.struct(*(F.col(f"`{c}`") for c in pages.columns)).alias("page"), F.col(f"`{html}`").alias("html"), host.alias("host"))
    # Each task hands on the page with the least hash in each of a host's few bins, so no host is ever gathered.
    order = F.xxhash64("html")
    sample = rows.where(F.length("html").between(1, LARGEST)).groupBy("host", F.pmod(order, F.lit(SAMPLE)).alias("bin")).agg(F.min(F.struct(order.alias("order"), "html")).alias("least"))

    def learn(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"of": frame["host"].iloc[:1], "wrapper": [json.dumps(induce(frame.sort_values("bin")["html"].tolist()))]})

    place = new_run_dir(spark, "wrappers")  # a table of known size, so that Spark can tell whether to ship it to all tasks
    sample.select("host", "bin", "least.html").groupBy("host").applyInPandas(learn, "of string, wrapper string").write.parquet(place)
    known: dict[str, dict] = {}

    def read(texts: pa.Array, wrappers: pa.Array) -> pa.Array:
        out = []
        for t, w in zip(texts, wrappers):
            w = w.as_py()
            if w and w not in known:
                if len(known) > 1000:
                    known.clear()
                known[w] = json.loads(w)
            out.append(extract(t.as_py(), known[w] if w else None))
        return pa.array(out, pa.string())

    joined = rows.join(spark.read.parquet(place), F.col("host") == F.col("of"), "left")
    return joined.select("page", F.arrow_udf(read, "string")("html", "wrapper").alias("text"))
