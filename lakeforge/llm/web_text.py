"""Main text of web pages: boosted trees judge the parts of the DOM, and a page-wide choice keeps them consistent."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.sources import read_input

SILENT = frozenset("title script style noscript noframes template svg math iframe object canvas select option datalist "
                   "button textarea input audio video".split())
#: Elements that can stand in a head; any other ends it, as its end tag may be left out.
IN_HEAD = frozenset("title script style noscript noframes template base basefont bgsound link meta".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset("html body address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure "
                   "footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody td tfoot th "
                   "thead tr ul caption".split())
#: Elements that a new block ends when they are open: a paragraph can't hold blocks.
_ENDED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_SCOPES = frozenset("ul ol dl table article aside section div main nav footer header form body html td th".split())
#: Words in class, id and role attributes that speak for and against main text.
MAIN_NAMES = frozenset("article articlebody body content entry hentry main maincontent post posttext prose story text".split())
SIDE_NAMES = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs byline comment comments consent cookie cookies copyright "
    "dialog disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice outbrain pager "
    "pagination popup promo promoted recommended related replies reply respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe tags toolbar topbar widget".split())
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(r"\s+")


@dataclass
class Node:
    """An element with its pieces: strings and further nodes, in page order."""

    tag: str
    names: frozenset[str] = frozenset()
    pieces: list = field(default_factory=list)


class _Builder(HTMLParser):
    """Builds the tree as browsers do in the main: unclosed and stray tags are repaired, silent elements skipped."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Node("html")]
        self.tags: Counter[str] = Counter()
        self.head = False
        self.silent = ""
        self.depth = 0

    def _end(self, at: int) -> None:
        """End the open elements from ``at`` on."""
        self.tags.subtract(node.tag for node in self.open[at:])
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.head and tag == "body":
            self.silent = ""
        if self.silent:
            self.depth += tag == self.silent and tag not in VOID
            return
        if tag in ("html", "head", "body"):
            self.head = tag == "head" or self.head and tag == "html"
            return
        self.head = self.head and tag in IN_HEAD
        if tag in SILENT and tag not in VOID:
            self.silent, self.depth = tag, 1
            return
        if self.head:
            return
        ended = _ENDED.get(tag, frozenset())
        # Only open elements that the new one can end are worth a search through those inside of them.
        sought = any(self.tags[name] for name in ended) or tag in BLOCKS and self.tags["p"]
        for at in range(len(self.open) - 1, 0, -1) if sought else ():
            if self.open[at].tag in ended or self.open[at].tag == "p" and tag in BLOCKS:
                self._end(at)
                break
            if self.open[at].tag in _SCOPES - ended:
                break
        names = {name.lower() for key, value in attrs if key in ("class", "id", "role") and value for name in _NAME.findall(value)}
        node = Node(tag, frozenset(names))
        self.open[-1].pieces.append(node)
        if tag not in VOID:
            self.open.append(node)
            self.tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            self.depth -= tag == self.silent
            if self.depth and tag != "head":
                return
            self.silent = ""
            self.head = self.head and tag != "head"
            return
        if tag == "head":
            self.head = False
            return
        for at in range(len(self.open) - 1, 0, -1) if self.tags[tag] else ():
            if self.open[at].tag == tag:
                self._end(at)
                return
            if self.open[at].tag in _SCOPES and tag not in _SCOPES:
                return

    def handle_data(self, data: str) -> None:
        self.head = self.head and bool(self.silent or not data.strip())
        if not self.silent and not self.head:
            self.open[-1].pieces.append(data)


def parse_page(html: str) -> Node:
    """The tree of a page without head, scripts, styles and form controls."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.open[0]


@dataclass
class Part:
    """An element that may be kept or dropped as a whole; others follow the part that holds them."""

    node: Node
    parent: int
    row: list[float]


_TAGS = ("nav", "header", "footer", "aside", "form", "article", "main", "section", "div", "ul", "ol", "table", "dl")
_JUDGED = frozenset(_TAGS)


def page_parts(root: Node) -> list[Part]:
    """The judged parts of a page, parents first, with their features.

    A part is a sectioning element, list, table or form, or any block with a telling class, id or role. Features
    are its tag, its attribute words and those around it, depth, place and number of siblings, and of the whole
    subtree the share of the page's text, the link and markup density, sentence marks and paragraph lengths.
    """
    sums: dict[int, tuple[int, int, int, int, int]] = {}
    stack = [(root, False)]
    while stack:
        node, done = stack.pop()
        children = [p for p in node.pieces if isinstance(p, Node)]
        if not done:
            stack.append((node, True))
            stack += [(child, False) for child in children]
            continue
        own = [p for p in node.pieces if isinstance(p, str)]
        total = [sum(len(p.strip()) for p in own), 0, 1, sum(p.count(".") + p.count(",") for p in own), node.tag == "p"]
        for child in children:
            total = [a + b for a, b in zip(total, sums[id(child)])]
        if node.tag == "a":
            total[1] = total[0]
        sums[id(node)] = tuple(total)
    page = sums[id(root)][0] or 1
    parts, walk = [], [(root, -1, 0, 0, 1, 0, 0)]
    while walk:
        node, parent, depth, place, siblings, main, side = walk.pop()
        chars, linked, elements, marks, paragraphs = sums[id(node)]
        own_main, own_side = len(node.names & MAIN_NAMES), len(node.names & SIDE_NAMES)
        if node is root or node.tag in _JUDGED or node.tag in BLOCKS and own_main + own_side:
            parts.append(Part(node, parent, [
                *(float(node.tag == tag) for tag in _TAGS), own_main, own_side, main, side, depth, place / siblings, siblings,
                chars / page, np.log1p(chars), linked / (chars or 1), elements / (chars or 1), marks / (chars or 1),
                chars / (paragraphs or 1), paragraphs]))
            parent = len(parts) - 1
            main += own_main > 0 or node.tag in ("article", "main")
            side += own_side > 0 or node.tag in ("nav", "footer", "aside", "form")
        children = [p for p in node.pieces if isinstance(p, Node)]
        walk += [(child, parent, depth + 1, k, len(children), main, side) for k, child in reversed(list(enumerate(children)))]
    return parts


@dataclass
class BoostedTrees:
    """Binary trees of fixed depth in arrays; a row's log-odds are the sum of the leaves it reaches."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            at = np.zeros(len(rows), np.int64)
            while at[0] < len(features) if len(at) else False:
                at = 2 * at + 1 + (rows[np.arange(len(rows)), features[at]] > limits[at])
            total += leaves[at - len(features)]
        return total


def boost(rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3,
          bins: int = 32) -> BoostedTrees:
    """Gradient boosting on the log loss; splits are searched over quantiles of each feature."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, rows.T)])
    inner, odds = 2 ** depth - 1, np.zeros(len(rows))
    model = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, curve, at = labels - chance, chance * (1 - chance), np.zeros(len(rows), np.int64)
        for node in range(inner):
            here = np.flatnonzero(at == node)
            best = (1e-6, 0, np.inf)
            g, h = slope[here].sum(), curve[here].sum()
            for k, c in enumerate(cuts):
                left_g = np.cumsum(np.bincount(binned[k, here], slope[here], len(c) + 1))[:-1]
                left_h = np.cumsum(np.bincount(binned[k, here], curve[here], len(c) + 1))[:-1]
                gain = left_g ** 2 / (left_h + 1) + (g - left_g) ** 2 / (h - left_h + 1) - g ** 2 / (h + 1)
                if gain.max() > best[0]:
                    best = (gain.max(), k, c[gain.argmax()])
            _, model.features[tree, node], model.limits[tree, node] = best
            at[here] = 2 * node + 1 + (rows[here, best[1]] > best[2])
        for leaf in range(inner + 1):
            here = at == inner + leaf
            model.leaves[tree, leaf] = rate * slope[here].sum() / (curve[here].sum() + 1)
        odds += model.leaves[tree, at - inner]
    return model


def example_page(rng: random.Random) -> tuple[str, str]:
    """An invented page for training, and its article: common layouts with varied tags, names and amounts of text.

    Marks in the text tell what is main text: words of the article start with "m", all others with "s".
    """
    word = lambda kind: kind + "".join(rng.choices("aeioulnrst", k=rng.randint(1, 9)))
    text = lambda kind, most: " ".join(word(kind) + rng.choice(["", "", "", "", ",", "."]) for _ in range(rng.randint(1, most))) + "."
    pick = rng.choice

    def links(most: int = 12) -> str:
        return "<ul>" + "".join(f'<li><a href="/{k}">{text("s", 4)}</a></li>' for k in range(rng.randint(2, most))) + "</ul>"

    def side(names: list[str], tags: list[str], inside: str) -> str:
        tag = pick(tags)
        name = f' {pick(["class", "id"])}="{pick(["", "site-", "page-", "block "])}{pick(names)}"' if tag == "div" or rng.random() < 0.5 else ""
        return f"<{tag}{name}>{inside}</{tag}>"

    def notes() -> list[str]:
        return [
            side(["menu", "nav", "navbar", "breadcrumb", "toolbar"], ["nav", "div", "header"], links()),
            side(["ad", "advert", "ads", "sponsored", "promo", "banner"], ["div", "aside", "section"], text("s", 30)),
            side(["cookie-notice", "consent", "notice", "alert", "newsletter", "popup"], ["div", "section", "aside"], f"<p>{text('s', 40)}</p>"),
            side(["sidebar", "related", "widget", "recommended"], ["aside", "div", "section"], f"<h3>{text('s', 4)}</h3>" + pick([links(), f"<p>{text('s', 60)}</p>"])),
            side(["search-form", "login", "subscribe", "signup"], ["form", "div"], f"<label>{text('s', 5)}</label><input name=q>"),
            side(["share", "social", "tags", "byline"], ["div", "ul"], f'<a href="#">{text("s", 3)}</a> ' * rng.randint(1, 5)),
        ]

    def comments() -> str:
        return side(["comments", "comment-list", "replies", "respond", "disqus"], ["section", "div", "ol"], "".join(
            f'<div class="{pick(["comment", "reply", "comment-body"])}"><p>{text("s", 60)}</p></div>' for _ in range(rng.randint(1, 8))))

    blocks = []
    for _ in range(rng.randint(1, pick([1, 4, 14]))):
        blocks.append(pick([f"<p>{text('m', pick([5, 120]))}</p>"] * 6 + [
            f"<h2>{text('m', 6)}</h2>", f"<blockquote><p>{text('m', 40)}</p></blockquote>",
            "<ul>" + "".join(f"<li>{text('m', 12)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>",
            f"<table><tr><td>{text('m', 4)}</td><td>{text('m', 4)}</td></tr></table>", f"<div>{text('m', 60)}</div>",
            f"<p>{text('m', 20)} <a href='/x'>{text('m', 4)}</a> {text('m', 30)}</p>"]))
    for _ in range(pick([0, 0, 1, 2])):
        blocks.insert(rng.randint(0, len(blocks)), pick(notes()))
    if rng.random() < 0.2:
        blocks.append(comments())
    title = pick(["", f"<h1>{text('m', 10)}</h1>", f"<header><h1>{text('m', 10)}</h1></header>"])
    name = pick(["content", "post", "entry-content", "article-body", "story", "main", "text", "c12", "x"])
    article = pick([f"<article>{title}{''.join(blocks)}</article>", f'<div class="{name}">{title}{"".join(blocks)}</div>',
                    f'<main><div id="{name}">{title}{"".join(blocks)}</div></main>', f"<main>{title}{''.join(blocks)}</main>"])
    around = [x for x in notes() if rng.random() < 0.5]
    cut = rng.randint(0, len(around))
    foot = side(["footer", "copyright", "site-footer"], ["footer", "div"], pick([text("s", 25), links(6), f"<p>{text('s', 25)}</p>"]))
    body = "".join([side(["header", "masthead", "topbar"], ["header", "div"], text("s", 12)) * (rng.random() < 0.5), *around[:cut],
                    article, comments() * (rng.random() < 0.4), *around[cut:], foot * (rng.random() < 0.9)])
    wrap = pick(["{}", "{}", '<div id="page">{}</div>', '<div class="wrapper"><div class="row">{}</div></div>'])
    return f"<html><head><title>{text('s', 5)}</title></head><body>{wrap.format(body)}</body></html>", article


def node_text(node: Node, dropped: set[int] = frozenset()) -> str:
    """Text of a tree without the dropped elements: one line for each block, single spaces inside."""
    lines, run = [], []

    def flush() -> None:
        line = _SPACE.sub(" ", "".join(run)).strip()
        if line:
            lines.append(line)
        run.clear()

    stack: list = [node]
    while stack:
        piece = stack.pop()
        if piece is None:
            flush()
        elif isinstance(piece, str):
            run.append(piece)
        elif id(piece) not in dropped:
            if piece.tag == "br":
                run.append(" ")
            elif piece.tag in BLOCKS:
                flush()
                stack.append(None)
            stack += reversed(piece.pieces)
    flush()
    return "\n".join(lines)


@cache
def page_model(pages: int = 600, seed: int = 3) -> BoostedTrees:
    """Trees fitted to invented pages. A part counts as main text if it holds any."""
    rng, rows, labels = random.Random(seed), [], []
    for _ in range(pages):
        for part in page_parts(parse_page(example_page(rng)[0])):
            words = node_text(part.node).split()
            if words:
                rows.append(part.row)
                labels.append(any(w[0] == "m" for w in words))
    return boost(np.array(rows, float), np.array(labels, float))


def dropped_parts(parts: list[Part], odds: np.ndarray) -> set[int]:
    """The likeliest choice of parts in which nothing inside a dropped part is kept.

    From the leaves up, each part compares keeping it, with the best choice for what it holds, with dropping all of
    it. The page itself is kept.
    """
    log_keep = -np.logaddexp(0, -odds)
    log_drop = -np.logaddexp(0, odds)
    keep, drop = log_keep.copy(), log_drop.copy()
    for at in range(len(parts) - 1, 0, -1):
        keep[parts[at].parent] += max(keep[at], drop[at])
        drop[parts[at].parent] += drop[at]
    return {id(part.node) for at, part in enumerate(parts) if at and drop[at] > keep[at]}


def _extracted(model: BoostedTrees, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for start in range(0, batch.num_rows, 128):
            roots = [parse_page(html.as_py() or "") for html in batch.column("html").slice(start, 128)]
            parts = [page_parts(root) for root in roots]
            odds = model.log_odds(np.array([part.row for page in parts for part in page], float))
            ends = np.cumsum([len(page) for page in parts])
            texts += [node_text(root, dropped_parts(page, odds[end - len(page):end])) for root, page, end in zip(roots, parts, ends)]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of each page (``page_id``, ``url``, ``html``): ``page_id``, ``url``, ``text``, ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments are dropped; scripts, styles and the head
    never count as text. Blocks come in page order, one line each. A null or empty page has an empty text.
    """
    model = page_model()
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return rows.mapInArrow(lambda batches: _extracted(model, batches), "page_id long, url string, text string").withColumn(
        "n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_input(spark, folder, "pages"))
