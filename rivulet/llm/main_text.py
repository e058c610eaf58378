"""Main text of web pages by inference over the page's element tree.

Every element and every piece of text is a node that either belongs to the
article or does not.  A node's own signs (tag, class names, length, share of
links) and its parent's state are weighed together: messages pass from the
leaves to the root and back (sum-product), which gives each node's exact
marginal probability.  The weights are counted on labelled pages.
"""

from __future__ import annotations

import html
import math
import random
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import ship_package
from rivulet.sources.tables import read_table

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)"
                     r"((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^>]*)(?:>|\Z)", re.S)
_SPACE = re.compile(r"[ \t\n\x0b\f\r\xa0]+")
_ATTRIBUTE = re.compile(r"(class|id|role|data-main)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_NAME = re.compile(r"[a-z]+")
# Elements whose content is never shown as text, or not as page text.
HIDDEN = {"script", "style", "head", "title", "noscript", "template", "svg", "iframe", "object", "select",
          "textarea", "button", "canvas", "audio", "video"}
RAW = {"script", "style", "title", "textarea", "iframe", "noscript"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that flow inside a line of text and make no block of their own.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "ins", "kbd", "label", "mark", "nobr", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var"}
# A new element of these kinds ends an open one of the listed kinds in the same list, table or container.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
# Elements whose tag says what they hold.
TELLING = {"article", "main", "nav", "aside", "header", "footer", "form", "section"}
# Weight of all other tags and of the signs of texts: many blocks of one part repeat them.
REPEATED = 0.3
HOLDS = {"ul", "ol", "dl", "table", "tbody", "thead", "tfoot"}


class Node:
    """An element, or a piece of text below one (``text`` is then set)."""

    __slots__ = ("parent", "signs", "text", "links", "main", "tag", "own_text")

    def __init__(self, parent: int, tag: str, signs: Sequence[str] = (), main: str = ""):
        self.parent, self.tag, self.signs, self.main = parent, tag, signs, main
        self.text: list[str] | None = None
        self.links = self.own_text = 0


class _Open:
    """The elements that are open at a place of the page, with the depths of each tag at hand."""

    def __init__(self):
        self.nodes, self.depths, self.hidden = [0], defaultdict(list), 0

    def push(self, node: int, tag: str) -> None:
        self.depths[tag].append(len(self.nodes))
        self.nodes.append(node)
        self.hidden += tag in HIDDEN

    def cut(self, depth: int, nodes: list[Node]) -> None:
        """Ends all elements from ``depth`` on."""
        while len(self.nodes) > depth:
            tag = nodes[self.nodes.pop()].tag
            self.depths[tag].pop()
            self.hidden -= tag in HIDDEN

    def close(self, tag: str, nodes: list[Node]) -> None:
        """Ends the innermost element of a tag, if there is one."""
        if self.depths[tag]:
            self.cut(self.depths[tag][-1], nodes)

    def begin_body(self, tag: str, nodes: list[Node]) -> None:
        """Text and blocks outside of any body are in one that is not written down."""
        if nodes[self.nodes[-1]].tag == "html" and tag not in {"html", "head", "body", *HIDDEN}:
            nodes.append(Node(self.nodes[-1], "body", ["<body>"]))
            self.push(len(nodes) - 1, "body")

    def make_room(self, tag: str, nodes: list[Node]) -> None:
        """Ends elements that a new block implies are over: a paragraph, a list item, a cell."""
        if tag == "body" and self.hidden:
            self.cut(1, nodes)
        self.close("p", nodes)
        if tag in CLOSES:
            holder = max((self.depths[t][-1] for t in HOLDS if self.depths[t]), default=0)
            over = [d[i] for d in map(self.depths.__getitem__, CLOSES[tag]) if (i := bisect_right(d, holder)) < len(d)]
            if over:
                self.cut(min(over), nodes)


def parse(page: str | None) -> list[Node]:
    """The page's nodes, parents first and texts in page order; broken markup is allowed."""
    nodes = [Node(-1, "html")]
    page, open_, at, links, piece = page or "", _Open(), 0, 0, None

    def say(text: str) -> None:
        nonlocal piece
        if open_.hidden or not text:
            return
        if piece is None:
            if not text.strip():
                return
            open_.begin_body("#text", nodes)
            nodes.append(piece := Node(open_.nodes[-1], "#text"))
            piece.text = []
        piece.text.append(text)
        piece.links += len(text) * (links > 0)

    while at < len(page):
        found = _MARKUP.search(page, at)
        say(page[at:found.start() if found else len(page)])
        if not found:
            break
        at = found.end()
        end, tag, rest = (found[1], found[2], found[3]) if found[2] else (found[4], found[5], found[6])
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            say(" ")
        elif tag == "a":
            links = 0 if end else 1
        elif tag in VOID or tag in INLINE:
            continue
        elif end:
            piece = None
            open_.close(tag, nodes)
        else:
            piece, links = None, 0
            open_.make_room(tag, nodes)
            open_.begin_body(tag, nodes)
            attributes = {m[0].lower(): (m[1] or m[2] or m[3]).lower() for m in _ATTRIBUTE.findall(rest)}
            names = {x for k in ("class", "id", "role") for x in _NAME.findall(attributes.get(k, ""))}
            nodes.append(Node(open_.nodes[-1], tag, [f"<{tag}>", *(f".{n}" for n in sorted(names))], attributes.get("data-main", "")))
            if tag in RAW:
                closing = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
                at = closing.end() if closing else len(page)
            elif not rest.endswith("/"):
                open_.push(len(nodes) - 1, tag)
    for node in nodes:
        if node.text is not None:
            whole = "".join(node.text)
            size = len(whole)
            node.text = _SPACE.sub(" ", html.unescape(whole)).strip(" ")
            share = 3 * node.links // max(1, size)
            node.signs = [f"length{min(4, len(node.text) // 40)}", f"links{share}",
                          "sentence" if re.search(r"[.!?…。]\s*$", node.text) else "phrase"]
            within = nodes[node.parent]
            (within if within.tag == "body" else nodes[within.parent]).own_text += len(node.text)
    for node in nodes:
        if node.tag == "body":
            node.signs = [*node.signs, f".own-text{min(3, node.own_text.bit_length() // 3)}"]
    return nodes


class Model(NamedTuple):
    """Log weights: of a sign for either state, and of a node's state given its parent's.

    Menus and notices are common in a body that holds the article's paragraphs
    itself, and rare inside other elements of an article, so ``steps`` has one
    table for the children of a body and one for all others.
    """

    signs: dict[str, tuple[float, float]]
    steps: dict[bool, tuple[tuple[float, float], tuple[float, float]]]


def _states(nodes: Sequence[Node]) -> list[int]:
    """True states of a labelled page: inside ``data-main=yes``, and not inside a later ``no``."""
    out: list[int] = []
    for node in nodes:
        above = out[node.parent] if node.parent >= 0 else 0
        out.append({"yes": 1, "no": 0}.get(node.main, above))
    return out


def fit(pages: Iterable[str]) -> Model:
    """Counts signs and parent-child states on pages whose article is marked by ``data-main``."""
    signs, states, steps = (Counter(), Counter()), Counter(), Counter()
    for page in pages:
        nodes = parse(page)
        truth = _states(nodes)
        for node, state in zip(nodes, truth, strict=True):
            states[state] += 1
            signs[state].update(node.signs)
            if node.parent >= 0:
                steps[nodes[node.parent].tag == "body", truth[node.parent], state] += 1
    weigh = {s: tuple((1 if s[0] == "." or s[1:-1] in TELLING else REPEATED)
                      * math.log((signs[k][s] + 0.2) / (states[k] + 1)) for k in (0, 1))
             for s in {*signs[0], *signs[1]}}
    return Model(weigh, {k: tuple(tuple(math.log((steps[k, a, b] + 0.5) / (steps[k, a, 0] + steps[k, a, 1] + 1))
                                        for b in (0, 1)) for a in (0, 1)) for k in (False, True)})


def _sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def marginals(nodes: Sequence[Node], model: Model) -> list[float]:
    """The probability of each node to belong to the article."""
    own = [[0.0, 0.0] for _ in nodes]
    for i, node in enumerate(nodes):
        for sign in node.signs:
            if sign in model.signs:
                own[i][0] += model.signs[sign][0]
                own[i][1] += model.signs[sign][1]
    own[0] = [0.0, -30.0]
    up = [(0.0, 0.0)] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        (off, on), steps = own[i], model.steps[nodes[nodes[i].parent].tag == "body"]
        up[i] = tuple(_sum(steps[a][0] + off, steps[a][1] + on) for a in (0, 1))
        above = own[nodes[i].parent]
        above[0] += up[i][0]
        above[1] += up[i][1]
    out = [0.0] * len(nodes)
    belief = [(0.0, 0.0)] * len(nodes)
    for i, node in enumerate(nodes):
        off, on = own[i]
        if i:
            steps = model.steps[nodes[node.parent].tag == "body"]
            rest = [belief[node.parent][a] - up[i][a] for a in (0, 1)]
            off += _sum(rest[0] + steps[0][0], rest[1] + steps[1][0])
            on += _sum(rest[0] + steps[0][1], rest[1] + steps[1][1])
        belief[i] = (off, on)
        out[i] = 1 / (1 + math.exp(min(700.0, off - on)))
    return out


def extract(page: str | None, model: Model) -> str:
    """The article's blocks, in page order, one per line."""
    nodes = parse(page)
    return "\n".join(n.text for n, p in zip(nodes, marginals(nodes, model), strict=True) if n.text and p > 0.5)


def labelled_pages(count: int = 400, seed: int = 3) -> Iterator[str]:
    """Invented pages for training, put together at random from usual parts, with the article marked."""
    rng = random.Random(seed)
    words = "lorem ipsum dolor sit amet sed do magna aliqua enim minim quis nostrud".split()

    def say(low: int, high: int) -> str:
        return " ".join(rng.choices(words, k=rng.randint(low, high))).capitalize()

    def prose(n: int) -> str:
        return "".join(rng.choice(["<p>{}.</p>"] * 6 + ["<h2>{}</h2>", "<blockquote>{}.</blockquote>",
                                                       "<ul><li>{}.</li><li>More</li></ul>", "<div>{}.</div>",
                                                       "<table><tr><td>{}</td></tr></table>", "<pre>{}</pre>"])
                       .format(say(2, 60)) for _ in range(n))

    def links(n: int) -> str:
        return "<ul>" + "".join(f'<li><a href="#">{say(1, 4)}</a></li>' for _ in range(n)) + "</ul>"

    def part(names: Sequence[str], tags: Sequence[str], body: str) -> str:
        tag = rng.choice(tags)
        plain = tag not in ("div", "section") and rng.random() < 0.5
        return f"<{tag}{'' if plain else f' class={rng.choice(names)}'} data-main=no>{body}</{tag}>"

    def side() -> str:
        return rng.choice([
            lambda: part(["nav", "menu", "navbar", "breadcrumb"], ["nav", "nav", "div", "ul"], links(rng.randint(2, 8))),
            lambda: part(["header", "masthead", "top"], ["header", "div"], f"<h1>{say(1, 4)}</h1>"),
            lambda: part(["sidebar", "aside", "widget", "related"], ["aside", "div"], f"<h3>Read</h3>{links(4)}{prose(1)}"),
            lambda: part(["ad", "ads", "advert", "banner", "sponsored", "promo"], ["div", "aside"],
                         rng.choice([say(2, 30) + ".", prose(1)])),
            lambda: part(["notice", "cookie", "consent", "popup", "newsletter", "alert"], ["div", "section"], prose(1)),
            lambda: part(["form", "search", "login", "signup"], ["form"], f"<p>{say(1, 6)}</p><input>"),
            lambda: part(["share", "social", "tags"], ["div"], links(3)),
            lambda: part(["comments", "comment", "replies", "disqus"], ["div", "section"],
                         "".join(f'<div class=comment>{prose(1)}</div>' for _ in range(rng.randint(1, 4)))),
        ])()

    for _ in range(count):
        inside = "".join(prose(rng.randint(1, 4)) + (side() if rng.random() < 0.25 else "") for _ in range(rng.randint(1, 4)))
        tag = rng.choice(["article"] * 4 + ["main", "div", "section"])
        name = rng.choice(["article", "content", "post", "entry", "story", "main", "text"])
        plain = tag in ("article", "main") and rng.random() < 0.6
        article = f"<{tag}{'' if plain else f' class={name}'} data-main=yes><h1>{say(2, 12)}</h1>{inside}</{tag}>"
        before, after = ("".join(side() for _ in range(rng.randint(0, 4))) for _ in range(2))
        wrap = rng.choice(["{}", "{}", "<div id=page>{}</div>", "<div class=wrapper>{}</div>", "<main>{}</main>"])
        foot = part(["footer", "copyright", "bottom"], ["footer", "div"], f"&copy; {say(3, 20)}.")
        if rng.random() < 0.15:  # Nothing around the article but the page.
            title = f"<h1>{say(2, 12)}</h1>" if rng.random() < 0.7 else ""
            yield f"<html><body data-main=yes>{before}{title}{inside}{after}{foot if rng.random() < 0.5 else ''}</body></html>"
            continue
        before += f"<p>{say(1, 3)}</p>" if rng.random() < 0.2 else ""
        yield f"<html><head><title>{say(1, 5)}</title></head><body>{before}{wrap.format(article + after)}{foot}</body></html>"


def main_text(df: DataFrame, page: str = "html", name: str = "text", model: Model | None = None) -> DataFrame:
    """Adds ``name``: the main text of every page; empty for null, empty and text-free pages.

    An existing column of that name is replaced.
    """
    df = df.drop(name).withColumn(name, F.lit(""))
    ship_package(df.sparkSession)
    model = model or fit(labelled_pages())

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns
            columns[-1] = pa.array([extract(p.as_py(), model) for p in
                                    batch.column(batch.schema.get_field_index(page))], pa.string())
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return df.mapInArrow(extracted, df.schema)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page and its length in characters."""
    found = main_text(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
