"""Main text of web pages, by a linear-chain conditional random field over leaf blocks.

A page is a sequence of leaf blocks: runs of text between block-level tags, each with the
elements around it. Whether a block belongs to the article depends on its tags, class names
and text, and on its neighbours. The field weighs both; its weights are trained on labelled
pages, and the best labelling of a page is decoded by the Viterbi algorithm.
"""

from __future__ import annotations

import math
import random
import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Container, Iterable, Iterator
from functools import cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotflow.llm.texts import utf8

TAG = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+|[^>]*+)>""", re.S
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that hold no tags and whose content is never text of the page.
RAW = {"script", "style", "textarea", "title"}
#: Other elements whose content is left out.
HIDDEN = {"template", "noscript", "iframe", "svg", "select", "button", "object"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br", "img", "input",
}
EMPTY = {"br", "img", "input", "hr", "meta", "link", "wbr", "area", "base", "col", "embed", "source", "track", "param"}
#: Start tags that end an open element of the same group.
CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements in which a new paragraph or item leaves outer ones open.
FENCES = {"ul", "ol", "dl", "table", "div", "article", "section", "aside", "nav", "header", "footer", "main", "form", "blockquote", "body"}
#: Start tags that end a hidden element without an end tag.
BREAKS = {*FENCES, *CLOSING, "h1", "h2", "h3", "h4", "h5", "h6", "pre", "figure", "hr", "address", "details", "fieldset"}


class Block(NamedTuple):
    """A leaf block: its ancestors' tags and names, its parent, its text, and how much is links."""

    path: frozenset[str]
    inner: str
    text: str
    linked: float


def after_raw(html: str, name: str, at: int) -> int:
    """Where the page goes on after a raw element whose content starts at ``at``."""
    end = re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at)
    return end.end() if end else len(html)


def hidden_ends(html: str) -> dict[int, int]:
    """Where each hidden element ends, by where it starts.

    That is after its end tag. An element that has none before its parent closes ends there, or
    already where a paragraph, heading or container starts, so that it hides no article. Until
    such a start, raw elements in an svg are ordinary ones: "<title/>" has no content there.
    """
    ends: dict[int, int] = {}
    opened: list[tuple[str, int]] = []
    many: dict[str, int] = defaultdict(int)  # open elements by name
    breaks: list[int] = []
    drawings: list[int] = []  # where the open svg elements start
    at = 0

    def close(place: int, parent_end: int) -> None:
        for name, start in opened[place:]:
            many[name] -= 1
            if name == "svg":
                drawings.pop()
            if name in HIDDEN:
                following = bisect(breaks, start)
                ends[start] = breaks[following] if following < len(breaks) else parent_end
        del opened[place:]

    while tag := TAG.search(html, at):
        at = tag.end()
        name = (tag[2] or "").lower()
        if tag[1]:
            if many[name]:
                place = next(i for i in range(len(opened) - 1, -1, -1) if opened[i][0] == name)
                start = opened[place][1]
                close(place, tag.start())
                if name in HIDDEN:
                    ends[start] = tag.end()
        elif name in RAW and not (drawings and drawings[-1] > max(breaks[-1:], default=-1)):
            at = after_raw(html, name, at)
        elif name and name not in EMPTY and not tag[3].endswith("/"):
            if name in BREAKS:
                breaks.append(tag.start())
            elif name == "svg":
                drawings.append(tag.start())
            opened.append((name, tag.start()))
            many[name] += 1
    close(0, len(html))
    return ends


def leaf_blocks(html: str, known: Container[str] | None = None) -> list[Block]:
    """The page's leaf blocks in order, without empty ones.

    Character references are decoded and white space becomes one space. Tags that are cut off
    at the end of the page are left out. With ``known``, paths hold only those tags and names,
    so that deeply nested pages stay small; blocks share the paths of their ancestors.
    """
    ends: dict[int, int] | None = None
    blocks: list[Block] = []
    opened: list[tuple[str, frozenset[str]]] = []  # with the paths up to there
    many: dict[str, int] = defaultdict(int)  # open elements by name
    parts: list[str] = []
    links = at = 0

    def flush() -> None:
        nonlocal links
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                inner, path = opened[-1] if opened else ("", frozenset())
                blocks.append(Block(path, inner, text, min(1.0, links / len(text))))
            parts.clear()
        links = 0

    def say(text: str) -> None:
        nonlocal links
        if text:
            parts.append(text)
            if many["a"]:
                links += len(text)

    def close(place: int) -> None:
        for gone, _ in opened[place:]:
            many[gone] -= 1
        del opened[place:]

    while tag := TAG.search(html, at):
        say(html[at : tag.start()])
        at = tag.end()
        closing, name = tag[1], (tag[2] or "").lower()
        if not name:
            continue
        if name in RAW and not closing:
            at = after_raw(html, name, at)
            continue
        if name in HIDDEN:
            if not closing and not tag[3].endswith("/"):
                ends = hidden_ends(html) if ends is None else ends
                at = ends[tag.start()]
            continue
        if name not in INLINE:
            flush()
        elif name == "br":
            parts.append(" ")
        if closing:
            if many[name]:
                close(next(i for i in range(len(opened) - 1, -1, -1) if opened[i][0] == name))
        elif name not in EMPTY and not tag[3].endswith("/"):
            for i in range(len(opened) - 1, -1, -1) if name in CLOSING else ():
                if opened[i][0] in CLOSING[name]:
                    close(i)
                    break
                if opened[i][0] in FENCES:
                    break
            words = " ".join("".join(found) for found in NAMES.findall(tag[3])).lower()
            own = {f"in:{name}", *(f"name:{w}" for w in re.findall(r"[a-z]+", words))}
            path = opened[-1][1] if opened else frozenset()
            new = {x for x in own - path if known is None or x in known}
            opened.append((name, path | new if new else path))
            many[name] += 1
    say(re.sub(r"<[a-zA-Z/!][^>]*\Z", "", html[at:]))
    flush()
    return blocks


def features(block: Block) -> set[str]:
    """The ancestor and text features that hold for a block."""
    words = block.text.count(" ") + 1
    found = {*block.path, f"words:{min(6, words.bit_length())}", f"linked:{round(2 * block.linked)}"}
    if block.inner:
        found.add(f"inner:in:{block.inner}")
    if block.text[-1] in ".!?:;\"'»”":
        found.add("ends")
    if "©" in block.text or "copyright" in block.text.lower():
        found.add("copyright")
    return found


class Field:
    """A two-label chain: a weight per feature for "article", and one per pair of neighbours."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = defaultdict(float)
        self.steps = [[0.0, 0.0], [0.0, 0.0]]

    def score(self, found: Iterable[str]) -> float:
        return sum(self.weights.get(f, 0.0) for f in found)

    def decode(self, scores: list[float]) -> list[int]:
        """The best labels (Viterbi)."""
        best, back = [0.0, scores[0]] if scores else [0.0, 0.0], []
        for score in scores[1:]:
            came = [int(best[1] + self.steps[1][b] > best[0] + self.steps[0][b]) for b in (0, 1)]
            best = [best[came[b]] + self.steps[came[b]][b] + b * score for b in (0, 1)]
            back.append(came)
        labels = [int(best[1] > best[0])] if scores else []
        for came in reversed(back):
            labels.append(came[labels[-1]])
        return labels[::-1]

    def learn(self, blocks: list[set[str]], labels: list[int], rate: float) -> None:
        """One step up the gradient of the labels' log-likelihood (forward-backward)."""
        scores, steps = [self.score(f) for f in blocks], self.steps

        def add(a: float, b: float) -> float:
            return max(a, b) + math.log1p(math.exp(-abs(a - b)))

        ahead, behind = [[0.0, scores[0]]], [[0.0, 0.0]]
        for score in scores[1:]:
            last = ahead[-1]
            ahead.append([add(last[0] + steps[0][b], last[1] + steps[1][b]) + b * score for b in (0, 1)])
        for score in reversed(scores[1:]):
            last = behind[-1]
            behind.append([add(steps[a][0] + last[0], steps[a][1] + score + last[1]) for a in (0, 1)])
        behind.reverse()
        total = add(*ahead[-1])
        slopes = [[0.0, 0.0], [0.0, 0.0]]
        for i, found in enumerate(blocks):
            slope = rate * (labels[i] - math.exp(ahead[i][1] + behind[i][1] - total))
            for feature in found:
                self.weights[feature] += slope - rate * 0.002 * self.weights[feature]
            for a in (0, 1):
                for b in (0, 1) if i else ():
                    chance = math.exp(ahead[i - 1][a] + steps[a][b] + b * scores[i] + behind[i][b] - total)
                    slopes[a][b] += (labels[i - 1] == a and labels[i] == b) - chance
        self.steps = [[s + rate * d for s, d in zip(*rows, strict=True)] for rows in zip(steps, slopes, strict=True)]


#: Layout parts of the labelled pages; {} is replaced by text, links or one of the names below.
AROUND = """
<nav><ul>{links}</ul></nav> | <nav>{links}</nav> | <header><a href="/">{short}</a><p>{text}</p></header> | <div id="header">{short}</div>
<div class="menu"><ul>{links}</ul></div> | <ul class="navigation">{links}</ul> | <div class="breadcrumb">{links}</div>
<aside><h3>{short}</h3><p>{text}</p></aside> | <div class="sidebar"><p>{text}</p>{links}</div> | <div class="related"><h3>{short}</h3>{links}</div>
<div class="ad">{text}</div> | <div class="ads"><p>{text}</p></div> | <div class="advert">{text}</div> | <section class="advertisement"><p>{text}</p></section>
<div class="banner">{text}</div> | <div class="promo"><p>{text}</p></div> | <div class="sponsored">{text}</div>
<div class="cookie notice"><p>{text}</p></div> | <div id="cookie-banner">{text}</div> | <div class="notice">{text}</div> | <div role="alert" class="alert">{text}</div> | <div class="consent"><p>{text}</p></div> | <dialog class="popup modal">{text}</dialog>
<form action="/s"><label>{short}</label><p>{text}</p></form> | <div class="newsletter subscribe"><p>{text}</p></div> | <div class="login"><form>{short}</form></div> | <div class="search">{short}</div>
<div class="share social">{links}</div> | <div class="pagination">{links}</div>
<div class="{side}"><p>{text}</p>{links}</div> | <div class="{side}"><h3>{short}</h3><p>{text}</p></div> | <div id="{side}"><div class="{any}"><h4>{short}</h4><ul>{links}</ul></div><div>{text}</div></div> | <td class="{side}">{links}<p>{text}</p></td>
<div class="{any}">{links}</div> | <div class="{top}"><a href="/">{short}</a><span>{short}</span></div> | <div class="{top}"><p>{text}</p></div> | <section class="{more}"><h2>{short}</h2>{links}</section> | <div class="{more}"><h3>{short}</h3><p><a href="/">{text}</a></p></div>
"""
#: Names of parts beside the article, above it, with further links, and within it.
NAMED = {
    "side": "side col-side side-column right-column left-column rail right-rail secondary widget widget-area complementary tools infobox-nav toc",
    "top": "masthead topbar top-bar site-header site-branding logo tagline toolbar utility skip",
    "more": "related more read-more recommended recommendations popular trending latest most-read see-also tags next-prev",
    "part": "quote pullquote lead intro summary abstract standfirst caption figure note example code section chapter step question answer highlight box paragraph row col col-main text-block",
}
AFTER = """
<footer>&copy; {short} &middot; {text}</footer> | <footer><p>{text}</p>{links}</footer> | <div id="footer">{text}</div> | <div class="copyright">&copy; {short}</div>
<section class="comments"><h2>{short}</h2><p>{text}</p><p>{text}</p></section> | <div id="comments"><div class="comment"><p>{text}</p></div><div class="comment">{text}</div></div>
<ol class="comment-list"><li><p>{text}</p></li><li>{text}</li></ol> | <div class="replies"><p>{text}</p></div> | <div class="discussion responses"><p>{text}</p></div>
"""
ARTICLE = """
<article>{} | <main>{} | <main><article>{} | <div class="content">{} | <div id="content">{} | <div class="post">{} | <article class="post entry">{} | <div class="article body">{} | <div class="story text">{} | <section>{} | <div>{} | <div role="main">{}
<div class="entry-content">{} | <article><div class="{part}">{} | <article class="{any}"><div class="{any}">{} | <div class="col-main">{} | <div class="main-column"><article>{} | <td class="main">{} | <main class="{any}"><section>{}
"""
INSIDE = """
<h1>{short}</h1> | <h2>{text}</h2> | <h2>{short}</h2> | <h3>{short}</h3> | <h4>{short}</h4> | <p>{text}</p> | <p>{text}</p> | <p>{text}</p> | <p>{text} <a href='/x'>{short}</a> {text}</p> | <p><b>{text}<br></p>
<ul><li>{text}</li><li>{short}</li></ul> | <ol><li>{text}</li></ol> | <dl><dt>{short}</dt><dd>{text}</dd></dl> | <blockquote>{text}</blockquote> | <blockquote><p>{text}</p></blockquote> | <pre>{text}</pre>
<table><tr><td>{short}</td><td>{text}</td></tr></table> | <table><tr><th>{short}</th><th>{short}</th></tr></table> | <figure><figcaption>{text}</figcaption></figure>
<div class="{part}">{text}</div> | <div class="{part}"><p>{text}</p></div> | <div class="{part}"><h3>{short}</h3><p>{text}</p></div> | <div>{text}</div> | <p class="{part}">{text}</p> | <section class="{any}"><h3>{short}</h3><p>{text}</p></section>
"""


def labelled_pages(count: int, seed: int = 0) -> Iterator[tuple[str, list[int]]]:
    """Pages of many layouts, each with its leaf blocks' labels (1: article)."""
    rng = random.Random(seed)
    around, after, article, inside = ([p.strip() for p in re.split(r"[|\n]", x) if p.strip()] for x in (AROUND, AFTER, ARTICLE, INSIDE))
    names = {kind: found.split() for kind, found in NAMED.items()}

    def words(n: int) -> str:
        return " ".join("".join(rng.choices("aeiounrstlmd", k=rng.randrange(2, 9))) for _ in range(n)).capitalize()

    def named(part: str) -> str:
        part = re.sub("{any}", lambda _: words(1).lower(), part)
        return re.sub("{(side|top|more|part)}", lambda found: rng.choice(names[found[1]]), part)

    def filled(part: str) -> str:
        part = named(part)
        part = re.sub("{text}", lambda _: words(int(rng.lognormvariate(2.5, 1)) + 1) + rng.choice("....!?") * (rng.random() < 0.9), part)
        part = re.sub("{short}", lambda _: words(rng.randrange(1, 6)), part)
        return re.sub("{links}", lambda _: "".join(f"<li><a href='/'>{words(rng.randrange(1, 4))}</a></li>" for _ in range(rng.randrange(2, 7))), part)

    for _ in range(count):
        shell = named(rng.choice(article))
        pieces = [(filled(p), 0) for p in rng.sample(around, rng.randrange(5))]
        tags = re.findall(r"<(\w+)", shell)
        pieces.append((shell.removesuffix("{}"), None))
        for _ in range(rng.randrange(1, 9)):
            pieces.append((filled(rng.choice(inside)), 1))
            if rng.random() < 0.08:
                pieces.append((filled(rng.choice(around)), 0))
        if rng.random() < 0.15:
            pieces.append((filled(rng.choice(after[4:])), 0))
        pieces.append(("".join(f"</{tag}>" for tag in reversed(tags)), None))
        pieces += [(filled(p), 0) for p in rng.sample(around, rng.randrange(3)) + rng.sample(after, rng.randrange(3))]
        labels = [label for part, label in pieces if label is not None for _ in leaf_blocks(part)]
        yield f"<html><body>{''.join(part for part, _ in pieces)}</body></html>", labels


def train(pages: Iterable[tuple[str, list[int]]], turns: int = 12) -> Field:
    """A field fitted to labelled pages."""
    field = Field()
    rows = [([features(b) for b in leaf_blocks(html)], labels) for html, labels in pages]
    for turn in range(turns):
        for blocks, labels in rows:
            if blocks:
                field.learn(blocks, labels, 0.15 / (1 + turn / 3))
    return field


@cache
def default_field() -> Field:
    """The field trained on 1,000 labelled pages."""
    return train(labelled_pages(1000))


def main_text(html: str, field: Field) -> str:
    """The article's blocks, joined by an empty line."""
    blocks = leaf_blocks(html, field.weights)
    labels = field.decode([field.score(features(b)) for b in blocks])
    return "\n\n".join(block.text for block, label in zip(blocks, labels, strict=True) if label)


def extract_text(pages: DataFrame, field: Field | None = None) -> DataFrame:
    """The main text of each page (page_id, url, html), and its length in code points.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments are left out. A
    null or empty html gives an empty text. Pages are read whole, however long. Repeated rows stay; other columns are ignored.
    """
    trained = field or default_field()
    shared = pages.sparkSession.sparkContext.broadcast(trained)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.decode(), shared.value) for html in utf8(batch.column(2))]
            columns = [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.record_batch([batch.column(0), batch.column(1), *columns], ["page", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").alias("page"), F.col("url").cast("string").alias("url"), "html")
    kind = rows.schema["page"].dataType.simpleString()
    return rows.mapInArrow(run, f"page {kind}, url string, text string, n_chars long").withColumnRenamed("page", "page_id")
