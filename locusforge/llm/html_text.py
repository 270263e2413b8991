"""Main text of web pages: boosted trees score the nodes of a page, a decoder picks the text.

A node is content if the article lies in it.  The trees see the shape of the subtree, the
node's place and its tag and attribute words.  The decoder then takes the most likely labels in
which no content lies under a node that is not content.

The trees are trained on pages laid out at random around texts of the corpus, so that the label
of every block is known.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from html import escape, unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from locusforge.llm.arrow import portions
from locusforge.llm.boosting import BoostedTrees

#: Pages that lend their texts to the training pages, and the number of those.
SAMPLE_PAGES, TRAINING_PAGES = 200, 500
#: Longest html of a page that lends its texts, in characters.
SAMPLE_LENGTH = 50_000

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements whose content is no text, elements without content, and those inside a line.
_OPAQUE = set("script style template noscript iframe svg textarea select title".split())
_EMPTY = set("area base col embed hr img input link meta source track wbr br".split())
_INLINE = set("a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp "
              "small span strike strong sub sup time tt u var wbr br input".split())
#: A start tag on the left closes an open element on the right.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
           "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}


class Page:
    """Elements and text blocks of a page in page order; a block is a node without children."""

    def __init__(self, html: str):
        self.parent, self.tag, self.words, self.text, self.link = [-1], ["#page"], [()], [""], [0]
        self._open, self._parts, self._links, in_link = [0], [], 0, False
        at = 0
        while found := _MARKUP.search(html, at):
            self._add(html[at:found.start()], in_link)
            at = found.end()
            closing, tag = found[1], (found[2] or "").lower()
            if not tag:
                continue
            if tag in _OPAQUE and not closing:
                end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            elif tag in _INLINE:
                in_link = not closing if tag == "a" else in_link
                if tag == "br":
                    self._parts.append(" ")
            else:
                in_link = False
                self._flush()
                self._close(tag) if closing else self._start(tag, found[3])
        self._add(html[at:], in_link)
        self._flush()

    def _add(self, text: str, in_link: bool) -> None:
        if text:
            self._parts.append(text)
            self._links += in_link * len(text)

    def _flush(self) -> None:
        text = " ".join(unescape("".join(self._parts)).split())
        if text:
            self._node("#text", (), text, min(self._links, len(text)))
        self._parts, self._links = [], 0

    def _node(self, tag: str, words: tuple, text: str = "", link: int = 0) -> int:
        self.parent.append(self._open[-1])
        self.tag.append(tag)
        self.words.append(words)
        self.text.append(text)
        self.link.append(link)
        return len(self.parent) - 1

    def _start(self, tag: str, attributes: str) -> None:
        if self.tag[self._open[-1]] == "p" or self.tag[self._open[-1]] in _CLOSES.get(tag, ()):
            self._open.pop()
        if tag not in _EMPTY:
            names = " ".join("".join(m) for m in _NAMES.findall(attributes)).lower()
            self._open.append(self._node(tag, tuple(re.findall(r"[a-z]+", names))))

    def _close(self, tag: str) -> None:
        for k in range(len(self._open) - 1, 0, -1):
            if self.tag[self._open[k]] == tag:
                del self._open[k:]
                return

    def features(self, known: dict[str, float]) -> np.ndarray:
        """One row per node; ``known`` has the log-odds of tags and attribute words."""
        n, parent = len(self.parent), self.parent
        own_chars = [len(t) for t in self.text]
        chars, links, nodes = list(own_chars), list(self.link), [1] * n
        marks = [t.count(",") + t.count(".") for t in self.text]
        blocks = [int(c > 0) for c in own_chars]
        depth, order, families = [0] * n, [0] * n, [0] * n
        own, least, most = [0.0] * n, [0.0] * n, [0.0] * n
        for k, tag in enumerate(self.tag):
            up, low = parent[k], known.get(tag, 0.0)
            own[k] = high = low
            for word in self.words[k]:
                value = known.get(word, 0.0)
                low, high = min(low, value), max(high, value)
                own[k] = high if high > -low else low
            if k:
                depth[k] = depth[up] + 1
                order[k] = families[up]
                families[up] += 1
                low, high = min(low, least[up]), max(high, most[up])
            least[k], most[k] = low, high
        for k in range(n - 1, 0, -1):
            up = parent[k]
            chars[up] += chars[k]
            links[up] += links[k]
            marks[up] += marks[k]
            nodes[up] += nodes[k]
            blocks[up] += blocks[k]
        (depth, chars, links, marks, nodes, blocks, order, families, own, least, most, own_chars) = map(
            np.array, (depth, chars, links, marks, nodes, blocks, order, families, own, least, most,
                       own_chars))
        up, whole, size = np.array([0, *parent[1:]]), max(chars[0], 1), np.maximum(chars, 1)
        siblings = np.maximum(families[up], 1)
        return np.stack(
            [depth, np.log1p(chars), links / size, chars / nodes, chars / whole, marks / size,
             np.log(nodes), chars / np.maximum(blocks, 1), order / siblings, siblings,
             (np.cumsum(own_chars) - own_chars) / whole, own, least, most, chars[up] / whole,
             own_chars > 0], axis=1)

    def main_text(self, log_odds: np.ndarray) -> str:
        """Blocks of the most likely labelling without content below other nodes."""
        yes, no = -np.logaddexp(0, -log_odds), -np.logaddexp(0, log_odds)
        inside, outside = yes.tolist(), no.tolist()  # best sums of the subtree by its label
        for k in range(len(inside) - 1, 0, -1):
            inside[self.parent[k]] += max(inside[k], outside[k])
            outside[self.parent[k]] += outside[k]
        content = [True]
        for k in range(1, len(inside)):
            content.append(content[self.parent[k]] and inside[k] > outside[k])
        return "\n".join(t for t, c in zip(self.text, content) if t and c)


# Names that sites give to the parts of a page.
_ARTICLE = ("article", "main", "div content", "div post", "div entry content", "div article body",
            "section story", "div", "div post content", "td content", "article post", "section")
_REST = ("nav", "header", "footer", "aside", "form", "div ad", "div ads banner", "div sidebar",
         "div cookie notice", "div consent banner", "div comments", "section comments",
         "ol comment list", "div share social", "div related posts", "div newsletter signup",
         "ul menu", "div breadcrumbs", "div promo sponsored", "div popup modal", "div footer",
         "div header", "div nav", "div login form", "div advert", "div widget", "div notice", "div")


def training_page(rng: random.Random, texts: list[str]) -> tuple[str, list[int]]:
    """A page laid out at random, and for each of its text blocks whether it is content."""
    html, labels = ["<!DOCTYPE html><html><head><title>x</title></head><body>"], []

    def block(tag: str, label: int, most: int) -> None:
        words = rng.choice(texts).split()
        at = rng.randrange(max(len(words) - most, 0) + 1)
        text = escape(" ".join(words[at:at + rng.randint(1, most)])) or "x"
        link = not label and rng.random() < 0.5
        html.append(f"<{tag}>" + (f'<a href="/">{text}</a>' if link else text)
                    + ("" if tag == "p" and rng.random() < 0.2 else f"</{tag}>"))
        labels.append(label)

    def part(names: tuple, fill) -> None:
        tag, *words = rng.choice(names).split()
        html.append(f'<{tag} class="{"-".join(words)}">' if words else f"<{tag}>")
        fill()
        html.append(f"</{tag}>")

    def rest() -> None:
        talk = rng.random() < 0.3  # comments read like the article
        for _ in range(rng.randint(1, 6)):
            block(rng.choice(("li", "p", "div", "span")) if not talk else "p", 0, 40 if talk else 12)
            if html[-1].startswith("<span"):  # text of neighbouring lines would be one block
                html.append("<hr>")

    def article() -> None:
        if rng.random() < 0.8:
            block("h1", 1, 12)
        for _ in range(rng.choice((1, 2, 4, 8, 15, 70))):
            block(rng.choice(("p", "p", "p", "p", "h2", "li", "blockquote", "pre")), 1,
                  rng.choice((3, 30, 120)))
            if rng.random() < 0.04:
                part(_REST[:-1], rest)

    shell = rng.random() < 0.4
    html.append('<div class="page wrapper">' if shell else "")
    for _ in range(rng.randint(0, 4)):
        part(_REST, rest)
    part(_ARTICLE, article)
    for _ in range(rng.randint(0, 4)):
        part(_REST, rest)
    html.append("</div>" if shell else "")
    return "".join(html) + "</body></html>", labels


class Extractor:
    """The trained trees and the log-odds of tags and attribute words."""

    def __init__(self, texts: list[str], seed: int = 11):
        rng = random.Random(seed)
        pages, labels = [], []
        for _ in range(TRAINING_PAGES):
            html, blocks = training_page(rng, texts)
            page = Page(html)
            label, told = [0] * len(page.parent), iter(blocks)
            for k, text in enumerate(page.text):
                label[k] = next(told) if text else 0
            for k in range(len(label) - 1, 0, -1):
                label[page.parent[k]] |= label[k]
            pages.append(page)
            labels.append(label)
        seen: dict[str, list[int]] = {}
        for page, label in zip(pages, labels):
            for tag, words, one in zip(page.tag, page.words, label):
                for word in (tag, *words):
                    seen.setdefault(word, [2, 2])[one] += 1
        self.known = {w: float(np.log(good / bad)) for w, (bad, good) in seen.items()}
        self.trees = BoostedTrees(np.concatenate([p.features(self.known) for p in pages]),
                                  np.concatenate(labels).astype(float))

    def texts(self, pages: list[str | None]) -> list[str]:
        parsed = [Page(html or "") for html in pages]
        if not parsed:
            return []
        odds = self.trees.log_odds(np.concatenate([p.features(self.known) for p in parsed]))
        cuts = np.cumsum([len(p.parent) for p in parsed])[:-1]
        return [page.main_text(part) for page, part in zip(parsed, np.split(odds, cuts))]


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages (page_id, url, html)``.

    Returns ``page_id, url, text``.  Blocks are joined by line feeds, with the white space in
    each reduced to single spaces and character references decoded.  A null or empty html, or
    one without an article, gives an empty text.

    The trees are fitted once, on pages laid out around the texts of at most
    ``SAMPLE_PAGES`` rows of up to ``SAMPLE_LENGTH`` characters; every row is extracted whole.
    """
    spark = pages.sparkSession
    # Only about twice the sample passes the hash, so what is sorted and sent does not grow.
    whole = pages.where(F.length("html") <= SAMPLE_LENGTH).select(
        "html", F.xxhash64("page_id", "html").alias("at"))
    share = min(1.0, 2 * SAMPLE_PAGES / max(pages.count(), 1))
    sample = (whole.where(F.pmod("at", F.lit(1 << 32)) < int(share * (1 << 32)))
              .orderBy("at", "html").limit(SAMPLE_PAGES).collect())
    texts = [t for r in sample for t in Page(r.html).text if t] or ["a page without any text."]
    model = spark.sparkContext.broadcast(Extractor(texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            texts = model.value.texts(batch["html"].to_pylist())
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                  names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"),
                        F.col("html").cast("string")).mapInArrow(
        run, "page_id bigint, url string, text string")
