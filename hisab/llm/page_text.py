"""Main text of web pages by a linear-chain conditional random field over leaf blocks.

A page is cut into leaf blocks, runs of text between block-level tags.  Each
block has features from its ancestors (tag names, words of class, id and role)
and from its text (length, links, punctuation).  The chain labels every block
as main text or other, with weights for the features and for the labels of
neighbouring blocks; Viterbi's algorithm finds the best labelling of a page.

The weights are fitted on labelled pages: HTML in which an element with
``data-main="1"`` or ``data-main="0"`` gives its label to the blocks inside.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hisab.session import ship_to_workers

LABELLED_PAGES = 2_000  # bound on the pages that the model is fitted on
EPOCHS = 12
UNSEEN_TAGS = {"script", "style", "template", "noscript", "svg", "iframe", "object", "select", "textarea", "button"}
INLINE_TAGS = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
               "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
ENDS_ITSELF = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
               "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
NAME = re.compile(r"[a-z]+")


class LeafBlocks(HTMLParser):
    """Collects (text, features, label) of a page's leaf blocks; label is None where no ancestor gives one."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, list[str], str | None]] = []
        self.blocks: list[tuple[str, list[str], str | None]] = []
        self.parts: list[str] = []
        self.linked = self.unseen = 0

    def read(self, html: str) -> list[tuple[str, list[str], str | None]]:
        self.feed(html)
        self.close()
        self.end_block()
        return self.blocks

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            names = {f"in {name}" for _, names, _ in self.open for name in names}
            label = next((own for *_, own in reversed(self.open) if own is not None), None)
            block = next((tag for tag, *_ in reversed(self.open) if tag not in INLINE_TAGS), "none")
            self.blocks.append((text, [*names, f"tag {block}", *text_features(text, self.linked)], label))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
            if tag not in VOID_TAGS and any(t == "p" for t, *_ in self.open[-6:]) or tag in ENDS_ITSELF:
                self.leave(ENDS_ITSELF.get(tag, {"p"}))
        if tag in VOID_TAGS:
            return
        values = dict(attrs)
        names = NAME.findall(" ".join(values.get(k) or "" for k in ("class", "id", "role")).lower())
        self.open.append((tag, [tag, *(f".{n}" for n in names)], values.get("data-main")))
        self.unseen += tag in UNSEEN_TAGS

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def leave(self, tags: set[str]) -> None:
        """Close an element that its successor ends, with the inline elements left open in it."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                del self.open[i:]
            elif self.open[i][0] not in INLINE_TAGS:
                break

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.unseen -= sum(t in UNSEEN_TAGS for t, *_ in self.open[i:])
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            if any(tag == "a" for tag, *_ in self.open[-4:]):
                self.linked += len(data)


def text_features(text: str, linked: int) -> list[str]:
    words = text.count(" ") + 1
    return ["every", f"words {min(int(np.log2(words)), 6)}", f"linked {min(int(4 * linked / len(text)), 4)}",
            "stop" if text[-1] in ".!?…\"'»”" else "no stop", *(["copyright"] if "©" in text else []),
            *(["digits"] if 4 * sum(map(str.isdigit, text)) > len(text) else [])]


class ChainModel:
    """Weights of features (rows) for labels (columns: other, main), and of label pairs."""

    def __init__(self, names: dict[str, int]):
        self.names, self.weights, self.pairs = names, np.zeros((len(names), 2)), np.zeros((2, 2))

    def rows(self, features: list[str]) -> list[int]:
        return [self.names[f] for f in features if f in self.names]

    def scores(self, page: list[list[int]]) -> np.ndarray:
        return np.stack([self.weights[rows].sum(axis=0) for rows in page])

    def viterbi(self, scores: np.ndarray) -> np.ndarray:
        """The best labels of a chain."""
        best, back = scores[0], []
        for own in scores[1:]:
            paths = best[:, None] + self.pairs
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + own
        labels = [int(best.argmax())]
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return np.array(labels[::-1])

    def gradient(self, scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Observed minus expected labels and label pairs, by the forward-backward algorithm."""
        n, eye = len(scores), np.eye(2)
        ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
        ahead[0] = scores[0]
        for i in range(1, n):
            ahead[i] = scores[i] + np.logaddexp.reduce(ahead[i - 1][:, None] + self.pairs, axis=0)
            j = n - 1 - i
            behind[j] = np.logaddexp.reduce(self.pairs + scores[j + 1] + behind[j + 1], axis=1)
        total = np.logaddexp.reduce(ahead[-1])
        alone = np.exp(ahead + behind - total)
        joint = np.exp(ahead[:-1, :, None] + self.pairs + (scores + behind)[1:, None, :] - total).sum(axis=0)
        seen = np.zeros((2, 2))
        np.add.at(seen, (labels[:-1], labels[1:]), 1)
        return eye[labels] - alone, seen - joint


def train(labelled: list[str], epochs: int = EPOCHS) -> ChainModel:
    """Fit the chain on labelled pages by adaptive gradient steps, one page at a time."""
    pages = [[b for b in LeafBlocks().read(html) if b[2] in ("0", "1")] for html in labelled[:LABELLED_PAGES]]
    names = {f: i for i, f in enumerate(sorted({f for page in pages for _, features, _ in page for f in features}))}
    model = ChainModel(names)
    rows = [([model.rows(f) for _, f, _ in page], np.array([int(label) for *_, label in page])) for page in pages if page]
    squares, pair_squares, order = np.full_like(model.weights, 1e-2), np.full((2, 2), 1e-2), np.random.default_rng(1)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            page, labels = rows[i]
            blocks, pairs = model.gradient(model.scores(page), labels)
            step = np.zeros_like(model.weights)
            for own, change in zip(page, blocks, strict=True):
                step[own] += change
            step -= 1e-3 * model.weights
            squares += step ** 2
            pair_squares += pairs ** 2
            model.weights += 0.3 * step / np.sqrt(squares)
            model.pairs += 0.3 * pairs / np.sqrt(pair_squares)
    return model


def main_text(html: str | None, model: ChainModel) -> str:
    """The page's main blocks, joined by blanks; empty if it has none."""
    blocks = LeafBlocks().read(html or "")
    if not blocks:
        return ""
    labels = model.viterbi(model.scores([model.rows(features) for _, features, _ in blocks]))
    return " ".join(text for (text, *_), label in zip(blocks, labels, strict=True) if label)


def extract_main_text(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` of every page and its ``n_chars``.

    ``labelled`` has labelled pages in ``html``; at most ``LABELLED_PAGES`` are
    used.  A null page has an empty text, repeated rows are extracted each, an
    empty table gives an empty result, and other columns are ignored.
    """
    ship_to_workers(pages.sparkSession)
    model = train([r.html for r in labelled.select("html").limit(LABELLED_PAGES).collect()])

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["page_id", "url"]].assign(text=[main_text(html, model) for html in batch["html"]])

    found = pages.select("page_id", "url", "html").mapInPandas(extract, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
