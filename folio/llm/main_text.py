"""Main text of web pages by a graphical model over the tree of their blocks.

Every block is main text or not. Its tag, its names and its text speak for one or
the other, and so does its parent's state. Messages passed up and down the tree
(sum-product) combine all of this into the probability that a run of text is main
text. The weights are fitted to labelled pages by the same message passing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from folio.llm.page_samples import labelled_pages
from folio.llm.page_tree import TEXT, PageTree

TRAINING_PAGES = 600
STEPS = 150
BATCH_CHARS = 1 << 21
# Blocks pass their parent's state on in different ways: texts, parts of lists and tables, sections, others.
PARTS = frozenset("li dd dt tr td th tbody thead figcaption p h1 h2 h3 h4 h5 h6".split())
SECTIONS = frozenset("article aside footer form header main nav section".split())


@dataclass
class Forest:
    """The blocks of some pages; parents come before their children."""

    trees: list[PageTree]
    parent: np.ndarray
    levels: list[np.ndarray]
    kind: np.ndarray
    features: list[tuple[str, ...]]

    @classmethod
    def of(cls, pages: Sequence[str]) -> Forest:
        trees = [PageTree(p) for p in pages]
        sizes = np.array([len(t.tags) for t in trees])
        first = np.cumsum(sizes) - sizes
        local = np.array([p for t in trees for p in t.parents])
        parent = np.where(local < 0, -1, local + np.repeat(first, sizes))
        depth: list[int] = []
        for p in parent.tolist():
            depth.append(depth[p] + 1 if p >= 0 else 0)
        order = np.argsort(depth, kind="stable")
        levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])
        chars, linked = np.zeros(len(parent)), np.zeros(len(parent))
        for t, at in zip(trees, first.tolist(), strict=True):
            for block, text in t.texts.items():
                chars[at + block], linked[at + block] = len(text), t.links[block]
        for level in levels[:0:-1]:
            for sums in (chars, linked):
                np.add.at(sums, parent[level], sums[level])
        share = np.minimum(4 * linked / np.maximum(chars, 1), 4).astype(int).tolist()
        size = np.log2(chars + 1).astype(int).tolist()
        tags = [tag for t in trees for tag in t.tags]
        names = [n for t in trees for n in t.names]
        features = [
            (tag, f"{'text' if tag == TEXT else 'block'} links {s}", f"{'text' if tag == TEXT else 'block'} size {min(z, 9)}", *n)
            for tag, s, z, n in zip(tags, share, size, names, strict=True)
        ]
        kind = np.array([0 if t == TEXT else 1 if t in PARTS else 2 if t in SECTIONS else 3 for t in tags])
        return cls(trees, parent, levels, kind, features)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def pass_messages(forest: Forest, own: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each block's state, and of its parent's and its own state together.

    ``own[i, s]`` is the log potential of state s of block i, ``pairs[i, p, s]``
    that of state s under a parent in state p.
    """
    up = own.copy()
    message = np.zeros_like(own)
    for level in forest.levels[:0:-1]:
        message[level] = _log_sum(pairs[level] + up[level][:, None, :], axis=2)
        np.add.at(up, forest.parent[level], message[level])
    belief = up.copy()
    joint = np.zeros_like(pairs)
    for level in forest.levels[1:]:
        above = belief[forest.parent[level]] - message[level]
        both = pairs[level] + above[:, :, None] + up[level][:, None, :]
        belief[level] = _log_sum(both, axis=1)
        joint[level] = np.exp(both - _log_sum(both.reshape(len(level), 4), axis=1)[:, None, None])
    return np.exp(belief - _log_sum(belief, axis=1)[:, None]), joint


@dataclass
class MainTextModel:
    """Weights of the features for main text, and log potentials of parent and child states by kind of block."""

    ids: dict[str, int]
    weights: np.ndarray
    pairs: np.ndarray

    def feature_ids(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        known = [[self.ids[f] for f in features if f in self.ids] for features in forest.features]
        return np.repeat(np.arange(len(known)), [len(k) for k in known]), np.array([i for k in known for i in k], dtype=int)

    def potentials(self, blocks: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
        return np.stack((np.zeros(n), np.bincount(blocks, self.weights[ids], n)), axis=1)

    def probabilities(self, forest: Forest) -> np.ndarray:
        """The probability of each block that it is main text."""
        own = self.potentials(*self.feature_ids(forest), len(forest.parent))
        return pass_messages(forest, own, self.pairs[forest.kind])[0][:, 1]


def fit(pages: Sequence[str], steps: int = STEPS, decay: float = 1e-4) -> MainTextModel:
    """Fit the model to pages whose ``data-label`` attributes tell main text (1) from the rest (0).

    Blocks without a label are summed over. The pages must fit in the memory of one process.
    """
    forest = Forest.of(pages)
    labels = np.array([label for t in forest.trees for label in t.labels])
    names = sorted({f for features in forest.features for f in features})
    model = MainTextModel({f: i for i, f in enumerate(names)}, np.zeros(len(names)), np.tile(np.eye(2), (4, 1, 1)))
    blocks, ids = model.feature_ids(forest)
    ruled_out = np.where((labels[:, None] >= 0) & (labels[:, None] != np.arange(2)), -1e4, 0.0)
    sizes = [model.weights.size, model.pairs.size]
    mean, square = np.zeros(sum(sizes)), np.zeros(sum(sizes))
    for step in range(1, steps + 1):
        own, pairs = model.potentials(blocks, ids, len(labels)), model.pairs[forest.kind]
        free, free_joint = pass_messages(forest, own, pairs)
        true, true_joint = pass_messages(forest, own + ruled_out, pairs)
        by_feature = np.bincount(ids, (true - free)[blocks, 1], sizes[0])
        by_pair = np.stack([(true_joint - free_joint)[forest.kind == k].sum(axis=0) for k in range(4)])
        gradient = np.concatenate((by_feature, by_pair.ravel())) / len(pages)
        gradient -= decay * np.concatenate((model.weights, model.pairs.ravel()))
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        model.weights = model.weights + move[: sizes[0]]
        model.pairs = model.pairs + move[sizes[0] :].reshape(4, 2, 2)
    return model


def main_texts(pages: Sequence[str], model: MainTextModel) -> list[str]:
    """The main text of each page: its blocks in page order, one to a line."""
    forest = Forest.of(pages)
    chosen = model.probabilities(forest) >= 0.5
    out, at = [], 0
    for tree in forest.trees:
        out.append("\n".join(text for block, text in tree.texts.items() if chosen[at + block]))
        at += len(tree.tags)
    return out


def extract_main_text(
    pages: DataFrame, model: MainTextModel | None = None, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """The main text of each page as ``text_col`` in place of its html, after the other columns.

    Character references are decoded, white space inside a block is one space, and
    blocks are joined by line ends. Null and empty pages and pages without main
    text give an empty text. Repeated rows each give one. An earlier column ``text_col`` is replaced. A page of any length is
    read whole, which takes some 20 times its size in memory. Without a ``model``, one is fitted
    to ``TRAINING_PAGES`` made-up pages of common layouts.
    """
    fitted = model or fit(labelled_pages(TRAINING_PAGES))
    others = [c for c in pages.columns if c not in (html_col, text_col)]
    rows = pages.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("page"), F.col(html_col).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[str] = []
            held: list[str] = []
            for html in batch.column(1):
                held.append(html.as_py() or "")
                if sum(map(len, held)) >= BATCH_CHARS:
                    texts += main_texts(held, fitted)
                    held = []
            if held:
                texts += main_texts(held, fitted)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["page", "text"])

    found = rows.mapInArrow(extract, StructType([rows.schema["page"], StructField("text", StringType())]))
    return found.select(*(F.col(f"page.`{c}`") for c in others), F.col("text").alias(text_col))
