"""Document quality from histogram gradient-boosted trees over document statistics.

Each text is described by some thirty statistics: shares of byte classes, word
and line lengths, repetition of words and lines. Trees are grown on binned
statistics: a node's gradient histograms give the best split of every
statistic at once. The fitted trees are complete binary trees, flattened into
arrays, so that numpy moves all texts of a piece down one level at a time.

Empty and NULL texts have all statistics at zero and are scored like others.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField

from tamiz.llm.batches import map_texts

# Byte classes whose shares of a text are statistics.
CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".,;:",
           b"!", b"?", b"'\"()-", b"#$%&*@", b"|", b"<>{}[]\\/_=+^~`", bytes(range(128, 256))]
_CLASS_OF = np.full(256, len(CLASSES))
for _i, _members in enumerate(CLASSES):
    _CLASS_OF[list(_members)] = _i


def statistics(texts: list[bytes]) -> np.ndarray:
    """One row of statistics per text."""
    out = np.zeros((len(texts), len(CLASSES) + 13))
    for k, text in enumerate(texts):
        if not text:
            continue
        row, n = out[k], len(text)
        by_byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        row[:len(CLASSES)] = np.bincount(_CLASS_OF, by_byte, len(CLASSES) + 1)[:-1] / n
        words = text.split()
        lines = text.split(b"\n")
        distinct_lines = len(set(lines))
        n_words = max(1, len(words))
        distinct = set(words)
        same = sum(map(bytes.__eq__, words, words[1:]))
        row[len(CLASSES):] = (
            np.log1p(n), np.log1p(len(words)), n / n_words, len(distinct) / n_words,
            len(distinct) / n_words ** 0.7, same / n_words, np.log1p(len(lines)), n / len(lines), distinct_lines / len(lines),
            max(map(len, words), default=0), sum(map(len, distinct)) / max(1, len(distinct)),
            max(map(len, lines)) / n, row[1] / (row[0] + row[1] + 1e-9))
    return out


@dataclass
class Trees:
    """Complete trees of equal depth in heap order, one row per tree.

    ``feature`` and ``threshold`` hold the inner nodes (a value above the
    threshold goes right), ``leaf`` the values added to the log odds.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row of statistics."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < inner:  # all rows are on the same level
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, n_trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15,
              ridge: float = 1.0, min_rows: int = 5) -> Trees:
    """Boost regression trees on the logistic loss; with one label only, all scores are that label's share."""
    n, n_features = x.shape
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    inner = 2 ** depth - 1
    feature, threshold = np.zeros((n_trees, inner), np.int64), np.full((n_trees, inner), np.inf)
    leaf = np.zeros((n_trees, inner + 1))
    cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(c, x[:, f], "left") for f, c in enumerate(cuts)], 1)
    slots = binned + np.arange(n_features) * bins
    total = np.full(n, start)
    for t in range(n_trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first = 2 ** level - 1
            for k in range(first, 2 * first + 1):
                own = np.flatnonzero(node == k)
                if len(own) >= 2 * min_rows:
                    at = slots[own].ravel()
                    g, h, c = (np.bincount(at, np.repeat(v[own], n_features), n_features * bins)
                               .reshape(n_features, bins).cumsum(1)[:, :-1] for v in (gradient, weight, np.ones(n)))
                    g_all, h_all = gradient[own].sum(), weight[own].sum()
                    gain = (g ** 2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge) - g_all ** 2 / (h_all + ridge))
                    gain[(c < min_rows) | (len(own) - c < min_rows)] = 0
                    best = int(gain.argmax())
                    if gain.flat[best] > 1e-6:
                        feature[t, k], cut = divmod(best, bins - 1)
                        threshold[t, k] = cuts[feature[t, k]][cut]
            node = 2 * node + 1 + (x[np.arange(n), feature[t, node]] > threshold[t, node])
        at = node - inner
        leaf[t] = rate * np.bincount(at, gradient, inner + 1) / (np.bincount(at, weight, inner + 1) + ridge)
        total += leaf[t, at]
    return Trees(feature, threshold, leaf, start)


def fit_quality(sample: list[tuple[bytes, int]]) -> Trees:
    """Trees for (text, 0/1) pairs. From an empty sample come none, and every text scores 0.5."""
    if not sample:
        return Trees(np.zeros((0, 1), np.int64), np.zeros((0, 1)), np.zeros((0, 2)), 0.0)
    return fit_trees(statistics([t for t, _ in sample]), np.array([float(y) for _, y in sample]))


def score_quality(docs: DataFrame, trees: Trees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id and ``score`` (0 to 1, higher: better)."""

    def make() -> Callable[[list[bytes]], list]:
        return lambda texts: [trees.predict(statistics(texts))]

    return map_texts(docs, text_col, {id_col: id_col}, [StructField("score", DoubleType())], make)
