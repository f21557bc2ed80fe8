"""Language identification from averaged hashed subword embeddings and a linear softmax.

Every word, with a blank at either end, is cut into all its pieces of two to
four bytes; each piece is hashed to a row of an embedding table. A text is the
average of its pieces' rows, and a linear softmax turns that average into
language probabilities. Both tables are trained together by stochastic gradient
descent in numpy on a bounded sample.

Because averaging and the last layer are both linear, a fitted model needs
only one row of class scores per piece. Scoring sums those rows per distinct
word once and then per text.

A temperature, fitted on a part of the sample held back from training,
calibrates the probabilities. The same part sets the confidence below which an
answer counts as rejected. Texts without any letter (NULL and empty ones too)
have no language: ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField

from tamiz.llm.batches import map_texts

UNDETERMINED = "und"
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Runs of letters, A-Z in lower case; none when no character of the text is a letter."""
    words = text.translate(_LETTERS).split()
    if words and not any(w[0] < 128 or w[-1] < 128 for w in words):
        if not any(c.isalpha() for c in text.decode("utf-8", "replace")):
            return []
    return words


def pieces(words: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed pieces of all words, and for each piece the number of its word."""
    letters = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    blank = letters == 32
    word = np.cumsum(blank) - 1
    ids, owners = [], []
    for size in (2, 3, 4):
        n = len(letters) - size + 1
        value, inside = letters[:n] + np.uint32(size), np.ones(n, bool)
        for i in range(1, size):
            value = value * np.uint32(0x01000193) ^ letters[i:i + n]
            if i < size - 1:
                inside &= ~blank[i:i + n]
        ids.append(((value * np.uint32(0x9E3779B1)) >> np.uint32(8))[inside] % buckets)
        owners.append(word[:n][inside])
    return np.concatenate(ids), np.concatenate(owners)


@dataclass
class LanguageModel:
    """Class scores per subword bucket, class offsets, and the calibration."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    min_confidence: float = 0.0

    def scorer(self) -> Callable[[list[bytes]], list]:
        """Language, calibrated probability and rejection of a list of texts."""
        n_classes = len(self.languages)
        index: dict[bytes, int] = {}
        rows = np.zeros((0, n_classes + 1))

        def learn(texts: list[list[bytes]]) -> None:
            nonlocal rows
            if len(index) > 500_000:
                index.clear()
                rows = rows[:0]
            new = [w for w in set().union(*texts) if w not in index]
            if new:
                ids, word = pieces(new, len(self.table))
                sums = [np.bincount(word, self.table[ids, c], len(new)) for c in range(n_classes)]
                rows = np.concatenate([rows, np.column_stack([*sums, np.bincount(word, minlength=len(new))])])
                index.update(zip(new, range(len(index), len(index) + len(new))))

        def score(texts: list[bytes]) -> list:
            names, confidence, rejected = [], np.zeros(len(texts)), np.ones(len(texts), bool)
            split = [words_of(t) for t in texts]
            learn(split)
            for k, words in enumerate(split):
                if not words or not self.languages:
                    names.append(UNDETERMINED)
                    continue
                total = rows[np.fromiter(map(index.__getitem__, words), np.int64, len(words))].sum(0)
                p = softmax((total[:-1] / total[-1] + self.bias)[None] / self.temperature)[0]
                best = int(p.argmax())
                names.append(self.languages[best])
                confidence[k], rejected[k] = p[best], p[best] < self.min_confidence
            return [pa.array(names, pa.string()), confidence, rejected]

        return score


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit_language(sample: list[tuple[bytes, str]], dimension: int = 16, buckets: int = 1 << 15, epochs: int = 3,
                 rate: float = 0.5, precision: float = 0.99, seed: int = 1) -> LanguageModel:
    """Train on (text, language) pairs; every fifth usable pair is kept for calibration.

    Each text gives its whole and one random stretch of 1 to 30 of its words,
    so that short texts are learned too. ``min_confidence`` is the smallest
    confidence from which answers on the calibration part reach ``precision``.
    Without a text with a letter the model knows no language, and every text is undetermined.
    """
    random = np.random.default_rng(seed)
    languages = sorted({y for _, y in sample})
    bags = []
    for text, language in sample:
        words = words_of(text)
        if not words:
            continue
        start = int(random.integers(len(words)))
        for part in (words, words[start:start + int(random.integers(1, 31))]):
            found, counts = np.unique(pieces(part, buckets)[0], return_counts=True)
            bags.append((found, (counts / counts.sum()).astype(np.float32), languages.index(language)))
    if not bags:
        return LanguageModel([], np.zeros((buckets, 0)), np.zeros(0))
    held_back = [b for i, b in enumerate(bags) if i // 2 % 5 == 0]
    training = [b for i, b in enumerate(bags) if i // 2 % 5] or held_back
    embedding = (random.standard_normal((buckets, dimension)) / dimension).astype(np.float32)
    output = np.zeros((dimension, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    steps, done = epochs * len(training), 0
    for _ in range(epochs):
        for k in random.permutation(len(training)):
            ids, share, y = training[k]
            hidden = share @ embedding[ids]
            error = softmax((hidden @ output + bias)[None])[0]
            error[y] -= 1
            step = rate * (1 - done / steps)
            # Rows move by their share of the text; the factor undoes the averaging.
            embedding[ids] -= step * np.minimum(1, 50 * share)[:, None] * (output @ error)[None]
            output -= step * np.outer(hidden, error)
            bias -= 0.1 * step * error
            done += 1
    model = LanguageModel(languages, embedding @ output, bias)
    _calibrate(model, held_back or training, precision)
    return model


def _calibrate(model: LanguageModel, bags: list, precision: float) -> None:
    logits = np.array([share @ model.table[ids] + model.bias for ids, share, _ in bags])
    truth = np.array([y for _, _, y in bags])
    at = np.arange(len(truth))
    model.temperature = float(min((0.25 * 1.25 ** i for i in range(20)), key=lambda t: -np.log(
        softmax(logits / t)[at, truth] + 1e-12).sum()))
    p = softmax(logits / model.temperature)
    order = np.argsort(-p.max(1), kind="stable")
    right = np.cumsum((p.argmax(1) == truth)[order]) / (at + 1)
    good = np.flatnonzero(right >= precision)
    model.min_confidence = float(p.max(1)[order[good[-1]]]) if len(good) else 1.0


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``lang_pred``, ``score`` (0 to 1) and ``rejected``."""
    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType()),
              StructField("rejected", BooleanType())]
    return map_texts(docs, text_col, {id_col: id_col}, fields, model.scorer)
