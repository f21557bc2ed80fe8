"""Toxicity scores from a weighted finite-state grammar over clauses.

Words are first read by small transducers that turn them into symbols:

- insult: words and word stems with a weight, learned from labelled documents,
- threat: verbs of harm, with a fixed weight,
- target: words that address or point at a person,
- negation and reported speech: words that take weight away from what follows.

A clause machine composes them. It reads the symbols of one clause from left
to right, remembers whether a target, a negation or a reporting verb is in
force, and gives each insult or threat its weight times the factors of its
state. Isolated words therefore count less than insults aimed at someone, and
denied or quoted ones less still. A document's clause scores, in total and per
word, go through a logistic function fitted on the same labelled sample.

Empty and NULL texts have no clause and get the score of a text without
matches. Case and punctuation do not matter.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StructField

from tamiz.llm.batches import filter_texts, free_name, map_texts

# Function words in English, German, French and Spanish that the fixed transducers read.
TARGETS = ("you your he she they him her them this these du dich dein ihr er sie dieser diese "
           "tu toi vous il elle ils cette tú usted él ella ellos este esta").split()
NEGATIONS = "not no never isn't nicht kein keine nie pas jamais aucun nunca jamás ningún".split()
REPORTING = ("said says called quoted wrote claimed sagte nannte schrieb behauptete dit disait appelait écrit "
             "dijo llamó escribió").split()
THREATS = ("kill hurt beat destroy shoot töten umbringen schlagen tuer frapper détruire matar golpear "
           "destruir").split()

NEUTRAL, TARGET, NEGATION, REPORT = 0.0, -1.0, -2.0, -3.0
_TO_CLAUSES = bytes(
    10 if c in b".!?;:\n" else c if c >= 128 or chr(c).isalpha() or c == 39 else 32 for c in range(256))
_TO_WORDS = _TO_CLAUSES.replace(b"\n", b" ")


def _lower(text: bytes) -> bytes:
    return text.lower() if text.isascii() else text.decode("utf-8", "replace").lower().encode()


@dataclass
class ToxicityModel:
    """The learned lexicon, the factors of the clause machine and the logistic weights."""

    words: dict[bytes, float] = field(default_factory=dict)
    stems: dict[bytes, float] = field(default_factory=dict)
    targeted: float = 1.25
    negated: float = 0.5
    reported: float = 0.5
    threat: float = 1.0
    negation_reach: int = 3
    weights: tuple[float, ...] = (-3.0, 1.0, 1.0, 1.0)

    def symbols(self) -> Callable[[bytes], float]:
        """A word's symbol: a positive insult or threat weight, or one of the fixed classes."""
        fixed = {w.encode(): s for s, ws in ((self.threat, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS),
                                             (REPORT, REPORTING)) for w in ws}
        words = fixed | self.words
        lengths = sorted({len(s) for s in self.stems})

        def read(word: bytes) -> float:
            if word in words:
                return words[word]
            return max((self.stems.get(word[:n], NEUTRAL) for n in lengths), default=NEUTRAL)

        return read

    def clause_score(self, symbols: list[float]) -> float:
        """The clause machine: total weight of the insults and threats of one clause."""
        aimed = any(s == TARGET for s in symbols)
        reported, denied_until, total = False, -1, 0.0
        for i, s in enumerate(symbols):
            if s == REPORT:
                reported = True
            elif s == NEGATION:
                denied_until = i + self.negation_reach
            elif s > 0:
                total += (s * (self.targeted if aimed else 1.0) * (self.negated if i <= denied_until else 1.0)
                          * (self.reported if reported else 1.0))
        return total

    def evidence(self) -> Callable[[list[bytes]], np.ndarray]:
        """Per text: total clause score, number of clauses that matched, number of words."""
        read = self.symbols()
        known: set[bytes] = set()
        harmful: set[bytes] = set()

        def measure(texts: list[bytes]) -> np.ndarray:
            out = np.zeros((len(texts), 3))
            if len(known) > 1_000_000:
                known.clear()
            for k, text in enumerate(texts):
                text = _lower(text)
                words = text.translate(_TO_WORDS).split()
                distinct = set(words)
                new = distinct - known
                harmful.update(w for w in new if read(w) > 0)
                known.update(new)
                out[k, 2] = len(words)
                if harmful.isdisjoint(distinct):
                    continue
                for clause in text.translate(_TO_CLAUSES).split(b"\n"):
                    clause_words = clause.split()
                    if not harmful.isdisjoint(clause_words):
                        out[k, 0] += self.clause_score([read(w) for w in clause_words])
                        out[k, 1] += 1
            return out

        return measure

    def scorer(self) -> Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]:
        """Scores in 0..1 and the number of matched clauses of a list of texts."""
        measure, weights = self.evidence(), np.array(self.weights)

        def score(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            seen = measure(texts)
            return 1 / (1 + np.exp(-np.clip(_features(seen) @ weights, -30, 30))), seen[:, 1].astype(np.int64)

        return score


def _features(evidence: np.ndarray) -> np.ndarray:
    total, clauses, words = evidence.T
    rate = total / (words + 5)
    return np.column_stack([np.ones(len(total)), np.log1p(total), np.log1p(100 * rate), np.log1p(clauses)])


def learn_lexicon(sample: list[tuple[bytes, int]], min_ratio: float = 12.0,
                  min_evidence: float = 25.0) -> tuple[dict[bytes, float], dict[bytes, float]]:
    """Words and stems (first 3 to 8 letters) that mark documents labelled 1, with weights.

    Candidates are found in far more positive documents than chance allows: a
    log-likelihood ratio of ``min_evidence`` or more. They are taken from the
    strongest down, the longer of equals first, and each is judged only by
    the words that none before it covers. Those must be ``min_ratio`` times as
    frequent per word in positive documents; the weight is that ratio's logarithm.
    """
    counts, in_docs, n_docs = (Counter(), Counter()), (Counter(), Counter()), [0, 0]
    stems_of: dict[bytes, tuple] = {}
    for text, label in sample:
        words = Counter(_lower(text).translate(_TO_WORDS).split())
        for word in [w for w in words if w not in stems_of]:
            letters = word.decode("utf-8", "replace")
            stems_of[word] = ((word, False), *((letters[:n].encode(), True) for n in range(3, min(8, len(letters)) + 1)))
        n_docs[label] += 1
        counts[label].update(words)
        in_docs[label].update(set().union(*map(stems_of.__getitem__, words)))
    share = n_docs[1] / max(1, sum(n_docs))
    totals = [1 + sum(c.values()) for c in counts]
    evidence = {}
    for pattern, held in in_docs[1].items():
        clean = in_docs[0][pattern]
        if held >= 3 and held / (held + clean) > share:
            g = 2 * (held * math.log(held / (held + clean) / share)
                     + (clean and clean * math.log(clean / (held + clean) / (1 - share))))
            if g >= min_evidence:
                evidence[pattern] = g
    members: dict[tuple, list[bytes]] = {p: [] for p in evidence}
    for word, patterns in stems_of.items():
        for p in patterns:
            if p in members:
                members[p].append(word)
    learned: tuple[dict, dict] = ({}, {})
    covered: set[bytes] = set()
    for pattern, is_stem in sorted(evidence, key=lambda p: (-evidence[p], -len(p[0]), p)):
        own = [w for w in members[pattern, is_stem] if w not in covered]
        bad, good = (sum(counts[label][w] for w in own) for label in (1, 0))
        ratio = (bad / totals[1]) / ((good + 0.5) / totals[0])
        if bad >= 5 and ratio >= min_ratio:
            learned[is_stem][pattern] = math.log(ratio)
            covered.update(own)
    return learned


def fit_toxicity(sample: list[tuple[bytes, int]]) -> ToxicityModel:
    """Learn the lexicon and the logistic weights from (text, 0/1) pairs.

    Without both labels in the sample the model keeps its fixed weights and
    only the fixed transducers.
    """
    model = ToxicityModel()
    labels = np.array([int(y) for _, y in sample], dtype=float)
    if len(set(labels.tolist())) < 2:
        return model
    model.words, model.stems = learn_lexicon([(t, int(y)) for t, y in sample])
    x = _features(model.evidence()([t for t, _ in sample]))
    w = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        h = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 0.1 * np.eye(len(w))
        w += np.linalg.solve(h, x.T @ (labels - p) - 0.1 * w)
    model.weights = tuple(w.tolist())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``score`` in 0..1 and ``n_clauses`` that matched the grammar."""
    return map_texts(docs, text_col, {id_col: id_col},
                     [StructField("score", DoubleType()), StructField("n_clauses", LongType())], model.scorer)


def remove_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, all columns unchanged."""

    def make():
        score = model.scorer()
        return lambda texts: score(texts)[0] < threshold

    return filter_texts(docs, text_col, make)
