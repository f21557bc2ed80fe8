"""License statements found by matching template markup over words.

A template is wording with two kinds of marked regions: optional ones, which may
be missing, and replaceable ones, which stand for a range of arbitrary words. All
templates are compiled into one automaton over words, with a table of moves
for each state. It is started at every word that can begin a template and accepts where a
template's mandatory wording is there exactly, word by word, and in order.

Words are runs of letters and digits, A-Z in lower case, with all characters
beyond ASCII counted as letters; punctuation and line breaks play no part. NULL
and empty texts have no words and no places. Each row is read on its own, so
repeated rows get equal results; an empty table gives an empty result, and further
columns of the table are ignored.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from tamiz.llm.batches import map_texts, words_of
from tamiz.llm.license_templates import PHRASES, TEMPLATES

PLACE = StructType([StructField("template", IntegerType()), StructField("start", LongType()),
                    StructField("n_words", LongType())])
_PLACE = pa.struct([("template", pa.int32()), ("start", pa.int64()), ("n_words", pa.int64())])
_MARK = re.compile(r"<<(.*?)>>")


class TemplateAutomaton:
    """``moves[state]``: next state by word; ``others[state]``: by any other word, 0 if none; ``ends[state]``: templates that end there."""

    def __init__(self, templates: list[str]):
        # First a graph of single steps: by a word, by any word, or without a word.
        by_word: list[dict[bytes, int]] = [{}]
        by_any: dict[int, int] = {}
        free: dict[int, set[int]] = {}
        ends: dict[int, int] = {}

        def node() -> int:
            by_word.append({})
            return len(by_word) - 1

        starts = []
        for number, markup in enumerate(templates):
            at, opened = node(), []
            starts.append(at)
            for k, part in enumerate(_MARK.split(markup)):
                if k % 2 == 0:
                    for word in words_of(part.encode()):
                        by_word[at][word] = at = node()
                elif part == "optional":
                    opened.append(at)
                elif part == "end":
                    free.setdefault(opened.pop(), set()).add(at)
                else:
                    least, most = map(int, part.removeprefix("any ").split("-"))
                    passed = [at]
                    for _ in range(most):
                        by_any[at] = at = node()
                        passed.append(at)
                    for early in passed[least:-1]:
                        free.setdefault(early, set()).add(at)
            if opened:
                raise ValueError(f"an optional region of template {number} has no end")
            ends[at] = number

        def reach(nodes: set[int]) -> frozenset[int]:
            """All nodes to be reached from ``nodes`` without a word."""
            found, waiting = set(nodes), list(nodes)
            while waiting:
                new = free.get(waiting.pop(), set()) - found
                found |= new
                waiting += new
            return frozenset(found)

        # Then one state for each set of nodes that the same words can lead to. State 0 has no way on.
        start = reach(set(starts))
        numbers = {frozenset(): 0, start: 1}
        self.moves: list[dict[bytes, int]] = [{}, {}]
        self.others, self.ends = [0, 0], [(), tuple(sorted(ends[n] for n in start if n in ends))]
        if self.ends[1] or any(n in by_any for n in start):
            raise ValueError("a template must begin with a word")
        waiting = deque([start])

        def state_of(nodes: set[int]) -> int:
            reached = reach(nodes)
            if reached not in numbers:
                numbers[reached] = len(numbers)
                self.moves.append({})
                self.others.append(0)
                self.ends.append(tuple(sorted(ends[n] for n in reached if n in ends)))
                waiting.append(reached)
            return numbers[reached]

        while waiting:
            nodes = waiting.popleft()
            state, onward = numbers[nodes], {by_any[n] for n in nodes if n in by_any}
            self.others[state] = state_of(onward)
            for word in {w for n in nodes for w in by_word[n]}:
                self.moves[state][word] = state_of(onward | {by_word[n][word] for n in nodes if word in by_word[n]})

    def places(self, words: list[bytes]) -> list[tuple[int, int, int]]:
        """(template, start, number of words) of every place, in order; of several ends from one start the last."""
        found, first = [], self.moves[1]
        for start in [i for i, w in enumerate(words) if w in first]:
            state, at, longest = first[words[start]], start + 1, {}
            while state:
                for template in self.ends[state]:
                    longest[template] = at - start
                if at == len(words):
                    break
                state = self.moves[state].get(words[at], self.others[state])
                at += 1
            found += [(template, start, n) for template, n in sorted(longest.items())]
        return found


@lru_cache(maxsize=4)
def _automaton(templates: tuple[str, ...]) -> TemplateAutomaton:
    return TemplateAutomaton(list(templates))


def _covered(places: list[tuple[int, int, int]]) -> int:
    """Number of words inside at least one place. Places come in order of their start."""
    total = upto = 0
    for _, start, n in places:
        total += max(0, start + n - max(upto, start))
        upto = max(upto, start + n)
    return total


def find_templates(docs: DataFrame, templates: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_words``, ``n_covered`` words inside places, and ``places``.

    A place names the number of its ``template``, its first word (``start``, from 0) and its length.
    """

    def make() -> Callable[[list[bytes]], list]:
        automaton = _automaton(tuple(templates))

        def find(texts: list[bytes]) -> list:
            sizes, found = [], []
            for text in texts:
                words = words_of(text)
                sizes.append(len(words))
                found.append(automaton.places(words))
            return [pa.array(sizes, pa.int64()), pa.array(list(map(_covered, found)), pa.int64()),
                    pa.array([[dict(zip(PLACE.names, p)) for p in places] for places in found], pa.list_(_PLACE))]

        return find

    return map_texts(docs, text_col, {id_col: id_col}, [
        StructField("n_words", LongType()), StructField("n_covered", LongType()),
        StructField("places", ArrayType(PLACE))], make)


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """:func:`find_templates` over the known phrases, which come first, and the longer templates."""
    return find_templates(docs, [markup for _, markup in PHRASES + TEMPLATES], id_col, text_col)
