"""Finding many terms at once: one automaton over all terms reads each text a single time.

Testing term after term takes time in proportion to their number. The automaton
(Aho-Corasick) is built once per Python worker and then needs about as long for tens of
thousands of terms as for a hundred.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=8)
def term_finder(terms: tuple[str, ...]) -> Callable[[str], list[int]]:
    """A function from a text to the numbers, ascending, of the distinct ``terms`` that occur in it."""
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        automaton.add_word(term, number)
    automaton.make_automaton()
    return lambda text: sorted({number for _, number in automaton.iter(text)})


def terms_found(text: Column, terms: list[str]) -> Column:
    """Array of the numbers of the ``terms`` in ``text``; NULL for a NULL text. Terms are distinct and not empty."""
    wanted = tuple(terms)

    @F.pandas_udf("array<int>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = term_finder(wanted)
        for texts in batches:
            yield pd.Series([None if t is None else finder(t) for t in texts], dtype=object)

    return find(text)
