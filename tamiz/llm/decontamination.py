"""Benchmark decontamination with suffix arrays over the training text.

Texts are sequences of words: runs of letters and digits, A-Z in lower case,
all characters beyond ASCII counted as letters. The benchmark is written to the
shared folder in blocks of bounded size. A task gathers some documents, passes
them through one block after the other, and holds a single block at a time. It
treats the documents of one piece as a shard:

1. Words become numbers of the block's vocabulary, 0 for all others.
2. The shard's suffixes are sorted by their first words: its suffix array. A
   suffix that meets an unknown word before the shortest window ends cannot
   start a match, so it is left out.
3. Every suffix of every benchmark item, taken as deep as a window, is
   binary-searched in that array, which gives all its occurrences.
4. Occurrences that continue each other are joined to the longest verbatim
   matches, with their places in document and item.

A window is ``window`` consecutive words of an item; an item with fewer words,
but not none, is one window. Items with a NULL id are ignored, as nobody could
name them; NULL texts have no words. Items that repeat an id count as one item.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tamiz.llm import shared_files
from tamiz.llm.batches import bound_batches, free_name, text_chunks, words_of
from tamiz.operators.ordering import running_sum
from tamiz.session import work_folder

#: Characters of benchmark text that a task holds at once.
BLOCK_CHARS = 8_000_000
#: Bytes of documents that a task gathers before it passes them through the blocks.
GATHERED_BYTES = 32 << 20
MATCH = StructType([StructField("item_id", StringType()), StructField("item_word", LongType()),
                    StructField("doc_word", LongType()), StructField("n_words", LongType())])


class BenchmarkBlock:
    """Windows of some benchmark items, as rows of word numbers padded to the window's length.

    All items lie behind one another in ``at_place``: the window that starts at each word, or -1 near an item's end.
    """

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        number = self.vocabulary
        words = [np.array([number.setdefault(w, len(number) + 1) for w in words_of(text.encode())], ">u4") for _, text in items]
        sizes = np.array([len(w) for w in words], np.int64)
        self.names = [item for item, _ in items]
        # Each item is followed by zeros, which fill up the window of an item shorter than that.
        self.starts = np.concatenate([[0], np.cumsum(sizes + window)])
        numbers = np.zeros(self.starts[-1] + window, ">u4")
        for start, own in zip(self.starts, words):
            numbers[start:start + len(own)] = own
        windows = np.maximum(sizes - window + 1, sizes > 0)
        places = _spans(self.starts[:-1], windows)
        keys, which = np.unique(self._keys(numbers[places[:, None] + np.arange(window)]), return_inverse=True)
        self.rows = keys.view(">u4").reshape(-1, window)
        self.lengths = (self.rows > 0).sum(axis=1)
        self.at_place = np.full(self.starts[-1] + 1, -1, np.int32)
        self.at_place[places] = which
        # The places of every window, grouped by item.
        order = np.argsort(which, kind="stable")
        self.places, which, item = places[order], which[order], np.repeat(np.arange(len(items)), windows)[order]
        first = np.flatnonzero(np.diff(which, prepend=-1) | np.diff(item, prepend=-1))
        self.group_items, self.group_starts = item[first], np.append(first, len(which))
        self.groups = np.searchsorted(which[first], np.arange(len(keys) + 1))

    def _keys(self, rows: np.ndarray) -> np.ndarray:
        # Big-endian numbers side by side compare like the word sequences themselves.
        return np.ascontiguousarray(rows).view(f"S{4 * self.window}").ravel()

    def occurrences(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (position in ``numbers``, window) pairs where a window occurs. ``numbers`` ends with zeros."""
        none = np.zeros(0, np.int64)
        if not len(self.lengths):
            return none, none
        gaps = np.flatnonzero(numbers == 0)
        at = np.arange(len(numbers) - self.window)
        known = gaps[np.searchsorted(gaps, at)] - at  # words before the next unknown one
        at = at[known >= self.lengths.min()]
        if not len(at):
            return none, none
        heads = numbers[at[:, None] + np.arange(self.window)].astype(">u4")
        # What follows an unknown word belongs to no match.
        heads[np.logical_or.accumulate(heads == 0, axis=1)] = 0
        keys = self._keys(heads)
        order = np.argsort(keys, kind="stable")
        suffixes = keys[order]
        last = self.rows.copy()
        last[np.arange(self.window)[None] >= self.lengths[:, None]] = 0xFFFFFFFF
        first = np.searchsorted(suffixes, self._keys(self.rows), "left")
        count = np.searchsorted(suffixes, self._keys(last), "right") - first
        return at[order[_spans(first, count)]], np.repeat(np.arange(len(count)), count)

    def _longest(self, whole: np.ndarray, at: int, places: np.ndarray) -> tuple[int, int, int]:
        """The longest match that has its window at ``at`` and at one of ``places``: its place, position and windows.

        ``whole`` holds the full-length window at each position, or -2.
        """
        n = 1
        while len(places) > 1:
            on = places[self.at_place[places + n] == whole[at + n]]
            if not len(on):
                break
            places, n = on, n + 1
        place = int(places[0])
        n += _equal(self.at_place[place + n:], whole[at + n:])
        back = _equal(self.at_place[:place][::-1], whole[:at][::-1])
        return place - back, at - back, n + back

    def matches(self, texts: list[bytes]) -> tuple[list[int], list[list[tuple]]]:
        """Per text its number of words and its longest matches (item, item_word, doc_word, n_words).

        For each item, a match is the longest one around the first window that no earlier match covers. Every
        occurrence of a window thus lies inside a match, and repeated words don't pair all their places.
        """
        number = self.vocabulary.get
        split = [words_of(t) for t in texts]
        sizes = [len(w) for w in split]
        starts = np.cumsum([0, *(n + 1 for n in sizes)])  # a zero between documents
        numbers = np.zeros(starts[-1] + self.window, np.int64)
        for start, words in zip(starts, split):
            numbers[start:start + len(words)] = [number(w, 0) for w in words]
        at, window = self.occurrences(numbers)
        whole = np.full(len(numbers) + 1, -2, np.int64)
        full = self.lengths[window] == self.window
        whole[at[full]] = window[full]
        found: list[list[tuple]] = [[] for _ in texts]
        covered: dict[int, int] = {}  # per item the end of its last match; positions only rise
        order = np.argsort(at, kind="stable")
        for place, w in zip(at[order].tolist(), window[order].tolist()):
            length = int(self.lengths[w])
            for group in range(self.groups[w], self.groups[w + 1]):
                item = int(self.group_items[group])
                if covered.get(item, 0) >= place + length:
                    continue
                source, begin, n = self.places[self.group_starts[group]], place, 1
                if length == self.window:
                    source, begin, n = self._longest(
                        whole, place, self.places[self.group_starts[group]:self.group_starts[group + 1]])
                covered[item] = begin + n - 1 + length
                doc = int(np.searchsorted(starts, place, "right")) - 1
                found[doc].append((self.names[item], int(source - self.starts[item]), int(begin - starts[doc]), n - 1 + length))
        return sizes, found


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the spans, one span after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(int(lengths.sum()))


def _equal(a: np.ndarray, b: np.ndarray) -> int:
    """How many first values of two arrays agree, looked up in steps that grow."""
    n, step = 0, 16
    while True:
        size = min(step, len(a) - n, len(b) - n)
        differs = np.flatnonzero(a[n:n + size] != b[n:n + size])
        if len(differs) or not size:
            return n + int(differs[0] if len(differs) else 0)
        n, step = n + size, 4 * step


def benchmark_blocks(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                     window: int = 13) -> list[str]:
    """Write the benchmark in blocks and return their files.

    A block has at most ``BLOCK_CHARS`` characters and one item more. Each is made by a task of its own.
    """
    folder = work_folder(benchmark.sparkSession, "benchmark")
    items = benchmark.filter(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text"),
        F.length(text_col).cast("long").alias("size"), F.monotonically_increasing_id().alias("row"))
    placed = running_sum(items, [], ["row"], "size", "through").select(
        "item", "text", F.floor((F.col("through") - F.col("size")) / BLOCK_CHARS).alias("block"))

    def build(rows: pa.Table) -> pa.Table:
        path = f"{folder}/{uuid.uuid4().hex}.block"
        block = BenchmarkBlock(list(zip(rows["item"].to_pylist(), rows["text"].to_pylist())), window)
        with shared_files.create(path) as file:
            pickle.dump(block, file, pickle.HIGHEST_PROTOCOL)
        return pa.table({"path": [path]})

    return [r.path for r in placed.groupBy("block").applyInArrow(build, "path string").collect()]


_loaded: dict[str, BenchmarkBlock] = {}


def load_block(path: str) -> BenchmarkBlock:
    """The block of a file; a Python worker keeps the last one."""
    if path not in _loaded:
        _loaded.clear()
        with shared_files.open_at(path) as file:
            _loaded[path] = pickle.load(file)
    return _loaded[path]


def find_matches(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = 13,
                 words_name: str = "n_words", matches_name: str = "matches", item_id_col: str = "item_id",
                 item_text_col: str = "text") -> DataFrame:
    """``docs`` with each row's number of words and its longest verbatim matches with benchmark items.

    Blocks are passed one after the other inside the same tasks: rows are
    neither shuffled nor joined. Names already taken get underscores appended.
    """
    bound_batches(docs.sparkSession)
    columns = docs.columns
    words_name, matches_name = free_name(docs, words_name), free_name(docs, matches_name)
    text_at, n = columns.index(text_col), len(columns)
    schema = StructType([*docs.schema, StructField(words_name, LongType()), StructField(matches_name, ArrayType(MATCH))])
    kind = pa.list_(pa.struct([("item_id", pa.string()), ("item_word", pa.int64()), ("doc_word", pa.int64()),
                               ("n_words", pa.int64())]))

    paths = benchmark_blocks(benchmark, item_id_col, item_text_col, window)

    def search(pieces: list[tuple[pa.RecordBatch, list[bytes]]]) -> Iterator[pa.RecordBatch]:
        found: list[list[list[dict]]] = [[[] for _ in texts] for _, texts in pieces]
        for path in paths:
            for (_, texts), lists in zip(pieces, found):
                for old, new in zip(lists, load_block(path).matches(texts)[1]):
                    old += [dict(zip(MATCH.names, m)) for m in new]
        for (piece, texts), lists in zip(pieces, found):
            sizes = pa.array([len(words_of(t)) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*piece.columns[:n], sizes, pa.array(lists, kind)], names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, size = [], 0
        for piece, texts in text_chunks(batches, text_at):
            pieces.append((piece, texts))
            size += sum(map(len, texts))
            if size >= GATHERED_BYTES:
                yield from search(pieces)
                pieces, size = [], 0
        yield from search(pieces)

    return docs.mapInArrow(run, schema)


def words_hit(matches: str) -> Column:
    """Number of document words inside at least one match: the length of the union of their spans."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(
        m["doc_word"].alias("start"), (m["doc_word"] + m["n_words"]).alias("stop"))))
    zero = F.lit(0).cast("long")

    def add(state, span):
        new = F.greatest(zero, span["stop"] - F.greatest(state["upto"], span["start"]))
        return F.struct(F.greatest(state["upto"], span["stop"]).alias("upto"), (state["total"] + new).alias("total"))

    return F.aggregate(spans, F.struct(zero.alias("upto"), zero.alias("total")), add, lambda s: s["total"])


def is_contaminated(hit: Column, words: Column, one_in: int = 20) -> Column:
    """Whether at least one word in ``one_in`` lies inside a match."""
    return (hit > 0) & (one_in * hit >= words)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = 13) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, columns unchanged."""
    words, matches = free_name(docs, "n_words"), free_name(docs, "matches")
    found = find_matches(docs, benchmark, text_col, window)
    return found.filter(~is_contaminated(words_hit(matches), F.col(words))).select(*docs.columns)
