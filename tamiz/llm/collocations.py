"""Phrases of two to four words that occur together far more often than apart.

Words get numbers by falling frequency, so the common ones are small. Then, for
pairs, triples and quadruples in turn:

1. Every two neighbours in a text form a pair of numbers: a cell of a huge
   table. The table is cut into square tiles. Tiles with many hits, which lie near the
   corner of common numbers, are counted in place with one dense bincount; hits in all other tiles
   are sorted and counted as coordinates.
2. Spark adds up the counts of all tasks. Pairs that reach the least count are
   numbered by falling frequency themselves.
3. Their numbers take the places of the words: a neighbour pair of numbered
   pairs is a phrase one word longer.

A phrase that is frequent has only frequent parts, so nothing is lost on the way,
and the counts of all parts are known. Numbers belong to one language and word, so
languages never mix.

Texts are cut into pieces at stops and line breaks and into words at spaces and
tabs; A-Z count as lower case. NULL and empty texts have no words, a NULL language is
``und``. Repeated rows count each time. An empty table gives no phrases, and further columns
of the table are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tamiz.llm.batches import bound_batches, text_chunks
from tamiz.llm.lookups import look_up, write_lookup
from tamiz.operators.ordering import exact_rank
from tamiz.session import cut_lineage, work_folder

#: Bytes of text parsed together, and word numbers counted together.
PARSED_BYTES = 4 << 20
COUNTED_NUMBERS = 2_000_000
#: Numbers along a tile's side; tiles in the corner of GRID x GRID tiles may be counted densely.
SIDE = 256
GRID = 64
_BREAK = b"\n"
_PLAIN = bytes(10 if c in b".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))


def _words_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.DictionaryArray]]:
    """Language and words of the texts of each piece, with a line break after each piece of a text."""
    for piece, texts in text_chunks(batches, 1, PARSED_BYTES):
        groups: dict[str, list[bytes]] = {}
        for language, text in zip(piece.column(0).to_pylist(), texts):
            groups.setdefault(language, []).append(text)
        for language, some in groups.items():
            marked = _BREAK.join(some).translate(_PLAIN).replace(_BREAK, b" \n ")
            words = pc.split_pattern(pa.array([marked], pa.large_binary()), b" ").flatten()
            yield language, words.filter(pc.not_equal(words, b"")).dictionary_encode()


def _key(word: Column | pa.Array, language: Column | str):
    """Word and language as one string. Words hold no line break."""
    if isinstance(word, Column):
        return F.concat(word, F.lit("\n"), language)
    return pc.binary_join_element_wise(word.cast(pa.large_string()).cast(pa.string()), language, "\n")


def count_words(texts: DataFrame) -> DataFrame:
    """``lang``, ``word``, ``n`` of all words; the empty word has the number of all words of the language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, words in _words_by_language(batches):
            seen = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
            real = pc.not_equal(words.dictionary, _BREAK)
            n = seen[real.to_numpy(zero_copy_only=False)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * (len(n) + 1)),
                 pa.concat_arrays([words.dictionary.filter(real), pa.array([b""], pa.large_binary())]).cast(
                     pa.large_string()).cast(pa.string()),
                 pa.array(np.append(n, n.sum()))], names=["lang", "word", "n"])

    return texts.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def write_numbers(texts: DataFrame, words: list[list[str]]) -> DataFrame:
    """All texts as word numbers (column ``numbers``, compressed), -1 between pieces and for words without a number."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for language, found in _words_by_language(batches):
            number_of, = look_up(words, _key(found.dictionary, language), ["id"])
            numbers = number_of[found.indices.to_numpy()].astype(np.int32)
            gap = numbers < 0
            numbers = numbers[~(gap & np.append(True, gap[:-1]))]
            yield pa.RecordBatch.from_arrays([pa.array([packer.compress(numbers.tobytes())], pa.binary())], ["numbers"])

    out = work_folder(texts.sparkSession, "numbers")
    texts.mapInArrow(number, "numbers binary").write.parquet(out)
    return texts.sparkSession.read.parquet(out)


def neighbours(numbers: np.ndarray) -> np.ndarray:
    """The cell of every number and the one after it, -1 where either is missing."""
    left, right = numbers[:-1].astype(np.int64), numbers[1:].astype(np.int64)
    return np.where((left < 0) | (right < 0), -1, left << 32 | right)


def count_cells(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct cells and how often each occurs: dense tiles by direct address, all others sorted."""
    cells = cells[cells >= 0]
    left, right = cells >> 32, cells & 0xFFFFFFFF
    corner = np.flatnonzero((left < SIDE * GRID) & (right < SIDE * GRID))
    tile = left[corner] // SIDE * GRID + right[corner] // SIDE
    dense = np.flatnonzero(np.bincount(tile, minlength=GRID * GRID) >= SIDE * SIDE // 8)
    slot = np.full(GRID * GRID, -1)
    slot[dense] = np.arange(len(dense))
    inside = slot[tile] >= 0
    corner, tile = corner[inside], tile[inside]
    counts = np.bincount((slot[tile] * SIDE + left[corner] % SIDE) * SIDE + right[corner] % SIDE)
    hit = np.flatnonzero(counts)
    tile, place = dense[hit // (SIDE * SIDE)], hit % (SIDE * SIDE)
    found = (tile // GRID * SIDE + place // SIDE) << 32 | (tile % GRID * SIDE + place % SIDE)
    others, n = np.unique(np.delete(cells, corner), return_counts=True)
    return np.concatenate([found, others]), np.concatenate([counts[hit], n])


def count_neighbours(numbers: DataFrame, levels: list[list[list[str]]]) -> DataFrame:
    """``key`` and ``n`` of all neighbour pairs, after the numbers of ``levels`` have taken the places of words in turn."""

    def cells_of(packed: bytes) -> np.ndarray:
        cells = neighbours(np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.int32))
        for level in levels:
            number = np.full(len(cells), -1)
            real = np.flatnonzero(cells >= 0)
            number[real], = look_up(level, pa.array(cells[real]), ["id"])
            cells = neighbours(number)
        return cells[cells >= 0]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            counted = count_cells(np.concatenate([np.zeros(0, np.int64), *held]))
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in counted], ["key", "n"])

        for batch in batches:
            for packed in batch.column(0):
                held.append(cells_of(packed.as_py()))
                if sum(map(len, held)) >= COUNTED_NUMBERS:
                    yield flush()
        yield flush()

    return numbers.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _numbered(counts: DataFrame, order: list[str]) -> DataFrame:
    """``counts`` with ``id``: from 0, by falling frequency."""
    # Ranking reads its rows twice; the few frequent ones are kept, so that all others are added up once.
    ranked = exact_rank(cut_lineage(counts), [], [F.col("n").desc(), *order], "id")
    return ranked.withColumn("id", F.col("id") - 1)


def mine_phrases(docs: DataFrame, min_count: int = 30, longest: int = 4, lang_col: str = "lang",
                 text_col: str = "text") -> DataFrame:
    """All phrases of 2 to ``longest`` words that occur at least ``min_count`` times in their language.

    ``lang``, ``words``, ``n`` occurrences; ``heads`` and ``tails``: occurrences of the first and the last 1, 2, ... words;
    ``longer``: occurrences of the most frequent phrase that has one word more, NULL if none is frequent; ``n_words``: all
    words of the language.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    words = _numbered(count_words(texts).filter((F.col("n") >= min_count) | (F.col("word") == "")), ["lang", "word"])
    sizes = words.filter("word = ''").select("lang", F.col("n").alias("n_words"))
    words = words.filter("word != ''")
    numbers = write_numbers(texts, write_lookup(words.select(_key(F.col("word"), F.col("lang")).alias("key"), "id"), "words"))
    phrases = words.select("id", "lang", F.array("word").alias("words"), "n", F.array("n").alias("heads"),
                           F.array("n").alias("tails"))
    levels, found = [], []
    for size in range(2, longest + 1):
        counts = _numbered(count_neighbours(numbers, levels).filter(F.col("n") >= min_count), ["key"])
        if size < longest:
            levels.append(write_lookup(counts.select("key", "id"), "phrases"))
        pairs = counts.select("id", "n", F.shiftright("key", 32).alias("left"),
                              F.col("key").bitwiseAND(0xFFFFFFFF).alias("right"))
        if found:
            longer = pairs.select(F.explode(F.array("left", "right")).alias("id"), "n").groupBy("id").agg(
                F.max("n").alias("longer"))
            found[-1] = phrases.join(longer, "id", "left")
        first = phrases.select(F.col("id").alias("left"), "lang", F.col("words").alias("first"), "heads")
        last = phrases.select(F.col("id").alias("right"), F.element_at("words", -1).alias("last"), "tails")
        phrases = pairs.join(first, "left").join(last, "right").select(
            "id", "lang", F.concat("first", F.array("last")).alias("words"), "n",
            F.concat("heads", F.array("n")).alias("heads"), F.concat("tails", F.array("n")).alias("tails"))
        found.append(phrases.withColumn("longer", F.lit(None).cast("long")))
    out = found[0]
    for level in found[1:]:
        out = out.unionByName(level)
    return out.drop("id").join(sizes, "lang")


def weakest_cut(n: str = "n", heads: str = "heads", tails: str = "tails") -> Column:
    """The cut of a phrase into two parts that scores lowest: ``score``, ``k`` words before it, ``l`` and ``r`` occurrences.

    A cut scores 2,000,000 times the phrase's share of its parts' occurrences, rounded down; the first of equals counts.
    """
    size = F.size(heads)

    def cut(k: Column) -> Column:
        left, right = F.element_at(heads, k), F.element_at(tails, size - k)
        whole = (F.col(n).cast("decimal(20,0)") * 2_000_000).cast("decimal(38,0)")
        # A whole-number division: the remainder is taken off first.
        parts = (left.cast("decimal(20,0)") + right).cast("decimal(38,0)")
        score = ((whole - whole % parts) / parts).cast("long")
        return F.struct(score.alias("score"), k.alias("k"), left.alias("l"), right.alias("r"))

    return F.array_min(F.transform(F.sequence(F.lit(1), size - 1), cut))


def top_phrases(phrases: DataFrame, limit: int = 2000, covered_percent: int = 80) -> DataFrame:
    """Each language's best ``limit`` phrases by their weakest cut, then by frequency, then in byte order.

    Phrases that a longer one covers in ``covered_percent`` of their occurrences are left out.
    """
    big = "decimal(38,0)"
    own = phrases.filter(F.col("longer").isNull() | (F.col("longer").cast(big) * 100 < F.col("n").cast(big) * covered_percent))
    scored = own.withColumn("cut", weakest_cut()).select(
        "lang", F.concat_ws(" ", "words").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r",
        F.col("n_words").alias("n"), "cut.score")
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # The best of each slice first, so that no task ranks all phrases of a language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = scored.withColumn("part", part).withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", "part").orderBy(*order))).filter(F.col("rank") <= limit).drop("part", "rank")
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.filter(F.col("rank") <= limit).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
