"""Which tokens of two tokenizers cover the same bytes of a text.

Both read each text with a space before it. Two pointers per text, one in each
token sequence, stand on the next token to end. In every step all texts of a
batch advance at once, as numpy vectors: the pointer whose token ends first
moves on, or both where the tokens end at the same byte. Such a place cuts the
text into groups and links the two tokens that end there. Finished texts leave
the vectors. A long text travels in several lanes, which start at words, where both
tokenizers begin a new token; so the steps depend on the longest lane, not on the longest text.

Texts that are NULL or empty, or that a tokenizer doesn't give back byte for
byte, have no tokens. Repeated rows and ids are aligned row by row; columns of
``docs`` beside the id and the text play no part. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField

from tamiz.llm.batches import byte_slices, map_texts, pieces
from tamiz.llm.vocabularies import Vocabulary, byte_level, piece_level

#: Bytes of text aligned together, bytes of ids read back together, and tokens after which a text goes on in a new lane.
BATCH_BYTES = 1 << 20
READ_BYTES = 4 << 20
LANE_TOKENS = 512
ALIGNMENT = [StructField(name, BinaryType()) for name in ("a_ids", "b_ids", "a_sizes", "b_sizes")]
#: Words whose tokens a Python worker remembers, about 200 bytes each.
KNOWN_WORDS = 300_000
_SPACES = bytes(32 if c in b"\t\n\x0b\x0c\r" else c for c in range(256))
_OTHER_SPACE = re.compile(rb" (?:\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80)")
_KEPT_SPACE = b"\xff"  # no byte of UTF-8


def merge_in_lockstep(a_ends: np.ndarray, b_ends: np.ndarray, a_start: np.ndarray, b_start: np.ndarray,
                      a_stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the A and B tokens that end at the same byte, in order.

    ``a_ends`` and ``b_ends`` are the ends of all tokens, ascending; each lane
    covers A tokens ``a_start`` to ``a_stop`` and begins in B at ``b_start``.
    A lane's last tokens end together.
    """
    a_cut, b_cut = np.zeros(len(a_ends), bool), np.zeros(len(b_ends), bool)
    a, b, stop = a_start.copy(), b_start.copy(), a_stop
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        together = a_end == b_end
        a_cut[a[together]] = True
        b_cut[b[together]] = True
        a += a_end <= b_end
        b += b_end <= a_end
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return np.flatnonzero(a_cut), np.flatnonzero(b_cut)


def _gather(values: np.ndarray, counts: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``which`` of ``values``, side by side, and their lengths. Runs have ``counts`` values each."""
    starts, lengths = (np.cumsum(counts) - counts)[which], counts[which]
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return values[shift + np.arange(len(shift))], lengths


def _has_wide_space(text: bytes) -> bool:
    """Whether white space stands beside white space or at either end. There a token may reach over a space."""
    plain = text.translate(_SPACES)
    return (plain[:1] == b" " or plain[-1:] == b" " or b"  " in plain
            or any(lead in plain for lead in (b" \xc2", b" \xe1", b" \xe2\x80", b" \xe2\x81", b" \xe3"))
            and bool(_OTHER_SPACE.search(plain)))


class KnownWords:
    """The ids of words under one vocabulary, side by side, and whether they give the word's bytes back."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.lengths = vocabulary, pc.binary_length(vocabulary.entries).to_numpy()
        self.ids, self.counts, self.same = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, bool)

    def add(self, words: list[bytes]) -> None:
        encoded = self.vocabulary.encode([w.decode() for w in words])
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter(chain.from_iterable(encoded), np.int32, int(counts.sum()))
        entries = self.vocabulary.entries.take(pa.array(ids))
        ends = np.frombuffer(entries.buffers()[1], np.int64, len(ids) + 1)[np.cumsum([0, *counts])].tolist()
        given = (entries.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
        same = np.array([given[a:b] == b" " + w for a, b, w in zip(ends, ends[1:], words)], bool)
        self.ids, self.counts, self.same = (
            np.concatenate(x) for x in ((self.ids, ids), (self.counts, counts), (self.same, same)))


def _packed(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary value of 32-bit numbers per row."""
    ends = np.concatenate([[0], 4 * np.cumsum(counts)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(values.astype("<i4"))])


def unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of alignments, and how many each row has."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1] // 4
    return np.frombuffer(column.buffers()[2] or b"", "<i4")[ends[0]:ends[-1]], np.diff(ends).astype(np.int64)


def aligner(a: Vocabulary, b: Vocabulary) -> Callable[[list[bytes]], list[pa.Array]]:
    """A function from texts to their A ids, B ids, and the number of A and of B tokens in each group.

    Where neither tokenizer joins words, a word is encoded once for all its places in the texts.
    """
    numbers: dict[bytes, int] = {}
    known = KnownWords(a), KnownWords(b)

    def align(texts: list[bytes]) -> list[pa.Array]:
        nonlocal known
        apart = a.words_apart and b.words_apart
        kept = [t if apart and not _has_wide_space(t) else t.replace(b" ", _KEPT_SPACE) for t in texts]
        split = pc.split_pattern(pa.array(kept, pa.large_binary()), b" ")
        words = split.flatten().dictionary_encode()
        units = byte_slices(words.dictionary)
        if len(numbers) > KNOWN_WORDS or len(known[0].ids) > 10 * KNOWN_WORDS:
            numbers.clear()
            known = KnownWords(a), KnownWords(b)
        new = [u for u in units if u not in numbers]
        for side in known:
            side.add([u.replace(_KEPT_SPACE, b" ") for u in new])
        numbers.update(zip(new, range(len(numbers), len(numbers) + len(new))))
        unit = np.fromiter(map(numbers.__getitem__, units), np.int64, len(units))[words.indices.to_numpy()]
        n_units = np.diff(split.offsets.to_numpy())
        doc = np.repeat(np.arange(len(texts)), n_units)
        broken = np.bincount(doc[~(known[0].same & known[1].same)[unit]], minlength=len(texts)) > 0
        broken |= np.array([not t for t in texts], bool)
        unit, doc = unit[~broken[doc]], doc[~broken[doc]]

        (a_ids, a_runs), (b_ids, b_runs) = (_gather(side.ids, side.counts, unit) for side in known)
        a_start, b_start = np.cumsum(a_runs) - a_runs, np.cumsum(b_runs) - b_runs
        lane = a_start // LANE_TOKENS
        first = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(lane, prepend=-1) != 0))
        a_last, b_last = merge_in_lockstep(
            np.cumsum(known[0].lengths[a_ids]), np.cumsum(known[1].lengths[b_ids]), a_start[first], b_start[first],
            np.append(a_start[first][1:], len(a_ids)))

        def per_doc(values, weights=None):
            return np.bincount(values, weights, len(texts)).astype(np.int64)

        groups = per_doc(np.repeat(doc, a_runs)[a_last])
        return [_packed(a_ids, per_doc(doc, a_runs)), _packed(b_ids, per_doc(doc, b_runs)),
                _packed(np.diff(a_last, prepend=-1), groups), _packed(np.diff(b_last, prepend=-1), groups)]

    return align


@lru_cache(maxsize=1)
def _file_aligner(byte_level_file: str, piece_file: str) -> Callable[[list[bytes]], list[pa.Array]]:
    return aligner(byte_level(byte_level_file), piece_level(piece_file))


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and the groups that both tokenizers' tokens form.

    ``a_ids`` and ``b_ids`` hold the tokens of the byte-level and of the piece
    file, ``a_sizes`` and ``b_sizes`` how many of them each group takes in turn, all as
    little-endian 32-bit numbers (:func:`unpacked` reads them).
    """
    return map_texts(docs, text_col, {id_col: id_col}, ALIGNMENT, lambda: _file_aligner(byte_level_file, piece_file),
                     BATCH_BYTES)


def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of alignments in pieces of about ``READ_BYTES`` of ids."""
    for batch in batches:
        yield from pieces(batch, 4 * unpacked(batch.column("a_ids"))[1], READ_BYTES)


def linked_ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A id and B id of every link of a batch of alignments, and the number of links per row."""
    (a_ids, _), (b_ids, _), (a_sizes, n), (b_sizes, _) = (
        unpacked(batch.column(name)) for name in ("a_ids", "b_ids", "a_sizes", "b_sizes"))
    return a_ids[np.cumsum(a_sizes) - 1], b_ids[np.cumsum(b_sizes) - 1], n


def link_key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype(np.int64) << 32 | b


def count_links(alignments: DataFrame) -> DataFrame:
    """Per pair of linked ids: ``key``, ``n`` links in all alignments, and ``best``, 1 if no A id has more with this B id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            a, b, _ = linked_ids(batch)
            seen = pa.array(link_key(a, b)).value_counts()
            yield pa.RecordBatch.from_arrays([seen.field("values"), seen.field("counts")], names=["key", "n"])

    pairs = alignments.select(*[f.name for f in ALIGNMENT]).mapInArrow(count, "key long, n long")
    pairs = pairs.groupBy("key").agg(F.sum("n").alias("n")).withColumn("b", F.col("key").bitwiseAND(0xFFFFFFFF))
    highest = pairs.groupBy("b").agg(F.max("n").alias("most"))
    return pairs.join(highest, "b").select("key", "n", (F.col("n") == F.col("most")).cast("int").alias("best"))
