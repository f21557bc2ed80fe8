"""Token ids in wavelet matrices: one compressed, searchable file per shard.

A wavelet matrix stores a sequence of ids as one plane of bits per binary digit,
highest digit first; each plane is in the order that stably sorting by the
digits above gives. With counts of ones at fixed steps (rank), any position,
the number of occurrences of an id and the places where it occurs are found
from the planes alone, without unpacking the sequence.

A shard file holds, each part compressed with Zstandard: a header, the ids and
token counts of its documents, the rank counts, and the planes. Tasks write
shards of bounded size in the order of the documents; a manifest table, written
by Spark, lists the shards that count.

Where the tokenizer's own rules keep words apart, each distinct word is encoded
once; else whole texts are. An end id follows every document, so NULL and empty
texts are one id long. Documents that repeat an id are ordered by text. An empty
table gives an empty manifest, and no documents when it is read.
"""

from __future__ import annotations

import json
import uuid
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.llm import shared_files
from tamiz.llm.batches import bound_batches, byte_slices, text_chunks
from tamiz.llm.vocabularies import byte_letters
from tamiz.operators.ordering import running_sum
from tamiz.session import work_folder

#: Tokens per shard file: what a task holds in memory at once.
SHARD_TOKENS = 2_000_000
#: Bytes of text whose distinct words are encoded together.
ENCODED_BYTES = 8 << 20
_WORD = 64  # bits per step of the rank counts
MANIFEST = "part int, shard int, path string, n_docs long, n_tokens long"


@dataclass
class WaveletMatrix:
    """``planes``: bits as 64-bit words, one row per digit; ``ones``: ones before each word; ``length``: ids stored."""

    planes: np.ndarray
    ones: np.ndarray
    length: int

    @classmethod
    def build(cls, ids: np.ndarray, digits: int) -> WaveletMatrix:
        n_words = len(ids) // _WORD + 1
        planes = np.zeros((digits, n_words), "<u8")
        for row, digit in zip(planes, reversed(range(digits))):
            bit = (ids & ids.dtype.type(1 << digit)) != 0
            packed = np.packbits(bit, bitorder="little")
            row.view(np.uint8)[:len(packed)] = packed
            # Taking by position is several times faster than by mask.
            ids = np.concatenate([ids[np.flatnonzero(~bit)], ids[np.flatnonzero(bit)]])
        ones = np.cumsum(np.bitwise_count(planes), axis=1, dtype=np.uint32)
        return cls(planes, np.concatenate([np.zeros((digits, 1), np.uint32), ones], axis=1), len(ids))

    def _rank(self, level: int, at: np.ndarray | int):
        """Ones of a plane before position ``at``."""
        word, bit = np.divmod(at, _WORD)
        below = self.planes[level][word] & ((np.uint64(1) << np.asarray(bit, np.uint64)) - np.uint64(1))
        return self.ones[level][word].astype(np.int64) + np.bitwise_count(below)

    def _zeros(self, level: int) -> int:
        return self.length - int(self.ones[level, -1])

    def access(self, at: np.ndarray | int) -> np.ndarray:
        """The ids at positions ``at``."""
        at = np.asarray(at, np.int64)
        value = np.zeros_like(at)
        for level in range(len(self.planes)):
            bit = (self.planes[level][at // _WORD] >> (at % _WORD).astype(np.uint64) & np.uint64(1)).astype(np.int64)
            ones = self._rank(level, at)
            at = np.where(bit == 1, self._zeros(level) + ones, at - ones)
            value = value << 1 | bit
        return value

    def _range(self, token: int, start: int, stop: int) -> tuple[int, int]:
        digits = len(self.planes)
        if token < 0 or token >> digits:
            return 0, 0
        for level in range(digits):
            a, b = int(self._rank(level, start)), int(self._rank(level, stop))
            if token >> (digits - 1 - level) & 1:
                start, stop = self._zeros(level) + a, self._zeros(level) + b
            else:
                start, stop = start - a, stop - b
        return start, stop

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often ``token`` occurs in positions ``start`` to ``stop``."""
        a, b = self._range(token, start, self.length if stop is None else stop)
        return b - a

    def _select(self, level: int, which: np.ndarray, bit: int) -> np.ndarray:
        """Positions of the ``which``-th (from 0) ones or zeros of a plane."""
        before = self.ones[level].astype(np.int64)
        if not bit:
            before = np.arange(len(before), dtype=np.int64) * _WORD - before
        word = np.searchsorted(before, which, "right") - 1
        bits = np.unpackbits(self.planes[level][word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") == bit
        return word * _WORD + (np.cumsum(bits, axis=1) > (which - before[word])[:, None]).argmax(axis=1)

    def find(self, token: int) -> np.ndarray:
        """All positions of ``token``, ascending."""
        start, stop = self._range(token, 0, self.length)
        at = np.arange(start, stop)
        for level in reversed(range(len(self.planes))):
            if not len(at):
                break
            bit = token >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, at - self._zeros(level) * bit, bit)
        return at

    def to_array(self) -> np.ndarray:
        """The whole sequence, by undoing the planes' order from the lowest digit up."""
        ids = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for digit, plane in enumerate(reversed(self.planes)):
            bit = np.unpackbits(plane.view(np.uint8), count=self.length, bitorder="little").view(bool)
            ones = np.flatnonzero(bit)
            zeros = self.length - len(ones)
            above = np.empty_like(ids)
            above[np.flatnonzero(~bit)] = ids[:zeros]
            above[ones] = ids[zeros:] | ids.dtype.type(1 << digit)
            ids = above
        return ids


@dataclass
class Shard:
    """The documents of one file: their ids, token counts and tokens."""

    doc_ids: list
    n_tokens: np.ndarray
    tokens: WaveletMatrix

    def write(self, path: str) -> None:
        parts = [json.dumps(self.doc_ids).encode(), self.n_tokens.astype("<u4").tobytes(),
                 self.tokens.ones.astype("<u4").tobytes(), self.tokens.planes.tobytes()]
        packed = [zstandard.ZstdCompressor(level=1).compress(p) for p in parts]
        head = json.dumps({"length": self.tokens.length, "digits": len(self.tokens.planes),
                           "parts": [len(p) for p in packed]}).encode()
        with shared_files.create(path) as file:
            file.write(len(head).to_bytes(4, "little") + head)
            for p in packed:
                file.write(p)

    @classmethod
    def read(cls, path: str) -> Shard:
        with shared_files.open_at(path) as file:
            head = json.loads(file.read(int.from_bytes(file.read(4), "little")))
            ids, sizes, ones, planes = (zstandard.ZstdDecompressor().decompress(file.read(n)) for n in head["parts"])
        digits = head["digits"]
        return cls(json.loads(ids), np.frombuffer(sizes, "<u4"), WaveletMatrix(
            np.frombuffer(planes, "<u8").reshape(digits, -1), np.frombuffer(ones, "<u4").reshape(digits, -1),
            head["length"]))


#: The split of a tokenizer that reads letters, single digits and runs of other characters apart.
_LETTERS_APART = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PER_CHARACTER = {"NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents", "BertNormalizer"}


def word_rules(tokenizer_json: str) -> tuple[bool, bool]:
    """What a tokenizer's own file says about words between white space.

    First: whether white space only separates, so that a text's ids are those
    of its words in a row. Second: whether a word also has the ids of its
    letters in lower case, followed by those of the stops after them.
    """
    config = json.loads(tokenizer_json)

    def steps(part: str, members: str) -> list[dict]:
        step = config.get(part) or {}
        return step[members] if step.get("type") == "Sequence" else [step] if step else []

    normal, split = steps("normalizer", "normalizers"), steps("pre_tokenizer", "pretokenizers")
    kept_apart = all(n["type"] in _PER_CHARACTER or (n["type"] == "Replace" and n["pattern"] == {"Regex": r"\s+"}
                                                     and n["content"] == " ") for n in normal)
    first = split[0] if split else {"type": None}
    letters = (first["type"] == "Split" and first["pattern"] == {"Regex": _LETTERS_APART} and first["invert"]
               and first["behavior"] == "Removed")
    later = all(s["type"] == "ByteLevel" and not s["add_prefix_space"] for s in split[1:])
    plain = not any(c.isspace() for t in config.get("added_tokens", []) for c in t["content"])
    separates = (kept_apart and later and plain
                 and (letters or first["type"] in ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")))
    byte_level = [s["type"] for s in split[1:]] == ["ByteLevel"]
    return separates, separates and letters and byte_level and any(n["type"] == "Lowercase" for n in normal)


def _pack(ids) -> bytes:
    return array("I", ids).tobytes()


# Letters that lower-casing maps to letters: Latin without the dotted capital I, and Cyrillic.
_LETTERS = r"^[a-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{2AF}\x{400}-\x{481}\x{48A}-\x{52F}]+$"
_STOPS = ".,;:!?#$%&*"


def _word_ids(tokenizer, lower: bool, known_words: int) -> Callable[[pa.Array], pa.Array]:
    """A function from distinct words to their ids. Up to ``known_words`` words, about 200 bytes each, stay known."""
    known: dict[bytes, bytes] = {}
    tokenize, table = tokenizer.model.tokenize, byte_letters()

    def ids_of(words: pa.Array) -> pa.Array:
        if len(known) > known_words:
            known.clear()
        distinct = byte_slices(words)
        new = [w for w in distinct if w not in known]
        for start in range(0, len(new), 20_000):
            some = new[start:start + 20_000]
            found = tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)
            known.update((w, _pack(e.ids)) for w, e in zip(some, found))
        return pa.array([known[w] for w in distinct], pa.large_binary())

    def ids_of_letters(words: pa.Array) -> pa.Array:
        """The same for words of letters, which normalising and splitting leave whole: the model reads them directly."""
        if len(known) > known_words:
            known.clear()
        distinct = byte_slices(words)
        for word in distinct:
            if word not in known:
                plain = word if word.isascii() else word.decode().lower().encode()
                known[word] = _pack(t.id for t in tokenize(plain.decode("latin-1").translate(table)))
        return pa.array([known[w] for w in distinct], pa.large_binary())

    def ids_by_parts(words: pa.Array) -> pa.Array:
        """Letters in lower case and the stops after them are encoded apart: they are far fewer than whole words."""
        stems = pc.ascii_rtrim(pc.ascii_lower(words), _STOPS)
        simple = pc.match_substring_regex(stems, _LETTERS)
        letters = stems.filter(simple).dictionary_encode()
        whole = words.filter(simple)
        stops = pa.array([w[n:] for w, n in zip(byte_slices(whole), pc.binary_length(letters.dictionary).take(
            letters.indices).to_pylist())], pa.binary()).dictionary_encode()
        joined = pc.binary_join_element_wise(
            ids_of_letters(letters.dictionary).take(letters.indices), ids_of(stops.dictionary).take(stops.indices),
            pa.scalar(b"", pa.large_binary()))
        others = ids_of(words.filter(pc.invert(simple)))
        # Back to the order of ``words``: those of letters come first in the joined array.
        mask = simple.to_numpy(zero_copy_only=False)
        place = np.where(mask, np.cumsum(mask) - 1, len(joined) + np.cumsum(~mask) - 1)
        return pa.concat_arrays([joined, others]).take(pa.array(place))

    return ids_by_parts if lower else ids_of


@lru_cache(maxsize=1)
def encoder(tokenizer_file: str, known_words: int = 1_000_000) -> Callable[[list[bytes]], list[bytes]]:
    """A function from texts to their ids as little-endian 32-bit numbers.

    Where the tokenizer reads words apart, each distinct word of the texts is
    encoded once and the texts are put together from the words' ids. Words stay
    known to later tasks of the same Python worker. Any other tokenizer gets
    whole texts.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    separates, lower = word_rules(tokenizer.to_str())
    if not separates:
        return lambda texts: [_pack(e.ids) for e in tokenizer.encode_batch_fast(
            [t.decode() for t in texts], add_special_tokens=False)]
    ids_of = _word_ids(tokenizer, lower, known_words)

    def encode(texts: list[bytes]) -> list[bytes]:
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        words = split.flatten().dictionary_encode()
        ids = ids_of(words.dictionary).take(words.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1)[split.offsets.to_numpy()].tolist()
        whole = memoryview(ids.buffers()[2] or b"")
        return [bytes(whole[a:b]) for a, b in zip(ends, ends[1:])]

    return encode


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = 1, digits: int = 16, by_id: bool = True,
                 known_words: int = 1_000_000) -> DataFrame:
    """Write the token files of ``docs`` below ``folder`` and return their manifest.

    With ``by_id`` documents are stored in ascending order of their id (NULL
    first), over all shards; else in the order in which they come.
    ``known_words`` trades a worker's memory for encoding time. Ids are stored
    with ``digits`` binary digits, or more in shards with an id that needs them.
    The manifest has one row per shard: ``part``, ``shard``, ``path``, ``n_docs``, ``n_tokens``.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if by_id:
        rows = rows.repartitionByRange("id").sortWithinPartitions("id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_file, known_words), np.array([end_id], "<u4").tobytes()
        part, run_id, shard = TaskContext.get().partitionId(), uuid.uuid4().hex, 0
        ids: list = []
        tokens: list[bytes] = []
        size = 0

        def flush() -> pa.RecordBatch:
            nonlocal shard, size
            path = f"{folder}/part-{part:05d}-{run_id}-{shard:05d}.wavelet"
            whole = np.frombuffer(b"".join(tokens), "<u4")
            needed = max(digits, int(whole.max()).bit_length())
            whole = whole.astype(np.uint16 if needed <= 16 else np.uint32)
            Shard(ids, np.array([len(t) // 4 for t in tokens]), WaveletMatrix.build(whole, needed)).write(path)
            row = {"part": part, "shard": shard, "path": path, "n_docs": len(ids), "n_tokens": len(whole)}
            ids.clear(), tokens.clear()
            shard, size = shard + 1, 0
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("part", pa.int32()), ("shard", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()),
                ("n_tokens", pa.int64())]))

        for piece, texts in text_chunks(batches, 1, ENCODED_BYTES):
            for doc_id, encoded in zip(piece.column(0).to_pylist(), encode(texts)):
                ids.append(doc_id)
                tokens.append(encoded + end)
                size += len(encoded) // 4 + 1
                if size >= SHARD_TOKENS:
                    yield flush()
        if ids:
            yield flush()

    rows.mapInArrow(run, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def read_documents(manifest: DataFrame, fields: str, describe: Callable[[Shard, int], pa.RecordBatch]) -> DataFrame:
    """One task per shard: ``describe(shard, start)`` makes rows of ``fields`` from the file.

    ``start`` is the number of tokens in all shards before this one.
    """
    offsets = running_sum(manifest, [], ["part", "shard"], "n_tokens", "through")
    shards = offsets.select("path", (F.col("through") - F.col("n_tokens")).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield describe(Shard.read(row["path"]), row["start"])

    return shards.repartition(min(100_000, max(1, manifest.count()))).mapInArrow(run, fields)


def token_folder(spark: SparkSession) -> str:
    """A new folder for token files in the session's shared folder."""
    return work_folder(spark, "tokens")
