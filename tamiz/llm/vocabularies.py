"""What the tokens of installed tokenizer files stand for, byte by byte."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa


def byte_letters() -> str:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else 256 and up."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


# Letters of Latin scripts, and stops after them, which byte-level tokenizers read apart.
_LETTERS_AND_STOPS = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+)([.,;:!?]*)")


@dataclass
class Vocabulary:
    """``encode``: texts, each read with a space before it, to their ids; ``entries``: the bytes of each id.

    ``words_apart`` tells that no token reaches over the space between two words.
    """

    encode: Callable[[list[str]], list[list[int]]]
    entries: pa.Array
    words_apart: bool


def byte_level(path: str) -> Vocabulary:
    """A byte-level file of the ``tokenizers`` library. Strings of special tokens inside texts are ordinary text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    config = json.loads(tokenizer.to_str())
    split = config["pre_tokenizer"] or {}
    value = {letter: byte for byte, letter in enumerate(byte_letters())}
    entries = [b""] * tokenizer.get_vocab_size()
    for entry, number in tokenizer.get_vocab().items():
        entries[number] = bytes(value[c] for c in entry) if all(c in value for c in entry) else entry.encode()

    apart = split.get("type") == "ByteLevel" and split["use_regex"] and not config["normalizer"]
    letters, tokenize, stops = byte_letters(), tokenizer.model.tokenize, {"": []}

    def plain_word(word: str) -> list[int] | None:
        """The ids of a word that needs no splitting, three times faster than through the whole tokenizer."""
        found = _LETTERS_AND_STOPS.fullmatch(word)
        if not found:
            return None
        stem, after = found.groups()
        if after not in stops:
            stops[after] = [t.id for t in tokenize(after)]
        spaced = letters[32] + (stem if stem.isascii() else stem.encode().decode("latin-1").translate(letters))
        return [t.id for t in tokenize(spaced)] + stops[after]

    def encode(texts: list[str]) -> list[list[int]]:
        ids = [plain_word(t) if apart else None for t in texts]
        others = [k for k, found in enumerate(ids) if found is None]
        whole = tokenizer.encode_batch_fast([" " + texts[k] for k in others], add_special_tokens=False)
        for k, encoding in zip(others, whole):
            ids[k] = encoding.ids
        return ids

    return Vocabulary(encode, pa.array(entries, pa.large_binary()), apart)


def piece_level(path: str) -> Vocabulary:
    """A ``sentencepiece`` model that puts a space before each text."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    entries, apart = [], True
    for number in range(model.get_piece_size()):
        piece = model.id_to_piece(number)
        if model.is_byte(number):
            entries.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(number) or model.is_unknown(number):
            entries.append(b"")
        else:
            entries.append(piece.replace("▁", " ").encode())
            apart &= "▁" not in piece.lstrip("▁")
    return Vocabulary(lambda texts: model.encode(texts, num_threads=1), pa.array(entries, pa.large_binary()), apart)
