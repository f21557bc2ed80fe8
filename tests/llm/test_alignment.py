"""Token alignment against a version that compares every two tokens of a text."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from tamiz.llm import lookups, queries, token_alignment
from tamiz.llm.vocabularies import byte_level, byte_letters, piece_level

TEXTS = [(1, "The cat sat on the mat, the cat."), (2, None), (3, ""), (4, " "), (5, "a  b   c "), (6, "x\n \ny \xa0 z"),
         (7, "▁marked"), (8, "<|endoftext|> </s> <0x0A>"), (9, "日本語 🙂 naïve"), (10, "the cat " * 700), (11, "\r\n\t"),
         (1, "The cat sat on the mat, the cat."), (None, "no id"), (12, "\x00 \x1c"), (13, "unbroken" * 400)]


@pytest.fixture()
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_alignment(text, a_file, b_file):
    """Groups of (A ids, B ids), from whole texts and sets of end positions."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    if not text:
        return []
    a, b = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
    a.encode_special_tokens = True
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    letters = byte_letters()
    a_bytes = [bytes(letters.index(c) for c in a.id_to_token(i)) for i in a_ids]
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
               for i in b_ids]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return []
    ends = [np.cumsum([len(t) for t in tokens]).tolist() for tokens in (a_bytes, b_bytes)]
    groups, start = [], (0, 0)
    for end in sorted(set(ends[0]) & set(ends[1])):
        stop = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append((a_ids[start[0]:stop[0]], b_ids[start[1]:stop[1]]))
        start = stop
    return groups


def test_groups_and_counts_match_the_plain_version(spark, documents, tokenizers, monkeypatch):
    monkeypatch.setattr(lookups, "BLOCK_ROWS", 20)
    docs = documents(TEXTS)
    out = queries.work_folder(spark, "test")
    token_alignment.align_tokens(docs, *tokenizers).write.parquet(out)
    aligned = spark.read.parquet(out)
    want = {text: plain_alignment(text, *tokenizers) for _, text in TEXTS}
    counts = Counter((a[-1], b[-1]) for _, text in TEXTS for a, b in want[text])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    expected = []
    for number, text in TEXTS:
        groups = want[text]
        links = [(a[-1], b[-1]) for a, b in groups]
        line = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        expected.append((number, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                         sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
                         hashlib.sha256(line.encode()).hexdigest() if groups else ""))
    links = lookups.write_lookup(token_alignment.count_links(aligned), "test")
    assert len(links) > 1
    got = [tuple(r) for r in queries.alignment_digests(aligned, links).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert sum(bool(groups) for groups in want.values()) >= 10


def test_words_and_whole_texts_align_alike(tokenizers):
    a, b = byte_level(tokenizers[0]), piece_level(tokenizers[1])
    assert a.words_apart and b.words_apart
    texts = [(t or "").encode() for _, t in TEXTS]
    by_words = token_alignment.aligner(a, b)(texts)
    a.words_apart = False
    assert [x.to_pylist() for x in by_words] == [x.to_pylist() for x in token_alignment.aligner(a, b)(texts)]


def test_no_documents(documents, tokenizers):
    aligned = token_alignment.align_tokens(documents([]), *tokenizers)
    links = lookups.write_lookup(token_alignment.count_links(aligned), "test")
    assert queries.alignment_digests(aligned, links).count() == 0
