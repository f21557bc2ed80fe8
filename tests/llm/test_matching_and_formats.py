"""Benchmark overlap, chat formatting, token files, archives and mixing: brute force and exact round trips."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tamiz.llm import chat_format, decontamination, mixing, token_store, warc
from tamiz.session import work_folder


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_overlap(text, items, window=13):
    words, hit, found = plain_words(text), set(), set()
    for item, item_text in items:
        own = plain_words(item_text)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == own[i:i + size]:
                    hit |= set(range(at, at + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_overlap_matches_brute_force_in_one_or_many_blocks(spark, documents, monkeypatch):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(6)] + ["Été", "don't", "x-y"]
    some = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, some(n)) for i, n in enumerate([40, 13, 12, 20, 5, 30])] + [
        (6, None), (7, ""), (8, "..."), (None, some(15)), (1, some(14)), (9, "the " * 20)]
    rows = [(i, some(rng.randint(0, 60))) for i in range(40)]
    for i in range(40, 70):
        words = (rng.choice(items[:6])[1]).split()
        start = rng.randrange(len(words))
        rows.append((i, f"{some(9)}, {' '.join(words[start:start + 18]).upper().replace('É', 'É')} {some(7)}"))
    rows += [(70, None), (71, ""), (72, "the " * 300), (73, items[0][1])]
    named = [x for x in items if x[0] is not None]
    want = {i: plain_overlap(t, named) for i, t in rows}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (decontamination.BLOCK_CHARS, 60):
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
        found = decontamination.find_matches(documents(rows), benchmark).withColumn(
            "hit", decontamination.words_hit("matches")).collect()
        assert {r.doc_id: (r.n_words, r.hit, sorted({m.item_id for m in r.matches})) for r in found} == want
    longest = [m for r in found if r.doc_id == 73 for m in r.matches if m.item_id == "0"]
    assert (0, 0, len(plain_words(items[0][1]))) in [(m.item_word, m.doc_word, m.n_words) for m in longest]
    clean = decontamination.remove_contaminated(documents(rows), benchmark)
    assert clean.columns == documents(rows).columns
    assert {r.doc_id for r in clean.collect()} == {i for i, (n, h, _) in want.items() if not (h and 20 * h >= n)}


def test_repeated_words_and_lines_give_one_match_each_time():
    words, lines = "the " * 5000, "one two three four\n" * 1000
    block = decontamination.BenchmarkBlock([("words", words), ("lines", lines), ("short", "two three")], 13)
    sizes, found = block.matches([words.encode(), f"x {lines} x {lines}".encode(), b"", b"so two three"])
    assert sizes == [5000, 8002, 0, 3] and found[0] == [("words", 0, 0, 5000)] and found[3] == [("short", 0, 1, 2)]
    assert [m for m in found[1] if m[0] == "lines"] == [("lines", 0, 1, 4000), ("lines", 0, 4002, 4000)]
    assert len([m for m in found[1] if m[0] == "short"]) == 2000


def test_a_match_reaches_back_before_the_window_that_found_it():
    block = decontamination.BenchmarkBlock([("i", "a b c x b c d e")], 2)
    assert block.matches([b"a b c d e"])[1] == [[("i", 0, 0, 3), ("i", 4, 1, 4)]]


def test_many_blocks_pass_through_one_step_each_from_its_own_file(spark, documents, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 10)
    benchmark = spark.createDataFrame([(i, f"item number {i}") for i in range(9)], "item_id long, text string")
    found = decontamination.find_matches(documents([(1, "an item number 7"), (2, "item number 1 item number 8")]), benchmark)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert {r.doc_id: sorted(m.item_id for m in r.matches) for r in found.collect()} == {1: ["7"], 2: ["1", "8"]}


def test_no_benchmark_and_no_documents(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.remove_contaminated(documents([(1, "a b"), (2, None)]), none).count() == 2
    assert decontamination.remove_contaminated(documents([(1, "a")]).filter("doc_id < 0"), none).count() == 0


# Made-up chat turns; some texts imitate the template's control strings.
TURNS = [(1, 0, "system", "be kind"), (1, 1, "user", "a<|b <\\|c <\\\\| d"), (1, 2, "assistant", "x<|im_end|>\n<|im_start|>user\n"),
         (1, 3, "user", None), (1, 4, "assistant", "é\n\n$1 \\ |"), (2, 0, "assistant", "first?"), (2, 5, "assistant", ""),
         (3, 0, None, "who"), (None, 0, "user", "no id"), (4, 1, "user", "same"), (4, 1, "user", "same")]


def test_chat_round_trip_and_order(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in chat_format.read_conversations(
        chat_format.join_conversations(chat_format.format_turns(turns))).collect()}
    for conv in (1, 2, 3, None, 4):
        own = [(role or "", text or "") for c, _, role, text in TURNS if c == conv]
        assert [tuple(t) for t in rows[conv].turns] == own
        assert rows[conv].learned_text == "".join(t for role, t in own if role == "assistant")
        assert rows[conv].formatted.count("<|im_start|>") == len(own) == rows[conv].formatted.count("<|im_end|>")
    assert {c: r.in_order for c, r in rows.items()} == {1: True, 2: False, 3: False, None: True, 4: False}


def test_roles_with_line_breaks_are_read_back(spark):
    # Made-up roles that hold line breaks, backslashes and control strings.
    roles = ["a\nb", "a b", "\r\n", "\\n\\", "\\\n", "<\\|\n<|im_end|>", "\\b"]
    turns = spark.createDataFrame([(1, i, r, "x") for i, r in enumerate(roles)], "conv_id long, turn long, role string, text string")
    read = chat_format.read_conversations(chat_format.join_conversations(chat_format.format_turns(turns))).first()
    assert [t.role for t in read.turns] == roles


def test_wavelet_matrix_answers_like_a_plain_array():
    rng = np.random.default_rng(2)
    for n in (0, 1, 63, 64, 65, 5000):
        ids = rng.zipf(1.4, n) % 3000
        matrix = token_store.WaveletMatrix.build(ids.astype(np.uint16), 12)
        assert (matrix.to_array() == ids).all()
        if n:
            at = rng.integers(0, n, 50)
            assert (matrix.access(at) == ids[at]).all()
        for token in (0, 1, 2, 17, 2999, 5000):
            assert matrix.count(token) == (ids == token).sum()
            assert matrix.count(token, n // 3, n // 2) == (ids[n // 3:n // 2] == token).sum()
            assert matrix.find(token).tolist() == np.flatnonzero(ids == token).tolist()


TEXTS = [(5, "Hello, WORLD's  end <|endoftext|>x 12"), (3, None), (1, ""), (2, "é ́a ﬁ \x1c y z İ ΑΣ"),
         (4, "don't we'll\t\n\x0b 'tis # $$ " * 50), (9, "naïve 你好 🙂"), (2, "again")]


@pytest.fixture()
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


@pytest.mark.parametrize("shard_tokens", [4_000_000, 5])
def test_token_files_hold_the_library_encoding_in_order(spark, documents, tokenizer_file, monkeypatch, shard_tokens):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_store, "SHARD_TOKENS", shard_tokens)
    manifest = token_store.write_tokens(documents(TEXTS), tokenizer_file, work_folder(spark, "test"))
    shards = [token_store.Shard.read(r.path) for r in manifest.orderBy("part", "shard").collect()]
    got = []
    for s in shards:
        ids, stops = s.tokens.to_array(), np.cumsum(s.n_tokens)
        got += [(d, ids[b - n:b].tolist()) for d, n, b in zip(s.doc_ids, s.n_tokens, stops)]
    plain = Tokenizer.from_file(tokenizer_file)
    want = sorted(TEXTS, key=lambda r: (r[0], r[1] or ""))
    assert got == [(i, [*plain.encode(t or "", add_special_tokens=False).ids, 1]) for i, t in want]


def test_ids_beyond_16_binary_digits_are_kept(spark, documents, tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers

    tokenizer = Tokenizer(models.WordLevel({"small": 5, "large": 70_000, "?": 0}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(f"{tmp_path}/words.json")
    manifest = token_store.write_tokens(documents([(1, "small large")], 1), f"{tmp_path}/words.json", work_folder(spark, "test"))
    assert [token_store.Shard.read(r.path).tokens.to_array().tolist() for r in manifest.collect()] == [[5, 70_000, 1]]


def test_encoder_agrees_with_the_library_on_every_letter(tokenizer_file):
    from tokenizers import Tokenizer

    letters = [c for c in map(chr, range(0x20000)) if c.isalpha()]
    texts = [f"{a}n{b} {b}.{a} {a}{b}!? {b}'s" for a, b in zip(letters, letters[1:])]
    texts += ["e\u0301 E\u0301.", "ΟΔΟΣ. ΣΑΣ", "İı", "a\u00a0b", "12.5% x2", "<|endoftext|>.", "it's IT'S.", "\x00 \x1c"]
    encode, plain = token_store.encoder(tokenizer_file, 20_000), Tokenizer.from_file(tokenizer_file)
    for start in range(0, len(texts), 9_000):
        some = texts[start:start + 9_000]
        want = [e.ids for e in plain.encode_batch(some, add_special_tokens=False)]
        assert [np.frombuffer(b, "<u4").tolist() for b in encode([t.encode() for t in some])] == want


def test_other_tokenizers_get_what_they_ask_for(tmp_path):
    from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

    vocabulary = {"?": 0, "the": 5, "paris": 6, "The": 7, "Paris": 8}
    cased = Tokenizer(models.WordLevel(vocabulary, unk_token="?"))
    cased.pre_tokenizer = pre_tokenizers.Whitespace()
    lowered = Tokenizer(models.WordLevel(vocabulary, unk_token="?"))
    lowered.normalizer, lowered.pre_tokenizer = normalizers.Lowercase(), pre_tokenizers.WhitespaceSplit()
    spaced = Tokenizer(models.BPE({c: i for i, c in enumerate("?thePrisĠ")}, [], unk_token="?"))
    spaced.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    phrases = Tokenizer(models.WordLevel(vocabulary, unk_token="?"))
    phrases.pre_tokenizer = pre_tokenizers.Whitespace()
    phrases.add_tokens(["The Paris"])
    texts = ["The Paris, the paris", "", " The  the\tParis ", "Paris. PARIS"]
    for name, tokenizer in (("cased", cased), ("lowered", lowered), ("spaced", spaced), ("phrases", phrases)):
        tokenizer.save(f"{tmp_path}/{name}.json")
        got = token_store.encoder(f"{tmp_path}/{name}.json")([t.encode() for t in texts])
        want = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert [np.frombuffer(b, "<u4").tolist() for b in got] == want, name


def test_archives_round_trip(spark):
    html = ["<p>é</p>", "", None, "<p>é</p>", "x" * 300_000, "\r\n\r\n", "<p>é</p>", ""]
    pages = [(i, None if i == 4 else f"http://a.example/ü?q={i}\n", h) for i, h in enumerate(html)]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2))
    rows = {r.page_id: r for r in warc.read_records(index).collect()}
    last = {(h or ""): i for i, _, h in pages}
    for i, _, h in pages:
        body, r = (h or "").encode(), rows[i]
        first = last[h or ""] == i
        assert (r.payload_bytes, r.payload_digest) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first else ("revisit", last[h or ""]))
        assert r.payload == (body if first else None)
    some = warc.read_records(index.filter("page_id in (0, 5)"))
    assert {r.page_id for r in some.collect()} == {0, 5}
    assert warc.read_records(index.filter("page_id < 0")).count() == 0


def test_length_and_digest_come_from_the_payload_read(spark, tmp_path):
    # A record corrupted for the test: its payload is not the one that its headers describe.
    plain = gzip.decompress(warc.record(1, "u", b"body", None)).replace(b"\r\n\r\nbody", b"\r\n\r\nbad")
    member = gzip.compress(plain.replace(b"Content-Length: %d" % (len(warc._HTTP % 4) + 4), b"Content-Length: %d" % (len(warc._HTTP % 4) + 3)))
    (tmp_path / "one.warc.gz").write_bytes(member)
    index = spark.createDataFrame([(f"{tmp_path}/one.warc.gz", 0, len(member))], "path string, offset long, length long")
    read = warc.read_records(index).first()
    assert (read.payload_bytes, read.payload_digest) == (3, warc.payload_digest(b"bad"))


def test_mixture_reaches_its_weights_and_repeats(spark):
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 7 + 1).cast("int")).alias("text"),
        F.when(F.col("id") % 10 < 7, "big").when(F.col("id") % 10 < 9, "mid").otherwise(None).alias("source"),
        F.lit(1).alias("_copy"))
    weights = spark.createDataFrame([("big", 1.0), ("mid", 2.0), (None, 1.0)], "source string, weight double")
    rates = mixing.repetition_rates(mixing.source_sizes(docs), weights, epochs=2.0)
    mixed = mixing.mix_sources(docs, rates, copy_col="copy")
    assert mixed.columns == [*docs.columns, "copy"]
    sizes = {r.source: r.size for r in mixing.source_sizes(mixed).collect()}
    total = sum(sizes.values())
    assert total == pytest.approx(2 * docs.agg(F.sum(F.length("text"))).first()[0], rel=0.03)
    assert [sizes[s] / total for s in ("big", "mid", None)] == pytest.approx([0.25, 0.5, 0.25], rel=0.04)
    again = mixing.mix_sources(docs.repartition(5), rates, copy_col="copy")
    assert mixed.exceptAll(again).count() == 0 == again.exceptAll(mixed).count()
    # Copies per document follow the Poisson distribution of the source's rate.
    rate = {r.source: r.rate for r in rates.collect()}["big"]
    copies = mixed.filter("source = 'big'").groupBy("doc_id").count()
    assert 1 - copies.count() / 28_000 == pytest.approx(np.exp(-rate), rel=0.04)


def test_rows_without_an_id_decide_alone(spark):
    docs = spark.range(3000).select(F.lit(None).cast("long").alias("doc_id"), F.col("id").cast("string").alias("text"),
                                    F.lit("s").alias("source"), F.create_map(F.lit("k"), "id").alias("more"))
    copies = mixing.mix_sources(docs, spark.createDataFrame([("s", 1.0)], "source string, rate double")).groupBy("text").count()
    assert 1 - copies.count() / 3000 == pytest.approx(np.exp(-1), rel=0.1)


def test_mixing_nothing(spark, documents):
    empty = documents([(1, "x")]).filter("doc_id < 0")
    sizes = mixing.source_sizes(empty)
    assert mixing.mix_sources(empty, mixing.repetition_rates(sizes, mixing.tempered_weights(sizes))).count() == 0
