"""Encoding, token files and length sums against the tokenizer and plain counting."""

from __future__ import annotations

import os
import random
import zlib
from itertools import product

import numpy as np
import pytest

from zonalyst.llm import fragments, token_files, token_lengths

# Made-up texts: odd characters, contractions, white space runs, special strings, repeats.
PIECES = [*"ab'slt  \n\t.!19é ñ字😀", "'ll", "<|endoftext|>", "\n\n", " the", "ing"]
SCHEMA = "text string, doc_id long, lang string, ids string, body int"


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    found = {i: "".join(draw.choices(PIECES, k=draw.randint(0, 60))) for i in range(300)}
    return found | {900: None, 901: "", 902: "word " * 40_000, 903: "x" * 100_000, 904: found[0]}


@pytest.fixture(scope="module")
def expected(texts, tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    return {k: tokenizer.encode(v or "", add_special_tokens=False).ids for k, v in texts.items()}


def _frame(spark, texts):
    """The texts with further columns, some named like the operators' own."""
    return spark.createDataFrame([(t, i, None, "x", 1) for i, t in texts.items()], SCHEMA)


def test_ids_equal_the_tokenizers_and_decode_to_the_text(spark, texts, expected, tokenizer_file):
    encoded = fragments.encode_documents(_frame(spark, texts), tokenizer_file)
    got = {r.doc_id: r for r in fragments.decode_documents(encoded, tokenizer_file).collect()}
    assert {k: np.frombuffer(r.ids, "<u4").tolist() for k, r in got.items()} == expected
    assert {k: r.text for k, r in got.items()} == {k: v or "" for k, v in texts.items()}


def test_token_files_round_trip_and_random_access(spark, scratch_dir, texts, expected, tokenizer_file):
    path = os.path.join(scratch_dir, "files")
    token_files.write_token_files(_frame(spark, texts), tokenizer_file, path)
    blocks = spark.read.parquet(path)
    start = 0
    for row in token_files.read_token_files(blocks).orderBy("doc_id").collect():
        ids = np.array([*expected[row.doc_id], token_files.END_ID], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    for row in blocks.collect():
        block = token_files.Block(row.asDict())
        for number, doc_id in enumerate(block.doc_ids.tolist()):
            ids = [*expected[doc_id], token_files.END_ID]
            for a, b in ((0, None), (3, 9), (len(ids) - 1, len(ids)), (5, 5)):
                assert block.document(number, a, b).tolist() == ids[a:b]


def test_grammar_shrinks_repetitive_ids_and_never_crosses_documents():
    ids = np.array(([5, 6, 7, 8] * 500 + [0]) * 20)
    ends = np.arange(1, 21) * 2001
    symbols, rules, lengths, levels, first, symbol_ends = token_files.compress(ids, ends)
    assert len(symbols) < len(ids) / 3 and len(symbol_ends) == 20
    assert (token_files.expand(symbols, rules, levels, first) == ids).all()


def test_length_sums_answer_every_limit(spark):
    lengths = [0, 0, 3, 3, 3, 10, 2000, None]
    rows = token_lengths.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).collect()
    known = [n for n in lengths if n is not None]
    assert {r.n_tokens for r in rows} == set(known)
    for r in rows:
        assert r.documents == known.count(r.n_tokens)
        assert r.tokens_up_to == sum(n for n in known if n <= r.n_tokens)
        assert r.truncated_total == sum(min(n, r.n_tokens) for n in known)
        assert r.documents_longer == sum(n > r.n_tokens for n in known)


def test_empty_table(spark, scratch_dir, tokenizer_file):
    none = _frame(spark, {})
    assert fragments.round_trip(none, tokenizer_file).count() == 0
    assert token_lengths.length_histogram(token_lengths.token_lengths(none, tokenizer_file)).count() == 0
    path = os.path.join(scratch_dir, "none")
    token_files.write_token_files(none, tokenizer_file, path)
    assert token_files.read_token_files(spark.read.schema(token_files.SCHEMA).parquet(path)).count() == 0


class CountingTokenizer:
    """Passes texts on to a tokenizer and counts them."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, 0

    def encode_batch_fast(self, texts, **options):
        self.texts += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_new_words_reach_the_tokenizer_together(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as f:
        encoder = fragments.FragmentEncoder(f.read())
    text = " ".join(map("".join, product(["ba", "de", "ki", "lo", "mu"], repeat=5)))
    want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    encoder.tokenizer = CountingTokenizer(encoder.tokenizer)
    assert np.frombuffer(b"".join(encoder.encode([text.encode()])), "<u4").tolist() == want
    assert 0 < encoder.tokenizer.texts < len(encoder.cache) / 2


def test_a_tokenizer_that_alters_text(tokenizer_file):
    from tokenizers import Tokenizer, normalizers

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.normalizer = normalizers.Replace("z", "sss")
    texts = ["the zoo was a puzzle", "", "no such letter", "zz z"]
    got = fragments.FragmentEncoder(tokenizer.to_str()).encode([t.encode() for t in texts])
    assert [np.frombuffer(i, "<u4").tolist() for i in got] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
