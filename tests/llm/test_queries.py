"""Columns and values of the corpus queries on a small made-up table of documents, against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tempfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from conftest import tables
from zonalyst.llm import queries

WORDS = [f"word{i}" for i in range(400)]
PIECES = [*"ab \n\té字😀<>", "<P>", "<|endoftext|>", "'ll", " the"]


def _sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, passages on both sides of 400 bytes, odd characters, null and empty texts."""
    draw = random.Random(12)
    found = {i: " ".join(draw.choices(WORDS, k=draw.randint(1, 90))) for i in range(400)}
    for i in range(400, 460):  # one word changed at the end: some of these stay above 90%, some don't
        found[i] = " ".join([*found[i - 400].split()[:-1], "changed"])
    passage = "".join(draw.choices("abcdefgh ", k=401))
    for i, n in enumerate((399, 399, 400, 400, 401)):
        found[500 + i] = f"{i}{passage[-n:]}{i}"
    found |= {600 + i: "".join(draw.choices(PIECES, k=40)) for i in range(60)}
    return found | {700: None, 701: "", 702: " \n", 703: found[0], 704: found[0], 705: found[0].upper()}


@pytest.fixture(scope="module")
def corpus(spark, texts):
    """A folder with the table, which has two further columns."""
    folder = tempfile.mkdtemp(prefix="zonalyst-corpus-")
    rows = [(i, t, "x", None) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, size string, shard int").write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="module")
def ids(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    return {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4") for i, t in texts.items()}


def _rows(frame, columns):
    """The rows by doc_id, each document once."""
    assert frame.columns == columns.split()
    rows = frame.collect()
    found = {r[0]: tuple(r[1:]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_exact_copies(spark, corpus, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t or ""].append(i)
    expected = {i: (max(g), len(g), i == max(g), _sha(t.encode())) for t, g in groups.items() for i in g}
    assert _rows(queries.exact_copy_groups(spark, corpus), "doc_id keep_id group_size kept text_sha256") == expected


def test_near_copies_by_three_words_and_ninety_percent(spark, corpus, texts):
    sets, root = {}, {i: i for i in texts}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[j : j + 3]) for j in range(len(w) - 2)} or ({tuple(w)} if w else set())
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    assert 0 < sum(root[i] != i for i in range(400, 460)) < 60
    expected = {i: (len(sets[i]), root[i]) for i in texts}
    assert _rows(queries.near_copy_components(spark, corpus), "doc_id n_shingles component_id") == expected


def test_passages_of_400_bytes(spark, corpus, texts):
    bodies = {i: (t or "").encode() for i, t in texts.items()}
    counts = Counter(b[i : i + 400] for b in bodies.values() for i in range(len(b) - 399))
    expected = {}
    for doc, b in bodies.items():
        gone = bytearray(len(b))
        for i in range(len(b) - 399):
            if counts[b[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        kept = bytes(c for c, g in zip(b, gone) if not g)
        expected[doc] = (len(b), len(b) - len(kept), len(re.findall(b"\1+", gone)), _sha(kept))
    assert [expected[500 + i][1] for i in range(5)] == [0, 0, 400, 400, 400]
    assert _rows(queries.repeated_passages(spark, corpus), "doc_id n_bytes n_removed n_spans kept_sha256") == expected


def test_forty_shards_of_near_equal_size(spark, corpus, texts):
    got = _rows(queries.size_balanced_shards(spark, corpus), "doc_id size text_crc32 law shard slot grown_shard")
    slots, sizes = defaultdict(list), Counter()
    for doc, (size, crc, law, shard, slot, grown) in got.items():
        body = (texts[doc] or "").encode()
        assert (size, crc, law, grown) == (len(body) + 16, zlib.crc32(body), "bytes", None)
        slots[shard].append(slot)
        sizes[shard] += size
    assert got.keys() == texts.keys() and sorted(slots) == list(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 3 * max(v[0] for v in got.values())


def test_encoding_and_decoding(spark, corpus, texts, ids):
    expected = {i: (len(ids[i]), _sha(ids[i].tobytes()), _sha((t or "").encode())) for i, t in texts.items()}
    assert _rows(queries.encoding_round_trip(spark, corpus), "doc_id n_tokens ids_sha256 decoded_sha256") == expected


def test_token_files(spark, corpus, ids):
    start, expected = 0, {}
    for i in sorted(ids):
        closed = np.r_[ids[i], 0].astype("<u4")
        expected[i] = (start, len(closed), zlib.crc32(closed.tobytes()))
        start += len(closed)
    assert _rows(queries.compressed_token_files(spark, corpus), "doc_id start n_tokens ids_crc32") == expected


def test_token_lengths(spark, corpus, ids):
    got = {r.n_tokens: r.documents for r in queries.token_length_histogram(spark, corpus).collect()}
    assert got == Counter(map(len, ids.values()))


def test_fill_in_middle_digests(spark, corpus, texts):
    columns = "doc_id n form prefix_chars middle_chars output_sha256 restored_sha256"
    got = _rows(queries.fill_in_middle_documents(spark, corpus), columns)
    assert {i: r[-1] for i, r in got.items()} == {i: _sha((t or "").encode()) for i, t in texts.items()}
    assert all((r[1] == "plain") == (r[-2] == r[-1]) == (r[2] is None) for r in got.values())


def test_models_leave_a_quarter_of_the_documents_out(spark):
    """The quarter goes by the checksum of doc_id; a document is toxic from a score of 0.3 on."""
    folder = tables("odd")
    everything = {r.doc_id: r.text for r in queries.documents(spark, folder).collect()}
    held_out = {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in everything}
    toxic = _rows(queries.toxicity_scores(spark, folder), "doc_id held_out score predicted")
    assert {i: r[0] for i, r in toxic.items()} == held_out
    assert all(0 <= score <= 1 and predicted == (score >= 0.3) for _, score, predicted in toxic.values())
    langs = _rows(queries.document_languages(spark, folder), "doc_id held_out lang_pred score")
    assert {i: r[0] for i, r in langs.items()} == held_out
    for i, text in everything.items():
        assert (langs[i][1] == "und") == (not any(c.isalpha() for c in text or ""))


def test_models_learn_nothing_from_what_is_held_out(spark, tmp_path):
    """Other labels and languages on the documents that are left out change no score."""
    from pyspark.sql import functions as F

    folder = tables("sf0.001")
    out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    docs.withColumn("lang", F.when(out, "other").otherwise(F.col("lang"))).write.parquet(f"{tmp_path}/documents.parquet")
    labels.withColumn("toxic", F.when(out, 1 - F.col("toxic")).otherwise(F.col("toxic"))).write.parquet(f"{tmp_path}/labels.parquet")
    for query in (queries.toxicity_scores, queries.document_languages):
        before, after = ({r[0]: r[2:] for r in query(spark, where).collect()} for where in (folder, str(tmp_path)))
        assert before.keys() == after.keys()
        for i, (first, second) in before.items():
            assert after[i] == pytest.approx((first, second), abs=1e-6) if not isinstance(first, str) else after[i][0] == first
