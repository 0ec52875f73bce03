"""Fill-in-the-middle, periodic runs and packed sequences against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from zonalyst.llm import fill_in_middle, packing, periodic_runs, queries

SCHEMA = "text string, doc_id long, n long, start string, h0 string, runs int, body int"
PIECES = [*"ab ", "word", "  ", "\n", ".", "<P", ">", "é", "字", "😀", "<", "S>"]


def _frame(spark, texts):
    """The texts with further columns, some named like the operators' own."""
    return spark.createDataFrame([(t, i, 1, "x", None, 2, 3) for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    found = {i: "".join(draw.choices(PIECES, k=draw.randint(0, 40))) for i in range(300)}
    long = {901: "..a" * 50_000, 902: "x" * 70_000, 903: "!" * 140_000, 904: ("ab " * 30 + "......") * 3000}
    return found | long | {910: None, 911: "", 912: "has <S> inside", 913: found[0], -5: "one two"}


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_fill_in_middle_cuts_between_units(spark, texts):
    made = fill_in_middle.fill_in_middle(_frame(spark, texts))
    restored = fill_in_middle.restored(made.form, made.output).alias("restored")
    got = {r.doc_id: r for r in made.select("*", restored).collect()}
    assert got.keys() == texts.keys() and {r.form for r in got.values()} == {"plain", "psm", "spm"}
    for i, text in texts.items():
        text, r = text or "", got[i]
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        n = len(units)
        digest = hashlib.sha256(f"1:{i}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
        low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
        a, b, c = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
        plain = not text or h3 % 100 >= 90 or any(m in text for m in ("<P>", "<S>", "<M>"))
        form = "plain" if plain else "spm" if h4 % 100 < 20 else "psm"
        output = {"plain": text, "psm": f"<P>{a}<S>{c}<M>{b}", "spm": f"<S>{c}<P>{a}<M>{b}"}[form]
        sizes = (None, None) if plain else (len(a), len(b))
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.restored) == (n, form, *sizes, output, text)


def test_boundary_set_finds_every_position_in_every_container():
    draw = np.random.default_rng(2)
    parts = [draw.random(65_536) < 0.01, draw.random(65_536) < 0.5, np.ones(65_536, bool), np.zeros(65_536, bool), draw.random(900) < 0.2]
    kinds = {type(fill_in_middle.container(p)) for p in parts}
    assert kinds == {fill_in_middle.ArrayContainer, fill_in_middle.BitmapContainer, fill_in_middle.RunContainer}
    held = np.concatenate(parts)
    positions = np.flatnonzero(held)
    found = fill_in_middle.BoundarySet(held)
    assert len(found) == len(positions)
    assert all(found.select(k) == positions[k] for k in [*range(0, len(positions), 97), len(positions) - 1])


def _lyndon(word):
    """Longest prefix that is smaller than all its own endings."""
    return max(n for n in range(1, len(word) + 1) if all(word[:n] < word[k:n] for k in range(1, n)))


def test_lyndon_lengths():
    draw = random.Random(1)
    for _ in range(300):
        word = [draw.randrange(draw.choice([1, 2, 3])) for _ in range(draw.randint(1, 14))]
        assert periodic_runs.lyndon_lengths(np.array(word)).tolist() == [_lyndon(word[i:]) for i in range(len(word))]


def _runs(words):
    """Every maximal stretch with a period, by trying all periods; multiples of a smaller period are left out."""
    found = {}
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            n = j - i + p
            if n >= max(6, 4 * p) and not any(s <= i and i + n <= s + m for s, m in found):
                found[i, n] = p
            i = j + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_periodic_runs(spark):
    """Made-up texts with short and long repetitions, next to each other and inside one another."""
    draw, texts = random.Random(8), {}
    for i in range(1500):
        words = [draw.choice("abcdef") for _ in range(draw.randint(0, 40))]
        for _ in range(draw.randint(0, 2)):
            at, root = draw.randrange(len(words) + 1), [draw.choice("abc") for _ in range(draw.randint(1, 9))]
            words[at:at] = (root * 7)[: draw.randint(1, 6 * len(root))]
        texts[i] = draw.choice([" ", "\n", " \t "]).join(words)
    texts |= {2000: None, 2001: "", 2002: " \n", 2003: "la " * 60_000, 2004: "é é é é é é É", 2005: "a b " * 3 + "a"}
    docs = _frame(spark, texts)
    got = {r.doc_id: r for r in periodic_runs.periodic_runs(docs).collect()}
    summary = {r.doc_id: r for r in queries.periodic_passages(docs).collect()}
    some = 0
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _runs(words) if i != 2003 else [(0, 60_000, 1)]
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        collapsed = " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert ([tuple(r) for r in got[i].runs], got[i].collapsed) == (runs, collapsed)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        milli = best[0] if best[0] is None else 1000 * best[1] // best[2]
        assert tuple(summary[i]) == (i, len(runs), *best, milli, _sha(listed), _sha(collapsed))
        some += len(runs) > 1
    assert some > 50


def test_packed_sequences_hold_one_document_each(spark, scratch_dir, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    path = os.path.join(scratch_dir, "buckets")
    packing.write_buckets(packing.packed_sequences(_frame(spark, texts), queries.tokenizer_file(), longest=64), path)
    rows = spark.read.schema(packing.SCHEMA).parquet(path).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    pieces = defaultdict(list)
    for r in rows:
        assert r.length <= 64 and r.length & (r.length - 1) == 0 and len(r.ids) == 4 * r.length
        pieces[r.doc_id].append(r)
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        own = sorted(pieces[i], key=lambda r: r.start)
        assert b"".join(r.ids for r in own) == ids.tobytes() and {r.doc_tokens for r in own} == {len(ids)}
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert sum(r.length < 64 for r in own) == bin(len(ids) % 64).count("1")
    with pytest.raises(ValueError):
        packing.packed_sequences(_frame(spark, texts), queries.tokenizer_file(), longest=1000)


def test_empty_table(spark):
    none = _frame(spark, {})
    for made in (fill_in_middle.fill_in_middle(none), periodic_runs.periodic_runs(none), packing.packed_sequences(none, queries.tokenizer_file())):
        assert made.count() == 0


def test_packed_query_lists_pieces_with_checksums(spark, scratch_dir):
    """Made-up documents in a folder of tables of their own."""
    spark.createDataFrame([(1, "a b c " * 700), (2, None)], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    rows = queries.packed_documents(spark, scratch_dir).collect()
    assert [(r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == 2] == [(0, 1, zlib.crc32(bytes(4)))]
    assert {r.length for r in rows} >= {1024} and all(r.offset == 0 for r in rows)
