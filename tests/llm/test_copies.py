"""Exact copies, near copies, repeated passages and shards against brute force on small made-up texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from zonalyst.llm import exact_copies, near_copies, passages, sharding
from zonalyst.llm.components import components
from zonalyst.llm.rows import keep_documents
from zonalyst.llm.suffix_order import sorted_strings

SCHEMA = "text string, doc_id long, n long, rest string, component string, size string"
WORDS = [f"w{i}" for i in range(60)]


def _frame(spark, texts):
    """The texts with further columns, some named like the operators' own."""
    return spark.createDataFrame([(t, i, 1, "x", None, "s") for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Copies, texts with few words changed, shared passages, runs of one pattern, long and empty texts."""
    draw = random.Random(9)
    shared = [" ".join(draw.choices(WORDS, k=30)) for _ in range(4)]
    found = {}
    for i in range(160):
        if i % 4 == 1 and i > 8:
            words = (found[draw.randrange(i - 1)] or "").split()
            for _ in range(draw.randint(0, 2)):
                if words:
                    words[draw.randrange(len(words))] = draw.choice(WORDS).upper()
            found[i] = " ".join(words)
        else:
            parts = [" ".join(draw.choices(WORDS, k=draw.randint(0, 60))), *draw.sample(shared, draw.randint(0, 2))]
            found[i] = "\n".join(parts)
    return found | {200: "", 201: None, 202: "  \n", 203: "a" * 700, 204: "ab" * 400, 205: found[3], 206: "w1", 207: "W1", 208: "x" * 70_000 + "y"}


def test_exact_copies(spark, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t or ""].append(i)
    got = exact_copies.copy_groups(_frame(spark, texts)).collect()
    assert len(got) == len(texts)
    for r in got:
        own = groups[texts[r.doc_id] or ""]
        assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.doc_id == max(own))


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_near_copies_lose_no_link(spark, texts, words, percent):
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[j : j + words]) for j in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    got = near_copies.near_copy_components(_frame(spark, texts), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), root[i]) for i in texts}


def test_blocks_too_large_for_one_task_are_split_without_losing_links(spark, texts, monkeypatch):
    whole = near_copies.near_copy_components(_frame(spark, texts), 3, 60).collect()
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 40)
    assert sorted(near_copies.near_copy_components(_frame(spark, texts), 3, 60).collect()) == sorted(whole)


def test_chance_likeness_does_not_chain_documents_into_one_block(spark, monkeypatch):
    """Neighbours share half of their text, far too little for a link but enough to agree in some class."""
    draw = random.Random(4)
    halves = [" ".join(f"v{draw.randrange(10**6)}" for _ in range(300)) for _ in range(41)]
    texts = {i: f"{halves[i]} {halves[i + 1]}" for i in range(40)}
    texts[40] = texts[7] + " more"
    blocks, write = [], near_copies.written

    def kept(df, name):
        out = write(df, name)
        if name == "blocks":
            blocks.extend(sorted(r.id for r in out.collect()))
        return out

    monkeypatch.setattr(near_copies, "written", kept)
    got = near_copies.near_copy_components(_frame(spark, texts), 5, 80).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: 7 if i == 40 else i for i in texts}
    assert blocks == [7, 40]


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_sketches_rule_out_no_link(percent):
    draw = np.random.default_rng(percent)
    for size in (1, 5, 60, 64, 65, 700, 3000):
        one = np.unique(draw.integers(0, 2**63, size, dtype=np.uint64))
        most = 2 * size * (100 - percent) // (100 + percent)
        for dropped, added in ((0, 0), (size - -(-size * percent // 100), 0), (most // 2, most // 2)):
            other = np.r_[one[dropped:], draw.integers(0, 2**63, added, dtype=np.uint64)]
            both = size - dropped
            assert 100 * both < percent * (size + added) or near_copies.may_link(
                len(one), near_copies.sketch(one), len(other), near_copies.sketch(other), percent
            )
    far = draw.integers(0, 2**63, (2, 700), dtype=np.uint64)
    assert percent < 80 or not near_copies.may_link(700, near_copies.sketch(far[0]), 700, near_copies.sketch(far[1]), percent)


def test_a_large_group_of_near_copies_is_compared_once(spark, monkeypatch):
    """Copies of documents grow neither with the number of parts nor with documents that links have joined."""
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 1000)
    members = spark.range(5000).selectExpr("id", "0L component", "10L size")
    assert near_copies._blocks(members).count() < 1.5 * 5000
    linked = members.selectExpr("id", "0L component")
    assert near_copies._open_blocks(members, linked).isEmpty()
    left = near_copies._open_blocks(members, linked.where("id != 77"))  # one document without a link
    blocks = left.groupBy("block").agg({"id": "count"}).count()
    assert left.count() == 4999 + blocks and left.where("id = 77").count() == blocks


def _without(bodies, length):
    counts = Counter(b[i : i + length] for b in bodies.values() for i in range(len(b) - length + 1))
    out = {}
    for doc, b in bodies.items():
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if counts[b[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(c for c, g in zip(b, gone) if not g)
        out[doc] = (len(b), len(b) - len(kept), len(re.findall(b"\1+", bytes(gone))), kept)
    return out


@pytest.mark.parametrize("frequent", [20_000, 2])
def test_repeated_passages(spark, texts, frequent):
    """With a low bound for frequent surroundings the strings are compared by digest instead of sorting."""
    texts = {i: t for i, t in texts.items() if i != 208}
    expected = _without({i: (t or "").encode() for i, t in texts.items()}, 64)
    got = passages.without_repeats(_frame(spark, texts), 64, frequent).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == expected


def test_string_order_and_common_prefixes():
    draw = random.Random(2)
    strings = [bytes(draw.choices(b"ab", k=90)) for _ in range(400)]
    strings += [s[:80] + b"a" * 10 for s in strings[:200]] + strings[:50]
    order, common = sorted_strings(strings)
    got = [strings[i] for i in order]
    assert got == sorted(strings)
    for a, b, n in zip(got, got[1:], common[1:]):
        assert a[:n] == b[:n] and (n == 90 or a[n] != b[n])


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(200, 201), (201, 202), (202, 200), (7, 7), (300, None)]
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)} | {i: 200 for i in range(200, 203)}
    assert {r.id: r.component for r in got} == expected and len(got) == len(expected)


def test_shards_are_balanced_and_gapless(spark, scratch_dir, texts):
    texts = {i: t for i, t in texts.items() if i != 208} | {1000 + i: "the same text" for i in range(300)}
    sharding.write_shards(_frame(spark, texts), 5, os.path.join(scratch_dir, "shards"))
    got = sharding.shard_rows(spark.read.parquet(os.path.join(scratch_dir, "shards"))).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts)
    sizes, slots = Counter(), defaultdict(list)
    for r in got:
        assert r.size == len((texts[r.doc_id] or "").encode()) + sharding.ROW_BYTES
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(sizes) == 5 and max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in got)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_only_texts_larger_than_a_shard_are_split(spark, scratch_dir):
    """Made-up groups of copies: one larger than a shard, some of a good part of one, many small ones."""
    draw, texts = random.Random(4), []
    for copies in (900, 150, 140, 90, *[draw.randint(2, 9) for _ in range(150)], *[1] * 900):
        texts += [" ".join(draw.choices(WORDS, k=30))] * copies
    texts = dict(enumerate(texts))
    sharding.write_shards(_frame(spark, texts), 8, os.path.join(scratch_dir, "shards"))
    got = sharding.shard_rows(spark.read.parquet(os.path.join(scratch_dir, "shards"))).collect()
    places, sizes = defaultdict(set), Counter()
    for r in got:
        places[texts[r.doc_id]].add(r.shard)
        sizes[r.shard] += r.size
    assert len(got) == len(texts) and len(sizes) == 8
    assert [t for t, s in places.items() if len(s) > 1] == [texts[0]]
    assert max(sizes.values()) < 1.02 * min(sizes.values())


def test_kept_documents_have_their_columns_whatever_the_names(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "doc_id long, text string, OWN_ID string")
    assert [tuple(r) for r in keep_documents(docs, docs.where("doc_id = 2")).collect()] == [(2, "b", "y")]


def test_empty_table(spark, scratch_dir):
    none = _frame(spark, {})
    assert exact_copies.copy_groups(none).count() == 0
    assert near_copies.near_copy_components(none).count() == 0
    assert passages.without_repeats(none).count() == 0
    sharding.write_shards(none, 4, os.path.join(scratch_dir, "none"))
