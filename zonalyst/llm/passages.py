"""Removal of long passages that occur more than once, by sorting sampled suffixes.

A passage is a string of ``length`` bytes that also starts elsewhere, in another document or in the
same one. Sorting every suffix of the corpus would find them all, but a few suffixes do:

* Each string of ``length`` bytes has an anchor, the place in its middle where a hash of eight bytes
  is smallest. Equal strings have their anchors at the same place, so only text around equal anchors is compared.
* An anchor whose close surroundings occur once in the corpus can't lie in a repeated string. The other
  anchors take their surroundings along and meet in one task per surroundings.
* There the suffixes that start at the anchors are sorted, and so are the reversed texts before them.
  Two strings around anchors are equal if they share enough on both sides, which common prefixes
  of neighbours in the two orders tell for every possible start.

Surroundings that are too frequent for one task are compared by a digest of every string around
them, counted before the shuffle. Texts that occur several times take part once.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalyst.llm.fragments import slices
from zonalyst.llm.rows import text_bytes, written
from zonalyst.llm.shingles import mix
from zonalyst.llm.suffix_order import sorted_strings

GRAM = 8
PART_BYTES = 1 << 20
POSITION = np.uint64((1 << 31) - 1)  # bits of a key that hold a position: no text is longer
SORTED_BYTES = 24 << 20  # surroundings sorted together
FREQUENT = 20_000  # equal surroundings that one task sorts
MEMBERS = ["near", "doc_id", "at", "low", "high", "around"]
MEMBER_SCHEMA = "near long, doc_id long, at long, low int, high int, around binary"


def _margin(length: int) -> int:
    return length * 3 // 20


def anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of ``length`` bytes: text number, position, smallest and largest distance from a start, surroundings.

    A string that starts at p has the anchor a(p); an anchor serves the starts a - high to a - low.
    """
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    starts = np.maximum(0, sizes - length + 1)
    if not starts.sum():
        return (np.zeros(0, np.int64),) * 5
    margin = _margin(length)
    body = b"".join(texts) + bytes(GRAM)
    grams = np.ndarray(len(body) - GRAM, dtype="<u8", buffer=body, strides=(1,)).copy()
    key = mix(grams) & ~POSITION | np.arange(len(grams), dtype=np.uint64)
    width, span = length - 2 * margin - GRAM + 1, 1
    while span * 2 <= width:
        key = np.minimum(key[:-span], key[span:])
        span *= 2
    if width > span:
        key = np.minimum(key[: len(key) - width + span], key[width - span :])
    text = np.repeat(np.arange(len(texts)), starts)
    p = np.arange(int(starts.sum())) + np.repeat(ends - sizes - np.cumsum(starts) + starts, starts)
    a = (key[p + margin] & POSITION).astype(np.int64)
    first = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (text[1:] != text[:-1])])
    last = np.r_[first[1:], len(a)] - 1
    a, text, high, low = a[first], text[first], a[first] - p[first], a[last] - p[last]
    near = np.zeros(len(a), dtype=np.uint64)
    for j in range(-margin, margin + GRAM - 7, GRAM):
        near = mix(near * np.uint64(3) + grams[a + j])
    return text, a - (ends - sizes)[text], low, high, near.view(np.int64)


def _once_per_text(texts: list[bytes], found: tuple[np.ndarray, ...], length: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Which anchors go on, and stretches (text, start, stop) that repeat within one text for sure.

    Text that repeats a short pattern has an anchor in every period, all with the same surroundings. One of them stands for the rest.
    """
    text, at, low, high, near = found
    _, group, counts = np.unique(near ^ (text * 0x1E3779B97F4A7C15), return_inverse=True, return_counts=True)
    goes_on, stretches, seen = np.ones(len(near), dtype=bool), [], {}
    for i in np.flatnonzero(counts[group] > 1).tolist():
        t, a, lo, hi = int(text[i]), int(at[i]), int(low[i]), int(high[i])
        stretch = (t, a - hi, a - lo + length)
        key = (t, lo, hi, texts[t][stretch[1] : stretch[2]])
        if key in seen:
            goes_on[i] = False
            stretches += [s for s in (seen[key], stretch) if s]
            seen[key] = None
        else:
            seen[key] = stretch
    merged: list[tuple[int, int, int]] = []
    for t, start, stop in sorted(stretches):
        if merged and merged[-1][0] == t and start <= merged[-1][2]:
            merged[-1] = (t, merged[-1][1], max(stop, merged[-1][2]))
        else:
            merged.append((t, start, stop))
    return goes_on, merged


def _anchor_rows(length: int):
    """Anchors, and as rows without ``near`` stretches from ``at`` that are ``high`` bytes long and repeat for sure."""

    def run(batches):
        for whole in batches:
            for batch in slices(whole, PART_BYTES):
                texts = batch.column("body").to_pylist()
                found = anchors(texts, length)
                goes_on, stretches = _once_per_text(texts, found, length)
                text, at, low, high, near = (f[goes_on] for f in found)
                sure, start, stop = np.array(stretches, dtype=np.int64).reshape(-1, 3).T
                doc = batch.column("doc_id").take(pa.array(np.r_[text, sure]))
                none = np.r_[np.zeros(len(near), bool), np.ones(len(sure), bool)]
                columns = [
                    pa.array(np.r_[near, sure], mask=none),
                    doc,
                    pa.array(np.r_[at, start]),
                    pa.array(np.r_[low, sure * 0], pa.int32()),
                    pa.array(np.r_[high, stop - start], pa.int32()),
                ]
                yield pa.RecordBatch.from_arrays(columns, MEMBERS[:5])

    return run


def _member_rows(length: int):
    """Anchors with the text around them. What a batch holds twice is repeated for sure and goes on once."""

    def run(batches):
        for batch in batches:
            rows, seen = [], {}
            for doc, body, found in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "body", "found"))):
                for x in found:
                    at, low, high = x["at"], x["low"], x["high"]
                    around = body[at - high : at - low + length]
                    key = (low, high, around)
                    if key not in seen:
                        seen[key] = (doc, doc, at, low, high, None)
                        rows.append((x["near"], doc, at, low, high, around))
                        continue
                    if seen[key]:
                        rows.append(seen[key])
                        seen[key] = None
                    rows.append((doc, doc, at, low, high, None))
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int64()] * 3 + [pa.int32()] * 2 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], MEMBERS)

    return run


def repeated_starts(at: np.ndarray, low: np.ndarray, high: np.ndarray, around: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Per anchor the smallest and largest distance to the start of a repeated string (0 and -1: none).

    ``around`` is the text from the first string's start to the last string's end.
    """
    margin = _margin(length)
    right = [s[h:].ljust(length - margin, b"\0") for s, h in zip(around, high.tolist())]
    left = [s[:h][::-1].ljust(length - margin, b"\0") for s, h in zip(around, high.tolist())]
    (r_order, r_common), (l_order, l_common) = sorted_strings(right), sorted_strings(left)
    least, most = np.zeros(len(at), dtype=np.int64), np.full(len(at), -1, dtype=np.int64)
    r_class, l_class = np.empty(len(at), dtype=np.int64), np.empty(len(at), dtype=np.int64)
    for distance in range(int(low.min()), int(high.max()) + 1):
        r_class[r_order] = np.cumsum(r_common < length - distance)
        l_class[l_order] = np.cumsum(l_common < distance)
        active = np.flatnonzero((low <= distance) & (distance <= high))
        key = r_class[active] * (len(at) + 1) + l_class[active]
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        twice = active[order[np.r_[same, False] | np.r_[False, same]]]
        least[twice] = np.where(most[twice] < 0, distance, least[twice])
        most[twice] = distance
    return least, most


def _covered_rows(length: int):
    """Covered stretches (``doc_id``, ``start``, ``stop``) from anchors that arrive ordered by surroundings."""

    def solve(rows: list[tuple]):
        doc, at, low, high = (np.array(c, dtype=np.int64) for c in list(zip(*rows))[:4])
        least, most = repeated_starts(at, low, high, [r[4] for r in rows], length)
        hit = most >= 0
        return doc[hit], at[hit] - most[hit], at[hit] - least[hit] + length

    def run(batches):
        held, size, group = [], 0, None
        for batch in batches:
            found = []
            near, *rest = (batch.column(c).to_pylist() for c in MEMBERS)
            sure = [(d, a - h, a - lo + length) for d, a, lo, h, around in zip(*rest) if around is None]
            if sure:
                found.append(tuple(np.array(c, dtype=np.int64) for c in zip(*sure)))
            for key, *row in zip(near, *rest):
                if row[4] is None:
                    continue
                if key != group and size > SORTED_BYTES:
                    found.append(solve(held))
                    held, size = [], 0
                group = key
                held.append(row)
                size += len(row[4])
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["doc_id", "start", "stop"])
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in solve(held)], ["doc_id", "start", "stop"])

    return run


def _string_rows(length: int):
    """A digest of every string around an anchor, for surroundings that are too frequent to be sorted in one task."""

    def run(batches):
        for batch in batches:
            for doc, at, low, high, around in zip(*(batch.column(c).to_pylist() for c in MEMBERS[1:])):
                n = high - low + 1
                digests = [hashlib.blake2b(around[i : i + length], digest_size=16).digest() for i in range(n)] if around else [None] * n
                starts = pa.array(range(at - high, at - low + 1), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array([doc] * n, pa.int64()), starts], ["string", "doc_id", "start"])

    return run


def _spans(stretches: list[dict]) -> list[tuple[int, int]]:
    spans: list[list[int]] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in stretches):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], stop)
        else:
            spans.append([start, stop])
    return spans


def _cut_rows(batches):
    kinds = [pa.int64()] * 4 + [pa.binary()]
    for batch in batches:
        rows = []
        for doc, body, stretches in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "body", "stretches"))):
            spans = _spans(stretches or [])
            edges = [0, *(e for s in spans for e in s), len(body)]
            kept = b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((doc, len(body), len(body) - len(kept), len(spans), kept))
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def repeated_stretches(docs: DataFrame, length: int = 400, frequent: int = FREQUENT) -> DataFrame:
    """``doc_id``, ``start`` and ``stop`` (bytes) of stretches that together cover all repeated strings."""
    texts = text_bytes(docs)
    rows = written(texts.select("doc_id", F.length("body").cast("long").alias("n_bytes"), F.sha2("body", 256).alias("digest")), "texts")
    groups = rows.where(F.col("n_bytes") >= length).groupBy("digest").agg(F.min("doc_id").alias("one"), F.count("*").alias("copies"))
    rows = written(rows.join(groups, "digest").select("doc_id", "n_bytes", "one", "copies"), "text-groups")
    whole = rows.where("copies > 1").select("doc_id", F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("stop"))

    places = written(texts.mapInArrow(_anchor_rows(length), MEMBER_SCHEMA.rpartition(",")[0]), "anchors")
    within = places.where("near is null").select("doc_id", F.col("at").alias("start"), (F.col("at") + F.col("high")).alias("stop"))
    places = places.where("near is not null")
    shared = places.groupBy("near").agg(F.count("*").alias("n")).where("n > 1")
    single = rows.where("doc_id = one").select("doc_id").distinct()
    places = places.join(shared, "near").join(single, "doc_id").withColumn("often", F.col("n") > frequent)
    split = places.groupBy("doc_id", "often").agg(F.collect_list(F.struct("near", "at", "low", "high")).alias("found"))
    split = written(split, "shared-anchors")

    def members(often: bool) -> DataFrame:
        chosen = split.where(F.col("often") == often).select("doc_id", "found")
        return texts.join(chosen, "doc_id").select("doc_id", "body", "found").mapInArrow(_member_rows(length), MEMBER_SCHEMA)

    near = members(False).repartition("near").sortWithinPartitions("near")
    found = near.mapInArrow(_covered_rows(length), "doc_id long, start long, stop long").union(whole).union(within)
    if not split.where("often").isEmpty():
        strings = written(members(True).mapInArrow(_string_rows(length), "string binary, doc_id long, start long"), "strings")
        twice = strings.where("string is not null").groupBy("string").count().where("count > 1")
        again = strings.join(twice, "string", "left_semi").union(strings.where("string is null"))
        found = found.union(again.select("doc_id", "start", F.col("start") + length))
    return found


def without_repeats(docs: DataFrame, length: int = 400, frequent: int = FREQUENT) -> DataFrame:
    """Per document ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, what is left of its text as bytes.

    Every byte goes that a string of ``length`` bytes covers which also starts elsewhere in the
    given texts; the copies that make a string a repeat go as well. Null texts are empty, and texts shorter
    than ``length`` stay whole. Repeated rows are copies of each other. doc_id must be set, and
    different texts need different ones.
    """
    found = written(repeated_stretches(docs, length, frequent), "stretches")
    found = found.groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("stretches"))
    cut = text_bytes(docs).join(found, "doc_id", "left").select("doc_id", "body", "stretches")
    return cut.mapInArrow(_cut_rows, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
