"""Passages in which the same words come again and again in turn, found and cut to one turn.

A run is a stretch of words with a period: each word equals the one a period before it. The first
period of a run, read from the right place, is a Lyndon word: smaller than all its own endings, by one order of
the words or by the opposite one. So all runs follow from the longest Lyndon words that start at each
word, under both orders: three equal ones in a row are the roots of a run, and comparing words
forwards and backwards from there gives its ends.

The Lyndon words come from the first phase of Baier's suffix sorting, which needs no sorted
suffixes. Suffixes are grouped by their first word. From the largest group down, every
suffix of a group lengthens the Lyndon word of the nearest suffix before it that is in a smaller group, and the
lengthened ones move to a new group just above their old one.

Most texts have no runs at all. Sequences of five words show where one may be: in a run they
recur at short distance for a long stretch. Only such stretches are grouped, and none that holds a
run of four periods is left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from zonalyst.llm.fragments import slices
from zonalyst.llm.rows import text_bytes
from zonalyst.llm.shingles import IS_SPACE, mix

GRAM = 5  # words
LEAST_PERIODS = 4
LEAST_WORDS = 6


def lyndon_lengths(words: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each position of ``words`` (numbers in their order)."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    edges = np.flatnonzero(np.diff(words[order], prepend=words[order[0]] - 1))
    # Groups from the smallest (1) up; group 0 is below all. `above` and `below` link them in their order.
    members = [[], *(part.tolist() for part in np.split(order, edges[1:]))]
    last = len(members) - 1
    below, above = list(range(-1, last)), [*range(1, last + 1), 0]
    group = np.zeros(n + 2, dtype=np.int64)
    group[order + 1] = np.repeat(np.arange(1, last + 1), np.diff(edges, append=n))
    group = group.tolist()
    # Positions that aren't done yet, shifted by one; 0 and n + 1 are the ends.
    left, right = list(range(-1, n + 1)), list(range(1, n + 3))
    length = [1] * (n + 2)
    now = last
    while now:
        own = sorted(i for i in members[now] if group[i + 1] == now)
        if own:
            step = length[own[0] + 1]
            times: dict[int, int] = {}
            for i in own:
                i += 1
                before, after = left[i], right[i]
                right[before], left[after] = after, before
                if before:
                    times[before] = times.get(before, 0) + 1
            moved: dict[tuple[int, int], list[int]] = {}
            for i, k in times.items():
                length[i] += k * step
                moved.setdefault((group[i], k), []).append(i - 1)
            for old, k in sorted(moved, reverse=True):  # more repeats are larger: each new group goes right above the old one
                new, higher = len(members), above[old]
                members.append(moved[old, k])
                below.append(old)
                above.append(higher)
                above[old] = below[higher] = new
                for i in members[new]:
                    group[i + 1] = new
        now = below[now]
    return np.array(length[1:-1], dtype=np.int64)


def common(words: np.ndarray, a: int, b: int, way: int) -> int:
    """How many words are equal from positions ``a`` < ``b`` on, forwards (``way`` 1) or backwards (-1)."""
    found, size = 0, 32
    most = len(words) - b if way > 0 else a + 1
    while found < most:
        size = min(2 * size, most - found)
        if way > 0:
            same = words[a + found : a + found + size] == words[b + found : b + found + size]
        else:
            same = words[a - found - size + 1 : a - found + 1][::-1] == words[b - found - size + 1 : b - found + 1][::-1]
        if not same.all():
            return found + int(same.argmin())
        found += size
    return found


def find_runs(words: np.ndarray, start: int = 0, stop: int | None = None) -> set[tuple[int, int, int]]:
    """(start, length, period) of the runs in ``words`` whose roots lie between ``start`` and ``stop``."""
    part = words[start:stop]
    found: set[tuple[int, int, int]] = set()
    if len(part) < LEAST_WORDS:
        return found
    for ranks in (part, -part):
        period = lyndon_lengths(ranks)
        at = np.arange(len(part))
        second = np.minimum(at + period, len(part) - 1)
        third = np.minimum(second + period, len(part) - 1)
        roots = (period[second] == period) & (period[third] == period) & (at + 3 * period <= len(part))
        done: dict[int, int] = {}  # per period the end of the last run: later roots of that run are skipped
        for i in np.flatnonzero(roots).tolist():
            p = int(period[i])
            if start + i + p <= done.get(p, 0):
                continue
            i += start
            first = i - common(words, i - 1, i + p - 1, -1)
            end = i + p + common(words, i, i + p, 1)
            done[p] = end
            if end - first >= max(LEAST_WORDS, LEAST_PERIODS * p):
                found.add((first, end - first, p))
    return found


def stretches(words: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of the stretches of ``words`` that may hold runs; ``document`` numbers each word's document.

    A run of period q and at least four periods has at least 3q - 4 five-word sequences in a row that come
    again at most q words later.
    """
    n = len(words) - GRAM + 1
    if n < 2:
        return np.zeros((2, 0), dtype=np.int64)
    gram = document[:n].astype(np.uint64)
    for k in range(GRAM):
        gram = mix(gram * np.uint64(3) + words[k : k + n].astype(np.uint64))
    order = np.argsort(gram, kind="stable")
    again = np.flatnonzero(gram[order[1:]] == gram[order[:-1]])
    distance = np.zeros(n, dtype=np.int64)
    distance[order[again]] = order[again + 1] - order[again]
    distance[document[:n] != document[GRAM - 1 :]] = 0
    edges = np.flatnonzero(np.diff(distance > 0, prepend=False, append=False))
    starts, stops = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros((2, 0), dtype=np.int64)
    nearest = np.minimum.reduceat(np.where(distance > 0, distance, len(words)), starts)
    longest = (stops - starts + 4) // 3
    near = nearest <= longest
    return starts[near], (stops + longest + GRAM)[near]


def _columns(texts: list[bytes]) -> tuple[pa.Array, pa.Array]:
    """Runs and collapsed text of each text."""
    body = np.frombuffer(b" ".join([b"", *texts, b""]), dtype=np.uint8)
    space = IS_SPACE[body]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, stops = edges[::2], edges[1::2]
    ends = np.cumsum([len(t) + 1 for t in texts]) + 1  # where the next text starts
    upto = np.searchsorted(starts, ends)
    sizes = np.diff(upto, prepend=0)
    letters = pa.py_buffer(body[~space])
    offsets = pa.py_buffer(np.concatenate([[0], np.cumsum(stops - starts)]).astype(np.int64))
    spelled = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, offsets, letters])
    words = spelled.dictionary_encode().indices.to_numpy().astype(np.int64)
    found: list[set] = [set() for _ in texts]
    for start, stop in zip(*(x.tolist() for x in stretches(words, np.repeat(np.arange(len(texts)), sizes)))):
        doc = int(np.searchsorted(upto, start, side="right"))
        first = int(upto[doc] - sizes[doc])
        found[doc] |= find_runs(words[first : upto[doc]], start - first, min(stop, int(upto[doc])) - first)
    # Each kept word and one character after it stay, as a space.
    kept = ~space
    kept[1:] |= ~space[:-1]
    for doc, runs in enumerate(found):
        for start, length, period in runs:
            at = int(upto[doc] - sizes[doc]) + start
            kept[starts[at + period] : stops[at + length - 1] + 1] = False
    left = np.concatenate([[0], np.cumsum(kept)])
    out = body[kept]
    out[IS_SPACE[out]] = ord(" ")
    joined, edge = out.tobytes(), [0, *left[ends].tolist()]
    collapsed = [joined[a : max(a, b - 1)] for a, b in zip(edge, edge[1:])]
    rows = [[{"start": s, "length": n, "period": p} for s, n, p in sorted(r, key=lambda r: (r[0], r[2]))] for r in found]
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    return pa.array(rows, kind), pa.array(collapsed, pa.binary()).cast(pa.string(), safe=False)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id``, the ``runs`` of its words and the text ``collapsed`` to one period of each.

    Words are what ASCII white space separates, numbered from 0. ``runs`` lists start, length and period, by start
    and then period, of every stretch with that smallest period that has at least four periods and six words and can't be
    extended. In ``collapsed`` only the first period of each run is left, and single spaces join the words. Null
    and empty texts have no runs; each row is read on its own.
    """

    def run(batches):
        for whole in batches:
            for batch in slices(whole):
                runs, collapsed = _columns(batch.column("body").to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), runs, collapsed], ["doc_id", "runs", "collapsed"])

    schema = "doc_id long, runs array<struct<start long, length long, period long>>, collapsed string"
    return text_bytes(docs).mapInArrow(run, schema)
