"""Benchmark items in training text, with a few edits allowed.

An item may occur with up to k edits. Cut it into k + 1 pieces, and at least one piece occurs
unchanged: k edits can't touch them all. One automaton finds all pieces of all items in a single
read of each text. A hit is then checked in growing neighbourhoods. Of two neighbouring
runs of pieces, one has fewer edits than pieces, so a hit whose run has more is given up
early, and few reach the last check of the whole item. Edits are counted with bit-parallel dynamic
programming, one column of the distance table in a few operations on whole numbers.
"""

from __future__ import annotations

import re
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_CHARS = 4_000_000  # benchmark text that is searched for at once
SPACE = re.compile(r"\s+")


def normalised(text: str) -> str:
    """Lower case, with single spaces."""
    return SPACE.sub(" ", text).strip().lower()


def least_distance(pattern: str, text: str) -> tuple[int, int]:
    """The fewest edits that turn ``pattern`` into a part of ``text``, and where that part ends."""
    places: dict[str, int] = {}
    for i, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, len(pattern) - 1
    up, down, score = full, 0, len(pattern)
    best, end = score, 0
    for j, c in enumerate(text, 1):
        match = places.get(c, 0)
        vertical = match | down
        diagonal = (((match & up) + up) ^ up) | match
        right_up, right_down = down | ~(diagonal | up) & full, up & diagonal
        score += (right_up >> top & 1) - (right_down >> top & 1)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up, down = right_down | ~(vertical | right_up) & full, right_up & vertical
        if score < best:
            best, end = score, j
    return best, end


class Searcher:
    """Finds items within their error budget."""

    def __init__(self, items: list[tuple[int, str]], edits_percent: int):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        self.items = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            text = normalised(text or "")
            if not text:
                continue
            n = len(text) * edits_percent // 100 + 1
            cuts = [len(text) * i // n for i in range(n + 1)]
            for piece in range(n):
                pieces.setdefault(text[cuts[piece] : cuts[piece + 1]], []).append((len(self.items), piece))
            self.items.append((item_id, text, cuts))
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        if pieces:
            self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, tuple[int, int, int]]:
        """Per item in ``text``: edits, start and stop of its best match in the normalised text."""
        text, found, done = normalised(text), {}, {}
        if not self.items or not text:
            return {}
        for end, (size, places) in self.automaton.iter(text):
            for number, piece in places:
                item_id, item, cuts = self.items[number]
                start = end + 1 - size - cuts[piece]  # where the item would start without edits
                budget = len(cuts) - 2
                if any(abs(start - s) <= budget for s in done.get(number, ())):
                    continue
                match = self._grown(text, item, cuts, piece, start)
                if match:
                    done.setdefault(number, []).append(start)
                    if item_id not in found or match < found[item_id]:
                        found[item_id] = match
        return found

    @staticmethod
    def _grown(text: str, item: str, cuts: list[int], piece: int, start: int) -> tuple[int, int, int] | None:
        runs, low, high = [], 0, len(cuts) - 1
        while high - low > 1:
            runs.append((low, high))
            middle = (low + high + 1) // 2
            low, high = (low, middle) if piece < middle else (middle, high)
        edits, stop = 0, len(item)
        for low, high in reversed(runs):
            budget = high - low - 1
            begin = max(0, start + cuts[low] - budget)
            edits, stop = least_distance(item[cuts[low] : cuts[high]], text[begin : start + cuts[high] + budget])
            if edits > budget:
                return None
            stop += begin
        if not runs:
            stop = start + len(item)
        return edits, max(0, stop - len(item)), stop


def _searches(benchmark: DataFrame):
    """The benchmark as broadcast blocks of bounded size."""
    items = benchmark.where("text is not null").select("item_id", "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_CHARS + 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield benchmark.sparkSession.sparkContext.broadcast([tuple(r) for r in part])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, edits_percent: int = 10) -> DataFrame:
    """``doc_id``, ``item_id``, ``edits``, ``start`` and ``stop`` of every benchmark item in every whole text.

    An item matches with up to ``edits_percent`` edits per 100 characters. Case and the kind and number of white
    space don't count; ``start`` (estimated from the end) and ``stop`` are characters of the text so
    normalised. Each document and item gives its best match. Null and empty texts and items match nothing.
    The benchmark is searched for in blocks of bounded size, one read of the documents each.
    """

    def search(shared) -> DataFrame:
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]

        def run(batches):
            searcher = Searcher(shared.value, edits_percent)
            for batch in batches:
                texts = zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")))
                rows = [(doc, item, *match) for doc, text in texts for item, match in searcher.find(text).items()]
                columns = list(zip(*rows)) or [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "item_id", "edits", "start", "stop"])

        return texts.mapInArrow(run, "doc_id long, item_id long, edits int, start long, stop long")

    texts = docs.where("text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return reduce(DataFrame.union, map(search, _searches(benchmark)))


def without_matches(docs: DataFrame, benchmark: DataFrame, edits_percent: int = 10) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item matches, with all their columns."""

    def search(docs: DataFrame, shared) -> DataFrame:
        def run(batches):
            searcher = Searcher(shared.value, edits_percent)
            for batch in batches:
                clean = [not searcher.find(t.as_py() or "") for t in batch.column("text")]
                yield batch.filter(pa.array(clean, pa.bool_()))

        return docs.mapInArrow(run, docs.schema)

    return reduce(search, _searches(benchmark), docs)
