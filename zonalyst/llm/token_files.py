"""Token-id files compressed with Re-Pair grammars.

Documents are ordered by doc_id and encoded; every document ends with an end
id. Runs of whole documents form blocks, and each block is compressed on its
own: frequent pairs of neighbouring symbols are replaced by new symbols
(nonterminals), again and again, until no pair is frequent. No pair crosses the
end of a document, so every document is a run of whole symbols.

A file set is a Parquet table with one row per block, readable from any storage
that Spark reads:

=================  ==========================================================
``shard, block``   order of the blocks: all of shard 0, then shard 1, ...
``doc_ids``        int64 per document
``id_ends``        int64 per document: ids up to and with its end, in the block
``symbol_ends``    int64 per document: symbols up to and with its end
``first_symbol``   the smallest nonterminal; smaller symbols are token ids
``rules``          two int32 per nonterminal: the symbols that it stands for
``lengths``        int32 per nonterminal: how many ids it expands to
``levels``         int32 per pass: the first nonterminal that the pass made
``symbols``        int32 per symbol, stored as four byte planes
=================  ==========================================================

``lengths`` tell where an id lies without expanding what is before it, so one
document, or a slice of it, is decoded alone.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonalyst.llm.fragments import ship_tokenizer, shipped_encoder, slices
from zonalyst.llm.rows import text_bytes, written

END_ID = 0
BLOCK_IDS = 1 << 20  # ids per block; a longer document is a block of its own
PASS_PAIRS = 1 << 14  # pairs replaced in one pass
SLOT_BITS = 18  # pairs are counted in so many places
SCHEMA = (
    "shard int, block int, doc_ids binary, id_ends binary, symbol_ends binary, first_symbol int, "
    "rules binary, lengths binary, levels binary, symbols binary"
)


def compress(ids: np.ndarray, ends: np.ndarray, least: int = 24, least_gain: float = 0.02):
    """Replace frequent pairs until they are rarer than ``least`` or a pass would save too little.

    ``ends`` holds the end of each document. Returns symbols, rules (n x 2),
    expansion lengths, pass starts, the first nonterminal and the symbol ends.
    """
    symbols = ids.astype(np.int32)
    last = np.zeros(len(symbols), dtype=bool)
    last[ends - 1] = True
    first = int(symbols.max(initial=0)) + 1
    rules, lengths, levels = [np.zeros((0, 2), np.int32)], np.ones(first, dtype=np.int64), []
    while len(symbols) > 1:
        mixed = symbols.view(np.uint32)
        slot = (mixed[:-1] * np.uint32(0x9E3779B1) + mixed[1:] * np.uint32(0x85EBCA77)) >> np.uint32(32 - SLOT_BITS)
        counts = np.bincount(slot, minlength=1 << SLOT_BITS)
        frequent = np.flatnonzero(counts >= least)
        frequent = frequent[np.argsort(-counts[frequent], kind="stable")[:PASS_PAIRS]]
        if counts[frequent].sum() < max(least, 3 * least_gain * len(symbols)):
            break  # matches overlap and share slots, so about a third of them would be replaced
        # One pair per slot: whichever stands there last. Rarer pairs that share a slot wait for a later pass.
        wanted = np.zeros(1 << SLOT_BITS, dtype=bool)
        wanted[frequent] = True
        at = np.flatnonzero(wanted[slot])
        at = at[~last[at]]
        own, left, right = slot[at], symbols[at], symbols[at + 1]
        chosen = np.zeros((2, 1 << SLOT_BITS), dtype=np.int32)
        chosen[0, own], chosen[1, own] = left, right
        same = (chosen[0, own] == left) & (chosen[1, own] == right)
        at, own = at[same], own[same]
        # Of overlapping matches every second one is replaced.
        fresh = np.ones(len(at), dtype=bool)
        fresh[1:] = np.diff(at) != 1
        odd = (at - np.maximum.accumulate(np.where(fresh, at, 0))) & 1 == 1
        at, own = at[~odd], own[~odd]
        if len(at) < max(least, least_gain * len(symbols)):
            break
        number = np.zeros(1 << SLOT_BITS, dtype=np.int32)
        number[own] = 1
        used = np.flatnonzero(number)
        number[used] = len(lengths) + np.arange(len(used))
        levels.append(len(lengths))
        rules.append(chosen[:, used].T)
        lengths = np.concatenate([lengths, lengths[chosen[0, used]] + lengths[chosen[1, used]]])
        symbols[at] = number[own]
        last[at] = last[at + 1]
        kept = np.ones(len(symbols), dtype=bool)
        kept[at + 1] = False
        symbols, last = symbols[kept], last[kept]
    return symbols, np.concatenate(rules), lengths[first:], levels, first, np.flatnonzero(last) + 1


def expand(symbols: np.ndarray, rules: np.ndarray, levels, first: int) -> np.ndarray:
    """The ids that ``symbols`` stand for; the passes are undone from the last to the first."""
    for level in reversed(levels):
        made = np.flatnonzero(symbols >= level)
        pairs = rules[symbols[made] - first]
        sizes = np.ones(len(symbols), dtype=np.int8)
        sizes[made] = 2
        symbols = np.repeat(symbols, sizes)
        made += np.arange(len(made))
        symbols[made], symbols[made + 1] = pairs[:, 0], pairs[:, 1]
    return symbols


class Block:
    """One block as read from a file set."""

    def __init__(self, row: dict):
        planes = np.frombuffer(row["symbols"], dtype=np.uint8).reshape(4, -1)
        self.symbols = np.ascontiguousarray(planes.T).view("<i4").ravel()
        self.rules = np.frombuffer(row["rules"], dtype="<i4").reshape(-1, 2)
        self.lengths = np.frombuffer(row["lengths"], dtype="<i4").astype(np.int64)
        self.levels = np.frombuffer(row["levels"], dtype="<i4").tolist()
        self.first = row["first_symbol"]
        self.doc_ids, self.id_ends, self.symbol_ends = (np.frombuffer(row[k], dtype="<i8") for k in ("doc_ids", "id_ends", "symbol_ends"))

    def ids(self) -> np.ndarray:
        """All ids of the block."""
        return expand(self.symbols, self.rules, self.levels, self.first)

    def document(self, number: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the block's document ``number``, expanding only symbols that hold them."""
        low, high = (self.symbol_ends[number - 1] if number else 0), self.symbol_ends[number]
        symbols = self.symbols[low:high]
        sizes = np.ones(len(symbols), dtype=np.int64)
        made = symbols >= self.first
        sizes[made] = self.lengths[symbols[made] - self.first]
        ends = np.cumsum(sizes)
        stop = int(ends[-1]) if stop is None else min(stop, int(ends[-1]))
        if start >= stop:
            return np.zeros(0, dtype=np.int32)
        a, b = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
        skipped = int(ends[a - 1]) if a else 0
        return expand(symbols[a:b], self.rules, self.levels, self.first)[start - skipped : stop - skipped]


def _block_row(shard: int, number: int, doc_ids: list, parts: list[np.ndarray]) -> dict:
    ends = np.cumsum([len(p) for p in parts])
    symbols, rules, lengths, levels, first, symbol_ends = compress(np.concatenate(parts), ends)
    return {
        "shard": shard,
        "block": number,
        "doc_ids": np.array(doc_ids, dtype="<i8").tobytes(),
        "id_ends": ends.astype("<i8").tobytes(),
        "symbol_ends": symbol_ends.astype("<i8").tobytes(),
        "first_symbol": first,
        "rules": rules.astype("<i4").tobytes(),
        "lengths": lengths.astype("<i4").tobytes(),
        "levels": np.array(levels, dtype="<i4").tobytes(),
        "symbols": np.ascontiguousarray(symbols.astype("<i4").view(np.uint8).reshape(-1, 4).T).tobytes(),
    }


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Encode all documents in ascending doc_id order and write their blocks to ``path``.

    A null or empty text is only its end id. Rows that repeat a doc_id are
    written next to each other. Rows without doc_id are left out, as nothing
    could find them again. An empty table writes a file set without blocks.
    """
    name = ship_tokenizer(docs, tokenizer_file)
    end = np.array([END_ID], dtype="<u4").tobytes()

    def run(batches):
        encoder, shard = shipped_encoder(name), TaskContext.get().partitionId()
        number, held, doc_ids, parts = 0, 0, [], []

        def flush():
            return pa.RecordBatch.from_pylist([_block_row(shard, number, doc_ids, parts)], schema=arrow)

        for whole in batches:
            for batch in slices(whole):
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("body").to_pylist())):
                    ids = np.frombuffer(ids + end, dtype="<u4")
                    if parts and held + len(ids) > BLOCK_IDS:
                        yield flush()
                        number, held, doc_ids, parts = number + 1, 0, [], []
                    doc_ids.append(doc_id)
                    parts.append(ids)
                    held += len(ids)
                encoder.forget_if_full()
        if parts:
            yield flush()

    kinds = {"int": pa.int32(), "binary": pa.binary()}
    arrow = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in SCHEMA.split(", ")])
    ordered = text_bytes(docs.where("doc_id is not null")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_files(blocks: DataFrame) -> DataFrame:
    """Per document of a file set: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``."""

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                ids = memoryview(block.ids().astype("<u4").tobytes())
                ends = block.id_ends
                starts = ends - np.diff(ends, prepend=0)
                crcs = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                n = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * n, pa.int32()), pa.array([row["block"]] * n, pa.int32()), pa.array(block.doc_ids), pa.array(starts), pa.array(ends - starts), pa.array(crcs, pa.int64())],
                    ["shard", "block", "doc_id", "in_block", "n_tokens", "ids_crc32"],
                )

    found = blocks.mapInArrow(run, "shard int, block int, doc_id long, in_block long, n_tokens long, ids_crc32 long")
    return _with_starts(written(found, "token-documents"))


def _with_starts(found: DataFrame) -> DataFrame:
    """Turn positions within blocks into positions within the whole file set."""
    blocks = found.groupBy("shard", "block").agg(F.sum("n_tokens").alias("n"))
    shards = blocks.groupBy("shard").agg(F.sum("n").alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shard_start"))
    blocks = blocks.select("shard", "block", F.coalesce(F.sum("n").over(within), F.lit(0)).alias("block_start"))
    starts = blocks.join(shards, "shard")
    return found.join(starts, ["shard", "block"]).select(
        "doc_id", (F.col("shard_start") + F.col("block_start") + F.col("in_block")).alias("start"), "n_tokens", "ids_crc32"
    )
