"""Shards of near-equal size by histogram sort.

Documents are ordered by a key, and the shard boundaries are found by counting:
each round sums up the bytes below a set of candidate keys over all partitions,
then closes in on the candidates around each wanted boundary, until the bytes
below it are within tolerance. Only then do the texts move, once.

Copies of a text stay in one shard unless they are too large for one. The key starts with a hash of the
text, and boundaries lie between texts. Texts whose copies take over a hundredth of a shard, at most a hundred
for each shard, would put such boundaries off, so they get their shards first, the largest ones where most
room is left; boundaries then share out the rest.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonalyst.llm.rows import unused, written

ROW_BYTES = 16  # of a document besides its text
ID_BITS = 24  # of the key that come from doc_id
TEXT = 1 << ID_BITS  # keys that one text can have
PROBES = 16  # cells that a boundary's interval is cut into in each round
HEAVY = 100  # a text takes over a HEAVYth of a shard
STRIPE_BYTES = 256 << 20  # a shard is ordered and written in parts of about this size


def _cells(entries: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and rows below each probe; what comes to the driver is two numbers per probe."""

    def run(batches):
        total = np.zeros((2, len(probes) + 1), dtype=np.int64)
        for batch in batches:
            cell = np.searchsorted(probes, batch.column("key").to_numpy(), side="right")
            total[0] += np.bincount(cell, weights=batch.column("size").to_numpy(), minlength=len(probes) + 1).astype(np.int64)
            total[1] += np.bincount(cell, minlength=len(probes) + 1)
        at = np.flatnonzero(total[1])
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[0][at]), pa.array(total[1][at])], ["cell", "size", "n"])

    sums = entries.select("key", "size").mapInArrow(run, "cell long, size long, n long").groupBy("cell").agg(F.sum("size"), F.sum("n"))
    size, n = np.zeros((2, len(probes) + 1), dtype=np.int64)
    for cell, s, c in sums.collect():
        size[cell], n[cell] = s, c
    return np.cumsum(size)[:-1], np.cumsum(n)[:-1]


def _probes(low: int, high: int) -> set[int]:
    """Keys that cut the interval into equal cells; between texts, as long as it holds several."""
    found = {low + (high - low) * j // PROBES for j in range(1, PROBES)}
    return {p // TEXT * TEXT for p in found} - {low} if high - low > TEXT else found


def boundaries(entries: DataFrame, wanted: np.ndarray, whole: float, tolerance: float) -> list[int]:
    """Keys below which ``entries`` (``key``, ``size``) have the ``wanted`` bytes each.

    They miss them by at most ``tolerance`` bytes, or by as little as texts and their copies allow. Only texts
    whose copies have more than ``whole`` bytes are cut, between documents.
    """
    low, high = np.full(len(wanted), -(2**63), dtype=object), np.full(len(wanted), 2**63 - 1, dtype=object)
    below = {-(2**63): (0, 0)}
    found: dict[int, int] = {}
    while len(found) < len(wanted):
        open_ = [i for i in range(len(wanted)) if i not in found]
        probes = sorted(set().union(*(_probes(low[i], high[i]) | {high[i]} for i in open_)))
        sizes, rows = _cells(entries, np.array(probes, dtype=np.int64))
        below |= {p: (int(s), int(n)) for p, s, n in zip(probes, sizes, rows)}
        for i in open_:
            near = [low[i], *(p for p in probes if low[i] < p <= high[i])]
            best = min(near, key=lambda p: abs(below[p][0] - wanted[i]))
            low[i] = max(p for p in near if below[p][0] <= wanted[i])
            high[i] = min((p for p in near if below[p][0] > wanted[i]), default=high[i])
            size, n = (b - a for a, b in zip(below[low[i]], below[high[i]]))
            one_text = high[i] - low[i] == TEXT and low[i] % TEXT == 0
            settled = n <= 1 or high[i] - low[i] <= 1 or (one_text and size <= whole)
            if abs(below[best][0] - wanted[i]) <= tolerance or settled:
                found[i] = best
    return [found[i] for i in range(len(wanted))]


def _placed(heavy: list[tuple[int, int]], shards: int, room: float) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Shards of texts (``text``, ``size``) that fit into one, the largest first, and the room that they leave."""
    free, placed = np.full(shards, room), []
    for text, size in sorted(heavy, key=lambda t: (-t[1], t[0])):
        if size <= room:
            shard = int(free.argmax())
            free[shard] -= size
            placed.append((text, shard))
    return placed, free.clip(0)


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write all rows of ``docs`` to ``path``, in folders ``shard=0`` to ``shard=<shards - 1>``.

    Sizes (bytes of text plus 16 a row) are near equal. ``slot`` counts the rows of a shard from 0
    without gaps. A null text has no bytes; repeated rows are rows like others; an
    empty table writes nothing but the schema. Columns named ``shard``, ``slot`` or ``size`` are replaced.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    text_bits = F.shiftleft(F.shiftright(F.xxhash64(F.coalesce("text", F.lit(""))), ID_BITS), ID_BITS)
    key = text_bits.bitwiseOR(F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - ID_BITS))
    entries = written(docs.select(size.alias("size"), key.alias("key"), F.hash("doc_id").alias("spot")), "shard-keys")
    total = entries.agg(F.sum("size")).first()[0] or 0
    room = total / shards

    def text(k: Column) -> Column:
        return F.shiftright(k, ID_BITS)

    texts = entries.groupBy(text(F.col("key")).alias("text")).agg(F.sum("size").alias("size"))
    heavy = texts.where(F.col("size") * HEAVY > room).collect()  # at most HEAVY x shards rows
    placed, free = _placed([tuple(r) for r in heavy], shards, room)
    own, spot, at = (unused(docs, c) for c in ("own_shard", "own_stripe", "own_key"))
    fixed = F.broadcast(spark.createDataFrame(placed, f"{at} long, {own} int"))
    keyed = entries.withColumn(at, text(F.col("key"))).join(fixed, at, "left")
    rest = total - sum(r["size"] for r in heavy if r["size"] <= room)
    wanted = np.cumsum(free)[:-1] * (rest / max(free.sum(), 1.0))
    cuts = boundaries(keyed.where(F.col(own).isNull()), wanted, room, room / 1000) if rest else [0] * (shards - 1)
    cuts = F.array(*(F.lit(b).cast("long") for b in cuts)).cast("array<long>")
    stripes = max(8, math.ceil(room / STRIPE_BYTES))

    def shard(k: Column) -> Column:
        return F.coalesce(F.col(own), F.size(F.filter(cuts, lambda b: b <= k)))

    counts = keyed.groupBy(shard(F.col("key")).alias("shard"), F.pmod("spot", F.lit(stripes)).alias(spot)).count()
    earlier = Window.partitionBy("shard").orderBy(spot).rowsBetween(Window.unboundedPreceding, -1)
    before = unused(docs, "own_before")
    starts = counts.select("shard", spot, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(before))

    found = docs.drop("shard", "slot", "size").withColumns({"size": size, at: text(key)}).join(fixed, at, "left")
    found = found.withColumns({"shard": shard(key), spot: F.pmod(F.hash("doc_id"), F.lit(stripes)), at: key})
    nth = F.row_number().over(Window.partitionBy("shard", spot).orderBy(at, "doc_id"))
    found = found.withColumn("slot", nth).join(starts, ["shard", spot])
    found = found.withColumn("slot", (F.col(before) + F.col("slot") - 1).cast("long")).drop(at, own, spot, before)
    found.write.option("compression", "zstd").partitionBy("shard").parquet(path)


def shard_rows(docs: DataFrame) -> DataFrame:
    """Size, text checksum and place of every document in written shards."""
    return docs.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce(F.col("text").cast("binary"), F.lit(b""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
