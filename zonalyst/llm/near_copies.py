"""Near copies by a blocked sparse product of the document by shingle incidence matrix.

Two documents are linked when the Jaccard similarity of their shingle sets reaches a
threshold. The overlaps of all documents are the product of the incidence matrix with its
transpose. Almost all of that product is zero or too small, so the matrix is first put into
blocks that can't have links between them:

* The sizes of two linked sets bound how many shingles they may differ in, say d.
  When the columns are dealt into more than d classes, at least one class is the same in both.
* Documents that agree in a whole class are therefore tied together, and the connected
  documents form a block. No link leaves a block.
* In a large corpus many unrelated documents agree in some class by chance, and would chain up to ever larger
  blocks. So two documents are tied only if bit sketches of their whole sets allow a link. Only where more than
  ``TOGETHER`` different sets agree in a class are they tied without that look.

Each block's product is then computed row by row from the posting lists of its columns; overlaps
below the bound that the two sizes set are discarded at once, and what remains are links. Pairs are never
written out. Sets that are equal take part once.

A block with too many shingles for one task is dealt into parts, which share a sample of its documents. The sample
links a large group of near copies across all parts at once, so only documents outside the largest group still have
to meet the others.

Shingles that stand in many documents (common lines and passages) say little. They are left out of
the classes, which keeps the bound, unless too little else is left of a document; then the less common of
them count, and at last all.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonalyst.llm.components import components
from zonalyst.llm.fragments import slices
from zonalyst.llm.rows import text_bytes, written
from zonalyst.llm.shingles import mix, shingle_sets

COMMON = (5000, 500)  # shingles in more than one of so many documents are common, or very common
PART_BYTES = 1 << 20  # text whose shingles are computed at once
HELD = 3_000_000  # numbers a task gathers before it sums them up
BLOCK_SHINGLES = 5_000_000  # of one block, which a task multiplies at once
SHIPPED = 4_000_000  # common shingles that every worker is sent at most
TOGETHER = 16  # sets that agree in a class and are compared in pairs


@lru_cache(maxsize=None)
def levels(size: int, percent: int) -> list[tuple[int, int, int]]:
    """The size levels in which a set of ``size`` shingles may have links: (level, classes, spare classes).

    Level k covers pairs whose larger set has between r^(k-1) and r^k shingles, r being the largest ratio of two
    linked sizes. The number of classes exceeds the largest difference of such a pair by more than the classes that
    chance leaves empty.
    """
    found = []
    ratio = min(1.5, 100 / min(percent, 95))
    level = max(0, math.ceil(math.log(size) / math.log(ratio)) - 1)
    while True:
        lower, upper = int(ratio ** (level - 1)), int(ratio**level) + 1
        if size * 100 < percent * lower:
            return found
        if size <= upper:
            differ = 2 * upper * (100 - percent) // (100 + percent)
            least = max(1.0, percent * lower / 100)
            classes = differ + 1
            while (empty := classes * math.exp(-least / classes)) and classes - differ - 1 < empty + 3 * math.sqrt(empty) and classes < 4 * differ + 8:
                classes += 1
            if differ:
                found.append((level, classes, classes - differ - 1))
        level += 1


def class_marks(choices: list[np.ndarray], percent: int) -> np.ndarray:
    """One number per level and class of a document; linked documents share at least one.

    ``choices`` holds the shingles without common ones, without very common ones, and all of them.
    """
    grams = choices[-1]
    marks = []
    for level, classes, spare in levels(len(grams), percent):
        for kind, part in enumerate(choices):
            of = (part >> np.uint64(20)) % np.uint64(classes)
            sums = np.zeros(classes, dtype=np.uint64)
            np.add.at(sums, of.astype(np.intp), mix(part))
            filled = np.flatnonzero(np.bincount(of.astype(np.intp), minlength=classes))
            tag = np.uint64((level * 4 + kind) * 1_000_003)
            marks.append(mix(sums[filled] + mix(filled.astype(np.uint64) + tag)))
            if classes - len(filled) <= spare:
                break
        else:
            marks.append(mix(np.array([level * 4 + 3], dtype=np.uint64)))  # hardly ever: one mark for all such documents
    return np.concatenate(marks) if marks else grams[:0]


def set_mark(grams: np.ndarray) -> np.uint64:
    """A number for a whole shingle set."""
    return mix(grams).sum(dtype=np.uint64)


def sketch(grams: np.ndarray) -> bytes:
    """For each of about as many bins as there are shingles, whether an odd number of them falls into it."""
    bins = 1 << max(6, (len(grams) - 1).bit_length())
    odd = np.bincount((grams & np.uint64(bins - 1)).astype(np.intp), minlength=bins) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def may_link(size1: int, sketch1: bytes, size2: int, sketch2: bytes, percent: int) -> bool:
    """False only if two sets differ in too many shingles to be linked: each bin that differs takes one at least."""
    short, long = sorted((sketch1, sketch2), key=len)
    bits, width = int.from_bytes(long, "little"), len(long) * 8
    while width > len(short) * 8:
        width //= 2
        bits = (bits >> width) ^ (bits & ((1 << width) - 1))
    differ = max((bits ^ int.from_bytes(short, "little")).bit_count(), abs(size1 - size2))
    return differ * (100 + percent) <= (size1 + size2) * (100 - percent)


def _set_rows(words: int):
    """Per document the size, a 128-bit mark and a sketch of its shingle set; also shingles common in this task's part."""

    def common(parts: list[np.ndarray]):
        grams, counts = np.unique(np.concatenate(parts), return_counts=True)
        often = counts >= max(3, len(parts) / COMMON[0])
        n = int(often.sum())
        none = pa.nulls(n, pa.int64())
        columns = [none, none, none, none, pa.nulls(n, pa.binary()), pa.array(grams[often].view(np.int64)), pa.array(counts[often])]
        return pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "n_shingles", "mark1", "mark2", "sketch", "gram", "n"]

    def run(batches):
        held, parts = 0, []
        for whole in batches:
            for batch in slices(whole, PART_BYTES):
                sets = shingle_sets(batch.column("body").to_pylist(), words)
                sums = np.array([(set_mark(s), mix(s ^ np.uint64(0x5DEECE66D)).sum()) for s in sets], dtype=np.uint64).view(np.int64)
                none = pa.nulls(len(sets), pa.int64())
                sizes = pa.array([len(s) for s in sets], pa.int64())
                sketches = pa.array([sketch(s) for s in sets], pa.binary())
                columns = [batch.column("doc_id"), sizes, pa.array(sums[:, 0]), pa.array(sums[:, 1]), sketches, none, none]
                yield pa.RecordBatch.from_arrays(columns, names)
                parts += sets
                held += sum(map(len, sets))
                if held > HELD:
                    yield common(parts)
                    held, parts = 0, []
        if parts:
            yield common(parts)

    return run


def _mark_rows(words: int, percent: int, frequent):
    """Class marks with the sets (by :func:`set_mark`) that have them.

    Of many sets with the same mark in a task only so many are listed that the mark counts as crowded; the others are
    tied to the first one right here.
    """

    def combined(marks: list[np.ndarray], owners: list[np.ndarray]):
        mark, owner = np.concatenate(marks), np.concatenate(owners)
        order = np.lexsort((owner, mark))
        mark, owner = mark[order], owner[order]
        new = np.r_[True, (mark[1:] != mark[:-1]) | (owner[1:] != owner[:-1])]
        mark, owner = mark[new], owner[new]
        first = np.flatnonzero(np.r_[True, mark[1:] != mark[:-1]])
        start = np.repeat(first, np.diff(np.r_[first, len(mark)]))
        listed = np.arange(len(mark)) - start <= TOGETHER
        ties = np.unique(np.column_stack([owner[~listed], owner[start[~listed]]]), axis=0)
        n = int(listed.sum())
        other = pa.array(np.r_[np.zeros(n, np.int64), ties[:, 1]], mask=np.arange(n + len(ties)) < n)
        every = np.r_[mark[listed].view(np.int64), mix(ties[:, 0].view(np.uint64)).view(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(every), pa.array(np.r_[owner[listed], ties[:, 0]]), other], ["mark", "a", "b"])

    def run(batches):
        common, very = frequent.value
        held, marks, owners = 0, [], []
        for whole in batches:
            for batch in slices(whole, PART_BYTES):
                for doc, grams in zip(batch.column("doc_id").to_pylist(), shingle_sets(batch.column("body").to_pylist(), words)):
                    if doc is None or not len(grams):
                        continue
                    choices = [grams] * 3
                    if len(common):
                        at = np.minimum(np.searchsorted(common, grams), len(common) - 1)
                        rare = common[at] != grams
                        if not rare.all():
                            choices = [grams[rare], grams[rare | ~very[at]], grams]
                    marks.append(class_marks(choices, percent))
                    owners.append(np.full(len(marks[-1]), set_mark(grams)).view(np.int64))
                    held += len(marks[-1])
                if held > HELD:
                    yield combined(marks, owners)
                    held, marks, owners = 0, [], []
        if held:
            yield combined(marks, owners)

    return run


def _ties(marks: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``sure`` from class marks: the pairs of sets that share a mark, or a chain of them if it is crowded."""
    order = Window.partitionBy("mark").orderBy("a")
    before, after = F.lag("a").over(order), F.lead("a").over(order)
    shared = marks.withColumns({"before": before, "after": after})
    # Almost every mark has a single set, so what follows sees few rows.
    shared = shared.where("b is not null or (not before <=> a and coalesce(before, after) is not null)")
    shared = shared.withColumns(
        {
            "sets": F.count("*").over(Window.partitionBy("mark")),
            "others": F.collect_list("a").over(order.rowsBetween(-TOGETHER, -1)),
        }
    )
    crowded = F.col("sets") > TOGETHER
    others = F.when(F.col("b").isNotNull(), F.array("b")).when(crowded, F.array("before")).otherwise(F.col("others"))
    sure = F.col("b").isNotNull() | crowded
    ties = shared.select("a", F.explode(others).alias("b"), sure.alias("sure")).where("b is not null and a != b")
    return ties.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.max("sure").alias("sure"))


def _tied_rows(percent: int):
    """Of ties with both sizes and sketches those that are sure or may be links."""

    def run(batches):
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("sure", "size1", "sketch1", "size2", "sketch2"))
            keep = pa.array([sure or may_link(*pair, percent) for sure, *pair in zip(*columns)], pa.bool_())
            yield batch.select(["a", "b"]).filter(keep)

    return run


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of the first set that links lead to, within one block.

    A row of the product is the sum of the posting lists of the row's shingles. Rows are taken breadth
    first, and a set that has been reached is dropped from the lists, so a
    large group of near copies takes a few rows, not one for each pair.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    root = np.full(len(sets), -1, dtype=np.int64)
    grams = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    columns, column = np.unique(grams, return_inverse=True)
    ends = np.cumsum(sizes)

    def postings(keep: np.ndarray):
        kept = np.flatnonzero(keep[owner])
        order = kept[np.argsort(column[kept], kind="stable")]
        stops = np.cumsum(np.bincount(column[kept], minlength=len(columns)))
        return owner[order], np.r_[0, stops[:-1]], stops

    open_ = np.ones(len(sets), dtype=bool)
    owners, starts, stops = postings(open_)
    listed = left = len(sets)
    for seed in range(len(sets)):
        if not open_[seed]:
            continue
        root[seed], open_[seed], queue = seed, False, [seed]
        left -= 1
        while queue and left:
            row = queue.pop()
            if left < listed // 2:
                owners, starts, stops = postings(open_)
                listed = left
            own = column[ends[row] - sizes[row] : ends[row]]
            counts = stops[own] - starts[own]
            at = np.repeat(starts[own] - np.cumsum(counts) + counts, counts) + np.arange(int(counts.sum()))
            if len(at) * 8 < len(sets):
                met, overlap = np.unique(owners[at], return_counts=True)
            else:
                overlap = np.bincount(owners[at], minlength=len(sets))
                met = np.flatnonzero(overlap)
                overlap = overlap[met]
            reached = met[open_[met] & (overlap * (100 + percent) >= percent * (sizes[met] + sizes[row]))]
            root[reached], open_[reached] = seed, False
            left -= len(reached)
            queue += reached.tolist()
    return root


def _product_rows(words: int, percent: int):
    def linked(ids: list[int], bodies: list[bytes]):
        sets, part, size = [], [], 0
        for body in bodies:
            part.append(body)
            size += len(body)
            if size > PART_BYTES:
                sets, part, size = sets + shingle_sets(part, words), [], 0
        sets += shingle_sets(part, words) if part else []
        ids = np.array(ids, dtype=np.int64)
        root = linked_groups(sets, percent)
        far = root != np.arange(len(ids))
        return ids[far], ids[root[far]]

    def run(batches):
        key, ids, bodies = None, [], []
        for batch in batches:
            found = []
            for block, doc, body in zip(*(batch.column(c).to_pylist() for c in ("block", "doc_id", "body"))):
                if block != key:
                    if len(ids) > 1:
                        found.append(linked(ids, bodies))
                    key, ids, bodies = block, [], []
                ids.append(doc)
                bodies.append(body)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["a", "b"])
        if len(ids) > 1:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in linked(ids, bodies)], ["a", "b"])

    return run


def _parts(total: Column) -> Column:
    return F.greatest(F.lit(1), F.ceil(total / BLOCK_SHINGLES)).cast("int")


def _blocks(members: DataFrame) -> DataFrame:
    """``id`` and ``block`` from ``id``, ``component`` and ``size``.

    A component with too many shingles for one task is dealt into parts, each a block. A sample of its
    documents, about a quarter of a part, is in every part.
    """
    totals = members.groupBy("component").agg(F.sum("size").alias("total"), F.count("*").alias("n")).where("n > 1")
    members = members.join(totals.select("component", _parts(F.col("total")).alias("parts")), "component")
    sampled = F.pmod(F.xxhash64("id", F.lit("sample")), 4 * F.col("parts")) == 0
    own = F.array(F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    members = members.withColumn("part", F.explode(F.when(sampled, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(own)))
    return members.select("id", F.xxhash64("component", "part").alias("block"))


def _open_blocks(members: DataFrame, linked: DataFrame) -> DataFrame:
    """``id`` and ``block`` of the documents that must still meet after the parts of large components were linked.

    Links already join the largest group of a component, so its documents need not meet each other again. Each
    document outside it is open: it meets every document of the component, in blocks of two parts.
    """
    large = members.groupBy("component").agg(F.sum("size").alias("total")).where(F.col("total") > BLOCK_SHINGLES)
    found = linked.select("id", F.col("component").alias("found"))
    members = members.join(large.select("component"), "component").join(found, "id", "left").withColumn("found", F.coalesce("found", "id"))
    groups = members.groupBy("component", "found").agg(F.sum("size").alias("size"))
    totals = groups.groupBy("component").agg(F.max(F.struct("size", "found")).alias("largest"), F.sum("size").alias("total"))
    dealt = totals.where("total > largest.size").select(
        "component",
        F.col("largest.found").alias("largest"),
        _parts(F.col("total") - F.col("largest.size")).alias("open_parts"),
        _parts(F.col("largest.size")).alias("joined_parts"),
    )
    members = members.join(dealt, "component").withColumn("open", F.col("found") != F.col("largest"))
    spread = F.xxhash64("id", F.lit("open"))
    part = F.when(F.col("open"), F.pmod(spread, F.col("open_parts"))).otherwise(F.col("open_parts") + F.pmod(spread, F.col("joined_parts")))
    others = F.when(F.col("open"), F.col("open_parts") + F.col("joined_parts")).otherwise(F.col("open_parts"))
    members = members.withColumn("part", part.cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), others - 1)))
    return members.where("part != other").select("id", F.xxhash64("component", F.least("part", "other"), F.greatest("part", "other")).alias("block"))


def _links(texts: DataFrame, blocks: DataFrame, words: int, percent: int) -> DataFrame:
    """``a``, ``b``: links that join what is linked within each block."""
    sized = texts.join(blocks, F.col("doc_id") == F.col("id")).select("block", "doc_id", "body")
    sized = sized.repartition("block").sortWithinPartitions("block", "doc_id")
    return written(sized.mapInArrow(_product_rows(words, percent), "a long, b long"), "near-links")


def near_copy_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents link when 100 * overlap >= ``percent`` * union of their sets of ``words``-word shingles;
    ``component_id`` is the smallest doc_id that links lead to, its own included. Texts that are null,
    empty or without words link with nothing. Rows that repeat a doc_id get a result each. Rows without
    doc_id are counted but not linked. Other columns are not read.
    """
    texts = text_bytes(docs)
    first = "doc_id long, n_shingles long, mark1 long, mark2 long, sketch binary, gram long, n long"
    sets = written(texts.mapInArrow(_set_rows(words), first), "shingle-sets")
    rows = sets.where("gram is null").select("doc_id", "n_shingles", "mark1", "mark2", "sketch")
    total, shingles = rows.agg(F.count("*"), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    # No more than SHIPPED shingles can stand in so many documents each, however long the texts are.
    least = max(3, total // COMMON[0], shingles // SHIPPED + 1)
    common = sets.where("gram is not null").groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= least).toPandas()
    grams = common["gram"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(grams)
    very = common["n"].to_numpy(dtype=np.int64) >= max(3, total // COMMON[1])
    shared = docs.sparkSession.sparkContext.broadcast((grams[order], very[order]))

    copies = rows.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "mark1", "mark2").agg(F.min("doc_id").alias("one"))
    same = ["n_shingles", "mark1", "mark2"]
    rows = written(rows.join(copies, same, "left").select("doc_id", "n_shingles", "one", "mark1", "sketch"), "shingle-classes")

    marks = texts.mapInArrow(_mark_rows(words, percent, shared), "mark long, a long, b long")
    ties = written(_ties(marks), "ties")
    one = rows.where("doc_id = one").select("mark1", "one", "n_shingles", "sketch")
    ties = ties.join(one.toDF("a", "a1", "size1", "sketch1"), "a").join(one.toDF("b", "b1", "size2", "sketch2"), "b")
    ties = ties.select(F.col("a1").alias("a"), F.col("b1").alias("b"), "sure", "size1", "sketch1", "size2", "sketch2")
    ties = ties.where("a != b").mapInArrow(_tied_rows(percent), "a long, b long")
    tied = components(written(ties.distinct(), "checked-ties"))

    sizes = rows.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"))
    members = written(tied.join(sizes, "id"), "block-members")
    linked = components(_links(texts, written(_blocks(members), "blocks"), words, percent))
    still_open = written(_open_blocks(members, linked), "open-blocks")
    if not still_open.isEmpty():
        linked = components(linked.toDF("a", "b").union(_links(texts, still_open, words, percent)))
    return rows.join(linked, F.col("one") == F.col("id"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "one", "doc_id").alias("component_id")
    )
