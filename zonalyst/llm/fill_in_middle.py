"""Documents rearranged for fill-in-the-middle training, cut at word boundaries.

A text is cut at two places into prefix, middle and suffix, and the middle is moved to the end behind
marks, so that a model learns to write what stands between two given parts. Cuts fall between units: a
run of ASCII letters, or any other single character.

The ends of all units of a text are kept as a compressed set of byte positions, in containers
of 65,536 positions each. A container is whatever is smallest: a sorted array, a bitmap, or a list of
runs (a text without letters has a boundary after every character). Running totals over the containers tell which
one holds the k-th boundary, and a look inside gives its position.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonalyst.llm.fragments import slices
from zonalyst.llm.rows import text_bytes

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
CONTAINER = 1 << 16
LETTERS = np.array([chr(b).isalpha() and b < 128 for b in range(256)])


class ArrayContainer:
    """Few positions: the sorted positions themselves."""

    def __init__(self, held: np.ndarray):
        self.positions = np.flatnonzero(held).astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.positions[k])


class BitmapContainer:
    """Many scattered positions: a bit each, and the number of bits set before every word of 64."""

    def __init__(self, held: np.ndarray):
        self.words = np.packbits(held.astype(np.uint8), bitorder="little")
        self.words = np.pad(self.words, (0, -len(self.words) % 8)).view("<u8")
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(counts) - counts

    def select(self, k: int) -> int:
        at = int(np.searchsorted(self.before, k, side="right")) - 1
        word = int(self.words[at])
        for _ in range(k - int(self.before[at])):
            word &= word - 1  # drops the lowest bit
        return 64 * at + (word & -word).bit_length() - 1


class RunContainer:
    """Positions in unbroken runs: where each run starts, and the positions in the runs before it."""

    def __init__(self, starts: np.ndarray, lengths: np.ndarray):
        self.starts, self.before = starts, np.cumsum(lengths) - lengths

    def select(self, k: int) -> int:
        at = int(np.searchsorted(self.before, k, side="right")) - 1
        return int(self.starts[at]) + k - int(self.before[at])


def container(held: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for the positions that ``held`` flags."""
    edges = np.flatnonzero(np.diff(held.view(np.int8), prepend=0, append=0))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    sizes = {"run": 4 * len(starts), "array": 2 * int(lengths.sum()), "bitmap": CONTAINER // 8}
    kind = min(sizes, key=sizes.get)
    return RunContainer(starts, lengths) if kind == "run" else ArrayContainer(held) if kind == "array" else BitmapContainer(held)


class BoundarySet:
    """The positions that ``held`` flags, numbered from 0 in ascending order."""

    def __init__(self, held: np.ndarray):
        self.parts = [held[i : i + CONTAINER] for i in range(0, len(held), CONTAINER)]
        self.before = np.cumsum([0, *map(np.count_nonzero, self.parts)])
        self.built: dict[int, ArrayContainer | BitmapContainer | RunContainer] = {}

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, k: int) -> int:
        """The position of boundary ``k``; containers are compressed when first looked into."""
        at = int(np.searchsorted(self.before, k, side="right")) - 1
        if at not in self.built:
            self.built[at] = container(self.parts[at])
        return at * CONTAINER + self.built[at].select(k - int(self.before[at]))


def unit_ends(body: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Flags the last byte of every unit of the texts that are joined in ``body`` and end at ``ends``."""
    letter = LETTERS[body]
    follows = np.zeros(len(body) + 1, dtype=bool)  # the next byte goes on with the same unit
    follows[1:-1] = (letter[1:] & letter[:-1]) | ((body[1:] & 0xC0) == 0x80)
    follows[ends] = False
    return ~follows[1:]


def _number(digest: Column, group: int) -> Column:
    return F.conv(F.substring(digest, 8 * group + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Per document ``doc_id``, units ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and the rearranged ``output``.

    Form ``psm`` is prefix, suffix, middle and ``spm`` is suffix, prefix, middle, each behind its mark;
    ``plain`` is the text as it was: that of ``plain_percent`` of the documents, of empty texts and of those that
    hold a mark themselves. Cuts and form depend on ``seed`` and doc_id alone, so they are the same in
    every run. A null text is empty, a null doc_id is one id like others, and repeated rows give repeated results.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    columns = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]

    def run(batches):
        for whole in batches:
            for batch in slices(whole):
                yield pa.RecordBatch.from_arrays(_rearranged(batch, plain_percent, suffix_first_percent), columns)

    numbered = text_bytes(docs, *[_number(digest, i).alias(f"h{i}") for i in range(4)])
    return numbered.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def _rearranged(batch: pa.RecordBatch, plain_percent: int, suffix_first_percent: int) -> list[pa.Array]:
    texts = batch.column("body").to_pylist()
    joined = np.frombuffer(b"".join(texts), dtype=np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    held = unit_ends(joined, ends)
    counts, forms, prefixes, middles, outputs = [], [], [], [], []
    draws = zip(*(batch.column(f"h{i}").to_pylist() for i in range(4)))
    for text, end, (h1, h2, h3, h4) in zip(texts, ends.tolist(), draws):
        units = BoundarySet(held[end - len(text) : end])
        n = len(units)
        counts.append(n)
        if not text or h3 % 100 >= 100 - plain_percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
            forms.append("plain")
            prefixes.append(None)
            middles.append(None)
            outputs.append(text)
            continue
        low, high = (units.select(k - 1) + 1 if k else 0 for k in sorted((h1 % (n + 1), h2 % (n + 1))))
        prefix, middle, suffix = text[:low], text[low:high], text[high:]
        prefixes.append(len(prefix.decode("utf-8", "replace")))
        middles.append(len(middle.decode("utf-8", "replace")))
        if h4 % 100 < suffix_first_percent:
            forms.append("spm")
            outputs.append(b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)))
        else:
            forms.append("psm")
            outputs.append(b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)))
    long = pa.int64()
    return [
        batch.column("doc_id"), pa.array(counts, long), pa.array(forms, pa.string()), pa.array(prefixes, long),
        pa.array(middles, long), pa.array(outputs, pa.binary()).cast(pa.string(), safe=False),
    ]


def restored(form: Column, output: Column) -> Column:
    """The text that ``output`` was made from. Marks begin with ``<`` and end with ``>``, so none can arise at a cut."""
    parts = F.split(output, "<[PSM]>", -1)

    def joined(*order: int) -> Column:
        return F.concat(*[F.get(parts, F.lit(i)) for i in order])

    return F.when(form == "psm", joined(1, 3, 2)).when(form == "spm", joined(2, 3, 1)).otherwise(output)
