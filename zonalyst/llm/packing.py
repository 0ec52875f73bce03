"""Token sequences for training in which no sequence holds more than one document and none needs padding.

Every document is cut into pieces whose lengths are powers of two: as many of the largest length as fit,
then the binary digits of the rest. Each piece is a sequence of its own. Sequences of one length make up a bucket,
and a training batch is drawn from one bucket, so all its sequences are equally long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from zonalyst.llm.fragments import ship_tokenizer, shipped_encoder, slices
from zonalyst.llm.rows import text_bytes

END_ID = 0
TASK_BITS = 38  # of a sequence number that count within one task
SCHEMA = "doc_id long, start long, length int, doc_tokens long, sequence_id long, ids binary"


def piece_lengths(sizes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the pieces of documents with ``sizes`` ids, largest first, and the document that each is of."""
    bits = longest.bit_length() - 1
    digits = 1 << np.arange(bits - 1, -1, -1)
    times = np.column_stack([sizes >> bits, (sizes[:, None] & digits) > 0])
    lengths = np.tile(np.r_[longest, digits], len(sizes))
    return np.repeat(lengths, times.ravel()), np.repeat(np.arange(len(sizes)), times.sum(axis=1))


def packed_sequences(docs: DataFrame, tokenizer_file: str, longest: int = 1024) -> DataFrame:
    """One row per sequence: ``doc_id``, ``start`` in the document's ids, ``length``, ``doc_tokens``, ``sequence_id``, ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. An end id closes every document, so a null or empty text is a
    sequence of one. ``longest`` is a power of two. Each row of ``docs`` is a document of its own, also where
    doc_id is null or repeated. Sequence numbers are unique; they follow the rows of the input, so write the result
    (:func:`write_buckets`) before using them in several places.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError(f"the longest sequence must be a power of two, not {longest}")
    name = ship_tokenizer(docs, tokenizer_file)
    columns = [c.split()[0] for c in SCHEMA.split(", ")]
    end = np.array([END_ID], dtype="<u4").tobytes()

    def run(batches):
        encoder, number = shipped_encoder(name), TaskContext.get().partitionId() << TASK_BITS
        for whole in batches:
            for batch in slices(whole):
                ids = [i + end for i in encoder.encode(batch.column("body").to_pylist())]
                sizes = np.array([len(i) // 4 for i in ids], dtype=np.int64)
                lengths, owner = piece_lengths(sizes, longest)
                edges = np.concatenate([[0], np.cumsum(lengths)])
                starts = edges[:-1] - (np.cumsum(sizes) - sizes)[owner]
                buffers = [None, pa.py_buffer((4 * edges).astype(np.int32)), pa.py_buffer(b"".join(ids))]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(owner)),
                        pa.array(starts),
                        pa.array(lengths.astype(np.int32)),
                        pa.array(sizes[owner]),
                        pa.array(number + np.arange(len(owner))),
                        pa.Array.from_buffers(pa.binary(), len(owner), buffers),
                    ],
                    columns,
                )
                number += len(owner)
                encoder.forget_if_full()

    return text_bytes(docs).mapInArrow(run, SCHEMA)


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences to ``path``, one folder per length."""
    sequences.write.option("compression", "zstd").partitionBy("length").parquet(path)
