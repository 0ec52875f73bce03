"""Byte-level BPE encoding by forced cuts.

A byte pair that stands inside no vocabulary token can never be merged, so
the text may be cut between its two bytes: the fragments are encoded on their
own and their ids put together again. Most fragments are words that recur all
over a corpus, so each worker encodes a fragment once and then looks it up.

The tokenizer first splits text by a pattern, and that split looks at the
characters around a position. Cuts are therefore made only where the split of
the two sides stays what it was:

* before white space (the pattern never joins a character to white space after it);
* between other characters, if the left one is ASCII and no space, and the right one
  is no apostrophe after punctuation (``'s`` would be read as a contraction).

Strings of added tokens count as vocabulary tokens and so are never cut.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalyst.llm.rows import text_bytes

SPACES = b" \t\n\v\f\r"
CACHE_BYTES = 150 << 20  # memory for the fragments that a worker remembers


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def cut_table(tokens: list[bytes]) -> np.ndarray:
    """256 x 256 flags: may text be cut between these two bytes?"""
    inside = np.zeros((256, 256), dtype=bool)
    for token in tokens:
        b = np.frombuffer(token, dtype=np.uint8)
        inside[b[:-1], b[1:]] = True
    byte = np.arange(256)
    space = np.isin(byte, list(SPACES))
    alnum = np.array([b < 128 and chr(b).isalnum() for b in byte])
    starts_character = (byte < 0x80) | (byte >= 0xC0)
    splits_alike = ((byte < 128) & ~space)[:, None] & (alnum[:, None] | (byte != ord("'"))[None, :])
    return ~inside & starts_character[None, :] & (space[None, :] | splits_alike)


class FragmentEncoder:
    """Encodes texts with a ``tokenizers`` file, fragment by fragment."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        alphabet = byte_alphabet()
        added = {t["id"]: t["content"].encode() for t in json.loads(tokenizer_json).get("added_tokens", [])}
        self.tokens = [b""] * self.tokenizer.get_vocab_size()
        for token, i in self.tokenizer.get_vocab().items():
            self.tokens[i] = added[i] if i in added else bytes(alphabet[c] for c in token)
        self.token_sizes = np.array(list(map(len, self.tokens)))
        self.cuts = cut_table(self.tokens).ravel()
        self.cache: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}  # fragments return from here when they recur
        self.cached = 0

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        if not texts:
            return
        texts = [t.decode("utf-8", "replace").encode() for t in texts]
        body = np.frombuffer(b"".join(texts), dtype=np.uint8)
        ends = np.cumsum([len(t) for t in texts])
        cut = np.zeros(len(body) + 1, dtype=bool)
        if len(body) > 1:
            pairs = body[:-1].astype(np.uint16) << 8
            pairs |= body[1:]
            cut[1:-1] = self.cuts[pairs]
        cut[ends] = True
        cut[0] = False
        at = np.flatnonzero(cut)
        if not len(at):
            yield from (b"" for _ in texts)
            return
        edges = np.concatenate([[0], at]).astype(np.int64)
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(body)]
        fragments = pa.Array.from_buffers(pa.large_binary(), len(at), buffers).dictionary_encode()
        distinct = fragments.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = list(map(self.cache.get, distinct))
        missing = [n for n, i in enumerate(known) if i is None]
        for n, i in zip(missing, self._learn([distinct[n] for n in missing])):
            known[n] = i
        known_ends = np.cumsum([0, *map(len, known)], dtype=np.int64)
        buffers = [None, pa.py_buffer(known_ends), pa.py_buffer(b"".join(known))]
        ids = pa.Array.from_buffers(pa.large_binary(), len(known), buffers).take(fragments.indices)
        id_ends = np.frombuffer(ids.buffers()[1], dtype=np.int64)
        start, joined = 0, memoryview(ids.buffers()[2])
        for stop in id_ends[np.searchsorted(at, ends, side="right")].tolist():
            yield bytes(joined[start:stop])
            start = stop

    def _learn(self, missing: list[bytes]) -> list[bytes]:
        """The ids of fragments that the cache lacks; it holds them from now on."""
        ids = list(map(self.older.get, missing))
        new = [n for n, i in enumerate(ids) if i is None]
        for start in range(0, len(new), 20_000):
            part = new[start : start + 20_000]
            for n, i in zip(part, self._tokenized([missing[n] for n in part])):
                ids[n] = i
        self.cache.update(zip(missing, ids))
        self.cached += sum(map(len, missing)) + 200 * len(missing)
        return ids

    def _tokenized(self, fragments: list[bytes]) -> list[bytes]:
        """The ids of each fragment, from the tokenizer.

        Neighbours that may be cut apart are encoded as one text, which costs less than a call for each; the
        lengths of the tokens tell where a fragment's ids end.
        """
        joined = b"".join(fragments)
        body = np.frombuffer(joined, dtype=np.uint8)
        ends = np.cumsum(list(map(len, fragments)))
        inner = ends[:-1]
        apart = inner[~self.cuts[body[inner - 1].astype(np.uint16) << 8 | body[inner]]]
        texts = [joined[a:b].decode() for a, b in pairwise([0, *apart.tolist(), len(joined)])]
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, dtype="<u4") for e in encodings])
        token_ends = np.concatenate([[0], np.cumsum(self.token_sizes[ids])])
        stops = np.searchsorted(token_ends, ends)
        if token_ends[-1] != len(joined) or (token_ends[stops] != ends).any():
            # This tokenizer alters text, so lengths don't tell.
            encodings = self.tokenizer.encode_batch_fast([f.decode() for f in fragments], add_special_tokens=False)
            return [np.array(e.ids, dtype="<u4").tobytes() for e in encodings]
        raw = ids.tobytes()
        return [raw[a:b] for a, b in pairwise([0, *(4 * stops).tolist()])]

    def forget_if_full(self) -> None:
        """Drop fragments not seen for long once the cache fills its bound; only speed depends on it."""
        if self.cached > CACHE_BYTES // 2:
            self.older, self.cache, self.cached = self.cache, {}, 0

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``, as the tokenizer decodes them with special tokens kept."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def shipped_encoder(name: str) -> FragmentEncoder:
    """The encoder of this worker process for a tokenizer file that the job has shipped."""
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        return FragmentEncoder(f.read())


def ship_tokenizer(docs: DataFrame, tokenizer_file: str) -> str:
    """Send the tokenizer file to all executors once; returns its name there."""
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    return tokenizer_file.rstrip("/").rpartition("/")[2]


def slices(batch: pa.RecordBatch, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with about ``limit`` bytes of ``body`` each; a longer text is a part of its own."""
    sizes = np.diff(np.frombuffer(batch.column("body").buffers()[1], dtype=np.int32)[batch.column("body").offset :][: len(batch) + 1])
    part = (np.cumsum(sizes) - sizes) // limit
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    for start, stop in zip(edges, edges[1:]):
        if stop > start:
            yield batch.slice(start, stop - start)


def encode_documents(docs: DataFrame, tokenizer_file: str, decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of every whole text.

    Ids equal those of the tokenizer on the whole text, without special tokens
    around it. With ``decoded`` a column ``text`` holds what the ids stand for. Null and empty
    texts have no ids. Each row is encoded on its own, so repeated rows give repeated results; other
    columns are not read.
    """
    name = ship_tokenizer(docs, tokenizer_file)
    columns = ["doc_id", "ids", "text"] if decoded else ["doc_id", "ids"]

    def run(batches):
        encoder = shipped_encoder(name)
        for whole in batches:
            for batch in slices(whole):
                ids = list(encoder.encode(batch.column("body").to_pylist()))
                found = [batch.column("doc_id"), pa.array(ids, pa.binary())]
                if decoded:
                    found.append(pa.array(map(encoder.decode, ids), pa.string()))
                yield pa.RecordBatch.from_arrays(found, columns)
                encoder.forget_if_full()

    return text_bytes(docs).mapInArrow(run, "doc_id long, ids binary" + ", text string" * decoded)


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that the ids stand for."""
    name = ship_tokenizer(encoded, tokenizer_file)

    def run(batches):
        encoder = shipped_encoder(name)
        for batch in batches:
            ids = batch.column("ids")
            texts = pa.array([encoder.decode(i or b"") for i in ids.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode every text: token count and digests of ids and decoded text per document."""
    return encode_documents(docs, tokenizer_file, decoded=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
