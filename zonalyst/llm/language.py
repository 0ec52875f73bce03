"""Language of documents by a bidirectional gated recurrent network over bytes.

One network reads the text forwards and one backwards. Together they give the probability of each
language at every byte, and a document's language is the one with the largest mean over all its bytes.
The network is small and trained here, by backpropagation through time. Texts are read in windows side by side,
so that each step is a few matrix operations over thousands of windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonalyst.llm.fragments import ship_tokenizer, shipped_encoder, slices
from zonalyst.llm.rows import text_bytes, written

UNITS = 8
WINDOW = 64  # bytes that the network reads from a fresh state
SIDE_BY_SIDE = 4096  # windows


def _gate(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def forward(p: dict, windows: np.ndarray, memory: list | None = None) -> np.ndarray:
    """States (steps, units, windows) of one direction; ``windows`` is (steps, windows) of bytes."""
    n = UNITS
    h = np.zeros((n, windows.shape[1]), dtype=np.float32)
    states = np.empty((len(windows), n, windows.shape[1]), dtype=np.float32)
    for t, x in enumerate(windows):
        a, u = np.take(p["E"], x, axis=1), p["U"] @ h
        zr = _gate(a[: 2 * n] + u[: 2 * n])
        new = np.tanh(a[2 * n :] + zr[n:] * u[2 * n :])
        if memory is not None:
            memory.append((h, zr, u[2 * n :], new))
        h = new + zr[:n] * (h - new)
        states[t] = h
    return states


def backward(p: dict, windows: np.ndarray, memory: list, slopes: np.ndarray) -> dict:
    """Backpropagation through time: gradients of ``p`` from those of the states."""
    n = UNITS
    out = {k: np.zeros_like(v) for k, v in p.items()}
    carried = np.zeros_like(slopes[0])
    for t in range(len(windows) - 1, -1, -1):
        h, zr, u, new = memory[t]
        z, r = zr[:n], zr[n:]
        dh = slopes[t] + carried
        d_new = dh * (1 - z) * (1 - new * new)
        d_gates = np.concatenate([dh * (h - new) * z * (1 - z), d_new * u * r * (1 - r)])
        d_u = np.concatenate([d_gates, d_new * r])
        d_a = np.concatenate([d_gates, d_new])
        carried = dh * z + p["U"].T @ d_u
        out["U"] += d_u @ h.T
        hot = np.zeros((len(windows[t]), 256), dtype=np.float32)
        hot[np.arange(len(windows[t])), windows[t]] = 1
        out["E"] += d_a @ hot
    return out


class LanguageModel:
    """Parameters of both directions and of the labels."""

    def __init__(self, languages: list[str], seed: int = 5):
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.standard_normal(shape) * 0.3).astype(np.float32)  # a small random start
        self.languages = languages
        self.ways = [{"E": draw(3 * UNITS, 256), "U": draw(3 * UNITS, UNITS)} for _ in range(2)]
        self.top = {"V": draw(len(languages), 2 * UNITS), "b": np.zeros((len(languages), 1), dtype=np.float32)}

    def positions(self, windows: np.ndarray, memory: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities (steps, languages, windows) of every byte, and the states they come from."""
        one = forward(self.ways[0], windows, memory and memory[0])
        two = forward(self.ways[1], windows[::-1], memory and memory[1])[::-1]
        states = np.concatenate([one, two], axis=1)
        logits = self.top["V"] @ states + self.top["b"]
        logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return logits / logits.sum(axis=1, keepdims=True), states

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = 300, size: int = 256, rate: float = 0.02) -> None:
        """Adam on random batches of ``windows`` (count, bytes); every byte is labelled with its document's language."""
        random = np.random.default_rng(1)
        every = [*((w, k) for w in self.ways for k in w), *((self.top, k) for k in self.top)]
        first = [np.zeros_like(o[k]) for o, k in every]
        second = [np.zeros_like(o[k]) for o, k in every]
        for step in range(1, steps + 1):
            at = random.integers(0, len(windows), size)
            batch, memory = np.ascontiguousarray(windows[at].T), ([], [])
            wrong, states = self.positions(batch, memory)
            wrong[:, labels[at], np.arange(size)] -= 1
            wrong /= batch.size
            slopes = self.top["V"].T @ wrong
            found = [
                backward(self.ways[0], batch, memory[0], slopes[:, :UNITS]),
                backward(self.ways[1], batch[::-1], memory[1], slopes[::-1, UNITS:]),
            ]
            grads = [g[k] for g in found for k in g]
            grads += [np.einsum("tln,tsn->ls", wrong, states, optimize=True), wrong.sum(axis=(0, 2))[:, None]]
            pace = rate * (1 - step / (steps + 1))
            for i, ((owner, key), g) in enumerate(zip(every, grads)):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.99 * second[i] + 0.01 * g * g
                owner[key] -= (pace * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Mean probability of each language over all bytes of each text (uniform for an empty text)."""
        sizes = np.array([len(t) for t in texts])
        counts = -(-sizes // WINDOW)
        owner = np.repeat(np.arange(len(texts)), counts)
        padded = np.frombuffer(b"".join(t.ljust(c * WINDOW, b"\0") for t, c in zip(texts, counts.tolist())), dtype=np.uint8).reshape(-1, WINDOW)
        last = np.cumsum(counts)[counts > 0] - 1
        used = np.full(len(padded), WINDOW)
        used[last] = (sizes - (counts - 1) * WINDOW)[counts > 0]
        sums = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(padded), SIDE_BY_SIDE):
            part = slice(start, start + SIDE_BY_SIDE)
            found, _ = self.positions(np.ascontiguousarray(padded[part].T))
            short = np.flatnonzero(used[part] < WINDOW)
            for i in short.tolist():
                found[used[start + i] :, :, i] = 0
            np.add.at(sums, owner[part], found.sum(axis=0).T)
        return np.where(sizes[:, None] > 0, sums / np.maximum(1, sizes)[:, None], 1 / len(self.languages))


def _windows(batches):
    """Two windows from each training text, at places that depend on the text alone."""
    for batch in batches:
        langs, found = [], []
        for lang, body in zip(batch.column("lang").to_pylist(), batch.column("body").to_pylist()):
            for share in (0.21, 0.68):
                start = int(max(0, len(body) - WINDOW) * share)
                langs.append(lang)
                found.append(body[start : start + WINDOW].ljust(WINDOW, b"\0"))
        yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(found, pa.binary())], ["lang", "window"])


def train(docs: DataFrame, sample: int = 1500) -> LanguageModel | None:
    """Fit on at most ``sample`` documents of each language, those with the smallest hash of doc_id.

    Texts without letters and rows without ``lang`` are left out; None if nothing is left. The corpus is read
    twice, whatever the number of languages: once to count them, once to take the sample.
    """
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 32)
    usable = docs.where("lang is not null and text rlike '\\\\p{L}'")
    # Hashes are spread evenly, so this bound keeps a little over ``sample`` rows of each language.
    bound = F.least(F.lit(1.0), (1.3 * sample + 50) / F.col("n")) * 2**32
    bounds = written(usable.groupBy("lang").agg(F.count("*").alias("n")).select("lang", bound.alias("bound")), "language-bounds")
    near = text_bytes(usable.withColumn("place", place), "lang", "place").join(bounds, "lang").where("place < bound")
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("place", "doc_id"))
    chosen = near.withColumn("nth", nth).where(F.col("nth") <= sample).select("lang", "body")
    rows = chosen.mapInArrow(_windows, "lang string, window binary").toArrow().to_pylist()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["lang"], r["window"]))
    languages = sorted({r["lang"] for r in rows})
    model = LanguageModel(languages)
    labels = np.array([languages.index(r["lang"]) for r in rows])
    # Each language has an equal part in the training windows.
    most = np.bincount(labels).max()
    at = np.concatenate([np.resize(np.flatnonzero(labels == k), most) for k in range(len(languages))])
    model.fit(np.frombuffer(b"".join(r["window"] for r in rows), dtype=np.uint8).reshape(-1, WINDOW)[at], labels[at])
    return model


def labelled(model: LanguageModel | None, texts: pa.Array, letters: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text; ``und`` and 0 where ``letters`` says that it has none, or without a model."""
    known = np.array(letters.to_pylist(), dtype=bool) & (model is not None)
    names, best = np.full(len(texts), "und", dtype=object), np.zeros(len(texts))
    at = np.flatnonzero(known)
    if len(at):
        pooled = model.pooled(texts.take(pa.array(at)).to_pylist())
        names[at] = np.array(model.languages, dtype=object)[pooled.argmax(axis=1)]
        best[at] = pooled.max(axis=1).clip(0, 1)
    return names, best


def with_letters(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``letters``: has the text any?"""
    return docs.withColumn("letters", F.expr("coalesce(text rlike '\\\\p{L}', false)"))


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every whole text.

    A null text, one without letters, and every text without a model is ``und`` with score 0. Each row is read on its own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for whole in batches:
            for batch in slices(whole, 2 << 20):
                names, best = labelled(shared.value, batch.column("body"), batch.column("letters"))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(best)], ["doc_id", "lang_pred", "score"])

    return text_bytes(with_letters(docs), "letters").mapInArrow(run, "doc_id long, lang_pred string, score double")


def language_mix(docs: DataFrame, model: LanguageModel | None, tokenizer_file: str) -> DataFrame:
    """Documents and tokens per predicted ``language`` and ``source``, from one pass over the texts.

    A null source is a source of its own. Null and empty texts count as documents without tokens.
    """
    name, shared = ship_tokenizer(docs, tokenizer_file), docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        encoder = shipped_encoder(name)
        for whole in batches:
            for batch in slices(whole, 2 << 20):
                names, _ = labelled(shared.value, batch.column("body"), batch.column("letters"))
                tokens = [len(ids) // 4 for ids in encoder.encode(batch.column("body").to_pylist())]
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), batch.column("source"), pa.array(tokens, pa.int64())], ["language", "source", "tokens"])
                encoder.forget_if_full()

    found = text_bytes(with_letters(docs), "letters", "source").mapInArrow(run, "language string, source string, tokens long")
    return found.groupBy("language", "source").agg(F.count("*").alias("documents"), F.sum("tokens").alias("tokens"))
