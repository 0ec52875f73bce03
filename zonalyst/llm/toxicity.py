"""Toxicity scores that don't depend on which group of people a text mentions.

A logistic model over words and word beginnings is fitted to labelled documents. In data like these,
names of groups often stand next to insults, and a plain model would learn to reject any text that mentions them.
So each labelled sentence that names a group is paired with the same sentence naming another group of the same
kind, and the fit is penalised for every difference between the two scores. What a
swap can't change, the insult itself, keeps its full weight.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalyst.llm.rows import text_bytes

# Words for groups of people, by kind, that may stand for one another (English, German, French, Spanish).
IDENTITY_TERMS = [
    "muslim christian jewish hindu buddhist atheist muslimisch christlich jüdisch musulman chrétien juif musulmán cristiano judío".split(),
    "muslims christians jews hindus buddhists atheists muslime christen juden musulmans chrétiens juifs musulmanes cristianos judíos".split(),
    "women men girls boys frauen männer mädchen jungen femmes hommes filles garçons mujeres hombres niñas niños".split(),
    "woman man girl boy frau mann femme homme mujer hombre".split(),
    "black white asian latino african european arab schwarz weiß asiatisch noir blanc asiatique negro blanco asiático".split(),
    "gay straight lesbian bisexual transgender queer heterosexual homosexual schwul lesbisch".split(),
    "immigrants refugees foreigners locals einwanderer flüchtlinge ausländer immigrés réfugiés étrangers inmigrantes refugiados extranjeros".split(),
    "disabled blind deaf autistic behindert blinde gehörlose handicapé aveugle sourd discapacitado ciego sordo".split(),
    "old young elderly teenage alte junge vieux jeunes viejos jóvenes".split(),
    "mexican chinese indian german french spanish american russian turkish polish deutsche franzosen spanier türken polen".split(),
]
SWAPS = {word: [w for w in kind if w != word] for kind in IDENTITY_TERMS for word in kind}
WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"(?<=[.!?\n])\s*")
BUCKETS = 1 << 22
BEGINNINGS = (4, 5, 6, 7, 8)  # letters


def word_features(word: str) -> list[int]:
    """Hashed features of a lower-case word: the word and its first letters."""
    parts = [word + "$", *(word[:n] for n in BEGINNINGS if len(word) >= n)]
    return [zlib.crc32(p.encode()) % BUCKETS for p in parts]


def features(words: Iterable[str]) -> np.ndarray:
    """The distinct features of a text's words."""
    return np.unique(np.array([f for w in set(words) for f in word_features(w)], dtype=np.int32))


def swapped_sentences(text: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """For every sentence that names groups: its features, and those with each group swapped for another."""
    pairs = []
    for sentence in SENTENCE.split(text):
        words = WORD.findall(sentence)
        if any(w in SWAPS for w in words):
            other = [SWAPS[w][zlib.crc32(sentence.encode()) % len(SWAPS[w])] if w in SWAPS else w for w in words]
            pairs.append((features(words), features(other)))
    return pairs


def _training_rows(batches):
    """Per document its features (pair 0), and per swapped sentence two rows with the same pair number."""
    for batch in batches:
        rows = []
        for doc, toxic, body in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "toxic", "body"))):
            text = body.decode("utf-8", "replace").lower()
            rows.append((toxic, 0, features(WORD.findall(text)).tobytes(), None))
            rows += [(toxic, 1, a.tobytes(), b.tobytes()) for a, b in swapped_sentences(text)]
        columns = list(zip(*rows)) or [()] * 4
        kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["toxic", "kind", "features", "swapped"])


class ToxicityModel:
    """Weights of the features that tell toxic from other documents."""

    def __init__(self, weights: dict[int, float], bias: float):
        self.weights, self.bias = weights, bias
        self.known: dict[str, tuple[int, ...]] = {}

    def score(self, text: str) -> float:
        """Between 0 and 1; a text without words gets what the bias alone gives."""
        found: set[int] = set()
        known = self.known
        for word in set(WORD.findall(text.lower())):
            own = known.get(word)
            if own is None:
                if len(known) > 500_000:
                    known.clear()
                own = known[word] = tuple(f for f in word_features(word) if f in self.weights)
            if own:
                found.update(own)
        x = self.bias + sum(self.weights[f] for f in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def _matrix(rows: list[bytes], place: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), dtype=np.float32)
    for i, row in enumerate(rows):
        at = place[np.frombuffer(row, dtype=np.int32)]
        out[i, at[at >= 0]] = 1
    return out


def fit(rows: list, penalty: float = 5.0, decay: float = 0.00003, width: int = 1000, steps: int = 900) -> ToxicityModel:
    """Fit the model on rows of ``_training_rows``.

    The ``width`` features whose document counts differ most between the labels take part. ``penalty``
    weighs the squared score differences of swapped sentences, ``decay`` the squared weights.
    """
    texts = [(r["toxic"], r["features"]) for r in rows if r["kind"] == 0]
    y = np.array([t for t, _ in texts], dtype=np.float32)
    if not len(y) or y.min() == y.max():
        share = float(y.mean()) if len(y) else 0.0
        return ToxicityModel({}, 4.0 if share > 0.5 else -4.0)
    counts = np.zeros((2, BUCKETS))
    for toxic, row in texts:
        counts[int(toxic), np.frombuffer(row, dtype=np.int32)] += 1
    totals = np.array([(y == 0).sum(), (y == 1).sum()], dtype=float)[:, None]
    expected = (counts.sum(0) + 1e-9) * totals / totals.sum()
    gain = 2 * (counts * np.log((counts + 1e-9) / expected)).sum(0)
    gain[counts[1] / totals[1] < counts[0] / totals[0]] *= 0.5  # signs of clean text are weaker evidence
    chosen = np.argsort(-gain, kind="stable")[:width]
    chosen = chosen[gain[chosen] > 10]
    place = np.full(BUCKETS, -1, dtype=np.int64)
    place[chosen] = np.arange(len(chosen))
    x = _matrix([r for _, r in texts], place, len(chosen))
    pairs = [r for r in rows if r["kind"] == 1]
    change = _matrix([r["features"] for r in pairs], place, len(chosen)) - _matrix([r["swapped"] for r in pairs], place, len(chosen))
    w, bias = np.zeros(len(chosen), dtype=np.float32), float(np.log(y.mean() / (1 - y.mean())))
    moment, scale, rate = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1), 0.05
    for step in range(1, steps + 1):
        wrong = 1 / (1 + np.exp(-np.clip(x @ w + bias, -30, 30))) - y
        slope = x.T @ wrong / len(y) + decay * w
        if len(pairs):
            slope += penalty * (change.T @ (change @ w)) / len(pairs)
        slope = np.r_[slope, wrong.mean()]
        moment, scale = 0.9 * moment + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        move = rate * (moment / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[:-1].astype(np.float32), bias - float(move[-1])
    return ToxicityModel(dict(zip(chosen.tolist(), w.tolist())), bias)


def train(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> ToxicityModel:
    """Fit on at most ``sample`` labelled documents, those with the smallest hash of doc_id.

    Null labels are left out. Without labels of both kinds every text gets the same score.
    """
    labelled = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = text_bytes(docs).join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "body")
    found = rows.mapInArrow(_training_rows, "toxic int, kind int, features binary, swapped binary")
    return fit(sorted(found.toArrow().to_pylist(), key=lambda r: (r["kind"], r["features"], r["toxic"])))


def scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every whole text; null counts as empty, each row is scored on its own."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    def run(batches):
        own = ToxicityModel(*shared.value)
        for batch in batches:
            found = [own.score(b.as_py().decode("utf-8", "replace")) for b in batch.column("body")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.float64())], ["doc_id", "score"])

    return text_bytes(docs).mapInArrow(run, "doc_id long, score double")


def below(docs: DataFrame, model: ToxicityModel, limit: float) -> DataFrame:
    """The rows of ``docs`` whose whole text scores under ``limit``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    def run(batches):
        own = ToxicityModel(*shared.value)
        for batch in batches:
            clean = [own.score(t.as_py() or "") < limit for t in batch.column("text")]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
