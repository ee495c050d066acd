"""Toxicity scores from a small bidirectional recurrent network with attention.

A text is read in overlapping windows of words. Each word enters as the sum of a vector of
its own and the mean of its letter trigrams' vectors. Gated recurrent units read the window
in both directions, attention pools their states, and the text's score comes from its most
toxic window. The network is trained in numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.llm.language_id import share_of, some_rows
from sparkwrangle.llm.words import Words, as_bytes, slices
from sparkwrangle.sources.tables import table_path

WINDOW, STEP = 32, 24
_IN, _STATE, _TRIGRAMS = 8, 8, 512
_PLAIN = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Windows:
    """The windows of several texts, as places in the list of their different words."""

    def __init__(self, texts: list[bytes]):
        words = Words([t.translate(_PLAIN) for t in texts])
        self.hashes, at, inverse = np.unique(words.hashes(), return_index=True, return_inverse=True)
        data = np.frombuffer(b" " + words.buffer + b" ", np.uint8).astype(np.uint32)
        code = ((data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]) * np.uint32(2654435761) >> np.uint32(23) if len(words) else np.empty(0, np.uint32)
        self.sizes = words.ends[at] - words.starts[at]
        self.offsets = np.concatenate([[0], np.cumsum(self.sizes)]).astype(np.int64)
        self.codes = code[np.repeat(words.starts[at] - self.offsets[:-1], self.sizes) + np.arange(self.offsets[-1])]
        count = np.where(words.sizes > 0, 1 + np.maximum(0, -(-(words.sizes - WINDOW) // STEP)), 0)
        self.text = np.repeat(np.arange(len(texts)), count)
        nth = np.arange(len(self.text)) - np.repeat(np.cumsum(count) - count, count)
        start = words.first[:-1][self.text] + nth * STEP
        places = start[:, None] + np.arange(WINDOW)
        self.real = places < words.first[1:][self.text][:, None]
        self.words = np.where(self.real, np.append(inverse, 0)[np.minimum(places, len(inverse))], 0)


    def only(self, some: np.ndarray) -> Windows:
        """Some of the windows, with just the words that they hold."""
        out = copy(self)
        used, places = np.unique(self.words[some], return_inverse=True)
        out.words, out.real, out.text = places.reshape(len(some), WINDOW), self.real[some], self.text[some]
        out.hashes, out.sizes = self.hashes[used], self.sizes[used]
        out.offsets = np.concatenate([[0], np.cumsum(out.sizes)]).astype(np.int64)
        out.codes = self.codes[np.repeat(self.offsets[used] - out.offsets[:-1], out.sizes) + np.arange(out.offsets[-1])]
        return out


@dataclass
class ToxicityModel:
    known: np.ndarray  # sorted hashes of words with a vector of their own
    weights: dict[str, np.ndarray]
    slope: float = 1.0
    shift: float = 0.0

    def inputs(self, w: Windows) -> tuple[np.ndarray, np.ndarray]:
        """A vector for each different word, and the row of its own vector; the last row is for unknown words."""
        own = np.minimum(np.searchsorted(self.known, w.hashes), max(len(self.known) - 1, 0))
        if len(self.known):
            own = np.where(self.known[own] == w.hashes, own, len(self.known))
        letters = np.add.reduceat(self.weights["letters"][w.codes], w.offsets[:-1]) / w.sizes[:, None] if len(w.hashes) else 0
        return self.weights["words"][own] + letters, own

    def run(self, x: np.ndarray, words: np.ndarray, real: np.ndarray, keep: bool = False):
        """The logit of each window; with ``keep`` also what the way back needs."""
        p, n = self.weights, len(words)
        states = np.zeros((2, WINDOW, n, _STATE), np.float32)
        kept = []
        for side in (0, 1):
            gates = x @ p["in"][side] + p["bias"][side]
            h = np.zeros((n, _STATE), np.float32)
            for t in range(WINDOW) if side == 0 else range(WINDOW - 1, -1, -1):
                g, u = gates[words[:, t]], h @ p["state"][side]
                zr = _sigmoid(g[:, : 2 * _STATE] + u[:, : 2 * _STATE])
                z, r = zr[:, :_STATE], zr[:, _STATE:]
                new = np.tanh(g[:, 2 * _STATE :] + r * u[:, 2 * _STATE :])
                on = real[:, t, None]
                z = np.where(on, z, 1)
                if keep:
                    kept.append((side, t, h, z, r, new, u[:, 2 * _STATE :], on))
                h = new + z * (h - new)
                states[side, t] = h
        both = np.concatenate([states[0], states[1]], 2)
        pull = np.where(real.T, both @ p["look"], -1e9)
        pull = np.exp(pull - pull.max(0))
        pull /= pull.sum(0)
        pooled = (pull[:, :, None] * both).sum(0)
        logit = pooled @ p["out"][:-1] + p["out"][-1]
        return (logit, both, pull, pooled, kept) if keep else logit

    def logits(self, w: Windows) -> np.ndarray:
        x = self.inputs(w)[0]
        parts = [self.run(x, w.words[k : k + 4096], w.real[k : k + 4096]) for k in range(0, len(w.words), 4096)]
        return np.concatenate(parts) if parts else np.empty(0, np.float32)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """0 to 1 for each text; a text without words scores like the least toxic window."""
        w = Windows(texts)
        top = np.full(len(texts), -20.0)
        np.maximum.at(top, w.text, self.logits(w))
        return 1 / (1 + np.exp(-np.clip(self.slope * top + self.shift, -30, 30)))

    def slopes(self, w: Windows, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss of windows, back through time."""
        p, words, real = self.weights, w.words, w.real
        x, own = self.inputs(w)
        logit, both, pull, pooled, kept = self.run(x, words, real, keep=True)
        grad = {k: np.zeros_like(v) for k, v in p.items()}
        error = ((1 / (1 + np.exp(-logit)) - label) / len(words)).astype(np.float32)
        grad["out"] = np.append(pooled.T @ error, error.sum()).astype(np.float32)
        d_pooled = error[:, None] * p["out"][:-1]
        d_pull = (both * d_pooled).sum(2)
        d_pull = pull * (d_pull - (pull * d_pull).sum(0))
        grad["look"] = np.einsum("tn,tnh->h", d_pull, both)
        d_both = pull[:, :, None] * d_pooled + d_pull[:, :, None] * p["look"]
        d_gates = np.zeros((2, len(x), 3 * _STATE), np.float32)
        carried, before = None, None
        for side, t, h, z, r, new, u, on in reversed(kept):
            if side != before:
                carried, before = np.zeros_like(h), side
            d = carried + d_both[t, :, side * _STATE : (side + 1) * _STATE]
            d_new = d * (1 - z) * (1 - new**2)
            d_z = np.where(on, d * (h - new) * z * (1 - z), 0)
            d_r = d_new * u * r * (1 - r)
            np.add.at(d_gates[side], words[:, t], np.concatenate([d_z, d_r, d_new], 1))
            back = np.concatenate([d_z, d_r, d_new * r], 1)
            grad["state"][side] += h.T @ back
            carried = d * z + back @ p["state"][side].T
        d_x = np.zeros_like(x)
        for side in (0, 1):
            grad["in"][side], grad["bias"][side] = x.T @ d_gates[side], d_gates[side].sum(0)
            d_x += d_gates[side] @ p["in"][side].T
        np.add.at(grad["words"], own, d_x)
        each = np.repeat(d_x / w.sizes[:, None], w.sizes, 0)
        grad["letters"] = np.stack([np.bincount(w.codes, column, _TRIGRAMS) for column in each.T], 1).astype(np.float32)
        return grad


def train(texts: list[bytes], toxic: np.ndarray, rounds: int = 2, steps: int = 150, seed: int = 5) -> ToxicityModel:
    """Train on labelled texts. Only a text's most telling windows carry its label, chosen anew in each round.

    Every fifth text of a class is kept back to set the scale of the scores.
    """
    rng = np.random.default_rng(seed)
    back = np.zeros(len(texts), bool)
    for label in (0, 1):
        back[np.flatnonzero(toxic == label)[4::5]] = True
    scale_texts, scale_toxic = ([t for t, b in zip(texts, back) if b], toxic[back]) if len(set(toxic[back])) == 2 else (texts, toxic)
    texts, toxic = [t for t, b in zip(texts, back) if not b], toxic[~back]
    w = Windows(texts)
    text, word = np.divmod(np.unique(np.repeat(w.text, WINDOW)[w.real.ravel()] * len(w.hashes) + w.words[w.real]), max(len(w.hashes), 1))
    yes = np.bincount(word, toxic[text], len(w.hashes))
    no = np.bincount(word, minlength=len(w.hashes)) - yes
    often = yes + no >= 3
    odds = np.log((yes + 1) / (toxic.sum() + 2)) - np.log((no + 1) / ((1 - toxic).sum() + 2))
    draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    p = {"words": draw(often.sum() + 1, _IN) * 0.1, "letters": draw(_TRIGRAMS, _IN) * 0.1, "in": draw(2, _IN, 3 * _STATE), "state": draw(2, _STATE, 3 * _STATE), "bias": np.zeros((2, 3 * _STATE), np.float32), "look": draw(2 * _STATE), "out": np.append(draw(2 * _STATE), 0).astype(np.float32)}
    p["words"][:-1, 0] = odds[often]  # start from how much more often toxic texts hold the word
    model = ToxicityModel(w.hashes[often], p)
    if not 0 < toxic.sum() < len(toxic):
        model.slope, model.shift = 0.0, 30.0 * (2 * float(toxic[:1].sum()) - 1)
        return model
    telling = np.where(w.real, np.where(often, odds, 0)[w.words], 0).max(1)
    m, v, step = {k: np.zeros_like(x) for k, x in p.items()}, {k: np.zeros_like(x) for k, x in p.items()}, 0
    for _ in range(rounds):
        order = np.lexsort((-telling, w.text))
        rank = np.arange(len(order)) - np.searchsorted(w.text[order], w.text[order])
        label = toxic[w.text]
        positive = order[(rank < 2) & (label[order] == 1)]
        negative = np.append(order[(rank < 2) & (label[order] == 0)], rng.choice(np.flatnonzero(label == 0), min(2000, (label == 0).sum()), replace=False))
        for _ in range(steps):
            step += 1
            some = np.concatenate([rng.choice(positive, 128), rng.choice(negative, 128)])
            for k, g in model.slopes(w.only(some), label[some].astype(np.float32)).items():
                m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.99 * v[k] + 0.01 * g**2
                p[k] -= (0.01 * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
        telling = model.logits(w)
    held = Windows(scale_texts)
    top = np.full(len(scale_texts), -20.0)
    np.maximum.at(top, held.text, model.logits(held))
    top = np.maximum(top, -20)
    # Clean texts weigh nine times as much as toxic ones, as they are far more common.
    a, b, weight = 1.0, 0.0, np.where(scale_toxic == 1, 0.1 / scale_toxic.mean(), 0.9 / (1 - scale_toxic.mean()))
    for _ in range(4000):
        e = (1 / (1 + np.exp(-np.clip(a * top + b, -30, 30))) - scale_toxic) * weight
        a, b = max(a - 0.01 * (e * top).mean(), 0.05), b - 0.3 * e.mean()
    model.slope, model.shift = float(a), float(b)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 3000) -> ToxicityModel:
    """Fit on texts of ``(doc_id, text)`` with a label in ``(doc_id, toxic)``: at most ``sample``, half of each class.

    Ids are chosen by a hash from the labels alone; only the texts of those are fetched.
    """
    texts, toxic = [], []
    for label in (0, 1):
        chosen = some_rows(labels.where(F.col("toxic") == label).select("doc_id"), ["doc_id"], sample)
        chosen = chosen.distinct().orderBy(F.xxhash64("doc_id")).limit(sample // 2)
        rows = docs.where("text is not null").join(F.broadcast(chosen), "doc_id")  # at most half the sample's ids
        found = rows.orderBy(F.xxhash64("doc_id", "text")).limit(sample // 2).select("text").toArrow()
        texts += as_bytes(found.column("text"))
        toxic += [label] * found.num_rows
    return train(texts, np.array(toxic, float)) if texts else train([b""], np.zeros(1))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold``); such columns are replaced.

    Every window of the whole text counts. Null and empty texts score like clean ones.
    """
    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    shape = docs.select(*kept).withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            score = model.scores(as_bytes(batch.column("text")))
            made = [pa.array(score), pa.array((score >= threshold).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *made], [*kept, "score", "predicted"])

    return docs.select(*kept).mapInArrow(run, shape)


def toxic_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    held_out = F.coalesce(share_of("doc_id", 3) == 1, F.lit(False))
    labels = spark.read.parquet(table_path(base_dir, "labels")).select("doc_id", "toxic")
    model = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
