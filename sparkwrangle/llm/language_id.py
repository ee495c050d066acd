"""Language identification with error-correcting output codes.

Every learned language has a codeword of bits. One linear classifier per bit, over hashed
letter trigrams, predicts that bit; the language whose codeword loses least against the
bit scores is chosen, each bit weighted by how reliable its classifier was in training.

Some codeword always loses least, and a text that mixes two learned languages can lose as much as
gibberish. So texts of no learned language are told by how common their trigrams are in the learned ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwrangle.llm.words import as_bytes, slices
from sparkwrangle.sources.tables import table_path

UNKNOWN = "und"
_SIZE = 4096  # hashed trigrams
_SLACK = 40
#: Lower case comes before; every byte below 128 that is no letter counts as a space.
_LETTERS = np.array([b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def trigram_shares(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """For each text, the square roots of its trigrams' shares, over its whole length."""
    lower = as_bytes(pc.utf8_lower(texts))
    out = np.zeros((len(lower), _SIZE), np.float32)
    for row, text in enumerate(lower):
        x = _LETTERS[np.frombuffer(b" " + text + b" ", np.uint8)]
        if len(x) > 2:
            code = (x[:-2] << np.uint32(16)) | (x[1:-1] << np.uint32(8)) | x[2:]
            out[row] = np.bincount((code * np.uint32(2654435761)) >> np.uint32(20), minlength=_SIZE)
            out[row, (32 * 65793 * 2654435761 % 2**32) >> 20] = 0  # three spaces say nothing
    return np.sqrt(out / np.maximum(out.sum(1, keepdims=True), 1))


def codewords(classes: int, seed: int = 7) -> np.ndarray:
    """A row of -1 and 1 for each class: every split of up to six classes, else well separated random bits."""
    if classes <= 6:
        splits = np.arange(1, 2 ** max(classes - 1, 0))
        rest = 1 - 2 * ((splits[None, :] >> np.arange(max(classes - 1, 0))[:, None]) & 1)
        return np.vstack([np.ones((1, len(splits)), int), rest])[:classes]
    rng, bits = np.random.default_rng(seed), 8 * int(np.ceil(np.log2(classes)))
    found = (rng.choice([-1, 1], (classes, bits)) for _ in range(200))
    return max(found, key=lambda m: (m @ m.T - 2 * bits * np.eye(classes)).max() * -1)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray
    commonness: np.ndarray
    least_fit: float

    def fits(self, shares: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether texts of these sizes in bytes fit a learned language.

        Their trigrams may lack ``_SLACK`` bits in all, so that a name or an address in a text
        of a few words does not decide. In long texts only the mean counts.
        """
        return sizes * (self.least_fit - shares**2 @ self.commonness) <= _SLACK

    def decode(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of the nearest codeword and how clearly it wins, as shares that sum to 1 over all."""
        if len(self.languages) == 1:
            return np.zeros(len(shares), int), np.ones((len(shares), 1))
        bits = shares @ self.weights[:-1] + self.weights[-1]
        loss = (np.logaddexp(0, -bits[:, None, :] * self.codes[None]) * self.reliability).sum(2)
        odds = np.exp(loss.min(1, keepdims=True) - loss)
        return loss.argmin(1), odds / odds.sum(1, keepdims=True)


def trigram_commonness(shares: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, float]:
    """For each trigram, log2 of how much more common it is in the learned languages than by chance, and the least mean for a text.

    A trigram counts as in the language that uses it most, so mixed texts fit as well as others.
    Texts must reach half of what the median text reaches in the language that fits worst:
    chance gives 0 or less, and held-out texts, mixed or not, stay well above the half.
    """
    languages = np.unique(names)
    columns = [slice(i, i + 256) for i in range(0, _SIZE, 256)]  # some at a time, as squares of all take as much memory as the shares
    most = np.max([np.concatenate([(shares[names == x, c] ** 2).mean(0) for c in columns]) for x in languages], 0)
    unseen = max(0.01, 1 / (1 + len(shares)))
    commonness = np.log2((1 - unseen) * _SIZE * most / most.sum() + unseen)
    reached = np.concatenate([shares[i : i + 256] ** 2 @ commonness for i in range(0, len(shares), 256)])
    return commonness, min(float(np.median(reached[names == x])) for x in languages) / 2


def some_rows(rows: DataFrame, by: list[str], about: int) -> DataFrame:
    """About so many of the rows, all if there are fewer, chosen by a hash, so that no task gets to see them all."""
    share = about / max(rows.count(), 1)
    return rows.where(F.pmod(F.xxhash64(F.lit("some"), *by), F.lit(1 << 40)) < int(share * (1 << 40))) if share < 1 else rows


def fit_languages(labelled: DataFrame, sample: int = 4000, steps: int = 300) -> LanguageModel:
    """Fit on at most ``sample`` rows of ``(doc_id, text, lang)``, chosen by a hash so that any run takes the same."""
    rows = some_rows(labelled.where("lang is not null"), ["doc_id", "text"], 2 * sample).where(F.col("text").rlike(r"\p{L}"))
    rows = rows.orderBy(F.xxhash64("doc_id", "text")).limit(sample)
    schema = "lang string, used binary, shares array<float>"  # a text has few of the trigrams, so only their shares are collected

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shares = trigram_shares(batch.column("text"))
            used = shares > 0
            lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(used.sum(1))).astype(np.int32), shares[used])
            bits = pa.array([row.tobytes() for row in np.packbits(used, axis=1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("lang"), bits, lists], ["lang", "used", "shares"])

    found = rows.select("text", "lang").mapInArrow(features, schema).toArrow()
    names = np.array(found.column("lang").to_pylist(), object)
    languages = sorted(set(names))
    codes = codewords(len(languages))
    if not languages:
        return LanguageModel(languages, codes, np.zeros((_SIZE + 1, 0)), np.zeros(0), np.zeros(_SIZE), 0.0)
    x = np.zeros((len(names), _SIZE + 1), np.float32)
    x[:, -1] = 1
    bits = np.frombuffer(b"".join(found.column("used").to_pylist()), np.uint8)
    x[:, :-1][np.unpackbits(bits).view(bool).reshape(-1, _SIZE)] = pc.list_flatten(found.column("shares")).to_numpy()
    fit = trigram_commonness(x[:, :-1], names)
    if len(languages) == 1:
        return LanguageModel(languages, codes, np.zeros((_SIZE + 1, 0)), np.zeros(0), *fit)
    y = codes[np.searchsorted(languages, names)].astype(np.float32)
    w, m, v = (np.zeros((_SIZE + 1, codes.shape[1]), np.float32) for _ in range(3))
    for step in range(1, steps + 1):  # Adam on the logistic loss of every bit at once
        slope = x.T @ (-y / (1 + np.exp(np.clip(y * (x @ w), -30, 30)))) / len(x) + 1e-5 * w
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        w -= 0.3 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    right = ((x @ w) * y > 0).mean(0)
    reliability = np.log((right + 0.01) / (1.01 - right))
    return LanguageModel(languages, codes, w, reliability / max(reliability.mean(), 1e-6), *fit)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", margin: float = 0.2) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1), ``ambiguous`` and ``foreign``; such columns of ``docs`` are replaced.

    Whole texts count. A null text and one without any letter give ``und`` with score 0, as do all
    if no language was learned. ``ambiguous`` marks texts whose two best languages lie less than
    ``margin`` apart, or that have none; ``foreign`` those that fit no learned language (see
    ``trigram_commonness``), though the nearest one is named.
    """
    new = ["lang_pred", "score", "ambiguous", "foreign"]
    kept = [c for c in docs.columns if c not in new]
    shape = docs.select(*kept).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "ambiguous": F.lit(True), "foreign": F.lit(True)}).schema
    flagged = docs.select(*kept, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("_letters"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            usable = batch.column("_letters").to_numpy(zero_copy_only=False) & bool(model.languages)
            if model.languages:
                shares = trigram_shares(batch.column(text))
                fits = model.fits(shares, pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
                best, odds = model.decode(shares)
                top = np.sort(odds, 1)
                gap = top[:, -1] - (top[:, -2] if top.shape[1] > 1 else 0)
                score, names = top[:, -1], np.array(model.languages, object)[best]
            else:
                fits, score, gap, names = usable, np.zeros(len(usable)), np.zeros(len(usable)), np.full(len(usable), UNKNOWN, object)
            names = np.where(usable, names, UNKNOWN)
            made = [pa.array(names, pa.string()), pa.array(np.where(usable, score, 0.0).astype(float)), pa.array(~usable | (gap < margin)), pa.array(~usable | ~fits)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *made], [*kept, *new])

    return flagged.mapInArrow(run, shape)


def share_of(key: str, parts: int) -> Column:
    """A stable number below ``parts`` for each id, the same in any run."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def document_languages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    held_out = F.coalesce(share_of("doc_id", 4) == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out).select("doc_id", "text", "lang"))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous", "foreign")
