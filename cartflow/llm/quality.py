"""Text quality by a generalised additive model with pairwise interactions.

Each feature of a text is cut into bins.  Boosted shallow trees visit the
features in turn, and all trees of one feature add up to one lookup table;
pairs of features that explain what is left get a table each.  Scoring adds
one table entry per feature and pair, so every part of a score can be read.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm import bytetext

# Byte classes counted per text: other, letter, capital, digit, blank, line end, symbol, sentence mark, non-ASCII.
_CLASS = np.zeros(256, np.int64)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[[32, 9]], _CLASS[10] = 1, 2, 3, 4, 5
_CLASS[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"]] = 6
_CLASS[[ord(c) for c in ".,;:!?'\"()-"]] = 7
_CLASS[128:] = 8
FEATURES = ["bytes", "letters", "capitals", "digits", "blanks", "line_ends", "symbols", "marks", "non_ascii", "exclaims",
            "repeated_bytes", "word_length", "distinct_words", "repeated_words"]


def features(column: pa.Array) -> np.ndarray:
    """One row of FEATURES per text, over the whole text; all but the first two sizes are shares."""
    out = []
    for _, _, data, at in bytetext.text_blocks(column):
        rows, size = len(at) - 1, np.diff(at)
        row = np.repeat(np.arange(rows), size)
        classes = np.bincount(row * 9 + _CLASS[data], minlength=rows * 9).reshape(rows, 9)
        again = np.bincount(row[1:][data[1:] == data[:-1]], minlength=rows)
        exclaims = np.bincount(row[data == 33], minlength=rows)
        starts, ends, first = bytetext.words(data, at, bytetext.NOT_SPACE)
        hashes, words = bytetext.slice_hashes(data, starts, ends), np.diff(first)
        of = np.repeat(np.arange(rows), words)
        twice = np.bincount(of[1:][hashes[1:] == hashes[:-1]], minlength=rows)
        keys = np.sort((hashes >> np.uint64(24)) | (of.astype(np.uint64) << np.uint64(40)))
        new = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
        distinct = np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=rows)
        letters = np.bincount(of, weights=ends - starts, minlength=rows)
        n, w = np.maximum(size, 1), np.maximum(words, 1)
        out.append(np.column_stack([np.log1p(size), classes[:, 1:] / n[:, None], exclaims / n, again / n,
                                    letters / w, distinct / w, twice / w]))
    return np.concatenate(out) if out else np.zeros((0, len(FEATURES)))


def _split(gradient: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    """The best cut of ordered bins in two, and its gain."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    left, right = g[:-1] ** 2 / (w[:-1] + 1), (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1)
    if not len(left):
        return 0, 0.0
    gain = left + right - g[-1] ** 2 / (w[-1] + 1)
    return int(np.argmax(gain)) + 1, float(gain.max())


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Leaf values of a tree over ordered bins, one per bin."""
    cut, gain = _split(gradient, weight) if depth else (0, 0.0)
    if gain <= 1e-9:
        return np.full(len(gradient), gradient.sum() / (weight.sum() + 1))
    return np.concatenate([_tree(gradient[:cut], weight[:cut], depth - 1), _tree(gradient[cut:], weight[cut:], depth - 1)])


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Leaf values of the best cut of a grid in four, and its gain."""
    g, w = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight))
    parts = [(f[1:-1, 1:-1], f[1:-1, -1:] - f[1:-1, 1:-1], f[-1:, 1:-1] - f[1:-1, 1:-1],
              f[-1, -1] - f[1:-1, -1:] - f[-1:, 1:-1] + f[1:-1, 1:-1]) for f in (g, w)]
    gain = sum(a ** 2 / (b + 1) for a, b in zip(*parts))
    if not gain.size:
        return np.zeros_like(gradient), 0.0
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    values = [a[i, j] / (b[i, j] + 1) for a, b in zip(*parts)]
    out = np.empty_like(gradient)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = values
    return out, float(gain[i, j])


@dataclass
class AdditiveModel:
    """A base log-odds, bin edges and a table per feature, and a table per pair."""
    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, f], "right") for f, e in enumerate(self.edges)])

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1."""
        b = self.bins(x)
        odds = self.base + sum(t[b[:, f]] for f, t in enumerate(self.tables))
        odds = odds + sum(t[b[:, i], b[:, j]] for i, j, t in self.pairs)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, bins: int = 24, rounds: int = 120, rate: float = 0.15,
        pairs: int = 6) -> AdditiveModel:
    """Boost one shallow tree per feature and round, then the most useful pairs likewise."""
    share = (y.sum() + 1) / (len(y) + 2)
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(0)
             for f in range(len(FEATURES))]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges], [])
    if not len(x):
        return model
    b, odds = model.bins(x), np.full(len(y), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-odds))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for f, table in enumerate(model.tables):
            g, w = slopes()
            step = rate * _tree(np.bincount(b[:, f], g, len(table)), np.bincount(b[:, f], w, len(table)), 2)
            table += step
            odds += step[b[:, f]]

    def grid(i: int, j: int) -> tuple[np.ndarray, float]:
        shape = len(model.tables[i]), len(model.tables[j])
        cell, (g, w) = b[:, i] * shape[1] + b[:, j], slopes()
        return _quadrants(*(np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in (g, w)))

    best = sorted(combinations(range(len(FEATURES)), 2), key=lambda p: -grid(*p)[1])[:pairs]
    model.pairs = [(i, j, np.zeros((len(model.tables[i]), len(model.tables[j])))) for i, j in best]
    for _ in range(rounds // 2):
        for i, j, table in model.pairs:
            step = rate * grid(i, j)[0]
            table += step
            odds += step[b[:, i], b[:, j]]
    return model


def train(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality",
          sample: int = 20_000) -> AdditiveModel:
    """Fit on about ``sample`` labelled documents, chosen by a hash of their key.

    Only their features reach the driver.  Labels other than 0 and 1 and
    labels without a document are ignored; with no labels, every text scores 0.5.
    """
    labels = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("__key"), F.col(label).alias("__label"))
    share = int(1e6 * min(1.0, sample / max(1, labels.count()))) + 1
    chosen = labels.where(F.pmod(F.xxhash64("__key"), F.lit(1_000_000)) < share)
    texts = docs.join(F.broadcast(chosen), F.col(key) == F.col("__key")).select("__key", "__label", text)

    def each(batches):
        for batch in batches:
            x = features(batch.column(2))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1).cast(pa.float64()), *map(pa.array, x.T)],
                                             ["key", "label", *FEATURES])

    kind = docs.schema[key].dataType.simpleString()
    rows = bytetext.bounded_batches(texts).mapInArrow(
        each, f"key {kind}, label double, " + ", ".join(f"{f} double" for f in FEATURES)).toArrow().sort_by("key")
    x = np.column_stack([rows.column(f).to_numpy() for f in FEATURES])
    return fit(x, rows.column("label").to_numpy())


def score(docs: DataFrame, model: AdditiveModel, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """``docs`` plus score, the probability of label 1, and predicted, 1 from ``threshold`` on.

    Null text scores as empty text; input columns of the two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch):
        p = shared.value.predict(features(batch.column(text)))
        return {"score": pa.array(p, pa.float64()), "predicted": pa.array((p >= threshold).astype(np.int32))}

    return bytetext.map_text(docs, "score double, predicted int", run)
