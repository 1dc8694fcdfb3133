"""Language identification by the nearest of several centroids per language.

A document is a TF-IDF vector of its letters' byte trigrams, hashed to a fixed
number of dimensions and scaled to length one.  Each language has several
centroids (spherical k-means over its labelled documents), because one
language holds several kinds of text.  The nearest centroid by cosine names
the language; a document too far from it is rejected.  Few trigrams can't
point the same way as a centroid of thousands, so a short text may be farther.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.llm import bytetext

DIMENSIONS = 4096
UNKNOWN = "und"
FULL_TERMS = 300  # distinct trigrams from which a text is long enough to judge as it is
_ROWS = 128  # documents per dense block, so that counting stays in the CPU cache

# Letters and all non-ASCII bytes; everything else separates words.
_LETTERS = np.full(256, 32, np.uint32)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    """Centroids, the language of each, and the least closeness that each accepts."""
    languages: list[str]
    centroids: np.ndarray
    accepts: np.ndarray
    idf: np.ndarray


def term_vectors(column: pa.Array) -> np.ndarray:
    """Per row, log(1 + count) of every trigram around a letter, by hashed dimension."""
    out = np.zeros((len(column), DIMENSIONS), np.float32)
    for first, end, data, at in bytetext.text_blocks(column):
        letters = _LETTERS[data]
        padded = np.full(len(letters) + 2, 32, np.uint32)
        padded[1:-1] = letters
        code = (padded[:-2] << 16) | (letters << 8) | padded[2:]
        bucket = (code * np.uint32(2654435761)) >> np.uint32(20)
        for a in range(0, end - first, _ROWS):
            b = min(a + _ROWS, end - first)
            part = slice(at[a], at[b])
            row = np.repeat(np.arange(b - a), np.diff(at[a:b + 1]))
            keep = letters[part] != 32
            flat = row[keep] * DIMENSIONS + bucket[part][keep]
            counts = np.bincount(flat, minlength=(b - a) * DIMENSIONS)
            out[first + a:first + b] = np.log1p(counts).reshape(b - a, DIMENSIONS)
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _closeness(cosine: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """The cosine over what a text with so many distinct trigrams can reach."""
    return cosine / np.sqrt(np.clip((terms > 0).sum(axis=1), 1, FULL_TERMS) / FULL_TERMS)


def _cluster(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; each next start is the vector farthest from those chosen."""
    centres = _unit(x.mean(axis=0, keepdims=True))
    while len(centres) < min(k, len(x)):
        centres = np.vstack([centres, x[np.argmin((x @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        own = (x @ centres.T).argmax(axis=1)
        sums = np.stack([x[own == i].sum(axis=0) for i in range(len(centres))])
        centres = _unit(sums[np.bincount(own, minlength=len(centres)) > 0])
    return centres


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          sample: int = 4000, per_language: int = 4, slack: float = 0.4) -> LanguageModel:
    """Fit centroids on about ``sample`` labelled documents, shared evenly by the languages.

    The sample is chosen by a hash of ``key``, and only fixed-size vectors
    reach the driver, however long the texts are.  ``slack`` times the lowest
    percentile of closeness within a language is its rejection bound.
    Rows without a label or text are ignored; with no labelled rows the model
    is empty and names every document ``und``.
    """
    labelled = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(lang).count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32), np.zeros(0), np.ones(DIMENSIONS))
    share = F.create_map(*[F.lit(v) for n, c in counts.items()
                           for v in (n, int(1e6 * min(1.0, sample / len(counts) / c)) + 1)])
    chosen = labelled.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < F.element_at(share, F.col(lang)))

    def vectors(batches):
        for batch in batches:
            found = term_vectors(batch.column(1)).astype(np.float16)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([v.tobytes() for v in found], pa.binary())], ["lang", "vector"])

    rows = bytetext.bounded_batches(chosen).select(F.col(lang).alias("lang"), text).mapInArrow(vectors, "lang string, vector binary").toArrow()
    names = np.array(rows.column("lang").to_pylist(), object)
    x = np.frombuffer(b"".join(rows.column("vector").to_pylist()), np.float16).reshape(-1, DIMENSIONS)
    order = sorted(range(len(names)), key=lambda i: (names[i], x[i].tobytes()))
    names, x = names[order], x[order].astype(np.float32)
    terms = x
    idf = (np.log((1 + len(x)) / (1 + (x > 0).sum(axis=0))) + 1).astype(np.float32)
    x = _unit(x * idf)
    languages, centroids, accepts = [], [], []
    for name in sorted(set(names)):
        own = x[names == name]
        centres = _cluster(own, per_language)
        centroids.append(centres)
        languages += [str(name)] * len(centres)
        close = _closeness((own @ centres.T).max(axis=1), terms[names == name])
        accepts += [slack * float(np.quantile(close, 0.01))] * len(centres)
    return LanguageModel(languages, np.vstack(centroids).astype(np.float32), np.array(accepts), idf)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` plus lang_pred, score (cosine, 0 to 1) and rejected.

    Text that is null or has no letter is ``und``, scores 0 and is rejected.
    A rejected document still carries its nearest language.  Ties go to the
    language that sorts first.  Input columns of these three names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch):
        m = shared.value
        known = np.array(batch.column("__has_letter").to_pylist(), bool)
        best, score, close = np.zeros(len(known), np.int64), np.zeros(len(known)), np.zeros(len(known))
        column = batch.column(text)
        for a in range(0, len(known) if m.languages else 0, _ROWS):
            terms = term_vectors(column.slice(a, _ROWS))
            cosines = _unit(terms * m.idf) @ m.centroids.T
            best[a:a + _ROWS], score[a:a + _ROWS] = cosines.argmax(axis=1), cosines.max(axis=1)
            close[a:a + _ROWS] = _closeness(score[a:a + _ROWS], terms)
        known &= bool(m.languages)
        score = np.where(known, np.clip(score, 0, 1), 0.0)
        far = ~known | (close < m.accepts[best]) if m.languages else ~known
        return {"lang_pred": pa.array([m.languages[i] if k else UNKNOWN for i, k in zip(best, known)], pa.string()),
                "score": pa.array(score, pa.float64()), "rejected": pa.array(far)}

    found = bytetext.map_text(docs.withColumn("__has_letter", has_letter(F.col(text))),
                              "lang_pred string, score double, rejected boolean", run)
    return found.drop("__has_letter")
