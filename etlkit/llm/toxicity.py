"""Score documents for toxic passages.

Training compares in how many toxic and in how many clean documents a word
occurs: log-odds with a Dirichlet prior that follows the word's share of all
documents (Monroe, Colaresi and Quinn 2008).  Beginnings of words count as
features too, for forms that training did not see.

Scoring walks a document once.  Words that speak for toxicity add to a running
total, all others take a little from it, and the walk yields every
maximal-scoring segment (Ruzzo and Tompa 1999).  Longer texts reach higher
totals by chance, so the sum of the segments is measured against the
extreme-value distribution that clean documents of that length follow, and a
logistic curve turns the result into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etlkit.llm.rows import packed, pieces
from etlkit.session import shared_root

WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6)
#: Bounds of what training gathers: labelled documents, and features of the model.
TRAINING_DOCS = 50_000
FEATURES = 20_000
#: What the prior weighs, in documents.  A feature counts with its log-odds less ERRORS standard errors, if that is
#: LEAST_ODDS at least.  The limit is the same for any number of documents, so words that clean documents of a
#: language hold too still count; what they add by chance is part of what clean texts reach.
PRIOR_DOCS, ERRORS, LEAST_ODDS = 30.0, 2.0, 1.0
#: Words whose features or weights a task keeps at hand, and features that it counts before it passes them on.
REMEMBERED, COUNTED = 100_000, 200_000
#: What a word without weight takes from a segment.
DROP = 0.05


def features(word: str) -> tuple[str, ...]:
    """The word itself and its beginnings, which end in *."""
    return (word, *(word[:n] + "*" for n in STEMS if len(word) >= n))


def segments(weights: list[tuple[int, float]], drop: float = DROP) -> list[tuple[float, int, int]]:
    """All maximal-scoring segments as (score, first word, last word).

    weights are the (position, weight) of words with a positive weight, in
    order; every other word weighs -drop.  Linear in the number of weights.
    """
    found: list[list] = []  # [total before, total after, first, last, the nearest earlier one that starts lower]
    total, at = 0.0, -1
    for place, weight in weights:
        total -= drop * (place - at - 1)
        new = [total, total + weight, place, place, None]
        total, at = new[1], place
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][0] >= new[0]:
                j = found[j][4]
            new[4] = j
            if j < 0 or found[j][1] >= new[1]:
                found.append(new)
                break
            new[0], new[2] = found[j][0], found[j][2]
            del found[j:]
    return [(after - before, first, last) for before, after, first, last, _ in found]


class WordWeights(dict):
    """Weights of words, worked out when first asked for; the longest feature that training knows speaks for a word."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        own = [self.weights[f] for f in (word, *features(word)[:0:-1]) if f in self.weights]
        self[word] = own[0] if own else 0.0
        return self[word]

    def look_up(self, words: list[str]) -> list[float]:
        if len(self) > REMEMBERED:
            self.clear()
        return list(map(self.__getitem__, words))


@dataclass(frozen=True)
class ToxicityModel:
    """Feature weights, the extreme-value location and scale, and the logistic curve."""

    weights: dict[str, float]
    location: tuple[float, float] = (0.0, 0.0)
    scale: float = 1.0
    curve: tuple[float, float] = (-3.0, 1.0)

    @cached_property
    def of_words(self) -> WordWeights:
        """The weight of every word."""
        return WordWeights(self.weights)

    def passages(self, text: str) -> tuple[int, list[tuple[float, int, int]]]:
        """Number of words and maximal segments of a text."""
        words = WORD.findall(text.lower())
        weights = self.of_words.look_up(words)
        return len(words), segments([(i, weights[i]) for i in compress(count(), weights)])

    def surprise(self, n_words: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Totals of segments in units of what clean texts of that length reach by chance."""
        return (total - self.location[0] - self.location[1] * np.log1p(n_words)) / self.scale

    def probability(self, surprise: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.curve[0] + self.curve[1] * surprise, -30, 30)))


class WordFeatures(dict):
    """Features of words, worked out when first asked for."""

    def __missing__(self, word: str) -> tuple[str, ...]:
        self[word] = features(word)
        return self[word]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen, known = {0: Counter(), 1: Counter()}, WordFeatures()

    def rows() -> pa.RecordBatch:
        names = sorted(seen[0].keys() | seen[1].keys())
        return pa.record_batch(
            [pa.array(names, pa.string()), *(pa.array([seen[k][f] for f in names], pa.int64()) for k in (1, 0))],
            names=["feature", "toxic", "clean"],
        )

    for batch in pieces(batches, limit=1 << 20):
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words = set(WORD.findall((text or "").lower()))
            seen[toxic].update(set(chain.from_iterable(map(known.__getitem__, words))))
            seen[toxic][""] += 1  # documents
        if len(seen[0]) + len(seen[1]) > COUNTED:
            yield rows()
            seen = {0: Counter(), 1: Counter()}
        if len(known) > REMEMBERED:
            known.clear()
    yield rows()


def _measure(model: ToxicityModel, batch: pa.RecordBatch) -> tuple[list[int], list[list[tuple[float, int, int]]]]:
    both = [model.passages(t or "") for t in batch.column(1).to_pylist()]
    return [n for n, _ in both], [s for _, s in both]


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from docs(doc_id, text) that labels(doc_id, toxic) marks 1 or 0.

    Uses at most TRAINING_DOCS labelled documents, chosen by a hash of their
    id; of equal texts one is used.  Other labels are ignored.  Without both
    kinds of documents the model scores everything alike, below one half.
    """
    shared_root(docs.sparkSession)
    sample = (
        labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL")
        .groupBy(F.col("doc_id").alias("labelled_id"))
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(TRAINING_DOCS)
    )
    known = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id"))
        .groupBy(F.xxhash64("text").alias("same"))
        .agg(F.max(F.struct("toxic", "text")).alias("doc"))
        .select("doc.toxic", "doc.text")
    )
    counts = (
        known.mapInArrow(_count, "feature string, toxic long, clean long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .checkpoint()  # read twice below
    )
    totals = counts.filter("feature = ''").first()
    if totals is None or not totals.toxic or not totals.clean:
        return ToxicityModel({})
    n1, n0 = float(totals.toxic), float(totals.clean)
    prior = PRIOR_DOCS * (F.col("toxic") + F.col("clean")) / (n1 + n0)
    one, none = F.col("toxic") + prior, F.col("clean") + prior
    # One document more than there are, so that a word of all documents has finite odds.
    odds = F.log(one / (n1 + PRIOR_DOCS + 1 - one)) - F.log(none / (n0 + PRIOR_DOCS + 1 - none))
    top = (
        counts.filter("feature != '' AND toxic > 1")
        .select("feature", (odds - ERRORS * F.sqrt(1 / one + 1 / none)).alias("odds"))
        .filter(F.col("odds") >= LEAST_ODDS)
        .orderBy(F.desc("odds"), "feature")
        .limit(FEATURES)
    )
    model = ToxicityModel({r.feature: r.odds for r in top.collect()})
    return _calibrate(model, known)


def _calibrate(model: ToxicityModel, known: DataFrame) -> ToxicityModel:
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            n_words, found = _measure(model, batch)
            sums = pa.array([sum(s[0] for s in f) for f in found], pa.float64())
            yield pa.record_batch([batch.column(0), pa.array(n_words, pa.int64()), sums], names=["toxic", "n", "total"])

    rows = known.mapInArrow(totals, "toxic int, n long, total double").toPandas()
    toxic, n, total = rows["toxic"].to_numpy(), rows["n"].to_numpy(), rows["total"].to_numpy()
    clean = toxic == 0
    # Gumbel by moments: the location grows with the logarithm of the length.
    x = np.stack([np.ones(clean.sum()), np.log1p(n[clean])], 1)
    (a, b), *_ = np.linalg.lstsq(x, total[clean], rcond=None)
    scale = max(1.0, float(np.std(total[clean] - x @ (a, b))) * np.sqrt(6) / np.pi)
    model = ToxicityModel(model.weights, (float(a) - 0.5772 * scale, float(b)), scale)
    x = np.stack([np.ones(len(n)), model.surprise(n, total)], 1)
    curve = np.zeros(2)
    for _ in range(50):  # Newton steps of a logistic regression with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (toxic - p) - 0.01 * curve
        curve = curve + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
    return ToxicityModel(model.weights, model.location, scale, (float(curve[0]), float(max(curve[1], 0.0))))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """docs as doc (all columns but the text) and text, with score and passages.

    score lies between 0 and 1, higher where toxicity is likelier; passages are
    the maximal segments (score, first and last word, strongest first).  NULL
    and empty texts have no passages and the lowest score.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            n_words, found = _measure(model, batch)
            total = np.array([sum(s[0] for s in f) for f in found], float)
            scores = model.probability(model.surprise(np.array(n_words, float), total))
            spans = [[{"score": s, "first": a, "last": b} for s, a, b in sorted(f, reverse=True)] for f in found]
            spans = pa.array(spans, pa.list_(pa.struct([("score", pa.float64()), ("first", pa.int64()), ("last", pa.int64())])))
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(scores), spans], names=["doc", "text", "score", "passages"]
            )

    rows = packed(docs)
    schema = rows.selectExpr("*", "0D AS score", "CAST(array() AS array<struct<score: double, first: long, last: long>>) AS passages").schema
    return rows.mapInArrow(run, schema)
