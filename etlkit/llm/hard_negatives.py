"""Mine hard negatives for contrastive training.

Vectors are scaled to whole numbers, so that scores are exact.  Inner products
are worked out in a residue number system: the components modulo a few small
primes are multiplied as float32 matrices, where no sum is ever rounded, and the
Chinese remainder theorem gives the signed score back.

Anchors travel to the tasks in blocks of bounded size, and all rows are read
once for the positives of a block and once for its negatives.  A task keeps only
the best rows of each anchor; a window over what the tasks have kept picks the
best of all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from etlkit.session import shared_root

#: Anchors that travel to the tasks at a time, and rows and anchors whose scores are worked out at a time.
BLOCK, ROWS, ANCHORS = 20_000, 4096, 256
#: Up to here float32 holds every whole number.
EXACT = 1 << 24
#: Scores are 64-bit numbers, so components end here for vectors of up to 1,024 of them.
LARGEST = 1 << 26


def primes_below(limit: int) -> Iterator[int]:
    """Odd primes below a limit, the largest first."""
    return (n for n in range(limit - 1 - limit % 2, 2, -2) if all(n % d for d in range(3, int(n**0.5) + 1, 2)))


def residues(vectors: np.ndarray, prime: int) -> np.ndarray:
    """Components modulo a prime, those nearest to zero."""
    rest = vectors % prime
    return (rest - prime * (rest > prime // 2)).astype(np.float32)


def scores(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows with all anchors, both matrices of int64."""
    width = max(rows.shape[1], 1)
    # No product is larger than the longest row times the longest anchor.
    most = int(np.sqrt(float((rows.astype(float) ** 2).sum(1).max(initial=0)) * float((anchors.astype(float) ** 2).sum(1).max(initial=0)))) + 2
    half = int((EXACT / width) ** 0.5)
    total, product = np.zeros((len(rows), len(anchors)), np.int64), 1
    for prime in primes_below(2 * half):
        if product > 2 * most:
            break
        found = (residues(rows, prime) @ residues(anchors, prime).T).astype(np.int64)
        # The next digit in the mixed number system of the primes so far; signed digits give signed scores.
        digit = (found - total) % prime * pow(product, -1, prime) % prime
        total += product * (digit - prime * (digit > prime // 2))
        product *= prime
    return total


def _matrix(column: pa.ListArray, width: int, scale: float) -> np.ndarray:
    """Scaled vectors as rows; shorter ones end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    out = np.zeros((len(column), max(width, int(sizes.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(scale * flat)
    return out


class Best:
    """The k best rows of each group so far: the highest scores, then the smallest ids."""

    def __init__(self, groups: int, k: int):
        self.k, self.found = k, [np.zeros((0, 2), np.int64) for _ in range(groups)]

    def add(self, group: int, ids: np.ndarray, score: np.ndarray) -> None:
        known = self.found[group]
        if len(known) == self.k:
            near = score >= known[-1, 1]
            ids, score = ids[near], score[near]
        if len(ids):
            both = np.concatenate([known, np.stack([ids, score], 1)])
            both = both[np.lexsort((both[:, 0], -both[:, 1]))]
            new = np.ones(len(both), bool)  # repeated rows count once
            new[1:] = (both[1:] != both[:-1]).any(1)
            self.found[group] = both[new][: self.k]

    def rows(self, names: list[str], *keys: np.ndarray) -> pa.RecordBatch:
        """A row for each that was kept: the group's keys, then id and score."""
        owner = np.repeat(np.arange(len(self.found)), [len(f) for f in self.found])
        rows = np.concatenate([np.zeros((0, 2), np.int64), *self.found])
        return pa.record_batch([*(pa.array(k[owner]) for k in keys), pa.array(rows[:, 0]), pa.array(rows[:, 1])], names=names)


def _tiles(batches: Iterator[pa.RecordBatch], vectors: np.ndarray, scale: float) -> Iterator[tuple]:
    """(ids, labels, anchor, its scores) for every anchor, some rows at a time."""
    for whole in batches:
        for start in range(0, whole.num_rows, ROWS):
            batch = whole.slice(start, ROWS)
            rows = _matrix(batch.column(2), vectors.shape[1], scale)
            ids, labels = (batch.column(i).to_numpy() for i in (0, 1))
            wide = np.pad(vectors, ((0, 0), (0, rows.shape[1] - vectors.shape[1])))
            for first in range(0, len(wide), ANCHORS):
                found = scores(rows, wide[first : first + ANCHORS])
                for i in range(found.shape[1]):
                    yield ids, labels, first + i, found[:, i]


def _positives(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, k: int, scale: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(ids), k)
        for row_ids, row_labels, a, score in _tiles(batches, vectors, scale):
            same = (row_labels == labels[a]) & (row_ids != ids[a])
            best.add(a, row_ids[same], score[same])
        yield best.rows(["anchor_id", "positive_id", "positive_score"], ids)

    return run


def _negatives(
    ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, positives: np.ndarray, k: int, share: tuple[int, int], scale: float
) -> Callable:
    """positives: rows of (number of the anchor, id, score), sorted."""
    borders = np.searchsorted(positives[:, 0], np.arange(len(ids) + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(positives), k)
        for row_ids, row_labels, a, score in _tiles(batches, vectors, scale):
            other = row_labels != labels[a]
            row_ids, score = row_ids[other], score[other]
            for p in range(borders[a], borders[a + 1]):
                near = (100 * score >= share[0] * positives[p, 2]) & (100 * score <= share[1] * positives[p, 2])
                best.add(p, row_ids[near], score[near])
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        yield best.rows(names, ids[positives[:, 0]], positives[:, 1], positives[:, 2])

    return run


def _first(rows: DataFrame, keys: list[str], score: str, row: str, k: int) -> DataFrame:
    """The k best of what the tasks have kept for each key, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), F.col(row))
    return rows.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, share: tuple[int, int] = (50, 95), scale: float = 256.0
) -> DataFrame:
    """Hard negatives for the rows of vectors(vec_id, embedding, label) that anchors marks.

    Components are multiplied by scale and rounded down; a score is the inner
    product with the anchor.  Higher scores come first, then smaller ids.  An
    anchor's positives are the first so many other rows of its label.  For each
    of them, the first so many rows of other labels are returned whose score
    lies between the two shares, in percent, of the positive's.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.  Rows with a NULL id, label, vector or component take no
    part, nor do those with a component that is not finite or, scaled, beyond
    LARGEST.  Rows that are repeated count once.  Shorter vectors count as if
    they ended in zeros.
    """
    shared_root(vectors.sparkSession)
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    rows = vectors.filter("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").filter(usable)
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"), anchors.alias("asks"))
    asking = rows.filter("asks").drop("asks").dropDuplicates(["vec_id"]).checkpoint()
    rows = rows.drop("asks")
    blocks = -(-asking.count() // BLOCK)
    found = []
    for number in range(blocks):
        own = asking.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).orderBy("vec_id").toArrow().combine_chunks()
        if not own.num_rows:
            continue
        ids, labels = (own.column(i).to_numpy() for i in (0, 1))
        matrix = _matrix(own.column(2).chunk(0), 0, scale)
        near = rows.mapInArrow(_positives(ids, labels, matrix, positives, scale), "anchor_id long, positive_id long, positive_score long")
        near = _first(near, ["anchor_id"], "positive_score", "positive_id", positives).orderBy("anchor_id", "rank").toArrow()
        near = np.stack([near.column(i).to_numpy() for i in range(3)], 1)
        near[:, 0] = np.searchsorted(ids, near[:, 0])
        kept = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
        found.append(rows.mapInArrow(_negatives(ids, labels, matrix, near, negatives, share, scale), kept))
    if not found:
        return rows.limit(0).selectExpr(*[f"vec_id AS {c}" for c in ("anchor_id", "positive_id")], "0 AS rank", *[f"vec_id AS {c}" for c in ("negative_id", "positive_score", "negative_score")])
    last = _first(reduce(DataFrame.union, found), ["anchor_id", "positive_id", "positive_score"], "negative_score", "negative_id", negatives)
    return last.select("anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score")
