"""Draw documents that resemble a target text collection.

Runs of one to three words are hashed to a fixed number of buckets.  A bucket's
gain says how much more frequent it is in the target than in the documents, and
a document weighs as much as its runs gain together.  With Gumbel noise added,
the highest scores are a weighted sample without replacement (importance
resampling: Xie et al. 2023, "Data selection for language models via importance
resampling").

Scores are written once.  The lowest score that is drawn is found by bisection:
each job counts how many documents reach some thresholds and leaves a fraction
of the range.  A second bisection, over ids, splits the documents that have just
this score.  Only documents that are drawn are sorted, by range partitions.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from etlkit.llm.decontamination import words
from etlkit.llm.rows import pieces, texts
from etlkit.session import shared_root

BUCKETS, LONGEST_RUN = 10_000, 3
#: Thresholds that one job counts for; a range shrinks to this fraction of itself.
THRESHOLDS = 32
#: Words of a text that are hashed at a time.
STRETCH = 100_000
LAST_ID = (1 << 63) - 1


def run_buckets(parts: list[bytes]) -> Iterator[np.ndarray]:
    """The buckets of all runs of one to LONGEST_RUN words, joined by one space."""
    for start in range(0, len(parts), STRETCH):
        # A checksum goes on from that of the run without its last word.
        stretch = parts[start : start + STRETCH + LONGEST_RUN - 1]
        sums = list(map(crc32, stretch))
        spaced = [b" " + w for w in stretch]
        for n in range(LONGEST_RUN):
            if n:
                sums = list(map(crc32, spaced[n:], sums))
            yield np.array(sums[:STRETCH], np.int64) % BUCKETS


def count_buckets(docs: DataFrame) -> np.ndarray:
    """How many runs of words of all texts of docs(text) fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in pieces(batches, text=0):
            for text in texts(batch, 0):
                for found in run_buckets(words(text)):
                    total += np.bincount(found, minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    found = docs.select(F.col("text").cast("string")).mapInArrow(run, "bucket long, n long")
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # BUCKETS rows at most
        counts[row.bucket] = row.n
    return counts


def gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's shares in the target and in the documents, each count raised by one."""
    own_total, target_total = int(own.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratios = ((t + 1) * own_total / ((s + 1) * target_total) for s, t in zip(own.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def noise(doc_id: str, seed: int) -> int:
    """Thousandths of a Gumbel-distributed number that depends on the id and the seed alone."""
    uniform = (int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
    return math.floor(-1000 * math.log(-math.log(uniform)))


def _score(gain: np.ndarray, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = []
            for doc_id, text in zip(batch.column(2).to_pylist(), texts(batch), strict=True):
                parts = words(text)
                found = [(len(b), int(gain[b].sum())) for b in run_buckets(parts)]
                weight = sum(w for _, w in found)
                rows.append((len(parts), sum(n for n, _ in found), weight, weight + noise(doc_id or "", seed)))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.record_batch([batch.column(0), *map(pa.array, columns)], names=["doc_id", "n_words", "n_features", "weight", "score"])

    return run


def reached_by(rows: DataFrame, value: Column, n: int) -> int:
    """The greatest whole number that value reaches in at least n of the rows; there must be so many."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        step = -(-(high - low) // THRESHOLDS)
        cuts = range(low + step, high + 1, step)
        counts = rows.agg(*[F.count_if(value >= c) for c in cuts]).first()
        low = max([low, *(c for c, k in zip(cuts, counts, strict=True) if k >= n)])
        high = min(high, low + step - 1)
    return low


def _ranked(drawn: DataFrame, order: list[Column], n: int) -> DataFrame:
    """drawn with rank, 1 for the first in order; repeated ids that are left over after n rows have none."""
    # The id holds the partition and, below 33 bits, the place in it.
    placed = drawn.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("place", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(part.alias("part")).count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    rank = F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(starts, part == F.col("part")).withColumn("rank", F.when(rank <= n, rank)).drop("place", "part", "start")


def draw(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Rank the percent of docs(doc_id, text) that a weighted draw towards target(text) takes.

    Words are runs of ASCII letters (A-Z as a-z), digits and non-ASCII
    characters.  Only documents with least_words take part in the draw; percent
    is of their number, rounded down.  Returns for every document doc_id,
    n_features (runs of one to three words), weight, score and rank (1 for the
    highest score, then by doc_id; NULL where not drawn).  NULL and empty texts
    weigh 0.  Rows without an id come last among equal scores.  Of repeated
    ids, as many rows are ranked as the draw has room for.
    """
    shared_root(docs.sparkSession)
    gain = gains(count_buckets(docs), count_buckets(target))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("doc_id").cast("string").alias("name"))
    scored = rows.mapInArrow(_score(gain, seed), "doc_id long, n_words long, n_features long, weight long, score long").checkpoint()
    enough = F.col("n_words") >= least_words
    able = scored.filter(enough)
    n = able.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not n:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    known_id = F.coalesce("doc_id", F.lit(LAST_ID))
    early = F.bitwise_not(known_id)  # greater for smaller ids
    lowest = reached_by(able, F.col("score"), n)
    above = able.filter(F.col("score") > lowest).count()
    first = reached_by(able.filter(F.col("score") == lowest), early, n - above)
    taken = enough & ((F.col("score") > lowest) | (F.col("score") == lowest) & (early >= first))
    ranked = _ranked(scored.filter(taken).select(*columns), [F.col("score").desc(), known_id.asc()], n)
    return ranked.select(*columns, "rank").union(scored.filter(~taken).select(*columns, F.lit(None).cast("long")))
