"""Remove long passages that occur more than once in a corpus, byte by byte.

Every string of so many bytes names one of its own short grams as its anchor:
the one with the smallest hash, the first of them if there are several.  Equal
strings have equal anchors at equal places, so strings only need to be compared
where anchors are equal, and consecutive strings mostly share their anchor.

A stretch of strings with one anchor is compared as a whole first.  Stretches
that occur twice hold nothing but repeated strings.  What is left are the ends
of common passages: there the strings of all stretches with that anchor are put
in suffix order.  Where neighbours in that order agree in all bytes, every
string but the first of the run has a previous occurrence (its longest previous
factor is long enough), and the first has a later one.

Anchors with very many different stretches are cut up: their strings are
counted by hash across the cluster instead of in one task.  Before that, short
runs of strings go whose common bytes occur only once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from etlkit.llm.rows import pieces, texts
from etlkit.llm.shingles import mix, running_hash
from etlkit.session import shared_root

#: The most different stretches of one anchor that a task puts in suffix order.
GROUP = 1000
#: Strings that are dropped together if nothing that they have in common occurs twice.
STEP = 16
_LOW = np.uint64((1 << 32) - 1)


def stretches(data: bytes, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of strings of length bytes in documents that lie one after the other.

    starts holds where each document begins, and the end of the last.  Returns
    for each stretch the hash of its anchor, the hash of its bytes, its document,
    its first string's start in the document, and its number of strings.
    """
    gram = max(1, length // 4)
    window, n = length - gram + 1, len(data)
    if n < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    sums, down = running_hash(data)
    grams = n - gram + 1
    hashes = mix((sums[gram:] - sums[:grams]) * down[:grams])
    # The hash decides, then the place; the least of each window comes from running minima of two blocks.
    ranked = (hashes & ~_LOW) | np.arange(grams, dtype=np.uint64)
    padded = np.concatenate([ranked, np.full(-grams % window, ~np.uint64(0))]).reshape(-1, window)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    back = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = n - length + 1
    anchor = (np.minimum(back[:count], ahead[window - 1 : window - 1 + count]) & _LOW).astype(np.int64)
    doc = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[:count]
    inside = np.arange(count) + length <= starts[doc + 1]
    new = np.ones(count, bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new & inside)
    sizes = np.add.reduceat(inside.astype(np.int64), first) if len(first) else first
    whole = mix((sums[first + sizes - 1 + length] - sums[first]) * down[first] + (anchor[first] - first).astype(np.uint64))
    return hashes[anchor[first]].astype(np.int64), whole.astype(np.int64), doc[first], first - starts[doc[first]], sizes


def _find_stretches(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, limit=1 << 19):
            docs = texts(batch)
            starts = np.concatenate([[0], np.cumsum([len(t) for t in docs])])
            anchor, whole, doc, start, size = stretches(b"".join(docs), starts, length)
            place = start << 20 | size  # a stretch has fewer strings than a string has bytes
            columns = [pa.array(anchor), pa.array(whole), batch.column(0).take(pa.array(doc)), pa.array(place)]
            yield pa.record_batch(columns, names=["anchor", "whole", "row_id", "place"])

    return run


def repeated_strings(parts: list[bytes], length: int) -> list[np.ndarray]:
    """Which strings of length bytes, by start, occur more than once in the parts together.

    Suffixes are ordered one first pair of bytes after the other, so that few
    strings are in memory at once.
    """
    buckets = defaultdict(list)
    for i, part in enumerate(parts):
        for at in range(len(part) - length + 1):
            buckets[part[at : at + min(2, length)]].append((i, at))
    marks = [np.zeros(max(0, len(part) - length + 1), bool) for part in parts]
    for places in buckets.values():
        order = sorted((parts[i][at : at + length], i, at) for i, at in places)
        for before, after in pairwise(order):
            if before[0] == after[0]:
                for _, i, at in (before, after):
                    marks[i][at] = True
    return marks


def _spans(start: int, marks: np.ndarray, length: int) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marks, [False]]).astype(np.int8)))
    return [(start + a, start + b - 1 + length) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)]


def _compare(length: int):
    """Spans of repeated strings, from stretches (anchor, row_id, start, bytes) sorted by anchor."""

    def spans(group: list[tuple]) -> pa.RecordBatch:
        marks = repeated_strings([part for _, _, part in group], length)
        found = [(row, a, b) for (row, start, _), m in zip(group, marks, strict=True) for a, b in _spans(start, m, length)]
        rows, a, b = zip(*found, strict=True) if found else ((), (), ())
        return pa.record_batch([pa.array(rows, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["row_id", "a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, group = None, []
        for batch in batches:
            for now, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now != anchor:
                    if group:
                        yield spans(group)
                    anchor, group = now, []
                group.append(tuple(row))
        if group:
            yield spans(group)

    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, runs = [], [], []
        for text, spans in zip(texts(batch, 1), batch.column(2).to_pylist(), strict=True):
            at, out, n = 0, [], 0
            for s in sorted(spans or (), key=lambda s: s["a"]):
                if s["a"] > at or not n:
                    out.append(text[at : s["a"]])
                    n += 1
                    at = s["a"]
                at = max(at, s["b"])
            out.append(text[at:])
            kept.append(b"".join(out))
            removed.append(len(text) - len(kept[-1]))
            runs.append(n)
        yield pa.record_batch(
            [batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
            names=["doc_id", "kept", "n_removed", "n_spans"],
        )


def _hash_strings(length: int):
    """The strings of stretches by hash, in runs of up to STEP, with what all strings of a run have in common.

    Equal strings lie equally far from their anchor.  So runs are cut by that
    distance, and equal strings stand in runs with equal cores.
    """
    step, gram = max(1, min(STEP, length // 2)), max(1, length // 4)

    def runs(anchor: int, row: int, start: int, part: bytes) -> pa.RecordBatch:
        sums, down = running_hash(part)
        n = len(part) - length + 1
        strings = mix((sums[length : length + n] - sums[:n]) * down[:n]).astype(np.int64)
        grams = mix((sums[gram:] - sums[:-gram]) * down[: len(part) - gram + 1]).astype(np.int64)
        at = int(np.argmax(grams == anchor))
        run = (at - np.arange(n)) // step
        first = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]]))
        core = at - step * run[first]
        common = mix((sums[core - step + 1 + length] - sums[core]) * down[core] + run[first].astype(np.uint64))
        parted = pa.ListArray.from_arrays(pa.array(np.append(first, n), pa.int32()), pa.array(strings))
        columns = [pa.array(common.astype(np.int64)), pa.array(np.full(len(first), row)), pa.array(start + first), parted]
        return pa.record_batch(columns, names=["core", "row_id", "start", "strings"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [runs(*row) for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            if found:
                yield from pa.Table.from_batches(found).combine_chunks().to_batches()

    return run


def remove_repeated(docs: DataFrame, length: int = 400) -> DataFrame:
    """docs(doc_id, text) without the bytes of strings that also start elsewhere.

    Texts are taken as UTF-8, NULL as empty; length is that of the strings, in
    bytes.  Every occurrence goes, the first one too, in other documents or in
    the same one, and strings are judged on the texts as they came.  Returns
    doc_id, kept (the remaining bytes), n_removed and n_spans (removed
    runs).  Repeated rows are copies of one another, so nothing of theirs stays
    if they are long enough.
    """
    shared_root(docs.sparkSession)
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row_id"), "doc_id", F.col("text").cast("string").alias("text"))
    found = keyed.select("row_id", "text").mapInArrow(
        _find_stretches(length), "anchor long, whole long, row_id long, place long"
    )
    # Anchors and stretches that occur once are most of them, and drop out here.
    kinds = (
        found.groupBy("anchor", "whole")
        .agg(F.count("*").alias("n"), F.min(F.struct("row_id", "place")).alias("one"))
        .withColumn("kinds", F.count("*").over(Window.partitionBy("anchor")))
        .filter("n > 1 OR kinds > 1")
        .checkpoint()
    )
    size = F.col("place").bitwiseAND((1 << 20) - 1)
    start = F.shiftright("place", 20)
    copies = (
        found.join(kinds.filter("n > 1").select("anchor", "whole"), ["anchor", "whole"])
        .select("row_id", start.alias("a"), (start + size - 1 + length).alias("b"))
    )
    parts = (
        kinds.filter("kinds > 1")
        .select("anchor", "kinds", "one.row_id", "one.place")
        .join(keyed.select("row_id", F.col("text").cast("binary").alias("text")), "row_id")
        .select(
            "kinds",
            "anchor",
            "row_id",
            start.alias("start"),
            F.expr(f"substring(text, CAST(shiftright(place, 20) + 1 AS INT), CAST((place & 1048575) + {length - 1} AS INT))").alias("part"),
        )
    )
    ends = (
        parts.filter(F.col("kinds") <= GROUP)
        .select("anchor", "row_id", "start", "part")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_compare(length), "row_id long, a long, b long")
    )
    runs = parts.filter(F.col("kinds") > GROUP).select("anchor", "row_id", "start", "part").mapInArrow(
        _hash_strings(length), "core long, row_id long, start long, strings array<long>"
    )
    near = runs.groupBy("core").agg(F.count("*").alias("n")).filter("n > 1").select("core")
    strings = (
        runs.join(near, "core")
        .select("row_id", "start", F.posexplode("strings").alias("place", "string"))
        .select("row_id", (F.col("start") + F.col("place")).alias("a"), "string")
    )
    common = strings.groupBy("string").agg(F.count("*").alias("n")).filter("n > 1").select("string")
    rest = strings.join(common, "string").select("row_id", "a", (F.col("a") + length).alias("b"))
    spans = copies.union(ends).union(rest).groupBy("row_id").agg(F.collect_set(F.struct("a", "b")).alias("spans"))
    rows = keyed.join(spans, "row_id", "left").select("doc_id", "text", "spans")
    return rows.mapInArrow(_remove, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, kept binary, n_removed long, n_spans long")
