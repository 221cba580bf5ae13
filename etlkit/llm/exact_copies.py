"""Exact copies of documents, found by sorting the corpus by content.

Texts count as equal when they are identical after lower-casing A-Z.  Sampled
splitters deal the documents to tasks by content, each task sorts its share,
and every text is compared in full with its neighbour.  A document's id is part
of the sort key, so a group of copies that holds a large share of the corpus
spreads over many tasks; the runs cut at task borders, two per task at most,
are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etlkit.llm.rows import pieces
from etlkit.session import shared_root

HEAD_BYTES = 32
KEYED = "doc_id long, text binary, head binary, text_sha256 string"
RUNS = "doc_id long, text_sha256 string, keep_id long, group_size long, kept boolean, leads boolean, cut boolean"


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        bodies = [(t or b"").lower() for t in batch.column(1).to_pylist()]
        yield pa.record_batch(
            [
                batch.column(0),
                pa.array(bodies, pa.binary()),
                pa.array([b[:HEAD_BYTES] for b in bodies], pa.binary()),
                pa.array([hashlib.sha256(b).hexdigest() for b in bodies]),
            ],
            names=["doc_id", "text", "head", "text_sha256"],
        )


def _run_rows(ids: list, digest: str, keep: str, cut: bool) -> pa.RecordBatch:
    known = [i for i in ids if i is not None]
    keep_id = (min(known) if keep == "smallest" else max(known)) if known else None
    first = ids.index(keep_id)
    n = len(ids)
    return pa.record_batch(
        [
            pa.array(ids, pa.int64()),
            pa.array([digest] * n),
            pa.array([keep_id] * n, pa.int64()),
            pa.array([n] * n, pa.int64()),
            pa.array([i == first for i in range(n)]),
            pa.array([i == 0 for i in range(n)]),
            pa.array([cut] * n),
        ],
        names=["doc_id", "text_sha256", "keep_id", "group_size", "kept", "leads", "cut"],
    )


def _compare_neighbours(keep: str):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, digest, ids, first, done = None, "", [], True, []
        for batch in pieces(batches):
            rows = zip(*(batch.column(i).to_pylist() for i in (0, 1, 3)), strict=True)
            for doc_id, body, sha in rows:
                if ids and body == text:
                    ids.append(doc_id)
                    continue
                if ids:
                    done.append(_run_rows(ids, digest, keep, cut=first))
                    first = False
                text, digest, ids = body, sha, [doc_id]
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
                done = []
        if ids:
            yield _run_rows(ids, digest, keep, cut=True)

    return runs


def find_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row per document of docs(doc_id, text): its group and whether it stays.

    keep names the id that stays in a group of equal texts, "smallest" or
    "largest".  Returns doc_id, keep_id, group_size, kept and text_sha256 (of
    the normalised text).  A NULL text counts as empty.  Of rows that repeat
    both id and text one is kept; rows without an id are kept only where no
    equal text has one.  An empty table gives an empty result.
    """
    shared_root(docs.sparkSession)
    order = F.col("doc_id").asc() if keep == "smallest" else F.col("doc_id").desc()
    keyed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")
    ).mapInArrow(_with_keys, KEYED)
    runs = (
        keyed.repartitionByRange("head", "text_sha256", order)
        .sortWithinPartitions("head", "text_sha256", order)
        .mapInArrow(_compare_neighbours(keep), RUNS)
        .checkpoint()
    )
    best = F.min("keep_id") if keep == "smallest" else F.max("keep_id")
    # Two rows per task at most: the first and the last run of each.
    joined = (
        runs.filter("cut AND leads")
        .groupBy("text_sha256")
        .agg(best.alias("whole_keep"), F.sum("group_size").alias("whole_size"))
    )
    return runs.join(F.broadcast(joined), "text_sha256", "left").select(
        "doc_id",
        F.coalesce("whole_keep", "keep_id").alias("keep_id"),
        F.coalesce("whole_size", "group_size").alias("group_size"),
        (F.col("kept") & F.coalesce(F.col("whole_keep"), F.col("keep_id")).eqNullSafe(F.col("doc_id"))).alias(
            "kept"
        ),
        "text_sha256",
    )
