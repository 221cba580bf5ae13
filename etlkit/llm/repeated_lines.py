"""Remove runs of lines that an earlier document, or an earlier part, already has.

Lines are hashed, and of every window of consecutive lines the smallest hash is
a fingerprint (winnowing).  Any common run as long as the window shares one.
Only where a fingerprint occurs more than once are the windows around it
compared, which extends the match to both sides as far as it goes.  The first
occurrence of a run stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etlkit.llm.rows import pieces, texts
from etlkit.llm.shingles import mix, running_hash
from etlkit.session import shared_root


#: What a line holds between the white space around it; blank lines have nothing.
LINE = re.compile(rb"\S(?:[^\n]*\S)?")


def _windows(lines: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        for batch in pieces(batches):
            prints, windows, places, owner = [none], [none], [none], [none]
            for i, text in enumerate(texts(batch)):
                spans = np.array([m.span() for m in LINE.finditer(text)], np.int64)
                if len(spans) < lines:
                    continue
                start, end = spans.T
                sums, down = running_hash(text)
                hashes = mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))
                view = np.lib.stride_tricks.sliding_window_view(hashes, lines)
                total = np.zeros(len(view), np.uint64)
                for k in range(lines):
                    total = mix(total + view[:, k])
                number = np.searchsorted(np.flatnonzero(np.frombuffer(text, np.uint8) == 10), start)
                prints.append(view.min(axis=1).astype(np.int64))
                windows.append(total.astype(np.int64))
                places.append(np.lib.stride_tricks.sliding_window_view(number, lines).ravel())
                owner.append(np.full(len(view), i))
            prints, windows, places, owner = map(np.concatenate, (prints, windows, places, owner))
            ends = pa.array(np.arange(len(owner) + 1, dtype=np.int32) * lines, pa.int32())
            yield pa.record_batch(
                [pa.array(prints), pa.array(windows), batch.column(0).take(pa.array(owner)), pa.ListArray.from_arrays(ends, pa.array(places))],
                names=["print", "window", "key", "lines"],
            )

    return run


def _drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, n_lines, n_removed = [], [], []
        for text, gone in zip(texts(batch), batch.column(2).to_pylist(), strict=True):
            lines, gone = text.split(b"\n"), set(gone or ())
            kept.append(b"\n".join(line for i, line in enumerate(lines) if i not in gone))
            n_lines.append(len(lines) if text else 0)
            n_removed.append(len(gone))
        columns = [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_removed, pa.int64())]
        yield pa.record_batch([batch.column(0), *columns], names=["doc_id", "text", "n_lines", "n_removed"])


def remove_repeated(docs: DataFrame, lines: int = 2) -> DataFrame:
    """docs(doc_id, text) without later copies of runs of at least so many lines.

    The run in the row with the smallest doc_id stays, in a document the first
    one.  Lines are compared without the white space around them; blank lines
    don't count and stay.  Returns doc_id, text (what is left), n_lines and
    n_removed.  NULL counts as empty.  Rows that repeat both id and text are one
    document.
    """
    shared_root(docs.sparkSession)
    key = F.struct("doc_id", F.xxhash64("text").alias("same")).alias("key")
    keyed = docs.select(key, F.col("text").cast("string").alias("text"))
    kind = keyed.schema["key"].dataType.simpleString()
    # Read three times below, and costlier to make than to keep.
    windows = keyed.mapInArrow(_windows(lines), f"print long, window long, key {kind}, lines array<long>").checkpoint()
    near = windows
    if lines > 1:  # The fingerprint of a single line is the line.
        shared = windows.groupBy("print").agg(F.count("*").alias("n")).filter("n > 1").select("print")
        near = windows.join(shared, "print")
    place = F.struct("key", "lines")
    firsts = near.groupBy("window").agg(F.count("*").alias("n"), F.min(place).alias("first")).filter("n > 1")
    later = near.join(firsts.select("window", "first"), "window").filter(place != F.col("first"))
    gone = later.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("gone"))
    rows = keyed.join(gone.withColumnRenamed("key", "of"), F.col("key") == F.col("of"), "left")
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return rows.select("key.doc_id", "text", "gone").mapInArrow(_drop, f"doc_id {doc_id}, text string, n_lines long, n_removed long")
