"""Carry whole documents through functions over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def packed(docs: DataFrame) -> DataFrame:
    """docs as (doc, text): every column but the text in one struct, so that no name can clash."""
    others = [docs[c] for c in docs.columns if c != "text"]
    return docs.select(F.struct(*others).alias("doc"), F.col("text").cast("string").alias("text"))


def unpacked(rows: DataFrame, like: DataFrame) -> DataFrame:
    """Rows of (doc, text, ...) with the columns of like, in its order."""
    return rows.select(*[F.col("text") if c == "text" else F.col("doc").getField(c).alias(c) for c in like.columns])


def pieces(batches: Iterator[pa.RecordBatch], text: int = 1, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about limit bytes of text, one row at least."""
    for batch in batches:
        start = size = 0
        for i, n in enumerate(pa.compute.binary_length(batch.column(text)).to_pylist()):
            size += n or 0
            if size >= limit:
                yield batch.slice(start, i + 1 - start)
                start, size = i + 1, 0
        if start < batch.num_rows:
            yield batch.slice(start)


def texts(batch: pa.RecordBatch, column: int = 1) -> list[bytes]:
    """The texts of a batch as UTF-8 bytes, NULL as empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]
