"""Tokens per section of documents that are encoded as a whole.

A text is encoded once, because tokens depend on what stands around them.  Each
token's place in the text follows from the lengths of the tokens before it, and
the tokens are joined to the sections by those intervals.  A token that crosses
a border counts for the section that holds most of its bytes, for the earlier
one if two hold equally many.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etlkit.llm.rows import pieces

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary's tokenizer splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that the tokenizer's pattern takes as one piece, where that is too long for its pattern matcher.
LONG_SPACE = re.compile(r"([^\S\x1c-\x1f]{100000,}(?=[^\S\x1c-\x1f]|\Z))")


def attribute(lengths: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many tokens of these byte lengths each section gets; ends are the sections' ends."""
    stop = np.cumsum(lengths)
    start = stop - lengths
    first = np.searchsorted(ends, start, "right")
    last = np.searchsorted(ends, stop, "left")
    owner = first.copy()
    for i in np.flatnonzero(last > first):
        borders = np.concatenate([[start[i]], ends[first[i] : last[i]], [stop[i]]])
        owner[i] = first[i] + int(np.argmax(np.diff(borders)))
    return np.bincount(owner, minlength=len(ends))


def count_by_line(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """n_tokens and line_tokens (one count per line) of every text of docs(doc_id, text).

    A line includes its line feed.  vocabulary is the path of a file of token
    ranks, by default in the folder that TOKENIZER_DIR names.  NULL and empty
    texts have no tokens and no lines.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        content = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
        encoding, whole = (
            tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
            for name, pattern in (("ranks", PATTERN), ("spaces", r"\s+"))
        )

        def encode(text: str) -> list[int]:
            parts = LONG_SPACE.split(text)  # every second one is white space
            return [t for i, part in enumerate(parts) for t in (whole if i % 2 else encoding).encode_ordinary(part)]

        sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            sizes[rank] = len(token)
        for batch in pieces(batches):
            totals, lines = [], []
            for text in batch.column(1).to_pylist():
                lengths = sizes[encode(text or "")]
                ends = np.cumsum([len(line.encode()) + 1 for line in (text or "").split("\n")])
                ends[-1] -= 1
                if len(ends) > 1 and ends[-1] == ends[-2] or not text:
                    ends = ends[:-1]
                totals.append(len(lengths))
                lines.append(attribute(lengths, ends).tolist() if len(ends) else [])
            columns = [pa.array(totals, pa.int64()), pa.array(lines, pa.list_(pa.int64()))]
            yield pa.record_batch([batch.column(0), *columns], names=["doc_id", "n_tokens", "line_tokens"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    doc_id = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {doc_id}, n_tokens long, line_tokens array<long>")
