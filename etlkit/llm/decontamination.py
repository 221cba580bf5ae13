"""Find and remove passages of benchmark texts in documents.

The words of a shard of documents go into an FM-index (word_index); every
phrase of the benchmark is looked up in it by backward search.  Only stretches
of benchmark words that are long enough to hold a phrase are indexed, because
no phrase can lie elsewhere.  Documents stay where they are: there is no
shuffle.  Phrases travel to the tasks in blocks of bounded size, one pass over
the documents for each block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etlkit.llm.rows import packed, pieces, texts, unpacked
from etlkit.llm.word_index import WordIndex

WINDOW = 10
BLOCK_BYTES = 4 << 20
#: ASCII letters in lower case, digits and all other bytes from 128 on make up words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)
WORD = regex.compile(rb"[0-9A-Za-z\x80-\xff]+")


def words(text: bytes) -> list[bytes]:
    """Lower-case A-Z and take runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


class Phrases:
    """The windows of some benchmark items: numbered words, and the items of each window."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        owners: dict[tuple, set] = defaultdict(set)
        for item, text in items:
            parts = words(text)
            for i in range(max(1, len(parts) - window + 1) if parts else 0):
                owners[tuple(parts[i : i + window])].add(item)
        self.number = {w: i for i, w in enumerate(sorted({w for p in owners for w in p}), 1)}
        by_length = defaultdict(list)
        for phrase, who in sorted(owners.items()):
            by_length[len(phrase)].append(([self.number[w] for w in phrase], sorted(who - {None})))
        self.shortest = min(by_length, default=window)
        self.groups = [(np.array([p for p, _ in g]), [who for _, who in g]) for g in by_length.values()]


def _long_stretches(codes: np.ndarray, shortest: int) -> np.ndarray:
    """Marks of the words in stretches of at least shortest known words."""
    known = np.concatenate([[False], codes > 0, [False]])
    edges = np.flatnonzero(known[1:] != known[:-1])
    start, end = edges[::2], edges[1::2]
    keep = end - start >= shortest
    marks = np.zeros(len(codes) + 1, np.int64)
    marks[start[keep]] += 1
    marks[end[keep]] -= 1
    return np.cumsum(marks[:-1]) > 0


def _search(phrases: Phrases) -> Callable:
    def shard(docs: list[bytes]) -> tuple[list[int], list[list[dict]], list[set]]:
        split = [words(t) for t in docs]
        sizes = [len(w) for w in split]
        # One unknown word parts each document from the next.
        starts = np.concatenate([[0], np.cumsum(np.array(sizes, np.int64) + 1)])
        codes = np.zeros(starts[-1], np.int64)
        for i, w in enumerate(split):
            codes[starts[i] : starts[i] + len(w)] = np.fromiter(map(phrases.number.get, w, repeat(0)), np.int64, len(w))
        spans: list[list[dict]] = [[] for _ in docs]
        items: list[set] = [set() for _ in docs]
        marks = _long_stretches(codes, phrases.shortest)
        if marks.any():
            # The unknown word before each stretch stays, as the gap between stretches.
            kept = np.flatnonzero(marks | np.concatenate([marks[1:], [False]]))
            index = WordIndex(np.where(marks[kept], codes[kept], 0))
            hits = np.zeros(len(codes) + 1, np.int64)
            for group, owners in phrases.groups:
                which, at = index.find(group)
                at = kept[at]
                np.add.at(hits, at, 1)
                np.add.at(hits, at + group.shape[1], -1)
                of_doc = np.searchsorted(starts, at, "right") - 1
                for doc, phrase in np.unique(np.stack([of_doc, which], 1), axis=0).tolist():
                    items[doc].update(owners[phrase])
            hit = np.concatenate([[False], np.cumsum(hits[:-1]) > 0, [False]])
            edges = np.flatnonzero(hit[1:] != hit[:-1])
            for start, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
                doc = int(np.searchsorted(starts, start, "right")) - 1
                spans[doc].append({"start": start - int(starts[doc]), "end": end - int(starts[doc])})
        return sizes, spans, items

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sizes, spans, items = shard(texts(batch))
            before = zip(batch.column(3).to_pylist(), batch.column(4).to_pylist(), strict=True)
            merged = [(_union(a + b), sorted(set(c) | d)) for (a, c), b, d in zip(before, spans, items, strict=True)]
            yield pa.record_batch(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(sizes, pa.int64()),
                    pa.array([m[0] for m in merged], batch.schema.field(3).type),
                    pa.array([m[1] for m in merged], batch.schema.field(4).type),
                ],
                names=batch.schema.names,
            )

    return run


def _union(spans: list[dict]) -> list[dict]:
    """Spans in order, those that touch or overlap as one."""
    out: list[dict] = []
    for s in sorted(spans, key=lambda s: s["start"]):
        if out and s["start"] <= out[-1]["end"]:
            out[-1] = {"start": out[-1]["start"], "end": max(out[-1]["end"], s["end"])}
        else:
            out.append(s)
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where documents repeat windows of benchmark(item_id, text).

    A window is a run of consecutive words of an item; an item with fewer words
    is one window.  Returns doc (all columns of docs but the text), text,
    n_words, spans (start and end word of each merged passage) and items (ids,
    as strings, of the items with windows in the document).  NULL and empty
    texts have no words and no windows; an item without an id marks words but
    is not listed; an empty benchmark marks nothing.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
    n_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = n_bytes // BLOCK_BYTES + 1
    found = packed(docs).selectExpr(
        "doc",
        "text",
        "0L AS n_words",
        "CAST(array() AS array<struct<start: long, end: long>>) AS spans",
        "CAST(array() AS array<string>) AS items",
    )
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        phrases = Phrases([(r.item_id, bytes(r.text or b"")) for r in own], window)
        found = found.mapInArrow(_search(phrases), found.schema)
    return found


def _cut(text: bytes, spans: list[dict]) -> bytes:
    """The text without the words of the spans and what stands between them."""
    places = [m.span() for m in WORD.finditer(text)]
    at, out = 0, []
    for s in spans:
        out.append(text[at : places[s["start"]][0]])
        at = places[s["end"] - 1][1]
    return b"".join([*out, text[at:]])


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = batch.column(2).to_pylist()
        cut = [t if not s else _cut(t.encode(), s).decode() for t, s in zip(batch.column(1).to_pylist(), spans, strict=True)]
        yield pa.record_batch([batch.column(0), pa.array(cut, pa.string())], names=["doc", "text"])


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """docs without the benchmark passages that find_passages reports.

    The passages are cut out of the texts; a document of which no word is left
    goes.  All other documents stay as they are, those without words too.
    """
    found = find_passages(docs, benchmark, window)
    gone = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    some_left = found.filter((F.size("spans") == 0) | (gone < F.col("n_words"))).select("doc", "text", "spans")
    schema = some_left.select("doc", "text").schema
    return unpacked(some_left.mapInArrow(_cut_batches, schema), docs)
