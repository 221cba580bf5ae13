"""Groups of documents whose sets of word shingles overlap strongly.

An exact similarity join by partitioning the universe of shingles.  Two sets of
similar size that are close enough differ in a bounded number of shingles.  If
shingles are dealt by hash to more segments than that, the two sets agree in one
segment at least.  So every set is indexed by its segments, and only sets that
share one are compared.

Sets are compared in size bands, each set within its own band and with the next
smaller one.  How a band spends its bound is a matter of cost: a segment takes
one index entry, but where sets are small a segment holds so few shingles that
strangers share it.  There, half as many segments are indexed with all variants
that lack one shingle, which bears two differences per segment.

Sets without a shingle in a segment would all agree there.  So a band has some
spare segments: close sets then agree in more segments than the usual set has
empty ones, and only sets with more empty ones than that index them.

Strangers may agree in a segment too, for instance by a common phrase.  So sets
that share an index entry are first compared by sketches, a bit for every shingle
or so, each the parity of the shingles that fall on it.  Sketches differ in no
more bits than the sets differ in shingles, so no close sets are lost.  What
passes forms clusters, whose sets are compared exactly, by counting common
shingles with matrix products.  Clusters of any size are cut into blocks of
bounded size, and a task compares two blocks.  Only a spanning forest of the links
leaves a task, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etlkit.llm.rows import pieces, texts
from etlkit.llm.shingles import mix, shingle_set
from etlkit.operators.components import connected_components
from etlkit.session import shared_root

#: What it costs to index a set's empty segments, in index entries.
EMPTY_COST = 2000.0
#: Shingles in a block of a cluster, where each set counts as SET_COST more: counts are kept for every two sets.
BLOCK_SHINGLES, SET_COST = 500_000, 50
COLUMNS = 2048
#: Bits of the longest sketch; it tells strangers apart up to about twice as many shingles.
SKETCH_BITS = 1 << 14
#: Sets with a common index entry that a task compares by sketches; more of them go into one cluster unseen.
GROUP = 4096


@lru_cache(maxsize=64)
def _bands(percent: int) -> np.ndarray:
    """The smallest set size of each band; sets two bands apart are never close enough."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, -(-edges[-1] * 100 // percent)))
    return np.array(edges, np.int64)


def _most_apart(total: int, percent: int) -> int:
    """How many shingles two sets of total size may differ in."""
    return (100 - percent) * total // (100 + percent)


@lru_cache(maxsize=1024)
def _allocation(band: int, percent: int) -> tuple[int, int, int]:
    """The cheapest (differences that a segment bears, segments, spare ones among them) for a band."""
    least, upper, top = (int(e) for e in _bands(percent)[band : band + 3])
    apart = _most_apart(upper - 1 + top - 1, percent)
    plans = []
    for bears in (0, 1):
        needed = apart // (bears + 1) + 1
        for margin in range(5):
            spare, thin = 0, 0.0
            for _ in range(20):
                load = least / (needed + spare)
                thin = (needed + spare) * math.exp(-load) * (1 + bears * load)
                spare = min(needed, math.ceil(thin + margin * math.sqrt(thin)) if margin else 0)
            exceeds = math.erfc((spare + 0.5 - thin) / math.sqrt(2 * thin + 1e-9)) / 2
            plans.append((needed + spare + bears * least + EMPTY_COST * exceeds, bears, needed + spare, spare))
    return min(plans)[1:]


def index_entries(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The index entries of a sorted set of shingles; sets that are close enough share one."""
    n, edges = len(shingles), _bands(percent)
    own = int(np.searchsorted(edges, n, "right")) - 1
    hashes = mix(shingles + np.uint64(1))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
    entries = []
    for band in (own, own - 1) if own else (own,):
        bears, segments, spare = _allocation(band, percent)
        # Shingles are sorted hashes, so those of a segment stand together.
        segment = ((shingles >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        ends = np.searchsorted(segment, np.arange(segments + 1).astype(np.uint64))
        content, held = sums[ends[1:]] - sums[ends[:-1]], np.diff(ends)
        place = mix(np.arange(segments, dtype=np.uint64) + np.uint64(band << 32))
        # More than spare segments of close sets agree, up to the differences that each bears.
        empty_too = np.count_nonzero(held <= bears) > spare
        entries.append(mix(content ^ place)[(held > 0) | empty_too])
        if bears:
            at = segment.astype(np.int64)
            entries.append(mix((content[at] - hashes) ^ place[at])[(held[at] > 1) | empty_too])
    return np.concatenate(entries)


def set_name(shingles: np.ndarray) -> int:
    """A 64-bit name of a set of shingles."""
    return int((mix(shingles).sum(dtype=np.uint64) ^ np.uint64(len(shingles))).astype(np.int64))


def sketch(shingles: np.ndarray) -> bytes:
    """Parities of the shingles on each of a power of two of bits, about as many as there are shingles."""
    bits = min(SKETCH_BITS, max(64, 1 << (len(shingles) - 1).bit_length()))
    fallen = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((fallen & 1).astype(np.uint8)).tobytes()


def _folded(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of 64-bit numbers, all as long as the shortest: halves add up to the shorter sketch."""
    length = min(map(len, sketches))
    rows = [np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, length // 8), axis=0) for s in sketches]
    return np.stack(rows)


def _describe(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sets = [shingle_set(t, words) for t in texts(batch)]
            names = pa.array([set_name(s) if len(s) else None for s in sets], pa.int64())
            sketches = pa.array([sketch(s) if len(s) else None for s in sets], pa.binary())
            yield pa.record_batch(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), names, sketches],
                names=["doc_id", "n_shingles", "set_id", "sketch"],
            )

    return run


def _index(words: int, percent: int):
    """Index entries of a share of the documents, once for equal sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            entries = {}
            for text in texts(batch):
                shingles = shingle_set(text, words)
                if len(shingles) and (name := set_name(shingles)) not in entries:
                    entries[name] = index_entries(shingles, percent)
            owner = np.repeat(np.array(list(entries), np.int64), [len(e) for e in entries.values()])
            entry = np.concatenate([np.zeros(0, np.uint64), *entries.values()])
            yield pa.record_batch([pa.array(entry.astype(np.int64)), pa.array(owner)], names=["entry", "set_id"])

    return run


def _sharing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of sets that share an entry, from rows sorted by entry and set.

    A group is named by its sets, so one that shares many entries can be told.
    Where over GROUP sets share an entry, neighbours are groups, marked as unseen.
    """

    def groups(rows: np.ndarray, unseen: bool) -> pa.RecordBatch:
        if unseen:
            rows = np.stack([np.repeat(np.arange(len(rows) - 1), 2), np.repeat(rows[:, 1], 2)[1:-1]], 1)
        start = np.flatnonzero(np.diff(rows[:, 0], prepend=rows[:1, 0] - 1))
        size = np.diff(start, append=len(rows))
        owner = rows[:, 1]
        name = mix(np.add.reduceat(mix(owner.astype(np.uint64)), start) + size.astype(np.uint64)) if len(rows) else start
        found = np.stack([np.repeat(name, size).astype(np.int64), owner], 1)[np.repeat(size, size) > 1]
        found = np.unique(found, axis=0)
        return pa.record_batch(
            [pa.array(found[:, 0]), pa.array(found[:, 1]), pa.array(np.full(len(found), unseen))],
            names=["group", "set_id", "unseen"],
        )

    open_rows, large = np.zeros((0, 2), np.int64), None
    for batch in batches:
        rows = np.concatenate([open_rows, np.stack([c.to_numpy() for c in batch.columns], 1)])
        rows = rows[np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)])[: len(rows)]]
        if not len(rows):
            continue
        if large is not None:
            end = np.searchsorted(rows[:, 0], large, "right")
            yield groups(rows[:end], True)
            if end == len(rows):
                open_rows = rows[-1:]
                continue
            rows, large = rows[end:], None
        last = np.searchsorted(rows[:, 0], rows[-1, 0])
        yield groups(rows[:last], False)
        open_rows = rows[last:]
        if len(open_rows) > GROUP:
            yield groups(open_rows, True)
            open_rows, large = open_rows[-1:], open_rows[-1, 0]
    yield groups(open_rows, large is not None)


def near_by_sketch(sizes: np.ndarray, sketches: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets whose sketches allow them to be close enough."""
    bits, todo, links = _folded(sketches), np.arange(len(sizes)), []
    while len(todo):
        reached, todo = [int(todo[0])], todo[1:]
        while reached and len(todo):
            at = reached.pop()
            apart = np.bitwise_count(bits[todo] ^ bits[at]).sum(axis=1, dtype=np.int64)
            near = (100 + percent) * apart <= (100 - percent) * (sizes[todo] + sizes[at])
            new, todo = todo[near].tolist(), todo[~near]
            links += [(at, x) for x in new]
            reached += new
    return links


def _candidates(percent: int):
    """Links within groups that sketches allow, from rows (group, unseen, set, size, sketch) sorted by group."""

    def links(rows: list[tuple]) -> list[tuple[int, int]]:
        names = [r[2] for r in rows]
        if rows[0][1]:
            return [(names[0], x) for x in names[1:]]
        near = near_by_sketch(np.array([r[3] for r in rows], np.int64), [r[4] for r in rows], percent)
        return [(names[a], names[b]) for a, b in near]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = []
        for batch in batches:
            found = []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if group and row[:2] != group[0][:2]:
                    found += links(group)
                    group = []
                group.append(row)
            ends = np.unique(np.array(found, np.int64).reshape(-1, 2), axis=0)
            yield pa.record_batch([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])
        ends = np.array(links(group) if group else [], np.int64).reshape(-1, 2)
        yield pa.record_batch([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    return run


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets have in common."""
    n = len(sets)
    flat = np.concatenate(sets)
    row = np.repeat(np.arange(n), [len(s) for s in sets])
    order = np.argsort(flat, kind="stable")
    flat, row = flat[order], row[order]
    column = np.concatenate([[0], np.cumsum(flat[1:] != flat[:-1])])
    shared = np.bincount(column)[column] > 1
    column, row = column[shared], row[shared]
    counts = np.zeros((n, n), np.float32)
    if len(column):
        column = np.concatenate([[0], np.cumsum(column[1:] != column[:-1])])
        for start in range(0, int(column[-1]) + 1, COLUMNS):
            a, b = np.searchsorted(column, (start, start + COLUMNS))
            block = np.zeros((n, COLUMNS), np.float32)
            block[row[a:b], column[a:b] - start] = 1
            counts += block @ block.T
    return counts


def _forest(names: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets that are close enough, one less than each component has sets."""
    size = np.array([len(s) for s in sets], np.int64)
    common = common_counts(sets)
    todo, links = set(range(len(sets))), []
    while todo:
        reached = [todo.pop()]
        while reached:
            at = reached.pop()
            near = (100 + percent) * common[at].astype(np.int64) >= percent * (size[at] + size)
            new = todo.intersection(np.flatnonzero(near).tolist())
            todo -= new
            links += [(names[at], names[x]) for x in new]
            reached += new
    return links


def _compare(words: int, percent: int):
    """Links within groups of (cluster, first block, second block), from rows sorted by them."""

    def links(group: list[tuple[int, bytes]]) -> pa.RecordBatch:
        sets = [(name, shingle_set(text, words)) for name, text in group]
        own = {name: s for name, s in sets if set_name(s) == name}  # a repeated id may bring another text
        pairs = _forest(list(own), list(own.values()), percent)
        ends = np.array(pairs, np.int64).reshape(-1, 2)
        return pa.record_batch([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, group = None, []
        for batch in batches:
            keys = zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True)
            for now, name, text in zip(keys, batch.column(3).to_pylist(), texts(batch, 4), strict=True):
                if now != key:
                    if len(group) > 1:
                        yield links(group)
                    key, group = now, []
                group.append((name, text))
        if len(group) > 1:
            yield links(group)

    return run


def link_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of every document of docs(doc_id, text) under a similarity join.

    A document's set holds its distinct shingles of so many words; one with
    fewer words has its whole sequence as the only shingle, and one without
    words (or with a NULL text) has none and is linked with nothing.  Words are
    parted by white space and A-Z counts as a-z.  Two documents are linked when
    their sets have at least percent of their union in common.  Returns doc_id,
    n_shingles and component_id, the smallest doc_id that links reach.  Repeated
    rows are linked with each other; rows without an id get a NULL component
    only where no row with an id is linked with them.
    """
    shared_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    kinds = "doc_id long, n_shingles long, set_id long, sketch binary"
    described = docs.mapInArrow(_describe(words), kinds).checkpoint()
    # One document stands for all that have the same set.
    sets = described.filter("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles")
    )
    sketches = described.filter("set_id IS NOT NULL").select("set_id", "n_shingles", "sketch").dropDuplicates(["set_id"])
    sharing = (
        docs.mapInArrow(_index(words, percent), "entry long, set_id long")
        .repartition("entry")
        .sortWithinPartitions("entry", "set_id")
        .mapInArrow(_sharing, "group long, set_id long, unseen boolean")
        .distinct()
    )
    candidates = (
        sharing.join(sketches, "set_id")
        .select("group", "unseen", "set_id", "n_shingles", "sketch")
        .repartition("group")
        .sortWithinPartitions("group", "unseen")
        .mapInArrow(_candidates(percent), "a long, b long")
    )
    clusters = connected_components(candidates)
    members = clusters.withColumnRenamed("node", "set_id").join(sets, "set_id")
    blocks = members.groupBy("component").agg(
        F.ceil(F.sum(F.col("n_shingles") + SET_COST) / BLOCK_SHINGLES).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = (
        members.join(blocks, "component")
        .select("component", "set_id", "first_id", own.alias("own"), other.alias("other"))
        .select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set_id", "first_id")
    )
    links = (
        placed.join(docs, placed["first_id"] == docs["doc_id"])
        .select("component", "i", "j", "set_id", "text")
        .repartition("component", "i", "j")
        .sortWithinPartitions("component", "i", "j")
        .mapInArrow(_compare(words, percent), "a long, b long")
    )
    linked = connected_components(links).withColumnRenamed("node", "set_id")
    named = sets.join(linked, "set_id", "left").select(
        "set_id", "first_id", F.coalesce("component", "set_id").alias("component")
    )
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return described.join(named.join(lowest, "component").select("set_id", "component_id"), "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
