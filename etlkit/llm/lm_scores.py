"""Log-probability of documents under a language model of words and subwords.

The model reads a text word by word, up to an end mark.  A word comes

- from the document so far, in proportion to how often it has occurred there,
- from the training texts, in proportion to its count, or
- from pieces: an existing subword vocabulary spells it.  All ways to cut the
  word into pieces count, summed by a forward recursion in log space.

Training texts fall into a few classes, such as languages, with word counts of
their own.  A text's probability is the mean over the classes, so scoring needs
no class.

Counting and scoring cover all documents.  The most frequent words, a bounded
number, travel to every task; all other words are joined by the cluster.
"""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from etlkit.llm.rows import pieces, texts
from etlkit.llm.target_sampling import reached_by
from etlkit.session import shared_root

END = "\n"
MODEL_FILE = "piece_bpe_32k.model"
#: Words that travel to every task, and distinct words that a task counts before it passes them on.
FREQUENT, COUNTED = 1 << 17, 300_000
#: How much the document so far weighs against the training texts.
RECENT = 0.05
#: Classes with word counts of their own, and how much those weigh against the counts of all.
CLASSES, OWN = 4, 0.8
SPACE = "▁"


def split(text: bytes) -> list[bytes]:
    """Words parted by ASCII white space, A-Z as a-z."""
    return text.lower().split()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[int, Counter] = defaultdict(Counter)

    def rows() -> Iterator[pa.RecordBatch]:
        for part, seen in counts.items():
            columns = [pa.array(list(seen), pa.binary()).cast(pa.string()), pa.array([part] * len(seen), pa.int32())]
            yield pa.record_batch([*columns, pa.array(list(seen.values()), pa.int64())], names=["word", "part", "n"])
        counts.clear()

    for batch in pieces(batches):
        for part, text in zip(batch.column(0).to_pylist(), texts(batch), strict=True):
            counts[part].update([*split(text), END.encode()])
        if sum(map(len, counts.values())) > COUNTED:
            yield from rows()
    yield from rows()


def _count_pieces(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor, found = SentencePieceProcessor(model_proto=model), Counter()
        for batch in batches:
            for ids, n in zip(processor.encode(batch.column(0).to_pylist(), num_threads=1), batch.column(1).to_pylist(), strict=True):
                for i in ids:
                    found[i] += n
        yield pa.record_batch([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.int64())], names=["piece", "n"])

    return run


class Pieces:
    """Log-probabilities of subword pieces."""

    def __init__(self, model: bytes, counts: dict[int, int]):
        processor = SentencePieceProcessor(model_proto=model)
        usable = [i for i in range(len(processor)) if not (processor.is_control(i) or processor.is_unknown(i))]
        total = math.log(sum(counts.get(i, 0) + 0.5 for i in usable))
        logs = {i: math.log(counts.get(i, 0) + 0.5) - total for i in usable}
        self.bytes = [logs[processor.piece_to_id(f"<0x{b:02X}>")] for b in range(256)]
        self.logs = {processor.id_to_piece(i): p for i, p in logs.items() if not processor.is_byte(i)}
        self.longest = max(map(len, self.logs))

    def spell(self, words: Iterable[str]) -> Iterator[float]:
        """Log-probability of each word, over all ways to cut it into pieces.

        What leads up to a place depends on the characters before it alone, so
        words that begin like the one before go on from there.
        """
        logs, longest = self.logs, self.longest
        text, forward = "", [0.0]
        for word in words:
            before, text = text, SPACE + word
            del forward[len(commonprefix([before, text])) + 1 :]
            for end in range(len(forward), len(text) + 1):
                last = text[end - 1]
                # A character can always be spelled by its bytes.
                ways = [forward[end - 1] + sum(self.bytes[b] for b in last.encode())]
                for start in range(max(0, end - longest), end):
                    p = logs.get(text[start:end])
                    if p is not None:
                        ways.append(forward[start] + p)
                top = max(ways)
                forward.append(top + math.log(sum(math.exp(w - top) for w in ways)) if len(ways) > 1 else top)
            yield forward[-1]


def _weigh(spelling: Pieces, totals: list[int], new: float):
    """Log10-probabilities of each word, by class, apart from the document that it stands in."""
    scale = np.array([[(1 - new) * (OWN * (i == j) / max(n, 1) + (1 - OWN) / max(sum(totals), 1)) for j in range(len(totals))] for i, n in enumerate(totals)])
    # New words are spelled.  The end mark is counted; without training texts it takes what new words leave.
    end = -math.inf if sum(totals) else math.log(1 - new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            spelled = np.fromiter(spelling.spell(words), float, len(words)) + math.log(new)
            spelled[[w == END for w in words]] = end
            counts = np.array(batch.column(2).to_pylist(), float).reshape(len(words), len(totals))
            with np.errstate(divide="ignore"):  # A word without a count has its spelling alone.
                p = np.logaddexp(np.log(counts @ scale.T), spelled[:, None]) / math.log(10)
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(counts.sum(1).astype(np.int64)), pa.array(p.tolist(), pa.list_(pa.float64()))],
                names=["word", "seen", "trained", "p"],
            )

    return run


def _score(known: list, classes: int, total: int, types: int):
    """Scores of frequent words, and the other words with the share of the text so far that they make up."""
    number = {r.word.encode(): i for i, r in enumerate(known)}
    trained = np.array([r.trained for r in known], float)
    base = np.log10(trained + 0.1) - math.log10(total + 0.1 * (types + 1))
    logs = np.array([r.p for r in known], float).reshape(-1, classes).T + math.log10(1 - RECENT)
    chances = 10**logs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            out = []
            for text in texts(batch):
                words = [*split(text), END.encode()]
                before: dict[bytes, int] = {}
                rest: dict[bytes, list[float]] = {}
                ids, shares = [], []
                for at, word in enumerate(words):
                    n = before.get(word, 0)
                    before[word] = n + 1
                    share = RECENT * n / at if n else 0.0
                    if word in number:
                        ids.append(number[word])
                        shares.append(share)
                    else:
                        rest.setdefault(word, []).append(share)
                places, part = np.array(ids, int), np.array(shares)
                again = part > 0
                # Only where a share of the text is added may a probability be too small for a float: the share outweighs it.
                scores = logs[:, places[~again]].sum(axis=1) + np.log10(chances[:, places[again]] + part[again]).sum(axis=1)
                rare = [{"word": w.decode(), "shares": s} for w, s in rest.items()]
                n_known = int((trained[places] > 0).sum())
                out.append({"n_tokens": len(words), "n_known": n_known, "base": float(base[places].sum()), "scores": scores.tolist(), "rare": rare})
            yield pa.record_batch([batch.column(0), pa.array(out, _SCORED)], names=["key", "scored"])

    return run


_SCORED = pa.struct(
    [
        ("n_tokens", pa.int64()),
        ("n_known", pa.int64()),
        ("base", pa.float64()),
        ("scores", pa.list_(pa.float64())),
        ("rare", pa.list_(pa.struct([("word", pa.string()), ("shares", pa.list_(pa.float64()))]))),
    ]
)
_SCORED_SQL = (
    "struct<n_tokens: long, n_known: long, base: double, scores: array<double>, rare: array<struct<word: string, shares: array<double>>>>"
)


def _occurrences(part: int) -> Column:
    """Log10-probability of all occurrences of a word in a document, for one class."""
    log = F.col("p")[part] + math.log10(1 - RECENT)
    p = F.pow(F.lit(10.0), log)
    return F.aggregate("rare.shares", F.lit(0.0), lambda total, share: total + F.when(share > 0, F.log10(p + share)).otherwise(log))


def score_documents(docs: DataFrame, train: Column, classes: Column | None = None, vocabulary: str | None = None) -> DataFrame:
    """Log10-probability of every text of docs(doc_id, text).

    train marks the documents that the model learns from; classes names their
    classes, of which the CLASSES - 1 most frequent stand alone and the rest
    together; vocabulary is the path
    of a SentencePiece model with byte pieces, by default in the folder that
    TOKENIZER_DIR names.  Returns doc_id, n_tokens (words and the end mark),
    n_known (tokens that training texts hold), train_tokens, base_score (of
    counts alone, each raised by 0.1) and score.  NULL and empty texts consist of
    the end mark.  Without any training text all words are spelled.
    """
    shared_root(docs.sparkSession)
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        model = file.read()
    text = F.col("text").cast("string").alias("text")
    train = F.coalesce(train, F.lit(False))
    name = classes.cast("string") if classes is not None else F.lit("")
    largest = docs.filter(train).groupBy(name.alias("name")).count().orderBy(F.desc("count"), "name").limit(CLASSES - 1).collect()
    part = F.lit(len(largest))
    for i, row in enumerate(largest):
        part = F.when(name.eqNullSafe(F.lit(row["name"])), i).otherwise(part)
    parts = range(len(largest) + 1)
    counts = (
        docs.select(F.when(train, part).otherwise(-1).alias("part"), text)
        .mapInArrow(_count, "word string, part int, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("seen"), *[F.sum(F.when(F.col("part") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in parts])
        .select("word", "seen", F.array(*[f"n{i}" for i in parts]).alias("trained"))
        .checkpoint()
    )
    trained = F.aggregate("trained", F.lit(0).cast("long"), lambda a, b: a + b)
    sums = counts.agg(F.count_if(trained > 0), F.count_if(trained == 1), *[F.sum(F.col("trained")[i]) for i in parts]).first()
    types, once, *totals = (x or 0 for x in sums)
    total = sum(totals)
    # Pieces are weighted by how many different words they spell: the spelling is for new words.
    spelled = counts.filter((F.col("word") != END) & (trained > 0)).select("word", F.lit(1).alias("n"))
    found = spelled.mapInArrow(_count_pieces(model), "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    spelling = Pieces(model, {r.piece: r.n for r in found.collect()})
    new = (once + 1) / (total + 1)  # Good-Turing: words seen once stand for those never seen
    ordered = counts.sortWithinPartitions("word")  # neighbours share most of their spelling
    weighed = ordered.mapInArrow(_weigh(spelling, totals, min(new, 0.5)), "word string, seen long, trained long, p array<double>").checkpoint()
    # Words seen as often as the last of the most frequent ones are joined, too: there may be any number of them.
    least = reached_by(weighed, F.col("seen"), FREQUENT) if weighed.count() > FREQUENT else 0
    top = weighed.filter(F.col("seen") > least).collect()
    keyed = docs.select(F.struct("doc_id", F.xxhash64("doc_id", "text").alias("row_id")).alias("key"), text)
    key = keyed.schema["key"].dataType.simpleString()
    scored = keyed.mapInArrow(_score(top, len(parts), total, types), f"key {key}, scored {_SCORED_SQL}").checkpoint()
    rare = scored.select("key.row_id", F.size("scored.rare").alias("many"), F.explode("scored.rare").alias("rare"))
    floor = F.log10(F.lit(total + 0.1 * (types + 1)))
    occurrences = F.size("rare.shares")
    sums = (
        rare.join(weighed.select("word", "trained", "p"), F.col("rare.word") == F.col("word"))
        .select(
            "row_id",
            "many",
            F.when(F.col("trained") > 0, occurrences).otherwise(0).alias("known"),
            (occurrences * (F.log10(F.col("trained") + 0.1) - floor)).alias("base"),
            *[_occurrences(i).alias(f"s{i}") for i in parts],
        )
        .groupBy("row_id")
        # Repeated rows bring their words more than once.
        .agg(*[(F.sum(c) * F.max("many") / F.count("*")).alias(f"more_{c}") for c in ("known", "base", *[f"s{i}" for i in parts])])
    )
    zero = F.lit(0.0)
    by_class = F.array(*[F.col("scores")[i] + F.coalesce(f"more_s{i}", zero) for i in parts])
    best = F.array_max(by_class)
    mean = F.aggregate(by_class, F.lit(0.0), lambda a, s: a + F.pow(F.lit(10.0), s - best)) / len(parts)
    return (
        scored.select("key.doc_id", "key.row_id", "scored.n_tokens", "scored.n_known", "scored.base", "scored.scores")
        .join(sums, "row_id", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.round(F.coalesce("more_known", zero))).cast("long").alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.col("base") + F.coalesce("more_base", zero)).alias("base_score"),
            (best + F.log10(mean)).alias("score"),
        )
    )
