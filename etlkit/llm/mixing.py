"""Mix the sources of a corpus to target weights.

Every source gets a target number of words.  Whole epochs of the source come
first; what is left of the target is drawn by weighted sampling without
replacement (Efraimidis-Spirakis): each document gets an exponential key whose
rate is its quality weight, and documents are taken in key order until their
running word count reaches the budget.

The running count is made in two steps, so that no task ever sorts a whole
source: keys are cut into slices of a few thousand documents, slice totals are
summed along each source, and only then are documents summed in their slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from etlkit.session import shared_root

SPACE = r"[\x20\x09-\x0D]+"
SLICE_ROWS = 4000


def _targets(sources: DataFrame, shares: Sequence[float], max_epochs: int) -> DataFrame:
    """Add each source's target: its share of all words, at most max_epochs times its size.

    Sources are filled like vessels up to a common level per unit of weight;
    those that would run over stand at their limit and the rest share the
    excess.  In the order in which sources fill up, the level that the rest
    would reach rises until the last full source and falls after it, so its
    maximum is the common level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("cap") / F.col("share"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    share = F.element_at(
        F.array(*[F.lit(float(s)) for s in shares]), ((F.row_number().over(by_name) - 1) % len(shares) + 1).cast("int")
    )
    full = F.coalesce(F.sum("cap").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("share").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        sources.withColumn("share", share)
        .withColumn("cap", F.col("source_size") * max_epochs)
        .withColumn("level", (F.sum("source_size").over(everything) - full) / rest)
        .withColumn("target", F.least(F.col("cap").cast("double"), F.col("share") * F.max("level").over(everything)))
        .select("source", "n_docs", "source_size", "target")
    )


def count_words(text: Column) -> Column:
    """The number of words that ASCII white space parts, 0 for NULL."""
    return F.coalesce(F.size(F.array_remove(F.split(text, SPACE), "")), F.lit(0)).cast("long")


def mix_sources(
    docs: DataFrame,
    weight: Column | None = None,
    shares: Sequence[float] = (5, 2, 1),
    max_epochs: int = 3,
    seed: int = 17,
    carry: Sequence[str] = (),
) -> DataFrame:
    """How many words of every document of docs(doc_id, source, size) the mix takes.

    size is a document's number of words, as count_words gives it; NULL is 0.
    shares are given to the sources in code point order, NULL last, and repeat;
    weight is a positive quality weight per document (1 where NULL or not
    given).  Returns doc_id, source, size, source_size, target (words wanted
    from the source) and taken (words the mix takes, a repeated document
    counting as often as it is repeated).  A source misses its target by at most
    half of one document.  Keys derive from doc_id and seed alone, so reruns
    agree.  carry names more columns of docs to return, such as one that tells
    rows with the same doc_id apart.
    """
    shared_root(docs.sparkSession)
    quality = F.coalesce(weight, F.lit(1.0)) if weight is not None else F.lit(1.0)
    # 52 bits of the hash, moved off zero, as a uniform number in (0, 1).
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5) / float(1 << 52)
    sized = docs.select(
        "doc_id",
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size"),
        (-F.log(uniform) / quality).alias("key"),
        *carry,
    ).checkpoint()
    sources = _targets(
        sized.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size")),
        shares,
        max_epochs,
    ).withColumnRenamed("source", "of_source")
    sliced = sized.join(sources, F.col("source").eqNullSafe(F.col("of_source"))).withColumn(
        "slice", F.floor((1 - F.exp(-F.col("key"))) * F.ceil(F.col("n_docs") / SLICE_ROWS))
    )
    along = Window.partitionBy("in_source").orderBy("in_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        sliced.groupBy(F.col("source").alias("in_source"), F.col("slice").alias("in_slice"))
        .agg(F.sum("size").alias("slice_size"))
        .select("in_source", "in_slice", F.coalesce(F.sum("slice_size").over(along), F.lit(0)).alias("slice_start"))
    )
    inside = Window.partitionBy("source", "slice").orderBy("key", "doc_id", *carry).rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    budget = F.col("target") - epochs * F.col("source_size")
    start = F.col("slice_start") + F.coalesce(F.col("in_slice_start"), F.lit(0))
    drawn = (start + F.col("size") / 2 <= budget).cast("long")
    return (
        sliced.withColumn("in_slice_start", F.sum("size").over(inside))
        .join(slices, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("slice") == F.col("in_slice")))
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            (F.col("size") * (epochs + drawn)).cast("long").alias("taken"),
            *carry,
        )
    )
