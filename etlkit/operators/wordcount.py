"""Word counts over a table of text lines.

Tokenising runs as explode over built-in string functions, so it stays inside
whole-stage code generation; counting is a hash aggregate with a map-side
partial step, so a word that makes up a large share of all tokens is combined
within each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from etlkit.functions.text import lower_space_tokens, word_tokens


def space_words(lines: DataFrame, column: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per single-space token of each non-NULL line, lower-cased."""
    return lines.where(F.col(column).isNotNull()).select(
        *keep, F.explode(lower_space_tokens(F.col(column))).alias("word")
    )


def word_frequency(lines: DataFrame, column: str = "value", sort: bool = True) -> DataFrame:
    """(word, frequency) over single-space tokens, most frequent first."""
    counts = space_words(lines, column).groupBy("word").agg(F.count(F.lit(1)).alias("frequency"))
    return counts.orderBy(F.desc("frequency")) if sort else counts


def word_frequency_by(lines: DataFrame, by: Sequence[str], column: str = "value") -> DataFrame:
    """(by..., word, frequency): single-space word counts within each group."""
    words = space_words(lines, column, keep=by)
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("frequency"))


def top_long_words(
    lines: DataFrame, column: str = "value", min_length: int = 5, limit: int = 100
) -> DataFrame:
    """The `limit` most frequent words of at least `min_length` characters
    after lower-casing and splitting on non-word characters.  Ties go to the
    smaller word, so the kept set is fully determined; sort and limit plan as
    one TakeOrderedAndProject instead of a global sort."""
    words = lines.where(F.col(column).isNotNull()).select(
        F.explode(word_tokens(F.col(column), min_length)).alias("word")
    )
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), F.asc("word")).limit(limit)


def distinctive_words(lines: DataFrame, per_file: int = 10, min_length: int = 5) -> DataFrame:
    """(file_name, word, frequency, file_count, score): for every file the words
    that are frequent in it and rare elsewhere.

    score is frequency * ln(files / file_count), rounded to six decimals; words
    of score 0, such as those of every file, are left out, and ties go to the
    smaller word.  Counts are made per file and word first, so a word brings
    one row per file to the join, which adaptive execution splits where a word
    of very many files makes one task too large."""
    files = lines.select("file_name").distinct().count()
    words = lines.select("file_name", F.explode(word_tokens(F.col("value"), min_length)).alias("word"))
    counts = words.groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("frequency"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("file_count")).where(F.col("file_count") < files)
    score = F.round(F.col("frequency") * F.log(F.lit(float(files)) / F.col("file_count")), 6)
    scored = counts.join(spread, "word").withColumn("score", score).where(F.col("score") > 0)
    best = Window.partitionBy("file_name").orderBy(F.desc("score"), F.asc("word"))
    ranked = scored.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= per_file)
    return ranked.select("file_name", "word", "frequency", "file_count", "score")


# Words are split into this many disjoint hash buckets for the approximate
# counts, so each bucket's sketch is merged by its own task instead of every
# task's sketch meeting in one final task.
SKETCH_BUCKETS = 64


def _word_bucket(word):
    return F.pmod(F.xxhash64(word), F.lit(SKETCH_BUCKETS))


def approx_distinct_words(lines: DataFrame, column: str = "value", rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct single-space tokens.

    Each hash bucket of words gets its own estimate; the buckets hold
    disjoint sets of words, so the total is their sum, whose relative error
    is about rsd / sqrt(SKETCH_BUCKETS) (0.25 % by default)."""
    words = space_words(lines, column)
    per_bucket = words.groupBy(_word_bucket(F.col("word")).alias("_b")).agg(
        F.approx_count_distinct("word", rsd).alias("_n"))
    return per_bucket.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("word_estimate"))


def approx_top_words(
    lines: DataFrame,
    column: str = "value",
    support: float = 0.001,
    max_items: int = 65_536,
) -> DataFrame:
    """Frequent words with estimated counts, from mergeable frequent-items
    sketches instead of an exact count of every word.

    Every word with frequency of at least `support` times the token count T is
    reported.  Words are split into disjoint hash buckets, each with its own
    sketch, so a word's estimate comes from its bucket alone; a sketch's
    error is at most about 3.5 times its bucket's tokens over max_items
    (under 0.00005 * T by default).  Words are reported when their estimate
    reaches 0.75 * support * T, so nothing below support / 2 appears.  Each
    bucket returns at most 1 / (0.75 * support) candidates, more than can
    pass the threshold.  T is one number, counted by a separate aggregate.
    """
    words = space_words(lines, column)
    k = int(1 / (0.75 * support)) + 1
    total = words.agg(F.count(F.lit(1))).first()[0]
    sketches = words.groupBy(_word_bucket(F.col("word")).alias("_b")).agg(
        F.expr(f"approx_top_k(word, {k}, {int(max_items)})").alias("top"))
    items = sketches.select(F.explode("top").alias("t"))
    return items.where(F.col("t.count") >= F.lit(0.75 * support * total)).select(
        F.col("t.item").alias("word"), F.col("t.count").cast("bigint").alias("est_frequency")
    )
