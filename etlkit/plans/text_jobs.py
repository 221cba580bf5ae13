"""Word-count jobs over the text corpus (`text_lines`: one row per line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from etlkit.operators import wordcount
from etlkit.plans import sql_text as _s
from etlkit.sources.files import read_parquet_table, read_text


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "text_lines")


def word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entry job: single-space word counts, most frequent first."""
    return wordcount.word_frequency(_lines(spark, data_dir))


def word_frequency_of_files(spark: SparkSession, path: str) -> DataFrame:
    """The same job over text files, read as one row per line."""
    return wordcount.word_frequency(read_text(spark, path))


def word_frequency_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return wordcount.word_frequency_by(_lines(spark, data_dir), ["file_name"])


def top_long_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return wordcount.top_long_words(_lines(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return wordcount.approx_distinct_words(_lines(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return wordcount.approx_top_words(_lines(spark, data_dir))


def distinctive_words_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that set each text file apart from the others."""
    return wordcount.distinctive_words(_lines(spark, data_dir))


# Reference SQL (DuckDB, over views named like the tables) for the exact jobs.

WORD_FREQUENCY_SQL = f"""
SELECT word, count(*) AS frequency
FROM ({_s.space_words('text_lines')}) t
GROUP BY word
"""

WORD_FREQUENCY_BY_FILE_SQL = f"""
SELECT file_name, word, count(*) AS frequency
FROM ({_s.space_words('text_lines', 'file_name')}) t
GROUP BY file_name, word
"""

TOP_LONG_WORDS_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array({_s.lower('value')}, '[^A-Za-z0-9_]+')) AS word
      FROM text_lines WHERE value IS NOT NULL) t
WHERE length(word) >= 5
GROUP BY word
ORDER BY count DESC, word ASC
LIMIT 100
"""

DISTINCTIVE_WORDS_BY_FILE_SQL = f"""
WITH words AS (
  SELECT file_name, word, count(*) AS frequency
  FROM (SELECT file_name, unnest(regexp_split_to_array({_s.lower('value')}, '[^A-Za-z0-9_]+')) AS word
        FROM text_lines WHERE value IS NOT NULL) t
  WHERE length(word) >= 5 GROUP BY file_name, word),
scored AS (
  SELECT *, round(frequency * ln((SELECT count(DISTINCT file_name) FROM text_lines) / file_count), 6) AS score
  FROM (SELECT *, count(*) OVER (PARTITION BY word) AS file_count FROM words) w)
SELECT file_name, word, frequency, file_count, score FROM scored WHERE score > 0
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) <= 10
"""
