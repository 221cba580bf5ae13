"""Jobs that prepare a text corpus.

Each takes a session and a folder that holds the tables documents, pages,
benchmark, labels and embeddings as Parquet.  Most return one row per document
or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from etlkit.llm import (
    byte_pairs,
    decontamination,
    exact_copies,
    hard_negatives,
    jaccard_join,
    lm_scores,
    main_text,
    mixing,
    repeated_lines,
    repeated_passages,
    target_sampling,
    token_counts,
    toxicity,
)


def _table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns)


def _fold(folds: int) -> Column:
    """A document's fold, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside fold 0 of 5."""
    docs = _table(spark, folder, "documents", "doc_id", "text")
    model = toxicity.fit(docs, _table(spark, folder, "labels", "doc_id", "toxic").filter(_fold(5) != 0))
    return toxicity.score(docs, model).select(
        "doc.doc_id",
        (F.crc32(F.col("doc.doc_id").cast("string")) % 5 == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by sets of three-word shingles that are equal to nine tenths."""
    return jaccard_join.link_documents(_table(spark, folder, "documents", "doc_id", "text"), words=3, percent=90)


def exact_copies_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts; the largest id of each group stays."""
    return exact_copies.find_copies(_table(spark, folder, "documents", "doc_id", "text"), keep="largest")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in ten-word windows of benchmark items, and the items."""
    found = decontamination.find_passages(
        _table(spark, folder, "documents", "doc_id", "text"), _table(spark, folder, "benchmark", "item_id", "text")
    )
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def quality_weighted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """docs with quality_weight: 2 where labelled good, 0.5 where labelled bad, else 1."""
    rated = labels.groupBy(F.col("doc_id").alias("rated_id")).agg(F.min("quality").alias("rating"))
    weight = F.when(F.col("rating") == 1, 2.0).when(F.col("rating") == 0, 0.5).otherwise(1.0)
    return docs.join(rated, docs["doc_id"] == rated["rated_id"], "left").withColumn("quality_weight", weight)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with shares 5, 2, 1 takes from every document."""
    docs = _table(spark, folder, "documents", "doc_id", "source", "text")
    # Sizes first: texts need not travel to the labels.
    sized = docs.select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"))
    rated = quality_weighted(sized, _table(spark, folder, "labels", "doc_id", "quality"))
    return mixing.mix_sources(rated, F.col("quality_weight"))


def repeated_passages_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 400-byte strings that occur more than once."""
    cleaned = repeated_passages.remove_repeated(_table(spark, folder, "documents", "doc_id", "text"), length=400)
    return cleaned.select(
        "doc_id",
        (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10-probability of every document, learned from the documents outside fold 0 of 10."""
    docs = _table(spark, folder, "documents", "doc_id", "text", "lang")
    return lm_scores.score_documents(docs, train=_fold(10) != 0, classes=F.col("lang")).withColumn("held_out", _fold(10) == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    found = main_text.extract(_table(spark, folder, "pages", "page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def tokens_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    return token_counts.count_by_line(_table(spark, folder, "documents", "doc_id", "text"))


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines that occur earlier, alone or in runs."""
    return repeated_lines.remove_repeated(_table(spark, folder, "documents", "doc_id", "text"), lines=1)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's score in a draw of those most like the benchmark, and the ranks of the 5 % that are drawn."""
    docs, target = _table(spark, folder, "documents", "doc_id", "text"), _table(spark, folder, "benchmark", "text")
    return target_sampling.draw(docs, target, percent=5, least_words=20, seed=42)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's byte-pair tokens, and the digest of the text that they decode to."""
    encoded = byte_pairs.decode(byte_pairs.encode(_table(spark, folder, "documents", "doc_id", "text")))
    return encoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def hard_negative_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; every seventh has a wrong label, as in noisy collections."""
    vectors = _table(spark, folder, "embeddings", "vec_id", "embedding", "label")
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(vectors.withColumn("label", noisy), F.col("vec_id") % 50 == 0)
