"""Turn a folder of raw documents into a training mix, stage by stage.

Each stage takes the documents that the one before it kept.  All but the last
return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from etlkit.llm import decontamination, exact_copies, jaccard_join, jobs, mixing, toxicity
from etlkit.llm.rows import unpacked
from etlkit.session import fresh_folder


def _key() -> Column:
    """Ids may be NULL or repeat, so stages know a document by its id and text."""
    return F.xxhash64("doc_id", "text")


def _whole(docs: DataFrame) -> DataFrame:
    """docs as (key, doc), with all columns in doc, so that no name can clash."""
    return docs.select(_key().alias("key"), F.struct(*[docs[c] for c in docs.columns]).alias("doc"))


def _one_of_each(docs: DataFrame, groups: DataFrame, group: Column) -> DataFrame:
    """The document with the smallest id of each group; groups holds keys as doc_id.  Repeated rows become one."""
    ids = docs.select(_key().alias("key"), F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    named = groups.select(F.col("doc_id").alias("of_key"), group.alias("group"))
    first = F.min(F.struct("unnamed", "doc_id", "key")).alias("first")
    kept = ids.join(named, F.col("key") == F.col("of_key")).groupBy("group").agg(first).select("first.key")
    return _whole(docs).join(kept, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below one half for toxicity, learned from all labels."""
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return unpacked(toxicity.score(docs, model).filter("score < 0.5"), docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group with equal texts."""
    return _one_of_each(docs, exact_copies.find_copies(docs.select(_key().alias("doc_id"), "text")), F.col("keep_id"))


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group linked by sets of five-word shingles equal to four fifths."""
    groups = jaccard_join.link_documents(docs.select(_key().alias("doc_id"), "text"), words=5, percent=80)
    return _one_of_each(docs, groups, F.col("component_id"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that they share with benchmark items."""
    return decontamination.remove_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with their size in words, the words taken and how often each is used.

    Repeated rows become one, used as often as all.  Columns that docs has under these names are replaced.
    """
    sized = docs.select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"), _key().alias("row_key"))
    rated = jobs.quality_weighted(sized, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    taken = mixing.mix_sources(rated, F.col("quality_weight"), carry=["row_key"]).filter("taken > 0")
    uses = taken.groupBy(F.col("row_key").alias("key")).agg(F.max("size").alias("size"), F.sum("taken").alias("taken"))
    own = [F.col("doc").getField(c).alias(c) for c in docs.columns if c not in ("size", "taken", "uses")]
    return (
        _whole(docs)
        .join(uses, "key")
        .dropDuplicates(["key"])
        .select(*own, "size", "taken", (F.col("taken") / F.col("size")).cast("int").alias("uses"))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("similar documents", drop_similar),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each writes a table that the next one reads."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{i}")
        docs = spark.read.parquet(f"{folder}/stage-{i}")
    return docs
