"""The corpus pipeline, as a whole and stage by stage, on documents made up for these tests."""

import random

import corpus_pipeline

CLASHING = "size int, taken int, uses int, text_hash long, kept_id long, mixed_id long, key string, doc string, score double"


def words(rng: random.Random, n: int) -> str:
    return " ".join(f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in (rng.randrange(600) for _ in range(n)))


def test_every_stage_takes_effect(spark, folder):
    rng = random.Random(12)
    bench = words(rng, 30)
    rows = [(i, words(rng, 60)) for i in range(300)]
    toxic = {i for i in range(300) if i % 6 == 0}
    rows = [(i, f"{t} vilething grrrbad vilething" if i in toxic else t) for i, t in rows]
    text = dict(rows)
    rows += [(400, text[1].upper()), (401, text[2] + " more"), (402, f"{text[3]} {bench} {text[4]}"), (403, None), (403, "")]
    clashing = (1, 1, 1, 1, 1, 1, "k", "d", 0.5)
    schema = f"doc_id long, text string, source string, {CLASHING}"
    spark.createDataFrame([(i, t, "ab"[(i or 0) % 2], *clashing) for i, t in rows], schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic), 1) for i in range(300)], "doc_id long, toxic int, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame([(1, bench)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert not toxic & set(found)
    assert not {400, 401} & set(found)
    assert bench not in found[402].text if 402 in found else True
    # The mix takes all of source a and repeats some; it wants less of source b than there is.
    assert all(i in found for i in range(300) if i not in toxic and i % 2 == 0)
    assert all(r["size"] == len(r.text.split()) and r.uses >= 1 and r.taken == r.uses * r["size"] for r in found.values())


def test_copies_without_an_id_of_their_own(spark):
    rows = [(None, "x"), (5, "X"), (None, "y"), (7, "z"), (7, "w"), (7, "w"), (3, "z"), (9, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_copies(spark, docs, "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(["(5, 'X')", "(None, 'y')", "(7, 'w')", "(3, 'z')", "(8, '')"])
    kept = corpus_pipeline.drop_similar(spark, docs.filter("text != ''"), "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(["(5, 'X')", "(None, 'y')", "(7, 'w')", "(3, 'z')"])


def test_stages_accept_empty_tables(spark, folder):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    spark.createDataFrame([], "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
