"""Draws towards a target, byte-pair tokens and hard negatives against plain versions.

All texts and vectors are made up for these tests.
"""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from etlkit.llm import byte_pairs, hard_negatives, target_sampling


def some_texts(seed: int, n: int) -> list[str | None]:
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["Été", "naïve", "X-ray", "don't", "漢字"]
    return [None, "", " \n ", "one", *(" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(n))]


def draw_plainly(docs, target, percent, least, seed):
    def runs(text):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(w), [crc32(" ".join(w[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(w) - n + 1)]

    own, aim = Counter(), Counter()
    for _, text in docs:
        own.update(runs(text)[1])
    for text in target:
        aim.update(runs(text)[1])
    s, t = own.total() + 10000, aim.total() + 10000
    rows, able = {}, []
    for i, text in docs:
        n, found = runs(text)
        weight = sum(math.floor(1000 * math.log((aim[b] + 1) * s / ((own[b] + 1) * t))) for b in found)
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[i] = [len(found), weight, score, None]
        if n >= least:
            able.append((-score, i))
    for rank, (_, i) in enumerate(sorted(able)[: len(able) * percent // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r) for i, r in rows.items()}


@pytest.mark.parametrize("percent", [0, 5, 40, 100])
def test_draw_matches_a_plain_version(spark, percent):
    docs = list(enumerate(some_texts(2, 300)))
    target = some_texts(9, 20)
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    found = target_sampling.draw(table, spark.createDataFrame([(t,) for t in target], "text string"), percent, 20, 42)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == draw_plainly(docs, target, percent, 20, 42)


def test_draw_splits_equal_scores_by_id(spark, monkeypatch):
    monkeypatch.setattr(target_sampling, "noise", lambda doc_id, seed: 0)
    text = "the same words again and again"
    rows = [(i, text, 1.0) for i in (None, 9, 3, 3, 7, -5, 11, 2, None, 8)]
    table = spark.createDataFrame(rows, "doc_id long, text string, score double").repartition(4)
    found = target_sampling.draw(table, table.limit(0), percent=50, least_words=1).collect()
    assert len(found) == len(rows)
    assert sorted((r.rank, r.doc_id) for r in found if r.rank) == [(1, -5), (2, 2), (3, 3), (4, 3), (5, 7)]


def test_runs_of_long_texts_are_hashed_in_stretches(monkeypatch):
    parts = [b"w%d" % (i % 13) for i in range(50)]
    whole = sorted(np.concatenate(list(target_sampling.run_buckets(parts))).tolist())
    assert len(whole) == 50 + 49 + 48
    for stretch in (1, 2, 7, 49, 50):
        monkeypatch.setattr(target_sampling, "STRETCH", stretch)
        assert sorted(np.concatenate(list(target_sampling.run_buckets(parts))).tolist()) == whole


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY_FILE))


def odd_texts() -> list[str | None]:
    rng = random.Random(4)
    parts = ["the ", "ing", "<|endoftext|>", "<|", " and", "'re", "'S", "\n\n", "\t ", " ", "é", "漢", "🙂", "½", "٣", "\x00", "İ", "aaaa", "    "]
    many = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(400)]
    letters = ["".join(rng.choices("abdeinorst ", k=rng.randint(1, 80))) for _ in range(400)]
    return [None, "", "x" * 50_000, "ab " * 20_000, " " * 50_000, *many, *letters, many[0]]


def test_tokens_are_those_of_the_tokenizer(spark, tokenizer):
    rows = [(i, t, "x") for i, t in enumerate(odd_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string").repartition(3)
    found = {r.doc_id: r for r in byte_pairs.decode(byte_pairs.encode(docs)).collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        assert found[i].tokens == tokenizer.encode(text or "", add_special_tokens=False).ids
        assert found[i].text == (text or "")


def test_cut_off_tokens_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [0, 50256])], "doc_id long, tokens array<int>")
    assert {r.doc_id: r.text for r in byte_pairs.decode(rows).collect()} == {1: "", 2: "", 3: "!<|endoftext|>"}
    assert byte_pairs.encode(spark.createDataFrame([], "doc_id string, text string")).count() == 0
    assert sorted(byte_pairs.byte_characters().values()) == list(range(256))


def test_residues_give_exact_scores():
    rng = np.random.default_rng(3)
    for width, most in [(1, 1), (3, 2), (64, 300), (64, 1 << 26), (700, 1 << 20), (5000, 40)]:
        a, b = (rng.integers(-most, most + 1, (n, width)) for n in (17, 5))
        a[0], b[0] = most, -most
        assert (hard_negatives.scores(a, b) == a @ b.T).all()
    assert hard_negatives.scores(np.zeros((2, 0), np.int64), np.zeros((1, 0), np.int64)).tolist() == [[0], [0]]


def mine_plainly(rows, is_anchor):
    rows = [(i, np.floor(256 * np.array(v, float)).astype(int), k) for i, v, k in {(i, tuple(v), k) for i, v, k in rows}]
    out = []
    for i, v, label in rows:
        if not is_anchor(i):
            continue
        near = sorted((-int(v @ w), j, k) for j, w, k in rows if j != i)
        for p, j, _ in [n for n in near if n[2] == label][:5]:
            hard = [(n, m) for n, m, k in near if k != label and 50 * -p <= 100 * -n <= 95 * -p][:3]
            out += [(i, j, rank, m, -p, -n) for rank, (n, m) in enumerate(hard, 1)]
    return sorted(out)


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    batch_rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    rng = np.random.default_rng(1)
    # Coarse components bring many equal scores; some rows are repeated.
    rows = [(i, [float(x) / 4 for x in rng.integers(-3, 4, 6)], int(rng.integers(0, 4))) for i in range(400)]
    rows += rows[:30]
    odd = [(901, None, 1), (902, [1.0, None], 1), (903, [math.nan] * 6, 1), (904, [math.inf] * 6, 1), (950, [1.0] * 6, None), (None, [1.0] * 6, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").repartition(6)
    expected = mine_plainly(rows, lambda i: i % 10 == 0)
    for block, batch in ((hard_negatives.BLOCK, 10_000), (9, 16)):
        monkeypatch.setattr(hard_negatives, "BLOCK", block)
        spark.conf.set(batch_rows, batch)
        found = hard_negatives.mine(table, table.vec_id % 10 == 0)
        assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        assert sorted(map(tuple, found.collect())) == expected
    spark.conf.unset(batch_rows)
    assert len(expected) > 300


def test_no_anchors_and_vectors_of_different_lengths(spark):
    rows = [(0, [1.0], 1), (1, [1.0, 5.0], 1), (2, [0.75, 0.0, 0.0], 2), (3, [], 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = hard_negatives.mine(table, table.vec_id == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 49152)]
    for none in (table.limit(0), table):
        empty = hard_negatives.mine(none, none.vec_id > 5)
        assert empty.columns[2] == "rank" and empty.count() == 0
