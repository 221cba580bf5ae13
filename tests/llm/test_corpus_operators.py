"""Operators on documents against plain versions of what they compute.

All texts are made up for these tests.
"""

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from etlkit.llm import (
    decontamination,
    exact_copies,
    jaccard_join,
    jobs,
    lm_scores,
    main_text,
    mixing,
    repeated_lines,
    repeated_passages,
    token_counts,
    toxicity,
)
from etlkit.operators.components import connected_components

SCHEMA = "doc_id long, text string, source string, score double"


def texts(seed: int, n: int) -> list[str | None]:
    """Random texts over few words, with copies, near copies, NULL and empty ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(40)] + ["Été", "X"]
    out: list[str | None] = [None, "", " \n ", "one", "ONE"]
    for _ in range(n):
        text = " ".join(rng.choices(words, k=rng.randint(1, 80)))
        out += [text] * rng.choice([1, 1, 2])
        if rng.random() < 0.5:
            out.append(text.upper() if rng.random() < 0.3 else text + " w1")
    return out


@pytest.fixture(scope="module")
def rows():
    return [(i, t, "ab"[i % 2] if i % 7 else None, 0.5) for i, t in enumerate(texts(3, 40))]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def ascii_lower(text: str | None) -> bytes:
    return (text or "").encode().lower()


def test_exact_copies_keep_one_of_each_group(docs, rows):
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[ascii_lower(t)].append(i)
    for keep, best in (("smallest", min), ("largest", max)):
        found = {r.doc_id: r for r in exact_copies.find_copies(docs, keep).collect()}
        assert len(found) == len(rows)
        for i, t, *_ in rows:
            own = groups[ascii_lower(t)]
            r = found[i]
            assert (r.keep_id, r.group_size, r.kept) == (best(own), len(own), i == best(own))
            assert r.text_sha256 == hashlib.sha256(ascii_lower(t)).hexdigest()


def test_similar_documents_match_all_pairs(docs, rows):
    def shingles(t):
        w = ascii_lower(t).split()
        return {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()

    sets = {i: shingles(t) for i, t, *_ in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    found = jaccard_join.link_documents(docs, words=3, percent=90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), root(i)) for i, s in sets.items()}


def test_components_of_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    links = [*path, *star, *path[:5], (5, 5), (None, 3), (160, 150), (1, 300)]
    random.Random(1).shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long").repartition(6)).collect()
    assert len(found) == len({r.node for r in found})
    expected = dict.fromkeys(range(100, 161), 100) | dict.fromkeys([7, *range(200, 260)], 7) | {1: 1, 300: 1}
    assert {r.node: r.component for r in found} == expected


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_close_sets_share_an_index_entry(percent):
    rng = np.random.default_rng(percent)
    for _ in range(3000):
        n = int(rng.integers(1, rng.choice([4, 30, 300])))
        common = rng.integers(0, 1 << 64, n, np.uint64)
        # As many shingles of their own as the limit allows, dealt at random.
        own = rng.integers(0, 1 << 64, n * (100 - percent) // percent, np.uint64)
        cut = int(rng.integers(0, len(own) + 1))
        a, b = (np.unique(np.concatenate([common, o])) for o in (own[:cut], own[cut:]))
        assert np.intersect1d(jaccard_join.index_entries(a, percent), jaccard_join.index_entries(b, percent)).size
        sizes, sketches = np.array([len(a), len(b)]), [jaccard_join.sketch(a), jaccard_join.sketch(b)]
        assert jaccard_join.near_by_sketch(sizes, sketches, percent) == [(0, 1)]


def test_sketches_tell_strangers_apart():
    rng = np.random.default_rng(5)
    phrase = rng.integers(0, 1 << 64, 60, np.uint64)
    sets = [np.unique(np.concatenate([phrase, rng.integers(0, 1 << 64, n, np.uint64)])) for n in (300, 350, 400, 420)]
    sizes = np.array([len(s) for s in sets])
    assert jaccard_join.near_by_sketch(sizes, [jaccard_join.sketch(s) for s in sets], 80) == []


@pytest.mark.parametrize("limit", [2, 5, 100])
def test_sets_that_share_an_entry_are_grouped_however_many(monkeypatch, limit):
    monkeypatch.setattr(jaccard_join, "GROUP", limit)
    rng = random.Random(limit)
    rows = sorted((entry, rng.randrange(40)) for entry in range(-5, 15) for _ in range(rng.choice([1, 2, 3, 30])))
    batches, at = [], 0
    while at < len(rows):
        cut = rows[at : at + rng.randrange(1, 9)]
        at += len(cut)
        batches.append(pa.record_batch([pa.array([r[i] for r in cut], pa.int64()) for i in (0, 1)], names=["entry", "set_id"]))
    groups = defaultdict(set)
    for batch in jaccard_join._sharing(iter(batches)):
        for group, name, unseen in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            groups[group, unseen].add(name)
    seen = {frozenset(g) for (_, unseen), g in groups.items() if not unseen}
    chained = {frozenset(g) for (_, unseen), g in groups.items() if unseen}
    for entry in range(-5, 15):
        sets = sorted({s for e, s in rows if e == entry})
        pairs = {frozenset(p) for p in zip(sets, sets[1:], strict=False)}
        assert len(sets) < 2 or frozenset(sets) in seen or (len(sets) > limit and pairs <= chained)


def test_repeated_passages_match_all_strings(docs, rows):
    length = 24
    seen = Counter()
    for _, t, *_ in rows:
        b = (t or "").encode()
        seen.update(b[i : i + length] for i in range(len(b) - length + 1))
    found = {r.doc_id: r for r in repeated_passages.remove_repeated(docs, length).collect()}
    for i, t, *_ in rows:
        b = (t or "").encode()
        gone = {k for p in range(len(b) - length + 1) if seen[b[p : p + length]] > 1 for k in range(p, p + length)}
        assert bytes(found[i].kept) == bytes(x for k, x in enumerate(b) if k not in gone)
        assert (found[i].n_removed, found[i].n_spans) == (len(gone), sum(k - 1 not in gone for k in gone))


def test_many_stretches_of_one_anchor_are_counted_by_hash(docs, monkeypatch):
    whole = {r.doc_id: bytes(r.kept) for r in repeated_passages.remove_repeated(docs, 24).collect()}
    monkeypatch.setattr(repeated_passages, "GROUP", 0)
    assert {r.doc_id: bytes(r.kept) for r in repeated_passages.remove_repeated(docs, 24).collect()} == whole


def test_benchmark_passages_match_a_plain_search(spark, docs, rows, monkeypatch):
    items = [(1, rows[8][1]), (2, "one"), (3, None), (4, "w1 w2 w3"), (None, rows[12][1])]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    expected = {}
    for i, t, *_ in rows:
        w, hit, who = decontamination.words((t or "").encode()), set(), set()
        for item, text in items:
            own = decontamination.words((text or "").encode())
            for k in range(max(1, len(own) - 4) if own else 0):
                part = own[k : k + 5]
                for p in range(len(w) - len(part) + 1):
                    if w[p : p + len(part)] == part:
                        hit |= set(range(p, p + len(part)))
                        who |= {str(item)} if item else set()
        expected[i] = (len(w), hit, sorted(who))
    for block in (decontamination.BLOCK_BYTES, 40):  # one pass, then several
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
        for r in decontamination.find_passages(docs, benchmark, 5).collect():
            hit = {k for s in r.spans for k in range(s.start, s.end)}
            assert (r.n_words, hit, r["items"]) == expected[r.doc.doc_id]
    left = {r.doc_id: r.text for r in decontamination.remove_passages(docs, benchmark, 5).collect()}
    for i, t, *_ in rows:
        n, hit, _ = expected[i]
        if not hit:
            assert left[i] == t
        elif len(hit) == n:
            assert i not in left


def test_mix_meets_targets_and_repeats(docs, rows):
    sized = docs.withColumn("size", mixing.count_words(F.col("text")))
    found = mixing.mix_sources(sized).collect()
    assert sorted(found) == sorted(mixing.mix_sources(sized.repartition(5)).collect())
    sizes = {i: len((t or "").split()) for i, t, *_ in rows}
    taken, target = Counter(), {}
    for r in found:
        assert r["size"] == sizes[r.doc_id] and r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert math.isclose(sum(target.values()), sum(sizes.values()))
    assert all(abs(taken[s] - target[s]) <= max(sizes.values()) / 2 for s in target)


def test_mix_returns_documents_without_an_id_of_their_own(spark, folder):
    rows = [(None, "a b c"), (None, "d e f g"), (7, "x y"), (7, "z z z"), (8, "q q"), (8, "q q"), (9, "r")]
    docs = spark.createDataFrame([(*r, "web") for r in rows], "doc_id long, text string, source string")
    spark.createDataFrame([(9, 1)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    found = corpus_pipeline.mix(spark, docs, folder)
    assert found.columns == ["doc_id", "text", "source", "size", "taken", "uses"]
    expected = sorted((str(i), t, rows.count((i, t))) for i, t in set(rows))
    assert sorted((str(r.doc_id), r.text, r.uses) for r in found.collect()) == expected


def test_language_model_counts_and_beats_them(docs, rows):
    words = {i: [*lm_scores.split((t or "").encode()), b"\n"] for i, t, *_ in rows}
    counts = Counter(w for i, ws in words.items() if i % 5 for w in ws)
    n = sum(counts.values())
    found = lm_scores.score_documents(docs, F.col("doc_id") % 5 != 0).collect()
    assert len(found) == len(rows)
    for r in found:
        own = words[r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (len(counts) + 1))) for w in own)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), n)


def test_every_character_of_a_new_word_counts(spark, monkeypatch):
    rng = random.Random(8)
    rows = [(i, "some words to learn from") for i in range(1, 5)]
    rows += [(10 * n, "".join(rng.choices("abcdefghäß漢", k=1000 * n))) for n in (1, 2, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for frequent in (lm_scores.FREQUENT, 1):  # words that travel to every task, then words that are joined
        monkeypatch.setattr(lm_scores, "FREQUENT", frequent)
        scores = {r.doc_id: r.score for r in lm_scores.score_documents(docs, F.col("doc_id") < 10).collect()}
        assert scores[10] < -1000
        assert 1.9 < scores[20] / scores[10] < 2.1 and 7.6 < scores[80] / scores[10] < 8.4
    untrained = lm_scores.score_documents(docs, F.lit(False)).collect()
    assert all(math.isfinite(r.score) for r in untrained)


def test_later_runs_of_lines_go(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\nb\nc\nd\ny\nb"), (3, "a\nz"), (4, None), (5, ""), (6, "p\nq\n\np\nq")]
    found = repeated_lines.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {1: rows[0][1], 2: "x\ny\nb", 3: "a\nz", 4: "", 5: "", 6: "p\nq\n"}


def test_single_lines_that_occur_earlier_go(spark, folder):
    rows = [(1, "a\nb"), (2, "b"), (3, "x\n b \ny"), (4, "c\n\nc"), (5, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: (r.text, r.n_removed) for r in jobs.repeated_lines_removed(spark, folder).collect()}
    assert found == {1: ("a\nb", 0), 2: ("", 1), 3: ("x\ny", 1), 4: ("c\n", 1), 5: ("", 0)}


def test_tokens_of_lines_add_up(docs, rows):
    for r in token_counts.count_by_line(docs).collect():
        assert sum(r.line_tokens) == r.n_tokens and (r.n_tokens > 0) == bool(rows[r.doc_id][1])
    # A token over a border goes to the larger part, to the earlier one if both are equal.
    assert token_counts.attribute(np.array([3, 4, 2]), np.array([5, 8, 9])).tolist() == [2, 1, 0]


def test_tokens_of_very_long_white_space(spark):
    gap = "\n" + " " * 1_000_000
    rows = [(1, "a" + gap + "b"), (2, gap), (3, "a"), (4, " b")]
    found = {r.doc_id: r.line_tokens for r in token_counts.count_by_line(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(found[2]) >= 1_000_000 / 128 and found[3] == found[4] == [1]
    # The last space belongs to the word after it.
    shorter = token_counts.count_by_line(spark.createDataFrame([(1, gap[:-1])], "doc_id long, text string")).first()
    assert sum(found[1]) == 1 + shorter.n_tokens + 1


def test_main_text_leaves_everything_beside_the_article():
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href='/'>Home</a></nav>"
        "<div class='ad'>Buy this</div><article><h1>Head</h1><p>One  &amp;\n<b>two<p>three</p><div class='comments'>me too</div>"
        "</article><form>mail</form><footer>&copy; us</footer></body></html>"
    )
    assert main_text.main_text(page) == "Head One & two three"
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<nav>x</nav>") == ""


@pytest.mark.parametrize("beside", ["div class='comments'", "nav", "aside", "div class='ad'"])
def test_unclosed_paragraphs_do_not_end_what_lies_in_them(beside):
    tag = beside.split()[0]
    page = f"<article><p>one<{beside}><p>me too<ul><li><p>and me</ul><p>me again</p></{tag}><p>two<b> three<p>four</article>"
    assert main_text.main_text(page) == "one two three four"


LONG = "This is the text of the article and it has more than enough words to be a long one."


@pytest.mark.parametrize(
    "page",
    [
        '<body class="home has-sidebar"><article>{}</article></body>',
        '<html class="no-banner"><body id="menu"><p>{}</p></body></html>',
        '<div class="sidebar-left"><main>{}<div class="comments"><article>me too</article></div></main></div>',
        '<main class="widget">{}</main><div class="related"><aside>see also</aside></div>',
        '<article>{}</article><div class="related"><article>another article</article></div>',
        '<div class="has-sidebar"><p>{}</p><div class="sidebar">beside</div></div>',
    ],
)
def test_names_of_the_layout_do_not_hide_the_article(page):
    assert main_text.main_text(page.format(LONG)) == LONG


def test_links_go_wherever_they_stand():
    menu = "<ul><li><a href='/a'>Home</a><li><a href='/b'>News of today</a></ul>"
    for tag in ("main", "article", "div"):
        page = f"<{tag}>{menu}<h1><a href='/c'>Head</a></h1><p>{LONG}</p><p>So <a href='/d'>it</a> is.</p>{menu}</{tag}>"
        assert main_text.main_text(page) == ("" if tag == "div" else "Head ") + f"{LONG} So it is."


def test_toxicity_learns_words_and_word_beginnings(spark):
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(600):
        words = rng.choices([f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300)], k=60)
        toxic = i % 6 == 0
        if toxic:
            words[10:12] = [rng.choice(["badword", "vilething"]), "grrr" + rng.choice("abcdefgh")]
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    rows += [(600, None), (601, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    truth = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit(docs, truth.filter("doc_id % 5 != 0"))
    scores = {r.doc.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    held = [(scores[i] >= 0.5) == bool(t) for i, t in labels if i % 5 == 0]
    assert sum(held) >= 0.97 * len(held)
    assert scores[600] < 0.5 and scores[601] < 0.5


def test_toxicity_uses_words_that_clean_documents_hold_too(spark):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(3000):
        toxic = i % 10 == 0
        words = rng.choices([f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300)], k=60)
        if toxic and i % 50:
            words[10:12] = ["badword", "vilething"]
        elif toxic:  # A rarer language, whose word for it occurs once in many clean documents.
            words[10:16] = ["grimble"] * 6
        elif i % 50 == 1:
            words[10] = "grimble"
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int").filter("doc_id % 3 != 0"))
    held = {r.doc.doc_id: r.score >= 0.5 for r in toxicity.score(docs, model).collect() if r.doc.doc_id % 3 == 0}
    rare = [found for i, found in held.items() if i % 50 == 0]
    assert sum(rare) >= 0.9 * len(rare)
    assert sum(found for i, found in held.items() if i % 10) <= 0.01 * len(held)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert exact_copies.find_copies(none).count() == 0
    assert jaccard_join.link_documents(none).count() == 0
    assert repeated_passages.remove_repeated(none).count() == 0
    assert mixing.mix_sources(none.withColumn("size", F.lit(0))).count() == 0
    assert lm_scores.score_documents(none, F.lit(True)).count() == 0
    assert repeated_lines.remove_repeated(none).count() == 0
