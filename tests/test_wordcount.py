from collections import Counter

from pyspark.sql import functions as F

from etlkit.operators import wordcount

LINES = ["Hello hello  world", "", None, " spark", "Σοφός ΣΟΦΟΣ", "tab\tword word", "hello"]


def lines_df(spark, lines=LINES):
    return spark.createDataFrame([(v,) for v in lines], "value STRING")


def brute_force(lines):
    counts = Counter()
    for line in lines:
        if line is None:
            continue
        counts.update(line.lower().split(" "))
    return counts


def test_word_frequency_matches_brute_force(spark):
    got = {r.word: r.frequency for r in wordcount.word_frequency(lines_df(spark)).collect()}
    assert got == dict(brute_force(LINES))
    assert got[""] == 3  # two spaces, one empty line, one leading space


def test_word_frequency_is_sorted_by_frequency(spark):
    freqs = [r.frequency for r in wordcount.word_frequency(lines_df(spark)).collect()]
    assert freqs == sorted(freqs, reverse=True)


def test_frequencies_sum_to_token_count(spark):
    df = wordcount.word_frequency(lines_df(spark), sort=False)
    assert df.agg(F.sum("frequency")).first()[0] == sum(brute_force(LINES).values())


def test_word_frequency_by_file(spark):
    df = spark.createDataFrame([("a", "x y"), ("a", "x"), ("b", "x"), ("b", None)], "file_name STRING, value STRING")
    got = {(r.file_name, r.word): r.frequency for r in wordcount.word_frequency_by(df, ["file_name"]).collect()}
    assert got == {("a", "x"): 2, ("a", "y"): 1, ("b", "x"): 1}


def test_top_long_words_breaks_ties_by_word(spark):
    lines = ["alpha12 bravo charlie delta", "delta echoes charlie", "four five sixsix"]
    got = [tuple(r) for r in wordcount.top_long_words(lines_df(spark, lines), limit=3).collect()]
    assert got == [("charlie", 2), ("delta", 2), ("alpha12", 1)]


def test_approx_top_words_reports_heavy_words_only(spark):
    # 20,000 tokens: "common" is 30%, "rare" about 0.01%.
    lines = ["common"] * 6000 + [f"w{i % 1400}" for i in range(13998)] + ["rare", "rare"]
    df = wordcount.approx_top_words(lines_df(spark, lines))
    got = {r.word: r.est_frequency for r in df.collect()}
    exact = brute_force(lines)
    total = sum(exact.values())
    for word, f in exact.items():
        if f >= 0.001 * total:
            assert word in got
        if f < 0.0005 * total:
            assert word not in got
    for word, est in got.items():
        assert abs(est - exact[word]) <= 0.0005 * total


def test_approx_distinct_words_within_error(spark):
    lines = [f"w{i} W{i} x{i % 7}" for i in range(5000)]
    est = wordcount.approx_distinct_words(lines_df(spark, lines)).first()[0]
    exact = len(brute_force(lines))
    assert abs(est - exact) <= 0.05 * exact
