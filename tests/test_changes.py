import datetime as dt

from etlkit.operators import changes

FEED = ("transactiondate STRING, transactionid BIGINT, retailerid STRING, description STRING, "
        "amount DOUBLE, cityid INT, received_at TIMESTAMP_NTZ, source_file STRING")
CHANGES = ("change_id BIGINT, transactionid BIGINT, op STRING, amount DOUBLE, cityid INT, "
           "description STRING, changed_at TIMESTAMP_NTZ")
T = [dt.datetime(2021, 1, d) for d in range(1, 10)]


def tx(spark):
    return spark.createDataFrame([
        ("2021-01-01", 1, "R", "first", 1.0, 10, T[0], "a"),
        ("2021-01-01", 1, "R", "resend", 1.5, 10, T[1], "a"),
        ("2021-01-01", 1, "R", "resend", 1.5, 10, T[1], "a"),
        ("2021-01-01", 2, "R", "b-small-file", 2.0, 20, T[1], "a"),
        ("2021-01-01", 2, "R", "b-big-file", 2.5, 20, T[1], "b"),
        ("2021-01-01", 3, "R", "three", 3.0, 30, T[0], "a"),
        ("2021-01-01", 4, "R", "four", 4.0, 40, T[0], "a"),
        ("2021-01-01", None, "R", "no id", 9.0, 90, T[2], "a"),
    ], FEED)


def test_dedupe_keeps_latest_then_greatest_file(spark):
    out = changes.dedupe_transactions(tx(spark))
    got = {r.transactionid: r.description for r in out.collect()}
    assert got == {1: "resend", 2: "b-big-file", 3: "three", 4: "four"}
    assert sorted(map(tuple, changes.dedupe_transactions(out).collect())) == sorted(map(tuple, out.collect()))


def fixes(spark):
    return spark.createDataFrame([
        (1, 1, " UPSERT", 11.0, 11, "one fixed", T[3]),
        (2, 2, "delete ", None, None, None, T[3]),
        (3, 3, "delete", None, None, None, T[3]),
        (4, 3, "upsert", 33.0, None, "three again", T[4]),
        (4, 3, "upsert", 33.0, None, "three again", T[4]),
        (5, 5, "upsert", 55.0, 50, "new", T[3]),
        (6, 4, None, 0.0, 0, "no op", T[5]),
        (7, 4, "merge?", 0.0, 0, "unknown", T[5]),
        (8, 1, "upsert", 12.0, 12, "one later id", T[3]),
    ], CHANGES)


def test_merge_corrections(spark):
    merged, quarantined = changes.merge_corrections(tx(spark), fixes(spark))
    got = {r.transactionid: tuple(r) for r in merged.collect()}
    assert set(got) == {1, 3, 4, 5}
    # Same changed_at: the larger change_id wins; other columns from the base row.
    assert got[1] == ("2021-01-01", 1, "R", "one later id", 12.0, 12, T[1], "a")
    # An upsert after a delete keeps only its own columns.
    assert got[3] == (None, 3, None, "three again", 33.0, None, None, None)
    assert got[4][3] == "four"
    assert got[5] == (None, 5, None, "new", 55.0, 50, None, None)
    assert sorted(r.change_id for r in quarantined.collect()) == [6, 7]


def test_merging_again_changes_nothing(spark):
    merged, _ = changes.merge_corrections(tx(spark), fixes(spark))
    again, _ = changes.merge_corrections(merged, fixes(spark))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, merged.collect()), key=str)
