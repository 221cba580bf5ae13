"""Current-state tables from a feed with resends, and merging a change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etlkit.functions.text import strip_edges

FEED_COLUMNS = [
    "transactiondate", "transactionid", "retailerid", "description",
    "amount", "cityid", "received_at", "source_file",
]

VALID_OPS = ("upsert", "delete")


def pick_per_key(df: DataFrame, key: str, order: Sequence[str], latest: bool = True) -> DataFrame:
    """One row per non-NULL key: the row that is greatest (or least) by `order`,
    the remaining columns breaking any tie.

    Runs as max/min over a struct in an aggregate with a map-side partial
    step, so a key repeated across a large share of the rows is reduced within
    each task instead of being gathered into one."""
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*order, *rest)
    pick = F.max(packed) if latest else F.min(packed)
    out = df.where(F.col(key).isNotNull()).groupBy(key).agg(pick.alias("_row"))
    return out.select(*[F.col(key) if c == key else F.col(f"_row.{c}").alias(c) for c in df.columns])


def dedupe_transactions(transactions: DataFrame) -> DataFrame:
    """One current row per transaction id: the latest received_at, then the
    greatest source_file; exact repeats collapse, NULL ids are dropped."""
    return pick_per_key(transactions, "transactionid", ["received_at", "source_file"])


def normalised_op(changes: DataFrame) -> DataFrame:
    return changes.withColumn("_op", F.lower(strip_edges(F.col("op"))))


def split_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined): changes whose op, trimmed and lower-cased, is
    'upsert' or 'delete', and the others as given."""
    tagged = normalised_op(changes)
    ok = F.coalesce(F.col("_op").isin(*VALID_OPS), F.lit(False))
    return tagged.where(ok), tagged.where(~ok).drop("_op")


def last_change_per_id(valid: DataFrame) -> DataFrame:
    """Per transaction id: the last valid change by (changed_at, change_id),
    and the key of the last delete, if any."""
    last = F.max(F.struct("changed_at", "change_id", "_op", "amount", "cityid", "description"))
    last_delete = F.max(F.when(F.col("_op") == "delete", F.struct("changed_at", "change_id")))
    return valid.groupBy("transactionid").agg(last.alias("_last"), last_delete.alias("_last_delete"))


def apply_changes(base: DataFrame, changes: DataFrame, bucket: str | None = None) -> DataFrame:
    """Merge per-id last changes into a table with one row per transaction id.

    Delete removes the id.  Upsert sets amount, cityid and description; the
    other columns come from the base row unless there is none or a delete
    came before the upsert, in which case they are NULL.  Both sides are
    grouped by transaction id, so the full outer join reuses that
    partitioning.

    `bucket` names a column of both sides that follows from the id.  The result
    keeps it, and the join reuses a partitioning of both sides by it."""
    b = base.alias("b")
    c = changes.alias("c")
    same = F.col("b.transactionid") == F.col("c.transactionid")
    if bucket:
        same = (F.col(f"b.{bucket}") == F.col(f"c.{bucket}")) & same
    joined = b.join(c, same, "full_outer")
    has_change = F.col("c.transactionid").isNotNull()
    keep_base = F.col("b.transactionid").isNotNull() & F.col("c._last_delete").isNull()
    survivors = joined.where(~has_change | (F.col("c._last._op") == "upsert"))

    def from_base(col: str):
        return F.when(~has_change | keep_base, F.col(f"b.{col}")).alias(col)

    def from_change(col: str):
        return F.when(has_change, F.col(f"c._last.{col}")).otherwise(F.col(f"b.{col}")).alias(col)

    cols = {
        "transactionid": F.coalesce(F.col("b.transactionid"), F.col("c.transactionid")).alias("transactionid"),
        "amount": from_change("amount"),
        "cityid": from_change("cityid"),
        "description": from_change("description"),
    }
    kept = [F.coalesce(f"b.{bucket}", f"c.{bucket}").alias(bucket)] if bucket else []
    return survivors.select(*[cols.get(c, None) if c in cols else from_base(c) for c in FEED_COLUMNS], *kept)


def merge_corrections(transactions: DataFrame, corrections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(merged, quarantined) for the transaction feed and its change feed."""
    base = dedupe_transactions(transactions)
    valid, quarantined = split_changes(corrections)
    return apply_changes(base, last_change_per_id(valid)), quarantined
