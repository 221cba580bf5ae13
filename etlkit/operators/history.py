"""Versions of keyed rows over time, from events that set or end them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from etlkit.operators.changes import split_changes


def version_intervals(events: DataFrame, key: str, at: str, order: Sequence[str], values: Sequence[str],
                      exists: str) -> DataFrame:
    """(key, values..., valid_from, valid_to, is_current): the longest spans in
    which a row existed with the same values.

    `events` has one row per event: its instant `at`, whether the row `exists`
    after it, and the values it sets.  Of several events at one instant the one
    greatest by `order`, then by values, counts (NULL lowest).

    Events of one instant are reduced map-side, so repeats never travel; the
    windows then order what is left of each key by time."""
    last = F.max(F.struct(*order, *values, exists)).alias("_event")
    steps = events.where(F.col(key).isNotNull()).groupBy(key, at).agg(last)
    state = F.when(F.col(f"_event.{exists}"), F.struct(*[F.col(f"_event.{v}").alias(v) for v in values]))
    by_time = Window.partitionBy(key).orderBy(at)
    changes = (
        steps.select(key, at, state.alias("_state"))
        .withColumn("_before", F.lag("_state").over(by_time))
        .where(~F.col("_state").eqNullSafe(F.col("_before")))
        .withColumn("valid_to", F.lead(at).over(by_time))
    )
    return changes.where(F.col("_state").isNotNull()).select(
        key, *[F.col(f"_state.{v}").alias(v) for v in values], F.col(at).alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def transaction_history(transactions: DataFrame, corrections: DataFrame) -> DataFrame:
    """Every version of every sale: a delivery or an upsert sets amount, city
    and description, a delete ends the sale.  At one instant corrections come
    after deliveries.  Changes with another op are ignored."""
    changes, _ = split_changes(corrections)
    values = ["amount", "cityid", "description"]
    delivered = transactions.select(
        "transactionid", F.col("received_at").alias("at"), F.lit(None).cast("bigint").alias("change_id"), "source_file",
        *values, F.lit(True).alias("exists"))
    changed = changes.select(
        "transactionid", F.col("changed_at").alias("at"), "change_id", F.lit(None).cast("string").alias("source_file"),
        *values, (F.col("_op") == "upsert").alias("exists"))
    return version_intervals(delivered.unionByName(changed), "transactionid", "at", ["change_id", "source_file"],
                             values, "exists")


def versions_at(history: DataFrame, instant: Column) -> DataFrame:
    """The versions that were valid at an instant, one per key at most."""
    return history.where((F.col("valid_from") <= instant) & (F.col("is_current") | (F.col("valid_to") > instant)))


def compare_versions(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """(key, difference, changed_columns) of every key whose row was 'added',
    'removed' or 'changed' between two tables with one row per key.  Two NULLs
    are equal; text is compared as it stands."""
    packed = [t.select(key, F.struct(*columns).alias(side)) for t, side in ((old, "old"), (new, "new"))]
    both = packed[0].join(packed[1], key, "full_outer")
    added, removed = F.col("old").isNull(), F.col("new").isNull()
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]))
    changed = F.when(added | removed, F.array().cast("array<string>")).otherwise(differing)
    kind = F.when(added, "added").when(removed, "removed").otherwise("changed")
    out = both.select(key, kind.alias("difference"), changed.alias("changed_columns"))
    return out.where((F.col("difference") != "changed") | (F.size("changed_columns") > 0))
