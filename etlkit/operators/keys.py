"""Surrogate keys."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etlkit.session import shared_root


def number_rows(rows: DataFrame, name: str, start: int = 1) -> DataFrame:
    """rows with the column `name`: consecutive numbers from `start`, in no
    particular order.

    Every task numbers its own rows, and each task's numbers begin where those
    of the one before end, so no task sees all rows.  Rows are written to the
    shared work folder in between: a task that runs again must not deal out
    other numbers."""
    spark = rows.sparkSession
    shared_root(spark)
    # The id holds the partition above 33 bits and the place in it below.
    placed = rows.withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_place", 33)
    sizes = sorted(map(tuple, placed.groupBy(part).count().collect()))  # one row per partition
    before = accumulate((n for _, n in sizes), initial=start)
    starts = spark.createDataFrame([(p, b) for (p, _), b in zip(sizes, before)], "_part BIGINT, _start BIGINT")
    number = F.col("_start") + F.col("_place").bitwiseAND((1 << 33) - 1)
    return placed.join(starts, part == F.col("_part")).withColumn(name, number).drop("_place", "_part", "_start")
