"""Catalog table writers: one function for every format and layout.

A table is managed (files under the database's location) or external (files
at a caller's path), flat or partitioned by columns, in Parquet, CSV, JSON,
Avro, Delta or the session's default format, with any save mode.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from etlkit.sources.files import LOSSLESS_CSV, LOSSLESS_JSON

# Avro ships with Spark as a built-in file format; its short name "avro" is
# registered only when the external avro module is deployed, while the class
# name always resolves.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

FORMAT_NAMES = {
    "parquet": "parquet",
    "csv": "csv",
    "json": "json",
    "avro": AVRO_FORMAT,
    "delta": "delta",
    "orc": "orc",
}

# CSV written with only the header option: the simplest exchange file, which
# loses NULL versus empty text, padding and embedded newlines.
PLAIN_CSV = {"header": "true"}

LAYOUTS = ("managed", "managed_partitioned", "external", "external_partitioned")


class FormatUnavailableError(RuntimeError):
    """The requested table format is not installed in this session."""


def resolve_format(name: str | None) -> str | None:
    if name is None:
        return None
    return FORMAT_NAMES.get(name.lower(), name)


def format_available(spark: SparkSession, name: str) -> bool:
    """True when Spark can resolve the data source `name`."""
    source = resolve_format(name)
    try:
        spark.read.format(source).load("/nonexistent-etlkit-probe")
    except Exception as err:
        return "DATA_SOURCE_NOT_FOUND" not in str(err) and "Failed to find data source" not in str(err)
    return True


def default_options(fmt: str | None, lossless_csv: bool = True) -> dict[str, str]:
    if fmt is not None and fmt.lower() == "csv":
        return dict(LOSSLESS_CSV) if lossless_csv else dict(PLAIN_CSV)
    if fmt is not None and fmt.lower() == "json":
        return dict(LOSSLESS_JSON)
    return {}


def save_table(
    df: DataFrame,
    name: str,
    format: str | None = None,
    path: str | None = None,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    options: Mapping[str, str] | None = None,
) -> None:
    """Save `df` as catalog table `name`.

    format: None for the session's default source, or parquet, csv, json,
    avro, delta, orc or any source name.  path: None for a managed table,
    else the external table's folder.  A partitioned write is first
    rebalanced on the partition columns.  CSV gets a header and the lossless
    preset unless `options` says otherwise; the options are kept in the
    catalog, so reading the table by name uses them too.  Delta raises
    FormatUnavailableError when its package is missing, and never falls back
    to another format."""
    spark = df.sparkSession
    source = resolve_format(format)
    if partition_by:
        # Cluster rows by the partition values so each directory gets few
        # files; adaptive execution splits a value that holds a large share
        # of the rows over several tasks and merges small ones.
        df = df.hint("rebalance", *partition_by)
    if format is not None and format.lower() == "delta" and not format_available(spark, "delta"):
        raise FormatUnavailableError(
            "the Delta table format is not installed in this Spark session; "
            "add the delta-spark package to write Delta tables"
        )
    writer = df.write.mode(mode)
    if source is not None:
        writer = writer.format(source)
    opts = {**default_options(format), **(options or {})}
    if opts:
        writer = writer.options(**opts)
    if path is not None:
        writer = writer.option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def read_table(spark: SparkSession, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """A catalog table by name, columns selected by name (partition columns
    move to the end of a partitioned table's schema)."""
    df = spark.table(name)
    return df.select(*columns) if columns else df


def save_layout(
    df: DataFrame,
    name: str,
    layout: str,
    format: str | None,
    external_path: str | None,
    partition_by: Sequence[str],
    mode: str = "overwrite",
    options: Mapping[str, str] | None = None,
) -> None:
    """Save in one of LAYOUTS: managed or external, flat or partitioned."""
    if layout not in LAYOUTS:
        raise ValueError(f"unknown layout {layout!r}; expected one of {LAYOUTS}")
    external = layout.startswith("external")
    partitioned = layout.endswith("partitioned")
    save_table(
        df,
        name,
        format=format,
        path=external_path if external else None,
        partition_by=partition_by if partitioned else (),
        mode=mode,
        options=options,
    )
