"""File readers: text, CSV and JSON, with declared schemas where the data has
one, so no read pays for schema inference."""

from __future__ import annotations

import csv
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schema of the transaction feed, in its column order.
FEED_SCHEMA = (
    "transactiondate STRING, transactionid BIGINT, retailerid STRING, description STRING, "
    "amount DOUBLE, cityid INT, received_at TIMESTAMP_NTZ, source_file STRING"
)

# Declared schema of the employee export: seven strings, bound by position.
EMPLOYEE_SCHEMA = (
    "employee_id STRING, department_id STRING, name STRING, age STRING, "
    "gender STRING, salary STRING, hire_date STRING"
)

# CSV options that round-trip any value: quoted fields may span lines, quotes
# are escaped by doubling, NULL is written as \N so it stays distinct from the
# empty string, padding is kept and timestamps keep microseconds.  Multi-line
# parsing makes a file unsplittable, so this preset is for exchange files, not
# for one huge file.
LOSSLESS_CSV = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}


# JSON options that keep microseconds of timestamps (the default keeps
# milliseconds).
LOSSLESS_JSON = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (`value`, never NULL) without its line feed.  A carriage
    return is part of its line."""
    return spark.read.text(path, lineSep="\n")


def read_csv_strings(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """CSV with a header: names from the header, every column a string."""
    opts = {**LOSSLESS_CSV, **options, "inferSchema": "false"}
    return spark.read.options(**opts).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: str, **options: str) -> DataFrame:
    """CSV with a header, bound by position to a declared schema; the header's
    names are ignored and fields that fail to convert become NULL."""
    opts = {**LOSSLESS_CSV, **options, "mode": "PERMISSIVE", "enforceSchema": "true"}
    return spark.read.options(**opts).schema(schema).csv(path)


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_typed(spark, path, FEED_SCHEMA)


def csv_layouts(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files of a CSV delivery by the column names in their first lines.

    Lines are reduced to the first one of each file map-side; the driver gets
    one header per file."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), "value",
        # A large file is read in several blocks.
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"))
    first = lines.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    layouts: dict[tuple[str, ...], list[str]] = {}
    for row in first.orderBy("file").toLocalIterator():
        names = tuple(next(csv.reader([row.header.removeprefix("\ufeff").rstrip("\r")])))
        layouts.setdefault(names, []).append(unquote(row.file))
    return layouts


def read_csv_by_name(spark: SparkSession, path: str, schema: str, **options: str) -> DataFrame:
    """CSV files whose headers differ, as one table with columns bound by name.

    Files with the same header are read together.  The table has the columns of
    `schema`, then all others as text, by name; a column that a file lacks is
    NULL."""
    declared = spark.createDataFrame([], schema).schema
    layouts = csv_layouts(spark, path)
    others = sorted({name for names in layouts for name in names} - set(declared.names))
    whole = T.StructType([*declared.fields, *(T.StructField(name, T.StringType()) for name in others)])
    out = spark.createDataFrame([], whole)
    for names, files in layouts.items():
        own = T.StructType([whole[name] for name in names])
        rows = spark.read.options(**{**LOSSLESS_CSV, **options}).schema(own).csv(files)
        out = out.unionByName(rows, allowMissingColumns=True)
    return out


def read_json_multiline(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """JSON files that each hold one top-level array of records (or one
    record), possibly spread over many lines.  Each file is parsed by one
    task, so many moderate files parallelise and one huge file does not."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """JSON-lines files: one record per line, splittable."""
    return spark.read.schema(schema).json(path)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """A typed table with no rows, from a DDL schema string."""
    return spark.createDataFrame([], schema)


def literal_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table from literal rows bound by position to a DDL schema; a field
    declared NOT NULL rejects a None."""
    return spark.createDataFrame(rows, schema)
