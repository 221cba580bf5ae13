"""Incremental ingestion of delivered files with Structured Streaming.

Every job reads a folder as a file stream, keeps its progress (and any state)
in a checkpoint folder, processes the files available now and stops.  Run it
again after new files arrive: files already processed are skipped, so
nothing is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlkit.functions.dates import instant_to_ntz, ntz_to_instant
from etlkit.functions.money import sum_cents
from etlkit.operators import records, sales, wordcount
from etlkit.operators.changes import FEED_COLUMNS, apply_changes, last_change_per_id, pick_per_key, split_changes
from etlkit.sinks.incremental import write_batch_once
from etlkit.sinks.partitions import replace_partitions
from etlkit.sinks.tables import default_options, resolve_format, save_table
from etlkit.sources.files import FEED_SCHEMA, LOSSLESS_CSV


def csv_stream(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.readStream.schema(schema).options(**LOSSLESS_CSV).csv(folder)


# Feeds come in very many small files, and the driver plans all files of a micro-batch at once.
FILES_PER_BATCH = 10_000


def feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The feed's files, oldest first by their modification times, at most
    FILES_PER_BATCH in a micro-batch."""
    reader = spark.readStream.schema(FEED_SCHEMA).options(**LOSSLESS_CSV)
    return reader.option("maxFilesPerTrigger", FILES_PER_BATCH).csv(folder)


# State kept on the executors' disks, with one bounded cache for all of an executor's partitions.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def disk_state(spark: SparkSession):
    """Streams that start inside keep large state on disk instead of in memory.
    One that has a checkpoint goes on with the kind of store that it began with."""
    before = {key: spark.conf.get(key, None) for key in DISK_STATE}
    for key, value in DISK_STATE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _run(writer, checkpoint: str, name: str | None = None) -> None:
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _run_to_table(rows: DataFrame, table: str, checkpoint: str, format: str = "parquet",
                  name: str | None = None) -> None:
    """Append to a catalog table of a file format, exactly once: the sink keeps
    a log of the files that count."""
    spark = rows.sparkSession
    if not spark.catalog.tableExists(table):
        # The catalog keeps the format's options, so that readers of the table use them too.
        save_table(spark.createDataFrame([], rows.schema), table, format=format)
    writer = rows.writeStream.outputMode("append").format(resolve_format(format)).options(**default_options(format))
    if name:
        writer = writer.queryName(name)
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).toTable(table)
    query.awaitTermination()


def ingest_feed_files(spark: SparkSession, folder: str, table: str, checkpoint: str, format: str = "parquet",
                      name: str | None = None) -> None:
    """Append the rows of newly arrived feed CSV files to a catalog table of the
    given format, under a stream of the given name."""
    _run_to_table(feed_stream(spark, folder), table, checkpoint, format, name)


def enrich_transactions(spark: SparkSession, folder: str, cities: DataFrame, table: str, checkpoint: str,
                        format: str = "parquet", name: str | None = None) -> None:
    """As ingest_feed_files, with the names of each row's city, state and
    country.  Every run joins with the cities as they are then."""
    _run_to_table(sales.with_city_names(feed_stream(spark, folder), cities), table, checkpoint, format, name)


def _complete_to_table(agg: DataFrame, finish: Callable[[DataFrame], DataFrame],
                       table: str, checkpoint: str) -> None:
    """Keep an aggregate in the state store and replace `table` with the
    complete result after every micro-batch."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").format("parquet").saveAsTable(table)

    _run(agg.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def sales_by_city(spark: SparkSession, folder: str, table: str, checkpoint: str) -> None:
    """Per-city totals over every delivered feed row; state is one row per city."""
    agg = sales.partial_sales(feed_stream(spark, folder), ["cityid"])
    _complete_to_table(agg, lambda b: sales.finish_sales(b, ["cityid"]), table, checkpoint)


def word_frequency(spark: SparkSession, folder: str, table: str, checkpoint: str) -> None:
    """Single-space word counts over every delivered text line."""
    lines = spark.readStream.text(folder, lineSep="\n")
    agg = wordcount.word_frequency(lines, sort=False)
    _complete_to_table(agg, lambda b: b.select("word", "frequency"), table, checkpoint)


def dedupe_transactions(spark: SparkSession, folder: str, table: str, checkpoint: str) -> None:
    """Append the first delivered row of each transaction id (earliest
    received_at, then smallest source_file); later arrivals of the id, in this
    or any later run, are dropped.

    An aggregate in the state store knows each id's first row, and the first and
    the last micro-batch that brought the id; where these are the same, the id is
    new.  State grows with the number of ids, so it is kept on disk."""
    order = ["received_at", "source_file"]
    rows = feed_stream(spark, folder).where(F.col("transactionid").isNotNull())
    # In a stream this is the time of the micro-batch, also when it is repeated.
    rows = rows.withColumn("_batch", F.current_timestamp())
    row = F.struct(*order, *[c for c in FEED_COLUMNS if c not in order])
    seen = rows.groupBy("transactionid").agg(
        F.min(row).alias("_row"), F.min("_batch").alias("_first"), F.max("_batch").alias("_last"))
    firsts = seen.where(F.col("_first") == F.col("_last")).select(*[F.col(f"_row.{c}").alias(c) for c in FEED_COLUMNS])
    writer = firsts.writeStream.outputMode("update")
    with disk_state(spark):
        _run(writer.foreachBatch(lambda batch, batch_id: write_batch_once(batch, table, batch_id)), checkpoint)


def clean_signups(spark: SparkSession, folder: str, clean_table: str, quarantine_table: str,
                  checkpoint: str) -> None:
    """Validate arriving sign-up CSV files: rows whose age and signup date
    parse go typed to one table, failing rows unchanged to a quarantine table.  Each micro-batch replaces
    its own partition of both tables, so a retried batch adds nothing twice."""
    schema = "id STRING, name STRING, age STRING, signup_date STRING"
    rows = csv_stream(spark, folder, schema)

    def split(batch: DataFrame, batch_id: int) -> None:
        checked = records.signup_reasons(batch, require_id=False)
        ok = F.size("reasons") == 0
        write_batch_once(records.typed_signups(checked.where(ok)), clean_table, batch_id)
        write_batch_once(checked.where(~ok).drop("reasons"), quarantine_table, batch_id)

    _run(rows.writeStream.foreachBatch(split), checkpoint)


def hourly_arrivals(spark: SparkSession, folder: str, table: str, checkpoint: str,
                    watermark: str = "1 hour") -> None:
    """Rows and exact amount totals per one-hour window of received_at.

    Windows are kept in the state store until the watermark passes them, so
    state stays bounded.  Every micro-batch appends the windows that it changed
    as new versions and overwrites none; read_hourly_arrivals gives the latest."""
    rows = feed_stream(spark, folder).withColumn("_event", ntz_to_instant(F.col("received_at")))
    agg = rows.withWatermark("_event", watermark).groupBy(F.window("_event", "1 hour")).agg(
        F.count(F.lit(1)).alias("row_count"), sum_cents(F.col("amount")).alias("_cents")
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        versions = batch.select(
            instant_to_ntz(F.col("window.start")).alias("window_start"),
            instant_to_ntz(F.col("window.end")).alias("window_end"),
            "row_count",
            F.col("_cents").cast("double").alias("amount_total"),
        )
        write_batch_once(versions, table, batch_id)

    _run(agg.writeStream.outputMode("update").foreachBatch(append), checkpoint)


def read_hourly_arrivals(spark: SparkSession, table: str) -> DataFrame:
    """The latest version of every window of hourly_arrivals."""
    return pick_per_key(spark.table(table), "window_start", ["batch_id"]).select(
        "window_start", "window_end", "row_count", "amount_total")


def late_sales_by_day(spark: SparkSession, folder: str, table: str, quarantine_table: str, checkpoint: str,
                      lateness: str = "7 days") -> None:
    """Daily totals per city by sale day.  A day closes once the stream has
    seen sale days `lateness` past it; rows for a closed day are discarded,
    and each day's totals are appended once, when it closes.  Rows whose sale
    day does not parse belong to no day and are left out.

    A sale day after the day of arrival is a mistake that would close all days
    before it.  Such rows go to the quarantine table, by a stream of their own."""
    rows = sales.sale_day(feed_stream(spark, folder)).where(F.col("sale_day").isNotNull())
    ahead = F.col("sale_day") > F.to_date("received_at")
    _run_to_table(rows.where(ahead), quarantine_table, f"{checkpoint}/quarantine")
    rows = rows.where(~ahead).withColumn("_sale_ts", ntz_to_instant(F.col("sale_day").cast("timestamp_ntz")))
    agg = (
        rows.withWatermark("_sale_ts", lateness)
        .groupBy(F.window("_sale_ts", "1 day").alias("w"), "cityid")
        .agg(sum_cents(F.col("amount")).alias("_cents"), F.count("amount").alias("_amounts"),
             F.count("transactionid").alias("total_transactions"))
    )
    day = F.to_date(instant_to_ntz(F.col("w.start")))
    out = sales.finish_sales(agg.withColumn("sale_day", day), ["sale_day", "cityid"])
    _run_to_table(out, table, f"{checkpoint}/days")


def flatten_activities(spark: SparkSession, folder: str, table: str, quarantine_table: str,
                       checkpoint: str) -> None:
    """One row per activity of each arriving JSON document; NULL, empty and
    malformed documents go to a quarantine table."""
    from etlkit.functions.json import json_problem
    from etlkit.operators.nested import flatten_activities as flatten

    docs = spark.readStream.schema("doc_id BIGINT, body STRING").json(folder)

    def split(batch: DataFrame, batch_id: int) -> None:
        checked = batch.withColumn("reason", json_problem(F.col("body")))
        good = checked.where(F.col("reason").isNull()).drop("reason")
        rows = flatten(good, "body", keep=["doc_id"])
        write_batch_once(rows.select("doc_id", "name", "activity_type", "activity_name"), table, batch_id)
        write_batch_once(checked.where(F.col("reason").isNotNull()), quarantine_table, batch_id)

    _run(docs.writeStream.foreachBatch(split), checkpoint)


CHANGE_SCHEMA = (
    "change_id BIGINT, transactionid BIGINT, op STRING, amount DOUBLE, cityid INT, "
    "description STRING, changed_at TIMESTAMP_NTZ"
)

def id_bucket(column: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(column)), F.lit(buckets)).cast("int")


def start_current_table(base: DataFrame, table: str, buckets: int = 64) -> None:
    """Save the starting current-state table, partitioned by a hash bucket of
    the transaction id so that a merge rewrites only the buckets it touches."""
    save_table(base.withColumn("bucket", id_bucket("transactionid", buckets)), table, format="parquet",
               partition_by=["bucket"])


def corrections_upsert(spark: SparkSession, folder: str, table: str, quarantine_table: str,
                       checkpoint: str, buckets: int = 64) -> None:
    """Merge arriving correction files into the current-state table.

    Per micro-batch: valid changes are reduced to the last change per id, only
    the table buckets holding those ids are read and merged (upsert, delete);
    changes with a NULL or unknown op go to the quarantine table.  Merged
    buckets are written beside the old ones before the catalog switches to them,
    so a stop at any time loses nothing, and running a batch again gives the
    same table."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        valid, bad = split_changes(batch)
        write_batch_once(bad, quarantine_table, batch_id)
        last = last_change_per_id(valid)
        # At most `buckets` numbers: the partitions this batch rewrites.
        touched = sorted(r[0] for r in valid.select(id_bucket("transactionid", buckets)).distinct().collect())
        if not touched:
            return
        affected = spark.table(table).where(F.col("bucket").isin(touched) & F.col("transactionid").isNotNull())
        # A row without an id stands for each touched bucket, which may have no other row left.
        markers = spark.createDataFrame([(b,) for b in touched], "bucket INT")
        rows = affected.unionByName(markers, allowMissingColumns=True)
        last = last.withColumn("bucket", id_bucket("transactionid", buckets))
        # Each bucket is merged and written by one task, so the table is shuffled once.
        sides = [side.repartitionById(buckets, F.col("bucket")) for side in (rows, last)]
        replace_partitions(apply_changes(*sides, bucket="bucket"), table, "bucket")

    _run(csv_stream(spark, folder, CHANGE_SCHEMA).writeStream.foreachBatch(merge), checkpoint)


def read_current_table(spark: SparkSession, table: str) -> DataFrame:
    """The current-state table without its bucket column and marker rows."""
    return spark.table(table).where(F.col("transactionid").isNotNull()).select(*FEED_COLUMNS)
