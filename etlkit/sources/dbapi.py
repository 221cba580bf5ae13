"""Databases reached from Python tasks through a DB-API connection factory.

Each task opens its own connection, works in committed batches and always
closes the connection, so nothing is shared between tasks or left open.
A task that fails is retried by Spark; batches it had committed stay, so the
insert is at-least-once.  Prefer the JDBC writer when a JVM driver exists.

`connect` must be a picklable callable taking no arguments, for example
functools.partial(sqlite3.connect, path, timeout=60).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

Connect = Callable[[], object]
Adapt = Callable[[tuple], tuple]

BATCH_SIZE = 5_000

# Types whose values are the same Python objects from Arrow as in a Row.
_SAME_IN_ARROW = (T.StringType, T.NumericType, T.BooleanType, T.DateType, T.TimestampNTZType)


def _batched_statement(df: DataFrame, connect: Connect, sql: str, columns: Sequence[str],
                       batch_size: int, adapt: Adapt | None, max_connections: int | None) -> None:
    cols = list(columns)
    if max_connections is not None:
        # One connection per task: merge partitions (without a shuffle) so
        # that at most max_connections tasks write at the same time.
        df = df.coalesce(max_connections)

    def run(rows):
        conn = connect()
        try:
            cur = conn.cursor()
            batch = []
            for row in rows:
                values = tuple(row)
                batch.append(adapt(values) if adapt else values)
                if len(batch) == batch_size:
                    cur.executemany(sql, batch)
                    conn.commit()
                    batch = []
            if batch:
                cur.executemany(sql, batch)
                conn.commit()
        except BaseException:
            conn.rollback()
            raise
        finally:
            conn.close()

    def run_arrow(batches):
        import pyarrow as pa

        def values(column):
            # Much faster than to_pylist, which makes each value by itself.
            if pa.types.is_string(column.type) or (column.null_count == 0 and pa.types.is_primitive(column.type)
                                                   and not pa.types.is_temporal(column.type)):
                return column.to_numpy(zero_copy_only=False).tolist()
            return column.to_pylist()

        run(row for batch in batches for row in zip(*map(values, batch.columns)))
        return iter(())

    rows = df.select(*cols)
    if all(isinstance(field.dataType, _SAME_IN_ARROW) for field in rows.schema.fields):
        rows.mapInArrow(run_arrow, "nothing INT").write.format("noop").mode("overwrite").save()
    else:
        rows.foreachPartition(run)


def insert_partitions(df: DataFrame, connect: Connect, table: str, batch_size: int = BATCH_SIZE,
                      adapt: Adapt | None = None, placeholder: str = "?",
                      max_connections: int | None = None) -> None:
    """INSERT every row into an existing table by column name, each partition
    committing every full batch and then the remainder.  `max_connections`
    caps how many tasks write at once."""
    cols = df.columns
    sql = (f"INSERT INTO {table} ({', '.join(cols)}) "
           f"VALUES ({', '.join([placeholder] * len(cols))})")
    _batched_statement(df, connect, sql, cols, batch_size, adapt, max_connections)


def update_partitions(df: DataFrame, connect: Connect, table: str, keys: Sequence[str],
                      values: Sequence[str], batch_size: int = BATCH_SIZE,
                      adapt: Adapt | None = None, placeholder: str = "?",
                      max_connections: int | None = None) -> None:
    """UPDATE the rows of `table` matching each input row's key columns with
    its value columns (NULLs included), in committed batches per partition.
    Keys must be unique in the input; keys with no target row change
    nothing, and no row is inserted or deleted.  Running it twice gives the
    same table."""
    sets = ", ".join(f"{c} = {placeholder}" for c in values)
    where = " AND ".join(f"{k} = {placeholder}" for k in keys)
    sql = f"UPDATE {table} SET {sets} WHERE {where}"
    _batched_statement(df, connect, sql, [*values, *keys], batch_size, adapt, max_connections)


def read_ranges(spark: SparkSession, connect: Connect, sql: str, bounds: Sequence[tuple[int, int]],
                schema: str) -> DataFrame:
    """Rows of `sql`, which takes two parameters (low inclusive, high
    exclusive), for each range in `bounds`, one task per range.  `schema`
    names the columns in order, with types of the values the driver returns."""
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema

    out_schema = spark.createDataFrame([], schema).schema
    arrow_schema = to_arrow_schema(out_schema)
    ranges = spark.createDataFrame(list(bounds), "lo BIGINT, hi BIGINT").repartition(max(len(bounds), 1))

    def fetch(batches):
        conn = connect()
        try:
            cur = conn.cursor()
            for batch in batches:
                for lo, hi in zip(batch.column("lo").to_pylist(), batch.column("hi").to_pylist()):
                    cur.execute(sql, (lo, hi))
                    while True:
                        chunk = cur.fetchmany(10_000)
                        if not chunk:
                            break
                        cols = list(zip(*chunk))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(list(c), type=f.type) for c, f in zip(cols, arrow_schema)],
                            schema=arrow_schema,
                        )
        finally:
            conn.close()

    return ranges.mapInArrow(fetch, out_schema)
