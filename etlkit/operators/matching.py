"""Match refunds to the sales they reverse."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etlkit.functions.dates import lenient_sale_day
from etlkit.functions.text import normalise_code
from etlkit.operators.changes import dedupe_transactions

_PRODUCT = ["retailer", "description"]
_ORDER = [*_PRODUCT, "day", "is_refund", "transactionid"]
_ROW = ("retailer STRING, description STRING, day DATE, is_refund BOOLEAN, transactionid BIGINT, amount DOUBLE, "
        "sale_id BIGINT, sale_day DATE, sale_amount DOUBLE, is_open BOOLEAN")


class LatestSales:
    """The sales of one product that can still be the latest with some amount:
    each was made after all larger ones.  A later sale of at least the same
    amount replaces those before it."""

    def __init__(self) -> None:
        self.negated: list[float] = []  # amounts below zero, ascending
        self.sales: list[tuple] = []

    def add(self, amount: float, sale: tuple) -> None:
        while self.negated and -self.negated[-1] <= amount:
            self.negated.pop()
            self.sales.pop()
        self.negated.append(-amount)
        self.sales.append(sale)

    def latest(self, amount: float) -> tuple | None:
        """The latest sale of at least this amount."""
        at = bisect_right(self.negated, -amount)
        return self.sales[at - 1] if at else None


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give every refund the latest sale before it, from rows in _ORDER.

    A product may go on in the tasks before and after.  So refunds without a
    sale in the first product, and the sales that are left of the last one, are
    returned as open."""
    product, first, sales = None, True, LatestSales()
    schema = None
    for batch in batches:
        found = []
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            retailer, description, day, is_refund, number, amount = row
            if (retailer, description) != product:
                first = product is None
                product, sales = (retailer, description), LatestSales()
            if is_refund:
                sale = sales.latest(-amount)
                found.append((*row, *(sale or (None, None, None)), first and sale is None))
            else:
                sales.add(amount, (number, day, amount))
        schema = pa.schema([*batch.schema, ("sale_id", pa.int64()), ("sale_day", pa.date32()), ("sale_amount", pa.float64()),
                            ("is_open", pa.bool_())])
        yield _batch(found, schema)
    if schema is not None:
        yield _batch([(*product, day, False, number, amount, None, None, None, True) for number, day, amount in sales.sales], schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def match_refunds(transactions: DataFrame) -> DataFrame:
    """(transactionid, refund_day, amount, sale_id, sale_day, sale_amount): for
    every refund the latest sale, not after it, of the same product at the same
    retailer with at least the refunded amount; of several on one day the
    greatest id.  One sale may serve several refunds.

    Only products with refunds are put in order.  They are dealt to tasks by
    range, so one product may span many tasks; what is open at their borders, a
    few rows each, is settled in a second sweep."""
    day, retailer = lenient_sale_day(F.col("transactiondate")), normalise_code(F.col("retailerid"))
    current = dedupe_transactions(transactions).select(
        retailer.alias("retailer"), "description", day.alias("day"), (F.col("amount") < 0).alias("is_refund"),
        "transactionid", "amount")
    known = F.col("retailer").isNotNull() & F.col("description").isNotNull() & F.col("day").isNotNull()
    rows = current.where(known & F.col("amount").isNotNull())
    products = rows.where("is_refund").select(*_PRODUCT).distinct()
    rows = rows.join(products, _PRODUCT, "left_semi").select(*_ORDER, "amount")
    swept = rows.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER).mapInArrow(_sweep, _ROW)
    rest = swept.where("is_open").select(*_ORDER, "amount")
    settled = rest.repartition(*_PRODUCT).sortWithinPartitions(*_ORDER).mapInArrow(_sweep, _ROW).where("is_refund")
    matched = swept.where(~F.col("is_open")).unionByName(settled)
    unknown = current.where("is_refund").where(~known)
    return matched.unionByName(unknown, allowMissingColumns=True).select(
        "transactionid", F.col("day").alias("refund_day"), "amount", "sale_id", "sale_day", "sale_amount")
