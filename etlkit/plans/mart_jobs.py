"""A star schema of current sales, loaded run by run.

Dimension members get a key when they first appear and keep it.  Facts are
partitioned by blocks of transaction ids, so a sale that is sent again replaces
itself within one partition, and a load rewrites only the blocks it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlkit.functions.dates import lenient_sale_day
from etlkit.functions.text import normalise_code
from etlkit.operators.changes import FEED_COLUMNS, dedupe_transactions
from etlkit.operators.keys import number_rows
from etlkit.plans import sql_text as _s
from etlkit.sinks.partitions import replace_partitions
from etlkit.sinks.tables import save_table

FACTS, RETAILERS, CITIES = "fact_sales", "dim_retailer", "dim_city"
UNKNOWN = 0
#: Transaction ids of one fact partition.
ID_BLOCK = 10_000_000


def add_members(members: DataFrame, table: str, key: str, natural: str) -> None:
    """Append the members that a dimension table lacks, each with the next free
    key.  Members known by `natural` keep their key and their attributes.  Key 0
    is the unknown member, whose attributes are NULL."""
    spark = members.sparkSession
    if not spark.catalog.tableExists(table):
        unknown = [F.lit(None).cast(f.dataType).alias(f.name) for f in members.schema.fields]
        save_table(spark.range(1).select(F.lit(UNKNOWN).cast("bigint").alias(key), *unknown), table, format="parquet")
    stored = spark.table(table)
    new = members.where(F.col(natural).isNotNull()).dropDuplicates([natural]).join(stored.select(natural), natural, "left_anti")
    last = stored.agg(F.max(key)).first()[0]
    numbered = number_rows(new, key, last + 1).select(*stored.columns)
    save_table(numbered, table, format="parquet", mode="append")


def load_sales(deliveries: DataFrame, cities: DataFrame, database: str) -> None:
    """Load one run of the feed into the tables FACTS, RETAILERS and CITIES.

    The current row of a sale is its latest by received_at, then source_file,
    then the other columns, in whichever run it came; running a load again
    changes nothing."""
    spark = deliveries.sparkSession
    facts, retailers, places = (f"{database}.{t}" for t in (FACTS, RETAILERS, CITIES))
    sales = deliveries.where(F.col("transactionid").isNotNull()).select(*FEED_COLUMNS)
    code = normalise_code(F.col("retailerid"))
    add_members(sales.select(code.alias("retailer")), retailers, "retailer_key", "retailer")
    add_members(cities.select(F.col("cityid").cast("bigint").alias("city"), "city_name", "state_name", "country_code"),
                places, "city_key", "city")
    block = F.floor(F.col("transactionid") / ID_BLOCK)
    if spark.catalog.tableExists(facts):
        touched = [r[0] for r in sales.select(block).distinct().collect()]  # partitions of the table
        sales = spark.table(facts).where(F.col("id_block").isin(touched)).select(*FEED_COLUMNS).unionByName(sales)
    current = (
        dedupe_transactions(sales)
        .withColumns({"_retailer": code, "_city": F.col("cityid").cast("bigint")})
        .join(spark.table(retailers).select("retailer_key", F.col("retailer").alias("_retailer")), "_retailer", "left")
        .join(spark.table(places).select("city_key", F.col("city").alias("_city")), "_city", "left")
        .select(
            *FEED_COLUMNS, lenient_sale_day(F.col("transactiondate")).alias("sale_day"),
            F.coalesce("retailer_key", F.lit(UNKNOWN)).alias("retailer_key"),
            F.coalesce("city_key", F.lit(UNKNOWN)).alias("city_key"), block.alias("id_block"))
    )
    if not spark.catalog.tableExists(facts):
        save_table(current.limit(0), facts, format="parquet", partition_by=["id_block"])
    replace_partitions(current.hint("rebalance", "id_block"), facts, "id_block")


def sales_with_dimensions(spark: SparkSession, database: str) -> DataFrame:
    """Every current sale with its keys and the attributes of its dimensions."""
    facts = spark.table(f"{database}.{FACTS}").select("transactionid", "sale_day", "amount", "retailer_key", "city_key")
    joined = facts.join(spark.table(f"{database}.{RETAILERS}"), "retailer_key").join(spark.table(f"{database}.{CITIES}"), "city_key")
    return joined.select("transactionid", "sale_day", "amount", "retailer_key", F.col("retailer").alias("retailerid"),
                         "city_key", "city_name", "state_name", "country_code")


# Reference SQL (DuckDB); keys are free, so it leaves them out.
SALES_WITH_DIMENSIONS_SQL = f"""
SELECT transactionid, {_s.sale_day('transactiondate')} AS sale_day, amount,
       nullif(upper({_s.strip_edges('retailerid')}), '') AS retailerid, city_name, state_name, country_code
FROM (SELECT * FROM transactions WHERE transactionid IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY received_at DESC, source_file DESC,
              transactiondate DESC, retailerid DESC, description DESC, amount DESC, cityid DESC) = 1) t
LEFT JOIN cities c ON t.cityid = c.cityid
"""
