"""Jobs over nested contacts and JSON activity documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlkit.functions.json import infer_json_schema, json_problem
from etlkit.operators import nested
from etlkit.plans import sql_text as _s
from etlkit.sinks.tables import save_table
from etlkit.sinks.workspace import Workspace, open_workspace
from etlkit.sources.files import read_json_multiline, read_parquet_table


def _contacts(spark, data_dir):
    return read_parquet_table(spark, data_dir, "contacts")


def _docs(spark, data_dir):
    return read_parquet_table(spark, data_dir, "activity_docs")


def flatten_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.flatten_contacts(_contacts(spark, data_dir))


def flatten_contacts_of_json(spark: SparkSession, json_path: str) -> DataFrame:
    """Flattened contacts from multi-line JSON array files read with the
    declared contact schema."""
    return nested.flatten_contacts(read_json_multiline(spark, json_path, nested.CONTACT_SCHEMA))


def explode_with_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.explode_with_position(_contacts(spark, data_dir), "phones", ["id"], "phone")


def phones_per_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.phones_per_contact(_contacts(spark, data_dir))


def contacts_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.contacts_by_city(_contacts(spark, data_dir))


def flatten_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.flatten_activities(_docs(spark, data_dir))


def activity_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.activity_type_counts(_docs(spark, data_dir))


def parse_json_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    return nested.parse_json_column(_docs(spark, data_dir), "body", ["doc_id"])


def infer_json_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(field, data_type) of the schema inferred from all activity bodies."""
    return nested.schema_fields(spark, infer_json_schema(_docs(spark, data_dir), "body"))


def malformed_json_quarantine(spark: SparkSession, data_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Usable documents to a clean table, the rest with a reason ('null',
    'empty' or 'malformed') to a quarantine table; returns the quarantine
    table read back."""
    ws = ws or open_workspace(spark, "json_docs")
    docs = _docs(spark, data_dir).withColumn("reason", json_problem(F.col("body")))
    save_table(docs.where(F.col("reason").isNull()).drop("reason"), ws.table("clean"), format="parquet")
    save_table(docs.where(F.col("reason").isNotNull()), ws.table("quarantine"), format="parquet")
    return spark.table(ws.table("quarantine")).select("doc_id", "body", "reason")


# Reference SQL (DuckDB, over views named like the tables) for the exact jobs.

EXPLODE_WITH_POSITION_SQL = """
SELECT id, CAST(generate_subscripts(phones, 1) - 1 AS INTEGER) AS pos, unnest(phones) AS phone
FROM contacts
"""

FLATTEN_CONTACTS_SQL = """
SELECT address.city AS city, address.zip AS zip, p.phone,
       CAST(q.i - 1 AS INTEGER) AS pos, phones[q.i] AS phone_number
FROM contacts,
     LATERAL (SELECT unnest(phones) AS phone) p,
     LATERAL (SELECT unnest(generate_series(1, len(phones))) AS i) q
"""

PHONES_PER_CONTACT_SQL = """
SELECT DISTINCT id, name,
       CAST(coalesce(len(list_distinct(list_filter(phones, lambda x: x IS NOT NULL))), 0) AS INTEGER)
         AS phone_count
FROM contacts
"""

CONTACTS_BY_CITY_SQL = f"""
SELECT city, count(DISTINCT id) AS contact_count
FROM (SELECT id, nullif({_s.lower(_s.strip_edges('address.city'))}, '') AS city FROM contacts) c
GROUP BY city
"""

_GOOD_DOCS = """
SELECT *, CAST(body AS JSON) AS j FROM activity_docs
WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
"""

FLATTEN_ACTIVITIES_SQL = f"""
SELECT j->>'$.name' AS name, a->>'$.type' AS activity_type, a->>'$.name' AS activity_name
FROM ({_GOOD_DOCS}) d, LATERAL (SELECT unnest(CAST(j->'$.activities' AS JSON[])) AS a) x
WHERE json_type(j->'$.activities') = 'ARRAY' AND json_type(a) = 'OBJECT'
"""

ACTIVITY_TYPE_COUNTS_SQL = f"""
SELECT activity_type, count(*) AS activity_count, count(DISTINCT doc_id) AS doc_count
FROM (SELECT doc_id, {_s.lower("a->>'$.type'")} AS activity_type
      FROM (SELECT DISTINCT doc_id, body FROM activity_docs) u,
           LATERAL (SELECT CAST(body AS JSON) AS j) jj,
           LATERAL (SELECT unnest(CAST(j->'$.activities' AS JSON[])) AS a) x
      WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
        AND json_type(j->'$.activities') = 'ARRAY' AND json_type(a) = 'OBJECT') t
GROUP BY activity_type
"""

MALFORMED_JSON_QUARANTINE_SQL = r"""
SELECT doc_id, body, reason FROM (
  SELECT doc_id, body,
         CASE WHEN body IS NULL THEN 'null'
              WHEN regexp_matches(body, '^\s*$') THEN 'empty'
              WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'malformed' END AS reason
  FROM activity_docs) t
WHERE reason IS NOT NULL
"""


def link_contacts_by_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts that belong together because they share phone numbers."""
    return nested.link_contacts(read_parquet_table(spark, data_dir, "contacts"))


LINK_CONTACTS_BY_PHONE_SQL = f"""
WITH RECURSIVE people AS (SELECT DISTINCT id, phones FROM contacts),
numbers AS (SELECT DISTINCT id, phone FROM (SELECT id, unnest(phones) AS phone FROM people) p
            WHERE {_s.strip_edges('phone')} <> ''),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM numbers a JOIN numbers b USING (phone)),
reached AS (SELECT id, id AS other FROM people UNION SELECT r.id, l.b FROM reached r JOIN links l ON r.other = l.a),
grouped AS (SELECT id, min(other) AS group_id FROM reached GROUP BY id)
SELECT id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
"""
