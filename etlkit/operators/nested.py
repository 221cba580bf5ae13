"""Flattening of nested records: structs, arrays and JSON documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from etlkit.functions.json import infer_json_schema, is_json_object
from etlkit.functions.text import is_blank, normalise_name
from etlkit.operators.components import connected_components
from etlkit.operators.records import one_per_key

# Declared schema of a contact record.
CONTACT_SCHEMA = "id BIGINT, name STRING, address STRUCT<city: STRING, zip: STRING>, phones ARRAY<STRING>"


def flatten_contacts(contacts: DataFrame) -> DataFrame:
    """(city, zip, phone, pos, phone_number): the address fields lifted, and
    every phone of a record paired with every indexed phone of the same
    record, so a record with n phones gives n * n rows.  Both generators run
    inside one record and never across records; records with a NULL or empty
    array give no rows."""
    first = contacts.select(
        F.col("address.city").alias("city"),
        F.col("address.zip").alias("zip"),
        F.col("phones"),
        F.explode("phones").alias("phone"),
    )
    return first.select(
        "city", "zip", "phone", F.posexplode("phones").alias("pos", "phone_number")
    )


def explode_with_position(df: DataFrame, array: str, keep: list[str], name: str) -> DataFrame:
    """One row per array element with its zero-based INT position; NULL
    elements are kept, NULL and empty arrays give no rows."""
    return df.select(*keep, F.posexplode(array).alias("pos", name))


def phones_per_contact(contacts: DataFrame) -> DataFrame:
    phones = F.filter(F.col("phones"), lambda p: p.isNotNull())
    count = F.coalesce(F.size(F.array_distinct(phones)), F.lit(0))
    return one_per_key(contacts, ["id"]).select(
        "id", "name", count.cast("int").alias("phone_count")
    )


def contacts_by_city(contacts: DataFrame) -> DataFrame:
    """Distinct contact ids per normalised city (NULL its own group)."""
    rows = contacts.select(normalise_name(F.col("address.city")).alias("city"), "id")
    # Distinct (city, id) pairs first, shuffled on both columns, then a count
    # per city with a map-side partial step: a city holding a large share of
    # the contacts is never gathered into one task.
    pairs = rows.distinct()
    return pairs.groupBy("city").agg(F.count(F.lit(1)).alias("contact_count"))


def link_contacts(contacts: DataFrame) -> DataFrame:
    """(id, group_id, group_size): contacts grouped by shared phone numbers,
    directly or through others; group_id is the smallest id of the group.

    Each number links its contacts to the smallest of them, so a number that
    very many share brings one link per contact and never all pairs."""
    people = one_per_key(contacts, ["id"]).select("id", "phones")
    numbers = people.select("id", F.explode("phones").alias("phone")).where(~is_blank(F.col("phone"))).distinct()
    smallest = numbers.groupBy("phone").agg(F.min("id").alias("first_id"))
    links = numbers.join(smallest, "phone").select(F.col("first_id").alias("a"), F.col("id").alias("b"))
    groups = connected_components(links)
    grouped = people.select("id").join(groups, F.col("id") == F.col("node"), "left").select(
        "id", F.coalesce("component", "id").alias("group_id"))
    sizes = grouped.groupBy(F.col("group_id").alias("_group")).agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, F.col("group_id") == F.col("_group")).select("id", "group_id", "group_size")


def parse_documents(df: DataFrame, body: str, schema: T.StructType | None = None) -> DataFrame:
    """Adds `_doc`: the parsed body under one schema (inferred from all
    well-formed bodies when not given), NULL for NULL, empty and malformed
    bodies."""
    schema = schema if schema is not None else infer_json_schema(df, body)
    parsed = F.when(is_json_object(F.col(body)), F.from_json(F.col(body), schema))
    return df.withColumn("_doc", parsed)


def _activities(body: Column) -> Column:
    """The object elements of a document's 'activities' array, as variants;
    NULL for unusable documents and where 'activities' is no array."""
    document = F.when(is_json_object(body), F.try_parse_json(body))
    elements = F.try_variant_get(document, "$.activities", "array<variant>")
    return F.filter(elements, lambda a: F.schema_of_variant(a).startswith("OBJECT"))


def _text(value: Column, field: str) -> Column:
    return F.try_variant_get(value, f"$.{field}", "string")


def _holds_activities(schema: T.StructType) -> bool:
    """Whether documents of this schema have text names and activities with text names and types."""
    fields = {f.name: f.dataType for f in schema.fields}
    element = getattr(fields.get("activities"), "elementType", None)
    inner = {f.name: f.dataType for f in element.fields} if isinstance(element, T.StructType) else {}
    return all(t == T.StringType() for t in (fields.get("name"), inner.get("name"), inner.get("type")))


def flatten_activities(docs: DataFrame, body: str = "body", keep: list[str] = ()) -> DataFrame:
    """One row per object element of each document's 'activities' array:
    (keep..., name, activity_type, activity_name).

    Documents are parsed with one schema inferred from all of them.  Where some
    have an odd shape, so that no such schema holds the activities, each
    document is read on its own, and the odd ones do not change others' rows."""
    schema = infer_json_schema(docs, body)
    if _holds_activities(schema):
        rows = parse_documents(docs, body, schema).select(*keep, F.col("_doc.name").alias("name"), F.explode("_doc.activities").alias("_a"))
        rows = rows.where(F.col("_a").isNotNull())
        return rows.select(*keep, "name", F.col("_a.type").alias("activity_type"), F.col("_a.name").alias("activity_name"))
    rows = docs.select(
        *keep,
        _text(F.when(is_json_object(F.col(body)), F.try_parse_json(F.col(body))), "name").alias("name"),
        F.explode(_activities(F.col(body))).alias("_a"),
    )
    return rows.select(
        *keep,
        "name",
        _text(F.col("_a"), "type").alias("activity_type"),
        _text(F.col("_a"), "name").alias("activity_name"),
    )


def activity_type_counts(docs: DataFrame, body: str = "body", key: str = "doc_id") -> DataFrame:
    """Per lower-cased activity type: activities and distinct documents.

    Documents are parsed first and only (key, types) is carried through the
    de-duplication of copied documents, so the shuffle moves ids and short
    strings rather than whole bodies."""
    types = F.transform(_activities(F.col(body)), lambda a: F.lower(_text(a, "type")))
    unique = one_per_key(docs.select(key, types.alias("_types")), [key])
    rows = unique.select(key, F.explode("_types").alias("activity_type"))
    # Per (type, document) first, then per type with a map-side partial
    # step, so a common type is never gathered into one task.
    pairs = rows.groupBy("activity_type", key).agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("activity_type").agg(
        F.sum("_n").cast("bigint").alias("activity_count"),
        F.count(F.lit(1)).alias("doc_count"),
    )


def parse_json_column(df: DataFrame, body: str, keep: list[str]) -> DataFrame:
    """keep..., then one column per top-level field of the schema inferred
    from all bodies; every parsed column is NULL for an unusable body."""
    parsed = parse_documents(df, body)
    fields = parsed.schema["_doc"].dataType.fieldNames()
    return parsed.select(*keep, *[F.col(f"_doc.{f}").alias(f) for f in fields])


def schema_fields(spark, schema: T.StructType) -> DataFrame:
    """(field, data_type) per top-level field, sorted by name; type names in
    Spark's short form."""
    rows = sorted((f.name, f.dataType.simpleString()) for f in schema.fields)
    return spark.createDataFrame(rows, "field STRING, data_type STRING")
