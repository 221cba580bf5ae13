"""JSON text checks and schema inference as column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# White space allowed around a JSON value, and ASCII white space in general.
_JSON_SPACE = " \t\n\r"
_ASCII_SPACE = " \t\n\x0b\f\r"


def json_problem(body: Column) -> Column:
    """Why a text is not one well-formed JSON object: 'null', 'empty' (empty or
    only white space) or 'malformed'; NULL when it is usable."""
    trimmed = F.btrim(body, F.lit(_JSON_SPACE))
    # The parser stops after the first complete value.  Only a single value
    # parses both as the one element of an array and as the value of a field.
    alone = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))).isNotNull() & F.try_parse_json(
        F.concat(F.lit('{"x":'), body, F.lit("}"))
    ).isNotNull()
    is_object = alone & trimmed.startswith("{") & trimmed.endswith("}")
    return (
        F.when(body.isNull(), F.lit("null"))
        .when(F.btrim(body, F.lit(_ASCII_SPACE)) == "", F.lit("empty"))
        .when(~is_object, F.lit("malformed"))
    )


def is_json_object(body: Column) -> Column:
    return F.coalesce(json_problem(body).isNull(), F.lit(False))


# Variant schema names that differ from what JSON schema inference produces:
# integers are BIGINT either way, but fractions become DOUBLE, values seen only
# as null become STRING, and fields whose kinds disagree become STRING.
_VARIANT_TO_JSON = {
    "OBJECT": "STRUCT",
    "DECIMAL": "DOUBLE",
    "FLOAT": "DOUBLE",
    "TINYINT": "BIGINT",
    "SMALLINT": "BIGINT",
    "INT": "BIGINT",
    "VOID": "STRING",
    "VARIANT": "STRING",
}
# A quoted field name, or a type: first of all, after a field's colon or as an array's element.
_TYPE = re.compile(r"`(?:[^`]|``)*`|(?:^|(?<=: )|(?<=ARRAY<))([A-Z]+)(?:\(\d+,\s*\d+\))?")


def json_type_text(variant_schema: str) -> str:
    """A variant schema in the type names of JSON schema inference; field names stay as they are."""
    return _TYPE.sub(lambda m: _VARIANT_TO_JSON.get(m[1], m[1]) if m[1] else m[0], variant_schema)


def infer_json_schema(df: DataFrame, body: str) -> T.StructType:
    """One schema for all well-formed JSON objects in column `body`.

    The merge runs as a distributed aggregate (schema_of_variant_agg); only
    the resulting schema text reaches the driver.  Fields are the union over
    the documents, sorted by name, objects become structs with sorted fields
    and arrays take the merged element type.  NULL, empty and malformed texts
    add nothing.
    """
    row = (
        df.where(is_json_object(F.col(body)))
        .agg(F.schema_of_variant_agg(F.try_parse_json(F.col(body))).alias("s"))
        .first()
    )
    text = row["s"] if row is not None else None
    if not text or not text.startswith("OBJECT<"):
        return T.StructType([])
    return T._parse_datatype_string(json_type_text(text))
