from pyspark.sql import functions as F

from etlkit.functions.json import infer_json_schema, json_problem
from etlkit.operators import nested

CONTACTS = nested.CONTACT_SCHEMA


def contacts(spark):
    rows = [(1, "A", ("Pune", "01234"), ["p1", "p2", None]), (2, "B", None, ["q"]), (3, "C", ("X", None), []),
            (4, "D", (None, "9"), None), (1, "A", ("Pune", "01234"), ["p1", "p2", None])]
    return spark.createDataFrame(rows, CONTACTS)


def test_flatten_contacts_pairs_every_phone(spark):
    out = nested.flatten_contacts(contacts(spark))
    assert out.columns == ["city", "zip", "phone", "pos", "phone_number"]
    assert out.count() == 9 + 1 + 9
    assert out.where(F.col("city").isNull()).count() == 1


def test_explode_with_position_keeps_null_elements(spark):
    out = nested.explode_with_position(contacts(spark), "phones", ["id"], "phone")
    got = sorted((r.id, r.pos, r.phone) for r in out.where("id = 1").distinct().collect())
    assert got == [(1, 0, "p1"), (1, 1, "p2"), (1, 2, None)]
    assert out.count() == 3 + 1 + 3


def test_phones_per_contact(spark):
    got = {r.id: r.phone_count for r in nested.phones_per_contact(contacts(spark)).collect()}
    assert got == {1: 2, 2: 1, 3: 0, 4: 0}


def test_contacts_by_city_normalises_names(spark):
    rows = [(1, "A", (" PUNE ", "1"), None), (2, "B", ("pune", "2"), None), (3, "C", ("  ", "3"), None),
            (4, "D", None, None), (2, "B", ("pune", "2"), None)]
    got = {r.city: r.contact_count for r in nested.contacts_by_city(spark.createDataFrame(rows, CONTACTS)).collect()}
    assert got == {"pune": 2, None: 2}


# Made-up JSON documents for the test, including broken ones.
DOCS = [
    (1, '{"name": "\\u00d1yvor", "activities": [{"type": "Music", "name": "a"}, {"name": null}, null]}'),
    (2, '{\n  "activities": [{"type": "sports", "name": "b", "level": 3}],\n  "name": "B", "since": 2020\n}'),
    (3, '{"name": "C", "activities": [{"type": "music"'),
    (4, '   '),
    (5, None),
    (6, '{"name": "D"}'),
    (7, '{"name": "E", "activities": []}'),
    (1, '{"name": "\\u00d1yvor", "activities": [{"type": "Music", "name": "a"}, {"name": null}, null]}'),
]


def docs(spark):
    return spark.createDataFrame(DOCS, "doc_id BIGINT, body STRING")


def test_json_problems(spark):
    got = {r.doc_id: r.p for r in docs(spark).select("doc_id", json_problem(F.col("body")).alias("p")).collect()}
    assert got == {1: None, 2: None, 3: "malformed", 4: "empty", 5: "null", 6: None, 7: None}


def test_inferred_schema_is_union_of_documents(spark):
    schema = infer_json_schema(docs(spark), "body")
    assert schema.simpleString() == (
        "struct<activities:array<struct<level:bigint,name:string,type:string>>,name:string,since:bigint>")


def test_flatten_activities(spark):
    got = sorted((tuple(r) for r in nested.flatten_activities(docs(spark)).collect()), key=str)
    assert got == sorted([("Ñyvor", "Music", "a"), ("Ñyvor", None, None), ("B", "sports", "b")] * 1
                         + [("Ñyvor", "Music", "a"), ("Ñyvor", None, None)], key=str)


def test_activity_type_counts_take_each_document_once(spark):
    got = {r.activity_type: (r.activity_count, r.doc_count) for r in nested.activity_type_counts(docs(spark)).collect()}
    assert got == {"music": (1, 1), None: (1, 1), "sports": (1, 1)}


def test_parse_json_column(spark):
    out = nested.parse_json_column(docs(spark), "body", ["doc_id"])
    assert out.columns == ["doc_id", "activities", "name", "since"]
    bad = out.where("doc_id in (3, 4, 5)").collect()
    assert all(r.activities is None and r.name is None and r.since is None for r in bad)


def test_text_after_the_object_is_malformed(spark):
    # Made-up bodies for the test.
    rows = [(1, '{"a": 1} trailing'), (2, ' {"a": 1}\n'), (3, '[{"a": 1}]'), (4, '"text"'), (5, '\t\n')]
    df = spark.createDataFrame(rows, "doc_id BIGINT, body STRING")
    got = {r.doc_id: r.p for r in df.select("doc_id", json_problem(F.col("body")).alias("p")).collect()}
    assert got == {1: "malformed", 2: None, 3: "malformed", 4: "malformed", 5: "empty"}


def test_inference_merges_field_kinds_like_json_inference(spark):
    # Made-up documents whose fields change kind between documents.
    rows = [(1, '{"a": 1, "b": "x", "c": 1, "d": null, "e": true}'),
            (2, '{"a": 2.5, "b": 3, "c": 2, "e": false, "f": {"z": 1, "y": [1, 2]}}')]
    schema = infer_json_schema(spark.createDataFrame(rows, "doc_id BIGINT, body STRING"), "body")
    assert schema.simpleString() == (
        "struct<a:double,b:string,c:bigint,d:string,e:boolean,f:struct<y:array<bigint>,z:bigint>>")


def test_documents_of_odd_shape_leave_the_others_alone(spark):
    # Made-up documents: activities that are text, and elements that are no objects.
    bodies = [
        '{"name": "Ann", "activities": [{"type": "run", "name": "park"}, "none", 3, null]}',
        '{"name": "Bob", "activities": "none"}',
        '{"name": "Cay", "activities": [{"type": "swim"}]}',
        '{"name": "Dan", "activities": []} {"name": "Eve"}',
    ]
    docs = spark.createDataFrame(list(enumerate(bodies)), "doc_id long, body string")
    rows = sorted(tuple(r) for r in nested.flatten_activities(docs).collect())
    assert rows == [("Ann", "run", "park"), ("Cay", "swim", None)]
    counts = {r.activity_type: (r.activity_count, r.doc_count) for r in nested.activity_type_counts(docs).collect()}
    assert counts == {"run": (1, 1), "swim": (1, 1)}


def test_field_names_that_look_like_types_keep_their_values(spark):
    docs = spark.createDataFrame([('{"INT": 5, "FLOAT": 1.5}',)], "body string")
    assert nested.parse_json_column(docs, "body", []).first().asDict() == {"FLOAT": 1.5, "INT": 5}


def test_two_objects_in_one_text_are_malformed(spark):
    from etlkit.functions.json import json_problem

    bodies = ['{"a":1}', '{"a":1} {"b":2}', '{"a":1},{"b":2}', '{"a":1},"y":{"b":2}', " {} ", "", None]
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select(json_problem(F.col("body"))).collect()
    assert [r[0] for r in rows] == [None, "malformed", "malformed", "malformed", None, "empty", "null"]
