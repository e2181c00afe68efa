import json
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from starmart.session import create_local_df
from starmart.sources import documents
from tests.helpers import rows

FIELD_TYPES = {"department_id": "bigint", "name": "string", "budget": "decimal(15,2)"}


def read_lines(spark, tmp_path, *lines: str):
    path = tmp_path / "export.json"
    path.write_text("\n".join(lines), encoding="utf-8")
    return documents.read_json_export(spark, str(path), FIELD_TYPES)


def test_casts_declared_fields_and_preserves_extra_fields(spark, tmp_path):
    df = read_lines(
        spark,
        tmp_path,
        '{"_id": "a", "department_id": 1, "name": " Art\\n", "budget": 10.5}',
        "",
        '{"_id": "b", "department_id": 36.0, "name": {"en": "Law"}, "floor": [2], "Name": null}',
        '{"department_id": "none", "budget": "tbd"}',
    )
    assert rows(df.drop("extra_fields")) == [
        (1, "a", 1, " Art\n", Decimal("10.50")),
        (2, "b", 36, '{"en":"Law"}', None),
        (3, None, None, None, None),
    ]
    extra_fields = [
        extra and json.loads(extra) for _, extra in rows(df, "src_seq", "extra_fields")
    ]
    assert extra_fields == [None, {"floor": [2], "Name": None}, None]


def test_extended_json_is_unwrapped(spark, tmp_path):
    document = {
        "_id": {"$oid": "65a1"},
        "department_id": {"$numberLong": "9007199254740993"},
        "budget": {"$numberDecimal": "1.25E+3"},
    }
    df = read_lines(spark, tmp_path, json.dumps(document))
    assert rows(df) == [(1, "65a1", 2**53 + 1, None, 1_250, None)]


def test_collection_rows_are_numbered_in_document_id_order(spark):
    data = [("b", 2, None), ("a", 1, [3])]
    collection_df = create_local_df(
        spark, data, "_id string, department_id int, floors array<int>"
    )
    assert rows(documents.from_collection(collection_df, FIELD_TYPES)) == [
        (1, "a", 1, None, None, '{"floors":[3]}'),
        (2, "b", 2, None, None, None),
    ]


def test_read_fails_on_malformed_json_line(spark, tmp_path):
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_lines(
            spark, tmp_path, '{"department_id": 1}', '{"department_id": '
        ).collect()


def test_schema_drift_counts_only_top_level_keys_of_valid_json_objects(spark):
    extra_fields = [
        '{"a": {"inner": 1}, "a.b": null, "A": []}',
        '{"a": "[not nested]", "b": "\\u007b", "": 1}',
        '{"a": 1, "a": 2}',
        *(
            None,
            "[{}]",
            '"a"',
            "null",
            '{"c": 1} trailing',
            "{'c': 1}",
            '{"c": 1}, {"d": 2}',
        ),
        *('{"c": 1}] junk', '{"c": 1}, {}] junk'),
    ]
    df = create_local_df(
        spark, enumerate(extra_fields, 1), "src_seq bigint, extra_fields string"
    )
    assert rows(documents.schema_drift(df)) == [
        ("", 1, 0, 2),
        ("A", 1, 1, 1),
        ("a", 3, 1, 1),
        ("a.b", 1, 0, 1),
        ("b", 1, 0, 2),
    ]
