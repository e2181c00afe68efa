"""Test collection extraction with synthetic JSON documents, some intentionally malformed."""

import json

import pytest

from starmart.plans.extract import extract_collection
from starmart.session import create_local_df
from starmart.sources.csv_files import read_csv_cells


def extract_lines(spark, path, *lines: str) -> list[str]:
    return extract_collection(
        create_local_df(spark, zip(lines), "value string"), str(path)
    )


def read_populated_cells(spark, path) -> list[dict]:
    documents = [cells for (cells,) in read_csv_cells(spark, str(path)).collect()]
    populated = [
        {name: value for name, value in cells.items() if value} for cells in documents
    ]
    return sorted(populated, key=lambda cells: cells["n"])


def test_output_columns_are_union_of_document_fields(spark, tmp_path):
    edge_case_doc = {"n": "2", "a": ' say "hi",\r\n ', "A": "[x]", "a.b": "\\"}
    edge_case_doc |= {"": "é", 'two\n"`lines ': " "}
    nested_json = '{"_id": 9, "n": 1, "a": 1, "a": {"b": [true, null]}, "c": null, '
    nested_json += '"d": 0.1234567890123456789}'
    assert extract_lines(
        spark, tmp_path / "out", nested_json, json.dumps(edge_case_doc)
    ) == sorted({*edge_case_doc, "c", "d"})
    expected_nested = {"n": "1", "a": '{"b":[true,null]}', "d": "0.1234567890123456789"}
    assert read_populated_cells(spark, tmp_path / "out") == [
        expected_nested,
        edge_case_doc,
    ]


def test_empty_or_malformed_collection_preserves_existing_output(spark, tmp_path):
    extract_lines(spark, tmp_path / "out", '{"n": 1}')
    assert extract_lines(spark, tmp_path / "out") == []
    with pytest.raises(Exception, match="not a JSON document"):
        extract_lines(spark, tmp_path / "out", '{"n": 2}', '{"n": 3} and more')
    assert read_populated_cells(spark, tmp_path / "out") == [{"n": "1"}]
