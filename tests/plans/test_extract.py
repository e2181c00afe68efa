from dataclasses import dataclass
from pathlib import Path

import pytest

from starmart.operators.constraints import ConstraintError
from starmart.plans import extract
from starmart.sources.csv_files import read_csv_text
from starmart.sources.databases import StagedSource
from starmart.sources.staging import Staging
from tests.helpers import with_failing_column, rows
from tests.inputs import add_input_file

STUDENTS_EXTRACT_RESULT = (
    "raw_students",
    2,
    2,
    "src_seq, student_id, first_name",
    True,
)


def test_extracts_exact_copy_using_parallel_jdbc_reads(
    spark, awkward_dir, database, tmp_path
):
    source_df = Staging(spark, awkward_dir)["raw_students"]
    database.append("pupils", source_df)
    assert database.read("pupils").rdd.getNumPartitions() == database.connections

    table_mapping = {"raw_students": "pupils", "raw_employees": "pupil_"}
    for _ in range(2):
        summary_df = extract.extract_tables(
            spark, database, str(tmp_path), table_mapping
        )
        assert rows(summary_df) == [
            ("pupils", 70, 70, "src_seq, student_id, first_name", True)
        ]
    assert rows(Staging(spark, str(tmp_path))["raw_students"]) == rows(
        source_df.replace("", None)
    )


def test_skips_missing_tables_but_requires_at_least_one(spark, tmp_path):
    source = StagedSource(Staging(spark, str(tmp_path)))
    with pytest.raises(extract.MissingSourceError):
        extract.extract_tables(spark, source, str(tmp_path / "out"))
    add_input_file(tmp_path, "raw_students", [{}, {}])
    assert rows(extract.extract_tables(spark, source, str(tmp_path / "out"))) == [
        STUDENTS_EXTRACT_RESULT
    ]


def test_empty_table_writes_no_output(spark, stage, tmp_path):
    summary_df = extract.extract_tables(
        spark, StagedSource(stage(raw_employees=[])), str(tmp_path)
    )
    assert rows(summary_df) == [
        ("raw_employees", 0, 0, None, True),
        STUDENTS_EXTRACT_RESULT,
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["raw_students.csv"]


def test_failed_table_does_not_block_other_extracts(spark, stage, tmp_path):
    @dataclass(frozen=True)
    class FailingSource(StagedSource):
        def read(self, name):
            df = super().read(name)
            return with_failing_column(df, "src_seq") if name == "raw_employees" else df

    summary_df = extract.extract_tables(spark, FailingSource(stage()), str(tmp_path))
    assert rows(summary_df) == [
        ("raw_employees", 2, None, None, False),
        STUDENTS_EXTRACT_RESULT,
    ]


def test_undeclared_fields_are_reported_or_rejected_in_strict_mode(
    spark, stage, tmp_path
):
    collection = [
        {"location": "A", "extra_fields": '{"location": "B", "floor": 2}'},
        {},
    ]
    documents_df = stage(department_docs=collection)["department_docs"]
    path = str(tmp_path / "out")
    with pytest.raises(ConstraintError, match="floor"):
        extract.extract_documents(documents_df, path, strict=True)
    assert extract.extract_documents(documents_df.limit(0), path) == (False, 0)
    assert not Path(path).exists()

    assert extract.extract_documents(documents_df, path) == (True, 1)
    extracted_df = read_csv_text(spark, path)
    assert "doc_id" not in extracted_df.columns
    assert rows(extracted_df, "src_seq", "location") == [("1", "A"), ("2", None)]
