import csv
import random
from datetime import date
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from starmart.session import configured, create_local_df
from starmart.sources.csv_files import read_csv, write_csv
from starmart.sources.staging import Staging
from tests.helpers import with_failing_column, rows
from tests.inputs import DEFAULT_TIMESTAMP

COLUMN_TYPES = {"first": "string", "id": "bigint", "last": "string"}


def generate_special_character_rows() -> list[tuple]:
    """Generate rows containing characters that CSV parsers often mishandle."""
    rng = random.Random(2)
    tokens = [*"a,\"'\\# \t\n\r\0é😀", "\r\n", "\ufeff", "\u2028"]

    def generate_value() -> str | None:
        return "".join(rng.choices(tokens, k=rng.randint(0, 5))) or None

    return [(generate_value(), n, generate_value()) for n in range(3_000)] + [
        ("x" * 100_000, 3_000, None)
    ]


def collect_sorted_by_id(df) -> list[tuple]:
    return [tuple(row) for row in df.orderBy("id").collect()]


def test_round_trip_preserves_special_characters(spark, tmp_path):
    df = create_local_df(
        spark, generate_special_character_rows(), "first string, id bigint, last string"
    )
    write_csv(df, str(tmp_path / "out"))
    assert (
        collect_sorted_by_id(read_csv(spark, str(tmp_path / "out"), COLUMN_TYPES))
        == generate_special_character_rows()
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_NONNUMERIC, csv.QUOTE_ALL])
def test_reads_external_csv_dialects_losslessly(spark, tmp_path, line_end, quoting):
    path = tmp_path / "export.csv"
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        writer = csv.writer(file, lineterminator=line_end, quoting=quoting)
        writer.writerows([COLUMN_TYPES, *generate_special_character_rows()])
    assert (
        collect_sorted_by_id(read_csv(spark, str(path), COLUMN_TYPES))
        == generate_special_character_rows()
    )


def test_round_trip_preserves_typed_values_and_converts_empty_string_to_null(
    spark, tmp_path
):
    values = (
        DEFAULT_TIMESTAMP.replace(microsecond=1),
        date(1999, 1, 2),
        Decimal("-0.10"),
        True,
    )
    ddl = "at timestamp, day date, amount decimal(15,2), flag boolean, note string"
    df = create_local_df(spark, [(*values, "")], ddl)
    write_csv(df, str(tmp_path / "out"))
    actual_df = read_csv(spark, str(tmp_path / "out"), dict(df.dtypes))
    assert rows(actual_df) == rows(create_local_df(spark, [(*values, None)], ddl))


def test_overwrites_existing_output_unless_complete_and_keep_complete_is_set(
    spark, tmp_path
):
    path = tmp_path / "out"

    def write_and_read(row_id: int, **options) -> tuple:
        was_written = write_csv(spark.range(row_id, row_id + 1), str(path), **options)
        return was_written, rows(read_csv(spark, str(path), {"id": "bigint"}))

    assert write_and_read(1, keep_complete=True) == (True, [(1,)])
    assert write_and_read(2, keep_complete=True) == (False, [(1,)])
    assert write_and_read(3) == (True, [(3,)])
    (path / "_SUCCESS").unlink()
    assert write_and_read(4, keep_complete=True) == (True, [(4,)])


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    partially_failing_df = spark.range(1_000).unionByName(
        with_failing_column(spark.range(1), "id")
    )
    with pytest.raises(Exception, match="stopped at"):
        write_csv(partially_failing_df, str(tmp_path / "out"))
    assert not list(tmp_path.glob("out/*.csv"))


def test_failed_overwrite_preserves_existing_output(spark, tmp_path):
    write_csv(spark.range(3), str(tmp_path / "out"))
    with pytest.raises(Exception, match="stopped at"):
        write_csv(with_failing_column(spark.range(1), "id"), str(tmp_path / "out"))
    assert rows(read_csv(spark, str(tmp_path / "out"), {"id": "bigint"})) == [
        (0,),
        (1,),
        (2,),
    ]


@pytest.mark.parametrize("line_breaks", [True, False])
def test_rows_are_numbered_in_file_order(spark, tmp_path, line_breaks):
    for name, ids in {
        "a": range(10),
        "b": range(10, 3_000),
        "c": range(3_000, 3_500),
    }.items():
        (tmp_path / f"{name}.csv").write_bytes(
            "\r\n".join(["id", *map(str, ids)]).encode()
        )
    column_types = {"place": "bigint", "id": "bigint"}
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 2_000}):
        df = read_csv(
            spark, str(tmp_path), column_types, "place", line_breaks=line_breaks
        )
    assert rows(df) == [(n + 1, n) for n in range(3_500)]


def test_read_fails_on_header_mismatch(spark, tmp_path):
    (tmp_path / "a.csv").write_text("first,id,last\na,1,b\n")
    (tmp_path / "b.csv").write_text("last,id,first\nb,2,a\n")
    with pytest.raises(Py4JJavaError, match="header"):
        read_csv(spark, str(tmp_path), COLUMN_TYPES).collect()


def test_staging_conforms_exports_named_after_dimensions_to_source_schema(
    spark, tmp_path
):
    (tmp_path / "dim_employee.csv").write_text(
        "manager_id,employee_id,phone\n36.0,2,007\n,x,\n"
    )
    (tmp_path / "dim_date.csv").write_text(
        "date_key,date,year,week\n20250314,2025-03-14,2025,11\n"
    )
    staging = Staging(spark, str(tmp_path))
    columns = ("src_seq", "employee_id", "manager_id", "phone", "salary")
    assert rows(staging["raw_employees"], *columns) == [
        (1, 2, 36, "007", None),
        (2, None, None, None, None),
    ]
    assert rows(staging["raw_calendar"]) == [(1, 20250314, "2025-03-14", 11)]
    assert "raw_students" not in staging
