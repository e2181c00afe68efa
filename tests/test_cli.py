import json

import pytest

from starmart import cli
from starmart.catalog import QUERIES
from starmart.session import create_local_df
from starmart.sources.csv_files import read_csv_text
from starmart.sources.stored import read_published
from starmart.warehouse.star import read_published_star
from tests.helpers import collect_as_dict, rows


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Return a function that runs a CLI command on the test SparkSession and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command: str, *extra_args: str) -> str:
        cli.main([*command.split(), *extra_args])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def connection(database, tmp_path):
    path = tmp_path / "database.json"
    path.write_text(json.dumps({"url": database.url}))
    return path


def test_queries_can_be_listed_and_published(spark, run, stage, tmp_path):
    listing = run("list")
    assert all(name in listing for name in QUERIES)
    run(f"query top_programs --data {stage().folder} --output {tmp_path} --show 1")
    assert rows(read_published(spark, str(tmp_path))) == [("BA", 1), ("MA", 1)]


def test_downstream_commands_read_refreshed_warehouse(
    spark, run, stage, database, connection, tmp_path
):
    warehouse_args = f"--warehouse {tmp_path}/warehouse"
    run(f"refresh --data {stage().folder} {warehouse_args} --as-of 2026-06-01")
    assert "|36 " in run(f"sql {warehouse_args}", "SELECT max(age) FROM dim_student")
    assert "top_job_titles" in run(
        f"reports {warehouse_args} --output {tmp_path} --groups hr_analytics"
    )
    assert "anomaly_summary" in run(
        f"analyse anomalies {warehouse_args} --output {tmp_path}"
    )
    no_vendor_args = f"--data {stage(raw_vendors=[]).folder} --as-of 2026-06-01"
    stream_output = run(
        f"stream finance-facts {no_vendor_args} {warehouse_args} --output {tmp_path}"
    )
    assert "Acme Llc" in stream_output

    run(f"load {warehouse_args} --database {connection}")
    star = read_published_star(spark, f"{tmp_path}/warehouse")
    assert rows(database.read("fact_finance")) == rows(star["fact_finance"]) != []


def test_extracts_collection_via_configured_spark_connector(spark, run, tmp_path):
    (tmp_path / "store.json").write_text(
        '{"_id": "a", "department_id": 7, "floors": [1, 2]}'
    )
    connector = tmp_path / "connector.json"
    options = {"path": f"{tmp_path}/store.json"}
    connector.write_text(json.dumps({"format": "json", "options": options}))
    assert "true" in run(
        f"extract-documents --connector {connector} --output {tmp_path}"
    )
    run(f"extract-collection --connector {connector} --output {tmp_path}/all")
    assert rows(read_csv_text(spark, f"{tmp_path}/all")) == [("7", "[1,2]")]


def test_loads_can_be_appended_and_versions_compared(run, stage, tmp_path):
    data_args = f"--data {stage().folder} --single-line-csv"
    warehouse_args = f"--warehouse {tmp_path}/whole"
    append_output = run(
        f"append {data_args} --output {tmp_path}/grown --as-of 2025-12-31 --number 1"
    )
    assert "quarantine/postings" in append_output
    for year in (2025, 2035):
        run(
            f"refresh {data_args} {warehouse_args} --as-of {year}-12-31 --date-forms yyyy-MM-dd"
        )
    assert "restated" in run(f"compare {warehouse_args}")


def test_reports_run_on_externally_loaded_warehouse(spark, run, database, connection):
    students = create_local_df(
        spark, [(1, "BA"), (2, "BA")], "STUDENT_ID int, PROGRAM string"
    )
    database.append("dim_student", students)
    run(
        f"reports --warehouse {connection} --output {connection.parent} --groups student_demo"
    )
    assert rows(read_published(spark, f"{connection.parent}/top_programs")) == [
        ("BA", 2)
    ]
    assert rows(read_published(spark, f"{connection.parent}/gender_distribution")) == [
        (None, 2)
    ]


def test_sources_can_be_extracted_standalone_or_in_pipeline_run(
    spark, run, stage, database, connection, tmp_path
):
    staging = stage()
    database.append("staff", staging["raw_employees"].drop("src_seq"))
    database.append("pupils", staging["raw_students"].drop("src_seq").limit(1))
    (tmp_path / "export.json").write_text(
        '{"department_id": 1, "department_name": " Law "}'
    )
    table_args = (
        f"--database {connection} --employee-table staff --student-table pupils"
    )
    document_args = f"--documents {tmp_path}/export.json"

    assert "pupils" in run(f"extract-tables {table_args} --output {tmp_path}/alone")
    assert "true" in run(
        f"extract-documents {document_args} --output {tmp_path}/alone --strict"
    )
    run(
        f"run {table_args} {document_args} --data {staging.folder} --output {tmp_path} --as-of 2025-12-31"
    )
    star = read_published_star(spark, f"{tmp_path}/warehouse")
    assert collect_as_dict(
        star["dim_department"], "department_id", "department_name"
    ) == {1: "Law"}
    assert collect_as_dict(star["dim_employee"], "employee_id", "department_id") == {
        1: 1,
        2: 1,
    }
    assert star["dim_student"].count() == 1


@pytest.mark.parametrize(
    ("job", "shown"),
    [
        ("finance-facts", "REF12345"),
        ("monthly-totals", "12.50"),
        ("daily-enrolments", "2025-03-14"),
        ("latest-reviews", "3.00"),
        ("alerts", "NULL |false"),
    ],
)
def test_streams_process_available_data_and_stop(run, stage, tmp_path, job, shown):
    record = {"date_key": 20250314, "transaction_type": "Revenue", "amount": 12.5}
    data_dir = stage(finance_records=[record]).folder
    assert shown in run(
        f"stream {job} --data {data_dir} --output {tmp_path} --as-of 2025-12-31"
    )
