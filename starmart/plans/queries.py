"""Entry points that run each job on a directory of staged inputs.

Each writes to a new path under the session's shared directory and reads the result back.
To control the output path, call the underlying job directly.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.dates import utc_date
from starmart.functions.values import all_not_null
from starmart.operators.merge import split_by_rank, split_into_batches
from starmart.plans import extract, incremental, refresh
from starmart.plans.database_load import load_database, refresh_database
from starmart.plans.end_to_end import EndToEndRun
from starmart.plans.growing import IncrementalWarehouse
from starmart.plans.report_bundle import REPORT_GROUPS, store_reports
from starmart.plans.restatements import as_of_restatements
from starmart.quality.audits import cleansing_summary
from starmart.schemas import FEEDS, INPUTS, MASTER_DATA
from starmart.scratch import work_folder
from starmart.session import run_concurrently
from starmart.settings import DEFAULTS
from starmart.sources.csv_files import read_csv, write_csv
from starmart.sources.databases import CatalogDatabase, StagedSource
from starmart.sources.staging import Staging
from starmart.warehouse.star import cleansed_star, build_history_star, repaired_star

CATALOG_DATABASE = "starmart"
BACKFILL_BATCHES = 2

# A replay splits these inputs into REPLAY_LOADS batches. The rest load in full with the first.
REPLAYED_INPUTS = (*FEEDS, "raw_students", "raw_courses", "raw_vendors")
REPLAY_LOADS = 4


def sql_source_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the employee and student tables to CSV and reconcile the output."""
    source = StagedSource(Staging(spark, data_dir))
    return extract.extract_tables(spark, source, work_folder(spark, "extract"))


def document_source_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the department documents to CSV and read the export back."""
    documents = Staging(spark, data_dir)["department_docs"]
    path = work_folder(spark, "departments")
    projected_df = documents.drop("doc_id", "extra_fields")
    if not extract.extract_documents(documents, path).written:
        return projected_df
    return read_csv(spark, path, dict(projected_df.dtypes))


def staging_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged students to CSV with ``created_at`` as a UTC date, and read them back."""
    staged_df = Staging(spark, data_dir)["raw_students"]
    path = work_folder(spark, "students")
    students = staged_df.withColumn("created_at", utc_date("created_at"))
    write_csv(students, path)
    return read_csv(spark, path, dict(students.dtypes))


def dimension_cleansing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven dimensions and reconcile their row counts with staging."""
    staging = Staging(spark, data_dir)
    folder = work_folder(spark, "dimensions")
    output_counts = refresh.write_dimensions(spark, repaired_star(staging), folder)
    return cleansing_summary(staging, output_counts, DEFAULTS.as_of)


def fact_academics_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the academic facts from the enrolment feed."""
    staging = Staging(spark, data_dir)
    path = work_folder(spark, "facts")
    return refresh.build_fact(staging, "fact_academics", path).drop("created_ts")


def fact_hr_metrics_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the HR facts from the review feed."""
    staging = Staging(spark, data_dir)
    path = work_folder(spark, "facts")
    return refresh.build_fact(staging, "fact_hr_metrics", path)


def fact_finance_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the finance facts from the posting feed."""
    staging = Staging(spark, data_dir)
    path = work_folder(spark, "facts")
    return refresh.build_fact(staging, "fact_finance", path)


def postings_to_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the finance facts and report on their first twelve months."""
    return refresh.report_postings(
        Staging(spark, data_dir), work_folder(spark, "facts")
    )


def fact_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the events from all three feeds that the fact builds would reject."""
    staging = Staging(spark, data_dir)
    path = work_folder(spark, "quarantine")
    return refresh.quarantine_feeds(staging, path).drop("event")


def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild, validate and publish all ten tables."""
    return refresh.refresh_warehouse(
        Staging(spark, data_dir), work_folder(spark, "warehouse")
    )


def warehouse_database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the seven dimensions into the session's catalog."""
    target = CatalogDatabase(spark, CATALOG_DATABASE, work_folder(spark, "catalog"))
    return load_database(spark, repaired_star(Staging(spark, data_dir)), target)


def refresh_to_database_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all ten tables, load them into the session's catalog, and verify control totals."""
    target = CatalogDatabase(spark, CATALOG_DATABASE, work_folder(spark, "catalog"))
    return refresh_database(
        Staging(spark, data_dir), work_folder(spark, "warehouse"), target
    )


def refresh_restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts added, removed or restated solely by advancing the as-of date one year."""
    last_year = DEFAULTS.as_of.replace(year=DEFAULTS.as_of.year - 1)
    return as_of_restatements(
        Staging(spark, data_dir), work_folder(spark, "facts"), last_year
    )


def late_master_data_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse in four batches, quarantining events until their master data arrives."""
    staging = Staging(spark, data_dir)
    split_tasks = [
        partial(split_by_rank, staging[name], INPUTS[name].columns[0], REPLAY_LOADS)
        for name in REPLAYED_INPUTS
    ]
    batches = [
        dict(zip(REPLAYED_INPUTS, parts))
        for parts in zip(*run_concurrently(spark, split_tasks))
    ]
    batches[0] |= {
        name: staging[name] for name in MASTER_DATA if name not in REPLAYED_INPUTS
    }
    warehouse = IncrementalWarehouse(spark, work_folder(spark, "warehouse"))
    for load_id, batch in enumerate(batches, 1):
        warehouse.apply(batch, load_id)
    return warehouse.stored_events()


def dashboard_report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all ten dashboard reports from the historical data."""
    star = build_history_star(Staging(spark, data_dir))
    return store_reports(spark, star, REPORT_GROUPS, work_folder(spark, "reports"))


def sources_to_insights_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract, refresh, report and analysis stages, and list each stage's outputs."""
    return EndToEndRun(Staging(spark, data_dir), work_folder(spark, "run")).run()


def finance_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the postings to the finance history and return their assigned record ids."""
    staging = Staging(spark, data_dir)
    ledger = incremental.FinanceLedger(spark, work_folder(spark, "ledger"))
    ledger.start_from(staging["finance_records"])
    ledger.append(staging["postings"], cleansed_star(staging))
    return (
        ledger.facts.read()
        .filter(all_not_null("posting_id"))
        .select("posting_id", "record_id")
    )


def finance_year_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the finance history by year, reload last year, and return yearly totals."""
    star = build_history_star(Staging(spark, data_dir))
    table = incremental.FinanceByYear(
        spark, work_folder(spark, "finance"), star["dim_date"]
    )
    table.load(star["fact_finance"])
    table.reload_year(star["fact_finance"], DEFAULTS.as_of.year - 1)
    return table.yearly_totals()


def student_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the current student dimension in batches."""
    table = incremental.CurrentStudents(spark, work_folder(spark, "students"))
    students = _backfill(table, Staging(spark, data_dir)["raw_students"], "src_seq")
    return students.select(
        "student_id", "src_seq", "last_name", "birth_date", "program", "city"
    )


def employee_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history of employee titles, salaries and departments in batches."""
    table = incremental.EmployeeHistory(spark, work_folder(spark, "employees"))
    return _backfill(table, Staging(spark, data_dir)["raw_employees"], "src_seq")


def course_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the per-course grade summary in batches."""
    table = incremental.CourseSummary(spark, work_folder(spark, "courses"))
    return _backfill(table, Staging(spark, data_dir)["academic_records"], "record_id")


def _backfill(
    table: incremental.MergedTable, source_df: DataFrame, order_by: str
) -> DataFrame:
    for batch in split_into_batches(source_df, order_by, BACKFILL_BATCHES):
        table.merge(batch)
    return table.read()
