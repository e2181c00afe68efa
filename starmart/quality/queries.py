"""Data quality queries over a directory of staged inputs."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import constraints
from starmart.quality import audits, duplicates, feeds
from starmart.schemas import FEEDS, INPUTS, MASTER_DATA
from starmart.settings import DEFAULTS
from starmart.sources import documents
from starmart.sources.staging import Staging
from starmart.warehouse.star import cleansed_star

COMMON_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy/MM/dd",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
)


def input_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the 13 inputs are present, with their row counts."""
    return audits.inventory(Staging(spark, data_dir))


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in the master data and feeds."""
    return constraints.primary_key_violations(
        Staging(spark, data_dir), MASTER_DATA | FEEDS
    )


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in employees, reviews and stored facts with no master data match."""
    return constraints.foreign_key_violations(Staging(spark, data_dir), INPUTS)


def domain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that are too long, too large or not allowed in their warehouse column."""
    return audits.find_domain_violations(Staging(spark, data_dir))


def master_date_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each birth, hire and calendar date parses under five common formats."""
    return audits.audit_date_parsing(Staging(spark, data_dir), COMMON_DATE_FORMATS)


def undefined_department_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find departments that have employees but no department document."""
    staging = Staging(spark, data_dir)
    employees = cleansed_star(staging)["dim_employee"]
    return audits.undefined_departments(employees, staging["department_docs"])


def repair_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid values replaced during cleansing so they can be corrected at the source."""
    return audits.repair_log(Staging(spark, data_dir), DEFAULTS.as_of)


def duplicate_student_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns with conflicting values across a student's duplicate rows."""
    students = Staging(spark, data_dir)["raw_students"]
    return duplicates.conflicting_columns(students.drop("src_seq"), "student_id")


def duplicate_result_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find academic results that were loaded more than once and are double-counted in reports."""
    return duplicates.find_duplicate_results(
        Staging(spark, data_dir)["academic_records"]
    )


def duplicate_vendor_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible duplicate vendors, which split one company's spend across several IDs."""
    return duplicates.find_duplicate_vendors(
        cleansed_star(Staging(spark, data_dir))["dim_vendor"]
    )


def feed_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivered and late-arriving events per feed and month."""
    staging = Staging(spark, data_dir)
    return feeds.delivery_health(staging, cleansed_star(staging)["dim_date"])


def feed_outcome_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected events per feed for reconciliation with the fact tables."""
    staging = Staging(spark, data_dir)
    return feeds.outcomes(staging, cleansed_star(staging), DEFAULTS.as_of)


def document_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find department document fields that a fixed-schema export would drop."""
    return documents.schema_drift(Staging(spark, data_dir)["department_docs"])


def approx_staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, lengths and approximate cardinality of student and employee text."""
    staging = Staging(spark, data_dir)
    return audits.text_profile(
        {name: staging[name] for name in ("raw_students", "raw_employees")}
    )
