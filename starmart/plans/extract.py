"""Extract source tables and document collections to staging CSV files."""

import logging
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.constraints import require_no_violations
from starmart.scratch import discarding_intermediates, materialize
from starmart.session import configured, run_concurrently, create_local_df
from starmart.sources.csv_files import MAX_COLUMNS, read_csv_text, write_csv
from starmart.sources.databases import Source
from starmart.sources.documents import extract_top_level_fields, undeclared_fields
from starmart.sources.files import join_path

log = logging.getLogger(__name__)

# Maps each database input to its table name in the source database.
DATABASE_TABLES = {"raw_employees": "raw_employees", "raw_students": "raw_students"}

_RECONCILIATION_SCHEMA = """source_table string, source_rows bigint, extracted_rows bigint,
    first_columns string, matches boolean"""

# Document field names may be duplicated or differ only in case.
_PERMISSIVE_FIELD_NAME_CONFIG = {
    "spark.sql.variant.allowDuplicateKeys": True,
    "spark.sql.caseSensitive": True,
}


class MissingSourceError(LookupError):
    """Raised when there is no source to extract from."""


class DocumentExtractResult(NamedTuple):
    """Whether a document extract was written, and how many documents had undeclared fields."""

    written: bool
    documents_with_undeclared_fields: int


def csv_path(staging_dir: str, name: str) -> str:
    """Return the CSV path for an input's extract, where ``Staging`` expects to find it."""
    return join_path(staging_dir, f"{name}.csv")


def extract_tables(
    spark: SparkSession,
    source: Source,
    staging_dir: str,
    tables: Mapping[str, str] = DATABASE_TABLES,
) -> DataFrame:
    """Extract each raw table to ``<input>.csv`` and reconcile its row count with the source.

    Returns one row per existing table. Missing tables are skipped, and empty ones write nothing.
    A failed extract is logged and reported as a mismatch without stopping the others.
    """
    existing_tables = {
        name: table for name, table in tables.items() if source.exists(table)
    }
    if not existing_tables:
        raise MissingSourceError(f"the source has none of {sorted(tables.values())}")
    for name in tables.keys() - existing_tables.keys():
        log.warning("skipping %s, which the source does not have", tables[name])
    extract_tasks = [
        partial(_extract_table, spark, source, table, csv_path(staging_dir, name))
        for name, table in existing_tables.items()
    ]
    return create_local_df(
        spark, run_concurrently(spark, extract_tasks), _RECONCILIATION_SCHEMA
    )


def _extract_table(spark: SparkSession, source: Source, table: str, path: str) -> tuple:
    source_count = None
    try:
        source_count = source.count(table)
        if source_count == 0:
            return table, 0, 0, None, True
        write_csv(source.read(table), path)
        extracted_df = read_csv_text(spark, path)
        extracted_count = extracted_df.count()
    except (Py4JJavaError, PySparkException):
        log.exception("could not extract %s", table)
        return table, source_count, None, None, False
    first_columns = ", ".join(extracted_df.columns[:3])
    return (
        table,
        source_count,
        extracted_count,
        first_columns,
        source_count == extracted_count,
    )


def extract_documents(
    documents_df: DataFrame, path: str, strict: bool = False
) -> DocumentExtractResult:
    """Write a collection's declared fields to CSV, excluding the document store's id.

    An empty collection writes nothing. Undeclared fields are dropped with a warning; with
    ``strict``, they raise ``ConstraintError`` before anything is written.
    """
    if documents_df.isEmpty():
        log.warning("the collection is empty, so %s was not written", path)
        return DocumentExtractResult(False, 0)
    undeclared_df = undeclared_fields(documents_df)
    if strict:
        require_no_violations(undeclared_df, "documents have undeclared fields")
    drift_count, first_position = undeclared_df.agg(
        F.count_distinct("src_seq"), F.min("src_seq")
    ).first()
    if drift_count:
        log.warning(
            "%d documents have undeclared fields, the first at position %d",
            drift_count,
            first_position,
        )
    return DocumentExtractResult(
        write_csv(documents_df.drop("doc_id", "extra_fields"), path), drift_count
    )


@discarding_intermediates()
def extract_collection(lines_df: DataFrame, path: str) -> list[str]:
    """Write JSON documents to CSV, with a column per top-level field except the store's id.

    Returns the column names. The source is read once, so a live source cannot change between field
    discovery and the write. A collection without fields writes nothing.
    """
    with configured(lines_df.sparkSession, _PERMISSIVE_FIELD_NAME_CONFIG):
        documents_df = materialize(extract_top_level_fields(lines_df))
        field_names_df = documents_df.select(
            F.explode(F.map_keys("fields")).alias("name")
        ).distinct()
        field_names = [
            name for (name,) in field_names_df.orderBy("name").take(MAX_COLUMNS + 1)
        ]
        if len(field_names) > MAX_COLUMNS:
            raise ValueError(
                f"the documents have over {MAX_COLUMNS} fields, too many for CSV"
            )
        if field_names:
            flattened_df = documents_df.select(
                *(F.col("fields")[name] for name in field_names)
            )
            write_csv(flattened_df.toDF(*field_names), path)
        else:
            log.warning("the collection is empty, so %s was not written", path)
    return field_names
