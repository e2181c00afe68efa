"""Command-line interface for running jobs and queries from a scheduler or spark-submit."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.catalog import QUERIES
from starmart.operators.constraints import require_no_violations
from starmart.operators.tables import row_counts
from starmart.plans import extract
from starmart.plans.analyses import ANALYSES
from starmart.plans.database_load import load_database, load_published, refresh_database
from starmart.plans.end_to_end import EndToEndRun
from starmart.plans.growing import IncrementalWarehouse
from starmart.plans.refresh import refresh_warehouse
from starmart.plans.report_bundle import REPORT_GROUPS, store_reports
from starmart.plans.restatements import compare_versions
from starmart.schemas import DIMENSIONS, MASTER_DATA, SOURCE_OF, WAREHOUSE
from starmart.session import build_session, create_local_df
from starmart.settings import DEFAULTS, Settings
from starmart.sources import documents
from starmart.sources.databases import JdbcDatabase
from starmart.sources.staging import Staging
from starmart.sources.stored import Versions, publish_table
from starmart.streaming import jobs
from starmart.warehouse.star import (
    Star,
    cleansed_star,
    read_database_star,
    read_published_star,
    read_stored_star,
)

Command = Callable[[SparkSession, Namespace], DataFrame]

_DEPARTMENTS = MASTER_DATA["department_docs"]
_STREAM_NAMES = (
    "finance-facts",
    "monthly-totals",
    "daily-enrolments",
    "latest-reviews",
    "alerts",
)

# argparse argument definitions, shared across subcommands.
_ARGUMENTS = {
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "a query, as shown by list",
    },
    "statement": {"help": "a SELECT over the ten tables"},
    "analysis": {"choices": ANALYSES},
    "job": {"choices": _STREAM_NAMES},
    "--data": {"help": "the folder of staged inputs"},
    "--warehouse": {
        "help": "the warehouse's folder, or for reading, its database's JSON file"
    },
    "--output": {"help": "the folder to write to"},
    "--database": {"help": "a local JSON file with a JDBC url and its options"},
    "--documents": {
        "help": "an export of the department collection, one JSON document per line"
    },
    "--connector": {
        "help": "a local JSON file with a document store's Spark format and options"
    },
    "--target": {
        "help": "a database to load the ten tables into, as a JSON file like --database"
    },
    "--date-forms": {
        "nargs": "+",
        "default": [],
        "help": "accepted dates, such as dd/MM/yyyy",
    },
    "--single-line-csv": {
        "action": "store_true",
        "help": "no value has a line break: split files",
    },
    "--ignore-case": {
        "action": "store_true",
        "help": "merge spellings in the headcount reports",
    },
    "--number": {"type": int, "help": "the number of this load"},
    "--old": {"help": "a version's folder; by default the last but one"},
    "--as-of": {"type": date.fromisoformat, "help": "the day that counts as today"},
    "--seed": {
        "type": int,
        "default": DEFAULTS.seed,
        "help": "fixes every random draw",
    },
    "--employee-table": {"default": extract.DATABASE_TABLES["raw_employees"]},
    "--student-table": {"default": extract.DATABASE_TABLES["raw_students"]},
    "--strict": {
        "action": "store_true",
        "help": "fail if a document has undeclared fields",
    },
    "--dimensions-only": {"action": "store_true", "help": "leave out the fact tables"},
    "--groups": {
        "nargs": "*",
        "choices": REPORT_GROUPS,
        "default": list(REPORT_GROUPS),
    },
    "--every": {"help": "keep running at an interval, such as '1 minute'"},
    "--files-per-batch": {"type": int, "help": "work off a backlog in steps"},
    "--show": {"type": int, "default": 200, "help": "how many rows to print"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result. Job errors propagate to the caller."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    options.command(build_session(), options).show(options.show, truncate=False)


def _list_queries(spark: SparkSession, _: Namespace) -> DataFrame:
    """List the built-in queries."""
    descriptions = [(name, query.__doc__) for name, query in QUERIES.items()]
    return create_local_df(spark, descriptions, "query string, purpose string")


def _run_query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a built-in query, and publish the full result if an output path is given."""
    result_df = QUERIES[options.name](spark, options.data)
    return publish_table(result_df, options.output) if options.output else result_df


def _extract_tables(spark: SparkSession, options: Namespace) -> DataFrame:
    """Extract the employee and student tables from a SQL database to staging CSV."""
    database = _create_jdbc_database(spark, options.database)
    audit_df = extract.extract_tables(
        spark, database, options.output, _get_source_tables(options)
    )
    require_no_violations(
        audit_df.filter(~F.col("matches")), "extracts differ from their source"
    )
    return audit_df


def _extract_documents(spark: SparkSession, options: Namespace) -> DataFrame:
    """Extract the department documents to staging CSV."""
    path = extract.csv_path(options.output, _DEPARTMENTS.name)
    result = extract.extract_documents(
        _read_documents(spark, options), path, options.strict
    )
    return create_local_df(
        spark, [result], "written boolean, with_undeclared_fields bigint"
    )


def _extract_collection(spark: SparkSession, options: Namespace) -> DataFrame:
    """Extract any document collection to CSV, with one column per discovered field."""
    if options.connector:
        json_lines = documents.as_json_lines(_load_collection(spark, options.connector))
    else:
        json_lines = documents.read_json_lines(spark, options.documents)
    fields = extract.extract_collection(json_lines, options.output)
    return create_local_df(spark, zip(fields), "field string")


def _refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild, validate and publish the warehouse, and load it into a database if one is given."""
    staging = _create_staging(spark, options)
    settings = _settings(options)
    if options.target:
        target = _create_jdbc_database(spark, options.target)
        return refresh_database(staging, options.warehouse, target, settings)
    return refresh_warehouse(staging, options.warehouse, settings)


def _append_load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Incrementally load the available inputs into the warehouse, and retry pending events."""
    staging = _create_staging(spark, options)
    inputs = {name: staging[name] for name in SOURCE_OF.values() if name in staging}
    warehouse = IncrementalWarehouse(spark, options.output, _settings(options))
    warehouse.apply(inputs, options.number)
    return warehouse.sizes()


def _compare_facts(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the facts that the latest refresh added, dropped or restated."""
    new_star = read_published_star(spark, options.warehouse)
    old_star = read_stored_star(
        spark, options.old or Versions(spark, options.warehouse).published()[-2:][0]
    )
    changes_df = compare_versions(old_star, new_star)
    return publish_table(changes_df, options.output) if options.output else changes_df


def _load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load the published warehouse into a SQL database, replacing its tables."""
    target = _create_jdbc_database(spark, options.database)
    if not options.dimensions_only and not options.warehouse.endswith(".json"):
        return load_published(spark, options.warehouse, target)
    tables = DIMENSIONS if options.dimensions_only else WAREHOUSE
    return load_database(spark, _star(spark, options.warehouse), target, tables)


def _run_sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run Spark SQL on the warehouse's tables."""
    _star(spark, options.warehouse).create_views()
    result_df = spark.sql(options.statement)
    return publish_table(result_df, options.output) if options.output else result_df


def _write_reports(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build and write dashboard reports from the warehouse."""
    star = _star(spark, options.warehouse)
    return store_reports(
        spark, star, options.groups, options.output, options.ignore_case
    )


def _run_analysis(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fit a model on warehouse data and write its results."""
    star = _star(spark, options.warehouse)
    return row_counts(
        ANALYSES[options.analysis](spark, star, options.output, options.seed)
    )


def _run_pipeline(spark: SparkSession, options: Namespace) -> DataFrame:
    """Extract, refresh, report and analyse. Rerun with the same output path to resume."""
    return EndToEndRun(
        _create_staging(spark, options),
        options.output,
        _settings(options),
        database=(
            _create_jdbc_database(spark, options.database) if options.database else None
        ),
        documents=(
            _read_documents(spark, options)
            if options.documents or options.connector
            else None
        ),
        tables=_get_source_tables(options),
        target=_create_jdbc_database(spark, options.target) if options.target else None,
    ).run()


def _run_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    """Stream incoming files into a table. Without an interval, process the backlog and stop."""
    staging = _create_staging(spark, options)
    output_dir = options.output
    star = cleansed_star(staging, _settings(options))
    if options.warehouse:
        # Use stored dimensions to avoid re-cleansing the master data in every micro-batch.
        star = _star(spark, options.warehouse)
    match options.job:
        case "finance-facts":
            job = jobs.FinanceIngest(spark, output_dir, star)
            source = "postings"
        case "monthly-totals":
            job = jobs.MonthlyTotals(spark, output_dir, star)
            source = "finance_records"
        case "daily-enrolments":
            job = jobs.DailyEnrolments(spark, output_dir)
            source = "enrolments"
        case "latest-reviews":
            job = jobs.LatestReviews(spark, output_dir)
            source = "staff_reviews"
        case _:
            job = jobs.AnomalyAlerts(spark, output_dir, star, options.as_of.year)
            source = "finance_records"
            if not job.is_trained():
                job.train(staging[source], options.seed)
    job.start(
        staging.stream(source, options.files_per_batch), options.every
    ).awaitTermination()
    return job.read()


def _settings(options: Namespace) -> Settings:
    return Settings(options.as_of, options.seed, tuple(options.date_forms))


def _create_staging(spark: SparkSession, options: Namespace) -> Staging:
    return Staging(spark, options.data, csv_line_breaks=not options.single_line_csv)


def _create_jdbc_database(spark: SparkSession, path: str) -> JdbcDatabase:
    """Load JDBC connection settings from a file, keeping passwords out of the process list."""
    return JdbcDatabase(spark, **json.loads(Path(path).read_text(encoding="utf-8")))


def _star(spark: SparkSession, warehouse: str) -> Star:
    if warehouse.endswith(".json"):
        return read_database_star(_create_jdbc_database(spark, warehouse))
    return read_published_star(spark, warehouse)


def _get_source_tables(options: Namespace) -> dict[str, str]:
    return {
        "raw_employees": options.employee_table,
        "raw_students": options.student_table,
    }


def _load_collection(spark: SparkSession, path: str) -> DataFrame:
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    return documents.load_collection(spark, config["format"], config.get("options", {}))


def _read_documents(spark: SparkSession, options: Namespace) -> DataFrame:
    fields = documents.declared_fields(_DEPARTMENTS)
    if options.connector:
        return documents.from_collection(
            _load_collection(spark, options.connector), fields
        )
    return documents.read_json_export(spark, options.documents, fields)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        command: Command,
        required: str = "",
        optional: str = "",
        one_of: str = "",
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in required.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument]).required = True
        for argument in [*optional.split(), "--show"]:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        if one_of:
            exclusive_group = subparser.add_mutually_exclusive_group(required=True)
            for argument in one_of.split():
                exclusive_group.add_argument(argument, **_ARGUMENTS[argument])

    table_args = "--employee-table --student-table"
    collection_args = "--documents --connector"
    cleansing_args = "--seed --date-forms --single-line-csv"
    run_args = f"{cleansing_args} --database {table_args} {collection_args} --target"
    stream_args = f"{cleansing_args} --warehouse --every --files-per-batch"
    add_command("list", _list_queries)
    add_command("query", _run_query, "name --data", optional="--output")
    add_command(
        "extract-tables", _extract_tables, "--database --output", optional=table_args
    )
    add_command(
        "extract-documents",
        _extract_documents,
        "--output",
        optional="--strict",
        one_of=collection_args,
    )
    add_command(
        "extract-collection", _extract_collection, "--output", one_of=collection_args
    )
    add_command(
        "refresh",
        _refresh,
        "--data --warehouse --as-of",
        optional=f"{cleansing_args} --target",
    )
    add_command(
        "append",
        _append_load,
        "--data --output --as-of --number",
        optional=cleansing_args,
    )
    add_command("compare", _compare_facts, "--warehouse", optional="--old --output")
    add_command("load", _load, "--warehouse --database", optional="--dimensions-only")
    add_command("sql", _run_sql, "statement --warehouse", optional="--output")
    add_command(
        "reports",
        _write_reports,
        "--warehouse --output",
        optional="--groups --ignore-case",
    )
    add_command(
        "analyse", _run_analysis, "analysis --warehouse --output", optional="--seed"
    )
    add_command("run", _run_pipeline, "--data --output --as-of", optional=run_args)
    add_command(
        "stream", _run_stream, "job --data --output --as-of", optional=stream_args
    )
    return parser
