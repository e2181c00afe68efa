"""Load warehouse tables into a SQL database."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.aggregates import TOTAL_TYPE, sum_or_zero
from starmart.functions.dates import coerce_date_columns
from starmart.operators import constraints
from starmart.operators.tables import union_with_labels
from starmart.plans.refresh import refresh_warehouse
from starmart.schemas import DIMENSIONS, FACTS, WAREHOUSE, Table, group_by_load_order
from starmart.scratch import discarding_intermediates, materialize
from starmart.session import run_concurrently, create_local_df
from starmart.settings import DEFAULTS, Settings
from starmart.sources.databases import Target
from starmart.sources.staging import Staging
from starmart.warehouse.star import Star, read_published_star

# The measure summed as a control total to reconcile each table's load.
CONTROL_MEASURES = {
    "dim_department": "budget",
    "fact_academics": "grade",
    "fact_hr_metrics": "performance_rating",
    "fact_finance": "amount",
}

_LOAD_SUMMARY_SCHEMA = "table_name string, load_order int, row_count bigint"


@discarding_intermediates()
def load_database(
    spark: SparkSession,
    star: Star,
    target: Target,
    tables: Mapping[str, Table] = DIMENSIONS,
) -> DataFrame:
    """Drop, recreate and load the tables, parents first, and return the target's row counts.

    ``tables`` is ``DIMENSIONS``, or ``WAREHOUSE`` to include the facts. All rows are materialized
    and their keys validated before the target is modified. A database that contains facts refuses
    to drop the dimensions they reference, so it requires a full load.
    """

    def materialize_table(name: str) -> DataFrame:
        return materialize(tables[name].conform(coerce_date_columns(star[name])))

    materialized = dict(
        zip(
            tables,
            run_concurrently(
                spark, [partial(materialize_table, name) for name in tables]
            ),
        )
    )
    checks = (constraints.require_primary_keys, constraints.require_foreign_keys)
    run_concurrently(spark, [partial(check, materialized, tables) for check in checks])
    _replace_tables(spark, materialized, target, tables)
    counts = run_concurrently(spark, [partial(target.count, name) for name in tables])
    return create_local_df(
        spark, zip(tables, range(1, len(tables) + 1), counts), _LOAD_SUMMARY_SCHEMA
    )


def load_published(
    spark: SparkSession, warehouse_dir: str, target: Target
) -> DataFrame:
    """Load all ten tables of a refreshed warehouse, whose keys were validated before publishing.

    Returns each table's ``load_order`` and its ``control_totals`` computed from the target. Raises
    ``ConstraintError`` if these differ from the warehouse's totals.
    """
    star = read_published_star(spark, warehouse_dir)
    _replace_tables(spark, star, target, WAREHOUSE)
    target_tables = {name: target.read(name) for name in WAREHOUSE}
    collect_tasks = [control_totals(tables).collect for tables in (star, target_tables)]
    expected, actual = run_concurrently(spark, collect_tasks)
    if mismatches := set(actual) - set(expected):
        raise constraints.ConstraintError(
            f"the target differs from the warehouse: {mismatches}"
        )
    totals_by_table = {name: totals for name, *totals in actual}
    summary_rows = [
        (name, order, *totals_by_table[name]) for order, name in enumerate(WAREHOUSE, 1)
    ]
    return create_local_df(
        spark,
        summary_rows,
        f"{_LOAD_SUMMARY_SCHEMA}, max_record_id bigint, control_total {TOTAL_TYPE}",
    )


def refresh_database(
    staging: Staging, warehouse_dir: str, target: Target, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refresh the warehouse, then load it into the target only if the refresh succeeds."""
    refresh_warehouse(staging, warehouse_dir, settings)
    return load_published(staging.spark, warehouse_dir, target)


def control_totals(tables: constraints.TableProvider) -> DataFrame:
    """Return each warehouse table's row count, maximum record id (facts only) and control total."""

    def compute_totals(name: str) -> DataFrame:
        max_id = F.max("record_id") if name in FACTS else F.lit(None)
        total = (
            sum_or_zero(CONTROL_MEASURES[name])
            if name in CONTROL_MEASURES
            else F.lit(None)
        )
        return tables[name].agg(
            F.count("*").alias("row_count"),
            max_id.cast("bigint").alias("max_record_id"),
            total.cast(TOTAL_TYPE).alias("control_total"),
        )

    return union_with_labels({name: compute_totals(name) for name in WAREHOUSE})


def _replace_tables(
    spark: SparkSession,
    source: constraints.TableProvider,
    target: Target,
    tables: Mapping[str, Table],
) -> None:
    """Recreate and load ``tables``, listed parents first. Independent tables load concurrently."""
    for name in reversed(list(tables)):
        target.drop(name)
    for table in tables.values():
        target.create(table)
    for batch in (*group_by_load_order(DIMENSIONS), FACTS):
        load_tasks = [
            partial(target.append, name, source[name])
            for name in batch
            if name in tables
        ]
        run_concurrently(spark, load_tasks)
