"""Full refresh of the warehouse, or of one fact table, from staged master data and event feeds."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import constraints
from starmart.operators.skew import SkewProfile
from starmart.operators.tables import (
    row_counts,
    split_versions,
    union_with_labels,
    union_versions,
    union_all,
)
from starmart.reports.dashboard import monthly_revenue_expense
from starmart.schemas import (
    DIMENSIONS,
    FACTS,
    FEEDS,
    QUARANTINE,
    SOURCE_OF,
    WAREHOUSE,
    Table,
    group_by_load_order,
)
from starmart.scratch import discarding_intermediates, materialize
from starmart.session import configured, run_concurrently
from starmart.settings import DEFAULTS, Settings
from starmart.sources.files import join_path
from starmart.sources.staging import Staging
from starmart.sources.stored import Versions, publish_table, read_folders, write_folder
from starmart.warehouse import facts
from starmart.warehouse.star import (
    Star,
    cleansed_star,
    read_published_star,
    repaired_star,
    validate_feed,
    read_stored_star,
)

log = logging.getLogger(__name__)

OVERSIZED_VALUES = "oversized_values"
_FINDINGS_SCHEMA = "table_name string, row_id bigint, column_name string, rule string"


class FactVersion(NamedTuple):
    """The output folder, dimensions and as-of date used to build one version of the facts."""

    folder: str
    star: Star
    as_of: date


def refresh_warehouse(
    staging: Staging, warehouse_path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild all ten tables as a new version, validate and publish it, and return row counts.

    The version also stores rejected events under ``quarantine`` and column length violations
    under ``oversized_values``. A key violation raises ``ConstraintError``, and an input missing
    its key column raises ``MissingColumnError``. As with any other failure, the previous version
    remains current.
    """
    spark = staging.spark
    version_store = Versions(spark, warehouse_path)
    folder = version_store.next_folder()
    load_time = datetime.now(UTC)

    _check_empty_tables(
        staging, write_dimensions(spark, repaired_star(staging, settings), folder)
    )
    draft_star = read_stored_star(spark, folder)
    load_fact = partial(
        write_fact, staging, [FactVersion(folder, draft_star, settings.as_of)]
    )
    counts = run_concurrently(
        spark, [partial(load_fact, name, load_time) for name in FACTS]
    )
    _check_empty_tables(staging, {name: count for name, [count] in zip(FACTS, counts)})
    checks = [
        partial(constraints.require_primary_keys, draft_star, WAREHOUSE),
        partial(constraints.require_foreign_keys, draft_star, WAREHOUSE),
        partial(_report_oversized_values, draft_star, folder),
    ]
    run_concurrently(spark, checks)

    version_store.publish(folder)
    log.info("published %s", folder)
    published_star = read_published_star(spark, warehouse_path)
    return row_counts({name: published_star[name] for name in WAREHOUSE})


def build_fact(
    staging: Staging, name: str, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish one fact table and its quarantine at ``path``, and read the facts back."""
    return build_facts(staging, [name], path, settings)[name]


@discarding_intermediates()
def build_facts(
    staging: Staging,
    names: Sequence[str],
    path: str,
    settings: Settings = DEFAULTS,
    earlier: Sequence[date] = (),
) -> Star:
    """Publish a version at ``path`` containing only the given fact tables and their quarantine.

    For each as-of date in ``earlier``, another version is built in the same pass and published
    first.
    """
    spark = staging.spark
    load_time = datetime.now(UTC)
    version_store = Versions(spark, path)
    as_of_dates = [*earlier, settings.as_of]
    folders = [version_store.next_folder(skip=i) for i in range(len(as_of_dates))]

    def build_versions(name: str) -> list[int]:
        stars = [
            repaired_star(staging, replace(settings, as_of=as_of))
            for as_of in as_of_dates
        ]
        if name == "fact_academics":
            # Instructors are validated by title only, which is unaffected by repairs or as-of date.
            employees = cleansed_star(staging, settings)["dim_employee"]
            titles = materialize(employees.select("employee_id", "job_title"))
            stars = [star.redefined(dim_employee=lambda _: titles) for star in stars]
        return write_fact(
            staging,
            list(map(FactVersion, folders, stars, as_of_dates)),
            name,
            load_time,
        )

    with configured(
        spark, _version_partition_config(spark, len(as_of_dates)) if earlier else {}
    ):
        fact_counts = run_concurrently(
            spark, [partial(build_versions, name) for name in names]
        )
    for i, folder in enumerate(folders):
        _check_empty_tables(
            staging, {name: counts[i] for name, counts in zip(names, fact_counts)}
        )
        version_store.publish(folder)
    return read_stored_star(spark, folders[-1])


def report_postings(
    staging: Staging, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the finance facts at ``path`` and report on that table's first twelve months."""
    fact_df = build_fact(staging, "fact_finance", path, settings)
    star = cleansed_star(staging, settings).redefined(fact_finance=lambda _: fact_df)
    return monthly_revenue_expense(star)


def quarantine_feeds(
    staging: Staging, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the events that the fact builds would reject, without building any facts."""
    star = cleansed_star(staging, settings)

    def get_rejected_events(feed: Table) -> DataFrame:
        validated_df = validate_feed(
            feed.name, staging[feed.name], star, settings.as_of
        )
        return facts.rejected_events(
            validated_df.select(*feed.columns, "reason").distinct(), feed
        )

    return publish_table(union_all(map(get_rejected_events, FEEDS.values())), path)


def write_dimensions(spark: SparkSession, star: Star, folder: str) -> dict[str, int]:
    """Write the seven dimensions in dependency order and return their row counts."""

    def write_dimension(name: str) -> int:
        return write_folder(star[name], join_path(folder, name), DIMENSIONS[name].ddl)

    counts = {}
    for load_group in group_by_load_order(DIMENSIONS):
        counts.update(
            zip(
                load_group,
                run_concurrently(
                    spark, [partial(write_dimension, name) for name in load_group]
                ),
            )
        )
    return counts


@discarding_intermediates()
def write_fact(
    staging: Staging, versions: Sequence[FactVersion], name: str, load_time: datetime
) -> list[int]:
    """Write each version's fact table, with record ids from 1, and quarantine rejected events.

    Returns the fact row count per version. ``load_time`` populates ``created_ts`` in tables that
    have that column.
    """
    feed = FEEDS[SOURCE_OF[name]]
    feed_df = staging[feed.name]
    profile = SkewProfile(feed_df)
    event_ids = feed_df.select(feed.key)
    validated_df = union_versions(
        [
            validate_feed(feed.name, feed_df, star, as_of, profile)
            for _, star, as_of in versions
        ]
    )
    numbered_df = facts.with_record_ids(
        validated_df, event_ids, id_count=profile.size(), versions=len(versions)
    )
    fact_writes, quarantine_writes = [], []
    for (folder, *_), events in zip(
        versions, split_versions(numbered_df, len(versions))
    ):
        fact_df = facts.accepted_events(events).withColumn(
            "created_ts", F.lit(load_time)
        )
        fact_writes.append(
            partial(write_folder, fact_df, join_path(folder, name), FACTS[name].ddl)
        )
        rejected_df = facts.rejected_events(events, feed)
        path = join_path(folder, QUARANTINE.name, feed.name)
        quarantine_writes.append(
            partial(write_folder, rejected_df, path, QUARANTINE.ddl)
        )
    return run_concurrently(staging.spark, fact_writes + quarantine_writes)[
        : len(fact_writes)
    ]


def read_quarantine(
    spark: SparkSession, folder: str, feeds: Iterable[str] = FEEDS
) -> DataFrame:
    """Read the events rejected while building the fact tables in ``folder``."""
    folders = [join_path(folder, QUARANTINE.name, feed) for feed in feeds]
    return read_folders(spark, folders, QUARANTINE.ddl)


def _version_partition_config(spark: SparkSession, versions: int) -> dict[str, object]:
    """Return Spark config that gives each unioned version its own tasks, at full parallelism."""
    num_partitions = spark.sparkContext.defaultParallelism * versions
    return {
        "spark.sql.unionOutputPartitioning": False,
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": num_partitions,
    }


def _check_empty_tables(staging: Staging, counts: Mapping[str, int]) -> None:
    """Raise if a table is empty because its input is missing a column."""
    for name, count in counts.items():
        if not count:
            staging.check_columns(SOURCE_OF[name])


def _report_oversized_values(star: Star, folder: str) -> None:
    violations = {
        name: constraints.domain_violations(star[name], table, table.key)
        for name, table in WAREHOUSE.items()
        if table.length_limits
    }
    path = join_path(folder, OVERSIZED_VALUES)
    if count := write_folder(union_with_labels(violations), path, _FINDINGS_SCHEMA):
        log.warning("%d values are too long for their column; see %s", count, path)
