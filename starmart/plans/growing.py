"""Incremental warehouse loads with support for late-arriving master data."""

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import merge
from starmart.operators.skew import SkewProfile
from starmart.operators.tables import row_counts, union_with_labels
from starmart.plans.database_load import CONTROL_MEASURES
from starmart.schemas import (
    DIMENSIONS,
    FACTS,
    FEEDS,
    QUARANTINE,
    SOURCE_OF,
    group_by_load_order,
)
from starmart.scratch import discarding_intermediates
from starmart.session import run_concurrently
from starmart.settings import DEFAULTS, Settings
from starmart.sources.files import join_path
from starmart.sources.stored import AppendTable, SnapshotTable
from starmart.warehouse import dimensions, facts
from starmart.warehouse.star import Star, repaired_star, validate_feed

# Incoming rows keyed by input name. A batch may cover only some of the inputs.
LoadBatch = Mapping[str, DataFrame]


class IncrementalWarehouse:
    """Append-only dimension and fact tables, with a quarantine for events pending retry.

    Every step is idempotent, so a load can be replayed or restarted after a failure. Master data
    must arrive in staged order, because the first valid row for each id is retained.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS):
        self._spark, self._settings = spark, settings
        self._tables = {
            name: AppendTable(
                spark, join_path(folder, name), table.ddl + audit_ddl, table.columns[:1]
            )
            for tables, audit_ddl in (
                (DIMENSIONS, ""),
                (FACTS, ", arrived_load int, stored_load int"),
            )
            for name, table in tables.items()
        }
        self._quarantines = {
            name: SnapshotTable(
                spark,
                join_path(folder, QUARANTINE.name, name),
                f"{feed.ddl}, arrived_load int, reason string",
            )
            for name, feed in FEEDS.items()
        }

    @discarding_intermediates()
    def apply(self, batch: LoadBatch, load_id: int) -> None:
        """Append new dimension rows, then load new and quarantined events that pass validation."""
        for load_group in group_by_load_order(DIMENSIONS):
            dim_names = [name for name in load_group if SOURCE_OF[name] in batch]
            run_concurrently(
                self._spark, [partial(self._extend, name, batch) for name in dim_names]
            )
        run_concurrently(
            self._spark, [partial(self._admit, name, batch, load_id) for name in FACTS]
        )

    def star(self) -> Star:
        """Return all ten tables. Fact tables include ``arrived_load`` and ``stored_load``."""
        return Star(
            {name: lambda _, t=table: t.read() for name, table in self._tables.items()}
        )

    def quarantine(self, feed: str) -> DataFrame:
        """Return the feed's quarantined events with ``arrived_load`` and the latest ``reason``."""
        return self._quarantines[feed].read()

    def sizes(self) -> DataFrame:
        """Return the row count of each table and each feed's quarantine."""
        quarantines = {
            f"{QUARANTINE.name}/{feed}": self.quarantine(feed) for feed in FEEDS
        }
        return row_counts(
            {name: table.read() for name, table in self._tables.items()} | quarantines
        )

    def stored_events(self) -> DataFrame:
        """Return the feed, event id, load ids, record id and control measure of each fact row."""

        def select_events(name: str) -> DataFrame:
            event_id = F.col(FEEDS[SOURCE_OF[name]].key).alias("event_id")
            measure = (
                F.col(CONTROL_MEASURES[name]).cast("decimal(16,2)").alias("measure")
            )
            fact_df = self._tables[name].read()
            return fact_df.select(
                event_id, "arrived_load", "stored_load", "record_id", measure
            )

        return union_with_labels(
            {SOURCE_OF[name]: select_events(name) for name in FACTS}, "feed"
        )

    def _extend(self, name: str, batch: LoadBatch) -> None:
        """Append new rows to a dimension.

        Manager and department references are validated against all known rows, not just the batch.
        """
        stored_star = self.star()
        table = self._tables[name]
        if name == "dim_department":
            existing_ids = stored_star["dim_employee"].select("employee_id")
            employee_ids = existing_ids.union(
                batch.get("raw_employees", existing_ids).select("employee_id")
            )
            dim_df = dimensions.cleanse_departments(
                batch["department_docs"], employee_ids
            )
        else:
            batch_star = repaired_star(batch, self._settings)
            dim_df = batch_star.redefined(
                dim_department=lambda _: stored_star["dim_department"]
            )[name]
        key = DIMENSIONS[name].key
        staged_ids = batch[SOURCE_OF[name]].select(
            F.col(key).try_cast("bigint").alias(key)
        )
        table.append(table.unseen(dim_df, key, origin=staged_ids))

    def _admit(self, name: str, batch: LoadBatch, load_id: int) -> None:
        """Append valid events to a fact table and quarantine the rest.

        Facts are published first, so a later failure leaves events quarantined rather than lost.
        """
        feed = FEEDS[SOURCE_OF[name]]
        table = self._tables[name]
        quarantined_df = self.quarantine(feed.name).drop("reason")
        # Quarantined ids interleave with stored ids. Checking new ids separately usually avoids a join.
        pending_df = table.unseen(quarantined_df, feed.key)
        if feed.name in batch:
            new_df = batch[feed.name].select(
                *feed.columns, F.lit(load_id).alias("arrived_load")
            )
            if table.published() or self._quarantines[feed.name].published():
                existing_ids = (
                    table.read().select(feed.key).union(quarantined_df.select(feed.key))
                )
                new_df = merge.unseen(new_df, existing_ids, feed.key)
            pending_df = pending_df.unionByName(new_df)

        profile = SkewProfile(pending_df)
        validated_df = validate_feed(
            feed.name, pending_df, self.star(), self._settings.as_of, profile
        )
        max_record_id = table.last_append().agg(F.max("record_id")).first()[0] or 0
        event_ids = pending_df.select(feed.key)
        events = facts.with_record_ids(
            validated_df, event_ids, max_record_id + 1, profile.size()
        )
        audit_columns = {
            "stored_load": F.lit(load_id),
            "created_ts": F.lit(datetime.now(UTC)),
        }
        table.append(facts.accepted_events(events).withColumns(audit_columns))
        self._quarantines[feed.name].replace(events.filter(F.col("reason").isNotNull()))
