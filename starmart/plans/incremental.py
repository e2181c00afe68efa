"""Tables that are updated incrementally, one batch at a time.

New rows are detected by comparing against stored data rather than a log of processed batches,
so a batch can be fully or partially replayed without double counting.
"""

from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.aggregates import TOTAL_TYPE, safe_divide
from starmart.functions.values import integer_array
from starmart.operators import merge
from starmart.operators.dedupe import STAGED_ORDER, last_per_key
from starmart.operators.joins import join_lookup
from starmart.reports import measures
from starmart.schemas import DIMENSIONS, FACTS, FEEDS, HISTORY, QUARANTINE
from starmart.scratch import discarding_intermediates
from starmart.session import run_concurrently, create_local_df
from starmart.settings import DEFAULTS, Settings
from starmart.sources.files import join_path
from starmart.sources.stored import AppendTable, KeyedTable
from starmart.warehouse import dimensions, facts
from starmart.warehouse.star import Star, validate_feed


class MergedTable(Protocol):
    """A stored table into which batches of staged rows are merged."""

    def merge(self, batch: DataFrame, /) -> None:
        """Merge the batch and publish the result. On failure, the old version stays readable."""

    def read(self) -> DataFrame:
        """Return the table as of the last successful merge; empty before the first merge."""


class FinanceLedger:
    """An append-only finance fact table with a quarantine for rejected postings."""

    def __init__(self, spark: SparkSession, folder: str):
        table = FACTS["fact_finance"]
        self.facts = AppendTable(
            spark, join_path(folder, table.name), table.ddl, ["posting_id"]
        )
        self.quarantine = AppendTable(
            spark, join_path(folder, QUARANTINE.name), QUARANTINE.ddl, [QUARANTINE.key]
        )

    def start_from(self, history: DataFrame) -> None:
        """Seed the ledger, if empty, with historical records. These have no posting id."""
        if not self.facts.published():
            self.facts.append(history.withColumn("posting_id", F.lit(None)))

    @discarding_intermediates()
    def append(
        self, postings: DataFrame, star: Star, as_of: date = DEFAULTS.as_of
    ) -> None:
        """Append new, valid postings, continuing the record id sequence.

        A rejected posting is quarantined only once. It is accepted if it is resubmitted after
        the master data has been corrected.
        """
        feed = FEEDS["postings"]
        new_df = self.facts.unseen(postings, feed.key)
        max_record_id = self.facts.last_append().agg(F.max("record_id")).first()[0] or 0
        validated_df = validate_feed(feed.name, new_df, star, as_of)
        events = facts.with_record_ids(
            validated_df, postings.select(feed.key), max_record_id + 1
        )

        def write_quarantine() -> None:
            rejected_df = facts.rejected_events(events, feed)
            self.quarantine.append(self.quarantine.unseen(rejected_df, QUARANTINE.key))

        run_concurrently(
            postings.sparkSession,
            [
                write_quarantine,
                lambda: self.facts.append(facts.accepted_events(events)),
            ],
        )


class CurrentStudents:
    """An SCD Type 1 student dimension that keeps the latest valid row for each student."""

    def __init__(self, spark: SparkSession, path: str, settings: Settings = DEFAULTS):
        ddl = f"{DIMENSIONS['dim_student'].ddl}, src_seq bigint"
        self._table = KeyedTable(spark, path, ddl, ["student_id"])
        self._settings = settings

    def merge(self, raw_students: DataFrame) -> None:
        """Upsert a batch of students. Batches may arrive in any order."""
        as_of = self._settings.as_of
        seed = self._settings.seed
        valid_df = dimensions.accepted_students(
            raw_students, as_of, self._settings.date_forms
        )
        latest_df = last_per_key(valid_df, "student_id")
        batch = dimensions.impute_admission_years(
            dimensions.normalize_students(latest_df, as_of), as_of, seed
        )
        self._table.put(
            merge.newer_rows(batch, self.read(), "student_id", STAGED_ORDER)
        )

    def read(self) -> DataFrame:
        return self._table.read()


class EmployeeHistory:
    """SCD Type 2 history of each employee's title, salary and department, as staged."""

    TRACKED = ("job_title", "salary", "department_id")
    _DDL = """employee_id bigint, version int, job_title string, salary string,
        department_id bigint, from_seq bigint, to_seq bigint"""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, self._DDL, ["employee_id", "version"])

    @discarding_intermediates()
    def merge(self, raw_employees: DataFrame) -> None:
        """Merge a batch of employee changes. New batches must arrive in ``src_seq`` order."""
        existing_df = self.read()
        self._table.put(
            merge.scd2_changes(
                existing_df, raw_employees, "employee_id", "src_seq", self.TRACKED
            )
        )

    def read(self) -> DataFrame:
        return self._table.read()


class CourseSummary:
    """Grade aggregates per course, stored as running totals to avoid rescanning earlier batches."""

    _SUMS = ("record_count", "graded_count", "pass_count", "grade_total")
    _DDL = """course_id bigint, record_count bigint, graded_count bigint, pass_count bigint,
        grade_total decimal(25,2)"""
    _RANGES = "first_id bigint, last_id bigint, record_count bigint"

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, self._DDL, ["course_id"])

    def merge(self, records: DataFrame) -> None:
        """Merge a batch that contains every record in an id range.

        Batches may overlap and arrive in any order. Merged ranges are stored with the summary,
        and records within them are skipped as replays. Raises ``ValueError`` if the batch has more
        records in those ranges than were merged, because the new ones cannot be identified.
        """
        record_id = F.col("record_id")
        min_id, max_id, batch_size = records.agg(
            F.min(record_id), F.max(record_id), F.count("*")
        ).first()
        if not batch_size:
            return
        merged_ranges = self._table.last_note(self._RANGES)
        overlaps = (F.col("first_id") <= max_id) & (F.col("last_id") >= min_id)
        first_ids, last_ids, counts = list(
            zip(*merged_ranges.filter(overlaps).collect())
        ) or [(), (), ()]
        in_range = F.zip_with(
            integer_array(first_ids), integer_array(last_ids), record_id.between
        )
        is_replay = F.array_contains(in_range, True) if counts else F.lit(False)
        if (replay_count := records.filter(is_replay).count()) > sum(counts):
            raise ValueError(
                f"the load of ids {min_id} to {max_id} adds records to a merged range"
            )

        new_range = (
            min([min_id, *first_ids]),
            max([max_id, *last_ids]),
            batch_size - replay_count + sum(counts),
        )
        range_df = create_local_df(records.sparkSession, [new_range], self._RANGES)
        self._add(
            records.filter(~is_replay),
            merged_ranges.filter(~overlaps).unionByName(range_df),
        )

    def _add(self, records: DataFrame, ranges: DataFrame) -> None:
        batch_totals = records.groupBy("course_id").agg(
            F.count("*").alias("record_count"), *measures.grade_sums()
        )
        existing_totals = self._table.read().select(F.struct("*").alias("earlier"))
        join_condition = F.col("course_id").eqNullSafe(F.col("earlier.course_id"))
        sums = {
            name: F.zeroifnull(name) + F.zeroifnull(f"earlier.{name}")
            for name in self._SUMS
        }
        totals = batch_totals.join(existing_totals, join_condition, "left").withColumns(
            sums
        )
        self._table.put(totals, note=lambda _: ranges.coalesce(1))

    def read(self) -> DataFrame:
        avg_grade = safe_divide(F.col("grade_total"), F.col("graded_count")).alias(
            "avg_grade"
        )
        count_columns = ("record_count", "graded_count", "pass_count")
        return self._table.read().select("course_id", *count_columns, avg_grade)


class FinanceByYear:
    """Finance records in a Parquet table partitioned by year. Undated records have a null year."""

    def __init__(self, spark: SparkSession, path: str, dates: DataFrame):
        self._spark, self._path = spark, path
        self._years = dates.select("date_key", "year")

    def load(self, records: DataFrame) -> None:
        """Overwrite the entire table."""
        self._write(join_lookup(records, self._years, "date_key", "left"), "static")

    def reload_year(self, records: DataFrame, year: int) -> None:
        """Overwrite one year's partition from ``records``, leaving other partitions untouched."""
        year_df = join_lookup(
            records, self._years.filter(F.col("year") == year), "date_key"
        )
        if year_df.isEmpty():
            # Dynamic overwrite only replaces partitions that receive rows, so clear it explicitly.
            year_df.drop("year").write.mode("overwrite").parquet(
                join_path(self._path, f"year={year}")
            )
        else:
            self._write(year_df, "dynamic")

    def read(self) -> DataFrame:
        """Return the records with their ``year``. Filtering on it enables partition pruning."""
        ddl = f"{HISTORY['finance_records'].ddl}, year int"
        return self._spark.read.schema(ddl).parquet(self._path)

    def yearly_totals(self) -> DataFrame:
        """Return the record count and total amount per year."""
        total = F.sum("amount").cast(TOTAL_TYPE).alias("total_amount")
        return (
            self.read().groupBy("year").agg(F.count("*").alias("record_count"), total)
        )

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy("year").parquet(self._path)
