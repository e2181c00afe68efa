"""Streaming jobs. ``start`` returns the running query, and ``read`` returns its stored output."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starmart.functions.aggregates import exact_sum, safe_divide
from starmart.functions.dates import utc_date
from starmart.ml import anomalies
from starmart.ml.isolation_forest import IsolationForest
from starmart.operators import merge
from starmart.operators.dedupe import last_per_key
from starmart.operators.joins import join_lookup
from starmart.plans.incremental import FinanceLedger
from starmart.reports import measures
from starmart.schemas import FEEDS, conform
from starmart.scratch import discarding_intermediates
from starmart.session import configured
from starmart.sources.files import join_path
from starmart.sources.stored import AppendTable, KeyedTable, SnapshotTable, Versions
from starmart.warehouse.star import Star


class StreamJob(ABC):
    """Base class for streaming jobs that store their output and checkpoint under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def start(self, events: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with ``every`` as its trigger interval, such as ``1 minute``.

        Without an interval, the query processes all available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(events).option(
            "checkpointLocation", self._path("progress")
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, events: DataFrame) -> DataFrame:
        """Process all available data and return the stored output."""
        self.start(events).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""

    @abstractmethod
    def _writer(self, events: DataFrame) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""

    def _path(self, name: str) -> str:
        return join_path(self.folder, name)


class FinanceIngest(StreamJob):
    """Loads postings into the finance fact table exactly once and quarantines rejected ones."""

    def __init__(self, spark: SparkSession, folder: str, star: Star):
        super().__init__(spark, folder)
        self.ledger = FinanceLedger(spark, folder)
        self._star = star

    def read(self) -> DataFrame:
        return self.ledger.facts.read()

    def _writer(self, events: DataFrame) -> DataStreamWriter:
        def append_batch(batch: DataFrame, _: int) -> None:
            self.ledger.append(batch, self._star)

        return events.writeStream.foreachBatch(append_batch)


class MonthlyTotals(StreamJob):
    """Aggregates revenue and expense by month, keeping one state row per month."""

    _DDL = "year int, month int, record_count bigint, revenue decimal(38,2), expense decimal(38,2)"
    _STATE_STORES = 4

    def __init__(self, spark: SparkSession, folder: str, star: Star):
        super().__init__(spark, folder)
        self._report = SnapshotTable(spark, self._path("months"), self._DDL)
        self._star = star

    def start(self, events: DataFrame, every: str | None = None) -> StreamingQuery:
        # A query has one state store per shuffle partition, fixed when it first starts. On a
        # cluster, thousands of stores would each commit files every batch for a few dozen rows.
        with configured(
            events.sparkSession, {"spark.sql.shuffle.partitions": self._STATE_STORES}
        ):
            return super().start(events, every)

    def read(self) -> DataFrame:
        return self._report.read()

    def _writer(self, events: DataFrame) -> DataStreamWriter:
        return (
            measures.with_dates(events, self._star)
            .groupBy("year", "month")
            .agg(F.count("*").alias("record_count"), *measures.revenue_and_expense())
            .writeStream.outputMode("complete")
            .foreachBatch(lambda totals, _: self._report.replace(totals))
        )


class DailyEnrolments(StreamJob):
    """Aggregates enrolment counts and mean grade by the UTC date of ``recorded_at``.

    Counted enrolments are tracked in Parquet to avoid unbounded streaming state. Each version
    commits a batch's new enrolments together with the running totals, keeping them consistent.
    """

    _COUNTED = (
        "enrolment_id bigint, day date, discounted boolean, base_grade decimal(6,2)"
    )
    _SUMS = ("enrolment_count", "discounted_count", "grade_total", "graded_count")
    _DAYS = """day date, enrolment_count bigint, discounted_count bigint,
        grade_total decimal(25,2), graded_count bigint"""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._counted = AppendTable(
            spark, self._path("counted"), self._COUNTED, ["enrolment_id"]
        )

    def read(self) -> DataFrame:
        avg_grade = safe_divide(F.col("grade_total"), F.col("graded_count")).alias(
            "avg_base_grade"
        )
        totals = self._counted.last_note(self._DAYS)
        return totals.select("day", "enrolment_count", "discounted_count", avg_grade)

    def _writer(self, events: DataFrame) -> DataStreamWriter:
        return events.writeStream.foreachBatch(lambda batch, _: self._add(batch))

    @discarding_intermediates()
    def _add(self, batch: DataFrame) -> None:
        day = utc_date("recorded_at").alias("day")
        enrolments = batch.select("enrolment_id", day, "discounted", "base_grade")
        new_enrolments = self._counted.unseen(enrolments, "enrolment_id")
        self._counted.append(new_enrolments.distinct(), note=self._totals_with)

    def _totals_with(self, enrolments: DataFrame) -> DataFrame:
        batch_totals = enrolments.groupBy("day").agg(
            F.count("*").alias("enrolment_count"),
            F.count_if("discounted").alias("discounted_count"),
            exact_sum("base_grade").alias("grade_total"),
            F.count("base_grade").alias("graded_count"),
        )
        by_day = batch_totals.unionByName(self._counted.last_note(self._DAYS)).groupBy(
            "day"
        )
        return conform(by_day.agg(*measures.sum_columns(*self._SUMS)), self._DAYS)


class LatestReviews(StreamJob):
    """Keeps each employee's most recently recorded review, breaking ties by highest review id."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        ddl = FEEDS["staff_reviews"].ddl
        self._table = KeyedTable(spark, self._path("reviews"), ddl, ["employee_id"])

    def read(self) -> DataFrame:
        return self._table.read()

    def _writer(self, events: DataFrame) -> DataStreamWriter:
        def upsert_latest(batch: DataFrame, _: int) -> None:
            key = "employee_id"
            order_by = ("recorded_at", "review_id")
            latest_reviews = last_per_key(batch, key, order_by)
            self._table.put(
                merge.newer_rows(latest_reviews, self.read(), key, order_by)
            )

        return events.writeStream.foreachBatch(upsert_latest)


class AnomalyAlerts(StreamJob):
    """Scores and flags finance records from ``first_year`` on with a model fit to earlier years."""

    _DDL = "record_id bigint, score double, flagged boolean"

    def __init__(self, spark: SparkSession, folder: str, star: Star, first_year: int):
        super().__init__(spark, folder)
        in_scoring_period = F.col("year") >= first_year
        self._watched_days = (
            star["dim_date"].filter(in_scoring_period).select("date_key")
        )
        self._earlier_days = (
            star["dim_date"].filter(~in_scoring_period).select("date_key")
        )

    def is_trained(self) -> bool:
        """Return whether a model has been saved."""
        return bool(Versions(self.spark, self._path("model")).published())

    def train(self, history: DataFrame, seed: int) -> None:
        """Fit and save the model and its threshold. They take effect when the job next starts."""
        model = anomalies.fit_model(
            join_lookup(history, self._earlier_days, "date_key"), seed
        )
        model.save(self.spark, self._path("model"))

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._DDL).parquet(self._path("alerts"))

    def _writer(self, events: DataFrame) -> DataStreamWriter:
        model = IsolationForest.load(self.spark, self._path("model"))
        events_to_score = events.join(self._watched_days, "date_key")
        scored_events = model.transform(anomalies.with_features(events_to_score))
        alerts = scored_events.select("record_id", "score", "flagged")
        return alerts.writeStream.format("parquet").option("path", self._path("alerts"))
