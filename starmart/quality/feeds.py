"""Delivery metrics and validation outcomes for the event feeds."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import utc_date
from starmart.operators.joins import join_lookup
from starmart.operators.tables import union_with_labels
from starmart.schemas import FEEDS
from starmart.sources.staging import Staging
from starmart.warehouse.star import Star, validate_feed

ACCEPTED = "accepted"


def delivery_health(
    staging: Staging, dim_date: DataFrame, late_after_days: int = 7
) -> DataFrame:
    """Summarize deliveries, distinct events and late arrivals per feed and UTC month recorded.

    Delay is the number of days from an event's business date, if known, to its recorded date.
    """
    recorded_on = utc_date("recorded_at").alias("recorded_on")
    deliveries = {
        name: staging[name].select(
            F.col(feed.key).alias("event_id"), "date_key", recorded_on
        )
        for name, feed in FEEDS.items()
    }
    delay_days = F.datediff("recorded_on", "date")
    return (
        union_with_labels(deliveries, "feed")
        .groupBy("feed", "event_id", "date_key", "recorded_on")
        .count()
        .transform(join_lookup, dim_date.select("date_key", "date"), "date_key", "left")
        .groupBy(
            "feed",
            F.year("recorded_on").alias("year"),
            F.month("recorded_on").alias("month"),
        )
        .agg(
            F.sum("count").alias("deliveries"),
            F.count("*").alias("events"),
            F.count_if(delay_days > late_after_days).alias("late_events"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )


def outcomes(staging: Staging, star: Star, as_of: date) -> DataFrame:
    """Return control totals per feed and ``outcome`` (``accepted`` or the rejection reason).

    A feed's deliveries sum to its row count, and its accepted events match its fact table's rows.
    """
    outcome = F.coalesce("reason", F.lit(ACCEPTED)).alias("outcome")
    totals = {
        name: validate_feed(name, staging[name], star, as_of)
        .groupBy(outcome)
        .agg(
            F.count("*").alias("deliveries"), F.count_distinct(feed.key).alias("events")
        )
        for name, feed in FEEDS.items()
    }
    return union_with_labels(totals, "feed")
