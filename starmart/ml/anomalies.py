"""Detect finance records whose amount is anomalous for their transaction type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.aggregates import exact_mean, percentage
from starmart.functions.values import all_not_null
from starmart.ml.isolation_forest import IsolationForest
from starmart.reports import measures
from starmart.warehouse.star import Star

FEATURES = ("amount", "is_revenue")

# The anomaly score of a point with an average path length.
_NEUTRAL_SCORE = 0.5


def with_features(df: DataFrame) -> DataFrame:
    """Filter to revenues and expenses that have an amount, and add the ``is_revenue`` feature."""
    transactions_df = df.filter(measures.is_transaction_with_amount())
    return transactions_df.withColumn("is_revenue", measures.is_revenue())


def fit_model(df: DataFrame, seed: int) -> IsolationForest:
    """Fit an isolation forest that flags the most anomalous 5% of transactions with an amount.

    Amounts above ten times the 99th percentile are always flagged.
    """
    features_df = with_features(df)
    return IsolationForest.fit(
        features_df, "record_id", FEATURES, seed, watched=["amount"]
    )


def score_transactions(star: Star, seed: int) -> DataFrame:
    """Add ``score`` and ``flagged`` to transactions that have an amount and a department name."""
    joined_df = measures.with_departments(star["fact_finance"], star)
    records_df = joined_df.filter(all_not_null("department_name"))
    return fit_model(records_df, seed).transform(with_features(records_df))


def get_flagged_records(scored_df: DataFrame) -> DataFrame:
    """Return the records flagged as anomalies."""
    flagged_df = scored_df.filter("flagged")
    return flagged_df.select(
        "record_id", "department_name", "amount", "transaction_type"
    )


def labelled_scores(scored_df: DataFrame) -> DataFrame:
    """Return each record's score and ``anomaly`` label: -1 if flagged, otherwise 1."""
    return scored_df.select(
        "record_id",
        F.coalesce("score", F.lit(_NEUTRAL_SCORE)).alias("score"),
        F.when(F.col("flagged"), -1).otherwise(1).alias("anomaly"),
    )


def summarize_anomalies(scored_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the count, rate, and mean and maximum amount of anomalies, overall or per group."""
    flagged_amount = F.when(F.col("flagged"), F.col("amount"))
    return scored_df.groupBy(*group_cols).agg(
        F.count("*").alias("total_transactions"),
        F.count_if("flagged").alias("anomaly_count"),
        percentage(F.count_if("flagged"), F.count("*")).alias("anomaly_percent"),
        exact_mean(flagged_amount).alias("avg_anomaly_amount"),
        F.max(flagged_amount).alias("max_anomaly_amount"),
    )
