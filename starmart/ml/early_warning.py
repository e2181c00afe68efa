"""Predict failure risk from features known before grading: attendance and prior results."""

from datetime import UTC, date, datetime, time

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.aggregates import exact_sum, safe_divide
from starmart.functions.values import all_not_null
from starmart.ml.features import repartition_deterministically
from starmart.operators import skew, windows
from starmart.operators.joins import join_lookup
from starmart.reports import measures
from starmart.scratch import keeps_only_result, materialize, store_with_metrics
from starmart.warehouse.star import Star

FEATURES = ("attendance_percent", "prior_avg_grade")

_POINTS_PER_TASK = 5_000


@keeps_only_result
def failure_risks(star: Star, score_from: date) -> DataFrame:
    """Train on results loaded before ``score_from`` (UTC) and predict ``risk`` for the rest."""
    required_cols = ["student_id", "grade", "attendance_percent", "created_ts"]
    valid_df = (
        star["fact_academics"]
        .filter(all_not_null(*required_cols))
        .select("record_id", *required_cols)
    )
    cutoff_ts = F.lit(datetime.combine(score_from, time(), UTC))
    results_df = materialize(
        with_prior_grades(valid_df)
        .withColumn("failed", (~measures.passed()).cast("int"))
        .withColumn("is_earlier", F.col("created_ts") < cutoff_ts)
        .drop("grade", "created_ts")
    )
    is_earlier = F.col("is_earlier")
    risk = fit_risk_model(results_df.filter(is_earlier))
    return results_df.filter(~is_earlier).select(
        "record_id", "student_id", "prior_avg_grade", "failed", risk.alias("risk")
    )


def with_prior_grades(results_df: DataFrame) -> DataFrame:
    """Add ``prior_avg_grade``: the mean of the student's grades loaded strictly earlier."""
    window = windows.SkewAwareWindow(results_df, ["student_id"], ["created_ts"])

    def transform_regular_keys(df: DataFrame) -> DataFrame:
        student_window = Window.partitionBy("student_id").orderBy(
            F.unix_micros("created_ts")
        )
        prior_window = student_window.rangeBetween(Window.unboundedPreceding, -1)
        prior_avg = safe_divide(
            exact_sum("grade").over(prior_window), F.count("*").over(prior_window)
        )
        return df.withColumn("prior_avg_grade", prior_avg)

    def transform_hot_keys(df: DataFrame) -> DataFrame:
        join_keys = ["student_id", "created_ts"]
        totals_df = window.look_back(
            df.groupBy(*join_keys).agg(*measures.grade_sums()),
            earlier_total=windows.total(F.col("grade_total")),
            earlier_count=windows.total(F.col("graded_count")),
        )
        prior_avg = safe_divide(F.col("earlier_total"), F.col("earlier_count"))
        return join_lookup(
            df,
            totals_df.select(*join_keys, prior_avg.alias("prior_avg_grade")),
            join_keys,
        )

    return skew.transform_by_group_size(
        results_df, window.is_hot, transform_regular_keys, transform_hot_keys
    )


def fit_risk_model(train_df: DataFrame) -> Column:
    """Fit a logistic regression on ``failed`` and return the probability as a column expression.

    Only exact duplicates are aggregated into one weighted point.
    """
    points_df, metrics = store_with_metrics(
        materialize,
        train_df.groupBy(*FEATURES, "failed").agg(F.count("*").alias("weight")),
        points=F.count("*"),
        base_rate=F.sum(F.col("failed") * F.col("weight")) / F.sum("weight"),
    )
    base_rate = metrics["base_rate"]
    if base_rate in (None, 0, 1):
        return F.lit(0.5 if base_rate is None else base_rate)

    attendance, prior_avg = (F.col(name).cast("double") for name in FEATURES)
    features = [attendance, F.zeroifnull(prior_avg), prior_avg.isNull().cast("double")]
    partitioned_df = repartition_deterministically(
        points_df, metrics["points"] / _POINTS_PER_TASK
    )
    # Light regularisation keeps the coefficients finite when the classes are perfectly separable.
    regression = LogisticRegression(
        labelCol="failed", weightCol="weight", regParam=1e-6
    )
    model = regression.fit(
        partitioned_df.withColumn("features", array_to_vector(F.array(*features)))
    )
    # Partial sums are merged in nondeterministic order, so round off the floating-point noise.
    intercept, *coefficients = (
        float(f"{value:.8g}") for value in (model.intercept, *model.coefficients)
    )
    terms = (
        feature * coefficient for feature, coefficient in zip(features, coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(intercept))))


def calibration(risks_df: DataFrame, num_bands: int = 10) -> DataFrame:
    """Compare predicted risk with the failure rate per equal-width risk band, numbered from 1."""
    band = F.least(F.floor(F.col("risk") * num_bands) + 1, F.lit(num_bands)).cast("int")
    return risks_df.groupBy(band.alias("band")).agg(
        F.count("*").alias("record_count"),
        F.avg("risk").alias("avg_risk"),
        F.avg("failed").alias("failure_rate"),
    )
