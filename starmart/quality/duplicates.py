"""Detect duplicate records and conflicting values for the same key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import join_lookup
from starmart.scratch import keeps_only_result, materialize

# Academic records that match on all of these columns are duplicates.
RESULT_COLUMNS = (
    "date_key",
    "student_id",
    "course_id",
    "employee_id",
    "grade",
    "attendance_percent",
    "fee_paid",
)


@keeps_only_result
def conflicting_columns(df: DataFrame, key: str) -> DataFrame:
    """Return the columns with conflicting values for each key. Null counts as a distinct value.

    Only rows with duplicate keys are unpivoted. Those keys are materialized first, so Spark
    knows their size before it decides whether to shuffle the wide rows.
    """
    duplicate_keys = materialize(
        df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    )
    column_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            _to_lossless_string(name, dtype).alias("value"),
        )
        for name, dtype in df.dtypes
        if name != key
    ]
    return (
        join_lookup(df, duplicate_keys, key, "left_semi")
        .select(key, F.inline(F.array(*column_structs)))
        .groupBy(key, "column_name", "value")
        .count()
        .groupBy(key, "column_name")
        .agg(F.count("*").alias("distinct_values"), F.sum("count").alias("row_count"))
        .filter(F.col("distinct_values") > 1)
    )


def _to_lossless_string(name: str, dtype: str) -> Column:
    """Cast to string, keeping distinct values distinct, even timestamps that share a local time."""
    return (F.unix_micros(name) if dtype == "timestamp" else F.col(name)).cast("string")


def find_duplicate_results(records: DataFrame) -> DataFrame:
    """Return one row per academic result duplicated across record ids. Matching is null-safe."""
    return (
        records.groupBy(*RESULT_COLUMNS)
        .agg(
            F.min("record_id").alias("first_record_id"),
            F.max("record_id").alias("last_record_id"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .select(
            "first_record_id", "last_record_id", "copies", "student_id", "course_id"
        )
    )


def find_duplicate_vendors(vendors: DataFrame) -> DataFrame:
    """Return vendors whose names match, ignoring case, whitespace and punctuation.

    Each vendor is mapped to the lowest id in its group, which avoids listing every matching pair.
    """
    normalized_name = F.regexp_replace(
        F.lower("vendor_name"), r"[^\p{L}\p{M}\p{N}]+", ""
    )
    normalized_df = vendors.withColumn("bare_name", normalized_name)
    duplicate_groups = (
        normalized_df.groupBy("bare_name")
        .agg(
            F.min("vendor_id").alias("first_vendor_id"),
            F.count("*").alias("vendor_count"),
        )
        .filter((F.col("vendor_count") > 1) & (F.col("bare_name") != ""))
    )
    return join_lookup(normalized_df, duplicate_groups, "bare_name").select(
        "vendor_id", "vendor_name", "first_vendor_id", "vendor_count"
    )
