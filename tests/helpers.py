"""Test helpers for collecting results, inspecting query plans and injecting failures."""

from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import create_local_df


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    collected = map(tuple, df.select(*columns or ["*"]).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def collect_as_dict(df: DataFrame, key: str, value: str) -> dict:
    """Collect two columns into a dict, asserting that the keys are unique."""
    pairs = df.select(key, value).collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def evaluate_expression(
    spark: SparkSession, expression: Column, values: list, dtype: str = "string"
) -> list:
    """Evaluate an expression over the ``value`` column and return the results in input order."""
    df = create_local_df(spark, enumerate(values), f"place int, value {dtype}")
    return [result for _, result in sorted(df.select("place", expression).collect())]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def with_failing_column(df: DataFrame, column: str) -> DataFrame:
    """Replace a column with an expression that fails the job when evaluated."""
    error_expr = F.raise_error(
        F.concat(F.lit("stopped at "), F.col(column).cast("string"))
    )
    return df.withColumn(column, error_expr.cast(df.schema[column].dataType))
