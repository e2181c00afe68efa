"""Table-level DataFrame helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Column holding the zero-based version index in a union of table versions.
VERSION = "_version"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_labels(
    tables: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union tables, prepending a column with each table's name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def union_versions(versions: Sequence[DataFrame]) -> DataFrame:
    """Union versions of a table into one query, so Spark runs shared shuffles only once."""
    return (
        union_with_labels(dict(enumerate(versions)), VERSION)
        if versions[1:]
        else versions[0]
    )


def split_versions(df: DataFrame, num_versions: int) -> list[DataFrame]:
    """Split the output of ``union_versions`` into one DataFrame per version."""
    return (
        [df.filter(F.col(VERSION) == n) for n in range(num_versions)]
        if num_versions > 1
        else [df]
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for all tables, even empty ones, in one query."""
    row_count = F.count("*").alias("row_count")
    return union_with_labels({name: df.agg(row_count) for name, df in tables.items()})


def condition_or_all_rows(df: DataFrame, condition: Column) -> Column:
    """Return ``condition`` with null treated as false, or true for all rows if none matches."""
    is_match = condition.eqNullSafe(True)
    return is_match | df.agg(F.count_if(is_match) == 0).scalar()
