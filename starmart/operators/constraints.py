"""Key and domain constraints as queries that return the violations.

Parquet enforces no constraints, so jobs run these before they publish a table.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from functools import cache, reduce
from itertools import chain
from operator import or_
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.aggregates import count_distinct_in_bucket, id_bitmap_bucket
from starmart.functions.parsing import parse_decimal
from starmart.functions.values import all_not_null
from starmart.operators.tables import union_with_labels, union_all
from starmart.schemas import Table


class TableProvider(Protocol):
    """An object that looks up a DataFrame by table name."""

    def __getitem__(self, name: str) -> DataFrame: ...


class ConstraintError(ValueError):
    """A table violates a constraint and was not published."""


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``ConstraintError`` with a few example rows if there are any violations."""
    # Sorting makes this a single pass. A plain ``take`` that finds nothing launches successive
    # jobs over more and more partitions.
    examples = violations.orderBy(*violations.columns).take(5)
    if examples:
        raise ConstraintError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def primary_key_violations(
    data: TableProvider, tables: Mapping[str, Table]
) -> DataFrame:
    """Return one row per table and null or duplicate key value, with its ``row_count``."""
    return (
        _stack_primary_keys(data, tables)
        .groupBy("table_name", "key_value")
        .agg(F.count("*").alias("row_count"))
        .filter((F.col("row_count") > 1) | F.col("key_value").isNull())
    )


def require_primary_keys(data: TableProvider, tables: Mapping[str, Table]) -> None:
    """Raise ``ConstraintError`` if an integer primary key is null or duplicated.

    Counting keys per bitmap bucket is much cheaper than listing violations, so it runs first.
    """
    invalid_buckets = (
        _stack_primary_keys(data, tables)
        .groupBy("table_name", id_bitmap_bucket("key_value"))
        .agg((F.count("*") > count_distinct_in_bucket("key_value")).alias("unsound"))
        .filter("unsound")
    )
    if invalid_buckets.count():
        require_no_violations(
            primary_key_violations(data, tables), "primary keys are null or repeated"
        )


def require_foreign_keys(data: TableProvider, tables: Mapping[str, Table]) -> None:
    """Raise ``ConstraintError`` if a foreign key value is missing from its parent table."""
    violations = foreign_key_violations(data, tables, expect_none=True)
    require_no_violations(violations, "foreign keys do not resolve")


def _stack_primary_keys(data: TableProvider, tables: Mapping[str, Table]) -> DataFrame:
    return union_with_labels(
        {
            name: data[name].select(table.key).toDF("key_value")
            for name, table in tables.items()
        }
    )


def foreign_key_violations(
    data: TableProvider, tables: Mapping[str, Table], expect_none: bool = False
) -> DataFrame:
    """Return one row per table, column and orphaned foreign key value. Nulls are allowed.

    Each column is reduced to its distinct values before any shuffle, so hot keys cause no skew.
    With ``expect_none``, one scan per table first finds the columns that have no orphans, and
    only the remaining columns are read again to list their violations.
    """
    read_table = cache(data.__getitem__)
    valid_keys = _valid_foreign_keys(read_table, tables) if expect_none else set()

    def find_orphans(table: str, column: str, parent: str) -> DataFrame:
        parent_keys = (
            read_table(parent)
            .select(F.col(tables[parent].key).alias("missing_value"))
            .distinct()
        )
        orphans = (
            read_table(table)
            .filter(all_not_null(column))
            .groupBy(F.col(column).alias("missing_value"))
            .agg(F.count("*").alias("row_count"))
            .join(parent_keys, "missing_value", "left_anti")
            .select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                "*",
            )
        )
        return orphans.limit(0) if (table, column) in valid_keys else orphans

    return union_all(find_orphans(*fk) for fk in _list_foreign_keys(tables))


def _list_foreign_keys(tables: Mapping[str, Table]) -> list[tuple[str, str, str]]:
    """List every foreign key as a (table, column, parent table) tuple."""
    return [
        (name, *fk) for name, table in tables.items() for fk in table.parents.items()
    ]


def _valid_foreign_keys(
    read_table: Callable[[str], DataFrame], tables: Mapping[str, Table]
) -> set[tuple[str, str]]:
    """Return (table, column) for each ``bigint`` foreign key whose parent has all referenced ids.

    Per parent and bitmap bucket, adding the referenced ids to the parent's own must not increase
    the distinct count. This takes one aggregation and no join.
    """
    foreign_keys = [
        (name, column, parent)
        for name, column, parent in _list_foreign_keys(tables)
        if (column, "bigint") in read_table(name).dtypes
        and (tables[parent].key, "bigint") in read_table(parent).dtypes
    ]
    if not foreign_keys:
        return set()
    parents = sorted({parent for *_, parent in foreign_keys})

    # Per table: (parent index, id, defined id). The defined id is null for foreign key columns.
    exprs_by_table = defaultdict(list)
    for name, column, parent in foreign_keys:
        exprs_by_table[name].append(
            (F.lit(parents.index(parent)), column, F.lit(None).cast("bigint"))
        )
    for index, parent in enumerate(parents):
        exprs_by_table[parent].append(
            (F.lit(index), tables[parent].key, tables[parent].key)
        )
    ids = union_all(
        read_table(name).select(
            F.stack(F.lit(len(exprs)), *chain(*exprs)).alias("parent", "id", "defined")
        )
        for name, exprs in exprs_by_table.items()
    )
    invalid_buckets = (
        ids.groupBy("parent", id_bitmap_bucket("id"))
        .agg(
            (
                count_distinct_in_bucket("id") > count_distinct_in_bucket("defined")
            ).alias("unsound")
        )
        .filter("unsound")
    )
    incomplete_parents = {
        parents[row.parent]
        for row in invalid_buckets.select("parent").distinct().collect()
    }
    return {
        (name, column)
        for name, column, parent in foreign_keys
        if parent not in incomplete_parents
    }


def domain_violations(df: DataFrame, target: Table, id_col: str) -> DataFrame:
    """Return one row per value that would not fit the column of the same name in ``target``.

    ``rule`` is ``length`` for too many characters, ``enum`` for a value outside the allowed
    set, and ``number`` for a string that is non-numeric or overflows. Nulls are allowed.
    """
    checks = list(_domain_checks(dict(df.dtypes), target))
    any_violated = reduce(or_, (violated for *_, violated in checks), F.lit(False))
    check_results = F.array(
        *(
            F.struct(F.lit(column), F.when(violated, rule))
            for column, rule, violated in checks
        )
    ).cast("array<struct<column_name: string, rule: string>>")
    exploded = df.filter(any_violated).select(
        F.col(id_col).alias("row_id"), F.inline(check_results)
    )
    return exploded.filter(all_not_null("rule"))


def _domain_checks(
    source_types: dict[str, str], target: Table
) -> Iterable[tuple[str, str, Column]]:
    limits = target.length_limits
    for column, dtype in target.types.items():
        if column not in source_types:
            continue
        value = F.col(column)
        if column in limits:
            # Byte length is O(1), so check it first and count characters only for long values.
            limit = limits[column]
            yield column, "length", (F.octet_length(value) > limit) & (
                F.length(value) > limit
            )
        elif column in target.allowed_values:
            yield column, "enum", ~value.isin(*target.allowed_values[column])
        elif dtype.startswith("decimal") and source_types[column] == "string":
            yield column, "number", value.isNotNull() & parse_decimal(
                value, dtype
            ).isNull()
