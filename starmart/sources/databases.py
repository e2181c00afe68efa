"""SQL databases as sources and targets. Connections and credentials come from the caller."""

import re
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from starmart.schemas import Table
from starmart.session import create_local_df
from starmart.sources.staging import Staging

_IDENTIFIER = re.compile(r"[A-Za-z_]\w*", re.ASCII)


class Source(Protocol):
    """A data source that tables can be extracted from."""

    def exists(self, name: str) -> bool:
        """Return whether a table with this exact name exists."""

    def count(self, name: str) -> int:
        """Return the table's row count."""

    def read(self, name: str) -> DataFrame:
        """Read the full table."""


class Target(Source, Protocol):
    """A database that tables can be loaded into."""

    def drop(self, name: str) -> None:
        """Drop the table if it exists."""

    def create(self, table: Table) -> None:
        """Create an empty table with the declared schema."""

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to the table, matching columns by name."""


@dataclass(frozen=True)
class StagedSource:
    """An adapter that exposes staged files as a ``Source``."""

    staging: Staging

    def exists(self, name: str) -> bool:
        return name in self.staging

    def count(self, name: str) -> int:
        return self.read(name).count()

    def read(self, name: str) -> DataFrame:
        return self.staging[name]


@dataclass(frozen=True)
class JdbcDatabase:
    """A database accessed over JDBC.

    ``options`` are Spark's JDBC options, such as ``user`` and ``password``. Reads and writes
    use up to ``connections`` tasks. Reads are partitioned on the table's entry in
    ``split_columns``, falling back to its first ``int`` or ``bigint`` column.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    split_columns: Mapping[str, str] = field(default_factory=dict)

    def exists(self, name: str) -> bool:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            if metadata.storesUpperCaseIdentifiers():
                name = name.upper()
            elif metadata.storesLowerCaseIdentifiers():
                name = name.lower()
            matches = metadata.getTables(
                connection.getCatalog(), connection.getSchema(), name, None
            )
            with closing(matches):
                while matches.next():
                    if matches.getString("TABLE_NAME") == name:
                        return True
            return False

    def count(self, name: str) -> int:
        """Return the row count, pushing the aggregation down to the database."""
        return int(self._first_row(f"SELECT COUNT(*) AS n FROM {_identifier(name)}")[0])

    def read(self, name: str) -> DataFrame:
        reader = self._reader().option("dbtable", _identifier(name))
        unpartitioned_df = reader.load()
        integer_columns = (
            column
            for column, dtype in unpartitioned_df.dtypes
            if dtype in ("int", "bigint")
        )
        column = self.split_columns.get(name) or next(integer_columns, None)
        if column is None:
            return unpartitioned_df
        quoted = self._quoted(column)
        lower_bound, upper_bound = self._first_row(
            f"SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {name}"
        )
        if lower_bound is None:
            return unpartitioned_df
        return reader.options(
            partitionColumn=column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self.connections,
        ).load()

    def drop(self, name: str) -> None:
        if self.exists(name):
            self._execute(f"DROP TABLE {_identifier(name)}")

    def create(self, table: Table) -> None:
        """Create the table with its primary and foreign keys.

        Spark maps column types to the SQL dialect; string columns are unbounded.
        """
        name = _identifier(table.name)
        ddl = table.ddl.replace(
            f"`{table.key}` bigint", f"`{table.key}` bigint not null"
        )
        self._write(name, create_local_df(self.spark, [], ddl), "errorifexists")
        self._execute(f"ALTER TABLE {name} ADD PRIMARY KEY ({self._quoted(table.key)})")
        for column, parent in table.parents.items():
            key = self._quoted(column)
            constraint = f"FOREIGN KEY ({key}) REFERENCES {_identifier(parent)} ({key})"
            self._execute(f"ALTER TABLE {name} ADD {constraint}")

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` in one transaction per task. The primary key rejects duplicate writes."""
        self._write(_identifier(name), df, "append")

    def _reader(self) -> DataFrameReader:
        options = {"fetchsize": "10000", **self.options}
        return self.spark.read.format("jdbc").options(url=self.url, **options)

    def _first_row(self, query: str):
        return self._reader().option("query", query).load().collect()[0]

    def _write(self, name: str, df: DataFrame, mode: str) -> None:
        options = {
            "numPartitions": str(self.connections),
            "batchsize": "10000",
            **self.options,
        }
        df.write.jdbc(self.url, name, mode, options)

    def _quoted(self, column: str) -> str:
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(column)

    def _execute(self, sql: str) -> None:
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            statement.executeUpdate(sql)

    @contextmanager
    def _connection(self) -> Iterator:
        """Open a raw JDBC connection for metadata lookups and DDL, which Spark cannot run."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for option, value in self.options.items():
            properties.setProperty(option, str(value))
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection


class CatalogDatabase:
    """A database in the Spark session catalog, created at ``location`` if it does not exist.

    Tables are stored as typed Parquet and do not support key constraints.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark, self.name = spark, _identifier(name)
        location_clause = ""
        if location:
            location_clause = " LOCATION '{}'".format(
                re.sub(r"(['\\])", r"\\\1", location)
            )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.name}{location_clause}")

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(name))

    def count(self, name: str) -> int:
        return self.read(name).count()

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self._qualified(name))

    def drop(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(name)}")

    def create(self, table: Table) -> None:
        self.spark.sql(
            f"CREATE TABLE {self._qualified(table.name)} ({table.ddl}) USING parquet"
        )

    def append(self, name: str, df: DataFrame) -> None:
        df.write.saveAsTable(self._qualified(name), format="parquet", mode="append")

    def _qualified(self, name: str) -> str:
        return f"{self.name}.{_identifier(name)}"


def _identifier(name: str) -> str:
    """Validate that ``name`` is a simple identifier, since it is interpolated into SQL."""
    if not _IDENTIFIER.fullmatch(name):
        raise ValueError(f"not a plain SQL name: {name!r}")
    return name
