"""Read job inputs from the staging folder."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import (
    DIMENSIONS,
    INPUTS,
    REQUIRED_COLUMNS,
    SOURCE_OF,
    require_columns,
)
from starmart.session import create_local_df
from starmart.sources import files
from starmart.sources.csv_files import read_csv

# A master data export may use the table name and column names of its dimension.
_EXPORT_NAMES = {SOURCE_OF[name]: name for name in DIMENSIONS}
_EXPORT_COLUMNS = {"calendar_date": "date", "week_no": "week"}


@dataclass(frozen=True)
class Staging:
    """Staged inputs, accessed by name and always read with their declared schema.

    An input resolves to ``<name>.parquet`` in the folder, then ``<name>.csv``, then an export such
    as ``dim_student.csv``; each may be a file or a folder of files. ``locations`` overrides the
    paths of individual inputs, and inputs listed in ``empty`` are always read as empty. Disable
    ``csv_line_breaks`` to let Spark split large CSV files across tasks.
    """

    spark: SparkSession
    folder: str
    locations: Mapping[str, str] = field(default_factory=dict)
    csv_line_breaks: bool = True
    empty: Collection[str] = ()

    def __getitem__(self, name: str) -> DataFrame:
        table, path = INPUTS[name], self.path_of(name)
        if name in self.empty:
            return create_local_df(self.spark, [], table.ddl)
        if path.endswith(".csv"):
            return read_csv(
                self.spark,
                path,
                table.types,
                order_column="src_seq" if "src_seq" in table.types else None,
                other_names=_EXPORT_COLUMNS,
                line_breaks=self.csv_line_breaks,
                required=REQUIRED_COLUMNS[name],
            )
        return self.spark.read.schema(table.ddl).parquet(path)

    def __contains__(self, name: str) -> bool:
        return files.exists(self.spark, self.path_of(name))

    def check_columns(self, name: str) -> None:
        """Raise ``MissingColumnError`` if a non-empty Parquet input lacks a required column.

        CSV inputs get the same check on read.
        """
        path = self.path_of(name)
        if not path.endswith(".csv") and not self[name].isEmpty():
            require_columns(
                self.spark.read.parquet(path).columns, REQUIRED_COLUMNS[name], path
            )

    def path_of(self, name: str) -> str:
        """Resolve an input's path, falling back to the first candidate if none exists."""
        if name in self.locations:
            return self.locations[name].rstrip("/")
        file_names = (
            f"{name}.parquet",
            f"{name}.csv",
            f"{_EXPORT_NAMES.get(name, name)}.csv",
        )
        paths = [files.join_path(self.folder, file_name) for file_name in file_names]
        return next(
            (path for path in paths if files.exists(self.spark, path)), paths[0]
        )

    def with_locations(self, locations: Mapping[str, str]) -> "Staging":
        """Return a copy with the given input paths overridden."""
        return replace(self, locations={**self.locations, **locations})

    def stream(self, name: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Read a Parquet input as a stream of its existing and newly arriving files."""
        reader = self.spark.readStream.schema(INPUTS[name].ddl)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        # The streaming source needs a folder or a glob. This glob matches a file or a folder.
        folder, _, basename = files.escape_glob(self.path_of(name)).rpartition("/")
        return reader.parquet(f"{folder or '.'}/{{{basename}}}")
