"""Read and write UTF-8 CSV files with headers, preserving values on a round trip.

Quotes are escaped by doubling, and both null and the empty string are written as an empty field.
In multiline mode, Spark reads each file in a single task, so parallelism depends on having many
files, as the outputs written here do.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.parsing import parse_as
from starmart.operators.numbering import number_in_file_order
from starmart.schemas import require_columns
from starmart.sources import files

MAX_ROWS_PER_FILE = 1_000_000

# The default ``maxColumns`` limit of Spark's CSV reader.
MAX_COLUMNS = 20_480

_DIALECT = {"header": True, "encoding": "UTF-8", "quote": '"', "escape": '"'}
_READ_OPTIONS = {
    **_DIALECT,
    "enforceSchema": False,
    # Defaults to the NUL character, which would then be stripped from values.
    "charToEscapeQuoteEscaping": '"',
}
_WRITE_OPTIONS = {
    **_DIALECT,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
    "maxRecordsPerFile": MAX_ROWS_PER_FILE,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}


def write_csv(rows: DataFrame, path: str, keep_complete: bool = False) -> bool:
    """Overwrite ``path`` with a directory of CSV files, and return whether it was written.

    The directory is published only once complete, so a failure leaves existing output intact.
    With ``keep_complete``, the write is skipped if the existing output has a ``_SUCCESS``
    marker; partial output is still overwritten.
    """
    if keep_complete and files.exists(
        rows.sparkSession, files.join_path(path, "_SUCCESS")
    ):
        return False
    with files.replacing(rows.sparkSession, path) as temp_path:
        rows.write.options(**_WRITE_OPTIONS).csv(temp_path)
    return True


def read_csv_text(
    spark: SparkSession, path: str, line_breaks: bool = True
) -> DataFrame:
    """Read all columns as strings, taking column names from the header.

    Supports LF and CRLF. Headers or line endings that differ between files cause an error.
    Set ``line_breaks=False`` if no value spans lines, so Spark can split large files across tasks.
    """
    # Set lineSep explicitly: auto-detection would also normalize line breaks inside values.
    reader = spark.read.options(**_READ_OPTIONS, multiLine=line_breaks)
    raw_df = reader.csv(path, lineSep="\n")
    ends_in_crlf = any("\r" in name for name in raw_df.columns[-1:])
    return reader.csv(path, lineSep="\r\n") if ends_in_crlf else raw_df


def read_csv_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read ``write_csv`` output into a ``cells`` column mapping exact headers to string values.

    Supports headers that are unusable as column names: empty, or differing only in case.
    """

    def read(**options: object) -> DataFrame:
        dialect = {
            **_READ_OPTIONS,
            "enforceSchema": True,
            "multiLine": True,
            "lineSep": "\n",
        }
        return spark.read.options(**dialect).csv(path, **options)

    headers = [header or "" for header in read(header=False).first()]
    df = read(schema=", ".join(f"cell_{index} string" for index in range(len(headers))))
    return df.select(
        F.map_from_arrays(F.lit(headers), F.array(*df.columns)).alias("cells")
    )


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str],
    order_column: str | None = None,
    other_names: Mapping[str, str] | None = None,
    line_breaks: bool = True,
    required: Sequence[str] = (),
) -> DataFrame:
    """Read and parse the columns in ``types``, matching headers case-insensitively.

    Invalid values and missing columns become null, but a missing ``required`` column raises
    ``MissingColumnError``. ``other_names`` maps column names to header aliases. If
    ``order_column`` is absent from the files, it is generated as a 1-based row number ordered
    by file name and position in the file.
    """
    raw_df = read_csv_text(spark, path, line_breaks)
    headers = {header.strip("\ufeff ").lower(): header for header in raw_df.columns}
    require_columns(headers, required, path)

    def resolve_column(name: str) -> Column:
        for candidate in (name.lower(), (other_names or {}).get(name)):
            if candidate in headers:
                return F.col(f"`{headers[candidate]}`")
        return F.lit(None).cast("string")

    typed_columns = [
        parse_as(resolve_column(name), dtype).alias(name)
        for name, dtype in types.items()
    ]
    if order_column is None or order_column in headers:
        return raw_df.select(*typed_columns)
    return number_in_file_order(raw_df, typed_columns, order_column)
