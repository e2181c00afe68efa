"""Read document collections into DataFrames.

A collection becomes one row per document: ``doc_id`` (the document store's id), the declared
fields, and ``extra_fields``, a JSON object containing any undeclared fields.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.parsing import parse_as
from starmart.operators.numbering import number_in_file_order, number_rows
from starmart.schemas import Table

STORE_ID = "_id"

# Extended JSON type wrappers for ids and numbers, as in {"$numberLong": "7"}.
_TYPE_TAGS = ("$oid", "$numberInt", "$numberLong", "$numberDouble", "$numberDecimal")

# Matches the start of a JSON string value that could be mistaken for an array or an object.
_BRACKET_LIKE_STRING = r'(:\s*")(?=[\[{\\])'
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-blank lines of a JSON Lines export into a ``value`` string column."""
    return spark.read.text(path).filter(F.col("value").rlike(r"\S"))


def load_collection(
    spark: SparkSession, connector: str, options: Mapping[str, str]
) -> DataFrame:
    """Load a collection using the given Spark data source and options."""
    return spark.read.format(connector).options(**options).load()


def as_json_lines(collection: DataFrame) -> DataFrame:
    """Serialize each document to a JSON ``value`` column, matching ``read_json_lines``."""
    return collection.select(F.to_json(F.struct("*")).alias("value"))


def parse_json_object(text: Column, value_type: str) -> Column:
    """Parse text into a map of ``value_type``, or null unless it is exactly one JSON object.

    Spark's parser ignores trailing content. To detect it, the text is wrapped in an array with a
    sentinel that it cannot contain (its own MD5 hash), which must parse as the second element.
    """
    sentinel = F.md5(text)
    json_array = F.concat(F.lit("["), text, F.lit(',{"'), sentinel, F.lit('":0}]'))
    objects = F.from_json(json_array, f"array<map<string,{value_type}>>", _STRICT_JSON)
    return F.when(F.map_contains_key(F.get(objects, 1), sentinel), F.get(objects, 0))


def read_json_export(
    spark: SparkSession, path: str, fields: Mapping[str, str]
) -> DataFrame:
    """Read a JSON Lines export, numbering the documents in file order as ``src_seq``.

    ``fields`` maps field names to data types. Missing or mistyped values become null, and nested
    values in string fields are returned as JSON. A line that is not a valid document fails the
    job to avoid silent data loss.
    """
    lines = read_json_lines(spark, path)
    return _parse(number_in_file_order(lines, [F.col("value")], "src_seq"), fields)


def from_collection(collection: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Parse a collection loaded by a Spark connector in the same way as ``read_json_export``.

    Collections are unordered, so documents are numbered in ``_id`` order.
    """
    documents = collection.select(STORE_ID, F.to_json(F.struct("*")).alias("value"))
    return _parse(number_rows(documents, [STORE_ID], "src_seq").rows, fields)


def _parse(numbered_df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    def extract_field(name: str, data_type: str) -> Column:
        field = F.col("document")[name]
        unwrapped = (
            F.try_variant_get(field, f'$["{tag}"]', "variant") for tag in _TYPE_TAGS
        )
        variant = F.coalesce(*unwrapped, field)
        if data_type.startswith("decimal"):
            return variant.try_cast(data_type)
        return parse_as(variant.cast("string"), data_type)

    document = F.from_json(
        "value", "map<string,variant>", {**_STRICT_JSON, "mode": "FAILFAST"}
    )
    undeclared = F.map_filter("document", lambda name, _: ~name.isin(STORE_ID, *fields))
    return numbered_df.select("src_seq", document.alias("document")).select(
        "src_seq",
        extract_field(STORE_ID, "string").alias("doc_id"),
        *(
            extract_field(name, data_type).alias(name)
            for name, data_type in fields.items()
        ),
        F.nullif(F.to_json(undeclared), F.lit("{}")).alias("extra_fields"),
    )


def extract_top_level_fields(lines: DataFrame) -> DataFrame:
    """Extract each document's top-level fields, except ``_id``, into a ``fields`` string map.

    Strings are unchanged and other values are serialized as JSON. Duplicate keys keep their last
    value. A line that is not a valid document fails the job to avoid silent data loss.
    """
    error_message = F.concat(
        F.lit("not a JSON document: "), F.substring("value", 1, 200)
    )
    members = F.coalesce(
        parse_json_object(F.col("value"), "variant"), F.raise_error(error_message)
    )
    reversed_entries = F.col("latest_first")
    names = F.array_except(reversed_entries["key"], F.array(F.lit(STORE_ID)))

    def get_last_value(name: Column) -> Column:
        position = F.array_position(reversed_entries["key"], name).cast("int")
        return F.element_at(reversed_entries, position)["value"].cast("string")

    return lines.select(F.reverse(F.map_entries(members)).alias("latest_first")).select(
        F.map_from_arrays(names, F.transform(names, get_last_value)).alias("fields")
    )


def declared_fields(table: Table) -> dict[str, str]:
    """Return a collection's declared field names and types, excluding reader-added columns."""
    added_columns = ("src_seq", "doc_id", "extra_fields")
    return {
        name: data_type
        for name, data_type in table.types.items()
        if name not in added_columns
    }


def undeclared_fields(documents: DataFrame) -> DataFrame:
    """Explode ``extra_fields`` into one row per document and top-level field name.

    ``nested`` is true if the value is an object or an array. Text that is not a JSON object
    produces no rows.
    """
    # Values are parsed as strings, so prefix a space to string values that would look nested.
    text = F.regexp_replace("extra_fields", _BRACKET_LIKE_STRING, "$1 ")
    entries = F.map_entries(parse_json_object(text, "string"))
    nested_entries = F.filter("entries", lambda entry: entry["value"].rlike(r"\A[\[{]"))
    return (
        documents.select("src_seq", entries.alias("entries"))
        .select(
            "src_seq",
            nested_entries["key"].alias("nested_names"),
            F.explode(F.array_distinct("entries.key")).alias("field_name"),
        )
        .select(
            "src_seq",
            "field_name",
            F.array_contains("nested_names", F.col("field_name")).alias("nested"),
        )
    )


def schema_drift(documents: DataFrame) -> DataFrame:
    """Return the document count, nested count and first ``src_seq`` for each undeclared field."""
    return (
        undeclared_fields(documents)
        .groupBy("field_name")
        .agg(
            F.count("*").alias("documents"),
            F.count_if("nested").alias("nested_documents"),
            F.min("src_seq").alias("first_src_seq"),
        )
    )
