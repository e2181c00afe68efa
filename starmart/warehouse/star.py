"""Access warehouse tables by name from staged inputs, stored history, a directory or a database.

Reports and analyses take a ``Star``, so the same code works with any of these sources.
"""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.constraints import TableProvider
from starmart.operators.skew import SkewProfile
from starmart.schemas import WAREHOUSE, require_columns
from starmart.settings import DEFAULTS, Settings
from starmart.sources.databases import Source
from starmart.sources.files import join_path
from starmart.sources.staging import Staging
from starmart.sources.stored import Versions
from starmart.warehouse import dimensions, facts

Definition = Callable[["Star"], DataFrame]


class Star:
    """A registry of star schema tables that are planned lazily and may depend on each other."""

    def __init__(self, definitions: Mapping[str, Definition]):
        self._definitions = dict(definitions)
        self._planned: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._planned:
            self._planned[name] = self._definitions[name](self)
        return self._planned[name]

    def redefined(self, **definitions: Definition) -> "Star":
        """Return a new ``Star`` with the given table definitions added or replaced."""
        return Star(self._definitions | definitions)

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name."""
        for name in self._definitions:
            self[name].createOrReplaceTempView(name)


def cleansed_star(staging: TableProvider, settings: Settings = DEFAULTS) -> Star:
    """Return the seven cleansed dimensions, before any random imputation."""
    as_of = settings.as_of
    date_formats = settings.date_forms
    return Star(
        {
            "dim_date": lambda _: dimensions.cleanse_calendar(
                staging["raw_calendar"], date_formats
            ),
            "dim_department": lambda _: dimensions.cleanse_departments(
                staging["department_docs"], staging["raw_employees"]
            ),
            "dim_account": lambda _: dimensions.cleanse_accounts(
                staging["raw_accounts"]
            ),
            "dim_vendor": lambda _: dimensions.cleanse_vendors(staging["raw_vendors"]),
            "dim_course": lambda _: dimensions.cleanse_courses(staging["raw_courses"]),
            "dim_student": lambda _: dimensions.cleanse_students(
                staging["raw_students"], as_of, date_formats
            ),
            "dim_employee": lambda _: dimensions.cleanse_employees(
                staging["raw_employees"], as_of, date_formats
            ),
        }
    )


def repaired_star(staging: TableProvider, settings: Settings = DEFAULTS) -> Star:
    """Return the seven final warehouse dimensions, with invalid values randomly imputed."""
    cleansed = cleansed_star(staging, settings)
    as_of = settings.as_of
    seed = settings.seed
    return cleansed.redefined(
        dim_course=lambda _: dimensions.impute_credit_hours(
            cleansed["dim_course"], seed
        ),
        dim_student=lambda _: dimensions.impute_admission_years(
            cleansed["dim_student"], as_of, seed
        ),
        dim_employee=lambda star: dimensions.repair_employees(
            cleansed["dim_employee"], star["dim_department"], seed
        ),
    )


def build_history_star(
    staging: Staging, settings: Settings = DEFAULTS, repaired: bool = False
) -> Star:
    """Build a star schema with facts from the academic and finance history and the review feed.

    Dimensions are cleansed, and also imputed if ``repaired`` is true. Master data changes over
    time, so historical facts may have orphaned foreign keys.
    """
    return (repaired_star if repaired else cleansed_star)(staging, settings).redefined(
        fact_academics=lambda _: staging["academic_records"],
        fact_finance=lambda _: staging["finance_records"],
        fact_hr_metrics=lambda star: facts.accepted_events(
            validate_feed(
                "staff_reviews", staging["staff_reviews"], star, settings.as_of
            )
        ).dropDuplicates(["review_id"]),
    )


def read_stored_star(spark: SparkSession, directory: str) -> Star:
    """Read the ten warehouse tables from Parquet under the given directory."""

    def read_table(name: str) -> DataFrame:
        return spark.read.schema(WAREHOUSE[name].ddl).parquet(
            join_path(directory, name)
        )

    return _build_star_from_reader(read_table)


def read_published_star(spark: SparkSession, warehouse_dir: str) -> Star:
    """Read the warehouse version published by the latest completed refresh."""
    return read_stored_star(spark, Versions(spark, warehouse_dir).current())


def read_database_star(database: Source) -> Star:
    """Read a warehouse from a SQL database, filling missing non-key columns with nulls."""

    def read_table(name: str) -> DataFrame:
        df, table = database.read(name), WAREHOUSE[name]
        require_columns(df.columns, [table.key, *table.parents], name)
        source_columns = {column.lower() for column in df.columns}
        missing_columns = {
            column: F.lit(None)
            for column in table.columns
            if column not in source_columns
        }
        return table.conform(df.withColumns(missing_columns))

    return _build_star_from_reader(read_table)


def _build_star_from_reader(read_table: Callable[[str], DataFrame]) -> Star:
    return Star({name: lambda _, name=name: read_table(name) for name in WAREHOUSE})


def validate_feed(
    feed_name: str,
    events: DataFrame,
    star: Star,
    as_of: date,
    profile: SkewProfile | None = None,
) -> DataFrame:
    """Validate the named feed's events against the dimensions in ``star``."""
    dates = star["dim_date"]
    match feed_name:
        case "enrolments":
            parent_dims = star["dim_student"], star["dim_course"], star["dim_employee"]
            return facts.screen_enrolments(events, dates, *parent_dims, profile)
        case "staff_reviews":
            return facts.screen_reviews(
                events, dates, star["dim_employee"], as_of, profile
            )
        case "postings":
            parent_dims = (
                star["dim_account"],
                star["dim_department"],
                star["dim_vendor"],
            )
            return facts.screen_postings(events, dates, *parent_dims, profile)
    raise ValueError(f"unknown feed: {feed_name}")
