"""Transform event feeds into fact rows.

``screen_*`` returns one row per input event with its source columns, its fact measures, and a
rejection ``reason`` that is null for accepted events. A single pass over the feed therefore
populates both the fact table and the quarantine. An instructor or date eligibility rule is
skipped if no dimension row satisfies it. Redelivered events are deduplicated later, in the
shuffle that assigns record IDs. A feed's skew ``profile`` caches the counts computed for its
joins so that later steps can reuse them.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import rules
from starmart.functions.values import clamp, is_not_true, case_when, look_up
from starmart.operators.joins import join_dimensions, join_lookup
from starmart.operators.numbering import number_events
from starmart.operators.skew import SkewProfile
from starmart.operators.tables import condition_or_all_rows
from starmart.schemas import Table
from starmart.warehouse import eligibility


def screen_enrolments(
    enrolments: DataFrame,
    dates: DataFrame,
    students: DataFrame,
    courses: DataFrame,
    employees: DataFrame,
    profile: SkewProfile | None = None,
) -> DataFrame:
    """Validate enrolments, adjust grades for course level and age, and derive attendance and fees."""
    is_instructor = condition_or_all_rows(
        employees, eligibility.has_teaching_title()
    ).alias("passes_not_teaching")
    events = _look_up(
        enrolments,
        profile,
        date=dates.select("date_key"),
        course=courses.select("course_id", "course_level", "credit_hours"),
        employee=employees.select("employee_id", is_instructor),
        student=students.select("student_id", "age"),
    )

    level_points = look_up(F.col("course_level"), rules.LEVEL_POINTS, 0)
    age_points = _points_if(F.col("age") > rules.MATURE_AGE, rules.MATURE_POINTS)
    grade = F.col("base_grade") + (level_points + age_points)
    events = _with_clamped_column(events, "grade", grade, rules.GRADE_RANGE)
    attendance = F.col("grade") + F.col("attendance_delta")
    events = _with_clamped_column(
        events, "attendance", attendance, rules.ATTENDANCE_RANGE
    )
    discounted_price = rules.FEE_PER_CREDIT * rules.DISCOUNTED_SHARE
    price = F.when(F.col("discounted"), discounted_price).otherwise(
        rules.FEE_PER_CREDIT
    )
    return events.select(
        *enrolments.columns,
        F.round("grade", 1).alias("grade"),
        F.round("attendance", 1).alias("attendance_percent"),
        (F.col("credit_hours") * price).alias("fee_paid"),
        _first_failure("date", "student", "course", "employee", "not_teaching").alias(
            "reason"
        ),
    )


def rating_adjustment() -> Column:
    """Return the points added to an employee's ratings for long service and professor rank."""
    has_long_service = F.col("tenure_years") > rules.LONG_SERVICE_YEARS
    service_points = _points_if(has_long_service, rules.LONG_SERVICE_POINTS)
    rank_points = _points_if(
        F.col("job_title").contains("Professor"), rules.PROFESSOR_POINTS
    )
    return service_points + rank_points


def with_rating_totals(
    employees: DataFrame, reviews: DataFrame, dates: DataFrame, as_of: date
) -> DataFrame:
    """Add each employee's ``rating_total`` and ``rating_count`` without building the staff facts.

    Reviews are pre-aggregated for each of the four possible rating adjustments, so employees
    need only one join, against at most one row each.
    """
    review_dates = dates.select(
        "date_key", condition_or_all_rows(dates, eligibility.is_review_day(as_of))
    )
    review_dates = review_dates.toDF("date_key", "is_open").filter("is_open")
    eligible_reviews = join_lookup(reviews, review_dates, "date_key")
    service_points = rules.LONG_SERVICE_POINTS
    rank_points = rules.PROFESSOR_POINTS
    adjustments = (0, service_points, rank_points, service_points + rank_points)
    ratings = (
        clamp(F.col("base_rating") + points, *rules.RATING_RANGE)
        for points in adjustments
    )
    totals = (
        eligible_reviews.select("review_id", "employee_id", "base_rating")
        .distinct()
        .groupBy("employee_id")
        .agg(
            F.array(*(F.sum(F.round(rating, 1)) for rating in ratings)).alias("totals"),
            F.count("base_rating").alias("rating_count"),
        )
    )
    totals_by_adjustment = {
        points: F.col("totals")[i] for i, points in enumerate(adjustments)
    }
    joined_df = employees.join(totals, "employee_id", "left")
    return joined_df.withColumn(
        "rating_total", look_up(rating_adjustment(), totals_by_adjustment)
    )


def screen_reviews(
    reviews: DataFrame,
    dates: DataFrame,
    employees: DataFrame,
    as_of: date,
    profile: SkewProfile | None = None,
) -> DataFrame:
    """Validate reviews and adjust ratings for tenure and rank. Bonuses use the unrounded rating."""
    in_period = condition_or_all_rows(dates, eligibility.is_review_day(as_of)).alias(
        "passes_period"
    )
    points = rating_adjustment().alias("points")
    events = _look_up(
        reviews,
        profile,
        # Join employees first so that the shuffle of the reviews is the same for every as-of date.
        employee=employees.select("employee_id", "department_id", "salary", points),
        date=dates.select("date_key", in_period),
    )

    rating = F.col("base_rating") + F.col("points")
    events = _with_clamped_column(events, "rating", rating, rules.RATING_RANGE)
    salary = F.zeroifnull("salary")
    screened_df = events.select(
        *reviews.columns,
        "department_id",
        salary.alias("salary_amount"),
        F.round(salary * F.col("rating") * rules.BONUS_PER_POINT, 2).alias(
            "bonus_amount"
        ),
        F.round("rating", 1).alias("performance_rating"),
        _first_failure("date", "employee", "period").alias("reason"),
    )
    # Rejected reviews keep their original, unrounded overtime hours.
    hours = F.col("overtime_hours")
    return screened_df.withColumn(
        "overtime_hours",
        F.when(F.col("reason").isNull(), F.round(hours, 1)).otherwise(hours),
    )


def screen_postings(
    postings: DataFrame,
    dates: DataFrame,
    accounts: DataFrame,
    departments: DataFrame,
    vendors: DataFrame,
    profile: SkewProfile | None = None,
) -> DataFrame:
    """Validate postings and derive their transaction type, surcharged amount and description.

    Postings to any non-expense account are classified as revenue.
    """
    in_period = condition_or_all_rows(dates, eligibility.is_posting_day()).alias(
        "passes_period"
    )
    events = _look_up(
        postings,
        profile,
        date=dates.select("date_key", in_period),
        account=accounts.select("account_id", "account_type", "category"),
        department=departments.select("department_id", "department_name"),
        vendor=vendors.select("vendor_id", "vendor_name"),
    )

    transaction_type = F.when(
        F.col("account_type") == rules.EXPENSE, rules.EXPENSE
    ).otherwise(rules.REVENUE)
    is_surcharged = F.col("department_name").isin(*rules.SURCHARGED_DEPARTMENTS)
    factor = F.when(is_surcharged, rules.SURCHARGE_FACTOR).otherwise(1)
    description = F.concat(
        transaction_type, F.lit(" for "), "category", F.lit(" - "), "vendor_name"
    )
    return events.select(
        *postings.columns,
        transaction_type.alias("transaction_type"),
        F.round(F.col("base_amount") * factor, 2).alias("amount"),
        description.alias("description"),
        F.concat(F.lit("REF"), F.col("reference_no").cast("string")).alias(
            "reference_number"
        ),
        _first_failure("date", "account", "department", "vendor", "period").alias(
            "reason"
        ),
    )


def accepted_events(screened_df: DataFrame) -> DataFrame:
    """Return the events that passed every check."""
    return screened_df.filter(F.col("reason").isNull())


def rejected_events(screened_df: DataFrame, feed: Table) -> DataFrame:
    """Return rejected events as quarantine rows, with the source columns serialized as JSON."""
    json_options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    return screened_df.filter(F.col("reason").isNotNull()).select(
        F.lit(feed.name).alias("feed"),
        F.col(feed.key).alias("event_id"),
        "reason",
        F.to_json(F.struct(*feed.columns), json_options).alias("event"),
    )


def with_record_ids(
    screened_df: DataFrame,
    event_ids: DataFrame,
    start: int = 1,
    id_count: int | None = None,
    versions: int = 1,
) -> DataFrame:
    """Deduplicate events and assign consecutive record IDs to accepted ones in event ID order.

    ``event_ids`` is the source feed's ID column, and ``id_count`` is its row count, if known.
    The result is materialized, so calling both ``accepted_events`` and ``rejected_events`` on it
    does not recompute the joins, and each reads only its own rows. If the input is a union of
    several ``versions``, each is numbered independently.
    """
    is_accepted = F.col("reason").isNull()
    accepted_df, rejected_df, _ = number_events(
        screened_df, event_ids, is_accepted, "record_id", start, id_count, versions
    )
    # Values are unchanged. This tells the optimizer that reason is always null on one side of
    # the union and never null on the other.
    return accepted_df.withColumn("reason", F.lit(None)).unionByName(
        rejected_df.fillna({"reason": ""})
    )


def _look_up(
    events: DataFrame, profile: SkewProfile | None, **dimensions: DataFrame
) -> DataFrame:
    """Join each dimension on its first column, flagging matches in ``passes_<name>``."""
    flagged_dims = [
        df.withColumn(f"passes_{name}", F.lit(True)) for name, df in dimensions.items()
    ]
    return join_dimensions(events, flagged_dims, profile)


def _with_clamped_column(
    events: DataFrame, name: str, value: Column, bounds: tuple
) -> DataFrame:
    """Add a clamped column. The value is projected first to avoid evaluating it twice."""
    return events.withColumn(name, value).withColumn(name, clamp(F.col(name), *bounds))


def _first_failure(*checks: str) -> Column:
    return case_when(
        [(is_not_true(F.col(f"passes_{check}")), check) for check in checks]
    )


def _points_if(condition: Column, points: object) -> Column:
    return F.when(condition, points).otherwise(0)
