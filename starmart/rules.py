"""Business rule constants for the warehouse."""

from decimal import Decimal

# Students: the valid age range, the earliest plausible admission year, and the lower
# bound for imputed admission years.
MIN_AGE, MAX_AGE = 16, 60
EARLIEST_ADMISSION_YEAR = 2000
EARLIEST_IMPUTED_ADMISSION_YEAR = 2019

# Full names of the programs that the sources abbreviate.
PROGRAM_NAMES = {
    "BS Software Eng": "BS Software Engineering",
    "BS Electrical": "BS Electrical Engineering",
}

# Minimum and maximum annual salary per job title, with a default for other titles.
SALARY_BANDS = {
    "Professor": (70_000, 120_000),
    "Associate Professor": (60_000, 90_000),
    "Assistant Professor": (50_000, 75_000),
    "Lecturer": (40_000, 60_000),
    "HR Manager": (55_000, 80_000),
    "Finance Officer": (45_000, 70_000),
    "Department Head": (80_000, 130_000),
    "Administrative Assistant": (35_000, 50_000),
    "IT Support": (40_000, 65_000),
    "Research Assistant": (30_000, 45_000),
}
DEFAULT_SALARY_BAND = (30_000, 120_000)

# Job title keywords that make an employee eligible to teach a course.
TEACHING_TITLES = ("Professor", "Lecturer")

# Courses: the valid credit hours, and the course number thresholds for each level.
CREDIT_HOURS = (2, 3, 4)
INTERMEDIATE_FROM, ADVANCED_FROM = 200, 400

# Grades: the scale, the pass mark, and the adjustments for course level and for students
# above the mature age threshold.
GRADE_RANGE = (0, 100)
PASS_MARK = 50
LEVEL_POINTS = {"Introductory": 5, "Advanced": -5}
MATURE_AGE, MATURE_POINTS = 25, 3
ATTENDANCE_RANGE = (60, 100)

# Fees: the price per credit hour, and the fraction payable when a discount applies.
FEE_PER_CREDIT = 250
DISCOUNTED_SHARE = Decimal("0.8")

# Appraisals: the schedule, the rating scale, the adjustments for long service and
# for professors, and the fraction of salary paid as a bonus per rating point.
REVIEW_MONTHS = (3, 6, 9, 12)
REVIEW_WINDOW_MONTHS = 24
RATING_RANGE = (1, 5)
LONG_SERVICE_YEARS = 5
LONG_SERVICE_POINTS = Decimal("0.3")
PROFESSOR_POINTS = Decimal("0.2")
BONUS_PER_POINT = Decimal("0.05")

# Finance: the account and transaction types, the first year open for postings, and the
# departments whose postings carry a surcharge.
ACCOUNT_TYPES = ("Asset", "Liability", "Equity", "Revenue", "Expense")
REVENUE, EXPENSE = "Revenue", "Expense"
TRANSACTION_TYPES = (REVENUE, EXPENSE)
FIRST_POSTING_YEAR = 2020
SURCHARGED_DEPARTMENTS = ("Finance", "Administration")
SURCHARGE_FACTOR = Decimal("1.5")
