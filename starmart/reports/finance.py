"""Reports on revenue and expenses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.aggregates import TOTAL_TYPE, safe_divide, sum_or_zero
from starmart.functions.values import all_not_null
from starmart.operators import windows
from starmart.operators.joins import join_lookup
from starmart.reports import measures
from starmart.warehouse.star import Star


def budget_utilization(star: Star) -> DataFrame:
    """Compare each department's expenses per calendar year with its annual budget."""
    expense = F.col("expense")
    budget = F.col("budget")
    return (
        _expenses(star)
        .transform(measures.with_dates, star)
        .groupBy("department_id", "year")
        .agg(sum_or_zero("amount").alias("expense"))
        .join(star["dim_department"].select("department_id", "budget"), "department_id")
        .withColumns(
            {
                "used_share": safe_divide(expense, budget),
                "over_budget": expense > budget,
            }
        )
    )


def top_vendors(star: Star, top: int = 5) -> DataFrame:
    """Return each department's top vendors by spend, with their share of its vendor spend.

    Only vendors in ``dim_vendor`` are ranked or included in the total. Spark also applies the rank
    limit before the shuffle, so no single task has to sort all of a department's vendors.
    """
    vendors = star["dim_vendor"].select("vendor_id", "vendor_name")
    vendor_spend = (
        _expenses(star)
        .groupBy("department_id", "vendor_id")
        .agg(sum_or_zero("amount").alias("spend"))
        .join(vendors, "vendor_id")
    )
    department_totals = vendor_spend.groupBy("department_id").agg(
        F.sum("spend").alias("total")
    )
    rank_window = Window.partitionBy("department_id").orderBy(
        F.desc("spend"), "vendor_id"
    )
    return (
        vendor_spend.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top)
        .join(department_totals, "department_id")
        .withColumn("spend_share", safe_divide(F.col("spend"), F.col("total")))
        .select(
            "department_id",
            "position",
            "vendor_id",
            "vendor_name",
            "spend",
            "spend_share",
        )
    )


def category_subtotals(star: Star) -> DataFrame:
    """Roll up revenue and expense from year, quarter and category (``level`` 3) to a total (0)."""
    rollup_cols = ["year", "quarter", "category"]
    measure_cols = ["record_count", "revenue", "expense"]
    level = len(rollup_cols) - F.bit_count(F.grouping_id())
    return (
        star["fact_finance"]
        .transform(measures.with_dates, star)
        .transform(join_lookup, star["dim_account"], "account_id")
        .groupBy(*rollup_cols)
        .agg(F.count("*").alias("record_count"), *measures.revenue_and_expense())
        .rollup(*rollup_cols)
        .agg(level.alias("level"), *measures.sum_columns(*measure_cols))
        .select("level", *rollup_cols, *measure_cols)
    )


def running_balances(star: Star) -> DataFrame:
    """Return each department's net income and running balance for each month with records."""
    signed_amount = F.when(measures.is_revenue(), F.col("amount")).otherwise(
        -F.col("amount")
    )
    cumulative_window = Window.partitionBy("department_id").orderBy("year", "month")
    return (
        star["fact_finance"]
        .filter(
            measures.is_transaction_with_amount() & F.col("department_id").isNotNull()
        )
        .transform(measures.with_dates, star)
        .groupBy("department_id", "year", "month")
        .agg(F.sum(signed_amount).cast(TOTAL_TYPE).alias("net"))
        .withColumn("balance", F.sum("net").over(cumulative_window))
    )


def repeat_payments(star: Star, within_days: int = 14) -> DataFrame:
    """Find expenses that repeat a vendor, amount and reference number within ``within_days``.

    Each payment is compared only with the previous matching one, avoiding pairwise comparison.
    """
    match_cols = ["vendor_id", "amount", "reference_number"]
    expenses = _expenses(star).filter(all_not_null(*match_cols))
    window = windows.SkewAwareWindow(expenses, match_cols, ["date", "record_id"])
    payments = measures.with_dates(expenses, star).select(
        *match_cols, "date", "record_id"
    )
    return (
        window.look_back(payments, before=windows.previous("date", "record_id"))
        .select(
            "record_id",
            F.col("before.record_id").alias("previous_record_id"),
            "vendor_id",
            "amount",
            F.datediff("date", "before.date").alias("days_apart"),
        )
        .filter(F.col("days_apart") <= within_days)
    )


def _expenses(star: Star) -> DataFrame:
    return star["fact_finance"].filter(
        measures.is_expense() & F.col("amount").isNotNull()
    )
