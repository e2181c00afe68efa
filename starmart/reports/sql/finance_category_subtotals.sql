SELECT
    (3 - grouping(year) - grouping(quarter) - grouping(category))::INT AS level,
    year, quarter, category, count(*) AS record_count,
    coalesce(sum(amount) FILTER (transaction_type = 'Revenue'), 0) AS revenue,
    coalesce(sum(amount) FILTER (transaction_type = 'Expense'), 0) AS expense
FROM dated_finance JOIN first_accounts USING (account_id)
GROUP BY ROLLUP (year, quarter, category)
HAVING count(*) > 0
