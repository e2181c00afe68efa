SELECT
    year, month, count(*) AS record_count,
    coalesce(sum(amount) FILTER (transaction_type = 'Revenue'), 0) AS revenue,
    coalesce(sum(amount) FILTER (transaction_type = 'Expense'), 0) AS expense
FROM dated_finance
GROUP BY ALL
