SELECT
    year, month, month || '-' || year AS period,
    coalesce(sum(amount) FILTER (transaction_type = 'Revenue'), 0) AS revenue,
    coalesce(sum(amount) FILTER (transaction_type = 'Expense'), 0) AS expense
FROM finance_facts JOIN dates USING (date_key)
GROUP BY year, month
ORDER BY year NULLS FIRST, month
LIMIT 12
