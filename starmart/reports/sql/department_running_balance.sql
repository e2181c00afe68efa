SELECT
    department_id, year, month,
    sum(if(transaction_type = 'Revenue', amount, -amount)) AS net,
    sum(net) OVER (PARTITION BY department_id ORDER BY year, month) AS balance
FROM dated_finance
WHERE department_id IS NOT NULL AND amount IS NOT NULL AND transaction_type IN ('Revenue', 'Expense')
GROUP BY department_id, year, month
