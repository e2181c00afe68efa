SELECT
    department_id, year, sum(amount) AS expense, budget,
    expense::DOUBLE / nullif(budget, 0) AS used_share, expense > budget AS over_budget
FROM dated_finance JOIN departments USING (department_id)
WHERE transaction_type = 'Expense' AND amount IS NOT NULL
GROUP BY department_id, year, budget
