SELECT
    department_name, budget, avg(round(rating, 1)) AS avg_performance,
    count(DISTINCT employee_id) AS employee_count
FROM departments
JOIN first_employees USING (department_id)
LEFT JOIN rated_reviews USING (employee_id)
GROUP BY ALL
HAVING count(rating) > 0
