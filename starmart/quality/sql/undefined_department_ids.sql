SELECT department_id, count(*) AS employee_count
FROM first_employees ANTI JOIN department_docs USING (department_id)
WHERE department_id IS NOT NULL
GROUP BY ALL
