SELECT department_name, avg(kept_salary) AS avg_salary, count(*) AS employee_count
FROM employees JOIN departments USING (department_id)
GROUP BY ALL
