SELECT
    department_id, year, quarter, count(*) AS review_count,
    count(DISTINCT employee_id) AS employee_count,
    coalesce(sum(overtime_hours), 0) AS overtime_hours,
    coalesce(sum(leave_days_taken), 0)::BIGINT AS leave_days
FROM (SELECT DISTINCT * FROM staff_reviews)
JOIN dates USING (date_key)
JOIN first_employees USING (employee_id)
WHERE date IS NOT NULL
GROUP BY ALL
