SELECT
    repaired_department AS department_id, year, quarter, count(*) AS review_count,
    coalesce(sum(round(repaired_salary * rating * 0.05, 2)), 0)::DECIMAL(38, 2) AS bonus_total,
    avg(round(rating, 1)) AS avg_rating
FROM rated_reviews JOIN placed_employees USING (employee_id) JOIN dates USING (date_key)
WHERE date IS NOT NULL
GROUP BY repaired_department, year, quarter
