SELECT
    review_id, row_number() OVER (ORDER BY review_id) AS record_id,
    employee_id, repaired_department AS department_id, date_key,
    coalesce(repaired_salary, 0)::DECIMAL(10, 2) AS salary_amount,
    round(salary_amount * rating * 0.05, 2)::DECIMAL(10, 2) AS bonus_amount,
    round(overtime_hours, 1)::DECIMAL(6, 2) AS overtime_hours, leave_days_taken,
    round(rating, 1)::DECIMAL(3, 2) AS performance_rating
FROM rated_reviews JOIN placed_employees USING (employee_id)
