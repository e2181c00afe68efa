SELECT
    employee_id, year, salary, lag(year) OVER career AS previous_year,
    100 * (salary - lag(salary) OVER career) / lag(salary) OVER career AS rise_percent
FROM (
    SELECT employee_id, year, salary_amount AS salary
    FROM staff_records JOIN dates USING (date_key)
    WHERE employee_id IS NOT NULL AND date IS NOT NULL AND salary_amount > 0
    QUALIFY row_number() OVER (PARTITION BY employee_id, year ORDER BY date DESC, record_id DESC) = 1
)
WINDOW career AS (PARTITION BY employee_id ORDER BY year)
